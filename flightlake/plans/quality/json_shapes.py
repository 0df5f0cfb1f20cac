"""Profile the paths and types in JSON bodies. Runs on executors, over Arrow batches of responses.

Bodies can be nested to any depth, so no fixed Spark expression can traverse them in a single pass.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa

_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
# Matches a string literal (possibly unterminated), a bracket or brace, or a run of other characters.
_TOKEN_PATTERN = re.compile(r'(?s)"(?:[^"\\]++|\\.?)*+"?|[\[\]{}]|[^"\[\]{}]++')


def count_paths(body: str) -> Counter[tuple[str, str]]:
    """Count each ``(path, type)`` below the root. The result is empty unless the body is a single valid JSON object."""
    counts: Counter[tuple[str, str]] = Counter()
    try:
        root = _parse_json(body)
    except ValueError:
        return counts
    stack = list(root.items()) if isinstance(root, dict) else []
    while stack:
        path, value = stack.pop()
        counts[path, _TYPE_NAMES[type(value)]] += 1
        if isinstance(value, dict):
            stack.extend((f"{path}.{key}", child) for key, child in value.items())
        elif isinstance(value, list):
            stack.extend((f"{path}[]", element) for element in value)
    return counts


def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate each batch of ``(endpoint, fetched, body)`` to one row per endpoint, path and type."""
    for batch in batches:
        profile: dict[tuple[str, str, str], tuple[int, int, int, int]] = {}
        for endpoint, fetched_at, body in zip(*batch.to_pydict().values()):
            for (path, json_type), count in count_paths(body).items():
                key = (endpoint, path, json_type)
                occurrences, response_count, first_seen, last_seen = profile.get(
                    key, (0, 0, fetched_at, fetched_at)
                )
                profile[key] = (
                    occurrences + count,
                    response_count + 1,
                    min(first_seen, fetched_at),
                    max(last_seen, fetched_at),
                )
        if profile:
            endpoints, paths, *other_columns = zip(
                *(key + stats for key, stats in profile.items())
            )
            # JSON escapes can produce unpaired surrogates, which cannot be encoded as UTF-8.
            sanitized_paths = [path.encode(errors="replace").decode() for path in paths]
            column_names = [
                "endpoint",
                "path",
                "json_type",
                "occurrences",
                "responses",
                "first",
                "last",
            ]
            yield pa.record_batch(
                [
                    pa.array(column)
                    for column in (endpoints, sanitized_paths, *other_columns)
                ],
                column_names,
            )


def _parse_json(body: str) -> object:
    decoder = json.JSONDecoder(parse_int=float, parse_constant=_reject_constant)
    try:
        return decoder.decode(body)
    except RecursionError:
        return _parse_json_iteratively(body, decoder)


def _parse_json_iteratively(body: str, decoder: json.JSONDecoder) -> object:
    """Decode each array or object as it closes, using ``[n]`` as a placeholder for the n-th decoded container."""
    token_stack: list[list[str]] = [["["]]
    decoded_containers: list[object] = []

    def decode_container(text: str) -> object:
        container = decoder.decode(text)
        for key, value in (
            container.items() if isinstance(container, dict) else enumerate(container)
        ):
            if isinstance(value, list):
                container[key] = decoded_containers[int(value[0])]
        return container

    for token in _TOKEN_PATTERN.findall(body):
        if token in "[{":
            token_stack.append([])
        token_stack[-1].append(token)
        if token in "]}" and len(token_stack) > 1:
            decoded_containers.append(decode_container("".join(token_stack.pop())))
            token_stack[-1].append(f"[{len(decoded_containers) - 1}]")
    [root_tokens] = token_stack
    [root] = decode_container("".join(root_tokens) + "]")
    return root


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")
