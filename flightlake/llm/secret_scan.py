"""Detects credentials, and separates widely copied examples from likely live secrets by their ownership in the corpus.

Tasks emit candidates only as SHA-256 digests, so no secret is written to a shuffle or a staged table.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    count_distinct,
    length,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

from flightlake.llm.corpus import (
    select_document_texts,
    repartition_per_core,
    skew_join_with_counts,
    stage_lookup_table,
    deduplicate_by_key,
)
from flightlake.llm.tasks import Columns, map_blocks, ship_library
from flightlake.operators.staging import materialize

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule. The secret value is the pattern's last capture group, or the whole match if it has none."""

    kind: str
    pattern: str
    shortest: int = 0


# Known credential formats: a value assigned to a sensitive name, a cloud access key id, and a long hexadecimal key.
RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Any other long token with digits and mixed case. It is reported only if it is classified as live.
OPAQUE_TOKEN_RULE = SecretRule("opaque", r"[A-Za-z0-9+/_-]{24,}={0,2}")
SECRET_KINDS = [rule.kind for rule in (*RULES, OPAQUE_TOKEN_RULE)]

_PLACEHOLDER_PATTERN = re.compile(r"(?i)example|changeme|placeholder|your[_-]|xxxx")
_MIN_ENTROPY_BITS_PER_CHAR = 2.0
# Random base64 splits into subwords averaging under two characters, while a path splits into words and numbers.
_SUBWORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
_MIN_PATH_SUBWORD_LENGTH = 3.0
_CANDIDATE_SCHEMA = (
    "doc_id long, kind string, start long, value_start long, end long, fingerprint binary, is_random boolean, "
    "owner long, repository long"
)


def scan_secrets(
    docs: DataFrame,
    owner: Column | str = "source",
    repository: Column | str = "text",
    example_owners: int = 5,
    example_repositories: int = 10,
) -> DataFrame:
    """Return one row per finding, with its value's owner and repository counts and a ``verdict``.

    A value is an ``example`` if it occurs under at least ``example_owners`` owners and in ``example_repositories``
    repositories. Otherwise it is ``live`` if it looks random, and a ``placeholder`` if not. A repository counts once
    regardless of owner, and by default each distinct text is one repository, so mirrors of a leak do not make it an
    example. All null owners count as one, as do null repositories.

    Returns ``doc_id``, ``kind``, the match's ``start``, ``end`` and ``value_start`` offsets in code points, the value's
    ``fingerprint``, ``n_owners``, ``n_repositories`` and ``verdict``. Matches of one kind are leftmost and
    non-overlapping; matches of ``RULES`` are reported regardless of verdict. A null or empty text has no findings.
    Rows with a null id are dropped, and rows are deduplicated by id.
    """
    texts = select_document_texts(
        docs, owner=xxhash64(owner), repository=xxhash64(repository)
    )
    candidates = materialize(map_blocks(texts, _find_candidates, _CANDIDATE_SCHEMA))
    ownership = candidates.groupBy("fingerprint").agg(
        count_distinct("owner").alias("n_owners"),
        count_distinct("repository").alias("n_repositories"),
        F.count("*").alias("matches"),
    )
    is_example = (col("n_owners") >= example_owners) & (
        col("n_repositories") >= example_repositories
    )
    verdict = (
        when(is_example, EXAMPLE).when(col("is_random"), LIVE).otherwise(PLACEHOLDER)
    )
    classified = skew_join_with_counts(candidates, ownership, "fingerprint").withColumn(
        "verdict", verdict
    )
    findings = classified.filter(
        (col("kind") != OPAQUE_TOKEN_RULE.kind) | (col("verdict") == LIVE)
    )
    location_columns = ["doc_id", "kind", "start", "value_start", "end"]
    return findings.select(
        *location_columns, "fingerprint", "n_owners", "n_repositories", "verdict"
    )


def mask_secrets(
    docs: DataFrame,
    findings: DataFrame,
    mask: str = "<SECRET>",
    length_column: str | None = None,
) -> DataFrame:
    """Replace the value of each finding with ``mask``, merging overlapping values into a single mask.

    If ``length_column`` exists, it is recomputed for each masked text. All other columns and texts, including nulls,
    are unchanged. Rows with a null id are dropped, and rows are deduplicated by id.
    """

    @arrow_udf("string")
    def mask_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [mask.join(_iter_unmasked_segments(text, spans)) for text, spans in pairs],
            pa.string(),
        )

    ship_library(docs.sparkSession)
    spans = array_sort(collect_list(array("value_start", "end"))).alias("spans")
    spans_by_doc = materialize(
        repartition_per_core(findings.groupBy("doc_id").agg(spans))
    )
    affected_ids = stage_lookup_table(spans_by_doc.select("doc_id"))
    rows = deduplicate_by_key(docs).select("doc_id", struct("*").alias("row"))
    masked_row = (
        col("row")
        .withField("text", mask_spans(make_valid_utf8("row.text"), "spans"))
        .alias("row")
    )
    masked_docs = (
        rows.join(affected_ids, "doc_id", "left_semi")
        .join(spans_by_doc, "doc_id")
        .select("doc_id", masked_row)
    )
    if length_column in docs.columns:
        masked_docs = masked_docs.withColumn(
            "row", col("row").withField(length_column, length("row.text"))
        )
    return (
        rows.join(affected_ids, "doc_id", "left_anti")
        .union(masked_docs)
        .select("row.*")
    )


def _iter_unmasked_segments(text: str, spans: list[list[int]]) -> Iterator[str]:
    masked_end = None
    for start, end in spans:
        if masked_end is None or start > masked_end:
            yield text[masked_end:start]
        masked_end = max(end, masked_end or 0)
    yield text[masked_end:]


def _looks_random(value: str) -> bool:
    probabilities = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return entropy >= _MIN_ENTROPY_BITS_PER_CHAR and not _PLACEHOLDER_PATTERN.search(
        value
    )


def _is_path(match: re.Match) -> bool:
    """Return whether a token has a slash and either continues a URL or file name or consists of words and numbers."""
    if "/" not in match[0]:
        return False
    subwords = _SUBWORD_PATTERN.findall(match[0])
    previous_char = match.string[max(match.start() - 1, 0) : match.start()]
    return previous_char in (".", "~", "%") or sum(
        map(len, subwords)
    ) >= _MIN_PATH_SUBWORD_LENGTH * len(subwords)


def _iter_rule_matches(rule: SecretRule, text: str) -> Iterator[re.Match]:
    """Yield a rule's matches. A path is not an opaque token, but each of its segments may be one."""
    pattern = re.compile(rule.pattern, re.ASCII)
    for match in pattern.finditer(text):
        if rule is OPAQUE_TOKEN_RULE and _is_path(match):
            segments = re.compile("[^/]+").finditer(text, *match.span())
            yield from filter(
                None, (pattern.fullmatch(text, *segment.span()) for segment in segments)
            )
        else:
            yield match


def _scan_text(
    text: str, rules: list[SecretRule]
) -> Iterator[tuple[str, int, int, int, bytes, bool]]:
    covered = bytearray(len(text))
    for rule in rules:
        for match in _iter_rule_matches(rule, text):
            (start, end), value = match.span(), match[match.re.groups]
            if rule is OPAQUE_TOKEN_RULE:
                has_mixed_chars = value not in (value.lower(), value.upper()) and any(
                    map(str.isdigit, value)
                )
                if not has_mixed_chars or 1 in covered[start:end]:
                    continue
            if len(value) >= rule.shortest:
                covered[start:end] = b"\1" * (end - start)
                digest = hashlib.sha256(value.encode()).digest()
                yield rule.kind, start, end - len(value), end, digest, _looks_random(
                    value
                )


def _find_candidates(block: pa.RecordBatch) -> Columns:
    # Prefilter with Arrow's regex engine: testing for any match is many times faster than locating the matches.
    rules = np.array([*RULES, OPAQUE_TOKEN_RULE])
    has_match = np.stack(
        [pc.match_substring_regex(block["text"], rule.pattern) for rule in rules],
        axis=1,
    )
    candidates = [
        (row, *match)
        for row in np.flatnonzero(has_match.any(axis=1))
        for match in _scan_text(block["text"][row].as_py(), list(rules[has_match[row]]))
    ]
    column_names = [
        "row",
        "kind",
        "start",
        "value_start",
        "end",
        "fingerprint",
        "is_random",
    ]
    columns = {
        name: [candidate[i] for candidate in candidates]
        for i, name in enumerate(column_names)
    }
    row_indices = pa.array(columns["row"], pa.int64())
    return {
        **columns,
        **{
            name: block[name].take(row_indices)
            for name in ("doc_id", "owner", "repository")
        },
    }
