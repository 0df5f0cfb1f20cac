"""Naive reference implementations of the operators, for small inputs. Corpora are ``{doc_id: text}``."""

from __future__ import annotations

import hashlib
import math
import os
import re
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise
from statistics import fmean

import xxhash
from tokenizers import Tokenizer

Corpus = dict[int, str | None]


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def token_ids(corpus: Corpus) -> dict[int, list[int]]:
    encoded = tokenizer().encode_batch(
        [text or "" for text in corpus.values()], add_special_tokens=False
    )
    return {doc_id: [*tokens.ids, 1] for doc_id, tokens in zip(corpus, encoded)}


def check_packing(chunks: list[dict], corpus: Corpus, sequence_length: int) -> float:
    """Assert that the chunks contain every token once, in order and without gaps, and return the padding ratio."""
    expected = token_ids(corpus)
    sequence_offsets = Counter()
    doc_offsets = Counter()
    sorted_chunks = sorted(
        chunks, key=lambda chunk: (chunk["sequence_id"], chunk["offset"])
    )
    assert [chunk["doc_id"] for chunk in sorted_chunks] == sorted(
        chunk["doc_id"] for chunk in chunks
    )
    for chunk in sorted_chunks:
        ids, length = expected[chunk["doc_id"]], chunk["length"]
        assert length > 0 and chunk["doc_tokens"] == len(ids)
        assert (chunk["offset"], chunk["start"]) == (
            sequence_offsets[chunk["sequence_id"]],
            doc_offsets[chunk["doc_id"]],
        )
        assert chunk["ids_crc32"] == zlib.crc32(
            struct.pack(f"<{length}I", *ids[chunk["start"] :][:length])
        )
        sequence_offsets[chunk["sequence_id"]] += length
        doc_offsets[chunk["doc_id"]] += length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert max(sequence_offsets.values()) <= sequence_length
    return 1 - sequence_offsets.total() / (len(sequence_offsets) * sequence_length)


def repeated_word_windows(corpus: Corpus, window: int = 13) -> list[dict]:
    first_doc_by_ngram, rows = {}, []
    for doc_id in sorted(corpus):
        words, removed = split_words(corpus[doc_id]), set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_by_ngram.setdefault(
                    " ".join(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                removed.update(range(start, start + window))
        deduped = " ".join(word for pos, word in enumerate(words) if pos not in removed)
        rows.append(
            {
                "doc_id": doc_id,
                "n_words": len(words),
                "n_removed": len(removed),
                "kept_sha256": sha256(deduped),
            }
        )
    return rows


def repeated_byte_strings(corpus: Corpus, length: int = 100) -> list[dict]:
    seen, rows = set(), []
    for doc_id in sorted(corpus):
        data = (corpus[doc_id] or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (substring := data[start : start + length]) in seen:
                mask[start : start + length] = b"\1" * length
            seen.add(substring)
        deduped = bytes(
            value for value, is_duplicate in zip(data, mask) if not is_duplicate
        )
        stats = {
            "n_bytes": len(data),
            "n_removed": len(data) - len(deduped),
            "n_spans": len(re.findall(b"\1+", mask)),
        }
        rows.append({"doc_id": doc_id, **stats, "kept_sha256": sha256(deduped)})
    return rows


def components(nodes: list[int], edges: list[tuple[int, int]]) -> dict[int, int]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            component_by_node[src].update(component_by_node[dst])
            component_by_node.update(
                dict.fromkeys(component_by_node[dst], component_by_node[src])
            )
    return {node: min(component) for node, component in component_by_node.items()}


def near_duplicate_groups(corpus: Corpus) -> list[dict]:
    sizes, inverted_index, edges = {}, defaultdict(list), []
    for doc_id, text in corpus.items():
        words = split_words(ascii_lower(text))
        shingles = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        sizes[doc_id] = len(shingles)
        overlaps = Counter(
            other for shingle in shingles for other in inverted_index[shingle]
        )
        edges += [
            (other, doc_id)
            for other, n in overlaps.items()
            if 4 * n >= 3 * (sizes[doc_id] + sizes[other] - n)
        ]
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return [
        {
            "doc_id": doc_id,
            "n_shingles": sizes[doc_id],
            "component_id": component_id,
            "kept": component_id == doc_id,
        }
        for doc_id, component_id in components(list(corpus), edges).items()
    ]


def top_k(
    vectors: dict[int, list[int]], query_ids: list[int], k: int = 5
) -> list[dict]:
    rows = []
    for query_id in query_ids:
        others = (pair for pair in vectors.items() if pair[0] != query_id)
        scored = sorted(
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in others
        )
        for rank, (score, vec_id) in enumerate(scored[:k], 1):
            rows.append(
                {"query_id": query_id, "rank": rank, "vec_id": vec_id, "score": -score}
            )
    return rows


def nearest_vectors(embeddings: dict[int, list[float | None] | None]) -> list[dict]:
    vectors = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in embeddings.items()
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    return top_k(vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0])


def secret_spans(corpus: Corpus) -> list[dict]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rows = []
    for doc_id, text in corpus.items():
        by_kind = {
            "assign": [
                match
                for match in re.finditer(assignment_pattern, text or "")
                if len(match[2]) >= 12
            ],
            "access": [
                match
                for match in re.finditer("AKIA[A-Z0-9]+", text or "")
                if len(match[0]) >= 18
            ],
            "hex": [
                match
                for match in re.finditer("[0-9a-f]+", text or "")
                if len(match[0]) >= 16
            ],
        }
        spans = sorted(
            ((kind, *match.span()) for kind in by_kind for match in by_kind[kind]),
            key=lambda span: span[1],
        )
        counts = {f"n_{kind}": len(matches) for kind, matches in by_kind.items()}
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        rows.append(
            {"doc_id": doc_id, **counts, "base_sha256": sha256(serialized_spans)}
        )
    return rows


def extract_terms(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def benchmark_overlap(
    corpus: Corpus, benchmark: list[tuple[int | None, str | None]]
) -> list[dict]:
    items_by_ngram, rows = defaultdict(set), []
    for item_id, text in benchmark:
        terms = extract_terms(text)
        for start in range(max(len(terms) - 9, bool(terms))):
            items_by_ngram[terms[start : start + 10]].add(item_id)
    lengths = set(map(len, items_by_ngram))
    for doc_id, text in corpus.items():
        terms = extract_terms(text)
        hits = set()
        items = set()
        for length in lengths:
            for start in range(len(terms) - length + 1):
                if matched_ids := items_by_ngram.get(terms[start : start + length]):
                    hits.update(range(start, start + length))
                    items.update(str(item_id) for item_id in matched_ids - {None})
        counts = {"n_words": len(terms), "n_hit": len(hits), "n_items": len(items)}
        digest = sha256(",".join(sorted(items)))
        rows.append(
            {
                "doc_id": doc_id,
                **counts,
                "items_sha256": digest,
                "contaminated": bool(hits),
            }
        )
    return rows


def is_one_edit_apart(word: str, other: str) -> bool:
    short, long = sorted([word, other], key=len)
    if len(short) == len(long):
        return sum(a != b for a, b in zip(short, long)) == 1
    return len(long) == len(short) + 1 and any(
        long[:i] + long[i + 1 :] == short for i in range(len(long))
    )


def spelling_groups(counts: dict[str, int]) -> list[dict]:
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    best = {
        word: min(others, key=lambda w: (-counts[w], w))
        for word, others in neighbors.items()
        if others
    }
    forms = {
        word: other for word, other in best.items() if counts[other] >= 2 * counts[word]
    }

    def build_row(word: str) -> dict:
        root = word
        while root in forms:
            root = forms[root]
        stats = {
            "n": counts[word],
            "n_near": len(neighbors[word]),
            "form_n": counts.get(forms.get(word)),
        }
        return {"word": word, "form": forms.get(word), "root": root, **stats}

    return list(map(build_row, counts))


def spelling_variants(corpus: Corpus) -> list[dict]:
    counts = Counter(
        word
        for text in corpus.values()
        for word in re.findall("[a-zÀ-ÿ]{5,}", ascii_lower(text))
    )
    return spelling_groups(
        {word: count for word, count in counts.items() if count >= 3}
    )


def phrase_counts(texts: list[str | None], max_words: int = 4) -> Counter:
    counts = Counter()
    for text in texts:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            for n in range(1, max_words + 1):
                counts.update(
                    tuple(words[i : i + n]) for i in range(len(words) - n + 1)
                )
    return counts


def collocations(
    lang: str, texts: list[str | None], min_count: int = 30, top_n: int = 2000
) -> list[dict]:
    counts, rows = phrase_counts(texts), []
    total = sum(count for phrase, count in counts.items() if len(phrase) == 1)
    frequent = {
        " ".join(phrase): phrase
        for phrase, count in counts.items()
        if len(phrase) > 1 and count >= min_count
    }
    for text, phrase in frequent.items():
        outer_counts = [
            counts[p]
            for outer, p in frequent.items()
            if outer != text and f" {text} " in f" {outer} "
        ]
        if 100 * max(outer_counts, default=0) < 80 * counts[phrase]:
            split_counts = [
                (counts[phrase[:i]], counts[phrase[i:]]) for i in range(1, len(phrase))
            ]
            scores = [2_000_000 * counts[phrase] // sum(pair) for pair in split_counts]
            left, right = split_counts[scores.index(min(scores))]
            rows.append(
                {
                    "phrase": text,
                    "a": counts[phrase],
                    "l": left,
                    "r": right,
                    "n": total,
                    "score": min(scores),
                }
            )
    rows.sort(key=lambda row: (-row["score"], -row["a"], row["phrase"].encode()))
    return [
        {"lang": lang, "rank": rank, **row} for rank, row in enumerate(rows[:top_n], 1)
    ]


def importance_weights(
    corpus: Corpus, target_ids: list[int], num_buckets: int = 2**16
) -> dict[int, float]:
    def hash_bigram(first: int, second: int) -> int:
        # Constants from the SplitMix64 generator.
        value = ((2 * 0x9E3779B97F4A7C15 + first) * 0x9E3779B97F4A7C15 + second) % 2**64
        value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
        return value ^ value >> 31

    def featurize(text: str | None) -> list[int]:
        tokens = re.findall(
            rb"[0-9A-Za-z\x80-\xff]+|[^\x00-\x200-9A-Za-z\x80-\xff]+",
            (text or "").encode(),
        )
        hashes = [
            1 if token == prev else xxhash.xxh3_64_intdigest(token)
            for prev, token in pairwise([b"", *tokens])
        ]
        return [
            value % num_buckets
            for value in (*hashes, *map(hash_bigram, hashes, hashes[1:]))
        ]

    raw, target = (
        Counter(b for doc_id in ids for b in featurize(corpus[doc_id]))
        for ids in (corpus, target_ids)
    )
    target_fraction = target.total() / raw.total()

    def log_ratio(bucket: int) -> float:
        expected = raw[bucket] * target_fraction
        residual = target[bucket] - expected
        return math.log1p(
            math.copysign(max(abs(residual) - 2 * expected**0.5, 0), residual)
            / (expected + 20)
        )

    return {
        doc_id: sum(map(log_ratio, featurize(text))) for doc_id, text in corpus.items()
    }


def languages(training: dict[str, str], corpus: Corpus) -> list[tuple[int, str, float]]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\W\d_]+", (text or "").lower())

    def featurize(word: str, n: int) -> list[str]:
        padded = f" {word} " if n > 1 else word
        return [padded[i : i + n] for i in range(len(padded) - n + 1)] if n else [word]

    @cache
    def count_features(lang: str, n: int) -> Counter:
        return Counter(
            feature
            for word in tokenize(training[lang])
            for feature in featurize(word, n)
        )

    def score_word(word: str, lang: str) -> float:
        for n in (0, 5, 4, 3, 2, 1):
            if known := [
                f
                for f in featurize(word, n)
                if any(f in count_features(other, n) for other in training)
            ]:
                counts = count_features(lang, n)
                return fmean(
                    math.log10(1 + 1e7 * counts[feature] / counts.total())
                    for feature in known
                )
        return 0.0

    def predict(words: list[str]) -> tuple[str, float]:
        scores = {
            lang: sum(score_word(word, lang) for word in words) / len(words) ** 0.5
            for lang in training
        }
        return max(scores, key=scores.get), 10 ** max(scores.values()) / sum(
            10**score for score in scores.values()
        )

    words_by_doc = {doc_id: tokenize(text) for doc_id, text in corpus.items()}
    return [
        (doc_id, *(predict(words) if words else ("und", 0.0)))
        for doc_id, words in words_by_doc.items()
    ]
