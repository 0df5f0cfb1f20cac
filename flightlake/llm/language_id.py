"""Word-based language identification, with backoff to progressively shorter character n-grams for unknown words.

Follows Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification" (2016).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, desc, get, lit

from flightlake.llm import arrays
from flightlake.llm.corpus import select_document_texts, uniform_hash
from flightlake.llm.tasks import Columns, map_blocks
from flightlake.operators.staging import materialize_with_metrics

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# Each entry takes up to 24 bytes in the broadcast model.
MAX_ENTRIES = 20_000_000

# Additive smoothing: the frequency assigned to a feature unseen in a language, also added to observed frequencies.
_UNSEEN_FREQUENCY = 1e-7
_WHOLE_WORD_SIZE = 0


@dataclass(frozen=True)
class LanguageModel:
    """Sparse mapping from feature hashes to per-language gains.

    A gain is a feature's log10 frequency in a language minus that of an unseen feature. ``languages`` is sorted by
    training document count, descending. Entries use a CSR layout: those of feature ``i`` range from ``bounds[i]`` to
    ``bounds[i + 1]``.
    """

    languages: list[str]
    longest_ngram: int
    features: pd.Index
    bounds: np.ndarray
    entry_languages: np.ndarray
    entry_gains: np.ndarray

    def word_gains(self, words: pa.Array) -> np.ndarray:
        """Return a word-by-language matrix of gains.

        Out-of-vocabulary words back off to the mean gain of their longest known n-grams.
        """
        num_languages = len(self.languages)
        gains = np.zeros((len(words), num_languages), np.float32)
        unknown_indices = np.arange(len(words))
        for size in (_WHOLE_WORD_SIZE, *range(self.longest_ngram, 0, -1)):
            word_indices, hashes = _extract_features(words.take(unknown_indices), size)
            feature_indices = self.features.get_indexer(hashes)
            word_indices = word_indices[feature_indices >= 0]
            feature_indices = feature_indices[feature_indices >= 0]
            match_counts = np.bincount(word_indices, minlength=len(unknown_indices))
            entry_counts = (
                self.bounds[feature_indices + 1] - self.bounds[feature_indices]
            )
            entry_indices = arrays.ranges(self.bounds[feature_indices], entry_counts)
            word_indices = np.repeat(word_indices, entry_counts)
            contributions = (
                self.entry_gains[entry_indices] / match_counts[word_indices]
            ).astype(np.float32)
            np.add.at(
                gains.ravel(),
                unknown_indices[word_indices] * num_languages
                + self.entry_languages[entry_indices],
                contributions,
            )
            unknown_indices = unknown_indices[match_counts == 0]
        return gains


def train_language_model(
    docs: DataFrame, docs_per_language: int = 5000, longest_ngram: int = 5
) -> LanguageModel:
    """Train a model on the full ``text`` of up to about ``docs_per_language`` documents per ``lang``.

    The model keeps every word and n-gram of the sampled documents. Raises ``ValueError`` if that makes it too large to
    broadcast. Documents with a null language are ignored.
    """
    labelled = select_document_texts(docs, lang=col("lang").cast("string")).where(
        col("lang").isNotNull()
    )
    sizes = (
        labelled.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has over {MAX_LANGUAGES} values, which cannot all be languages."
        )
    languages = [row.lang for row in sizes]
    language_index = (
        array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    )
    indexed = labelled.withColumn("language", language_index)
    language_doc_count = get(
        lit([row["count"] for row in sizes]).cast("array<long>"),
        col("language").cast("int"),
    )
    sample = indexed.where(
        uniform_hash("doc_id") * language_doc_count < docs_per_language
    ).select("language", "text")

    word_counts = map_blocks(
        sample, _count_words, "language int, text string, count long"
    )
    word_counts = word_counts.groupBy("language", "text").agg(
        F.sum("count").alias("count")
    )
    count_features = partial(_count_features, longest_ngram=longest_ngram)
    feature_counts = map_blocks(
        word_counts, count_features, "language int, size int, feature long, count long"
    )
    feature_counts = feature_counts.groupBy("language", "size", "feature").agg(
        F.sum("count").alias("count")
    )
    feature_counts, metrics = materialize_with_metrics(
        feature_counts, entries=count("*")
    )
    if metrics["entries"] > MAX_ENTRIES:
        raise ValueError(
            f"A model of {metrics['entries']} entries is too large to broadcast; lower docs_per_language."
        )

    entries = feature_counts.toArrow().sort_by(
        [("feature", "ascending"), ("language", "ascending")]
    )
    entry_languages, sizes, features, counts = (
        column.to_numpy() for column in entries.columns
    )
    group_ids = entry_languages * (longest_ngram + 1) + sizes
    gains = np.log10(
        1 + counts / np.bincount(group_ids, counts)[group_ids] / _UNSEEN_FREQUENCY
    ).astype(np.float32)
    feature_starts = np.flatnonzero(arrays.group_start_mask(features))
    bounds = np.append(feature_starts, len(features))
    return LanguageModel(
        languages,
        longest_ngram,
        pd.Index(features[feature_starts]),
        bounds,
        entry_languages,
        gains,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language from its text alone.

    Returns ``doc_id``, ``lang_pred`` and a confidence ``score`` from 0 to 1. The prediction is the language with the
    highest total gain over all words, with ties going to the one with more training documents. A text that is null or
    has no letters gets ``und`` with score 0, as does every text if the model has no languages. Rows with a null id
    are dropped, and the rest are deduplicated by id.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "doc_id long, lang_pred string, score double"
    return map_blocks(
        select_document_texts(docs),
        lambda block: _identify_block_languages(block, broadcast_model.value),
        schema,
    )


def _extract_letter_words(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased runs of letters and combining marks, and the index of each run's source token."""
    parts = pc.split_pattern_regex(pc.utf8_lower(tokens), r"[^\pL\pM]+")
    words = parts.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), pc.list_parent_indices(parts).to_numpy()[is_word]


def _extract_features(words: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of each feature: a whole word or a character n-gram, depending on ``size``.

    For n-grams longer than one character, words are padded with a space on each side.
    """
    if size == _WHOLE_WORD_SIZE:
        return np.arange(len(words)), arrays.hash_strings(words).view(np.int64)
    empty, space = pa.array(["", " "], words.type)
    padded = (
        pc.binary_join_element_wise(empty, words, empty, space) if size > 1 else words
    )
    code_points = arrays.code_points(padded)
    starts, word_indices = arrays.window_starts(pc.utf8_length(padded).to_numpy(), size)
    return word_indices, arrays.window_hashes(code_points.astype(np.uint64), size)[
        starts
    ].view(np.int64)


def _count_words(block: pa.RecordBatch) -> Columns:
    tokens, counts = arrays.split_words(block["text"])
    occurrences = pa.table(
        {"language": np.repeat(block["language"].to_numpy(), counts), "token": tokens}
    )
    token_counts = occurrences.group_by(
        ["language", "token"], use_threads=False
    ).aggregate([([], "count_all")])
    words, token_indices = _extract_letter_words(token_counts["token"].combine_chunks())
    languages = token_counts["language"].to_numpy()
    counts = token_counts["count_all"].to_numpy()
    return {
        "language": languages[token_indices],
        "text": words,
        "count": counts[token_indices],
    }


def _count_features(block: pa.RecordBatch, longest_ngram: int) -> Columns:
    tables = []
    for size in range(longest_ngram + 1):
        word_indices, hashes = _extract_features(block["text"], size)
        table = pa.table(block.select(["language", "count"]).take(word_indices))
        tables.append(
            table.append_column(
                "size", [np.full(len(word_indices), size)]
            ).append_column("feature", [hashes])
        )
    group_keys = ["language", "size", "feature"]
    feature_counts = (
        pa.concat_tables(tables)
        .group_by(group_keys, use_threads=False)
        .aggregate([("count", "sum")])
    )
    return {
        name.removesuffix("_sum"): feature_counts[name].combine_chunks()
        for name in feature_counts.column_names
    }


def _identify_block_languages(block: pa.RecordBatch, model: LanguageModel) -> Columns:
    if not model.languages:
        return {
            "doc_id": block["doc_id"],
            "lang_pred": [UNDETERMINED] * len(block),
            "score": np.zeros(len(block)),
        }
    tokens, counts = arrays.split_words(block["text"])
    tokens = tokens.dictionary_encode()
    words, token_indices = _extract_letter_words(tokens.dictionary)
    words = words.dictionary_encode()
    # With dictionary encoding, each distinct token is split and each distinct word is scored only once per block.
    token_codes = tokens.indices.to_numpy()
    words_per_token = np.bincount(token_indices, minlength=len(tokens.dictionary))
    word_indices = arrays.ranges(
        arrays.lengths_to_offsets(words_per_token)[token_codes],
        words_per_token[token_codes],
    )
    word_codes = words.indices.to_numpy()[word_indices]
    row_indices = np.repeat(
        arrays.lengths_to_segment_ids(counts), words_per_token[token_codes]
    )
    total_gains = np.stack(
        [
            np.bincount(row_indices, gains[word_codes], len(block))
            for gains in model.word_gains(words.dictionary).T
        ]
    )

    # Words within a text are highly correlated, so confidence grows only with the square root of the word count.
    logits = (total_gains - total_gains.max(axis=0)) / np.sqrt(
        np.maximum(np.bincount(row_indices, minlength=len(block)), 1)
    )
    has_letter = pc.match_substring_regex(block["text"], r"\pL").to_numpy(
        zero_copy_only=False
    )
    return {
        "doc_id": block["doc_id"],
        "lang_pred": np.where(
            has_letter,
            np.array(model.languages, object)[total_gains.argmax(axis=0)],
            UNDETERMINED,
        ),
        "score": has_letter / np.power(10, logits).sum(axis=0),
    }
