"""Quality-based document selection using importance resampling on hashed n-grams.

Follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Two bag-of-n-grams models,
fitted on the target text and on the raw corpus, give each document a log-likelihood ratio. Adding Gumbel noise and
taking the top k samples documents without replacement, in proportion to their importance weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, log

from flightlake.llm import arrays
from flightlake.llm.corpus import (
    select_document_texts,
    stage_lookup_table,
    uniform_hash,
)
from flightlake.llm.tasks import Columns, map_blocks, map_partitions, iter_text_blocks
from flightlake.operators.staging import materialize, materialize_with_metrics

_SPACE, _WORD, _SYMBOL = range(3)
_BYTE_CLASSES = np.array(
    [
        (
            _WORD
            if value > 127 or chr(value).isalnum()
            else _SPACE if value <= 32 else _SYMBOL
        )
        for value in range(256)
    ],
    np.uint8,
)
_REPEAT_TOKEN_HASH = np.uint64(1)
# Each hash bucket's target count is shrunk by up to this many standard deviations towards the raw model's expected
# count. Both are then smoothed with the prior count, so buckets with little evidence get a log weight near zero.
_NOISE_STD_DEVS = 2.0
_PRIOR_COUNT = 20.0
_MAX_SORT_ROWS = 10_000
_QUANTILE_ERROR = 0.001


def select_quality_documents(
    docs: DataFrame,
    labels: DataFrame,
    size: int | None = None,
    num_buckets: int = 2**16,
    max_labels: int = 500_000,
    seed: int = 0,
) -> DataFrame:
    """Sample ``size`` documents, favoring those similar to the ones with ``quality`` 1 in ``labels``.

    The target model is fitted on a sample of up to about ``max_labels`` labelled documents, and the raw model on all
    documents. ``size`` defaults to the number of documents above the weight threshold that best separates positive
    from negative labels, or to all documents if either class is missing. Labels with a null id or quality are
    ignored, and conflicting labels resolve to negative.

    Returns ``doc_id``, ``n_features``, ``log_weight``, the perturbed ``key`` and ``kept`` for every document. A null
    or empty text has no features and gets the neutral log weight 0. Identical texts have equal weights but independent
    noise. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    sampled_labels = _sample_labels(labels, max_labels)
    weights = materialize(
        compute_importance_weights(docs, sampled_labels.filter("good"), num_buckets)
    )
    return gumbel_top_k(
        weights,
        _estimate_selection_size(weights, sampled_labels) if size is None else size,
        seed,
    )


def compute_importance_weights(
    docs: DataFrame, targets: DataFrame, num_buckets: int = 2**16
) -> DataFrame:
    """Return ``doc_id``, ``n_features`` and ``log_weight`` per document. ``targets`` must be unique on ``doc_id``."""
    texts = select_document_texts(docs)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(2 * num_buckets, np.int64)
        for block in iter_text_blocks(batches):
            row_indices, features = _hash_ngrams(block["text"], num_buckets)
            is_target = block["is_target"].is_valid().to_numpy(zero_copy_only=False)
            counts += np.bincount(
                features + num_buckets * is_target[row_indices],
                minlength=2 * num_buckets,
            )
        non_target_counts, target_counts = counts.reshape(2, num_buckets)
        used_buckets = np.flatnonzero(non_target_counts + target_counts)
        yield {
            "slot": used_buckets,
            "raw": (non_target_counts + target_counts)[used_buckets],
            "target": target_counts[used_buckets],
        }

    flagged_texts = texts.join(
        stage_lookup_table(targets.select("doc_id", lit(True).alias("is_target"))),
        "doc_id",
        "left",
    )
    bucket_counts = (
        map_partitions(
            flagged_texts, count_features, "slot long, raw long, target long"
        )
        .groupBy("slot")
        .sum("raw", "target")
    )
    used_buckets, raw_counts, target_counts = (
        column.to_numpy() for column in bucket_counts.toArrow().columns
    )
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios = np.zeros(num_buckets)
    noise_margin = _NOISE_STD_DEVS * np.sqrt(expected_counts)
    excess = target_counts - np.clip(
        target_counts, expected_counts - noise_margin, expected_counts + noise_margin
    )
    log_ratios[used_buckets] = np.log1p(excess / (expected_counts + _PRIOR_COUNT))
    broadcast_log_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_block_weights(block: pa.RecordBatch) -> Columns:
        row_indices, features = _hash_ngrams(block["text"], num_buckets)
        return {
            "doc_id": block["doc_id"],
            "n_features": np.bincount(row_indices, minlength=len(block)),
            "log_weight": np.bincount(
                row_indices, broadcast_log_ratios.value[features], len(block)
            ),
        }

    return map_blocks(
        texts, compute_block_weights, "doc_id long, n_features long, log_weight double"
    )


def gumbel_top_k(weights: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Add ``key`` (``log_weight`` plus Gumbel noise) and ``kept`` (true for the ``size`` largest keys).

    The cutoff is found by narrowing the key range with approximate quantiles, which avoids a global sort.
    """
    keyed = weights.withColumn(
        "key", col("log_weight") - log(-log(uniform_hash("doc_id", lit(seed))))
    )
    candidates, count = keyed, keyed.count()
    if not 0 < size < count:
        return keyed.withColumn("kept", lit(size > 0))
    while count > _MAX_SORT_ROWS:
        probabilities = np.clip(
            1 - size / count + np.array([-3, 3]) * _QUANTILE_ERROR, 0, 1
        )
        low, high = candidates.approxQuantile(
            "key", probabilities.tolist(), _QUANTILE_ERROR
        )
        is_in_range = col("key").between(low, high)
        num_above, num_in_range = candidates.agg(
            count_if(col("key") > high), count_if(is_in_range)
        ).first()
        if num_in_range == count:
            break
        candidates = candidates.filter(is_in_range)
        size = size - num_above
        count = num_in_range
    top_k = candidates.orderBy(desc("key"), "doc_id").limit(size)
    cutoff = top_k.orderBy("key", desc("doc_id")).first()
    wins_tiebreak = (col("key") == cutoff.key) & (col("doc_id") <= cutoff.doc_id)
    return keyed.withColumn("kept", (col("key") > cutoff.key) | wins_tiebreak)


def _hash_ngrams(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of each unigram and bigram.

    Tokens are runs of letters and digits, or runs of symbols. A token equal to the previous one is replaced by a
    sentinel hash, so consecutive repetition maps to the same feature regardless of the word.
    """
    data, text_offsets = arrays.strings_to_buffers(texts)
    byte_classes = _BYTE_CLASSES[data]
    is_boundary = np.append(arrays.group_start_mask(byte_classes), True)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = byte_classes[boundaries[:-1]] != _SPACE
    token_hashes = arrays.hash_strings(
        arrays.strings_from_buffers(data, boundaries).filter(is_token)
    )
    row_indices = arrays.lengths_to_segment_ids(
        np.diff(np.searchsorted(boundaries[:-1][is_token], text_offsets))
    )
    token_hashes[~arrays.group_start_mask(token_hashes, row_indices)] = (
        _REPEAT_TOKEN_HASH
    )
    is_same_row = row_indices[1:] == row_indices[:-1]
    ngram_hashes = np.concatenate(
        [token_hashes, arrays.window_hashes(token_hashes, 2)[is_same_row]]
    )
    return np.concatenate([row_indices, row_indices[1:][is_same_row]]), (
        ngram_hashes % np.uint64(num_buckets)
    ).astype(np.int64)


def _sample_labels(labels: DataFrame, max_labels: int) -> DataFrame:
    valid_labels = labels.select(
        col("doc_id").cast("long"), (col("quality").cast("int") == 1).alias("good")
    ).dropna()
    unique_labels, metrics = materialize_with_metrics(
        valid_labels.groupBy("doc_id").agg(F.min("good").alias("good")),
        rows=F.count("*"),
    )
    return unique_labels.filter(uniform_hash("doc_id") * metrics["rows"] < max_labels)


def _estimate_selection_size(weights: DataFrame, labels: DataFrame) -> int:
    """Count the documents above the weight threshold that minimizes classification errors on the labelled ones."""
    labelled = (
        weights.join(labels, "doc_id")
        .select("log_weight", "good")
        .toArrow()
        .sort_by("log_weight")
    )
    log_weights, is_positive = (column.to_numpy() for column in labelled.columns)
    if is_positive.all() or not is_positive.any():
        return weights.count()
    split_indices = np.flatnonzero(arrays.group_start_mask(log_weights))
    best_split = split_indices[
        np.argmin(
            arrays.lengths_to_offsets(np.where(is_positive, 1, -1))[split_indices]
        )
    ]
    return weights.filter(
        col("log_weight")
        > (
            log_weights[best_split - 1 : best_split + 1].mean()
            if best_split
            else -np.inf
        )
    ).count()
