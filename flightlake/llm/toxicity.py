"""Toxicity scoring with a bidirectional gated recurrent network over overlapping word windows.

Each word is represented by a learned word embedding and the sum of its character n-gram embeddings, so inflected and
misspelt words resemble those seen in training. Attention pools a window's hidden states into one logit, and a
document's score is the maximum over its windows. Labels are per document, so training also uses only each document's
highest-scoring window.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, when, xxhash64

from flightlake.llm import arrays, recurrent
from flightlake.llm.corpus import (
    select_document_texts,
    repartition_per_core,
    stage_lookup_table,
    uniform_hash,
)
from flightlake.llm.tasks import Columns, map_blocks, iter_text_blocks
from flightlake.operators.staging import materialize_with_metrics

# Windows overlap by eight words, so any nine consecutive words fall within a single window.
WINDOW_WORDS, STRIDE_WORDS = 32, 24
NGRAM_SIZES = (3, 5, 7)

_EMBEDDING_DIM = 8
_HIDDEN_UNITS = 8
_WINDOWS_PER_BATCH = 512
_DOCUMENTS_PER_STEP = 32
_NETWORK_RATE, _VECTOR_RATE = 0.005, 0.15
_MIN_GRADIENT_NORM = 0.01
_WORD_DROPOUT_RATE = 0.25
_MIN_FEATURE_COUNT = 4
_INIT_SCALE = 3.0
_SAMPLE_BLOCK_BYTES = 2**18
# Fixed per-document cost against the sample budget, so the number of empty texts is also bounded.
_DOCUMENT_OVERHEAD_BYTES = 128


class _WordFeatures(NamedTuple):
    """Embedding indices for a batch of words: one per word in ``own``, and ``ngrams`` delimited by ``bounds``."""

    own: np.ndarray
    ngrams: np.ndarray
    bounds: np.ndarray
    scales: np.ndarray

    def take(self, indices: np.ndarray) -> _WordFeatures:
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        ngrams = self.ngrams[arrays.ranges(self.bounds[indices], sizes)]
        return _WordFeatures(
            self.own[indices],
            ngrams,
            arrays.lengths_to_offsets(sizes),
            self.scales[indices],
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Network weights and one embedding per hash in ``features``, plus a final zero row for unknown features."""

    network: recurrent.Weights
    features: pd.Index
    vectors: np.ndarray

    def spell(self, words: pa.Array) -> _WordFeatures:
        word_ids, hashes = _hash_char_ngrams(words)
        ngram_rows = self.features.get_indexer(hashes)
        scales = (
            np.maximum(np.bincount(word_ids, minlength=len(words)), 1).astype(
                np.float32
            )
            ** -0.5
        )
        word_ids = word_ids[ngram_rows >= 0]
        ngram_rows = ngram_rows[ngram_rows >= 0].astype(np.int32)
        offsets = arrays.lengths_to_offsets(np.bincount(word_ids, minlength=len(words)))
        word_rows = self.features.get_indexer(arrays.hash_strings(words))
        return _WordFeatures(
            word_rows, ngram_rows[np.argsort(word_ids, kind="stable")], offsets, scales
        )

    def inputs(self, word_features: _WordFeatures) -> np.ndarray:
        """Return each word's concatenated word and n-gram embeddings, plus a final zero row for padding."""
        inputs = np.zeros((len(word_features.own) + 1, 2 * _EMBEDDING_DIM), np.float32)
        inputs[:-1, :_EMBEDDING_DIM] = self.vectors[word_features.own]
        with_ngrams = np.flatnonzero(np.diff(word_features.bounds))
        sums = np.add.reduceat(
            self.vectors.take(word_features.ngrams, axis=0),
            word_features.bounds[with_ngrams],
        )
        inputs[with_ngrams, _EMBEDDING_DIM:] = (
            sums * word_features.scales[with_ngrams, None]
        )
        return inputs

    def worst_windows(
        self, inputs: np.ndarray, windows: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and logit of each text's first highest-scoring window, given its window ``counts``."""
        batches = np.split(
            windows, range(_WINDOWS_PER_BATCH, len(windows), _WINDOWS_PER_BATCH)
        )
        logits = np.concatenate(
            [
                recurrent.forward(self.network, inputs.take(batch.T, axis=0))[0]
                for batch in batches
            ]
        )
        top_indices = np.lexsort((-logits, arrays.lengths_to_segment_ids(counts)))[
            arrays.lengths_to_offsets(counts)[:-1]
        ]
        return top_indices, logits[top_indices]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    bytes_per_class: int = 8 * 2**20,
    steps: int = 200,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on the full texts of a sample of the documents that ``labels`` marks as ``toxic`` 1 or 0.

    The sample is capped at about ``bytes_per_class`` of text per class, which also bounds the model size. Identical
    texts are deduplicated and treated as toxic if any of their labels is toxic. Null labels and labels for unknown
    documents are ignored. If either class is missing, every text gets the same score: 0.99 if all labels are toxic,
    otherwise 0.01.
    """
    sample = (
        sample_labelled_texts(docs, labels, bytes_per_class).toArrow().sort_by("text")
    )
    return fit(sample["text"].combine_chunks(), sample["toxic"].to_numpy(), steps, seed)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Score every window of every document, using only its text.

    Returns ``doc_id``, ``score`` (the highest window score, from 0 to 1), ``predicted`` (1 if the score is at least
    ``threshold``, else 0), ``n_windows`` and ``worst_word`` (the word offset of the highest-scoring window, taking the
    earliest on ties). A null or empty text counts as one empty window. Rows with a null id are dropped, and duplicate
    ids are counted once. The network runs in single precision, so scores are reproducible to about six digits.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    schema = "doc_id long, score double, n_windows long, worst_word long"
    scored_df = map_blocks(
        select_document_texts(docs),
        lambda block: score_block(block, model_bc.value),
        schema,
    )
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select("doc_id", "score", predicted, "n_windows", "worst_word")


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, bytes_per_class: int
) -> DataFrame:
    """Sample distinct ``text`` and ``toxic`` rows by content hash, without shuffling the text column."""
    texts = select_document_texts(docs)
    toxic = col("toxic")
    labels_df = labels.select(
        col("doc_id").cast("long"), (toxic.cast("int") > 0).alias("toxic")
    ).dropna()
    digests_df = texts.select(
        "doc_id", xxhash64("text").alias("digest"), octet_length("text").alias("bytes")
    )
    labelled_df = digests_df.join(
        labels_df.groupBy("doc_id").agg(F.max(toxic).alias("toxic")), "doc_id"
    )
    deduped_df = labelled_df.groupBy("digest", "bytes").agg(
        F.min("doc_id").alias("doc_id"), F.max(toxic).alias("toxic")
    )
    doc_bytes = col("bytes").cast("long") + _DOCUMENT_OVERHEAD_BYTES
    deduped_df, totals = materialize_with_metrics(
        repartition_per_core(deduped_df),
        toxic=F.sum(when(toxic, doc_bytes)),
        clean=F.sum(when(~toxic, doc_bytes)),
    )
    class_bytes = when(toxic, totals["toxic"] or 0).otherwise(totals["clean"] or 0)
    sampled_df = deduped_df.where(
        uniform_hash("digest") * class_bytes < bytes_per_class
    ).select("doc_id", "toxic")
    return texts.join(stage_lookup_table(sampled_df), "doc_id").select("text", "toxic")


def score_block(block: pa.RecordBatch, model: ToxicityModel) -> Columns:
    words, word_ids, lengths = _tokenize(block["text"])
    windows, counts = _split_into_windows(word_ids, lengths)
    top_indices, logits = model.worst_windows(
        model.inputs(model.spell(words)), windows, counts
    )
    return {
        "doc_id": block["doc_id"],
        "score": recurrent.sigmoid(logits.astype(float)),
        "n_windows": counts,
        "worst_word": (top_indices - arrays.lengths_to_offsets(counts)[:-1])
        * STRIDE_WORDS,
    }


def fit(texts: pa.Array, toxic: np.ndarray, steps: int, seed: int) -> ToxicityModel:
    """Train on class-balanced mini-batches with a learning rate that decays linearly to zero."""
    rng = np.random.default_rng(seed)
    network = recurrent.init_weights(2 * _EMBEDDING_DIM, _HIDDEN_UNITS, rng)
    if toxic.all() or not toxic.any():
        network["output_bias"][:] = math.log(99) * (1 if toxic.any() else -1)
        return ToxicityModel(
            network, pd.Index([], np.uint64), np.zeros((1, _EMBEDDING_DIM), np.float32)
        )

    words, word_ids, lengths = _tokenize_sample(texts)
    model = _init_model(
        network, words, _class_counts(word_ids, lengths, toxic, len(words))
    )
    features = _featurize_sample(model, words)
    offsets = arrays.lengths_to_offsets(lengths)
    optimiser = recurrent.Adam(network)
    class_rows = (
        rng.permutation(np.flatnonzero(toxic == label)) for label in (False, True)
    )
    for step, batch in enumerate(
        np.hstack(
            [np.resize(rows, (steps, _DOCUMENTS_PER_STEP // 2)) for rows in class_rows]
        )
    ):
        batch, sample_weights = np.unique(batch, return_counts=True)
        batch_word_ids, batch_vocab = pd.factorize(
            word_ids[arrays.ranges(offsets[batch], lengths[batch])]
        )
        batch_features = features.take(batch_vocab)
        inputs, (windows, counts) = model.inputs(batch_features), _split_into_windows(
            batch_word_ids, lengths[batch]
        )
        top_windows = windows[model.worst_windows(inputs, windows, counts)[0]].T

        # Word dropout: mask some word embeddings so the network learns to score unknown words from their n-grams.
        mask = np.ones((*top_windows.shape, 2 * _EMBEDDING_DIM), np.float32)
        mask[rng.random(top_windows.shape) < _WORD_DROPOUT_RATE, :_EMBEDDING_DIM] = 0
        logits, backward = recurrent.forward(network, inputs[top_windows] * mask)
        logit_grads = (
            (recurrent.sigmoid(logits) - toxic[batch])
            * sample_weights
            / sample_weights.sum()
        )
        weight_grads, input_grads = backward(logit_grads.astype(np.float32))
        lr_scale = 1 - step / steps
        is_word = top_windows >= 0
        optimiser.step(weight_grads, _NETWORK_RATE * lr_scale)
        _update_embeddings(
            model.vectors,
            batch_features.take(top_windows[is_word]),
            (input_grads * mask)[is_word],
            _VECTOR_RATE * lr_scale,
        )
    return model


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into lower-case alphanumeric words, returning the vocabulary, word ids and word count per text."""
    tokens, counts = arrays.split_words(texts)
    tokens = tokens.dictionary_encode()
    parts = pc.split_pattern_regex(pc.utf8_lower(tokens.dictionary), r"[^\pL\pM\pN]+")
    is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
    words = parts.flatten().filter(is_word).dictionary_encode()
    sizes = np.bincount(
        pc.list_parent_indices(parts).to_numpy()[is_word], minlength=len(parts)
    )
    token_ids = tokens.indices.to_numpy()
    word_ids = words.indices.to_numpy()[
        arrays.ranges(arrays.lengths_to_offsets(sizes)[token_ids], sizes[token_ids])
    ]
    return (
        words.dictionary,
        word_ids,
        np.diff(
            arrays.lengths_to_offsets(sizes[token_ids])[
                arrays.lengths_to_offsets(counts)
            ]
        ),
    )


def _tokenize_sample(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Run :func:`_tokenize` block by block to reduce peak memory, then merge the vocabularies."""
    vocabs, word_ids, lengths = zip(
        *(_tokenize(block["text"]) for block in _split_sample_blocks(texts))
    )
    merged = pa.concat_arrays(vocabs).dictionary_encode()
    id_maps = np.split(
        merged.indices.to_numpy(), np.cumsum([len(vocab) for vocab in vocabs])[:-1]
    )
    word_ids = np.concatenate(
        [id_map[block_ids] for id_map, block_ids in zip(id_maps, word_ids)]
    )
    return merged.dictionary, word_ids, np.concatenate(lengths)


def _split_sample_blocks(
    strings: pa.Array, **extra_columns: np.ndarray
) -> list[pa.RecordBatch]:
    batch = pa.record_batch({"text": strings, **extra_columns})
    return list(iter_text_blocks([batch], _SAMPLE_BLOCK_BYTES)) or [batch]


def _split_into_windows(
    word_ids: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of word ids per window, padded with -1 at the end of a text, and the window count per text."""
    counts = -(-np.maximum(lengths - WINDOW_WORDS, 0) // STRIDE_WORDS) + 1
    text_ids = arrays.lengths_to_segment_ids(counts)
    offsets = arrays.lengths_to_offsets(lengths)
    positions = (offsets[text_ids] + arrays.ranges(0, counts) * STRIDE_WORDS)[
        :, None
    ] + np.arange(WINDOW_WORDS)
    return (
        np.append(word_ids, -1)[
            np.where(positions < offsets[text_ids + 1, None], positions, -1)
        ],
        counts,
    )


def _hash_char_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of every character n-gram, padding each word with a space on both sides."""
    empty, space = pa.array(["", " "], words.type)
    padded = pc.binary_join_element_wise(empty, words, empty, space)
    code_points = arrays.code_points(padded).astype(np.uint64)
    lengths = pc.utf8_length(padded).to_numpy()
    starts_by_size, word_ids = zip(
        *(arrays.window_starts(lengths, size) for size in NGRAM_SIZES)
    )
    hashes = [
        arrays.window_hashes(code_points, size)[starts]
        for size, starts in zip(NGRAM_SIZES, starts_by_size)
    ]
    return np.concatenate(word_ids), np.concatenate(hashes)


def _class_counts(
    word_ids: np.ndarray, lengths: np.ndarray, toxic: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Return each word's document frequency in the clean (row 0) and toxic (row 1) classes."""
    counts = np.zeros((2, vocab_size))
    for text_word_ids, is_toxic in zip(
        np.split(word_ids, np.cumsum(lengths)[:-1]), toxic
    ):
        counts[int(is_toxic), text_word_ids] += 1
    return counts


def _init_model(
    network: recurrent.Weights, words: pa.Array, counts: np.ndarray
) -> ToxicityModel:
    """Initialise a model with the words and n-grams that recur in toxic texts, given their :func:`_class_counts`.

    Embeddings start at zero, except for one dimension that holds the feature's scaled toxic-to-clean log ratio. With
    random initialisation and few labels, the network tends to memorise the toxic texts instead of generalising.
    """
    feature_counts = pd.DataFrame()
    for block in _split_sample_blocks(words, clean=counts[0], toxic=counts[1]):
        word_ids, hashes = _hash_char_ngrams(block["text"])
        word_counts = block.drop_columns("text").to_pandas()
        frames = [
            word_counts.set_axis(arrays.hash_strings(block["text"])),
            word_counts.iloc[word_ids].set_axis(hashes),
        ]
        feature_counts = (
            pd.concat([*frames, feature_counts] if len(feature_counts) else frames)
            .groupby(level=0, sort=False)
            .sum()
        )
    feature_counts = feature_counts[feature_counts.toxic >= _MIN_FEATURE_COUNT]
    observed = feature_counts.toxic
    expected = (
        (feature_counts.clean + 1) * (counts[1].sum() + 1) / (counts[0].sum() + 1)
    )
    embeddings = np.zeros((len(feature_counts) + 1, _EMBEDDING_DIM), np.float32)
    # Shrink the observed and expected counts towards each other by one standard error each.
    embeddings[:-1, 0] = _INIT_SCALE * np.log(
        (observed - observed**0.5 + 1) / (expected + expected**0.5 + 1)
    ).clip(lower=0)
    return ToxicityModel(network, feature_counts.index, embeddings)


def _featurize_sample(model: ToxicityModel, words: pa.Array) -> _WordFeatures:
    word_rows, ngram_rows, offsets, scales = zip(
        *(model.spell(block["text"]) for block in _split_sample_blocks(words))
    )
    sizes = np.concatenate([np.diff(block_offsets) for block_offsets in offsets])
    return _WordFeatures(
        np.concatenate(word_rows),
        np.concatenate(ngram_rows),
        arrays.lengths_to_offsets(sizes),
        np.concatenate(scales),
    )


def _update_embeddings(
    embeddings: np.ndarray,
    features: _WordFeatures,
    gradients: np.ndarray,
    length: float,
) -> None:
    """Apply a normalised gradient descent step, in place, to the embeddings that the inputs were built from.

    The step norm is about ``length`` even when the gradients are small, as they are while most embeddings are zero.
    """
    updates = (
        gradients * length / (np.sqrt(np.square(gradients).sum()) + _MIN_GRADIENT_NORM)
    )
    np.subtract.at(embeddings, features.own, updates[:, :_EMBEDDING_DIM])
    ngram_updates = updates[:, _EMBEDDING_DIM:] * features.scales[:, None]
    np.subtract.at(
        embeddings,
        features.ngrams,
        np.repeat(ngram_updates, np.diff(features.bounds), axis=0),
    )
    embeddings[-1] = 0
