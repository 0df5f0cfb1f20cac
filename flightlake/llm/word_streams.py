"""Encode texts as streams of word ids without requiring the vocabulary to fit in memory.

Texts are read once and staged as dictionary-encoded shards, each with a local dictionary and a sequence of codes. Only
the dictionaries are joined to the vocabulary, so a word is shuffled once per shard regardless of its frequency.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, lit, when

from flightlake.llm import arrays
from flightlake.llm.corpus import (
    select_document_texts,
    repartition_per_core,
    stage_lookup_table,
)
from flightlake.llm.language_id import UNDETERMINED
from flightlake.llm.tasks import Columns, map_groups, map_partitions, iter_text_blocks
from flightlake.operators.ids import assign_ids
from flightlake.operators.relational import union_batches
from flightlake.operators.staging import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
)

# Both sets of delimiters separate words. Segment delimiters also end a segment, and phrases never span segments.
WORD_DELIMITERS = b" \t"
SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

_SHARD_SCHEMA = (
    "shard long, place int, lang string, word string, count long, codes binary"
)
_SHARDS_PER_TASK = 2
# Spark reads thousands of rows at once, so rows must be small.
_ROW_BYTES, _ROW_WORDS = 2**13, 2**12


@dataclass(frozen=True)
class EncodedCorpus:
    """A corpus encoded as ``streams`` for :func:`iter_word_id_batches`, with its total word count in ``words``.

    ``vocabulary`` has ``lang``, ``word``, ``count`` and an ``id`` from 1 to ``last_id`` for each frequent word.
    ``totals`` has each ``lang`` and its word count ``n``.
    """

    streams: DataFrame
    vocabulary: DataFrame
    totals: DataFrame
    words: int
    last_id: int


def encode_corpus(docs: DataFrame, min_count: int, shard_bytes: int) -> EncodedCorpus:
    """Assign an id to each word with at least ``min_count`` occurrences in a language, and encode all texts as ids."""
    texts_df = select_document_texts(
        docs, lang=coalesce(col("lang").cast("string"), lit(UNDETERMINED))
    )
    checkpointer = IterationCheckpointer()
    is_dict_entry = isnotnull("word")
    shards_df, shard_metrics = checkpointer.materialize(
        map_partitions(
            texts_df, partial(_encode_shards, shard_bytes=shard_bytes), _SHARD_SCHEMA
        ),
        words=F.sum(when(is_dict_entry, col("count"))),
        shards=count_if(is_dict_entry & (col("place") == 0)),
    )
    entries_df = shards_df.filter(is_dict_entry).drop("codes")
    word_counts_df = materialize(
        entries_df.groupBy("lang", "word").agg(F.sum("count").alias("count"))
    )
    word_ids_df = assign_ids(
        word_counts_df.filter(col("count") >= min_count), ["lang", "word"]
    )
    vocab_df, vocab_metrics = materialize_with_metrics(
        repartition_per_core(word_ids_df), last=F.count("*")
    )
    if vocab_metrics["last"] >= 2**32:
        raise ValueError(
            f"Over four billion words occur {min_count} times; raise min_count."
        )

    id_mapping_df = entries_df.join(
        stage_lookup_table(vocab_df.drop("count")), ["lang", "word"]
    ).select("shard", "place", "id")
    encoded_df = union_batches(
        shards_df.filter(~is_dict_entry).drop("lang", "word"), id_mapping_df
    )
    streams_df = map_groups(
        encoded_df,
        ["shard"],
        _decode_shard,
        "length int, ids binary",
        shard_metrics["shards"] // _SHARDS_PER_TASK,
    )
    totals_df = word_counts_df.groupBy("lang").agg(F.sum("count").alias("n"))
    return EncodedCorpus(
        checkpointer.materialize(streams_df)[0],
        vocab_df,
        totals_df,
        shard_metrics["words"] or 0,
        vocab_metrics["last"],
    )


def iter_word_id_batches(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[np.ndarray]:
    """Yield word ids from stream rows, about ``length`` at a time. Zero marks a rare word or a segment boundary."""
    buffered, total = [], 0
    for batch in batches:
        for count, compressed in zip(batch["length"].to_pylist(), batch["ids"]):
            buffered.append(_decompress_ints(compressed.as_buffer(), count))
            if (total := total + count) >= length:
                yield np.concatenate(buffered)
                buffered, total = [], 0
    if buffered:
        yield np.concatenate(buffered)


def _compress_ints(numbers: np.ndarray) -> bytes:
    """Compress integers with zstd, first grouping their bytes by significance to improve the compression ratio."""
    return pa.Codec("zstd", 1).compress(
        numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), asbytes=True
    )


def _decompress_ints(compressed: pa.Buffer | np.ndarray, count: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.Codec("zstd").decompress(compressed, 4 * count), np.uint8
    )
    return byte_planes.reshape(4, -1).T.copy().view("<u4").ravel()


def _split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize texts, returning the words, a mask of those that start a segment, and the word count per text."""
    data, offsets = arrays.strings_to_buffers(pc.ascii_lower(texts))
    byte_classes = np.zeros(256, np.uint8)
    byte_classes[list(WORD_DELIMITERS)], byte_classes[list(SEGMENT_DELIMITERS)] = 1, 2
    byte_classes = byte_classes[data]
    in_word = byte_classes == 0
    continues_word = np.concatenate([[False], in_word[:-1] & in_word[1:], [False]])[
        : len(data) + 1
    ]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    first_word_idx = np.searchsorted(starts, offsets)
    is_segment_start = np.zeros(len(starts) + 1, bool)
    is_segment_start[first_word_idx] = is_segment_start[
        np.searchsorted(starts, np.flatnonzero(byte_classes == 2))
    ] = True
    return (
        arrays.strings_from_buffers(
            data[in_word], arrays.lengths_to_offsets(ends - starts + 1)
        ),
        is_segment_start[:-1],
        np.diff(first_word_idx),
    )


def _encode_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[Columns]:
    """For each shard, yield one row per dictionary entry, then its compressed codes in rows of a few kilobytes.

    A code is twice the entry's index (``place``), plus one if the word starts a segment. Frequent words get low indices.
    """
    for block in iter_text_blocks(batches, shard_bytes):
        words, is_segment_start, words_per_text = _split_segments(block["text"])
        if not len(words):
            continue
        words = words.dictionary_encode()
        languages = block["lang"].dictionary_encode()
        lang_per_word = np.repeat(
            languages.indices.to_numpy().astype(np.int64), words_per_text
        )
        entries = pa.array(
            lang_per_word * len(words.dictionary) + words.indices.to_numpy()
        ).dictionary_encode()
        counts = np.bincount(entries.indices.to_numpy())
        order = np.argsort(-counts, kind="stable")
        lang_idx, word_idx = np.divmod(
            entries.dictionary.to_numpy()[order], len(words.dictionary)
        )
        entry_cols = {
            "lang": languages.dictionary.take(lang_idx),
            "word": words.dictionary.take(word_idx),
        }
        yield _build_shard_rows(block, count=counts[order], **entry_cols)

        compressed = pa.py_buffer(
            _compress_ints(
                np.argsort(order)[entries.indices.to_numpy()] << 1 | is_segment_start
            )
        )
        chunks = arrays.strings_from_buffers(
            compressed,
            np.append(np.arange(0, len(compressed), _ROW_BYTES), len(compressed)),
        )
        yield _build_shard_rows(
            block, count=np.full(len(chunks), len(is_segment_start)), codes=chunks
        )


def _build_shard_rows(
    block: pa.RecordBatch, count: np.ndarray, **columns: pa.Array
) -> Columns:
    base_cols = {
        "shard": pa.repeat(block["doc_id"][0], len(count)),
        "place": np.arange(len(count)),
        "count": count,
    }
    return (
        base_cols
        | dict.fromkeys(["lang", "word", "codes"], pa.nulls(len(count)))
        | columns
    )


def _decode_shard(shard: pa.Table) -> Columns:
    """Map a shard's codes to word ids, split into rows that each start with zero and can be counted independently."""
    chunks = shard.filter(shard["id"].is_null()).sort_by("place")
    id_mapping = shard.filter(shard["id"].is_valid())
    codes = _decompress_ints(
        arrays.strings_to_buffers(chunks["codes"].combine_chunks())[0],
        chunks["count"][0].as_py(),
    )
    dictionary = np.zeros(codes.max() // 2 + 1, np.uint32)
    dictionary[id_mapping["place"].to_numpy()] = id_mapping["id"].to_numpy()
    ids = np.insert(dictionary[codes >> 1], np.flatnonzero(codes & 1), 0)
    zero_idx = np.flatnonzero(ids == 0)
    rows = np.split(ids, zero_idx[arrays.group_start_mask(zero_idx // _ROW_WORDS)][1:])
    return {"length": list(map(len, rows)), "ids": list(map(_compress_ints, rows))}
