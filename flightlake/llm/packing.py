"""Packs documents, in order, into training sequences whose cut points are chosen by dynamic programming."""

from __future__ import annotations

import os
from collections import deque
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    expr,
    lit,
    octet_length,
    rpad,
    struct,
)

from flightlake.llm import arrays
from flightlake.llm.corpus import select_document_texts, uniform_hash
from flightlake.llm.tasks import Columns, map_groups, iter_text_blocks
from flightlake.llm.tokenizing import TOKEN_TYPE, tokenizer_for
from flightlake.session import task_count

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"

_SAMPLES_PER_RANGE = 16
_MAX_RANGES = 2**17
_BYTES_PER_TASK = 64 * 2**20
# Larger blocks have a smaller share of distinct words to tokenize.
_TOKENIZE_BLOCK_BYTES = 3 * 2**20
# A sequence id holds the range index in its high bits. The low bits hold a value below the range's size in bytes.
_RANGE_SHIFT = 44


@dataclass(frozen=True)
class CutCosts:
    """Penalties for each type of cut, measured in padding tokens. A cut between documents has no penalty.

    A sentence longer than ``long_sentence`` tokens may also be cut every ``long_sentence`` tokens, at the higher cost.
    """

    between_sentences: int = 16
    within_sentence: int = 48
    long_sentence: int = 32


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    sequence_length: int = 2048,
    end_id: int = 1,
    costs: CutCosts = CutCosts(),
    chunk_bytes: int = 12 * 2**20,
) -> DataFrame:
    """Tokenize the documents, append ``end_id`` to each, and pack them into sequences in ascending id order.

    The corpus is split into chunks of consecutive documents with up to about ``chunk_bytes`` of text. Within each
    chunk, the cuts minimize the sum of padding and ``costs``, with ties resolved in favor of the later cut.
    Padding is counted up to ``sequence_length`` for every sequence, even one whose length is a power of two.
    ``tokenizer_file`` is a byte-level BPE for the ``tokenizers`` library and defaults to ``byte_bpe_50k.json`` in the
    ``TOKENIZER_DIR`` directory. The file is only required on the driver.

    Returns one row per document piece in a sequence: ``doc_id``, the piece's ``start`` within the document's
    ``doc_tokens``, its ``length``, ``sequence_id``, ``offset`` in that sequence, and ``token_ids`` as little-endian
    32-bit integers. Sequence ids increase with document ids but have gaps. A null or empty text yields only the end id,
    and a long text spans as many sequences as needed. Rows with a null id are dropped, and ids are deduplicated.
    """
    if sequence_length < 1:
        raise ValueError("A sequence holds at least one token.")
    path = Path(
        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    definition = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )
    texts = _assign_id_ranges(
        select_document_texts(docs).withColumn("size", octet_length("text") + 1),
        chunk_bytes * 0.7,
    )
    byte_offset = F.sum("size").over(
        Window.partitionBy("range").orderBy("doc_id")
    ) - col("size")
    chunked_df = texts.withColumn("before", byte_offset).withColumn(
        "stretch", expr(f"before div {chunk_bytes}")
    )
    pack_chunk = partial(
        _pack_id_range,
        definition=definition,
        length=sequence_length,
        end_id=end_id,
        costs=costs,
    )
    return map_groups(chunked_df, ["range", "stretch"], pack_chunk, PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, piece ``offsets`` and padded ``token_ids``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "token_ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    concatenated = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, piece: concat(acc, piece)
    )
    padded = rpad(
        concatenated,
        sequence_length * TOKEN_TYPE.itemsize,
        lit(np.array(pad_id, TOKEN_TYPE).tobytes()),
    )
    offsets = col("pieces.offset").alias("offsets")
    return sequences.select(
        "sequence_id", "n_tokens", offsets, padded.alias("token_ids")
    )


def find_optimal_cuts(
    positions: list[int], penalties: list[int], length: int
) -> list[int]:
    """Return the cuts, from the first to the last of the sorted positions, that minimize padding plus penalties.

    Reaching ``j`` from ``i`` costs ``best[i] + length - (positions[j] - positions[i]) + penalties[j]``. Only
    ``best[i] + positions[i]`` depends on ``i``, so a monotonic queue of these sums finds each transition in amortized
    constant time. Adjacent positions must be at most ``length`` apart.
    """
    sums = [positions[0]]
    predecessors = [0]
    queue = deque([0])
    for index in range(1, len(positions)):
        while positions[queue[0]] < positions[index] - length:
            queue.popleft()
        total = sums[queue[0]] + length + penalties[index]
        sums.append(total)
        predecessors.append(queue[0])
        while queue and sums[queue[-1]] >= total:
            queue.pop()
        queue.append(index)
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def _assign_id_ranges(texts: DataFrame, range_bytes: float) -> DataFrame:
    """Assign documents to id ranges of roughly equal text size and repartition by range.

    Unlike Spark's range partitioning, the boundaries depend only on the rows. The task count scales with corpus size.
    """
    total_bytes = texts.agg(F.sum("size")).first()[0] or 0
    bytes_per_sample = max(range_bytes, total_bytes / _MAX_RANGES) / _SAMPLES_PER_RANGE
    sample = texts.filter(
        uniform_hash("doc_id") * bytes_per_sample < col("size")
    ).select("doc_id", "size")
    ids, sizes = (
        column.to_numpy() for column in sample.toArrow().sort_by("doc_id").columns
    )
    sample_ranges = (
        np.cumsum(np.maximum(sizes / bytes_per_sample, 1)) // _SAMPLES_PER_RANGE
    )
    range_bounds = texts.sparkSession.sparkContext.broadcast(
        ids[arrays.group_start_mask(sample_ranges)][1:]
    )

    @arrow_udf("long")
    def find_range(doc_ids: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(range_bounds.value, doc_ids.to_numpy(), "right")
        )

    num_tasks = max(
        min(total_bytes // _BYTES_PER_TASK + 1, _MAX_RANGES),
        task_count(texts.sparkSession),
    )
    return texts.withColumn("range", find_range("doc_id")).repartition(
        num_tasks, "range"
    )


def _pack_id_range(
    stretch: pa.Table, definition: Broadcast, length: int, end_id: int, costs: CutCosts
) -> Columns:
    stretch = stretch.sort_by("doc_id")
    tokenizer = tokenizer_for(definition.value)
    tokens, is_sentence_end, token_counts = [], [], []
    for block in iter_text_blocks(
        stretch.combine_chunks().to_batches(), _TOKENIZE_BLOCK_BYTES
    ):
        ids, bounds = tokenizer.encode(block["text"])
        tokens.append(np.insert(ids, bounds[1:], end_id))
        is_sentence_end.append(
            np.insert(tokenizer.sentence_ends(ids), bounds[1:], True)
        )
        token_counts.append(np.diff(bounds) + 1)
    tokens, is_sentence_end, token_counts = map(
        np.concatenate, (tokens, is_sentence_end, token_counts)
    )
    doc_bounds = arrays.lengths_to_offsets(token_counts)

    positions, penalties = _find_candidate_cuts(
        is_sentence_end, doc_bounds, length, costs
    )
    cuts = np.array(find_optimal_cuts(positions.tolist(), penalties.tolist(), length))
    bounds = np.union1d(cuts, doc_bounds)
    doc_indices, seq_indices = (
        np.searchsorted(edges, bounds[:-1], "right") - 1 for edges in (doc_bounds, cuts)
    )
    first_sequence_id = (stretch["range"][0].as_py() << _RANGE_SHIFT) + stretch[
        "before"
    ][0].as_py()
    return {
        "doc_id": stretch["doc_id"].to_numpy()[doc_indices],
        "start": bounds[:-1] - doc_bounds[doc_indices],
        "length": np.diff(bounds),
        "doc_tokens": token_counts[doc_indices],
        "sequence_id": first_sequence_id + seq_indices,
        "offset": bounds[:-1] - cuts[seq_indices],
        "token_ids": arrays.strings_from_buffers(
            tokens.view(np.uint8), bounds * TOKEN_TYPE.itemsize
        ),
    }


def _find_candidate_cuts(
    is_sentence_end: np.ndarray, doc_bounds: np.ndarray, length: int, costs: CutCosts
) -> tuple[np.ndarray, np.ndarray]:
    is_boundary = np.concatenate([[True], is_sentence_end])
    # The end id belongs to its document's last sentence.
    is_boundary[doc_bounds[1:] - 1] = False
    is_boundary[doc_bounds] = True
    bounds = np.flatnonzero(is_boundary)
    stride = min(costs.long_sentence, length)
    segment_counts = np.append((np.diff(bounds) - 1) // stride + 1, 1)
    segment_indices = arrays.ranges(0, segment_counts)
    positions = np.repeat(bounds, segment_counts) + stride * segment_indices
    penalties = np.where(
        segment_indices > 0, costs.within_sentence, costs.between_sentences
    )
    penalties[np.searchsorted(positions, doc_bounds)] = 0
    return positions, penalties
