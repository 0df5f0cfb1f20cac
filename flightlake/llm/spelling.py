"""Groups words with their more frequent spellings, using dense prefix-suffix tiling.

Two distinct words are at edit distance 1 if and only if their common prefix and common suffix lengths sum to at least
the longer word's length minus one. Tasks test this for whole tiles of words at once, on padded code point matrices.

Blocking limits the tiles to compare. If two such words first differ within a range of positions (the *gap*), they match
before and after it. Words that match there form a *block*, and an oversized block is split by halving its gap. This
loses no pairs, and terminates at the latest with a gap of one position, whose block is no larger than the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    regexp_extract_all,
    shiftright,
    stack,
    struct,
    when,
    xxhash64,
)

from flightlake.llm import arrays
from flightlake.llm.corpus import (
    ascii_lower,
    select_document_texts,
    repartition_per_core,
    skew_join_with_counts,
    skew_join_lookup,
)
from flightlake.llm.tasks import Columns, map_groups
from flightlake.operators.relational import union_batches
from flightlake.operators.staging import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
)

LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

_TILE_WORDS = 32
_TILE_PAIRS_PER_BATCH = 256
_CODE_POINTS_PER_GROUP = 2**20
_PADDING = np.uint32(2**32 - 1)


def extract_word_occurrences(
    docs: DataFrame, pattern: str = LATIN_WORD_PATTERN
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each match of ``pattern`` in each full text, with A to Z lowercased.

    A null or empty text has no words. Rows with a null id are dropped, and rows are deduplicated by id.
    """
    tokens = explode(regexp_extract_all("text", lit(pattern), 0)).alias("run")
    return (
        select_document_texts(docs)
        .select("doc_id", tokens)
        .select("doc_id", ascii_lower("run").alias("word"))
    )


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    min_frequency_ratio: int = 2,
    block_words: int = 512,
) -> DataFrame:
    """Find the preferred spelling of each ``word`` with at least ``min_length`` code points and ``min_count`` rows.

    Two such words are neighbours if they differ by one inserted, deleted or substituted code point. A word's ``form``
    is its most frequent neighbour, with ties broken by code point order, provided that it is at least
    ``min_frequency_ratio`` times as frequent. Following forms transitively gives the ``root``, which identifies the
    word's group.

    Returns ``word``, ``form``, ``root``, the word's count ``n``, its neighbour count ``n_near``, and ``form_n``.
    A word without a form is its own root, with null ``form`` and ``form_n``. Null and empty words are ignored, words
    are never truncated, and empty input gives empty output. ``block_words`` does not affect the result.
    """
    if min_frequency_ratio <= 1:
        raise ValueError(
            "A form must be more frequent than its variants, or forms could lead in a circle."
        )
    word_counts = (
        occurrences.filter(F.length("word") >= max(min_length, 1))
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    frequent_words = repartition_per_core(word_counts.filter(col("n") >= min_count))
    vocabulary, metrics = materialize_with_metrics(
        frequent_words, code_points=F.sum(F.length("word"))
    )

    # Each word starts in four blocks. A group holds complete blocks of one length, so its matrices are dense.
    num_groups = 4 * (metrics["code_points"] or 0) // _CODE_POINTS_PER_GROUP + 1
    blocked_words = assign_blocks(vocabulary, block_words).withColumn(
        "group", pmod("block", num_groups)
    )
    schema = "word string, n_near long, nearest string, nearest_n long"
    neighbours = map_groups(
        blocked_words,
        ["longer", "group"],
        _compare_blocks,
        schema,
        tasks=num_groups // 4,
    )
    best_neighbour = F.min(
        struct((-col("nearest_n")).alias("rarity"), "nearest")
    ).alias("best")
    neighbour_stats = neighbours.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), best_neighbour
    )

    has_form = -col("best.rarity") >= min_frequency_ratio * col("n")
    words = vocabulary.join(neighbour_stats, "word", "left").select(
        "word",
        when(has_form, col("best.nearest")).alias("form"),
        "n",
        coalesce("n_near", lit(0)).alias("n_near"),
        when(has_form, -col("best.rarity")).alias("form_n"),
    )
    words = materialize(repartition_per_core(words))
    with_roots = words.join(_resolve_roots(words), "word", "left")
    return with_roots.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def assign_blocks(vocabulary: DataFrame, block_words: int) -> DataFrame:
    """Return one row per word and ``block``, with the block's ``longer`` length and its gap ``[first, end)``.

    Every pair at edit distance 1 shares exactly one block whose gap contains the pair's first difference.
    """
    length = F.length("word")
    gap_start = col("first")
    gap_end = col("end")
    midpoint = shiftright(gap_start + gap_end, 1)
    halves = stack(lit(2), gap_start, midpoint, midpoint, gap_end).alias("first", "end")
    block_key = xxhash64(
        "longer",
        gap_start,
        gap_end,
        F.left("word", gap_start),
        F.right("word", col("longer") - gap_end),
    )

    pending = vocabulary.withColumn("longer", explode(array(length, length + 1)))
    pending = pending.withColumns({"first": lit(0), "end": col("longer")})
    completed = []
    while True:
        split_blocks = (
            pending.select("word", "n", "longer", halves)
            .filter(gap_start < gap_end)
            .withColumn("block", block_key)
        )
        block_sizes = (
            split_blocks.filter(gap_end - gap_start > 1)
            .groupBy("block")
            .agg(count("*").alias("crowd"))
        )
        oversized_blocks, metrics = materialize_with_metrics(
            block_sizes.filter(col("crowd") > block_words), blocks=count("*")
        )
        if not metrics["blocks"]:
            return union_batches(*completed, split_blocks)
        flagged = materialize(
            skew_join_lookup(split_blocks, oversized_blocks, "block", "left")
        )
        completed.append(flagged.filter(isnull("crowd")).drop("crowd"))
        pending = flagged.filter(isnotnull("crowd"))


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Resolve each variant's ``root`` by pointer jumping. Counts grow geometrically along a chain, which each pass halves."""
    checkpointer = IterationCheckpointer()
    links = words.filter(isnotnull("form")).select("word", col("form").alias("root"))
    while True:
        root_counts = links.groupBy("root").agg(count("*").alias("matches"))
        next_hops = root_counts.join(
            links.selectExpr("word AS root", "root AS further"), "root", "left"
        )
        updated_links = skew_join_with_counts(
            links.select("word", "root"), next_hops, "root", spread_by="word"
        )
        updated_links = updated_links.withColumn("root", coalesce("further", "root"))
        links, metrics = checkpointer.materialize(updated_links, moved=count("further"))
        if not metrics["moved"]:
            return links.select("word", "root")


def _compare_blocks(group: pa.Table) -> Columns:
    """Return the neighbour count and most frequent neighbour per word and block, omitting words with no neighbours."""
    sort_keys = [("block", "ascending"), ("first", "ascending"), ("end", "ascending")]
    group = group.sort_by([*sort_keys, ("n", "descending"), ("word", "ascending")])
    is_block_start = arrays.group_start_mask(
        *(group[name].to_numpy() for name, _ in sort_keys)
    )
    has_candidates = ~(is_block_start & np.append(is_block_start[1:], True))
    group, block_ids = (
        group.filter(has_candidates),
        np.cumsum(is_block_start)[has_candidates],
    )
    words = group["word"].combine_chunks()
    counts = group["n"].to_numpy()

    # Rows are sorted by preference within each block, so the best neighbour has the lowest row index.
    degrees = np.zeros(len(group), np.int64)
    nearest = np.full(len(group), len(group))
    for left_rows, right_rows in (
        _find_near_pairs(group, block_ids) if len(group) else ()
    ):
        np.add.at(degrees, np.concatenate([left_rows, right_rows]), 1)
        np.minimum.at(
            nearest,
            np.concatenate([left_rows, right_rows]),
            np.concatenate([right_rows, left_rows]),
        )
    matched_rows = np.flatnonzero(degrees)
    best_rows = nearest[matched_rows]
    return {
        "word": words.take(matched_rows),
        "n_near": degrees[matched_rows],
        "nearest": words.take(best_rows),
        "nearest_n": counts[best_rows],
    }


def _find_near_pairs(
    group: pa.Table, block_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of row pairs at edit distance 1, each pair only from the block that owns it."""
    longer_length = group["longer"][0].as_py()
    words = group["word"].combine_chunks()
    lengths, gap_starts, gap_ends = (
        column.to_numpy()
        for column in (pc.utf8_length(words), group["first"], group["end"])
    )
    prefix_matrix, suffix_matrix = _build_padded_matrices(words, lengths, longer_length)
    for left, right in _iter_tile_pairs(block_ids):
        is_candidate = (left[:, :, None] < right[:, None, :]) & (
            right < len(block_ids)
        )[:, None, :]
        left = np.minimum(left, len(block_ids) - 1)
        right = np.minimum(right, len(block_ids) - 1)
        is_candidate &= block_ids[left][:, :, None] == block_ids[right][:, None, :]
        prefix_lengths = _common_prefix_lengths(
            prefix_matrix, left, right, is_candidate
        )
        is_near = is_candidate & (
            prefix_lengths
            + _common_prefix_lengths(suffix_matrix, left, right, is_candidate)
            >= longer_length - 1
        )
        tile_pairs, rows, columns = np.nonzero(is_near)
        left_rows = left[tile_pairs, rows]
        right_rows = right[tile_pairs, columns]
        first_mismatch = prefix_lengths[is_near]
        belongs_to_block = (gap_starts[left_rows] <= first_mismatch) & (
            first_mismatch < gap_ends[left_rows]
        )
        belongs_to_block &= (
            np.maximum(lengths[left_rows], lengths[right_rows]) == longer_length
        )
        yield left_rows[belongs_to_block], right_rows[belongs_to_block]


def _build_padded_matrices(
    words: pa.Array, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build forward and reversed code point matrices, with a row per position and a column per word."""
    prefix_matrix, suffix_matrix = np.full((2, len(words), width), _PADDING)
    is_filled = np.arange(width) < lengths[:, None]
    prefix_matrix[is_filled] = suffix_matrix[is_filled[:, ::-1]] = arrays.code_points(
        words
    )
    return prefix_matrix.T.copy(), suffix_matrix.T[::-1].copy()


def _iter_tile_pairs(block_ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row indices, pairing each tile with itself and with each later tile that shares its last block."""
    tiles = np.arange(-(-len(block_ids) // _TILE_WORDS))
    last_block_ids = block_ids[
        np.minimum((tiles + 1) * _TILE_WORDS, len(block_ids)) - 1
    ]
    pair_counts = (
        (np.searchsorted(block_ids, last_block_ids, "right") - 1) // _TILE_WORDS
        - tiles
        + 1
    )
    pairs = np.stack([np.repeat(tiles, pair_counts), arrays.ranges(tiles, pair_counts)])
    for start in range(0, pairs.shape[1], _TILE_PAIRS_PER_BATCH):
        left, right = pairs[
            :, start : start + _TILE_PAIRS_PER_BATCH, None
        ] * _TILE_WORDS + np.arange(_TILE_WORDS)
        yield left, right


def _common_prefix_lengths(
    matrix: np.ndarray, left: np.ndarray, right: np.ndarray, is_candidate: np.ndarray
) -> np.ndarray:
    """Count the leading matrix rows that match, for each candidate word pair in each tile pair."""
    is_matching = is_candidate.copy()
    lengths = np.zeros(is_candidate.shape, np.min_scalar_type(2 * len(matrix)))
    for code_points in matrix:
        is_matching &= code_points[left][:, :, None] == code_points[right][:, None, :]
        if not is_matching.any():
            break
        lengths += is_matching.view(np.uint8)
    return lengths
