"""Near-duplicate clustering using fast similarity sketches, LSH banding and exact verification.

Documents whose sketches agree on a band share a bucket. Every pair in a bucket ends up either connected or proven
dissimilar, without enumerating all pairs:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each document is compared with one of its buckets' leaders, which connects a cluster of any size in linear work.
3. If many comparisons remain, documents that share too few shingles with other components to gain an edge are pruned.
   This empties buckets caused by a common passage. The remaining documents are retried with new leaders.
4. Unresolved documents are compared in tiles of bounded size, across different components only.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    avg,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from flightlake.llm import arrays
from flightlake.llm.components import EDGE_SCHEMA, find_connected_components
from flightlake.llm.corpus import (
    select_document_texts,
    skew_join_with_counts,
    skew_join_lookup,
    stage_lookup_table,
)
from flightlake.llm.sketching import (
    compute_band_keys,
    compute_fast_sketches,
    compute_shingle_sets,
)
from flightlake.llm.tasks import Columns, map_blocks, map_groups
from flightlake.operators.staging import materialize, materialize_with_metrics

TILE_SHINGLES = 100_000

# Prune buckets and retry with new leaders only while tiling would need more comparisons per document than this.
_MAX_COMPARISONS_PER_DOC = 256

Numbers = TypeVar("Numbers", Column, np.ndarray)


@dataclass(frozen=True)
class _JaccardThreshold:
    least: Fraction

    def is_reached(
        self, overlap: Numbers, left_size: Numbers, right_size: Numbers
    ) -> Numbers:
        return self.least.denominator * overlap >= self.least.numerator * (
            left_size + right_size - overlap
        )


def find_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.75,
    shingle_words: int = 5,
    bands: int = 32,
    band_width: int = 4,
) -> DataFrame:
    """Cluster documents by linking pairs whose word shingle sets have a Jaccard index of at least ``similarity``.

    Text is split on ASCII whitespace, with ASCII letters lowercased. A text with fewer than ``shingle_words`` words is
    a single shingle. Every edge is verified on the full sets of 64-bit shingle hashes. A pair with similarity ``s``
    shares no band with probability about ``(1 - s ** band_width) ** bands``: by default 5e-6 at 0.75 and 5e-8 at 0.8.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the connected component) and ``kept``
    (whether the document has that id) for every document. A text that is null or has no words is never linked. Rows
    with a null id are dropped, and the rest are deduplicated by id.
    """
    if not 0 < similarity <= 1:
        raise ValueError("The similarity lies above 0 and is at most 1.")
    texts = select_document_texts(docs)
    jaccard = _JaccardThreshold(Fraction(similarity).limit_denominator(10**6))
    compute_sketches = partial(
        _sketch_block, size=shingle_words, bands=bands, band_width=band_width
    )
    sketches = materialize(
        map_blocks(
            texts,
            compute_sketches,
            "doc_id long, size long, digest binary, buckets array<long>",
        )
    )
    non_empty = sketches.filter("size > 0")

    representatives = non_empty.groupBy("digest").agg(
        F.min("doc_id").alias("target"), count("*").alias("matches")
    )
    duplicates = skew_join_with_counts(
        non_empty.select("doc_id", "digest"),
        representatives.filter("matches > 1"),
        "digest",
    )
    duplicates = stage_lookup_table(
        duplicates.filter("doc_id != target").select("doc_id", "target")
    )
    members = non_empty.join(duplicates, "doc_id", "left_anti").select(
        explode("buckets").alias("bucket"), "doc_id", "size"
    )
    buckets = members.groupBy("bucket").agg(
        count("*").alias("matches"), _pick_leader("doc_id", 0)
    )
    members = materialize(
        skew_join_with_counts(members, buckets.filter("matches > 1"), "bucket")
    )

    candidates = texts.join(
        stage_lookup_table(members.select("doc_id").distinct()), "doc_id", "left_semi"
    )
    shingle_sets = materialize(
        map_blocks(
            candidates,
            partial(_compute_block_shingles, size=shingle_words),
            "doc_id long, shingles array<long>",
        )
    )
    components = _cluster_candidates(
        members, shingle_sets, duplicates.withColumnRenamed("doc_id", "source"), jaccard
    )
    component_id = coalesce("component", "doc_id")
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def _cluster_candidates(
    members: DataFrame,
    shingle_sets: DataFrame,
    edges: DataFrame,
    jaccard: _JaccardThreshold,
) -> DataFrame:
    """Return the connected components formed by ``edges`` and all similar pairs within buckets."""
    previous_comparisons = math.inf
    for attempt in itertools.count(1):
        components = stage_lookup_table(
            find_connected_components(
                edges.union(
                    _find_leader_edges(members, shingle_sets, jaccard, attempt - 1)
                )
            )
        )
        edges = components.toDF("source", "target")
        members = members.drop("component").join(components, "doc_id", "left")
        members, comparisons = _find_unresolved_members(
            members.withColumn("component", coalesce("component", "doc_id")), attempt
        )
        if comparisons > _MAX_COMPARISONS_PER_DOC:
            members, comparisons = _find_unresolved_members(
                _filter_by_shingle_overlap(members, shingle_sets, jaccard), attempt
            )
        if not comparisons:
            return components
        if (
            comparisons <= _MAX_COMPARISONS_PER_DOC
            or comparisons > previous_comparisons / 2
        ):
            return stage_lookup_table(
                find_connected_components(
                    edges.union(_find_tiled_edges(members, shingle_sets, jaccard))
                )
            )
        previous_comparisons = comparisons


def _pick_leader(column: str, attempt: int) -> Column:
    """Return an aggregate expression that picks the id with the lowest hash, seeded by ``attempt``."""
    return min_by(column, xxhash64(column, lit(attempt))).alias("leader")


def _find_leader_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    jaccard: _JaccardThreshold,
    attempt: int,
) -> DataFrame:
    """Compare each document with one of its buckets' leaders and return the pairs that meet the threshold."""
    pairs = stage_lookup_table(
        members.filter("doc_id != leader")
        .groupBy("doc_id")
        .agg(_pick_leader("leader", attempt))
    )
    leader_counts = stage_lookup_table(
        pairs.groupBy("leader").agg(count("*").alias("matches"))
    )
    leader_shingles = shingle_sets.toDF("leader", "others").join(
        leader_counts, "leader"
    )
    paired_shingles = skew_join_with_counts(
        shingle_sets.join(pairs, "doc_id"), leader_shingles, "leader"
    )
    sizes = (
        F.size(column).cast("long")
        for column in (array_intersect("shingles", "others"), "shingles", "others")
    )
    return paired_shingles.filter(jaccard.is_reached(*sizes)).select("doc_id", "leader")


def _find_unresolved_members(
    members: DataFrame, attempt: int
) -> tuple[DataFrame, float]:
    """Return the members of buckets that span multiple components, and the estimated comparisons per member.

    The estimate is the mean of ``outsiders``, the number of documents outside a bucket's largest component. Each row
    also gets its bucket's ``main`` component, the capped shingle counts of ``all`` documents and of those ``outside``
    that component, the ``smallest`` set size, a membership hash as ``signature``, and the ``leader``.
    """
    members = members.select("bucket", "doc_id", "size", "component")
    component_stats = members.groupBy("bucket", "component").agg(
        count("*").alias("members"),
        F.sum(_capped_shingle_count()).alias("shingles"),
        F.min("size").alias("smallest"),
        bit_xor(xxhash64("doc_id")).alias("signature"),
        _pick_leader("doc_id", attempt),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        (F.sum("members") - F.max("members")).alias("outsiders"),
        max_by("component", struct("shingles", "component")).alias("main"),
        F.sum("shingles").alias("all"),
        (F.sum("shingles") - F.max("shingles")).alias("outside"),
        F.min("smallest").alias("smallest"),
        bit_xor("signature").alias("signature"),
        _pick_leader("leader", attempt),
    )
    unresolved = skew_join_lookup(
        members, bucket_stats.filter("outsiders > 0"), "bucket"
    )
    unresolved, metrics = materialize_with_metrics(
        unresolved, comparisons=avg("outsiders")
    )
    return unresolved, metrics["comparisons"] or 0


def _filter_by_shingle_overlap(
    members: DataFrame, shingle_sets: DataFrame, jaccard: _JaccardThreshold
) -> DataFrame:
    """Keep members that share enough shingles with other components to possibly match one in their bucket."""
    doc_components = stage_lookup_table(
        members.select("doc_id", "component").distinct()
    )
    shingles = shingle_sets.join(doc_components, "doc_id").select(
        "doc_id", "component", explode("shingles").alias("shingle")
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("is_common")
    )
    shared_shingles = skew_join_lookup(
        shingles, shingle_flags.filter("is_common").select("shingle"), "shingle"
    )
    overlaps = stage_lookup_table(
        shared_shingles.groupBy("doc_id").agg(count("*").alias("overlap"))
    )
    can_reach_threshold = jaccard.is_reached(
        col("overlap"), col("size"), greatest("overlap", "smallest")
    )
    return members.join(overlaps, "doc_id").filter(can_reach_threshold)


def _capped_shingle_count() -> Column:
    """Return a document's shingle count for grid sizing, capped at one strip because documents cannot be split."""
    return F.least("size", lit(TILE_SHINGLES))


def _strip_count(count_column: str) -> Column:
    return ceil(col(count_column) / TILE_SHINGLES)


def _merge_buckets_by_main_component(members: DataFrame) -> DataFrame:
    """Merge buckets that share a main component, unless that would shuffle more shingles.

    A near-duplicate cluster is the main component of a bucket in every band, usually with the same few other documents.
    """
    doc_stats = members.groupBy("main", "doc_id", "component", "size").agg(
        count("*").alias("buckets"), F.sum(_strip_count("outside")).alias("trips")
    )
    merged_stats = doc_stats.groupBy("main").agg(
        F.sum(_capped_shingle_count()).alias("pooled_all"),
        F.sum(when(col("component") != col("main"), _capped_shingle_count())).alias(
            "pooled_outside"
        ),
        F.sum(_capped_shingle_count() * col("trips")).alias("shipped_apart"),
        F.sum("buckets").alias("matches"),
    )
    should_merge = col("pooled_all") * _strip_count("pooled_outside") <= col(
        "shipped_apart"
    )
    merged_columns = {
        "signature": xxhash64("main", lit(0)),
        "all": col("pooled_all"),
        "outside": col("pooled_outside"),
    }
    updated_columns = {
        name: when(should_merge, value).otherwise(col(name))
        for name, value in merged_columns.items()
    }
    return skew_join_with_counts(members, merged_stats, "main").withColumns(
        updated_columns
    )


def _find_tiled_edges(
    members: DataFrame, shingle_sets: DataFrame, jaccard: _JaccardThreshold
) -> DataFrame:
    """Find edges by partitioning each bucket's comparisons into a grid of tiles.

    Grid rows hold the documents outside the main component, and grid columns hold all members.
    """
    members = _merge_buckets_by_main_component(members)
    num_rows = _strip_count("outside")
    num_columns = _strip_count("all")
    row = pmod(xxhash64("doc_id"), num_rows)
    column = pmod(xxhash64("doc_id"), num_columns)
    column_tiles = sequence(column, num_rows * num_columns - 1, num_columns)
    row_tiles = sequence(row * num_columns, (row + 1) * num_columns - 1)
    tile_ids = when(col("component") == col("main"), column_tiles).otherwise(
        array_union(column_tiles, row_tiles)
    )
    # The same documents often collide in several bands, so deduplicate by signature to compare them only once.
    assignments = members.select(
        "signature", explode(tile_ids).alias("tile"), "doc_id", "component"
    ).distinct()
    tiles = shingle_sets.join(stage_lookup_table(assignments), "doc_id")
    return map_groups(
        tiles,
        ["signature", "tile"],
        partial(_build_tile_spanning_forest, jaccard=jaccard),
        EDGE_SCHEMA,
    )


def _build_tile_spanning_forest(tile: pa.Table, jaccard: _JaccardThreshold) -> Columns:
    """Return the edges of a spanning forest of the similarity graph between the tile's components."""
    tile = tile.sort_by("doc_id")
    shingle_lists = tile["shingles"].combine_chunks()
    sizes = shingle_lists.value_lengths().to_numpy().astype(np.int64)
    shingles = shingle_lists.flatten().dictionary_encode().indices.to_numpy()
    offsets = arrays.lengths_to_offsets(sizes)
    doc_ids = tile["doc_id"].to_numpy()
    _, components, component_sizes = np.unique(
        tile["component"].to_numpy(), return_inverse=True, return_counts=True
    )
    is_in_doc = np.zeros(len(shingles), bool)
    sources = []
    targets = []
    for row in np.flatnonzero(components != component_sizes.argmax()):
        doc_shingles = shingles[offsets[row] : offsets[row + 1]]
        is_in_doc[doc_shingles] = True
        overlaps = np.add.reduceat(
            is_in_doc.take(shingles), offsets[:-1], dtype=np.int64
        )
        is_in_doc[doc_shingles] = False
        similar_rows = np.flatnonzero(
            jaccard.is_reached(overlaps, sizes, sizes[row])
            & (components != components[row])
        )
        matched_components, first_indices = np.unique(
            components[similar_rows], return_index=True
        )
        sources += [doc_ids[row]] * len(matched_components)
        targets += doc_ids[similar_rows[first_indices]].tolist()
        components[np.isin(components, matched_components)] = components[row]
    return {"source": sources, "target": targets}


def _compute_block_shingles(block: pa.RecordBatch, size: int) -> Columns:
    shingles, counts = compute_shingle_sets(block["text"], size)
    shingle_lists = pa.LargeListArray.from_arrays(
        arrays.lengths_to_offsets(counts), shingles.view(np.int64)
    )
    return {"doc_id": block["doc_id"], "shingles": shingle_lists}


def _sketch_block(
    block: pa.RecordBatch, size: int, bands: int, band_width: int
) -> Columns:
    shingles, counts = compute_shingle_sets(block["text"], size)
    band_keys = compute_band_keys(
        compute_fast_sketches(shingles, counts, bands * band_width), bands
    )
    return {
        "doc_id": block["doc_id"],
        "size": counts,
        "digest": [
            xxhash.xxh3_128_digest(doc_shingles)
            for doc_shingles in np.split(shingles, np.cumsum(counts)[:-1])
        ],
        "buckets": pa.LargeListArray.from_arrays(
            bands * np.arange(len(block) + 1), band_keys.ravel()
        ),
    }
