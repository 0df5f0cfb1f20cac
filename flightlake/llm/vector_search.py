"""Exact top-k search by inner product over a pivot-distance index.

The index follows Jagadish et al., "iDistance" (2005): vectors are sorted by their nearest pivot and their distance
from it, so consecutive rows form an annulus around the pivot. The triangle inequality gives a lower bound on the
distance from a query to an annulus and, combined with the annulus's maximum norm, an upper bound on its scores.

Vectors are integers stored as doubles. Scores are exact: products that could lose precision as doubles are computed
with arbitrary-precision integers, and only the returned scores have to fit in a long.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    floor,
    forall,
    format_string,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    row_number,
    size,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from flightlake.functions import as_column
from flightlake.llm import arrays
from flightlake.llm.corpus import (
    repartition_per_core,
    stage_lookup_table,
    deduplicate_by_key,
    uniform_hash,
)
from flightlake.llm.tasks import Columns, map_partitions
from flightlake.operators.staging import materialize, materialize_with_metrics

_MAX_PIVOTS = 1024
_MAX_CELLS = 2**20
_PIVOT_PASSES = 8
_ANNULUS_ROWS = 256
_MAX_MATRIX_ENTRIES = 2**20
# Each task holds one index tile and one block of queries, with about this many vector components in each.
_COMPONENTS_PER_TASK = 2**22
# Bounds are computed in floating point, so they are widened by this fraction of the squared norms involved.
_ROUNDING_MARGIN = 1e-6
# Out-of-range scores are clipped to plus or minus this value, which does not fit in a long.
_OVERFLOW_SENTINEL = 2**64
_ROUTE_SCHEMA = (
    "query_id long, query array<double>, block long, floor double, tiles array<long>"
)
_SCORE_SCHEMA = "query_id long, vec_id long, score decimal(20, 0)"


@dataclass(frozen=True)
class Annuli:
    """Rings around pivots, each described by its pivot, its inner and outer radius, and its maximum squared norm."""

    pivots: np.ndarray
    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    squared_norm: np.ndarray

    def reach(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a score upper bound and a routing distance (lower is closer) for each query and annulus."""
        query_sq_norms = _squared_norms(queries)[:, None]
        pivot_sq_norms = _squared_norms(self.pivots)[self.pivot]
        products = (queries @ self.pivots.T)[:, self.pivot]
        distances = np.sqrt(
            np.maximum(query_sq_norms + pivot_sq_norms - 2 * products, 0)
        )
        gaps = np.maximum(np.maximum(self.inner - distances, distances - self.outer), 0)
        bounds = np.minimum(
            (query_sq_norms + self.squared_norm - gaps**2) / 2,
            products + np.sqrt(query_sq_norms) * self.outer,
        )
        return (
            bounds
            + _ROUNDING_MARGIN * (query_sq_norms + self.squared_norm + pivot_sq_norms),
            distances + gaps,
        )


@dataclass(frozen=True)
class PivotIndex:
    """Indexed ``rows`` in tiles of consecutive cells, plus a broadcast of each cell's tile and :class:`Annuli`."""

    rows: DataFrame
    cells: Broadcast


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any component is null or not finite."""

    def quantize_component(x: Column) -> Column:
        return when(
            F.abs(x * scale) < 2.0**52, floor(x * scale).cast("double")
        ).otherwise(x * scale)

    doubles = as_column(vector).cast("array<double>")
    return when(
        forall(doubles, lambda x: F.abs(x) < math.inf),
        transform(doubles, quantize_component),
    )


def build_pivot_index(
    vectors: DataFrame, sample_rows: int = 20_000, cell_rows: int = 8192
) -> PivotIndex:
    """Build an index from rows with a ``vec_id`` and an integer-valued ``vector``.

    Pivots are k-means centroids of about ``sample_rows`` vectors; they affect how much a search can prune, never its
    results. Queries are routed by cells of ``cell_rows`` vectors, enlarged if there would be over 2**20 cells.
    Vectors that are null or contain a null are dropped, and short ones are zero-padded. A component that is not exactly
    representable as a double, or that exceeds 1e100, raises an error. Rows with a null id are dropped, and the rest are
    deduplicated by id.
    """
    sc = vectors.sparkSession.sparkContext
    valid_df, metrics = materialize_with_metrics(
        _validate_vectors(vectors), rows=count("*"), width=F.max(size("vector"))
    )
    sample = (
        valid_df.filter(uniform_hash("vec_id") * metrics["rows"] < sample_rows)
        .toArrow()
        .sort_by("vec_id")
    )
    num_pivots = min(math.isqrt(metrics["rows"]) // 8 + 1, _MAX_PIVOTS)
    pivots = sc.broadcast(
        _fit_pivots(
            _to_matrix(sample["vector"].combine_chunks(), metrics["width"] or 1),
            num_pivots,
        )
    )

    def assign_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _slice_batches(batches, len(pivots.value)):
            points = _to_matrix(batch["vector"], pivots.value.shape[1])
            nearest = _find_nearest_pivots(points, pivots.value)
            radii = np.sqrt(_squared_norms(points - pivots.value[nearest]))
            index_cols = {
                "pivot": nearest,
                "radius": radii,
                "squared_norm": _squared_norms(points),
            }
            yield {"vec_id": batch["vec_id"], "vector": batch["vector"], **index_cols}

    schema = "vec_id long, vector array<double>, pivot long, radius double, squared_norm double"
    sort_key = ["pivot", "radius", "vec_id"]
    num_tiles = max(
        metrics["rows"] * pivots.value.shape[1] // _COMPONENTS_PER_TASK + 1,
        sc.defaultParallelism,
    )
    sorted_df = (
        map_partitions(valid_df, assign_pivots, schema)
        .repartitionByRange(num_tiles, *sort_key)
        .sortWithinPartitions(*sort_key)
    )
    numbered_df = sorted_df.withColumns(
        {"tile": spark_partition_id(), "cell": monotonically_increasing_id()}
    )
    cell_id = expr(
        f"cell div {max(cell_rows, metrics['rows'] // _MAX_CELLS)} * {_MAX_PIVOTS} + pivot"
    )
    index_df = materialize(
        numbered_df.withColumns({"tile": col("tile").cast("long"), "cell": cell_id})
    )
    cells = index_df.groupBy("cell", "tile", "pivot").agg(
        F.min("radius"), F.max("radius"), F.max("squared_norm")
    )
    _, cell_tiles, *extents = (
        column.to_numpy() for column in cells.toArrow().sort_by("cell").columns
    )
    return PivotIndex(
        index_df, sc.broadcast((cell_tiles, Annuli(pivots.value, *extents)))
    )


def search_top_k(
    index: PivotIndex,
    queries: DataFrame,
    k: int = 5,
    exclude_self: bool = True,
    block_rows: int | None = None,
) -> DataFrame:
    """Return up to ``k`` highest inner products for each ``vec_id`` and ``vector`` in ``queries``.

    Each query first searches its home tile, the one it would be indexed in, and its k-th score there becomes a pruning
    threshold. It is then sent once to each other tile with a cell that could meet the threshold, which is tightened
    after each annulus. A task handles about ``block_rows`` queries, by default the number of vectors in a full tile.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, with ties broken by the smaller ``vec_id``. A
    returned score that overflows a long raises an error. ``exclude_self`` skips the row with the query's own id.
    Queries are validated and cleaned in the same way as indexed vectors.
    """
    if k < 1:
        raise ValueError("At least one result per query must be asked for.")
    block_rows = (
        block_rows or _COMPONENTS_PER_TASK // index.cells.value[1].pivots.shape[1] + 1
    )
    queries, metrics = materialize_with_metrics(
        _validate_vectors(queries).toDF("query_id", "query"), rows=count("*")
    )
    queries = queries.withColumn(
        "block", pmod(xxhash64("query_id"), metrics["rows"] // block_rows + 1)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    scan = partial(_scan_tile, cells=index.cells, k=k, exclude_self=exclude_self)

    def search_tiles(queries_df: DataFrame, at_home: bool) -> DataFrame:
        route = partial(_route_queries, cells=index.cells, at_home=at_home)
        routed_df = map_partitions(
            repartition_per_core(queries_df), route, _ROUTE_SCHEMA
        )
        probes_df = (
            materialize(routed_df).withColumn("tile", explode("tiles")).drop("tiles")
        )
        tile_blocks_df = stage_lookup_table(
            probes_df.select("tile", "block").distinct()
        )
        cogrouped = (
            index.rows.join(tile_blocks_df, "tile")
            .groupBy("tile", "block")
            .cogroup(probes_df.groupBy("tile", "block"))
        )
        return cogrouped.applyInArrow(
            lambda tile, guests: scan(tile, guests), _SCORE_SCHEMA
        )

    home_matches_df = materialize(
        repartition_per_core(
            search_tiles(queries.withColumn("floor", lit(-math.inf)), at_home=True)
        )
    )
    # Casting a large score to double may round it up, so lower the threshold slightly.
    min_score = F.min("score").cast("double")
    threshold = when(
        (count("*") == k) & (min_score > -float(_OVERFLOW_SENTINEL)),
        min_score - F.abs(min_score) * 2.0**-50,
    )
    bounded_df = queries.join(
        home_matches_df.groupBy("query_id").agg(threshold.alias("floor")),
        "query_id",
        "left",
    )
    bounded_df = bounded_df.withColumn("floor", coalesce("floor", lit(-math.inf)))
    ranked_df = (
        home_matches_df.union(search_tiles(bounded_df, at_home=False))
        .withColumn("rank", rank)
        .filter(col("rank") <= k)
    )
    overflow_error = raise_error(
        format_string("The score of %d and %d overflows a long.", "query_id", "vec_id")
    )
    score = coalesce(col("score").try_cast("long"), overflow_error)
    return ranked_df.select("query_id", "rank", "vec_id", score.alias("score"))


def _validate_vectors(vectors: DataFrame) -> DataFrame:
    def validate_component(x: Column) -> Column:
        is_exact = x.between(-1e100, 1e100) & x.try_cast("long").eqNullSafe(
            x.cast("double").try_cast("long")
        )
        inexact_error = raise_error(
            concat(lit("This component cannot be searched exactly: "), x.cast("string"))
        )
        return when(x.isNull() | is_exact, x.cast("double")).otherwise(inexact_error)

    deduped_df = deduplicate_by_key(
        vectors.select(col("vec_id").cast("long"), "vector"), "vec_id", "vector"
    )
    return deduped_df.filter(forall("vector", isnotnull)).withColumn(
        "vector", transform("vector", validate_component)
    )


def _slice_batches(
    batches: Iterable[pa.RecordBatch], num_columns: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that a matrix with ``num_columns`` columns has at most about ``_MAX_MATRIX_ENTRIES`` entries."""
    step = _MAX_MATRIX_ENTRIES // max(num_columns, 1) + 1
    return (
        batch.slice(offset, step)
        for batch in batches
        for offset in range(0, len(batch), step)
    )


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Pad or truncate vectors into rows of ``width``. Truncated components would only be multiplied by zero."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points, dtype=float)


def _find_nearest_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.argmin(_squared_norms(pivots) - 2 * points @ pivots.T, axis=1)


def _fit_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    points = (
        np.unique(sample, axis=0) if len(sample) else np.zeros((1, sample.shape[1]))
    )
    pivots = np.random.default_rng(0).permutation(points)[:num_pivots]
    for _ in range(_PIVOT_PASSES):
        nearest = _find_nearest_pivots(points, pivots)
        pivots = np.stack(
            [points[nearest == pivot].mean(axis=0) for pivot in np.unique(nearest)]
        )
    return pivots


def _route_queries(
    batches: Iterator[pa.RecordBatch], cells: Broadcast, at_home: bool
) -> Iterator[Columns]:
    """Route each query to its home tile if ``at_home``, else to all other tiles whose bound meets its threshold."""
    cell_tiles, annuli = cells.value
    tile_starts = np.flatnonzero(arrays.group_start_mask(cell_tiles))
    tiles = cell_tiles[tile_starts]
    for batch in _slice_batches(batches if len(cell_tiles) else (), len(cell_tiles)):
        bounds, distances = annuli.reach(
            _to_matrix(batch["query"], annuli.pivots.shape[1])
        )
        is_home = tiles == cell_tiles[distances.argmin(axis=1), None]
        meets_threshold = (
            np.maximum.reduceat(bounds, tile_starts, axis=1)
            >= batch["floor"].to_numpy()[:, None]
        )
        probe_mask = is_home if at_home else meets_threshold & ~is_home
        tile_lists = pa.LargeListArray.from_arrays(
            arrays.lengths_to_offsets(probe_mask.sum(axis=1)),
            tiles[np.nonzero(probe_mask)[1]],
        )
        yield {**dict(zip(batch.column_names, batch.columns)), "tiles": tile_lists}


def _scan_tile(
    tile: pa.Table, guests: pa.Table, cells: Broadcast, k: int, exclude_self: bool
) -> pa.Table:
    """For each query in ``guests``, return the tile's top ``k`` rows that meet its score threshold (``floor``)."""
    tile, pivots = (
        tile.sort_by([("pivot", "ascending"), ("radius", "ascending")]),
        cells.value[1].pivots,
    )
    vec_ids, pivot_ids, radii, sq_norms = (
        tile[name].to_numpy() for name in ("vec_id", "pivot", "radius", "squared_norm")
    )
    points = _to_matrix(tile["vector"].combine_chunks(), pivots.shape[1])
    starts = np.flatnonzero(
        arrays.group_start_mask(pivot_ids, np.arange(len(tile)) // _ANNULUS_ROWS)
    )
    extents = (
        radii[starts],
        np.maximum.reduceat(radii, starts),
        np.maximum.reduceat(sq_norms, starts),
    )
    annuli = Annuli(pivots, pivot_ids[starts], *extents)
    ends = np.append(starts[1:], len(tile))

    def search_batch(batch: pa.RecordBatch) -> pa.Table:
        query_ids = batch["query_id"].to_numpy()
        queries = _to_matrix(batch["query"], pivots.shape[1])
        query_sq_norms, (bounds, _) = _squared_norms(queries), annuli.reach(queries)
        # Doubles are exact as long as every sum stays below 2**53. Beyond that, fall back to Python integers.
        needs_bigint = (
            np.sqrt(query_sq_norms)[:, None] * np.sqrt(annuli.squared_norm) >= 2.0**52
        )
        thresholds = (
            batch["floor"].to_numpy().astype(object if needs_bigint.any() else float)
        )
        query_idx, top_ids, top_scores = (
            np.empty(0, int),
            np.empty(0, np.int64),
            thresholds[:0],
        )
        for annulus in np.argsort(-bounds.mean(axis=0)):
            active = np.flatnonzero(bounds[:, annulus] >= thresholds)
            rows = slice(starts[annulus], ends[annulus])
            scores = (queries[active] @ points[rows].T).astype(
                thresholds.dtype, copy=False
            )
            if (bigint_mask := needs_bigint[active, annulus]).any():
                products = (
                    _to_python_ints(queries[active[bigint_mask]])
                    @ _to_python_ints(points[rows]).T
                )
                scores[bigint_mask] = np.clip(
                    products, -_OVERFLOW_SENTINEL, _OVERFLOW_SENTINEL
                )
            is_candidate = scores >= thresholds[active, None]
            if exclude_self:
                is_candidate &= query_ids[active, None] != vec_ids[rows]
            active_idx, row_idx = np.nonzero(is_candidate)
            query_idx, top_ids = np.append(query_idx, active[active_idx]), np.append(
                top_ids, vec_ids[rows][row_idx]
            )
            top_scores = np.append(top_scores, scores[is_candidate])
            order, ranks = np.lexsort((top_ids, -top_scores, query_idx)), arrays.ranges(
                0, np.bincount(query_idx)
            )
            thresholds[query_idx[order[ranks == k - 1]]] = top_scores[
                order[ranks == k - 1]
            ]
            query_idx, top_ids, top_scores = (
                values[order[ranks < k]] for values in (query_idx, top_ids, top_scores)
            )
        exact_scores = pa.array(
            _to_python_ints(top_scores).tolist(), pa.decimal128(20, 0)
        )
        return pa.table(
            {"query_id": query_ids[query_idx], "vec_id": top_ids, "score": exact_scores}
        )

    return pa.concat_tables(
        map(search_batch, _slice_batches(guests.to_batches(), _ANNULUS_ROWS))
    )


def _to_python_ints(values: np.ndarray) -> np.ndarray:
    return np.frompyfunc(int, 1, 1)(values)
