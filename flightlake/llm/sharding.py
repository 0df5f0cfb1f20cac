"""Co-locates linked documents in shards of equal size, using balanced label propagation.

The method is that of Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (2013).
Documents are reassigned through joins. The driver collects only totals per hash bucket (*cell*), and the number of
cells depends only on the shard count.
"""

from __future__ import annotations

import heapq
import itertools
import json
import math
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    from_json,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    stack,
    struct,
    when,
    xxhash64,
)

from flightlake.llm.corpus import (
    repartition_per_core,
    skew_join_with_counts,
    stage_lookup_table,
    deduplicate_by_key,
)
from flightlake.operators.relational import union_batches
from flightlake.operators.staging import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
)

MAX_SHARDS = 1024
LINKS_PER_SALT = 1000

_CELLS_PER_SHARD = 1024
_OVERFILL_TOLERANCE = 0.02
_MAX_IDLE_PASSES = 2
_GAIN_LEVELS = 8
_MOVE_CELLS = 2**16


def build_star_edges(df: DataFrame, key: str) -> DataFrame:
    """Link each ``doc_id`` to the smallest one with the same ``key``, giving a star per group instead of all pairs."""
    df = df.select("doc_id", col(key).alias("group")).dropna()
    centres = df.groupBy("group").agg(
        F.min("doc_id").alias("target"), count("*").alias("matches")
    )
    linked = skew_join_with_counts(df, centres.filter("matches > 1"), "group")
    return linked.filter("doc_id != target").select(
        col("doc_id").alias("source"), "target"
    )


def shard_linked_documents(
    docs: DataFrame, links: DataFrame, shards: int = 16, slack: float = 0.02
) -> DataFrame:
    """Assign documents, given as ``doc_id`` and ``size``, to shards so that few ``(source, target)`` links are cut.

    Each document is first labelled by the smallest id among itself and its neighbours, and labels are assigned to
    shards, largest first. A label that would overfill its shard by more than 2% is discarded. In each iteration,
    linked documents then propose a move to the shard with most of their neighbours. Moves are accepted in order of
    gain while the shard stays within ``1 + slack`` times the mean size. Iteration stops when the cut has not improved
    twice in a row. Small unlinked documents are added last to balance the shards. A very large document keeps its
    initial assignment, and gets its own shard if it exceeds the mean.

    Returns ``doc_id``, ``size``, ``shard`` and ``slot``, the zero-based position within the shard in shuffled order.
    A null size is treated as 0. Rows with a null id are dropped, and rows are deduplicated by id, keeping the largest
    size. Links are undirected and deduplicated; self-loops and links with a null or unknown endpoint are ignored.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"There can be 1 to {MAX_SHARDS} shards.")
    doc_sizes = docs.select(
        col("doc_id").cast("long"),
        coalesce(col("size").cast("long"), lit(0)).alias("size"),
    )
    edges = links.select(
        stack(lit(2), "source", "target", "target", "source").alias("doc_id", "other")
    )
    edges = materialize(
        repartition_per_core(edges.filter("doc_id != other").distinct())
    )
    degrees = stage_lookup_table(
        edges.groupBy("doc_id").agg(
            count("*").alias("degree"), F.min("other").alias("least")
        )
    )
    num_cells = _CELLS_PER_SHARD * shards
    hash_columns = {
        "cell": pmod(xxhash64("doc_id"), num_cells).cast("int"),
        "label": (
            pmod(xxhash64(least("doc_id", "least"), lit("label")), num_cells)
            + num_cells
        ).cast("int"),
    }
    nodes = (
        deduplicate_by_key(doc_sizes, content="size")
        .join(degrees, "doc_id", "left")
        .withColumns(hash_columns)
        .drop("least")
    )
    nodes, metrics = materialize_with_metrics(nodes, size=F.sum("size"))

    mean_load = (metrics["size"] or 0) / shards
    is_filler = isnull("degree") & (col("size") <= mean_load * _OVERFILL_TOLERANCE / 2)
    assigned = _assign_initial_shards(
        nodes, shards, mean_load * (1 + _OVERFILL_TOLERANCE)
    ).filter(~is_filler)
    loads = np.zeros(shards, np.int64)
    for shard, size in assigned.groupBy("shard").sum("size").collect():
        loads[shard] = size
    salted_edges = _salt_edges(edges, degrees)
    capacity = math.ceil(mean_load * (1 + slack))
    linked_nodes, loads = _propagate_labels(
        assigned.filter(isnotnull("degree")), salted_edges, loads, capacity
    )
    filler_nodes, _ = _assign_to_least_loaded(nodes.filter(is_filler), "cell", loads)
    return _assign_shard_positions(
        union_batches(linked_nodes, assigned.filter(isnull("degree")), filler_nodes)
    )


def _lookup_literal_array(values: Sequence[int], index: Column | str) -> Column:
    return get(from_json(lit(json.dumps(list(values))), "array<bigint>"), index)


def _assign_initial_shards(nodes: DataFrame, shards: int, max_load: float) -> DataFrame:
    """Assign documents to shards by ``label``, falling back to their ``cell`` if the label would overfill a shard."""
    is_discarded = np.zeros(2 * _CELLS_PER_SHARD * shards, int)
    while True:
        label = when(
            _lookup_literal_array(is_discarded.tolist(), "label") == 1, col("cell")
        ).otherwise(col("label"))
        assigned, oversized_labels = _assign_to_least_loaded(
            nodes.withColumn("label", label),
            "label",
            np.zeros(shards, np.int64),
            max_load,
        )
        if not oversized_labels:
            return assigned
        is_discarded[oversized_labels] = 1


def _assign_to_least_loaded(
    nodes: DataFrame, key: str, loads: np.ndarray, max_load: float = math.inf
) -> tuple[DataFrame, list[int]]:
    """Assign each cell or label, largest first, to the least loaded shard, and list the labels that do not fit."""
    heap = sorted((int(load), shard) for shard, load in enumerate(loads))
    num_cells = _CELLS_PER_SHARD * len(loads)
    shard_by_cell = [0] * 2 * num_cells
    oversized_labels = []
    sizes = nodes.groupBy(key).agg(F.sum("size").alias("size")).toArrow()
    for cell, size in zip(
        *sizes.sort_by([("size", "descending"), (key, "ascending")])
        .to_pydict()
        .values()
    ):
        load, shard_by_cell[cell] = heap[0]
        if cell >= num_cells and load + size > max_load:
            oversized_labels.append(cell)
        else:
            heapq.heapreplace(heap, (load + size, shard_by_cell[cell]))
    return (
        nodes.withColumn(
            "shard", _lookup_literal_array(shard_by_cell, key).cast("int")
        ),
        oversized_labels,
    )


def _salts() -> Column:
    return ceil(col("degree") / LINKS_PER_SALT)


def _salt_edges(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Salt the edges of high-degree documents, so that no single task processes all of a document's neighbours."""
    salt = pmod(xxhash64("other"), _salts()).alias("salt")
    return materialize(edges.join(degrees, "doc_id").select("doc_id", salt, "other"))


def _propagate_labels(
    nodes: DataFrame, edges: DataFrame, loads: np.ndarray, capacity: int
) -> tuple[DataFrame, np.ndarray]:
    best = (nodes, loads)
    min_cut_size = math.inf
    idle_passes = 0
    # The best assignment is always among the latest iterations, so older checkpoints can be replaced in rotation.
    for iteration, checkpointer in enumerate(
        itertools.cycle(IterationCheckpointer() for _ in range(_MAX_IDLE_PASSES + 1))
    ):
        proposals = repartition_per_core(
            _propose_moves(nodes, edges, len(loads), iteration)
        )
        proposals, metrics = checkpointer.materialize(proposals, cut=F.sum("cut"))
        nodes = proposals.select(nodes.columns)
        cut_size = metrics["cut"] or 0
        best, min_cut_size, idle_passes = (
            ((nodes, loads), cut_size, 0)
            if cut_size < min_cut_size
            else (best, min_cut_size, idle_passes + 1)
        )
        if not cut_size or idle_passes == _MAX_IDLE_PASSES:
            return best
        flows = (
            proposals.filter("priority IS NOT NULL")
            .groupBy("wanted", "priority")
            .agg(F.sum("size").alias("size"))
        )
        sorted_flows = flows.toArrow().sort_by([("priority", "descending")])
        thresholds, loads = admit_moves(
            zip(*sorted_flows.to_pydict().values()), loads, capacity
        )
        accepted_shard = when(
            col("priority") >= _lookup_literal_array(thresholds, "wanted"),
            col("wanted"),
        )
        nodes = proposals.withColumn("shard", coalesce(accepted_shard, "shard")).select(
            nodes.columns
        )


def _propose_moves(
    nodes: DataFrame, edges: DataFrame, shards: int, iteration: int
) -> DataFrame:
    """Add each document's ``cut`` link count and, for a move with positive gain, its ``wanted`` shard and ``priority``."""
    salted_nodes = nodes.select(
        "doc_id",
        "shard",
        "degree",
        explode(sequence(lit(0), _salts() - 1)).alias("salt"),
    )
    tallies = edges.join(salted_nodes, ["doc_id", "salt"]).groupBy(
        "other", col("shard").alias("wanted")
    )
    tallies = tallies.agg(
        count("*").alias("votes"), F.max(_degree_sort_key()).alias("standing")
    )
    shard_tallies = collect_list(struct("votes", "standing", "wanted")).alias("tallies")
    nodes_with_votes = nodes.join(
        tallies.groupBy(col("other").alias("doc_id")).agg(shard_tallies),
        "doc_id",
        "left",
    )

    def sum_votes(tallies: Column) -> Column:
        return aggregate(tallies["votes"], lit(0).cast("long"), lambda acc, x: acc + x)

    # Neighbours that move simultaneously would just swap shards, so iterations alternate: even ones move documents
    # to shards with a neighbour of higher degree rank (``standing``), and odd ones to shards without one.
    other_shards = F.filter("tallies", lambda tally: tally["wanted"] != col("shard"))
    best_move = array_max(
        F.filter(
            other_shards,
            lambda tally: (tally["standing"] > _degree_sort_key())
            == lit(iteration % 2 == 0),
        )
    )
    gain = best_move["votes"] - (sum_votes(col("tallies")) - sum_votes(other_shards))
    num_slices = max(_MOVE_CELLS // shards**2, 1)
    gain_level = least(floor(log2("gain")), lit(_GAIN_LEVELS - 1))
    priority = (
        gain_level * num_slices + pmod(xxhash64("doc_id", lit(iteration)), num_slices)
    ) * shards + col("shard")
    proposals = nodes_with_votes.withColumns(
        {"cut": sum_votes(other_shards), "wanted": best_move["wanted"], "gain": gain}
    ).drop("tallies")
    return proposals.withColumn("priority", when(col("gain") > 0, priority))


def _degree_sort_key() -> Column:
    """Return a sort key that orders documents by degree, breaking ties by hash."""
    return shiftleft(least("degree", lit(2**22)), 40) + shiftrightunsigned(
        xxhash64("doc_id"), 24
    )


def admit_moves(
    flows: Iterable[Sequence[int]], loads: np.ndarray, capacity: int
) -> tuple[list[int], np.ndarray]:
    """Return the minimum priority that each shard admits, and the resulting loads.

    ``flows`` are ``(target shard, priority, size)`` in descending priority order, where the priority modulo the shard
    count is the source shard. All moves are accepted at first, so that full shards can exchange documents. Each shard
    over capacity then rejects its lowest-priority incoming moves until it fits.
    """
    shards, loads = len(loads), loads.tolist()
    incoming: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    for target_shard, priority, size in flows:
        incoming[target_shard].append((priority, size))
        loads[target_shard] += size
        loads[priority % shards] -= size
    thresholds = [0] * shards
    unchecked = set(range(shards))
    while unchecked:
        shard = unchecked.pop()
        while loads[shard] > capacity and incoming[shard]:
            priority, size = incoming[shard].pop()
            thresholds[shard] = priority + 1
            loads[shard] -= size
            loads[priority % shards] += size
            unchecked.add(priority % shards)
    return thresholds, np.array(loads)


def _assign_shard_positions(assigned: DataFrame) -> DataFrame:
    """Number each shard's documents by hash sub-partition, so that no task sorts a whole shard."""
    assigned = assigned.withColumn(
        "part", pmod(xxhash64("doc_id", lit("slot")), _CELLS_PER_SHARD)
    )
    part_counts = assigned.groupBy("shard", "part").count()
    part_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("part")
    ) - col("count")
    offsets = stage_lookup_table(
        part_counts.select("shard", "part", part_offset.alias("before"))
    )
    index_in_part = (
        row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id")) - 1
    )
    with_offsets = assigned.join(offsets, ["shard", "part"])
    return with_offsets.select(
        "doc_id", "size", "shard", (col("before") + index_in_part).alias("slot")
    )
