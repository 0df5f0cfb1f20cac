"""Iterative graph algorithms implemented with joins and aggregations.

Each iteration materializes its result, so query plans stay short and a lost executor costs at most one iteration.
All algorithms run until convergence: there is no limit on path length.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    stack,
    when,
)

from flightlake.operators.skew import make_fan_out_joiner, join_aggregate
from flightlake.operators.staging import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
)
from flightlake.session import task_count

_Joiner = Callable[[DataFrame], DataFrame]

_HOPS_PER_ITERATION = 4
_EDGES_PER_TASK = 500
_RANK_STEPS_PER_ITERATION = 6
# Smaller differences are floating-point noise from summation order and do not count as improvements.
_LENGTH_TOLERANCE = 1e-9


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum total ``length`` from each ``source`` to each reachable ``target``, including itself.

    ``edges`` has the same three columns, with non-negative lengths. Only paths that improved in the previous hop
    are extended. Paths stay partitioned by source, so the hops within an iteration need no shuffle as long as the
    edges are small enough to broadcast; otherwise, a high-degree node's edges are split across tasks. Once few paths
    are still improving, they are extended by entire known paths instead of single edges (path doubling), which
    traverses a long chain in a logarithmic number of iterations.
    """
    edges, edge_metrics = materialize_with_metrics(edges, edges=count("*"))
    nodes = edges.select(explode(array("source", "target")).alias("source")).distinct()
    paths = nodes.withColumns(
        {"target": col("source"), "length": lit(0.0), "improved": lit(True)}
    )
    spark = edges.sparkSession
    checkpointer = IterationCheckpointer()
    join_first_hop = join_edges = _make_next_hop_joiner(edges)
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        min(edge_metrics["edges"] // _EDGES_PER_TASK, task_count(spark)),
    )
    while True:
        paths = paths.repartition(num_partitions, "source")
        for join_next_hop in [join_first_hop] + [join_edges] * (
            _HOPS_PER_ITERATION - 1
        ):
            paths = _extend_paths(paths, join_next_hop)
        paths, path_metrics = checkpointer.materialize(
            paths, improved=count_if("improved")
        )
        if not path_metrics["improved"]:
            return paths.drop("improved")
        join_first_hop = (
            _make_next_hop_joiner(paths)
            if path_metrics["improved"] <= edge_metrics["edges"]
            else join_edges
        )


def _make_next_hop_joiner(edges: DataFrame) -> _Joiner:
    hops = edges.selectExpr(
        "source AS target", "true AS moves", "target AS reached", "length AS step"
    )
    return make_fan_out_joiner(hops, ["target", "moves"], "left")


def _extend_paths(paths: DataFrame, join_next_hop: _Joiner) -> DataFrame:
    moves_expr = "explode(IF(improved, array(false, true), array(false))) AS moves"
    return (
        join_next_hop(paths.selectExpr("source", "target", "length", moves_expr))
        .groupBy("source", coalesce("reached", "target").alias("target"))
        .agg(
            expr("min(length + coalesce(step, 0)) AS length"),
            expr("min(IF(moves, NULL, length)) AS before"),
        )
        .withColumn(
            "improved",
            isnull("before") | (col("length") < col("before") - _LENGTH_TOLERANCE),
        )
        .drop("before")
    )


def connected_components(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Return ``(*graph_keys, node, component)`` for many undirected graphs, labeling components by their minimum node.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), until every component is a star. The number of edges never grows.
    """
    node_key = [*graph_keys, "node"]

    def canonicalize_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
        oriented_df = df.select(
            *graph_keys,
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("other"),
        )
        return oriented_df.filter(col("node") != col("other")).distinct()

    def symmetrize_edges(df: DataFrame) -> DataFrame:
        return df.select(
            *graph_keys,
            stack(lit(2), "node", "other", "other", "node").alias("node", "other"),
        )

    def with_min_neighbor(df: DataFrame) -> DataFrame:
        min_neighbors = df.groupBy(*node_key).agg(
            F.min(least("node", "other")).alias("least")
        )
        return join_aggregate(df, min_neighbors, node_key)

    def is_star_forest(df: DataFrame) -> bool:
        degrees = (
            symmetrize_edges(df)
            .groupBy(*node_key)
            .agg(count("*").alias("degree"), F.min("other").alias("least"))
        )
        return degrees.filter(
            (col("degree") > 1) & (col("least") < col("node"))
        ).isEmpty()

    checkpointer = IterationCheckpointer()
    current_edges, _ = checkpointer.materialize(
        canonicalize_edges(edges, "source", "target")
    )
    while not is_star_forest(current_edges):
        larger_neighbors = with_min_neighbor(symmetrize_edges(current_edges)).filter(
            col("other") > col("node")
        )
        smaller_neighbors = with_min_neighbor(
            canonicalize_edges(larger_neighbors, "other", "least")
        )
        relinked_node = when(col("other") == col("least"), col("node")).otherwise(
            col("other")
        )
        current_edges, _ = checkpointer.materialize(
            canonicalize_edges(
                smaller_neighbors.withColumn("moved", relinked_node), "moved", "least"
            )
        )
    return (
        symmetrize_edges(current_edges)
        .groupBy(*node_key)
        .agg(F.min(least("node", "other")).alias("component"))
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute PageRank as ``(node, out_weight, score)`` from distinct ``(source, target, weight)`` edges.

    The random walk teleports to a random node with probability ``1 - damping``, and always from a dangling node
    (one without outgoing edges). Both jumps are uniform, so the scores are proportional to the solution of
    ``visits = 1 + damping * inflow``, and no step needs a global sum. The L1 error of the scores is at most
    about ``tolerance``.

    Cycles slow down power iteration, so each iteration starts from an extrapolation of the previous iteration's
    steps, as long as that beats the guaranteed convergence rate of power iteration.
    """
    edges = materialize(edges)
    endpoints = stack(lit(2), "source", "weight", "target", col("weight") * 0).alias(
        "node", "weight"
    )
    nodes = (
        edges.select(endpoints).groupBy("node").agg(F.sum("weight").alias("out_weight"))
    )
    transitions = join_aggregate(
        edges.withColumnRenamed("source", "node"), nodes, ["node"]
    ).select(
        "node", "target", (damping * col("weight") / col("out_weight")).alias("share")
    )
    # A self-loop with a null share keeps each node in the result and carries its previous value forward.
    links = materialize(
        transitions.unionByName(
            nodes.selectExpr("node", "node AS target"), allowMissingColumns=True
        )
    )
    state = nodes.select("node", lit(1 / (1 - damping)).alias("visits0"))
    join_links = make_fan_out_joiner(links, ["node"])
    last_change = math.inf
    extrapolating = True
    checkpointer = IterationCheckpointer()
    while True:
        steps_df, metrics = _run_rank_iteration(state, join_links, checkpointer)
        if (
            not metrics["total"]
            or metrics["change"] <= tolerance * (1 - damping) * metrics["total"]
        ):
            score = col(f"visits{_RANK_STEPS_PER_ITERATION}") / metrics["total"]
            return nodes.join(steps_df, "node").select(
                "node", "out_weight", score.alias("score")
            )
        extrapolating &= (
            metrics["change"] <= last_change * damping**_RANK_STEPS_PER_ITERATION
        )
        weights = (
            _extrapolation_weights(metrics["products"])
            if extrapolating
            else {_RANK_STEPS_PER_ITERATION: 1.0}
        )
        initial_visits = sum(
            col(f"visits{step}") * weight for step, weight in weights.items()
        )
        state = steps_df.select("node", initial_visits.alias("visits0"))
        last_change = metrics["change"]


def _run_rank_iteration(
    state: DataFrame, join_links: _Joiner, checkpointer: IterationCheckpointer
) -> tuple[DataFrame, dict[str, Any]]:
    """Run power iteration steps from ``visits0``, storing each as a column, and collect convergence metrics."""
    deltas = []
    for step in range(_RANK_STEPS_PER_ITERATION):
        previous_visits = (
            f"max(IF(share IS NULL, visits{n}, NULL)) AS visits{n}"
            for n in range(step + 1)
        )
        next_visits = f"1 + coalesce(sum(visits{step} * share), 0) AS visits{step + 1}"
        state = (
            join_links(state)
            .groupBy(expr("target AS node"))
            .agg(*map(expr, (*previous_visits, next_visits)))
        )
        deltas.append(f"(visits{step + 1} - visits{step})")
    return checkpointer.materialize(
        state,
        total=F.sum(f"visits{_RANK_STEPS_PER_ITERATION}"),
        change=expr(f"sum(abs{deltas[-1]})"),
        products=array(
            *(expr(f"sum({left} * {right})") for left in deltas for right in deltas)
        ),
    )


def _extrapolation_weights(inner_products: Sequence[float]) -> dict[int, float]:
    """Return weights summing to 1 that minimize the norm of the combined step deltas (reduced rank extrapolation)."""
    num_steps = _RANK_STEPS_PER_ITERATION
    gram = np.reshape(inner_products, (num_steps, num_steps))
    weights = np.linalg.solve(
        gram / gram.trace() + 1e-13 * np.eye(num_steps), np.ones(num_steps)
    )
    return dict(enumerate((weights / weights.sum()).tolist(), 1))
