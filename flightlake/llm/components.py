"""Connected components of a document graph, with one shuffle per iteration.

Implements the UniStar operation from Kim, Han and Park, "UniCon" (2022). Each node is hashed to a home partition. Each
partition runs union-find on its edges, links each node to the smallest node of its component with the same home
partition, and links only those local roots to the component root. This bounds a root's edges from other partitions by
the number of partitions, even in a giant component.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    pmod,
    xxhash64,
)

from flightlake.llm import arrays
from flightlake.llm.corpus import repartition_per_core
from flightlake.llm.tasks import Columns, map_groups
from flightlake.operators.staging import IterationCheckpointer
from flightlake.session import task_count

EDGE_SCHEMA = "source long, target long"
LINKS_PER_PART = 500_000

_CONTRACTED_EDGE_SCHEMA = (
    f"{EDGE_SCHEMA}, homes array<long>, component long, changed boolean"
)


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component``, the smallest id in its component, for every non-root document."""
    checkpointer = IterationCheckpointer()
    edges_df, input_metrics = checkpointer.materialize(
        repartition_per_core(edges_df), links=count("*")
    )
    num_partitions = max(
        input_metrics["links"] // LINKS_PER_PART, task_count(edges_df.sparkSession)
    )
    # Spread the initial edges evenly to avoid skew from high-degree nodes. Negative ids never match a home partition.
    partitioned_df = edges_df.withColumn(
        "part",
        -1
        - pmod(
            xxhash64("source", "target"), input_metrics["links"] // LINKS_PER_PART + 1
        ),
    )
    while True:
        contracted_df = map_groups(
            partitioned_df,
            ["part"],
            partial(_contract_partition_edges, parts=num_partitions),
            _CONTRACTED_EDGE_SCHEMA,
        )
        edges_df, iteration_metrics = checkpointer.materialize(
            repartition_per_core(contracted_df), changed=count_if("changed")
        )
        if not iteration_metrics["changed"]:
            return edges_df.filter(isnotnull("component")).select(
                col("source").alias("doc_id"), "component"
            )
        partitioned_df = edges_df.select(
            "source", "target", explode(array_distinct("homes")).alias("part")
        )


def _contract_partition_edges(part: pa.Table, parts: int) -> Columns:
    nodes, endpoints = np.unique(
        np.concatenate([part["source"].to_numpy(), part["target"].to_numpy()]),
        return_inverse=True,
    )
    endpoints = endpoints.reshape(2, -1)
    node_indices = np.arange(len(nodes))
    partition_id = part["part"][0].as_py()
    roots = _find_component_roots(endpoints, len(nodes))
    home_partitions = (arrays.mix64(nodes.view(np.uint64)) % np.uint64(parts)).astype(
        np.int64
    )
    _, local_roots, group_ids = np.unique(
        roots * parts + home_partitions, return_index=True, return_inverse=True
    )
    sources = node_indices[roots != node_indices]
    targets = np.where(
        local_roots[group_ids] == node_indices, roots, local_roots[group_ids]
    )[sources]
    input_edge_keys = np.unique(endpoints[0] * len(nodes) + endpoints[1])
    has_converged = partition_id >= 0 and np.array_equal(
        input_edge_keys, sources * len(nodes) + targets
    )
    endpoint_partitions = np.stack(
        [home_partitions[sources], home_partitions[targets]], axis=1
    )
    return {
        "source": nodes[sources],
        "target": nodes[targets],
        "homes": pa.LargeListArray.from_arrays(
            2 * np.arange(len(sources) + 1), endpoint_partitions.ravel()
        ),
        "component": pa.array(
            nodes[roots[sources]], mask=home_partitions[sources] != partition_id
        ),
        "changed": np.full(len(sources), not has_converged),
    }


def _find_component_roots(endpoints: np.ndarray, num_nodes: int) -> np.ndarray:
    roots = np.arange(num_nodes)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
    return roots
