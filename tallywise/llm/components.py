"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallywise.plans.skew import lookup_join
from tallywise.plans.staging import materialise_and_free_shuffle

EDGES_PER_TASK = 1 << 18


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Compute connected components from a materialised edge list with two node columns.

    Returns `node` and `component`, the smallest node connected to it. The smallest node itself gets no row. Each
    step computes a minimum per node, with partial aggregation before the shuffle, and joins it back with hot nodes
    salted. Even a long chain converges in a logarithmic number of steps.
    """
    edges = edge_list.toDF("node", "component")
    num_partitions = edge_list.count() // EDGES_PER_TASK + 1
    while True:
        edges = materialise_and_free_shuffle(
            edges.coalesce(num_partitions).mapInArrow(
                _contract_local_edges, "node long, component long"
            )
        )
        if _has_converged(edges, num_partitions):
            return edges
        edges = _small_star(_large_star(edges, num_partitions), num_partitions)


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace each batch's edges with star graphs that connect the same nodes, which avoids most iterations."""
    for batch in batches:
        nodes, endpoints = np.unique(
            [column.to_numpy() for column in batch.columns], return_inverse=True
        )
        parents = np.arange(len(nodes))
        while np.any(endpoints[0] != endpoints[1]):
            np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
            while np.any(parents != parents[parents]):
                parents = parents[parents]
            endpoints = parents[endpoints]
        yield pa.record_batch({"node": nodes, "component": nodes[parents]}).filter(
            nodes != nodes[parents]
        )


def _min_neighbours(edges: DataFrame, num_partitions: int) -> DataFrame:
    return (
        edges.groupBy("node")
        .agg(F.min("component").alias("lowest"))
        .coalesce(num_partitions)
    )


def _large_star(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges, num_partitions).withColumnRenamed(
        "node", "component"
    )
    return lookup_join(edges, min_neighbours, ["component"], "left").selectExpr(
        "node", "least(component, lowest) AS component"
    )


def _small_star(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges, num_partitions), ["node"])
    return joined.selectExpr(
        "if(component = lowest, node, component) AS node", "lowest AS component"
    ).distinct()


def _has_converged(edges: DataFrame, num_partitions: int) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, component, false) AS (node, is_leaf)"
    )
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(is_leaf) AND count(*) > 1 AS busy")
    )
    return nodes.filter("busy").coalesce(num_partitions).isEmpty()
