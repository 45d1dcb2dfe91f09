"""Connected components by alternating star contraction (Kiveris et al., 2014).

Each star step is an aggregation and a join, so a node with millions of edges is never collected into one task, and a
chain of any length collapses in a logarithmic number of steps. Before each step, every task contracts its own edges
locally in bounded chunks, which eliminates most iterations and keeps dense subgraphs out of the shuffle.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from helixrisk.operators.frames import rechunk_batches
from helixrisk.operators.joins import skew_safe_join
from helixrisk.staging import staged

EDGES_PER_MERGE = 1_000_000


def label_local_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node in ``range(n_nodes)`` with the lowest node in its component, given edges ``(left, right)``."""
    root = np.arange(n_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        left, right = root[left], root[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return root


def _contract_local_edges(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Replace each chunk of a partition's edges with stars of the same connectivity. Each centre gets a self-loop."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, chunk_size):
            nodes = pa.chunked_array(chunk[0].chunks + chunk[1].chunks).unique().sort()
            left, right = (
                pc.index_in(endpoints, nodes).to_numpy() for endpoints in chunk.columns
            )
            yield pa.record_batch(
                [nodes, nodes.take(label_local_components(len(nodes), left, right))],
                ["high", "low"],
            )

    node_type = edges.dtypes[0][1]
    return edges.mapInArrow(contract_partition, f"high {node_type}, low {node_type}")


def _summarise_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return the ``lowest`` of each node and its neighbours, and whether it is a star centre or leaf (``settled``)."""
    return (
        edges.selectExpr("explode(array(high, low)) AS node", "low")
        .groupBy("node")
        .agg(
            F.min("low").alias("lowest"),
            (F.min("low") == F.max("low")).alias("settled"),
        )
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace the lower endpoint of every edge with the lowest node in that endpoint's neighbourhood."""
    return skew_safe_join(
        edges, nodes.selectExpr("node AS low", "lowest"), ["low"]
    ).selectExpr("high", "lowest AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and all its lower neighbours to the lowest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined = skew_safe_join(edges, min_neighbours, ["high"])
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def connected_components(
    edge_list: DataFrame, edges_per_merge: int = EDGES_PER_MERGE
) -> DataFrame:
    """Label every ``node`` in a two-column edge list with its ``component``, the smallest node reachable from it."""
    oriented_edges = edge_list.select(
        greatest(*edge_list.columns).alias("high"),
        least(*edge_list.columns).alias("low"),
    ).dropna()
    stars = staged(_contract_local_edges(oriented_edges, edges_per_merge))
    edges = stars.filter("high != low")
    n_partitions = max(1, math.ceil(edges.count() / edges_per_merge))
    while True:
        edges = staged(
            _contract_local_edges(edges.coalesce(n_partitions), edges_per_merge).filter(
                "high != low"
            )
        )
        nodes = staged(_summarise_neighbourhoods(edges))
        if nodes.filter("NOT settled").isEmpty():
            break
        edges = _small_star(staged(_large_star(edges, nodes)))

    labels = nodes.select("node", "lowest").union(stars.filter("high = low"))
    return labels.groupBy("node").agg(F.min("lowest").alias("component"))
