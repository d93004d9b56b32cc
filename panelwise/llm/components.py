"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.operators.skew import get_hot_key_threshold, skew_join
from panelwise.sources.scratch import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its component's ``root``, given integer edges (``a``, ``b``).

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each iteration merges every node
    into its first neighbor in a new pseudo-random order, shrinking any graph by a constant factor.
    Once the graph fits in one task, its roots are computed and propagated back through the merges.
    """
    edges, merges = checkpoint(edges), []
    while edges.count() > get_hot_key_threshold(edges.sparkSession):
        neighbors = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        representative = F.min_by(
            "neighbour", F.xxhash64(F.lit(len(merges)), "neighbour")
        )
        merges.append(
            checkpoint(neighbors.groupBy("node").agg(representative.alias("root")))
        )
        for endpoint in ("a", "b"):
            edges = skew_join(edges, merges[-1].toDF(endpoint, "root"), [endpoint])
            edges = edges.drop(endpoint).withColumnRenamed("root", endpoint)
        edges = edges.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = checkpoint(edges.distinct())

    roots = edges.repartition(1).mapInArrow(
        _resolve_components_locally, "node bigint, root bigint"
    )
    for merge in reversed(merges):
        joined = skew_join(merge, roots.toDF("root", "later"), ["root"], "left")
        roots = checkpoint(joined.selectExpr("node", "coalesce(later, root) AS root"))
    return roots


def find_component_roots(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the smallest node in each one's component."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        edges = root[edges]
    return nodes, nodes[root]


def _resolve_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        nodes, roots = find_component_roots(
            edges["a"].to_numpy(), edges["b"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "root": roots})
