"""Find near-duplicate 64-bit fingerprints by Hamming distance using sharded BK-trees.

In a BK-tree (Burkhard and Keller, 1973) a node's children are keyed by their Hamming distance to
it. By the triangle inequality, a probe at distance ``d`` from a node only needs to follow the edges
keyed ``d - radius`` to ``d + radius``.

When split into ``radius + 1`` bit blocks, fingerprints within the radius match on at least one. A
shard groups the fingerprints that match on a block, so a probe only searches its own shards' trees.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.functions.labels import lookup_expr
from panelwise.functions.literals import to_sql_literal_list
from panelwise.llm.components import find_component_roots
from panelwise.llm.words import expand_ranges
from panelwise.operators.skew import join_lookup
from panelwise.sources.scratch import checkpoint

_TREE_SCHEMA = (
    "shard bigint, nodes array<bigint>, parents array<int>, distances array<tinyint>"
)
_EDGE_SCHEMA = "a bigint, b bigint"
# Tree edge key = parent index * _NUM_DISTANCES + distance, where distance is 1 to 64.
_NUM_DISTANCES = 65
# Probes are searched in batches of this size to bound memory usage.
_PROBE_BATCH_SIZE = 512


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    radius: int,
    *,
    tree_nodes: int = 4096,
    broadcast_nodes: int = 500_000,
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting distinct ``fingerprint`` values within ``radius``.

    Tasks reduce their matching pairs to one edge per fingerprint, which preserves the connected
    components without emitting every pair.

    Trees are built on executors and hold at most ``tree_nodes`` fingerprints; singleton shards are
    skipped. If the trees total at most ``broadcast_nodes`` nodes, they are broadcast and the probes
    are not shuffled. Otherwise each tree is searched in its own partition, with the same result.
    """
    if not 0 <= radius < 64:
        raise ValueError("The radius must be from 0 to 63 bits")
    members = _shard_fingerprints(fingerprints, radius, max(tree_nodes, 2**radius))
    shards = members.groupBy("shard").agg(
        F.sort_array(F.collect_set("fingerprint")).alias("nodes")
    )
    trees = checkpoint(
        shards.filter("size(nodes) > 1").mapInArrow(build_trees, _TREE_SCHEMA)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forest = BKForest(batch)
            yield from forest.links(forest.nodes, forest.root_of_node, radius)

    if trees.selectExpr("nvl(sum(size(nodes)), 0)").first()[0] > broadcast_nodes:
        return trees.mapInArrow(search_partition, _EDGE_SCHEMA)
    trees_bc = fingerprints.sparkSession.sparkContext.broadcast(
        trees.toArrow().combine_chunks()
    )

    def search_broadcast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = BKForest(trees_bc.value)
        for batch in batches:
            tree_index = pc.index_in(batch["shard"], trees_bc.value["shard"])
            probes = batch["fingerprint"].filter(tree_index.is_valid()).to_numpy()
            yield from forest.links(
                probes, forest.roots[tree_index.drop_null().to_numpy()], radius
            )

    return members.mapInArrow(search_broadcast, _EDGE_SCHEMA)


def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build a BK-tree for each list of distinct ``nodes``, adding ``parents`` and ``distances``.

    The first node is the root and is its own parent. All trees in a batch are built level by level.
    """
    for batch in batches:
        nodes, offsets, root = _flatten(batch["nodes"])
        parent = root.copy()
        distance = np.zeros(len(nodes), np.int8)
        pending = np.flatnonzero(root != np.arange(len(nodes)))
        while len(pending):
            distance[pending] = _hamming_distance(
                nodes[pending], nodes[parent[pending]]
            )
            edge_keys = parent[pending] * _NUM_DISTANCES + distance[pending]
            # The first node per edge key becomes the child; the rest are inserted below it.
            _, first_index, inverse = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            child = pending[first_index[inverse]]
            pending, child = pending[child != pending], child[child != pending]
            parent[pending] = child
        parents = pa.ListArray.from_arrays(offsets, (parent - root).astype(np.int32))
        distances = pa.ListArray.from_arrays(offsets, distance)
        yield batch.append_column("parents", parents).append_column(
            "distances", distances
        )


class BKForest:
    """BK-trees from :func:`build_trees`, stored as flat arrays for vectorized search."""

    def __init__(self, trees: pa.RecordBatch | pa.Table):
        self.nodes, offsets, self.root_of_node = _flatten(trees["nodes"])
        self.roots = offsets[:-1]
        parents = pc.list_flatten(trees["parents"]).to_numpy() + self.root_of_node
        edge_keys = (
            parents * _NUM_DISTANCES + pc.list_flatten(trees["distances"]).to_numpy()
        )
        self._children = np.argsort(edge_keys)
        self._edges = edge_keys[self._children]

    def search(self, probes: np.ndarray, roots: np.ndarray, radius: int) -> np.ndarray:
        """Return a 2 x N array pairing each probe with the nodes within ``radius`` in its tree."""
        matches, node = [], roots
        while len(probes):
            distance = _hamming_distance(probes, self.nodes[node])
            is_match = distance <= radius
            matches.append([probes[is_match], self.nodes[node[is_match]]])
            min_key = node * _NUM_DISTANCES + np.maximum(distance - radius, 1)
            max_key = node * _NUM_DISTANCES + np.minimum(distance + radius, 64)
            probe_index, edge_index = expand_ranges(
                self._edges.searchsorted(min_key),
                self._edges.searchsorted(max_key, "right"),
            )
            probes = probes[probe_index]
            node = self._children[edge_index]
        return np.concatenate(matches, axis=1)

    def links(
        self, probes: np.ndarray, roots: np.ndarray, radius: int
    ) -> Iterator[pa.RecordBatch]:
        """For each probe batch, yield acyclic edges connecting the pairs from :meth:`search`."""
        for start in range(0, len(probes), _PROBE_BATCH_SIZE):
            batch_slice = slice(start, start + _PROBE_BATCH_SIZE)
            probe, node = self.search(probes[batch_slice], roots[batch_slice], radius)
            a, b = find_component_roots(probe, node)
            yield pa.record_batch({"a": a[a != b], "b": b[a != b]})


def _hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def _flatten(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened values, the list offsets and the start offset of each value's list."""
    sizes = pc.list_value_length(lists).to_numpy()
    offsets = np.append(0, np.cumsum(sizes))
    return pc.list_flatten(lists).to_numpy(), offsets, np.repeat(offsets[:-1], sizes)


def _shard_fingerprints(
    fingerprints: DataFrame, radius: int, max_size: int
) -> DataFrame:
    """Assign fingerprints to shards of up to ``max_size`` so near duplicates share at least one.

    An oversized shard, such as a large cluster of near duplicates, is split again on blocks of its
    free bits, i.e. those on which its members can still differ.
    """
    members = fingerprints.selectExpr("fingerprint", "0L AS shard", "-1L AS free")
    masks, completed = {-1}, []
    while True:
        submasks = {
            mask: set(_leave_one_block_out_masks(mask, radius + 1)) for mask in masks
        }
        masks = set().union(*submasks.values())
        mask_col = lookup_expr(
            {
                mask: f"array({to_sql_literal_list(submasks[mask])})"
                for mask in submasks
            },
            "free",
        )
        members = members.withColumn(
            "rest", F.explode(mask_col.cast("array<bigint>"))
        ).selectExpr(
            "fingerprint",
            "xxhash64(shard, rest, fingerprint & ~rest) AS shard",
            "rest AS free",
        )
        oversized_shards = (
            members.groupBy("shard").count().filter(f"count > {max_size}")
        )
        if oversized_shards.count() == 0:
            return reduce(DataFrame.unionByName, completed, members).select(
                "shard", "fingerprint"
            )
        flagged = checkpoint(join_lookup(members, oversized_shards, ["shard"], "left"))
        completed.append(flagged.filter("count IS NULL").drop("count"))
        members = flagged.filter("count IS NOT NULL").drop("count")


def _leave_one_block_out_masks(mask: int, num_blocks: int) -> list[int]:
    """Split the set bits of a signed 64-bit ``mask`` into blocks and clear each block in turn."""
    bits = [
        bit for bit in (*(1 << shift for shift in range(63)), -(1 << 63)) if mask & bit
    ]
    return [mask - sum(bits[block::num_blocks]) for block in range(num_blocks)]
