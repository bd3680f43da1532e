"""Find connected components using union-find within partitions and star contraction across them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from firnline.operators.components import connected_components

EDGE_SCHEMA = "node long, other long"

_EDGES_PER_BATCH = 500_000


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Given edges (`node`, `other`), return each non-root node with the smallest node in its component as `root`.

    Each task merges a bounded number of edges at a time and emits only node-to-root edges.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest, n_edges = UnionFind(), 0
        for batch in batches:
            forest.unite(batch["node"].to_numpy(), batch["other"].to_numpy())
            n_edges += batch.num_rows
            if n_edges >= _EDGES_PER_BATCH:
                yield forest.links_to_roots()
                forest, n_edges = UnionFind(), 0
        yield forest.links_to_roots()

    return connected_components(
        edges_df.select("node", "other").mapInArrow(contract_edges, EDGE_SCHEMA)
    )


class UnionFind:
    """Disjoint sets with path halving. The root of a set is its smallest node."""

    def __init__(self) -> None:
        self._parents: dict[int, int] = {}

    def unite(self, src_nodes: np.ndarray, dst_nodes: np.ndarray) -> None:
        for src, dst in zip(src_nodes.tolist(), dst_nodes.tolist()):
            src_root = self._root(src)
            dst_root = self._root(dst)
            if src_root != dst_root:
                self._parents[max(src_root, dst_root)] = min(src_root, dst_root)

    def links_to_roots(self) -> pa.RecordBatch:
        nodes = list(self._parents)
        roots = [self._root(node) for node in nodes]
        return pa.record_batch(
            {"node": pa.array(nodes, pa.int64()), "other": pa.array(roots, pa.int64())}
        )

    def _root(self, node: int) -> int:
        parents = self._parents
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node
