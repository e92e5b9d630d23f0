"""Connected components of linked documents: union-find within each edge partition, then a merge across partitions."""

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from wattsettle.operators.graphs import smallest_linked

EDGE_SCHEMA = "left bigint, right bigint"

_LINKS_PER_TASK = 100_000
# To bound memory, a task flushes its forest and starts a new one when it reaches this size.
_MAX_NODES = 500_000


class UnionFind:
    """Disjoint sets of integers, each rooted at its smallest member."""

    def __init__(self) -> None:
        self.parents: dict[int, int] = {}

    def find(self, node: int) -> int:
        """Return the smallest member of the node's set, applying path halving."""
        parents = self.parents
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    def union(self, left: int, right: int) -> None:
        """Merge the sets containing the two nodes."""
        low, high = sorted((self.find(left), self.find(right)))
        if low != high:
            self.parents[high] = low

    def links(self) -> pa.RecordBatch:
        """Return a minimal ``EDGE_SCHEMA`` batch for these sets: one edge from each non-root node to its root."""
        nodes = list(self.parents)
        endpoints = {"left": nodes, "right": [self.find(node) for node in nodes]}
        return pa.record_batch(
            {name: pa.array(ids, pa.int64()) for name, ids in endpoints.items()}
        )


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forest = UnionFind()
    for batch in batches:
        for left, right in zip(
            batch["left"].to_pylist(), batch["right"].to_pylist(), strict=True
        ):
            forest.union(left, right)
        if len(forest.parents) >= _MAX_NODES:
            yield forest.links()
            forest = UnionFind()
    yield forest.links()


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``smallest`` node in its component, omitting the smallest nodes themselves.

    ``edges`` should be materialized and follow ``EDGE_SCHEMA``. Small partitions are coalesced, because contracting
    more edges per task leaves less to merge across tasks.
    """
    num_partitions = math.ceil(edges.count() / _LINKS_PER_TASK)
    if not num_partitions:
        return edges.toDF("node", "smallest")
    return smallest_linked(
        edges.coalesce(num_partitions).mapInArrow(_contract_edges, EDGE_SCHEMA)
    )
