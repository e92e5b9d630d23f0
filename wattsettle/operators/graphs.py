"""Root finding and connected components. For both, the iteration count grows logarithmically with path length.

Each iteration is checkpointed to the shared scratch directory, which truncates lineage and survives executor loss.
Adjacency lists are never collected, and the edges of high-degree nodes are distributed across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattsettle.operators.relational import extend, project, union_by_name, summarize
from wattsettle.operators.skew import join_salted
from wattsettle.storage.scratch import Scratch, materialize


def _jump_pointers(
    unfinished: DataFrame, paths: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Extend each unfinished path with the path from its current end node, doubling its length."""
    next_paths = project(
        paths, *key, root="node", next_root="root", next_depth="depth", next_done="done"
    )
    return project(
        join_salted(unfinished, next_paths, [*key, "root"], ["node"], "left"),
        *key,
        "node",
        "parent",
        root="coalesce(next_root, root)",
        depth="depth + coalesce(next_depth, 0)",
        done="coalesce(next_done, true)",
    )


def with_roots(edges: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``root`` and ``depth`` to the edges of a forest, given as one ``parent`` per ``key`` and ``node``.

    The graph must be acyclic. Each iteration writes only the unfinished paths, so a few long chains do not
    cause all the short ones to be rewritten.
    """
    with Scratch(edges.sparkSession) as scratch:
        latest, finished = (
            scratch.keep(extend(edges, root="parent", depth="1", done="false")),
            [],
        )
        while not (unfinished := latest.where("NOT done")).isEmpty():
            extended = scratch.keep(
                _jump_pointers(unfinished, union_by_name([*finished, latest]), key)
            )
            latest, finished = extended, [*finished, latest.where("done")]
        return materialize(
            project(
                union_by_name([*finished, latest]),
                *key,
                "node",
                "parent",
                "root",
                "depth",
            )
        )


def _large_star(edges: DataFrame) -> DataFrame:
    min_neighbors = summarize(edges, "high", lowest="min(low)").withColumnRenamed(
        "high", "low"
    )
    joined = join_salted(edges, min_neighbors, ["low"], ["high"], "left")
    return project(joined, "high", low="coalesce(lowest, low)").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    joined = join_salted(
        edges, summarize(edges, "high", lowest="min(low)"), ["high"], ["low"]
    )
    return project(joined, high="if(low = lowest, high, low)", low="lowest").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, is_leaf)")
    degrees = summarize(endpoints, "node", links="count(*)", is_leaf="max(is_leaf)")
    return degrees.where("is_leaf = 1 AND links > 1").isEmpty()


def smallest_linked(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``smallest`` node in its connected component, omitting nodes that map to themselves.

    ``pairs`` is a two-column edge list. Uses the alternating large-star and small-star
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    ordered_pairs = project(
        pairs.toDF("a", "b").where("a != b"), high="greatest(a, b)", low="least(a, b)"
    )
    with Scratch(pairs.sparkSession) as scratch:
        # Deduplicate first: edges are salted by their other endpoint, so duplicates would land in one partition.
        edges = scratch.keep(ordered_pairs.distinct())
        while not _is_star_forest(edges):
            edges = scratch.keep(_small_star(scratch.keep(_large_star(edges))))
        return materialize(project(edges, node="high", smallest="low"))
