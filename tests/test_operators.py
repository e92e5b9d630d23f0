"""Tests for the generic operators against brute-force reference implementations."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    get_executed_plan,
    create_df,
    collect_sorted_rows,
    collect_sorted_values,
)
from wattsettle.operators import graphs, joins, ordered
from wattsettle.operators.alignment import sum_onto_spine, with_total_rows
from wattsettle.operators.similarity import find_nearest_texts


def test_lookup_is_broadcast_only_below_size_threshold(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df, lookup_df = spark.range(100), spark.range(10)
    assert "BroadcastHashJoin" in get_executed_plan(
        joins.join_lookup(df, lookup_df, "id")
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10)
    assert "Broadcast" not in get_executed_plan(joins.join_lookup(df, lookup_df, "id"))


@pytest.mark.parametrize("limit", [joins.BROADCAST_BYTES, 0])
def test_cross_join_catalog_returns_each_pair_once(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    df = create_df(spark, "row long", [(None,), *[(i,) for i in range(40)]])
    joined_df = joins.cross_join_catalog(
        df, create_df(spark, "entry string", [("a",), ("b",)]), ["row"]
    )
    assert collect_sorted_rows(joined_df, "row", "entry") == [
        (row, entry) for row in [None, *range(40)] for entry in "ab"
    ]


def test_replace_by_key_is_idempotent_and_null_safe(spark):
    existing_df = create_df(
        spark, "k int, v string", [(1, "old"), (1, "older"), (2, "kept"), (None, "old")]
    )
    updates_df = create_df(
        spark, "k int, v string", [(1, "new"), (3, "new"), (None, "new")]
    )
    upserted_df = joins.replace_by_key(existing_df, updates_df, ["k"])
    assert collect_sorted_rows(upserted_df) == [
        (None, "new"),
        (1, "new"),
        (2, "kept"),
        (3, "new"),
    ]
    assert collect_sorted_rows(
        joins.replace_by_key(upserted_df, updates_df, ["k"])
    ) == collect_sorted_rows(upserted_df)


def test_sources_are_aggregated_independently_for_spine_keys_only(spark):
    spine_df = create_df(spark, "k int", [(1,), (2,)])
    first_df = create_df(
        spark, "k int, a decimal(18,4)", [(1, 1), (1, 2), (1, None), (3, 9), (None, 9)]
    )
    second_df = create_df(spark, "k int, b long", [(1, 10), (1, 20)])
    assert collect_sorted_rows(sum_onto_spine(spine_df, first_df, second_df)) == [
        (1, 3, 30),
        (2, 0, 0),
    ]
    with_totals_df = with_total_rows(second_df, spine_df, ["b"])
    assert collect_sorted_rows(with_totals_df) == [
        (1, 10, False),
        (1, 20, False),
        (1, 30, True),
        (2, 0, True),
    ]


def test_running_aggregates_handle_dense_and_sparse_positions(spark):
    rng = random.Random(2)
    dense_positions = {
        centre + offset
        for centre in (0, 2**18, -(2**41), 2**41)
        for offset in range(-20, 20)
    }
    positions = sorted(
        {
            *dense_positions,
            *(rng.getrandbits(64) - 2**63 for _ in range(100)),
            -(2**63),
            2**63 - 1,
        }
    )
    values = {key: [rng.randint(-50, 99) for _ in positions] for key in "ab"}
    rows = [
        (key, *pair)
        for key in "ab"
        for pair in zip(positions, values[key], strict=True)
    ]
    df = create_df(
        spark, "k string, position long, v long", rng.sample(rows, len(rows))
    )

    def collect_running_values(operator) -> list:
        return [
            row[-1]
            for row in collect_sorted_rows(
                operator(df, ["k"], "position", "v", "x"), "k", "position", "x"
            )
        ]

    running_sums = collect_running_values(ordered.with_sum_before)
    assert running_sums == [
        value for key in "ab" for value in accumulate(values[key][:-1], initial=0)
    ]
    running_maxima = collect_running_values(ordered.with_max_before)
    assert running_maxima == [
        value for key in "ab" for value in [None, *accumulate(values[key][:-1], max)]
    ]


def test_sort_for_report_distributes_tied_rows_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(4000).selectExpr(
        "id", "1 AS k", "if(id % 100 = 0, NULL, 'same') AS name"
    )
    report_rows = (
        ordered.sort_for_report(df, ["k"], [3])
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert [row.name for row in report_rows] == [None] * 40 + ["same"] * 3960
    assert len({row.task for row in report_rows}) == 8


def test_finds_roots_of_long_chain_and_wide_tree(spark, either_join):
    parents = {("chain", node): node - 1 for node in range(1, 150)}
    parents |= {("tree", node): node // 7 for node in range(1, 150)}

    def find_root(key, node, depth=0):
        return (
            find_root(key, parents[key, node], depth + 1)
            if (key, node) in parents
            else (node, depth)
        )

    edges_df = create_df(
        spark,
        "k string, node long, parent long",
        [(*child, parent) for child, parent in parents.items()],
    )
    actual = collect_sorted_rows(
        graphs.with_roots(edges_df, ["k"]), "k", "node", "root", "depth"
    )
    assert actual == sorted((*child, *find_root(*child)) for child in parents)


def test_finds_connected_components_of_path_star_and_random_graphs(spark, either_join):
    rng = random.Random(3)
    path = rng.sample(range(120), 120)
    edges = [
        *zip(path, path[1:], strict=False),
        *[(399, leaf) for leaf in range(200, 300)],
        (7, 7),
        (900, 900),
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)]
    component_ids = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        edge for edge in edges if component_ids[edge[0]] != component_ids[edge[1]]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    components_df = graphs.smallest_linked(
        create_df(spark, "a long, b long", edges * 2)
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, min_node) for node, min_node in component_ids.items() if node != min_node
    )


def test_empty_graph_has_no_roots_or_components(spark):
    edges_df = create_df(spark, "k string, node long, parent long", [])
    assert (
        graphs.with_roots(edges_df, ["k"]).isEmpty()
        and graphs.smallest_linked(edges_df.drop("k")).isEmpty()
    )


def test_pointer_jumping_avoids_partition_skew_for_high_degree_root(
    spark, configure, no_small_lookups
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    edges_df = spark.range(1, 6001, 1, 4).selectExpr(
        "'k' AS k", "id AS node", "if(id % 3 = 0, 0, -id) AS parent"
    )
    paths_df = edges_df.selectExpr("*", "parent AS root", "1 AS depth", "false AS done")
    partition_sizes = collect_sorted_values(
        graphs._jump_pointers(paths_df, paths_df, ["k"])
        .groupBy(spark_partition_id())
        .count(),
        "count",
    )
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 3 * 6000 / 32


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_find_nearest_texts_matches_brute_force_search(spark, max_distance):
    rng = random.Random(4)

    def generate_words(count: int) -> list[str]:
        return sorted(
            {"".join(rng.choices("abñ😀", k=rng.randrange(11))) for _ in range(count)}
        )

    def find_nearest(text: str) -> tuple:
        distance, word, value = min(
            (edit_distance(text, word), word, value)
            for _, word, value in candidate_rows
        )
        return (
            (word, value, distance) if distance <= max_distance else (None, None, None)
        )

    texts = generate_words(500)
    candidate_rows = [
        (1, word, value) for word in generate_words(60) for value in (2, 1)
    ]
    candidates_df = create_df(
        spark,
        "k int, known_text string, value long",
        [*candidate_rows, *[(2, text, 0) for text in texts]],
    )
    probes_df = create_df(spark, "k int, text string", [(1, text) for text in texts])
    matches_df = find_nearest_texts(probes_df, candidates_df, ["k"], max_distance)
    assert collect_sorted_rows(matches_df) == [
        (1, text, *find_nearest(text)) for text in texts
    ]


def test_row_numbers_are_consecutive_across_partitions_of_skewed_key(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(900).selectExpr("int(id >= 800) AS k", "id")
    numbered_df = ordered.with_row_numbers(df, ["k"], ["id"], "place")
    assert collect_sorted_rows(numbered_df, "id", "place") == [
        (i, i % 800 + 1) for i in range(900)
    ]
