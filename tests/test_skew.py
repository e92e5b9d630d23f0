"""Tests for the salted join: equivalence to an unsalted join and even distribution of rows across partitions."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import collect_sorted_rows, collect_sorted_values
from wattsettle.operators.skew import find_hot_keys, join_salted

pytestmark = pytest.mark.usefixtures("no_small_lookups")


@pytest.fixture
def rows(spark):
    return spark.range(0, 6000, 1, 4).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id > 10 THEN id END AS k"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    lookup_df = spark.range(4000).selectExpr(
        "nullif(id % 3000, 20) AS k", "id AS value"
    )
    assert collect_sorted_rows(
        join_salted(rows, lookup_df, ["k"], ["id"], how)
    ) == collect_sorted_rows(rows.join(lookup_df, "k", how))


def test_hot_key_is_distributed_across_partitions(spark, configure, rows):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    joined_df = join_salted(rows, spark.range(6000).toDF("k"), ["k"], ["id"])
    partition_sizes = collect_sorted_values(
        joined_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes) < 3 * 6000 / 32


def test_salted_join_handles_inaccurate_key_counts_and_empty_inputs(spark, rows):
    lookup_df = spark.range(50).toDF("k")
    counts_df = spark.range(1).selectExpr("11L AS k", "1000 AS count")
    assert collect_sorted_rows(
        join_salted(rows, lookup_df, ["k"], ["id"], counts=counts_df)
    ) == collect_sorted_rows(rows.join(lookup_df, "k"))
    assert join_salted(rows.where("id < 0"), lookup_df, ["k"], ["id"]).isEmpty()
    assert (
        join_salted(rows, lookup_df.where("k < 0"), ["k"], ["id"], "left").count()
        == 6000
    )


def test_hot_key_and_salt_bucket_counts_are_bounded(spark):
    counts_df = spark.range(1, 2000).selectExpr("id AS k", "1000000 DIV id AS count")
    buckets_per_key = collect_sorted_values(
        find_hot_keys(counts_df, ["k"], 64), "_lanes"
    )
    assert 0 < len(buckets_per_key) < 64 and sum(buckets_per_key) < 2 * 64
