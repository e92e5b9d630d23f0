"""Tests for physical plan properties that determine scalability on a large cluster."""

import re

import pytest
from pyspark.sql.functions import explode, lit, sequence

from tests.market import (
    make_billing_v3_row,
    make_dictionary_entry,
    make_header,
    make_invoice,
    make_node,
    make_price,
    make_reading,
    make_sources,
)
from tests.support import get_executed_plan, collect_sorted_rows, collect_sorted_values
from wattsettle.audits.invoice_lines import audit_invoice_prices
from wattsettle.catalog import QUERIES
from wattsettle.operators import joins
from wattsettle.operators.joins import join_summary
from wattsettle.operators.lookups import concept_classes, node_names, settled_groups
from wattsettle.operators.relational import extend
from wattsettle.plans import settlement
from wattsettle.plans.invoices import issued_invoices
from wattsettle.sources.tables import read_sources, read_table

FACT_TABLES = (
    "invoices",
    "billing_headers",
    "billing_v2",
    "billing_v3",
    "billing_v3_dictionary",
)

# Spark's default AQE skew join handling, with thresholds scaled down for test data.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
}


@pytest.fixture(autouse=True)
def as_if_large(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "5000",
        }
    )


def find_file_scans(plan: str, table_name: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table_name}.parquet" in line
    ]


@pytest.mark.parametrize(
    "name",
    [
        "best_available_resettlement",
        "history_resettlement",
        "tag_suggestions",
        "folio_gaps",
        "invoice_audit_sample",
        "price_carry_forward",
        "top_resettled_points",
    ],
)
def test_plans_avoid_python_udfs_nested_loop_joins_and_single_partitions(
    spark, small_dir, name
):
    plan = get_executed_plan(QUERIES[name](spark, small_dir))
    assert not re.search(
        "Python|InArrow|InPandas|CartesianProduct|NestedLoop|SinglePartition", plan
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("folio_gaps", "invoices"),
        ("top_resettled_points", "metered"),
        ("approx_active_meters", "metered"),
        ("metered_resettlement", "metered"),
    ],
)
def test_large_table_is_scanned_once(spark, small_dir, name, table):
    assert (
        len(find_file_scans(get_executed_plan(QUERIES[name](spark, small_dir)), table))
        == 1
    )


@pytest.mark.parametrize("dictionary", [settled_groups, node_names, concept_classes])
def test_lookup_is_shuffled_only_if_too_large_to_broadcast(
    spark, small_dir, monkeypatch, dictionary
):
    lookups_df = read_table(spark, small_dir, "lookups")
    small_df = dictionary(lookups_df)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    large_df = dictionary(lookups_df)
    assert "Exchange" not in get_executed_plan(
        small_df
    ) and "Coalesce" not in get_executed_plan(large_df)
    assert collect_sorted_rows(small_df) == collect_sorted_rows(large_df) != []


def test_audit_sample_uses_materialized_documents_and_broadcast_join_on_client(
    spark, small_dir
):
    plan = get_executed_plan(QUERIES["invoice_audit_sample"](spark, small_dir))
    assert not find_file_scans(plan, "invoices") and re.search(
        r"BroadcastHashJoin \[client_code#\d+\]", plan
    )


@pytest.mark.parametrize(
    "name", ["definitive_billing", "unmapped_tags", "slice_overlaps"]
)
def test_large_tables_are_not_cross_joined_with_contracts(spark, small_dir, name):
    assert "_lane" not in get_executed_plan(QUERIES[name](spark, small_dir))


def test_price_audit_avoids_join_explosion_on_hot_key(spark):
    src = make_sources(
        spark, invoices=[make_invoice(node="N 220")], prices=[make_price()]
    )
    sequence_col = explode(sequence(lit(1), lit(100_000).cast("long")))
    lines_df = extend(
        extend(src.invoices, folio=sequence_col),
        unit_price="CAST(folio + 0.5 AS decimal(18,6))",
    )
    prices_df = extend(
        extend(src.prices, number=sequence_col),
        energy_price="CAST(number AS decimal(18,6))",
    )
    mispriced_df = audit_invoice_prices(
        src.replace(invoices=lines_df, prices=prices_df)
    )
    assert collect_sorted_values(mispriced_df, "expected_price") == list(range(1, 50))


def test_client_period_filter_is_pushed_down_and_unused_columns_are_pruned(
    spark, sample_dir
):
    src = read_sources(spark, sample_dir)
    src = src.for_clients(src.client_codes[1:2])
    plan = get_executed_plan(settlement.monthly_resettlement(src))
    for table_name in FACT_TABLES:
        (scan,) = find_file_scans(plan, table_name)
        assert f"GreaterThanOrEqual(month,{src.period[0]})" in scan
        assert f"LessThanOrEqual(month,{src.period[1]})" in scan
    assert "energy_price" not in find_file_scans(plan, "billing_nodes")[0]


def test_period_filter_prunes_month_partitions(spark, tmp_path):
    rows = [make_invoice(month=month) for month in ("2022-12-01", "2023-01-01", None)]
    src = make_sources(spark, invoices=rows)
    src.invoices.write.partitionBy("month").parquet(f"{tmp_path}/invoices.parquet")
    issued_df = issued_invoices(
        src.replace(invoices=read_table(spark, str(tmp_path), "invoices"))
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*month#\d+ >= 2023-01-01",
        get_executed_plan(issued_df),
    )
    assert collect_sorted_values(issued_df, "energy_amount") == [48_000]


def test_slice_filter_is_applied_before_invoice_shuffle(spark, sample_dir):
    slices_df = spark.range(1, 3).selectExpr(
        "id AS contract_no", "id % 2 + 1 AS group_id"
    )
    statement_df = settlement.contract_statement(
        read_sources(spark, sample_dir).for_slices(slices_df)
    )
    plan_above_scan = get_executed_plan(statement_df).split("/invoices.parquet")[0]
    assert "LeftSemi" in plan_above_scan.split("Exchange hashpartitioning")[-1]


@pytest.mark.parametrize(
    ("hot_table", "varying", "plan", "definitive"),
    [
        ("metered", "line_no", settlement.metered_resettlement, 20_000 * 2 * 2000),
        (
            "billing_nodes",
            "node_id",
            settlement.monthly_resettlement,
            20_000 * 90_600 + 8160,
        ),
        (
            "billing_v3",
            "node_id",
            settlement.monthly_resettlement,
            90_600 + 20_000 * 8160,
        ),
    ],
)
def test_skewed_join_key_is_split_across_tasks(
    spark, configure, hot_table, varying, plan, definitive
):
    configure(LOW_SKEW_THRESHOLD_CONF)
    src = make_sources(
        spark,
        billing_headers=[make_header()],
        billing_nodes=[make_node()],
        billing_v3=[make_billing_v3_row()],
        billing_v3_dictionary=[make_dictionary_entry()] * 1000,
        metered=[make_reading()],
        prices=[make_price(), make_price(), make_price(price_set="resettled")],
    )
    skewed_df = src.table(hot_table).withColumn(
        varying, explode(sequence(lit(1), lit(20_000).cast("long")))
    )
    result_df = plan(src.replace(**{hot_table: skewed_df.repartition(8)}))
    assert "skew=true" in get_executed_plan(result_df)
    assert max(collect_sorted_values(result_df, "definitive")) == definitive


def test_join_summary_splits_skewed_key(spark, configure):
    configure(LOW_SKEW_THRESHOLD_CONF)
    skewed_df = spark.range(0, 20_000, 1, 8).selectExpr(
        "id", "if(id % 100 = 0, id, -1) AS k"
    )
    joined_df = join_summary(skewed_df, skewed_df.groupBy("k").count(), ["k"])
    assert "skew=true" in get_executed_plan(joined_df)
    assert collect_sorted_values(joined_df, "count") == [1] * 200 + [19_800] * 19_800
