"""Tests that streaming jobs match their batch equivalents despite out-of-order input and a mid-run restart."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from tests.market import make_reading, make_sources
from tests.support import (
    assert_results_equal,
    get_executed_plan,
    collect_sorted_rows,
    table,
)
from wattsettle.functions.decimals import total, sum_aggregates
from wattsettle.operators.relational import extend, project, union_by_name, summarize
from wattsettle.plans import settlement
from wattsettle.plans.billing import adjusted_totals, with_factors
from wattsettle.plans.invoices import issued_invoices
from wattsettle.plans.metering import ENERGY, POWER, metered_valued
from wattsettle.schemas import SLICE_MONTH_KEY
from wattsettle.sources.tables import read_sources
from wattsettle.storage.folders import Folder
from wattsettle.streaming import billing, invoices, metering
from wattsettle.streaming.runner import read_source_stream


@pytest.fixture
def src(spark, damaged_dir, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    return read_sources(spark, damaged_dir)


@pytest.fixture
def stream_with_a_stop(spark, src, damaged_dir, tmp_path, monkeypatch):
    """Run a job on half of its input, optionally fail it right after a commit, then restart it with the rest."""

    def write_input_batch(name: str, batch_index: int) -> None:
        arrow_table = pq.read_table(f"{damaged_dir}/{name}.parquet")
        shuffled_indices = random.Random(5).sample(
            range(len(arrow_table)), len(arrow_table)
        )
        (tmp_path / name).mkdir(exist_ok=True)
        pq.write_table(
            arrow_table.take(shuffled_indices[batch_index::2]),
            tmp_path / name / f"{batch_index}.parquet",
        )

    def run_with_restart(
        start_query, table_names: list[str], fail_after_table: str | None
    ) -> str:
        def touch_and_fail(folder, name, original_touch=Folder.touch):
            original_touch(folder, name)
            if f"/{fail_after_table}/" in folder.location:
                raise InterruptedError

        def process_batch(batch_index: int) -> None:
            for name in table_names:
                write_input_batch(name, batch_index)
            input_streams = {
                name: read_source_stream(spark, str(tmp_path / name), name, 1)
                for name in table_names
            }
            start_query(src.replace(**input_streams), location).awaitTermination()

        location = str(tmp_path / "job")
        if fail_after_table:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(Folder, "touch", touch_and_fail)
                process_batch(0)
        else:
            process_batch(0)
        process_batch(1)
        return location

    return run_with_restart


def test_billed_totals_match_batch(spark, src, stream_with_a_stop):
    location = stream_with_a_stop(invoices.start_billed_totals, ["invoices"], "totals")
    expected_df = summarize(
        issued_invoices(src),
        *SLICE_MONTH_KEY,
        line_count="count(*)",
        billed_kwh=total("energy"),
        billed_kw=total("power"),
        billed=total("coalesce(energy_amount, power_amount)"),
        last_loaded_at="max(loaded_at)",
    )
    assert_results_equal(
        invoices.billed_totals_table(spark, location).read(), expected_df
    )


def test_resettlement_results_match_batch(spark, src, stream_with_a_stop):
    location = stream_with_a_stop(
        invoices.start_resettlement, ["invoices", "billing_v3"], "months"
    )
    statement_df = settlement.contract_statement(src)
    expected_df = settlement.aggregate_by_slice(
        src, statement_df, "billed", "definitive", "interest", "total"
    )
    assert_results_equal(
        invoices.resettlement_results_table(spark, location).read(), expected_df
    )


def test_metered_valuation_matches_batch(spark, src, stream_with_a_stop):
    location = stream_with_a_stop(metering.start_valuation, ["metered"], "totals")
    detail_df = union_by_name(
        extend(metered_valued(src, measure), measure=lit(measure))
        for measure in (ENERGY, POWER)
    )
    sum_exprs = sum_aggregates("allocated", "v_total", "r_total")
    expected_df = summarize(
        detail_df, *SLICE_MONTH_KEY, "measure", valued_rows="count(*)", **sum_exprs
    )
    assert_results_equal(
        metering.valuation_totals_table(spark, location).read(), expected_df
    )


def test_lines_join_late_arriving_headers_after_restart(spark, src, stream_with_a_stop):
    location = stream_with_a_stop(
        billing.start_line_pairing, ["billing_headers", "billing_nodes"], None
    )
    paired_df = billing.read_paired_lines(spark, location)
    batch_joined_df = with_factors(
        src.billing_nodes.join(src.billing_headers, "header_id"), src.month_terms
    )
    assert_results_equal(
        paired_df, project(batch_joined_df, *paired_df.columns, **adjusted_totals())
    )


def test_late_arriving_reading_does_not_overwrite_newer_reading(spark, tmp_path):
    batches = [
        [
            make_reading(line_no=5, reading=-10),
            make_reading(shift="B", line_no=None),
            make_reading(shift="C", line_no=1, reading=-1),
        ],
        [
            make_reading(line_no=4, reading=-99),
            make_reading(shift="B", line_no=-3),
            make_reading(line_no=9, reading=None),
        ],
        [
            make_reading(shift="C", line_no=1, reading=-2),
            make_reading(measure="power", line_no=9),
            make_reading(meter_key=None),
        ],
    ]
    (tmp_path / "in").mkdir()
    for batch_index, rows in enumerate(batches):
        pq.write_table(
            table(spark, "metered", rows).toArrow(),
            tmp_path / "in" / f"{batch_index}.parquet",
        )
        streaming_src = make_sources(spark).replace(
            metered=read_source_stream(spark, str(tmp_path / "in"), "metered")
        )
        metering.start_latest_readings(
            streaming_src, str(tmp_path), state_partitions=3
        ).awaitTermination()
    latest_rows = collect_sorted_rows(
        metering.LatestReadings(spark, str(tmp_path)).read(),
        "shift",
        "line_no",
        "reading",
        "corrected",
    )
    assert latest_rows == [
        ("A", 5, -10, True),
        ("B", -3, -200, False),
        ("C", 1, -2, True),
    ]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    assert sorted(path.name for path in tmp_path.glob("checkpoint/state/0/[0-9]*")) == [
        "0",
        "1",
        "2",
    ]


def test_compaction_rewrites_only_changed_months(spark, tmp_path):
    readings = metering.LatestReadings(spark, str(tmp_path), fold_after=1)
    for line_no, month in enumerate(["2023-01-01", *["2023-02-01"] * 4]):
        updates_df = table(
            spark, "metered", [make_reading(month=month, line_no=line_no)]
        )
        readings.upsert(project(updates_df, *readings.columns, corrected="false"))
    assert collect_sorted_rows(readings.read(), "line_no") == [(0,), (4,)]
    assert [
        len(list(month_dir.glob("data/*")))
        for month_dir in sorted(tmp_path.glob("months/*"))
    ] == [1, 4]


def test_scan_count_does_not_grow_with_compacted_months(spark, tmp_path):
    scan_counts = []
    for num_months in (1, 6):
        readings = metering.LatestReadings(
            spark, str(tmp_path / str(num_months)), fold_after=0
        )
        updates_df = table(
            spark,
            "metered",
            [
                make_reading(month=f"2023-0{i + 1}-01", line_no=i)
                for i in range(num_months)
            ],
        )
        readings.upsert(project(updates_df, *readings.columns, corrected="false"))
        assert collect_sorted_rows(readings.read(), "line_no") == [
            (i,) for i in range(num_months)
        ]
        scan_counts.append(get_executed_plan(readings.read()).count("FileScan parquet"))
    assert scan_counts[0] == scan_counts[1] > 0
