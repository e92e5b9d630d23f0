"""Tests for the metering and price repair job, using hand-written rows."""

import pytest

from tests.market import make_price, make_reading, make_sources
from tests.support import assert_results_equal, collect_sorted_rows
from wattsettle.jobs.metering_repair import (
    repair_metering_and_compare,
    get_quarantine_table,
    repair_metering,
)
from wattsettle.operators import joins
from wattsettle.sources.tables import read_sources
from wattsettle.storage.folders import Folder

RETAINED_READINGS = [
    make_reading(line_no=5, generator_text="alfa_gx ", allocated=60),
    make_reading(line_no=5, allocated=1),
    make_reading(shift="B", line_no=None, allocated=2),
    make_reading(shift="B", line_no=None, allocated=3),
    make_reading(meter_key=None, line_no=1, allocated=4),
    make_reading(meter_key=None, line_no=2, allocated=5),
    make_reading(measure="power", meter_key="M2", line_no=9, allocated=0),
]
DUPLICATE_READINGS = [
    *[make_reading()] * 3,
    make_reading(line_no=None),
    make_reading(measure="power", line_no=8, allocated=0),
    RETAINED_READINGS[4],
]
RETAINED_PRICES = [
    make_price(),
    make_price(node="N 110", energy_price=1),
    make_price(node_hv=None, energy_price=2),
    make_price(node_hv=None, energy_price=3),
    make_price(price_set="resettled", energy_price=42, power_price=1),
]
DUPLICATE_PRICES = [
    make_price(energy_price=None, node_hv="se1"),
    make_price(price_set="resettled", energy_price=42, power_price=None),
]


@pytest.fixture
def src(spark):
    return make_sources(
        spark,
        metered=RETAINED_READINGS + DUPLICATE_READINGS,
        prices=RETAINED_PRICES + DUPLICATE_PRICES,
    )


def assert_repaired(spark, location: str) -> None:
    actual = read_sources(spark, location)
    expected = make_sources(spark, metered=RETAINED_READINGS, prices=RETAINED_PRICES)
    assert_results_equal(actual.metered, expected.metered)
    assert_results_equal(actual.prices, expected.prices)
    assert collect_sorted_rows(
        get_quarantine_table(spark, location, "metered").read(),
        "reason",
        "line_no",
        "allocated",
        "copies",
    ) == [
        ("repeat", 1, 4, 1),
        ("repeat", 1, 50, 2),
        ("superseded", None, 50, 1),
        ("superseded", 1, 50, 1),
        ("superseded", 8, 0, 1),
    ]
    quarantined_prices = collect_sorted_rows(
        get_quarantine_table(spark, location, "prices").read(),
        "reason",
        "energy_price",
        "copies",
    )
    assert quarantined_prices == [("double price", None, 1), ("double price", 42, 1)]


def test_interrupted_repair_reruns_idempotently_without_broadcast_joins(
    spark, src, tmp_path, monkeypatch, configure
):
    def touch_and_interrupt(folder, name, original_touch=Folder.touch):
        original_touch(folder, name)
        raise InterruptedError

    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "touch", touch_and_interrupt)
        repair_metering(src, str(tmp_path))
    repair_metering(src, str(tmp_path))
    assert_repaired(spark, str(tmp_path))
