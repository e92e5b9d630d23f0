"""Test data factories for a minimal market with one contract and one group. Rows default to that contract and group."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from tests.support import table
from wattsettle.schemas import TABLES
from wattsettle.sources.tables import Sources

MONTH = "2023-01-01"
TAG_V1 = "D1|Norte S.A.|ALFA ENERGY|Alfa Gen|C-B1|Supply B1"
TAG_V2 = "D1|Norte S.A.|ALFA ENERGY|C-B1"

_DEFAULT_NAMES = {
    "distributor_name": "Norte S.A.",
    "generator_text": "ALFA ENERGY",
    "contract_code": "C-B1",
    "point": "P1",
}
_DEFAULT_BILLING_KEYS = {
    "billing_id": 1,
    "month": MONTH,
    "distributor_id": 1,
    "generator_id": 1,
    "contract_id": 1,
    "point_id": 1,
}
_SUBSTATION_DEFAULTS = {
    "client_code": "A",
    "month": MONTH,
    "generator_text": "ALFA_GX",
    "source_block": "B1",
    "node_hv": "SE1",
}


def make_contract(**overrides) -> dict:
    names = {
        "generator": "Alfa",
        "alias_definitive": "ALF SPA",
        "alias_invoice": "ALF",
        "alias_metered": "ALFA_GX",
    }
    period = {"period_start": MONTH, "period_end": "2023-02-01"}
    return {
        "contract_no": 1,
        "client_code": "A",
        "tender": "T1",
        "block": "B1",
        **names,
        **period,
    } | overrides


def lookups(*extra_rows: dict) -> list[dict]:
    return [
        {"kind": "group", "label": "NORTE", "group_id": 1},
        {"kind": "concept", "label": "kWh", "concept_class": "Energía"},
        {"kind": "concept", "label": "kW", "concept_class": "Potencia"},
        {"kind": "tag_v1", "client_code": "A", "label": TAG_V1, "group_id": 1},
        {"kind": "tag_v2", "client_code": "A", "label": TAG_V2, "group_id": 1},
        {
            "kind": "contract_name",
            "client_code": "A",
            "label": "Norte - Alfa",
            "group_id": 1,
        },
        {"kind": "memo", "client_code": "A", "label": "January", "month": MONTH},
        *extra_rows,
    ]


def terms(**overrides) -> dict:
    dates = {"due_date": "2023-03-01", "payment_date": "2023-06-09"}
    return {
        "month": MONTH,
        "energy_factor": "1.02",
        "power_factor": "0.99",
        "daily_rate": "0.0002",
        **dates,
    } | overrides


def make_header(**overrides) -> dict:
    text_fields = {
        "distributor_code": "D1",
        "supplier_name": "Alfa Gen",
        "contract_text": "Supply B1",
        **_DEFAULT_NAMES,
    }
    return {
        "header_id": 1,
        "month": MONTH,
        "withdrawn_kwh": 980,
        **text_fields,
    } | overrides


def make_node(**overrides) -> dict:
    energy = {"energy": 1000, "energy_price": 50, "energy_total": 50_000}
    power = {"power": 10, "power_price": 4000, "power_total": 40_000}
    return {
        "node_id": 1,
        "header_id": 1,
        "node": "N 220",
        **energy,
        **power,
    } | overrides


def make_billing_v2_row(**overrides) -> dict:
    prices = {
        "energy_usd_mwh": 60,
        "power_usd_kw": 8,
        "fx": 800,
        "energy": 100,
        "energy_total": 4800,
    }
    return {
        "month": MONTH,
        "price_version": "ITD",
        "distributor_code": "D1",
        **_DEFAULT_NAMES,
        **prices,
    } | overrides


def make_billing_v3_row(**overrides) -> dict:
    amounts = {"energy": 200, "energy_usd": 10, "energy_total": 8000, "fx": 800}
    return {
        **_DEFAULT_BILLING_KEYS,
        "price_version": "ITD",
        "group_id": 1,
        **amounts,
    } | overrides


def make_dictionary_entry(**overrides) -> dict:
    return {**_DEFAULT_BILLING_KEYS, **_DEFAULT_NAMES} | overrides


def make_invoice(**overrides) -> dict:
    line = {
        "client_code": "A",
        "feed": "current",
        "folio": 1,
        "line_no": 1,
        "month": MONTH,
        "group_id": 1,
    }
    text_fields = {
        "generator_text": "ALF",
        "source_block": "B1",
        "contract_name": "Norte - Alfa",
        "memo": "January",
    }
    return {
        **line,
        **text_fields,
        "concept": "kWh",
        "quantity": 1000,
        "amount": 48_000,
    } | overrides


def make_reading(**overrides) -> dict:
    meter = {
        "meter_key": "M1",
        "shift": "A",
        "point": "P1",
        "point_lv": "L1",
        "distributor_name": "Norte",
    }
    quantities = {"reading": -200, "share": "0.25", "allocated": 50}
    return {
        **_SUBSTATION_DEFAULTS,
        "line_no": 1,
        "measure": "energy",
        **meter,
        **quantities,
    } | overrides


def make_price(**overrides) -> dict:
    return {
        **_SUBSTATION_DEFAULTS,
        "price_set": "in_force",
        "node": "N 220",
        "energy_price": 40,
        "power_price": 3000,
    } | overrides


def make_upload(**overrides) -> dict:
    cells = {
        "month_text": "20230101",
        "until_text": "20230131",
        "distributor_code": "D1",
        "kwh_text": "10",
        **_DEFAULT_NAMES,
    }
    nodes = [
        {
            "node": "N 220",
            "energy": "10",
            "energy_price": "5",
            "power": "1",
            "power_price": "100",
        }
    ]
    return {
        "file_name": "a.xlsx",
        "row_no": 2,
        "received_at": "2023-03-01",
        **cells,
        "nodes": nodes,
    } | overrides


def make_sources(spark: SparkSession, **rows: list[dict]) -> Sources:
    """Build Sources from the given rows. Contracts, lookups and terms have default rows; other tables default to empty."""
    tables = {
        "contracts": [make_contract()],
        "lookups": lookups(),
        "month_terms": [terms()],
    } | rows
    return Sources.opened_by(
        spark, lambda name: table(spark, name, tables.get(name, []))
    )


def write_source_tables(sources: Sources, output_dir: Path) -> str:
    """Write each source table as a Parquet file and return the output directory."""
    output_dir.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(sources.table(name).toArrow(), output_dir / f"{name}.parquet")
    return str(output_dir)
