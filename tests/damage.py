"""Copy the source tables and inject every expected kind of data quality issue. All corruption is synthetic."""

import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wattsettle.schemas import TABLES

# Columns that identify or classify a row. They are never null and are excluded from corruption.
PROTECTED_COLUMNS = {
    "lookups": {"kind"},
    "month_terms": {"month"},
    "billing_uploads": {"file_name", "row_no", "received_at"},
    "billing_headers": {"header_id"},
    "billing_nodes": {"node_id"},
    "invoices": {"client_code", "feed"},
    "metered": {"client_code", "measure"},
    "prices": {"client_code", "price_set"},
}
TABLES_WITHOUT_DUPLICATES = {
    "month_terms",
    "billing_uploads",
    "billing_headers",
    "billing_nodes",
}
EDGE_CASE_STRINGS = [
    "",
    " ",
    "\t ",
    ' a,b;"c"\\ ',
    "line\r\nbreak\x01",
    "<&>_x0041_",
    "\\N",
    "null",
    "😀",
    "1e3",
    "-0",
]
CELL_CORRUPTION_RATE = 0.03


def _corrupt_value(value, other_row_value, rng: random.Random):
    candidates = [None, other_row_value]
    if isinstance(value, str):
        candidates += [
            value.swapcase(),
            value + "  ",
            " " + value,
            rng.choice(EDGE_CASE_STRINGS),
        ]
    elif isinstance(value, Decimal):
        quantum = Decimal(1).scaleb(value.as_tuple().exponent)
        candidates += [-value, Decimal(0), value + rng.randrange(1000) * quantum]
    elif isinstance(value, date):
        candidates += [value + timedelta(days=14), value.replace(year=2031, day=1)]
    elif isinstance(value, int):
        candidates += [-1, value + 1]
    elif isinstance(value, list):
        candidates += [[], [None, *value], [*value, *value]]
    return rng.choice(candidates)


def _make_corrupted_rows(
    table_name: str, rows: list[dict], rng: random.Random
) -> list[dict]:
    def corrupt_row(row: dict) -> dict:
        columns_to_corrupt = [
            column
            for column in row
            if column not in PROTECTED_COLUMNS.get(table_name, ())
            and rng.random() < CELL_CORRUPTION_RATE
        ]
        return row | {
            column: _corrupt_value(row[column], rng.choice(rows)[column], rng)
            for column in columns_to_corrupt
        }

    if table_name in TABLES_WITHOUT_DUPLICATES:
        return [corrupt_row(row) for row in rows if rng.random() > 0.03]
    corrupted_rows = [
        corrupt_row(row) for row in rows + rng.sample(rows, len(rows) // 4)
    ]
    null_row = {
        column: value if column in PROTECTED_COLUMNS.get(table_name, ()) else None
        for column, value in rows[0].items()
    }
    return [
        *corrupted_rows,
        *rng.sample(corrupted_rows, len(rows) // 10),
        null_row,
        null_row,
    ]


def _add_edge_case_contracts(contracts: list[dict]) -> list[dict]:
    first, last = contracts[0], contracts[-1]
    return [
        *contracts,
        first | {"contract_no": 101},
        first
        | {
            "contract_no": 102,
            "block": "k1",
            "period_start": date(2021, 2, 15),
            "period_end": date(2025, 3, 2),
        },
        last
        | {
            "contract_no": 103,
            "period_start": date(2023, 6, 1),
            "period_end": date(2023, 1, 1),
        },
        last
        | {
            "contract_no": 104,
            "client_code": "Z/É .",
            "alias_definitive": None,
            "client_name": None,
        },
    ]


def _make_ambiguous_lookups(lookups: list[dict], rng: random.Random) -> list[dict]:
    mapped_rows = [row for row in lookups if row["group_id"] and row["kind"] != "group"]
    return [
        *[
            row | {"group_id": rng.randrange(1, 31)}
            for row in rng.sample(mapped_rows, len(mapped_rows) // 20)
        ],
        {"kind": "concept", "label": "Ajuste de potencia", "concept_class": "energía "},
        {"kind": "group", "label": "brumavel ", "group_id": 31},
    ]


def write_corrupted_copy(source_dir: Path, target_dir: Path) -> None:
    """Copy a directory of source tables, injecting nulls, duplicates, typos and edge-case contracts."""
    rng = random.Random(7)
    for table_name in TABLES:
        source_table = pq.read_table(source_dir / f"{table_name}.parquet")
        rows = source_table.to_pylist()
        rows = (
            _add_edge_case_contracts(rows)
            if table_name == "contracts"
            else _make_corrupted_rows(table_name, rows, rng)
        )
        if table_name == "lookups":
            rows += _make_ambiguous_lookups(rows, rng)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            target_dir / f"{table_name}.parquet",
        )
