"""Column types and declared schemas of the twelve source tables.

Energy is in kWh, power in kW and money in pesos, unless the column name contains ``usd``.
"""

from collections.abc import Mapping

Columns = Mapping[str, str]

TEXT = "string"
ID = "bigint"
DATE = "date"
TIME = "timestamp_ntz"
QUANTITY = "decimal(18,4)"
PRICE = "decimal(18,6)"
FACTOR = "decimal(12,8)"
MONEY = "decimal(20,4)"
TOTAL = "decimal(24,4)"

# A slice is a (contract, distributor group) pair. It is the unit of settlement, storage and reporting.
SLICE_KEY = ("contract_no", "group_id")
SLICE_MONTH_KEY = (*SLICE_KEY, "month")

# Join key between layout 3 billing rows and their dictionary.
LINK_KEY = (
    "billing_id",
    "month",
    "distributor_id",
    "generator_id",
    "contract_id",
    "point_id",
)

# Struct fields of a node entry in an uploaded billing row.
ENTRY_FIELDS = ("node", "energy", "energy_price", "power", "power_price")

# Tables in which every row belongs to one client, mapped to the column that identifies the row's source.
CLIENT_TABLES = {"invoices": "feed", "metered": "measure", "prices": "price_set"}

# Partition columns of the large source tables, so that jobs can prune to their own clients and months.
PARTITION_COLUMNS = {
    **{
        name: ("client_code", source_column, "month")
        for name, source_column in CLIENT_TABLES.items()
    },
    **dict.fromkeys(
        ("billing_headers", "billing_v2", "billing_v3", "billing_v3_dictionary"),
        ("month",),
    ),
    "billing_nodes": ("header_block",),
}
# Node lines have no month, so they are partitioned by ranges of about a million header IDs. A month spans few
# ranges if the database assigns IDs sequentially. Regardless of the IDs, there are at most 4,096 partitions.
DERIVED_PARTITION_COLUMNS = {"header_block": "shiftright(header_id, 20) & 4095"}

# Maximum number of rows in a worksheet.
MAX_SHEET_ROWS = 1_048_576


def columns_of_type(column_type: str, *names: str) -> dict[str, str]:
    """Map each column name to the given type."""
    return dict.fromkeys(names, column_type)


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {column_type}" for name, column_type in columns.items())


HEADER_TEXT_COLUMNS = (
    "code",
    "distributor_code",
    "distributor_name",
    "generator_text",
    "supplier_name",
    "contract_code",
    "point",
    "contract_text",
)
_WITHDRAWAL_COLUMNS = columns_of_type(QUANTITY, "withdrawn_kwh", "withdrawn_kw")
_LINK_COLUMNS = {**columns_of_type(ID, *LINK_KEY), "month": DATE}

TABLES: Mapping[str, Columns] = {
    "contracts": {
        "contract_no": ID,
        **columns_of_type(TEXT, "client_code", "client_name"),
        **columns_of_type(DATE, "period_start", "period_end"),
        **columns_of_type(
            TEXT,
            "tender",
            "generator",
            "block",
            "alias_definitive",
            "alias_invoice",
            "alias_metered",
        ),
    },
    "lookups": {
        **columns_of_type(TEXT, "kind", "client_code", "label"),
        **columns_of_type(ID, "group_id", "node_id"),
        "concept_class": TEXT,
        "month": DATE,
    },
    "month_terms": {
        "month": DATE,
        **columns_of_type(FACTOR, "energy_factor", "power_factor"),
        "fx": PRICE,
        "decree": TEXT,
        **columns_of_type(DATE, "due_date", "payment_date"),
        "daily_rate": FACTOR,
    },
    "billing_uploads": {
        "file_name": TEXT,
        "row_no": ID,
        "received_at": TIME,
        **columns_of_type(
            TEXT,
            "month_text",
            "until_text",
            *HEADER_TEXT_COLUMNS,
            "kwh_text",
            "kw_text",
            "zone",
        ),
        "nodes": f"array<struct<{to_ddl(columns_of_type(TEXT, *ENTRY_FIELDS))}>>",
    },
    "billing_headers": {
        "header_id": ID,
        "month": DATE,
        **columns_of_type(TEXT, *HEADER_TEXT_COLUMNS),
        **_WITHDRAWAL_COLUMNS,
        "zone": TEXT,
        "created_at": TIME,
    },
    "billing_nodes": {
        **columns_of_type(ID, "node_id", "header_id"),
        "node": TEXT,
        "energy": QUANTITY,
        "energy_price": PRICE,
        "energy_total": MONEY,
        "power": QUANTITY,
        "power_price": PRICE,
        "power_total": MONEY,
    },
    "billing_v2": {
        "month": DATE,
        **columns_of_type(
            TEXT,
            "price_version",
            "distributor_code",
            "distributor_name",
            "generator_text",
        ),
        **columns_of_type(TEXT, "contract_code", "point"),
        **_WITHDRAWAL_COLUMNS,
        **columns_of_type(TEXT, "zone", "node"),
        **columns_of_type(QUANTITY, "energy", "power"),
        **columns_of_type(PRICE, "energy_usd_mwh", "power_usd_kw", "fx"),
        **columns_of_type(MONEY, "energy_total", "power_total"),
    },
    "billing_v3": {
        **_LINK_COLUMNS,
        "price_version": TEXT,
        "group_id": ID,
        "zone_id": "int",
        "node_id": ID,
        **columns_of_type(QUANTITY, "energy", "power"),
        **columns_of_type(
            MONEY, "energy_usd", "power_usd", "energy_total", "power_total"
        ),
        "fx": PRICE,
    },
    "billing_v3_dictionary": {
        **_LINK_COLUMNS,
        **columns_of_type(
            TEXT, "point", "distributor_name", "generator_text", "contract_code"
        ),
        **_WITHDRAWAL_COLUMNS,
    },
    "invoices": {
        **columns_of_type(ID, "folio", "line_no"),
        **columns_of_type(TEXT, "client_code", "feed"),
        **columns_of_type(DATE, "period", "month"),
        **columns_of_type(TEXT, "contract_name", "concept", "memo"),
        "loaded_at": TIME,
        **columns_of_type(
            TEXT, "document_type", "seller", "buyer", "buyer_name", "distributor_key"
        ),
        **columns_of_type(TEXT, "source_block", "generator_text", "source_tender"),
        "group_id": ID,
        "node": TEXT,
        "quantity": QUANTITY,
        "unit_price": PRICE,
        "amount": MONEY,
        "article": TEXT,
        "account": ID,
    },
    "metered": {
        "line_no": ID,
        **columns_of_type(TEXT, "client_code", "measure"),
        "month": DATE,
        **columns_of_type(
            TEXT,
            "generator_text",
            "distributor_name",
            "source_block",
            "node_hv",
            "owner",
            "shift",
        ),
        **columns_of_type(TEXT, "meter_key", "point", "point_lv"),
        "reading": QUANTITY,
        "lv_hv_factor": FACTOR,
        "reading_hv": QUANTITY,
        **columns_of_type(FACTOR, "increment", "day_scaling"),
        **columns_of_type(QUANTITY, "block_quantity", "denominator"),
        "share": FACTOR,
        "allocated": QUANTITY,
    },
    "prices": {
        "month": DATE,
        **columns_of_type(
            TEXT,
            "client_code",
            "price_set",
            "generator_text",
            "source_block",
            "node_hv",
            "node",
        ),
        **columns_of_type(TEXT, "decree", "linked_decree", "tender_decree"),
        "offer_usd_mwh": PRICE,
        "indexation": FACTOR,
        **columns_of_type(PRICE, "energy_usd_mwh", "power_usd_kw", "fx"),
        **columns_of_type(FACTOR, "energy_factor", "power_factor"),
        **columns_of_type(PRICE, "ref_energy_price", "ref_power_price"),
        **columns_of_type(FACTOR, "energy_node_factor", "power_node_factor"),
        **columns_of_type(PRICE, "energy_price", "power_price"),
    },
}
