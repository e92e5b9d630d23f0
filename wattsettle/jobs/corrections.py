"""Upsert corrected and new withdrawals into the stored billing headers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number

from wattsettle.functions.dates import utc_now, timestamp_ntz_literal
from wattsettle.functions.text import fold
from wattsettle.jobs.loading import BillingStore
from wattsettle.operators.identifiers import highest_local_id, with_new_ids
from wattsettle.operators.relational import extend, project, union_by_name
from wattsettle.quality.uploads import accepted_rows, with_failures
from wattsettle.schemas import PARTITION_COLUMNS
from wattsettle.storage.parts import Part
from wattsettle.storage.scratch import Scratch, materialize

_MERGE_KEY = ["month", "contract_key", "point_key"]
_QUANTITY_COLUMNS = ("withdrawn_kwh", "withdrawn_kw")


def _with_merge_keys(df: DataFrame) -> DataFrame:
    return extend(df, contract_key=fold("contract_code"), point_key=fold("point"))


def _get_latest_uploads(uploads: DataFrame) -> DataFrame:
    latest_first = Window.partitionBy(*_MERGE_KEY).orderBy(
        *map(desc, ("received_at", "file_name", "row_no"))
    )
    accepted = _with_merge_keys(accepted_rows(with_failures(uploads))).drop("nodes")
    return extend(accepted, place=row_number().over(latest_first)).where("place = 1")


def merge_corrections(store: BillingStore, uploads: DataFrame) -> DataFrame:
    """Upsert the latest accepted upload for each month, contract and point into the billing headers.

    An upload updates the quantities of every header with its merge key, or is inserted if none matches.
    Only the month partitions present in the uploads are joined and overwritten, all in a single commit. Returns the
    full table, with each header's ``action`` (updated, inserted or kept) and the ``file_name`` of the upload that
    was applied.
    """
    headers = store.headers.read()
    columns = (*headers.columns, "action", "file_name")
    with Scratch(store.spark) as scratch:
        latest_uploads = scratch.keep(_get_latest_uploads(uploads))
        affected_months = Part.of(latest_uploads, "month")
        target = _with_merge_keys(headers.where(affected_months.holds()))
        corrections = project(
            latest_uploads,
            *_MERGE_KEY,
            "file_name",
            **{f"new_{name}": name for name in _QUANTITY_COLUMNS},
        )
        existing = project(
            target.join(corrections, _MERGE_KEY, "left"),
            *columns,
            action="if(file_name IS NULL, 'kept', 'updated')",
            **{
                name: f"if(file_name IS NULL, {name}, new_{name})"
                for name in _QUANTITY_COLUMNS
            },
        )
        unmatched = latest_uploads.join(
            target.select(*_MERGE_KEY).distinct(), _MERGE_KEY, "left_anti"
        )
        max_header_id = highest_local_id(
            headers.select("header_id"), store.nodes.read().select("header_id")
        )
        new_headers = with_new_ids(unmatched, "header_id", _MERGE_KEY, max_header_id)
        inserted = project(
            new_headers,
            *columns,
            action="'inserted'",
            created_at=timestamp_ntz_literal(utc_now()),
        )
        merged = materialize(union_by_name([existing, inserted]))
    if affected_months.values["month"]:
        store.headers.replace_parts(
            project(merged, *headers.columns),
            [affected_months],
            PARTITION_COLUMNS["billing_headers"],
        )
    return union_by_name(
        [merged, extend(headers.where(~affected_months.holds()), action="'kept'")]
    )
