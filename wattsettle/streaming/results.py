"""Incrementally update stored resettlements using each client's template as late invoices arrive.

The initial load reads the sources once and stores each slice's monthly totals. Later updates are incremental: a
batch adds its new lines to the totals and recomputes the affected slices, and a revised template recomputes that
client's slices. Neither rereads the billing or earlier invoices.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from wattsettle.functions.dates import timestamp_ntz_literal
from wattsettle.jobs import results
from wattsettle.operators.alignment import sum_onto_spine
from wattsettle.operators.relational import project
from wattsettle.plans import settlement
from wattsettle.plans.billing import definitive_billing
from wattsettle.plans.invoices import issued_invoices
from wattsettle.plans.rules import TEMPLATE_COLUMNS, Templates, templates_in
from wattsettle.plans.settlement import SIDE_MEASURE_COLUMNS, select_invoiced_measures
from wattsettle.plans.slices import window_months
from wattsettle.schemas import (
    DATE,
    ID,
    SLICE_KEY,
    SLICE_MONTH_KEY,
    TIME,
    TOTAL,
    columns_of_type,
)
from wattsettle.sources.tables import Sources
from wattsettle.storage.scratch import Scratch
from wattsettle.storage.tables import KeyedTable, StoredTable
from wattsettle.streaming.runner import batch_write_id, start

_INITIAL_WRITE_ID = "opening"


def _issued_lines_with_digest(src: Sources) -> DataFrame:
    """Return each issued line's key, load time and measures, plus a full-row hash (``digest``) for deduplication."""
    lines = issued_invoices(src)
    digest = (
        "unhex(sha2(to_json(struct(*, string(loaded_at) AS to_the_microsecond)), 256))"
    )
    return project(
        lines,
        *SLICE_MONTH_KEY,
        "loaded_at",
        "energy",
        "power",
        "energy_amount",
        "power_amount",
        digest=digest,
    )


class IncrementalResults:
    """Resettlement tables at a dedicated ``location``, with the monthly totals used to update them incrementally.

    The contracts, lookups and billing in ``src`` must not change after the initial load.
    """

    def __init__(self, src: Sources, location: str):
        self._src = src.in_windows
        self._location = location
        self.tables = results.resettlement_tables(src.spark, location)
        # Client folder names never contain a dot, so this path cannot collide with one.
        self._progress = f"{location}/running.sums"
        sums_schema = {
            **columns_of_type(ID, *SLICE_KEY),
            "month": DATE,
            **columns_of_type(TOTAL, *SIDE_MEASURE_COLUMNS),
        }
        self._sums = KeyedTable(
            src.spark, f"{self._progress}/months", sums_schema, SLICE_MONTH_KEY
        )
        self._first_lines = StoredTable(
            src.spark,
            f"{self._progress}/lines",
            {"loaded_at": TIME, "digest": "binary"},
        )

    @property
    def is_open(self) -> bool:
        """Whether the initial load is complete."""
        return all(
            self.tables.of(code).log.folder_of(_INITIAL_WRITE_ID)
            for code in self._src.client_codes
        )

    def read(self) -> DataFrame:
        """Return the current stored result for each slice."""
        return self.tables.read(self._src.client_codes)

    def open(self, templates: Templates | None = None) -> None:
        """Run the initial load, settling every slice from the sources. No-op if it is already complete."""
        if self.is_open:
            return
        src = self._src
        lines = self._first_lines.replace(
            _issued_lines_with_digest(src), _INITIAL_WRITE_ID
        )
        monthly_df = settlement.compare_billing_lines(
            window_months(src), lines, definitive_billing(src)
        )
        self._sums.replace(project(monthly_df, *self._sums.columns), _INITIAL_WRITE_ID)
        results.store_resettlement(
            src, self._location, templates, self._monthly(src), _INITIAL_WRITE_ID
        )

    def start(
        self,
        invoices: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start an invoice stream that recomputes the slices affected by each batch using their stored templates.

        Lines are deduplicated against both the initial load and earlier batches.
        """
        if not self.is_open:
            raise ValueError(f"There has been no first run at {self._location}.")
        writer = _issued_lines_with_digest(
            self._src.replace(invoices=invoices)
        ).writeStream.foreachBatch(self._refresh)
        return start(
            self._src.spark, writer, self._progress, interval, state_partitions
        )

    def revise(self, templates: Templates) -> None:
        """Recompute the results of the clients in ``templates``. Later batches use the new templates."""
        src = self._src.for_clients(templates)
        stored_df = self.tables.read(src.client_codes).drop(*TEMPLATE_COLUMNS)
        self._settle(src, results.with_templates(stored_df, templates), templates)

    def _settle(
        self,
        scope: Sources,
        stored_df: DataFrame,
        templates: Templates,
        write_id: str | None = None,
    ) -> None:
        with Scratch(scope.spark) as scratch:
            results_df = scratch.keep(
                results.next_run(scope, stored_df, self._monthly(scope), templates)
            )
            self.tables.replace(results_df, scope.client_codes, write_id)

    def _monthly(self, scope: Sources) -> DataFrame:
        return settlement.with_side_totals(scope.in_chosen_slices(self._sums.read()))

    def _not_in_first_run(self, lines: DataFrame) -> DataFrame:
        # Duplicates always share a loaded_at. Its bounds are pushed down to the scan, which then usually reads nothing.
        min_loaded_at, max_loaded_at, has_nulls = lines.selectExpr(
            "min(loaded_at)", "max(loaded_at)", "any(loaded_at IS NULL)"
        ).first()
        candidate_filter = isnull("loaded_at") & lit(bool(has_nulls))
        if min_loaded_at:
            candidate_filter |= col("loaded_at").between(
                timestamp_ntz_literal(min_loaded_at),
                timestamp_ntz_literal(max_loaded_at),
            )
        return lines.join(
            self._first_lines.read().where(candidate_filter), "digest", "left_anti"
        )

    def _refresh(self, batch_df: DataFrame, batch_id: int) -> None:
        src = self._src
        write_id = batch_write_id(batch_id)
        with Scratch(src.spark) as scratch:
            new_lines = select_invoiced_measures(
                self._not_in_first_run(scratch.keep(batch_df))
            )
            updated_df = self._sums.upsert(
                sum_onto_spine(
                    new_lines.select(*SLICE_MONTH_KEY), self._sums.read(), new_lines
                ),
                write_id,
            )
        # Every slice has a stored row, so one pass finds both the affected clients and their templates.
        affected_src = src.for_slices(updated_df)
        stored_df = affected_src.in_chosen_slices(self.read())
        if template_rows := results.newest_templates(stored_df).collect():
            scope = affected_src.for_clients(
                sorted(row.client_code for row in template_rows)
            )
            self._settle(scope, stored_df, templates_in(template_rows), write_id)
