"""The main job: resettle every slice over its client's window, store the results and write the workbooks."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattsettle.codes import Sheets
from wattsettle.concurrency import run_concurrently
from wattsettle.functions.dates import utc_now, timestamp_ntz_literal
from wattsettle.jobs.reports import (
    rate_sheet,
    statement_sheet,
    write_group_reports,
    write_slice_reports,
)
from wattsettle.jobs.results import (
    FAILED_MONTHS,
    NOTHING,
    RESETTLEMENT_COLUMNS,
    RUN_COLUMNS,
    store_run,
)
from wattsettle.jobs.templates import read_templates
from wattsettle.operators.relational import extend, project
from wattsettle.plans import billing, invoices, metering, rules, settlement
from wattsettle.plans.interest import report_missing_terms, with_interest
from wattsettle.plans.rules import Templates
from wattsettle.plans.settlement import MONTHLY_COLUMNS, select_measures
from wattsettle.plans.slices import (
    SLICE_NAME_COLUMNS,
    with_slice_attributes,
    build_slices,
    window_months,
)
from wattsettle.plans.withdrawals import WITHDRAWAL_COLUMNS
from wattsettle.quality.tables import require_declared_columns
from wattsettle.schemas import MAX_SHEET_ROWS, SLICE_KEY, SLICE_MONTH_KEY
from wattsettle.sinks.delimited import export_sorted, read_export
from wattsettle.sources.tables import Sources, read_sources
from wattsettle.storage.scratch import Scratch, materialize

log = logging.getLogger(__name__)

INPUT_TABLES = (
    "contracts",
    "lookups",
    "month_terms",
    "invoices",
    "billing_headers",
    "billing_nodes",
    "billing_v2",
    "billing_v3",
    "billing_v3_dictionary",
)


def _settle(
    src: Sources,
    scratch: Scratch,
    run_time: datetime,
    with_metering: bool,
    templates: Templates | None = None,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the monthly totals for every slice, and the workbook tables keyed by sheet name.

    The detail tables are materialized once and the totals are aggregated from them, so the two always reconcile.
    """
    details = scratch.keep_all(
        {
            Sheets.ISSUED: partial(invoices.issued_invoices, src),
            Sheets.DEFINITIVE: partial(billing.definitive_billing, src, run_time),
            Sheets.DEFINITIVE_LV: partial(billing.definitive_withdrawals_lv, src),
        }
    )
    totals = settlement.compare_billing_lines(
        window_months(src),
        details[Sheets.ISSUED],
        details[Sheets.DEFINITIVE],
        select_measures(
            details[Sheets.DEFINITIVE_LV], definitive_lv_kwh="withdrawn_kwh"
        ),
        *([metering.energy_at_both_voltages(src)] if with_metering else []),
    )
    totals = extend(
        totals, invoiced_kwh="billed_kwh", definitive_hv_kwh="definitive_kwh"
    )
    if not with_metering:
        totals = extend(totals, metered_hv_kwh=NOTHING, metered_lv_kwh=NOTHING)
    if templates is None:
        monthly = scratch.keep(with_interest(totals, src.month_terms))
    else:
        monthly = scratch.keep(
            rules.as_statement(rules.with_client_rules(src, totals, templates))
        )
        rules.report_failed_steps(monthly)
    return monthly, {
        Sheets.STATEMENT: statement_sheet(monthly),
        Sheets.WITHDRAWALS: project(monthly, *SLICE_MONTH_KEY, *WITHDRAWAL_COLUMNS),
        Sheets.MONTHLY: project(monthly, *SLICE_MONTH_KEY, *MONTHLY_COLUMNS),
        Sheets.RATES: rate_sheet(src, templates),
        **details,
    }


def run_resettlement(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    clients: Sequence[str] | None = None,
    debug: bool = False,
    template_dir: str | None = None,
) -> DataFrame:
    """Resettle the given clients (all by default) and return one stored result row per slice.

    Writes one workbook per slice, one workbook per group and the two result tables to each client's directory under
    ``output_dir``. The job does not read metering data, so the metered values are 0. Clients with a template in
    ``template_dir`` are settled with their own formulas and rates, and ``failed_months`` counts the months for which
    these produced no total. An unknown client, a missing column or an invalid formula fails the job before any write.
    If ``debug`` is set, the result tables are not modified.
    """
    require_declared_columns(spark, input_dir, INPUT_TABLES)
    src = read_sources(spark, input_dir).for_clients(clients).in_windows
    run_time = utc_now()
    templates = read_templates(src, template_dir) if template_dir else None
    if templates and (validation_errors := rules.complaints(templates)):
        raise ValueError(" ".join(validation_errors))
    log.info(
        "Resettling %s from %s to %s into %s.",
        ", ".join(src.client_codes),
        *src.period,
        output_dir,
    )
    report_missing_terms(src)
    with Scratch(spark) as scratch:
        monthly, tables = _settle(
            src, scratch, run_time, with_metering=False, templates=templates
        )
        failure_aggregates = FAILED_MONTHS if templates else {}
        slice_totals = settlement.aggregate_by_slice(
            src,
            monthly,
            *WITHDRAWAL_COLUMNS,
            definitive_resettlement="total",
            **failure_aggregates,
        )
        enriched = extend(
            with_slice_attributes(src, slice_totals),
            metered_resettlement=NOTHING,
            created_at=timestamp_ntz_literal(run_time),
        )
        columns = (
            *SLICE_KEY,
            *SLICE_NAME_COLUMNS,
            *RESETTLEMENT_COLUMNS,
            *WITHDRAWAL_COLUMNS,
            *RUN_COLUMNS,
            *failure_aggregates,
        )
        results, _, _ = run_concurrently(
            spark,
            partial(materialize, project(enriched, *columns)),
            partial(write_slice_reports, src, tables, output_dir),
            partial(write_group_reports, src, tables[Sheets.STATEMENT], output_dir),
        )
    return results if debug else store_run(src, results, output_dir, templates)


def export_slice_reports(
    src: Sources, output_dir: str, max_rows: int = MAX_SHEET_ROWS
) -> DataFrame:
    """Write one workbook per slice, including metered withdrawals, and return a summary of each sheet."""
    with Scratch(src.spark) as scratch:
        _, tables = _settle(src.in_windows, scratch, utc_now(), with_metering=True)
        return write_slice_reports(src, tables, output_dir, max_rows)


def export_group_reports(src: Sources, output_dir: str) -> DataFrame:
    """Write one summary workbook per client and group, and return a summary of each sheet."""
    with Scratch(src.spark) as scratch:
        return write_group_reports(
            src, scratch.keep(settlement.contract_statement(src)), output_dir
        )


def export_metered_detail(src: Sources, location: str) -> DataFrame:
    """Export each slice's valued energy metering as sorted text files and return the rows read back from them.

    Previously exported slices that are not in ``src`` keep their files and are included in the result.
    """
    sort_columns = (
        *metering.REPORT_ORDER,
        "line_no",
        "allocated",
        "v_total",
        "r_total",
    )
    detail = metering.metered_valued(src, metering.ENERGY)
    export_dir = export_sorted(
        detail, SLICE_KEY, sort_columns, location, build_slices(src).select(*SLICE_KEY)
    )
    log.info("The metering detail is in %s.", export_dir)
    return read_export(src.spark, location, detail.schema, SLICE_KEY, sort_columns)
