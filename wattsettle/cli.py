"""Resettle electricity supply contracts, load billing data, and run streaming jobs and queries."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from wattsettle.catalog import QUERIES
from wattsettle.jobs import (
    extraction,
    history,
    loading,
    resettlement,
    results,
    templates,
)
from wattsettle.jobs.corrections import merge_corrections
from wattsettle.jobs.database_loading import load_into_database
from wattsettle.jobs.extraction import (
    SPLIT_COLUMNS,
    extract_client_tables,
    extract_sources,
    read_mapping,
)
from wattsettle.jobs.metering_repair import repair_metering_and_compare
from wattsettle.jobs.tag_repair import repair_tag_maps_and_compare
from wattsettle.plans.rules import TEMPLATE_COLUMNS, Templates
from wattsettle.quality.tables import check_tables, read_as_stored
from wattsettle.schemas import TABLES
from wattsettle.session import build_session
from wattsettle.sources.database import Database
from wattsettle.sources.tables import Sources, read_sources, read_table
from wattsettle.streaming import billing, invoices, metering
from wattsettle.streaming.results import IncrementalResults
from wattsettle.streaming.runner import read_source_stream

log = logging.getLogger(__name__)

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], DataFrame | None]

# Maps each stream name to its start function and streaming source tables.
STREAMS = {
    "billed-totals": (invoices.start_billed_totals, ["invoices"]),
    "resettlement": (invoices.start_resettlement, ["invoices", "billing_v3"]),
    "valuation": (metering.start_valuation, ["metered"]),
    "latest-readings": (metering.start_latest_readings, ["metered"]),
    "upload-gate": (billing.start_upload_gate, ["billing_uploads"]),
    "billing-lines": (billing.start_line_pairing, ["billing_headers", "billing_nodes"]),
}
_STATELESS_STREAMS = ("valuation", "upload-gate")

_ARGUMENTS = {
    "input": {"help": "folder of source tables"},
    "output": {"help": "location of the results"},
    "folder": {"help": "folder of workbooks"},
    "store": {
        "help": "folder of the billing tables to add to, usually the input folder"
    },
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "query",
        "help": "a name from the 'list' command",
    },
    "stream": {"choices": STREAMS},
    "arrivals": {
        "help": "folder with a subfolder of arriving Parquet files for each streamed table"
    },
    "table": {"help": "name of the database table"},
    "mapping": {
        "help": "JSON file that lists each client's database tables and their column names"
    },
    "--table": {
        "action": "append",
        "dest": "tables",
        "choices": SPLIT_COLUMNS,
        "help": "only this one; repeatable",
    },
    "--templates": {
        "metavar": "FOLDER",
        "help": "settle by the formulas and rates in the clients' templates",
    },
    "--state-partitions": {
        "type": int,
        "help": "of a stream with state; fixed for good at its first start",
    },
    "--client": {
        "action": "append",
        "dest": "clients",
        "metavar": "CODE",
        "help": "only this client; can be repeated",
    },
    "--debug": {"action": "store_true", "help": "leave the stored tables untouched"},
    "--publish": {
        "action": "store_true",
        "help": "also replace the results in the database in WATTSETTLE_JDBC_URL",
    },
    "--window": {
        "nargs": 2,
        "type": date.fromisoformat,
        "metavar": ("FROM", "TO"),
        "help": "the days to cover",
    },
    "--since": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "load time from which invoices are new",
    },
    "--run-no": {
        "type": int,
        "required": True,
        "help": "the number to store with the replaced rows",
    },
    "--interval": {
        "help": "keep running and look for files this often, such as '10 minutes'"
    },
    "--save": {
        "metavar": "LOCATION",
        "help": "write the whole result to this new location as Parquet",
    },
}


def _get_database_from_env() -> Database:
    """Read connection settings from the environment, since command-line arguments are visible to other users."""
    settings = {
        name: os.environ.get(f"WATTSETTLE_JDBC_{name.upper()}")
        for name in ("url", "user", "password")
    }
    if not (url := settings.pop("url")):
        raise ValueError(
            "Set WATTSETTLE_JDBC_URL, and if needed WATTSETTLE_JDBC_USER and WATTSETTLE_JDBC_PASSWORD."
        )
    return Database(
        url, {name: value for name, value in settings.items() if value is not None}
    )


def _read_optional_templates(src: Sources, options: Options) -> Templates | None:
    return (
        templates.read_templates(src, options.templates) if options.templates else None
    )


def _run_resettle(spark: SparkSession, options: Options) -> DataFrame:
    """Resettle the clients over their settlement windows, store the results and write the workbooks."""
    database = (
        _get_database_from_env() if options.publish and not options.debug else None
    )
    run_results = resettlement.run_resettlement(
        spark,
        options.input,
        options.output,
        options.clients,
        options.debug,
        options.templates,
    )
    if database:
        results.publish_run(run_results, database)
    return run_results


def _run_history(spark: SparkSession, options: Options) -> DataFrame:
    """Resettle the full history from the legacy sources and metering data."""
    database = _get_database_from_env() if options.publish else None
    run_results = history.run_full_history(
        spark, options.input, options.output, options.clients, options.templates
    )
    if database:
        results.publish_run(run_results, database)
    return run_results


def _run_template_history(spark: SparkSession, options: Options) -> DataFrame:
    """Resettle the full history using the clients' templates, without the supporting detail."""
    return history.run_template_history(
        spark, options.input, options.folder, options.output, options.clients
    )


def _refresh(spark: SparkSession, options: Options) -> DataFrame:
    """Resettle the slices that received invoices since a given time, using their stored templates."""
    src = read_sources(spark, options.input).for_clients(options.clients)
    return results.refresh_late_slices(
        src, options.output, options.since, options.run_no
    )


def _run_follow(spark: SparkSession, options: Options) -> DataFrame:
    """Resettle all slices on the first run, then incrementally update those affected by incoming invoices."""
    src = read_sources(spark, options.input)
    incremental = IncrementalResults(src, options.output)
    if not incremental.is_open:
        incremental.open(_read_optional_templates(src, options))
    invoice_stream = read_source_stream(
        spark, f"{options.arrivals}/invoices", "invoices"
    )
    incremental.start(
        invoice_stream, options.interval, options.state_partitions
    ).awaitTermination()
    return incremental.read()


def _run_revise(spark: SparkSession, options: Options) -> DataFrame:
    """Resettle only the clients that have a revised template in the given folder."""
    src = read_sources(spark, options.input).for_clients(options.clients)
    revised_templates = templates.read_templates(
        src, options.folder, required=bool(options.clients)
    )
    if not revised_templates:
        raise ValueError(f"The folder {options.folder} has no client's template.")
    incremental = IncrementalResults(src, options.output)
    if not incremental.is_open:
        return results.revise_templates(src, options.output, revised_templates)
    incremental.revise(revised_templates)
    return incremental.read()


def _run_withdrawals(spark: SparkSession, options: Options) -> DataFrame:
    """Store each slice's energy totals from all five sources."""
    src = read_sources(spark, options.input)
    return results.store_withdrawals(
        src, options.output, options.clients, options.window
    )


def _run_templates(spark: SparkSession, options: Options) -> DataFrame:
    """Compute statements using the formulas in the clients' template workbooks."""
    return templates.run_templates(
        read_sources(spark, options.input).for_clients(options.clients), options.folder
    )


def _run_extract(spark: SparkSession, options: Options) -> None:
    """Extract the source tables from the database at WATTSETTLE_JDBC_URL into a folder."""
    extract_sources(
        spark,
        _get_database_from_env(),
        options.output,
        options.tables or SPLIT_COLUMNS,
        options.window,
    )


def _run_extract_clients(spark: SparkSession, options: Options) -> None:
    """Extract per-client tables from the database at WATTSETTLE_JDBC_URL and union them into the source tables."""
    mapping = read_mapping(options.mapping)
    extract_client_tables(
        spark,
        _get_database_from_env(),
        options.output,
        mapping,
        options.clients,
        options.window,
    )


def _run_lay_out(spark: SparkSession, options: Options) -> DataFrame:
    """Rewrite the large input tables by client and month, using the same storage layout as an extract."""
    return extraction.lay_out_sources(read_sources(spark, options.input), options.input)


def _run_check(spark: SparkSession, options: Options) -> DataFrame:
    """Check that every source table is non-empty and has its expected columns, and report null counts."""
    expected_cols = {name: list(columns) for name, columns in TABLES.items()}
    return check_tables(
        read_as_stored(spark, options.input, TABLES), expected_cols
    ).orderBy("table_passed", "present")


def _run_load_database(spark: SparkSession, options: Options) -> DataFrame:
    """Load uploads from the input folder into the billing tables of the database at WATTSETTLE_JDBC_URL."""
    return load_into_database(
        _get_database_from_env(),
        read_table(spark, options.input, "billing_uploads"),
        options.debug,
    )


def _run_repair_tags(spark: SparkSession, options: Options) -> DataFrame:
    """Store the lookups with the suggested tags added, and show the billing recovered for each slice."""
    return repair_tag_maps_and_compare(
        read_sources(spark, options.input), options.output
    )


def _run_repair_metering(spark: SparkSession, options: Options) -> DataFrame:
    """Store deduplicated metering and prices, and show how each slice's total changes."""
    return repair_metering_and_compare(
        read_sources(spark, options.input), options.output
    )


def _run_publish(spark: SparkSession, options: Options) -> None:
    """Publish each slice's total to a table in the database at WATTSETTLE_JDBC_URL."""
    src = read_sources(spark, options.input).for_clients(options.clients)
    results.publish_resettlement(
        src,
        _get_database_from_env(),
        options.table,
        _read_optional_templates(src, options),
    )


def _run_load(spark: SparkSession, options: Options) -> DataFrame:
    """Load a folder of billing workbooks into the header and node line tables."""
    return loading.load_workbooks(
        loading.BillingStore(spark, options.store), options.folder, options.debug
    )


def _run_correct(spark: SparkSession, options: Options) -> DataFrame:
    """Upsert uploads from the input folder into the header table, keeping the latest upload per key."""
    uploads = read_table(spark, options.input, "billing_uploads")
    return (
        merge_corrections(loading.BillingStore(spark, options.store), uploads)
        .groupBy("action")
        .count()
    )


def _run_stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job until all available data is processed, or indefinitely with --interval."""
    start_stream, tables = STREAMS[options.stream]
    source_streams = {
        table: read_source_stream(spark, f"{options.arrivals}/{table}", table)
        for table in tables
    }
    state_kwargs = (
        {}
        if options.stream in _STATELESS_STREAMS
        else {"state_partitions": options.state_partitions}
    )
    src = read_sources(spark, options.input).replace(**source_streams)
    if options.templates and options.stream != "resettlement":
        raise ValueError("Only the resettlement stream takes templates.")
    template_kwargs = (
        {"templates": _read_optional_templates(src, options)}
        if options.templates
        else {}
    )
    start_stream(
        src, options.output, options.interval, **state_kwargs, **template_kwargs
    ).awaitTermination()


def _run_query(spark: SparkSession, options: Options) -> DataFrame:
    """Run one of the named queries."""
    return QUERIES[options.query](spark, options.input)


_COMMANDS: dict[str, tuple[Command, list[str]]] = {
    "extract": (_run_extract, ["output", "--table", "--window"]),
    "extract-clients": (
        _run_extract_clients,
        ["mapping", "output", "--client", "--window"],
    ),
    "lay-out": (_run_lay_out, ["input", "--save"]),
    "check": (_run_check, ["input", "--save"]),
    "resettle": (
        _run_resettle,
        ["input", "output", "--client", "--debug", "--publish", "--templates"],
    ),
    "history": (
        _run_history,
        ["input", "output", "--client", "--publish", "--templates"],
    ),
    "template-history": (
        _run_template_history,
        ["input", "folder", "output", "--client", "--save"],
    ),
    "refresh": (_refresh, ["input", "output", "--client", "--since", "--run-no"]),
    "follow": (
        _run_follow,
        [
            "input",
            "arrivals",
            "output",
            "--templates",
            "--interval",
            "--state-partitions",
        ],
    ),
    "revise": (_run_revise, ["input", "folder", "output", "--client"]),
    "withdrawals": (_run_withdrawals, ["input", "output", "--client", "--window"]),
    "templates": (_run_templates, ["input", "folder", "--client", "--save"]),
    "publish": (_run_publish, ["input", "table", "--client", "--templates"]),
    "load": (_run_load, ["folder", "store", "--debug", "--save"]),
    "load-database": (_run_load_database, ["input", "--debug", "--save"]),
    "repair-tags": (_run_repair_tags, ["input", "output", "--save"]),
    "repair-metering": (_run_repair_metering, ["input", "output", "--save"]),
    "correct": (_run_correct, ["input", "store"]),
    "stream": (
        _run_stream,
        [
            "stream",
            "input",
            "arrivals",
            "output",
            "--interval",
            "--state-partitions",
            "--templates",
        ],
    ),
    "query": (_run_query, ["query", "input", "--save"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wattsettle", description=__doc__)
    parser.set_defaults(save=None)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:34}{query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wattsettle").setLevel(logging.INFO)
    handler, _ = _COMMANDS[options.command]
    try:
        result = handler(build_session(f"wattsettle {options.command}"), options)
    except (ValueError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    if options.save:
        result.write.parquet(options.save)
    elif result is not None:
        result.drop(*TEMPLATE_COLUMNS).show(truncate=False)
    return 0
