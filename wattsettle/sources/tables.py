"""Load the source tables of a run and scope them to its clients and months."""

import dataclasses
from collections.abc import Callable, Iterable
from datetime import date
from functools import cache, cached_property, partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wattsettle.operators.joins import join_lookup
from wattsettle.operators.relational import extend, summarize
from wattsettle.schemas import CLIENT_TABLES, SLICE_KEY, TABLES, to_ddl
from wattsettle.storage.parts import scan_partitions
from wattsettle.storage.tables import current_paths


def table_paths(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return a table's current paths. Initial data is in ``<name>.parquet``; later writes are under ``<name>/``."""
    return current_paths(spark, f"{data_dir}/{name}") or [f"{data_dir}/{name}.parquet"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema. Raise ``ValueError`` for an unknown table name."""
    if name not in TABLES:
        raise ValueError(f"{name!r} is not a source table.")
    columns = TABLES[name]
    return scan_partitions(
        spark,
        table_paths(spark, data_dir, name),
        columns,
        spark.read.schema(to_ddl(columns)).parquet,
    )


class ClientScope(NamedTuple):
    """The inclusive date range spanned by a client's settlement windows, and its lowercase contract blocks."""

    start: date
    end: date
    blocks: list[str]


def client_scopes(contracts: DataFrame) -> dict[str, ClientScope]:
    """Collect the scope of each client's contracts, ordered by client code."""
    aggregates = {
        "start": "min(period_start)",
        "end": "max(period_end)",
        "blocks": "collect_set(lower(block))",
    }
    scopes_df = summarize(contracts, "client_code", **aggregates)
    return {code: ClientScope(*scope) for code, *scope in sorted(scopes_df.collect())}


@dataclasses.dataclass(frozen=True, eq=False)
class Sources:
    """The source tables, exposed as attributes such as ``src.invoices``, and the filters that define a plan's scope.

    ``windowed`` restricts rows to their contract's settlement window, and ``chosen_slices`` restricts them
    to the given slices. ``stored_entries`` is the layout 3 dictionary already matched to the contracts.
    """

    spark: SparkSession
    table: Callable[[str], DataFrame]
    windowed: bool = False
    chosen_slices: DataFrame | None = None
    stored_entries: DataFrame | None = None
    _scopes_of: Callable[[DataFrame], dict] = dataclasses.field(
        default_factory=lambda: cache(client_scopes)
    )

    @classmethod
    def opened_by(cls, spark: SparkSession, loader: Callable[[str], DataFrame]) -> Self:
        """Create sources that load each table lazily, calling ``loader`` with its name on first access."""
        return cls(spark, cache(loader))

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return self.table(name)

    def replace(self, **overrides: DataFrame) -> Self:
        """Return a copy with the given tables overridden, for example by a stream or a database extract."""
        return dataclasses.replace(
            self,
            table=lambda name: (
                overrides[name] if name in overrides else self.table(name)
            ),
        )

    @property
    def client_codes(self) -> list[str]:
        """The sorted codes of all clients that have a contract."""
        return list(self._scopes_of(self.contracts))

    @property
    def period(self) -> tuple[date, date]:
        """The inclusive date range spanning all windows, or an inverted (empty) range if there are no contracts."""
        scopes = self._scopes_of(self.contracts).values() or [
            ClientScope(date.max, date.min, [])
        ]
        return min(scope.start for scope in scopes), max(scope.end for scope in scopes)

    @property
    def blocks(self) -> list[str]:
        """The distinct supply blocks of the contracts, in lowercase."""
        return sorted(
            {
                block
                for scope in self._scopes_of(self.contracts).values()
                for block in scope.blocks
            }
        )

    def for_clients(self, codes: Iterable[str] | None) -> Self:
        """Filter contracts and client tables to the given clients; None keeps all. Unknown clients are rejected."""
        if codes is None:
            return self
        codes = list(codes)
        unknown_codes = sorted(set(codes) - set(self.client_codes))
        if unknown_codes or not codes:
            raise ValueError(
                f"Unknown clients: {unknown_codes}."
                if unknown_codes
                else "Name at least one client."
            )

        def get_filtered_table(name: str) -> DataFrame:
            df = self.table(name)
            return (
                df.where(col("client_code").isin(codes))
                if name in ("contracts", *CLIENT_TABLES)
                else df
            )

        def get_filtered_scopes(contracts: DataFrame) -> dict[str, ClientScope]:
            if contracts is not filtered_src.contracts:
                return self._scopes_of(contracts)
            return {
                code: scope
                for code, scope in self._scopes_of(self.contracts).items()
                if code in codes
            }

        filtered_src = dataclasses.replace(
            self, table=cache(get_filtered_table), _scopes_of=get_filtered_scopes
        )
        return filtered_src

    def for_slices(self, slices_df: DataFrame) -> Self:
        """Return a copy that restricts plans to the slices in ``slices_df``."""
        return dataclasses.replace(self, chosen_slices=slices_df.select(*SLICE_KEY))

    def with_window(self, start: date, end: date) -> Self:
        """Return a copy that overrides every contract's settlement window. An invalid window is rejected."""
        if not (type(start) is date and type(end) is date and start <= end):
            raise ValueError(
                f"A window is two dates in order, not {start!r} to {end!r}."
            )
        return self.replace(
            contracts=extend(
                self.contracts, period_start=lit(start), period_end=lit(end)
            )
        )

    @cached_property
    def in_windows(self) -> Self:
        """A version of these sources that restricts plans to rows within their contract's settlement window."""
        return self if self.windowed else dataclasses.replace(self, windowed=True)

    def in_period(self, df: DataFrame) -> DataFrame:
        """Filter rows to ``period`` if ``windowed`` is set. The predicate is pushed down to the file scan."""
        return df.where(self._is_in_period) if self.windowed else df

    def in_chosen_slices(self, df: DataFrame) -> DataFrame:
        """Semi-join with ``chosen_slices``, if set, on the slice key columns present in ``df``."""
        if self.chosen_slices is None:
            return df
        return join_lookup(
            df,
            self.chosen_slices,
            [name for name in SLICE_KEY if name in df.columns],
            "left_semi",
        )

    def in_scope(self, df: DataFrame) -> DataFrame:
        """Apply the plan's window and slice filters to rows already joined to a contract."""
        if self.windowed:
            df = df.where(
                f"{self._is_in_period} AND month >= period_start AND month <= period_end"
            )
        return self.in_chosen_slices(df)

    @property
    def _is_in_period(self) -> str:
        start, end = self.period
        return f"month >= DATE'{start}' AND month <= DATE'{end}'"


def read_sources(spark: SparkSession, data_dir: str) -> Sources:
    """Return sources that lazily read their tables from ``data_dir``."""
    return Sources.opened_by(spark, partial(read_table, spark, data_dir))
