"""Per-client copies of a table, stored in separate directories so that access can be granted per client."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from wattsettle.functions.columns import null
from wattsettle.functions.decimals import total
from wattsettle.operators.relational import extend, project, union_by_name, summarize
from wattsettle.schemas import ID, TABLES, TOTAL, to_ddl
from wattsettle.sources.names import is_plain_name, plain_name
from wattsettle.storage.commits import CommitLog
from wattsettle.storage.folders import Folder


class ClientTables:
    """Reads and writes the ``<client_code>_<table>`` tables at one location."""

    def __init__(self, spark: SparkSession, location: str, table: str):
        self.spark = spark
        self.table = table
        self._log = CommitLog(spark, f"{location}/{table}")

    def name_of(self, client_code: str) -> str:
        """Return the client's table name without validating it."""
        return f"{client_code}_{self.table}"

    def write(self, df: DataFrame, client_codes: Iterable[str]) -> None:
        """Partition ``df`` by client into a new set of tables in one pass. Clients with no rows get an empty table."""
        client_codes = list(client_codes)
        table_names = [plain_name(self.name_of(code)) for code in client_codes]
        filtered_df = df.where(col("client_code").isin(client_codes))
        output_df = extend(
            filtered_df, table_name=concat("client_code", lit(self.name_of("")))
        )

        def write_partitions(commit_dir: str) -> None:
            output_df.write.partitionBy("table_name").parquet(commit_dir)
            for name in table_names:
                Folder(self.spark, f"{commit_dir}/table_name={name}").create()

        self._log.commit(write_partitions, replaces_all=True)

    def read(self, client_code: str) -> DataFrame | None:
        """Read the client's table, or return None if it does not exist. Invalid names are rejected before any read."""
        name = plain_name(self.name_of(client_code))
        for commit_dir in self._log.folders():
            if (
                table_dir := Folder(self.spark, f"{commit_dir}/table_name={name}")
            ).exists():
                return self.spark.read.schema(to_ddl(TABLES[self.table])).parquet(
                    table_dir.location
                )
        return None


def summarize_invoice_tables(
    tables: ClientTables, client_codes: Iterable[str]
) -> DataFrame:
    """Report the status (``ok``, ``missing`` or ``refused``), counts and total of each client's invoice table."""

    def summarize_client(code: str) -> DataFrame:
        name = tables.name_of(code)
        invoices_df = tables.read(code) if is_plain_name(name) else None
        if invoices_df is None:
            status = "missing" if is_plain_name(name) else "refused"
            metrics_df = project(
                tables.spark.range(1),
                row_count=null(ID),
                documents=null(ID),
                amount=null(TOTAL),
            )
        else:
            status = "ok"
            metrics_df = summarize(
                invoices_df,
                row_count="count(*)",
                documents="count(DISTINCT folio)",
                amount=total("amount"),
            )
        label_columns = {
            "client_code": lit(code),
            "table_name": lit(name),
            "status": lit(status),
        }
        return project(metrics_df, *label_columns, *metrics_df.columns, **label_columns)

    return union_by_name(map(summarize_client, dict.fromkeys(client_codes)))
