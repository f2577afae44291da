"""Plain extracts of the ledger's tables, for use in other tools."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from rightsledger.functions.text import quoted
from rightsledger.operators import columns
from rightsledger.operators.routing import prepare_items, with_bucket
from rightsledger.plans import common_sql as sql
from rightsledger.plans.distribution import publish_all_items_workbook
from rightsledger.schema import ENTRY_COLUMNS, KEY, LIVING_TYPES
from rightsledger.sinks.workspace import Workspace
from rightsledger.sources.dataset import Dataset, Source, open_dataset

StoredTable = Literal["archive", "current", "item_history"]

LIVING_COLUMNS = ("sheet_name", *LIVING_TYPES)
READ_BACK_COLUMNS = ("row_id", "export_id", KEY, "title", "faculty", "retrieved_on")


def scan_table(
    spark: SparkSession, source: Source, table: StoredTable = "archive"
) -> DataFrame:
    """Read a stored table by name. Returns an empty DataFrame before the first run."""
    return open_dataset(spark, source).stored(table)


def distinct_values(
    spark: SparkSession,
    source: Source,
    table: StoredTable = "archive",
    column: str = "faculty",
) -> DataFrame:
    """Count the rows of a stored table per distinct value of ``column``, including null."""
    rows = columns.require_columns(open_dataset(spark, source).stored(table), [column])
    return rows.groupBy(quoted(column)).agg(count("*").alias("row_count"))


def distinct_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate rows across all review sheets. Different edits of the same item are kept."""
    return columns.entry_view(open_dataset(spark, source)["sheet_rows"]).distinct()


def union_sheets(spark: SparkSession, source: Source) -> DataFrame:
    """Union the dated review sheets and the living sheets by column name."""
    dataset = open_dataset(spark, source)
    rows = columns.union_by_name(dataset["sheet_rows"], dataset["living_rows"])
    return rows.selectExpr(
        "sheet_id", "sheet_name", "row_id", *ENTRY_COLUMNS, "workflow_remarks"
    )


def blank_nulls(spark: SparkSession, source: Source) -> DataFrame:
    """Cast living sheet values to strings and fill nulls, for tools that reject mixed types."""
    rows = open_dataset(spark, source)["living_rows"].selectExpr(
        "row_id", *LIVING_COLUMNS
    )
    return columns.fill_nulls_as_text(rows, keep=["row_id"])


def write_replace(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the ``newest_export`` table with the processed latest export and read it back."""
    rows = _prepare_latest_export(open_dataset(spark, source))
    return (
        Workspace(spark, output_dir)
        .store("newest_export", rows)
        .select(*READ_BACK_COLUMNS)
    )


def write_append(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Append the processed exports not yet in the ``all_exports`` table and read it back."""
    dataset = open_dataset(spark, source)
    rows = prepare_items(dataset.dated_rows(), dataset["department_map"])
    table = Workspace(spark, output_dir).table("all_exports", rows.schema)
    table.append(
        rows.join(table.read().select("export_id").distinct(), "export_id", "left_anti")
    )
    return table.read().select(*READ_BACK_COLUMNS)


def write_by_faculty(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the latest export as Parquet, partitioned by bucket and date, and read it back."""
    rows = with_bucket(_prepare_latest_export(open_dataset(spark, source)))
    partition_columns = ("bucket", "retrieved_on")
    table = Workspace(spark, output_dir).table(
        "by_faculty", partition_by=partition_columns
    )
    table.replace(rows.hint("rebalance", *partition_columns))
    return table.read().select("bucket", *READ_BACK_COLUMNS)


def write_all_items(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    all_items_dir: str | None = None,
) -> DataFrame:
    """Write only the all-items workbook for the latest export; return its name and row count."""
    workspace = Workspace(spark, output_dir, all_items=all_items_dir)
    written_files = publish_all_items_workbook(
        _prepare_latest_export(open_dataset(spark, source)), workspace
    )
    return written_files.groupBy(col("stem").alias("output_name")).agg(
        F.sum("row_count").alias("row_count")
    )


def _prepare_latest_export(dataset: Dataset) -> DataFrame:
    return prepare_items(
        dataset.dated_rows([dataset.newest_export()]), dataset["department_map"]
    )


_READ_BACK_COLUMNS_SQL = sql.format_columns(READ_BACK_COLUMNS)

SCAN_TABLE_SQL = "SELECT * FROM stored_archive"

DISTINCT_VALUES_SQL = (
    "SELECT faculty, count(*) AS row_count FROM stored_archive GROUP BY faculty"
)

DISTINCT_ROWS_SQL = (
    f"SELECT DISTINCT {sql.format_columns(ENTRY_COLUMNS)} FROM sheet_rows"
)

UNION_SHEETS_SQL = f"""
SELECT sheet_id, sheet_name, row_id, {sql.format_columns(ENTRY_COLUMNS)}, workflow_remarks
FROM (FROM sheet_rows UNION ALL BY NAME FROM living_rows)
"""

BLANK_NULLS_SQL = f"""
SELECT row_id, {sql.format_columns(LIVING_COLUMNS, "coalesce({}::VARCHAR, '') AS {}")} FROM living_rows
"""

WRITE_REPLACE_SQL = (
    f"WITH {sql.EXPORT_CTES} SELECT {_READ_BACK_COLUMNS_SQL} FROM newest_rows"
)

WRITE_APPEND_SQL = f"WITH {sql.EXPORT_CTES} SELECT {_READ_BACK_COLUMNS_SQL} FROM dated"

WRITE_BY_FACULTY_SQL = (
    f"WITH {sql.EXPORT_CTES} SELECT bucket, {_READ_BACK_COLUMNS_SQL} FROM newest_rows"
)

WRITE_ALL_ITEMS_SQL = f"""
WITH {sql.EXPORT_CTES}
SELECT 'all_items_' || retrieved_on AS output_name, count(*) AS row_count
FROM newest_rows GROUP BY ALL
"""
