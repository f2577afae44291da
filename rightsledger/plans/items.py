"""Transformations from raw export rows to work lists, each exposed as a separate view."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, regexp_extract, to_date

from rightsledger.functions.dates import format_iso_date, parse_iso
from rightsledger.functions.filenames import export_date
from rightsledger.operators import columns, routing
from rightsledger.operators.filters import filter_by_faculty
from rightsledger.plans import common_sql as sql
from rightsledger.runtime import get_default_run_date
from rightsledger.schema import (
    ENTRY_COLUMNS,
    EXPORT_COLUMNS,
    ITEM_COLUMNS,
    KEY,
    NO_REMARKS,
    NOT_CHECKED,
    TODO,
    UNMAPPED,
)
from rightsledger.sources.dataset import Source, open_dataset


def prepare_export(
    spark: SparkSession, source: Source, status: str = TODO
) -> DataFrame:
    """Build the standard item table: export rows with their date, initial status and faculty."""
    dataset = open_dataset(spark, source)
    items = routing.prepare_items(
        dataset.dated_rows(), dataset["department_map"], status
    )
    return items.selectExpr("row_id", "export_id", *ITEM_COLUMNS)


def latest_export(spark: SparkSession, source: Source) -> DataFrame:
    """Return all rows of the latest export. Raises if there are no exports."""
    dataset = open_dataset(spark, source)
    rows = dataset.dated_rows([dataset.newest_export()])
    return rows.selectExpr("row_id", "export_id", "retrieved_on", *EXPORT_COLUMNS)


def map_faculty(spark: SparkSession, source: Source) -> DataFrame:
    """Look up each export row's faculty in the current mapping."""
    dataset = open_dataset(spark, source)
    rows = routing.map_faculty(dataset["export_rows"], dataset["department_map"])
    return rows.select("row_id", KEY, "department", "faculty")


def faculty_bucket(spark: SparkSession, source: Source) -> DataFrame:
    """Return the output bucket for each current item."""
    items = routing.with_bucket(open_dataset(spark, source).stored("current"))
    return items.select(KEY, "faculty", "bucket")


def faculty_slice(
    spark: SparkSession, source: Source, faculty: str | None = UNMAPPED
) -> DataFrame:
    """Filter archived items by faculty. Use ``None`` for items without one, or ``all`` for all."""
    items = filter_by_faculty(open_dataset(spark, source).stored("archive"), faculty)
    return items.selectExpr(*ITEM_COLUMNS)


def stamp_dates(
    spark: SparkSession, source: Source, run_date: date | None = None
) -> DataFrame:
    """Return each export row's retrieval date and the date columns set from ``run_date``."""
    run_date = run_date or get_default_run_date()
    rows = (
        open_dataset(spark, source).dated_rows().select("row_id", KEY, "retrieved_on")
    )
    return columns.add_date_columns(
        rows, export_date=run_date, added_to_sheet_on=run_date
    )


def init_workflow(
    spark: SparkSession,
    source: Source,
    status: str = NOT_CHECKED,
    remarks: str = NO_REMARKS,
) -> DataFrame:
    """Return the current items with their workflow columns reset for a new review."""
    items = columns.init_workflow(
        open_dataset(spark, source).stored("current"), status, remarks
    )
    return items.select(KEY, "title", "faculty", "workflow_status", "workflow_remarks")


def entry_view(spark: SparkSession, source: Source) -> DataFrame:
    """Select the entry sheet columns from the current items."""
    return columns.entry_view(open_dataset(spark, source).stored("current"))


def export_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each export's row count, the date in its file name and its actual retrieval date."""
    dataset = open_dataset(spark, source)
    row_counts = dataset["export_rows"].groupBy("export_id").count()
    return (
        dataset["export_files"]
        .join(row_counts, "export_id", "left")
        .select(
            "export_id",
            "file_name",
            export_date("file_name", "created_at").alias("export_date"),
            to_date("created_at").alias("retrieved_on"),
            expr("coalesce(count, 0) AS row_count"),
        )
    )


def sheet_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each review sheet's file name date and its ISO creation and modification dates."""
    file_name_date = regexp_extract("file_name", "[0-9]{4}-[0-9]{2}-[0-9]{2}", 0)
    return open_dataset(spark, source)["sheet_files"].select(
        "sheet_id",
        parse_iso(file_name_date).alias("sheet_date"),
        format_iso_date("created_at").alias("handed_out_on"),
        format_iso_date("modified_at").alias("saved_on"),
    )


PREPARE_EXPORT_SQL = f"""
WITH {sql.EXPORT_CTES}
SELECT row_id, export_id, {sql.EXPORT_COLUMNS}, retrieved_on, 'ToDo' AS workflow_status, faculty
FROM dated
"""

LATEST_EXPORT_SQL = f"""
WITH {sql.EXPORT_CTES} SELECT row_id, export_id, retrieved_on, {sql.EXPORT_COLUMNS} FROM newest_rows
"""

MAP_FACULTY_SQL = f"WITH {sql.EXPORT_CTES} SELECT row_id, material_id, department, faculty FROM routed"

FACULTY_BUCKET_SQL = (
    f"SELECT material_id, faculty, {sql.bucket()} AS bucket FROM stored_current"
)

FACULTY_SLICE_SQL = f"""
SELECT {sql.format_columns(ITEM_COLUMNS)} FROM stored_archive WHERE faculty = 'Unmapped'
"""

STAMP_DATES_SQL = f"""
SELECT row_id, material_id, created_at::DATE AS retrieved_on,
       current_date AS export_date, current_date AS added_to_sheet_on
FROM export_rows JOIN export_files USING (export_id)
"""

INIT_WORKFLOW_SQL = """
SELECT material_id, title, faculty, 'not checked' AS workflow_status, '-' AS workflow_remarks
FROM stored_current
"""

ENTRY_VIEW_SQL = f"SELECT {sql.format_columns(ENTRY_COLUMNS)} FROM stored_current"

EXPORT_DATES_SQL = f"""
SELECT export_id, file_name, coalesce({sql.parse_file_name_date()}, created_at::DATE) AS export_date,
       created_at::DATE AS retrieved_on, count(row_id) AS row_count
FROM export_files LEFT JOIN export_rows USING (export_id) GROUP BY ALL
"""

SHEET_DATES_SQL = r"""
SELECT sheet_id, try_cast(regexp_extract(file_name, '\d{4}-\d\d-\d\d') AS DATE) AS sheet_date,
       strftime(created_at, '%Y-%m-%d') AS handed_out_on,
       strftime(modified_at, '%Y-%m-%d') AS saved_on
FROM sheet_files
"""
