"""Archive processed exports as dated snapshots."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    to_date,
)

from rightsledger.errors import NoExportError, OutputExistsError, UnreadableInputError
from rightsledger.functions.filenames import is_workbook
from rightsledger.operators.columns import (
    init_workflow,
    sheet_columns,
    add_date_columns,
)
from rightsledger.operators.exports import EXPORT_ORDER, Export, list_exports
from rightsledger.operators.keyed import anti_join, last_per_key
from rightsledger.operators.living import filter_central_rows
from rightsledger.operators.routing import map_faculty, with_bucket
from rightsledger.plans import common_sql as sql
from rightsledger.runtime import get_default_run_date
from rightsledger.schema import (
    ALL_ITEMS_TREE,
    EXPORT_COLUMNS,
    EXPORT_ROWS_SCHEMA,
    KEY,
    NO_REMARKS,
    NOT_CHECKED,
    UNMAPPED,
)
from rightsledger.sinks.tables import SnapshotTable
from rightsledger.sinks.workbooks import Destination, build_plain_sheets
from rightsledger.sinks.workspace import Workspace
from rightsledger.sources.dataset import Dataset, Source, open_dataset
from rightsledger.storage import Storage

SNAPSHOT_SCHEMA = f"{EXPORT_ROWS_SCHEMA}, snapshot_date date, faculty string"
SNAPSHOT_ORDER = ("snapshot_date", "modified_at", "export_id")
SPLIT_COLUMNS = (
    "row_id",
    "bucket",
    "faculty",
    "export_date",
    "workflow_status",
    "workflow_remarks",
    KEY,
)


def archive_snapshot(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_date: date | None = None,
    replace: bool = False,
) -> DataFrame:
    """Snapshot the most recently modified export workbook and write an all-items list.

    Fails before writing if a snapshot exists for the export's date and ``replace`` is not set, or
    if its all-items list already exists for this run date.
    """
    run_date = run_date or get_default_run_date()
    dataset = open_dataset(spark, source)
    workspace = Workspace(spark, output_dir)
    export = _get_latest_workbook(dataset, order=("modified_at", "export_id"))
    snapshot_date = export.snapshot_date
    df = add_date_columns(
        _prepare_snapshot_rows(dataset, export),
        snapshot_date=snapshot_date,
        export_date=run_date,
    )
    if df.isEmpty():
        raise NoExportError(f"Export {export.export_id} has no rows.")
    snapshots = SnapshotTable(spark, workspace.path("snapshots"))
    if snapshot_date in snapshots.dates() and not replace:
        raise OutputExistsError(
            f"The snapshot of {snapshot_date} exists; set replace to store it again."
        )
    copies_dir = workspace.path(f"central_copies/{snapshot_date}")
    _check_no_existing_output(spark, f"{copies_dir}/{run_date}")

    snapshots.store(df)
    snapshot_df = snapshots.read_date(snapshot_date)
    date_col = lit(run_date.isoformat())
    destination = Destination(copies_dir, lit(ALL_ITEMS_TREE), date_col, [date_col])
    workspace.deliver(
        "central_copies",
        snapshot_df,
        build_plain_sheets(sheet_columns(snapshot_df)),
        destination,
    )
    return snapshot_df.selectExpr(
        "row_id",
        "export_id",
        "snapshot_date",
        "export_date",
        "faculty",
        *EXPORT_COLUMNS,
    )


def archive_faculty_snapshot(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Split the latest snapshot into ``<bucket>/<date>/`` workbooks, plus an all-items list.

    Fails before writing anything if that date's all-items list exists.
    """
    dataset = open_dataset(spark, source)
    export = _get_latest_workbook(dataset, order=SNAPSHOT_ORDER)
    df = _write_by_bucket(
        _prepare_snapshot_rows(dataset, export),
        export.snapshot_date,
        Workspace(spark, output_dir),
    )
    return df.select(*SPLIT_COLUMNS, "department", "title")


def split_checked_list(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Split the checked central sheet into faculty workbooks, using the latest snapshot date.

    Rows are routed by their manually entered faculty. The central team's classifications and
    remarks are preserved, and the workflow columns are reset. Fails before writing if the sheet is
    empty or that date's all-items list exists.
    """
    dataset = open_dataset(spark, source)
    snapshot_date = _get_latest_workbook(dataset, order=SNAPSHOT_ORDER).snapshot_date
    checked_df = filter_central_rows(dataset["living_rows"]).drop("sheet_name")
    if checked_df.isEmpty():
        raise UnreadableInputError("The central sheet has no rows.")
    df = _write_by_bucket(
        checked_df, snapshot_date, Workspace(spark, output_dir), "checked_copies"
    )
    return df.select(
        *SPLIT_COLUMNS, "title", "manual_classification", "scope", "remarks"
    )


def _write_by_bucket(
    df: DataFrame,
    snapshot_date: date,
    workspace: Workspace,
    output_name: str = "faculty_copies",
) -> DataFrame:
    """Reset the workflow columns and write to ``<bucket>/<date>/`` and the all-items list."""
    root = workspace.path(output_name)
    _check_no_existing_output(
        workspace.spark, f"{root}/{ALL_ITEMS_TREE}/{snapshot_date}"
    )
    df = with_bucket(
        init_workflow(
            add_date_columns(df, export_date=snapshot_date), NOT_CHECKED, NO_REMARKS
        )
    )
    copies_df = df.withColumn("copy_for", explode(array("bucket", lit(ALL_ITEMS_TREE))))
    owner_col = col("copy_for")
    date_col = lit(snapshot_date.isoformat())
    destination = Destination(root, owner_col, date_col, [owner_col, date_col])
    workspace.deliver(
        output_name, copies_df, build_plain_sheets(sheet_columns(df)), destination
    )
    return df


def backfill_snapshots(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Backfill snapshots by export creation date and return summary counts for each date.

    Only the latest export per day is kept. Empty exports are skipped and reported.
    """
    snapshots = _write_missing_snapshots(
        open_dataset(spark, source), Workspace(spark, output_dir)
    )
    latest_date = max(snapshots.dates(), default=None)
    return (
        snapshots.read()
        .groupBy("snapshot_date", "export_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct(KEY).alias("item_count"),
            count_if(col("faculty") == UNMAPPED).alias("unmapped_rows"),
        )
        .withColumn("is_latest", col("snapshot_date") == lit(latest_date))
    )


def latest_snapshot(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Update the snapshot table and read only its latest date partition."""
    snapshots = _write_missing_snapshots(
        open_dataset(spark, source), Workspace(spark, output_dir)
    )
    return snapshots.read_latest().select(
        "row_id", "snapshot_date", KEY, "faculty", "title"
    )


def _write_missing_snapshots(dataset: Dataset, workspace: Workspace) -> SnapshotTable:
    """Write each day's latest non-empty export in a single job, skipping those already stored."""
    files_df = dataset["export_files"]
    snapshots = SnapshotTable(
        dataset.spark, workspace.path("snapshots"), SNAPSHOT_SCHEMA
    )
    empty_exports_df = anti_join(files_df, dataset["export_rows"], ["export_id"])
    non_empty_df = files_df.join(
        workspace.report("skipped_exports", empty_exports_df), "export_id", "left_anti"
    )
    dated_df = non_empty_df.withColumn("day", to_date("created_at"))
    latest_per_day_df = last_per_key(dated_df, ["day"], *EXPORT_ORDER)
    if pending := list_exports(
        anti_join(latest_per_day_df, snapshots.read(), ["export_id"])
    ):
        df = map_faculty(dataset.dated_rows(pending), dataset["department_map"])
        snapshots.store(
            df.withColumnRenamed("retrieved_on", "snapshot_date").drop("created_at")
        )
    return snapshots


def _get_latest_workbook(dataset: Dataset, order: Sequence[str]) -> Export:
    exports = list_exports(
        dataset["export_files"].filter(is_workbook("file_name")), 1, order
    )
    if not exports:
        raise NoExportError("There is no export workbook.")
    return exports[0]


def _prepare_snapshot_rows(dataset: Dataset, export: Export) -> DataFrame:
    df = dataset.dated_rows([export]).drop("created_at", "retrieved_on")
    return map_faculty(df, dataset["department_map"])


def _check_no_existing_output(spark: SparkSession, folder: str) -> None:
    if Storage(spark).children(folder):
        raise OutputExistsError(f"There is an all-items list in {folder} already.")


_WORKBOOKS_CTE = f"""
workbooks AS (
    SELECT export_id, modified_at, coalesce({sql.parse_file_name_date()}, created_at::DATE) AS snapshot_date
    FROM export_files WHERE ends_with(file_name, '.xlsx'))
"""

ARCHIVE_SNAPSHOT_SQL = f"""
WITH {sql.EXPORT_CTES}, {_WORKBOOKS_CTE}
SELECT row_id, export_id, snapshot_date, current_date AS export_date, faculty,
       {sql.EXPORT_COLUMNS}
FROM routed
JOIN (FROM workbooks ORDER BY modified_at DESC, export_id DESC LIMIT 1) USING (export_id)
"""

ARCHIVE_FACULTY_SNAPSHOT_SQL = f"""
WITH {sql.EXPORT_CTES}, {_WORKBOOKS_CTE}
SELECT row_id, bucket, faculty, snapshot_date AS export_date, 'not checked' AS workflow_status,
       '-' AS workflow_remarks, material_id, department, title
FROM routed
JOIN (FROM workbooks ORDER BY snapshot_date DESC, modified_at DESC, export_id DESC LIMIT 1)
USING (export_id)
"""

SPLIT_CHECKED_LIST_SQL = f"""
WITH {_WORKBOOKS_CTE}
SELECT row_id, {sql.bucket()} AS bucket, faculty,
       (SELECT max(snapshot_date) FROM workbooks) AS export_date, 'not checked' AS workflow_status,
       '-' AS workflow_remarks, material_id, title, manual_classification, scope, remarks
FROM living_rows WHERE sheet_name = 'all'
"""

BACKFILL_SNAPSHOTS_SQL = f"""
WITH {sql.EXPORT_CTES}
SELECT retrieved_on AS snapshot_date, export_id, count(*) AS row_count,
       count(DISTINCT material_id) AS item_count,
       count(*) FILTER (faculty = 'Unmapped') AS unmapped_rows,
       retrieved_on = max(retrieved_on) OVER () AS is_latest
FROM dated
GROUP BY retrieved_on, export_id, position
QUALIFY position = max(position) OVER (PARTITION BY retrieved_on)
"""

LATEST_SNAPSHOT_SQL = f"""
WITH {sql.EXPORT_CTES}
SELECT row_id, retrieved_on AS snapshot_date, material_id, faculty, title
FROM dated WHERE position = (SELECT max(position) FROM dated)
"""
