"""Distribute items as per-faculty review workbooks and one all-items workbook."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    xxhash64,
)

from rightsledger.functions.filenames import dated_stem
from rightsledger.operators.changes import snapshot_delta
from rightsledger.operators.columns import init_workflow, sheet_columns, union_by_name
from rightsledger.operators.naming import next_free_names, get_used_suffixes
from rightsledger.operators.routing import prepare_items, with_bucket
from rightsledger.plans import common_sql as sql
from rightsledger.plans.imports import report_skipped_sheets
from rightsledger.runtime import run_concurrently, get_default_run_date
from rightsledger.schema import ALL_ITEMS_TREE, ENTRY_COLUMNS, FACULTY_TREE, KEY
from rightsledger.sinks.workbooks import (
    Destination,
    build_plain_sheets,
    build_review_sheets,
)
from rightsledger.sinks.workspace import Workspace
from rightsledger.sources.dataset import Dataset, Source, open_dataset
from rightsledger.sources.decode import STRICT_ENTRY_LAYOUT, data_rows, decode

WORK_LIST_COLUMNS = (
    KEY,
    "change_type",
    "bucket",
    "faculty",
    "retrieved_on",
    "workflow_status",
    "department",
    "title",
    "last_change",
    "status",
)


def distribute_export(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    faculties_dir: str | None = None,
    all_items_dir: str | None = None,
    only_changes: bool = True,
) -> DataFrame:
    """Distribute the latest export's new and changed items to the faculties and return them.

    An item is skipped if any faculty already has it with the same ``last_change``. With
    ``only_changes=False``, every export row is distributed and ``change_type`` is omitted.
    """
    workspace = Workspace(
        spark, output_dir, faculties=faculties_dir, all_items=all_items_dir
    )
    resume_pending_distribution(workspace)
    work_items, _ = hand_out(open_dataset(spark, source), workspace, only_changes)
    return work_items.select(
        *[name for name in WORK_LIST_COLUMNS if name in work_items.columns]
    )


def distribute_export_full(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    faculties_dir: str | None = None,
    all_items_dir: str | None = None,
) -> DataFrame:
    """Redistribute the full latest export and return row, item and file counts per output."""
    workspace = Workspace(
        spark, output_dir, faculties=faculties_dir, all_items=all_items_dir
    )
    work_items, files = hand_out(
        open_dataset(spark, source), workspace, only_changes=False
    )
    file_stats = files.groupBy(
        "tree", "owner", dated_stem("owner", "day").alias("output_name")
    ).agg(F.sum("row_count").alias("row_count"), count("*").alias("file_count"))
    stack_expr = (
        f"stack(2, '{FACULTY_TREE}', bucket, '{ALL_ITEMS_TREE}', '{ALL_ITEMS_TREE}')"
    )
    item_counts = (
        work_items.selectExpr(KEY, f"{stack_expr} AS (tree, owner)")
        .groupBy("tree", "owner")
        .agg(count_distinct(KEY).alias("item_count"))
    )
    return file_stats.join(item_counts, ["tree", "owner"]).select(
        "tree", "output_name", "row_count", "item_count", "file_count"
    )


def write_workbooks(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Write the current items as review workbooks, then read back and return their entry sheets."""
    run_date = run_date or get_default_run_date()
    workspace = Workspace(spark, output_dir)
    items = with_bucket(init_workflow(open_dataset(spark, source).stored("current")))
    written_files = publish_faculty_workbooks(
        items, workspace, lit(run_date)
    ).selectExpr(
        "concat(folder, '/', file_name) AS file_path", "owner AS bucket", "file_name"
    )
    files = written_files.withColumn("file_id", xxhash64("file_path"))
    return data_rows(decode(files, STRICT_ENTRY_LAYOUT)).select(
        "bucket", "file_name", *ENTRY_COLUMNS
    )


def output_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return the next unused file name per folder and sheet date, so reruns don't overwrite."""
    used_suffixes = get_used_suffixes(open_dataset(spark, source)["sheet_files"])
    owner_prefix = expr("left(stem, length(stem) - length('_YYYY-MM-DD'))")
    return next_free_names(
        used_suffixes, owner_prefix == coalesce("faculty", lit(ALL_ITEMS_TREE))
    )


def hand_out(
    data: Dataset, workspace: Workspace, only_changes: bool
) -> tuple[DataFrame, DataFrame]:
    """Distribute the latest export and return the distributed rows and the files written.

    Fails if there is no export. The delta is stored before any workbook is written, so this run's
    own workbooks are never treated as an earlier distribution.
    """
    rows = data.dated_rows([data.newest_export()])
    department_map = data["department_map"]
    if not only_changes:
        work_items = with_bucket(prepare_items(rows, department_map))
        return work_items, publish_workbooks(work_items, workspace)

    delta = with_bucket(
        prepare_items(
            snapshot_delta(data.newest_items(), data.faculty_rows()), department_map
        )
    )
    run_concurrently(
        data.spark,
        lambda: workspace.store("work_list", delta),
        lambda: report_skipped_sheets(data, workspace, "skipped_earlier_hand_outs"),
        lambda: workspace.quarantine_rejects(rows),
    )
    return _publish_work_list(workspace)


def resume_pending_distribution(workspace: Workspace) -> None:
    """Write any workbooks pending from an interrupted run. Call this before reading the sheets."""
    if workspace.table("work_list").exists():
        _publish_work_list(workspace)


def _publish_work_list(workspace: Workspace) -> tuple[DataFrame, DataFrame]:
    table = workspace.table("work_list")
    work_items = table.read()
    return work_items, publish_workbooks(
        work_items, workspace, tag=f"work list {table.versions()[-1].number}"
    )


def publish_workbooks(
    work_items: DataFrame, workspace: Workspace, tag: str | None = None
) -> DataFrame:
    """Write the faculty and all-items workbooks and return the files, labeled by ``tree``."""
    faculty_files, all_items_files = run_concurrently(
        workspace.spark,
        lambda: publish_faculty_workbooks(
            work_items, workspace, col("retrieved_on"), tag
        ),
        lambda: publish_all_items_workbook(work_items, workspace, tag),
    )
    return union_by_name(
        faculty_files.withColumn("tree", lit(FACULTY_TREE)),
        all_items_files.withColumn("tree", lit(ALL_ITEMS_TREE)),
    )


def publish_faculty_workbooks(
    work_items: DataFrame,
    workspace: Workspace,
    file_date: Column,
    tag: str | None = None,
) -> DataFrame:
    """Write ``<bucket>/<bucket>_<date>.xlsx``, each with a complete sheet and an entry sheet."""
    bucket = col("bucket")
    destination = Destination(workspace.path(FACULTY_TREE), bucket, file_date, [bucket])
    sheets = build_review_sheets(sheet_columns(work_items))
    return workspace.deliver(FACULTY_TREE, work_items, sheets, destination, tag)


def publish_all_items_workbook(
    work_items: DataFrame, workspace: Workspace, tag: str | None = None
) -> DataFrame:
    """Write ``all_items_<date>.xlsx`` with every row and column."""
    root = workspace.path(ALL_ITEMS_TREE)
    destination = Destination(root, lit(ALL_ITEMS_TREE), col("retrieved_on"))
    sheets = build_plain_sheets(sheet_columns(work_items))
    return workspace.deliver(ALL_ITEMS_TREE, work_items, sheets, destination, tag)


DISTRIBUTE_EXPORT_SQL = f"""
WITH {sql.DELTA_CTES}
SELECT material_id, change_type, bucket, faculty, retrieved_on, 'ToDo' AS workflow_status,
       department, title, last_change, status
FROM delta
"""

OUTPUT_NAMES_SQL = r"""
WITH owned AS (
    SELECT folder, file_name, coalesce(faculty, 'all_items') AS owner FROM sheet_files),
stems AS (
    SELECT folder, file_name[:length(owner) + 11] AS stem, count(*) AS files_taken
    FROM owned
    WHERE starts_with(file_name, owner) AND regexp_full_match(
        file_name[length(owner) + 1:], '_\d{4}-\d\d-\d\d(_[1-9]\d*)?\.xlsx')
    GROUP BY ALL),
candidates AS (
    SELECT *, stem || if(number = 0, '', '_' || number) || '.xlsx' AS file_name
    FROM (SELECT *, unnest(range(files_taken + 1)) AS number FROM stems))
SELECT folder, stem, files_taken, arg_min(file_name, number) AS next_name
FROM candidates ANTI JOIN sheet_files USING (folder, file_name)
GROUP BY ALL
"""
