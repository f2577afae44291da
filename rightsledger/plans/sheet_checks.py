"""Data quality checks for dated review sheets and living sheets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, expr, lit

from rightsledger.functions.filenames import is_workbook
from rightsledger.functions.workflow import is_done
from rightsledger.operators.changes import cell_differences, unmatched_cells
from rightsledger.operators.columns import union_by_name
from rightsledger.operators.exports import drop_null_keys
from rightsledger.operators.keyed import last_per_key, lookup
from rightsledger.operators.living import filter_central_rows, filter_faculty_sheet_rows
from rightsledger.operators.reviews import check_rows, with_row_counts
from rightsledger.operators.routing import route
from rightsledger.plans import common_sql as sql
from rightsledger.schema import CENTRAL_SHEET, DESCRIPTIVE_COLUMNS, KEY, REVIEW_CLASSES
from rightsledger.sinks.workspace import Workspace
from rightsledger.sources.dataset import Source, open_dataset

DRIFT_COLUMNS = (*DESCRIPTIVE_COLUMNS, "workflow_status", "faculty")


def validate_rows(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Validate all sheet rows and split them into ``valid_rows`` and ``rejected_rows``."""
    workspace = Workspace(spark, output_dir)
    validated = check_rows(open_dataset(spark, source)["sheet_rows"])
    return workspace.store_split(
        validated, col("valid"), "valid_rows", "rejected_rows"
    ).select(
        "row_id",
        "sheet_id",
        KEY,
        "workflow_status",
        "manual_classification",
        "errors",
        "valid",
    )


def empty_sheets(spark: SparkSession, source: Source) -> DataFrame:
    """Return the empty sheets, with total row counts for their folder and faculty."""
    dataset = open_dataset(spark, source)
    files = with_row_counts(dataset["sheet_files"], dataset["sheet_rows"])
    folder_counts = files.groupBy("folder").agg(F.sum("row_count").alias("folder_rows"))
    faculty_counts = files.groupBy("tree", "faculty").agg(
        F.sum("row_count").alias("faculty_rows")
    )
    empty_files = files.filter("row_count = 0").filter(is_workbook("file_name"))
    empty_files = lookup(empty_files, folder_counts, ["folder"])
    return lookup(
        empty_files, faculty_counts, ["tree", "faculty"], null_safe=["faculty"]
    ).select(
        "sheet_id",
        "tree",
        "faculty",
        "folder",
        "file_name",
        "folder_rows",
        "faculty_rows",
    )


def diff_cells(spark: SparkSession, source: Source) -> DataFrame:
    """Return cell-level differences between the central living sheet and the latest export.

    Nulls and empty strings are treated as equal because a sheet cannot distinguish them.
    """
    dataset = open_dataset(spark, source)
    central_rows = filter_central_rows(dataset["living_rows"])
    items = dataset.newest_items()
    return cell_differences(
        central_rows, items, DESCRIPTIVE_COLUMNS, carry=["row_id"], blank_is_null=True
    ).select("row_id", "column_name", KEY, "old_value", "new_value")


def compare_sheet_archive(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows that differ from the first-seen archive, per living sheet and column."""
    dataset = open_dataset(spark, source)
    living_rows = dataset["living_rows"]
    archive = dataset.stored("archive")
    archived_keys = archive.selectExpr(KEY, "true AS is_archived").distinct()
    compared_counts = (
        lookup(living_rows, archived_keys, [KEY])
        .groupBy("sheet_name")
        .agg(count("is_archived").alias("rows_compared"))
        .selectExpr("*", f"explode(array{DRIFT_COLUMNS}) AS column_name")
    )
    drift_counts = (
        unmatched_cells(living_rows, archive, DRIFT_COLUMNS, carry=["sheet_name"])
        .groupBy("sheet_name", "column_name")
        .agg(
            count("*").alias("rows_differing"),
            count_distinct(KEY).alias("items_differing"),
        )
    )
    count_columns = ("rows_compared", "rows_differing", "items_differing")
    return (
        union_by_name(compared_counts, drift_counts)
        .groupBy("sheet_name", "column_name")
        .agg(*[expr(f"coalesce(max({name}), 0) AS {name}") for name in count_columns])
    )


def diff_living_sheets(spark: SparkSession, source: Source) -> DataFrame:
    """Diff faculty sheets against the central sheet, and all living sheets against the archive.

    The central comparison uses each item's last central row and treats nulls as empty strings.
    In the archive comparison, a cell differs if its value matches none of the item's archived
    rows; the minimum archived value is reported as the baseline.
    """
    dataset = open_dataset(spark, source)
    living_rows = dataset["living_rows"]
    archive = dataset.stored("archive")
    row_key = ["row_id", "sheet_name"]
    central_rows = last_per_key(
        drop_null_keys(filter_central_rows(living_rows)), [KEY], "row_id"
    )
    central_diffs = cell_differences(
        filter_faculty_sheet_rows(living_rows),
        central_rows,
        DESCRIPTIVE_COLUMNS,
        carry=row_key,
        blank_is_null=True,
    ).withColumnsRenamed({"old_value": "sheet_value", "new_value": "baseline_value"})

    def build_column_map(value_template: str) -> Column:
        return expr(
            f"map({sql.format_columns(DRIFT_COLUMNS, "'{}', " + value_template)})"
        )

    min_values = archive.groupBy(KEY).agg(
        build_column_map("min(string({}))").alias("archived")
    )
    drifted_cells = unmatched_cells(living_rows, archive, DRIFT_COLUMNS, carry=row_key)
    archive_diffs = lookup(drifted_cells, min_values, [KEY]).withColumns(
        {
            "sheet_value": col("old_value"),
            "baseline_value": expr("archived[column_name]"),
        }
    )
    diffs = union_by_name(
        central_diffs.withColumn("baseline", lit("central")),
        archive_diffs.withColumn("baseline", lit("archive")),
    )
    return diffs.select(
        "row_id",
        "baseline",
        "column_name",
        "sheet_name",
        KEY,
        "sheet_value",
        "baseline_value",
    )


def misfiled_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return the items on a faculty's living sheet that now belong to a different faculty."""
    dataset = open_dataset(spark, source)
    items = route(dataset.newest_items(), dataset["department_map"]).select(
        KEY, "bucket", "department"
    )
    sheet_items = (
        dataset["living_rows"]
        .groupBy(KEY, "sheet_name")
        .agg(bool_or(is_done()).alias("done_here"))
    )
    return (
        sheet_items.join(items, KEY)
        .selectExpr(
            "sheet_name",
            KEY,
            "bucket",
            "department",
            f"bool_or(sheet_name = bucket) OVER (PARTITION BY {KEY}) AS on_right_sheet",
            "done_here",
        )
        .filter(f"sheet_name NOT IN ('{CENTRAL_SHEET}', bucket)")
    )


VALIDATE_ROWS_SQL = f"""
WITH cleaned AS (
    SELECT row_id, sheet_id, material_id, {sql.NORMALIZED_STATUS_EXPR} AS workflow_status,
           nullif(trim(manual_classification, ' '), '') AS manual_classification
    FROM sheet_rows)
SELECT *, concat_ws(',',
    if(material_id IS NULL, 'null_key', NULL),
    if(count(material_id) OVER (PARTITION BY sheet_id, material_id) > 1, 'duplicate_key', NULL),
    if(workflow_status IN ('ToDo', 'InProgress', 'Done'), NULL, 'bad_status'),
    if(manual_classification NOT IN {REVIEW_CLASSES}, 'bad_classification', NULL),
    if(workflow_status = 'Done' AND manual_classification IS NULL, 'missing_classification', NULL)
    ) AS errors, errors = '' AS valid
FROM cleaned
"""

EMPTY_SHEETS_SQL = """
WITH placed AS (SELECT tree, faculty, folder FROM sheet_rows JOIN sheet_files USING (sheet_id))
SELECT sheet_id, tree, faculty, folder, file_name,
       (SELECT count(*) FROM placed p WHERE p.folder = f.folder) AS folder_rows,
       (SELECT count(*) FROM placed p
        WHERE p.tree = f.tree AND p.faculty IS NOT DISTINCT FROM f.faculty) AS faculty_rows
FROM sheet_files f ANTI JOIN sheet_rows USING (sheet_id)
WHERE ends_with(file_name, '.xlsx')
"""

_CELL_PAIR_TEMPLATE = """struct_pack(column_name := '{}', old_value := coalesce(l.{}::VARCHAR, ''),
                            new_value := coalesce(i.{}::VARCHAR, ''))"""

DIFF_CELLS_SQL = f"""
WITH {sql.EXPORT_CTES}
SELECT row_id, cell.column_name, material_id, cell.old_value, cell.new_value
FROM (SELECT l.row_id, material_id, unnest([{sql.format_columns(DESCRIPTIVE_COLUMNS, _CELL_PAIR_TEMPLATE)}]) AS cell
      FROM living_rows l JOIN newest_items i USING (material_id) WHERE sheet_name = 'all')
WHERE cell.old_value != cell.new_value
"""

_COLUMN_DRIFT_TEMPLATE = """
SELECT sheet_name, '{}' AS column_name, count(*) FILTER (is_archived) AS rows_compared,
       count(*) FILTER (is_archived AND differs) AS rows_differing,
       count(DISTINCT material_id) FILTER (is_archived AND differs) AS items_differing
FROM (SELECT sheet_name, l.material_id, count(a.material_id) > 0 AS is_archived,
             bool_and(l.{} IS DISTINCT FROM a.{}) AS differs
      FROM living_rows l LEFT JOIN stored_archive a ON l.material_id = a.material_id
      GROUP BY row_id, sheet_name, l.material_id)
GROUP BY sheet_name
"""
COMPARE_SHEET_ARCHIVE_SQL = sql.format_columns(
    DRIFT_COLUMNS, _COLUMN_DRIFT_TEMPLATE, "UNION ALL"
)

_CENTRAL_DIFF_TEMPLATE = """
SELECT l.row_id, 'central' AS baseline, '{}' AS column_name, l.sheet_name, material_id,
       coalesce(l.{}::VARCHAR, '') AS sheet_value, coalesce(c.{}::VARCHAR, '') AS baseline_value
FROM living_rows l JOIN central c USING (material_id)
WHERE l.sheet_name != 'all' AND sheet_value != baseline_value
"""
_ARCHIVE_DIFF_TEMPLATE = """
SELECT row_id, 'archive', '{}', sheet_name, material_id, l.{}::VARCHAR, min(a.{}::VARCHAR)
FROM living_rows l JOIN stored_archive a USING (material_id)
GROUP BY ALL HAVING bool_and(l.{} IS DISTINCT FROM a.{})
"""

DIFF_LIVING_SHEETS_SQL = f"""
WITH central AS MATERIALIZED (
    FROM living_rows WHERE sheet_name = 'all'
    QUALIFY row_id = max(row_id) OVER (PARTITION BY material_id))
{sql.format_columns(DESCRIPTIVE_COLUMNS, _CENTRAL_DIFF_TEMPLATE, "UNION ALL")}
UNION ALL {sql.format_columns(DRIFT_COLUMNS, _ARCHIVE_DIFF_TEMPLATE, "UNION ALL")}
"""

MISFILED_ITEMS_SQL = f"""
WITH {sql.EXPORT_CTES}
SELECT sheet_name, i.material_id, bucket, i.department,
       EXISTS (FROM living_rows r WHERE r.material_id = i.material_id AND r.sheet_name = bucket)
           AS on_right_sheet,
       count(*) FILTER (trim(workflow_status, ' ') = 'Done') > 0 AS done_here
FROM newest_items i JOIN living_rows l ON i.material_id = l.material_id
WHERE sheet_name NOT IN ('all', bucket)
GROUP BY sheet_name, i.material_id, bucket, i.department
"""
