"""Read-only comparisons of the latest export with the items already distributed to faculties."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, to_date

from rightsledger.functions.workflow import is_deleted
from rightsledger.operators import changes
from rightsledger.operators.keyed import lookup
from rightsledger.plans import common_sql as sql
from rightsledger.schema import KEY
from rightsledger.sources.dataset import Source, open_dataset

OUTPUT_COLUMNS = (KEY, "department", "title", "last_change", "status")


def new_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return items that are not on any faculty sheet."""
    data = open_dataset(spark, source)
    return changes.new_items(data.newest_items(), data.faculty_rows()).select(
        *OUTPUT_COLUMNS
    )


def common_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return items that are already on a faculty sheet, in any version."""
    data = open_dataset(spark, source)
    return changes.filter_known_items(data.newest_items(), data.faculty_rows()).select(
        *OUTPUT_COLUMNS
    )


def changed_items(
    spark: SparkSession, source: Source, null_safe: bool = True
) -> DataFrame:
    """Return items that are on a faculty sheet, but not with their current ``last_change``."""
    data = open_dataset(spark, source)
    changed = changes.changed_items(data.newest_items(), data.faculty_rows(), null_safe)
    return changed.select(*OUTPUT_COLUMNS)


def snapshot_delta(
    spark: SparkSession,
    source: Source,
    null_safe: bool = True,
    deleted_only: bool = False,
) -> DataFrame:
    """Return new and changed items as a preview of the next distribution."""
    data = open_dataset(spark, source)
    items = data.newest_items()
    faculty_rows = data.faculty_rows()
    delta = changes.snapshot_delta(items, faculty_rows, null_safe, deleted_only)
    return delta.select(*OUTPUT_COLUMNS, "change_type")


def flag_seen_before(spark: SparkSession, source: Source) -> DataFrame:
    """Return new and changed items with their faculty sheet count and last distribution date."""
    data = open_dataset(spark, source)
    distribution_stats = (
        data.faculty_rows()
        .groupBy(KEY)
        .agg(
            count_distinct("sheet_id").alias("sheets"),
            to_date(F.max("created_at")).alias("last_handed_out"),
        )
    )
    delta = changes.snapshot_delta(data.newest_items(), data.faculty_rows())
    return delta.join(distribution_stats, KEY, "left").selectExpr(
        KEY,
        "title",
        "change_type = 'changed' AS seen_before",
        "coalesce(sheets, 0) AS earlier_sheets",
        "last_handed_out",
    )


def deleted_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return the items on each faculty's sheets that have since been deleted upstream.

    An item is excluded if any faculty already has its deleted version.
    """
    data = open_dataset(spark, source)
    deleted = (
        data.newest_items().filter(is_deleted()).select(KEY, "title", "last_change")
    )
    faculty_rows = data.faculty_rows().selectExpr(
        KEY, "faculty", "sheet_id", "last_change AS held_version"
    )
    deletions_by_faculty = (
        lookup(faculty_rows, deleted, [KEY], "inner")
        .groupBy(KEY, "faculty", "title", "last_change")
        .agg(
            count_distinct("sheet_id").alias("sheet_count"),
            expr("bool_or(held_version <=> last_change) AS was_told"),
        )
    )
    return (
        deletions_by_faculty.selectExpr(
            "*", f"bool_or(was_told) OVER (PARTITION BY {KEY}) AS is_old_news"
        )
        .filter("NOT is_old_news")
        .select(KEY, "faculty", "sheet_count", "title", "last_change")
    )


_OUTPUT_COLUMNS_SQL = sql.format_columns(OUTPUT_COLUMNS)

NEW_ITEMS_SQL = f"WITH {sql.DELTA_CTES} SELECT {_OUTPUT_COLUMNS_SQL} FROM delta WHERE change_type = 'new'"

COMMON_ITEMS_SQL = f"""
WITH {sql.DELTA_CTES} SELECT {_OUTPUT_COLUMNS_SQL} FROM newest_items SEMI JOIN faculty_rows USING (material_id)
"""

CHANGED_ITEMS_SQL = f"WITH {sql.DELTA_CTES} SELECT {_OUTPUT_COLUMNS_SQL} FROM delta WHERE change_type = 'changed'"

SNAPSHOT_DELTA_SQL = (
    f"WITH {sql.DELTA_CTES} SELECT {_OUTPUT_COLUMNS_SQL}, change_type FROM delta"
)

FLAG_SEEN_BEFORE_SQL = f"""
WITH {sql.DELTA_CTES}
SELECT d.material_id, d.title, count(f.row_id) > 0 AS seen_before,
       count(DISTINCT sheet_id) AS earlier_sheets, max(f.created_at)::DATE AS last_handed_out
FROM delta d LEFT JOIN faculty_rows f ON d.material_id = f.material_id GROUP BY ALL
"""

DELETED_ITEMS_SQL = f"""
WITH {sql.DELTA_CTES}
SELECT material_id, f.faculty, count(DISTINCT sheet_id) AS sheet_count, d.title, d.last_change
FROM delta d JOIN faculty_rows f USING (material_id) WHERE d.status = 'Deleted' GROUP BY ALL
"""
