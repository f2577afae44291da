"""Data quality checks and searches over the exports and stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, greatest, isnotnull, isnull, when

from rightsledger.functions.periods import is_period
from rightsledger.functions.text import to_struct, matching_labels
from rightsledger.operators.columns import require_columns, union_by_name
from rightsledger.operators.exports import (
    drop_null_keys,
    find_duplicate_items,
    with_kept_row_id,
)
from rightsledger.operators.filters import Terms, search
from rightsledger.operators.merges import STATE_KEY
from rightsledger.plans import common_sql as sql
from rightsledger.runtime import scratch
from rightsledger.schema import EXPORT_COLUMNS, KEY
from rightsledger.sinks.workspace import Workspace
from rightsledger.sources.dataset import Source, open_dataset

# Searches that the central team runs routinely.
STANDARD_SEARCHES = (
    ("archive", {"faculty": "Unmapped", "workflow_status": "not checked"}),
    (
        "current",
        {
            "classification": "lange overname",
            "status": "Published",
            "period": "2024-1A",
        },
    ),
    ("item_history", {"status": "Deleted"}),
    ("archive", {}),
)
SEARCH_RESULT_COLUMNS = (
    KEY,
    "retrieved_on",
    "faculty",
    "period",
    "title",
    "classification",
    "status",
)


def search_archive(
    spark: SparkSession,
    source: Source,
    searches: Sequence[tuple[str, Terms]] = STANDARD_SEARCHES,
    all_columns: bool = False,
) -> DataFrame:
    """Union the results of (table name, equality filters) searches, numbering searches from 1."""
    data = open_dataset(spark, source)
    output_columns = ["*"] if all_columns else SEARCH_RESULT_COLUMNS
    return union_by_name(
        *[
            search(data.stored(table), terms).selectExpr(
                f"{search_no} AS search_no", *output_columns
            )
            for search_no, (table, terms) in enumerate(searches, 1)
        ]
    )


def validate_exports(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Return export rows with a null or duplicate key, an unknown export or an invalid period.

    The written report contains the full rows. Duplicates are compared only with the row retained
    by deduplication, not with each other.
    """
    data = open_dataset(spark, source)
    rows = require_columns(data["export_rows"], STATE_KEY)
    known_exports = data["export_files"].selectExpr("export_id", "true AS is_listed")
    error_conditions = {
        "null_key": isnull(KEY),
        "unknown_export": isnull("is_listed"),
        "bad_period": ~is_period(col("period")).eqNullSafe(True),
    }
    is_flagged = greatest(isnotnull("kept_row_id"), *error_conditions.values())
    with scratch(spark) as materialize:
        annotated_rows = with_kept_row_id(
            rows, materialize(find_duplicate_items(rows))
        ).join(known_exports, "export_id", "left")
        flagged_rows = materialize(annotated_rows.filter(is_flagged))
        row_struct = to_struct(EXPORT_COLUMNS)
        retained_rows = flagged_rows.filter("row_id = kept_row_id").select(
            "kept_row_id", row_struct.alias("kept")
        )
        duplicates = flagged_rows.filter("row_id < kept_row_id").join(
            retained_rows, "kept_row_id"
        )
        duplicate_type = when(row_struct == col("kept"), "exact_repeat").otherwise(
            "conflicting_repeat"
        )
        findings = union_by_name(
            duplicates.withColumn("finding", duplicate_type).drop("kept"),
            flagged_rows.withColumn(
                "finding", explode(matching_labels(error_conditions))
            ).drop("kept_row_id"),
        )
        report = Workspace(spark, output_dir).report(
            "export_findings", findings.drop("is_listed")
        )
    return report.select("row_id", "finding", "export_id", KEY, "kept_row_id")


def export_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return null, empty and exact distinct counts for every column of every export."""
    string_casts = ", ".join(f"string({name})" for name in EXPORT_COLUMNS)
    return (
        open_dataset(spark, source)["export_rows"]
        .selectExpr("export_id", f"posexplode(array({string_casts})) AS (place, value)")
        .groupBy("export_id", "place", "value")
        .count()
        .groupBy("export_id", expr(f"array{EXPORT_COLUMNS}[place] AS column_name"))
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(if(value IS NULL, count, 0)) AS null_count"),
            expr("sum(if(value = '', count, 0)) AS empty_count"),
            expr("count(value) AS distinct_count"),
        )
        .selectExpr("*", "null_count = row_count AS all_null")
    )


def archive_consistency_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find inconsistencies between ``current``, ``item_history`` and ``archive``.

    Interrupted runs can leave these tables out of sync. To avoid a join, the tables are unioned
    and aggregated, first per state and then per item.
    """
    data = open_dataset(spark, source)
    rows = union_by_name(
        data.stored("current").selectExpr(*STATE_KEY, "true AS is_current"),
        data.stored("item_history").selectExpr(*STATE_KEY, "retrieved_on AS logged_on"),
        data.stored("archive").selectExpr(KEY, "retrieved_on AS archived_on"),
    )
    state_stats = (
        drop_null_keys(rows)
        .groupBy(*STATE_KEY)
        .agg(
            expr("count(is_current) > 0 AS is_current"),
            expr("min(logged_on) AS first_logged"),
            expr("max(logged_on) AS last_logged"),
            expr("min(archived_on) AS first_archived"),
            expr("count(archived_on) AS archive_rows"),
        )
    )
    item_stats = state_stats.groupBy(KEY).agg(
        expr("bool_or(is_current) AS in_current"),
        expr("max(last_logged) FILTER (WHERE is_current) AS current_logged"),
        expr("min(first_logged) AS first_logged"),
        expr("max(last_logged) AS last_logged"),
        expr("min(first_archived) AS first_archived"),
        expr("sum(archive_rows) AS archive_rows"),
    )
    rules = {
        "missing_in_current": "NOT in_current",
        "missing_in_history": "first_logged IS NULL",
        "missing_in_archive": "archive_rows = 0",
        "repeated_in_archive": "archive_rows > 1",
        "current_not_logged": "in_current AND first_logged IS NOT NULL AND current_logged IS NULL",
        "current_not_latest": "current_logged < last_logged",
        "archive_not_first": "first_archived != first_logged",
    }
    findings = matching_labels({finding: expr(rule) for finding, rule in rules.items()})
    return item_stats.select(KEY, explode(findings).alias("finding"))


_SEARCH_RESULT_COLUMNS_SQL = sql.format_columns(SEARCH_RESULT_COLUMNS)

SEARCH_ARCHIVE_SQL = f"""
SELECT 1 AS search_no, {_SEARCH_RESULT_COLUMNS_SQL} FROM stored_archive
WHERE faculty = 'Unmapped' AND workflow_status = 'not checked'
UNION ALL SELECT 2, {_SEARCH_RESULT_COLUMNS_SQL} FROM stored_current
WHERE classification = 'lange overname' AND status = 'Published' AND period = '2024-1A'
UNION ALL SELECT 3, {_SEARCH_RESULT_COLUMNS_SQL} FROM stored_history WHERE status = 'Deleted'
UNION ALL SELECT 4, {_SEARCH_RESULT_COLUMNS_SQL} FROM stored_archive
"""

VALIDATE_EXPORTS_SQL = rf"""
WITH keepers AS (
    FROM export_rows QUALIFY row_id = max(row_id) OVER (PARTITION BY export_id, material_id))
SELECT r.row_id,
       if({sql.format_columns(EXPORT_COLUMNS, "r.{} IS NOT DISTINCT FROM k.{}", " AND ")},
          'exact_repeat', 'conflicting_repeat') AS finding,
       r.export_id, r.material_id, k.row_id AS kept_row_id
FROM export_rows r JOIN keepers k USING (export_id, material_id) WHERE r.row_id < k.row_id
UNION ALL SELECT row_id, 'null_key', export_id, material_id, NULL
FROM export_rows WHERE material_id IS NULL
UNION ALL SELECT row_id, 'unknown_export', export_id, material_id, NULL
FROM export_rows ANTI JOIN export_files USING (export_id)
UNION ALL SELECT row_id, 'bad_period', export_id, material_id, NULL
FROM export_rows
WHERE period IS NULL OR NOT regexp_full_match(period, '\d{{4}}-(1A|1B|2A|2B|3|SEM1|SEM2|JAAR)')
"""

_COLUMN_PROFILE_TEMPLATE = """
SELECT export_id, '{}' AS column_name, count(*) AS row_count, count(*) - count({}) AS null_count,
       count(*) FILTER ({}::VARCHAR = '') AS empty_count, count(DISTINCT {}) AS distinct_count,
       count({}) = 0 AS all_null
FROM export_rows GROUP BY export_id
"""
EXPORT_COLUMN_PROFILE_SQL = sql.format_columns(
    EXPORT_COLUMNS, _COLUMN_PROFILE_TEMPLATE, "UNION ALL"
)

ARCHIVE_CONSISTENCY_AUDIT_SQL = f"""
WITH ids AS (
    SELECT material_id FROM stored_current
    UNION SELECT material_id FROM stored_history WHERE material_id IS NOT NULL
    UNION SELECT material_id FROM stored_archive WHERE material_id IS NOT NULL),
logged AS (
    SELECT c.material_id, {sql.tracked_columns_equal("c", "h")} AS is_current,
           rank() OVER (PARTITION BY c.material_id ORDER BY h.retrieved_on DESC) = 1 AS is_latest
    FROM stored_current c JOIN stored_history h USING (material_id))
SELECT material_id, 'missing_in_current' AS finding
FROM ids ANTI JOIN stored_current USING (material_id)
UNION ALL SELECT *, 'missing_in_history' FROM ids ANTI JOIN stored_history USING (material_id)
UNION ALL SELECT *, 'missing_in_archive' FROM ids ANTI JOIN stored_archive USING (material_id)
UNION ALL SELECT material_id, 'repeated_in_archive' FROM stored_archive
GROUP BY material_id HAVING count(material_id) > 1
UNION ALL SELECT material_id, 'current_not_logged' FROM logged
GROUP BY material_id HAVING NOT bool_or(is_current)
UNION ALL SELECT material_id, 'current_not_latest' FROM logged
WHERE is_current GROUP BY material_id HAVING NOT bool_or(is_latest)
UNION ALL SELECT material_id, 'archive_not_first'
FROM stored_archive a JOIN stored_history h USING (material_id)
GROUP BY material_id HAVING min(a.retrieved_on) != min(h.retrieved_on)
"""
