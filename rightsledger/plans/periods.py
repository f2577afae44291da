"""Filters and reports by academic period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    expr,
    isnotnull,
    when,
    year,
)

from rightsledger.functions.periods import (
    academic_year,
    is_block_period,
    is_period,
    range_labels,
    year_labels,
)
from rightsledger.operators.filters import (
    filter_by_period_range,
    filter_by_periods,
    filter_by_review_scope,
)
from rightsledger.plans import common_sql as sql
from rightsledger.schema import KEY, LONG_EXCERPT
from rightsledger.sources.dataset import Source, open_dataset

OUTPUT_COLUMNS = ("row_id", "export_id", KEY, "period", "course_code", "title")


def review_scope(
    spark: SparkSession, source: Source, classification: str = LONG_EXCERPT
) -> DataFrame:
    """Return the rows to review: by default, long excerpts in their export's academic year."""
    rows = open_dataset(spark, source).dated_rows()
    rows = rows.withColumn("academic_year", academic_year("created_at"))
    return filter_by_review_scope(rows, col("academic_year"), classification).select(
        "row_id",
        "export_id",
        "academic_year",
        KEY,
        "period",
        "department",
        "title",
        "status",
    )


def filter_year_periods(
    spark: SparkSession, source: Source, labels: Sequence[str] | None = None
) -> DataFrame:
    """Filter rows to ``labels``, defaulting to the eight periods of the export's calendar year."""
    rows = (
        open_dataset(spark, source)
        .dated_rows()
        .withColumn("label_year", year("created_at"))
    )
    if labels is None:
        in_export_year = expr("left(period, 4) = string(label_year)")
        rows = rows.filter(in_export_year & is_period(col("period")))
    else:
        rows = filter_by_periods(rows, labels)
    return rows.select(
        "row_id", "export_id", "label_year", KEY, "period", "course_code"
    )


def filter_period_list(
    spark: SparkSession,
    source: Source,
    labels: Sequence[str] = ("2024-1A", "2024-1B", "2024-SEM1"),
) -> DataFrame:
    """Return the rows whose period exactly matches one of ``labels``."""
    return filter_by_periods(open_dataset(spark, source)["export_rows"], labels).select(
        *OUTPUT_COLUMNS
    )


def filter_period_range(
    spark: SparkSession, source: Source, start: str = "2023-2A", end: str = "2024-1B"
) -> DataFrame:
    """Return the rows in a block range, including implied semester, year and summer periods."""
    rows = open_dataset(spark, source)["export_rows"]
    return filter_by_period_range(rows, start, end).select(*OUTPUT_COLUMNS)


def year_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Count each export's rows for each of the eight period labels of its calendar year."""
    dataset = open_dataset(spark, source)
    labels = dataset["export_files"].select(
        "export_id", explode(year_labels(year("created_at"))).alias("period")
    )
    counts = dataset["export_rows"].groupBy("export_id", "period").count()
    return labels.join(counts, ["export_id", "period"], "left").selectExpr(
        "export_id", "period", "coalesce(count, 0) AS row_count"
    )


def expand_period_range(spark: SparkSession, source: Source) -> DataFrame:
    """Count each course's distinct items for every period from its first to its last block."""
    period = col("period")
    counts = (
        open_dataset(spark, source)["export_rows"]
        .filter(isnotnull("course_code") & is_period(period))
        .groupBy("course_code", "period")
        .agg(count_distinct(KEY).alias("item_count"))
    )
    # Only valid labels remain, so each course's map has at most eight entries per year.
    courses = counts.groupBy("course_code").agg(
        F.min(when(is_block_period(period), period)).alias("start_period"),
        F.max(when(is_block_period(period), period)).alias("end_period"),
        expr("map_from_entries(collect_list(struct(period, item_count))) AS items"),
    )
    labels_in_range = range_labels(col("start_period"), col("end_period"))
    return courses.withColumn("period", explode(labels_in_range)).selectExpr(
        "course_code",
        "period",
        "start_period",
        "end_period",
        "coalesce(items[period], 0) AS item_count",
    )


_PERIOD_SUFFIXES_SQL = "['1A', '1B', '2A', '2B', '3', 'SEM1', 'SEM2', 'JAAR']"

REVIEW_SCOPE_SQL = """
SELECT row_id, export_id, (year(created_at) - (month(created_at) < 9)::INT)::INT AS academic_year,
       material_id, period, department, title, status
FROM export_rows JOIN export_files USING (export_id)
WHERE starts_with(period, academic_year || '-') AND classification = 'lange overname'
"""

FILTER_YEAR_PERIODS_SQL = f"""
SELECT row_id, export_id, label_year, material_id, period, course_code
FROM export_rows
JOIN (SELECT export_id, year(created_at)::INT AS label_year,
             label_year || '-' || unnest({_PERIOD_SUFFIXES_SQL}) AS period
      FROM export_files) USING (export_id, period)
"""

FILTER_PERIOD_LIST_SQL = f"""
SELECT {sql.format_columns(OUTPUT_COLUMNS)} FROM export_rows
WHERE period IN ('2024-1A', '2024-1B', '2024-SEM1')
"""

FILTER_PERIOD_RANGE_SQL = f"""
SELECT {sql.format_columns(OUTPUT_COLUMNS)} FROM export_rows
WHERE period IN ('2023-2A', '2023-2B', '2023-3', '2023-SEM2', '2024-1A', '2024-1B', '2024-SEM1')
"""

YEAR_PERIODS_SQL = f"""
SELECT export_id, period, count(row_id) AS row_count
FROM (SELECT export_id, year(created_at) || '-' || unnest({_PERIOD_SUFFIXES_SQL}) AS period FROM export_files)
LEFT JOIN export_rows USING (export_id, period)
GROUP BY ALL
"""

EXPAND_PERIOD_RANGE_SQL = r"""
WITH spans AS (
    SELECT course_code, min(period) AS start_period, max(period) AS end_period
    FROM export_rows
    WHERE course_code IS NOT NULL AND regexp_full_match(period, '[1-9]\d{3}-(1A|1B|2A|2B|3)')
    GROUP BY ALL),
years AS (
    SELECT *, [block FOR block IN ['1A', '1B', '2A', '2B', '3']
               IF year || '-' || block BETWEEN start_period AND end_period] AS blocks
    FROM (SELECT *, unnest(generate_series(start_period[:4]::INT, end_period[:4]::INT)) AS year
          FROM spans)),
labels AS (
    SELECT DISTINCT course_code, start_period, end_period, year || '-' || unnest(
        blocks || if('1B' IN blocks, ['SEM1'], []) || if('2B' IN blocks, ['SEM2', '3'], [])
               || if('1B' IN blocks AND '2B' IN blocks, ['JAAR'], [])) AS period
    FROM years)
SELECT course_code, period, start_period, end_period, count(DISTINCT material_id) AS item_count
FROM labels LEFT JOIN export_rows USING (course_code, period)
GROUP BY ALL
"""
