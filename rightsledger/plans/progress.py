"""Review progress, backlog and priority reports by faculty."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    desc_nulls_last,
    expr,
    lit,
    row_number,
    to_date,
    try_divide,
    when,
)

from rightsledger.functions.dates import week_start
from rightsledger.functions.text import null_if_empty
from rightsledger.functions.workflow import is_deleted, is_done, standard_status
from rightsledger.operators.columns import union_by_name
from rightsledger.operators.exports import drop_null_keys
from rightsledger.operators.keyed import last_per_key
from rightsledger.operators.living import SHEET_KEY, filter_faculty_sheet_rows
from rightsledger.operators.reviews import review_tasks
from rightsledger.operators.routing import route
from rightsledger.plans import common_sql as sql
from rightsledger.runtime import materialize, get_default_run_date
from rightsledger.schema import KEY, LONG_EXCERPT, STATUSES
from rightsledger.sources.dataset import Source, open_dataset


def progress_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Count items by faculty sheet and status, with subtotals per sheet and a grand total."""
    rows = drop_null_keys(
        filter_faculty_sheet_rows(open_dataset(spark, source)["living_rows"])
    )
    status = standard_status()
    counts = (
        last_per_key(rows, SHEET_KEY, "row_id")
        .withColumn(
            "workflow_status", when(status.isin(*STATUSES), status).otherwise("Invalid")
        )
        .groupBy("sheet_name", "workflow_status")
        .agg(count("*").alias("items"))
    )
    per_sheet = counts.groupBy("sheet_name").agg(F.sum("items").alias("items"))
    total = counts.agg(expr("coalesce(sum(items), 0) AS items"))
    per_status = counts.selectExpr(
        "'status' AS grain",
        "*",
        "items / sum(items) OVER (PARTITION BY sheet_name) AS share",
    )
    subtotals = union_by_name(
        per_sheet.selectExpr("'sheet' AS grain", "*"),
        total.selectExpr("'total' AS grain", "*"),
    )
    return union_by_name(
        per_status, subtotals.withColumn("share", try_divide("items", total.scalar()))
    )


def review_backlog_aging(
    spark: SparkSession, source: Source, run_date: date | None = None
) -> DataFrame:
    """Summarize the age of each faculty's open items in four-week bands."""
    run_date = run_date or get_default_run_date()
    age_band = """CASE WHEN age < 42 THEN 'under_42' WHEN age < 70 THEN '42_to_69'
                       WHEN age < 98 THEN '70_to_97' ELSE '98_or_more' END AS age_band"""
    return (
        review_tasks(open_dataset(spark, source).faculty_rows())
        .filter("finished_at IS NULL")
        .withColumn("age", datediff(lit(run_date), to_date("issued_at")))
        .groupBy("faculty", expr(age_band))
        .agg(
            count("*").alias("open_items"),
            avg("age").alias("mean_age"),
            F.max("age").alias("max_age"),
        )
    )


def weekly_review_burndown(spark: SparkSession, source: Source) -> DataFrame:
    """Count issued, finished and open items by faculty and week, including inactive weeks."""
    tasks = review_tasks(open_dataset(spark, source).faculty_rows())
    cohorts = tasks.groupBy(
        "faculty",
        week_start("issued_at").alias("issue_week"),
        week_start("finished_at").alias("finish_week"),
    ).count()
    events = cohorts.selectExpr(
        "faculty",
        "stack(2, issue_week, count, 0L, finish_week, 0L, count) AS (week_start, issued, finished)",
    ).filter("week_start IS NOT NULL")
    # Materialize this small aggregate (one row per faculty and week) to avoid rescanning sheets.
    weekly = materialize(_aggregate_by_week(events))

    weeks = weekly.selectExpr(
        "sequence(min(week_start), max(week_start), INTERVAL 7 DAYS)"
    )
    calendar = weekly.select("faculty").distinct().withColumn("weeks", weeks.scalar())
    date_spine = calendar.selectExpr("faculty", "explode(weeks) AS week_start")
    cumulative_window = Window.partitionBy("faculty").orderBy("week_start")
    return _aggregate_by_week(union_by_name(weekly, date_spine)).withColumn(
        "open_items", F.sum(expr("issued - finished")).over(cumulative_window)
    )


def _aggregate_by_week(events: DataFrame) -> DataFrame:
    return events.groupBy("faculty", "week_start").agg(
        expr("coalesce(sum(issued), 0) AS issued"),
        expr("coalesce(sum(finished), 0) AS finished"),
    )


def review_priority_list(
    spark: SparkSession, source: Source, top: int = 25
) -> DataFrame:
    """Return each faculty's ``top`` unreviewed long excerpts, ranked by pages times students."""
    dataset = open_dataset(spark, source)
    reviewed_keys = dataset.faculty_rows().filter(is_done()).select(KEY).distinct()
    candidates = dataset.newest_items().filter(
        (col("classification") == LONG_EXCERPT)
        & ~is_deleted()
        & null_if_empty("manual_classification").isNull()
    )
    rank_window = Window.partitionBy("bucket").orderBy(
        desc_nulls_last("pages_x_students"), KEY
    )
    return (
        route(
            candidates.join(reviewed_keys, KEY, "left_anti"), dataset["department_map"]
        )
        .withColumn("priority", row_number().over(rank_window))
        .filter(col("priority") <= top)
        .select(
            "bucket", "priority", KEY, "pages_x_students", "title", "course_name", "url"
        )
    )


PROGRESS_OVERVIEW_SQL = f"""
WITH kept AS (
    SELECT sheet_name, {sql.NORMALIZED_STATUS_EXPR} AS typed FROM living_rows
    WHERE sheet_name != 'all' AND material_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY sheet_name, material_id)),
counts AS (
    SELECT CASE grouping(sheet_name, workflow_status)
               WHEN 0 THEN 'status' WHEN 1 THEN 'sheet' ELSE 'total' END AS grain,
           sheet_name, workflow_status, count(*) AS items
    FROM (SELECT *, if(typed IN ('ToDo', 'InProgress', 'Done'), typed, 'Invalid') AS workflow_status
          FROM kept)
    GROUP BY ROLLUP (sheet_name, workflow_status))
SELECT *, items / nullif(
    sum(items) OVER (PARTITION BY grain, if(grain = 'status', sheet_name, NULL)), 0) AS share
FROM counts
"""

_REVIEW_TASK_CTES = f"""{sql.SHEET_CTES},
tasks AS (
    SELECT faculty, material_id, min(created_at) AS issued_at,
           if(bool_or(done), greatest(min(modified_at) FILTER (done), min(created_at)), NULL)
               AS finished_at
    FROM faculty_rows WHERE material_id IS NOT NULL GROUP BY ALL)
"""

REVIEW_BACKLOG_AGING_SQL = f"""
WITH {_REVIEW_TASK_CTES}
SELECT faculty,
       CASE WHEN age >= 98 THEN '98_or_more' WHEN age >= 70 THEN '70_to_97'
            WHEN age >= 42 THEN '42_to_69' ELSE 'under_42' END AS age_band,
       count(*) AS open_items, avg(age) AS mean_age, max(age)::INT AS max_age
FROM (SELECT *, current_date - issued_at::DATE AS age FROM tasks)
WHERE finished_at IS NULL GROUP BY ALL
"""

WEEKLY_REVIEW_BURNDOWN_SQL = f"""
WITH {_REVIEW_TASK_CTES},
weekly AS (
    SELECT faculty, date_trunc('week', issued_at) AS issue_week,
           date_trunc('week', finished_at) AS finish_week
    FROM tasks),
calendar AS (
    SELECT generate_series(min(issue_week), greatest(max(issue_week), max(finish_week)),
                           INTERVAL 7 DAYS)
    FROM weekly)
SELECT faculty, week::DATE AS week_start, count(*) FILTER (issue_week = week) AS issued,
       count(*) FILTER (finish_week = week) AS finished,
       count(*) FILTER (issue_week <= week) - count(*) FILTER (finish_week <= week) AS open_items
FROM (SELECT *, unnest((FROM calendar)) AS week FROM weekly) GROUP BY faculty, week
"""

REVIEW_PRIORITY_LIST_SQL = f"""
WITH {sql.EXPORT_CTES}, {sql.SHEET_CTES}
SELECT bucket,
       (row_number() OVER (
           PARTITION BY bucket ORDER BY pages_x_students DESC NULLS LAST, material_id))::INT
           AS priority,
       material_id, pages_x_students, title, course_name, url
FROM newest_items ANTI JOIN (FROM faculty_rows WHERE done) USING (material_id)
WHERE classification = 'lange overname' AND status IS DISTINCT FROM 'Deleted'
  AND coalesce(manual_classification, '') = ''
QUALIFY priority <= 25
"""
