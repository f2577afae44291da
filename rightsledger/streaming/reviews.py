"""Streaming jobs that process rows from saved review sheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from rightsledger.functions.dates import week_start
from rightsledger.functions.workflow import is_done, standard_status
from rightsledger.operators.columns import union_by_name
from rightsledger.operators.exports import drop_null_keys, with_export_time
from rightsledger.operators.keyed import anti_join, first_per_key, semi_join
from rightsledger.operators.reviews import (
    SHEET_ROW_IDENTITY,
    answer_sort_order,
    filter_answers,
    find_invalid_answers,
    with_sheet_file,
)
from rightsledger.plans import common_sql as sql
from rightsledger.runtime import run_concurrently
from rightsledger.schema import (
    ALL_ITEMS_TREE,
    DONE,
    FACULTY_TREE,
    IN_PROGRESS,
    KEY,
    REVIEW_CLASSES,
    SHEET_ROWS_SCHEMA,
    STATUSES,
    TODO,
)
from rightsledger.sinks.best_rows import TopRankedTable
from rightsledger.sinks.workspace import Workspace
from rightsledger.sources.dataset import Dataset, Source, open_dataset
from rightsledger.streaming.job import HashBatchJob, DeduplicatingJob

STATUS_COUNTS = ("todo_rows", "in_progress_rows", "done_rows", "invalid_rows")
MATCH_KEYS = (KEY, "manual_classification")
MATCH_KEYS_SCHEMA = f"{KEY} bigint, manual_classification string"
CONFIRMATION_WINDOW_DAYS = 28


class ReviewAnswersJob(HashBatchJob, DeduplicatingJob):
    """Maintains the top-ranked answer per item for import, regardless of sheet arrival order."""

    name = "answers"
    inputs = {"sheet_rows": SHEET_ROWS_SCHEMA}
    unit = ("sheet_id",)
    identity = SHEET_ROW_IDENTITY

    def __init__(self, data: Dataset, workspace: Workspace):
        super().__init__(data, workspace)
        schema = f"{SHEET_ROWS_SCHEMA}, tree string, modified_at timestamp_ntz, answers bigint"
        self.best = TopRankedTable(
            workspace.table("best_answers", schema), answer_sort_order(), "answers"
        )
        self.failed = workspace.table("quarantine/streamed_sheet_rows")

    def stream(self) -> DataFrame:
        return self.arrivals("sheet_rows").filter(is_done())

    def take_in(self, batch_df: DataFrame) -> DataFrame:
        trees = [FACULTY_TREE, ALL_ITEMS_TREE]
        return self.unseen(with_sheet_file(batch_df, self.data["sheet_files"], trees))

    def apply(self, df: DataFrame, tag: str) -> None:
        run_concurrently(
            self.spark,
            lambda: self.best.merge(
                filter_answers(df).selectExpr("*", "1L AS answers"), tag
            ),
            lambda: self.failed.append(find_invalid_answers(df), tag),
        )


class ReviewProgressJob(HashBatchJob, DeduplicatingJob):
    """Publishes weekly row counts per faculty and status after every batch.

    Each batch appends counts per sheet version, and only a sheet's latest version is published.
    Rows whose sheet isn't in the catalog yet are buffered in a table until it is registered.
    """

    name = "progress"
    inputs = {"sheet_rows": "row_id bigint, sheet_id bigint, workflow_status string"}
    unit = ("sheet_id",)
    identity = SHEET_ROW_IDENTITY

    def __init__(self, data: Dataset, workspace: Workspace):
        super().__init__(data, workspace)
        counts_ddl = ", ".join(f"{name} bigint" for name in STATUS_COUNTS)
        self.waiting = workspace.table("unlisted_sheet_rows", self.inputs["sheet_rows"])
        self.per_sheet = workspace.table("sheet_progress")
        self.weekly = workspace.table(
            "weekly_progress", f"faculty string, week_start date, {counts_ddl}"
        )

    def stream(self) -> DataFrame:
        return self.arrivals("sheet_rows")

    def take_in(self, batch_df: DataFrame) -> DataFrame:
        files_df = self.data["sheet_files"]
        pending_df = batch_df
        if self.waiting.exists():
            pending_df = union_by_name(batch_df, self.waiting.read()).dropDuplicates(
                ["sheet_id", "row_id"]
            )
        self.waiting.append(anti_join(batch_df, files_df, ["sheet_id"]))
        return self.unseen(with_sheet_file(pending_df, files_df, [FACULTY_TREE]))

    def apply(self, df: DataFrame, tag: str) -> None:
        version_keys = ["sheet_id", "modified_at"]
        counts_df = (
            df.withColumn("status", standard_status())
            .groupBy(*version_keys, "faculty")
            .agg(
                expr(f"count_if(status = '{TODO}') AS todo_rows"),
                expr(f"count_if(status = '{IN_PROGRESS}') AS in_progress_rows"),
                expr(f"count_if(status = '{DONE}') AS done_rows"),
                expr(f"count_if((status IN {STATUSES}) IS NOT TRUE) AS invalid_rows"),
            )
        )
        self.per_sheet.append(counts_df, tag)
        latest_counts_df = semi_join(
            self.per_sheet.read(), self.data["sheet_files"], version_keys
        )
        by_week = latest_counts_df.groupBy(
            "faculty", week_start("modified_at").alias("week_start")
        )
        self.weekly.replace(
            by_week.agg(*[F.sum(name).alias(name) for name in STATUS_COUNTS]), tag
        )


class ImportConfirmationsJob(HashBatchJob, DeduplicatingJob):
    """Joins answers to the exports that confirm their classification upstream within four weeks.

    Either side can arrive arbitrarily late, so both must be retained in full. They are stored in
    the log rather than in a stream-stream join's state store, where one partition would have to
    hold all answers for a hot key. Export rows are deduplicated by item, classification and export,
    which limits join fan-out.
    """

    name = "confirmations"
    inputs = {
        "sheet_rows": f"row_id bigint, sheet_id bigint, workflow_status string, {MATCH_KEYS_SCHEMA}",
        "export_rows": f"export_id bigint, {MATCH_KEYS_SCHEMA}",
    }
    unit = ("sheet_id", "export_id")
    identity = (*MATCH_KEYS, "row_id", "modified_at", "export_id")

    def __init__(self, data: Dataset, workspace: Workspace):
        super().__init__(data, workspace)
        self.confirmed = workspace.table(
            "confirmations",
            f"row_id bigint, export_id bigint, {MATCH_KEYS_SCHEMA}, lag_days int",
        )

    def stream(self) -> DataFrame:
        has_review_class = col("manual_classification").isin(*REVIEW_CLASSES)
        exports_df = drop_null_keys(self.arrivals("export_rows")).filter(
            has_review_class
        )
        return union_by_name(filter_answers(self.arrivals("sheet_rows")), exports_df)

    def take_in(self, batch_df: DataFrame) -> DataFrame:
        """Return the new answers and export rows in a mixed batch.

        The catalog joins separate the two sides by matching on ``sheet_id`` or ``export_id``.
        """
        answers_df = with_sheet_file(batch_df, self.data["sheet_files"], [FACULTY_TREE])
        exports_df = with_export_time(batch_df, self.data["export_files"])
        return self.unseen(
            union_by_name(
                _select_answers(answers_df), _select_export_rows(exports_df).distinct()
            )
        )

    def apply(self, df: DataFrame, tag: str) -> None:
        log_df = self.log.read()
        new_answers_df = _select_answers(df)
        new_exports_df = _select_export_rows(df)
        answers_df = _filter_to_time_window(
            _select_answers(log_df), "modified_at", new_exports_df, "created_at"
        )
        exports_df = _filter_to_time_window(
            _select_export_rows(log_df), "created_at", new_answers_df, "modified_at"
        )
        matches_df = union_by_name(
            _join_confirmations(new_answers_df, exports_df),
            _join_confirmations(answers_df, new_exports_df),
        )
        # Deduplicate: a pair matches twice if both sides are new or if its sheet is saved again.
        pair_keys = ["row_id", "export_id"]
        new_matches_df = anti_join(
            first_per_key(matches_df, pair_keys, "lag_days"),
            self.confirmed.read(),
            pair_keys,
        )
        self.confirmed.append(new_matches_df, tag)


def _select_answers(df: DataFrame) -> DataFrame:
    return df.filter("row_id IS NOT NULL").select(*MATCH_KEYS, "row_id", "modified_at")


def _select_export_rows(df: DataFrame) -> DataFrame:
    return df.filter("export_id IS NOT NULL").select(
        *MATCH_KEYS, "export_id", "created_at"
    )


def _filter_to_time_window(
    log_df: DataFrame, log_time_col: str, new_df: DataFrame, new_time_col: str
) -> DataFrame:
    """Filter logged rows to the time range that could match a new row, to reduce the shuffle."""
    margin = f"INTERVAL {CONFIRMATION_WINDOW_DAYS} DAYS"
    bounds = new_df.selectExpr(
        f"array(min({new_time_col}) - {margin}, max({new_time_col}) + {margin})"
    ).scalar()
    return log_df.filter(col(log_time_col).between(bounds[0], bounds[1]))


def _join_confirmations(answers_df: DataFrame, exports_df: DataFrame) -> DataFrame:
    deadline = f"modified_at + INTERVAL {CONFIRMATION_WINDOW_DAYS} DAYS"
    return (
        answers_df.join(exports_df, list(MATCH_KEYS))
        .filter(f"created_at > modified_at AND created_at <= {deadline}")
        .selectExpr(
            "row_id",
            "export_id",
            *MATCH_KEYS,
            "datediff(date(created_at), date(modified_at)) AS lag_days",
        )
    )


def stream_review_answers(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Stream all saved sheets and return the top-ranked answer and answer count for each item."""
    job = ReviewAnswersJob(open_dataset(spark, source), Workspace(spark, output_dir))
    job.catch_up()
    return job.best.read().select(
        *MATCH_KEYS, "scope", "remarks", "sheet_id", "tree", "modified_at", "answers"
    )


def stream_review_progress(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Stream all saved sheets and return row counts by faculty, week modified and status."""
    job = ReviewProgressJob(open_dataset(spark, source), Workspace(spark, output_dir))
    job.catch_up()
    return job.weekly.read()


def stream_import_confirmations(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Stream all sheets and exports, and return one row per answer and confirming export."""
    job = ImportConfirmationsJob(
        open_dataset(spark, source), Workspace(spark, output_dir)
    )
    job.catch_up()
    return job.confirmed.read()


STREAM_REVIEW_ANSWERS_SQL = f"""
WITH {sql.SHEET_CTES}
SELECT material_id, manual_classification, scope, remarks, sheet_id, tree, modified_at, answers
FROM best_answers
"""

STREAM_REVIEW_PROGRESS_SQL = f"""
WITH {sql.SHEET_CTES}
SELECT faculty, date_trunc('week', modified_at)::DATE AS week_start,
       count(*) FILTER (typed = 'ToDo') AS todo_rows,
       count(*) FILTER (typed = 'InProgress') AS in_progress_rows,
       count(*) FILTER (typed = 'Done') AS done_rows,
       count(*) - todo_rows - in_progress_rows - done_rows AS invalid_rows
FROM (SELECT *, {sql.NORMALIZED_STATUS_EXPR} AS typed FROM faculty_rows) GROUP BY faculty, week_start
"""

STREAM_IMPORT_CONFIRMATIONS_SQL = f"""
WITH {sql.EXPORT_CTES}, {sql.SHEET_CTES}
SELECT DISTINCT a.row_id, export_id, material_id, manual_classification,
       (retrieved_on - modified_at::DATE)::INT AS lag_days
FROM answers a JOIN dated d USING (material_id, manual_classification)
WHERE tree = 'faculties'
  AND d.created_at > modified_at AND d.created_at <= modified_at + INTERVAL 672 HOURS
"""
