"""Streaming change feed that emits an event for each tracked value changed by an export."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, last, when

from rightsledger.functions.text import to_struct, diff_field_values
from rightsledger.operators.columns import union_by_name
from rightsledger.operators.exports import ROW_ORDER, deduplicate_export_items
from rightsledger.plans import common_sql as sql
from rightsledger.runtime import run_concurrently, scratch
from rightsledger.schema import EXPORT_TYPES, KEY, TRACKED, to_ddl
from rightsledger.sinks.workspace import Workspace
from rightsledger.sources.dataset import Dataset, Source, open_dataset
from rightsledger.streaming.job import DeduplicatingJob, ExportBatchJob

STATE_TYPES = {name: EXPORT_TYPES[name] for name in (KEY, *TRACKED)}
EVENT_SCHEMA = f"{KEY} bigint, export_id bigint, column_name string, old_value string, new_value string"


class ChangeFeed(ExportBatchJob, DeduplicatingJob):
    """Detects changes by comparing each incoming row with the last applied row for its item.

    A row is late if its export was created before that of the last applied row. Late rows are
    written to ``late_rows`` and emit no events.
    """

    name = "change_feed"
    inputs = {"export_rows": f"export_id bigint, row_id bigint, {to_ddl(STATE_TYPES)}"}
    identity = ("export_id",)

    def __init__(self, data: Dataset, workspace: Workspace):
        super().__init__(data, workspace)
        self.events = workspace.table("change_events", EVENT_SCHEMA)
        self.late_rows = workspace.table("late_rows")
        self.last_applied = workspace.table(
            "last_applied", f"{to_ddl(STATE_TYPES)}, created_at timestamp_ntz"
        )

    def take_in(self, batch_df: DataFrame) -> DataFrame:
        return deduplicate_export_items(
            self.unseen(batch_df.select(*STATE_TYPES, *ROW_ORDER, "retrieved_on"))
        )

    def apply(self, df: DataFrame, tag: str) -> None:
        self.events.compact()
        self.late_rows.compact()
        with scratch(self.spark) as materialize:
            timeline_df = materialize(
                _annotate_arrivals(
                    union_by_name(df, self.last_applied.read_before(tag))
                )
            )
            changes_df = timeline_df.filter("before IS NOT NULL").withColumn(
                "after", to_struct(TRACKED)
            )
            changed_fields = inline(diff_field_values("before", "after", TRACKED))
            late_df = timeline_df.filter("is_late").select(*df.columns)
            state_df = timeline_df.filter("is_last_applied").select(
                *STATE_TYPES, "created_at"
            )
            run_concurrently(
                self.spark,
                lambda: self.events.append(
                    changes_df.select(KEY, "export_id", changed_fields), tag
                ),
                lambda: self.late_rows.append(late_df, tag),
                lambda: self.last_applied.replace(state_df, tag),
            )


def _annotate_arrivals(df: DataFrame) -> DataFrame:
    """Add the ``is_late``, ``is_last_applied`` and ``before`` columns.

    ``before`` holds the previous tracked values if an applied row changes them, and is otherwise
    null. Stored state rows have a null ``export_id``, so they sort before the incoming rows.
    """
    arrival_window = Window.partitionBy(KEY).orderBy("export_id")
    preceding_window = arrival_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = arrival_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_late = (
        col("created_at") < F.max("created_at").over(preceding_window)
    ).eqNullSafe(True)
    is_applied = ~col("is_late")
    previous_values = last(when(is_applied, to_struct(TRACKED)), ignorenulls=True).over(
        preceding_window
    )
    sort_key = to_struct(["created_at", "export_id"])
    return df.withColumn("is_late", is_late).withColumns(
        {
            "before": when(
                is_applied & (previous_values != to_struct(TRACKED)), previous_values
            ),
            "is_last_applied": sort_key == F.max(sort_key).over(full_window),
        }
    )


def stream_change_feed(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Stream all exports in arrival order and return one event per changed tracked value."""
    job = ChangeFeed(open_dataset(spark, source), Workspace(spark, output_dir))
    job.catch_up()
    return job.events.read()


_CHANGE_EVENTS_TEMPLATE = """
(SELECT material_id, export_id, '{}' AS column_name,
        (lag({}) OVER arrival)::VARCHAR AS old_value, {}::VARCHAR AS new_value
 FROM applied WINDOW arrival AS (PARTITION BY material_id ORDER BY export_id)
 QUALIFY row_number() OVER arrival > 1 AND old_value IS DISTINCT FROM new_value)
"""

STREAM_CHANGE_FEED_SQL = f"""
WITH {sql.EXPORT_CTES},
applied AS (
    FROM items i WHERE NOT EXISTS (
        FROM items e WHERE e.material_id = i.material_id
        AND e.export_id < i.export_id AND e.created_at > i.created_at))
{sql.format_columns(TRACKED, _CHANGE_EVENTS_TEMPLATE, "UNION ALL")}
"""
