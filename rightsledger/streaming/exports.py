"""Streaming jobs that process incoming exports.

The jobs use their Parquet output tables as state. Each export is a full snapshot, so a batch is as
large as the state, and joining the two is cheaper than a state store lookup per row.
"""

from pyspark.sql import DataFrame, SparkSession

from rightsledger.operators.changes import (
    VERSION_KEY,
    new_items,
    compute_incremental_deltas,
)
from rightsledger.operators.columns import init_workflow, union_by_name
from rightsledger.operators.exports import drop_null_keys
from rightsledger.operators.keyed import first_per_key
from rightsledger.operators.living import filter_central_rows
from rightsledger.operators.routing import prepare_items, with_bucket
from rightsledger.plans import common_sql as sql
from rightsledger.schema import (
    ADDED_TYPES,
    EXPORT_ROWS_SCHEMA,
    KEY,
    NOT_CHECKED,
    TRACKED,
    to_ddl,
)
from rightsledger.sinks.archive import Archive
from rightsledger.sinks.workspace import Workspace
from rightsledger.sources.dataset import Dataset, Source, open_dataset
from rightsledger.streaming.job import ExportBatchJob

ARRIVAL_ORDER = ("export_id", "row_id")


class ArchiveSink(ExportBatchJob):
    """Merges exports into the archive tables. Late exports never overwrite newer values."""

    name = "ingest"
    inputs = {"export_rows": EXPORT_ROWS_SCHEMA}

    def __init__(self, data: Dataset, workspace: Workspace):
        super().__init__(data, workspace)
        self.archive = Archive(workspace).adopt(data)

    def process(self, batch_df: DataFrame) -> None:
        self.archive.merge(batch_df, self.data["department_map"])


class NewItemsSink(ExportBatchJob):
    """Appends the first occurrence of each item that is missing from the central living sheet."""

    name = "new_items"
    inputs = {"export_rows": EXPORT_ROWS_SCHEMA}

    def __init__(self, data: Dataset, workspace: Workspace):
        super().__init__(data, workspace)
        self.emitted = workspace.table(
            "new_items",
            f"{EXPORT_ROWS_SCHEMA}, retrieved_on date, workflow_status string",
        )

    def process(self, batch_df: DataFrame) -> None:
        self.emitted.compact()
        known_keys_df = filter_central_rows(self.data["living_rows"]).select(KEY)
        known_keys_df = known_keys_df.union(self.emitted.read().select(KEY))
        valid_df = drop_null_keys(batch_df).drop("created_at")
        new_items_df = new_items(
            first_per_key(valid_df, [KEY], *ARRIVAL_ORDER), known_keys_df
        )
        self.emitted.append(init_workflow(new_items_df, NOT_CHECKED))


class ChangeDistributor(ExportBatchJob):
    """Writes each item version exactly once, partitioned by bucket and retrieval date."""

    name = "distribution"
    inputs = {"export_rows": EXPORT_ROWS_SCHEMA}
    folders = ("bucket", "retrieved_on")

    def __init__(self, data: Dataset, workspace: Workspace):
        super().__init__(data, workspace)
        schema = f"{EXPORT_ROWS_SCHEMA}, {to_ddl(ADDED_TYPES)}, change_type string, bucket string"
        self.delivered = workspace.table(
            "deliveries", schema, partition_by=self.folders
        )

    def process(self, batch_df: DataFrame) -> None:
        self.delivered.compact()
        known_versions_df = union_by_name(
            self.data.faculty_rows().select(*VERSION_KEY),
            self.delivered.read().select(*VERSION_KEY),
        )
        changes_df = compute_incremental_deltas(
            drop_null_keys(batch_df).drop("created_at"),
            known_versions_df,
            ARRIVAL_ORDER,
        )
        deliveries_df = with_bucket(
            prepare_items(changes_df, self.data["department_map"])
        )
        self.delivered.append(deliveries_df.hint("rebalance", *self.folders))


def stream_ingest(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Stream all exports into the three archive tables and return the updated ``current`` table."""
    job = ArchiveSink(open_dataset(spark, source), Workspace(spark, output_dir))
    job.catch_up()
    return job.archive.current.read().select(
        KEY, *TRACKED, "title", "faculty", "retrieved_on"
    )


def stream_new_items(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Stream all exports and return the first row of each item missing from the central sheet."""
    job = NewItemsSink(open_dataset(spark, source), Workspace(spark, output_dir))
    job.catch_up()
    return job.emitted.read().select(
        KEY,
        *ARRIVAL_ORDER,
        "retrieved_on",
        "workflow_status",
        "department",
        "title",
        "status",
    )


def stream_distribute_changes(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Stream new and changed items into per-faculty partitions and return all delivered rows."""
    job = ChangeDistributor(open_dataset(spark, source), Workspace(spark, output_dir))
    job.catch_up()
    return job.delivered.read().select(
        "row_id",
        KEY,
        "last_change",
        "export_id",
        "change_type",
        "bucket",
        "retrieved_on",
        "title",
        "status",
    )


STREAM_INGEST_SQL = f"""
WITH {sql.EXPORT_CTES},
as_first_seen AS (
    SELECT material_id, {sql.TRACKED_COLUMNS}, title, faculty, retrieved_on FROM stored_current
    UNION ALL
    SELECT material_id, {sql.TRACKED_COLUMNS}, title, faculty, retrieved_on
    FROM first_items ANTI JOIN stored_current USING (material_id))
SELECT f.material_id, {sql.format_columns(TRACKED, "if(l.row_id IS NULL, f.{}, l.{}) AS {}")},
       f.title, f.faculty, f.retrieved_on
FROM as_first_seen f LEFT JOIN last_items l ON f.material_id = l.material_id
"""

STREAM_NEW_ITEMS_SQL = f"""
WITH {sql.EXPORT_CTES}
SELECT material_id, export_id, row_id, retrieved_on, 'not checked' AS workflow_status,
       department, title, status
FROM dated ANTI JOIN (FROM living_rows WHERE sheet_name = 'all') USING (material_id)
WHERE material_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY material_id ORDER BY export_id, row_id) = 1
"""

STREAM_DISTRIBUTE_CHANGES_SQL = f"""
WITH {sql.EXPORT_CTES}, {sql.SHEET_CTES},
arrivals AS (
    SELECT *,
           row_number() OVER (PARTITION BY material_id ORDER BY export_id, row_id) AS of_item,
           row_number() OVER (PARTITION BY material_id, last_change ORDER BY export_id, row_id)
               AS of_version
    FROM dated WHERE material_id IS NOT NULL)
SELECT row_id, material_id, last_change, export_id,
       if(of_item > 1 OR EXISTS (FROM faculty_rows f WHERE f.material_id = a.material_id),
          'changed', 'new') AS change_type,
       bucket, retrieved_on, title, status
FROM arrivals a
WHERE of_version = 1 AND NOT EXISTS (
    FROM faculty_rows f
    WHERE f.material_id = a.material_id AND f.last_change IS NOT DISTINCT FROM a.last_change)
"""
