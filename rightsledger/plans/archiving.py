"""Jobs that maintain the ``current``, ``item_history`` and ``archive`` tables."""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from rightsledger.functions.text import to_struct
from rightsledger.operators import merges
from rightsledger.operators.changes import new_items
from rightsledger.operators.columns import union_by_name
from rightsledger.operators.exports import ROW_ORDER
from rightsledger.operators.routing import prepare_items
from rightsledger.plans import common_sql as sql
from rightsledger.schema import KEY, NOT_CHECKED, TRACKED
from rightsledger.sinks.archive import Archive, is_late
from rightsledger.sinks.workspace import Workspace
from rightsledger.sources.dataset import Dataset, Source, open_dataset

STATE_COLUMNS = (KEY, *TRACKED, "title", "faculty", "retrieved_on")


def ingest_export(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Merge the latest export into the three tables and return the union of the updated tables."""
    dataset = open_dataset(spark, source)
    archive = Archive(Workspace(spark, output_dir))
    archive.ingest(dataset, dataset.exports(last=1), adopt=True)
    return union_by_name(
        *[
            table.read().selectExpr(f"'{name}' AS table_name", *STATE_COLUMNS)
            for name, table in archive.tables.items()
        ]
    )


def replay_exports(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    exports_per_step: int | None = None,
) -> DataFrame:
    """Build the three tables from scratch by replaying all exports, and return one row per item.

    Applied exports are recorded, so later runs merge only pending ones. These are merged in one
    pass, or in batches of ``exports_per_step`` to limit the work lost if the job is interrupted.
    """
    dataset = open_dataset(spark, source)
    archive = Archive(Workspace(spark, output_dir))
    pending = archive.pending(dataset["export_files"])
    for batch in batched(pending, exports_per_step or len(pending) or 1):
        archive.ingest(dataset, batch)
    first_seen = archive.first_seen.read().selectExpr(
        KEY, "classification AS first_classification", "status AS first_status"
    )
    history_counts = (
        archive.history.read().groupBy(KEY).agg(count("*").alias("history_rows"))
    )
    return (
        archive.current.read()
        .select(*STATE_COLUMNS)
        .join(first_seen, KEY)
        .join(history_counts, KEY)
    )


def upsert_current(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    null_safe: bool = True,
) -> DataFrame:
    """Upsert the latest export into ``current`` only; return each item with its merge action."""
    dataset = open_dataset(spark, source)
    table = Archive(Workspace(spark, output_dir)).current
    existing = table.read() if table.exists() else dataset.stored("current")
    sequence_columns = {
        "first_sighting": expr(merges.FIRST_SEEN_ORDER),
        "last_sighting": to_struct(ROW_ORDER),
    }
    items = _get_latest_items(dataset).withColumns(sequence_columns).drop(*ROW_ORDER)
    merged = merges.upsert(existing, items, null_safe)
    table.replace(merged.drop("merge_action"))
    return merged.selectExpr(
        KEY,
        "merge_action AS action",
        *TRACKED,
        "title",
        "department",
        "faculty",
        "retrieved_on",
    )


def append_history(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Append every exported state that is missing from the history, and return the new rows."""
    dataset = open_dataset(spark, source)
    archive = Archive(Workspace(spark, output_dir)).adopt(dataset, ["item_history"])
    rows = dataset.dated_rows()
    states = merges.get_first_unlogged_rows(rows, archive.history.read())
    states = prepare_items(states, dataset["department_map"], NOT_CHECKED)
    appended = archive.log(states, is_late(rows, archive.history.read()))
    return appended.select(
        KEY, "export_id", "retrieved_on", *TRACKED, "title", "faculty"
    )


def archive_insert_new(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Archive the latest export's new items; return the full archive with an ``inserted`` flag."""
    dataset = open_dataset(spark, source)
    table = Archive(Workspace(spark, output_dir)).adopt(dataset, ["archive"]).first_seen
    existing = table.read()
    new_rows = new_items(
        _get_latest_items(dataset).drop("created_at", "row_id"), existing
    )
    inserted = table.written_by(table.append(new_rows))
    output_columns = (
        "retrieved_on",
        "workflow_status",
        "faculty",
        "title",
        "classification",
    )
    return union_by_name(
        existing.withColumn("inserted", lit(False)),
        inserted.withColumn("inserted", lit(True)),
    ).select(KEY, "inserted", *output_columns, "last_change", "status")


def archive_from_history(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Backfill the archive from the history after an interrupted run; return the inserted rows."""
    archive = Archive(Workspace(spark, output_dir))
    inserted = archive.adopt(
        open_dataset(spark, source), ["item_history", "archive"]
    ).repair()
    return inserted.select(
        "version_id", KEY, "retrieved_on", *TRACKED, "title", "faculty"
    )


def _get_latest_items(dataset: Dataset) -> DataFrame:
    return prepare_items(dataset.newest_items(), dataset["department_map"], NOT_CHECKED)


_MERGED_CURRENT_CTE = f"""
merged AS (
    SELECT c.material_id,
           CASE WHEN i.material_id IS NULL THEN 'absent'
                WHEN {sql.tracked_columns_equal("c", "i")} THEN 'unchanged' ELSE 'updated' END AS action,
           {sql.format_columns(TRACKED, "if(i.material_id IS NULL, c.{}, i.{}) AS {}")},
           c.title, c.department, c.faculty, c.retrieved_on
    FROM stored_current c LEFT JOIN newest_items i ON c.material_id = i.material_id
    UNION ALL
    SELECT material_id, 'inserted', {sql.TRACKED_COLUMNS}, title, department, faculty, retrieved_on
    FROM newest_items ANTI JOIN stored_current USING (material_id))
"""
_NOT_LOGGED_PREDICATE = f"""NOT EXISTS (
    FROM stored_history h WHERE h.material_id = i.material_id AND {sql.tracked_columns_equal("h", "i")})"""
_STATE_COLUMNS_SQL = sql.format_columns(STATE_COLUMNS)

INGEST_EXPORT_SQL = f"""
WITH {sql.EXPORT_CTES}, {_MERGED_CURRENT_CTE},
history AS (
    SELECT {_STATE_COLUMNS_SQL} FROM stored_history
    UNION ALL SELECT {_STATE_COLUMNS_SQL} FROM newest_items i WHERE {_NOT_LOGGED_PREDICATE})
SELECT 'current' AS table_name, {_STATE_COLUMNS_SQL} FROM merged
UNION ALL SELECT 'item_history', * FROM history
UNION ALL SELECT 'archive', {_STATE_COLUMNS_SQL} FROM stored_archive
UNION ALL (
    SELECT 'archive', * FROM history ANTI JOIN stored_archive USING (material_id)
    WHERE material_id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY material_id ORDER BY retrieved_on) = 1)
"""

REPLAY_EXPORTS_SQL = f"""
WITH {sql.EXPORT_CTES},
logged AS (
    SELECT material_id, count(*) AS history_rows
    FROM (SELECT DISTINCT material_id, {sql.TRACKED_COLUMNS} FROM items) GROUP BY ALL)
SELECT material_id, {sql.format_columns(TRACKED, "l.{}")}, f.title, f.faculty, f.retrieved_on,
       f.classification AS first_classification, f.status AS first_status, history_rows
FROM first_items f JOIN last_items l USING (material_id) JOIN logged USING (material_id)
"""

UPSERT_CURRENT_SQL = (
    f"WITH {sql.EXPORT_CTES}, {_MERGED_CURRENT_CTE} SELECT * FROM merged"
)

APPEND_HISTORY_SQL = f"""
WITH {sql.EXPORT_CTES}
SELECT material_id, export_id, retrieved_on, {sql.TRACKED_COLUMNS}, title, faculty
FROM items i WHERE {_NOT_LOGGED_PREDICATE}
QUALIFY position = min(position) OVER (PARTITION BY material_id, {sql.TRACKED_COLUMNS})
"""

ARCHIVE_INSERT_NEW_SQL = f"""
WITH {sql.EXPORT_CTES}
SELECT material_id, false AS inserted, retrieved_on, workflow_status, faculty, title,
       classification, last_change, status
FROM stored_archive
UNION ALL
SELECT material_id, true, retrieved_on, 'not checked', faculty, title,
       classification, last_change, status
FROM newest_items ANTI JOIN stored_archive USING (material_id)
"""

ARCHIVE_FROM_HISTORY_SQL = f"""
SELECT version_id, material_id, retrieved_on, {sql.TRACKED_COLUMNS}, title, faculty
FROM stored_history ANTI JOIN stored_archive USING (material_id)
WHERE material_id IS NOT NULL
QUALIFY rank() OVER (PARTITION BY material_id ORDER BY retrieved_on) = 1
"""
