"""Append-only updates to the living sheets. Existing rows and user edits are never modified."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    lit,
    max_by,
    sequence,
    size,
)

from rightsledger.operators.exports import get_first_seen_items
from rightsledger.operators.living import (
    archive_additions,
    central_additions,
    filter_central_rows,
    count_updates,
    faculty_additions,
)
from rightsledger.operators.routing import map_faculty
from rightsledger.plans import common_sql as sql
from rightsledger.runtime import run_concurrently, get_default_run_date
from rightsledger.schema import KEY
from rightsledger.sinks.archive import Archive
from rightsledger.sinks.living import LivingSheets
from rightsledger.sinks.tables import VERSION_COLUMN
from rightsledger.sinks.workspace import Workspace
from rightsledger.sources.dataset import Dataset, Source, open_dataset

OUTPUT_COLUMNS = (
    "sheet_name",
    "row_id",
    KEY,
    "faculty",
    "title",
    "manual_classification",
    "remarks",
    "workflow_status",
    "workflow_remarks",
    "added_to_sheet_on",
)


def refresh_living_sheets(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Append the latest export's new items to the central sheet, then sync the faculty sheets.

    Returns all rows of all sheets after the update.
    """
    run_date = run_date or get_default_run_date()
    living_sheets = _refresh_central(
        open_dataset(spark, source), Workspace(spark, output_dir), run_date
    )
    living_sheets.top_up(faculty_additions(living_sheets.read(), run_date))
    return living_sheets.read().select(*OUTPUT_COLUMNS)


def refresh_central_sheet(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Append new items to the central sheet only, for review before syncing; return its rows."""
    run_date = run_date or get_default_run_date()
    living_sheets = _refresh_central(
        open_dataset(spark, source), Workspace(spark, output_dir), run_date
    )
    return filter_central_rows(living_sheets.read()).select(*OUTPUT_COLUMNS)


def sync_faculty_sheets(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Append missing central sheet items to the faculty sheets and return the appended rows."""
    run_date = run_date or get_default_run_date()
    living_sheets = LivingSheets(Workspace(spark, output_dir)).adopt(
        open_dataset(spark, source)
    )
    appended_rows = living_sheets.top_up(
        faculty_additions(living_sheets.read(), run_date)
    )
    return appended_rows.select(*[name for name in OUTPUT_COLUMNS if name != "row_id"])


def archive_and_publish(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Ingest the two latest exports, then append missing archive items to all living sheets.

    Returns the appended rows.
    """
    run_date = run_date or get_default_run_date()
    dataset = open_dataset(spark, source)
    workspace = Workspace(spark, output_dir)
    archive = Archive(workspace)
    living_sheets = LivingSheets(workspace)
    run_concurrently(
        spark,
        lambda: archive.ingest(dataset, dataset.exports(last=2), adopt=True),
        lambda: living_sheets.adopt(dataset),
    )
    appended_rows = living_sheets.top_up(
        archive_additions(living_sheets.read(), archive.first_seen.read(), run_date)
    )
    return appended_rows.select("sheet_name", KEY, "retrieved_on", "added_to_sheet_on")


def write_with_backup(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Append each export's new items to one sheet, keeping all versions; return a row per version.

    Each item belongs to the first export containing it, so all batches are computed in one pass.
    Each batch is committed as a new version once the previous version has been validated.
    """
    dataset = open_dataset(spark, source)
    first_seen_items = get_first_seen_items(dataset.dated_rows()).drop("created_at")
    first_seen_items = first_seen_items.withColumn(
        "added_to_sheet_on", col("retrieved_on")
    )
    sheet = Workspace(spark, output_dir).table("sheet", first_seen_items.schema)
    new_items = first_seen_items.join(sheet.read(), KEY, "left_anti").withColumn(
        "_step", col("export_id")
    )
    sheet.append_in_steps(
        new_items, "_step", [export.export_id for export in dataset.exports()]
    )

    rows_by_version = sheet.read(with_version=True).groupBy(
        VERSION_COLUMN, "export_id", "added_to_sheet_on"
    )
    version_numbers = lit([version.number for version in sheet.versions()]).cast(
        "array<int>"
    )
    first_version_position = array_position(version_numbers, col(VERSION_COLUMN)).cast(
        "int"
    )
    return (
        rows_by_version.count()
        .withColumn(
            "version_no",
            explode(sequence(first_version_position, size(version_numbers))),
        )
        .groupBy("version_no")
        .agg(
            max_by("export_id", VERSION_COLUMN).alias("export_id"),
            max_by("added_to_sheet_on", VERSION_COLUMN).alias("saved_on"),
            max_by("count", VERSION_COLUMN).alias("rows_added"),
            F.sum("count").alias("row_count"),
        )
    )


def update_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run a refresh, counting existing rows, incoming items and new items per sheet."""
    dataset = open_dataset(spark, source)
    items = map_faculty(dataset.newest_items(), dataset["department_map"])
    return count_updates(dataset["living_rows"], items).selectExpr(
        "*", "existing_rows + new_items AS rows_after", "new_items > 0 AS needs_write"
    )


def _refresh_central(
    dataset: Dataset, workspace: Workspace, run_date: date
) -> LivingSheets:
    living_sheets = LivingSheets(workspace)
    items = map_faculty(dataset.newest_items(), dataset["department_map"])
    run_concurrently(
        dataset.spark,
        lambda: living_sheets.adopt(dataset).top_up(
            central_additions(living_sheets.read(), items, run_date)
        ),
        lambda: workspace.quarantine_rejects(dataset.newest_rows()),
    )
    return living_sheets


_OUTPUT_COLUMNS_SQL = sql.format_columns(OUTPUT_COLUMNS)

_REFRESHED_CENTRAL_CTES = f"""{sql.EXPORT_CTES},
central AS (
    SELECT {_OUTPUT_COLUMNS_SQL} FROM living_rows WHERE sheet_name = 'all'
    UNION ALL
    SELECT 'all', NULL, material_id, faculty, title, manual_classification, remarks,
           'not checked', NULL, current_date
    FROM newest_items ANTI JOIN (FROM living_rows WHERE sheet_name = 'all') USING (material_id))
"""

_NEW_FACULTY_ROWS_SQL = f"""
SELECT sheet_name, material_id, faculty, title, manual_classification, remarks,
       'not checked' AS workflow_status, '-' AS workflow_remarks,
       current_date AS added_to_sheet_on
FROM (SELECT * REPLACE ({sql.bucket()} AS sheet_name) FROM central WHERE material_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY material_id ORDER BY row_id DESC) = 1)
ANTI JOIN living_rows USING (sheet_name, material_id)
"""

REFRESH_LIVING_SHEETS_SQL = f"""
WITH {_REFRESHED_CENTRAL_CTES}
FROM central
UNION ALL SELECT {_OUTPUT_COLUMNS_SQL} FROM living_rows WHERE sheet_name != 'all'
UNION ALL BY NAME {_NEW_FACULTY_ROWS_SQL}
"""

REFRESH_CENTRAL_SHEET_SQL = f"WITH {_REFRESHED_CENTRAL_CTES} SELECT * FROM central"

SYNC_FACULTY_SHEETS_SQL = f"""
WITH central AS (FROM living_rows WHERE sheet_name = 'all') {_NEW_FACULTY_ROWS_SQL}
"""

ARCHIVE_AND_PUBLISH_SQL = f"""
WITH {sql.EXPORT_CTES},
older AS (SELECT greatest(max(position) - 1, 1) AS position FROM exports),
logged_by_older AS (
    SELECT material_id, faculty, retrieved_on FROM stored_history
    UNION ALL
    SELECT material_id, faculty, retrieved_on FROM items i JOIN older USING (position)
    WHERE NOT EXISTS (FROM stored_history h
                      WHERE h.material_id = i.material_id AND {sql.tracked_columns_equal("h", "i")})),
candidates AS (
    SELECT material_id, faculty, retrieved_on, -1 AS preference FROM stored_archive
    UNION ALL (
        SELECT material_id, faculty, retrieved_on, 0 FROM logged_by_older
        QUALIFY rank() OVER (PARTITION BY material_id ORDER BY retrieved_on) = 1)
    UNION ALL
    SELECT material_id, faculty, retrieved_on, position FROM items
    WHERE position >= (FROM older)),
archive AS (
    SELECT * FROM candidates WHERE material_id IS NOT NULL
    QUALIFY preference = min(preference) OVER (PARTITION BY material_id))
SELECT sheet_name, material_id, min(retrieved_on) AS retrieved_on,
       current_date AS added_to_sheet_on
FROM (SELECT *, unnest(['all', {sql.bucket()}]) AS sheet_name FROM archive)
ANTI JOIN living_rows USING (sheet_name, material_id)
GROUP BY sheet_name, material_id
"""

WRITE_WITH_BACKUP_SQL = f"""
WITH {sql.EXPORT_CTES}
SELECT (row_number() OVER (ORDER BY position))::INT AS version_no, export_id,
       retrieved_on AS saved_on, count(*) AS rows_added,
       (sum(count(*)) OVER (ORDER BY position))::BIGINT AS row_count
FROM first_items GROUP BY position, export_id, retrieved_on
"""

UPDATE_COUNTS_SQL = f"""
WITH {sql.EXPORT_CTES},
offered AS (SELECT DISTINCT material_id, unnest(['all', bucket]) AS sheet_name FROM newest_items),
unseen AS (FROM offered ANTI JOIN living_rows USING (sheet_name, material_id)),
counts AS (
    SELECT sheet_name,
           (SELECT count(*) FROM living_rows t WHERE t.sheet_name = s.sheet_name) AS existing_rows,
           (SELECT count(*) FROM offered t WHERE t.sheet_name = s.sheet_name) AS incoming_items,
           (SELECT count(*) FROM unseen t WHERE t.sheet_name = s.sheet_name) AS new_items
    FROM (SELECT sheet_name FROM living_rows UNION SELECT sheet_name FROM offered) s)
SELECT *, existing_rows + new_items AS rows_after, new_items > 0 AS needs_write FROM counts
"""
