"""Archive the raw exports that external units deliver to the drop folders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, to_date, when

from rightsledger.errors import ColumnError
from rightsledger.functions.filenames import folder_name
from rightsledger.operators.columns import union_by_name
from rightsledger.operators.keyed import anti_join, lookup
from rightsledger.operators.keyed_archive import current_rows, first_rows
from rightsledger.runtime import run_concurrently, scratch
from rightsledger.schema import EXPORT_COLUMNS, KEY
from rightsledger.sinks.workspace import Workspace
from rightsledger.sources.dataset import STORED_TABLES, Source, open_dataset
from rightsledger.sources.decode import (
    RAW_EXPORT_LAYOUT,
    data_rows,
    decode,
    get_file_outcomes,
)
from rightsledger.sources.files import FILE_VERSION_COLUMNS, with_size

KNOWN_COLUMNS = ("folder", "file_id", "file_path", "retrieved_on", *EXPORT_COLUMNS)


def archive_drop_folders(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    key: Sequence[str] = ("folder", KEY),
    tracked: Sequence[str] = ("department", "title", "classification", "status"),
) -> DataFrame:
    """Build current, history and first-seen tables from raw exports and return their union.

    ``key`` and ``tracked`` accept any export columns or a file's ``folder``. They must stay the
    same for a given ``output_dir``, because later runs merge new and modified files into its
    tables. Skipped files are reported. Rows with a null key column are quarantined, as are all but
    the last row per key within a file.
    """
    if unknown_columns := [
        name for name in (*key, *tracked) if name not in KNOWN_COLUMNS
    ]:
        raise ColumnError(f"Unknown columns: {', '.join(unknown_columns)}")
    if not key:
        raise ColumnError("The key needs at least one column.")
    workspace = Workspace(spark, output_dir)
    files = with_size(open_dataset(spark, source)["drop_files"])
    processed_files = workspace.table("drop_archive/files")
    if processed_files.exists():
        files = anti_join(files, processed_files.read(), FILE_VERSION_COLUMNS)

    with scratch(spark) as materialize:
        decoded = materialize(decode(files, RAW_EXPORT_LAYOUT))
        annotated_rows = _add_quarantine_reason(data_rows(decoded), key)
        valid_rows = materialize(
            annotated_rows.filter("quarantine_reason IS NULL").drop("quarantine_reason")
        )
        rejected_rows = annotated_rows.filter("quarantine_reason IS NOT NULL")
        tables = {
            name: workspace.table(f"drop_archive/{name}", valid_rows.schema)
            for name in STORED_TABLES
        }
        current, history, archive = tables.values()
        run_concurrently(
            spark,
            lambda: current.replace(
                current_rows(current.read(), valid_rows, key, tracked)
            ),
            lambda: history.replace(
                first_rows(history.read(), valid_rows, [*key, *tracked])
            ),
            lambda: archive.replace(first_rows(archive.read(), valid_rows, key)),
            lambda: workspace.quarantine(
                "archived_drop_rows", rejected_rows, ["sighting"]
            ),
        )
        # Mark files as processed last, so they are merged again if the run is interrupted.
        processed_files = workspace.table(
            "drop_archive/files", get_file_outcomes(decoded).schema
        )
        processed_files.append(get_file_outcomes(decoded))
    workspace.report(
        "skipped_files", processed_files.read().filter("outcome != 'loaded'")
    )

    output_columns = dict.fromkeys(
        [*key, "file_id", "retrieved_on", *tracked, "last_change"]
    )
    return union_by_name(
        *[
            table.read().selectExpr(f"'{name}' AS table_name", *output_columns)
            for name, table in tables.items()
        ]
    )


def _add_quarantine_reason(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add source metadata columns and a ``quarantine_reason``, which is null for valid rows."""
    rows = rows.withColumns(
        {
            "folder": folder_name("file_path"),
            "retrieved_on": to_date("created_at"),
            "sighting": struct("created_at", *FILE_VERSION_COLUMNS, "row_no"),
        }
    )
    dedup_key = list(dict.fromkeys(["file_id", *key]))
    duplicates = rows.groupBy(*dedup_key).agg(
        F.max("row_no").alias("last_row"), F.min("row_no")
    )
    duplicates = duplicates.toDF(*dedup_key, "last_row", "first_row").filter(
        "first_row < last_row"
    )
    has_null_key = expr(" OR ".join(f"{name} IS NULL" for name in key))
    reason = when(has_null_key, "null_key").when(
        expr("row_no < last_row"), "superseded_repeat"
    )
    annotated_rows = lookup(rows, duplicates, dedup_key).withColumn(
        "quarantine_reason", reason
    )
    return annotated_rows.drop("first_row", "last_row")
