"""Ingest raw CSV and workbook exports from external units' drop folders.

The source is a ``drop_files`` table, or a directory tree: ``Folders(spark, drop_dir=...)``.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    row_number,
    to_date,
    transform,
    when,
)

from rightsledger.functions import filenames
from rightsledger.functions.dates import format_iso_date
from rightsledger.functions.filenames import is_csv, is_workbook
from rightsledger.functions.headers import column_name_of
from rightsledger.operators.keyed import anti_join, last_per_key
from rightsledger.operators.routing import prepare_items
from rightsledger.plans import common_sql as sql
from rightsledger.runtime import run_concurrently
from rightsledger.schema import EXPORT_COLUMNS
from rightsledger.sinks.tables import VERSION_COLUMN
from rightsledger.sinks.workspace import Workspace
from rightsledger.sources.dataset import Source, open_dataset
from rightsledger.sources.decode import (
    RAW_EXPORT_LAYOUT,
    Layout,
    data_rows,
    decode,
    get_file_outcomes,
    identified_rows,
    skipped_files,
    get_invalid_id_rows,
)
from rightsledger.sources.files import FILE_VERSION_COLUMNS, with_size


def ingest_drop_folder(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load drop folder files into a date-partitioned item table and return a per-file report.

    Columns are matched by name, and unknown ones are kept in the ``other_columns`` map. Invalid
    files and rows without a valid ID are quarantined. Each file version is decoded only once
    across runs, and the report covers the latest version of each file.
    """
    dataset = open_dataset(spark, source)
    workspace = Workspace(spark, output_dir)
    files = with_size(dataset["drop_files"])
    mapping = dataset["department_map"]
    staging_table = workspace.table("decoded_files")
    if staging_table.exists():
        staging_table.append(
            _decode_with_retrieval_date(
                anti_join(
                    files, get_file_outcomes(staging_table.read()), FILE_VERSION_COLUMNS
                )
            )
        )
    else:
        staging_table.replace(_decode_with_retrieval_date(files))

    # Tags make appends idempotent: loaded versions are skipped and interrupted loads are completed.
    for version in staging_table.versions():
        _load_decoded_rows(
            staging_table.written_by(version),
            mapping,
            workspace,
            f"decoded {version.number}",
        )
    return _build_load_report(staging_table.read(with_version=True), mapping)


def scan_csv(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Read the CSV exports into one typed table and report files that yield no rows."""
    files = open_dataset(spark, source)["drop_files"].filter(is_csv("file_path"))
    rows = scan_files(
        files, RAW_EXPORT_LAYOUT.only(*EXPORT_COLUMNS), Workspace(spark, output_dir)
    )
    return rows.selectExpr("file_id", "row_no", *EXPORT_COLUMNS)


def scan_workbooks(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Read the first sheet of each workbook export and report files that yield no rows."""
    files = open_dataset(spark, source)["drop_files"].filter(is_workbook("file_path"))
    rows = scan_files(
        files, RAW_EXPORT_LAYOUT.only(*EXPORT_COLUMNS), Workspace(spark, output_dir)
    )
    return rows.selectExpr("file_id", "row_no", *EXPORT_COLUMNS)


def normalize_columns(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Save the mapping from raw headers to column names, flagging collisions and unknown columns.

    Normalisation is lossy, so the original headers can only be recovered from this table.
    """
    files = open_dataset(spark, source)["drop_files"]
    headers = (
        get_file_outcomes(decode(files, RAW_EXPORT_LAYOUT.only()))
        .withColumn("names", transform("headers", column_name_of))
        .selectExpr("file_id", "names", "posexplode(headers) AS (place, header)")
        .filter("header != ''")
        .withColumn("column_name", expr("names[place]"))
    )
    header_status = (
        when(
            expr("size(names) - size(array_remove(names, column_name)) > 1"),
            "collision",
        )
        .when(col("column_name").isin(*EXPORT_COLUMNS), "known")
        .otherwise("unknown")
    )
    header_map = headers.withColumn("finding", header_status).selectExpr(
        "file_id", "place + 1 AS column_no", "header", "column_name", "finding"
    )
    return Workspace(spark, output_dir).store("header_map", header_map)


def file_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """List all drop folder files with their name, size and export date."""
    file_name = filenames.file_name("file_path")
    file_name_date = filenames.date_in_name(file_name)
    return with_size(open_dataset(spark, source)["drop_files"]).select(
        "file_id",
        filenames.folder_name("file_path").alias("folder"),
        file_name.alias("file_name"),
        filenames.extension(file_name).alias("extension"),
        "size_bytes",
        format_iso_date(filenames.export_date(file_name, "created_at")).alias(
            "export_date"
        ),
        when(file_name_date.isNull(), "file_time")
        .otherwise("name")
        .alias("date_source"),
        "modified_at",
    )


def latest_two_exports(spark: SparkSession, source: Source) -> DataFrame:
    """Return the two latest exports per folder, numbered in ingestion order."""
    recency_window = Window.partitionBy("folder").orderBy(
        desc("created_at"), desc("file_id")
    )
    return (
        open_dataset(spark, source)["drop_files"]
        .filter(is_csv("file_path") | is_workbook("file_path"))
        .withColumn("folder", filenames.folder_name("file_path"))
        .withColumn("age", row_number().over(recency_window))
        .filter("age <= 2")
        .selectExpr(
            "folder",
            "if(age = 1, 'newest', 'previous') AS role",
            "file_id",
            "file_path",
            "row_number() OVER (PARTITION BY folder ORDER BY age DESC) AS ingest_order",
            "to_date(created_at) AS retrieved_on",
        )
    )


def scan_files(files: DataFrame, layout: Layout, workspace: Workspace) -> DataFrame:
    """Decode ``files`` once into a table, report those that yield no rows, and return the rows."""
    decoded = workspace.store("scanned_files", decode(files, layout))
    workspace.report("skipped_files", skipped_files(decoded))
    return data_rows(decoded)


def _decode_with_retrieval_date(files: DataFrame) -> DataFrame:
    return decode(files, RAW_EXPORT_LAYOUT).withColumn(
        "retrieved_on", to_date("created_at")
    )


def _load_decoded_rows(
    decoded: DataFrame, mapping: DataFrame, workspace: Workspace, tag: str
) -> None:
    items = prepare_items(identified_rows(decoded), mapping).hint(
        "rebalance", "retrieved_on"
    )
    invalid_rows = get_invalid_id_rows(decoded).withColumn(
        "quarantine_reason", lit("no_usable_id")
    )
    run_concurrently(
        workspace.spark,
        lambda: workspace.table("dropped_items", partition_by=["retrieved_on"]).append(
            items, tag
        ),
        lambda: workspace.table("quarantine/dropped_rows").append(invalid_rows, tag),
        lambda: workspace.table("quarantine/dropped_files").append(
            skipped_files(decoded), tag
        ),
    )


def _build_load_report(decoded: DataFrame, mapping: DataFrame) -> DataFrame:
    known_departments = mapping.selectExpr("department", "true AS is_listed")
    file_version_stats = (
        decoded.join(known_departments, "department", "left")
        .groupBy("file_id", VERSION_COLUMN, "retrieved_on")
        .agg(
            F.max("outcome").alias("outcome"),
            expr("count_if(has_id) AS rows_loaded"),
            expr("count_if(outcome IS NULL AND NOT has_id) AS rows_quarantined"),
            expr("count_if(has_id AND is_listed IS NULL) AS rows_unmapped"),
        )
    )
    return last_per_key(file_version_stats, ["file_id"], VERSION_COLUMN).select(
        "file_id",
        "outcome",
        "retrieved_on",
        "rows_loaded",
        "rows_quarantined",
        "rows_unmapped",
    )


_FILE_LOCATIONS_CTE = """
located AS (
    SELECT *, parts[-1] AS file_name, array_to_string(parts[:-2], '/') AS folder
    FROM (SELECT *, string_split(file_path, '/') AS parts FROM drop_files))
"""

FILE_CATALOG_SQL = f"""
WITH {_FILE_LOCATIONS_CTE}
SELECT file_id, folder, file_name,
       if(contains(file_name, '.'), string_split(file_name, '.')[-1], '') AS extension,
       octet_length(content) AS size_bytes,
       coalesce(named_date, created_at::DATE)::VARCHAR AS export_date,
       if(named_date IS NULL, 'file_time', 'name') AS date_source, modified_at
FROM (SELECT *, {sql.parse_file_name_date()} AS named_date FROM located)
"""

LATEST_TWO_EXPORTS_SQL = f"""
WITH {_FILE_LOCATIONS_CTE},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY folder ORDER BY created_at DESC, file_id DESC) AS age
    FROM located WHERE ends_with(file_path, '.csv') OR ends_with(file_path, '.xlsx'))
SELECT folder, if(age = 1, 'newest', 'previous') AS role, file_id, file_path,
       (row_number() OVER (PARTITION BY folder ORDER BY created_at, file_id))::INT AS ingest_order,
       created_at::DATE AS retrieved_on
FROM ranked WHERE age <= 2
"""
