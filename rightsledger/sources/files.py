"""List folders of raw files as DataFrames, and read individual large exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, octet_length

from rightsledger.functions.cells import cast_csv_field_sql
from rightsledger.functions.text import quoted
from rightsledger.operators.columns import normalize_headers
from rightsledger.runtime import materialize
from rightsledger.schema import EXPORT_TYPES
from rightsledger.sources.listing import expand_folders
from rightsledger.storage import Storage, escape_glob

# Columns that together identify one version of a file.
FILE_VERSION_COLUMNS = ("file_id", "modified_at", "size_bytes")


def read_folder(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """Return one row per file currently under ``folder``, regardless of name or size.

    Subfolders are listed on the executors, and files are not opened until decoded. ``file_id`` is a
    hash of the path, so it is stable across runs. File systems provide no creation time, so
    ``created_at`` is also the modification time. A missing folder produces no rows.
    """
    root = lit(Storage(spark).qualified(folder)).alias("file_path")
    entries_df = expand_folders(spark.range(1, numPartitions=1).select(root))
    if recursive:
        for expand_recursively in (False, True):
            repartitioned_df = entries_df.repartition(
                spark.sparkContext.defaultParallelism, "file_path"
            )
            entries_df = expand_folders(repartitioned_df, expand_recursively)
    return materialize(
        entries_df.filter("is_file").selectExpr(
            "xxhash64(file_path) AS file_id",
            "file_path",
            "cast(written_at AS timestamp_ntz) AS created_at",
            "cast(written_at AS timestamp_ntz) AS modified_at",
            "size_bytes",
        )
    )


def with_size(files_df: DataFrame) -> DataFrame:
    """Add ``size_bytes`` if missing. Listings already have it, which avoids reading the content."""
    if "size_bytes" in files_df.columns:
        return files_df
    return files_df.withColumn("size_bytes", octet_length("content").cast("bigint"))


def read_csv_headers(spark: SparkSession, path: str) -> list[str]:
    """Return the raw headers from the first line of a CSV file."""
    return spark.read.csv(escape_glob(path), header=True, escape='"').columns


def read_csv_export(
    spark: SparkSession, path: str, multiline: bool = True, numbered: bool = False
) -> DataFrame:
    """Read a CSV export of any size with standard column names and types.

    Unknown columns remain strings, and a malformed record fails the read. Disable ``multiline`` if
    no field contains a line break, so that Spark can split the file. ``numbered`` adds a ``row_no``
    that increases monotonically in file order.
    """
    schema = ", ".join(
        f"{quoted(header)} string" for header in read_csv_headers(spark, path)
    )
    options = {
        "header": True,
        "escape": '"',
        "multiLine": multiline,
        "mode": "FAILFAST",
    }
    normalized_df = normalize_headers(
        spark.read.csv(escape_glob(path), schema, **options)
    )
    typed_df = normalized_df.selectExpr(
        *[
            f"{cast_csv_field_sql(quoted(name), EXPORT_TYPES.get(name, 'string'))} AS {quoted(name)}"
            for name in normalized_df.columns
        ]
    )
    partition_row_index = monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    row_no = col("_metadata.file_block_start") + partition_row_index
    return typed_df.withColumn("row_no", row_no) if numbered else typed_df
