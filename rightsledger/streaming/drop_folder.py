"""Streaming ingestion of raw CSV and Excel exports from a drop folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from rightsledger.operators.keyed import last_per_key
from rightsledger.runtime import run_concurrently
from rightsledger.schema import EXPORT_TYPES, KEY, to_ddl
from rightsledger.sinks.best_rows import TopRankedTable
from rightsledger.sinks.workspace import Workspace
from rightsledger.sources.dataset import Dataset, Source, open_dataset
from rightsledger.sources.decode import (
    RAW_EXPORT_LAYOUT,
    decode,
    identified_rows,
    skipped_files,
    get_invalid_id_rows,
)
from rightsledger.sources.files import FILE_VERSION_COLUMNS, with_size
from rightsledger.sources.folders import RawFileDataset
from rightsledger.streaming.job import HashBatchJob, DeduplicatingJob

ITEM_SCHEMA = (
    "file_id bigint, created_at timestamp_ntz, modified_at timestamp_ntz, "
    f"{to_ddl(EXPORT_TYPES)}, file_count bigint"
)


class DropFolderSink(HashBatchJob, DeduplicatingJob):
    """Upserts the latest row per item, quarantining invalid files and rows instead of failing."""

    name = "drop_folder"
    unit = ("file_id",)
    identity = FILE_VERSION_COLUMNS

    def __init__(self, data: Dataset, workspace: Workspace):
        super().__init__(data, workspace)
        self.inputs = {"drop_files": data["drop_files"].schema.toNullable().toDDL()}
        table = workspace.table("latest_dropped_items", ITEM_SCHEMA)
        rank_columns = ("created_at", "file_id", "modified_at")
        self.items = TopRankedTable(table, rank_columns, counter="file_count")
        self.bad_files = workspace.table("quarantine/streamed_files")
        self.bad_rows = workspace.table("quarantine/streamed_rows")

    def stream(self) -> DataFrame:
        return with_size(self.arrivals("drop_files"))

    def take_in(self, batch_df: DataFrame) -> DataFrame:
        return decode(self.unseen(batch_df), RAW_EXPORT_LAYOUT)

    def apply(self, df: DataFrame, tag: str) -> None:
        deduplicated_df = last_per_key(
            identified_rows(df), [KEY, *FILE_VERSION_COLUMNS], "row_no"
        )
        run_concurrently(
            self.spark,
            lambda: self.items.merge(
                deduplicated_df.selectExpr("*", "1L AS file_count"), tag
            ),
            lambda: self.bad_files.append(skipped_files(df), tag),
            lambda: self.bad_rows.append(get_invalid_id_rows(df), tag),
        )


def stream_drop_folder(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    drop_dir: str | None = None,
) -> DataFrame:
    """Stream raw files from ``drop_dir`` or else ``source``, and return the latest row per item."""
    data = (
        RawFileDataset(spark, drop_dir=drop_dir)
        if drop_dir
        else open_dataset(spark, source)
    )
    job = DropFolderSink(data, Workspace(spark, output_dir))
    job.catch_up()
    return job.items.read().select(
        KEY,
        "file_id",
        to_date("created_at").alias("retrieved_on"),
        "title",
        "classification",
        "status",
        "file_count",
    )
