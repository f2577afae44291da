"""Store the living sheets in one versioned table, partitioned by sheet name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_json, xxhash64

from rightsledger.functions.text import to_struct
from rightsledger.operators.columns import union_by_name
from rightsledger.operators.keyed import anti_join
from rightsledger.operators.living import SHEET_KEY
from rightsledger.sinks.workspace import Workspace
from rightsledger.sources.dataset import FIRST_RUN_SCHEMAS, Dataset


class LivingSheets:
    """User-edited sheets plus rows appended by the pipeline. Earlier versions serve as backups."""

    def __init__(self, workspace: Workspace):
        self.table = workspace.table(
            "living_sheets",
            FIRST_RUN_SCHEMAS["living_rows"],
            partition_by=["sheet_name"],
        )

    def adopt(self, dataset: Dataset) -> "LivingSheets":
        """Sync the table with the sheets in ``dataset``, including all edits since the last run.

        Pipeline-added rows (null ``row_id``) are retained until their item appears in the source
        sheet. Sheets missing from ``dataset`` are also retained. Skips the write if nothing changed.
        """
        source_df = dataset["living_rows"]
        if not self.table.exists():
            self.table.replace(source_df)
            return self
        self.table.check_backup()
        existing_df = self.read()
        merged_df = union_by_name(
            source_df,
            anti_join(existing_df.filter("row_id IS NULL"), source_df, SHEET_KEY),
            anti_join(
                existing_df.filter("row_id IS NOT NULL"), source_df, ["sheet_name"]
            ),
        )
        if _checksums_differ(existing_df, merged_df):
            self.table.replace(merged_df)
        return self

    def read(self) -> DataFrame:
        # Empty partition values are read back as null. Sheet names are never null, so restore them.
        return self.table.read().fillna({"sheet_name": ""})

    def top_up(self, new_rows_df: DataFrame, tag: str | None = None) -> DataFrame:
        """Verify the backup, append ``new_rows_df`` and return the written rows.

        Missing sheets are created. No file is written for sheets without new rows.
        """
        self.table.check_backup()
        # The central sheet holds half of all rows; rebalance to split it and coalesce small partitions.
        version = self.table.append(new_rows_df.hint("rebalance", "sheet_name"), tag)
        return self.table.written_by(version)


def _checksums_differ(old_df: DataFrame, new_df: DataFrame) -> bool:
    """Return whether two DataFrames differ, comparing sums of row hashes to avoid a shuffle."""
    signed_df = union_by_name(
        old_df.withColumn("_sign", lit(-1)), new_df.withColumn("_sign", lit(1))
    )
    row_hash = xxhash64(to_json(to_struct(signed_df.drop("_sign").columns))).cast(
        "decimal(20)"
    )
    return bool(signed_df.agg(F.sum(row_hash * col("_sign"))).first()[0])
