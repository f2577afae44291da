"""The output directory for a job's tables, quarantined rows, reports and workbooks."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from rightsledger.operators.exports import ROW_IDENTITY, get_full_rejected_rows
from rightsledger.operators.keyed import anti_join
from rightsledger.runtime import generate_run_path, scratch
from rightsledger.sinks.tables import Table
from rightsledger.sinks.workbooks import Destination, write_workbooks
from rightsledger.sinks.xlsx import Sheet


class Workspace:
    """A job's ``output_dir``, which defaults to a new directory on shared storage.

    ``path_overrides`` relocates individual subdirectories, such as ``faculties="/shares/review"``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        **path_overrides: str | None,
    ):
        self.spark = spark
        self.root = (
            os.fspath(output_dir).rstrip("/")
            if output_dir
            else generate_run_path(spark)
        )
        self._elsewhere = path_overrides

    def path(self, name: str) -> str:
        return os.fspath(self._elsewhere.get(name) or f"{self.root}/{name}")

    def table(
        self,
        name: str,
        schema: StructType | str | None = None,
        partition_by: Sequence[str] = (),
    ) -> Table:
        return Table(self.spark, self.path(name), schema, partition_by)

    def store(self, name: str, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Overwrite a table with ``df`` and read back the written version."""
        table = self.table(name)
        return table.written_by(table.replace(df, tag))

    def store_split(
        self, df: DataFrame, condition: Column, passed_name: str, failed_name: str
    ) -> DataFrame:
        """Split ``df`` into two tables by ``condition`` and read back their union."""
        passed_table = self.table(passed_name)
        failed_table = self.table(failed_name)
        passed_table.replace_split(df, condition, failed_table)
        return passed_table.read().union(failed_table.read())

    def report(self, name: str, df: DataFrame, tag: str | None = None) -> DataFrame:
        return self.store(f"reports/{name}", df, tag)

    def quarantine(self, name: str, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Quarantine rows for manual review, skipping those whose key is already quarantined."""
        table = self.table(f"quarantine/{name}")
        if table.exists():
            table.compact()
            df = anti_join(df, table.read(), key_columns, null_safe=key_columns)
        table.append(df)

    def quarantine_rejects(self, export_rows: DataFrame) -> None:
        """Quarantine export rows that have no ID or are superseded by a later row."""
        with scratch(self.spark) as materialize:
            self.quarantine(
                "export_rows",
                get_full_rejected_rows(export_rows, materialize),
                ROW_IDENTITY,
            )

    def deliver(
        self,
        name: str,
        df: DataFrame,
        sheets: Sequence[Sheet],
        destination: Destination,
        tag: str | None = None,
    ) -> DataFrame:
        """Write workbooks, report truncated cells, and return the file manifest.

        Rows are first counted per destination, so pass a materialized table, not an expensive plan.
        """
        manifest = self.table(f"manifests/{name}")
        truncated_cells = self.table(f"reports/cut_cells/{name}")
        return write_workbooks(
            df, sheets, destination, manifest, tag, cut_cells=truncated_cells
        )
