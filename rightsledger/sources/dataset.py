"""Input tables and shared views for jobs and reports."""

import os
import threading
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rightsledger.errors import NoExportError, UnreadableInputError
from rightsledger.operators.columns import empty_frame
from rightsledger.operators.exports import (
    EXPORT_ORDER,
    Export,
    drop_null_keys,
    list_exports,
    with_export_time,
)
from rightsledger.operators.keyed import last_per_key
from rightsledger.operators.reviews import with_sheet_file
from rightsledger.schema import (
    FACULTY_TREE,
    ITEM_TYPES,
    KEY,
    LIVING_TYPES,
    RAW_FILES_SCHEMA,
    SHEET_ROWS_SCHEMA,
    to_ddl,
)
from rightsledger.storage import Storage, escape_glob

# Maps the archive's user-facing table names to their stored names.
STORED_TABLES = {
    "current": "stored_current",
    "item_history": "stored_history",
    "archive": "stored_archive",
}

# File and lookup tables have fixed schemas, so they are read without schema inference.
FIXED_SCHEMAS = {
    "export_files": (
        "export_id bigint, file_name string, created_at timestamp_ntz, modified_at timestamp_ntz, "
        "headers array<string>"
    ),
    "sheet_files": (
        "sheet_id bigint, tree string, faculty string, folder string, file_name string, "
        "created_at timestamp_ntz, modified_at timestamp_ntz"
    ),
    "drop_files": RAW_FILES_SCHEMA,
    "review_workbooks": (
        "file_id bigint, file_path string, modified_at timestamp_ntz, content binary"
    ),
    "living_workbooks": (
        "file_id bigint, sheet_name string, file_path string, modified_at timestamp_ntz, "
        "content binary"
    ),
    "department_map": "department string, faculty string",
    "mapping_revisions": "revision_id bigint, saved_at timestamp_ntz, body string",
}

# Tables written by previous runs. They don't exist on the first run and are then read as empty.
FIRST_RUN_SCHEMAS = {
    "stored_current": to_ddl(ITEM_TYPES),
    "stored_history": f"version_id bigint, previous_version bigint, {to_ddl(ITEM_TYPES)}",
    "stored_archive": to_ddl(ITEM_TYPES),
    "living_rows": f"row_id bigint, sheet_name string, {to_ddl(LIVING_TYPES)}",
    "sheet_files": FIXED_SCHEMAS["sheet_files"],
    "sheet_rows": SHEET_ROWS_SCHEMA,
}


class Dataset:
    """A directory with one ``<name>.parquet`` file or directory per table; the README lists them.

    ``data["export_rows"]`` loads a table lazily, so only the tables a job reads need to exist.
    """

    def __init__(self, spark: SparkSession, folder: str | None):
        self.spark = spark
        self.folder = folder
        self._tables: dict[str, DataFrame] = {}
        self._opening = threading.RLock()

    def __getitem__(self, name: str) -> DataFrame:
        with self._opening:
            if name not in self._tables:
                self._tables[name] = self._open(name)
            return self._tables[name]

    def _open(self, name: str) -> DataFrame:
        storage = Storage(self.spark)
        path = f"{self.folder}/{name}.parquet"
        if self.folder and storage.exists(path):
            return self.spark.read.load(path, "parquet", FIXED_SCHEMAS.get(name))
        if self.folder and not storage.exists(self.folder):
            raise UnreadableInputError(f"There is no folder {self.folder}.")
        if name not in FIRST_RUN_SCHEMAS:
            raise UnreadableInputError(
                f"None of the given locations supplies the table {name}."
            )
        return empty_frame(self.spark, FIRST_RUN_SCHEMAS[name])

    def parquet_path(self, name: str, landing_dir: str) -> str:
        """Return the table's streaming source path. Raw files are decoded into ``landing_dir``."""
        path = f"{self.folder}/{name}.parquet"
        if not (self.folder and Storage(self.spark).exists(path)):
            self._open(name)  # Raises unless the table is optional on the first run.
        return path

    def read_parquet(self, name: str, path: str) -> DataFrame:
        """Read all data currently at the table's :meth:`parquet_path`."""
        return self.spark.read.parquet(escape_glob(path))

    def skipped_sheets(self) -> DataFrame | None:
        """Return review sheet files with unreadable entries, or ``None`` if no files were read."""
        return None

    def refresh(self) -> None:
        """Clear the loaded tables and cached latest export so that new files are picked up."""
        self._tables = {}
        vars(self).pop("_newest", None)

    def stored(self, name: str) -> DataFrame:
        """Return the ``current``, ``item_history`` or ``archive`` table."""
        if name not in STORED_TABLES:
            raise ValueError(
                f"Unknown table {name!r}; choose from {', '.join(STORED_TABLES)}."
            )
        return self[STORED_TABLES[name]]

    def exports(self, last: int | None = None) -> list[Export]:
        """Return all exports, or only the ``last`` N, oldest first."""
        return list_exports(self["export_files"], last)

    @cached_property
    def _newest(self) -> list[Export]:
        return self.exports(last=1)

    def newest_export(self) -> Export:
        """Return the latest export, or raise ``NoExportError`` if there is none."""
        if not self._newest:
            raise NoExportError("There is no export.")
        return self._newest[0]

    def raw_headers(self) -> list[str | None]:
        """Return the headers of the latest export with non-null headers."""
        with_headers_df = self["export_files"].filter("headers IS NOT NULL")
        latest = (
            with_headers_df.orderBy(*EXPORT_ORDER, ascending=False)
            .select("headers")
            .first()
        )
        return latest.headers if latest else []

    def dated_rows(self, exports: Sequence[Export] | None = None) -> DataFrame:
        """Return rows of ``exports`` (default: all) with ``created_at`` and ``retrieved_on``."""
        if exports is None:
            return with_export_time(self["export_rows"], self["export_files"])
        df = self._rows_of([export.export_id for export in exports])
        if len(exports) != 1:
            return with_export_time(df, self["export_files"])
        return df.selectExpr(
            "*",
            f"TIMESTAMP_NTZ '{exports[0].created_at}' AS created_at",
            f"DATE '{exports[0].retrieved_on}' AS retrieved_on",
        )

    def _rows_of(self, export_ids: list[int]) -> DataFrame:
        df = self["export_rows"]
        return df.filter(df["export_id"].isin(export_ids))

    def newest_rows(self) -> DataFrame:
        """Return the latest export's rows with their export time; empty if there is no export."""
        return self.dated_rows(self._newest)

    def newest_items(self) -> DataFrame:
        """Deduplicate the latest export, keeping the last row for each item."""
        return last_per_key(drop_null_keys(self.newest_rows()), [KEY], "row_id")

    def saved_rows(self, *trees: str) -> DataFrame:
        """Return the rows of the sheets in ``trees`` (default: all) with their file metadata."""
        return with_sheet_file(self["sheet_rows"], self["sheet_files"], trees)

    def faculty_rows(self) -> DataFrame:
        """Return all rows delivered to the faculties, in their last saved state."""
        return self.saved_rows(FACULTY_TREE)


Source = Dataset | str | os.PathLike


def open_dataset(spark: SparkSession, source: Source) -> Dataset:
    """Open a directory of Parquet tables, or return ``source`` if it is already a ``Dataset``."""
    return source if isinstance(source, Dataset) else Dataset(spark, os.fspath(source))
