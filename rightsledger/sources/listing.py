"""List folders and read individual files inside Spark tasks using ``pyarrow.fs``.

Spark's built-in listing goes through the driver and skips empty files and names that start with
``_`` or ``.``. Users do create such files, and each must be loaded or reported.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from rightsledger.runtime import register_pickle_by_value

LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "is_file": pa.bool_(),
        "written_at": pa.timestamp("us", "UTC"),
        "size_bytes": pa.int64(),
    }
)

# Staging folders from Storage.temporary_folder contain uncommitted output.
_STAGING_PATH_PATTERN = re.compile(r"/_work-[0-9a-f]{32}(/|$)")


def resolve_file_system(hadoop_path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and the path within it."""
    scheme, _, rest = hadoop_path.partition(":")
    uri_scheme = "s3" if scheme == "s3a" else scheme
    return FileSystem.from_uri(f"{uri_scheme}:{quote(rest, safe='/:@')}")


def read_bytes(hadoop_path: str) -> bytes:
    fs, path = resolve_file_system(hadoop_path)
    with fs.open_input_file(path) as file:
        return file.read()


def expand_folders(entries_df: DataFrame, recursive: bool = False) -> DataFrame:
    """Replace each folder in ``entries_df`` with its contents. A missing folder produces no rows.

    Each row needs a qualified ``file_path``; file rows also have the other ``LISTING_SCHEMA`` columns.
    """
    register_pickle_by_value()
    return entries_df.mapInArrow(
        partial(_expand_folder_batches, recursive), from_arrow_schema(LISTING_SCHEMA)
    )


def _expand_folder_batches(
    recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    expanded_entries = (
        expanded_entry
        for batch in batches
        for entry in batch.to_pylist()
        for expanded_entry in (
            [entry]
            if entry.get("is_file")
            else _list_folder_entries(entry["file_path"], recursive)
        )
    )
    for chunk in batched(expanded_entries, 10_000):
        yield pa.RecordBatch.from_pylist(list(chunk), LISTING_SCHEMA)


def _list_folder_entries(folder: str, recursive: bool) -> Iterator[dict]:
    fs, base_path = resolve_file_system(folder)
    for info in fs.get_file_info(
        FileSelector(base_path, allow_not_found=True, recursive=recursive)
    ):
        if not _STAGING_PATH_PATTERN.search(
            relative_path := info.path.removeprefix(base_path)
        ):
            yield dict(
                zip(
                    LISTING_SCHEMA.names,
                    (folder + relative_path, info.is_file, info.mtime, info.size),
                )
            )
