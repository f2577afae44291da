"""Write DataFrames as XLSX workbooks on the executors, without overwriting existing files.

Writes use a two-phase commit, like Spark's own file sinks. Tasks first write workbooks under random
names in a hidden staging directory, and successful attempts are recorded with their final names in
a manifest table. A second job then moves those files to their final paths. A lost executor
therefore leaves no partial or duplicate workbook, and an interrupted run can resume from the
manifest.
"""

import json
import math
import posixpath
import shutil
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from operator import itemgetter
from tempfile import SpooledTemporaryFile

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    desc,
    from_json,
    length,
    lit,
    map_from_arrays,
    split,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rightsledger.functions.dates import format_iso_date
from rightsledger.functions.filenames import (
    dated_stem,
    file_name,
    folder_name,
    path_safe,
)
from rightsledger.functions.text import quoted
from rightsledger.operators.columns import raw_headers_for, require_columns
from rightsledger.operators.naming import assign_free_names, get_used_suffixes
from rightsledger.runtime import scratch, register_pickle_by_value
from rightsledger.schema import (
    COMPLETE_SHEET,
    ENTRY_COLUMNS,
    ENTRY_SHEET,
    EXPORT_COLUMNS,
    KEY,
    REVIEW_CLASSES,
    STATUSES,
)
from rightsledger.sinks.tables import Table
from rightsledger.sinks.xlsx import (
    MAX_CELL_CHARACTERS,
    MAX_SHEET_ROWS,
    Sheet,
    SpooledRows,
    write_workbook,
)
from rightsledger.sources.listing import resolve_file_system, expand_folders, read_bytes
from rightsledger.storage import Storage

# A task rolls over to a new workbook when the current one reaches the row or byte limit. These
# session config keys lower either limit for all jobs.
MAX_ROWS_SETTING = "spark.rightsledger.workbook.maxRows"
MAX_ROWS = MAX_SHEET_ROWS - 1
MAX_BYTES_SETTING = "spark.rightsledger.workbook.maxBytes"
MAX_BYTES = 1 << 30

# The row buffer and the workbook buffer each spill to a local temporary file at this size.
HELD_BYTES = 8 << 20

# Target fraction of the row limit per task, leaving headroom because salting is slightly uneven.
FILL = 0.95

CELL_TYPES = (
    "boolean",
    "date",
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "float",
    "double",
)
LONG_ROW = f"struct<{KEY}: bigint, texts: map<string, string>>"
STAGED = f"output string, staged_path string, row_count bigint, long_row {LONG_ROW}"


@dataclass(frozen=True)
class Destination:
    """Output path layout: ``<root>/<subfolders>/<owner>_<day>.xlsx``, one owner per workbook."""

    root: str
    owner: Column
    day: Column
    subfolders: Sequence[Column] = ()

    @property
    def subfolder(self) -> Column:
        return concat_ws("/", lit(""), *map(path_safe, self.subfolders))


def build_plain_sheets(columns: Sequence[str]) -> list[Sheet]:
    """Build a single sheet with the given columns."""
    return [Sheet(COMPLETE_SHEET, {name: name for name in columns})]


def build_review_sheets(columns: Sequence[str]) -> list[Sheet]:
    """Build a reference sheet with all columns, followed by a data entry sheet with dropdowns."""
    dropdowns = {"workflow_status": STATUSES, "manual_classification": REVIEW_CLASSES}
    entry_sheet = Sheet(ENTRY_SHEET, {name: name for name in ENTRY_COLUMNS}, dropdowns)
    return [*build_plain_sheets(columns), entry_sheet]


def build_import_sheets(
    columns: Sequence[str], raw_headers: Sequence[str | None]
) -> list[Sheet]:
    """Build a sheet with the export columns found in ``columns``, using their upstream headers."""
    names = [name for name in EXPORT_COLUMNS if name in columns]
    return [Sheet("Import", raw_headers_for(names, raw_headers))]


def write_workbooks(
    rows: DataFrame,
    sheets: Sequence[Sheet],
    destination: Destination,
    manifest: Table,
    tag: str | None = None,
    rows_per_workbook: int | None = None,
    cut_cells: Table | None = None,
) -> DataFrame:
    """Write the workbooks and return a row for each, with its ``file_name`` and ``row_count``.

    An output that fits in a sheet is written as one workbook. Larger outputs are split across tasks
    and files. Split files and reruns use the next available suffix (``_1``, ``_2`` and so on). A
    rerun with the same ``tag`` writes nothing new and only finishes publishing the staged files.

    The full text of truncated cells is collected in the same pass and saved to ``cut_cells``.
    """
    spark = rows.sparkSession
    if rows_per_workbook is None:
        rows_per_workbook = int(spark.conf.get(MAX_ROWS_SETTING, str(MAX_ROWS)))
    if not 0 < rows_per_workbook < MAX_SHEET_ROWS:
        raise ValueError(
            f"A sheet holds 1 to {MAX_SHEET_ROWS - 1} rows below its header."
        )
    register_pickle_by_value()
    storage = Storage(spark)
    destination = replace(destination, root=storage.qualified(destination.root))
    with storage.temporary_folder(destination.root, keep_on_failure=True) as staging:
        if not (version := manifest.tagged(tag)):
            with scratch(spark) as materialize:
                staged_df = materialize(
                    _stage_workbooks(
                        rows, sheets, destination, staging, rows_per_workbook
                    )
                )
                write_report = cut_cells and partial(
                    cut_cells.replace, _get_truncated_cells(staged_df), tag
                )
                version = manifest.replace(
                    _assign_file_names(staged_df), tag, after=write_report
                )
        manifest_df = manifest.written_by(version)
        moves_df = manifest_df.selectExpr(
            "staged_path", "concat(folder, '/', file_name) AS path"
        )
        moves_df = moves_df.repartition("path")
        moves_df.mapInArrow(_move_into_place, "moved int").write.format("noop").mode(
            "append"
        ).save()
    return manifest_df.drop("staged_path")


def _get_truncated_cells(staged_df: DataFrame) -> DataFrame:
    """Return one row per truncated cell, with its full text."""
    cells_df = staged_df.selectExpr(
        f"long_row.{KEY}", "explode(long_row.texts) AS (column_name, text)"
    )
    return cells_df.withColumn("length", length("text")).where(
        f"length > {MAX_CELL_CHARACTERS}"
    )


def _get_sheet_columns(sheets: Sequence[Sheet]) -> list[str]:
    return list(dict.fromkeys(name for sheet in sheets for name in sheet.headers))


def _assign_file_names(staged_df: DataFrame) -> DataFrame:
    """Assign each workbook an unused name. Only target directories are listed, on the executors."""
    files_df = staged_df.where("staged_path IS NOT NULL").drop("long_row")
    existing_df = expand_folders(
        files_df.selectExpr("folder AS file_path").distinct()
    ).select(
        folder_name("file_path").alias("folder"),
        file_name("file_path").alias("file_name"),
    )
    return assign_free_names(files_df, get_used_suffixes(existing_df), "staged_path")


def _cell_value_expr(column: str, data_type: str) -> str:
    return (
        column
        if data_type in CELL_TYPES
        else f"left(string({column}), {MAX_CELL_CHARACTERS})"
    )


def _long_row(columns: Sequence[str], types: dict[str, str]) -> Column:
    """Return a struct of the row's key and full strings, or null if all surely fit in a cell."""
    string_columns = [name for name in columns if types[name] == "string"]
    length_checks = [
        f"octet_length({quoted(name)}) > {MAX_CELL_CHARACTERS}"
        for name in string_columns
    ]
    text_by_column = map_from_arrays(
        lit(string_columns), F.expr(f"array({', '.join(map(quoted, string_columns))})")
    )
    key = col(KEY) if KEY in types else lit(None)
    return when(
        F.expr(" OR ".join(length_checks) or "false"),
        struct(key, text_by_column).cast(LONG_ROW),
    )


def _stage_workbooks(
    rows: DataFrame,
    sheets: Sequence[Sheet],
    destination: Destination,
    staging: str,
    rows_per_workbook: int,
) -> DataFrame:
    """Stage workbooks, returning a row per file with its destination, plus one per ``long_row``."""
    columns = _get_sheet_columns(sheets)
    types = dict(require_columns(rows, columns).dtypes)
    cell_exprs = [_cell_value_expr(quoted(name), types[name]) for name in columns]
    # Encode each row's destination as one newline-delimited key: subfolder, day and owner.
    output_key = concat_ws(
        "\n", destination.subfolder, format_iso_date(destination.day), destination.owner
    )
    cells_df = rows.withColumns(
        {"_output": output_key, "_long_row": _long_row(columns, types)}
    ).selectExpr(
        *[f"{expr} AS cell{index}" for index, expr in enumerate(cell_exprs)],
        f"{'row_id' if 'row_id' in types else cell_exprs[0]} AS line",
        "_output AS output",
        "_long_row AS long_row",
    )
    max_bytes = int(rows.sparkSession.conf.get(MAX_BYTES_SETTING, str(MAX_BYTES)))
    schema = StructType.fromDDL(STAGED)
    write_partition = partial(
        _write_staged,
        sheets,
        staging,
        rows_per_workbook,
        max_bytes,
        to_arrow_schema(schema),
    )
    staged_df = (
        _repartition_by_workbook(cells_df, rows_per_workbook)
        .sortWithinPartitions("output", "line")
        .mapInArrow(write_partition, schema)
    )
    subfolder, day, owner = (split("output", "\n", 3)[index] for index in range(3))
    return staged_df.select(
        owner.alias("owner"),
        day.cast("date").alias("day"),
        concat(lit(destination.root), subfolder).alias("folder"),
        dated_stem(path_safe(owner), day).alias("stem"),
        "staged_path",
        "row_count",
        "long_row",
    )


def _repartition_by_workbook(df: DataFrame, rows_per_workbook: int) -> DataFrame:
    """Keep each output that fits one workbook in one partition; salt larger ones across several.

    Only the largest outputs get dedicated partitions, one per workbook. The rest are each smaller
    than an average partition and are hash-partitioned across those same partitions.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parallelism = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    largest_outputs = (
        df.groupBy("output").count().orderBy(desc("count")).limit(parallelism).collect()
    )
    partition_ranges, num_partitions = {}, 0
    for output_key, row_count in largest_outputs:
        num_workbooks = (
            1
            if row_count <= rows_per_workbook
            else math.ceil(row_count / rows_per_workbook / FILL)
        )
        partition_ranges[output_key] = [num_partitions, num_workbooks]
        num_partitions += num_workbooks

    range_map = from_json(lit(json.dumps(partition_ranges)), "map<string, array<int>>")
    partition_expr = f"coalesce(own[0] + pmod(salt, own[1]), pmod(hash(output), {num_partitions or 1}))"
    salt = F.expr(f"hash({', '.join(df.drop('long_row').columns)})")
    salted_df = df.withColumns({"own": range_map[col("output")], "salt": salt})
    return salted_df.repartitionById(num_partitions or 1, F.expr(partition_expr)).drop(
        "own", "salt"
    )


def _write_staged(
    sheets: Sequence[Sheet],
    staging: str,
    max_rows: int,
    max_bytes: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, folder = resolve_file_system(staging)
    columns = _get_sheet_columns(sheets)
    chunks = _split_batches_by_workbook(batches, max_rows, max_bytes)
    for (_, output_key), workbook_chunks in groupby(chunks, itemgetter(0, 1)):
        name = uuid.uuid4().hex
        with SpooledTemporaryFile(HELD_BYTES) as spool, SpooledTemporaryFile(
            HELD_BYTES
        ) as buffer:
            rows = SpooledRows(spool)
            for *_, chunk in workbook_chunks:
                rows.append(pa.record_batch(chunk.columns[: len(columns)], columns))
                if long_rows := chunk.select(["long_row"]).drop_null().to_pylist():
                    yield pa.RecordBatch.from_pylist(long_rows, schema)
            # Buffer locally: the ZIP writer seeks back to write sizes, and remote files can't seek.
            write_workbook(buffer, rows, sheets)
            buffer.seek(0)
            fs.create_dir(folder)
            with fs.open_output_stream(f"{folder}/{name}") as file:
                shutil.copyfileobj(buffer, file)
        metadata = {
            "output": output_key,
            "staged_path": f"{staging}/{name}",
            "row_count": rows.num_rows,
        }
        yield pa.RecordBatch.from_pylist([metadata], schema)


def _split_batches_by_workbook(
    batches: Iterator[pa.RecordBatch], max_rows: int, max_bytes: int
) -> Iterator[tuple[int, str, pa.RecordBatch]]:
    """Split batches sorted by output into (workbook number, output key, chunk) tuples."""
    workbook_number = 0
    output_key = None
    row_count = 0
    byte_count = 0
    for batch in batches:
        runs = pc.run_end_encode(batch["output"])
        start = 0
        for run_key, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            while start < end:
                if (
                    row_count == max_rows
                    or byte_count >= max_bytes
                    or run_key != output_key
                ):
                    workbook_number = workbook_number + 1
                    output_key = run_key
                    row_count = 0
                    byte_count = 0
                chunk = batch.slice(start, min(end - start, max_rows - row_count))
                yield workbook_number, output_key, chunk
                row_count += chunk.num_rows
                byte_count += chunk.nbytes
                start += chunk.num_rows


def _move_into_place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Move staged files to their final paths. Missing files were moved by an earlier attempt."""
    for batch in batches:
        for move in batch.to_pylist():
            fs, source = resolve_file_system(move["staged_path"])
            target = resolve_file_system(move["path"])[1]
            source_info, target_info = fs.get_file_info([source, target])
            if source_info.type == FileType.NotFound:
                continue
            if target_info.type == FileType.NotFound:
                fs.create_dir(posixpath.dirname(target))
                fs.move(source, target)
            elif read_bytes(move["staged_path"]) != read_bytes(move["path"]):
                raise FileExistsError(
                    f"{move['path']} was taken while this run was writing."
                )
    yield from ()
