"""Decode a DataFrame of raw files into typed rows on the executors.

:func:`decode` returns one DataFrame with a summary record per file and a record per data row, so a
single pass serves both :func:`data_rows` and :func:`get_file_outcomes`. An invalid file produces
only its summary record and never affects other files.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence, Sized
from dataclasses import dataclass, replace
from datetime import date
from functools import cache, partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from rightsledger.functions.cells import FIELD, NUMBER, TEXT, cast_cell_sql
from rightsledger.functions.filenames import CSV_SUFFIX, WORKBOOK_SUFFIX
from rightsledger.functions.headers import column_name
from rightsledger.functions.text import quoted
from rightsledger.runtime import Materializer, register_pickle_by_value
from rightsledger.schema import (
    COMPLETE_SHEET,
    ENTRY_COLUMNS,
    ENTRY_SHEET,
    ENTRY_TYPES,
    EXPORT_TYPES,
    ITEM_TYPES,
    KEY,
)
from rightsledger.sources.formats import PARSE_ERRORS, Row, Workbook, parse_csv
from rightsledger.sources.listing import read_bytes

ROWS_PER_BATCH = 5_000
SUMMARY_COLUMNS = ("outcome", "detail", "headers", "data_rows")
RECORD = pa.schema(
    {
        "outcome": pa.string(),
        "detail": pa.string(),
        "headers": pa.list_(pa.string()),
        "data_rows": pa.int64(),
        "row_no": pa.int32(),
        "other_columns": pa.map_(pa.string(), pa.string()),
        "texts": pa.list_(pa.string()),
        "kinds": pa.string(),
        "day_zero": pa.date32(),
    }
)


@dataclass(frozen=True)
class Layout:
    """The location, expected schema and header rules of a table within a file.

    If ``sheet`` is unset, files are raw exports with normalised headers, read as CSV or from the
    first sheet depending on the extension. Otherwise they are workbooks with exact headers.
    ``required`` headers must occur exactly once; others may repeat only if ``repeats_allowed``.
    """

    types: Mapping[str, str]
    sheet: str | None = None
    required: tuple[str, ...] = ()
    repeats_allowed: bool = False
    keep_other_columns: bool = False
    or_first_sheet: bool = False

    def only(self, *names: str) -> "Layout":
        """Project to ``names``, keeping validation. With no names, only summaries are decoded."""
        types = {name: self.types[name] for name in names}
        return replace(self, types=types, keep_other_columns=False)

    def faults(self, names: list[str | None]) -> list[str]:
        counts = Counter(filter(None, names))
        names_to_check = [*self.required, *([] if self.repeats_allowed else counts)]
        return [name for name in dict.fromkeys(names_to_check) if counts[name] != 1]

    def other_columns(self, names: Iterable[str]) -> list[str]:
        return [
            name for name in names if self.keep_other_columns and name not in self.types
        ]


RAW_EXPORT_LAYOUT = Layout(EXPORT_TYPES, required=(KEY,), keep_other_columns=True)
COMPLETE_SHEET_LAYOUT = Layout(ITEM_TYPES, COMPLETE_SHEET)
STRICT_ENTRY_LAYOUT = Layout(
    ENTRY_TYPES, ENTRY_SHEET, required=ENTRY_COLUMNS, repeats_allowed=True
)
PERMISSIVE_ENTRY_LAYOUT = Layout(
    ENTRY_TYPES, ENTRY_SHEET, repeats_allowed=True, keep_other_columns=True
)


def decode(files_df: DataFrame, layout: Layout) -> DataFrame:
    """Decode each file, passing through ``file_id``, ``file_path`` and any other columns.

    Bytes are read from the ``content`` column if present, otherwise from the path. Each file is
    one unit of work, since neither format can be validated in splits.
    """
    return _cast_columns(_read_records(files_df, [layout]), layout)


def decode_sheets(
    files_df: DataFrame, layouts: Sequence[Layout], materializer: Materializer
) -> list[DataFrame]:
    """Apply :func:`decode` to several sheets of the same files, opening each file once."""
    records_df = materializer(_read_records(files_df, layouts))
    return [
        _cast_columns(records_df.where(f"layout = {n}"), layout)
        for n, layout in enumerate(layouts)
    ]


def _read_records(files_df: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Parse files into records. Always repartition paths; shuffle content only if cores would idle."""
    register_pickle_by_value()
    spark = files_df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    if "content" not in files_df.columns:
        num_partitions = max(
            parallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        files_df = files_df.repartition(num_partitions, "file_id")
    elif files_df.select("file_id").rdd.getNumPartitions() < parallelism:
        files_df = files_df.repartition(parallelism, "file_id")
    fields = files_df.drop("content").schema.fields + from_arrow_schema(RECORD).fields
    schema = StructType(fields).add("layout", "integer")
    return files_df.mapInArrow(partial(_decode_batches, layouts), schema)


def _cast_columns(records: DataFrame, layout: Layout) -> DataFrame:
    passthrough_schema = records.drop(*RECORD.names, "layout").schema
    columns = [*map(quoted, passthrough_schema.names), *SUMMARY_COLUMNS, "row_no"]
    for index, (name, data_type) in enumerate(layout.types.items()):
        text = f"texts[{index}]"
        kind = f"substr(kinds, {index + 1}, 1)"
        value = cast_cell_sql(text, kind, data_type, "day_zero")
        columns.append(f"{value} AS {quoted(name)}")
        if name == KEY:
            is_numeric_or_unsigned = (
                f"{kind} = '{NUMBER}' OR NOT startswith({text}, '-')"
            )
            columns += [
                f"{text} AS id_text",
                f"({value}) IS NOT NULL AND ({is_numeric_or_unsigned}) AS has_id",
            ]
    return records.selectExpr(
        *columns, *(["other_columns"] if layout.keep_other_columns else [])
    )


def get_file_outcomes(decoded: DataFrame) -> DataFrame:
    """Return one row per file with its raw ``headers``, ``data_rows`` count and ``outcome``.

    The outcome is the first of ``unsupported``, ``unreadable``, ``missing_sheet``, ``bad_header``
    and ``empty`` that applies, else ``loaded``. ``detail`` holds the error or the invalid headers.
    """
    summary_columns = decoded.columns[: decoded.columns.index("row_no")]
    return decoded.where("outcome IS NOT NULL").selectExpr(
        *map(quoted, summary_columns)
    )


def skipped_files(decoded: DataFrame) -> DataFrame:
    return get_file_outcomes(decoded).where("outcome != 'loaded'")


def data_rows(decoded: DataFrame) -> DataFrame:
    """Return the typed rows of the loaded files."""
    return decoded.where("outcome IS NULL").drop(*SUMMARY_COLUMNS, "id_text", "has_id")


def identified_rows(decoded: DataFrame) -> DataFrame:
    """Return rows with a valid id: an integer or a digit-only string."""
    return data_rows(decoded.where("has_id"))


def get_invalid_id_rows(decoded: DataFrame) -> DataFrame:
    """Return rows without a valid id, with the id set to null and its raw value in ``id_text``."""
    invalid_df = decoded.where("outcome IS NULL AND NOT has_id").drop(
        *SUMMARY_COLUMNS, "has_id"
    )
    return invalid_df.withColumn(KEY, lit(None).cast("bigint"))


def _decode_batches(
    layouts: Sequence[Layout], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file_batch in batches:
        has_content = "content" in file_batch.schema.names
        passthrough = file_batch.drop_columns(["content"] if has_content else [])
        names = [*passthrough.schema.names, *RECORD.names, "layout"]
        for file_index, path in enumerate(file_batch["file_path"].to_pylist()):
            content = (
                file_batch["content"][file_index].as_py()
                if has_content
                else read_bytes(path)
            )
            open_workbook = cache(partial(Workbook, content))
            for layout_index, layout in enumerate(layouts):
                # Buffer the whole file so that a parse error never produces partial output.
                try:
                    decoded_batches = list(
                        _decode_file(layout, path, content, open_workbook)
                    )
                except PARSE_ERRORS as error:
                    decoded_batches = [
                        _records(
                            outcome=["unreadable"], detail=[ascii(str(error))[1:-1]]
                        )
                    ]
                for batch in decoded_batches:
                    file_metadata = passthrough.take(pa.repeat(file_index, len(batch)))
                    layout_indices = pa.repeat(
                        pa.scalar(layout_index, pa.int32()), len(batch)
                    )
                    yield pa.record_batch(
                        [*file_metadata.columns, *batch.columns, layout_indices], names
                    )


def _decode_file(
    layout: Layout, path: str, content: bytes, open_workbook: Callable[[], Workbook]
) -> Iterator[pa.RecordBatch]:
    if layout.sheet or path.endswith(WORKBOOK_SUFFIX):
        workbook = open_workbook()
        sheet = (
            layout.sheet
            if layout.sheet in workbook.sheets
            else list(workbook.sheets)[0]
        )
        if layout.sheet in (None, sheet) or layout.or_first_sheet:
            rows = workbook.rows(sheet)
            headers = next((row.texts for row in rows), [])
            align = partial(_align_sheet_cells, workbook.day_zero)
            yield from _decode_table(
                layout, headers, batched(rows, ROWS_PER_BATCH), align
            )
        else:
            yield _records(outcome=["missing_sheet"], detail=[layout.sheet])
    elif path.endswith(CSV_SUFFIX):
        headers, records = parse_csv(content)
        row_indices = range(len(records))
        chunks = (
            row_indices[start : start + ROWS_PER_BATCH]
            for start in row_indices[::ROWS_PER_BATCH]
        )
        yield from _decode_table(
            layout, headers, chunks, partial(_align_csv_fields, records)
        )
    else:
        yield _records(outcome=["unsupported"])


def _decode_table(
    layout: Layout, headers: list[str | None], chunks: Iterable[Sized], align: Callable
) -> Iterator[pa.RecordBatch]:
    """Yield the data rows if the headers are valid for the layout, then the summary record."""
    if not headers and not layout.sheet:
        raise ValueError("no header row")
    names = (
        headers
        if layout.sheet
        else [header and column_name(header) for header in headers]
    )
    invalid_headers = layout.faults(names)
    column_indices = {name: index for index, name in enumerate(names) if name}
    row_count = 0
    for chunk in chunks:
        row_count += len(chunk)
        if layout.types and not invalid_headers:
            yield align(layout, column_indices, chunk)
    outcome = "bad_header" if invalid_headers else "loaded" if row_count else "empty"
    yield _records(
        outcome=[outcome],
        detail=[",".join(invalid_headers)],
        headers=[headers],
        data_rows=[row_count],
    )


def _align_csv_fields(
    records: pa.Table, layout: Layout, places: Mapping[str, int], rows: range
) -> pa.RecordBatch:
    """Reorder CSV fields to match the layout without converting them to Python objects."""
    num_rows = len(rows)
    # Concatenate all columns, followed by an all-null placeholder for missing columns.
    chunks = [
        chunk
        for column in records[rows.start : rows.stop].columns
        for chunk in column.chunks
    ]
    fields = pa.concat_arrays([*chunks, pa.nulls(num_rows, pa.string())])

    def to_row_major(names: Sequence[str]) -> tuple[np.ndarray, pa.Array]:
        column_indices = np.array(
            [places.get(name, records.num_columns) for name in names], int
        )
        field_indices = np.add.outer(
            np.arange(num_rows), column_indices * num_rows
        ).ravel()
        return np.arange(num_rows + 1, dtype=np.int32) * len(names), fields.take(
            field_indices
        )

    extra_columns = layout.other_columns(places)
    offsets, values = to_row_major(extra_columns)
    return _records(
        row_no=np.arange(rows.start, rows.stop) + 1,
        texts=pa.ListArray.from_arrays(*to_row_major(list(layout.types))),
        kinds=pa.repeat(FIELD * len(layout.types), num_rows),
        other_columns=pa.MapArray.from_arrays(
            offsets, pa.array(extra_columns * num_rows, "string"), values
        ),
    )


def _align_sheet_cells(
    day_zero: date, layout: Layout, places: Mapping[str, int], rows: Sequence[Row]
) -> pa.RecordBatch:
    """Reorder the cells of each sheet row to match the layout."""
    width = max(places.values(), default=-1) + 1
    extra_columns = layout.other_columns(places)
    # Pad each row to one cell past the headers; missing columns map to that null cell.
    column_indices = [places.get(name, width) for name in layout.types]
    texts = [
        row.texts[:width] + [None] * max(width + 1 - len(row.texts), 1) for row in rows
    ]
    kinds = ["".join(row.kinds[:width]).ljust(width + 1, TEXT) for row in rows]
    aligned_kinds = {
        cells: "".join(cells[index] for index in column_indices) for cells in set(kinds)
    }
    return _records(
        row_no=[row.number for row in rows],
        texts=[[cells[index] for index in column_indices] for cells in texts],
        kinds=[aligned_kinds[cells] for cells in kinds],
        other_columns=[
            [(name, cells[places[name]]) for name in extra_columns] for cells in texts
        ],
        day_zero=[day_zero] * len(rows),
    )


def _records(**columns: Sized) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    arrays = [
        (
            pa.array(columns[f.name], f.type)
            if f.name in columns
            else pa.nulls(num_rows, f.type)
        )
        for f in RECORD
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=RECORD)
