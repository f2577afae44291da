"""Tests for decoding raw CSV files. All data, including malformed input, is synthetic."""

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rightsledger.functions.cells import CSV_NULL_TOKENS
from rightsledger.sources.decode import (
    RAW_EXPORT_LAYOUT,
    ROWS_PER_BATCH,
    data_rows,
    decode,
)
from rightsledger.sources.formats import PARSE_ERRORS, RFC_4180_PATTERN, parse_csv
from tests.support import collect_tuples

CSV_FRAGMENTS = [
    "a",
    "é",
    " ",
    "\\",
    "\x00",
    "NA",
    "-",
    ",",
    ",",
    '"',
    '""',
    '"x,\n\n"',
    "\n",
    "\r\n",
]


@settings(deadline=None, max_examples=3000)
@given(
    st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=12).map("".join), st.booleans()
)
def test_parse_csv_matches_stdlib_or_rejects_malformed_input(text, has_bom):
    content = text.encode("utf-8-sig" if has_bom else "utf-8")
    records = list(filter(None, csv.reader(io.StringIO(text, newline=""))))
    if not RFC_4180_PATTERN.fullmatch(text) or len(set(map(len, records))) > 1:
        with pytest.raises(PARSE_ERRORS):
            parse_csv(content)
        return
    headers, table = parse_csv(content)
    assert headers == (records[0] if records else [])
    assert [list(row.values()) for row in table.to_pylist()] == [
        [None if field in CSV_NULL_TOKENS else field for field in record]
        for record in records[1:]
    ]


def test_preserves_row_numbers_and_columns_across_batches(spark):
    row_numbers = range(1, ROWS_PER_BATCH + 3)
    lines = [
        "Extra,Title,Material id",
        *(f"x{n},{'NA' if n % 2 else n},{n}" for n in row_numbers),
    ]
    file_row = (1, "a.csv", "\n".join(lines).encode())
    files_df = spark.createDataFrame([file_row], ["file_id", "file_path", "content"])
    decoded_df = data_rows(decode(files_df, RAW_EXPORT_LAYOUT)).orderBy("row_no")
    assert collect_tuples(
        decoded_df.select("row_no", "material_id", "title", "owner", "other_columns")
    ) == [
        (n, n, None if n % 2 else str(n), None, [("extra", f"x{n}")])
        for n in row_numbers
    ]
