"""Tests for writing workbooks and reading the XLSX variants produced by other programs."""

import io
import tracemalloc
import zipfile
from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import col, lit

from rightsledger.plans import distribution
from rightsledger.schema import ENTRY_COLUMNS, ITEM_COLUMNS, REVIEW_CLASSES
from rightsledger.sinks import workbooks
from rightsledger.sinks.tables import Table
from rightsledger.sinks.workbooks import (
    Destination,
    build_plain_sheets,
    write_workbooks,
)
from rightsledger.sinks.workspace import Workspace
from rightsledger.sinks.xlsx import Sheet, serialize_workbook
from rightsledger.sources.decode import RAW_EXPORT_LAYOUT, data_rows, decode
from rightsledger.sources.formats import PARSE_ERRORS, Workbook
from tests.raw_files import map_rows_by_header, build_workbook, read_workbook, workbook
from tests.support import (
    to_multiset,
    day,
    read_table_rows,
    collect_tuples,
    list_visible_files,
)


@pytest.fixture
def write(spark, tmp_path):
    """Return a function that writes a DataFrame by ``owner`` to ``<tmp_path>/books/<owner>/``."""

    def write_by_owner(df, **options):
        owner = col("owner")
        destination = Destination(str(tmp_path / "books"), owner, lit(day(1)), [owner])
        manifest = Table(spark, str(tmp_path / "manifest"))
        return write_workbooks(
            df, build_plain_sheets(["id"]), destination, manifest, **options
        )

    return write_by_owner


def read_workbook_ids(path: Path) -> list[int]:
    return [
        int(cells[0])
        for _, cells in read_workbook(path.read_bytes())["Complete data"][1:]
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.text(min_size=1) | st.text("_x0A\r\x01&<", min_size=1),
        min_size=1,
        max_size=5,
    )
)
@example(
    [
        " =1+1 ",
        "a\r\nb\rc",
        "_x0041_",
        "_x0041\x01",
        "_x005F_x0041_",
        "\x00\uffff",
        "&amp;",
    ]
)
def test_arbitrary_text_round_trips(texts):
    content = serialize_workbook(
        pa.table({"text": texts}), [Sheet("a & b", {"text": "<text>"})]
    )
    assert [row.texts[0] for row in Workbook(content).rows("a & b")] == [
        "<text>",
        *texts,
    ]
    assert [cells[0] for _, cells in read_workbook(content)["a & b"]] == [
        "<text>",
        *texts,
    ]


def test_out_of_range_numbers_and_dates_are_written_as_text():
    columns = {
        "n": [12, -(2**63)],
        "d": [date(2024, 1, 1), date(1899, 1, 1)],
        "b": [True, None],
    }
    content = serialize_workbook(pa.table(columns), build_plain_sheets(list(columns)))
    assert [
        cells
        for _, cells in map_rows_by_header(read_workbook(content)["Complete data"])[1]
    ] == [
        {"n": Decimal(12), "d": Decimal(45292), "b": True},
        {"n": "-9223372036854775808", "d": "1899-01-01"},
    ]


def test_reads_unaddressed_cells_formulas_errors_phonetic_hints_and_1904_dates(spark):
    headers = [
        "Material id",
        "Title",
        "Owner",
        "Author",
        "Last change",
        "Uploaded on",
        "#Pages",
    ]
    rows_xml = (
        "<row>"
        + "".join(f'<c t="str"><v>{header}</v></c>' for header in headers)
        + "</row>"
    )
    rows_xml += (
        '<row r="5"/><row><c><v>1.2E3</v></c><c t="s"><v>0</v></c><c t="e"><v>#N/A</v></c>'
        '<c s="3"/><c><v>1.75</v></c><c t="d"><v>2024-05-06T00:00:00</v></c>'
        "<c><f>2*3</f><v>6</v></c></row>"
    )
    shared_strings_xml = "<si><t>概要</t><rPh><t>がいよう</t></rPh></si>"
    content = build_workbook(
        {"Sheet": rows_xml}, shared_strings_xml, '<workbookPr date1904="1"/>'
    )
    files_df = spark.createDataFrame(
        [(1, "a.xlsx", content)], ["file_id", "file_path", "content"]
    )
    columns = (
        "material_id",
        "title",
        "owner",
        "author",
        "last_change",
        "uploaded_on",
        "count_pages",
    )
    assert collect_tuples(
        data_rows(decode(files_df, RAW_EXPORT_LAYOUT)).select("row_no", *columns)
    ) == [(6, 1200, "概要", None, None, date(1904, 1, 2), date(2024, 5, 6), 6)]


@settings(deadline=None, max_examples=500)
@given(st.data())
def test_corrupt_workbook_is_rejected_or_read_unchanged(data):
    # Simulate corruption by overwriting one byte of a valid workbook.
    original = workbook({"Sheet": [["a", "b"], [1, "x"]]})
    corrupted = bytearray(original)
    corrupted[data.draw(st.integers(0, len(corrupted) - 1))] = data.draw(
        st.integers(0, 255)
    )
    try:
        rows = list(Workbook(bytes(corrupted)).rows("Sheet"))
    except PARSE_ERRORS:
        return
    assert rows == list(Workbook(original).rows("Sheet"))


def test_splits_output_only_above_row_limit(spark, write, tmp_path):
    df = spark.range(1100).selectExpr("id", "if(id < 1000, 'big', 'small') AS owner")
    manifest_rows = write(df, rows_per_workbook=100).collect()
    ids_by_file = {
        path.name: read_workbook_ids(path) for path in tmp_path.rglob("*.xlsx")
    }
    assert {row.file_name: row.row_count for row in manifest_rows} == {
        name: len(ids) for name, ids in ids_by_file.items()
    }
    assert ids_by_file.pop("small_2024-10-01.xlsx") == list(range(1000, 1100))
    assert sorted(key for ids in ids_by_file.values() for key in ids) == list(
        range(1000)
    )
    assert max(map(len, ids_by_file.values())) <= 100
    assert len(list((tmp_path / "books").rglob("*"))) == len(manifest_rows) + 2


def test_write_task_does_not_buffer_all_rows_or_whole_workbook(
    spark, settings, tmp_path
):
    write_staged = workbooks._write_staged
    peak_memory_file = tmp_path / "peak"

    def profiled_write(*args):
        arrow_baseline = pa.total_allocated_bytes()
        arrow_bytes = [0]

        def track_arrow_memory(batches):
            for batch in batches:
                arrow_bytes.append(pa.total_allocated_bytes() - arrow_baseline)
                yield batch

        tracemalloc.start()
        yield from write_staged(*args[:-1], track_arrow_memory(args[-1]))
        peak_memory_file.write_text(
            str(tracemalloc.get_traced_memory()[1] + max(arrow_bytes))
        )
        tracemalloc.stop()

    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    text_expr = "array_join(transform(sequence(1, 100), n -> sha2(concat(id, ' ', n), 512)), '')"
    df = spark.range(6_000).selectExpr("id", f"{text_expr} AS text")
    destination = Destination(str(tmp_path / "books"), lit("all"), lit(day(1)))
    manifest = Table(spark, str(tmp_path / "manifest"))
    with mock.patch.object(workbooks, "_write_staged", profiled_write):
        write_workbooks(df, build_plain_sheets(df.columns), destination, manifest)
    assert int(peak_memory_file.read_text()) < 6_000 * 12_800 * 3 / 4
    assert [read_workbook_ids(path) for path in tmp_path.rglob("*.xlsx")] == [
        list(range(6_000))
    ]


def test_task_writes_at_most_one_workbook_with_one_shuffle_partition(
    spark, settings, write
):
    settings({"spark.sql.shuffle.partitions": "1"})
    write_staged = workbooks._write_staged

    def assert_at_most_one_workbook(*args):
        records = list(write_staged(*args))
        assert len(records) <= 1
        yield from records

    num_rows = 10_000 * (spark.sparkContext.defaultParallelism + 2)
    with mock.patch.object(workbooks, "_write_staged", assert_at_most_one_workbook):
        manifest_df = write(
            spark.range(num_rows).selectExpr("id", "'a' AS owner"),
            rows_per_workbook=10_000,
        )
    assert sum(row.row_count for row in manifest_df.collect()) == num_rows


def test_does_not_overwrite_existing_files_even_if_empty(spark, write, tmp_path):
    for owner, escaped_name in {"É T+": "É T+", "a/b": "a%2Fb"}.items():
        owner_dir = tmp_path / "books" / escaped_name
        owner_dir.mkdir(parents=True)
        (owner_dir / f"{escaped_name}_2024-10-01.xlsx").write_bytes(b"edited")
        (owner_dir / f"{escaped_name}_2024-10-01_2.xlsx").touch()
        for _ in range(2):
            write(spark.range(2).withColumn("owner", lit(owner)))
        files = list_visible_files(owner_dir)
        assert files == [
            f"{escaped_name}_2024-10-01{suffix}.xlsx"
            for suffix in ("", "_1", "_2", "_3")
        ]
        assert [(owner_dir / file).read_bytes() for file in files[::2]] == [
            b"edited",
            b"",
        ]


def test_task_retry_after_write_does_not_duplicate_output(spark, write, tmp_path):
    def fail_first_attempt(task):
        def wrapper(*args):
            yield from task(*args)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("simulated loss of an executor")

        return wrapper

    task_names = ("_write_staged", "_move_into_place")
    with mock.patch.multiple(
        workbooks, **{n: fail_first_attempt(getattr(workbooks, n)) for n in task_names}
    ):
        manifest_df = write(
            spark.range(50).selectExpr("id", "'a' AS owner"), rows_per_workbook=20
        )
    files = [path for path in (tmp_path / "books").rglob("*") if path.is_file()]
    assert len(files) == manifest_df.count()
    assert sorted(key for path in files for key in read_workbook_ids(path)) == list(
        range(50)
    )


def test_rerun_after_failure_publishes_workbooks_exactly_once(spark, write, tmp_path):
    df = spark.range(4).selectExpr("id", "if(id < 2, 'a', 'b') AS owner")
    with mock.patch.object(
        Table, "written_by", side_effect=RuntimeError("simulated stop")
    ):
        with pytest.raises(RuntimeError):
            write(df, tag="week 1")
    assert list_visible_files(tmp_path / "books") == []
    for _ in range(2):
        write(df, tag="week 1")
    assert list_visible_files(tmp_path / "books") == [
        "a/a_2024-10-01.xlsx",
        "b/b_2024-10-01.xlsx",
    ]


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_current_items_round_trip(spark, samples, awkward, data):
    data_dir = awkward if data == "awkward" else str(samples / "sf0.01")

    def to_cell_value(value):
        return (value[:32_767] or None) if isinstance(value, str) else value

    expected = [
        (
            item["faculty"] or "no_faculty_found",
            *(
                to_cell_value((item | {"workflow_status": "ToDo"})[name])
                for name in ENTRY_COLUMNS
            ),
        )
        for item in read_table_rows(data_dir, "stored_current")
    ]
    assert to_multiset(
        distribution.write_workbooks(spark, data_dir).drop("file_name")
    ) == to_multiset(expected)


def test_review_workbook_has_both_sheets_dropdowns_and_truncation_report(
    spark, dataset, out
):
    remarks = "😀" * 40_000
    data_dir = dataset(
        stored_current=[{"material_id": 1, "faculty": "SCI", "remarks": remarks}]
    )
    (row,) = distribution.write_workbooks(spark, data_dir, out).collect()
    assert row.remarks == remarks[:32_767]
    truncated_df = Workspace(spark, out).table("reports/cut_cells/faculties").read()
    assert collect_tuples(truncated_df) == [(1, "remarks", remarks, 40_000)]

    content = Path(out, "faculties/SCI", row.file_name).read_bytes()
    headers = [
        (name, map_rows_by_header(rows)[0])
        for name, rows in read_workbook(content).items()
    ]
    assert headers == [
        ("Complete data", list(ITEM_COLUMNS)),
        ("Data entry", list(ENTRY_COLUMNS)),
    ]
    entry_xml = (
        zipfile.ZipFile(io.BytesIO(content)).read("xl/worksheets/sheet2.xml").decode()
    )
    assert 'sqref="B2:B1048576"><formula1>"ToDo,Done,InProgress"<' in entry_xml
    assert f'sqref="C2:C1048576"><formula1>"{",".join(REVIEW_CLASSES)}"<' in entry_xml
