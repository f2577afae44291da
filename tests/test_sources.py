"""Tests for reading mapping files, single exports and directories. Malformed input is synthetic."""

import json
from datetime import date

import pytest

from rightsledger.errors import UnreadableInputError
from rightsledger.plans.drop_folders import file_catalog, ingest_drop_folder, scan_csv
from rightsledger.plans.extracts import scan_table
from rightsledger.schema import ITEM_COLUMNS
from rightsledger.sinks.workspace import Workspace
from rightsledger.sources.files import read_csv_export
from rightsledger.sources.folders import RawFileDataset
from rightsledger.sources.mapping import is_valid_mapping, parse_mapping_entries
from rightsledger.streaming.drop_folder import stream_drop_folder
from tests.support import to_multiset, collect_tuples, values

VALID_MAPPINGS = [
    "{}",
    ' {"a" : "x",\r\n\t"a": null, "": "", "null": "null"} ',
    '{"\\u00e9 \\ud83d\\ude00 \\"\\/\\\\": "\\n", "é 😀 \\"/\\\\": "last"}',
    json.dumps({f"department {n}": "x\n" * n for n in range(600)}),
]
INVALID_MAPPINGS = [
    "",
    "null",
    "[]",
    '{"a": "x",}',
    '{"a": "x"',
    '{"a": "x"} {}',
    "{'a': 'x'}",
]
INVALID_MAPPINGS += [
    '{"a": 1}',
    '{"a": {}}',
    '{"a": "\n"}',
    '{"a": "\\x"}',
    '{null: "x"}',
]


def test_only_strict_flat_json_objects_are_valid_mappings(spark):
    bodies = list(enumerate(VALID_MAPPINGS + INVALID_MAPPINGS))
    revisions_df = spark.createDataFrame(bodies, "revision_id bigint, body string")
    assert values(revisions_df.filter(is_valid_mapping()), "body") == sorted(
        VALID_MAPPINGS
    )
    assert to_multiset(parse_mapping_entries(revisions_df)) == to_multiset(
        (revision_id, *entry)
        for revision_id, body in enumerate(VALID_MAPPINGS)
        for entry in json.loads(body).items()
    )


def test_scan_table_returns_empty_result_for_missing_table(spark, tmp_path):
    archive_df = scan_table(spark, tmp_path)
    assert (archive_df.columns, archive_df.count()) == (list(ITEM_COLUMNS), 0)


def test_scan_table_raises_for_missing_directory(spark, tmp_path):
    with pytest.raises(UnreadableInputError, match="ledgre"):
        scan_table(spark, tmp_path / "ledgre")


def test_read_csv_export_normalises_column_names_types_and_nulls(spark, tmp_path):
    path = tmp_path / "export [2].csv"
    lines = [
        "\ufeffMaterial id,Title,Last change,Vol. No",
        '1,"a, ""b""\nc\\",2024-01-02,NA',
    ]
    path.write_text("\n".join([*lines, "x,N/A,02-01-2024,na", 'None,"",-, 3']))
    export_df = read_csv_export(spark, str(path))
    assert export_df.columns == ["material_id", "title", "last_change", "vol._no"]
    assert collect_tuples(export_df) == [
        (1, 'a, "b"\nc\\', date(2024, 1, 2), None),
        (None, "N/A", None, "na"),
        (None, None, None, " 3"),
    ]


@pytest.fixture
def drop_dir(tmp_path):
    input_dir = tmp_path / "drops"
    (input_dir / "unit a+b/deep").mkdir(parents=True)
    (input_dir / "unit a+b/deep/100%.csv").write_text(
        "Material id,Department\n1,Physics\nx,\n"
    )
    (input_dir / "unit a+b/upload.csv").touch()
    (input_dir / "large.txt").write_text("x" * 10_000)
    return input_dir


def test_file_catalog_lists_all_files_including_empty_ones(spark, drop_dir):
    catalog_df = file_catalog(spark, RawFileDataset(spark, drop_dir=str(drop_dir)))
    sizes = dict(collect_tuples(catalog_df.select("file_name", "size_bytes")))
    assert (catalog_df.count(), sizes) == (
        3,
        {"100%.csv": 36, "upload.csv": 0, "large.txt": 10_000},
    )


def test_scan_csv_does_not_open_filtered_out_files(spark, drop_dir, settings):
    settings({"spark.sql.sources.binaryFile.maxLength": "1000"})
    assert values(scan_csv(spark, RawFileDataset(spark, drop_dir=str(drop_dir)))) == [
        1,
        None,
    ]


def test_rerun_loads_only_new_and_modified_files(spark, awkward, drop_dir, out):
    def run_ingest():
        source = RawFileDataset(spark, drop_dir=str(drop_dir), tables_dir=awkward)
        return to_multiset(
            ingest_drop_folder(spark, source, out).drop("file_id", "retrieved_on")
        )

    unchanged_results = [("loaded", 1, 1, 0), ("unsupported", 0, 0, 0)]
    assert (
        run_ingest()
        == run_ingest()
        == to_multiset([*unchanged_results, ("unreadable", 0, 0, 0)])
    )
    (drop_dir / "unit a+b/upload.csv").write_text("Material id\n2\n")
    assert run_ingest() == to_multiset([*unchanged_results, ("loaded", 1, 0, 1)])
    items_df = Workspace(spark, out).table("dropped_items").read()
    assert to_multiset(items_df.select("material_id", "faculty")) == to_multiset(
        [(1, "SCI"), (2, "Unmapped")]
    )


def test_drop_folder_stream_resumes_from_checkpoint(spark, drop_dir, out):
    def run_stream():
        latest_df = stream_drop_folder(
            spark, RawFileDataset(spark), out, drop_dir=str(drop_dir)
        )
        return collect_tuples(latest_df.select("material_id", "title", "file_count"))

    assert run_stream() == [(1, None, 1)]
    (drop_dir / "next.csv").write_text("Material id,Title\n1,first\n1,second\n")
    assert run_stream() == [(1, "second", 2)]


def test_ingest_loads_hidden_files_and_reloads_modified_files(
    spark, awkward, tmp_path, out
):
    input_dir = tmp_path / "drops"
    for key, name in enumerate(["u/_b.csv", "_v/c.csv", ".w/x/y/.d.csv"]):
        (input_dir / name).parent.mkdir(parents=True)
        (input_dir / name).write_text(f"Material id\n{key}\n")
    (input_dir / "u/empty.csv").touch()

    def run_ingest():
        source = RawFileDataset(spark, drop_dir=str(input_dir), tables_dir=awkward)
        report_df = ingest_drop_folder(spark, source, out).filter(
            "retrieved_on IS NOT NULL"
        )
        return values(report_df, "rows_loaded")

    assert run_ingest() == [0, 1, 1, 1]
    (input_dir / "u/_b.csv").write_text("Material id\n7\n8\n9\n")
    assert run_ingest() == run_ingest() == [0, 1, 1, 3]
    assert values(Workspace(spark, out).table("dropped_items").read()) == [
        0,
        1,
        2,
        7,
        8,
        9,
    ]
