from datetime import date, datetime
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from rightsledger.functions import dates, filenames, periods, workflow
from rightsledger.functions.headers import column_name, column_name_of

HEADERS = {
    "Material id": "material_id",
    "# Pages": "count__pages",
    "#Pages": "count_pages",
    "Pages * Students": "pages_x_students",
    " Vol. No": "_vol._no",
    "THÉORIE": "théorie",
}


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression maps each key of ``cases`` to its value."""

    def assert_mapping(transform, cases, data_type="string"):
        df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
        assert dict(df.select("value", transform(col("value"))).collect()) == cases

    return assert_mapping


def test_header_normalisation_matches_in_python_and_spark(check):
    assert {header: column_name(header) for header in HEADERS} == HEADERS
    check(column_name_of, HEADERS)


@given(st.text())
def test_header_normalisation_is_idempotent(header):
    assert column_name(column_name(header)) == column_name(header)


@pytest.mark.parametrize(
    ("start", "end", "suffixes"),
    [
        ("1A", "2B", "1A 1B 2A 2B 3 JAAR SEM1 SEM2"),
        ("1A", "1A", "1A"),
        ("1B", "1B", "1B SEM1"),
        ("1B", "2B", "1B 2A 2B 3 JAAR SEM1 SEM2"),
        ("3", "3", "3"),
        ("2B", "1A", ""),
    ],
)
def test_period_range_within_year(start, end, suffixes):
    expected = [f"2023-{suffix}" for suffix in suffixes.split()]
    assert periods.labels_between(f"2023-{start}", f"2023-{end}") == expected


def test_period_range_across_years():
    expected = "2023-2A 2023-2B 2023-3 2023-SEM2 2024-1A 2024-1B 2024-SEM1"
    assert periods.labels_between("2023-2A", "2024-1B") == expected.split()
    assert periods.labels_between("2024-1A", "2023-2B") == []


@pytest.mark.parametrize(
    "bound", ["2023-SEM1", "2023", "23-1A", "2023-1a", "2023-1A\n"]
)
def test_period_range_rejects_invalid_block_label(bound):
    with pytest.raises(ValueError):
        periods.labels_between("2023-1A", bound)


def test_period_ranges_match_in_python_and_spark(spark):
    bounds = [
        f"{year}-{block}" for year in (2022, 2023, 2025) for block in periods.BLOCKS
    ]
    ranges_df = spark.createDataFrame(
        product(bounds, bounds), "start string, end string"
    )
    for start, end, labels in ranges_df.select(
        "*", periods.range_labels(*ranges_df)
    ).collect():
        assert sorted(labels) == periods.labels_between(start, end)


def test_academic_year_starts_in_september(check):
    cases = {datetime(2024, 8, 31, 23, 59): 2023, datetime(2024, 9, 1): 2024}
    check(periods.academic_year, cases | {datetime(2025, 1, 1): 2024}, "timestamp_ntz")


def test_file_name_date_requires_exact_pattern_and_valid_date(check):
    invalid = [
        "export_31_02_2024.xlsx",
        "export_1_2_2024.xlsx",
        "export_09_09_2024.csv",
    ]
    invalid += [
        "Export_09_09_2024.xlsx",
        "export_09_09_2024.xlsx\n",
        "export_01_01_0000.xlsx",
    ]
    cases = {"export_29_02_2024.xlsx": date(2024, 2, 29)} | dict.fromkeys(invalid)
    check(filenames.date_in_name, cases)


def test_iso_dates_are_parsed_strictly(check):
    invalid = [
        "2024-1-5",
        "2024",
        " 2024-01-05",
        "2024-01-05T10:00",
        "2023-02-29",
        None,
    ]
    check(dates.parse_iso, {"2024-01-05": date(2024, 1, 5)} | dict.fromkeys(invalid))


def test_path_encoding_prevents_traversal_and_hidden_files(check):
    segments = {
        "../x": "%2E%2E%2Fx",
        "_a b": "%5Fa+b",
        "a\n*": "a%0A%2A",
        "%41": "%2541",
    }
    segments |= {"É T+_1.": "É T+_1."}
    check(filenames.path_safe, segments)
    check(filenames.from_path_safe, {encoded: raw for raw, encoded in segments.items()})


def test_normalises_legacy_status_spellings(check):
    cases = {
        " To Do": "ToDo",
        "not checked": "ToDo",
        "In Progress": "InProgress",
        "Done ": "Done",
    }
    check(
        workflow.standard_status,
        cases | {"done": "done", "Done\xa0": "Done\xa0", " ": None},
    )
