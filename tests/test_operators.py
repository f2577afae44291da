import random

import pytest

from rightsledger.errors import ColumnError
from rightsledger.operators import changes, columns, filters, merges, naming
from rightsledger.operators.graphs import connected_components, follow_links
from rightsledger.operators.keyed import anti_join, lookup
from rightsledger.operators.reviews import check_rows
from rightsledger.operators.routing import route
from rightsledger.plans.audits import search_archive
from rightsledger.plans.periods import filter_year_periods
from rightsledger.schema import TRACKED
from tests.support import to_multiset, day, collect_tuples, values


@pytest.fixture
def versions(spark):
    schema = "material_id bigint, last_change date, status string"
    return lambda *rows: spark.createDataFrame(rows, schema)


@pytest.fixture
def states(spark):
    """Build item DataFrames from (id, classification, title); other tracked columns are constant."""

    def build(*rows):
        schema = "material_id string, classification string, title string"
        constants = [f"'same' AS {name}" for name in TRACKED[1:]]
        return spark.createDataFrame(rows, schema).selectExpr("*", *constants)

    return build


def test_headers_are_normalised_and_restored(spark):
    raw_df = spark.createDataFrame([(1, None)], "`Material id` int, `Vol. No` date")
    normalized_df = columns.normalize_headers(raw_df)
    assert normalized_df.columns == ["material_id", "vol._no"]
    assert (
        list(columns.raw_headers_for(normalized_df.columns, raw_df.columns).values())
        == raw_df.columns
    )
    assert collect_tuples(columns.fill_nulls_as_text(normalized_df)) == [("1", "")]


def test_colliding_headers_raise_column_error(spark):
    with pytest.raises(ColumnError, match="a_b"):
        columns.normalize_headers(spark.createDataFrame([(1, 2)], ["A b", "a_b"]))


@pytest.mark.parametrize(
    "operator",
    [
        check_rows,
        columns.entry_view,
        lambda df: merges.prepare_merge_inputs(df, df, df, df),
    ],
)
def test_missing_columns_fail_fast(versions, operator):
    with pytest.raises(ColumnError, match="ml_prediction"):
        operator(versions())


def test_routing_distinguishes_empty_and_null_faculties_from_unmapped(spark):
    entries = [("a", "SCI"), ("b", ""), ("c", None)]
    mapping_df = spark.createDataFrame(entries, ["department", "faculty"])
    df = spark.createDataFrame(
        [("a",), ("A",), ("b",), ("c",), (None,)], ["department"]
    )
    assert to_multiset(route(df, mapping_df)) == to_multiset(
        [
            ("a", "SCI", "SCI"),
            ("A", "Unmapped", "Unmapped"),
            ("b", "", "no_faculty_found"),
            ("c", None, "no_faculty_found"),
            (None, "Unmapped", "Unmapped"),
        ]
    )


def test_null_join_keys_match_only_when_null_safe(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "key int")
    lookup_df = spark.createDataFrame(
        [(1, "one"), (None, "none")], "key int, name string"
    )
    assert values(lookup(df, lookup_df, ["key"]), "name") == ["one", None, None]
    assert values(lookup(df, lookup_df, ["key"], null_safe=["key"]), "name") == [
        "none",
        "one",
        None,
    ]
    assert values(anti_join(df, lookup_df, ["key"]), "key") == [2, None]


@pytest.mark.parametrize(
    ("options", "changed"),
    [({}, [2, 3, 4, 6]), ({"null_safe": False}, [2, 6]), ({"deleted_only": True}, [6])],
)
def test_snapshot_delta(versions, options, changed):
    existing_df = versions(
        *[(key, day(2), "Published") for key in (1, 1, 2, 3, 6, None)],
        *[(1, day(3), "Published"), (4, None, "Published"), (5, None, "Published")],
    )
    incoming_df = versions(
        *[(1, day(2), "Deleted"), (2, day(1), "Published"), (3, None, "Published")],
        *[(4, day(2), "Published"), (5, None, "Published"), (6, day(9), "Deleted")],
        *[(7, None, "Published"), (None, day(1), "Published")],
    )
    delta_df = changes.snapshot_delta(incoming_df, existing_df, **options).select(
        "material_id", "change_type"
    )
    assert dict(collect_tuples(delta_df)) == dict.fromkeys(changed, "changed") | {
        7: "new"
    }


@pytest.mark.parametrize(
    ("null_safe", "expected"),
    [
        (
            True,
            [
                ("B", "updated"),
                ("A", "updated"),
                (None, "updated"),
                (None, "unchanged"),
            ],
        ),
        (
            False,
            [
                ("B", "updated"),
                (None, "unchanged"),
                ("A", "unchanged"),
                (None, "unchanged"),
            ],
        ),
    ],
)
def test_upsert_overwrites_only_tracked_columns(states, null_safe, expected):
    current_df = states(*zip("abcde", ["A", None, "A", None, "A"], ["old"] * 5))
    incoming_df = states(*zip("abcdf", ["B", "A", None, None, "A"], ["new"] * 5))
    merged_df = merges.upsert(current_df, incoming_df, null_safe).orderBy("material_id")
    outcomes = collect_tuples(merged_df.select("classification", "merge_action"))
    assert outcomes == [*expected, ("A", "absent"), ("A", "inserted")]
    assert values(merged_df.filter("title = 'new'")) == ["f"]


@pytest.mark.parametrize(
    ("null_safe", "expected"), [(True, ["c"]), (False, ["b", "c"])]
)
def test_unlogged_states(states, null_safe, expected):
    history_df = states(
        ("a", "A", "old"), ("a", "B", "old"), ("b", None, "old"), ("c", "A", "old")
    )
    incoming_df = states(("a", "A", "new"), ("b", None, "new"), ("c", None, "new"))
    assert (
        values(merges.unlogged_states(incoming_df, history_df, null_safe)) == expected
    )


def test_filter_by_faculty(spark):
    df = spark.createDataFrame(
        [(1, "SCI"), (2, ""), (3, None)], ["material_id", "faculty"]
    )
    actual = [
        values(filters.filter_by_faculty(df, name)) for name in ("SCI", "", None, "all")
    ]
    assert actual == [[1], [2], [3], [1, 2, 3]]


def test_search_requires_all_terms_and_never_matches_null(versions):
    df = versions((1, day(1), "a"), (2, day(1), None), (3, day(2), "a"))
    assert values(filters.search(df, [("status", "a"), ("last_change", day(1))])) == [1]
    assert values(filters.search(df, {"status": None})) == []
    assert values(filters.search(df)) == [1, 2, 3]


@pytest.mark.parametrize("search", [("attic", {}), ("archive", {"colour": "red"})])
def test_search_rejects_unknown_tables_and_columns(spark, awkward, search):
    with pytest.raises(ValueError, match="attic|colour"):
        search_archive(spark, awkward, [search])


def test_custom_period_labels_use_exact_match(spark, awkward):
    df = filter_year_periods(spark, awkward, labels=["2024-1a", "2026-2B"])
    assert set(values(df, "period")) == {"2024-1a", "2026-2B"}


def test_new_file_names_use_lowest_unused_suffixes(spark):
    used_suffixes = {
        "empty": [],
        "gaps": ["", "_2", "_3", "_6"],
        "late": ["_1", "_01", f"_{10**30}"],
    }
    stem = "SCI_2024-10-01"
    existing_df = spark.createDataFrame(
        [
            (folder, f"{stem}{suffix}.xlsx")
            for folder in used_suffixes
            for suffix in used_suffixes[folder]
        ],
        ["folder", "file_name"],
    )
    new_df = spark.createDataFrame(
        [(folder, stem, part) for folder in used_suffixes for part in "abcd"],
        ["folder", "stem", "part"],
    )
    named_df = naming.assign_free_names(
        new_df, naming.get_used_suffixes(existing_df), "part"
    )
    expected_suffixes = {
        "empty": ",_1,_2,_3",
        "gaps": "_1,_4,_5,_7",
        "late": ",_2,_3,_4",
    }
    assert to_multiset(named_df.select("folder", "part", "file_name")) == to_multiset(
        (folder, part, f"{stem}{suffix}.xlsx")
        for folder, suffixes in expected_suffixes.items()
        for part, suffix in zip("abcd", suffixes.split(","))
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    randrange = random.Random(1).randrange
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 1200)]
    edges += [(randrange(2000, 2200), randrange(2200, 2400)) for _ in range(220)]
    expected = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = expected[a] | expected[b]
        expected.update(dict.fromkeys(merged, merged))

    edges_df = spark.createDataFrame(
        [*edges, (-1, -1), (5, None)], "a bigint, b bigint"
    )
    actual = {}
    for node, component in collect_tuples(connected_components(edges_df)):
        actual.setdefault(component, set()).add(node)
    assert set(map(frozenset, actual.values())) == set(
        map(frozenset, expected.values())
    )


def test_traversal_stops_at_roots_missing_parents_and_cycles(spark):
    links = {n: n - 1 for n in range(1, 100)} | {0: None}
    links |= {200: 999, 201: 200, 300: 301, 301: 302, 302: 300, 303: 301, 400: 400}
    df = spark.createDataFrame(links.items(), "id bigint, parent bigint")
    paths = {
        row.id: (row.path, row.ending)
        for row in follow_links(df, "id", "parent").collect()
    }
    assert paths == {
        n: (list(range(n - 1, -1, -1)), "complete") for n in range(100)
    } | {
        200: ([], "broken"),
        201: ([200], "broken"),
        300: ([301, 302], "cycle"),
        301: ([302, 300], "cycle"),
        302: ([300, 301], "cycle"),
        303: ([301, 302, 300], "cycle"),
        400: ([], "cycle"),
    }
