"""Compare approximate results with exact ones, on sets both below and above sketch capacity."""

import bisect

import pytest

from rightsledger.plans import common_sql, estimates
from tests.support import run_sql, collect_tuples, build_weekly_exports, write_dataset


@pytest.fixture(scope="module")
def folders(samples, awkward, tmp_path_factory):
    id_ranges = [range(90_000), range(60_000, 120_000), range(119_000, 121_000)]
    exports = [
        [{"material_id": key, "owner": str(key // 2)} for key in ids]
        for ids in id_ranges
    ]
    large_dir = write_dataset(
        tmp_path_factory.mktemp("large"), **build_weekly_exports(*exports)
    )
    return {"sample": str(samples / "sf0.1"), "awkward": awkward, "large": large_dir}


def near(exact, scale=None):
    return pytest.approx(exact, abs=0.03 * (exact if scale is None else scale))


@pytest.mark.parametrize("data", ["sample", "awkward", "large"])
def test_approx_distinct_overview_is_within_tolerance(spark, folders, data):
    exact = run_sql(
        folders[data],
        f"""WITH {common_sql.EXPORT_CTES}
        SELECT bucket, export_id, count(*), count(DISTINCT material_id),
               count(DISTINCT course_code), count(DISTINCT owner)
        FROM routed GROUP BY ROLLUP (bucket, export_id)""",
    )
    actual = collect_tuples(estimates.approx_distinct_overview(spark, folders[data]))
    assert {row[1:3]: row[3:] for row in actual} == {
        row[:2]: (row[2], *map(near, row[3:])) for row in exact.fetchall()
    }


@pytest.mark.parametrize("data", ["sample", "awkward", "large"])
def test_approx_export_overlap_is_within_tolerance(spark, folders, data):
    query = "SELECT export_id, list(material_id) FROM export_rows GROUP BY ALL"
    id_sets = {
        export: set(keys) - {None}
        for export, keys in run_sql(folders[data], query).fetchall()
    }
    actual = collect_tuples(estimates.approx_export_overlap(spark, folders[data]))
    assert {row[:2]: row[2:] for row in actual} == {
        (x, y): (
            near(len(a)),
            near(len(b)),
            near(len(a | b)),
            near(len(a & b), len(a | b)),
        )
        for x, a in id_sets.items()
        for y, b in id_sets.items()
        if x < y
    }
    assert all(0 <= overlap <= min(a, b) for _, _, a, b, _, overlap in actual)


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_approx_review_delay_is_within_rank_tolerance(spark, folders, data):
    exact = run_sql(
        folders[data],
        f"""WITH {common_sql.SHEET_CTES}
        SELECT faculty, list_sort(list(modified_at::DATE - last_change))
        FROM faculty_rows WHERE done AND last_change IS NOT NULL GROUP BY ALL""",
    )
    delays = dict(exact.fetchall())
    actual = collect_tuples(estimates.approx_review_delay(spark, folders[data]))
    assert len(actual) == 4 * len(delays) > 0
    for faculty, percentile, review_count, days in actual:
        min_rank = bisect.bisect_left(delays[faculty], days) + 1
        max_rank = bisect.bisect_right(delays[faculty], days)
        assert review_count == len(delays[faculty]) and min_rank <= max_rank
        assert min_rank - 1 <= review_count * percentile / 100 <= max_rank + 1
