"""Shuffle volume tests. Exports mostly overlap, so jobs shuffle only the full rows they store."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest

from rightsledger import runtime
from rightsledger.operators import keyed
from rightsledger.plans.archiving import append_history, replay_exports
from rightsledger.plans.backfill import WeeklyCycle
from rightsledger.plans.distribution import distribute_export
from rightsledger.plans.living_sheets import (
    refresh_central_sheet,
    refresh_living_sheets,
)
from rightsledger.plans.living_workbooks import refresh_living_workbooks
from rightsledger.sinks.workspace import Workspace
from rightsledger.sources.dataset import open_dataset
from rightsledger.streaming.exports import stream_ingest
from tests.support import (
    to_multiset,
    measure_shuffle_bytes,
    values,
    build_weekly_exports,
    write_dataset,
)

ITEMS, EXPORTS, TITLE_BYTES = 100, 24, 8_000
EXPORT_BYTES = ITEMS * TITLE_BYTES


@pytest.fixture(scope="module")
def repeating(tmp_path_factory) -> str:
    """Write exports of the same items, each with one superseded row and one null-key row."""
    # Use random synthetic titles so that they can't be compressed.
    rng = random.Random(0)
    exports = [
        [
            {"material_id": key, "title": rng.randbytes(TITLE_BYTES // 2).hex()}
            for key in (None, 0, *range(ITEMS))
        ]
        for _ in range(EXPORTS)
    ]
    return write_dataset(
        tmp_path_factory.mktemp("repeating"), **build_weekly_exports(*exports)
    )


@pytest.fixture
def all_tables_large(settings):
    """Limit broadcast joins to the explicitly hinted export catalog and department mapping."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})


def opened(spark, data_dir: str):
    data = open_dataset(spark, data_dir)
    for name in ("export_files", "department_map"):
        data._tables[name] = data[name].hint("broadcast")
    return data


@pytest.mark.parametrize("stage", ["hand_out", "refresh_living_sheets"])
def test_weekly_cycle_does_not_shuffle_duplicates(
    spark, repeating, all_tables_large, out, stage
):
    cycle = WeeklyCycle(opened(spark, repeating), Workspace(spark, out))
    step = cycle.next_step(None)
    assert (
        measure_shuffle_bytes(spark, lambda: getattr(cycle, stage)(step))
        < EXPORT_BYTES * EXPORTS / 2
    )
    output_table = cycle.handed_out if stage == "hand_out" else cycle.living
    assert set(values(output_table.read())) == set(range(ITEMS))


def test_weekly_cycle_deduplicates_rows_loaded_twice(spark, dataset, out):
    data_dir = dataset(**build_weekly_exports([{"material_id": 1, "row_id": 1}] * 2))
    cycle = WeeklyCycle(open_dataset(spark, data_dir), Workspace(spark, out))
    step = cycle.next_step(None)
    cycle.hand_out(step)
    cycle.refresh_living_sheets(step)
    assert values(cycle.handed_out.read()) == [1]
    assert values(cycle.living.read(), "sheet_name") == ["Unmapped", "all"]


@pytest.mark.parametrize(
    ("words", "most"), [(1, 10_000), (100, 2_000), (1 << 20, 1_010)]
)
def test_saturated_bloom_filter_has_no_false_negatives(spark, monkeypatch, words, most):
    monkeypatch.setattr(keyed, "FILTER_WORDS", words)
    df = spark.range(10_000).selectExpr("id", "nullif(id, 0) AS key")
    candidate_ids = values(
        keyed.bloom_prefilter(df, df.filter("id % 10 = 0"), ["key"]), "id"
    )
    assert set(candidate_ids) >= set(range(0, 10_000, 10))
    assert len(candidate_ids) == len(set(candidate_ids)) <= most


def test_stream_ingest_does_not_shuffle_duplicates(
    spark, repeating, all_tables_large, out
):
    data = opened(spark, repeating)
    assert (
        measure_shuffle_bytes(spark, lambda: stream_ingest(spark, data, out))
        < EXPORT_BYTES * EXPORTS
    )
    assert values(Workspace(spark, out).table("current").read()) == list(range(ITEMS))


@pytest.fixture
def check_quarantine(spark, repeating, all_tables_large, out, monkeypatch):
    """Return a check that a job quarantines two rows without shuffling the whole export."""
    original_quarantine = Workspace.quarantine
    shuffle_bytes = []

    def instrumented_quarantine(*args):
        shuffle_bytes.append(
            measure_shuffle_bytes(spark, lambda: original_quarantine(*args))
        )

    def check(job):
        monkeypatch.setattr(Workspace, "quarantine", instrumented_quarantine)
        monkeypatch.setattr(
            runtime, "ThreadPoolExecutor", lambda _: ThreadPoolExecutor(1)
        )
        job(spark, opened(spark, repeating), out)
        assert max(shuffle_bytes) < EXPORT_BYTES / 4
        rejected_df = Workspace(spark, out).table("quarantine/export_rows").read()
        assert to_multiset(
            rejected_df.selectExpr("material_id", "quarantine_reason", "length(title)")
        ) == to_multiset(
            [(None, "null_key", TITLE_BYTES), (0, "superseded_repeat", TITLE_BYTES)]
        )

    return check


def test_central_sheet_quarantine_shuffles_only_rejected_rows(check_quarantine):
    check_quarantine(refresh_central_sheet)


def test_distribute_export_quarantine_shuffles_only_rejected_rows(check_quarantine):
    check_quarantine(distribute_export)


@pytest.mark.parametrize("job", [refresh_living_sheets, refresh_living_workbooks])
def test_sheet_refresh_quarantine_shuffles_only_rejected_rows(check_quarantine, job):
    check_quarantine(job)


@pytest.mark.parametrize("job", [replay_exports, append_history])
def test_replay_does_not_shuffle_duplicates(
    spark, repeating, all_tables_large, out, job
):
    data = opened(spark, repeating)
    assert (
        measure_shuffle_bytes(spark, lambda: job(spark, data, out))
        < EXPORT_BYTES * EXPORTS / 2
    )
    assert values(Workspace(spark, out).table("item_history").read()) == list(
        range(ITEMS)
    )
