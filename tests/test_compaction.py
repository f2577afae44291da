"""Tests for compaction of tables that accumulate many appends."""

import pytest

from rightsledger.sinks.tables import COMPACT_AT_SETTING, Table
from rightsledger.sinks.workspace import Workspace
from rightsledger.storage import Storage
from rightsledger.streaming.change_feed import stream_change_feed
from rightsledger.streaming.exports import stream_distribute_changes
from tests.support import to_multiset, values


def test_compaction_preserves_rows_tags_and_history(spark, out, settings):
    settings({COMPACT_AT_SETTING: "3"})
    table = Table(spark, out)
    for batch_id in range(4):
        table.compact()
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1),
            tag=f"batch {batch_id}",
        )
    table.append(spark.range(9), tag="batch 0")
    assert [version.replaces for version in table.in_force()] == [True, False]
    assert values(table.read(), "id") == [0, 1, 2, 3]
    assert values(table.read_before("batch 2"), "id") == [0, 1]


def test_read_skips_version_metadata_before_last_overwrite(spark, out, monkeypatch):
    for size in (1, 2, 3):
        Table(spark, out).replace(spark.range(size, numPartitions=1))
    opened_paths = []
    original_read_text = Storage.read_text

    def spy_read_text(storage, path):
        opened_paths.append(path)
        return original_read_text(storage, path)

    monkeypatch.setattr(Storage, "read_text", spy_read_text)
    assert Table(spark, out).read().count() == 3
    assert opened_paths == [f"{out}/table_version=3/_version.json"]


def test_quarantine_table_is_compacted_without_duplicates(spark, out, settings):
    settings({COMPACT_AT_SETTING: "2"})
    workspace = Workspace(spark, out)
    for size in (1, 2, 3, 4):
        workspace.quarantine("rows", spark.range(size, numPartitions=1), ["id"])
    table = workspace.table("quarantine/rows")
    assert (len(table.in_force()), values(table.read(), "id")) == (2, [0, 1, 2, 3])


@pytest.mark.parametrize(
    ("stream", "table"),
    [
        (stream_change_feed, "taken_in/change_feed"),
        (stream_distribute_changes, "deliveries"),
    ],
)
def test_compaction_preserves_streaming_results(
    spark, awkward, out, settings, stream, table
):
    expected = to_multiset(stream(spark, awkward))
    settings({COMPACT_AT_SETTING: "2"})
    assert to_multiset(stream(spark, awkward, out)) == expected
    assert Workspace(spark, out).table(table).in_force()[0].replaces
