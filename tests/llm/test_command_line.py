"""CLI tests for the corpus jobs. The credential and the chat turn are synthetic test data."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rightsledger.llm.__main__ import main
from rightsledger.runtime import get_shared_folder


@pytest.fixture
def run(spark, tmp_path):
    docs = {"doc_id": [1, 2], "text": ["token=made-up-for-a-test", None]}
    turns = {"conv_id": [1], "turn": [0], "role": ["assistant"], "text": ["Hello"]}
    for name, columns in (("documents", docs), ("conversations", turns)):
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")

    def run_job(job, *options):
        main([job, str(tmp_path), str(tmp_path / job), *options])
        return pq.read_table(tmp_path / job).to_pylist()

    return run_job


def test_secret_scan_writes_to_ledger_dir(run, tmp_path):
    actual = run("secret_scan", f"--ledger-dir={tmp_path / 'ledger'}")
    assert {row["doc_id"]: row["spans"] for row in actual} == {1: "assign:0:24", 2: ""}
    assert len(pq.read_table(tmp_path / "ledger")["blob"].unique()) == 2


def test_training_sequences_packs_short_documents_and_cleans_up_temp_tables(spark, run):
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    files_before = set(shared_dir.rglob("*.parquet"))
    [sequence] = run("training_sequences")
    assert set(shared_dir.rglob("*.parquet")) == files_before
    assert sequence["doc_ids"] == [1, 2]
    assert sequence["ids"].endswith(2 * (1).to_bytes(4, "little"))


def test_conversations_are_written_with_loss_masks(run):
    [conversation] = run("formatted_conversations")
    assert conversation["is_whole"] and sum(conversation["loss_mask"]) == 1
