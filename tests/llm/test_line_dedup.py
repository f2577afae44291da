from itertools import batched

from pyspark.sql.functions import length, split

from rightsledger.llm import line_dedup
from rightsledger.llm.chunking import with_chunks
from rightsledger.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    documents,
    get_physical_plan,
    with_clashing_columns,
)
from tests.support import to_multiset


def lines(prefix: str, count: int) -> list[str]:
    return [f"{prefix} {i}" for i in range(count)]


SHARED_LINES = lines("shared", 40)
TEXTS = [
    "\n".join(SHARED_LINES),
    *(
        "\n".join(lines(f"head{n}", n) + SHARED_LINES + lines(f"tail{n}", 3))
        for n in range(1, 5)
    ),
    "\n".join(lines("twice", 20) + ["between"] + lines("twice", 20)),
    "\n".join(["alone", SHARED_LINES[7], "again"]),
    *[
        "one line only",
        "one line only",
        "a line\n \n\n",
        "a line\n \n\n",
        "a\r\nb",
        "a\r\nb",
    ],
    *["\n".join(lines("long", 20_000))] * 2,
    *EDGE_CASE_TEXTS,
]


def collect_chunks(spark, texts):
    docs_df = documents(spark, list(enumerate(texts))).fillna("")
    chunked_df = with_chunks(
        docs_df.withColumn("lines", split("text", "\n")), "lines", "\n", 2, 1
    )
    return [
        [c["content"] for c in row["chunks"]]
        for row in collect_dicts(chunked_df.orderBy("doc_id"))
    ]


def reference_line_dedup(spark, texts):
    seen, results = set(), []
    for doc_id, (text, chunks) in enumerate(zip(texts, collect_chunks(spark, texts))):
        retained, removed = [], []
        for chunk in chunks:
            is_multiline = (
                sum(bool(line.strip()) for line in chunk.encode().split(b"\n")) > 1
            )
            (removed if is_multiline and chunk in seen else retained).append(chunk)
            seen.add(chunk)
        n_removed_lines = sum(chunk.count("\n") + 1 for chunk in removed)
        results.append(
            (
                doc_id,
                "\n".join(retained) if removed else text,
                len(removed),
                n_removed_lines,
            )
        )
    return results


def test_chunking_is_lossless_and_shift_resistant(spark):
    chunks = collect_chunks(spark, TEXTS)
    assert ["\n".join(doc_chunks) for doc_chunks in chunks] == [
        text or "" for text in TEXTS
    ]
    assert len(chunks[0]) > 8 and all("\n" in chunk for chunk in chunks[0])
    for shifted_chunks in chunks[1:5]:
        assert set(chunks[0][2:-1]) <= set(shifted_chunks)


def test_removes_only_duplicate_chunks_after_first_occurrence(spark):
    deduped_df = remove_repeated_lines(documents(spark, list(enumerate(TEXTS))))
    assert to_multiset(deduped_df) == to_multiset(reference_line_dedup(spark, TEXTS))
    assert "Python" not in get_physical_plan(deduped_df)

    actual = collect_dicts(deduped_df.orderBy("doc_id"))
    assert actual[0]["text"] == TEXTS[0]
    assert all(
        row["removed_lines"] >= 28 and "tail" in row["text"] for row in actual[1:5]
    )
    assert actual[5]["removed_lines"] >= 10
    assert [row["text"] for row in actual[6:15]] == [*TEXTS[6:12], "", TEXTS[13], ""]


def test_removes_only_duplicate_chunks_from_short_embedded_blocks(spark):
    block_sizes, n_trials = [2, 4, 6, 12], 100
    texts = [
        "\n".join(
            lines(f"head {doc_label}", 6)
            + lines(block_label, size)
            + lines(f"tail {doc_label}", 6)
        )
        for size in block_sizes
        for block_label in lines(f"block of {size}", n_trials)
        for doc_label in lines(block_label, 2)
    ]
    deduped_df = remove_repeated_lines(documents(spark, list(enumerate(texts))))
    assert to_multiset(deduped_df) == to_multiset(reference_line_dedup(spark, texts))

    has_removed_lines = [
        row["removed_lines"] > 0 for row in collect_dicts(deduped_df.orderBy("doc_id"))
    ]
    assert not any(has_removed_lines[::2])
    hits_2, hits_4, hits_6, hits_12 = (
        sum(batch) for batch in batched(has_removed_lines[1::2], n_trials)
    )
    assert hits_2 < hits_4 < hits_6 < hits_12 and hits_12 >= 95


def test_hash_collisions_are_resolved_by_content(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "chunk_hash", lambda content: length(content) % 2)
    deduped_df = remove_repeated_lines(documents(spark, list(enumerate(TEXTS[:13]))))
    assert to_multiset(deduped_df) == to_multiset(
        reference_line_dedup(spark, TEXTS[:13])
    )


def test_handles_duplicate_ids_null_ids_and_extra_columns(spark):
    rows = [
        (1, "a\nb"),
        (1, "a\nb"),
        (2, "a\nb"),
        (2, "c\nd"),
        (None, "c\nd"),
        (None, None),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    deduped_df = remove_repeated_lines(docs_df)
    assert deduped_df.columns == [*docs_df.columns, "removed_chunks", "removed_lines"]
    expected = [
        (1, "a\nb"),
        (1, "a\nb"),
        (2, ""),
        (2, "c\nd"),
        (None, ""),
        (None, None),
    ]
    assert to_multiset(deduped_df.select("doc_id", "text", "cuts")) == to_multiset(
        (*r, "extra") for r in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(remove_repeated_lines(documents(spark, []))) == []
