import re
from hashlib import sha256

from pyspark.sql.functions import length

from rightsledger.llm import exact_dedup
from rightsledger.llm.exact_dedup import drop_exact_copies, group_exact_copies
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import to_multiset

LONG_TEXT = generate_prose(0, 3000)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *("a b", "a\t\n b", "a\nb", " a b", "A b", "a b", "b a"),
    *(
        LONG_TEXT,
        LONG_TEXT.replace("\n", " \r\n"),
        LONG_TEXT[:-2] + "x.",
        LONG_TEXT + LONG_TEXT,
    ),
    "\n".join(reversed(LONG_TEXT.split("\n"))),
]


def reference_exact_dedup(texts):
    normalized = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in texts]
    for doc_id, text in enumerate(normalized):
        keep_id = normalized.index(text)
        yield doc_id, keep_id, normalized.count(text), doc_id == keep_id, sha256(
            text.encode()
        ).hexdigest()


def test_groups_documents_by_normalized_text(spark):
    texts = TEXTS + [generate_prose(1, 300_000)] * 2 + ["z" * 1_000_000]
    assert to_multiset(
        group_exact_copies(documents(spark, list(enumerate(texts))))
    ) == to_multiset(reference_exact_dedup(texts))


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "chunk_hash", lambda content: length(content) % 2)
    assert to_multiset(
        group_exact_copies(documents(spark, list(enumerate(TEXTS))))
    ) == to_multiset(reference_exact_dedup(TEXTS))


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    rows = [(5, "a"), (5, "a"), (5, "b"), (None, "a"), (None, "c"), (None, "c")]
    rows += [(-1, None), (2, "")]
    docs_df = with_clashing_columns(documents(spark, rows))
    groups_df = (
        group_exact_copies(docs_df)
        .filter("kept")
        .select("doc_id", "keep_id", "group_size")
    )
    assert to_multiset(groups_df) == to_multiset(
        [(5, 5, 3), (5, 5, 1), (None, None, 2), (-1, -1, 2)]
    )
    deduped_df = drop_exact_copies(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        [(5, "a"), (5, "b"), (None, "c"), (-1, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(group_exact_copies(documents(spark, []))) == []
