from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, shiftrightunsigned, split, xxhash64

from rightsledger.llm.documents import key_columns
from rightsledger.llm.mixing import ANY, MixConfig, allocate_leaf_budgets, mix
from tests.llm.corpus import (
    collect_dicts,
    create_df,
    get_physical_plan,
    with_clashing_columns,
)
from tests.support import to_multiset


def create_corpus_df(spark, rows):
    string_columns = dict.fromkeys(("domain", "lang", "source", "text"), "string")
    return create_df(spark, rows, doc_id="int64", **string_columns)


def compute_budgets(
    spark, supplies: dict[str, int], config: MixConfig
) -> dict[str, int]:
    leaves_df = create_df(spark, list(supplies.items()), path="string", supply="int64")
    budgets_df = allocate_leaf_budgets(
        leaves_df.withColumn("path", split("path", "/")), config, 3
    )
    return {"/".join(row["path"]): row["budget"] for row in collect_dicts(budgets_df)}


@pytest.mark.parametrize(
    "supplies, expected",
    [
        ((900, 900, 900, 900), (225, 225, 150, 200)),
        ((25, 900, 900, 900), (25, 425, 150, 200)),
        ((25, 25, 900, 900), (25, 25, 550, 200)),
        ((25, 25, 50, 900), (25, 25, 50, 700)),
        ((25, 25, 50, 100), (25, 25, 50, 100)),
    ],
)
def test_unused_budget_is_reallocated_to_nearest_leaves(spark, supplies, expected):
    paths = ["web/en/a", "web/en/b", "web/de/a", "books/en/c"]
    config = MixConfig(
        {("web",): 3, (ANY, "en"): 9, ("web", "en"): 3}, total_tokens=800
    )
    assert compute_budgets(spark, dict(zip(paths, supplies)), config) == dict(
        zip(paths, expected)
    )


def test_budgets_sum_to_total_and_respect_max_epochs_and_exclusions(spark):
    supplies = {"w/en/a": 5, "w/en/b": 500, "w/en/c": 500, "w/de/x": 500, "w/fr/a": 0}
    budgets = compute_budgets(
        spark, supplies, MixConfig({(ANY, ANY, "x"): 0}, total_tokens=101, max_epochs=2)
    )
    assert budgets == {"w/en/a": 10, "w/en/b": 46, "w/en/c": 45}


def test_samples_full_epochs_then_seeded_partial_epoch_per_leaf(spark):
    rows = [
        (n, "w", "en", "hot" if n % 10 else "rare", "word " * (n % 7))
        for n in range(600)
    ]
    docs_df = create_corpus_df(spark, rows)
    config = MixConfig(total_tokens=1200, max_epochs=4, seed=5)
    expected = []
    for source in ("hot", "rare"):
        remaining_tokens = 600
        for epoch in range(3):
            sort_key = shiftrightunsigned(
                xxhash64(lit(5), lit(epoch).cast("long"), *key_columns()), 1
            )
            for row in collect_dicts(
                docs_df.filter(col("source") == source).orderBy(sort_key)
            ):
                if remaining_tokens > 0:
                    expected.append((row["doc_id"], epoch))
                    remaining_tokens -= row["doc_id"] % 7 + 1
    sampled_df = mix(docs_df.repartition(5), config)
    assert to_multiset(sampled_df.select("doc_id", "epoch")) == to_multiset(expected)
    assert {epoch for _, epoch in expected} == {0, 1, 2}
    assert "Python" not in get_physical_plan(sampled_df)


def test_mix_handles_edge_case_rows(spark):
    rows = [
        (None, None, None, None, None),
        (1, "w", None, "s", ""),
        (2, "w", "en", "s", "twice listed"),
        (2, "w", "en", "s", "twice listed"),
        (3, "w", "en", None, "long " * 200_000),
        (4, "excluded", None, "s", "gone"),
    ]
    docs_df = with_clashing_columns(create_corpus_df(spark, rows))
    sampled_df = mix(
        docs_df, MixConfig({("excluded", None): 0}, corpus_share=2, max_epochs=2)
    )
    assert sampled_df.columns == docs_df.columns
    counts = Counter(
        (row["doc_id"], row["n_tokens"], row["path"])
        for row in collect_dicts(sampled_df)
    )
    expected = {(None, 1): 2, (1, 1): 2, (2, 3): 4, (3, 200_001): 2}
    assert counts == {(*key, "extra"): count for key, count in expected.items()}


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_dicts(mix(create_corpus_df(spark, []), MixConfig(total_tokens=10)))
        == []
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixConfig({("web",): -1})
