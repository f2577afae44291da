"""The low-quality texts in this module are synthetic test data."""

from collections import Counter

import numpy as np
import pytest

from rightsledger.llm.isolation_forest import IsolationForest
from rightsledger.llm.quality import assess_quality, drop_low_quality, rule_statistics
from rightsledger.llm.queries import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    documents,
    create_df,
    generate_prose,
    random_words,
    with_clashing_columns,
    words_of,
)
from tests.support import to_multiset, read_table_rows, values

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_metrics(text):
    words, text = words_of(text), text or ""
    lines = [line for line in text.split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(5)}
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def create_labels_df(spark, rows):
    return create_df(spark, rows, doc_id="int64", quality="int32")


def test_rule_statistics_match_reference(spark, samples):
    threshold_text = " ".join(
        random_words(1, 5) + random_words(2, 40) + random_words(1, 5)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "d e a b c",
        "d e",
        "a a a a a a",
        threshold_text,
        threshold_text + " x x",
    ]
    texts += [
        "y" * 40 + "1 " + "y" * 40 + "2",
        generate_prose(3, 400_000),
        generate_prose(3, 400_000),
        None,
    ]
    texts += [row["text"] for row in read_table_rows(samples / "sf0.001", "documents")]
    metrics_df = rule_statistics(
        with_clashing_columns(documents(spark, list(enumerate(texts))))
    )
    assert to_multiset(
        metrics_df.select("doc_id", *BASE_METRIC_COLUMNS)
    ) == to_multiset(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in enumerate(texts)
    )
    assert reference_quality_metrics(threshold_text)[-2:] == (10, False)


def test_isolation_forest_detects_outliers_even_on_constant_features():
    points = np.random.default_rng(0).normal(0.5, 0.05, (500, 3)) * [1, 1, 0]
    forest = IsolationForest(points, trees=100, tree_size=128, seed=0)
    test_points = np.array([[0.5, 0.5, 0], [2, 2, 0], [0.5, 0.5, 1]])
    inlier_score, outlier_score, constant_feature_score = forest.score(test_points)
    assert (
        inlier_score
        < np.quantile(forest.score(points), 0.99)
        < min(outlier_score, constant_feature_score)
    )


def test_predictions_agree_with_held_out_labels(spark, samples):
    docs_df, labels_df = (
        read_table(spark, samples / "sf0.1", name) for name in ("documents", "labels")
    )
    assessed_df = assess_quality(
        docs_df, labels_df.filter("doc_id % 2 = 0"), sample_size=1000
    )
    held_out_df = assessed_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id").filter(
        "NOT base_failed"
    )
    confusion_matrix = to_multiset(held_out_df.select("quality", "kept"))
    assert confusion_matrix[1, True] > 200 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 20 * confusion_matrix[0, True]


def test_handles_edge_case_rows_and_labels(spark):
    low_quality_texts = [
        " ".join(f"{word}###" for word in random_words(n, 80)) for n in range(5)
    ]
    rows = list(
        enumerate([generate_prose(n, 96) for n in range(40)] + low_quality_texts)
    )
    labels = [(n, int(n < 40)) for n in range(43)] + [
        (42, 1),
        (43, None),
        (None, 0),
        (0, 1),
    ]
    edge_case_rows = [
        (None, generate_prose(50, 96)),
        (None, low_quality_texts[0]),
        (60, None),
        (61, ""),
        rows[0],
    ]
    docs_df = with_clashing_columns(documents(spark, rows + edge_case_rows))
    filtered_df = drop_low_quality(docs_df, create_labels_df(spark, labels))
    assert filtered_df.columns == docs_df.columns
    assert values(filtered_df, "doc_id") == [0, *range(40), None]


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 0)]])
def test_falls_back_to_base_rules_without_both_label_classes(spark, labels):
    docs_df = documents(
        spark,
        [(0, generate_prose(0, 50)), (1, generate_prose(1, 50).upper()), (2, "short")],
    )
    assessed_df = assess_quality(docs_df, create_labels_df(spark, labels))
    assert to_multiset(assessed_df.select("doc_id", "kept")) == to_multiset(
        [(0, True), (1, True), (2, False)]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_dicts(
            assess_quality(documents(spark, []), create_labels_df(spark, [(1, 1)]))
        )
        == []
    )
