"""Tests for the suggestion models' holdout accuracy and behaviour with limited training data."""

from collections import Counter
from datetime import date

import pytest

from rightsledger.models.suggestions import (
    predict_manual_classification,
    score_items,
    suggest_faculty,
)
from rightsledger.schema import REVIEW_CLASSES
from rightsledger.sources.dataset import Dataset
from tests.support import to_multiset, day, noon, collect_tuples, build_weekly_exports

MAPPING = [
    {"department": "Physics", "faculty": "SCI"},
    {"department": "Law", "faculty": "LAW"},
]


def share(flags) -> float:
    flags = list(flags)
    return sum(flags) / len(flags)


def test_classifier_beats_upstream_and_saved_model_reproduces_predictions(
    spark, samples, out
):
    folder = str(samples / "sf0.01")
    predictions_df = predict_manual_classification(spark, folder, out)
    holdout = predictions_df.filter("label IS NOT NULL").collect()
    assert len(holdout) >= 100
    upstream_accuracy = share(row.ml_prediction == row.label for row in holdout)
    assert (
        share(row.suggested == row.label for row in holdout) >= upstream_accuracy + 0.15
    )

    rescored_df = score_items(Dataset(spark, folder).newest_items(), out)
    columns = ("material_id", "suggested", "confidence")
    assert to_multiset(predictions_df.select(*columns)) < to_multiset(
        rescored_df.select(*columns)
    )


def test_faculty_model_beats_majority_class_baseline(spark, samples):
    predictions_df = suggest_faculty(spark, samples / "sf0.01")
    holdout = predictions_df.filter("known_faculty IS NOT NULL").collect()
    assert len(holdout) >= 100
    baseline_accuracy = max(
        Counter(row.known_faculty for row in holdout).values()
    ) / len(holdout)
    assert (
        share(row.suggested == row.known_faculty for row in holdout)
        >= baseline_accuracy + 0.25
    )


def test_classifier_uses_document_features_without_label_leakage(spark, dataset):
    article, slides, _, excerpt, _ = REVIEW_CLASSES
    label_by_kind = {"article": article, "slides": slides}
    items, answers = [], []
    for key, kind in enumerate([*label_by_kind] * 6):
        is_holdout = key >= 10
        labelled_row = {
            "material_id": key,
            "manual_classification": label_by_kind[kind],
        }
        label_override = {"manual_classification": excerpt} if is_holdout else {}
        items.append(labelled_row | label_override | {"material_kind": kind})
        sheet_fields = {
            "row_id": key,
            "sheet_id": int(is_holdout),
            "workflow_status": "Done",
        }
        answers.append(labelled_row | label_override | sheet_fields)
    files = [
        {"sheet_id": n, "tree": "faculties", "modified_at": noon(n + 1)} for n in (0, 1)
    ]
    folder = dataset(
        sheet_files=files, sheet_rows=answers, **build_weekly_exports(items)
    )
    predictions_df = predict_manual_classification(spark, folder, train_before=day(2))
    assert to_multiset(
        predictions_df.select("material_id", "label", "suggested")
    ) == to_multiset([(10, excerpt, article), (11, excerpt, slides)])


def test_faculty_text_features_are_case_insensitive(spark, dataset):
    examples = [
        ("Physics", "Quantum optics"),
        ("Physics", "Optics"),
        ("Law", "Théorie of torts"),
    ]
    items = [
        {"department": d, "course_name": name, "uploaded_on": day(1)}
        for d, name in examples
    ]
    items += [
        {"course_name": name} for name in ("OPTICS", "optics", "THÉORIE", None, "")
    ]
    exports = build_weekly_exports(
        [item | {"material_id": key} for key, item in enumerate(items)]
    )
    predictions_df = suggest_faculty(spark, dataset(department_map=MAPPING, **exports))
    actual = collect_tuples(
        predictions_df.orderBy("material_id").select("suggested", "confidence")
    )
    assert [faculty for faculty, _ in actual] == ["SCI", "SCI", "LAW", "SCI", "SCI"]
    assert actual[0] == actual[1] and actual[3] == actual[4]


def test_classifier_handles_null_zero_and_negative_inputs(spark, awkward):
    rows = predict_manual_classification(spark, awkward).collect()
    assert rows
    assert all(
        row.suggested in REVIEW_CLASSES and 0 <= row.confidence <= 1 for row in rows
    )


@pytest.mark.parametrize(
    ("train_before", "expected"),
    [
        (day(2), [(2, "SCI", 1.0)]),
        (date(2000, 1, 1), [(1, None, None), (2, None, None)]),
    ],
    ids=["one example without text", "no example"],
)
def test_trains_only_on_examples_before_cutoff(spark, dataset, train_before, expected):
    items = [
        {"material_id": 1, "department": "Physics", "uploaded_on": day(1)},
        {
            "material_id": 2,
            "department": "Law",
            "uploaded_on": day(2),
            "title": "Torts",
        },
    ]
    folder = dataset(department_map=MAPPING, **build_weekly_exports(items))
    predictions_df = suggest_faculty(spark, folder, train_before=train_before).orderBy(
        "material_id"
    )
    assert (
        collect_tuples(predictions_df.select("material_id", "suggested", "confidence"))
        == expected
    )
