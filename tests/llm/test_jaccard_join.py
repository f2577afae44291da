import random
from itertools import combinations

import pytest

from rightsledger.llm import jaccard_join
from rightsledger.llm.jaccard_join import drop_near_copies, link_near_copies
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    documents,
    random_words,
    with_clashing_columns,
    words_of,
)
from tests.support import to_multiset, values


def reference_jaccard_join(texts, width=5, threshold_pct=75):
    shingle_sets = []
    for text in texts:
        words = [word.encode().lower() for word in words_of(text)]
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    component_ids, degrees = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= threshold_pct * (len(a) + len(b) - len(a & b)):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return [
        (n, len(shingle_sets[n]), component_ids[n], degrees[n])
        for n in range(len(shingle_sets))
    ]


def apply_random_edits(words, rng, n_edits):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return words


def generate_near_duplicate_chains():
    """Generate clusters of texts, each edited from an earlier one, to form long similarity chains."""
    rng, texts = random.Random(0), []
    for cluster_id in range(6):
        members = [random_words(cluster_id, 40 + 15 * cluster_id)]
        for _ in range(40):
            members.append(
                apply_random_edits(rng.choice(members[-4:]), rng, rng.randint(0, 3))
            )
        texts += [" ".join(random_words(99, 8) + words) for words in members]
    threshold_case_words = random_words(50, 12)
    texts += [" ".join(threshold_case_words[:count]) for count in (12, 10, 8, 7, 5)] + [
        "ONE",
        "two words",
        "émile",
    ]
    rng.shuffle(texts)
    return texts + EDGE_CASE_TEXTS


@pytest.mark.parametrize(
    "count_links, width, percent", [(False, 5, 75), (True, 5, 75), (True, 2, 90)]
)
def test_join_matches_all_pairs_reference(spark, count_links, width, percent):
    texts = generate_near_duplicate_chains()
    options = {
        "width": width,
        "threshold": percent / 100,
        "page_size": 200,
        "bucket_size": 2000,
    }
    actual_df = link_near_copies(
        documents(spark, list(enumerate(texts))), count_links, **options
    )
    assert to_multiset(actual_df) == to_multiset(
        row[: 3 + count_links] for row in reference_jaccard_join(texts, width, percent)
    )


def test_large_clusters_and_boilerplate_produce_few_candidate_groups(
    spark, monkeypatch
):
    rng = random.Random(1)
    base_words = random_words(0, 150)
    near_duplicates = [base_words] + [
        apply_random_edits(base_words, rng, 3) for _ in range(1500)
    ]
    boilerplate_docs = [base_words[:40] + random_words(n, 30) for n in range(1, 1500)]
    candidate_counts = []
    original_open_groups = jaccard_join.open_groups

    def open_groups_spy(members_df, candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_open_groups(members_df, candidates_df, *args)

    monkeypatch.setattr(jaccard_join, "open_groups", open_groups_spy)
    actual_df = link_near_copies(
        documents(
            spark, list(enumerate(map(" ".join, near_duplicates + boilerplate_docs)))
        )
    )
    assert values(actual_df, "component_id") == [0] * 1501 + list(range(1501, 3000))
    assert candidate_counts[0] < 100


def test_keeps_one_row_per_connected_component(spark):
    long_text = " ".join(random_words(0, 200_000))
    expected_rows = [
        (1, long_text),
        (3, "a b"),
        (3, "c"),
        (None, "d"),
        (7, None),
        (8, ""),
        (9, " "),
    ]
    duplicate_rows = [(2, long_text + " x"), (3, "a b"), (None, "C")]
    docs_df = with_clashing_columns(documents(spark, expected_rows + duplicate_rows))
    deduped_df = drop_near_copies(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        expected_rows
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_documents_without_words_are_not_linked(spark, rows):
    actual = collect_dicts(link_near_copies(documents(spark, rows)))
    assert to_multiset(row.values() for row in actual) == to_multiset(
        (n, 0, n) for n, _ in rows
    )
