import random
import sys
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from rightsledger.llm import chaining, seed_join, substring_dedup
from rightsledger.llm.buckets import bucketed
from rightsledger.llm.chaining import (
    Match,
    find_collinear_chains,
    edit_distance,
    find_extensions,
    may_chain,
    merge_seeds,
)
from rightsledger.llm.substring_dedup import (
    find_repeated_passages,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    documents,
    random_words,
    with_clashing_columns,
    words_of,
)
from tests.support import (
    to_multiset,
    get_executed_plan,
    measure_shuffle_bytes,
    read_table_rows,
)

PASSAGE = random_words(0, 160)


def text(*parts: list[str]) -> str:
    return " ".join(word for part in parts for word in part)


def reference_edit_distance(left, right):
    row = range(len(right) + 1)
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@given(st.lists(st.integers(0, 2), max_size=9), st.lists(st.integers(0, 2), max_size=9))
def test_wavefront_edit_distance_matches_reference(left, right):
    distance = reference_edit_distance(left, right)
    assert edit_distance(left, right, 4) == (distance if distance <= 4 else None)


@given(
    st.sets(st.tuples(st.integers(0, 40), st.integers(0, 40)), min_size=1, max_size=14)
)
def test_first_chain_has_optimal_score(seeds):
    matches = merge_seeds(seeds, 3)

    def gap_cost(a, b):
        return 0.25 * (b.start - a.end + b.source_start - a.source_end)

    @cache
    def best_score_at(b):
        preceding = [
            a for a in matches if a.end <= b.start and a.source_end <= b.source_start
        ]
        return (
            b.end
            - b.start
            + max([0, *(best_score_at(a) - gap_cost(a, b) for a in preceding)])
        )

    best, *others = find_collinear_chains(matches, 0.25)
    score = sum(match.end - match.start for match in best) - sum(
        map(gap_cost, best, best[1:])
    )
    assert score == max(map(best_score_at, matches))
    assert sorted(sum(others, best)) == matches


def test_extension_search_stops_at_last_shared_word():
    comparisons = []

    class Word(int):
        __hash__ = int.__hash__

        def __eq__(self, other):
            comparisons.append(other)
            return int.__eq__(self, other)

    target = list(map(Word, [*range(9), *range(100, 190)]))
    source = list(map(Word, [*range(9), *range(200, 290)]))
    match = Match(0, 4, 0, 4)
    assert find_extensions(target, source, match, 96, 25) == [Match(0, 9, 0, 9), match]
    assert len(comparisons) < len(target)


def test_no_wavefront_is_computed_after_last_shared_word(monkeypatch):
    original_wavefronts = chaining._wavefronts
    edits = []

    def spy_wavefronts(*args):
        for wavefront in original_wavefronts(*args):
            edits.append(wavefront[0])
            yield wavefront

    monkeypatch.setattr(chaining, "_wavefronts", spy_wavefronts)
    target = [*range(9), *range(100, 190)]
    source = [*range(9), *range(200, 290)]
    find_extensions(target, source, Match(0, 4, 0, 4), 96, 25)
    assert edits == [0]


def test_executed_python_lines_scale_with_edits_not_diagonals():
    def count_executed_lines(edits: int) -> int:
        events, previous_trace = [], sys.gettrace()

        def trace(frame, event, arg):
            events.append(event)
            return trace

        left = list(range(edits))
        right = list(range(edits, 2 * edits))
        sys.settrace(trace)
        try:
            distance = edit_distance(left, right, edits)
        finally:
            sys.settrace(previous_trace)
        assert distance == edits
        return events.count("line")

    assert count_executed_lines(200) < 5 * count_executed_lines(50)


def test_batched_extensions_match_individual_extensions(monkeypatch):
    texts = np.random.default_rng(3).integers(0, 4, (25, 2, 40), np.uint32)
    texts[:, 1, 18:22] = texts[:, 0, 18:22]
    match = Match(18, 22, 18, 22)
    gaps = np.arange(len(texts)) % 7 + 1
    expected = [
        find_extensions(*pair.tolist(), match, 30, gap)
        for pair, gap in zip(texts, gaps)
    ]

    monkeypatch.setattr(chaining, "_BATCH_RANGES", 9)
    monkeypatch.setattr(chaining, "_BATCH_OPTIONS", 50)
    words = chaining.append_reversed(texts.ravel())
    offsets = np.array([[n, n, n + 40, n + 40, 0] for n in range(0, texts.size, 80)])
    matches = (offsets + match).T
    bounds = (offsets[:, :4] + [0, 40, 0, 40]).T
    batched = [[] for _ in texts]
    for extensions, match_indices in chaining.rank_extensions(
        words, matches, bounds, gaps, lambda extension: extension.length > 0
    ):
        for extension, match_index in zip(extensions.T, match_indices):
            batched[match_index].append(Match(*extension - offsets[match_index]))
    assert batched == expected
    for (target, source), (best, *_) in zip(texts, batched):
        target = target[best.start : best.end]
        source = source[best.source_start : best.source_end]
        assert reference_edit_distance(target, source) <= best.edits


@given(
    st.lists(
        st.sets(st.tuples(*[st.integers(0, 40)] * 2), min_size=1, max_size=9),
        min_size=1,
    )
)
def test_prefiltering_isolated_matches_preserves_chains(seeds_by_pair):
    pairs = [merge_seeds(seeds, 3) for seeds in seeds_by_pair]
    is_first = np.array([n == 0 for matches in pairs for n in range(len(matches))])
    is_chainable = iter(may_chain(np.concatenate(pairs).T, is_first, 0.25))
    for matches in pairs:
        chainable = [match for match in matches if next(is_chainable)]
        chains = [
            *find_collinear_chains(chainable, 0.25),
            *([m] for m in matches if m not in chainable),
        ]
        assert sorted(chains) == sorted(find_collinear_chains(matches, 0.25))


@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)))
def test_hashes_are_sorted_by_all_64_bits(values):
    hashes, order = seed_join.sorted_hashes(np.array(values, np.uint64))
    assert list(zip(hashes.tolist(), order.tolist())) == sorted(
        zip(values, range(len(values)))
    )


@pytest.mark.parametrize("window", [1, 5])
def test_hash_partitions_generate_disjoint_and_complete_seeds(window):
    codes = np.random.default_rng(4).integers(0, 5, (3, 200), np.uint32)
    batch = pa.record_batch(
        {"doc": [7, 8, 9], "data": [row.tobytes() for row in codes]}
    )
    config = substring_dedup.PassageSearchConfig(window=window)

    def seeds(*parts: int) -> np.ndarray:
        return substring_dedup._winnow_seeds(
            batch, lambda hashes: np.isin(hashes % 2, parts), config
        )[0]

    assert sorted(seeds(0).tolist() + seeds(1).tolist()) == sorted(seeds(0, 1).tolist())
    assert (
        len(seeds(0))
        and len(seeds(1))
        and not set(seeds(0)["seed"]) & set(seeds(1)["seed"])
    )


def test_aligns_passages_across_edits(spark):
    edited = PASSAGE[:30] + ["changed"] + PASSAGE[31:70]
    edited += PASSAGE[72:120] + ["added"] + PASSAGE[120:]
    texts = [
        text(random_words(1, 10), PASSAGE, random_words(2, 10)),
        text(random_words(3, 25), edited, random_words(4, 25)),
        text(random_words(5, 5), PASSAGE[:50], random_words(6, 30)),
        text(random_words(7, 5), PASSAGE[:49], random_words(8, 30)),
        text(PASSAGE[:80], random_words(9, 40), PASSAGE[80:]),
        text(random_words(10, 70), random_words(10, 70)),
    ]
    assert to_multiset(
        find_repeated_passages(documents(spark, list(enumerate(texts))))
    ) == to_multiset(
        [
            (1, 0, 25, 184, 10, 170, 4),
            (2, 0, 5, 55, 10, 60, 0),
            (4, 0, 0, 80, 10, 90, 0),
            (4, 0, 120, 200, 90, 170, 0),
        ]
    )


def test_covers_all_exact_duplicates_without_false_positives(spark, samples):
    rng = random.Random(1)
    fragments = [
        text(PASSAGE[start : start + 20]) for start in rng.sample(range(140), 140)
    ]
    texts = [
        *fragments,
        text(random_words(1, 9), PASSAGE[20:75]),
        text(PASSAGE[22:73], ["end"]),
    ]
    texts += [row["text"] for row in read_table_rows(samples / "sf0.01", "documents")]
    words = list(map(words_of, texts))
    first_doc_by_hash, repeated = {}, set()
    for doc_id, target in enumerate(words):
        for start in range(len(target) - 49):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(target[start : start + 50])), doc_id
                )
                < doc_id
            ):
                repeated.update((doc_id, pos) for pos in range(start, start + 50))

    passages = collect_dicts(
        find_repeated_passages(documents(spark, list(enumerate(texts))))
    )
    assert (141, 0) in repeated
    assert repeated <= {
        (p["doc_id"], i) for p in passages for i in range(p["start"], p["end"])
    }
    for p in passages:
        target = words[p["doc_id"]][p["start"] : p["end"]]
        source = words[p["source_id"]][p["source_start"] : p["source_end"]]
        assert p["source_id"] < p["doc_id"] and len(target) >= max(50, 5 * p["edits"])
        assert edit_distance(target, source, p["edits"]) is not None


def test_finds_passages_regardless_of_edit_positions(spark):
    # The passages and their edits are synthetic.
    rng = random.Random(2)
    cases = [
        (50, range(3, 50, 5)),
        (50, range(3, 40, 4)),
        (50, range(20, 30)),
        (50, [1, 48]),
        (75, range(30, 45)),
        *((n, rng.sample(range(4, n - 4), n // 5)) for n in [*range(50, 90)] * 8),
    ]
    texts, expected = [], {}
    for n, (length, edit_positions) in enumerate(cases):
        passage = random_words(100 + n, length)
        edited = list(passage)
        for pos in sorted(edit_positions, reverse=True):
            replacements = (
                [["changed"]] if n < 100 else [["changed"], [], ["added", passage[pos]]]
            )
            edited[pos : pos + 1] = rng.choice(replacements)
        texts += [
            text([f"a{n}"] * 9, passage, [f"b{n}"] * 9),
            text([f"c{n}"] * 5, edited),
        ]
        if min(length, len(edited)) >= max(
            50, 5 * reference_edit_distance(passage, edited)
        ):
            expected[2 * n + 1] = 2 * n

    passages = collect_dicts(
        find_repeated_passages(documents(spark, list(enumerate(texts))))
    )
    assert len(expected) > 200
    assert expected.items() <= {(p["doc_id"], p["source_id"]) for p in passages}
    for p in passages:
        target = words_of(texts[p["doc_id"]])[p["start"] : p["end"]]
        source = words_of(texts[p["source_id"]])[p["source_start"] : p["source_end"]]
        assert min(len(target), len(source)) >= max(
            50, 5 * reference_edit_distance(target, source)
        )


def test_finds_passage_when_its_fragments_appear_in_earlier_documents(spark):
    # The passages and their edits are synthetic.
    passage_a = PASSAGE[:80]
    passage_b = random_words(1, 90)
    texts = [
        text(passage_a[:40]),
        text(passage_a[40:]),
        text(passage_a),
        text(passage_a[:39], ["changed"], passage_a[40:]),
        text(passage_a[:40], ["added"], passage_a[40:]),
        text(passage_a[:39], ["two", "changes"], passage_a[41:]),
        *(text(passage_b[start : start + 12]) for start in range(0, 90, 6)),
        text(random_words(2, 7), passage_b),
        text(passage_b[:30], ["changed"], passage_b[31:60], passage_b[61:]),
    ]
    passages_df = find_repeated_passages(documents(spark, list(enumerate(texts, 1))))
    actual = set(map(tuple, passages_df.collect()))
    assert actual >= {
        (4, 3, 0, 80, 0, 80, 1),
        (5, 3, 0, 81, 0, 80, 1),
        (6, 3, 0, 80, 0, 80, 2),
        (23, 22, 0, 89, 7, 97, 2),
    }
    assert {doc_id for doc_id, *_ in actual} == {4, 5, 6, 23}


def test_partitioned_processing_preserves_results(spark, monkeypatch):
    texts = [
        text(random_words(n + 1, 9), PASSAGE[:30], [str(n)], PASSAGE[31:60])
        for n in range(9)
    ]
    texts += [text(random_words(n, 40), PASSAGE[:20]) for n in (10, 11)]
    monkeypatch.setattr(seed_join, "_SHARD_SEEDS", 200)
    monkeypatch.setattr(seed_join, "_PART_SHARDS", 2)
    monkeypatch.setattr(substring_dedup, "_PART_MATCHES", 2)
    passages_df = find_repeated_passages(documents(spark, list(enumerate(texts))))
    assert to_multiset(passages_df) == to_multiset(
        (n, 0, 9, 69, 9, 69, 1) for n in range(1, 9)
    )


def test_word_lookup_does_not_reshuffle_corpus(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    unrelated = [[f"w{n}x{pos}" for pos in range(1_000)] for n in range(300)]
    related = [
        PASSAGE[:40],
        PASSAGE[40:80],
        PASSAGE[:80],
        [*PASSAGE[:39], "x", *PASSAGE[40:80]],
    ]
    docs_df = documents(spark, list(enumerate(map(text, related + unrelated))))
    actual = []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: actual.extend(find_repeated_passages(docs_df).collect())
    )
    assert list(map(tuple, actual)) == [(3, 2, 0, 80, 0, 80, 1)]
    # A word is shuffled once as a seed, twice as a four-byte code and twice as a one-byte sketch.
    assert shuffle_bytes < sum(map(len, unrelated)) * (
        seed_join.SEED.itemsize + 2 * 4 + 2
    )


def test_skew_join_splits_hot_source_key_across_tasks(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )
    docs_df = spark.range(0, 20_000, 1, 8).selectExpr(
        "id AS doc", "string(id) AS words"
    )
    matches_df = docs_df.selectExpr("doc", "if(doc % 100 = 0, doc, 0) AS source")
    with bucketed(docs_df.repartition("doc"), "doc") as words_df:
        joined_df = substring_dedup._join_word_slices(
            matches_df, words_df, words_df, lambda *_: col("words")
        )
        plan = get_executed_plan(joined_df)
        assert "skew=true" in plan and plan.count("Exchange hashpartitioning") == 3
        assert (
            joined_df.filter("own = string(doc) AND other = string(source)").count()
            == 20_000
        )


def test_bucketed_table_is_cleaned_up_on_failure(spark):
    with pytest.raises(RuntimeError, match="simulated"), bucketed(
        spark.range(9), "id"
    ) as df:
        files = [Path(name.removeprefix("file:")) for name in df.inputFiles()]
        assert files and all(map(Path.exists, files))
        raise RuntimeError("simulated stop")
    assert not any(map(Path.exists, files))
    assert not spark.catalog.listTables(pattern="rightsledger_*")


def test_source_ordering_handles_edge_case_ids_without_broadcast_joins(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    passage = text(PASSAGE)
    other = text(random_words(1, 60))
    rows = [
        (None, passage),
        (2**62, passage),
        *[(-5, passage)] * 2,
        (-9, None),
        (-8, ""),
    ]
    rows += [(7, f"{other} one"), (7, f"{other} two"), (7, "short"), (None, None)]
    assert to_multiset(find_repeated_passages(documents(spark, rows))) == to_multiset(
        [
            (None, -5, 0, 160, 0, 160, 0),
            (2**62, -5, 0, 160, 0, 160, 0),
            (7, 7, 0, 60, 0, 60, 0),
        ]
    )


def test_self_repeating_passage_is_fully_removed(spark):
    # The repeated-word texts are synthetic.
    texts = [
        text(["la"] * 6, ["pause"], random_words(1, 120), ["la"] * 54),
        text(["start"], ["la"] * 130, ["end"]),
    ]
    cleaned_df = remove_repeated_passages(documents(spark, list(enumerate(texts))))
    assert to_multiset(cleaned_df.select("text", "removed_words")) == to_multiset(
        [(texts[0], 0), ("start end", 130)]
    )


def test_passage_removal_handles_edge_case_rows(spark):
    passage = text(PASSAGE)
    long_text = text(random_words(1, 100_000))
    cases = [
        *(
            (n + 10, edge_case, edge_case, 0)
            for n, edge_case in enumerate(EDGE_CASE_TEXTS)
        ),
        *[(1, passage, passage, 0)] * 2,
        *[(2, f" É 😀\n{passage}\n\nthe end\n", " É 😀\nthe end\n", 160)] * 2,
        (2, "same id, other text", "same id, other text", 0),
        (None, f"{passage} x {passage}", "x ", 320),
        (3, long_text, long_text, 0),
        (4, long_text, "", 100_000),
    ]
    docs_df = with_clashing_columns(documents(spark, [row[:2] for row in cases]))
    cleaned_df = remove_repeated_passages(docs_df)
    assert cleaned_df.columns == [*docs_df.columns, "removed_words"]
    assert to_multiset(
        cleaned_df.select("doc_id", "text", "removed_words", "cut")
    ) == to_multiset(
        (doc_id, expected_text, removed, "extra")
        for doc_id, _, expected_text, removed in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(remove_repeated_passages(documents(spark, []))) == []
