"""Quality filtering using per-document statistics, two hard rules and an isolation forest."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, ceil, col, lit, pmod, struct, xxhash64

from rightsledger.llm.documents import unnest_rows, text_or_empty, working_tables
from rightsledger.llm.isolation_forest import IsolationForest
from rightsledger.llm.text_arrays import (
    WordBatch,
    make_text_udf,
    prepare_tasks,
    splitmix64,
    window_hashes,
)
from rightsledger.operators.keyed import lookup
from rightsledger.runtime import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# Character-count statistics, mapped to the characters that each one counts.
COUNTED_CHARACTERS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": "0123456789",
    "n_stops": ".,;:",
    "n_exclamations": "!?",
}
STATISTICS = (
    "n_words",
    "word_chars",
    *COUNTED_CHARACTERS,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
)
_METRIC_COLUMNS = (*STATISTICS, "base_failed")

# Model features: statistic / (length + smoothing) / scale. The scale is the deviation at which
# heuristic rules typically reject a text, and smoothing stabilizes the ratios of very short texts.
FEATURES = {
    "word_chars": ("n_words", 0, 4),
    "n_symbols": ("n_words", 20, 0.1),
    "n_capitals": ("word_chars", 100, 0.2),
    "n_digits": ("word_chars", 100, 0.2),
    "n_stops": ("n_words", 20, 0.3),
    "n_exclamations": ("n_words", 20, 0.3),
    "n_dup_lines": ("n_lines", 2, 0.3),
    "n_repeat_words": ("n_words", 20, 0.2),
    "n_stutters": ("n_words", 20, 0.1),
}
SCORE_STEPS = 1000


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest and the maximum anomaly score to keep. Without a forest, scores are 0."""

    forest: IsolationForest | None = None
    threshold: float = 1.0

    def judge(self, statistics: pa.Array) -> pa.Array:
        """Return each row's ``anomaly_score`` (null if the base rules failed) and ``kept`` flag."""
        failed = statistics.field("base_failed").to_numpy(zero_copy_only=False)
        scores = (
            self.forest.score(_build_features(statistics))
            if self.forest
            else np.zeros(len(failed))
        )
        columns = [
            pa.array(scores, mask=failed),
            pa.array(~failed & (scores <= self.threshold)),
        ]
        return pa.StructArray.from_arrays(columns, ["anomaly_score", "kept"])


def assess_quality(docs: DataFrame, labels: DataFrame, **fit_params: int) -> DataFrame:
    """Score every row with a model fitted to ``labels``, reading the texts once.

    Returns ``doc_id``, the :func:`rule_statistics`, ``base_failed``, ``anomaly_score`` and
    ``kept``. Null and empty texts have no words and fail the base rules. Each row is scored on its
    own full text, so ids may be null or duplicated, and identical texts get identical results. The
    threshold is inclusive. Extra columns are ignored, and empty input produces an empty result.
    """
    doc_stats = materialize(rule_statistics(docs.select("doc_id", "text")).drop("text"))
    return judge(doc_stats, fit_quality_model(doc_stats, labels, **fit_params))


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, **fit_params: int
) -> DataFrame:
    """Filter to the rows that :func:`assess_quality` keeps. Texts are read twice, not shuffled."""
    model = fit_quality_model(
        rule_statistics(docs.select("doc_id", "text")), labels, **fit_params
    )
    is_kept = make_text_udf(
        lambda texts: model.judge(_compute_statistics(texts)).field("kept"), "boolean"
    )
    return docs.filter(is_kept(text_or_empty()))


def rule_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` of ``text`` and a ``base_failed`` flag for short or repetitive text.

    ``word_chars`` counts the code points in words. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts words covered by
    a 5-gram that repeats within the text, and ``n_stutters`` words equal to the preceding word.
    """
    fields = ", ".join(f"{name} long" for name in STATISTICS)
    stats_udf = make_text_udf(_compute_statistics, f"{fields}, base_failed boolean")
    rows = docs.select(
        struct("*").alias("row"), stats_udf(text_or_empty()).alias("found")
    )
    return unnest_rows(rows, **{name: col("found")[name] for name in _METRIC_COLUMNS})


def fit_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    sample_size: int = 8192,
    trees: int = 64,
    tree_size: int = 256,
    seed: int = 0,
) -> QualityModel:
    """Fit a forest on good documents and choose the threshold that minimizes misclassifications.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). Null labels are ignored, and
    conflicting labels resolve to bad. The forest is trained on at most ``sample_size`` good rows,
    while the threshold is calibrated on all labelled rows that pass the base rules. Unless those
    rows include both classes, only the base rules reject documents.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("good")).dropna()
    )
    passing = doc_stats.filter("NOT base_failed").select("doc_id", *_METRIC_COLUMNS)
    with working_tables(doc_stats.sparkSession) as materialize_temp:
        labelled = materialize_temp(lookup(passing, doc_labels, ["doc_id"], "inner"))
        if not (
            sample := _sample_statistics(labelled.filter("good"), sample_size, seed)
        ):
            return QualityModel()
        features = _build_features(sample.to_struct_array().combine_chunks())
        forest = IsolationForest(features, trees, tree_size, seed)
        score_bin = ceil(col("anomaly_score") * SCORE_STEPS)
        histogram = (
            judge(labelled, QualityModel(forest))
            .groupBy("good", score_bin)
            .count()
            .collect()
        )

    counts = np.zeros((2, SCORE_STEPS + 1), int)
    for is_good, score_bin, count in histogram:
        counts[int(is_good), score_bin] = count
    bad_kept, good_kept = counts.cumsum(axis=1)
    if not bad_kept[-1]:
        return QualityModel(forest)
    errors = bad_kept + good_kept[-1] - good_kept
    best_bins = np.flatnonzero(errors == errors.min())
    return QualityModel(forest, int(best_bins[len(best_bins) // 2]) / SCORE_STEPS)


def judge(doc_stats: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``anomaly_score`` (null if the base rules failed) and ``kept`` to ``doc_stats``."""
    prepare_tasks()

    def score_batch(statistics: pa.Array) -> pa.Array:
        return model.judge(statistics)

    score_udf = arrow_udf(
        score_batch, "anomaly_score double, kept boolean"
    ).asNondeterministic()
    rows = doc_stats.select(
        struct("*").alias("row"), score_udf(struct(*_METRIC_COLUMNS)).alias("found")
    )
    return unnest_rows(
        rows, anomaly_score=col("found.anomaly_score"), kept=col("found.kept")
    )


def _sample_statistics(df: DataFrame, size: int, seed: int) -> pa.Table:
    """Collect statistics for ``size`` random rows, shuffling only about twice that many."""
    sort_key = pmod(xxhash64(lit(seed), "doc_id", *STATISTICS), lit(max(df.count(), 1)))
    sampled = (
        df.filter(sort_key < 2 * size + 100).orderBy(sort_key, *STATISTICS).limit(size)
    )
    return sampled.select(*STATISTICS).toArrow()


def _build_features(statistics: pa.StructArray) -> np.ndarray:
    counts = {name: statistics.field(name).to_numpy() for name in STATISTICS}
    ratios = [
        counts[name] / np.maximum(counts[length_col] + smoothing, 1) / scale
        for name, (length_col, smoothing, scale) in FEATURES.items()
    ]
    return np.stack(ratios, axis=1)


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    words = WordBatch(texts)

    def count_per_text(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))

    word_bytes = np.diff(
        np.append(0, np.cumsum(words.ends - words.starts))[words.first]
    )
    stats = {
        "n_words": words.counts,
        "word_chars": word_bytes
        - count_per_text(words.data >> 6 == 0b10, words.bounds),
    }
    char_classes = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(COUNTED_CHARACTERS.values(), 1):
        char_classes[list(characters.encode())] = class_id
    data = words.data.tobytes()
    char_classes = np.frombuffer(data.translate(char_classes), np.uint8)
    for class_id, name in enumerate(COUNTED_CHARACTERS, 1):
        stats[name] = count_per_text(char_classes == class_id, words.bounds)

    lines_per_text = [
        [line for line in data[start:end].split(b"\n") if line.strip()]
        for start, end in pairwise(words.bounds.tolist())
    ]
    stats["n_lines"] = [len(lines) for lines in lines_per_text]
    stats["n_dup_lines"] = [len(lines) - len(set(lines)) for lines in lines_per_text]

    # Salt with the text index so that hashes match only for equal words in the same text.
    hashes = words.hashes ^ splitmix64(words.text_of.astype(np.uint64))
    stats["n_stutters"] = count_per_text(hashes[:-1] == hashes[1:], words.first)
    stats["n_repeat_words"] = count_per_text(
        _in_repeated_window(words, hashes), words.first
    )
    too_repetitive = 100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * words.counts
    base_failed = pa.array((words.counts < MIN_WORDS) | too_repetitive)
    columns = [pa.array(stats[name], pa.int64()) for name in STATISTICS]
    return pa.StructArray.from_arrays([*columns, base_failed], _METRIC_COLUMNS)


def _in_repeated_window(words: WordBatch, hashes: np.ndarray) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    ngram_hashes = pa.array(window_hashes(hashes, REPEAT_WINDOW)[starts])
    codes = ngram_hashes.dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(codes)[codes] > 1]
    is_covered = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return is_covered
