"""Find and remove passages that are exact or near duplicates of text in an earlier document."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    greatest,
    lit,
    lpad,
    monotonically_increasing_id,
    pmod,
    rpad,
    shiftleft,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from rightsledger.llm.buckets import bucketed
from rightsledger.llm.chaining import (
    Match,
    align,
    find_collinear_chains,
    may_chain,
    append_reversed,
    rank_extensions,
    running_maximum,
    expand_ranges,
)
from rightsledger.llm.documents import (
    KEY,
    nest_rows,
    restore_doc_id,
    texts,
    unnest_rows,
    working_tables,
)
from rightsledger.llm.seed_join import (
    RUN,
    SEED,
    PartitionFilter,
    as_records,
    pack_records,
    find_shared_runs,
    sorted_hashes,
    is_group_start,
    unpack_records,
)
from rightsledger.llm.text_arrays import (
    WordBatch,
    as_bytes,
    as_columns,
    iter_blocks,
    from_bytes,
    map_blocks,
    make_text_udf,
    prepare_tasks,
    splitmix64,
    window_hashes,
)
from rightsledger.operators.keyed import first_per_key, lookup
from rightsledger.runtime import Materializer, materialize

_PASSAGES = "doc long, source long, start int, end int, source_start int, source_end int, edits int"
# Above this many matches, prefilter in several sequential passes to limit disk usage.
_PART_MATCHES, _MOST_PARTS = 1 << 21, 4
# Approximate number of seed pairs a task generates per batch.
_BATCH_PAIRS = 1 << 18
# Matches per prefilter batch, sized so the working arrays fit in the CPU cache.
_BATCH_MATCHES = 1 << 10
_ODD = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PassageSearchConfig:
    """Match thresholds and search limits for repeated passages. All lengths are in words.

    A passage has at least ``min_words`` words and at most ``max_edit_rate`` edits per word. It
    starts and ends with matching words, and at least half of each end extension must match, so
    unrelated text never pads a shorter repeat.

    Seeds are n-grams of ``seed_words`` words: the one with the smallest hash is selected from every
    ``window`` consecutive n-grams. An edit in every fifth word leaves only four consecutive matching
    words, so by default every 4-gram is a seed. Sparser seeds are cheaper, but can miss passages
    without ``seeded`` consecutive matching words.

    ``gap_cost`` is the chaining penalty per word skipped between seeds. A gap or end extension
    allows ``max_gap_edits`` edits, or more if a match would otherwise be in no passage. Ends are
    extended by up to ``reach`` words beyond the outermost seeds.
    """

    min_words: int = 50
    max_edit_rate: float = 0.2
    seed_words: int = 4
    window: int = 1
    gap_cost: float = 0.05
    max_gap_edits: int = 8
    reach: int = 96

    def __post_init__(self):
        if (
            self.seed_words < 1
            or not 1 <= self.window <= 256
            or self.seeded > self.min_words
        ):
            raise ValueError(
                "A window of 1 to 256 seeds must fit into the shortest passage."
            )

    @property
    def seeded(self) -> int:
        """The number of consecutive matching words that guarantees a shared seed."""
        return self.seed_words + self.window - 1

    @property
    def leeway(self) -> int:
        """The edit budget of a gap or of a minimum-length passage, whichever is larger."""
        return max(self.max_gap_edits, int(self.max_edit_rate * self.min_words))

    def accepts(self, passage: Match) -> np.ndarray:
        length = passage.length
        return (length >= self.min_words) & (
            passage.edits <= self.max_edit_rate * length
        )


def find_repeated_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return the passages that each document shares with a document that has a smaller id.

    Every seed is joined to its first occurrence in the corpus, so the number of matches is linear,
    not quadratic, in the number of documents containing a passage. Matches between two documents
    are chained, and every chain is aligned, even a single seed. Because parts of a passage may occur
    earlier than the whole, nearby seeds that point to different locations are then paired, and each
    pair is joined to its own first occurrence. An edited passage is therefore found if its source
    has the first occurrence of one of its seeds or seed pairs. Finally, ranges in which all seeds
    repeat are checked for exact matches. This guarantees coverage of every run of ``min_words``
    words that appears in an earlier document.

    Returns ``doc_id``, ``source_id``, the word ranges ``start:end`` and
    ``source_start:source_end``, and the ``edits`` between them. Passages can overlap. Repeats
    within a document are ignored, and rows with the same id and text count as one document. Null
    and short texts have no passages. See :mod:`documents` for how null ids, extra columns and empty
    tables are handled.
    """
    return _find_passages(docs, search).select(
        restore_doc_id("id").alias("doc_id"),
        restore_doc_id("source_id").alias("source_id"),
        *Match._fields,
    )


def remove_repeated_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove repeated passages and their trailing whitespace from ``text``.

    Returns every row, with its ``removed_words`` count and the ``passages`` found by
    :func:`find_repeated_passages`. Texts without passages, including nulls, are unchanged.
    Duplicate rows get the same result.
    """
    passage = struct(*Match._fields, restore_doc_id("source_id").alias("source_id"))
    passages_by_doc = (
        _find_passages(docs, search)
        .groupBy(*KEY)
        .agg(collect_set(passage).alias("passages"))
    )
    joined = lookup(nest_rows(docs), passages_by_doc, KEY)
    has_passages = col("passages").isNotNull()
    passages = coalesce(sort_array("passages"), array())

    prepare_tasks()
    remove_ranges_udf = arrow_udf(
        _remove_word_ranges, "text string, removed_words long"
    )
    input_text = when(has_passages, col("row.text")).otherwise("")
    return unnest_rows(
        joined.withColumn(
            "cut", remove_ranges_udf(input_text, passages["start"], passages["end"])
        ),
        text=when(has_passages, col("cut.text")).otherwise(col("row.text")),
        removed_words=col("cut.removed_words"),
        passages=passages,
    )


def _find_passages(docs: DataFrame, search: PassageSearchConfig) -> DataFrame:
    with (
        working_tables(docs.sparkSession) as keep,
        bucketed(_encode_documents(docs, search, keep), "doc") as encoded,
    ):
        words = encoded.select("doc", "data")
        width = search.seed_words
        num_seeds = _sum_column(encoded, F.length("sketch")) * 2 // (search.window + 1)
        runs = find_shared_runs(
            words, partial(_winnow_seeds, search=search), num_seeds, width, keep
        )
        passages = _chains_to_passages(
            _build_chains(runs, search), encoded, search, keep
        )
        pair_seed_count = map_blocks(
            runs, partial(_count_pair_seeds, search=search), "seeds long", by="data"
        )
        pair_seed_count = _sum_column(pair_seed_count, col("seeds"))
        pair_runs = find_shared_runs(
            runs,
            partial(_build_pair_seeds, search=search),
            pair_seed_count,
            width,
            keep,
        )
        pair_passages = _chains_to_passages(
            _build_chains(pair_runs, search), encoded, search, keep
        )
        passages = passages.unionByName(
            keep(_filter_uncovered_ranges(pair_passages, passages))
        )
        passages = passages.unionByName(
            _filter_uncovered_ranges(
                _find_exact_repeats(encoded, runs, passages, search, keep), passages
            )
        )

        passages = lookup(
            passages.distinct(), encoded.select("doc", *KEY), ["doc"], "inner"
        )
        sources = encoded.selectExpr("doc AS source", "id AS source_id")
        return materialize(
            lookup(passages, sources, ["source"], "inner").drop("doc", "source")
        )


def _sum_column(rows: DataFrame, column: Column) -> int:
    return rows.agg(F.sum(column)).first()[0] or 0


def _encode_documents(
    docs: DataFrame, search: PassageSearchConfig, keep: Materializer
) -> DataFrame:
    """Encode documents with at least ``min_words`` words and assign ``doc`` ids in key order.

    ``data`` stores four hash bytes per word and ``sketch`` stores one, so Spark can slice any word
    range. Sketches never contain zero, which is reserved for padding. Rows are partitioned by ``doc``.
    """

    def hash_words(texts: pa.Array) -> pa.Array:
        words = WordBatch(texts)
        return from_bytes(words.hashes.astype("<u4"), 4 * words.first)

    def build_sketches(word_hashes: pa.Array) -> pa.Array:
        data, offsets = as_bytes(word_hashes)
        return from_bytes(np.maximum(data[::4], 1), offsets // 4)

    keys = (
        texts(docs)
        .select(*KEY)
        .distinct()
        .repartitionByRange(*KEY)
        .sortWithinPartitions(*KEY)
    )
    doc_ids = keep(keys.withColumn("doc", monotonically_increasing_id()))
    encoded = texts(docs).select(
        *KEY, make_text_udf(hash_words, "binary")("text").alias("data")
    )
    return (
        first_per_key(
            encoded.filter(F.length("data") >= 4 * search.min_words), KEY, "id"
        )
        .join(doc_ids, KEY)
        .repartition("doc")
        .withColumn("sketch", make_text_udf(build_sketches, "binary")("data"))
    )


def _winnow_seeds(
    block: pa.RecordBatch, in_part: PartitionFilter, search: PassageSearchConfig
) -> list[np.ndarray]:
    """Select seeds and their ``start`` offsets by winnowing (Schleimer, Wilkerson and Aiken, 2003)."""
    data, offsets = as_bytes(block["data"])
    word_hashes = data.view("<u4")
    doc_offsets = offsets // 4
    width = search.seed_words
    is_seed = np.ones(len(word_hashes), bool)
    is_seed[doc_offsets[1:, None] - np.arange(1, search.seeded)] = False
    if search.window > 1:
        positions = np.arange(len(word_hashes), dtype=np.int32) - np.repeat(
            doc_offsets[:-1], np.diff(doc_offsets)
        )
        hashes = window_hashes(word_hashes, width)
        seeds = np.flatnonzero(is_seed)
        # The low byte locates the minimum in a window and breaks ties, so runs of equal hashes yield fewer seeds.
        ranks = (
            hashes.view(np.int64) >> 8 << 8 | positions[: len(hashes)] % search.window
        )
        min_ranks = ranks.copy()
        for step in range(1, min(search.window, len(ranks))):
            np.minimum(min_ranks[:-step], ranks[step:], out=min_ranks[:-step])
        is_seed[:] = False
        is_seed[
            seeds + ((min_ranks[seeds] & 255) - positions[seeds]) % search.window
        ] = True
    num_ngrams = len(word_hashes) - width + 1
    seeds = np.flatnonzero(
        is_seed[:num_ngrams]
        & in_part(word_hashes[:num_ngrams] + word_hashes[width - 1 :])
    )
    return [_build_seed_records(block, seeds, width)]


def _build_seed_records(
    block: pa.RecordBatch, starts: np.ndarray, width: int
) -> np.ndarray:
    """Build a ``SEED`` record for the ``width`` words at each of the sorted block offsets ``starts``."""
    data, offsets = as_bytes(block["data"])
    word_hashes = data.view("<u4")
    doc_offsets = offsets // 4
    hashes = np.zeros(len(starts), np.uint64)
    for step in range(width):
        hashes *= _ODD
        hashes += word_hashes[step:].take(starts)
    counts = np.diff(starts.searchsorted(doc_offsets))
    doc = np.repeat(block["doc"].to_numpy(), counts)
    return as_records(
        SEED, splitmix64(hashes), starts - np.repeat(doc_offsets[:-1], counts), doc
    )


def _build_pair_seeds(
    block: pa.RecordBatch, in_part: PartitionFilter, search: PassageSearchConfig
) -> Iterator[np.ndarray]:
    """Generate two seeds for each landmark pair.

    One hash includes the distance between the landmarks, which makes chance matches rare. The other
    omits it to tolerate insertions and deletions between them.
    """
    for runs in block["data"]:
        for landmarks, left, right in _iter_landmark_pairs(runs, in_part, search):
            left, right = landmarks.take(left), landmarks.take(right)
            pair_hashes = splitmix64(splitmix64(left["seed"]) + right["seed"])
            distance_hashes = splitmix64(
                pair_hashes + (right["start"] - left["start"]).astype(np.uint64)
            )
            locations = (np.tile(left[name], 2) for name in ("start", "doc"))
            yield as_records(SEED, np.append(pair_hashes, distance_hashes), *locations)


def _count_pair_seeds(block: pa.RecordBatch, search: PassageSearchConfig) -> list:
    accept_all = partial(np.ones_like, dtype=bool)
    batches = (
        batch
        for runs in block["data"]
        for batch in _iter_landmark_pairs(runs, accept_all, search)
    )
    return [[2 * len(left) for _, left, _ in batches]]


def _iter_landmark_pairs(
    data: pa.Scalar, in_part: PartitionFilter, search: PassageSearchConfig
) -> Iterator[tuple]:
    """Pair landmarks within ``min_words`` of each other, unless they already align in one source.

    A run's landmarks are its first and last seeds, plus seeds at fixed intervals in its source, so
    every document containing the run picks the same ones. For each batch of pairs, yields the
    landmarks as ``SEED`` records and the left and right indices into them.
    """
    runs = np.frombuffer(data.as_buffer(), RUN)
    width = search.seed_words
    counts = runs["end"] - runs["start"] - width + 1
    run_ids = np.repeat(np.arange(len(runs)), counts)
    start = _concat_ranges(runs["start"], counts)
    is_first = is_group_start(run_ids)
    is_landmark = (
        is_first
        | np.roll(is_first, -1)
        | ((start + runs["shift"][run_ids]) % width == 0)
    )
    landmarks, start = runs.take(run_ids[is_landmark]), start[is_landmark]

    doc_base = np.cumsum(is_group_start(landmarks["doc"])) << 32
    order = np.argsort(doc_base + start, kind="stable")
    doc, source, shift, end = (
        landmarks[name][order] for name in ("doc", "source", "shift", "end")
    )
    start = start[order]
    positions = doc_base + start
    hashes = splitmix64(
        splitmix64(source.astype(np.uint64)) + (start + shift).astype(np.uint64)
    )

    # Skip pairs within a single run, since its source already contains both landmarks.
    run_end = np.maximum.accumulate(doc_base + end)[
        positions.searchsorted(positions, "right") - 1
    ]
    first_candidate = positions.searchsorted(run_end - width, "right")
    counts = np.maximum(
        positions.searchsorted(positions + search.min_words) - first_candidate, 0
    )
    counts *= in_part(hashes)
    ordered_hashes, hash_order = sorted_hashes(hashes)
    prev_occurrence = np.empty_like(hash_order)
    prev_occurrence[hash_order] = np.where(
        is_group_start(ordered_hashes), -1, np.roll(hash_order, 1)
    )
    landmarks = as_records(SEED, hashes, start, doc)
    is_batch_start = is_group_start(np.cumsum(counts) // _BATCH_PAIRS)
    for batch in np.split(
        np.arange(len(positions)), np.flatnonzero(is_batch_start)[1:]
    ):
        left = np.repeat(batch, counts[batch])
        right = _concat_ranges(first_candidate[batch], counts[batch])
        first_occurrences = np.flatnonzero(
            prev_occurrence[right] < first_candidate[left]
        )
        left = left[first_occurrences]
        right = right[first_occurrences]
        shift_diff = abs(shift[left] - shift[right])
        is_unaligned = (source[left] != source[right]) | (shift_diff > search.leeway)
        yield landmarks, left[is_unaligned], right[is_unaligned]


def _filter_uncovered_ranges(ranges: DataFrame, passages: DataFrame) -> DataFrame:
    """Return the ``start:end`` ranges not contained in any passage of the same document."""
    covered_ranges = passages.selectExpr(
        "doc", "start AS covered_from", "end AS covered_to"
    )
    is_covered = "covered_from <= start AND end <= covered_to"
    return lookup(ranges, covered_ranges, ["doc"], "left_anti", condition=is_covered)


def _runs_to_passage_arrays(runs: np.ndarray) -> list[np.ndarray]:
    doc, source, start, end = (runs[name] for name in ("doc", "source", "start", "end"))
    return [
        doc,
        source,
        start,
        end,
        start + runs["shift"],
        end + runs["shift"],
        np.zeros_like(end),
    ]


def _runs_to_passages(runs: DataFrame) -> DataFrame:
    return map_blocks(
        runs,
        lambda block: _runs_to_passage_arrays(unpack_records(block["data"], RUN)),
        _PASSAGES,
        by="data",
    )


def _chains_to_passages(
    chains: DataFrame,
    encoded: DataFrame,
    search: PassageSearchConfig,
    keep: Materializer,
) -> DataFrame:
    """Align chains into passages. Short single matches are mostly common phrases, so prefilter them."""
    chains = keep(chains)
    is_short_match = col("chain").isNull() & (
        col("end") - col("start") < search.min_words
    )
    short_matches = chains.filter(is_short_match)
    candidates = [chains.filter(~is_short_match)]
    num_partitions = min(short_matches.count() // _PART_MATCHES + 1, _MOST_PARTS)
    for partition in range(num_partitions):
        matches = short_matches.filter(
            pmod(xxhash64("source"), lit(num_partitions)) == partition
        )
        sources = encoded.filter(
            pmod(xxhash64("doc"), lit(num_partitions)) == partition
        )
        candidates.append(keep(_prefilter_matches(matches, encoded, sources, search)))
    candidates = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), candidates
    )
    return keep(_align_chains(candidates, encoded, search, keep))


def _build_chains(runs: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return one row per chain with the ranges it spans. ``chain`` is null for a single match."""
    chain_type = pa.list_(pa.list_(pa.int32()))

    def build_block_chains(block: pa.RecordBatch) -> list:
        runs = unpack_records(block["data"], RUN)
        runs = runs.compress(runs["doc"] != runs["source"])
        is_first = is_group_start(runs["doc"], runs["source"])
        runs = runs.take(
            np.argsort(np.cumsum(is_first) << 32 | runs["start"], kind="stable")
        )
        is_chainable = may_chain(
            np.stack(_runs_to_passage_arrays(runs)[2:]), is_first, search.gap_cost
        )
        singletons, runs = runs.compress(~is_chainable), runs.compress(is_chainable)
        group_starts = np.flatnonzero(
            is_group_start(runs["doc"], runs["source"])
        ).tolist()
        ranges = np.column_stack(_runs_to_passage_arrays(runs)[2:])
        chain_rows = []
        pairs = runs[["doc", "source"]][group_starts].tolist()
        for pair, (start, end) in zip(pairs, pairwise([*group_starts, len(runs)])):
            matches = sorted(map(Match._make, ranges[start:end].tolist()))
            for chain in find_collinear_chains(matches, search.gap_cost):
                span = (
                    chain[0].start,
                    chain[-1].end,
                    chain[0].source_start,
                    chain[-1].source_end,
                )
                chain_rows.append((*pair, *span, 0, chain if len(chain) > 1 else None))
        singletons = [
            *map(pa.array, _runs_to_passage_arrays(singletons)),
            pa.nulls(len(singletons), chain_type),
        ]
        chain_columns = as_columns(chain_rows, len(singletons))
        return [
            pa.concat_arrays([a, pa.array(b, a.type)])
            for a, b in zip(singletons, chain_columns)
        ]

    return map_blocks(
        runs, build_block_chains, f"{_PASSAGES}, chain array<array<int>>", by="data"
    )


def _join_word_slices(
    matches: DataFrame, words: DataFrame, sources: DataFrame, piece
) -> DataFrame:
    """Add the slice ``piece(start, end)`` of ``words`` as ``own`` and of ``sources`` as ``other``.

    A document's match count is bounded by its length, so matches are shuffled to its bucket and
    ``words`` needs no shuffle. One source can match the whole corpus, so ``sources`` is shuffled to
    let Spark split the skewed join.
    """
    doc_slice, source_slice = (
        piece(col(f"{prefix}start"), col(f"{prefix}end")) for prefix in ("", "source_")
    )
    matches = lookup(matches, sources.toDF("source", "words"), ["source"], "inner")
    matches = matches.withColumn("other", source_slice).drop("words")
    return (
        matches.join(words.toDF("doc", "words"), "doc")
        .withColumn("own", doc_slice)
        .drop("words")
    )


def _prefilter_matches(
    matches: DataFrame,
    encoded: DataFrame,
    sources: DataFrame,
    search: PassageSearchConfig,
) -> DataFrame:
    """Drop matches whose surrounding context differs too much to form a passage.

    A word costs at least one edit if it does not occur within ``leeway`` positions in the other text.
    """
    reach = search.reach

    def extract_context(start: Column, end: Column) -> Column:
        context_start = greatest(start - reach, lit(0))
        before = substring("words", context_start + 1, start - context_start)
        after = substring("words", end + 1, reach)
        return concat(lpad(before, reach, lit(b"\0")), rpad(after, reach, lit(b"\0")))

    def compute_min_edits(
        doc_context: np.ndarray, source_context: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on edits for each extension length, computed from each text."""
        is_unmatched = np.stack([doc_context != source_context] * 2)
        for shift in range(1, search.leeway + 1):
            for doc_slice, source_slice in permutations(
                [slice(shift, None), slice(-shift)]
            ):
                differs = doc_context[doc_slice] != source_context[source_slice]
                is_unmatched[0, doc_slice] &= differs
                is_unmatched[1, source_slice] &= differs
        edits = np.zeros(
            (reach + 1, 2, doc_context.shape[1]), np.min_scalar_type(reach)
        )
        edits[1:, 0], edits[1:, 1] = is_unmatched[0] | (doc_context == 0), is_unmatched[
            1
        ] | (source_context == 0)
        for previous, current in pairwise(edits):
            current += previous
        return edits.swapaxes(0, 1)

    def compute_edit_budget(
        doc_context: np.ndarray, source_context: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the remaining edit budget for each extension length."""
        edits, source_edits = compute_min_edits(
            np.ascontiguousarray(doc_context), np.ascontiguousarray(source_context)
        )
        sizes = np.arange(reach + 1, dtype=np.float32)[:, None]
        budget = search.max_edit_rate * sizes - np.maximum(edits, source_edits)
        budget[edits > (sizes // 2).astype(edits.dtype)] = -np.inf
        return budget

    def is_candidate(block: pa.RecordBatch) -> np.ndarray:
        doc_context, source_context = (
            unpack_records(block[name], "u1").reshape(len(block), -1).T
            for name in ("own", "other")
        )
        left_budget = compute_edit_budget(
            doc_context[:reach][::-1], source_context[:reach][::-1]
        )
        right_budget = running_maximum(
            compute_edit_budget(doc_context[reach:], source_context[reach:])[::-1]
        )[::-1]
        left_size, row_ids = np.divmod(
            np.flatnonzero(left_budget > -np.inf), len(block)
        )
        length = (block["end"].to_numpy() - block["start"].to_numpy())[row_ids]
        min_right_size = np.clip(search.min_words - length - left_size, 0, reach)
        budget = (
            left_budget[left_size, row_ids]
            + search.max_edit_rate * length
            + right_budget[min_right_size, row_ids]
        )
        return np.bincount(row_ids[budget > -1e-3], minlength=len(block)) > 0

    def filter_block(block: pa.RecordBatch) -> list:
        starts = range(0, len(block), _BATCH_MATCHES)
        mask = np.concatenate(
            [is_candidate(block.slice(start, _BATCH_MATCHES)) for start in starts]
        )
        return block.drop_columns(["own", "other"]).filter(mask).columns

    sketch_columns = ["doc", "sketch"]
    joined = _join_word_slices(
        matches,
        encoded.select(sketch_columns),
        sources.select(sketch_columns),
        extract_context,
    )
    joined = joined.select("doc", "source", *Match._fields, "own", "other")
    return map_blocks(joined, filter_block, _PASSAGES, by="own")


def _align_chains(
    chains: DataFrame,
    encoded: DataFrame,
    search: PassageSearchConfig,
    keep: Materializer,
) -> DataFrame:
    """Fetch the words around the chains from both documents, and align them."""

    def slice_with_context(start: Column, end: Column) -> Column:
        start = greatest(start - search.reach, lit(0))
        return substring("words", 4 * start + 1, 4 * (end + search.reach - start))

    pairs = chains.groupBy("doc", "source").agg(
        collect_list(coalesce("chain", array(array(*Match._fields)))).alias("chains"),
        *(F.min(name).alias(name) for name in ("start", "source_start")),
        *(F.max(name).alias(name) for name in ("end", "source_end")),
    )
    pairs = keep(pairs)
    words = encoded.select("doc", "data")
    sources = words.join(
        pairs.selectExpr("source AS doc").distinct(), "doc", "left_semi"
    )
    pairs = _join_word_slices(pairs, words, sources, slice_with_context)
    pairs = pairs.select("doc", "source", "chains", "own", "other")
    return map_blocks(pairs, partial(_align_block, search=search), _PASSAGES, by="own")


def _align_block(block: pa.RecordBatch, search: PassageSearchConfig) -> list:
    """Align each document pair's chains, longest first, dropping passages contained in earlier ones."""
    (doc_data, doc_offsets), (source_data, source_offsets) = as_bytes(
        block["own"]
    ), as_bytes(block["other"])
    words = append_reversed(np.concatenate([doc_data, source_data]).view("<u4"))
    doc_offsets = doc_offsets // 4
    source_offsets = source_offsets // 4 + len(doc_data) // 4
    text_bounds = np.stack(
        [doc_offsets[:-1], doc_offsets[1:], source_offsets[:-1], source_offsets[1:]]
    )

    chains = block["chains"].flatten()
    row_ids = block["chains"].value_parent_indices().to_numpy()
    chain_ids = chains.value_parent_indices().to_numpy()
    matches = chains.flatten().flatten().to_numpy().reshape(-1, 5).T
    min_starts = np.minimum.reduceat(
        matches[:4:2], np.flatnonzero(is_group_start(row_ids[chain_ids])), 1
    )
    base_offsets = np.zeros((5, len(block)), np.int32)
    base_offsets[:4] = np.repeat(
        text_bounds[::2] - np.maximum(min_starts - search.reach, 0), 2, axis=0
    )
    matches = matches + base_offsets[:, row_ids[chain_ids]]
    is_first = is_group_start(chain_ids)
    first_matches = matches[:, is_first]
    last_matches = matches[:, np.roll(is_first, -1)]
    spans = np.stack(
        [first_matches[0], last_matches[1], first_matches[2], last_matches[3]]
    )
    bounds = expand_ranges(spans, search.reach, text_bounds[:, row_ids])

    passages, chain_ids = _extract_passages(words, matches, chain_ids, bounds, search)
    order = np.lexsort(
        [*first_matches[2::-1, chain_ids], (spans[0] - spans[1])[chain_ids]]
    )
    selected = []
    covered_to = np.zeros(len(doc_data) // 4, np.int32)
    for index, start, end in zip(order.tolist(), *passages[:2, order].tolist()):
        if covered_to[start] < end:
            selected.append(index)
            covered_slice = covered_to[start:end]
            np.maximum(covered_slice, end, out=covered_slice)
    row_ids = row_ids[chain_ids[selected]]
    return [
        block["doc"].take(row_ids),
        block["source"].take(row_ids),
        *passages[:, selected] - base_offsets[:, row_ids],
    ]


def _extract_passages(
    words: np.ndarray,
    matches: np.ndarray,
    chain_ids: np.ndarray,
    bounds: np.ndarray,
    search: PassageSearchConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Align the chains. If one is too short or has too many edits, try extending each of its matches."""
    passages, passage_chain_ids = align(
        words, matches, chain_ids, bounds, search.max_gap_edits
    )
    is_accepted = search.accepts(Match(*passages))
    passages = passages[:, is_accepted]
    passage_chain_ids = passage_chain_ids[is_accepted]

    starts, ends = passage_chain_ids << 32 | passages[:2]
    order = np.argsort(starts)
    covered_to = np.maximum.accumulate(np.append(0, ends[order]))
    covered_to = covered_to[
        starts[order].searchsorted(chain_ids << 32 | matches[0], "right")
    ]
    is_uncovered = covered_to < chain_ids << 32 | matches[1]
    matches = matches.compress(is_uncovered, 1)
    chain_ids = chain_ids[is_uncovered]

    matched_words = np.minimum(
        np.bincount(chain_ids, Match(*matches).length), 2 * search.min_words
    )[chain_ids]
    rate = min(search.max_edit_rate, 0.5)
    gap_limits = np.maximum(
        search.leeway, np.round(matched_words * rate / (1 - rate)).astype(int)
    )
    bounds = expand_ranges(matches, search.reach, bounds[:, chain_ids])
    extensions = defaultdict(list)
    for candidates, match_ids in rank_extensions(
        words, matches, bounds, gap_limits, search.accepts
    ):
        is_best = is_group_start(match_ids)
        best = candidates[:, is_best].T.tolist()
        match_ids = match_ids[is_best]
        for extension, chain_id, start, end in zip(
            best, chain_ids[match_ids].tolist(), *matches[:2, match_ids].tolist()
        ):
            if not any(
                other[0] <= start and end <= other[1]
                for other in reversed(extensions[chain_id])
            ):
                extensions[chain_id].append([*extension, chain_id])
    extensions = (
        np.array(
            [extension for group in extensions.values() for extension in group],
            np.int32,
        )
        .reshape(-1, 6)
        .T
    )
    return np.hstack([passages, extensions[:5]]), np.append(
        passage_chain_ids, extensions[5]
    )


def _find_exact_repeats(
    encoded: DataFrame,
    runs: DataFrame,
    known_passages: DataFrame,
    search: PassageSearchConfig,
    keep: Materializer,
) -> DataFrame:
    """Find exact repeats that form no chain because their seeds point to different documents.

    A run of ``min_words`` words can only repeat if each of its windows has a shared seed. Each such
    run is matched as a single n-gram, except within passages already known to be exact repeats.
    """
    merge_ranges = partial(_merge_shared_ranges, width=search.seed_words)
    shared_ranges = map_blocks(
        runs, merge_ranges, "doc long, start int, end int", by="data"
    )
    packed_ranges = collect_set(shiftleft(col("end").cast("long"), 32) + col("start"))
    shared_ranges = shared_ranges.groupBy("doc").agg(packed_ranges.alias("shared"))
    exact_ranges = (
        known_passages.filter("edits = 0")
        .groupBy("doc")
        .agg(packed_ranges.alias("exact"))
    )
    joined = (
        encoded.select("doc", "data")
        .join(shared_ranges, "doc")
        .join(exact_ranges, "doc", "left")
    )
    windows_per_run = search.min_words - search.seeded + 1

    def build_exact_seeds(block: pa.RecordBatch) -> list:
        doc_offsets = as_bytes(block["data"])[1] // 4

        def get_start_ranges(
            ranges: pa.Array, width: int
        ) -> tuple[np.ndarray, np.ndarray]:
            """Return the ranges of block offsets at which ``width`` words fit inside one of ``ranges``."""
            starts, ends = ranges.flatten().to_numpy().view("<i4").reshape(-1, 2).T
            offsets = np.repeat(
                doc_offsets[:-1], ranges.value_lengths().fill_null(0).to_numpy()
            )
            return offsets + starts, offsets + ends - width + 1

        starts, ends = get_start_ranges(block["shared"], search.seed_words)
        starts, ends = _merge_intervals(np.maximum(starts - search.window + 1, 0), ends)
        starts = _concat_ranges(
            starts, np.maximum(ends - starts - windows_per_run + 1, 0)
        )
        known_starts, known_ends = _merge_intervals(
            *get_start_ranges(block["exact"], search.min_words)
        )
        is_uncovered = known_starts.searchsorted(
            starts, "right"
        ) == known_ends.searchsorted(starts, "right")
        starts = starts[is_uncovered]
        starts = starts[
            starts + search.min_words
            <= doc_offsets[doc_offsets.searchsorted(starts, "right")]
        ]
        return [pack_records(_build_seed_records(block, starts, search.min_words))]

    def read_seeds(block: pa.RecordBatch, in_part: PartitionFilter) -> list[np.ndarray]:
        seeds = unpack_records(block["data"], SEED)
        return [seeds.compress(in_part(seeds["seed"]))]

    seeds = keep(map_blocks(joined, build_exact_seeds, "data binary", by="data"))
    num_seeds = _sum_column(seeds, F.length("data")) // SEED.itemsize
    exact_runs = find_shared_runs(seeds, read_seeds, num_seeds, search.min_words, keep)
    return _runs_to_passages(exact_runs).filter("doc != source")


def _merge_shared_ranges(block: pa.RecordBatch, width: int) -> list:
    """Merge the document and source ranges of all runs where their ``width``-word seeds are contiguous."""
    doc, source, *ranges, _ = _runs_to_passage_arrays(
        unpack_records(block["data"], RUN)
    )
    docs = pa.array(np.append(doc, source)).dictionary_encode()
    doc_base = docs.indices.to_numpy().astype(np.int64) << 32
    starts = doc_base + np.append(*ranges[::2])
    ends = doc_base + np.append(*ranges[1::2])
    starts, ends = _merge_intervals(starts, ends - width + 1)
    return [
        docs.dictionary.take(starts >> 32),
        starts & 0xFFFFFFFF,
        ends + width - 1 & 0xFFFFFFFF,
    ]


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping intervals and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_first = np.ones(len(starts), bool)
    is_first[1:] = starts[1:] > ends[:-1]
    return starts[is_first], ends[np.roll(is_first, -1)]


def _concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    return np.arange(counts.sum()) + np.repeat(
        starts - np.cumsum(counts) + counts, counts
    )


def _remove_word_ranges(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Remove word ranges from each text. Ranges must be sorted by start and may overlap."""
    cleaned_texts, removed_counts = [], []
    for block in iter_blocks(texts):
        words = WordBatch(texts[block])
        for row, ranges in enumerate(
            map(zip, starts[block].to_pylist(), ends[block].to_pylist())
        ):
            cursor, text_end = words.bounds[row : row + 2]
            offsets = np.append(
                words.starts[words.first[row] : words.first[row + 1]], text_end
            )
            segments, prev_end, num_removed = [], 0, 0
            for start, end in ranges:
                if end > prev_end:
                    segments.append(words.data[cursor : offsets[start]])
                    num_removed += end - max(start, prev_end)
                    cursor, prev_end = offsets[end], end
            cleaned_texts.append(b"".join([*segments, words.data[cursor:text_end]]))
            removed_counts.append(num_removed)
    columns = [
        pa.array(cleaned_texts, pa.string()),
        pa.array(removed_counts, pa.int64()),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "removed_words"])
