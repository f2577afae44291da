"""Seed-and-extend text alignment: merge shared seeds, chain them and align them into passages.

Alignment is vectorized over many text pairs. Their words are encoded in a single integer array.
Matches and ranges in that array are stored as 2D arrays, with one row per :class:`Match` field and
one column per match.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Edit penalty when extending a passage: each edit must gain more than this many words.
_EDIT_PRICE = 3
# Batch sizes: ranges aligned at once, and (approximately) candidate extensions ranked at once.
_BATCH_RANGES, _BATCH_OPTIONS = 1 << 11, 1 << 16
# Number of words compared per step when scanning a run of matching words.
_STRIDE = 32


class Match(NamedTuple):
    """An alignment of words ``start:end`` to ``source_start:source_end`` with ``edits`` edits."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int = 0

    @property
    def length(self) -> int:
        return np.minimum(self.end - self.start, self.source_end - self.source_start)


class PrefixMaxTree:
    """A 1-indexed Fenwick tree for prefix maximum queries."""

    def __init__(self, size: int, identity):
        self.tree = [identity] * (size + 1)

    def offer(self, index: int, value) -> None:
        while index < len(self.tree):
            self.tree[index] = max(self.tree[index], value)
            index += index & -index

    def up_to(self, index: int):
        best = self.tree[0]
        while index:
            best = max(best, self.tree[index])
            index &= index - 1
        return best


def merge_seeds(seeds: Iterable[tuple[int, int]], width: int) -> list[Match]:
    """Merge overlapping or adjacent (start, source start) seeds on each diagonal into matches."""
    matches: list[Match] = []
    for diagonal, start in sorted((source - start, start) for start, source in seeds):
        end = start + width
        last = matches[-1] if matches else None
        if last and last.source_end - last.end == diagonal and start <= last.end:
            start = matches.pop().start
        matches.append(Match(start, end, start + diagonal, end + diagonal))
    return sorted(matches)


def find_collinear_chains(
    matches: Sequence[Match], gap_cost: float
) -> Iterator[list[Match]]:
    """Partition sorted matches into collinear chains, yielding the highest-scoring chain first.

    A chain's score is its matched word count minus ``gap_cost`` per word skipped in either text.
    The gap cost separates into one term per match, so the best predecessor is a prefix maximum over
    the source positions of the matches that have already ended. Scoring takes O(n log n) overall.
    """
    source_ends = sorted({match.source_end for match in matches})
    tree = PrefixMaxTree(len(source_ends), (float("-inf"), -1))
    pending = sorted(range(len(matches)), key=lambda index: -matches[index].end)
    scores, predecessors = [], []
    for match in matches:
        while matches[pending[-1]].end <= match.start:
            ended = matches[index := pending.pop()]
            adjusted_score = scores[index] + gap_cost * (ended.end + ended.source_end)
            tree.offer(
                bisect_right(source_ends, ended.source_end), (adjusted_score, index)
            )
        adjusted_score, index = tree.up_to(
            bisect_right(source_ends, match.source_start)
        )
        prefix_score = adjusted_score - gap_cost * (match.start + match.source_start)
        scores.append(match.end - match.start + max(prefix_score, 0))
        predecessors.append(index if prefix_score > 0 else -1)

    visited = {-1}
    for index in sorted(range(len(matches)), key=lambda index: -scores[index]):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def may_chain(matches: np.ndarray, is_first: np.ndarray, gap_cost: float) -> np.ndarray:
    """Return a mask that is False only for matches :func:`find_collinear_chains` cannot chain.

    Matches are sorted within each text pair, and ``is_first`` marks where each pair begins. A match
    can have a predecessor only if an earlier match ends before it in the source, and the total
    length of all earlier matches would cover the gap cost.
    """
    start, end, source_start, source_end = matches[:4].astype(np.int64)
    offsets = np.cumsum(is_first) << 34

    def exclusive_cummax(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return (
            np.maximum.accumulate(np.append(-1 << 62, offsets + values))[:-1] - offsets
        )

    matched = np.cumsum(end - start) - (end - start)
    matched -= np.maximum.accumulate(matched * is_first)
    skipped = start + source_start - exclusive_cummax(end + source_end, offsets)
    may_follow = (-exclusive_cummax(-source_end, offsets) <= source_start) & ~is_first
    may_follow &= gap_cost * skipped < matched + 1
    next_starts = np.where(may_follow, source_start, -1)
    return may_follow | (
        source_end <= exclusive_cummax(next_starts[::-1], -offsets[::-1])[::-1]
    )


def append_reversed(codes: np.ndarray) -> np.ndarray:
    """Append the reversed codes and padding, so the words before a match can be read forwards."""
    return np.concatenate([codes, codes[::-1], np.zeros(_STRIDE, codes.dtype)])


def expand_ranges(matches: np.ndarray, margin: int, bounds: np.ndarray) -> np.ndarray:
    """Expand each match's ranges by ``margin`` words at both ends, clipped to ``bounds``."""
    expanded = matches[:4] + np.array([[-margin], [margin]] * 2)
    return expanded.clip(bounds[[0, 0, 2, 2]], bounds[[1, 1, 3, 3]])


def align(
    words: np.ndarray,
    matches: np.ndarray,
    chain_id: np.ndarray,
    bounds: np.ndarray,
    max_edits: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Align each chain's gaps, split it at gaps that exceed ``max_edits``, and extend the ends.

    ``words`` comes from :func:`append_reversed`. ``chain_id`` gives each match's chain, whose
    passages stay within that chain's ``bounds``. Returns the passages and their chain ids.
    """
    successors = np.flatnonzero(chain_id[1:] == chain_id[:-1]) + 1
    left = matches[:, successors - 1]
    right = matches[:, successors]
    gaps = np.stack([left[1], right[0], left[3], right[2]])
    edits = np.full(len(chain_id), -1)
    edits[successors] = _edit_distances(words, gaps, max_edits)
    first_idx = np.flatnonzero(edits < 0)
    passages = matches[:, first_idx]
    chain_id = chain_id[first_idx]
    passages[1:4:2] = matches[1:4:2, np.roll(edits < 0, -1)]
    passages[4] = np.add.reduceat(np.maximum(edits, 0), first_idx)
    exts = _best_prefixes(
        words, _flanking_ranges(words, passages, bounds[:, chain_id]), max_edits
    )
    return _apply_extensions(passages, *np.hsplit(exts, 2)), chain_id


def rank_extensions(
    words: np.ndarray,
    matches: np.ndarray,
    bounds: np.ndarray,
    max_gaps: np.ndarray,
    predicate: Callable[[Match], np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rank each match's extensions that fit its ``bounds`` and satisfy ``predicate``, best first.

    Yields batches of extended matches and their match indices. A match never spans two batches.
    """
    for batch in _batch_indices(matches.shape[1], _BATCH_RANGES):
        anchors = matches.take(batch, 1)
        gaps = np.tile(max_gaps[batch], 2)
        exts, counts = _candidate_extensions(
            words, _flanking_ranges(words, anchors, bounds.take(batch, 1)), gaps
        )
        for match_idx, left, right in _iter_extension_pairs(counts):
            extended = _apply_extensions(
                anchors.take(match_idx, 1), exts.take(left, 1), exts.take(right, 1)
            )
            is_accepted = predicate(Match(*extended))
            extended = extended.compress(is_accepted, 1)
            match_idx = match_idx[is_accepted]
            order = np.lexsort(
                [_EDIT_PRICE * extended[4] - Match(*extended).length, match_idx]
            )
            yield extended.take(order, 1), batch[match_idx[order]]


def find_extensions(
    words: list, source: list, match: Match, margin: int, max_gap: int
) -> list[Match]:
    """Return the extensions of one match by up to ``margin`` words at either end, best first."""
    codes, text_bounds = _encode_text_pair(words, source)
    offsets = np.array([0, 0, len(words), len(words), 0])
    matches = (offsets + match)[:, None]
    bounds = expand_ranges(matches, margin, text_bounds)
    gaps = np.array([max_gap])
    ranked = rank_extensions(
        codes, matches, bounds, gaps, lambda candidate: candidate.length >= 0
    )
    return list(map(Match._make, (next(ranked)[0].T - offsets).tolist()))


def edit_distance(left: list, right: list, limit: int) -> int | None:
    """Return the word-level Levenshtein distance, or None if it exceeds ``limit``."""
    edits = _edit_distances(*_encode_text_pair(left, right), limit).item()
    return edits if edits >= 0 else None


def running_maximum(rows: np.ndarray) -> np.ndarray:
    """Compute ``np.maximum.accumulate`` by doubling, which is much faster for a few long rows."""
    rows, step = rows.copy(), 1
    while step < len(rows):
        rows[step:] = np.maximum(rows[step:], rows[:-step])
        step *= 2
    return rows


def _encode_text_pair(left: list, right: list) -> tuple[np.ndarray, np.ndarray]:
    vocab: dict = {}
    codes = np.array(
        [vocab.setdefault(word, len(vocab)) for word in [*left, *right]], "<u4"
    )
    return append_reversed(codes), np.array(
        [[0], [len(left)], [len(left)], [len(codes)]]
    )


def _flanking_ranges(
    words: np.ndarray, matches: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return all left flanks, as ranges in the reversed copy, followed by all right flanks."""
    left = np.stack([matches[0], bounds[0], matches[2], bounds[2]])
    right = np.stack([matches[1], bounds[1], matches[3], bounds[3]])
    return np.hstack([len(words) - _STRIDE - left, right])


def _iter_extension_pairs(
    counts: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of indices for every (match, left extension, right extension) combination.

    ``counts`` holds the number of extensions for each range from :func:`_flanking_ranges`.
    """
    left_offsets, right_offsets = np.split(np.cumsum(counts) - counts, 2)
    left_counts, right_counts = np.split(counts, 2)
    counts = left_counts * right_counts
    split_points = np.flatnonzero(np.diff(np.cumsum(counts) // _BATCH_OPTIONS)) + 1
    for batch in np.split(np.arange(len(counts)), split_points):
        match_idx = np.repeat(batch, counts[batch])
        offsets = np.repeat(np.cumsum(counts[batch]) - counts[batch], counts[batch])
        left, right = np.divmod(
            np.arange(len(match_idx)) - offsets, right_counts[match_idx]
        )
        yield match_idx, left_offsets[match_idx] + left, right_offsets[
            match_idx
        ] + right


def _apply_extensions(
    passages: np.ndarray, back: np.ndarray, on: np.ndarray
) -> np.ndarray:
    return passages + np.stack([-back[0], on[0], -back[1], on[1], back[2] + on[2]])


def _edit_distances(words: np.ndarray, ranges: np.ndarray, limit: int) -> np.ndarray:
    """Return the edit distance between each range's two sides, or -1 if it exceeds ``limit``."""
    size, source_size = ranges[1::2] - ranges[::2]
    limits = np.where(abs(source_size - size) <= limit, limit, 0)
    distances = np.full(len(size), -1)
    for edits, pairs, diagonals, front in _wavefronts(words, ranges, limits):
        reached_end = (front == size[pairs]) & (front + diagonals == source_size[pairs])
        done = pairs[reached_end.any(axis=0)]
        distances[done] = limits[done] = edits
    return distances


def _best_prefixes(words: np.ndarray, ranges: np.ndarray, limit: int) -> np.ndarray:
    """Return the two lengths and the edit count of each range's best-scoring prefix alignment."""
    min_lengths = Match(*ranges).length
    limits = np.full_like(min_lengths, limit)
    best_score = np.zeros_like(min_lengths)
    best = np.zeros((3, len(min_lengths)), np.int32)
    for edits, pairs, diagonals, front in _wavefronts(words, ranges, limits):
        scores = front + (np.minimum(diagonals, 0) - _EDIT_PRICE * edits)
        column = np.flatnonzero(scores.max(axis=0) > best_score[pairs])
        row = scores[:, column].argmax(axis=0)
        improved = pairs[column]
        best_score[improved], length = scores[row, column], front[row, column]
        best[:, improved] = np.broadcast_arrays(length, length + row - edits, edits)
        limits[
            pairs[min_lengths[pairs] - _EDIT_PRICE * (edits + 1) <= best_score[pairs]]
        ] = edits
    return best


def _candidate_extensions(
    words: np.ndarray, ranges: np.ndarray, max_gaps: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the prefix alignments that end in a matching word and have at least 50% identity.

    A candidate is pruned as dominated if another reaches at least as far in both texts with no more
    edits. Returns the candidates' lengths and edits, grouped by range, and the count per range.
    """
    # 50% identity needs at least as many matching words as edits. Candidates end at a shared word.
    n_shared, stops = _shared_word_bounds(words, ranges)
    max_edits = np.minimum(
        (ranges[1::2] - ranges[::2]).max(axis=0) // 2, n_shared.min(axis=0)
    )
    limits = np.minimum(max_edits, max_gaps)
    candidates = [np.broadcast_arrays(np.arange(len(limits)), 0, 0, 0)]
    for edits, pairs, diagonals, front in _wavefronts(words, ranges, limits):
        if edits == 0:
            # For each diagonal, the furthest offset dominated by the candidates found so far.
            dominated = np.zeros_like(front)
        last_word = words.take(front + (ranges[0, pairs] - 1), mode="clip")
        is_valid = last_word == words.take(
            front + diagonals + (ranges[2, pairs] - 1), mode="clip"
        )
        is_valid &= (front > dominated) & (
            front >= 2 * edits - np.maximum(diagonals, 0)
        )
        above = running_maximum((front * is_valid)[::-1])[::-1]
        below = running_maximum((front + diagonals) * is_valid) - diagonals
        is_valid[:-1] &= front[:-1] > above[1:]
        is_valid[1:] &= front[1:] >= below[:-1]

        row, column = np.divmod(np.flatnonzero(is_valid), len(pairs))
        pair, size = pairs[column], front[row, column]
        candidates.append(np.broadcast_arrays(pair, size, size + row - edits, edits))
        limits[pair] = np.minimum(max_edits[pair], edits + max_gaps[pair])
        limits[
            pair[(size == stops[0, pair]) & (size + row - edits == stops[1, pair])]
        ] = edits
        dominated = np.maximum(dominated, np.maximum(above, below)).compress(
            limits[pairs] > edits, 1
        )
        dominated = np.vstack([dominated[0], dominated, dominated[-1] - 1])
    pair, *exts = map(np.concatenate, zip(*candidates))
    return np.array(exts, np.int32).take(
        np.argsort(pair, kind="stable"), 1
    ), np.bincount(pair)


def _shared_word_bounds(words: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """Return the shared word count and the last shared word's end offset for both sides of a range.

    These are upper bounds: words are hashed to the low 12 bits of their codes, which can collide.
    """
    result = np.zeros((2, 2, ranges.shape[1]), np.int32)
    for pairs in _batch_indices(ranges.shape[1], _BATCH_RANGES // 8 + 1):
        start = ranges[::2, pairs, None]
        end = ranges[1::2, pairs, None]
        offsets = np.arange((end - start).max(), dtype=np.int32)
        in_range = offsets < end - start
        slots = (words.take(start + offsets, mode="clip") & 4095) * in_range
        slots = slots + (np.arange(len(pairs))[:, None] << 12)
        bitmap = np.zeros((2, len(pairs) << 12), bool)
        bitmap[0][slots[0]] = bitmap[1][slots[1]] = True
        is_shared = (
            np.stack([bitmap[1].take(slots[0]), bitmap[0].take(slots[1])]) & in_range
        )
        result[..., pairs] = is_shared.sum(2), (is_shared * (offsets + 1)).max(
            2, initial=0
        )
    return result


def _batch_indices(count: int, size: int) -> Iterator[np.ndarray]:
    return (
        np.arange(start, min(start + size, count)) for start in range(0, count, size)
    )


def _wavefronts(
    words: np.ndarray, ranges: np.ndarray, limits: np.ndarray
) -> Iterator[tuple]:
    """Compute each diagonal's furthest-reaching offset for increasing edit counts (Ukkonen, 1985).

    Yields the edit count, the active range indices, the diagonals, and a (diagonals, ranges) array
    of offsets into each range's first side, negative where the diagonal is out of bounds. A range
    is dropped once it reaches its entry in ``limits``, which the caller may update while iterating.
    """
    windows = np.lib.stride_tricks.sliding_window_view(words, _STRIDE)
    sizes = (ranges[1::2] - ranges[::2]).astype(np.int32)
    for pairs in _batch_indices(len(limits), _BATCH_RANGES):
        edits = 0
        front = np.zeros((1, len(pairs)), np.int32)
        while len(pairs):
            diagonals = np.arange(-edits, edits + 1, dtype=np.int32)[:, None]
            size, source_size = sizes.take(pairs, 1)
            ends = np.minimum(size, source_size - diagonals)
            ends[diagonals < -size] = -1
            front = np.minimum(front, ends, order="C")
            pos = front + ranges[0, pairs]
            source_pos = front + diagonals + ranges[2, pairs]
            is_equal = words.take(pos, mode="clip") == words.take(
                source_pos, mode="clip"
            )
            cells = np.flatnonzero(is_equal & (front < ends))
            pos = pos.take(cells)
            source_pos = source_pos.take(cells)
            remaining = (ends - front).take(cells)
            while len(cells):
                is_mismatch = windows[pos] != windows[source_pos]
                is_mismatch[:, -1] = True
                run_length = np.minimum(is_mismatch.argmax(axis=1), remaining)
                front.ravel()[cells] += run_length
                pending = np.flatnonzero(run_length == _STRIDE - 1)
                cells = cells[pending]
                remaining = (remaining - run_length)[pending]
                pos = (pos + run_length)[pending]
                source_pos = (source_pos + run_length)[pending]
            yield edits, pairs, diagonals, front

            is_active = limits[pairs] > edits
            edits, pairs = edits + 1, pairs[is_active]
            previous = np.full((len(front) + 4, len(pairs)), -1, np.int32)
            previous[2:-2] = front.compress(is_active, 1)
            front = np.maximum(
                previous[:-2], np.maximum(previous[1:-1], previous[2:]) + 1
            )
