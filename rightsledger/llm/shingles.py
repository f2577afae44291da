"""Represent documents as token sets, where each token is the 64-bit hash of a word shingle."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame

from rightsledger.llm.text_arrays import (
    WordBatch,
    map_blocks,
    make_text_udf,
    release_memory,
    window_hashes,
)

SKETCH_SIZE = 8

# Sentinel owner for tokens that appear in more than one set.
_SHARED_OWNER = 0


def token_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct tokens of each text after ASCII lowercasing.

    A text with at least one but fewer than ``width`` words produces a single token.
    """
    words = WordBatch(pc.ascii_lower(texts))
    shingle_hashes = window_hashes(words.hashes, width).view(np.int64)
    sets = []
    for start, end in pairwise(words.first.tolist()):
        if end - start >= width:
            tokens = np.sort(shingle_hashes[start : end - width + 1])
            sets.append(tokens[_is_group_start(tokens)])
        else:
            sets.append(
                window_hashes(words.hashes[start:end], end - start or 1).view(np.int64)
            )
    return sets


def token_set_column(text: Column, width: int) -> Column:
    def tokenize(texts: pa.Array) -> pa.Array:
        return pa.array(token_sets(texts, width), pa.list_(pa.int64()))

    return make_text_udf(tokenize, "array<long>")(text)


def profile_sets(df: DataFrame, width: int) -> DataFrame:
    """Summarize each keyed text's token set with its ``size``, a bottom-k ``sketch``, and a
    128-bit digest split across the ``owner`` and ``check`` columns."""

    def profile_block(block: pa.RecordBatch) -> list:
        sets = token_sets(block["text"], width)
        sizes = list(map(len, sets))
        sketches = [tokens[:SKETCH_SIZE] for tokens in sets]
        return [
            block["id"],
            block["variant"],
            *_digests(sets).T.copy(),
            sizes,
            sketches,
        ]

    schema = (
        "id long, variant long, owner long, check long, size long, sketch array<long>"
    )
    return map_blocks(df, profile_block, schema)


def count_private_tokens(
    df: DataFrame, width: int, total_tokens: int, bucket_size: int
) -> DataFrame:
    """Count the tokens unique to each set (``owner``) as ``n_private``.

    The ``total_tokens`` tokens are hash-partitioned into buckets of about ``bucket_size`` and
    identified within a bucket by a 32-bit fingerprint. They are deduplicated per block of texts and
    packed into arrays for the shuffle. Per-bucket counts are also packed, grouped by owner range.
    Colliding tokens appear shared, so the result can undercount but never overcount.
    """
    num_buckets = max(1, -(-total_tokens // bucket_size))

    def partition_tokens(block: pa.RecordBatch) -> list:
        sets = token_sets(block["text"], width)
        tokens = np.concatenate(sets)
        cells = (tokens >> 32) % num_buckets << 32 | tokens & 0xFFFFFFFF
        digests, owner_ids = np.unique(_digests(sets)[:, 0], return_inverse=True)
        cells, owner_ids = _resolve_cell_owners(
            cells, np.repeat(owner_ids + 1, list(map(len, sets)))
        )

        group_keys = cells >> 32 << 32 | owner_ids
        order = np.argsort(group_keys)
        group_starts = np.flatnonzero(_is_group_start(group_keys[order]))
        group_keys = group_keys[order[group_starts]]
        bucket_starts = np.flatnonzero(_is_group_start(group_keys >> 32))
        return [
            group_keys[bucket_starts] >> 32,
            _to_list_array(
                np.append(_SHARED_OWNER, digests)[group_keys & 0xFFFFFFFF],
                bucket_starts,
            ),
            _to_list_array(
                np.diff(group_starts, append=len(cells)).astype(np.int32), bucket_starts
            ),
            _to_list_array(cells[order].astype(np.int32), group_starts[bucket_starts]),
        ]

    def count_bucket_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            owners, counts, cells = (
                column.flatten().to_numpy() for column in batch.columns[1:]
            )
            buffer.append((cells, np.repeat(owners, counts)))
            if sum(len(cells) for cells, _ in buffer) > 2 * bucket_size:
                buffer = [_resolve_cell_owners(*map(np.concatenate, zip(*buffer)))]
        _, owners = _resolve_cell_owners(*map(np.concatenate, zip(*buffer)))
        owners, counts = np.unique(owners[owners != _SHARED_OWNER], return_counts=True)
        ranges = (owners >> 32) * num_buckets >> 32
        starts = np.flatnonzero(_is_group_start(ranges))
        columns = [
            ranges[starts],
            _to_list_array(owners, starts),
            _to_list_array(counts.astype(np.int32), starts),
        ]
        yield pa.record_batch(columns, ["range", "owners", "counts"])
        buffer.clear()
        release_memory()

    def sum_owner_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners = totals = np.zeros(0, np.int64)
        for batch in batches:
            batch_owners, counts = (
                column.flatten().to_numpy() for column in batch.columns[1:]
            )
            owners, inverse = np.unique(
                np.append(owners, batch_owners), return_inverse=True
            )
            totals = np.bincount(inverse, np.append(totals, counts)).astype(np.int64)
        yield pa.record_batch([owners, totals], ["owner", "n_private"])

    schema = "bucket long, owners array<long>, counts array<int>, cells array<int>"
    return (
        map_blocks(df.select("text"), partition_tokens, schema)
        .groupBy("bucket")
        .applyInArrow(
            count_bucket_tokens, "range long, owners array<long>, counts array<int>"
        )
        .groupBy("range")
        .applyInArrow(sum_owner_counts, "owner long, n_private long")
    )


def _digests(sets: list[np.ndarray]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), "<i8").reshape(
        -1, 2
    )


def _resolve_cell_owners(
    cells: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct cell and its owner, or ``_SHARED_OWNER`` if it has multiple owners."""
    order = np.argsort(cells)
    cells, owners = cells[order], owners[order]
    is_first = _is_group_start(cells)
    resolved_owners = owners[is_first]
    resolved_owners[np.cumsum(is_first)[_is_group_start(owners) & ~is_first] - 1] = (
        _SHARED_OWNER
    )
    return cells[is_first], resolved_owners


def _is_group_start(values: np.ndarray) -> np.ndarray:
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def _to_list_array(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )
