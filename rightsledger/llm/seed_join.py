"""Join each seed to its first occurrence, shuffling packed arrays to avoid one row per seed."""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rightsledger.llm.documents import working_tables
from rightsledger.llm.text_arrays import (
    as_bytes,
    iter_blocks,
    from_bytes,
    map_blocks,
    release_memory,
    splitmix64,
)
from rightsledger.runtime import Materializer

SEED = np.dtype([("seed", "<u8"), ("start", "<i4"), ("doc", "<i8")])
_HIT = np.dtype([("start", "<i4"), ("shift", "<i4"), ("doc", "<i8"), ("source", "<i8")])
RUN = np.dtype([*_HIT.descr, ("end", "<i4")])
_DIAGONAL = np.dtype(_HIT.descr[1:])

# Maps seed hashes to a mask of seeds to include. Any hash works if equal seeds hash equally.
PartitionFilter = Callable[[np.ndarray], np.ndarray]

# Approximate number of seeds held by each task.
_SHARD_SEEDS = 1 << 20
# Above this many shards, the shuffle runs in several sequential passes to limit disk usage.
_PART_SHARDS, _MOST_PARTS = 40, 4
_PARCELS = dict(shard="int", is_repeat="boolean", data="binary")


def as_records(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    return np.asarray(np.rec.fromarrays(columns, dtype))


def unpack_records(data: pa.Array, dtype: np.dtype | str) -> np.ndarray:
    return as_bytes(data)[0].view(dtype)


def pack_records(records: np.ndarray) -> pa.Array:
    return from_bytes(records.view(np.uint8), np.array([0, records.nbytes]))


def is_group_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return differs


def sorted_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stably sorted hashes and their original indices.

    Indices are packed into the low bits because a plain sort is much faster than argsort.
    """
    hashes, index_mask = np.ascontiguousarray(hashes), np.uint64(
        2 ** len(hashes).bit_length() - 1
    )
    keys = hashes & ~index_mask
    keys |= np.arange(len(keys), dtype=np.uint64)
    keys.sort()
    keys &= index_mask
    order = keys.view(np.int64)
    hashes = hashes.take(order)
    if (hashes[1:] < hashes[:-1]).any():
        by_low_bits = np.argsort(hashes, kind="stable")
        return hashes[by_low_bits], order[by_low_bits]
    return hashes, order


def find_shared_runs(
    rows: DataFrame,
    extract_seeds: Callable[[pa.RecordBatch, PartitionFilter], Iterable[np.ndarray]],
    count: int,
    width: int,
    keep: Materializer,
) -> DataFrame:
    """Match each duplicate seed of ``width`` words to its first occurrence in any document.

    ``extract_seeds`` yields arrays of ``SEED`` records for one pass from a block of ``rows``, with
    blocks sized by the ``data`` column. ``count`` is the total number of seeds and only determines
    the number of passes and tasks.

    Adjacent or overlapping matches on the same diagonal are merged into runs: words ``start:end``
    of ``doc`` appear ``shift`` words later in ``source``. Returns a materialized table whose
    ``data`` holds these ``RUN`` records, sorted by ``doc`` and ``source``. All runs of a document
    are in one row.
    """
    spark = rows.sparkSession
    min_shards = count // _SHARD_SEEDS + 1
    n_passes = min(-(-min_shards // _PART_SHARDS), _MOST_PARTS)
    n_shards = max(-(-min_shards // n_passes), spark.sparkContext.defaultParallelism)
    ddl = ", ".join(map(" ".join, _PARCELS.items()))

    def find_hits(pass_idx: int) -> DataFrame:
        def is_in_pass(hashes: np.ndarray) -> np.ndarray:
            return (hashes & 0xFFFF) * n_passes >> 16 == pass_idx

        def shard_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in (
                batch[span] for batch in batches for span in iter_blocks(batch["data"])
            ):
                for seeds in extract_seeds(block, is_in_pass):
                    is_repeat = np.zeros(len(seeds), bool)
                    is_repeat[
                        _find_duplicate_seeds(seeds, *sorted_hashes(seeds["seed"]))[0]
                    ] = True
                    yield _pack_by_shard(
                        seeds, (seeds["seed"] & 0xFFFFFFFF) * n_shards >> 32, is_repeat
                    )
            release_memory()

        return (
            rows.mapInArrow(shard_seeds, ddl)
            .repartitionById(n_shards, col("shard"))
            .sortWithinPartitions("is_repeat")
            .mapInArrow(
                lambda batches: _iter_seed_hits(batches, n_passes * n_shards), ddl
            )
        )

    with working_tables(spark) as materialize_temp:
        hits = reduce(
            DataFrame.union, [materialize_temp(find_hits(i)) for i in range(n_passes)]
        )
        hits = hits.repartitionById(n_passes * n_shards, col("shard"))
        return keep(
            hits.mapInArrow(lambda batches: _merged(batches, width), "data binary")
        )


def _pack_by_shard(
    records: np.ndarray, shard: np.ndarray, is_repeat=False
) -> pa.RecordBatch:
    bucket_ids = 2 * shard.astype(np.int32) + is_repeat
    sizes = np.bincount(bucket_ids)
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(len(sizes))), kind="stable")
    used_buckets = np.flatnonzero(sizes).astype(np.int32)
    bounds = np.append(0, np.cumsum(sizes[used_buckets])) * records.itemsize
    data = from_bytes(records.take(order).view(np.uint8), bounds)
    return pa.record_batch(
        [used_buckets // 2, used_buckets % 2 == 1, data], list(_PARCELS)
    )


def _find_duplicate_seeds(
    seeds: np.ndarray, hashes: np.ndarray, order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of duplicates and their first occurrences, given :func:`sorted_hashes`."""
    is_start = is_group_start(hashes)
    non_unique = np.flatnonzero(~(is_start & np.roll(is_start, -1)))
    order = order[non_unique]
    is_start = is_start[non_unique]
    sorted_seeds = seeds.take(order)
    bounds = np.flatnonzero(is_start)
    group_ids = np.cumsum(is_start) - 1
    in_first_doc = (
        sorted_seeds["doc"]
        == np.minimum.reduceat(sorted_seeds["doc"], bounds)[group_ids]
    )
    ranks = np.where(
        in_first_doc, sorted_seeds["start"].astype(np.int64) << 32 | order, 2**63 - 1
    )
    first_idx = (np.minimum.reduceat(ranks, bounds) & 0xFFFFFFFF)[group_ids]
    duplicate_idx = np.flatnonzero(order != first_idx)
    return order[duplicate_idx], first_idx[duplicate_idx]


def _iter_seed_hits(
    batches: Iterator[pa.RecordBatch], n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield matches between duplicate seeds and their first occurrences, sharded by document.

    Each block's first occurrences are buffered and its duplicates are streamed, which limits
    memory usage for frequent seeds.
    """
    seed_batches = (
        (is_repeat, unpack_records(data, SEED))
        for batch in batches
        for is_repeat in (False, True)
        if len(
            data := batch["data"].filter(np.asarray(batch["is_repeat"]) == is_repeat)
        )
    )
    for is_repeat, group in groupby(seed_batches, itemgetter(0)):
        if not is_repeat:
            buffered = np.concatenate(
                [seeds.view(np.uint8) for _, seeds in group]
            ).view(SEED)
            hashes, order = sorted_hashes(buffered["seed"])
            duplicate_idx, first_idx = _find_duplicate_seeds(buffered, hashes, order)
            joined = [(buffered.take(duplicate_idx), buffered.take(first_idx))]
            first_occurrence = np.arange(len(buffered), dtype=np.uint32)
            first_occurrence[duplicate_idx] = first_idx
        else:
            joined = (
                (
                    duplicates,
                    buffered.take(
                        first_occurrence[order[hashes.searchsorted(duplicates["seed"])]]
                    ),
                )
                for _, duplicates in group
            )
        for duplicates, originals in joined:
            shift = originals["start"] - duplicates["start"]
            hits = as_records(
                _HIT, duplicates["start"], shift, duplicates["doc"], originals["doc"]
            )
            yield _pack_by_shard(
                hits, splitmix64(duplicates["doc"].astype(np.uint64)) % n_shards
            )
    release_memory()


def _merged(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    data = np.concatenate(
        [np.zeros(0, np.uint8), *(unpack_records(b["data"], "u1") for b in batches)]
    )
    if len(data):
        yield pa.record_batch(
            [pack_records(_merge_hits_into_runs(data.view(_HIT), width))], ["data"]
        )
    release_memory()


def _merge_hits_into_runs(hits: np.ndarray, width: int) -> np.ndarray:
    """Merge adjacent or overlapping hits on the same diagonal into runs.

    Diagonals are ranked first so that each hit can be sorted by a single integer key.
    """
    key_size = _DIAGONAL.itemsize
    keys = hits.view(np.uint8).reshape(len(hits), -1)[:, -key_size:].ravel()
    keys = from_bytes(keys, key_size * np.arange(len(hits) + 1)).dictionary_encode()
    diagonals = unpack_records(keys.dictionary, _DIAGONAL)
    order = np.lexsort([diagonals[name] for name in ("shift", "source", "doc")])
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    positions = np.sort(ranks.take(keys.indices.to_numpy()) << 32 | hits["start"])
    is_run_start = np.append(True, np.diff(positions) > width)
    first = positions[is_run_start]
    last = positions[np.roll(is_run_start, -1)]
    diagonals = diagonals.take(order[first >> 32])
    columns = (diagonals[name] for name in _DIAGONAL.names)
    return as_records(RUN, first & 0xFFFFFFFF, *columns, (last & 0xFFFFFFFF) + width)
