"""Pack documents into training sequences using bounded-space online best-fit bin packing."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    desc,
    lit,
    pmod,
    raise_error,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from rightsledger.llm.documents import unnest_rows, text_or_empty
from rightsledger.llm.encoding import (
    Encoder,
    supports_per_word_encoding,
    read_tokenizer,
)
from rightsledger.llm.text_arrays import (
    iter_blocks,
    from_bytes,
    prepare_tasks,
    release_memory,
)
from rightsledger.runtime import materialize

PIECE_COLUMNS = dict(
    doc_id="long", piece="int", start="long", length="long", ids="binary"
)


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), the piece's ``start`` offset in its document, its
    ``length``, and its token ``ids`` as little-endian uint32 values. Every piece except a
    document's last has ``capacity`` tokens. Null or empty text yields only ``eos_id``. Rows are
    encoded independently, so document ids may be null or duplicated. Extra columns are ignored.
    """
    if capacity < 1:
        raise ValueError("The capacity must be positive.")
    tokenizer_spec = read_tokenizer(tokenizer_file)
    encode_per_word = supports_per_word_encoding(tokenizer_spec)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_spec, encode_per_word)
        for block in (
            batch[rows] for batch in batches for rows in iter_blocks(batch["text"])
        ):
            ids, bounds = encoder.encode(block["text"])
            ids = np.insert(ids, bounds[1:], eos_id).astype("<u4", copy=False)
            doc_lengths = np.diff(bounds) + 1
            piece_counts = -(-doc_lengths // capacity)
            row_idx = np.repeat(np.arange(len(block)), piece_counts)
            piece_idx = (
                np.arange(len(row_idx))
                - (np.cumsum(piece_counts) - piece_counts)[row_idx]
            )
            start = piece_idx * capacity
            length = np.minimum(doc_lengths[row_idx] - start, capacity)
            id_bytes = from_bytes(ids, 4 * np.append(0, np.cumsum(length)))
            columns = [
                block["doc_id"].take(row_idx),
                piece_idx.astype(np.int32),
                start,
                length,
                id_bytes,
            ]
            yield pa.record_batch(columns, list(PIECE_COLUMNS))
        del encoder
        release_memory()

    prepare_tasks()
    rows = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return rows.mapInArrow(
        tokenize_and_split, ", ".join(map(" ".join, PIECE_COLUMNS.items()))
    )


def pack(
    pieces: DataFrame, capacity: int, open_bins: int = 4096, shard_size: int = 32768
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset`` within ``capacity`` tokens.

    Pieces are hash-partitioned into shards of about ``shard_size`` rows, and each shard is streamed
    through :class:`BestFitPacker`. A shard is processed in rounds that fill about half of the open
    bins, longest piece first within a round, so that short pieces can fill the remaining gaps.

    Only ``length`` is required; it must be between 1 and ``capacity``. Other columns are passed
    through, and may be null or share a name with an output column. Duplicate rows are each packed,
    and ties on length are broken by row hash. Empty input produces an empty result.
    """
    if min(capacity, open_bins, shard_size) < 1:
        raise ValueError("The capacity, open bins and shard size must be positive.")
    length = when(col("length").between(1, capacity), col("length").cast("long"))
    length = length.otherwise(
        raise_error(f"Every piece must be 1 to {capacity} tokens long.")
    )
    rows = pieces.select(struct("*").alias("row"), length.alias("length"))
    prepare_tasks()
    salt_udf = arrow_udf(_salt_duplicate_hashes, "long")
    rows = materialize(
        rows.withColumn("lot", xxhash64(salt_udf(xxhash64(to_json("row")))))
    )

    n_pieces, n_tokens = rows.agg(count("*"), F.sum("length")).first()
    n_shards = max(1, -(-n_pieces // shard_size))
    n_rounds = max(1, -(-2 * (n_tokens or 0) // (n_shards * open_bins * capacity)))
    sorted_pieces = (
        rows.withColumn("shard", pmod("lot", lit(n_shards)))
        .repartition(n_shards, "shard")
        .sortWithinPartitions(
            "shard", pmod(F.hash("lot"), lit(n_rounds)), desc("length"), "lot"
        )
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard = packer = None
        for batch in batches:
            sequence_ids, offsets = [], []
            for shard, size in zip(
                batch["shard"].to_pylist(), batch["length"].to_pylist()
            ):
                if shard != current_shard:
                    current_shard = shard
                    packer = BestFitPacker(capacity, open_bins)
                bin_id, offset = packer.place(size)
                sequence_ids.append(bin_id * n_shards + shard)
                offsets.append(offset)
            columns = [
                batch["row"],
                pa.array(sequence_ids, "int64"),
                pa.array(offsets, "int64"),
            ]
            yield pa.record_batch(columns, ["row", "sequence_id", "offset"])

    schema = rows.selectExpr("row", "0L AS sequence_id", "0L AS offset").schema
    packed = sorted_pieces.mapInArrow(pack_partition, schema)
    return unnest_rows(packed, sequence_id=col("sequence_id"), offset=col("offset"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


class BestFitPacker:
    """Best-fit bin packer that keeps at most ``limit`` bins open, closing the fullest if needed.

    ``spaces`` is a bitmask in which bit ``f`` is set while some open bin has ``f`` tokens free. The
    lowest set bit at or above a piece's length identifies its best-fit bin, and the lowest set bit
    overall identifies the fullest bin.
    """

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.by_space: dict[int, list[int]] = defaultdict(list)
        self.spaces = self.n_open = self.n_started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Permanently assign a piece to a bin, and return the bin id and the offset within it."""
        if self.spaces >> length:
            bin_id, free_space = self._take_tightest(length)
        else:
            if self.n_open == self.limit and length < self.capacity:
                self._take_tightest(0)
            bin_id, free_space = self.n_started, self.capacity
            self.n_started += 1
        if remaining := free_space - length:
            self.by_space[remaining].append(bin_id)
            self.spaces |= 1 << remaining
            self.n_open += 1
        return bin_id, self.capacity - free_space

    def _take_tightest(self, length: int) -> tuple[int, int]:
        fit_mask = self.spaces >> length
        free_space = length + (fit_mask & -fit_mask).bit_length() - 1
        bin_id = self.by_space[free_space].pop()
        if not self.by_space[free_space]:
            self.spaces ^= 1 << free_space
        self.n_open -= 1
        return bin_id, free_space


def _salt_duplicate_hashes(hashes: pa.Array) -> pa.Array:
    """Salt each hash with its occurrence index in the batch to spread duplicates across shards."""
    series = hashes.to_pandas()
    return pc.bit_wise_xor(
        hashes, pa.array(series.groupby(series).cumcount(), pa.int64())
    )
