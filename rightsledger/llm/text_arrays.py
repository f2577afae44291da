"""Process text as NumPy arrays inside Spark tasks, in blocks of bounded size."""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rightsledger.runtime import register_pickle_by_value

# A task's array memory is a small multiple of this size, or of its longest text if that is larger.
BLOCK_BYTES = 1 << 21

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def prepare_tasks() -> None:
    """Ship this package with the tasks and limit the Arrow batch size unless already configured.

    Batches are kept small because each is copied several times, in JVM off-heap memory and in the
    Python worker.
    """
    register_pickle_by_value()
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, 2 * BLOCK_BYTES)


def release_memory() -> None:
    """Release unused memory to the OS, since Spark keeps idle Python workers alive."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_blocks(texts: pa.Array) -> Iterator[slice]:
    """Yield slices that group ``texts`` into blocks of about ``BLOCK_BYTES``, never splitting a text."""
    block_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // BLOCK_BYTES
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(texts)]))


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    ddl: str,
    by: str = "text",
) -> DataFrame:
    """Map each block of rows to the columns returned by ``func``, sizing blocks by column ``by``."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_blocks(batch[by]):
                yield pa.record_batch(list(func(batch[block])), schema=arrow_schema)
        release_memory()

    prepare_tasks()
    return df.mapInArrow(process_batches, schema)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], ddl: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to each block of texts.

    The UDF is marked nondeterministic so that Spark evaluates it only once.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (func(texts[block]) for block in iter_blocks(texts))
        release_memory()

    prepare_tasks()
    return arrow_udf(process_batches, ddl).asNondeterministic()


def as_columns(rows: Sequence[tuple], width: int) -> list[Sequence]:
    return list(zip(*rows)) or [[]] * width


def as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    _, offsets, data = texts.buffers()
    offset_dtype = (
        np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(offsets, offset_dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | (data - np.uint8(9) <= 4)


def split_before(
    data: np.ndarray, offsets: np.ndarray, is_start: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split the texts before each byte flagged in ``is_start``.

    Returns the dictionary-encoded segments and the texts' offsets into them.
    """
    split_points = np.append(is_start, True)
    split_points[offsets] = True
    split_points = np.flatnonzero(split_points)
    return from_bytes(data, split_points).dictionary_encode(), np.searchsorted(
        split_points, offsets
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of ``width`` values."""
    num_windows = max(len(hashes) - width + 1, 0)
    windows = np.zeros(num_windows, np.uint64)
    for step in range(width):
        windows *= _HASH_MULTIPLIER
        windows += hashes[step : step + num_windows]
    return splitmix64(windows)


class WordBatch:
    """The words in a block of texts, indexed consecutively across the block.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has words ``first[t]:first[t + 1]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = as_bytes(texts)
        is_word_byte = ~is_space(self.data)
        is_boundary = np.diff(is_word_byte, prepend=False, append=False)
        is_boundary[self.bounds] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
        self.ends = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1
        self.first = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.first)

    @cached_property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word. Hashing of short words is vectorized, eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * _HASH_MULTIPLIER
        pending = np.arange(len(lengths))
        for offset in range(0, 32, 8):
            remaining_bytes = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = splitmix64(hashes[pending] ^ chunk)
            pending = pending[remaining_bytes > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that fits within a single text."""
        remaining_words = np.repeat(self.first[1:], self.counts) - np.arange(
            len(self.starts)
        )
        return np.flatnonzero(remaining_words >= width)
