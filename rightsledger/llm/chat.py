"""Format conversations for training and align the loss mask to tokens by character offset."""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    repeat,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rightsledger.llm.encoding import (
    ByteEncoder,
    PartEncoder,
    load_tokenizer,
    read_tokenizer,
    is_byte_level_bpe,
)
from rightsledger.llm.text_arrays import iter_blocks, prepare_tasks, release_memory
from rightsledger.operators.keyed import lookup
from rightsledger.runtime import materialize

# Chat template: each turn is rendered as BEGIN + role + MIDDLE + text + END.
BEGIN, MIDDLE, END = MARKERS = "<turn>", "<text>", "</turn>"
_TURN_PATTERN = f"(?s){BEGIN}(.*?){MIDDLE}(.*?){END}"

_CONVERSATION_KEY = ["conv_id"]
_TURN_ORDER = ["turn", "role", "text"]

_FORMATTED_SCHEMA = """conv_id long, part long, is_whole boolean, text string, token_ids array<int>,
    token_starts array<int>, token_ends array<int>, loss_mask array<boolean>"""
_AUDIT_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, n_tokens long, loss_tokens long"""


def format_conversations(
    turns: DataFrame,
    tokenizer_file: str,
    loss_roles: Sequence[str] = ("assistant",),
    learn_end_marker: bool = False,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Apply the chat template and tokenize each conversation once.

    Expects the columns ``conv_id``, ``turn``, ``role`` and ``text``. Returns the rendered ``text``,
    its ``token_ids``, the code point offsets ``token_starts`` and ``token_ends``, and a
    ``loss_mask`` covering the text of ``loss_roles`` (plus their end markers if
    ``learn_end_marker`` is set). The three markers are added to the vocabulary, so no token crosses
    a turn boundary. Markers and special tokens inside roles and texts go through :func:`escape`.

    A conversation with at most ``turns_per_part`` turns yields one row with ``is_whole`` set.
    A longer one yields one row per zero-based ``part``, and the concatenated tokens of its parts
    match those of the full conversation. No aggregation group exceeds one part, regardless of turn
    numbering or duplicates.

    Turns are ordered by ``turn`` (nulls first), then role and text. Duplicate rows are kept as
    repeated turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form
    one conversation. Extra columns are ignored, and empty input produces an empty result.
    """
    if turns_per_part < 1:
        raise ValueError("A part must have room for a turn.")
    tokenizer = load_tokenizer(read_tokenizer(tokenizer_file))
    tokenizer.add_special_tokens(list(MARKERS))
    special_tokens = [
        t.content for t in tokenizer.get_added_tokens_decoder().values() if t.special
    ]
    tokenizer_json = tokenizer.to_str().encode()
    schema = StructType.fromDDL(_FORMATTED_SCHEMA)
    encoder_cls = ByteEncoder if is_byte_level_bpe(tokenizer_json) else PartEncoder

    def render_turn(turn: Column) -> Column:
        role = escape(turn["role"], special_tokens)
        text = escape(turn["text"], special_tokens)
        rendered_turn = concat(lit(BEGIN), role, lit(MIDDLE), text, lit(END))
        return repeat(rendered_turn, turn["copies"])

    turns = turns.select(col("conv_id").cast("long"), *_TURN_ORDER).fillna(
        "", ["role", "text"]
    )
    sorted_turns = sort_array(collect_list(struct(*_TURN_ORDER, "copies")))
    rendered = (
        _split_into_parts(turns, turns_per_part)
        .groupBy("conv_id", "part", "is_whole")
        .agg(array_join(transform(sorted_turns, render_turn), "").alias("text"))
    )

    def find_loss_spans(text: str) -> list[tuple[int, int]]:
        return [
            (turn.start(2), turn.end(0 if learn_end_marker else 2))
            for turn in re.finditer(_TURN_PATTERN, text)
            if turn[1] in loss_roles
        ]

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_cls(tokenizer_json)
        for block in (
            batch[rows] for batch in batches for rows in iter_blocks(batch["text"])
        ):
            ids, starts, ends, bounds = encoder.encode_with_offsets(block["text"])
            masks = [
                span_overlap_mask(
                    starts[start:end], ends[start:end], find_loss_spans(text)
                )
                for text, (start, end) in zip(
                    block["text"].to_pylist(), pairwise(bounds)
                )
            ]
            token_columns = [
                pa.ListArray.from_arrays(bounds.astype(np.int32), values)
                for values in (ids, starts, ends, np.concatenate(masks))
            ]
            yield pa.record_batch([*block.columns, *token_columns], schema.names)
        del encoder
        release_memory()

    prepare_tasks()
    return rendered.mapInArrow(encode_batches, schema)


def _split_into_parts(turns: DataFrame, size: int) -> DataFrame:
    """Assign turns to a ``part`` of at most ``size`` turns and count their ``copies`` per part.

    Long conversations are detected from the ids alone, and only those conversations are sorted.
    """
    turn_counts = turns.groupBy("conv_id").count()
    long_conv_ids = materialize(
        turn_counts.where(col("count") > size).select("conv_id")
    )
    unsplit_columns = {
        "part": lit(0).cast("long"),
        "copies": lit(1),
        "is_whole": lit(True),
    }
    if long_conv_ids.isEmpty():
        return turns.withColumns(unsplit_columns)

    short_convs, long_convs = (
        lookup(
            turns, long_conv_ids, _CONVERSATION_KEY, how, null_safe=_CONVERSATION_KEY
        )
        for how in ("left_anti", "left_semi")
    )
    part_expr = f"explode(sequence(start DIV {size}, (end - 1) DIV {size})) AS part"
    copies_expr = f"int(least(end, (part + 1) * {size}) - greatest(start, part * {size})) AS copies"
    split_convs = (
        _with_turn_positions(long_convs)
        .selectExpr("*", part_expr)
        .selectExpr(*turns.columns, "part", copies_expr)
    )
    return short_convs.withColumns(unsplit_columns).unionByName(
        split_convs.withColumn("is_whole", lit(False))
    )


def _with_turn_positions(turns: DataFrame) -> DataFrame:
    """Return distinct turns with the ``start:end`` range their copies occupy in the conversation.

    Turns are range-partitioned into evenly sized partitions. A turn's position is the total of all
    preceding partitions plus a running sum within its own, which avoids a window over an entire
    conversation.
    """
    partitioned_turns = materialize(
        turns.groupBy("conv_id", *_TURN_ORDER)
        .agg(count("*").alias("copies"))
        .repartitionByRange("conv_id", *_TURN_ORDER)
        .withColumn("run", spark_partition_id())
    )
    partition_keys = [*_CONVERSATION_KEY, "run"]
    running_total = F.sum("total").over(Window.partitionBy("conv_id").orderBy("run"))
    running_copies = F.sum("copies").over(
        Window.partitionBy(*partition_keys).orderBy(*_TURN_ORDER)
    )
    offsets = (
        partitioned_turns.groupBy(*partition_keys)
        .agg(F.sum("copies").alias("total"))
        .select(*partition_keys, (running_total - col("total")).alias("before"))
    )
    return (
        lookup(
            partitioned_turns,
            offsets,
            partition_keys,
            "inner",
            null_safe=_CONVERSATION_KEY,
        )
        .withColumn("end", col("before") + running_copies)
        .withColumn("start", col("end") - col("copies"))
    )


def span_overlap_mask(
    starts: np.ndarray, ends: np.ndarray, spans: Iterable[tuple]
) -> np.ndarray:
    """Return a mask of the tokens that overlap any span. Token offsets must be sorted."""
    mask = np.zeros(len(starts), bool)
    for start, end in spans:
        if start < end:
            mask[
                ends.searchsorted(start, "right") : starts.searchsorted(end, "left")
            ] = True
    return mask


def escape(text: Column, special_tokens: Sequence[str]) -> Column:
    """Insert a backslash after each backslash and after each special token's first character."""
    token_pattern = "|".join(map(re.escape, special_tokens))
    return regexp_replace(text, rf"(?s)\\|(?={token_pattern}).(?=.)", r"$0\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def read_back(formatted: DataFrame) -> DataFrame:
    """Add ``turns``, parsed from the rendered text, and ``loss_text``, selected by the mask."""

    def build_turn(role: Column, text: Column) -> Column:
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    def find_span_boundaries(offsets_column: str, step: int) -> Column:
        is_boundary = f"get(loss_mask, i + {step}) IS NOT TRUE"
        return expr(
            f"filter({offsets_column}, (_, i) -> loss_mask[i] AND {is_boundary})"
        )

    roles, texts = (
        regexp_extract_all("text", lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    loss_segments = zip_with(
        find_span_boundaries("token_starts", -1),
        find_span_boundaries("token_ends", 1),
        lambda start, end: unescape(substring("text", start + 1, end - start)),
    )
    return formatted.withColumns(
        {
            "turns": zip_with(roles, texts, build_turn),
            "loss_text": array_join(loss_segments, ""),
        }
    )


def audit_conversations(formatted: DataFrame) -> DataFrame:
    """Summarise :func:`read_back` output per conversation for reconciliation with the source.

    ``turns_sha256`` hashes each turn's role and text, both followed by a newline. ``loss_sha256``
    hashes the text selected by the loss mask. Unsplit conversations are hashed before the shuffle.
    Text is shuffled only for split conversations, whose parts are hashed incrementally and never
    concatenated.
    """
    parts = read_back(formatted).selectExpr(
        "conv_id",
        "part",
        "is_whole",
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '') AS turns",
        "loss_text AS loss",
        "size(turns) AS n_turns",
        "length(loss_text) AS loss_chars",
        "length(text) AS formatted_chars",
        "size(token_ids) AS n_tokens",
        "size(array_remove(loss_mask, false)) AS loss_tokens",
    )
    schema = StructType.fromDDL(_AUDIT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    count_columns = parts.columns[5:]
    for name in ("turns", "loss"):
        parts = parts.withColumn(f"{name}_sha256", sha2(name, 256))
        parts = parts.withColumn(name, when(~col("is_whole"), col(name)))

    def summarise(conv_id: int | None, conv_parts: Iterable[dict]) -> dict:
        totals = dict.fromkeys(count_columns, 0)
        hashers = {"turns": hashlib.sha256(), "loss": hashlib.sha256()}
        for part in conv_parts:
            if part["is_whole"]:
                return part
            totals = {name: total + part[name] for name, total in totals.items()}
            for name, hasher in hashers.items():
                hasher.update(part[name].encode())
        checksums = {
            f"{name}_sha256": hasher.hexdigest() for name, hasher in hashers.items()
        }
        return {"conv_id": conv_id} | totals | checksums

    def audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        summaries = (
            summarise(*group) for group in groupby(rows, lambda row: row["conv_id"])
        )
        for summary_batch in batched(summaries, 10_000):
            yield pa.RecordBatch.from_pylist(list(summary_batch), arrow_schema)

    prepare_tasks()
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_parts.mapInArrow(audit_batches, schema)
