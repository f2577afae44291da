import struct
import zlib
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from rightsledger.llm.encoding import (
    Encoder,
    supports_per_word_encoding,
    load_tokenizer,
    read_tokenizer,
)
from rightsledger.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    split_into_pieces,
    pack,
)
from rightsledger.llm.queries import CHAT_TOKENIZER, PACKING_TOKENIZER, best_fit_packing
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import to_multiset, read_table_rows

FRAGMENTS = [*" \n\t.,'sAÉßΣª1́ 😀", "the", "'ll", "<|endoftext|>"]


def reference_pieces(rows, capacity):
    tokenizer = load_tokenizer(read_tokenizer(PACKING_TOKENIZER))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            yield doc_id, piece, start, len(piece_tokens), struct.pack(
                f"<{len(piece_tokens)}I", *piece_tokens
            )


def get_sequence_lengths(packed_rows: list[dict]) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    return list(sequence_lengths.values())


@pytest.mark.parametrize(
    "name, by_word", [(PACKING_TOKENIZER, True), (CHAT_TOKENIZER, False)]
)
def test_encoder_matches_tokenizer(name, by_word):
    tokenizer_json = read_tokenizer(name)
    assert supports_per_word_encoding(tokenizer_json) == by_word
    encoder = Encoder(tokenizer_json, by_word, memory=50)

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)
        )
    )
    def assert_token_ids_match(texts):
        ids, bounds = encoder.encode(pa.array(["skipped", *texts, ""])[1:])
        for text, start, end in zip(texts, bounds, bounds[1:]):
            assert ids[start:end].tolist() == encoder.tokenizer.encode(text).ids

    assert_token_ids_match()


@given(st.lists(st.integers(1, 10)), st.integers(1, 4))
def test_bitset_packer_matches_list_based_reference(lengths, max_open_bins):
    packer, free_spaces = BestFitPacker(10, max_open_bins), []
    for length in lengths:
        best_fit_space = min(
            (space for space in free_spaces if space >= length), default=10
        )
        if best_fit_space < 10:
            free_spaces.remove(best_fit_space)
        elif len(free_spaces) == max_open_bins and length < 10:
            free_spaces.remove(min(free_spaces))
        free_spaces += [best_fit_space - length] * (best_fit_space > length)
        assert packer.place(length)[1] == 10 - best_fit_space
        assert packer.n_open == len(free_spaces) <= max_open_bins


def test_edge_case_rows_round_trip_through_packing(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, "a " * 63),
        (51, "a " * 64),
    ]
    rows += [(52, generate_prose(0, 20_000)), (53, "twice"), (53, "twice")]
    pieces_df = split_into_pieces(
        with_clashing_columns(documents(spark, rows)), PACKING_TOKENIZER, 64, 1
    )
    packed_df = pack(with_clashing_columns(pieces_df), 64, open_bins=3, shard_size=300)
    assert to_multiset(packed_df.select(*pieces_df.columns)) == to_multiset(
        reference_pieces(rows, 64)
    )
    assert max(get_sequence_lengths(collect_dicts(packed_df))) == 64

    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_dicts(assemble_sequences(packed_df))
    }
    for row in collect_dicts(packed_df):
        assert sequences[row["sequence_id"]][4 * row["offset"] :].startswith(row["ids"])


def test_sample_corpus_packing_is_near_optimal(spark, samples):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(samples / "sf0.01", "documents")
    ]
    packed_df = best_fit_packing(spark, str(samples / "sf0.01"))
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in reference_pieces(rows, 4096)
    ]
    assert to_multiset(packed_df.drop("sequence_id", "offset")) == to_multiset(expected)
    sequence_lengths = get_sequence_lengths(collect_dicts(packed_df))
    assert (
        max(sequence_lengths) <= 4096
        and len(sequence_lengths) <= sum(sequence_lengths) / 4096 + 2
    )


def test_duplicate_rows_are_distributed_across_shards(spark):
    packed_rows = collect_dicts(
        pack(spark.range(400).select(lit(2).alias("length")), 10_000, shard_size=100)
    )
    assert len(get_sequence_lengths(packed_rows)) == 4


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_dicts(
            pack(split_into_pieces(documents(spark, []), PACKING_TOKENIZER, 8, 1), 8)
        )
        == []
    )


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(Exception, match="1 to 8 tokens"):
        pack(spark.range(9, 10).toDF("length"), 8)
