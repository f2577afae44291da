"""All texts in this module, including the chat markers, are synthetic test data."""

import json
from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken

from rightsledger.llm.chat import MARKERS
from rightsledger.llm.encoding import (
    ByteEncoder,
    PartEncoder,
    load_tokenizer,
    read_tokenizer,
    is_byte_level_bpe,
)
from rightsledger.llm.queries import CHAT_TOKENIZER, PACKING_TOKENIZER
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose

FRAGMENTS = [
    *MARKERS,
    *("<|endoftext|>", "'s", "'ll", "the", " The", "\r\n", "\n\n"),
    *"aZéßª×÷中😀7 \t\n\x00\x1c\x85\xa0\u2003\u0301.,'<>/|\\",
]


def build_tokenizer_with_tokens(*special_tokens) -> bytes:
    tokenizer = load_tokenizer(read_tokenizer(CHAT_TOKENIZER))
    tokenizer.add_special_tokens(list(special_tokens))
    return tokenizer.to_str().encode()


@cache
def encoder_of(kind: type[PartEncoder]) -> PartEncoder:
    return kind(build_tokenizer_with_tokens(*MARKERS), memory=50)


def assert_matches_tokenizer(encoder: PartEncoder, texts: list[str]) -> None:
    ids, starts, ends, bounds = encoder.encode_with_offsets(
        pa.array(["skipped", *texts])[1:]
    )
    for text, (start, end) in zip(texts, pairwise(bounds), strict=True):
        expected = encoder.tokenizer.encode(text, add_special_tokens=False)
        assert ids[start:end].tolist() == expected.ids
        assert list(zip(starts[start:end], ends[start:end])) == expected.offsets


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_encoding_preserves_ids_and_offsets(texts):
    assert_matches_tokenizer(encoder_of(ByteEncoder), texts)


@pytest.mark.parametrize("kind", [PartEncoder, ByteEncoder])
def test_offsets_match_tokenizer_for_edge_case_and_long_texts(kind):
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert_matches_tokenizer(
        encoder_of(kind), [*texts, generate_prose(1, 5000), " " * 50_000 + "x"]
    )


def test_is_byte_level_bpe_accepts_only_plain_byte_level_tokenizers():
    config_with_normalizer = json.loads(build_tokenizer_with_tokens()) | {
        "normalizer": {"type": "NFC"}
    }
    assert is_byte_level_bpe(build_tokenizer_with_tokens(*MARKERS))
    assert not is_byte_level_bpe(read_tokenizer(PACKING_TOKENIZER))
    assert not is_byte_level_bpe(json.dumps(config_with_normalizer).encode())
    assert not is_byte_level_bpe(build_tokenizer_with_tokens("### Assistant:"))
    assert not is_byte_level_bpe(
        build_tokenizer_with_tokens(AddedToken("<mask>", rstrip=True))
    )
