import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from rightsledger.llm.encoding import load_tokenizer, read_tokenizer
from rightsledger.llm.queries import (
    CHAT_TOKENIZER,
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
)
from rightsledger.llm.token_counts import PieceCounter, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    documents,
    get_physical_plan,
    generate_prose,
    with_clashing_columns,
)
from tests.support import to_multiset, read_table_rows

FRAGMENTS = [
    " ",
    " ",
    " " * 17,
    "▁",
    "\n",
    "\r",
    "\t",
    "the",
    "Á",
    ".",
    "<s>",
    "😀",
    "\x00",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)


@pytest.fixture(scope="module")
def counter():
    return PieceCounter(read_tokenizer(COUNTING_TOKENIZER))


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXTS, min_size=1))
def test_splitting_on_spaces_preserves_token_counts(counter, texts):
    expected = [len(counter.model.encode(text)) for text in texts]
    assert counter.count(pa.array(texts)).tolist() == expected


def test_single_token_words_skip_merging(counter, monkeypatch):
    merged, merge = [], counter._merged_lengths
    monkeypatch.setattr(
        counter, "_merged_lengths", lambda words: merged.extend(words) or merge(words)
    )
    counter.count(pa.array(["the house of qzxjv and qzxjv"]))
    assert merged == ["qzxjv"]


@pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER, CHAT_TOKENIZER, PACKING_TOKENIZER]
)
def test_counts_match_reference_tokenizer(spark, samples, name):
    definition = read_tokenizer(name)
    if name.endswith(".model"):
        tokenizer = SentencePieceProcessor(model_proto=definition)
    else:
        tokenizer = load_tokenizer(definition)
    texts = [row["text"] for row in read_table_rows(samples / "sf0.001", "documents")]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(0, 50_000), *texts]),
        (None, "a a"),
        (None, "a a"),
    ]
    counts_df = count_tokens(
        with_clashing_columns(documents(spark, rows)), name, limit=2
    )
    sizes = [
        (n, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for n, text in rows
    ]
    assert to_multiset(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")
    ) == to_multiset((*size, size[2] > 2) for size in sizes)
    assert "Exchange" not in get_physical_plan(counts_df)


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(count_tokens(documents(spark, []), COUNTING_TOKENIZER)) == []
