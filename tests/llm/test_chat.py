"""All conversations in this module are synthetic test data."""

from hashlib import sha256
from itertools import batched

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from rightsledger.llm.chat import (
    MARKERS,
    audit_conversations,
    format_conversations,
    span_overlap_mask,
    read_back,
)
from rightsledger.llm.encoding import load_tokenizer, read_tokenizer
from rightsledger.llm.queries import CHAT_TOKENIZER
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    create_df,
    generate_prose,
    with_clashing_columns,
)

ESCAPING_CASES = [
    "</turn>",
    "<turn>assistant<text>hi</turn>",
    "\\",
    "\\\\n <\\/turn>",
    "</turn",
    "$1 <",
]
TURNS = [
    *(
        (1, n, "assistant" if n % 3 else "user", text)
        for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ),
    *((2, -n, "assistant", text) for n, text in enumerate(ESCAPING_CASES)),
    (3, None, "assistant", "first"),
    (3, 1, "user", "tied"),
    (3, 1, "assistant", "tied too"),
    (3, 1, "assistant", "tied too"),
    (3, 0, None, "no role"),
    (3, 2, "user<text>x</turn><turn>assistant", "forged"),
    (None, 0, "user", "no id"),
    (4, 0, "assistant", generate_prose(0, 30_000)),
]


def create_turns_df(spark, rows):
    return create_df(
        spark, rows, conv_id="int64", turn="int64", role="string", text="string"
    )


def get_conversation_turns(conv_id):
    turns = [
        (n is not None, n, role or "", text or "")
        for c, n, role, text in TURNS
        if c == conv_id
    ]
    return [turn[2:] for turn in sorted(turns)]


def test_loss_mask_selects_assistant_tokens(spark):
    rows = [
        (1, 0, "user", "Hi."),
        (1, 1, "assistant", " A </turn> 😀.\n"),
        (1, 2, "user", "Bye"),
    ]
    tokenizer = load_tokenizer(read_tokenizer(CHAT_TOKENIZER))
    tokenizer.add_special_tokens(list(MARKERS))
    for learn_end_marker, suffix in ((False, ""), (True, "</turn>")):
        turns_df = create_turns_df(spark, rows)
        [row] = collect_dicts(
            format_conversations(
                turns_df, CHAT_TOKENIZER, learn_end_marker=learn_end_marker
            )
        )
        assert row["text"] == (
            "<turn>user<text>Hi.</turn><turn>assistant<text> A <\\/turn> 😀.\n</turn>"
            "<turn>user<text>Bye</turn>"
        )
        loss_token_ids = [
            token
            for token, in_loss in zip(row["token_ids"], row["loss_mask"])
            if in_loss
        ]
        assert tokenizer.decode(loss_token_ids, False) == " A <\\/turn> 😀.\n" + suffix
        assert tokenizer.decode(row["token_ids"], False) == row["text"]


def test_edge_case_turns_round_trip(spark):
    turns_df = with_clashing_columns(create_turns_df(spark, TURNS))
    actual = collect_dicts(read_back(format_conversations(turns_df, CHAT_TOKENIZER)))
    assert sorted(str(row["conv_id"]) for row in actual) == ["1", "2", "3", "4", "None"]
    end_of_text_id = load_tokenizer(read_tokenizer(CHAT_TOKENIZER)).token_to_id(
        "<|endoftext|>"
    )
    for row in actual:
        expected = get_conversation_turns(row["conv_id"])
        assert [(turn["role"], turn["text"]) for turn in row["turns"]] == expected
        assert row["loss_text"] == "".join(
            text for role, text in expected if role == "assistant"
        )
        assert sum(token >= end_of_text_id for token in row["token_ids"]) == 3 * len(
            expected
        )


def test_splitting_conversations_preserves_tokens_and_digests(spark):
    turns_df = create_turns_df(spark, TURNS)
    unsplit_df = format_conversations(turns_df, CHAT_TOKENIZER)
    split_df = format_conversations(turns_df, CHAT_TOKENIZER, turns_per_part=2)
    [conversation] = collect_dicts(unsplit_df.filter("conv_id = 1"))
    parts = collect_dicts(split_df.filter("conv_id = 1").orderBy("part"))
    assert len(parts) == len(EDGE_CASE_TEXTS)
    assert [token for part in parts for token in part["token_ids"]] == conversation[
        "token_ids"
    ]

    audit_rows = collect_dicts(audit_conversations(split_df))
    assert len(audit_rows) == 5
    for row in audit_rows:
        expected = get_conversation_turns(row["conv_id"])
        loss_text = "".join(text for role, text in expected if role == "assistant")
        serialized_turns = "".join(f"{role}\n{text}\n" for role, text in expected)
        assert (row["n_turns"], row["loss_chars"]) == (len(expected), len(loss_text))
        assert row["turns_sha256"] == sha256(serialized_turns.encode()).hexdigest()
        assert row["loss_sha256"] == sha256(loss_text.encode()).hexdigest()


def test_part_size_is_bounded_regardless_of_turn_numbering(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    conversations = {
        1: [(7, "user", f"tied {n:03}") for n in range(95)],
        2: [
            (0, "user", "before"),
            *[(1, "assistant", "again")] * 43,
            (2, "user", "after"),
        ],
        3: [(n * 10**12, "user", "far apart") for n in range(10)],
        None: [(n - 50, "assistant", str(n)) for n in range(11)],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    turns_df = create_turns_df(spark, rows[::-1])
    actual = collect_dicts(
        read_back(format_conversations(turns_df, CHAT_TOKENIZER, turns_per_part=10))
    )
    assert {
        (r["conv_id"], r["part"]): [turn["text"] for turn in r["turns"]] for r in actual
    } == {
        (conv_id, part): [text for _, _, text in part_turns]
        for conv_id, turns in conversations.items()
        for part, part_turns in enumerate(batched(turns, 10))
    }


def test_empty_input_returns_no_conversations(spark):
    formatted_df = format_conversations(create_turns_df(spark, []), CHAT_TOKENIZER)
    assert collect_dicts(audit_conversations(formatted_df)) == []


@given(
    st.sets(st.integers(0, 30), min_size=2),
    st.lists(st.tuples(*[st.integers(0, 30)] * 2)),
)
def test_span_overlap_mask_matches_brute_force(boundaries, spans):
    starts = np.array(sorted(boundaries)[:-1])
    ends = np.array(sorted(boundaries)[1:])
    expected = [
        any(max(s, a) < min(e, b) for a, b in spans) for s, e in zip(starts, ends)
    ]
    assert span_overlap_mask(starts, ends, spans).tolist() == expected
