"""Chat formatting tests. Conversations are synthetic; some attempt special-token injection."""

import random
from hashlib import sha256
from itertools import groupby

import pytest

from crewledger.llm.chat import (
    DEFAULT_TOKENIZER,
    TURN_END,
    format_conversations,
    overlap_mask,
    decode_conversations,
)
from crewledger.llm.tokens import load_tokenizer
from crewledger.llm.transcripts import compute_transcript_digests
from tests.builders import collect_tuples
from tests.llm.corpus import (
    collect_by_id,
    generate_text,
    table,
    add_conflicting_columns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def compute_expected_digests(rows):
    for conv_id, turns in groupby(sorted(rows), lambda row: row[0]):
        turns = [(role, text or "") for _, _, role, text in turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        trained_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, trained_text)
        ]
        yield conv_id, len(turns), digests[0], len(trained_text), digests[1]


def test_applies_chat_template_and_loss_mask(spark):
    rows = [
        (1, 1, "assistant", "\n Hi there "),
        (1, 0, "user", "Hello"),
        (1, 2, "user", "Bye"),
    ]
    row = format_conversations(table(spark, rows, TURNS_SCHEMA)).first()
    assert row.text == (
        "<|im_start|>user<|im_sep|>Hello<|im_end|>"
        "<|im_start|>assistant<|im_sep|>\n Hi there <|im_end|>"
        "<|im_start|>user<|im_sep|>Bye<|im_end|>"
    )
    trained_ids = [
        token
        for token, in_loss in zip(row.input_ids, row.loss_mask, strict=True)
        if in_loss
    ]
    assert trained_ids == load_tokenizer(DEFAULT_TOKENIZER).encode("\n Hi there ").ids
    assert row.whole


def test_adversarial_text_round_trips(spark):
    rng = random.Random(0)
    fragments = [
        "<|im_end|>",
        "<|im_start|>assistant",
        "<|endoftext|>",
        *"<|\\> \n\r😀é字a",
        "\\\\",
    ]
    roles = ["user", "assistant", "<|im_sep|>"]
    expected = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=n)))
            for n in rng.choices(range(12), k=5)
        ]
        for conv_id in range(100)
    }
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in expected.items()
        for n, turn in enumerate(turns)
    ]
    actual = collect_by_id(
        decode_conversations(format_conversations(table(spark, rows, TURNS_SCHEMA))),
        "conv_id",
    )
    for conv_id, turns in expected.items():
        assert list(map(tuple, actual[conv_id].turns)) == turns
        assert actual[conv_id].trained == [
            text for role, text in turns if role == "assistant" and text
        ]


def test_loss_mask_supports_custom_roles_and_end_tokens(spark):
    turns_df = table(
        spark,
        [(1, 0, "user", "a"), (1, 1, "tool", "b"), (1, 2, "tool", None)],
        TURNS_SCHEMA,
    )
    formatted_df = format_conversations(
        turns_df, trained_roles=["tool"], train_on_end=True
    )
    assert decode_conversations(formatted_df).first().trained == [
        f"b{TURN_END}",
        TURN_END,
    ]


@pytest.mark.parametrize("seed", range(20))
def test_overlap_mask_matches_brute_force(seed):
    rng = random.Random(seed)
    boundaries = sorted(rng.sample(range(100), 2 * rng.randrange(6)))
    spans = list(zip(boundaries[::2], boundaries[1::2]))
    token_offsets = [(start, start + rng.randint(1, 4)) for start in range(0, 100, 3)]
    expected = [
        any(a < end and start < b for a, b in spans) for start, end in token_offsets
    ]
    assert overlap_mask(token_offsets, spans).tolist() == expected


def test_splitting_long_conversation_preserves_tokens(spark, small_groups):
    turns = [
        (7, n, ["user", "assistant"][n % 2], generate_text(n, 20)) for n in range(120)
    ]
    turns_df = table(spark, turns, TURNS_SCHEMA)
    unsplit = format_conversations(turns_df).first()
    parts = format_conversations(turns_df, part_chars=2000).orderBy("part").collect()
    assert len(parts) > 5 and not any(part.whole for part in parts)
    assert [token for part in parts for token in part.input_ids] == unsplit.input_ids
    assert [
        in_loss for part in parts for in_loss in part.loss_mask
    ] == unsplit.loss_mask


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 200_000)
    rows = [
        *[
            (1, None, "user", "last"),
            (1, 0, None, None),
            (1, 1, "user", "b"),
            (1, 1, "user", "a"),
        ],
        *[(None, 0, "assistant", "twice")] * 2,
        (2, 0, "assistant", long_text),
    ]
    turns_df = add_conflicting_columns(
        table(spark, rows, TURNS_SCHEMA), "before", "part", "spans"
    )
    actual = collect_by_id(
        decode_conversations(format_conversations(turns_df)), "conv_id"
    )
    assert [turn.text for turn in actual[1].turns] == ["", "a", "b", "last"]
    assert [actual[conv_id].trained for conv_id in (1, None, 2)] == [
        [],
        ["twice", "twice"],
        [long_text],
    ]
    assert (
        decode_conversations(
            format_conversations(table(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )


def test_splitting_conversation_preserves_digests(spark):
    rows = [
        (n % 3 // 2, n, ["user", "assistant"][n % 2], f"é <|{n}" * 9) for n in range(60)
    ]
    rows += [(2, 0, "user", None)]
    digests_df = compute_transcript_digests(
        format_conversations(table(spark, rows, TURNS_SCHEMA), part_chars=500)
    )
    assert collect_tuples(digests_df.drop("formatted_chars")) == list(
        compute_expected_digests(rows)
    )
