"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tests.building import collect_row_counts, create_df, collect_rows
from tests.llm.corpora import uses_python_udf
from tillhouse.llm.chat import (
    ChatTemplate,
    compute_conversation_digests,
    resolve_final_messages,
    format_chats,
    render_conversations,
    parse_turns,
)

EVENT_SCHEMA = (
    "conv_id long, turn long, seq long, action string, role string, text string"
)
MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"


def test_final_messages_match_sequential_event_replay(spark):
    rng, events, state = random.Random(1), [], {}
    for seq in range(1500):
        turn_key, text = (rng.randrange(30), rng.randrange(6)), rng.choice(
            [None, f"<{seq}>"]
        )
        action = rng.choice(
            ["message", "edit", "regenerate", "delete", "typing", None, *["delta"] * 8]
        )
        events.append((*turn_key, seq, action, "assistant", text))
        if action in ("message", "edit", "regenerate"):
            state[turn_key] = text or ""
        elif action == "delete":
            state[turn_key] = None
        elif action == "delta" and state.get(turn_key, "") is not None:
            state[turn_key] = state.get(turn_key, "") + (text or "")
    delivered_events = rng.sample(events + events[::3], len(events) + len(events[::3]))
    messages_df = resolve_final_messages(
        create_df(spark, EVENT_SCHEMA, delivered_events).repartition(4)
    )
    assert collect_row_counts(messages_df) == collect_row_counts(
        [
            (*turn_key, "assistant", text)
            for turn_key, text in state.items()
            if text is not None
        ]
    )


def test_format_chats_handles_nulls_and_sequence_ties(spark):
    events = [
        (None, None, None, "message", None, None),
        (1, 0, 5, "delta", None, "lo"),
        (1, 0, 5, "message", "user", "Hel"),
        (1, 0, None, "delta", "system", "lost"),
    ]
    events_df = create_df(spark, EVENT_SCHEMA, events).withColumns(
        {"log": F.lit(1), "current": F.lit(2), "part": F.lit(3)}
    )
    assert collect_row_counts(
        format_chats(events_df), "conv_id", "formatted"
    ) == collect_row_counts(
        [
            (None, "<|im_start|><|im_sep|><|im_end|>"),
            (1, "<|im_start|>user<|im_sep|>Hello<|im_end|>"),
        ]
    )
    assert format_chats(events_df.limit(0)).count() == 0 and not uses_python_udf(
        format_chats(events_df)
    )


def test_loss_mask_covers_exactly_the_assistant_text(spark):
    messages = [
        (1, 0, "user", "😀?"),
        (1, 1, "assistant", "a</s>"),
        (1, 1, "assistant", "a</s>"),
        (1, 2, None, None),
    ]
    ((formatted, spans),) = collect_rows(
        render_conversations(create_df(spark, MESSAGE_SCHEMA, messages)),
        "formatted",
        "loss_spans",
    )
    expected_prefix = "<|im_start|>user<|im_sep|>😀?<|im_end|><|im_start|>assistant<|im_sep|>a<\\/s><|im_end|>"
    assert formatted.startswith(expected_prefix)
    assert [formatted[span["start"] : span["end"]] for span in spans] == [
        "a<\\/s>"
    ] * 2 and spans[0] != spans[1]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<s>", "[INST]", "</s>", ("aa", "[/INST]"))],
)
def test_escaping_prevents_turn_injection_and_round_trips(spark, template):
    rng = random.Random(2)
    control_tokens = [
        template.opening,
        template.separator,
        template.closing,
        *template.reserved,
    ]
    fragments = [
        *control_tokens,
        *(token[:3] for token in control_tokens),
        "\\",
        "\\\\",
        "\n",
        "$0",
        "a",
        "😀",
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    messages = [
        (1, turn, generate_adversarial_text(), generate_adversarial_text())
        for turn in range(200)
    ]
    rendered_df = render_conversations(
        create_df(spark, MESSAGE_SCHEMA, messages), template
    )
    formatted, turns = rendered_df.select(
        "formatted", parse_turns(F.col("formatted"), template)
    ).first()
    assert [formatted.count(token) for token in control_tokens] == [200] * 3 + [
        0
    ] * len(template.reserved)
    assert [tuple(turn) for turn in turns] == [message[2:] for message in messages]


def test_long_conversation_is_chunked_and_round_trips(spark):
    turns = [
        (
            "assistant" if turn % 2 else "user",
            f"é{turn}" * (200_000 if turn == 7 else 1),
        )
        for turn in range(1000)
    ]
    rendered_df = render_conversations(
        create_df(
            spark,
            MESSAGE_SCHEMA,
            [(1, turn, *message) for turn, message in enumerate(turns)],
        )
    )
    assert rendered_df.count() == 4
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for _, text in turns[1::2])
    full_digest, assistant_digest = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (full_text, assistant_text)
    )
    digests_df = compute_conversation_digests(rendered_df).drop("formatted_chars")
    assert collect_rows(digests_df) == [
        (1, 1000, full_digest, len(assistant_text), assistant_digest)
    ]


@pytest.mark.parametrize(
    "markers", [("#", "::", "</s>"), ("<s>", "\\n", "</s>"), ("<s>", "->", "###")]
)
def test_template_rejects_markers_vulnerable_to_injection(markers):
    with pytest.raises(ValueError, match="control string|overlap"):
        ChatTemplate(*markers)
