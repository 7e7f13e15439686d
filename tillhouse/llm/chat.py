"""Reconstruct conversations from event logs and render them for training, using only DataFrame operations.

A log has one row per event, with `conv_id`, the message's `turn`, the event's `seq` within the conversation,
`action`, `role` and `text`. The actions are:

- "message", "edit" and "regenerate": create or replace the message with this text, which may be null if deltas follow;
- "delta": append this streamed text to the message;
- "delete": remove the message and ignore later deltas until it is recreated.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.documents import text_of

# Longer conversations are split across rows so that no task or row has to hold an entire conversation.
TURNS_PER_PART = 256

_START_ACTIONS = ["message", "edit", "regenerate"]


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as `opening`, role, `separator`, text and `closing`.

    These markers and the `reserved` strings are escaped in roles and text by inserting a backslash after their first
    character, and existing backslashes are doubled. This prevents turn injection and keeps escaping reversible.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    # Control strings from other common templates, which a tokenizer may also treat as special tokens.
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        markers = (self.opening, self.separator, self.closing)
        if any(len(token) < 2 or "\\" in token for token in (*markers, *self.reserved)):
            raise ValueError(
                "a control string needs at least two characters and no backslash"
            )
        suffixes = [marker[i:] for marker in markers for i in range(1, len(marker))]
        has_nested_marker = sum(
            inner in outer for inner in markers for outer in markers
        ) > len(markers)
        if has_nested_marker or any(
            marker.startswith(suffix) for marker in markers for suffix in suffixes
        ):
            raise ValueError(
                "the markers must not overlap, or the end of a text could complete one"
            )

    def escape(self, text: Column) -> Column:
        control_tokens = (self.opening, self.separator, self.closing, *self.reserved)
        patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in control_tokens
        )
        return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(
    events: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render the final messages of an event log; see `resolve_final_messages` and `render_conversations`."""
    return render_conversations(resolve_final_messages(events), template)


def resolve_final_messages(events: DataFrame) -> DataFrame:
    """Return the final `role` and `text` for each `turn` of each conversation, regardless of event arrival order.

    Events are deduplicated and sorted by `seq`, nulls first. Ties are ordered with deltas last, then by content.
    Events with a null or unknown action are ignored. Null text is treated as empty, and the role is the last non-null
    one, or empty if there is none. A null `conv_id` or `turn` is a valid grouping key. Other columns are ignored, and
    an empty log yields no messages.
    """
    action = F.col("action")
    event = F.struct(
        "seq",
        (action == "delta").alias("is_delta"),
        action,
        "role",
        text_of("text").alias("text"),
    )
    valid_events = events.filter(action.isin(*_START_ACTIONS, "delta", "delete"))
    logs = valid_events.groupBy("conv_id", "turn").agg(
        F.sort_array(F.collect_set(event)).alias("log")
    )

    log = F.col("log")
    last_start = F.array_max(
        F.transform(log, lambda entry, i: F.when(entry["is_delta"], 0).otherwise(i))
    )
    current = logs.withColumn("current", F.slice(log, last_start + 1, F.size(log)))
    return current.filter("current[0].action <> 'delete'").select(
        "conv_id",
        "turn",
        F.coalesce(
            F.try_element_at(F.array_compact(log["role"]), F.lit(-1)), F.lit("")
        ).alias("role"),
        F.concat_ws("", "current.text").alias("text"),
    )


def render_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Collection[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return one row per conversation `part`, with its `formatted` text and the `loss_spans` to train on.

    Concatenating the parts in order gives the full conversation. Each span covers the escaped text of a message from
    one of the `trained_roles`, as [`start`, `end`) in code points. Messages with the same turn are all kept, ordered by
    role and text, and a null turn sorts first in part 0. A null role or text is treated as empty.
    """
    header = F.concat(
        F.lit(template.opening),
        template.escape(text_of("role")),
        F.lit(template.separator),
    )
    turns = messages.select(
        "conv_id",
        F.zeroifnull(F.floor(F.col("turn") / turns_per_part)).alias("part"),
        "turn",
        header.alias("head"),
        template.escape(text_of("text")).alias("body"),
        F.col("role").isin(*trained_roles).alias("trained"),
    )
    sort_keys = ["turn", "head", "body"]
    window = (
        Window.partitionBy("conv_id", "part")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.sum(F.length("head") + F.length("body") + len(template.closing)).over(
        window
    ) - len(template.closing)
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    sorted_turns = F.sort_array(F.collect_list(F.struct(*sort_keys)))
    texts = F.transform(
        sorted_turns,
        lambda turn: F.concat(turn["head"], turn["body"], F.lit(template.closing)),
    )
    return (
        turns.withColumn("end", end)
        .groupBy("conv_id", "part")
        .agg(
            F.concat_ws("", texts).alias("formatted"),
            F.sort_array(F.collect_list(F.when(F.col("trained"), span))).alias(
                "loss_spans"
            ),
        )
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse rendered text into the `role` and `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        content = F.substr(turn, F.lit(len(template.opening) + 1))
        role, text = (
            template.unescape(F.substring_index(content, template.separator, side))
            for side in (1, -1)
        )
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(template.closing)), ""), parse_turn
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the text of the loss spans in order and unescape it."""
    texts = F.transform(
        loss_spans,
        lambda span: F.substr(
            formatted, span["start"] + 1, span["end"] - span["start"]
        ),
    )
    return ChatTemplate.unescape(F.concat_ws("", texts))


def compute_conversation_digests(
    rendered: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and SHA-256 digests of each parsed conversation to verify an export against its source.

    Digests cover entire conversations, so unlike rendering, this collects each conversation into a single row.
    """
    formatted, eol = F.col("formatted"), F.lit("\n")
    lines = F.transform(
        parse_turns(formatted, template),
        lambda turn: F.concat(turn["role"], eol, turn["text"], eol),
    )
    parsed = F.struct(
        "part",
        lines.alias("turns"),
        extract_loss_text(formatted, F.col("loss_spans")).alias("loss"),
    )
    conversations = rendered.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(parsed)).alias("parts"),
        F.sum(F.length(formatted)).alias("formatted_chars"),
    )
    turns = F.flatten("parts.turns")
    loss_text = F.concat_ws("", "parts.loss")
    return conversations.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", turns), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )
