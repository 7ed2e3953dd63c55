r"""Renders canonical turns in the ChatML template, with a loss mask, and parses them back.

    <|im_start|>user
    Hello<|im_end|>

To prevent control token injection, `<|` is escaped as `<\|`, and an existing run of backslashes
between those two characters gains one more. The text is otherwise unchanged. Roles are
percent-encoded, which leaves standard role names unchanged. Everything runs in the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from tidemark.llm.frames import unique_column_name

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TURN_PATTERN = rf"(?s){re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n"


def format_chats(
    chats: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    train_on_end_token: bool = False,
    turns_column: str = "turns",
) -> DataFrame:
    """Add the `formatted` text and `loss_spans` for each array of turns.

    Each turn with a role in `trained_roles` gets one span (start, end) over its text, in zero-based
    code points, end exclusive. A null role or text is treated as empty. An empty array yields an
    empty string, and a null array yields nulls. Rows are formatted independently, so duplicates
    are preserved and empty input yields empty output.
    """

    def render_turn(turn: Column) -> Column:
        role = coalesce(turn["role"], lit(""))
        return struct(
            concat(lit(TURN_START), url_encode(role), lit("\n")).alias("head"),
            escape_control_tokens(coalesce(turn["text"], lit(""))).alias("body"),
            role.isin(*trained_roles).alias("trained"),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(turn["head"])
        end = start + length(turn["body"])
        span_end = end + len(TURN_END) if train_on_end_token else end
        span = struct(start.alias("start"), span_end.alias("end"))
        prev_spans = acc["spans"]
        spans = when(turn["trained"], array_append(prev_spans, span)).otherwise(
            prev_spans
        )
        return struct((end + len(TURN_END) + 1).alias("length"), spans.alias("spans"))

    rendered_column = unique_column_name(chats, "_rendered")
    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial_state = struct(lit(0).alias("length"), empty_spans.alias("spans"))
    turn_texts = transform(
        rendered_column, lambda t: concat(t["head"], t["body"], lit(f"{TURN_END}\n"))
    )
    new_columns = {
        "formatted": array_join(turn_texts, ""),
        "loss_spans": aggregate(rendered_column, initial_state, accumulate_spans)[
            "spans"
        ],
    }
    chats = chats.withColumn(rendered_column, transform(turns_column, render_turn))
    return chats.withColumns(new_columns).drop(rendered_column)


def escape_control_tokens(text: Column) -> Column:
    """Escape every sequence that could start a control token."""
    return regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape_control_tokens(text: Column) -> Column:
    """Invert `escape_control_tokens`."""
    return regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into turns (role, text)."""
    roles, texts = (
        regexp_extract_all(formatted, lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return zip_with(
        roles,
        texts,
        lambda role, text: struct(
            url_decode(role).alias("role"), unescape_control_tokens(text).alias("text")
        ),
    )


def extract_loss_span_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by each span of the loss mask."""

    def extract_span(span: Column) -> Column:
        return unescape_control_tokens(
            substring(formatted, span["start"] + 1, span["end"] - span["start"])
        )

    return transform(loss_spans, extract_span)
