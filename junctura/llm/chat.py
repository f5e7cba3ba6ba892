"""Format conversations with any chat template and locate each turn in the output.

The template is treated as a black box and applied to successively longer prefixes of the
conversation. The text added by each rendering is the new turn's span. A template that changes
previously rendered text rewrites history, which invalidates the earlier spans.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
)

from junctura.llm.batches import map_records
from junctura.llm.rows import null_safe_key
from junctura.operators.ordering import with_running_sums, with_sort_position
from junctura.operators.skew import join_lookup
from junctura.sources.scratch import materialize

# A turn is a (role, text) pair. A template renders a sequence of turns as a conversation.
Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

_EXAMPLE_COLUMNS = """
    first_turn bigint, text string,
    spans array<struct<role: string, start: int, text_start: int, text_end: int, end: int,
                       loss: boolean>>,
    rewrites_history boolean, whole boolean"""

# How many turn numbers each task counts when a long conversation is split into segments.
_TURNS_PER_CHUNK = 1 << 16

_CHATML_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_MARKER_OPENING = re.compile(r"<(\\*\|)")
_ESCAPED_OPENING = re.compile(r"<\\(\\*\|)")


def chatml(turns: Sequence[Turn]) -> str:
    """Render turns as ChatML, escaping roles and texts so they cannot inject markers."""
    return "".join(
        f"<|im_start|>{quote(role)}\n{escape(text)}<|im_end|>\n" for role, text in turns
    )


def parse_chatml(formatted: str) -> list[Turn]:
    """Parse the output of ``chatml`` back into its original turns."""
    return [
        (unquote(role), unescape(text))
        for role, text in _CHATML_TURN.findall(formatted)
    ]


def escape(text: str) -> str:
    r"""Escape ``<|`` as ``<\|``, ``<\|`` as ``<\\|``, and so on. Other text is unchanged."""
    return _MARKER_OPENING.sub(r"<\\\1", text) if "<" in text else text


def unescape(text: str) -> str:
    return _ESCAPED_OPENING.sub(r"<\1", text)


class Span(NamedTuple):
    """Zero-based code point offsets of a rendered turn and its text. Ends are exclusive."""

    role: str
    start: int
    text_start: int
    text_end: int
    end: int
    loss: bool


def format_conversations(
    turns: DataFrame,
    template: Template = chatml,
    loss_roles: Sequence[str] = ("assistant",),
    max_turns: int = 128,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training examples.

    Each example has the ``conv_id``, the formatted ``text`` and one ``Span`` per turn in
    ``spans``. The loss mask covers the text of spans with ``loss`` set. An example usually holds
    the ``whole`` conversation, but two cases produce several, ordered by ``first_turn``. First,
    conversations are split every ``max_turns`` turns to bound task memory and the cost of
    rendering every prefix. Second, if the template ``rewrites_history``, the example ends before
    the rewrite and the next includes the rewritten turns as context only. Each turn has exactly
    one span across all examples.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Null roles and texts are
    treated as empty, and texts are never truncated. Duplicate rows become duplicate turns. Rows
    with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input
    produces empty output.
    """
    if max_turns < 1:
        raise ValueError("max_turns must be at least 1")

    def build_examples(rows: Iterable[dict]) -> Iterator[tuple]:
        for (conv_id, _), segment in groupby(rows, itemgetter("conv_id", "segment")):
            first_turn = None
            while chunk := list(islice(segment, max_turns)):
                is_short = chunk[0]["before"] is None
                first_turn = (
                    (chunk[0]["before"] or 0) if first_turn is None else first_turn
                )
                chunk_turns = [(row["role"], row["text"]) for row in chunk]
                for text, spans in render_incrementally(
                    chunk_turns, template, loss_roles
                ):
                    is_rewritten = len(spans) < len(chunk_turns)
                    yield conv_id, first_turn, text, spans, is_rewritten, is_short and not is_rewritten
                    first_turn += len(spans)

    sort_keys = (asc_nulls_last("turn"), "role", "text", "before")
    sorted_turns = (
        _with_segments(turns, max_turns)
        .repartition("conv_id", "segment")
        .sortWithinPartitions("conv_id", "segment", *sort_keys)
    )
    id_type = sorted_turns.schema["conv_id"].dataType.simpleString()
    return map_records(
        sorted_turns, build_examples, f"conv_id {id_type}, {_EXAMPLE_COLUMNS}"
    )


def render_incrementally(
    turns: Sequence[Turn], template: Template, loss_roles: Sequence[str]
) -> Iterator[tuple[str, list[Span]]]:
    """Yield the rendered text and its spans before each history rewrite and after the last turn."""
    previous, spans = "", []
    for count, (role, _) in enumerate(turns, start=1):
        current = template(turns[:count])
        text_start, text_end = _locate_last_text(turns[:count], template, len(current))
        start = min(_common_prefix_length(previous, current), text_start)
        if spans and start < spans[-1].text_end:
            yield previous, spans
            start, spans = text_start, []
        elif spans:
            # Any end-of-conversation marker now belongs to the new last turn.
            spans[-1] = spans[-1]._replace(end=start)
        spans.append(
            Span(role, start, text_start, text_end, len(current), role in loss_roles)
        )
        previous = current
    yield previous, spans


def _locate_last_text(
    turns: Sequence[Turn], template: Template, length: int
) -> tuple[int, int]:
    """Locate the last turn's text by rendering two placeholders and comparing the results.

    Searching for the text itself could match a marker or an earlier turn.
    """
    rendered_a, rendered_b = (
        template([*turns[:-1], (turns[-1][0], placeholder)]) for placeholder in "ab"
    )
    start = _common_prefix_length(rendered_a, rendered_b)
    suffix_length = _common_prefix_length(
        rendered_a[start:][::-1], rendered_b[start:][::-1]
    )
    return min(start, length), max(min(start, length), length - suffix_length)


def _common_prefix_length(left: str, right: str) -> int:
    """Return the length of the longest common prefix."""
    if right.startswith(left):
        return len(left)
    return bisect_left(
        range(len(left)), True, key=lambda n: not right.startswith(left[: n + 1])
    )


def _with_segments(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add ``before`` (the count of preceding rows) and ``segment``, null for short conversations.

    Both are computed from ids and turn numbers, so texts are shuffled only once. The exception
    is when more than ``max_turns`` rows of a conversation share a turn number.
    """
    rows = turns.select(
        null_safe_key("conv_id").alias("conversation"),
        null_safe_key(col("turn").cast("long")).alias("place"),
        *(
            coalesce(make_valid_utf8(name), lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    long_convs = (
        rows.groupBy("conversation")
        .count()
        .filter(col("count") > max_turns)
        .drop("count")
    )
    turn_keys = join_lookup(
        rows.select("conversation", "place"),
        materialize(long_convs),
        ["conversation"],
        "semi",
    )
    running_counts = with_running_sums(
        turn_keys.groupBy("conversation", "place").count(),
        ["conversation"],
        "place.value NULLS LAST",
        expr(f"coalesce(place.value div {_TURNS_PER_CHUNK}, {2**62}L)"),
        {"so_far": "count"},
    )
    offset_expr = "so_far - count AS before"
    skew_expr = f"count > {max_turns:d} AS crowded"
    offsets = materialize(
        running_counts.selectExpr("conversation", "place", offset_expr, skew_expr)
    )
    joined = join_lookup(rows, offsets, ["conversation", "place"], "left")
    if not offsets.filter("crowded").isEmpty():
        joined = joined.filter("crowded IS NOT TRUE").union(
            _break_turn_ties(joined.filter("crowded"))
        )
    return joined.selectExpr(
        "conversation.value AS conv_id",
        f"before div {max_turns:d} AS segment",
        "before",
        "place.value AS turn",
        "role",
        "text",
    )


def _break_turn_ties(tied_rows: DataFrame) -> DataFrame:
    """Add each row's offset within its turn to ``before`` so ties can be split across segments."""
    turn_key = ["conversation", "place"]
    ranked = with_sort_position(tied_rows, *turn_key, "role", "text")
    turn_starts = materialize(
        ranked.groupBy(*turn_key).agg(expr("min(position) AS first"))
    )
    offset = expr("before + position - first")
    return (
        join_lookup(ranked, turn_starts, turn_key)
        .withColumn("before", offset)
        .select(*tied_rows.columns)
    )
