"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate
from random import Random

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from junctura.llm import chat
from tests.build import make_df
from tests.llm.corpus import with_clashing_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

tricky_text = st.lists(
    st.sampled_from(
        ["<|im_start|>", "<|im_end|>", "<", "|", "\\", "\n", "a", "b", "%0A", "😀"]
    )
).map("".join)


def loss_span_texts(text: str, spans) -> list[str]:
    return [text[span.text_start : span.text_end] for span in spans if span.loss]


@given(
    st.lists(
        st.tuples(st.just("assistant") | tricky_text, tricky_text),
        min_size=1,
        max_size=5,
    )
)
def test_chatml_round_trips_any_conversation(turns):
    [(text, spans)] = chat.render_incrementally(turns, chat.chatml, ["assistant"])
    assert chat.parse_chatml(text) == turns
    assert text.count("<|im_start|>") == text.count("<|im_end|>") == len(turns)
    assert [text[span.start : span.end] for span in spans] == [
        chat.chatml([t]) for t in turns
    ]
    answers = [content for role, content in turns if role == "assistant"]
    assert list(map(chat.unescape, loss_span_texts(text, spans))) == answers


def test_bos_eos_and_trimming_are_not_history_rewrites():
    def template(turns):
        return (
            "<s>" + "".join(f"[{role}]{text.strip()};" for role, text in turns) + "</s>"
        )

    turns = [("a", " a "), ("b", "a"), ("a", "")]
    [(text, spans)] = chat.render_incrementally(turns, template, ["a"])
    assert [text[span.start : span.end] for span in spans] == [
        "<s>[a]a;",
        "[b]a;",
        "[a];</s>",
    ]
    assert loss_span_texts(text, spans) == ["a", ""]


def test_splits_conversation_when_template_rewrites_history(spark):
    def render_without_past_reasoning(turns):
        *past_turns, (role, text) = turns
        history = "".join(
            f"{past_role}: {content.split('|')[-1]}\n"
            for past_role, content in past_turns
        )
        return f"{history}{role}: {text}\n"

    messages = ["q1", "think|a1", "q2", "more|a2"]
    rows = [
        (1, n, ("user", "assistant")[n % 2], text) for n, text in enumerate(messages)
    ]
    turns = make_df(
        spark,
        TURNS_SCHEMA,
        [*rows, (2, 0, "user", "q"), (2, 1, "assistant", "think|a")],
    )
    examples = sorted(
        chat.format_conversations(turns, render_without_past_reasoning).collect()
    )
    actual = [
        (*e[:2], e.rewrites_history, loss_span_texts(e.text, e.spans)) for e in examples
    ]
    assert actual == [
        (1, 0, True, ["think|a1"]),
        (1, 2, True, ["more|a2"]),
        (2, 0, False, ["think|a"]),
    ]
    assert examples[1].text == "user: q1\nassistant: a1\nuser: q2\nassistant: more|a2\n"


def test_chunks_long_conversation_without_dropping_turns(spark, as_if_large):
    rng = Random(6)
    turn_numbers = [
        *sorted(rng.sample(range(-(10**6), 10**6), 200)),
        *[10**7] * 30,
        None,
        None,
    ]
    rows = [
        (7, turn, "user", f"{position:03d}")
        for position, turn in enumerate(turn_numbers)
    ]
    turns = make_df(spark, TURNS_SCHEMA, rng.sample(rows, len(rows)))
    examples = sorted(chat.format_conversations(turns, max_turns=8).collect())
    assert "".join(example.text for example in examples) == chat.chatml(
        [row[2:] for row in rows]
    )
    assert all(len(example.spans) <= 8 and not example.whole for example in examples)
    assert all(int(chat.parse_chatml(e.text)[0][1]) == e.first_turn for e in examples)


def test_distributes_skewed_turn_numbers_across_partitions(spark, as_if_wide):
    messages = [
        (0, "system", "begin"),
        *((1, "user", f"{n:03d}") for n in range(600)),
        (2, "assistant", "between"),
        *[(None, "user", "again")] * 600,
    ]
    turns = make_df(
        spark,
        TURNS_SCHEMA,
        [(None, *row) for row in Random(7).sample(messages, len(messages))],
    )
    formatted_df = chat.format_conversations(turns, max_turns=8)
    examples = sorted(formatted_df.withColumn("task", spark_partition_id()).collect())
    assert "".join(example.text for example in examples) == chat.chatml(
        [row[1:] for row in messages]
    )
    expected_starts = accumulate(
        (len(example.spans) for example in examples[:-1]), initial=0
    )
    assert [example.first_turn for example in examples] == list(expected_starts)
    assert (
        max(Counter(example.task for example in examples).values()) < len(examples) / 6
    )


def test_orders_null_and_duplicate_turns_deterministically(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
        (None, 5, "assistant", long_text),
        (None, 4, "user", ""),
    ]
    examples = chat.format_conversations(
        with_clashing_columns(make_df(spark, TURNS_SCHEMA, rows))
    ).collect()
    assert {
        example.conv_id: chat.parse_chatml(example.text) for example in examples
    } == {
        1: [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "last")],
        None: [("user", ""), ("assistant", long_text)],
    }
    assert all(example.whole for example in examples)
    assert chat.format_conversations(make_df(spark, TURNS_SCHEMA, [])).collect() == []
