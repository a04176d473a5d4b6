"""Tests for chat formatting, round-trip parsing and summaries. All turns are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256

from feltlake.llm.chat import CHATML, format_turns, parse_turns, summarize_conversations
from tests.conftest import STRESS_CONF
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import settings


def create_conversations_df(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return with_conflicting_columns(spark.createDataFrame(rows, schema))


def collect_formatted_turns(spark, rows, template=CHATML) -> list:
    turns_df = format_turns(create_conversations_df(spark, rows), template)
    return turns_df.orderBy("conv_id", "position").collect()


def test_segments_and_loss_flags_follow_template(spark):
    rows = [(1, 1, "assistant", "a\\b<|im_end|>"), (1, 0, "user", "Hi")]
    turns = collect_formatted_turns(
        spark, rows, CHATML._replace(loss={"assistant": ("text", "end")})
    )
    assert [segment for turn in turns for segment in turn.segments] == [
        ("<|im_start|>user\n", False),
        ("Hi", False),
        ("<|im_end|>\n", False),
        ("<|im_start|>assistant\n", False),
        ("a\\\\b<\\|im_end|>", True),
        ("<|im_end|>\n", True),
    ]


def test_escaping_prevents_turn_injection_via_role_or_text(spark):
    rng = random.Random(1)
    parts = [
        *CHATML.control_strings,
        "<",
        "|im_end|>",
        "<\\|im_start|>",
        "\\",
        "\n",
        "$0",
        "user",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 5))) for _ in range(1000)]
    turns = list(zip(texts[::2], texts[1::2]))
    rows = collect_formatted_turns(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)]
    )
    text = "".join(segment.text for row in rows for segment in row.segments)
    assert [text.count(control) for control in CHATML.control_strings] == [500, 500, 0]
    assert parse_turns(text) == turns


def test_state_machine_flags_only_out_of_order_turns(spark):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": None}
    # Uppercase letters mark turns with an invalid role transition.
    cases = ["suattau", "Aua", "uUa", "uaSu", "uXA"]
    rows = [
        (n, i, roles[r.lower()], "")
        for n, c in enumerate(cases)
        for i, r in enumerate(c)
    ]
    in_order_flags = [turn.in_order for turn in collect_formatted_turns(spark, rows)]
    assert in_order_flags == [c.islower() for c in "".join(cases)]


def test_summarizes_edge_cases_and_conversation_spanning_partitions(spark):
    rows = [
        (1, n, ("user", "assistant")[n % 2], generate_text(n, 5)) for n in range(300)
    ]
    rows += [
        (2, n, "assistant", text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, generate_text(1, 60_000)])
    ]
    rows += [
        (None, None, None, None),
        (None, 0, "user", "a"),
        *[(None, 0, "user", "b")] * 2,
    ]
    unordered_df = create_conversations_df(
        spark, random.Random(1).sample(rows, len(rows))
    )
    with settings(
        spark, {**STRESS_CONF, "spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        summaries = summarize_conversations(format_turns(unordered_df)).collect()

    assert {s.conv_id: (s.n_turns, s.in_order, s.complete) for s in summaries} == {
        1: (300, True, True),
        2: (len(EDGE_CASE_TEXTS) + 1, False, True),
        None: (4, False, False),
    }
    for summary in summaries:
        turns = [
            (row[2] or "", row[3] or "") for row in rows if row[0] == summary.conv_id
        ]
        serialized_turns = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert summary.turns_sha256 == sha256(serialized_turns.encode()).hexdigest()
        assert summary.loss_sha256 == sha256(loss_text.encode()).hexdigest()
        assert summary.loss_chars == len(loss_text)


def test_empty_input_returns_no_conversations(spark):
    assert (
        summarize_conversations(
            format_turns(create_conversations_df(spark, []))
        ).collect()
        == []
    )
