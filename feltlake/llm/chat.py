"""Format conversations for training and build loss masks using a declarative chat template.

The template defines the markup and a finite-state machine over roles. Each turn remains a separate
row, so formatting a conversation of any length can be distributed across tasks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection, Iterable, Iterator, Mapping
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feltlake.llm.expressions import clean_text
from feltlake.plans.ordered import count, lag_aggregate, add_running_aggregates

_ESCAPE_CHAR = "\\"
_ROWS_PER_BATCH = 1024
_SUMMARY_SCHEMA = """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint,
    loss_sha256 string, formatted_chars bigint, in_order boolean, complete boolean"""


class ChatTemplate(NamedTuple):
    """A template that renders a turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    ``control_strings`` never appear in a formatted role or text; each must have at least two
    characters and no backslash. ``role_end`` must be a single character.

    The state machine tracks the previous role: ``first_roles`` can start a conversation,
    ``next_roles`` lists the valid transitions from each role, and a complete conversation ends with
    one of ``last_roles``. ``loss`` maps each role to the segments included in the training loss:
    any of ``header``, ``text`` and ``end``.
    """

    turn_start: str
    role_end: str
    turn_end: str
    control_strings: Collection[str]
    first_roles: Collection[str]
    next_roles: Mapping[str, Collection[str]]
    last_roles: Collection[str]
    loss: Mapping[str, Collection[str]]


CHATML = ChatTemplate(
    turn_start="<|im_start|>",
    role_end="\n",
    turn_end="<|im_end|>\n",
    control_strings=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
    first_roles=("system", "user"),
    next_roles={
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    },
    last_roles=("assistant",),
    loss={"assistant": ("text",)},
)


def format_turns(
    conversations: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Apply the chat template to each row of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, a 1-based ``position``, ``role``, ``in_order`` (the role transition is
    valid), ``may_end`` (the conversation can end after this turn) and ``segments``, an array of
    ``text`` and ``loss`` structs. Control strings are escaped by inserting a backslash after their
    first character, and existing backslashes are doubled.

    No turns are dropped; out-of-order turns and duplicate rows are flagged instead. A null role or
    text is treated as an empty string. Turns are ordered by ``turn``, nulls first, then by role and
    text. Rows with a null ``conv_id`` form one conversation. Texts are never truncated, other
    columns are ignored, and empty input produces an empty result.
    """
    turns = conversations.select(
        "conv_id",
        "turn",
        clean_text("role").alias("role"),
        clean_text("text").alias("text"),
    )
    numbered_turns = add_running_aggregates(
        turns,
        ["conv_id"],
        turns.columns[1:],
        position=count(),
        last=lag_aggregate(["turn", "role"]),
    )
    role = F.col("role")
    previous_role = F.col("last.role")
    is_valid_transition = F.when(
        previous_role.isNull(), role.isin(*template.first_roles)
    )
    for from_role, allowed_roles in template.next_roles.items():
        is_valid_transition = is_valid_transition.when(
            previous_role == from_role, role.isin(*allowed_roles)
        )

    def build_segment(segment_name: str, *texts: Column | str) -> Column:
        loss_roles = [
            role_name
            for role_name, loss_segments in template.loss.items()
            if segment_name in loss_segments
        ]
        text = F.concat(*map(F.lit, texts))
        return F.struct(text.alias("text"), role.isin(loss_roles).alias("loss"))

    role_end = template.role_end
    escaped_role = F.replace(
        _escape_control_strings(role, template),
        F.lit(role_end),
        F.lit(_ESCAPE_CHAR + role_end),
    )
    return numbered_turns.select(
        "conv_id",
        "position",
        "role",
        is_valid_transition.otherwise(False).alias("in_order"),
        role.isin(*template.last_roles).alias("may_end"),
        F.array(
            build_segment("header", template.turn_start, escaped_role, role_end),
            build_segment("text", _escape_control_strings(F.col("text"), template)),
            build_segment("end", template.turn_end),
        ).alias("segments"),
    )


def parse_turns(
    formatted_text: str, template: ChatTemplate = CHATML
) -> list[tuple[str, str]]:
    """Parse formatted text back into the original ``(role, text)`` pair for each turn."""
    role_end = re.escape(template.role_end)
    turn_pattern = re.compile(rf"((?:\\.|[^\\{role_end}])*){role_end}(.*)", re.DOTALL)
    bodies = (
        t.removesuffix(template.turn_end)
        for t in formatted_text.split(template.turn_start)[1:]
    )
    return [
        tuple(map(unescape, turn_pattern.fullmatch(body).groups())) for body in bodies
    ]


def unescape(text: str) -> str:
    """Remove backslash escaping from a segment."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def summarize_conversations(
    formatted_turns: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Parse the output of :func:`format_turns` and compute counts and hashes per conversation.

    ``turns_sha256`` hashes the role and text of each parsed turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text included in the loss. Hashing cannot
    be split across tasks, so each conversation is streamed through a single task, which keeps only
    a few turns in memory at a time.
    """
    schema = StructType.fromDDL(_SUMMARY_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        turns = (turn for batch in batches for turn in batch.to_pylist())
        summaries = (
            {"conv_id": conv_id, **_summarize_turns(conv_turns, template)}
            for conv_id, conv_turns in groupby(turns, lambda turn: turn["conv_id"])
        )
        while summary_batch := list(islice(summaries, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(summary_batch, arrow_schema)

    partitioned_turns = formatted_turns.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    return partitioned_turns.mapInArrow(summarize_partition, schema)


def _escape_control_strings(text: Column, template: ChatTemplate) -> Column:
    control_pattern = "|".join(map(re.escape, template.control_strings))
    escaped_text = F.replace(text, F.lit(_ESCAPE_CHAR), F.lit(2 * _ESCAPE_CHAR))
    return F.regexp_replace(escaped_text, f"(?s)(?={control_pattern}).", r"$0\\")


def _summarize_turns(turns: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    summary = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0, "in_order": True}
    for turn in turns:
        formatted_text = "".join(segment["text"] for segment in turn["segments"])
        loss_text = unescape("".join(s["text"] for s in turn["segments"] if s["loss"]))
        for role, text in parse_turns(formatted_text, template):
            turns_hash.update(f"{role}\n{text}\n".encode())
            summary["n_turns"] += 1
        loss_hash.update(loss_text.encode())
        summary["loss_chars"] += len(loss_text)
        summary["formatted_chars"] += len(formatted_text)
        summary["in_order"] &= turn["in_order"]
        summary["complete"] = turn["may_end"]
    return {
        **summary,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
