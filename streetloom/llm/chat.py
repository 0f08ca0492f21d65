"""Render conversations as training text after a minimum-cost role repair (see :mod:`streetloom.llm.turn_repair`).

Conversations are split into parts, and a task holds at most one part of a conversation. For long conversations,
each part is summarised as a single step and the minimum-cost path is solved over those summaries. Each part is then
repaired independently, using its start and end states on that path.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    md5,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from streetloom.llm.turn_repair import START, TurnEdit, Step, TurnRules
from streetloom.operators.ordering import scan
from streetloom.operators.skew import Groups
from streetloom.runtime import materialize, materialize_and_count

_ROWS_PER_BATCH = 256
_STEP = pa.list_(pa.list_(pa.list_(pa.float64())))
_STATES = pa.struct({"first": pa.int32(), "last": pa.int32()})
_RENDERED = pa.struct(
    {
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
    | dict.fromkeys(
        ("n_turns", "n_messages", "n_merged", "n_relabelled", "n_inserted", "cost"),
        pa.int64(),
    )
)


@dataclass(frozen=True)
class ChatTemplate:
    """Message formatting options, defaulting to ChatML.

    ``joiner`` separates merged turns. ``escapes`` are replacements applied to turn text so that it cannot be
    mistaken for a message marker. Turns from ``trained_roles`` contribute to the training loss.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    escapes: dict[str, str] = field(default_factory=lambda: {"<|im_": "<\\|im_"})
    trained_roles: tuple[str, ...] = ("assistant",)


def format_chats(
    turns: DataFrame,
    rules: TurnRules = TurnRules(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1_000,
) -> DataFrame:
    """Repair and render the conversations in ``(conv_id, turn, role, text)``.

    Returns one row ``(conv_id, part, text, loss_spans, ...)`` per ``part_turns`` turns, with turn, message and
    repair counts and the repair ``cost``. Concatenating the parts in order gives the conversation's text, regardless
    of part size. ``loss_spans`` are the code point ranges within the part that cover turns from trained roles and
    their closing marker; inserted messages are excluded.

    Duplicate rows are dropped. Ties on turn number are broken by role and then by the MD5 of the text, nulls first.
    Null text is treated as empty, null roles are relabelled, and rows with a null ``conv_id`` form one conversation.
    Among equal-cost repairs, the one that preserves the earliest turns' roles is chosen. Other columns are ignored.
    """
    if part_turns < 2:
        raise ValueError("a part needs room for two turns")
    distinct_turns = turns.select(
        struct("conv_id").alias("chat"), "turn", "role", "text"
    ).distinct()
    ordered = scan(
        distinct_turns.withColumn("tie", md5("text")),
        Groups(turns.select(struct("conv_id").alias("chat")), ["chat"]),
        ["turn", "role", "tie"],
        totals={"position": lit(1)},
        following={"goes_on": lit(True)},
    )
    items = ordered.select(
        "chat", "position", "goes_on", struct("role", "text").alias("item")
    )
    parts, n_extra_parts = materialize_and_count(
        _chunk_items(items, part_turns), col("position") > 0
    )
    if n_extra_parts:
        summarise = _make_row_udf(
            lambda part: rules.summary(_get_turn_steps(part, rules)), _STEP
        )
        steps = parts.filter("position > 0 OR goes_on").withColumn(
            "item", summarise(struct("items"))
        )
        parts = parts.join(
            _resolve_min_cost_states(steps, rules, part_turns),
            ["chat", "position"],
            "left",
        )
    render = _make_row_udf(lambda part: _render_part(part, rules, template), _RENDERED)
    rendered = parts.select(
        "chat.conv_id",
        col("position").alias("part"),
        render(struct("*")).alias("rendered"),
    )
    return rendered.select("conv_id", "part", "rendered.*")


def _chunk_items(items: DataFrame, chunk_size: int) -> DataFrame:
    """Collect every ``chunk_size`` consecutive ``item`` values into ``items``, with the chunk index as ``position``."""
    return items.groupBy(
        "chat", expr(f"position div {chunk_size}").alias("position")
    ).agg(
        sort_array(collect_list(struct("position", "item")))["item"].alias("items"),
        bool_and(coalesce("goes_on", lit(False))).alias("goes_on"),
    )


def _resolve_min_cost_states(
    steps: DataFrame, rules: TurnRules, chunk_size: int
) -> DataFrame:
    """Return the ``states`` before and after each step ``item`` on its conversation's minimum-cost path."""
    chunks, n_extra_chunks = materialize_and_count(
        _chunk_items(steps, chunk_size), col("position") > 0
    )
    if n_extra_chunks:
        summarise = _make_row_udf(lambda chunk: rules.summary(chunk["items"]), _STEP)
        summaries = chunks.withColumn("item", summarise(struct("items")))
        chunks = chunks.join(
            _resolve_min_cost_states(summaries, rules, chunk_size), ["chat", "position"]
        )
    solve = _make_row_udf(
        lambda chunk: list(pairwise(_path(chunk, chunk["items"], rules))),
        pa.list_(_STATES),
    )
    paths = chunks.select("chat", "position", solve(struct("*")).alias("path"))
    return materialize(
        paths.select(
            "chat", "position", posexplode("path").alias("offset", "states")
        ).selectExpr("chat", f"position * {chunk_size} + offset AS position", "states")
    )


def _make_row_udf(
    row_fn: Callable[[dict[str, Any]], Any], return_type: pa.DataType
) -> Callable[[Column], Column]:
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                yield pa.array(
                    list(
                        map(row_fn, batch[start : start + _ROWS_PER_BATCH].to_pylist())
                    ),
                    return_type,
                )

    return arrow_udf(apply, from_arrow_type(return_type)).asNondeterministic()


def _get_turn_steps(part: dict[str, Any], rules: TurnRules) -> list[Step]:
    return [rules.steps[rules.role_of(turn["role"])] for turn in part["items"]]


def _path(chunk: dict[str, Any], steps: list[Step], rules: TurnRules) -> list[int]:
    """Return the minimum-cost path between a chunk's ``states``. A chunk without them is a whole conversation."""
    return rules.cheapest_path(steps, **(chunk.get("states") or {}))


def _render_part(
    part: dict[str, Any], rules: TurnRules, template: ChatTemplate
) -> dict[str, Any]:
    path = [
        rules.states[state]
        for state in _path(part, _get_turn_steps(part, rules), rules)
    ]
    roles = [rules.role_of(turn["role"]) for turn in part["items"]]
    edits = list(map(rules.edit, path, roles, path[1:]))
    writer = _ChatWriter(template, path[0])
    for turn, role, edit in zip(part["items"], path[1:], edits):
        writer.write_turn(turn["text"] or "", role, edit)
    if not part["goes_on"]:
        edits.append(rules.ending(path[-1]))
        writer.close_message(edits[-1].inserted)
    n_merged = sum(edit.is_merged for edit in edits)
    n_inserted = sum(len(edit.inserted) for edit in edits)
    return {
        "text": "".join(writer.texts),
        "loss_spans": writer.loss_spans,
        "n_turns": len(roles),
        "n_messages": len(roles) - n_merged + n_inserted,
        "n_merged": n_merged,
        "n_relabelled": sum(old != new for old, new in zip(roles, path[1:])),
        "n_inserted": n_inserted,
        "cost": sum(edit.cost for edit in edits),
    }


class _ChatWriter:
    """Accumulate the text and loss spans of one part, starting inside an open message from ``open_role``."""

    def __init__(self, template: ChatTemplate, open_role: str) -> None:
        self._template = template
        self._open_role = open_role
        self._length = 0
        self.texts: list[str] = []
        self.loss_spans: list[tuple[int, int]] = []

    def write_turn(self, text: str, role: str, edit: TurnEdit) -> None:
        for marker, escaped in self._template.escapes.items():
            text = text.replace(marker, escaped)
        if edit.is_merged:
            text = self._template.joiner + text
        else:
            self.close_message(edit.inserted)
            self._write(self._template.opening.format(role=role), None)
            self._open_role = role
        self._write(text, role)

    def close_message(self, inserted_roles: tuple[str, ...]) -> None:
        if self._open_role != START:
            self._write(self._template.closing, self._open_role)
        for role in inserted_roles:
            self._write(
                self._template.opening.format(role=role) + self._template.closing, None
            )

    def _write(self, text: str, role: str | None) -> None:
        start, self._length = self._length, self._length + len(text)
        self.texts.append(text)
        if text and role in self._template.trained_roles:
            if self.loss_spans and self.loss_spans[-1][1] == start:
                start, _ = self.loss_spans.pop()
            self.loss_spans.append((start, self._length))
