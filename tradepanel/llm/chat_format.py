"""Chat transcripts rebuilt from event logs and written in a training template.

The log of a conversation holds whole messages, streamed pieces, edits and requests
to write a message again. Each message is folded from its own events in their order,
so a conversation of any length is spread over many tasks; then it is rendered.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "### ", "</turn>"
TRAINED_ROLE = "assistant"
#: What a backslash goes before: itself, and what begins a control string or ends a role.
SPECIAL = re.compile(r"\\|(?=###|</turn>)")
SPECIAL_IN_ROLE = re.compile(r"\\|(?=:|###|</turn>)")
TURN = re.compile(r"### ((?:[^\\:]+|\\.)*): ((?:[^\\<]+|\\.|<(?!/turn>))*)</turn>\n", re.S)


def escape(text: str, special: re.Pattern = SPECIAL) -> str:
    return special.sub(lambda found: found[0] + "\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A message in the template, and where its text begins and ends there."""
    head = f"{START}{escape(role, SPECIAL_IN_ROLE)}: "
    body = escape(text)
    return f"{head}{body}{END}\n", len(head), len(head) + len(body)


def parse(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each message in a formatted text."""
    found = list(TURN.finditer(formatted))
    if sum(turn.end() - turn.start() for turn in found) != len(formatted):
        raise ValueError("not a formatted conversation")
    return [(unescape(turn[1]), unescape(turn[2])) for turn in found]


def format_conversations(events: DataFrame) -> DataFrame:
    """A row for each final message: its formatted text and the part to train on.

    events: conversation, message (its place there), sequence (order of events),
    kind, role, text. Kinds: "message" sets the whole text, "delta" adds to it,
    "edit" replaces it, "regenerate" empties it for what follows; others are an
    error. A null text is empty; a null role keeps the last one given, at first the
    empty one. loss_start and loss_end are null unless the role is TRAINED_ROLE. Put
    together in the order of message, the rows of a conversation are its transcript.
    """

    def fold(batches):
        open_key, role, parts = None, "", []

        def close():
            formatted, start, end = render(role, "".join(parts))
            trained = role == TRAINED_ROLE
            return (*open_key, formatted, start if trained else None, end if trained else None)

        for batch in batches:
            rows = []
            for conversation, message, kind, speaker, text in zip(*(batch[name].to_pylist() for name in ("conversation", "message", "kind", "role", "text"))):
                if (conversation, message) != open_key:
                    if open_key is not None:
                        rows.append(close())
                    open_key, role, parts = (conversation, message), "", []
                role = role if speaker is None else speaker
                if kind not in ("message", "delta", "edit", "regenerate"):
                    raise ValueError(f"unknown kind of event: {kind}")
                parts = parts if kind == "delta" else []
                if kind != "regenerate":
                    parts.append(text or "")
            yield table(rows)
        if open_key is not None:
            yield table([close()])

    names = ("conversation", "message", "formatted", "loss_start", "loss_end")
    kinds = {name: events.schema[name].dataType.simpleString() for name in names[:2]}
    arrow = pa.schema([(name, pa.int64() if name != "formatted" else pa.string()) for name in names])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], arrow)

    ordered = events.select("conversation", "message", "sequence", "kind", "role", "text").repartition("conversation", "message").sortWithinPartitions("conversation", "message", "sequence")
    if set(kinds.values()) - {"int", "bigint"}:
        raise TypeError("conversation and message must be whole numbers")
    return ordered.select(F.col("conversation").cast("long"), F.col("message").cast("long"), "kind", "role", "text").mapInArrow(fold, "conversation long, message long, formatted string, loss_start long, loss_end long")
