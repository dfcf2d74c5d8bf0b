"""Turn conversations into training text with loss flags.

A template declares the tags of each role, which roles may follow which, and whose text is trained
on. A state machine walks each conversation in turn order, checks the order of roles and emits text
segments, each with a flag for the loss mask. Control strings inside texts are escaped, so a text
can never end its own turn, and ``read_back`` undoes it exactly.

Rows arrive sorted within their partition and are handled one by one, so a conversation of any
length needs little memory. Defined results: null texts and roles read as empty; turns with equal
numbers go by role and text; repeated rows are turns of their own; rows without a conv_id form one
conversation; a conversation that breaks the order of roles is formatted all the same and its
segments say so from that turn on.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT_SCHEMA = "conv_id long, position long, text string, loss boolean, in_order boolean"
# The control strings of common chat formats: "<|", "<s>", "</s>", "[INST]" and "[/INST]".
CONTROL = re.compile(r"([<\[])(\\*)(\||/?s>|/?INST\])")
ESCAPED = re.compile(r"([<\[])\\(\\*)(\||/?s>|/?INST\])")


@dataclass(frozen=True)
class Template:
    """Tags around a turn, the roles allowed after each role, and the roles whose text is learnt."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    follows: dict = field(
        default_factory=lambda: {None: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )
    learnt: tuple = ("assistant",)


def escape(text: str) -> str:
    """Put a backslash into every control string, so that none is left."""
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def _batches(rows, schema: pa.Schema, size: int = 2000, chars: int = 8_000_000):
    """Arrow batches of bounded size from an iterator of tuples."""
    held, weight = [], 0
    for row in rows:
        held.append(row)
        weight += sum(len(v) for v in row if isinstance(v, str))
        if len(held) >= size or weight >= chars:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)
            held, weight = [], 0
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)


def _rows(batches, *names):
    for batch in batches:
        yield from zip(*(batch.column(n).to_pylist() for n in names))


def format_chats(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """Text segments of every conversation in order, each with its loss flag.

    ``in_order`` turns false at the first turn whose role may not follow the one before.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("text", pa.string()), ("loss", pa.bool_()), ("in_order", pa.bool_())])

    def segments(batches):
        for conv, turns in groupby(_rows(batches, "conv_id", "role", "text"), key=lambda r: r[0]):
            state, in_order, position = None, True, 0
            for _, role, text in turns:
                in_order = in_order and role in template.follows.get(state, ())
                state = role
                opening = template.opening.replace("{role}", _escape_role(role or ""))
                for part, loss in ((opening, False), (escape(text or ""), role in template.learnt), (template.closing, False)):
                    yield conv, position, part, loss, in_order
                    position += 1

    turns = conversations.select(F.col("conv_id").cast("long"), "turn", "role", "text")
    turns = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return turns.mapInArrow(lambda batches: _batches(segments(batches), schema), SEGMENT_SCHEMA)


def _turns(segments, template: Template):
    """Role, text, and learnt text of each turn, parsed from the joined segments alone."""
    head, tail = template.opening.split("{role}")
    text, learnt = [], []
    for _, part, loss in segments:
        text.append(part)
        if loss:
            learnt.append(part)
        if part.endswith(template.closing):
            whole = "".join(text)
            role, _, body = whole[len(head) :].partition(tail)
            yield _unescape_role(role), unescape(body[: -len(template.closing)]), unescape("".join(learnt)), len(whole)
            text, learnt = [], []


def read_back(segments: DataFrame, template: Template = Template()) -> DataFrame:
    """Per conversation, what its formatted text says: turns, learnt text and their digests.

    Takes the frame that ``format_chats`` returns, whose partitions hold conversations in order.
    """
    names = {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()}

    def digests(batches):
        for conv, parts in groupby(_rows(batches, "conv_id", "text", "loss"), key=lambda r: r[0]):
            said, learnt = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = formatted = 0
            for role, text, loss, chars in _turns(parts, template):
                said.update(f"{role}\n{text}\n".encode())
                learnt.update(loss.encode())
                n_turns, loss_chars, formatted = n_turns + 1, loss_chars + len(loss), formatted + chars
            yield conv, n_turns, said.hexdigest(), loss_chars, learnt.hexdigest(), formatted

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return segments.mapInArrow(lambda batches: _batches(digests(batches), pa.schema(list(names.items()))), schema)
