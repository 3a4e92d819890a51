"""Conversations as training text: rendered by a chat template, with the parts that a model is to learn.

Rows of one conversation follow each other in one task, sorted by turn, and pass through the compiled
template one at a time. A conversation of any length so needs the memory of a few turns only.
Control strings of the format inside texts are guarded by a backslash after their first character,
and one more where there are some already, so every format can be read back without loss.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchcraft.llm.templates import ITEM, START, STOP, compile_template

ROW_CHARS = 1 << 20  # a longer conversation goes on in further rows


class ChatFormat(NamedTuple):
    """A template over `turns` (each with `role` and `text`) and how to read its output.

    The filter `guard` must be applied to all that comes from the data. `turn` matches one turn at the start of
    what is left, with a group named for each role that has a form of its own, or the groups `role` and `text`.
    """

    template: str
    controls: tuple[str, ...]
    turn: str


INSTRUCTIONS = ChatFormat(
    template="""
        {%- for turn in turns -%}
            {%- if turn.role == 'user' -%} {{ '[INST] ' + (turn.text | guard) + ' [/INST]' }}
            {%- elif turn.role == 'assistant' -%} {% generation %}{{ turn.text | guard }}{% endgeneration %}{{ '</s>' }}
            {%- else -%} {{ '<s>' + (turn.role | guard) + '<s>' + (turn.text | guard) + '</s>' }}
            {%- endif -%}
        {%- endfor -%}
    """,
    controls=("<s>", "</s>", "[INST]", "[/INST]"),
    turn=r"\[INST\] (?P<user>.*?) \[/INST\]|<s>(?P<role>.*?)<s>(?P<text>.*?)</s>|(?P<assistant>.*?)</s>",
)


def guards(controls: Iterable[str]) -> tuple[Callable[[str], str], Callable[[str], str]]:
    """Functions that guard control strings inside a text, and that undo it."""
    starts = "|".join(f"{re.escape(c[0])}(?=\\\\*{re.escape(c[1:])})" for c in sorted(controls, key=len, reverse=True))
    guarded = "|".join(f"{re.escape(c[0])}\\\\(?=\\\\*{re.escape(c[1:])})" for c in sorted(controls, key=len, reverse=True))
    add, remove = re.compile(starts), re.compile(guarded)
    return lambda text: add.sub(lambda m: m[0] + "\\", text or ""), lambda text: remove.sub(lambda m: m[0][:-1], text)


FORMATTED = "conv_id bigint, part int, text string, learned array<struct<start:int,end:int>>"


def formatted_conversations(conversations: DataFrame, chat: ChatFormat = INSTRUCTIONS) -> DataFrame:
    """(conv_id, part, text, learned): each conversation as text, and the spans of it that are to be learned.

    Turns are in the order of `turn` (null first), then role and text; repeated rows are turns of their own.
    Null roles and texts count as empty, and rows without a conv_id as one conversation. Spans count characters
    of the row's text. A conversation of over a million characters has several rows of whole turns, numbered
    from 0. The rows of a conversation follow each other within a partition.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = compile_template(chat.template, {"guard": guards(chat.controls)[0]})
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text")), strict=True))
        finished: list[tuple] = []
        held = 0
        for conv_id, own in itertools.groupby(rows, key=lambda row: row[0]):
            turns = ({"role": role or "", "text": text or ""} for _, role, text in own)
            part, pieces, spans, length = 0, [], [], 0
            for piece in template({"turns": turns}):
                if piece == START:
                    spans.append([length])
                elif piece == STOP:
                    spans[-1].append(length)
                elif piece == ITEM:
                    if length >= ROW_CHARS:
                        yield _formatted([*finished, (conv_id, part, "".join(pieces), spans)])
                        finished, held, part, pieces, spans, length = [], 0, part + 1, [], [], 0
                else:
                    pieces.append(piece)
                    length += len(piece)
            if pieces or not part:
                finished.append((conv_id, part, "".join(pieces), spans))
                held += length
            if held >= ROW_CHARS:
                yield _formatted(finished)
                finished, held = [], 0
        if finished:
            yield _formatted(finished)

    rows = conversations.select(F.col("conv_id").cast("bigint"), "turn", F.col("role").cast("string"), F.col("text").cast("string"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(render, FORMATTED)


def _formatted(rows: list[tuple]) -> pa.RecordBatch:
    ids, parts, texts, spans = zip(*rows, strict=True)
    learned = [[{"start": a, "end": b} for a, b in own] for own in spans]
    types = [pa.int64(), pa.int32(), pa.string(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip((ids, parts, texts, learned), types, strict=True)], ["conv_id", "part", "text", "learned"])


def read_turns(text: str, chat: ChatFormat = INSTRUCTIONS) -> Iterator[tuple[str, str]]:
    """(role, text) of each turn of a formatted text."""
    pattern, undo, at = re.compile(chat.turn, re.DOTALL), guards(chat.controls)[1], 0
    while at < len(text):
        found = pattern.match(text, at)
        if not found or found.end() == at:
            raise ValueError(f"no turn at character {at}")
        own = found.groupdict()
        role = found.lastgroup if found.lastgroup != "text" else undo(own["role"])
        yield role, undo(own[found.lastgroup])
        at = found.end()


def conversation_digests(formatted: DataFrame, chat: ChatFormat = INSTRUCTIONS) -> DataFrame:
    """Each conversation as read back from its formatted rows, to compare with where it came from.

    Columns: conv_id, n_turns, turns_sha256 (of role, line break, text, line break for each turn), loss_chars and
    loss_sha256 (of all learned text without guards), formatted_chars. The rows must be ordered as
    `formatted_conversations` returns them.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        undo = guards(chat.controls)[1]
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("conv_id", "text", "learned")), strict=True))
        found = []
        for conv_id, own in itertools.groupby(rows, key=lambda row: row[0]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = chars = 0
            for _, text, learned in own:
                chars += len(text)
                for role, content in read_turns(text, chat):
                    n_turns += 1
                    turns.update(f"{role}\n{content}\n".encode())
                for span in learned:
                    content = undo(text[span["start"] : span["end"]])
                    loss_chars += len(content)
                    loss.update(content.encode())
            found.append((conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
            if len(found) >= 10_000:
                yield digests(found)
                found = []
        if found:
            yield digests(found)

    def digests(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, pa.string() if i in (2, 4) else pa.int64()) for i, x in enumerate(zip(*rows, strict=True))], names)

    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    names = [field.split()[0] for field in schema.split(", ")]
    return formatted.select("conv_id", "text", "learned").mapInArrow(read, schema)
