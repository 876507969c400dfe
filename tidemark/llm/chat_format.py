"""Render conversations as training text that can be read back exactly.

The text follows a small grammar::

    system turn     <<SYS>> text <</SYS>>
    user turn       [INST] text [/INST]
    assistant turn  <s> text </s>
    any other turn  [ROLE name] text [/ROLE]

``parse`` reads it deterministically. A turn is rendered as it is and parsed again; if other turns come
back, the marks inside it are escaped (one backslash before each) until the same turn comes back. So
ordinary text stays untouched and no text can end a turn or start another.

Turns are sorted within partitions and streamed, and a long conversation continues over several rows
(``part``), so a task's memory does not depend on the longest conversation.

Defined results for odd input: a null text or role is an empty one; texts of any length are kept whole;
repeated turns all stay, tied turn numbers are ordered by role and text; turns without a conversation
form one conversation of their own; an empty table gives no text; further columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.workers import ship_with_tasks

#: A conversation goes on in a further row after so many characters.
PART_CHARS = 1 << 20

MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
OTHER_END = "[/ROLE]"
ANY_MARK = r"<<SYS>>|<</SYS>>|\[INST\]|\[/INST\]|<s>|</s>|\[ROLE|\[/ROLE\]"
FREE_MARK = re.compile(rf"(?<!\\)(?:{ANY_MARK})")
HIDDEN_MARK = re.compile(rf"\\(\\*(?:{ANY_MARK}))")
MARK_IN_TEXT = re.compile(rf"(\\*(?:{ANY_MARK}))")

ship_with_tasks(__name__)


def escape(text: str) -> str:
    return MARK_IN_TEXT.sub(r"\\\1", text)


def unescape(text: str) -> str:
    return HIDDEN_MARK.sub(r"\1", text)


def _written(role: str, text: str) -> str:
    if role in MARKS:
        start, end = MARKS[role]
        return f"{start} {text} {end}"
    # A role name ends at the first "]"; a quoted length keeps names that contain one readable.
    return f"[ROLE {len(role)}:{role}] {text} {OTHER_END}"


def parse(rendered: str) -> list[tuple[str, int, int]] | None:
    """The turns of a rendered text as ``(role, start, end)`` of their escaped text; None if it breaks the grammar."""
    turns, at = [], 0
    starts = {start: role for role, (start, _) in MARKS.items()}
    while at < len(rendered):
        mark = FREE_MARK.match(rendered, at)
        if mark is None:
            return None
        if mark[0] == "[ROLE":
            length = re.compile(r" (\d+):").match(rendered, mark.end())
            if length is None:
                return None
            after = length.end() + int(length[1])
            role, end_mark, start = rendered[length.end():after], OTHER_END, after + 2
            if rendered[after:start] != "] ":
                return None
        elif mark[0] in starts:
            role, start = starts[mark[0]], mark.end() + 1
            end_mark = MARKS[role][1]
        else:
            return None
        close = FREE_MARK.search(rendered, start)
        if close is None or close[0] != end_mark or rendered[start - 1] != " " or rendered[close.start() - 1] != " " or close.start() - 1 < start:
            return None
        turns.append((role, start, close.start() - 1))
        at = close.end()
    return turns


def render(role: str, text: str) -> str:
    """One turn as text that ``parse`` and ``unescape`` turn back into exactly this turn."""
    for inside in (text, escape(text)):
        rendered = _written(role, inside)
        if [(found, unescape(rendered[start:end])) for found, start, end in parse(rendered) or []] == [(role, text)]:
            return rendered
    raise ValueError("a turn does not survive the round trip")


def formatted(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``part`` and ``text``; ``learn`` lists where the assistant's words stand in it (start, end).

    The rows of a conversation follow each other in one partition, in order.
    """
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    fields = ["conv_id", "part", "text", "learn"]

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, part, pieces, learn, size = None, 0, [], [], 0

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([current], pa.int64()), pa.array([part], pa.int32()), pa.array(["".join(pieces)]), pa.array([learn], span)], fields)

        for batch in batches:
            done = []
            for conversation, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if pieces and (conversation != current or size >= PART_CHARS):
                    done.append(row())
                    part = part + 1 if conversation == current else 0
                    pieces, learn, size = [], [], 0
                current = conversation
                rendered = render(role, text)
                if role == "assistant":
                    learn.append({"start": size + len(MARKS[role][0]) + 1, "end": size + len(rendered) - len(MARKS[role][1]) - 1})
                pieces.append(rendered)
                size += len(rendered)
            yield from pa.Table.from_batches(done).combine_chunks().to_batches() if done else ()
        if pieces:
            yield row()

    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.col("turn").alias("turn"))
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text")
            .mapInArrow(written, "conv_id long, part int, text string, learn array<struct<start: long, end: long>>"))


def read_back(texts: DataFrame) -> DataFrame:
    """Parse formatted conversations again and describe each: turns, digests and lengths.

    ``texts`` is the result of ``formatted``, as it came.
    """
    fields = [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
              ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, (_, kind) in zip(zip(*found), fields)], [name for name, _ in fields])

        current: tuple | None = None
        for batch in batches:
            done = []
            for conversation, part, text, learn in zip(*(column.to_pylist() for column in batch.columns)):
                if part == 0:
                    if current:
                        done.append((current[0], current[1], current[2].hexdigest(), current[3], current[4].hexdigest(), current[5]))
                    current = (conversation, 0, hashlib.sha256(), 0, hashlib.sha256(), 0)
                _, n_turns, turns, n_learnt, learnt, n_chars = current
                found = parse(text)
                for role, start, end in found:
                    turns.update(f"{role}\n{unescape(text[start:end])}\n".encode())
                for span in learn:
                    words = unescape(text[span["start"]:span["end"]])
                    learnt.update(words.encode())
                    n_learnt += len(words)
                current = (conversation, n_turns + len(found), turns, n_learnt, learnt, n_chars + len(text))
            if done:
                yield rows(done)
        if current:
            yield rows([(current[0], current[1], current[2].hexdigest(), current[3], current[4].hexdigest(), current[5])])

    return texts.select("conv_id", "part", "text", "learn").mapInArrow(
        described, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and describe what can be read back from the text."""
    return read_back(formatted(conversations))
