"""Conversations rebuilt from their event log and rendered for training.

The log is partitioned by conversation and sorted by turn and sequence; one
pass folds the events of each turn into its final message, holding one message
at a time, so a very long conversation needs no more memory than a short one.

Events have a ``kind``: ``message`` opens a message with a first text, ``delta``
appends streamed text to it, ``edit`` replaces its text, and ``regenerate``
discards the text so that later deltas write it anew.

A rendered turn is ``### role: text</turn>`` and a line break.  A backslash
escapes the template's own strings inside texts and roles, and itself.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"
_TURN_END = "</turn>\n"
_ESCAPED_IN_TEXT = r"(\\|###|</turn>)"
_ESCAPED_IN_ROLE = r"(\\|###|</turn>|:)"
_HEADER = re.compile(r"### ((?:\\(?:\\|###|</turn>|:)|[^\\:])*): ", re.DOTALL)


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Final messages from events sorted by conversation, turn and sequence."""
    place, position, role, parts = None, 0, None, None
    done: list[tuple] = []

    def flush() -> None:
        nonlocal position, parts
        if parts is not None:
            done.append((place[0], position, role, "".join(parts)))
            position, parts = position + 1, None

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["conv_id", "position", "role", "text"])

    for batch in batches:
        for conv, turn, kind, own_role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if place != (conv, turn):
                flush()
                if place is None or place[0] != conv:
                    position = 0
                place = (conv, turn)
            if kind == "message":
                flush()
            if parts is None:
                role, parts = own_role, []
            if kind in ("edit", "regenerate"):
                parts = []
            parts.append(text or "")
        if done:
            yield batch_of(done)
            done.clear()
    flush()
    if done:
        yield batch_of(done)


def final_messages(events: DataFrame) -> DataFrame:
    """(conv_id, position, role, text) from events (conv_id, turn, seq, kind,
    role, text), in order within each partition.

    Null text counts as empty; null turns come first.  Events of equal sequence
    are ordered by role and text.  An event for a turn without a message opens one."""
    return (events.select("conv_id", "turn", "seq", "kind", "role", "text")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "seq", "role", "text")
            .select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "kind", "role", "text")
            .mapInArrow(_fold, "conv_id long, position long, role string, text string"))


def _escaped(text: Column, strings: str) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), strings, r"\\$1")


def render(messages: DataFrame) -> DataFrame:
    """Adds ``formatted``, the rendered turn, and ``loss_start`` and ``loss_end``,
    the characters of it that bear loss: the text of assistant messages.

    A conversation's training text is its turns' ``formatted`` by position."""
    header = F.concat(F.lit("### "), _escaped(F.col("role"), _ESCAPED_IN_ROLE), F.lit(": "))
    text = _escaped(F.col("text"), _ESCAPED_IN_TEXT)
    learned = F.coalesce(F.col("role") == LEARNED_ROLE, F.lit(False))
    return messages.select(
        "conv_id", "position", F.concat(header, text, F.lit(_TURN_END)).alias("formatted"),
        F.length(header).alias("loss_start"),
        (F.length(header) + F.when(learned, F.length(text)).otherwise(0)).alias("loss_end"))


def read_turn(formatted: str) -> tuple[str, str]:
    """The role and text of a rendered turn."""
    header = _HEADER.match(formatted)
    return (re.sub(r"\\" + _ESCAPED_IN_ROLE, r"\1", header[1]),
            unescaped(formatted[header.end():-len(_TURN_END)]))


def unescaped(text: str) -> str:
    return re.sub(r"\\" + _ESCAPED_IN_TEXT, r"\1", text)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, done = None, []

    def close() -> None:
        if current is not None:
            conv, turns, everything, chars, learned, length = current
            done.append((conv, turns, everything.hexdigest(), chars, learned.hexdigest(), length))

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], [
            "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    for batch in batches:
        for conv, formatted, start, end in zip(*(c.to_pylist() for c in batch.columns)):
            if current is None or current[0] != conv:
                close()
                current = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            role, text = read_turn(formatted)
            learned = unescaped(formatted[start:end])
            current[1] += 1
            current[2].update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
            current[3] += len(learned)
            current[4].update(learned.encode("utf-8", "surrogatepass"))
            current[5] += len(formatted)
        if done:
            yield batch_of(done)
            done.clear()
    close()
    if done:
        yield batch_of(done)


def digests(rendered: DataFrame) -> DataFrame:
    """Per conversation, what reading its rendered turns gives back: turns, the
    SHA-256 of all roles and texts, and length and SHA-256 of the text under loss.

    ``rendered`` must still be in the order ``final_messages`` gave it."""
    return rendered.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(
        _digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                 "loss_sha256 string, formatted_chars long")
