"""Packing of tokenised texts into training sequences.

A sequence is limited in three ways at once: tokens, segments, and tokens that
bear loss.  Texts longer than a sequence are cut; what remains is placed by
the dot-product heuristic of vector bin packing: an open sequence takes the
piece whose demands point most strongly into the room that is left.  Each task
packs its own rows, a bounded pool of pieces at a time.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POOL = 4096
CACHED_WORDS = 600_000


@dataclass(frozen=True)
class Limits:
    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


def _byte_characters() -> dict[int, int]:
    """The printable characters that byte-level vocabularies write bytes as:
    printable Latin-1 for itself, the other bytes from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + i for i, b in enumerate(others)}


class WordTokenizer(dict):
    """Token ids of words, learned as words are looked up.

    For byte-level tokenizers that ignore case and never join tokens across white
    space or between a letter and a full stop or comma.  Plain Latin words go
    straight to the merge model; all others take the tokenizer's whole path."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self._characters = _byte_characters()

    def __missing__(self, word: bytes) -> bytes:
        if word.isalpha():  # ASCII letters
            ids = array("I", [t.id for t in self._model.tokenize(word.lower().decode())]).tobytes()
        elif word[-1:] in b".," and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            text = word.decode("utf-8", "replace")
            if text.isalpha() and max(text) < "\u0250" and "\u0130" not in text:
                text = text.lower().encode().decode("latin-1").translate(self._characters)
                found = [t.id for t in self._model.tokenize(text)]
            else:
                found = self._tokenizer.encode(text, add_special_tokens=False).ids
            ids = array("I", found).tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """A text's ids as little-endian unsigned 32-bit numbers; null as empty."""
        if len(self) > CACHED_WORDS:
            self.clear()
        data = (text or "").encode("utf-8", "surrogatepass")
        # Special tokens are the one thing whose case matters.
        words = (data if b"<|" in data else data.lower()).split()
        return b"".join(map(self.__getitem__, words))


def cut(tokens: int, prompt: int, limits: Limits) -> list[tuple[int, int, int]]:
    """(start, length, loss tokens) of the pieces of a text whose first
    ``prompt`` tokens bear no loss."""
    pieces, start = [], 0
    while start < tokens:
        end = min(tokens, start + limits.tokens, max(start, prompt) + limits.loss_tokens)
        pieces.append((start, end - start, max(0, end - max(start, prompt))))
        start = end
    return pieces


def place(lengths: np.ndarray, losses: np.ndarray, limits: Limits) -> list[list[int]]:
    """Sequences of piece numbers, filled one after another by the largest dot
    product of a piece's demands with the remaining room."""
    order = np.argsort(-lengths, kind="stable")
    tokens, loss = lengths[order] / limits.tokens, losses[order] / limits.loss_tokens
    segment, enough = 1 / limits.segments, 1e-9
    sequences = []
    while len(order):
        left_tokens = left_loss = left_segments = 1.0
        chosen = []
        waiting = tokens.copy()
        while left_segments > segment - enough and left_tokens > enough:
            match = np.where((waiting <= left_tokens + enough) & (loss <= left_loss + enough),
                             tokens * left_tokens + loss * left_loss + segment * left_segments, -1)
            best = int(match.argmax())
            if match[best] < 0:
                break
            chosen.append(best)
            waiting[best] = np.inf
            left_tokens -= tokens[best]
            left_loss -= loss[best]
            left_segments -= segment
        sequences.append(order[chosen].tolist())
        order, tokens, loss = (np.delete(a, chosen) for a in (order, tokens, loss))
    return sequences


PIECES = ("id {kind}, start long, length long, ids binary, loss_tokens long, "
          "doc_tokens long, sequence_id long, offset long")


def pack_texts(docs: DataFrame, tokenizer_file: str, end_id: int = 1, limits: Limits = Limits(),
               id_col: str = "doc_id", text_col: str = "text",
               prompt_col: str | None = None) -> DataFrame:
    """One row per piece: its text's id, ``start`` and ``length`` in that text's
    tokens, the ``ids`` (little-endian unsigned 32-bit), its loss-bearing tokens,
    the text's token count, and the sequence and offset it lies at.

    A text's tokens are those of ``prompt_col``, if given, which bear no loss,
    then those of ``text_col``, then ``end_id``.  Null counts as empty, so every
    row has at least one token.  Sequences are gapless from offset 0."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    if min(limits.tokens, limits.segments, limits.loss_tokens) < 1:
        raise ValueError("every limit must be at least 1")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(definition)
        end = np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 36
        pool: list[tuple] = []

        def packed(pieces: list[tuple]) -> pa.RecordBatch:
            nonlocal sequence
            rows = []
            for members in place(np.array([p[2] for p in pieces]), np.array([p[4] for p in pieces]), limits):
                offset = 0
                for member in members:
                    rows.append((*pieces[member], sequence, offset))
                    offset += pieces[member][2]
                sequence += 1
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            types = [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.binary(),
                     pa.int64(), pa.int64(), pa.int64(), pa.int64()]
            for row_id, text, prompt in zip(*batch.columns):
                before = tokenizer.encode(prompt.as_py())
                ids = before + tokenizer.encode(text.as_py()) + end
                for start, length, loss in cut(len(ids) // 4, len(before) // 4, limits):
                    pool.append((row_id.as_py(), start, length,
                                 ids[4 * start:4 * (start + length)], loss, len(ids) // 4))
                    if len(pool) == POOL:
                        yield packed(pool)
                        pool.clear()
        if pool:
            yield packed(pool)

    names = ["id", "start", "length", "ids", "loss_tokens", "doc_tokens", "sequence_id", "offset"]
    kind = docs.schema[id_col].dataType.simpleString()
    prompt = F.col(prompt_col) if prompt_col else F.lit(None).cast("string")
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), prompt.alias("prompt")).mapInArrow(
        pack, PIECES.format(kind=kind)).withColumnRenamed("id", id_col)
