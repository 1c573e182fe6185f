"""SentencePiece encoding and decoding of whole texts.

The ids are those that the model itself gives.  Spaces become the mark U+2581,
and pieces never reach over a mark from the left or over a line break, so a text
falls into marked words that can be encoded on their own, each only once.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
CACHED_WORDS = 400_000
TEXTS_AT_ONCE = 2048

_MARKED_WORD = re.compile(f"{MARK}*[^{MARK}\n]+\n?|{MARK}*\n|{MARK}+")


class Pieces:
    """The vocabulary of a SentencePiece model file with byte fallback."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        source = self._source = SentencePieceProcessor(model_proto=model)
        byte_ids, self.written = {}, []
        for i in range(source.get_piece_size()):
            piece = source.id_to_piece(i)
            if source.is_byte(i):
                byte_ids[int(piece[3:-1], 16)] = i
                self.written.append(bytes([int(piece[3:-1], 16)]))
            elif source.is_control(i) or source.is_unknown(i) or source.is_unused(i):
                self.written.append(b"")
            else:
                if MARK in piece.lstrip(MARK) or "\n" in piece:
                    raise ValueError("the model has pieces that reach over a word mark or line break")
                self.written.append(piece.replace(MARK, " ").encode())
        if len(byte_ids) < 256:
            raise ValueError("the model has no byte fallback")
        # The model puts a mark before what it encodes.  A line break keeps it off the word.
        self._before = len(source.encode("\n"))
        if source.encode("\n")[-1:] != [byte_ids[10]]:
            raise ValueError("the model changes white space")

    def segment(self, words: Iterable[str]) -> dict[str, bytes]:
        """Each marked word's piece ids (32-bit)."""
        words = list(words)
        found = self._source.encode(["\n" + w for w in words], num_threads=1)
        return {w: array("i", ids[self._before:]).tobytes() for w, ids in zip(words, found)}

    def decode(self, ids: bytes) -> str:
        """The text of 32-bit piece ids, without the space put before it."""
        data = b"".join(map(self.written.__getitem__, np.frombuffer(ids, "<i4").tolist()))
        return data.decode("utf-8", "replace")[1:]


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, ids, n_pieces) for every row; ``ids`` are little-endian 32-bit.

    A null or empty text has no pieces."""
    model = Path(model_file).read_bytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, known = Pieces(model), {}
        for whole in batches:
            for first in range(0, len(whole), TEXTS_AT_ONCE):
                batch = whole.slice(first, TEXTS_AT_ONCE)
                split = [_MARKED_WORD.findall(MARK + t.replace(" ", MARK)) if t else []
                         for t in batch.column(1).to_pylist()]
                if len(known) > CACHED_WORDS:
                    known.clear()
                known.update(pieces.segment(set().union(*split).difference(known)))
                ids = [b"".join(map(known.__getitem__, words)) for words in split]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64())],
                    ["id", "ids", "n_pieces"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(
        encode, f"id {kind}, ids binary, n_pieces long").withColumnRenamed("id", id_col)


def decode_texts(encoded: DataFrame, model_file: str, id_col: str = "doc_id") -> DataFrame:
    """``encoded`` with the ``decoded`` text of each row's ``ids``.

    The text comes back exactly, but for the mark U+2581, which reads as a space."""
    model = Path(model_file).read_bytes()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model)
        for batch in batches:
            texts = [pieces.decode(i.as_py() or b"") for i in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             ["id", "ids", "n_pieces", "decoded"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(F.col(id_col).alias("id"), "ids", "n_pieces").mapInArrow(
        decode, f"id {kind}, ids binary, n_pieces long, decoded string").withColumnRenamed("id", id_col)
