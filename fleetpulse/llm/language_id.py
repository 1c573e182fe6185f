"""Language identification by prediction by partial matching (PPM).

Each language has a byte context tree learned from labelled texts: contexts of
up to three bytes with the counts of the bytes that followed.  A context gives
its unseen bytes an escape probability (distinct followers against all
followers) and hands it to the next shorter context, with the bytes already
covered left out, so every context's distribution sums to one.  After training
the statistics are frozen.  A text's code length under a tree is then a sum of
fixed costs, one per byte, and the language with the shortest code wins.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: About this many labelled texts per language are learned from.
TEXTS_PER_LANGUAGE = 4000
#: A context is kept where it makes up at least this share of a language's
#: bytes, which bounds the trees whatever the amount of text.
CONTEXT_SHARE = 1e-4

ORDER = 3
UNDETERMINED = "und"
_WINDOW = 1 << 20


def _codes(text: bytes) -> np.ndarray:
    """Each byte with the three before it, as one number."""
    b = np.frombuffer(b"\n" * ORDER + text.lower(), np.uint8).astype(np.uint32)
    return b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted(lang, parts):
        grams, counts = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)),
             pa.array(counts.astype(np.int64))], ["lang", "gram", "n"])

    waiting, sizes = defaultdict(list), defaultdict(int)
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            lang, data = lang.as_py(), text.as_py().encode("utf-8", "surrogatepass")
            for start in range(0, len(data), _WINDOW):
                waiting[lang].append(_codes(data[start:start + _WINDOW]))
                sizes[lang] += len(waiting[lang][-1])
                if sizes[lang] > 4 * _WINDOW:
                    yield counted(lang, waiting.pop(lang))
                    sizes[lang] = 0
    for lang, parts in waiting.items():
        yield counted(lang, parts)


@dataclass
class LanguageModel:
    """Costs in bits by context row, byte symbol and language.

    ``symbol`` maps a byte to its number in the alphabet of the training texts;
    all bytes never seen share number 0.  ``row`` maps three symbols to the row
    of the longest known context."""

    languages: list[str]
    symbol: np.ndarray
    row: np.ndarray
    cost: np.ndarray

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Bits that each language's tree needs for ``text``."""
        total = np.zeros(len(self.languages))
        data = b"\n" * ORDER + text.lower()
        size = int(self.symbol.max()) + 1
        for start in range(0, len(data) - ORDER, _WINDOW):
            s = self.symbol[np.frombuffer(data[start:start + _WINDOW + ORDER], np.uint8)]
            rows = self.row[(s[:-3] * size + s[1:-2]) * size + s[2:-1]]
            total += np.take(self.cost, rows * size + s[3:], axis=0).sum(axis=0, dtype=np.float64)
        return total

    def classify(self, text: str | None) -> tuple[str, float]:
        """The language and its posterior probability under equal priors."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        bits = self.code_lengths(text.encode("utf-8", "surrogatepass"))
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(bits[best] - bits).sum())


def build_model(grams: list[tuple[str, int, int, int]]) -> LanguageModel:
    """The frozen model from (language, order, gram, count), where a gram is a
    context of ``order`` bytes and the byte that followed it."""
    languages = sorted({lang for lang, *_ in grams})
    if not languages:
        return LanguageModel([], np.zeros(256, np.int64), np.zeros(1, np.int32), np.zeros((1, 0), np.float32))
    seen = sorted({gram & 255 for _, _, gram, _ in grams})
    symbol = np.zeros(256, np.int64)
    symbol[seen] = np.arange(1, len(seen) + 1)
    size = len(seen) + 1
    followers: dict = defaultdict(dict)
    for lang, order, gram, count in grams:
        followers[lang, order, gram >> 8][int(symbol[gram & 255])] = count
    contexts = sorted({(order, context) for _, order, context in followers} | {(0, 0)})
    number = {context: i for i, context in enumerate(contexts)}
    # Below every tree all 256 bytes are equally likely.
    flat = np.full(size, 1 / 256)
    flat[0] = max(256 - len(seen), 1) / 256
    chance = np.empty((len(contexts), size, len(languages)))
    for i, (order, context) in enumerate(contexts):
        shorter = flat[:, None] if order == 0 else \
            chance[number[_longest(number, order - 1, context)]]
        for j, lang in enumerate(languages):
            below = shorter[:, min(j, shorter.shape[1] - 1)]
            own = followers.get((lang, order, context))
            if own is None:
                chance[i, :, j] = below
                continue
            which, counts = np.array(list(own)), np.array(list(own.values()), float)
            rest = below.copy()
            rest[which] = 0
            escape = len(which) / (counts.sum() + len(which))
            chance[i, :, j] = escape * rest / rest.sum()
            chance[i, which, j] = counts / (counts.sum() + len(which))
    # One byte of the unseen class is as likely as any other.
    chance[:, 0] /= max(256 - len(seen), 1)
    row = np.full((size,) * ORDER, number[0, 0], np.int32)
    for order, context in contexts:  # shorter contexts first
        last = [int(symbol[context >> 8 * k & 255]) for k in reversed(range(order))]
        row[(slice(None),) * (ORDER - order) + tuple(last)] = number[order, context]
    return LanguageModel(languages, symbol, row.reshape(-1),
                         -np.log2(chance).astype(np.float32).reshape(-1, len(languages)))


def _longest(number: dict, order: int, context: int) -> tuple[int, int]:
    """The longest known suffix of ``context`` with at most ``order`` bytes."""
    while (order, context & (1 << 8 * order) - 1) not in number:
        order -= 1
    return order, context & (1 << 8 * order) - 1


def learn_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang",
                    texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from about ``texts_per_language`` whole texts of each language,
    chosen by a hash of their id.  Rows without a text or language teach nothing."""
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                           F.col(lang_col).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = rows.groupBy("lang").count().select(
        "lang", (F.lit(texts_per_language) / F.col("count")).alias("share"))
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 20)
    grams = (rows.join(F.broadcast(sizes), "lang").where(draw < F.col("share")).select("lang", "text")
             .mapInArrow(_count_grams, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    # Every order's counts in one pass: a gram also counts for its shorter suffixes.
    suffixes = grams.select(
        "lang", "n", F.explode(F.sequence(F.lit(0), F.lit(ORDER))).alias("order"), "gram").select(
        "lang", "order", "n",
        (F.col("gram") % F.pow(F.lit(256), F.col("order") + 1).cast("long")).alias("gram"))
    counted = suffixes.groupBy("lang", "order", F.shiftright("gram", 8).alias("context"), "gram").agg(
        F.sum("n").alias("n"))
    from fleetpulse.sources.tables import materialize
    counted = materialize(counted, "byte-grams")
    totals = counted.where("order = 0").groupBy("lang").agg(F.sum("n").alias("all"))
    frequent = counted.groupBy("lang", "order", "context").agg(F.sum("n").alias("own")).join(
        F.broadcast(totals), "lang").where(F.col("own") >= CONTEXT_SHARE * F.col("all"))
    kept = counted.join(frequent, ["lang", "order", "context"]).select("lang", "order", "gram", "n")
    return build_model([tuple(r) for r in kept.toPandas().itertuples(index=False)])


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score) for every row, from its whole text alone.

    A text that is null or holds no letter gets ``und`` and the score 0, and so
    does every text when no language was learned."""
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.classify(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], ["id", "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(
        identify, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def held_out(row_id: Column) -> Column:
    """Whether a row is set aside from learning: a quarter, by a hash of its id."""
    return F.crc32(row_id.cast("string")) % 4 == 2
