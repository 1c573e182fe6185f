"""A word bigram model with Katz backoff, learned and evaluated on whole tables.

A seen bigram has its Good-Turing discounted relative frequency.  Any other
token has its discounted word probability times the backoff weight of the
word before it, which is set so that each context's distribution sums to one.
Words never seen in training share one class with the mass that discounting
the word counts freed.

Words and bigrams are counted exactly, however rare, and known by hashes.  The
model lies in buckets by word.  A text's bigrams go to the buckets of their words,
packed in arrays, and meet there all that training has of the same words; so each
is moved once, for learning and scoring together.  What is left to look up is the
backoff weight of contexts that some text continues in a new way.

Terms above a share of all tokens, whose number is bounded whatever the input,
travel to every task instead: they would otherwise gather in a few buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.line_sets import mixed, word_hashes
from fleetpulse.sources.tables import arrow_batches_of, materialize, without_shuffle_files

#: Share of all tokens from which on a term is common.
COMMON_SHARE = 1e-5
#: Counts above this are taken as they are.
MAX_DISCOUNTED = 5
#: Occurrences that every context keeps back for words never seen after it.
KEPT = 0.1
#: Bytes of text handled at once; a longer text is taken whole.
TEXT_BYTES = 1 << 21
#: More for counting alone, which needs less memory and then moves fewer rows.
COUNTED_BYTES = 1 << 23
#: Bytes of text whose bigrams share a bucket.
BUCKET_BYTES = 20 << 20
#: A bucket is counted and scored in so many slices.
SLICES = 8


def _parts(batches: Iterator[pa.RecordBatch], column: int, most: int) -> Iterator[pa.RecordBatch]:
    """The rows in parts of bounded text size."""
    for batch in batches:
        if len(batch):
            sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
            part = np.cumsum(sizes, dtype=np.int64) // most
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(batch)]):
                yield batch.slice(start, end - start)


def _read(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many tokens each text has, and for every token its word and the word before.

    Words are runs of anything but white space, A-Z lower-cased; null has none.  Word 0
    is the border of a text: the token after its last word, and the context of its first."""
    parts = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
    starts, hashes = word_hashes(b" ".join(parts).lower())
    ends = np.cumsum([len(p) + 1 for p in parts])
    sizes = np.diff(np.searchsorted(starts, ends), prepend=0) + 1
    inside = np.ones(sizes.sum(), bool)
    inside[np.cumsum(sizes) - 1] = False
    words = np.zeros(len(inside), np.uint64)
    words[inside] = hashes
    return sizes, words, np.concatenate([words[-1:], words[:-1]])


def _pairs(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A number for each bigram."""
    return mixed(contexts * np.uint64(0x9E3779B97F4A7C15) + words)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _parts(batches, 0, COUNTED_BYTES):
        words, n = np.unique(_read(part.column(0))[1], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])


def _packed(values: np.ndarray) -> bytes:
    """Numbers compressed, all first bytes before all second ones.  Words, which are
    long and come often, are listed once and then counted off."""
    flat = lambda v: v.view(np.uint8).reshape(-1, v.itemsize).T.tobytes()
    if values.itemsize == 8:
        distinct, place = np.unique(values, return_inverse=True)
        return zstandard.compress(len(distinct).to_bytes(4, "little") + flat(distinct) + flat(place.astype(np.uint32)), 1)
    return zstandard.compress(flat(values), 1)


def _unpacked(block: bytes, kind: type) -> np.ndarray:
    data = zstandard.decompress(block)
    values = lambda part, kind: np.ascontiguousarray(
        np.frombuffer(part, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind)[:, 0]
    if np.dtype(kind).itemsize == 8:
        end = 4 + 8 * int.from_bytes(data[:4], "little")
        return values(data[4:end], kind)[values(data[end:], np.uint32)]
    return values(data, kind)


def _by_bucket(bucket: np.ndarray, columns: list[np.ndarray]) -> Iterator[tuple[int, list[bytes]]]:
    """Sorted buckets with their share of each column, packed."""
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(bucket)]):
        yield int(bucket[start]), [_packed(c[start:end]) for c in columns]


def _deal_pairs(buckets: int):
    """The distinct bigrams of each part of the texts, with their counts."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches, 0, COUNTED_BYTES):
            _, words, before = _read(part.column(0))
            pairs, n = np.unique(_pairs(before, words), return_counts=True)
            bucket = (pairs % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            rows = [(b, *c) for b, c in _by_bucket(bucket[order], [pairs[order], n[order].astype(np.uint32)])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["bucket", "pairs", "n"])
    return deal


def _joined(table: pa.Table, column: str, kind: type) -> np.ndarray:
    """The values of all packed blocks."""
    return np.concatenate([_unpacked(block.as_py(), kind) for block in table.column(column)])


def _tally(least_common: float):
    """How many bigrams have each small count, and the common ones themselves."""
    def tally(table: pa.Table) -> pa.Table:
        pairs, place = np.unique(_joined(table, "pairs", np.uint64), return_inverse=True)
        n = np.bincount(place, _joined(table, "n", np.uint32)).astype(np.int64)
        types = np.bincount(n[n <= MAX_DISCOUNTED + 1], minlength=MAX_DISCOUNTED + 2)
        common = n >= least_common
        return pa.table({
            "pair": pa.concat_arrays([pa.nulls(len(types), pa.int64()), pa.array(pairs[common].view(np.int64))]),
            "n": np.concatenate([np.arange(len(types)), n[common]]),
            "types": np.concatenate([types, np.ones(common.sum(), np.int64)])})
    return tally


def discounts(of_count: dict[int, int]) -> list[float]:
    """Katz's discount for the counts 1 to MAX_DISCOUNTED, from how many terms
    have each count.  Where the counts are too few or uneven for Good-Turing
    estimates, half an occurrence is taken off instead."""
    k, first = MAX_DISCOUNTED, of_count.get(1, 0)
    if first and all(of_count.get(r) for r in range(1, k + 2)):
        tail = (k + 1) * of_count[k + 1] / first
        found = [((r + 1) * of_count[r + 1] / (r * of_count[r]) - tail) / (1 - tail)
                 if tail < 1 else 0 for r in range(1, k + 1)]
        if all(0 < d < 1 for d in found):
            return found
    return [(r - 0.5) / r for r in range(1, k + 1)]


@dataclass(frozen=True)
class Counts:
    """What every task knows of the model: how to turn counts into probabilities, and
    the counts of the common words and bigrams, sorted."""
    tokens: int
    distinct: int
    word_factors: np.ndarray
    pair_factors: np.ndarray
    freed: float
    words: np.ndarray
    word_n: np.ndarray
    pairs: np.ndarray
    pair_n: np.ndarray

    @staticmethod
    def found(known: np.ndarray, counts: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which terms are common, and the counts of those."""
        if not len(known):
            return np.zeros(len(terms), bool), np.zeros(len(terms), np.int64)
        place = np.minimum(np.searchsorted(known, terms), len(known) - 1)
        return known[place] == terms, counts[place]

    @staticmethod
    def discounted(n: np.ndarray, factors: np.ndarray) -> np.ndarray:
        return n * np.where(n <= MAX_DISCOUNTED, factors[np.minimum(n, MAX_DISCOUNTED)], 1.0)

    def chance(self, n: np.ndarray) -> np.ndarray:
        """The probability of words that occur ``n`` times in training.  Something is
        always left for unknown words."""
        whole = max(self.tokens if self.freed else self.tokens + 1, 1)
        return np.where(n > 0, self.discounted(n, self.word_factors), self.freed or 1) / whole

    def scores(self, word_n: np.ndarray, pair_n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of tokens: whether the word is known, its base score, and its score but for
        the context's share.  That of a word as the next token's context is added here,
        as if the next bigram were a seen one."""
        base = np.log10((word_n + 0.1) / (self.tokens + 0.1 * (self.distinct + 1)))
        own = np.where(pair_n > 0, self.discounted(pair_n, self.pair_factors), self.chance(word_n))
        return word_n > 0, base, np.log10(own) - np.where(word_n > 0, np.log10(word_n + KEPT), 0)


def _deal_texts(counts: Counts, buckets: int):
    """Each text's bigrams, by the bucket of their word, and what common bigrams give it.

    A common bigram itself goes to its bucket once for each part, without texts."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches, 3, TEXT_BYTES):
            sizes, words, before = _read(part.column(3))
            text = np.repeat(np.arange(len(sizes)), sizes)
            pairs = _pairs(before, words)
            often, pair_n = counts.found(counts.pairs, counts.pair_n, pairs)
            common, word_n = counts.found(counts.words, counts.word_n, words)
            own = [np.bincount(text[often], v, len(sizes)) for v in counts.scores(word_n[often], pair_n[often])]
            _, once = np.unique(pairs[often], return_index=True)
            chosen = np.concatenate([np.flatnonzero(~often), np.flatnonzero(often)[once]])
            bucket = (mixed(np.where(common, pairs, words)[chosen]) % np.uint64(buckets)).astype(np.int64)
            order = np.lexsort((text[chosen], before[chosen], words[chosen], bucket))
            bucket, chosen = bucket[order], chosen[order]
            changes = [np.diff(c[chosen], prepend=~c[chosen[:1]]) != 0 for c in (words, before, text)]
            first = np.flatnonzero(np.logical_or.reduce(changes))
            n = np.where(often[chosen[first]], 0, np.diff(first, append=len(chosen))).astype(np.uint32)
            bucket, chosen = bucket[first], chosen[first]
            learned = part.column(2).to_numpy(zero_copy_only=False).astype(np.uint32)
            texts = text[chosen].astype(np.uint32) * np.uint32(2) + learned[text[chosen]]
            start = part.column(0)[0].as_py()
            rows = [(b, start, *c) for b, c in _by_bucket(bucket, [words[chosen], before[chosen], texts, n])]
            # What the texts have of their own goes with another bucket from part to part.
            above, below = [[]] * (start % len(rows)), [[]] * (len(rows) - 1 - start % len(rows))
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c) for c in zip(*rows)),
                 pa.array([*above, part.column(1).to_pylist(), *below], pa.list_(pa.int64())),
                 *(pa.array([*above, v.tolist(), *below], pa.list_(pa.float64())) for v in (sizes, *own))],
                ["bucket", "start", "words", "contexts", "texts", "n", "ids", "sizes", "known", "base", "score"])
    return deal


_BLOCKS = ("bucket long, start long, words binary, contexts binary, texts binary, n binary, ids array<long>, "
           "sizes array<double>, known array<double>, base array<double>, score array<double>")
# Rows with a text alone add to it, those with a context alone add to the context (its
# occurrences, the discounted ones, and the probability of its words), and those with
# both are occurrences of a context before a word never seen after it.
_SUMS = "text long, context long, id long, n double, known double, base double, score double"


def _sums(text=None, context=None, **columns) -> pa.Table:
    size = len(text if text is not None else context)
    given = {"text": text, "context": context, **columns}
    none = {kind: pa.nulls(size, kind) for kind in (pa.int64(), pa.float64())}
    return pa.table({f: none[kind] if given.get(f) is None else pa.array(given[f], kind) for f, kind in (
        ("text", pa.int64()), ("context", pa.int64()), ("id", pa.int64()),
        *((f, pa.float64()) for f in ("n", "known", "base", "score")))})


def _summed(terms: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """The distinct terms and the sums of their values."""
    distinct, place = np.unique(terms, return_inverse=True)
    return [distinct, *(np.bincount(place, v, len(distinct)) for v in values)]


def _meet(counts: Counts):
    """Counts the bigrams of a bucket and scores its texts with them, one slice of its
    words after the other, so that memory follows the slice."""
    def meet(table: pa.Table) -> pa.Table:
        texts, places, known = [], [], 0
        # No two blocks share a text.
        for start, block in zip(table.column("start").to_pylist(), table.column("texts")):
            own, place = np.unique(_unpacked(block.as_py(), np.uint32), return_inverse=True)
            texts.append(own.astype(np.int64) + 2 * start)
            places.append((place + known).astype(np.uint32))
            known += len(own)
        text, place = np.concatenate(texts), np.concatenate(places)
        learned, text, scores = text % 2, text // 2, np.zeros((3, len(text)))
        del texts, places
        words, contexts = (_joined(table, c, np.uint64) for c in ("words", "contexts"))
        n, slices = _joined(table, "n", np.uint32), (mixed(words) >> np.uint64(48)).astype(np.uint8) % SLICES
        rows, of_contexts = [], []
        for number in range(SLICES):
            chosen = np.flatnonzero(slices == number)
            own_contexts, own_n, own_place = contexts[chosen], n[chosen].astype(np.int64), place[chosen]
            pairs, one, pair = np.unique(_pairs(own_contexts, words[chosen]), return_index=True, return_inverse=True)
            often, pair_n = counts.found(counts.pairs, counts.pair_n, pairs)
            pair_n = np.where(often, pair_n, np.bincount(pair, own_n * learned[own_place], len(pairs)).astype(np.int64))
            own_words, word = np.unique(words[chosen[one]], return_inverse=True)
            common, word_n = counts.found(counts.words, counts.word_n, own_words)
            word_n = np.where(common, word_n, np.bincount(word, pair_n, len(own_words)).astype(np.int64))[word]
            for total, values in zip(scores, counts.scores(word_n, pair_n)):
                total += np.bincount(own_place, own_n * values[pair], len(text))
            seen = pair_n > 0
            of_contexts.append(_summed(own_contexts[one][seen], *(v[seen] for v in (
                pair_n, counts.discounted(pair_n, counts.pair_factors), counts.chance(word_n)))))
            new = (own_n > 0) & ~seen[pair]
            rows.append(_sums(text=text[own_place[new]], context=own_contexts[new].view(np.int64), n=own_n[new]))
        del words, contexts, n, slices, place
        context, own, mass, covered = _summed(*(np.concatenate(c) for c in zip(*of_contexts)))
        known, base, score = scores
        rows += [_sums(text=text, known=known, base=base, score=score),
                 _sums(context=context.view(np.int64), n=own, base=mass, score=covered)]
        for part in table.select(["start", "ids", "sizes", "known", "base", "score"]).to_pylist():
            if part["ids"]:
                rows.append(_sums(text=np.arange(len(part["ids"])) + part["start"], id=part["ids"], n=part["sizes"],
                                  **{c: part[c] for c in ("known", "base", "score")}))
        return pa.concat_tables(rows)
    return meet


def _learn_counts(texts: DataFrame, buckets: int, common_share: float) -> Counts:
    """The counts of all words and bigrams of ``texts`` (text), as far as every task needs them."""
    # Rare words need not be told apart here: only how many there are of each count.
    counted = texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    own = F.when(F.col("n") > MAX_DISCOUNTED + 1, F.col("word"))
    words = materialize(counted.groupBy(own.alias("word"), "n").agg(F.count("*").alias("types")), "word-tallies")
    small = F.when(F.col("n") <= MAX_DISCOUNTED + 1, F.col("n"))
    sizes = words.groupBy(small.alias("r")).agg(
        F.sum("types").alias("types"), F.sum(F.col("n") * F.col("types")).alias("tokens")).collect()
    tokens, distinct = (sum(s[c] for s in sizes) for c in ("tokens", "types"))
    least = max(common_share * tokens, MAX_DISCOUNTED + 2)
    common = words.where(F.col("n") >= least).toPandas()
    tallied = materialize(
        texts.mapInArrow(_deal_pairs(buckets), "bucket long, pairs binary, n binary").groupBy("bucket")
        .applyInArrow(_tally(least), "pair long, n long, types long"), "bigram-tallies")
    tallied = tallied.groupBy("pair", "n").agg(F.sum("types").alias("types")).toPandas()
    pairs = tallied[tallied["pair"].notna()]
    of_word = {s.r: s.types for s in sizes if s.r}
    of_pair = {int(r.n): int(r.types) for r in tallied[tallied["pair"].isna()].itertuples() if r.n}

    def ordered(terms, n) -> tuple[np.ndarray, np.ndarray]:
        terms = np.array(terms.tolist(), np.int64).view(np.uint64)
        order = np.argsort(terms)
        return terms[order], n.to_numpy(np.int64)[order]

    factors = discounts(of_word)
    return Counts(tokens, distinct, np.array([0, *factors]), np.array([0, *discounts(of_pair)]),
                  sum((1 - d) * r * of_word.get(r, 0) for r, d in enumerate(factors, 1)),
                  *ordered(common["word"], common["n"]), *ordered(pairs["pair"], pairs["n"]))


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id",
                text_col: str = "text", common_share: float = COMMON_SHARE) -> DataFrame:
    """Score every text with a model of the rows where ``training`` holds.

    Tokens are a text's words and one end.  Returns (id, n_tokens, n_known,
    train_tokens, base_score, score): ``base_score`` is the log10 probability
    under word counts smoothed by 0.1, ``score`` under the model.  One row for every
    row of ``docs``, repeated and missing ids included.  A null text
    counts as empty.  Without training rows every token is unknown.
    Ids must be whole numbers.  ``common_share`` changes only how the work is
    dealt out."""
    rows = docs.select(F.monotonically_increasing_id().alias("number"), F.col(id_col).cast("long").alias("id"),
                       F.coalesce(training, F.lit(False)).alias("training"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    with without_shuffle_files(docs.sparkSession), arrow_batches_of(docs.sparkSession, COUNTED_BYTES):
        counts = _learn_counts(rows.where("training").select("text"), buckets, common_share)
        sums = materialize(rows.mapInArrow(_deal_texts(counts, buckets), _BLOCKS).groupBy("bucket")
                           .applyInArrow(_meet(counts), _SUMS), "katz-sums")

    contexts = sums.where("text IS NULL").groupBy("context").agg(*(F.sum(c).alias(c) for c in ("n", "base", "score")))
    own = F.col("n") + KEPT
    unknown = float(counts.chance(np.zeros(1, np.int64))[0])
    backoff = (1 - F.col("base") / own) / F.greatest(1 - F.col("score"), F.lit(unknown))
    # The weight, less the share that a seen bigram would have had.
    weights = materialize(contexts.select("context", (F.col("n") >= common_share * counts.tokens).alias("common"),
                                          (F.log10(backoff) + F.log10(own)).alias("weight")), "backoff-weights")
    new = sums.where("text IS NOT NULL AND context IS NOT NULL").select("text", "context", "n")
    common, rare = weights.where("common").drop("common"), weights.where("NOT common").drop("common")
    # Few contexts are common, but they are in most rows.
    backed = new.join(F.broadcast(common.withColumnRenamed("weight", "often")), "context", "left")
    backed = backed.where("often IS NOT NULL").select("text", "n", F.col("often").alias("weight")).union(
        backed.where("often IS NULL").join(rare, "context").select("text", "n", "weight"))
    parts = sums.where("context IS NULL").drop("context").unionByName(
        backed.select("text", (F.col("n") * F.col("weight")).alias("score")), allowMissingColumns=True)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    return parts.groupBy("text").agg(
        F.max("id").alias(id_col), total("n").cast("long").alias("n_tokens"), total("known").cast("long").alias("n_known"),
        F.lit(int(counts.tokens)).cast("long").alias("train_tokens"), total("base").alias("base_score"),
        total("score").alias("score")).drop("text")
