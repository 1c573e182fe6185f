"""Test items that a training corpus repeats, found by a positional inverted index.

The index holds, for every word of the test items, the texts and the positions
where the corpus has it.  A phrase occurs where the lists of all its words,
each moved back by the word's place in the phrase, share a position.  They are
intersected from the rarest word on, so that the long lists of common words only
confirm what the short ones left.

Every part of the corpus is indexed by its own task and sorted by word, without
a shuffle.  Each step's survivors are written before the next, so that their
size decides how the next join is done, and a common word is no hot key: from
the second list on, the join is by word, text and position together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.sources.tables import materialize

#: Consecutive words that count as a repetition; a shorter item counts whole.
PHRASE_WORDS = 10
#: The list of this term holds every text's number of words.
LENGTH = -1

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: ASCII characters other than digits and lower-case letters.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text, A-Z lower-cased; null has none."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), _BETWEEN_WORDS), "")


def item_phrases(items: DataFrame, id_col: str, text_col: str, size: int = PHRASE_WORDS) -> DataFrame:
    """(item, phrase): the distinct runs of ``size`` words of each item, or all
    words of a shorter one.  An item without words or without an id has none."""
    own = items.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("string").alias("item"), words(F.col(text_col)).alias("own")).where(F.size("own") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("own") - (size - 1), F.lit(1)))
    return own.select("item", "own", F.explode(starts).alias("start")).select(
        "item", F.slice("own", F.col("start"), size).alias("phrase")).distinct()


def number_terms(phrases: DataFrame) -> DataFrame:
    """(word, term): a number for every word of ``phrases`` (phrase)."""
    distinct = phrases.select(F.explode("phrase").alias("word")).distinct()
    end = phrases.sparkSession.range(1).select(F.lit("").alias("word"), F.lit(LENGTH).cast("long").alias("term"))
    return materialize(distinct.select("word", F.monotonically_increasing_id().alias("term")).union(end), "terms")


def index_texts(docs: DataFrame, terms: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Postings (term, text, position, id) of the given words in ``docs``.

    ``text`` numbers the rows, so repeated or missing ids do no harm; ``id`` is
    filled in the list of lengths only."""
    texts = docs.select(F.monotonically_increasing_id().alias("text"), F.col(id_col).alias("id"),
                        F.concat(words(F.col(text_col)), F.array(F.lit(""))).alias("own"))
    postings = texts.select("text", "id", F.posexplode("own").alias("position", "word")).join(terms, "word")
    return materialize(postings.select("term", "text", "position", F.when(F.col("term") == LENGTH, F.col("id")).alias("id"))
                       .sortWithinPartitions("term"), "postings")


def _intersected(found: DataFrame, lists: DataFrame, postings: DataFrame, first: int, last: int) -> DataFrame:
    """The places ``found`` (phrase, text, start) that the phrase's lists from
    ``first`` to ``last``, counted from 1, all have too."""
    rest = lists.select("phrase", F.slice("lists", first, last - first + 1).alias("rest"))
    asked = rest.where(F.size("rest") > 0)
    wanted = found.join(asked, "phrase").select("phrase", "text", "start", F.size("rest").alias("lists"), F.explode("rest").alias("list")) \
        .select("phrase", "text", "start", "lists", "list.term", (F.col("start") + F.col("list.place")).alias("position"))
    terms = materialize(asked.select(F.explode("rest.term").alias("term")).distinct(), "asked-terms")
    kept = postings.join(terms, "term", "left_semi").join(wanted, ["term", "text", "position"]) \
        .groupBy("phrase", "text", "start").agg(F.count(F.lit(1)).alias("found"), F.first("lists").alias("lists")) \
        .where("found = lists").select("phrase", "text", "start")
    return kept.union(found.join(rest.where(F.size("rest") == 0), "phrase", "left_semi"))


def phrase_matches(postings: DataFrame, phrases: DataFrame) -> DataFrame:
    """(phrase, text, start) for every occurrence of the phrases (phrase, place,
    term), where ``place`` counts a phrase's words from 0."""
    counts = postings.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    lists = materialize(
        phrases.join(counts, "term", "left").groupBy("phrase")
        .agg(F.array_sort(F.collect_list(F.struct("n", "place", "term"))).alias("lists"))
        .where(F.forall("lists", lambda one: one["n"].isNotNull())), "phrase-lists")
    rarest = lists.select("phrase", F.col("lists")[0]["term"].alias("term"), F.col("lists")[0]["place"].alias("place"))
    found = materialize(
        postings.join(rarest, "term").select("phrase", "text", (F.col("position") - F.col("place")).alias("start"))
        .where("start >= 0"), "phrase-places")
    found = materialize(_intersected(found, lists, postings, 2, 2), "phrase-places")
    longest = lists.agg(F.max(F.size("lists"))).first()[0] or 0
    return materialize(_intersected(found, lists, postings, 3, longest), "phrase-places") if longest > 2 else found


def near_matches(postings: DataFrame, groups: DataFrame, within: int) -> DataFrame:
    """(group, text, start) of every stretch of at most ``within`` words that begins
    with a word of the group (group, term) and holds all its words, in any order.

    Only texts with the group's rarest word are looked at."""
    groups = groups.distinct()
    counts = groups.join(postings.groupBy("term").agg(F.count(F.lit(1)).alias("n")), "term", "left")
    rarest = counts.groupBy("group").agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "term"))["term"].alias("term"),
                                         F.count(F.lit(1)).alias("size"))
    texts = postings.join(rarest, "term").select("group", "size", "text").distinct()
    ahead = Window.partitionBy("group", "text").orderBy("position").rangeBetween(0, within - 1)
    return postings.join(groups, "term").join(texts, ["group", "text"]) \
        .withColumn("held", F.size(F.collect_set("term").over(ahead))) \
        .where("held = size").select("group", "text", F.col("position").alias("start"))


def repeated_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text", size: int = PHRASE_WORDS) -> DataFrame:
    """What each text repeats of the test items: (id, n_words, n_hit, items).

    ``n_hit`` counts the text's words inside any phrase of an item, ``items``
    are the sorted ids, as strings, of the items with such a phrase.  One row for
    every row of ``docs``, repeated and missing ids included; a null text has no
    words.  Items without an id or without words match nothing, and items that
    share an id are one."""
    of_item = materialize(item_phrases(items, item_id_col, item_text_col, size), "item-phrases")
    terms = number_terms(of_item)
    phrases = materialize(of_item.select(F.col("phrase").alias("own")).distinct()
                          .select(F.monotonically_increasing_id().alias("phrase"), "own"), "phrases")
    postings = index_texts(docs, terms, id_col, text_col)
    placed = phrases.select("phrase", F.posexplode("own").alias("place", "word")).join(terms, "word")
    matches = phrase_matches(postings, placed.select("phrase", "place", "term"))

    spans = matches.join(phrases.select("phrase", F.size("own").alias("size")), "phrase") \
        .select("text", "start", (F.col("start") + F.col("size")).alias("end")).distinct()
    earlier = Window.partitionBy("text").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("end") - F.greatest("start", F.max("end").over(earlier))
    hits = spans.withColumn("fresh", fresh).groupBy("text").agg(F.sum(F.greatest("fresh", F.lit(0))).alias("n_hit"))
    held = matches.select("text", "phrase").distinct() \
        .join(phrases.join(of_item.withColumnRenamed("phrase", "own"), "own").select("phrase", "item"), "phrase") \
        .groupBy("text").agg(F.sort_array(F.collect_set("item")).alias("items"))
    return postings.where(F.col("term") == LENGTH).join(hits, "text", "left").join(held, "text", "left").select(
        F.col("id").alias(id_col), F.col("position").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
