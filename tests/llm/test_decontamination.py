"""Repeated test items against a search of every position, on small made-up texts."""

from __future__ import annotations

import random
import re

from fleetpulse.llm import decontamination

WORDS = "the the the of of and river stone Glass été ÉTÉ x1 日本 b".split()
ITEM_SCHEMA = "item_id int, text string, phrase string"


def own_words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def made_up():
    draw = random.Random(4)
    phrase = lambda n: " ".join(draw.choices(WORDS, k=n))
    items = [(i, phrase(draw.choice([3, 9, 10, 11, 25])), "clash") for i in range(12)]
    items += [(12, "the " * 30, None), (13, "Stone", None), (14, None, None), (15, "?!", None), (None, phrase(12), None),
              (3, phrase(12), None), (16, items[4][1], None), (17, items[4][1], None)]
    usable = [i[1] for i in items if i[1]]
    texts = [f"{phrase(draw.randint(0, 30))} - {draw.choice(usable)}\n{draw.choice(usable).replace(' ', '_ ')}"
             for _ in range(40)]
    texts += [None, "", "?", "the " * 3000, texts[0], texts[0]]
    return [(i, t, "clash") for i, t in enumerate(texts)] + [(None, texts[1], "clash"), (5, texts[2], "clash")], items


def test_repeated_items_equal_searching_every_position(spark):
    rows, items = made_up()
    found = decontamination.repeated_items(
        spark.createDataFrame(rows, "doc_id long, text string, item_id string"),
        spark.createDataFrame(items, ITEM_SCHEMA))
    windows = []
    for item, text, _ in items:
        own = own_words(text)
        if item is not None and own:
            windows += [(str(item), own[s:s + 10]) for s in range(max(len(own) - 9, 1))]
    want = []
    for doc_id, text, _ in rows:
        own, hit, held = own_words(text), set(), set()
        for item, window in windows:
            for s in range(len(own) - len(window) + 1):
                if own[s:s + len(window)] == window:
                    hit.update(range(s, s + len(window)))
                    held.add(item)
        want.append((doc_id, len(own), len(hit), sorted(held)))
    key = lambda r: repr(r)
    assert sorted((tuple(r) for r in found.collect()), key=key) == sorted(want, key=key)


def test_near_matches_hold_all_words_in_any_order(spark):
    docs = spark.createDataFrame([(1, "a b c d e"), (2, "c x x a b"), (3, "b a"), (4, "c b a c")], "doc_id long, text string")
    phrases = spark.createDataFrame([(["a", "b", "c"],), (["missing"],)], "phrase array<string>")
    terms = decontamination.number_terms(phrases)
    postings = decontamination.index_texts(docs, terms, "doc_id", "text")
    ids = {r.text: r.id for r in postings.where("id IS NOT NULL").collect()}
    groups = terms.where("word IN ('a', 'b', 'c')").selectExpr("7 AS group", "term")
    near = lambda within: sorted((ids[r.text], r.start) for r in decontamination.near_matches(postings, groups, within).collect())
    assert near(3) == [(1, 0), (4, 0), (4, 1)]
    assert near(5) == [(1, 0), (2, 0), (4, 0), (4, 1)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words", None)], ITEM_SCHEMA)
    assert decontamination.repeated_items(docs.limit(0), items).count() == 0
    assert [tuple(r) for r in decontamination.repeated_items(docs, items.limit(0)).collect()] == [(1, 2, 0, [])]
