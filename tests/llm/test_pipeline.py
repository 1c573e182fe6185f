"""The stages from raw documents to packed sequences, each on small made-up texts."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Two invented languages; "blorg" marks toxic texts.
SYLLABLES = {"xa": ["ka", "lo", "mi", "tu"], "xb": ["sch", "er", "ung", "pf"]}


def row(doc_id: int, text: str | None, lang: str | None = "xa") -> tuple:
    return doc_id, text, lang, "made-up", len(text) if text is not None else None


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    draw = random.Random(7)
    found = []
    for i in range(240):
        lang = "xa" if i % 2 else "xb"
        words = ["".join(draw.choices(SYLLABLES[lang], k=3)) for _ in range(40)]
        found.append(row(i, " ".join(words + ["blorg"] * (i % 3 == 0)), lang))
    return found


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    odd = [row(900, None), row(901, ""), row(902, "12 34 !", None)]
    spark.createDataFrame(rows + odd, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i % 3 == 0)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def kept(stage, spark, rows: list[tuple], folder: str = "") -> list[tuple]:
    left = stage(spark, spark.createDataFrame(rows, SCHEMA), folder)
    assert left.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    return sorted(map(tuple, left.collect()))


def assert_clean_stay(found: set[int], rows: list[tuple]) -> None:
    """Every clean text is left, and at most one in twenty of the toxic ones: the
    classifier learns from 200 short texts only."""
    toxic = {r[0] for r in rows if "blorg" in (r[1] or "")}
    assert {r[0] for r in rows} - toxic <= found
    assert len(found & toxic) <= len(toxic) / 20


def test_texts_without_a_language_go(spark, rows):
    odd = [row(900, None), row(901, ""), row(902, "12 34 !", None)]
    assert kept(corpus_pipeline.known_language, spark, rows + odd) == rows


def test_toxic_texts_go_and_clean_ones_stay(spark, rows, folder):
    odd = [row(900, None), row(901, "")]
    found = {r[0] for r in kept(corpus_pipeline.not_toxic, spark, rows + odd, folder)}
    assert_clean_stay(found, rows)
    assert {900, 901} <= found


def test_later_repeats_of_whole_lines_go(spark):
    line = "one line of more than five words"
    found = kept(corpus_pipeline.without_repeated_lines, spark, [
        row(1, f"Heading\n{line}"), row(2, f"Heading\n{line}\nan end of its own"), row(3, None), row(4, ""), row(5, line)])
    assert found == [row(1, f"Heading\n{line}"), row(2, "Heading\nan end of its own"), row(3, None), row(4, ""), row(5, "")]


def test_one_text_of_each_near_duplicate_group_stays(spark, rows):
    copies = [row(500, rows[4][1]), row(501, rows[4][1].upper()), row(502, None), row(503, ""), row(504, " \n")]
    assert kept(corpus_pipeline.one_of_near_duplicates, spark, rows[:20] + copies) == rows[:20] + [row(502, None)]


def test_all_stages_in_a_row(spark, rows, folder, tmp_path):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert_clean_stay({p.doc_id for p in pieces}, rows)
    assert not {900, 901, 902} & {p.doc_id for p in pieces}
    empty = str(tmp_path)
    for table in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{table}.parquet").where("false").write.parquet(f"{empty}/{table}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
