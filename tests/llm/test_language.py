"""Language identification on documents kept from training, and on odd rows."""

from pyspark.sql import functions as F

from lustra.llm import language_id, texts
from tests.conftest import data_dir


def test_accuracy_on_unseen_documents(spark):
    docs = texts.documents(spark, data_dir("sf0.01"))
    found = language_id.predicted_languages(spark, data_dir("sf0.01"))
    assert found.count() == docs.count()
    rows = found.where("held_out").join(docs.select("doc_id", "lang"), "doc_id").where("lang is not null").collect()
    assert len(rows) > 100 and sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    rows = [(i, f"{a} {b} {a}", lang) for i, (lang, a, b) in enumerate([("x", "the cat", "sat"), ("y", "der hund", "lag"), ("x", "the hat", "sat"), ("y", "der mund", "mag")] * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = [(1, None), (2, ""), (3, "12 ²³ !?"), (4, "THE CAT"), (4, "THE CAT"), (None, "der hund " * 60_000), (5, "\U0001f600 中")]
    asked = spark.createDataFrame(odd, "doc_id long, text string").withColumn("lang_pred", F.lit(3)).withColumn("letters", F.lit(3))
    got = sorted(((r.doc_id, r.lang_pred) for r in language_id.identified(asked, docs).where("coalesce(doc_id, 0) != 5").collect()), key=str)
    assert got == sorted([(1, "und"), (2, "und"), (3, "und"), (4, "x"), (4, "x"), (None, "y")], key=str)
    assert {r.lang_pred for r in language_id.identified(asked, docs.limit(0)).collect()} == {"und"}
    assert language_id.identified(asked.limit(0), docs).count() == 0


def test_a_rare_language_is_learned(spark):
    """Three German texts among many copies of English ones."""
    english = [(f"the {x} was in the {y} and there it will stay", "en") for x in ("house", "child", "water", "night") for y in ("garden", "street")] * 400
    german = [(f"das {x} war nicht in der stadt und ich weiß es auch", "de") for x in ("haus", "kind", "wasser")]
    labelled = spark.createDataFrame(english + german, "text string, lang string")
    asked = spark.createDataFrame([(1, "ich war auch nicht in der stadt"), (2, "there was the child in the house"), (3, "das kind " * 300_000)], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language_id.identified(asked, labelled).collect()}
    assert got == {1: "de", 2: "en", 3: "de"}
