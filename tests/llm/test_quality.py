"""Quality by rules and by a trained model: measures against plain loops, verdicts against labels."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lustra.llm import quality_attention, quality_rules, texts
from tests.conftest import data_dir

ODD = [(1, None), (2, ""), (3, " \x0b\n"), (4, "a b c a b c a b c d"), (5, "a\na\n a\n\nb\r\nb\r\na"), (6, "é#*$%&|<> ü x"), (7, "x y " * 100_000), (7, "Z"), (None, "w")]


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    again = {i + k for i, x in enumerate(windows) if times[x] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again), failed


def measured(df):
    return sorted(((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in df.collect()), key=str)


def test_measures_of_landed_documents(spark):
    rows = texts.documents(spark, data_dir("sf0.01")).select("doc_id", "text").collect()
    want = sorted(((r.doc_id, *plain(r.text)) for r in rows), key=str)
    assert measured(quality_rules.rated_documents(spark, data_dir("sf0.01"))) == want


def test_rules_keep_good_documents_and_drop_bad_ones(spark):
    labels = spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet")
    rated = quality_rules.rated_documents(spark, data_dir("sf0.01")).where("not base_failed").drop("quality").join(labels, "doc_id")
    found = Counter((r.quality, r.kept) for r in rated.collect())
    assert found[1, True] > 0.98 * (found[1, True] + found[1, False])
    assert found[0, False] > 0.9 * (found[0, True] + found[0, False])


def test_rules_on_odd_rows(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string").withColumn("quality", F.lit("x")).withColumn("n_words", F.lit(1))
    assert measured(quality_rules.rated(docs)) == sorted(((d, *plain(t)) for d, t in ODD), key=str)
    assert quality_rules.rated(docs.limit(0)).count() == 0


def test_estimated_rules_find_the_hidden_classes():
    rng = np.random.default_rng(3)
    good = rng.random(20_000) < 0.8
    votes = np.array([np.where(rng.random(len(good)) < 0.3, 0, np.where(rng.random(len(good)) < right, 1, -1) * np.where(good, 1, -1)) for right in (0.9, 0.85, 0.7, 0.5, 0.8)]).T
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    prior, likely = quality_rules.fit(patterns, counts.astype(float))
    odds = prior + np.take_along_axis(likely[None], votes[:, :, None] + 1, 2).sum((1, 2))
    assert ((odds > 0) == good).mean() > ((votes.sum(1) >= 0) == good).mean()
    assert np.ptp(likely[0]) > np.ptp(likely[2]) > np.ptp(likely[3])


def test_model_tells_quality_of_documents_it_has_not_seen(spark):
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    scored = quality_attention.scored_documents(spark, data_dir("sf0.1"))
    assert scored.count() == texts.documents(spark, data_dir("sf0.1")).count()
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    found = Counter((r.quality, r.predicted) for r in rows)
    assert len(rows) > 100 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    assert found[1, 1] > 0.98 * (found[1, 1] + found[1, 0]) and found[0, 0] > 0.9 * (found[0, 1] + found[0, 0])


def test_scrambled_letters_score_lower(spark):
    """Good documents keep their shape when each small letter becomes another, but not their words."""
    docs = texts.documents(spark, data_dir("sf0.1")).select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    good = docs.join(labels.where((F.col("quality") == 1) & texts.held_out(F.col("doc_id"), 5)), "doc_id").select("doc_id", "text").collect()
    rng = np.random.default_rng(4)
    scrambled = [(-1 - r.doc_id, re.sub("[a-z]", lambda _: chr(rng.integers(97, 123)), r.text)) for r in good[:200]]
    both = docs.unionByName(spark.createDataFrame(scrambled, docs.schema))
    scores = {r.doc_id: r.score for r in quality_attention.scored(both, labels.where(~texts.held_out(F.col("doc_id"), 5))).collect()}
    assert np.mean([scores[i] for i, _ in scrambled]) < np.mean([scores[-1 - i] for i, _ in scrambled]) - 0.3


def test_gradients_are_those_of_the_loss():
    rng = np.random.default_rng(1)
    model = quality_attention.Model()
    model.w = {k: v.astype(float) for k, v in model.w.items()}
    rows, starts, labels = rng.random((7, quality_attention.WIDTH)), np.array([0, 2, 6]), np.array([1.0, 0.0, 1.0])

    def loss():
        p = model.forward(rows, starts)["score"]
        return -(labels * np.log(p) + (1 - labels) * np.log(1 - p)).mean()

    for name, gradient in model.gradients(model.forward(rows, starts), labels).items():
        at = tuple(rng.integers(0, n) for n in gradient.shape)
        model.w[name][at] += 1e-5
        up = loss()
        model.w[name][at] -= 2e-5
        slope = (up - loss()) / 2e-5
        model.w[name][at] += 1e-5
        assert slope == pytest.approx(gradient[at], abs=1e-6)


def test_model_on_odd_rows(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string").withColumn("quality", F.lit("x"))
    labels = spark.createDataFrame([(4, 1), (5, 0), (6, 1), (99, 1)], "doc_id long, quality long")
    rows = quality_attention.scored(docs, labels).collect()
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(d) for d, _ in ODD) and all(0 <= r.score <= 1 for r in rows)
    assert {r.score for r in quality_attention.scored(docs, labels.limit(0)).collect()} == {0.5}
    assert quality_attention.scored(docs.limit(0), labels).count() == 0
