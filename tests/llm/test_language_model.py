"""The language model against plain counts, its own sums, and unseen texts."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lustra.llm import log_bilinear, texts
from tests.conftest import data_dir


def plain(rows):
    """{id: (held out, tokens, known, training tokens, base score)} with a dictionary of all words."""
    out = lambda doc_id: doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0
    tokens = lambda text: [*(text or "").encode().lower().split(), None]
    counts = Counter(w for d, t in rows if not out(d) for w in tokens(t))
    total = sum(counts.values())
    score = lambda text: sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens(text))
    return sorted(((str(d), out(d), len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), total, pytest.approx(score(t))) for d, t in rows), key=lambda x: (x[0], x[2]))


def found(df):
    rows = df.collect()
    return sorted(((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows), key=lambda x: (x[0], x[2])), rows


@pytest.mark.parametrize("counted", [log_bilinear.COUNTED, 800])
def test_landed_documents(spark, counted, monkeypatch):
    monkeypatch.setattr(log_bilinear, "COUNTED", counted)
    docs = texts.documents(spark, data_dir("sf0.01"))
    got, rows = found(log_bilinear.scored(docs))
    assert got == plain([(r.doc_id, r.text) for r in docs.collect()])
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_learning_beats_counts_where_one_task_has_all_texts(spark):
    """By a fifth of a digit for each unseen token."""
    unseen = [r for r in log_bilinear.scored(texts.documents(spark, data_dir("sf0.1")).coalesce(1)).collect() if r.held_out]
    tokens = sum(r.n_tokens for r in unseen)
    assert sum(r.score - r.base_score for r in unseen) / tokens > 0.2


def test_probabilities_add_up_to_one():
    shares = np.full(log_bilinear.CLASSES, 1 / log_bilinear.CLASSES)
    model = log_bilinear.fresh(shares)
    model["first"] *= 30
    packed = log_bilinear.packed(model)
    chances = [math.exp(log_bilinear.log_chances(packed, np.array([5, 900, c]), np.array([2]))[0]) for c in range(log_bilinear.CLASSES)]
    assert sum(chances) == pytest.approx(1, abs=1e-4)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "A a\x0bÄ ä"), (3, "a b"), (None, "c"), (5, "x " * 200_000), (16, "new words"), (26, "a"), (35, "a new")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("word", F.lit(1)).withColumn("row", F.lit(1))
    got, scored = found(log_bilinear.scored(docs))
    assert got == plain(rows)
    assert all(r.score < 0 and math.isfinite(r.score) for r in scored)
    assert log_bilinear.scored(docs.limit(0)).count() == 0


def test_every_token_is_learned_from(spark):
    keys = np.array([log_bilinear.word_key(b"w%d" % i) for i in range(60)], np.uint64).view(np.int64)
    train = spark.createDataFrame([(bytearray(keys[i : i + 3].tobytes()),) for i in range(0, 60, 3)], "text binary").coalesce(1)
    vocabulary = spark.sparkContext.broadcast(log_bilinear.Vocabulary([(k, 1) for k in keys.tolist()]))
    shares = np.full(log_bilinear.CLASSES, 1 / log_bilinear.CLASSES)
    moved = log_bilinear._trained(train, vocabulary, shares)["second"] != log_bilinear.fresh(shares)["second"]
    assert moved[:61].any(axis=1).all()
