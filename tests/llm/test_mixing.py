"""Targets against water filling step by step, and the mix against its targets."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lustra.llm import source_mixing, texts
from tests.conftest import data_dir


def step_by_step(sizes):
    """{source: target}: shares by weight, again and again, of what capped sources leave."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    total, capped = sum(sizes.values()), set()
    while True:
        left = total - sum(3 * sizes[s] for s in capped)
        among = sum(weight[s] for s in order if s not in capped)
        target = {s: 3 * sizes[s] if s in capped else left * weight[s] / among for s in order}
        over = {s for s in order if s not in capped and target[s] > 3 * sizes[s]}
        if not over:
            return target
        capped |= over


def check(rows, mix):
    size = lambda text: len((text or "").encode().split())
    sizes = defaultdict(int)
    for _, source, text in rows:
        sizes[source] += size(text)
    want, taken = step_by_step(sizes), Counter()
    source_of = {}
    assert sorted((str(r.doc_id), r.size) for r in mix) == sorted((str(d), size(t)) for d, _, t in rows)
    for r in mix:
        assert 0 <= r.taken <= 3 * r.size
        assert r.source_size == sizes[r.source]
        assert abs(r.target - want[r.source]) < 1e-6 * max(1, r.target)
        taken[r.source] += r.taken
        source_of[r.source] = r.target
    for source, target in source_of.items():
        assert abs(taken[source] - target) <= 1


def test_landed_documents(spark):
    docs = texts.documents(spark, data_dir("sf0.01"))
    rows = [(r.doc_id, r.source, r.text) for r in docs.collect()]
    mix = source_mixing.mixed(docs)
    check(rows, mix.collect())
    again = source_mixing.mixed(docs.repartition(7)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, mix.collect()))


def test_odd_rows(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "B", "é", "\U00010000", "ﬁ", None]), "w \x0b" * rng.choice([1, 5, 300])) for i in range(300)]
    rows += [(300, "tiny", "one"), (301, "empty", None), (302, "empty", " "), (302, "a", "x y"), (None, "a", "x y z")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("taken", F.lit(0)).withColumn("part", F.lit(0))
    check(rows, source_mixing.mixed(docs).collect())
    assert source_mixing.mixed(docs.limit(0)).count() == 0


def test_rows_of_the_mix_hold_the_words_taken(spark):
    docs = texts.documents(spark, data_dir("sf0.001"))
    taken = {r.doc_id: r.taken for r in source_mixing.mixed(docs).where("taken > 0").collect()}
    words = Counter()
    whole = {r.doc_id: r.text for r in docs.collect()}
    mix = source_mixing.repeated(docs)
    assert mix.columns == docs.columns
    for r in mix.collect():
        words[r.doc_id] += len(r.text.encode().split())
        assert whole[r.doc_id].startswith(r.text)
    assert dict(words) == taken


def test_rows_without_ids_reach_their_targets(spark):
    """Each row is taken for itself, though none has an id of its own."""
    rows = [(None if i % 3 else 5, "w " * (1 + i % 40), "ab"[i % 4 == 0], i, i) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _size int, turn int")
    got = source_mixing.repeated(docs)
    assert got.columns == docs.columns
    words = {r.source: r.n for r in got.groupBy("source").agg(F.sum(F.size(F.split(F.trim("text"), " "))).alias("n")).collect()}
    assert words == {r.source: pytest.approx(r.target, abs=1) for r in source_mixing.mixed(docs).select("source", "target").distinct().collect()}
