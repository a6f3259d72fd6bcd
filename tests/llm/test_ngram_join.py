"""The shingle join against all pairs, compared one by one."""

import random
import tracemalloc
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lustra.llm import ngram_join
from lustra.llm.ngram_join import document_components, jaccard_components
from lustra.operators.components import connected_components
from tests.conftest import data_dir


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def brute_force(rows):
    """{id: (set size, smallest reachable id)} from all pairs."""
    sets = {}
    for doc_id, text in rows:
        sets[doc_id] = shingle_set(text)
    group = {x: x for x in sets}

    def top(x):
        while group[x] != x:
            x = group[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return {x: (len(sets[x]), top(x)) for x in ids}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def edited(words, share, rng):
    return " ".join(w if rng.random() > share else rng.choice("xyz") * rng.randint(1, 9) for w in words)


def test_landed_documents_match_all_pairs(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    want = brute_force([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])
    assert found(document_components(spark, data_dir("sf0.01"))) == want
    assert len({c for _, c in want.values()}) < len(want)


@pytest.mark.parametrize("block", [3000, 20])
def test_large_groups_of_near_copies_and_a_passage_that_most_documents_share(spark, block, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    base, passage = [word() for _ in range(120)], " ".join(word() for _ in range(60))
    rows = [(i, edited(base, rng.choice([0.005, 0.02, 0.04, 0.08]), rng)) for i in range(250)]
    rows += [(i, passage + " " + " ".join(word() for _ in range(rng.choice([3, 12, 20, 200])))) for i in range(250, 500)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert found(jaccard_components(docs)) == brute_force(rows)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "One two"), (5, "one\x0btwo"), (6, "one two three"), (7, "ÄÖ a b c d"), (8, "äö a b c d")]
    rows += [(9, "w " * 50_000 + "end"), (10, "w " * 49_000 + "end"), (11, "a b"), (12, "a b"), (12, "a b"), (None, "one two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component", F.lit(1)).withColumn("pivot", F.lit("x"))
    want = brute_force(rows[:-1]) | {None: (0, None)}
    assert found(jaccard_components(docs)) == want
    assert found(jaccard_components(docs.limit(0))) == {}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, x) for x in range(101, 150)] + [(7, 7), (200, 200)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 150)}, 200: 200}


@pytest.mark.parametrize("block", [3000, 2])
def test_an_id_with_several_texts_keeps_the_links_of_all(spark, block, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    first, second, third = ([f"{name}{i}" for i in range(60)] for name in "abc")
    text = " ".join
    rows = [
        (1, text(first)), (5, text(first)), (5, text(second)), (7, text(second[:-2])), (7, text(second[:-2])),
        # Equal to one text of 5, and with a near copy of its own.
        (9, text(second)), (9, text(third)), (11, text(third[3:])), (12, text(third[:30])),
    ]
    got = found(jaccard_components(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {x: c for x, (_, c) in got.items()} == {1: 1, 5: 1, 7: 1, 9: 1, 11: 1, 12: 12}


def test_a_task_holds_the_shingles_of_few_texts_at_a_time(monkeypatch):
    monkeypatch.setattr(ngram_join, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    text = " ".join(str(i) for i in range(3000)).encode()
    batch = pa.record_batch({"doc_id": list(range(600)), "text": [text] * 600})
    tracemalloc.start()
    for _ in ngram_join._ask(iter([batch]), 5, 8):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 6 * batch.nbytes, peak / batch.nbytes
