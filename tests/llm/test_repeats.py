"""Removal of repeated passages and lines against plain loops over all texts in order."""

import random
import re

import pytest
from pyspark.sql import functions as F

from lustra.llm import line_runs, sentence_spans, texts
from tests.conftest import data_dir


def plain_sentences(text):
    return [x for x in re.findall(r"(?:(?![.!?]+(?:\s|$)|\n).)*(?:[.!?]+(?:\s+|$)|\n\s*|$)", text, re.S | re.A) if x]


def brute_force(rows, split, key, length, enough):
    """{id: (text left, parts removed)}, documents by id."""
    seen, out = {}, {}
    for doc_id, text in sorted(rows, key=lambda x: (x[0] is not None, x[0])):
        pieces = [x for x in split(text or "") if x]
        keys = [(i, key(x)) for i, x in enumerate(pieces) if key(x)]
        gone = set()
        for n in range(1, length + 1):
            for k in range(len(keys) - n + 1):
                run = tuple(x for _, x in keys[k : k + n])
                if n < length and sum(len(x if isinstance(x, tuple) else x.split()) for x in run) < enough:
                    continue
                if run in seen:
                    gone |= {i for i, _ in keys[k : k + n]}
                seen.setdefault(run, doc_id)
        left = [x.split() for i, x in enumerate(pieces) if i not in gone]
        out[doc_id] = ([w for x in left for w in x], len(gone))
    return out


#: Runs of three lines, too, where no shorter one counts.
CASES = [
    (lambda docs: line_runs.without_repeated_lines(docs, length=3, enough=10**9), lambda x: x.split("\n"), lambda x: x.encode().strip(), 3, 10**9),
    (sentence_spans.without_repeated_spans, plain_sentences, lambda x: tuple(re.sub(r"[.!?]+(\s+|$)", " ", x).encode().lower().split()), 3, 25),
    (line_runs.without_repeated_lines, lambda x: x.split("\n"), lambda x: x.encode().strip(), 2, 20),
]


def left(df):
    return {r.doc_id: ((r.text or "").split(), r.n_removed) for r in df.collect()}


@pytest.mark.parametrize("operator, split, key, length, enough", CASES)
def test_landed_documents(spark, operator, split, key, length, enough):
    docs = texts.documents(spark, data_dir("sf0.01"))
    want = brute_force([(r.doc_id, r.text) for r in docs.collect()], split, key, length, enough)
    got = left(operator(docs))
    assert {k: v for k, v in got.items() if v != want[k]} == {}
    assert len(got) == len(want) and sum(n for _, n in got.values()) > 100


@pytest.mark.parametrize("operator, split, key, length, enough", CASES)
def test_odd_rows(spark, operator, split, key, length, enough):
    rng = random.Random(6)
    part = lambda: f"{rng.choice('abcd')} {rng.choice('xy')}.\n"
    rows = [(i, "".join(part() for _ in range(rng.randint(0, 12)))) for i in range(80)]
    rows += [(80, None), (81, ""), (82, " \n\n "), (83, "x.\n" * 50_000), (84, "a\r\nb\r\nc\r\n\r\nd"), (85, "\n\na\n \nb\nc\n"), (None, "a x.\nb y.\na x.\n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    docs = docs.withColumns({c: F.lit(1) for c in ("run", "first", "n_removed", "_id", "version", "doc", "rest")})
    assert left(operator(docs)) == brute_force(rows, split, key, length, enough)
    assert operator(docs.limit(0)).count() == 0
    twice = docs.where("doc_id = 85").unionByName(docs.where("doc_id = 85"))
    assert [r.n_removed for r in operator(twice).collect()] == [0, 0]


def test_first_places_are_named(spark):
    passage = "One is here. Two is there! Three is far. "
    docs = spark.createDataFrame([(3, "Own text. " + passage), (1, passage), (2, "Other. ONE is here.\nTwo is there. Three is far. End.")], "doc_id long, text string")
    got = {r.doc_id: (r.text.strip(), r.first_ids) for r in sentence_spans.without_repeated_spans(docs).collect()}
    assert got == {1: (passage.strip(), []), 2: ("Other. End.", [1]), 3: ("Own text.", [1])}


def test_long_lines_repeat_alone(spark):
    long, short = " ".join(f"w{i}" for i in range(20)), "Read more"
    rows = [(1, long), (2, long), (3, f"own\n{short}\n{long}\nother"), (4, f"new\n{short}\nlast")]
    got = left(line_runs.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert got == {1: (long.split(), 0), 2: ([], 1), 3: (["own", "Read", "more", "other"], 1), 4: (["new", "Read", "more", "last"], 0)}


def test_one_or_two_long_sentences_are_a_passage(spark):
    one, two = " ".join(f"w{i}" for i in range(25)) + ".", "a " * 12 + "b. " + "c " * 12 + "d."
    rows = [(1, one), (2, one), (3, f"Own. {one} Other."), (4, two), (5, f"First. {two} Last."), (6, "Own. New.")]
    got = left(sentence_spans.without_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")))
    assert got == {1: (one.split(), 0), 2: ([], 1), 3: (["Own.", "Other."], 1), 4: (two.split(), 0), 5: (["First.", "Last."], 2), 6: (["Own.", "New."], 0)}
