"""Groups of equal texts against a plain dictionary."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from lustra.llm import chunk_recipes, texts
from tests.conftest import data_dir

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(LOWER)].append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = max(ids, key=lambda x: (x is not None, x))
        digest = hashlib.sha256(text.encode()).hexdigest()
        kept = [x == keep for x in sorted(ids, key=lambda x: (x is not None, x))]
        kept = [k and i == len(ids) - 1 for i, k in enumerate(kept)]
        out += [(x, keep, len(ids), k, digest) for x, k in zip(sorted(ids, key=lambda x: (x is not None, x)), kept)]
    return sorted(out, key=str)


def test_landed_documents(spark):
    docs = texts.documents(spark, data_dir("sf0.01"))
    want = brute_force([tuple(r) for r in docs.select("doc_id", "text").collect()])
    assert sorted(map(tuple, chunk_recipes.exact_duplicates(spark, data_dir("sf0.01")).collect()), key=str) == want


def test_odd_rows_and_long_texts(spark):
    rng = random.Random(3)
    long = "".join(rng.choice("abcde ,.\n") for _ in range(60_000))
    blank = "x" * 40_000
    rows = [(1, None), (2, ""), (3, "A"), (4, "a"), (4, "a"), (5, "Ä"), (6, "ä"), (7, " a"), (None, "a"), (None, "b"), (None, "B")]
    rows += [(10, long), (11, long.upper()), (12, long[:-1]), (13, "y" + long), (14, long + "\n"), (15, blank), (16, blank), (17, blank + "x"), (18, long[20_000:] + long[:20_000])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit(1)).withColumn("chunks", F.lit(2))
    assert sorted(map(tuple, chunk_recipes.equal_texts(docs).collect()), key=str) == brute_force(rows)
    assert chunk_recipes.equal_texts(docs.limit(0)).count() == 0


def test_chunks_with_one_quick_hash_are_told_apart(spark):
    read = spark.createDataFrame(
        [(i, i, "", [(7, p)]) for i, p in enumerate([b"a", b"b", b"a"])],
        "row long, doc_id long, text_sha256 string, chunks array<struct<quick long, proof binary>>",
    )
    recipes = {r.doc_id: str(r.recipe) for r in chunk_recipes._recipes(read).collect()}
    assert recipes[0] == recipes[2] != recipes[1]
