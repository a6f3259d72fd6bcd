"""Packed pieces give back every document, and sequences have no gap."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lustra.llm import cost_packing, texts
from tests.conftest import data_dir


def check(rows, pieces):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for p in sorted(by_doc.pop(doc_id), key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    assert not by_doc
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert at <= 1024 and at & (at - 1) == 0


def test_landed_documents(spark):
    rows = texts.documents(spark, data_dir("sf0.01")).select("doc_id", "text").collect()
    check(rows, cost_packing.packed_documents(spark, data_dir("sf0.01")).collect())


def test_odd_rows(spark):
    rng = random.Random(1)
    odd = ["", None, "<|endoftext|>", "a b 　 c\r\n\r\n  d", "\U0001f600 İ ͅx́ \x00\x1f 'ſs 'S", " " * 3000 + "x", "x" * 9000, "中文" * 3000]
    odd += ["".join(chr(rng.choice([rng.randrange(32, 300), rng.randrange(0x300, 0xD7FF), rng.randrange(0x10000, 0x1FFFF)])) for _ in range(300)) for _ in range(40)]
    rows = list(enumerate(odd))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("start", F.lit("x")).repartition(3)
    check(rows, cost_packing.packed(docs).collect())
    assert cost_packing.packed(docs.limit(0)).count() == 0
    twice = cost_packing.packed(spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")).collect()
    assert sum(p.length for p in twice) == 3 + 3 + 2


def test_costs_are_even():
    rng = random.Random(2)
    lengths = [rng.choice([3, 40, 300, 700, 1023]) for _ in range(2000)]
    pieces, used = cost_packing.place(lengths, 1024)
    spent = [0.0] * used
    for _, _, n, s, _ in pieces:
        spent[s] += cost_packing.cost(n)
    full = spent[: sum(lengths) // 1024]
    assert max(full) < 1.5 * sum(full) / len(full)
