"""Packs token sequences of documents into training sequences of equal cost.

Attention makes a document's cost grow with the square of its length, so
sequences of equal length may differ much in cost. Documents are taken by
descending length, and each goes to the sequence of the lowest cost so far that
has room. A document that doesn't fit is cut there and goes on in the next such
sequence. Each task packs the texts it reads: no token is shuffled, and as the
sequences of a task are filled to the end, more tasks don't mean more padding."""

from __future__ import annotations

import base64
import heapq
import math
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.llm import texts

CAPACITY = 1024
END = 0
#: Tokens at which attention costs as much as everything that is linear.
EVEN = 1024
VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    return packed(texts.documents(spark, folder))


def packed(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = CAPACITY,
    vocabulary: str | None = None,
) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32 (of the little-endian
    32-bit ids), doc_tokens, sequence_id and offset.

    Every row of ``docs`` is packed whole, with END behind its ids; a null or
    empty text is END alone. Rows that repeat an id are packed one by one, and a
    null id stays null. Other columns are ignored. Every sequence has ``capacity`` (a
    power of two) tokens, but for a few at the end of a task, which have smaller
    powers of two, so none needs padding. ``vocabulary``: path of a file of
    ranks; by default the one in TOKENIZER_DIR."""
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    read = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return read.mapInArrow(lambda batches: _pack(batches, ranks, capacity), PIECES)


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def _pack(batches: Iterator[pa.RecordBatch], ranks, capacity: int) -> Iterator[pa.RecordBatch]:
    encoding = _encoding(ranks.value)
    names = pa.schema([(x.split()[0], pa.int64()) for x in PIECES.split(", ")])
    sequences = TaskContext.get().partitionId() << 36
    for batch in texts.chunks(batches):
        ids = [np.append(np.array(encoding.encode_ordinary(x), "<u4"), np.uint32(END)) for x in batch["text"].to_pylist()]
        doc_ids = batch["doc_id"].to_pylist()
        pieces, used = place([len(x) for x in ids], capacity)
        rows = [
            (doc_ids[d], start, n, zlib.crc32(ids[d][start : start + n]), len(ids[d]), sequences + sequence, offset)
            for d, start, n, sequence, offset in pieces
        ]
        sequences += used
        yield from pa.table(list(map(pa.array, zip(*rows), [pa.int64()] * len(names))), schema=names).to_batches()


def cost(length: int) -> float:
    return length + length * length / EVEN


def place(lengths: list[int], capacity: int) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Pieces (document, start, length, sequence, offset), and the number of sequences."""
    full, rest = divmod(sum(lengths), capacity)
    room = [capacity] * full + [1 << k for k in reversed(range(capacity.bit_length())) if rest >> k & 1]
    offsets = [0] * len(room)
    pieces, started, left = [], 0, []
    for d, n in enumerate(lengths):
        whole, n = divmod(n, capacity)
        pieces += [(d, k * capacity, capacity, started + k, 0) for k in range(whole)]
        started += whole
        if n:
            left.append((-n, d))
    # The small sequences at the end are taken once all others are full.
    heap = [(0.0 if s < full else math.inf, s) for s in range(started, len(room))]
    for n, d in sorted(left):
        start, n = lengths[d] + n, -n
        while n:
            spent, s = heapq.heappop(heap)
            part = min(n, room[s])
            pieces.append((d, start, part, s, offsets[s]))
            start, n, room[s], offsets[s] = start + part, n - part, room[s] - part, offsets[s] + part
            if room[s]:
                heapq.heappush(heap, (spent + cost(part), s))
    return pieces, len(room)
