"""Deletes runs of lines that repeat earlier ones, found by winnowing.

In every window of LINES lines the one with the least hash is a fingerprint, so
two texts that share that many lines in a row are sure to share one, at the same place in
them. A line of ENOUGH words is a fingerprint, too, and a run by itself. Only fingerprints are stored, each with
its place and the lines beside it. Those that several documents have are joined, and their
matches are extended line by line both ways: of all places with the same fingerprint and the same
lines beside it, the first document keeps its lines. Longer runs are covered by the matches of all their fingerprints."""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_64_intdigest

from lustra.functions.text import quote
from lustra.llm import repeats, texts
from lustra.session import materialized

LINES = 2
#: A line with so many words is a run by itself.
ENOUGH = 20
#: Bytes of text whose lines a task takes apart at a time.
PIECE_BYTES = 2_000_000


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the runs of lines that an earlier document has."""
    return without_repeated_lines(texts.documents(spark, folder)).select("doc_id", "text", "n_lines", "n_removed", "first_ids")


def lines(text: bytes) -> tuple[list[bytes], list[int], list[int]]:
    """The lines that have words, each with its end and blank lines behind it, a hash of each, and its number of words."""
    pieces, hashes, counts = [b""], [], []
    for line in io.BytesIO(text):
        if plain := line.strip():
            pieces.append(line)
            hashes.append(xxh3_64_intdigest(plain))
            counts.append(len(plain.split()))
        else:
            pieces[-1] += line
    if hashes:
        pieces[1] = pieces[0] + pieces[1]
    return pieces[1:], hashes, counts


def _fingerprints(batches: Iterator[pa.RecordBatch], length: int, enough: int) -> Iterator[pa.RecordBatch]:
    """Each fingerprint with its place among the ``lines`` of its text, and the lines before and behind it."""
    for batch in texts.chunks(batches, PIECE_BYTES):
        found = []
        for text in batch["text"].to_pylist():
            _, hashes, words = lines(text)
            parts = np.array(hashes, np.uint64)
            chosen = np.array(words, np.int64) >= enough
            if len(parts) >= length:
                windows = np.lib.stride_tricks.sliding_window_view(parts, length)
                chosen[np.arange(len(windows)) + windows.argmin(1)] = True
            at = np.flatnonzero(chosen)
            around = np.pad(parts, length - 1)
            found.append((at, np.full(len(at), len(parts)), np.array(words, np.int64)[at] >= enough, *(around[at + k] for k in range(2 * length - 1))))
        at, n, alone, *around = (np.concatenate(x) for x in zip(*found))
        of = np.repeat(np.arange(len(found)), [len(x[0]) for x in found])
        columns = {"at": at.astype(np.int32), "lines": n.astype(np.int32), "alone": alone}
        columns |= {f"line{k}": x.view(np.int64) for k, x in enumerate(around)}
        yield pa.record_batch(columns | {c: batch[c].to_numpy()[of] for c in ("doc_id", "version")})


def _extended(shared: DataFrame, length: int) -> DataFrame:
    """Each run of lines that holds a fingerprint: a hash of it, and where it starts and how many lines it has."""
    runs = [F.when(F.col("alone"), F.struct(F.xxhash64(F.lit(-1), f"line{length - 1}").alias("run"), F.col("at").alias("start"), F.lit(1).alias("n")))]
    for before in range(length):
        start = F.col("at") - before
        around = [f"line{length - 1 - before + k}" for k in range(length)]
        inside = (start >= 0) & (start + length <= F.col("lines"))
        runs.append(F.when(inside, F.struct(F.xxhash64(F.lit(before), *around).alias("run"), start.alias("start"), F.lit(length).alias("n"))))
    return shared.select("doc_id", "version", F.inline(F.array_compact(F.array(*runs))))


def without_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LINES, enough: int = ENOUGH
) -> DataFrame:
    """The rows and columns of ``docs``, with repeated runs of at least ``length``
    lines, and repeated lines of at least ``enough`` words, deleted from the text, and n_lines, n_removed, first_ids (the documents
    where the runs are first) behind them, which replace columns of the same name.

    Lines are equal without the white space around them; blank lines don't
    count. Null texts stay null; a text may be left empty. Rows that repeat an id are one document: they have no repeats
    of each other, only within themselves. A null id comes before all others. Other columns may have any name."""
    version = F.xxhash64(text_col)  # tells rows with the same id apart
    around = "".join(f", line{k} long" for k in range(2 * length - 1))
    found = materialized(
        texts.as_bytes(docs, id_col, text_col, version.alias("version")).mapInArrow(
            lambda batches: _fingerprints(batches, length, enough), f"at int, lines int, alone boolean{around}, doc_id long, version long"
        )
    )
    shared = materialized(repeats.first_documents(found, middle := f"line{length - 1}").select(middle))
    runs = materialized(_extended(found.join(shared, middle), length))
    first = materialized(repeats.first_documents(runs, "run"))
    earlier = runs.join(first, "run").where("doc_id > first").groupBy("doc_id", "version").agg(
        F.collect_set(F.struct("start", "n")).alias("places"), F.array_remove(F.array_sort(F.collect_set("first")), texts.NO_ID).alias("first_ids")
    )

    @arrow_udf("text string, parts long, removed long")
    def rest(text: pa.Array, starts: pa.Array, sizes: pa.Array) -> pa.Array:
        places = [list(zip(x or (), y or ())) for x, y in zip(starts.to_pylist(), sizes.to_pylist())]
        return repeats.remains(text, [()] * len(text), places, lines, length, enough)

    rows = docs.select(
        F.struct(*map(quote, docs.columns)).alias("doc"), F.coalesce(F.col(id_col).cast("long"), F.lit(texts.NO_ID)).alias("doc_id"), version.alias("version")
    )
    left = rows.join(earlier, ["doc_id", "version"], "left").withColumn("rest", rest(F.col("doc")[text_col], F.col("places.start"), F.col("places.n")))
    kept = [c for c in docs.columns if c not in ("n_lines", "n_removed", "first_ids")]
    return left.select(
        *(F.col("rest.text").alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in kept),
        F.col("rest.parts").alias("n_lines"),
        F.col("rest.removed").alias("n_removed"),
        F.coalesce("first_ids", F.array().cast("array<long>")).alias("first_ids"),
    )
