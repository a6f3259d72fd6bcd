"""Removes from texts what repeats an earlier document, or the same one.

A text is a row of parts (sentences or lines), each with a hash and a number of
words. A run of ``length`` parts, or a shorter one of at least ``enough`` words, that was
there before goes, but for its first place: the document with the smallest id,
and there the first run."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lustra.llm import texts
from lustra.session import materialized


def run_hashes(parts: list[int], length: int) -> np.ndarray:
    """The hash of each run of ``length`` parts."""
    parts = np.array(parts, np.uint64)
    runs = max(len(parts) - length + 1, 0)
    hashes = np.zeros(runs, np.uint64)
    for k in range(length):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + parts[k : k + runs]
    return texts.mixed(hashes).view(np.int64)


def runs_of(parts: list[int], words: list[int], length: int, enough: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """All runs that count, by their number of parts: that number, where they start, and their hashes."""
    before = np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
    for n in range(1, length + 1):
        hashes = run_hashes(parts, n)
        starts = np.arange(len(hashes))
        if n < length:
            starts = starts[before[n:][: len(hashes)] - before[: len(hashes)] >= enough]
        yield n, starts, hashes[starts]


def first_documents(runs: DataFrame, key: str) -> DataFrame:
    """Of each hash that several documents have, the smallest id (``first``)."""
    ends = runs.groupBy(key).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    return ends.where("first < last").select(key, "first")


def without_runs(
    docs: DataFrame, runs: DataFrame, split: Callable, length: int, enough: int, id_col: str, text_col: str
) -> tuple[DataFrame, Column]:
    """``docs`` with the hashes of runs that an earlier document has, and a column with
    fields text (what is left), parts, removed. ``runs``: run and doc_id of all texts."""
    # As a table of its own it lets the join split a run that very many documents have.
    first = materialized(first_documents(runs, "run"))
    earlier = (
        runs.join(first, "run")
        .where("doc_id > first")
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.collect_set("run").alias("_earlier"), F.array_remove(F.array_sort(F.collect_set("first")), texts.NO_ID).alias("_first_ids"))
    )

    @arrow_udf("text string, parts long, removed long")
    def rest(text: pa.Array, seen: pa.Array) -> pa.Array:
        return remains(text, [x or () for x in seen.to_pylist()], [()] * len(text), split, length, enough)

    key = F.coalesce(F.col(id_col).cast("long"), F.lit(texts.NO_ID))
    return docs.join(earlier, key == F.col("_id"), "left"), rest(F.col(text_col), F.col("_earlier"))


def remains(text: pa.Array, earlier: list, places: list, split: Callable, length: int, enough: int) -> pa.Array:
    """What is left of each text without the runs whose hashes are in ``earlier``, those at ``places`` (start and number of parts), and its own repeats."""
    left = [_rest(*x, split, length, enough) for x in zip(text.to_pylist(), earlier, places)]
    return pa.array(left, pa.struct([("text", pa.string()), ("parts", pa.int64()), ("removed", pa.int64())]))


def _rest(text: str | None, earlier: list[int], places: list[tuple[int, int]], split: Callable, length: int, enough: int) -> dict:
    if text is None:
        return {"text": None, "parts": 0, "removed": 0}
    pieces, hashes, words = split(text.encode())
    seen, gone = set(earlier), np.zeros(len(hashes), bool)
    for start, n in places:
        gone[start : start + n] = True
    for n, starts, runs in runs_of(hashes, words, length, enough):
        for i, run in zip(starts.tolist(), runs.tolist()):
            if run in seen:
                gone[i : i + n] = True
            seen.add(run)
    if not gone.any():
        return {"text": text, "parts": len(hashes), "removed": 0}
    kept = b"".join(piece for piece, out in zip(pieces, gone) if not out)
    return {"text": kept.decode(), "parts": len(hashes), "removed": int(gone.sum())}


def run_rows(batches: Iterator[pa.RecordBatch], split: Callable, rows: Callable) -> Iterator[pa.RecordBatch]:
    """For each text the columns that ``rows`` makes of its parts' hashes and numbers of words, with its doc_id."""
    for batch in texts.chunks(batches):
        made = [rows(*split(x)[1:]) for x in batch["text"].to_pylist()]
        doc = np.repeat(batch["doc_id"].to_numpy(), [len(next(iter(x.values()))) for x in made])
        yield pa.record_batch({name: np.concatenate([x[name] for x in made]) for name in made[0]} | {"doc_id": doc})
