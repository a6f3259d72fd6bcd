"""Exact search for the largest inner products, by an index of distances to pivots.

One more component gives all vectors the same length; then the largest inner
product is the least distance. Each vector is filed under its nearest pivot, in
order of its distance from it. Queries that lie together form a block, which
sees the vectors in order of the gap that the triangle inequality leaves
between both, and stops at the gap that none of its queries reaches: nothing
farther away can be among the best. How far a query reaches is known at first
from its neighbours in the index, and then from the best found so far.

Vectors are dealt to several tasks per block, so no task holds more than
a block of queries and the batch of vectors that it reads."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lustra.functions.text import quote
from lustra.llm import vectors
from lustra.operators.lineage import dense_row_numbers
from lustra.session import materialized

BEST, SCALE, EVERY = 5, 256, 50
#: Pivots, and the vectors of all that they are chosen among.
PIVOTS, SAMPLE = 32, 4096
#: Queries of a block, vectors that a task shows it, and vectors that are multiplied at once.
BLOCK, SHARE, AT_ONCE = 4096, 65_536, 1024
#: Room for the rounding of distances.
SLACK = 1e-6


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th embedding, the others with the largest inner products."""
    return largest_products(vectors.embeddings(spark, folder), F.col("vec_id") % EVERY == 0)


def largest_products(
    table: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = BEST, scale: int = SCALE
) -> DataFrame:
    """The ``k`` best other rows for each row of ``table`` where ``is_query``: query_id,
    rank (from 1), vec_id, score. Of equal scores the smaller id comes first.

    Components count as floor(scale * x), the score is the inner product of these.
    Vectors that are null or hold a null, NaN or infinite component take no part;
    shorter ones count as having zeros behind. Rows that repeat an id are rows of their own
    and find each other. A null id is less than all others. Other columns are ignored."""
    usable = table.where(vectors.is_finite(vector_col)).select(
        F.monotonically_increasing_id().alias("row"),
        F.col(quote(id_col)).alias("vec_id"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
        vectors.whole(vector_col, scale).alias("x"),
    )
    square = F.aggregate("x", F.lit(0).cast("long"), lambda total, x: total + x.cast("long") * x)
    length, longest, n = usable.agg(F.max(F.size("x")), F.max(square), F.count("*")).first()
    longest, length = longest or 0, length or 0
    padded = usable.withColumn("x", F.concat("x", F.array_repeat(F.lit(0), F.lit(length) - F.size("x"))))
    sample = padded.orderBy(F.xxhash64("x"), "row").limit(SAMPLE).select("x").collect()
    pivots = _pivots(_level(np.array([r.x for r in sample], np.int64).reshape(len(sample), length), longest))

    index = padded.mapInArrow(_filed(pivots, longest), "row long, vec_id long, asks boolean, x array<int>, pivot int, away double")
    index = materialized(index.repartitionByRange("pivot", "away", "row").sortWithinPartitions("pivot", "away"))
    asked = index.mapInArrow(_reach(pivots, longest, k), "row long, vec_id long, x array<int>, pivot int, away double, least double, reach double, pivots array<double>")
    asked = dense_row_numbers(asked, ["pivot", "away", "row"], "place")
    asked = materialized(asked.withColumn("block", F.floor((F.col("place") - 1) / BLOCK)))

    to_pivot = asked.select("block", "reach", F.posexplode("pivots").alias("pivot", "far")).groupBy("block", "pivot")
    rings = to_pivot.agg(
        F.min("far").alias("near"), F.max("far").alias("far"), F.min(F.col("far") - F.col("reach")).alias("first"), F.max(F.col("far") + F.col("reach")).alias("last")
    )
    gap = F.greatest(F.lit(0.0), F.col("near") - F.col("away"), F.col("away") - F.col("far"))
    parts = n // SHARE + 1
    none = F.lit(None)
    shown = index.join(materialized(rings), "pivot").where("away between first and last").select(
        "block", F.pmod(F.xxhash64("row"), F.lit(parts)).alias("part"), gap.alias("gap"), "row", "vec_id", "x", none.cast("double").alias("least")
    )
    asking = asked.select(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"), F.lit(-1.0).alias("gap"), "row", "vec_id", "x", "least"
    )
    met = asking.unionByName(shown).repartition("block", "part").sortWithinPartitions("block", "part", "gap")
    found = met.mapInArrow(_expanded(longest, k), "query long, query_id long, vec_id long, row long, score long")
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _level(x: np.ndarray, longest: int) -> np.ndarray:
    """With one more component, so that all have the length of the longest."""
    return np.c_[x, np.sqrt(longest - (x**2).sum(1))]


def _pivots(sample: np.ndarray) -> np.ndarray:
    """Vectors that lie far apart: each is the farthest from those before."""
    chosen, nearest = sample[:1], np.full(len(sample), np.inf)
    while len(chosen) < min(PIVOTS, len(sample)):
        nearest = np.minimum(nearest, ((sample - chosen[-1]) ** 2).sum(1))
        chosen = np.concatenate([chosen, sample[[nearest.argmax()]]])
    return chosen


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(1)[:, None] - 2 * a @ b.T + (b**2).sum(1), 0))


def _filed(pivots: np.ndarray, longest: int):
    """Adds the nearest pivot and the distance from it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = _distances(_level(vectors.matrix(batch["x"]), longest), pivots)
            yield batch.append_column("pivot", pa.array(far.argmin(1), pa.int32())).append_column("away", pa.array(far.min(1)))

    return run


def _exact(x: np.ndarray, longest: int) -> np.ndarray:
    """In the fastest type in which no inner product is rounded: none, nor a part of it, exceeds ``longest``."""
    return x.astype(np.float32 if longest < 2**24 else np.float64 if longest < 2**53 else np.int64)


def _reach(pivots: np.ndarray, longest: int, k: int):
    """The queries, each with the ``k``-th best score among its neighbours in the
    index (``least``), the distance that this is, and its distances to all pivots."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = vectors.matrix(batch["x"])
            near = _exact(x, longest)
            at = np.flatnonzero(batch["asks"].to_numpy(zero_copy_only=False))
            least = np.full(len(at), -np.inf)
            for start in range(0, len(at) if len(x) > k else 0, AT_ONCE):
                some = at[start : start + AT_ONCE]
                scores = (near[some] @ near.T).astype(np.float64)
                scores[np.arange(len(some)), some] = -np.inf
                least[start : start + AT_ONCE] = np.partition(scores, -k, axis=1)[:, -k]
            new = {"least": pa.array(least), "reach": pa.array(_radius(least, longest)), "pivots": pa.array(list(_distances(_level(x[at], longest), pivots)), pa.list_(pa.float64()))}
            old = batch.select(["row", "vec_id", "x", "pivot", "away"]).take(pa.array(at))
            yield pa.record_batch([*old.columns, *new.values()], names=[*old.schema.names, *new])

    return run


def _radius(score: np.ndarray, longest: int) -> np.ndarray:
    """The distance at which a vector has this score; infinite where there is none yet."""
    return np.sqrt(np.maximum(2.0 * longest - 2 * score, 0)) * (1 + SLACK) + SLACK


def _expanded(longest: int, k: int):
    """Shows each block of queries its vectors by growing gap until none is reached."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, block = None, None
        for batch in batches:
            keys = np.stack([batch["block"].to_numpy(), batch["part"].to_numpy()])
            cuts = [0, *(np.flatnonzero((np.diff(keys) != 0).any(0)) + 1), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                if end > start:
                    if key != (key := tuple(keys[:, start])) and block:
                        yield block.best()
                        block = None
                    block = block or _Block(longest, k)
                    block.see(batch.slice(start, end - start))
        if block:
            yield block.best()

    return run


class _Block:
    """A block of queries with the best rows found for each so far."""

    def __init__(self, longest: int, k: int):
        self.longest, self.k, self.asking, self.x = longest, k, [], None
        #: Of each row found: place of the query, score, id, whether the id is there, row.
        self.found = [np.zeros(0, t) for t in (np.int64, np.int64, np.int64, bool, np.int64)]

    def see(self, rows: pa.RecordBatch) -> None:
        n = int(np.searchsorted(gaps := rows["gap"].to_numpy(), 0))
        if n:
            self.asking.append(rows.slice(0, n))
        if n == len(gaps):
            return
        if self.x is None:
            self._start()
        for start in range(n, len(gaps), AT_ONCE):
            active = np.flatnonzero(self.reach >= gaps[start])
            if not len(active):
                return
            self._compare(active, rows.slice(start, AT_ONCE))

    def _start(self) -> None:
        self.asking = pa.Table.from_batches(self.asking).combine_chunks()
        self.x = _exact(vectors.matrix(self.asking["x"].chunk(0)), self.longest)
        self.rows, self.least = self.asking["row"].to_numpy(), self.asking["least"].to_numpy().copy()
        self.reach = _radius(self.least, self.longest)

    def _compare(self, active: np.ndarray, shown: pa.RecordBatch) -> None:
        scores = self.x[active] @ _exact(vectors.matrix(shown["x"]), self.longest).T
        rows = shown["row"].to_numpy()
        query, other = np.nonzero((scores >= self.least[active, None]) & (self.rows[active, None] != rows))
        if not len(query):
            return
        ids = shown["vec_id"]
        new = (active[query], scores[query, other].astype(np.int64), ids.fill_null(0).to_numpy()[other], ids.is_valid().to_numpy(zero_copy_only=False)[other], rows[other])
        found = [np.concatenate(x) for x in zip(self.found, new)]
        query, score, ids, has_id, row = found
        order = np.lexsort((row, ids, has_id, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.found = [x[order[rank < self.k]] for x in found]
        full = order[rank == self.k - 1]
        self.least[found[0][full]] = np.maximum(self.least[found[0][full]], score[full])
        self.reach = _radius(self.least, self.longest)

    def best(self) -> pa.RecordBatch:
        query, score, ids, has_id, row = self.found
        if self.x is None:
            self._start()
        asked = self.asking["vec_id"].combine_chunks().take(pa.array(query))
        asked = asked.combine_chunks() if isinstance(asked, pa.ChunkedArray) else asked
        columns = {"query": self.rows[query], "query_id": asked, "vec_id": pa.array(ids, mask=~has_id), "row": row, "score": score}
        return pa.record_batch(list(map(pa.array, columns.values())), names=list(columns))
