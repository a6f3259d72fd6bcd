"""Centroid clustering that measures few distances, with exact results.

A vector keeps the distance to its centroid and a lower bound on that to every
other one, each with the round it was measured in. The centroids of all rounds
are kept, too. A bound is loosened by how far a centroid has come since then in
a straight line, which is never more than the sum of its steps. Only where
the loosened bounds no longer tell the nearest centroid are all distances
measured again. Components are whole numbers, so sums and distances are exact,
and a repeated task gives the same result."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.functions.text import quote
from lustra.llm import vectors
from lustra.session import materialized

CENTROIDS, ROUNDS, LENGTH, SCALE = 16, 3, 64, 64
#: Room for the rounding of square roots.
SLACK = 1e-9


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings with their cluster, its inertia and the digest of its centroid."""
    found = clusters(vectors.embeddings(spark, folder))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def clusters(
    table: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = CENTROIDS,
    rounds: int = ROUNDS,
    length: int = LENGTH,
    scale: int = SCALE,
    seed: int = 1,
) -> DataFrame:
    """One row per vector of ``length`` finite components: vec_id, cluster, distance
    (squared, to the centroid), cluster_inertia, inertia and centroid.

    Components count as floor(scale * x). The first centroids are the ``k`` vectors
    whose id has the least hash with ``seed``, or all if there are fewer; null ids
    come last. Other vectors are left out, other columns ignored. Repeated
    ids and vectors are rows of their own. Without vectors the result is empty."""
    usable = table.where(vectors.is_finite(vector_col) & (F.size(quote(vector_col)) == length))
    rows = usable.select(F.col(quote(id_col)).alias("vec_id"), vectors.whole(vector_col, scale).alias("x"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(order.asc_nulls_last(), "x").limit(k).collect()
    history = np.array([r.x for r in first], np.int64).reshape(1, len(first), length)
    fresh = {"cluster": "0", "distance": "0L", "seen": "-1", "rival": "0D", "rival_seen": "-1"}
    state = rows.withColumns({name: F.expr(value) for name, value in fresh.items()})
    for _ in range(rounds if first else 0):
        state = materialized(state.mapInArrow(_nearest(history, False), state.schema))
        history = np.concatenate([history, [_means(state, history[-1])]])
    state = materialized(state.mapInArrow(_nearest(history, True), state.schema))
    spread = state.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    total = sum(r.cluster_inertia for r in spread)
    about = [(r.cluster, r.cluster_inertia, total, history[-1][r.cluster].tolist()) for r in spread]
    about = table.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return state.select("vec_id", "cluster", "distance").join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", *about.columns[1:])


def _means(state: DataFrame, before: np.ndarray) -> np.ndarray:
    """The floor of each cluster's mean; a cluster without vectors keeps its centroid."""
    sums = [F.sum(F.get("x", F.lit(i))).alias(f"s{i}") for i in range(before.shape[1])]
    after = before.copy()
    for cluster, n, *total in state.groupBy("cluster").agg(F.count("*"), *sums).collect():
        after[cluster] = [s // n for s in total]
    return after


def _nearest(history: np.ndarray, last: bool):
    """Brings the state of each vector to the newest centroids. With ``last`` every distance is measured."""
    now, centroids = len(history) - 1, history[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moved = np.sqrt(((history - centroids) ** 2).sum(2))  # from each round until now
        others = np.array([[np.delete(m, j).max(initial=0) for j in range(len(m))] for m in moved])
        for batch in batches:
            x = vectors.matrix(batch["x"])
            cluster, distance, seen, rival, rival_seen = (batch[c].to_numpy().copy() for c in batch.schema.names[2:])

            def unsure(rows: np.ndarray) -> np.ndarray:
                own = np.sqrt(distance[rows]) + moved[seen[rows], cluster[rows]]
                rest = rival[rows] - others[rival_seen[rows], cluster[rows]]
                return rows[(rival_seen[rows] < 0) | (own * (1 + SLACK) + SLACK >= rest)]

            rows = np.arange(len(x))
            again = rows if last else unsure(rows)
            distance[again] = ((x[again] - centroids[cluster[again]]) ** 2).sum(1)
            seen[again] = now
            again = unsure(again)
            if len(again):
                near = x[again]
                every = (near**2).sum(1)[:, None] - 2 * near @ centroids.T + (centroids**2).sum(1)
                cluster[again] = every.argmin(1)
                distance[again] = every.min(1)
                every = every.astype(float)
                every[np.arange(len(again)), cluster[again]] = np.inf
                rival[again] = np.sqrt(every.min(1))
                seen[again] = rival_seen[again] = now
            new = (cluster, distance, seen, rival, rival_seen)
            yield pa.record_batch([batch["vec_id"], batch["x"], *map(pa.array, new)], names=batch.schema.names)

    return run
