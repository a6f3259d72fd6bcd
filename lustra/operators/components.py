"""Connected components of an undirected graph, by alternating star operations.

Each round links every node's larger neighbours, then its smaller ones, to the
smallest node it knows. A node with very many neighbours is reduced before the
shuffle by a grouped minimum, and no round holds more edges than the one
before. Rounds are written to the shared folder, so that a lost executor never
sends the work back to the start."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lustra.session import materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``id`` and ``component`` (the smallest id reachable) for every id
    in the ``a`` and ``b`` (long) of ``edges``; loops and repeats do no harm."""
    stars = materialized(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    )
    nodes = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    before = None
    while before != (now := _state(stars)):
        before = now
        stars = materialized(_small_star(_large_star(stars)))
    return nodes.join(stars.select(F.col("a").alias("id"), F.col("b").alias("component")), "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )


def _state(stars: DataFrame) -> tuple:
    """Tells edge sets apart; components are found once a round changes nothing."""
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    linked = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return linked.unionByName(least.select("a", F.col("m").alias("b"))).distinct()
