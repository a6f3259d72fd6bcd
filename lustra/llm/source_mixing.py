"""Mixes sources of documents to target weights, repeating none too often.

Each source's target is its weight's share of all words, but no more than
MOST_TIMES its own size. What that leaves over goes to the other sources by
weight, as water finds its level. The mix then takes each document of a source as
many whole times as the target holds the source, and fills the rest in a seeded
random order; the last document of that order is taken in part."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lustra.llm import texts
from lustra.session import materialized

MOST_TIMES = 3
WEIGHTS = (5, 2, 1)
#: Parts of a source's random order whose sizes are summed before any document is put in order.
PARTS = 4096


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = texts.documents(spark, folder)
    return mixed(docs).select("doc_id", "size", "source_size", "target", "taken")


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 1, also: tuple = ()) -> DataFrame:
    """One row per row of ``docs``: doc_id, source, size (words), source_size,
    target (of its source) and taken (words, repeats counted), then the columns ``also`` of ``docs``.

    Sources weigh WEIGHTS by turns, in the order of their code points; a null source
    is the last. Null and empty texts have no words, and nothing is taken of
    them. Rows may repeat ids, and each counts. Other columns are ignored. The same rows and seed
    give the same mix, whatever their order, but among rows equal in id and size."""
    words = F.coalesce(F.regexp_count(text_col, F.lit(texts.WORD)), F.lit(0))
    draw = F.xxhash64(F.coalesce(F.col(id_col).cast("long"), F.xxhash64(text_col)), F.lit(seed))
    sized = materialized(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            words.cast("long").alias("size"),
            draw.alias("draw"),
            F.pmod(draw, F.lit(PARTS)).alias("part"),
            *also,
        )
    )
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    wanted = _targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")))
    before = F.sum("part_size").over(Window.partitionBy("source").orderBy("part")) - F.col("part_size")
    edges = (
        parts.withColumn("before", before)
        .withColumnRenamed("source", "of")
        .join(wanted, F.col("of").eqNullSafe(F.col("named")))
        .select("of", F.col("part").alias("in"), "part_size", "source_size", "target", "times", F.greatest(F.lit(0), F.col("rest") - F.col("before")).alias("open"))
    )
    joined = sized.join(edges, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in")))
    # Only in the part where the rest of a source ends does the order of documents matter.
    split = F.col("open").between(1, F.col("part_size") - 1)
    order = Window.partitionBy("source", "part").orderBy("draw", "doc_id", "size")
    inside = joined.where(split).withColumn("more", F.least("size", F.greatest(F.lit(0), F.col("open") - (F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")))))
    outside = joined.where(~split).withColumn("more", F.when(F.col("open") > 0, F.col("size")).otherwise(0))
    return inside.unionByName(outside).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("times") * F.col("size") + F.col("more")).cast("long").alias("taken"), *also
    )


def _targets(sources: DataFrame) -> DataFrame:
    """Of each source (``named``) the target, how many whole times it holds the source, and the rest in words.

    The level is where the sum of all targets, each the lesser of level x weight
    and cap, equals all words. With sources sorted by the level at which they
    reach their cap, it is the first that doesn't exceed the next such level."""
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(WEIGHTS)
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (turn + 1).cast("int"))).withColumn(
        "full_at", MOST_TIMES * F.col("source_size") / F.col("weight")
    )
    everyone = Window.partitionBy()
    lower = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    capped = F.coalesce(F.sum("source_size").over(lower), F.lit(0)) * MOST_TIMES
    level = (F.sum("source_size").over(everyone) - capped) / (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(lower), F.lit(0)))
    levelled = weighed.withColumn("level", level).withColumn(
        "level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "source", "level"))).over(everyone)["level"]
    )
    target = F.least(MOST_TIMES * F.col("source_size").cast("double"), F.col("level") * F.col("weight"))
    times = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    return (
        levelled.withColumn("target", target)
        .withColumn("times", times)
        .select(F.col("source").alias("named"), "source_size", "target", "times", F.round(F.col("target") - F.col("times") * F.col("source_size")).cast("long").alias("rest"))
    )


def repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 1) -> DataFrame:
    """The mix itself: the rows of ``docs`` as often as it takes them. Of a
    document that is taken in part, the last row has the first words. Documents
    without words aren't in the mix. Rows may repeat ids or have none, and columns may have any names."""
    rows = texts.numbered(docs)
    named = rows.select("row", F.col("doc")[id_col].alias("doc_id"), F.col("doc")[text_col].alias("text"), F.col("doc")[source_col].alias("source"))
    mix = mixed(named, seed=seed, also=("row",)).where("taken > 0").select("row", "size", "taken")
    text = F.col("doc")[text_col]
    words = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*" + texts.WORD), F.lit(0))
    left = F.col("taken") - F.col("turn") * F.col("size")
    part = F.when(left < F.col("size"), F.array_join(F.slice(words, 1, left.cast("int")), "")).otherwise(text)
    return (
        rows.join(mix, "row")
        .withColumn("turn", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("taken") - 1) / F.col("size")))))
        .select(*(part.alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns))
    )
