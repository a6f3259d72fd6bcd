"""How far the values of a table shift from one landing month to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lustra.functions.parse import to_number
from lustra.functions.text import nan_to_null, strip
from lustra.session import materialized

LABELS = ("country", "market_segment", "loyalty_tier", "is_active")
NUMBERS = ("age", "revenue", "purchase_count", "referral_count", "satisfaction_score")


def monthly_drift(df: DataFrame, labels=LABELS, numbers=NUMBERS) -> DataFrame:
    """Per month and column, the distance (0 to 1) of its values from those of
    the month before: for labels half the summed differences of their shares
    (total variation), for numbers the largest difference of the shares at or
    below a value (Kolmogorov-Smirnov). Missing is a label of its own, and a
    number below all others.

    Equal values are counted first. Running totals are taken within ranges of
    values and put together afterwards, so no task holds a whole column."""
    month = F.floor(F.col("_batch_id") / 100).cast("bigint")
    none = F.lit(None)
    cells = [F.struct(F.lit(c).alias("column_name"), F.lower(strip(c)).alias("label"), none.cast("double").alias("number")) for c in labels]
    cells += [
        F.struct(F.lit(c).alias("column_name"), none.cast("string").alias("label"), nan_to_null(to_number(c)).alias("number"))
        for c in numbers
    ]
    counts = materialized(
        df.select(month.alias("month"), F.inline(F.array(*cells))).groupBy("month", "column_name", "label", "number").agg(F.count("*").alias("n"))
    )
    # One row per month, bounded by the calendar.
    sizes = counts.where(F.col("column_name") == (*labels, *numbers)[0]).groupBy("month").agg(F.sum("n").alias("rows"))
    in_time = Window.orderBy("month")
    months = materialized(sizes.withColumns({"previous": F.lag("month").over(in_time), "next": F.lead("month").over(in_time)}))
    share = F.col("n") / F.col("rows")
    shares = counts.join(F.broadcast(months), "month")
    differences = (
        shares.select("column_name", "label", "number", F.inline(F.array(
            F.struct(F.col("month").alias("load_month"), share.alias("share")),
            F.struct(F.col("next").alias("load_month"), (-share).alias("share")),
        )))
        .groupBy("load_month", "column_name", "label", "number")
        .agg(F.sum("share").alias("d"))
    )
    ranges = materialized(
        differences.repartitionByRange("column_name", "load_month", "number", "label").withColumn("part", F.spark_partition_id())
    )
    so_far = Window.partitionBy("part", "column_name", "load_month").orderBy("number", "label")
    parts = (
        ranges.withColumn("total", F.sum("d").over(so_far))
        .groupBy("part", "column_name", "load_month")
        .agg(F.sum("d").alias("d"), F.sum(F.abs("d")).alias("moved"), F.max("total").alias("high"), F.min("total").alias("low"))
    )
    earlier = Window.partitionBy("column_name", "load_month").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("d").over(earlier), F.lit(0.0))
    gap = F.greatest(F.abs(F.col("start") + F.col("high")), F.abs(F.col("start") + F.col("low")))
    drift = F.when(F.col("column_name").isin(*labels), F.sum("moved") / 2).otherwise(F.max(gap))
    found = parts.withColumn("start", start).groupBy("load_month", "column_name").agg(F.least(drift, F.lit(1.0)).alias("drift"))
    pairs = months.where("previous is not null").select(F.col("month").alias("load_month"), F.col("previous").alias("previous_month"))
    return found.join(F.broadcast(pairs), "load_month").select("load_month", "previous_month", "column_name", "drift")
