"""Streaming jobs over landed files.

Every job keeps its progress in a checkpoint folder, so a restart neither
loses nor repeats rows:

* appends go to file sinks, whose commit log makes each micro-batch land
  exactly once;
* upserts run in ``foreachBatch`` and are idempotent per micro-batch: batch
  ``k`` always rebuilds from the last table committed before ``k``, so a batch
  replayed after a failure writes the same result again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lustra.functions.text import norm_customer_id, strip
from lustra.operators.rows import with_quarantine_reason
from lustra.plans.jobs import latest_per_customer, prepare_customer_rows, upsert_customers
from lustra.plans.layers import bronze_layer
from lustra.plans.versions import PartedTable, names_in
from lustra.session import materialized


def landed_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    """Landed Parquet files under ``path`` as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def file_glob(path: str) -> str:
    """A glob matching exactly the file ``path``: the file stream source
    watches folders or globs, not single files."""
    path = path.rstrip("/")
    return path[:-1] + "[" + path[-1] + "]"


def _run(query: StreamingQuery, once: bool) -> StreamingQuery:
    if once:
        query.awaitTermination()
    return query


def stream_bronze_ingest(stream: DataFrame, target: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append each landed row, through the bronze layer, to the bronze table."""
    query = (
        bronze_layer(stream)
        .writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    query = query.trigger(availableNow=True) if once else query
    return _run(query.start(), once)


def stream_quarantine(stream: DataFrame, clean_target: str, rejects_target: str, checkpoint: str, once: bool = True):
    """Split landed rows into a clean sink and a rejects sink (with reasons)."""
    tagged = with_quarantine_reason(stream)
    valid = tagged.where(F.col("_quarantine_reason").isNull())
    rejected = tagged.where(F.col("_quarantine_reason").isNotNull())
    queries = []
    for df, target, name in ((valid, clean_target, "valid"), (rejected, rejects_target, "rejected")):
        w = (
            df.writeStream.format("parquet")
            .option("path", target)
            .option("checkpointLocation", f"{checkpoint}/{name}")
            .outputMode("append")
        )
        w = w.trigger(availableNow=True) if once else w
        queries.append(w.start())
    if once:
        for q in queries:
            q.awaitTermination()
    return queries


def stream_customer_upsert(stream: DataFrame, target: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep a customer table current: newest record per customer_id wins."""
    table = PartedTable(stream.sparkSession, target)

    def merge(batch: DataFrame, epoch: int) -> None:
        rows = latest_per_customer(prepare_customer_rows(batch))
        upsert_customers(table, rows, epoch + 1, f"epoch {epoch}")

    w = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w
    return _run(w.start(), once)


ORDER_STATE_COLUMNS = ("order_id", "customer_id", "order_ts", "loaded_at", "amount", "status")


def _latest_events(df: DataFrame) -> DataFrame:
    rest = [c for c in ORDER_STATE_COLUMNS if c not in ("order_id", "loaded_at", "status")]
    latest = df.groupBy("order_id").agg(F.max(F.struct("loaded_at", "status", *rest)).alias("e"))
    return latest.select("order_id", *[F.col("e").getField(c).alias(c) for c in ORDER_STATE_COLUMNS if c != "order_id"])


def daily_from_orders(orders: DataFrame) -> DataFrame:
    """Daily revenue, orders and customers over current order states."""
    live = orders.where(
        F.col("order_ts").isNotNull()
        & F.coalesce(F.lower(strip("status")) != "cancelled", F.lit(True))
    )
    return live.groupBy(F.date_trunc("day", F.col("order_ts")).cast("timestamp_ntz").alias("period_start")).agg(
        F.sum("amount").cast("double").alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        F.count_distinct(norm_customer_id("customer_id")).cast("bigint").alias("customer_count"),
    )


def stream_daily_revenue(stream: DataFrame, target: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Maintain daily revenue, orders and customers under late, repeated and
    updated order events.

    State is the latest event per order, in one part per order month. A
    micro-batch touches the months of its events and of the states that they
    replace; only these are read whole, rewritten and summed up again. To find
    replaced states, it reads ids and times of known orders within the batch's
    range of ids, which skips old files where ids grow with time. Replaying a
    micro-batch starts from the same committed state. Events without an order
    id count as one order, as they do in ``period_aggregates``."""
    spark = stream.sparkSession
    orders, daily = PartedTable(spark, f"{target}/orders"), PartedTable(spark, f"{target}/daily")

    def month(time: str) -> Column:
        return F.coalesce(F.date_format(time, "yyyyMM"), F.lit("none"))

    def merge(batch: DataFrame, epoch: int) -> None:
        version = epoch + 1
        events = materialized(_latest_events(batch.select(*ORDER_STATE_COLUMNS)))
        months = set(names_in(events, month("order_ts")))
        if not months:
            return
        known = orders.read(before=version)
        if known is not None:
            low, high = events.agg(F.min("order_id"), F.max("order_id")).first()
            near = known.where(F.col("order_id").isNull() | F.col("order_id").between(low, high))
            ids = events.select(F.col("order_id").alias("id"))
            replaced = near.join(ids, F.col("order_id").eqNullSafe(F.col("id")), "left_semi")
            months |= set(names_in(replaced, month("order_ts")))
            events = _latest_events(orders.read(months, before=version).unionByName(events))
        orders.commit(version, events.repartition(month("order_ts")), month("order_ts"), months)
        days = daily_from_orders(orders.read(months, before=version + 1))
        before = daily.read(before=version)
        if before is not None:
            days = days.unionByName(before.where(~month("period_start").isin(sorted(months))))
        # One row a day, so the whole table is a single small part.
        daily.commit(version, days.coalesce(1), F.lit("days"), ["days"])

    w = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w
    return _run(w.start(), once)


def daily_revenue_table(spark: SparkSession, target: str) -> DataFrame:
    """The current daily rows kept by ``stream_daily_revenue``."""
    days = PartedTable(spark, f"{target}/daily").read()
    if days is None:
        return spark.createDataFrame([], "period_start timestamp_ntz, revenue double, order_count bigint, customer_count bigint")
    return days
