"""Order-based customer analytics: latest order state, lifetime value, RFM
scores and segments, period aggregates, cohort activity and orphan orders.

Orders arrive as events that may be re-sent or updated; every measure works
on the latest event per order, chosen with a grouped ``max`` over a struct
(partial aggregation, so a customer or order holding a large share of the
events is combined map-side and never lands whole in one task)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lustra.functions.text import norm_customer_id, strip
from lustra.operators.features import as_of_literal, customer_signups, floor_days_between
from lustra.operators.stats import exact_quantiles
from lustra.session import materialized

PERIOD_GRAINS = ("day", "week", "month", "quarter", "year")

# RFM segments: first matching rule wins.
SEGMENT_RULES = (
    ("champion", "r_score >= 4 AND f_score >= 4 AND m_score >= 4"),
    ("loyal", "f_score >= 4"),
    ("new", "r_score >= 4 AND f_score <= 2"),
    ("at_risk", "r_score <= 2 AND f_score >= 3"),
    ("lost", "r_score <= 2"),
)


# Order columns the analytics read; selecting them first lets the scan read no others.
ORDER_COLUMNS = ("order_id", "customer_id", "order_ts", "loaded_at", "amount", "status")


def latest_orders(purchases: DataFrame, drop_cancelled: bool = True, columns=ORDER_COLUMNS) -> DataFrame:
    """One row per order_id: the event with the latest loaded_at (ties: the
    larger status text, then the larger remaining values), with a normalised
    ``customer_key``; cancelled orders (status stripped and lower-cased) dropped.

    Only ``columns`` are carried (None: all)."""
    if columns is not None:
        purchases = purchases.select(*[c for c in columns if c in purchases.columns])
    cols = purchases.columns
    rest = [c for c in cols if c not in ("order_id", "loaded_at", "status")]
    latest = purchases.groupBy("order_id").agg(
        F.max(F.struct("loaded_at", "status", *rest)).alias("e")
    )
    out = latest.select("order_id", *[F.col("e").getField(c).alias(c) for c in cols if c != "order_id"])
    out = out.select(*cols)
    if drop_cancelled:
        out = out.where(F.coalesce(F.lower(strip("status")) != "cancelled", F.lit(True)))
    return out.withColumn("customer_key", norm_customer_id("customer_id"))


def known_customers(customers: DataFrame) -> DataFrame:
    return (
        customers.select(norm_customer_id("customer_id").alias("customer_key"))
        .where(F.col("customer_key").isNotNull())
        .distinct()
    )


def customer_lifetime_value(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per known customer: order count, total spend (0 without orders) and mean order value."""
    orders = latest_orders(purchases).where(F.col("customer_key").isNotNull())
    per_customer = orders.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("amount").alias("spend"),
    )
    return known_customers(customers).join(per_customer, "customer_key", "left").select(
        F.col("customer_key").alias("customer_id"),
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce("spend", F.lit(0.0)).cast("double").alias("total_spend"),
        (F.coalesce("spend", F.lit(0.0)) / F.col("order_count")).cast("double").alias("avg_order_value"),
    )


def _score(value, cuts, recent_is_high: bool = False):
    k = sum(F.when(value > F.lit(c), 1).otherwise(0) for c in cuts)
    return (F.lit(5) - k if recent_is_high else F.lit(1) + k).cast("int")


def rfm_metrics(customers: DataFrame, purchases: DataFrame, as_of="2025-01-01T00:00:00") -> DataFrame:
    """Recency (whole days since the last order), frequency and monetary value
    per known customer with orders, each scored 1-5 against quintile cut points
    (linearly interpolated 0.2/0.4/0.6/0.8 quantiles over the customers)."""
    orders = latest_orders(purchases).where(
        F.col("customer_key").isNotNull() & F.col("order_ts").isNotNull()
    )
    ref = as_of_literal(as_of)
    metrics = orders.groupBy("customer_key").agg(
        F.max("order_ts").alias("last_order"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("monetary"),
    ).join(known_customers(customers), "customer_key", "left_semi").select(
        F.col("customer_key").alias("customer_id"),
        floor_days_between(F.col("last_order").cast("timestamp_ntz"), ref).alias("recency_days"),
        F.col("frequency").cast("bigint"),
        F.col("monetary").cast("double"),
    )
    metrics = materialized(metrics)
    cuts = exact_quantiles(metrics, ["recency_days", "frequency", "monetary"], [0.2, 0.4, 0.6, 0.8])
    return metrics.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        _score(F.col("recency_days"), cuts["recency_days"] if cuts["recency_days"][0] is not None else [], True).alias("r_score"),
        _score(F.col("frequency"), cuts["frequency"] if cuts["frequency"][0] is not None else []).alias("f_score"),
        _score(F.col("monetary"), cuts["monetary"] if cuts["monetary"][0] is not None else []).alias("m_score"),
    )


def segment_column():
    """The first matching segment rule over r_score, f_score and m_score."""
    expr = None
    for name, rule in SEGMENT_RULES:
        expr = F.when(F.expr(rule), F.lit(name)) if expr is None else expr.when(F.expr(rule), F.lit(name))
    return expr.otherwise(F.lit("regular"))


def customer_segments(rfm: DataFrame) -> DataFrame:
    return rfm.select("customer_id", "r_score", "f_score", "m_score", segment_column().alias("segment"))


def period_start(ts, grain: str = "month"):
    grain = grain.strip().lower()
    if grain not in PERIOD_GRAINS:
        raise ValueError(f"unknown grain {grain!r}; use one of {PERIOD_GRAINS}")
    return F.date_trunc(grain, ts).cast("timestamp_ntz")


def period_aggregates(purchases: DataFrame, grain: str = "month", approximate_customers: bool = False) -> DataFrame:
    """Revenue, orders and distinct customers per period of order_ts (latest
    event per order, cancelled and undated orders left out, guests counted as
    orders but not customers)."""
    orders = latest_orders(purchases).where(F.col("order_ts").isNotNull())
    customers = (
        F.approx_count_distinct("customer_key", 0.01).alias("customer_count_est")
        if approximate_customers
        else F.count_distinct("customer_key").alias("customer_count")
    )
    return orders.groupBy(period_start(F.col("order_ts"), grain).alias("period_start")).agg(
        F.sum("amount").cast("double").alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        customers,
    )


def segment_period_revenue(customers: DataFrame, purchases: DataFrame, as_of="2025-01-01T00:00:00", grain: str = "month") -> DataFrame:
    """Revenue and orders per (RFM segment, period)."""
    segments = customer_segments(rfm_metrics(customers, purchases, as_of)).select(
        F.col("customer_id").alias("customer_key"), "segment"
    )
    orders = latest_orders(purchases).where(F.col("order_ts").isNotNull() & F.col("customer_key").isNotNull())
    # Reduce to one row per (customer, period) before the join, so a customer
    # with very many orders brings one row per period to the join.
    per_customer = orders.groupBy("customer_key", period_start(F.col("order_ts"), grain).alias("period_start")).agg(
        F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("order_count")
    )
    return (
        per_customer.join(segments, "customer_key")
        .groupBy("segment", "period_start")
        .agg(F.sum("revenue").cast("double").alias("revenue"), F.sum("order_count").cast("bigint").alias("order_count"))
    )


def cohort_activity(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Distinct active customers per (signup cohort month, months since it)."""
    cohorts = customer_signups(customers).select(
        F.col("customer_id").alias("customer_key"),
        F.date_trunc("month", F.col("signup")).cast("timestamp_ntz").alias("cohort_month"),
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).cast("bigint").alias("cohort_size"))
    orders = latest_orders(purchases).where(F.col("order_ts").isNotNull() & F.col("customer_key").isNotNull())
    # One row per (customer, order month) before the join.
    months = orders.select("customer_key", F.date_trunc("month", F.col("order_ts")).alias("order_month")).distinct()
    order_month = F.col("order_month")
    offset = (
        (F.year(order_month) - F.year("cohort_month")) * 12 + (F.month(order_month) - F.month("cohort_month"))
    ).cast("int")
    active = (
        months.join(cohorts, "customer_key")
        .select("cohort_month", offset.alias("month_offset"), "customer_key")
        .where(F.col("month_offset") >= 0)
        .groupBy("cohort_month", "month_offset")
        .agg(F.count_distinct("customer_key").cast("bigint").alias("active_customers"))
    )
    return active.join(sizes, "cohort_month").select("cohort_month", "month_offset", "active_customers", "cohort_size")


def orphan_purchases(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Latest orders whose non-empty customer id matches no customer record.

    The orphan ids are found among distinct order ids first (a customer with
    very many orders is one row there), then the orders are semi-joined with
    that set; when it is small the adaptive planner broadcasts it at run time,
    so the order table is never shuffled by customer."""
    orders = latest_orders(purchases).where(F.col("customer_key").isNotNull())
    orphan_keys = orders.select("customer_key").distinct().join(known_customers(customers), "customer_key", "left_anti")
    return orders.join(orphan_keys, "customer_key", "left_semi").select("order_id", "customer_id", "order_ts", "amount")


def late_arrivals_by_day(purchases: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per order day: orders and revenue (latest event per order, cancelled and
    undated orders left out), and the part of them whose latest event landed
    more than ``late_after_hours`` after the order was placed, with the longest
    delay in days. Shows which days were restated by late data."""
    orders = latest_orders(purchases).where(F.col("order_ts").isNotNull())
    delay_hours = F.timestamp_diff("MICROSECOND", F.col("order_ts"), F.col("loaded_at")) / F.lit(3.6e9)
    late = delay_hours > F.lit(late_after_hours)
    return orders.groupBy(F.date_trunc("day", F.col("order_ts")).cast("timestamp_ntz").alias("period_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        F.sum("amount").cast("double").alias("revenue"),
        F.count_if(late).cast("bigint").alias("late_order_count"),
        F.coalesce(F.sum(F.when(late, F.col("amount"))), F.lit(0.0)).cast("double").alias("late_revenue"),
        (F.max(delay_hours) / F.lit(24.0)).cast("double").alias("max_delay_days"),
    )
