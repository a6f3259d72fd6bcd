"""How many orders each customer will place in the next quarter."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lustra.operators.orders import known_customers, latest_orders

#: Months forecast, and months of orders that a forecast looks back on.
AHEAD, BACK = 3, 18


def order_forecast(customers: DataFrame, purchases: DataFrame, at: datetime, ahead: int = AHEAD, back: int = BACK) -> DataFrame:
    """Per known customer: predicted_orders for the ``ahead`` months from ``at``, and
    actual_orders, what came of it.

    Predictions use only events loaded and customer batches landed before ``at``.
    If customers order at steady rates of their own, the expected number is a line
    over their past number: busy customers go on, and those without orders still
    get a little. The line is fitted one period earlier, on how orders of the
    last ``ahead`` months followed from the ``back`` months before them. Counts
    vary more the larger they are, so customers weigh less by their orders.
    Cancelled, undated and guest orders don't count."""

    def between(first: int, last: int) -> Column:
        """Whether an order is from these months, counted from ``at``."""
        start = f"timestamp_ntz'{at:%Y-%m-%d %H:%M:%S}'"
        return F.expr(f"order_ts >= {start} + interval '{first}' month and order_ts < {start} + interval '{last}' month")

    past = latest_orders(purchases.where(F.col("loaded_at") < F.lit(at))).where("customer_key is not null")
    past = past.groupBy("customer_key").agg(
        F.count_if(between(-ahead - back, -ahead)).alias("earlier"),
        F.count_if(between(-ahead, 0)).alias("then"),
        F.count_if(between(-back, 0)).alias("recent"),
    )
    known = known_customers(customers.where(F.col("_batch_id") < int(f"{at:%Y%m%d}")))
    base, slope = _line(known.join(past, "customer_key", "left").select(F.coalesce("earlier", F.lit(0)).alias("x"), F.coalesce("then", F.lit(0)).alias("y")))
    came = latest_orders(purchases).where(between(0, ahead)).groupBy("customer_key").agg(F.count("*").alias("actual"))
    return (
        known_customers(customers)
        .join(past, "customer_key", "left")
        .join(came, "customer_key", "left")
        .select(
            F.col("customer_key").alias("customer_id"),
            (F.lit(base) + F.lit(slope) * F.coalesce("recent", F.lit(0))).alias("predicted_orders"),
            F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual_orders"),
        )
    )


def _line(points: DataFrame) -> tuple[float, float]:
    """Base and slope, neither below 0, of the least squares line through x and y
    with weights 1 / (1 + x). They are rounded, so that the order in which Spark adds
    up fractions doesn't show."""
    w = F.col("n") / (1 + F.col("x"))
    counted = points.groupBy("x").agg(F.count("*").alias("n"), F.sum("y").alias("y"))
    sums = counted.agg(
        F.sum(w), F.sum(w * F.col("x")), F.sum(w * F.col("x") * F.col("x")), F.sum(F.col("y") / (1 + F.col("x"))), F.sum(F.col("x") * F.col("y") / (1 + F.col("x")))
    ).first()
    one, x, xx, y, xy = (float(s or 0) for s in sums)
    spread = one * xx - x * x
    slope = max(0.0, (one * xy - x * y) / spread) if spread > 0 else 0.0
    base = max(0.0, (y - slope * x) / one) if one else 0.0
    return round(base, 12), round(slope, 12)
