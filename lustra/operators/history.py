"""Customer history: what each customer's record said, and from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lustra.functions.text import nan_to_null, norm_customer_id, strip
from lustra.operators import numeric, text
from lustra.operators.orders import latest_orders
from lustra.session import materialized

TRACKED = ("email", "country", "revenue")


def change_history(customers: DataFrame, value_maps: DataFrame) -> DataFrame:
    """One row per version of a customer: a version begins with the customer's
    first landing batch, and with each batch where email, country or revenue
    differ from the batch before. ``valid_to`` is the batch that began the next
    version. Within a batch the last landed row counts.

    Rows are reduced to one per customer and batch before they are put in
    order, so a customer's group is bounded by the number of batches."""
    df = customers.select("customer_id", *TRACKED, "_batch_id", "_source_file", "_line")
    df = text.standardize_categorical_values(text.normalise_email(df), value_maps.where("column_name = 'country'"))
    df = text.normalise_country_code(df).withColumns(
        {"customer_id": norm_customer_id("customer_id"), "revenue": nan_to_null("revenue")}
    )
    last = (
        df.where("customer_id is not null")
        .groupBy("customer_id", F.col("_batch_id").alias("valid_from"))
        .agg(F.max_by(F.struct(*TRACKED), F.struct("_source_file", "_line")).alias("now"))
    )
    batches = Window.partitionBy("customer_id").orderBy("valid_from")
    before = last.withColumns({"before": F.lag("now").over(batches), "nth": F.row_number().over(batches)})
    same = [F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")) for c in TRACKED]
    changed = before.where((F.col("nth") == 1) | ~(same[0] & same[1] & same[2]))
    return changed.select(
        "customer_id",
        F.row_number().over(batches).cast("bigint").alias("version"),
        "now.*",
        "valid_from",
        F.lead("valid_from").over(batches).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def order_facts(purchases: DataFrame, history: DataFrame, value_maps: DataFrame, range_rules: DataFrame) -> DataFrame:
    """Each order once, from its latest event, with cleaned values and the
    customer version that was valid on the day of the order (null for guests,
    unknown customers and orders without a time)."""
    orders = latest_orders(purchases.withColumn("amount", nan_to_null("amount")), drop_cancelled=False, columns=None)
    orders = orders.select(
        "order_id",
        F.col("customer_key").alias("customer_id"),
        F.col("order_ts").cast("timestamp_ntz").alias("order_ts"),
        "amount",
        F.upper(strip("currency")).alias("currency"),
        "quantity",
        "channel",
        F.lower(strip("status")).alias("status"),
    )
    orders = text.standardize_categorical_values(orders, value_maps.where("column_name = 'channel'"))
    orders = numeric.validate_numeric_ranges(orders, range_rules.where("column_name in ('amount', 'quantity')"))
    # As a table of its own the history lets the join split an account with very many orders.
    versions = materialized(history).select(
        F.col("customer_id").alias("of"),
        "valid_from",
        "valid_to",
        F.col("version").alias("customer_version"),
        F.col("country").alias("customer_country"),
        F.col("revenue").alias("customer_revenue"),
    )
    day = F.date_format("order_ts", "yyyyMMdd").cast("bigint")
    valid = (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (day < F.col("valid_to")))
    return orders.join(versions, (F.col("customer_id") == F.col("of")) & valid, "left").drop("of", "valid_from", "valid_to")
