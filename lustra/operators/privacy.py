"""Customer data that may leave the house, and customers who may leave the data.

* ``anonymous_extract`` releases persons whose visible traits several others share.
* ``erase_inactive`` removes persons with an inactive account from the customer
  rows and unlinks their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lustra.functions.text import norm_customer_id, quote
from lustra.operators.features import add_age_bucket, flag_high_value_customers
from lustra.operators.identity import best_values, identity_clusters
from lustra.session import materialized

#: What others may know of a person, most telling last.
TRAITS = ("country", "age_bucket", "signup_year")
#: Released beside the traits.
MEASURES = ("market_segment", "loyalty_tier", "is_high_value")


def anonymous_extract(persons: DataFrame, least: int = 5) -> DataFrame:
    """One row per person of ``persons`` (golden records), without anything that
    names them: country, age_bucket, signup_year, segment, tier and is_high_value.

    Every combination of the first three occurs at least ``least`` times. Persons
    with a rarer one lose their signup year, then their age band, then their
    country, and are left out if that isn't enough. A null counts as a value."""
    known = flag_high_value_customers(add_age_bucket(persons)).withColumn("signup_year", F.year("signup_date"))
    return shared_traits(materialized(known.select(*TRAITS, *MEASURES)), TRAITS, least)


def shared_traits(rows: DataFrame, traits, least: int) -> DataFrame:
    """``rows`` with ``traits`` set to null, the last one first, where fewer than
    ``least`` rows share them all; rows that are still rare are left out.

    The work is done on counts per combination, which the rows join at the end."""
    groups = rows.groupBy(F.struct(*traits).alias("was")).agg(F.count("*").alias("n")).withColumn("now", F.col("was"))
    groups = _with_size(groups)
    for trait in reversed(traits):
        lost = F.lit(None).cast(rows.schema[trait].dataType)
        now = F.struct(*[F.when(F.col("size") >= least, F.col("now")[c]).otherwise(lost).alias(c) if c == trait else F.col("now")[c].alias(c) for c in traits])
        groups = _with_size(groups.select("was", "n", now.alias("now")))
    kept = groups.where(F.col("size") >= least).select("was", "now")
    rest = [quote(c) for c in rows.columns if c not in traits]
    return rows.withColumn("was", F.struct(*traits)).join(kept, "was").select(*[F.col("now")[c].alias(c) for c in traits], *rest)


def _with_size(groups: DataFrame) -> DataFrame:
    """How many rows share each group's present traits."""
    groups = materialized(groups.select("was", "n", "now"))
    return groups.join(groups.groupBy("now").agg(F.sum("n").alias("size")), "now")


def erase_inactive(customers: DataFrame, purchases: DataFrame, value_maps: DataFrame, range_rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The customer rows without persons whose newest readable is_active is false,
    and all order events, with customer_id null where it was one of theirs.

    A person is an identity cluster, so rows under another id or none go as well.
    Persons whose state is unknown stay. Rows and columns are otherwise unchanged."""
    whole = F.struct(*[quote(c) for c in customers.columns])
    keep = ("_batch", "is_active", "_row")
    rows = materialized(identity_clusters(customers.withColumns({"_batch": F.col("_batch_id"), "_row": whole}), keep=keep))
    states = best_values(rows, value_maps, range_rules, ("is_active",))
    erased = materialized(states.where("not is_active").select("cluster_id"))
    remaining = rows.join(erased, "cluster_id", "left_anti").select("_row.*")
    ids = rows.join(erased, "cluster_id", "left_semi").select(norm_customer_id(F.col("_row.customer_id")).alias("_erased"))
    ids = materialized(ids.where("_erased is not null").distinct())
    unlinked = purchases.join(ids, norm_customer_id("customer_id") == F.col("_erased"), "left")
    kept_id = F.when(F.col("_erased").isNull(), F.col("customer_id")).alias("customer_id")
    return remaining, unlinked.select(*[kept_id if c == "customer_id" else quote(c) for c in purchases.columns])
