"""Customer identity clusters: rows linked transitively through shared keys.

A row links its customer id with its email. Clusters are found among the
distinct pairs of these keys alone, so neither rows nor their places take part
in the rounds; afterwards every row looks up the cluster of one of its keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lustra import LANDING_ORDER
from lustra.functions.text import is_missing, is_valid_email, norm_customer_id, strip
from lustra.operators import casts, numeric, text
from lustra.operators.components import connected_components
from lustra.session import materialized


#: What a golden record tells of a person.
RECORD = (
    "customer_id", "email", "signup_date", "country", "age", "revenue", "is_active", "first_name", "last_name", "phone_number",
    "annual_spend", "market_segment", "loyalty_tier", "purchase_count", "referral_count", "satisfaction_score",
)


def identity_clusters(df: DataFrame, order_by=LANDING_ORDER, keep=("customer_id",)) -> DataFrame:
    """Per input row: _source_file, _line, the columns ``keep`` and cluster_id, the
    '<_source_file>:<_line>' of the first row (in ``order_by`` order) of its
    connected group. Rows are linked by a normalised customer id (stripped,
    upper-cased, non-empty) or a well-formed email (stripped, lower-cased); a
    row with neither is a cluster alone."""
    email = F.lower(strip("email"))
    place = F.concat_ws(":", "_source_file", F.col("_line").cast("string"))
    rows = df.select(
        *order_by,
        *keep,
        F.concat(F.lit("i:"), norm_customer_id("customer_id")).alias("id_key"),
        F.when(is_valid_email(email), F.concat(F.lit("e:"), email)).alias("email_key"),
    )
    links = rows.where("id_key is not null and email_key is not null").select(F.col("id_key").alias("a"), F.col("email_key").alias("b"))
    groups = materialized(connected_components(links.distinct()))
    keyed = rows.withColumn("key", F.coalesce("id_key", "email_key", F.concat(F.lit("r:"), place)))
    grouped = materialized(
        keyed.join(groups, F.col("key") == F.col("id"), "left").select(*order_by, *keep, F.coalesce("component", "key").alias("group"))
    )
    # As a table of its own it lets the join split a cluster that very many rows have.
    first = materialized(grouped.groupBy("group").agg(F.min_by(place, F.struct(*order_by)).alias("cluster_id")))
    return grouped.join(first, "group").select("_source_file", "_line", *keep, "cluster_id")


def golden_records(df: DataFrame, value_maps: DataFrame, range_rules: DataFrame) -> DataFrame:
    """One record per person (identity cluster), each field from the newest row
    that has a usable value for it after cleaning; record_count is the number of
    landed lines behind it, double loads counted once. Ages are whole years."""
    rows = identity_clusters(df.withColumn("_batch", F.col("_batch_id")), keep=("_batch", *RECORD))
    return best_values(rows, value_maps, range_rules, RECORD)


def best_values(rows: DataFrame, value_maps: DataFrame, range_rules: DataFrame, fields) -> DataFrame:
    """Per cluster_id of ``rows`` (clustered rows with their batch as _batch):
    record_count and the newest usable value of each of ``fields``.

    Fields are grouped maxima, combined before the shuffle, so a cluster of very
    many rows is never gathered."""
    # In a struct the landing place isn't touched by steps that clean all text columns.
    out = rows.select(*fields, F.struct("_batch", "_source_file", "_line").alias("place"), F.struct("cluster_id").alias("person"))
    for step in (text.normalize_unicode_text, text.clean_control_characters, text.strip_string_columns, text.standardize_null_values, text.normalise_email):
        out = step(out)
    out = text.normalise_country_code(text.standardize_categorical_values(out, value_maps))
    out = text.normalize_currency_values(text.normalize_phone_numbers(out))
    out = casts.cast_column_types(numeric.validate_numeric_ranges(out, range_rules), as_double=set())
    if "customer_id" in fields:
        out = out.withColumn("customer_id", norm_customer_id("customer_id"))
    newest = [F.max_by(c, F.when(~is_missing(c, out.schema[c].dataType), F.col("place"))).alias(c) for c in fields]
    return out.groupBy(F.col("person.cluster_id").alias("cluster_id")).agg(
        F.count_distinct("place._source_file", "place._line").alias("record_count"), *newest
    )
