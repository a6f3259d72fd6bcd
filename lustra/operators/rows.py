"""Row steps: exact and key-based deduplication, and quarantine of incomplete rows.

Deduplication is an aggregate, not a window: rows are grouped on their key
and the survivor is chosen with ``min`` over a struct that starts with the
ranking fields. Spark combines partial aggregates map-side before the
shuffle, so a key holding a large share of the rows costs no more than any
other key, and no group is ever collected into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lustra import LANDING_ORDER
from lustra.functions.text import is_missing, normalized_key, quote, row_digest

REQUIRED_COLUMNS = ("customer_id", "email", "signup_date", "country")


def _order_columns(df: DataFrame, order_by) -> list[str]:
    if order_by is None:
        order_by = [c for c in LANDING_ORDER if c in df.columns]
    return [c for c in order_by if c in df.columns]


def _first_per_group(df: DataFrame, keys: list, blank, rank: list) -> DataFrame:
    """One row per distinct ``keys``: the one with the smallest ``rank`` tuple,
    any of equal rank being taken. Rows where ``blank`` all stay.

    For that, blank rows are grouped by their whole content instead, and each such group comes back as
    often as it had rows. Its key holds the partition, too, so no group outgrows one."""
    cols = df.columns
    payload = F.struct(*[F.col(quote(c)).alias(f"c{i}") for i, c in enumerate(cols)])
    own = F.when(blank, F.struct(row_digest(df.schema), F.spark_partition_id()))
    best = df.groupBy(*keys, own.alias("__own")).agg(F.min_by(payload, F.struct(*rank)).alias("__best"), F.count(F.lit(1)).alias("__n"))
    times = F.sequence(F.lit(1).cast("long"), F.when(F.col("__own").isNull(), 1).otherwise(F.col("__n")))
    best = best.select("__best", F.explode(times))
    return best.select(*[F.col("__best").getField(f"c{i}").alias(c) for i, c in enumerate(cols)])


def drop_duplicates(df: DataFrame, subset=None, order_by=None) -> DataFrame:
    """Keep the first row per distinct ``subset`` (default: columns not starting
    with '_'); nulls equal nulls and NaN equals NaN.

    "First" follows ``order_by`` (default: landing order when present). With no
    order and every column in the subset, this is a plain ``distinct``."""
    subset = [c for c in df.columns if not c.startswith("_")] if subset is None else [
        c for c in subset if c in df.columns
    ]
    if not subset:
        return df
    order = _order_columns(df, order_by)
    if set(subset) == set(df.columns):
        return df.distinct()
    # The keys come back from the grouping, so only the other columns are carried along.
    rest = {c: f"r{i}" for i, c in enumerate(df.columns) if c not in subset}
    rank = F.struct(*[F.col(quote(c)).alias(f"o{i}") for i, c in enumerate(order)]) if order else F.lit(0)
    first = F.min_by(F.struct(*[F.col(quote(c)).alias(name) for c, name in rest.items()]), rank)
    found = df.groupBy(*[F.col(quote(c)) for c in subset]).agg(first.alias("__first"))
    return found.select(*[F.col("__first")[rest[c]].alias(c) if c in rest else F.col(quote(c)) for c in df.columns])


def resolve_fuzzy_duplicates(df: DataFrame, key_groups=(("customer_id",), ("email",)), order_by=None) -> DataFrame:
    """For each key group in turn, keep the most complete row per normalised key.

    Key parts are compared separately after normalising (null as empty,
    stripped, lower-cased, white-space runs as one space). Rows whose parts are
    all empty bypass the group and all survive. Completeness counts non-null,
    non-NaN cells; ties go to the first row in ``order_by`` order."""
    order = _order_columns(df, order_by)
    types = {f.name: f.dataType for f in df.schema.fields}
    out = df
    for group in key_groups or ():
        group = list(group)
        if not group or any(c not in out.columns for c in group):
            continue
        parts = [normalized_key(c) for c in group]
        blank = F.lit(True)
        for p in parts:
            blank = blank & (p == "")
        filled = sum((~is_missing(quote(c), types.get(c))).cast("int") for c in out.columns)
        rank = [(-filled).alias("completeness")] + [
            F.col(quote(c)).alias(f"o{i}") for i, c in enumerate(order)
        ]
        keys = [p.alias(f"__k{i}") for i, p in enumerate(parts)]
        out = _first_per_group(out, keys, blank, rank)
    return out


def quarantine_reason(df: DataFrame, required=REQUIRED_COLUMNS):
    """'missing <column>' per null required column, joined by '; '; null when complete."""
    present = [c for c in required if c in df.columns]
    if not present:
        return F.lit(None).cast("string")
    reason = F.concat_ws(
        "; ", *[F.when(F.col(quote(c)).isNull(), F.lit(f"missing {c}")) for c in present]
    )
    return F.when(reason != "", reason)


def with_quarantine_reason(df: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """Every row, plus ``_quarantine_reason`` (null for valid rows)."""
    return df.withColumn("_quarantine_reason", quarantine_reason(df, required))


def validate_and_quarantine_rows(df: DataFrame, required=REQUIRED_COLUMNS, rejected=None):
    """Split into (valid, rejected); rejected rows carry ``_quarantine_reason``
    and are appended to earlier ``rejected`` rows when given."""
    tagged = with_quarantine_reason(df, required)
    valid = tagged.where(F.col("_quarantine_reason").isNull()).drop("_quarantine_reason")
    bad = tagged.where(F.col("_quarantine_reason").isNotNull())
    if rejected is not None:
        bad = rejected.unionByName(bad, allowMissingColumns=True)
    return valid, bad
