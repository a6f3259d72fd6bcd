"""Customer enrichment: tenure, age bands, high-value flag, quality scores, cohorts."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lustra.functions.parse import parse_date
from lustra.functions.text import is_missing, norm_customer_id, quote
from lustra.operators.stats import exact_quantiles
from lustra.operators.text import _rewrite

MICROS_PER_DAY = 86_400_000_000

# Age bands: (lower bound inclusive, upper bound exclusive, label).
AGE_BANDS = (
    (0, 18, "<18"),
    (18, 25, "18-24"),
    (25, 35, "25-34"),
    (35, 50, "35-49"),
    (50, 65, "50-64"),
    (65, 120, "65+"),
)


def as_of_literal(as_of: datetime | str | None) -> Column:
    """A fixed reference time as a TIMESTAMP_NTZ literal in UTC wall-clock terms.

    Built from text, so neither the session's nor the Python process's time
    zone shifts it."""
    if as_of is None:
        as_of = datetime.now(timezone.utc)
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of)
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")


def floor_days_between(start: Column, end: Column) -> Column:
    """Whole days from start to end, rounded down (negative when end is earlier)."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    day = F.lit(MICROS_PER_DAY)
    return ((micros - F.pmod(micros, day)) / day).cast("bigint")


def _as_timestamp(df: DataFrame, column: str) -> Column:
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.StringType):
        return parse_date(column)
    return F.col(quote(column)).cast("timestamp_ntz")


def add_customer_tenure_days(df: DataFrame, as_of=None, column: str = "signup_date") -> DataFrame:
    """tenure_days: whole days from signup to ``as_of``, rounded down."""
    if column not in df.columns:
        return df
    signup = _as_timestamp(df, column)
    out = _rewrite(df, {column: signup}) if isinstance(df.schema[column].dataType, T.StringType) else df
    return out.withColumn("tenure_days", floor_days_between(F.col(quote(column)), as_of_literal(as_of)))


def age_band(age: Column) -> Column:
    expr = None
    for lo, hi, label in AGE_BANDS:
        cond = (age >= F.lit(lo)) & (age < F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def add_age_bucket(df: DataFrame, column: str = "age") -> DataFrame:
    """age_bucket by half-open bands; null, negative and 120+ give null."""
    if column not in df.columns:
        return df
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.StringType):
        from lustra.operators.casts import cast_column_types

        df = cast_column_types(df, {column: "integer"})
    age = F.col(quote(column)).cast("double")
    return df.withColumn("age_bucket", age_band(age))


def flag_high_value_customers(df: DataFrame, revenue_col: str = "revenue", percentile: float = 0.9, near: tuple | None = None) -> DataFrame:
    """is_high_value: revenue at or above its linearly interpolated quantile.

    ``near`` (two values that the quantile most likely lies between) skips a pass."""
    if revenue_col not in df.columns:
        return df
    brackets = None if near is None else {revenue_col: [near]}
    threshold = exact_quantiles(df, [revenue_col], [percentile], brackets)[revenue_col][0]
    x = F.col(quote(revenue_col)).cast("double")
    if threshold is None:
        flag = F.lit(False)
    else:
        flag = F.coalesce(~F.isnan(x) & (x >= F.lit(float(threshold))), F.lit(False))
    return df.withColumn("is_high_value", flag)


def data_quality_scores(df: DataFrame, keep=("_source_file", "_line", "customer_id")) -> DataFrame:
    """Per row: present_count of data columns (not starting with '_') holding a
    value (not null, not NaN) and quality_score = present_count / data columns."""
    types = {f.name: f.dataType for f in df.schema.fields}
    data_cols = [c for c in df.columns if not c.startswith("_")]
    present = sum((~is_missing(quote(c), types[c])).cast("bigint") for c in data_cols) if data_cols else F.lit(0)
    return df.select(
        *[F.col(quote(c)) for c in keep if c in df.columns],
        present.cast("bigint").alias("present_count"),
        (present / F.lit(max(len(data_cols), 1))).cast("double").alias("quality_score"),
    )


def customer_signups(customers: DataFrame, id_col: str = "customer_id", date_col: str = "signup_date") -> DataFrame:
    """One row per normalised customer id: the earliest parsed signup date."""
    signup = _as_timestamp(customers, date_col)
    return (
        customers.select(norm_customer_id(id_col).alias("customer_id"), signup.alias("signup"))
        .where(F.col("customer_id").isNotNull() & F.col("signup").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("signup").alias("signup"))
    )


def months_between_whole(start: Column, end: Column) -> Column:
    """Calendar months from start to end, one less when end's day and time of
    month fall before start's."""
    months = (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))
    start_rest = F.struct(F.dayofmonth(start), F.hour(start), F.minute(start), F.second(start), F.date_format(start, "SSSSSS"))
    end_rest = F.struct(F.dayofmonth(end), F.hour(end), F.minute(end), F.second(end), F.date_format(end, "SSSSSS"))
    return (months - F.when(end_rest < start_rest, 1).otherwise(0)).cast("int")


def cohort_features(customers: DataFrame, as_of=None) -> DataFrame:
    """Per customer: cohort_month, whole months since signup, and cohort size.

    Cohort sizes come from a grouped count joined back on the cohort month;
    there is one cohort row per month, so Spark broadcasts it when small."""
    signups = customer_signups(customers)
    ref = as_of_literal(as_of)
    base = signups.select(
        "customer_id",
        F.date_trunc("month", F.col("signup")).cast("timestamp_ntz").alias("cohort_month"),
        months_between_whole(F.col("signup"), ref).alias("months_since_signup"),
    )
    sizes = base.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return base.join(sizes, "cohort_month").select(
        "customer_id", "cohort_month", "months_since_signup", "cohort_size"
    )


# Dimensions given surrogate keys; text values are stripped and upper-cased.
TEXT_DIMENSIONS = ("country", "market_segment", "loyalty_tier")
DATE_DIMENSION = "signup_date"


def dimension_keys(df: DataFrame, text_dimensions=TEXT_DIMENSIONS, date_dimension: str = DATE_DIMENSION) -> DataFrame:
    """One row per distinct (dimension, value): a SHA-256 key of
    'dimension|value' for text dimensions, yyyyMMdd for the date dimension."""
    from lustra.functions.text import strip

    entries = []
    for d in text_dimensions:
        if d in df.columns:
            v = F.upper(strip(d))
            entries.append(F.struct(F.lit(d).alias("dimension"), F.when(v != "", v).alias("value"), F.lit(None).cast("string").alias("dk")))
    if date_dimension in df.columns:
        day = _as_timestamp(df, date_dimension)
        entries.append(
            F.struct(
                F.lit(date_dimension).alias("dimension"),
                F.date_format(day, "yyyy-MM-dd").alias("value"),
                F.date_format(day, "yyyyMMdd").alias("dk"),
            )
        )
    pairs = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*").where(F.col("value").isNotNull()).distinct()
    return pairs.select(
        "dimension",
        "value",
        F.coalesce(F.col("dk"), F.sha2(F.concat_ws("|", "dimension", "value"), 256)).alias("dim_key"),
    )
