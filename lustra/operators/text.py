"""Text steps. Each rewrites the affected columns in a single projection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lustra.functions.parse import normalize_phone, parse_currency
from lustra.functions.text import (
    NULL_TOKENS,
    is_null_token,
    quote,
    replace_control_characters,
    strip,
)
from lustra.functions.udfs import nfkc


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _rewrite(df: DataFrame, rewrites: dict) -> DataFrame:
    """Replace the named columns in place, keeping column order."""
    return df.select(
        *[rewrites[c].alias(c) if c in rewrites else F.col(quote(c)) for c in df.columns]
    )


def strip_string_columns(df: DataFrame) -> DataFrame:
    return _rewrite(df, {c: strip(c) for c in string_columns(df)})


def normalize_unicode_text(df: DataFrame) -> DataFrame:
    """ASCII texts are in normal form already, so only others are sent to Python."""
    rewrites = {}
    for c in string_columns(df):
        x = F.col(quote(c))
        rewrites[c] = F.coalesce(nfkc(F.when(F.octet_length(x) != F.length(x), x)), x)
    return _rewrite(df, rewrites)


def clean_control_characters(df: DataFrame) -> DataFrame:
    return _rewrite(df, {c: replace_control_characters(c) for c in string_columns(df)})


def standardize_null_values(df: DataFrame, null_values=NULL_TOKENS) -> DataFrame:
    tokens = tuple(str(t).strip().lower() for t in null_values)
    return _rewrite(
        df, {c: F.when(~is_null_token(c, tokens), F.col(quote(c))) for c in string_columns(df)}
    )


def normalise_email(df: DataFrame, column: str = "email") -> DataFrame:
    if column not in df.columns:
        return df
    return _rewrite(df, {column: strip(F.lower(F.col(quote(column))))})


def normalise_country_code(df: DataFrame, column: str = "country") -> DataFrame:
    if column not in df.columns:
        return df
    return _rewrite(df, {column: strip(F.upper(F.col(quote(column))))})


def normalize_phone_numbers(df: DataFrame, columns=("phone_number",), country_code="+1") -> DataFrame:
    rewrites = {}
    for c in columns:
        if c not in df.columns:
            continue
        x = F.col(quote(c))
        if isinstance(df.schema[c].dataType, (T.FloatType, T.DoubleType, T.DecimalType)):
            x = x.try_cast("bigint")
        rewrites[c] = normalize_phone(x, country_code)
    return _rewrite(df, rewrites)


def normalize_currency_values(df: DataFrame, columns=("annual_spend",)) -> DataFrame:
    rewrites = {}
    for c in columns:
        if c not in df.columns:
            continue
        if isinstance(df.schema[c].dataType, T.NumericType):
            rewrites[c] = F.col(quote(c)).cast("double")
        else:
            rewrites[c] = parse_currency(c)
    return _rewrite(df, rewrites)


def standardize_categorical_values(df: DataFrame, value_maps) -> DataFrame:
    """Replace labels with canonical ones from (column_name, raw_value, canonical_value).

    Cells match raw values stripped and lower-cased; unmatched cells, and cells
    whose match is null, keep their original text. Repeated map rows count
    once; disagreeing rows resolve to the smallest non-null canonical value.
    Each mapped column is one join, which Spark broadcasts while the map is small."""
    if value_maps is None:
        return df
    targets = [c for c in string_columns(df)]
    if isinstance(value_maps, dict):
        rows = [(c, raw, canon) for c, m in value_maps.items() for raw, canon in m.items()]
        spark = df.sparkSession
        value_maps = spark.createDataFrame(
            rows, "column_name string, raw_value string, canonical_value string"
        )
    resolved = (
        value_maps.where(F.col("column_name").isin(targets))
        .select("column_name", F.lower(strip("raw_value")).alias("key"), "canonical_value")
        .groupBy("column_name", "key")
        .agg(F.min("canonical_value").alias("value"))
    )
    mapped = {r[0] for r in resolved.select("column_name").distinct().collect()}
    out = df
    for c in filter(mapped.__contains__, targets):
        labels = resolved.where(F.col("column_name") == c).select(F.col("key").alias("__key"), F.col("value").alias("__value"))
        out = out.join(labels, F.lower(strip(c)) == F.col("__key"), "left")
        out = _rewrite(out, {c: F.coalesce("__value", F.col(quote(c)))}).drop("__key", "__value")
    return out
