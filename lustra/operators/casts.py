"""Type steps: declared casts, dates, booleans, instants and nested JSON.

Casts never raise on bad cells (``try_cast`` and pattern guards); a cell that
does not parse becomes null and no row is dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lustra.functions.parse import parse_boolean, parse_date, parse_instant, to_number
from lustra.functions.text import nan_to_null, quote, strip
from lustra.operators import json_columns
from lustra.operators.text import _rewrite, string_columns

# The declared customer schema: column -> kind.
DECLARED_TYPES = {
    "customer_id": "string",
    "email": "string",
    "age": "integer",
    "revenue": "double",
    "signup_date": "date",
    "is_active": "boolean",
}


def parse_dates(df: DataFrame, columns=("signup_date",)) -> DataFrame:
    return _rewrite(df, {c: parse_date(c) for c in columns if c in df.columns})


def parse_booleans(df: DataFrame, columns=("is_active",)) -> DataFrame:
    return _rewrite(df, {c: parse_boolean(c) for c in columns if c in df.columns})


def normalize_dates_and_timezones(df: DataFrame, columns=("last_login",), timezone="UTC") -> DataFrame:
    """Parse ISO date-time text (with or without zone) as UTC instants.

    With the default target zone the result is a TIMESTAMP; for another zone it
    is that zone's wall-clock time as TIMESTAMP_NTZ."""
    rewrites = {}
    for c in columns:
        if c not in df.columns:
            continue
        instant = parse_instant(c)
        if timezone and timezone.upper() not in ("UTC", "Z", "+00:00"):
            instant = F.convert_timezone(F.lit("UTC"), F.lit(timezone), instant.cast("timestamp_ntz"))
        rewrites[c] = instant
    return _rewrite(df, rewrites)


# Whole numbers at or beyond this size do not fit a bigint; such columns stay double.
BIGINT_LIMIT = 9.2e18


def needs_double(number):
    """True for a value an integer column cannot hold exactly: a fraction, or too large."""
    return (number != F.floor(number)) | (F.abs(number) >= F.lit(BIGINT_LIMIT))


def _integer_rewrite(df: DataFrame, columns: list[str], as_double=None):
    """Integer targets become bigint, or double if any value has a fraction or
    is too large for a bigint (never truncated). The decision takes one
    aggregate over all such columns, unless ``as_double`` gives it."""
    if not columns:
        return {}
    numbers = {c: to_number(c) for c in columns}
    if as_double is None:
        flags = df.agg(
            *[F.max(needs_double(numbers[c]).cast("int")).alias(f"f{i}") for i, c in enumerate(columns)]
        ).first()
        as_double = {c for i, c in enumerate(columns) if flags[f"f{i}"] == 1}
    # Whole numbers in text are read as such: a double holds them exactly only up to 2^53.
    whole = {c: strip(c).try_cast("bigint") if isinstance(df.schema[c].dataType, T.StringType) else F.lit(None) for c in columns}
    return {c: numbers[c] if c in as_double else F.coalesce(whole[c], numbers[c].try_cast("bigint")) for c in columns}


def integer_targets(df: DataFrame, declared: dict | None = None) -> list[str]:
    """Declared integer columns that are not integers yet (so need a decision)."""
    declared = DECLARED_TYPES if declared is None else declared
    return [
        c for c, kind in declared.items()
        if kind == "integer" and c in df.columns and not isinstance(df.schema[c].dataType, T.IntegralType)
    ]


def cast_column_types(df: DataFrame, declared: dict | None = None, as_double=None) -> DataFrame:
    """Cast the declared columns; bad cells become null, rows are kept.

    ``as_double`` (a set of integer targets to keep as double) skips the
    aggregate that otherwise decides it."""
    declared = DECLARED_TYPES if declared is None else declared
    rewrites = {}
    integer_columns = []
    for c, kind in declared.items():
        if c not in df.columns:
            continue
        dtype = df.schema[c].dataType
        if kind == "string":
            if not isinstance(dtype, T.StringType):
                rewrites[c] = F.col(quote(c)).cast("string")
        elif kind == "integer":
            if isinstance(dtype, T.IntegralType):
                continue
            integer_columns.append(c)
        elif kind == "double":
            if isinstance(dtype, T.StringType):
                rewrites[c] = to_number(c)
            else:
                rewrites[c] = nan_to_null(F.col(quote(c)).cast("double"))
        elif kind == "date":
            if not isinstance(dtype, (T.TimestampNTZType, T.TimestampType, T.DateType)):
                rewrites[c] = parse_date(c)
            else:
                rewrites[c] = F.col(quote(c)).cast("timestamp_ntz")
        elif kind == "boolean":
            if not isinstance(dtype, T.BooleanType):
                rewrites[c] = parse_boolean(c)
        else:
            rewrites[c] = F.col(quote(c)).try_cast(kind)
    floating = [c for c in integer_columns if isinstance(df.schema[c].dataType, (T.FloatType, T.DoubleType))]
    rewrites.update(_integer_rewrite(df, integer_columns, as_double))
    for c in floating:
        rewrites[c] = nan_to_null(rewrites[c])
    return _rewrite(df, rewrites)


def detect_json_columns(df: DataFrame) -> list[str]:
    """Text columns of which any non-null value, stripped, starts with '{'.

    Looks at every row, in one aggregate."""
    cols = string_columns(df)
    if not cols:
        return []
    row = df.agg(
        *[F.max(strip(c).startswith("{").cast("int")).alias(f"j{i}") for i, c in enumerate(cols)]
    ).first()
    return [c for i, c in enumerate(cols) if row[f"j{i}"] == 1]


def parse_nested_json_columns(df: DataFrame, columns=None) -> DataFrame:
    """Flatten the JSON objects of ``columns`` (by default of all columns that hold
    any) into ``<column>_<path>`` columns."""
    columns = detect_json_columns(df) if columns is None else [c for c in columns if c in df.columns]
    for column in columns:
        df = json_columns.flatten(df, column)
    return df
