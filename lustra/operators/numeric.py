"""Numeric cleaning and missing values: ranges, outliers, flags and imputation.

Statistics come from one aggregate per step (one row back to the driver),
then a single projection applies them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lustra.functions.parse import to_number
from lustra.functions.text import is_missing, quote
from lustra.operators.stats import bracket, clean_values, exact_quantiles, moments, sketch
from lustra.operators.text import _rewrite
from lustra.session import run_concurrently

IMPUTE_STRATEGIES = ("median", "mean", "constant", "mode")


def numeric_columns(df: DataFrame, include_metadata: bool = False) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and (include_metadata or not f.name.startswith("_"))
    ]


def _is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType))


def validate_numeric_ranges(df: DataFrame, ranges) -> DataFrame:
    """Null values outside inclusive [min, max] bounds; a null (or NaN) bound is open.

    ``ranges`` is {column: (min, max)} or a table (column_name, min_value, max_value).
    Text columns are compared through their numeric reading and keep their
    type; text that is not a number, and NaN, is left alone."""
    if ranges is None:
        return df
    if isinstance(ranges, DataFrame):
        present = ranges.where(F.col("column_name").isin(df.columns)).collect()
        ranges = {r["column_name"]: (r["min_value"], r["max_value"]) for r in present}

    def bound(v):
        return None if v is None or v != v else float(v)

    rewrites = {}
    for c, (lo, hi) in ranges.items():
        if c not in df.columns:
            continue
        lo, hi = bound(lo), bound(hi)
        dtype = df.schema[c].dataType
        x = F.col(quote(c))
        v = to_number(c) if isinstance(dtype, T.StringType) else x.cast("double")
        outside = F.lit(False)
        if lo is not None:
            outside = outside | (v < F.lit(lo))
        if hi is not None:
            outside = outside | (v > F.lit(hi))
        if isinstance(dtype, (T.FloatType, T.DoubleType)):
            outside = outside & ~F.isnan(x)
        rewrites[c] = F.when(F.coalesce(outside, F.lit(False)), F.lit(None).cast(dtype)).otherwise(x)
    return _rewrite(df, rewrites)


def clip_outliers(df: DataFrame, columns=None, n_std: float = 3.0, stats: dict | None = None) -> DataFrame:
    """Clamp to mean +- n_std sample deviations, one round.

    Columns with no values, or a zero or undefined deviation, are unchanged.
    Nulls and NaN stay. An integer column becomes double only when a value is
    actually clipped (the bounds are fractional).

    ``stats`` ({column: moments} as from ``stats.moments``) skips the pass
    that otherwise computes them."""
    if n_std is None or n_std <= 0:
        raise ValueError("n_std must be positive")
    columns = numeric_columns(df) if columns is None else [c for c in columns if c in df.columns]
    columns = [c for c in columns if isinstance(df.schema[c].dataType, T.NumericType)]
    if stats is None or any(c not in stats for c in columns):
        stats = moments(df, columns)
    rewrites = {}
    for c in columns:
        s = stats[c]
        if not s["count"] or s["std"] is None or s["std"] == 0 or s["std"] != s["std"]:
            continue
        lower = s["mean"] - n_std * s["std"]
        upper = s["mean"] + n_std * s["std"]
        if s["min"] >= lower and s["max"] <= upper:
            continue
        x = F.col(quote(c)).cast("double")
        rewrites[c] = (
            F.when(F.isnan(x), x)
            .when(x < F.lit(lower), F.lit(lower))
            .when(x > F.lit(upper), F.lit(upper))
            .otherwise(x)
        )
    return _rewrite(df, rewrites)


def outlier_counts(df: DataFrame, columns: list[str], n_std: float = 3.0):
    """Per column: (count strictly beyond n_std deviations, mean, deviation)."""
    stats = moments(df, columns)
    usable = [c for c in columns if stats[c]["std"] not in (None, 0) and stats[c]["std"] == stats[c]["std"]]
    if not usable:
        return {}
    exprs = []
    for i, c in enumerate(usable):
        m, s = stats[c]["mean"], stats[c]["std"]
        x = F.col(quote(c)).cast("double")
        exprs.append(F.count_if(~F.isnan(x) & (F.abs(x - F.lit(m)) > F.lit(n_std * s))).alias(f"o{i}"))
    row = df.agg(*exprs).first()
    return {c: (row[f"o{i}"], stats[c]["mean"], stats[c]["std"]) for i, c in enumerate(usable)}


def add_missingness_flags(df: DataFrame, columns=None) -> DataFrame:
    """Add ``<column>_was_missing`` for columns holding a null (or NaN).

    Defaults to columns not starting with '_'; an existing column of the
    flag's name is never overwritten."""
    types = {f.name: f.dataType for f in df.schema.fields}
    candidates = [c for c in df.columns if not c.startswith("_")] if columns is None else [
        c for c in columns if c in df.columns
    ]
    if not candidates:
        return df
    row = df.agg(
        *[F.max(is_missing(quote(c), types[c]).cast("int")).alias(f"m{i}") for i, c in enumerate(candidates)]
    ).first()
    flags = []
    for i, c in enumerate(candidates):
        name = f"{c}_was_missing"
        if row[f"m{i}"] == 1 and name not in df.columns:
            flags.append(is_missing(quote(c), types[c]).alias(name))
    return df.select(*[F.col(quote(c)) for c in df.columns], *flags)


def _missing_counts(df: DataFrame, cols: list[str], sketched=()) -> tuple[dict, dict]:
    """In one pass: missing cells (null, NaN) per column with the row count (key None), and sketches of the columns ``sketched``."""
    types = {f.name: f.dataType for f in df.schema.fields}
    row = df.agg(
        *[F.count_if(is_missing(quote(c), types[c])).alias(f"n{i}") for i, c in enumerate(cols)],
        *[sketch(clean_values(c, types[c])).alias(f"s{i}") for i, c in enumerate(sketched)],
        F.count(F.lit(1)).alias("rows"),
    ).first()
    out = {c: row[f"n{i}"] for i, c in enumerate(cols)}
    out[None] = row["rows"]
    return out, {c: row[f"s{i}"] for i, c in enumerate(sketched)}


def numeric_fills(df: DataFrame, strategy: str = "median", fill_value=None, columns=None, counts: dict | None = None, sketches: dict | None = None) -> dict:
    """Fill value per numeric column holding a missing value (None: leave as is)."""
    if strategy not in IMPUTE_STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}; use one of {IMPUTE_STRATEGIES}")
    cols = numeric_columns(df) if columns is None else [c for c in columns if c in df.columns]
    if not cols:
        return {}
    if counts is None or any(c not in counts for c in cols):
        counts, sketches = _missing_counts(df, cols, cols if strategy == "median" else ())
    missing = [c for c in cols if counts[c] > 0]
    if not missing:
        return {}
    if strategy == "median":
        near = None if sketches is None else {c: [bracket(sketches[c], 0.5)] for c in missing}
        q = exact_quantiles(df, missing, [0.5], near)
        return {c: q[c][0] for c in missing}
    if strategy == "mean":
        m = moments(df, missing)
        return {c: m[c]["mean"] for c in missing}
    if strategy == "constant":
        return {c: 0.0 if fill_value is None else float(fill_value) for c in missing}
    return numeric_modes(df, missing)


def text_columns_to_fill(df: DataFrame, exclude=("customer_id", "email"), columns=None) -> list[str]:
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    cols = strings if columns is None else [c for c in columns if c in strings]
    return [c for c in cols if not c.startswith("_") and c not in set(exclude or ())]


def text_fills(df: DataFrame, fill_value: str | None = None, exclude=("customer_id", "email"), columns=None, counts: dict | None = None) -> dict:
    """Fill value per text column holding a null: ``fill_value``, else the
    mode (smallest on a tie), else 'unknown' for a column with no value."""
    cols = text_columns_to_fill(df, exclude, columns)
    if not cols:
        return {}
    if counts is None or any(c not in counts for c in cols):
        counts, _ = _missing_counts(df, cols)
    missing = [c for c in cols if counts[c] > 0]
    if not missing:
        return {}
    if fill_value is not None:
        return {c: fill_value for c in missing}
    modes = text_modes(df, missing)
    return {c: modes[c] if modes[c] is not None else "unknown" for c in missing}


def _apply_fills(df: DataFrame, numbers: dict, texts: dict) -> DataFrame:
    types = {f.name: f.dataType for f in df.schema.fields}
    rewrites = {}
    for c, value in numbers.items():
        if value is None:
            continue
        x = F.col(quote(c)).cast("double")
        rewrites[c] = F.when(is_missing(quote(c), types[c]), F.lit(float(value))).otherwise(x)
    for c, value in texts.items():
        rewrites[c] = F.coalesce(F.col(quote(c)), F.lit(value))
    return _rewrite(df, rewrites)


def impute_numeric(df: DataFrame, strategy: str = "median", fill_value=None, columns=None, counts: dict | None = None, sketches: dict | None = None) -> DataFrame:
    """Fill nulls and NaN in numeric columns by median, mean, constant or mode.

    ``counts`` ({column: missing cells, None: rows}) and ``sketches`` ({column:
    ``stats.sketch``}) of an earlier pass are used instead of another one.

    Columns with nothing missing are untouched. A filled integer column comes
    back as double. A column with no values stays as is under median and mean."""
    return _apply_fills(df, numeric_fills(df, strategy, fill_value, columns, counts, sketches), {})


def numeric_modes(df: DataFrame, columns: list[str]) -> dict:
    """Most frequent non-missing value per column (smallest on a tie), 0 if none."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = {}
    for c in columns:
        x = F.col(quote(c)).cast("double")
        top = (
            df.where(~is_missing(quote(c), types[c]))
            .groupBy(x.alias("v"))
            .count()
            .orderBy(F.col("count").desc(), F.col("v").asc())
            .first()
        )
        out[c] = top["v"] if top else 0.0
    return out


def text_modes(df: DataFrame, columns: list[str]) -> dict[str, str | None]:
    """Most frequent non-null value per text column, smallest by code point on a tie.

    One job: the columns are unpivoted to (column, value) pairs, counted with a
    partial (map-side) aggregate, and the top pair per column is kept."""
    if not columns:
        return {}
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("k"), F.col(quote(c)).alias("v")) for c in columns])
        ).alias("p")
    ).select("p.k", "p.v").where(F.col("v").isNotNull())
    counts = pairs.groupBy("k", "v").count()
    best = counts.groupBy("k").agg(
        F.min(F.struct((-F.col("count")).alias("neg"), F.col("v").alias("v"))).alias("b")
    )
    found = {r["k"]: r["b"]["v"] for r in best.collect()}
    return {c: found.get(c) for c in columns}


def impute_categorical(df: DataFrame, fill_value: str | None = None, exclude=("customer_id", "email"), columns=None, counts: dict | None = None) -> DataFrame:
    """Fill nulls in text columns with ``fill_value``, else the column's mode,
    else 'unknown'. Skips columns starting with '_' and ``exclude``."""
    return _apply_fills(df, {}, text_fills(df, fill_value, exclude, columns, counts))


def impute_missing(df: DataFrame, strategy: str = "median", fill_value=None, exclude=("customer_id", "email"), counts: dict | None = None, sketches: dict | None = None) -> DataFrame:
    """Numeric then categorical imputation, as one step. Filling numbers does
    not touch text, so both statistics come from the same table: one pass for
    the missing counts, then the median and mode jobs side by side."""
    numbers = numeric_columns(df)
    cols = numbers + text_columns_to_fill(df, exclude)
    if counts is None or any(c not in counts for c in cols):
        counts, sketches = _missing_counts(df, cols, numbers if strategy == "median" else ()) if cols else ({None: 0}, {})
    numbers, texts = run_concurrently(
        lambda: numeric_fills(df, strategy, fill_value if strategy == "constant" else None, counts=counts, sketches=sketches),
        lambda: text_fills(df, fill_value, exclude, counts=counts),
    )
    return _apply_fills(df, numbers, texts)
