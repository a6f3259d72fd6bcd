"""Column-level steps: names, aliases, empty and sparse columns, personal data.

Renames are done with one positional ``toDF``; drops decide from one
aggregate over all columns, which returns a single row."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lustra.functions.text import is_missing, quote

# Column names dropped as personal identifiers, compared without regard to case.
DEFAULT_PII_COLUMNS = ("ssn", "social_security", "password", "credit_card", "ip_address")


def snake_case(name: str) -> str:
    """Strip, lower-case, runs of white space or hyphens to '_', then delete
    every character that is not a letter, digit or underscore."""
    name = str(name).strip().lower()
    name = re.sub(r"[\s\-]+", "_", name)
    return re.sub(r"[^\w]", "", name)


def normalize_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*[snake_case(c) for c in df.columns])


def unique_names(names: list[str]) -> list[str]:
    """The first occurrence of a name keeps it; the n-th (n from 2) becomes
    name_n, raising n while that name is taken by any column."""
    taken = set(names)
    seen: dict[str, int] = {}
    out = []
    for name in names:
        if name not in seen:
            seen[name] = 1
            out.append(name)
            continue
        n = seen[name] + 1
        while f"{name}_{n}" in taken:
            n += 1
        seen[name] = n
        candidate = f"{name}_{n}"
        taken.add(candidate)
        out.append(candidate)
    return out


def deduplicate_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*unique_names(df.columns))


def apply_column_aliases(df: DataFrame, aliases) -> DataFrame:
    """Rename source names to canonical ones, all at once (renames never chain).

    ``aliases`` is a dict or a table of (source_name, canonical_name). Only rows
    naming a column of ``df`` are fetched, so what reaches the driver is bounded
    by the column count."""
    if aliases is None:
        return df
    if isinstance(aliases, DataFrame):
        present = aliases.where(F.col("source_name").isin(df.columns))
        mapping = {r["source_name"]: r["canonical_name"] for r in present.collect()}
    else:
        mapping = dict(aliases)
    return df.toDF(*[mapping.get(c, c) for c in df.columns])


def _null_counts(df: DataFrame) -> dict[str, int]:
    """Nulls (and NaN) per column, plus the row count under key None, in one pass."""
    fields = df.schema.fields
    exprs = [F.count(F.lit(1)).alias("__rows")]
    exprs += [
        F.count_if(is_missing(quote(f.name), f.dataType)).alias(f"c{i}") for i, f in enumerate(fields)
    ]
    row = df.agg(*exprs).first()
    counts = {f.name: row[f"c{i}"] for i, f in enumerate(fields)}
    counts[None] = row["__rows"]
    return counts


def null_counts(df: DataFrame) -> dict:
    """Nulls (NaN included) per column, with the row count under key None."""
    return _null_counts(df)


def drop_empty_columns(df: DataFrame, counts: dict | None = None) -> DataFrame:
    """Drop columns with no non-null (and non-NaN) value.

    ``counts`` (from ``null_counts``) saves the counting pass when known."""
    counts = dict(_null_counts(df) if counts is None else counts)
    rows = counts.pop(None)
    empty = [c for c, n in counts.items() if n == rows]
    return df.select(*[quote(c) for c in df.columns if c not in empty])


def drop_high_missing_columns(df: DataFrame, threshold: float = 0.5, counts: dict | None = None) -> DataFrame:
    """Drop columns whose missing share is strictly above ``threshold``."""
    if threshold is None or threshold <= 0:
        raise ValueError("threshold must be positive")
    counts = dict(_null_counts(df) if counts is None else counts)
    rows = counts.pop(None)
    if rows == 0:
        return df
    sparse = [c for c, n in counts.items() if c in df.columns and n / rows > threshold]
    return df.select(*[quote(c) for c in df.columns if c not in sparse])


def remove_pii_columns(df: DataFrame, extra_columns=()) -> DataFrame:
    """Drop personal-identifier columns by name (case-insensitive); values are not scanned."""
    names = {n.lower() for n in (*DEFAULT_PII_COLUMNS, *(extra_columns or ()))}
    return df.select(*[quote(c) for c in df.columns if c.lower() not in names])
