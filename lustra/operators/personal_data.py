"""Finds personal identifiers by their values, wherever they stand in a text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lustra.functions.text import quote
from lustra.operators.columns import remove_pii_columns
from lustra.operators.text import string_columns

_BYTE = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
#: Card numbers: twelve digits or masks and four digits, plain or in groups of four.
_CARDS = [joint.join([f"{sign}{{4}}"] * 3 + ["[0-9]{4}"]) for sign in ("[0-9]", "X", r"\*") for joint in ("", "-", " ")]
PATTERNS = {
    "ssn": "[0-9]{9}|[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "credit_card": "|".join(_CARDS),
    "ip_address": r"\.".join([_BYTE] * 4),
}


def scan(df: DataFrame) -> DataFrame:
    """Per text column and kind of identifier found in it: the cells that hold
    one, and whether ``remove_pii_columns`` drops the column by its name. What
    it doesn't drop would still leak. One pass over the table."""
    kept = set(remove_pii_columns(df).columns)
    found = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(kind).alias("kind"),
            F.count_if(F.col(quote(c)).rlike(f"(?<![A-Za-z0-9])(?:{pattern})(?![A-Za-z0-9])")).alias("cell_count"),
            F.lit(c not in kept).alias("removed_by_name"),
        )
        for c in string_columns(df)
        for kind, pattern in PATTERNS.items()
    ]
    if not found:
        return df.sparkSession.createDataFrame([], "column_name string, kind string, cell_count bigint, removed_by_name boolean")
    return df.agg(F.array(*found).alias("found")).select(F.inline("found")).where("cell_count > 0")
