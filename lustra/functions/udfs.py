"""Row fingerprints, and the two steps Spark has no built-in expression for, as Arrow-batched pandas UDFs.

* NFKC normalisation (the JVM's java.text.Normalizer is not reachable from SQL).
* The shortest plain decimal text of a double, for row fingerprints.

Both run per Arrow batch inside the executors; nothing is collected.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Ship this module's code with the UDFs, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.StringType())
def nfkc(values: pd.Series) -> pd.Series:
    """Unicode NFKC normal form of each text value; nulls stay null."""
    return values.map(lambda v: v if v is None else unicodedata.normalize("NFKC", v))


def _json_double(value: float) -> str:
    """Shortest decimal that reads back to the same double, without exponent,
    with at least one digit after the point."""
    text = repr(float(value))
    if "e" in text or "E" in text:
        mantissa, exponent = text.lower().split("e")
        sign = "-" if mantissa.startswith("-") else ""
        mantissa = mantissa.lstrip("-")
        whole, _, frac = mantissa.partition(".")
        digits = (whole + frac).lstrip("0") or "0"
        point = len(whole) + int(exponent)
        if point <= 0:
            text = sign + "0." + "0" * (-point) + digits
        elif point >= len(digits):
            text = sign + digits + "0" * (point - len(digits)) + ".0"
        else:
            text = sign + digits[:point] + "." + digits[point:]
    elif "." not in text:
        text += ".0"
    return text


@F.pandas_udf(T.StringType())
def decimal_text(values: pd.Series) -> pd.Series:
    """Each number as by ``_json_double``; null for null and NaN."""
    return values.map(lambda v: None if v != v else _json_double(v)).astype(object)


_SPECIAL = r'[\x00-\x1f"\\]'


def json_text(value: Column) -> Column:
    """Text in JSON quotes. Only texts that hold a quote, a backslash or a control
    character are taken apart to escape them."""
    parts = F.regexp_extract_all(value, F.lit(_SPECIAL + r'|[^\x00-\x1f"\\]+'), F.lit(0))
    escaped = F.transform(
        parts,
        lambda x: F.when(x.isin('"', "\\"), F.concat(F.lit("\\"), x))
        .when(x < " ", F.concat(F.lit("\\u00"), F.lpad(F.lower(F.hex(F.ascii(x))), 2, "0")))
        .otherwise(x),
    )
    return F.concat(F.lit('"'), F.when(value.rlike(_SPECIAL), F.array_join(escaped, "")).otherwise(value), F.lit('"'))


def row_hash(schema: T.StructType, columns: list[str]) -> Column:
    """Lower-case hex SHA-256 of the canonical JSON of the given columns: keys in
    code-point order, no white space. Only doubles pass through Python."""
    from lustra.functions.text import quote

    def as_json(name: str) -> Column:
        kind, value = schema[name].dataType, F.col(quote(name))
        if isinstance(kind, (T.FloatType, T.DoubleType)):
            return decimal_text(value.cast("double"))
        if isinstance(kind, (T.IntegralType, T.BooleanType)):
            return value.cast("string")
        return json_text(value.cast("string"))

    cells = [F.concat(json_text(F.lit(c)), F.lit(":"), F.coalesce(as_json(c), F.lit("null"))) for c in sorted(columns)]
    return F.sha2(F.concat(F.lit("{"), F.concat_ws(",", *cells), F.lit("}")), 256)
