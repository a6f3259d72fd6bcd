"""Text expressions: Unicode-aware stripping, null tokens, control characters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters removed from both ends by a Unicode-aware strip: the Unicode
# White_Space set plus the information separators U+001C-U+001F.
WHITESPACE_CLASS = (
    r"[\t\n\u000b\u000c\r\u001c-\u001f \u0085\u00a0\u1680\u2000-\u200a"
    r"\u2028\u2029\u202f\u205f\u3000]"
)
# The same characters as a plain string, for Spark's native btrim.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
_INNER_SPACE_RUN = rf"{WHITESPACE_CLASS}+"

# Control characters replaced by a space: C0 controls except tab and line feed, and DEL.
CONTROL_CHARS = "".join(chr(c) for c in [*range(0x00, 0x09), *range(0x0B, 0x20), 0x7F])
CONTROL_CLASS = r"[\x00-\x08\x0b-\x1f\x7f]"

# Text values that spell a missing value, compared stripped and lower-cased.
NULL_TOKENS = ("", "na", "n/a", "null", "none", "nan")

# A well-formed email, matched against the whole text: word characters (Unicode
# letters, digits, '_'), '.', '+' or '-'; '@'; word characters or '-'; '.'; two or
# more ASCII letters.
EMAIL_PATTERN = r"^[\p{L}\p{N}_.+-]+@[\p{L}\p{N}_-]+\.[a-zA-Z]{2,}\z"


def col_of(c: str | Column) -> Column:
    """A column by plain name (or an already quoted name), or the Column itself."""
    if isinstance(c, str):
        return F.col(c if c.startswith("`") and c.endswith("`") else quote(c))
    return c


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def strip(c: str | Column) -> Column:
    """Remove Unicode white space (and U+001C-U+001F) from both ends."""
    return F.btrim(col_of(c), F.lit(WHITESPACE_CHARS))


def collapse_spaces(c: str | Column) -> Column:
    """Replace each run of white space by one ASCII space."""
    return F.regexp_replace(col_of(c), _INNER_SPACE_RUN, " ")


def replace_control_characters(c: str | Column) -> Column:
    """Each control character becomes one space (a one-to-one translation, which only texts that hold any go through)."""
    x = col_of(c)
    return F.when(x.rlike(CONTROL_CLASS), F.translate(x, CONTROL_CHARS, " " * len(CONTROL_CHARS))).otherwise(x)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; other values, nulls included, pass through."""
    x = col_of(c)
    return F.when(~F.isnan(x), x)


def is_missing(c: str | Column, data_type: T.DataType | None = None) -> Column:
    """True for null, and for NaN in floating-point columns."""
    x = col_of(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return x.isNull() | F.isnan(x)
    return x.isNull()


def is_null_token(c: str | Column, tokens=NULL_TOKENS) -> Column:
    return F.lower(strip(c)).isin(list(tokens))


def is_valid_email(c: str | Column) -> Column:
    return col_of(c).rlike(EMAIL_PATTERN)


def normalized_key(c: str | Column) -> Column:
    """Key part compared after normalising: null as empty, stripped,
    lower-cased, runs of white space as one space."""
    return collapse_spaces(F.lower(strip(F.coalesce(col_of(c).cast("string"), F.lit("")))))


def norm_customer_id(c: str | Column = "customer_id") -> Column:
    """Customer ids are compared stripped and upper-cased; empty becomes null."""
    v = F.upper(strip(col_of(c)))
    return F.when(v != "", v)


def row_digest(schema: T.StructType) -> Column:
    """128 bits that tell rows apart as grouping does: nulls are equal, and so are NaNs and both zeros.

    Nested cells count as their JSON text."""
    nested = (T.ArrayType, T.MapType, T.StructType)
    cells = [
        F.to_json(F.struct(quote(f.name)), {"ignoreNullFields": "false"}) if isinstance(f.dataType, nested) else F.col(quote(f.name))
        for f in schema.fields
    ]
    missing = F.array(*[F.col(quote(f.name)).isNull() for f in schema.fields])  # hashes skip nulls
    return F.struct(*[F.xxhash64(F.lit(seed), missing, *cells).alias(name) for seed, name in ((1, "high"), (2, "low"))])
