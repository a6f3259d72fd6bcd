"""Parsing expressions: numbers, dates, booleans, instants, phones and money.

All of them are null-safe and never raise on bad input (ANSI mode included):
a value that does not parse becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lustra.functions.text import col_of, strip

# A decimal number as text: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Date patterns tried in order; the first that reads the whole text as a valid date wins.
DATE_PATTERNS = (
    "yyyy-M-d",
    "d/M/yyyy",
    "M-d-yyyy",
    "yyyyMMdd",
    "yyyy-MM-dd'T'HH:mm:ss",
    "M/d/yyyy",
    "yyyy/M/d",
)

# Spellings of booleans, compared stripped and lower-cased.
TRUE_TOKENS = ("true", "yes", "1", "y", "t")
FALSE_TOKENS = ("false", "no", "0", "n", "f")

# ISO date-time: date, 'T' or space, time with optional seconds fraction (up to 6 digits),
# then 'Z', a +HH:MM / -HH:MM offset, or nothing (taken as UTC).
ISO_INSTANT_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?$"
)


def to_number(c: str | Column) -> Column:
    """Text (stripped) or a number read as a double; null when it is not a number."""
    s = strip(col_of(c).cast("string"))
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def parse_date(c: str | Column, patterns=DATE_PATTERNS) -> Column:
    """Mixed-format date text to timestamp_ntz, first matching pattern per value."""
    s = strip(col_of(c))
    parsed = F.coalesce(*[F.try_to_timestamp(s, F.lit(p)) for p in patterns])
    return parsed.cast("timestamp_ntz")


def parse_boolean(c: str | Column) -> Column:
    s = F.lower(strip(col_of(c).cast("string")))
    return F.when(s.isin(*TRUE_TOKENS), F.lit(True)).when(s.isin(*FALSE_TOKENS), F.lit(False))


def parse_instant(c: str | Column) -> Column:
    """ISO date-time text with or without zone to a UTC instant (TIMESTAMP).

    The zone is made explicit before the cast, so the session time zone does
    not change the instant."""
    s = strip(col_of(c))
    date = F.regexp_extract(s, ISO_INSTANT_PATTERN, 1)
    time = F.regexp_extract(s, ISO_INSTANT_PATTERN, 2)
    zone = F.regexp_extract(s, ISO_INSTANT_PATTERN, 3)
    offset = F.when((zone == "") | (zone == "Z"), F.lit("+00:00")).otherwise(zone)
    text = F.concat(date, F.lit("T"), time, offset)
    return F.when(s.rlike(ISO_INSTANT_PATTERN), text.try_cast("timestamp"))


def normalize_phone(c: str | Column, country_code: str = "+1") -> Column:
    """Digits-only phone number with a country prefix where known."""
    text = strip(col_of(c).cast("string"))
    digits = F.regexp_replace(text, r"[^0-9]", "")
    n = F.length(digits)
    return (
        F.when(digits == "", F.lit(None).cast("string"))
        .when(text.startswith("+"), F.concat(F.lit("+"), digits))
        .when(n == 10, F.concat(F.lit(country_code), digits))
        .when(n > 10, F.concat(F.lit("+"), digits))
        .otherwise(digits)
    )


def parse_currency(c: str | Column) -> Column:
    """Money typed as text to a double.

    Stripped and lower-cased; enclosing parentheses negate; a final k, m or b
    scales by 1e3, 1e6 or 1e9 unless it follows another letter; then all but
    digits, '.' and '-' is deleted and the rest read as a decimal number."""
    text = F.lower(strip(col_of(c)))
    negative = text.startswith("(") & text.endswith(")")
    body = F.when(negative, text.substr(F.lit(2), F.length(text) - 2)).otherwise(text)
    suffix = F.regexp_extract(body, r"(?<!\p{L})([kmb])$", 1)
    multiplier = (
        F.when(suffix == "k", F.lit(1e3))
        .when(suffix == "m", F.lit(1e6))
        .when(suffix == "b", F.lit(1e9))
        .otherwise(F.lit(1.0))
    )
    unscaled = F.regexp_replace(body, r"(?<!\p{L})[kmb]$", "")
    digits = F.regexp_replace(unscaled, r"[^0-9.\-]", "")
    number = F.when(digits.rlike(r"^-?(\d+\.?\d*|\.\d+)$"), digits.try_cast("double"))
    value = number * multiplier
    return F.when(negative, -value).otherwise(value)
