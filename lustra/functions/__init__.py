"""Column expressions shared by the table-level operators."""

from lustra.functions.text import (
    EMAIL_PATTERN,
    NULL_TOKENS,
    is_missing,
    nan_to_null,
    strip,
)
