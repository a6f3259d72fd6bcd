"""Bronze, silver and gold layers, cumulative, and their extended variants."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from lustra.operators import casts, columns, lineage, numeric, rows, text
from lustra.operators.features import add_age_bucket, add_customer_tenure_days, flag_high_value_customers
from lustra.plans.steps import AS_OF, cast_with_statistics, checkpointed

LEVELS = ("bronze", "silver", "gold")


def parse_level(level: str) -> str:
    name = str(level).strip().lower()
    if name not in LEVELS:
        raise ValueError(f"unknown layer {level!r}; use one of {LEVELS}")
    return name


def bronze_layer(df: DataFrame) -> DataFrame:
    """Snake-case names and stripped text; nothing else."""
    return text.strip_string_columns(columns.normalize_column_names(df))


def silver_steps(df: DataFrame) -> DataFrame:
    counts = columns.null_counts(df)
    df = columns.drop_empty_columns(df, counts=counts)
    df = columns.drop_high_missing_columns(df, 0.5, counts=counts)
    df = checkpointed(rows.drop_duplicates(df))
    df = text.normalise_email(df)
    df = columns.remove_pii_columns(df)
    df, statistics = cast_with_statistics(df)
    df = numeric.clip_outliers(df, None, 3.0, stats=statistics["moments"])
    return numeric.impute_missing(df, "median", counts=statistics["missing"], sketches=statistics["sketches"])


def gold_steps(df: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    df = text.normalise_country_code(df)
    df = add_customer_tenure_days(df, as_of)
    df = add_age_bucket(df)
    return flag_high_value_customers(df, "revenue", 0.9)


def silver_layer(df: DataFrame) -> DataFrame:
    return silver_steps(bronze_layer(df))


def gold_layer(df: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    return gold_steps(silver_layer(df), as_of)


def run_layers(df: DataFrame, level: str = "gold", as_of: datetime = AS_OF) -> dict[str, DataFrame]:
    """Every layer up to ``level`` (cumulative), keyed by name."""
    level = parse_level(level)
    out = {"bronze": bronze_layer(df)}
    if level in ("silver", "gold"):
        out["silver"] = silver_steps(out["bronze"])
    if level == "gold":
        out["gold"] = gold_steps(out["silver"], as_of)
    return out


# --- extended layers -------------------------------------------------------

def extended_bronze(df: DataFrame, aliases, source_system: str = "crm", as_of: datetime = AS_OF) -> DataFrame:
    """Canonical names, Unicode and control-character repair, stripping, null
    tokens and lineage columns."""
    df = columns.normalize_column_names(df)
    df = columns.deduplicate_column_names(df)
    df = columns.apply_column_aliases(df, aliases)
    df = text.normalize_unicode_text(df)
    df = text.clean_control_characters(df)
    df = text.strip_string_columns(df)
    df = checkpointed(text.standardize_null_values(df))  # numbering rows reads them twice
    return lineage.add_ingestion_metadata(df, source_system=source_system, as_of=as_of)


def extended_silver(df: DataFrame, value_maps, range_rules, json_columns=("profile",), spend_columns=("spend_text",), phone_columns=("phone",)):
    """Parse JSON, money, phones and labels; prune; deduplicate; resolve; drop
    PII; cast; range-check; flag; quarantine; clip; impute.

    Returns (silver, rejected)."""
    df = casts.parse_nested_json_columns(df, list(json_columns))
    df = text.normalize_currency_values(df, list(spend_columns))
    df = text.normalize_phone_numbers(df, list(phone_columns))
    df = checkpointed(text.standardize_categorical_values(df, value_maps))
    counts = columns.null_counts(df)
    df = columns.drop_empty_columns(df, counts=counts)
    df = columns.drop_high_missing_columns(df, 0.5, counts=counts)
    df = checkpointed(rows.drop_duplicates(df))
    df = text.normalise_email(df)
    # The casts and the flags each look at all rows before they know their columns.
    df = checkpointed(rows.resolve_fuzzy_duplicates(df))
    extra = [*json_columns, *[f"{c}_ssn" for c in json_columns]]
    df = columns.remove_pii_columns(df, extra)
    df = casts.cast_column_types(df)
    df = casts.normalize_dates_and_timezones(df, ["last_login"])
    df = numeric.validate_numeric_ranges(df, range_rules)
    df = numeric.add_missingness_flags(df)
    df = checkpointed(df)
    valid, rejected = rows.validate_and_quarantine_rows(df)
    valid = numeric.clip_outliers(valid, None, 3.0)
    valid = numeric.impute_missing(valid, "median")
    return _data_then_metadata(valid), rejected


def _data_then_metadata(df: DataFrame) -> DataFrame:
    """Data columns, then metadata columns ('_' prefix), then missingness flags."""
    flags = [c for c in df.columns if c.endswith("_was_missing")]
    meta = [c for c in df.columns if c.startswith("_") and c not in flags]
    data = [c for c in df.columns if c not in flags and c not in meta]
    return df.select(*[f"`{c}`" for c in data + meta + flags])
