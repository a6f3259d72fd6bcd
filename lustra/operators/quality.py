"""Validation checks, the validation report and table profiles.

Checks return small findings tables. Statistics that several checks need
(null counts, moments) come from single aggregates, so a full validation is a
handful of passes over the data whatever the column count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lustra import LANDING_ORDER
from lustra.functions.text import EMAIL_PATTERN, is_missing, quote, row_digest
from lustra.operators.columns import _null_counts
from lustra.operators.numeric import numeric_columns, outlier_counts
from lustra.operators.stats import bracket, exact_quantiles, sketch
from lustra.session import run_concurrently

REQUIRED_COLUMNS = ("customer_id", "email", "signup_date", "country")

FINDINGS_SCHEMA = "check string, severity string, column_name string, count bigint, rate double"


def shape(df: DataFrame) -> tuple[int, int]:
    return df.count(), len(df.columns)


def check_not_empty(df: DataFrame) -> dict:
    rows, cols = shape(df)
    return {"row_count": rows, "column_count": cols, "passed": rows > 0 and cols > 0}


def check_required_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> list[str]:
    """Absent required names, sorted; compared case-sensitively."""
    return sorted(set(required) - set(df.columns))


def duplicate_row_count(df: DataFrame) -> tuple[int, int]:
    """(rows, rows repeating an earlier one) over all columns.

    Rows meet as digests of a fixed width, and copies are counted before the shuffle."""
    counted = df.groupBy(row_digest(df.schema).alias("digest")).agg(F.count(F.lit(1)).alias("n"))
    rows, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    return rows, rows - distinct


def check_duplicate_rows(df: DataFrame) -> DataFrame:
    rows, dups = duplicate_row_count(df)
    pct = 100.0 * dups / rows if rows else 0.0
    return df.sparkSession.createDataFrame(
        [(rows, dups, pct)], "row_count bigint, duplicate_count bigint, duplicate_pct double"
    )


def missing_rates(df: DataFrame, threshold: float = 0.5) -> list[tuple[str, int, float]]:
    counts = _null_counts(df)
    rows = counts.pop(None)
    if rows == 0:
        return []
    return [(c, n, n / rows) for c, n in counts.items() if n / rows > threshold]


def check_missing_rate(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    return df.sparkSession.createDataFrame(
        missing_rates(df, threshold), "column_name string, null_count bigint, null_rate double"
    )


def email_findings(df: DataFrame, column: str = "email", order_by=None, examples: int = 3):
    """(count of malformed non-null values, first ``examples`` of them in row order)."""
    if column not in df.columns:
        return 0, []
    order = order_by if order_by is not None else [c for c in LANDING_ORDER if c in df.columns]
    keys = [F.col(quote(c)) for c in order] or [F.monotonically_increasing_id()]
    bad = df.where(F.col(quote(column)).isNotNull() & ~F.col(quote(column)).rlike(EMAIL_PATTERN))
    count = bad.count()
    first = bad.orderBy(*keys).select(quote(column)).limit(examples).collect() if count else []
    return count, [r[0] for r in first]


def check_email_format(df: DataFrame, column: str = "email") -> DataFrame:
    count, examples = email_findings(df, column)
    return df.sparkSession.createDataFrame(
        [(count, examples)], "invalid_count bigint, examples array<string>"
    )


def check_outliers(df: DataFrame, n_std: float = 3.0, include_metadata: bool = True) -> DataFrame:
    cols = numeric_columns(df, include_metadata=include_metadata)
    found = outlier_counts(df, cols, n_std)
    rows = [(c, o, m, s) for c, (o, m, s) in found.items() if o > 0]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, outlier_count bigint, mean double, stddev double"
    )


def validation_findings(df: DataFrame, required=REQUIRED_COLUMNS, missing_threshold: float = 0.5, n_std: float = 3.0, null_counts: dict | None = None):
    """Findings as (check, severity, column_name, count, rate) tuples, and the row count.

    When ``null_counts`` (a dict) is given it is filled with the nulls per
    column and the row count (key None), for later steps to reuse.

    Three passes whatever the column count: one aggregate for rows, nulls,
    malformed emails and moments; a count of repeated rows; an outlier count."""
    findings = []
    cols = len(df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    numeric = numeric_columns(df, include_metadata=True)
    exprs = [F.count(F.lit(1)).alias("__rows")]
    exprs += [F.count_if(is_missing(quote(c), types[c])).alias(f"n{i}") for i, c in enumerate(df.columns)]
    if "email" in df.columns:
        e = F.col("email")
        exprs.append(F.count_if(e.isNotNull() & ~e.rlike(EMAIL_PATTERN)).alias("__bad_email"))
    for i, c in enumerate(numeric):
        x = F.col(quote(c)).cast("double")
        if isinstance(types[c], (T.FloatType, T.DoubleType)):
            x = F.when(~F.isnan(x), x)
        exprs += [F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}")]
    if not cols:
        findings.append(("not_empty", "error", None, 0, None))
        return findings, 0
    stats, (_, dups) = run_concurrently(lambda: df.agg(*exprs).first(), lambda: duplicate_row_count(df))
    rows = stats["__rows"]
    if null_counts is not None:
        null_counts.update({c: stats[f"n{i}"] for i, c in enumerate(df.columns)})
        null_counts[None] = rows
    if rows == 0:
        findings.append(("not_empty", "error", None, rows, None))
        return findings, rows
    absent = check_required_columns(df, required)
    if absent:
        findings.append(("required_columns", "error", ", ".join(absent), len(absent), None))
    if dups:
        findings.append(("duplicate_rows", "warning", None, dups, dups / rows))
    for i, c in enumerate(df.columns):
        n = stats[f"n{i}"]
        if n / rows > missing_threshold:
            findings.append(("missing_rate", "warning", c, n, n / rows))
    bad = stats["__bad_email"] if "email" in df.columns else 0
    if bad:
        findings.append(("email_format", "warning", "email", bad, bad / rows))
    usable = [(i, c) for i, c in enumerate(numeric) if stats[f"s{i}"] not in (None, 0) and stats[f"s{i}"] == stats[f"s{i}"]]
    if usable:
        counts = df.agg(
            *[
                F.count_if(
                    ~F.isnan(F.col(quote(c)).cast("double"))
                    & (F.abs(F.col(quote(c)).cast("double") - F.lit(stats[f"m{i}"])) > F.lit(n_std * stats[f"s{i}"]))
                ).alias(f"o{i}")
                for i, c in usable
            ]
        ).first()
        for i, c in usable:
            if counts[f"o{i}"] > 0:
                findings.append(("outliers", "warning", c, counts[f"o{i}"], counts[f"o{i}"] / rows))
    return findings, rows


def validation_report(df: DataFrame, required=REQUIRED_COLUMNS, missing_threshold: float = 0.5, n_std: float = 3.0) -> DataFrame:
    """One row per finding: check, severity, column_name, count, rate, passed.

    not_empty failing stops the run there; required columns are the other
    error; duplicates, missing rates, email format and outliers warn."""
    findings, _ = validation_findings(df, required, missing_threshold, n_std)
    passed = not any(f[1] == "error" for f in findings)
    schema = FINDINGS_SCHEMA + ", passed boolean"
    return df.sparkSession.createDataFrame([(*f, passed) for f in findings], schema)


def report_passed(report: DataFrame) -> bool:
    return report.where(F.col("severity") == "error").isEmpty()


def report_summary(report: DataFrame) -> dict:
    row = report.agg(
        F.count_if(F.col("severity") == "error").alias("errors"),
        F.count_if(F.col("severity") == "warning").alias("warnings"),
    ).first()
    return {"passed": row["errors"] == 0, "errors": row["errors"], "warnings": row["warnings"]}


def _type_name(dtype: T.DataType) -> str:
    return dtype.simpleString()


def profile_table(df: DataFrame, approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """One row per column: type, rows, non-null count, and for numeric columns
    mean, sample deviation, min, quartiles (exact linear interpolation, or
    approximate ranks when ``approximate``) and max."""
    spark: SparkSession = df.sparkSession
    types = {f.name: f.dataType for f in df.schema.fields}
    numeric = numeric_columns(df, include_metadata=True)
    exprs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(df.columns):
        exprs.append(F.count_if(~is_missing(quote(c), types[c])).alias(f"nn{i}"))
    for i, c in enumerate(numeric):
        x = F.col(quote(c)).cast("double")
        if isinstance(types[c], (T.FloatType, T.DoubleType)):
            x = F.when(~F.isnan(x), x)
        exprs += [
            F.avg(x).alias(f"m{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
        ]
        if approximate:
            exprs.append(F.percentile_approx(x, F.lit([0.25, 0.5, 0.75]), accuracy).alias(f"q{i}"))
        else:
            exprs.append(sketch(x).alias(f"q{i}"))
    row = df.agg(*exprs).first()
    if approximate:
        quartiles = {c: row[f"q{i}"] or [None, None, None] for i, c in enumerate(numeric)}
    else:
        quarters = [0.25, 0.5, 0.75]
        quartiles = exact_quantiles(df, numeric, quarters, {c: [bracket(row[f"q{i}"], q) for q in quarters] for i, c in enumerate(numeric)})
    out = []
    for i, c in enumerate(df.columns):
        base = (c, _type_name(types[c]), row["__rows"], row[f"nn{i}"])
        if c in numeric:
            j = numeric.index(c)
            q = quartiles[c]
            out.append(base + (row[f"m{j}"], row[f"s{j}"], row[f"lo{j}"], q[0], q[1], q[2], row[f"hi{j}"]))
        else:
            out.append(base + (None,) * 7)
    return spark.createDataFrame(
        out,
        "column_name string, data_type string, row_count bigint, non_null_count bigint, mean double, "
        "stddev double, min double, p25 double, p50 double, p75 double, max double",
    )


def data_quality_by_batch(df: DataFrame, batch_col: str = "_batch_id", required=REQUIRED_COLUMNS, email_col: str = "email") -> DataFrame:
    """Per batch: rows, duplicates within the batch (all columns), rows missing a
    required field, malformed emails, and the rejected share.

    Duplicates come from a grouped count over whole rows (partial aggregation);
    the other measures are conditional counts in the same grouping pass."""
    present = [c for c in required if c in df.columns]
    rejected = F.lit(False)
    for c in present:
        rejected = rejected | F.col(quote(c)).isNull()
    email = F.col(quote(email_col)) if email_col in df.columns else F.lit(None).cast("string")
    invalid = email.isNotNull() & ~email.rlike(EMAIL_PATTERN)
    per_row_group = df.groupBy(*[F.col(quote(c)) for c in df.columns]).agg(
        F.count(F.lit(1)).alias("__n"),
    )
    return (
        per_row_group.groupBy(quote(batch_col))
        .agg(
            F.sum("__n").cast("bigint").alias("row_count"),
            F.sum(F.col("__n") - 1).cast("bigint").alias("duplicate_count"),
            F.sum(F.when(rejected, F.col("__n")).otherwise(0)).cast("bigint").alias("rejected_count"),
            F.sum(F.when(invalid, F.col("__n")).otherwise(0)).cast("bigint").alias("invalid_email_count"),
        )
        .withColumn("rejected_rate", (F.col("rejected_count") / F.col("row_count")).cast("double"))
    )


def data_quality_by_file(df: DataFrame, file_col: str = "_source_file", batch_col: str = "_batch_id", required=REQUIRED_COLUMNS) -> DataFrame:
    """Per landed file: its batch, whether it is a re-delivery ('_resend' in the
    name), rows, rows repeating another row of the same file exactly (double
    loads), rows missing a required field, and the mean share of data columns
    holding a value.

    One grouping over whole rows (partial aggregation) feeds a grouping by file."""
    types = {f.name: f.dataType for f in df.schema.fields}
    data_cols = [c for c in df.columns if not c.startswith("_")]
    present = sum((~is_missing(quote(c), types[c])).cast("int") for c in data_cols) if data_cols else F.lit(0)
    rejected = F.lit(False)
    for c in [c for c in required if c in df.columns]:
        rejected = rejected | F.col(quote(c)).isNull()
    per_row = df.groupBy(*[F.col(quote(c)) for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    return (
        per_row.groupBy(quote(file_col))
        .agg(
            F.min(quote(batch_col)).alias(batch_col),
            F.sum("__n").cast("bigint").alias("row_count"),
            F.sum(F.col("__n") - 1).cast("bigint").alias("repeated_count"),
            F.sum(F.when(rejected, F.col("__n")).otherwise(0)).cast("bigint").alias("rejected_count"),
            (F.sum(present * F.col("__n")) / F.sum("__n") / F.lit(max(len(data_cols), 1))).alias("mean_completeness"),
        )
        .withColumn("is_resend", F.col(quote(file_col)).contains("_resend"))
        .select(quote(file_col), batch_col, "is_resend", "row_count", "repeated_count", "rejected_count", "mean_completeness")
    )


def redelivery_report(df: DataFrame, file_col: str = "_source_file", batch_col: str = "_batch_id") -> DataFrame:
    """Per landed file: its batch, rows, and rows whose data columns (names not
    starting with '_') equal a row first landed in an earlier file, files
    ordered by (batch, file). Re-sent files and cross-file repeats show up
    here; repeats inside the first file do not.

    Rows are first counted per (content, file), so a content repeated many
    times in a file is one row; the first file per content is a grouped
    ``min``; the two meet in a null-safe join, which the adaptive planner
    splits if one content spans very many files."""
    data = [c for c in df.columns if not c.startswith("_")]
    landing = F.struct(F.col(quote(batch_col)).alias("b"), F.col(quote(file_col)).alias("f"))
    per_file = df.groupBy(*[F.col(quote(c)) for c in data], landing.alias("__landing")).agg(
        F.count(F.lit(1)).alias("__n")
    )
    first = per_file.groupBy(*[F.col(quote(c)) for c in data]).agg(F.min("__landing").alias("__first"))
    renamed = first.select(*[F.col(quote(c)).alias(f"__d{i}") for i, c in enumerate(data)], "__first")
    condition = [per_file[quote(c)].eqNullSafe(renamed[f"__d{i}"]) for i, c in enumerate(data)]
    joined = per_file.join(renamed, condition)
    later = F.col("__landing") != F.col("__first")
    return joined.groupBy(F.col("__landing.f").alias(file_col)).agg(
        F.min("__landing.b").alias(batch_col),
        F.sum("__n").cast("bigint").alias("row_count"),
        F.sum(F.when(later, F.col("__n")).otherwise(0)).cast("bigint").alias("redelivered_count"),
    )
