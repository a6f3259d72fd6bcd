"""Whole-table jobs: validate-then-clean, file to file, custom steps,
layered refresh and incremental upserts of landing batches."""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lustra import LANDING_ORDER
from lustra.functions.text import norm_customer_id, quote, row_digest
from lustra.operators import casts, text
from lustra.operators.quality import validation_findings
from lustra.plans.layers import bronze_layer, gold_steps, parse_level, silver_steps
from lustra.plans.steps import (
    AS_OF,
    AUDIT_SCHEMA,
    RunResult,
    cleaning_steps,
    enrichment_steps,
    run_steps,
)
from lustra.plans.versions import PartedTable, bucket, bucket_count, names_in
from lustra.session import materialized
from lustra.sources.files import read_csv_as, read_file, write_file


def clean_table(
    df: DataFrame,
    skip_validation: bool = False,
    cleaning=None,
    enrichment=None,
    as_of: datetime = AS_OF,
    measure: bool = True,
):
    """Validate the raw table, then clean and enrich it.

    Returns (table or None, RunResult, validation report or None). A
    validation error stops the run before any step, a failing step stops it
    there: no table is returned, and the result tells what happened.
    ``cleaning`` and ``enrichment`` replace the default step lists with
    caller-supplied (name, function) pairs.
    With ``measure`` the output shape is counted for the audit (one more pass)."""
    result = RunResult()
    result.cols_in = len(df.columns)
    report = None
    raw_nulls: dict = {}
    if not skip_validation:
        findings, result.rows_in = validation_findings(df, null_counts=raw_nulls)
        report = findings
        errors = [f for f in findings if f[1] == "error"]
        result.validation_passed = not errors
        if errors:
            result.errors += [f"{f[0]}: {f[2] if f[2] is not None else f[3]}" for f in errors]
            return None, result, report
    elif measure:
        result.rows_in = df.count()
    shared: dict = {}
    steps = list(cleaning_steps(as_of, raw_nulls, shared) if cleaning is None else cleaning)
    steps += list(enrichment_steps(as_of, shared) if enrichment is None else enrichment)
    out = run_steps(df, steps, result)
    if out is None:
        return None, result, report
    result.cols_out = len(out.columns)
    if measure:
        result.rows_out = out.count()
    return out, result, report


def default_clean_table(df: DataFrame, skip_validation: bool = False, as_of: datetime = AS_OF) -> DataFrame:
    """The default cleaning and enrichment of a raw customer table; an empty
    table (same schema as a successful run would not be known) when
    validation fails."""
    out, result, _ = clean_table(df, skip_validation=skip_validation, as_of=as_of, measure=False)
    if not result.validation_passed:
        return df.sparkSession.createDataFrame([], "_validation_failed boolean")
    result.require_success()
    return out


def audit_frame(spark: SparkSession, result: RunResult) -> DataFrame:
    return spark.createDataFrame([result.as_row()], AUDIT_SCHEMA)


def run_audit(df: DataFrame, skip_validation: bool = False, as_of: datetime = AS_OF) -> DataFrame:
    _, result, _ = clean_table(df, skip_validation=skip_validation, as_of=as_of)
    return audit_frame(df.sparkSession, result)


def clean_file(
    spark: SparkSession,
    input_path: str,
    output_path: str | None = None,
    output_dir: str | None = None,
    skip_validation: bool = False,
    as_of: datetime = AS_OF,
):
    """Read a landed file (reader chosen by suffix), clean it, write the result.

    The default target is ``clean_<input name>`` in ``output_dir``; Parquet
    unless the target ends in .csv. Every run adds its audit row to the table
    ``<target>_audit``; nothing else is written after a failed validation or step.
    Rows are counted while they are written, so the result is computed once.
    Returns (written table read back or None, audit row)."""
    if output_path is None:
        if output_dir is None:
            raise ValueError("give output_path or output_dir")
        output_path = os.path.join(output_dir, "clean_" + os.path.basename(input_path.rstrip("/")))
    raw = read_file(spark, input_path)
    out, result, _ = clean_table(raw, skip_validation=skip_validation, as_of=as_of, measure=False)
    if skip_validation:
        result.rows_in = raw.count()
    if out is not None:
        written = Observation()
        write_file(out.observe(written, F.count(F.lit(1)).alias("rows")), output_path)
        result.rows_out = written.get["rows"]
    audit_frame(spark, result).write.mode("append").parquet(output_path.rstrip("/") + "_audit")
    if out is None:
        return None, audit_frame(spark, result)
    if output_path.rstrip("/").lower().endswith(".csv"):
        written = read_csv_as(spark, output_path, out.schema)
    else:
        written = spark.read.parquet(output_path)
    return written, audit_frame(spark, result)


# --- layered refresh ---------------------------------------------------------

MANIFEST_SCHEMA = "run long, level string, signature string, path string"


def input_signature(source: DataFrame) -> str:
    """Changes when the input does: names, sizes and times of the files it is read
    from, or its content where it isn't a plain scan of files."""
    try:
        parts = source.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        parts.isEmpty()
    except AnalysisException:
        parts = source
    row = F.xxhash64(*[F.col(quote(c)) for c in parts.columns])
    return str(tuple(parts.agg(F.count("*"), F.bit_xor(row), F.sum(row % (1 << 31))).first()))


def _last_runs(spark: SparkSession, target: str) -> dict[str, tuple]:
    """{level: (run, signature, path)} of the newest complete table of each level."""
    try:
        rows = spark.read.parquet(f"{target}/_manifest").collect()
    except AnalysisException:
        return {}
    return {r["level"]: (r["run"], r["signature"], r["path"]) for r in sorted(rows, key=lambda r: r["run"])}


def layered_refresh(
    spark: SparkSession, source: DataFrame, target: str, level: str = "gold", signature: str | None = None, as_of: datetime = AS_OF
) -> dict[str, str]:
    """Write one table per layer up to ``level`` under ``target``; returns their paths.

    Each layer is built from the previous layer's written table, in a folder of
    its own, and entered in a manifest once it is complete. So a stopped run
    leaves the tables before it as they were, and the next one goes on where it
    stopped. A layer is built again only when the input changed, as told by ``signature``
    (by default from the input's files)."""
    level = parse_level(level)
    wanted = ["bronze", "silver", "gold"][: ["bronze", "silver", "gold"].index(level) + 1]
    signature = input_signature(source) if signature is None else signature
    sig = hashlib.sha256(f"{signature}|{as_of.isoformat()}".encode()).hexdigest()
    builders = {
        "bronze": lambda prev: bronze_layer(source),
        "silver": lambda prev: silver_steps(prev),
        "gold": lambda prev: gold_steps(prev, as_of),
    }
    paths, previous, last = {}, None, _last_runs(spark, target)
    run = max((r for r, _, _ in last.values()), default=0)
    for name in wanted:
        _, known, path = last.get(name, (0, None, None))
        if known != sig:
            run, path = run + 1, f"{target}/{name}/{uuid.uuid4().hex}"
            builders[name](previous).write.parquet(path)
            spark.createDataFrame([(run, name, sig, path)], MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{target}/_manifest")
        paths[name] = path
        previous = spark.read.parquet(path)
    return paths


# --- incremental upserts --------------------------------------------------------

UPSERT_COLUMNS = (
    "customer_id", "email", "signup_date", "country", "age", "revenue", "is_active",
    "market_segment", "loyalty_tier", "_batch_id", "_source_file", "_line",
)


def prepare_customer_rows(rows: DataFrame) -> DataFrame:
    """Clean landed rows for the customer table: bronze layer, email, country,
    declared casts; key stripped and upper-cased; rows without a key skipped."""
    df = bronze_layer(rows)
    df = text.normalise_email(df)
    df = text.normalise_country_code(df)
    df = casts.cast_column_types(df)
    df = df.withColumn("customer_id", norm_customer_id("customer_id")).where(F.col("customer_id").isNotNull())
    return df.select(*[quote(c) for c in UPSERT_COLUMNS if c in df.columns])


def latest_per_customer(df: DataFrame, order=LANDING_ORDER) -> DataFrame:
    """The last row per customer_id in landing order (grouped max over a struct)."""
    cols = [c for c in df.columns if c != "customer_id"]
    rank = F.struct(*[F.col(c) for c in order])
    best = df.groupBy("customer_id").agg(F.max_by(F.struct(*[F.col(quote(c)) for c in cols]), rank).alias("r"))
    return best.select("customer_id", *[F.col("r").getField(c).alias(c) for c in cols])


#: Parts of a customer table. A part should have some hundred megabytes at most.
BUCKETS = 32


def upsert_customers(table: PartedTable, rows: DataFrame, version: int, note: str, buckets: int = BUCKETS) -> None:
    """Merge cleaned rows (one per customer) into the table as it was before
    ``version``, and commit the result as ``version``.

    Customers lie in buckets by a hash of their id, and only the buckets that
    ``rows`` fall into are read and written. Re-running a version gives the same
    table, so a repeated or resumed merge is harmless."""
    rows = materialized(rows)
    part = bucket(F.col("customer_id"), bucket_count(table, buckets))
    touched = names_in(rows, part)
    base = table.read(touched, before=version)
    if base is not None:
        rows = latest_per_customer(base.unionByName(rows))
    table.commit(version, rows.repartition(max(1, len(touched)), part), part, touched, note)


def merge_landing_batches(
    spark: SparkSession,
    landed: DataFrame,
    target: str,
    batch_col: str = "_batch_id",
    batches_per_step: int = 128,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Upsert landing batches, in increasing ``batch_col`` order, into a customer
    table keyed by customer_id (newest record in landing order wins).

    Batches are merged ``batches_per_step`` at a time; each step is one commit,
    whose note has a digest of each batch. A restart merges what isn't
    committed yet, and a batch that has grown or was replaced since is merged
    again, which changes nothing for the rows that were there. A new table is laid
    out in ``buckets`` parts; an old one keeps those it has."""
    table = PartedTable(spark, target)
    merged: dict[str, str] = {}
    log = table.log()
    for entry in log:
        merged |= json.loads(entry["note"])
    digests = landed.select(F.col(quote(batch_col)).alias("batch"), row_digest(landed.schema).alias("row")).groupBy("batch")
    digests = digests.agg(F.count("*"), F.bit_xor("row.high"), F.sum(F.col("row.low") % (1 << 31))).orderBy("batch").collect()
    pending = [(batch, str(digest)) for batch, *digest in digests if merged.get(str(batch)) != str(digest)]
    version = log[-1]["version"] + 1 if log else 1
    for start in range(0, len(pending), batches_per_step):
        batches = dict(pending[start : start + batches_per_step])
        rows = prepare_customer_rows(landed.where(F.col(batch_col).isin(list(batches))))
        upsert_customers(table, latest_per_customer(rows), version, json.dumps(batches), buckets)
        version += 1
    merged_table = table.read()
    return prepare_customer_rows(landed.limit(0)) if merged_table is None else merged_table
