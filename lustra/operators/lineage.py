"""Lineage columns: source, system, load time, dense row numbers and row hashes."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lustra import LANDING_ORDER
from lustra.functions.text import quote
from lustra.functions.udfs import row_hash
from lustra.session import materialized

LINEAGE_COLUMNS = ("_source_file", "_source_system", "_ingested_at", "_row_number")


def add_row_hashes(df: DataFrame, name: str = "_row_hash", exclude=LINEAGE_COLUMNS) -> DataFrame:
    """SHA-256 of each row as canonical JSON, leaving out the lineage columns."""
    cols = [c for c in df.columns if c not in set(exclude) and c != name]
    return df.withColumn(name, row_hash(df.schema, cols))


def dense_row_numbers(df: DataFrame, order_by, name: str = "_row_number") -> DataFrame:
    """Number rows 1..N without gaps in ``order_by`` order, without a global window.

    The rows are range-partitioned, sorted and written once to the shared folder,
    each with its partition and its position there. The sizes of the partitions
    then tell how many rows are before each, in a table with one row per partition."""
    position = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    ordered = df.orderBy(*[F.col(quote(c)) for c in order_by]).withColumns({"__pid": F.spark_partition_id(), "__position": position})
    ordered = materialized(ordered)
    until = F.sum("count").over(Window.orderBy("__pid")) - F.col("count")
    offsets = ordered.groupBy("__pid").count().select("__pid", until.alias("__before"))
    placed = ordered.join(F.broadcast(offsets), "__pid")
    columns = [F.col(quote(c)) for c in df.columns if c != name]
    return placed.select(*columns, (F.col("__before") + F.col("__position") + 1).alias(name))


def add_ingestion_metadata(
    df: DataFrame,
    source_system: str = "in_memory",
    as_of: datetime | None = None,
    source_file: str | None = None,
    order_by=None,
) -> DataFrame:
    """Add _source_file (kept when present, else the file read), _source_system, one _ingested_at per
    run, a dense 1-based _row_number in landing order, and _row_hash."""
    as_of = as_of or datetime.now(timezone.utc)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    out = df
    if "_source_file" not in out.columns:
        read_from = F.input_file_name()
        known = F.lit(source_file) if source_file else F.when(read_from != "", read_from).otherwise("in_memory")
        out = out.withColumn("_source_file", known)
    out = out.withColumn("_source_system", F.lit(source_system))
    out = out.withColumn("_ingested_at", F.lit(as_of).cast("timestamp"))
    order = order_by if order_by is not None else [c for c in LANDING_ORDER if c in out.columns]
    if not order:
        order = [c for c in df.columns]
    hashed = [c for c in out.columns if c not in LINEAGE_COLUMNS]
    out = dense_row_numbers(out, order)
    return out.withColumn("_row_hash", row_hash(out.schema, hashed))
