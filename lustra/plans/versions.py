"""A copy-on-write table in parts, with numbered versions and a commit log.

A version holds only the parts that it changes, each in full, as
``<path>/data/version=<k>/table_part=<name>``. Only after the write succeeds is
a row appended to ``<path>/_log``, which names the parts and counts their rows.
The table is the newest logged version of every part. So a stop in the middle
of a write is invisible: the half written version isn't logged, and is written
again by the next run. Nothing is ever deleted."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

LOG_SCHEMA = "version bigint, note string, schema string, parts map<string,bigint>"
PART = "table_part"


class PartedTable:
    """``read`` and ``commit`` take versions, so that a repeated commit starts from
    what was there before it and gives the same table again."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def log(self, before: int | None = None) -> list:
        """Rows of the log, oldest version first; one for each commit."""
        try:
            rows = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/_log").collect()
        except AnalysisException:
            return []
        return sorted((r for r in rows if before is None or r["version"] < before), key=lambda r: r["version"])

    def read(self, parts: Iterable[str] | None = None, before: int | None = None) -> DataFrame | None:
        """The table as it was before version ``before`` (default: now), or some of
        its ``parts``; other parts aren't touched. None if nothing was committed."""
        log = self.log(before)
        if not log:
            return None
        newest = {part: (r["version"], rows) for r in log for part, rows in r["parts"].items()}
        wanted = newest.keys() if parts is None else newest.keys() & set(parts)
        paths = [f"{self.path}/data/version={newest[p][0]}/{PART}={p}" for p in sorted(wanted) if newest[p][1]]
        schema = T.StructType.fromJson(json.loads(log[-1]["schema"]))
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def commit(self, version: int, rows: DataFrame, part: Column, touched: Iterable[str], note: str = "") -> None:
        """Replace the ``touched`` parts by ``rows``; ``part`` names a row's part. A
        touched part without rows becomes empty."""
        target = f"{self.path}/data/version={version}"
        rows.withColumn(PART, part).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(PART).parquet(target)
        written = self.spark.read.schema(f"{PART} string").parquet(target).groupBy(PART).count().collect()
        counts = dict.fromkeys(touched, 0) | {r[PART]: r["count"] for r in written}
        entry = self.spark.createDataFrame([(version, note, rows.schema.json(), counts)], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}/_log")


def names_in(rows: DataFrame, part: Column) -> list[str]:
    """The distinct parts that ``rows`` fall into, as many as the table has at most."""
    return [r[0] for r in rows.select(part).distinct().collect()]


def bucket(key: Column, buckets: int) -> Column:
    """Names the part of a key in a table of ``buckets`` parts."""
    return F.concat(F.lit(f"{buckets}-"), F.pmod(F.xxhash64(key), F.lit(buckets)).cast("string"))


def bucket_count(table: PartedTable, wanted: int) -> int:
    """In how many buckets a table lies: what it was made with, else ``wanted``."""
    return next((int(name.split("-")[0]) for r in table.log() for name in r["parts"]), wanted)
