"""Laws the jobs promise, checked on the landed tables."""

from pyspark.sql import functions as F

from lustra.operators import casts, columns, rows, text
from lustra.operators.lineage import add_row_hashes
from lustra.plans import catalog
from tests.conftest import assert_same_rows, data_dir, rows_of

SCALE = "odd"


def raw(spark):
    return catalog.customers(spark, data_dir(SCALE))


def test_idempotent_steps(spark):
    df = raw(spark)
    for step in (text.strip_string_columns, text.normalize_unicode_text, columns.normalize_column_names):
        once = step(df)
        assert_same_rows(rows_of(step(once)), rows_of(once))
        assert step(once).columns == once.columns


def test_quarantine_partitions_the_input(spark):
    df = raw(spark)
    valid, rejected = rows.validate_and_quarantine_rows(df)
    together = valid.withColumn("_quarantine_reason", F.lit(None).cast("string")).unionByName(rejected)
    assert_same_rows(rows_of(together.drop("_quarantine_reason")), rows_of(df))
    assert rejected.where(F.col("_quarantine_reason").isNull()).isEmpty()


def test_deduplication_laws(spark):
    df = raw(spark)
    subset = [c for c in df.columns if not c.startswith("_")]
    out = rows.drop_duplicates(df)
    assert out.count() == out.select(*subset).distinct().count()
    assert df.select(*subset).subtract(out.select(*subset)).isEmpty()
    resolved = rows.resolve_fuzzy_duplicates(df)
    for key in ("customer_id", "email"):
        norm = F.lower(F.trim(F.regexp_replace(F.coalesce(F.col(key), F.lit("")), r"\s+", " ")))
        keyed = resolved.select(norm.alias("k")).where("k != ''")
        assert keyed.count() == keyed.distinct().count()


def test_equal_rows_have_equal_hashes(spark):
    hashed = add_row_hashes(raw(spark))
    cols = [c for c in hashed.columns if c not in ("_source_file", "_row_hash")]
    per_content = hashed.groupBy(*cols).agg(F.count_distinct("_row_hash").alias("n"))
    assert per_content.where("n > 1").isEmpty()


def test_case_and_spaces_do_not_matter(spark):
    df = raw(spark).select("email", "is_active", "_source_file", "_line")
    shouted = df.select(
        F.concat(F.lit("  "), F.upper("email"), F.lit(" ")).alias("email"),
        F.concat(F.lit(" "), F.upper("is_active")).alias("is_active"),
        "_source_file",
        "_line",
    )
    a = casts.parse_booleans(text.normalise_email(df))
    b = casts.parse_booleans(text.normalise_email(shouted))
    assert_same_rows(rows_of(a), rows_of(b))


def test_landing_order_survivor(spark):
    df = raw(spark)
    out = rows.drop_duplicates(df)
    subset = [c for c in df.columns if not c.startswith("_")]
    first = df.groupBy(*subset).agg(F.min(F.struct("_batch_id", "_source_file", "_line")).alias("f"))
    got = out.select(*subset, F.struct("_batch_id", "_source_file", "_line").alias("f"))
    assert_same_rows(rows_of(got), rows_of(first.select(*subset, "f")))
