"""Jobs over a few made-up rows, with results worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from lustra.plans import catalog, jobs
from tests.conftest import local_dir

CUSTOMERS = (
    "customer_id string, email string, country string, age string, revenue double, phone_number string, profile string, notes string, "
    "_batch_id long, _source_file string, _line long"
)
#: Columns that validation asks for, beside those above.
ALSO = {"signup_date": "2024-01-02", "is_active": "true"}


@pytest.fixture(scope="module")
def folder(spark):
    path = local_dir()
    rows = [
        ("C1", "A@x.example", " us", "30", 10.0, "1", ' {"a": 1}', "see {b}", 1, "f", 2),
        ("C2", "b@x.example ", "US", "34.0", 20.0, "2", None, "N/A", 1, "f", 3),
        ("C3", None, "us", "17", None, "3", "[]", None, 1, "f", 4),
        ("C4", "n/a", "GB", "forty", 40.0, None, None, None, 1, "f", 5),
        ("C5", "e@x.example", "GB", " 64", 100.0, "5", None, None, 1, "f", 6),
        # The first row again, with other white space around its values.
        ("C1 ", "A@x.example", "us ", "30", 10.0, "1", '{"a": 1}', "see {b}", 2, "g", 2),
    ]
    spark.createDataFrame(rows, CUSTOMERS).coalesce(1).write.parquet(f"{path}/customer_records.parquet")
    aliases = [("phone_number", "notes_1"), ("notes_1", "lost"), ("email", "mail"), ("absent", "x")]
    spark.createDataFrame(aliases, "source_name string, canonical_name string").write.parquet(f"{path}/column_aliases.parquet")
    return path


def test_high_value_customers_by_country_and_age(spark, folder):
    """The missing revenue becomes 30 and the unreadable age 32; the threshold is 76."""
    got = {tuple(r) for r in catalog.high_value_by_country_age(spark, folder).collect()}
    assert got == {("US", "25-34", 2, 0), ("US", "<18", 1, 0), ("GB", "25-34", 1, 0), ("GB", "50-64", 1, 1)}


def test_json_columns_are_those_with_an_object(spark, folder):
    assert [r.column_name for r in catalog.json_columns(spark, folder).collect()] == ["profile"]


def test_aliases_apply_at_once(spark, folder):
    got = catalog.canonical_names(spark, folder)
    assert got.columns == ["customer_id", "mail", "country", "age", "revenue", "notes_1", "profile", "notes", "_batch_id", "_source_file", "_line"]
    assert [r.notes_1 for r in got.orderBy("_batch_id", "_line").collect()] == ["1", "2", "3", None, "5", "1"]


def test_own_steps_run_in_their_order(spark, folder):
    with pytest.raises(RuntimeError, match="signup_date"):
        catalog.custom_steps(spark, folder)
    whole = local_dir()
    table = spark.read.parquet(f"{folder}/customer_records.parquet").withColumns({k: F.lit(v) for k, v in ALSO.items()})
    table.write.parquet(f"{whole}/customer_records.parquet")
    got = {r.customer_id: (r.email, r.country, r.notes, r._batch_id) for r in catalog.custom_steps(spark, whole).collect()}
    assert got == {
        "C1": ("a@x.example", "US", "see {b}", 1),
        "C2": ("b@x.example", "US", None, 1),
        "C3": (None, "US", None, 1),
        "C4": (None, "GB", None, 1),
        "C5": ("e@x.example", "GB", None, 1),
    }


def test_a_replaced_batch_is_merged_again(spark):
    """It has as many rows as the one before, but a newer email."""
    columns = "customer_id string, email string, signup_date string, country string, age string, revenue double, is_active string, _batch_id long, _source_file string, _line long"
    row = lambda email, line: ("C1", email, "2024-01-02", "US", "30", 1.0, "yes", 1, "f", line)
    target = local_dir() + "/customers"
    for email, line in (("old@x.example", 2), ("new@x.example", 3)):
        merged = jobs.merge_landing_batches(spark, spark.createDataFrame([row(email, line)], columns), target)
        assert [r.email for r in merged.collect()] == [email]
