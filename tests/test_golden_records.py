"""One record per person, over a few made-up rows."""

from datetime import datetime

from pyspark.sql import functions as F

from lustra.operators import identity
from lustra.plans import catalog
from tests.conftest import data_dir

COLUMNS = (
    "customer_id string, email string, signup_date string, country string, age string, revenue double, is_active string, "
    "first_name string, last_name string, phone_number string, annual_spend string, market_segment string, loyalty_tier string, "
    "purchase_count long, referral_count long, satisfaction_score double, _batch_id long, _source_file string, _line long"
)


def test_each_field_comes_from_the_newest_row_that_fills_it(spark):
    nan = float("nan")
    rows = [
        ("c1", "A@x.example", "2024-01-02", "Germany", "30", 5.0, "yes", "Ann", "Old", None, "1k", "smb", None, 1, 1, 4.0, 1, "f", 2),
        # Newer, but with an unreadable age, a missing country and a score out of range.
        ("C1 ", None, "TBD", " N/A ", "abc", nan, None, None, "New", "n/a", None, None, "gold", None, 2, 99.0, 2, "f", 3),
        ("C1 ", None, "TBD", " N/A ", "abc", nan, None, None, "New", "n/a", None, None, "gold", None, 2, 99.0, 2, "f", 3),
        # Linked with the others by its email alone.
        (None, "a@x.example", None, None, "31.0", None, "no", None, None, None, None, None, None, None, None, nan, 3, "g", 2),
        (None, None, None, None, None, None, None, None, None, None, None, None, None, None, None, None, 3, "g", 3),
    ]
    maps = spark.createDataFrame([("country", "germany", "DE")], "column_name string, raw_value string, canonical_value string")
    ranges = spark.createDataFrame([("satisfaction_score", 1.0, 10.0)], "column_name string, min_value double, max_value double")
    found = {r.cluster_id: tuple(r)[1:] for r in identity.golden_records(spark.createDataFrame(rows, COLUMNS), maps, ranges).collect()}
    assert found == {
        "f:2": (3, "C1", "a@x.example", datetime(2024, 1, 2), "DE", 31, 5.0, False, "Ann", "New", None, 1000.0, "smb", "gold", 1, 2, 4.0),
        "g:3": (1, *[None] * 16),
    }


def test_every_landed_line_is_behind_one_record(spark):
    for scale in ("sf0.001", "odd"):
        folder = data_dir(scale)
        lines = catalog.customers(spark, folder).select("_source_file", "_line").distinct().count()
        got = catalog.golden_customers(spark, folder).agg(F.sum("record_count"), F.count("*"), F.count_distinct("cluster_id")).first()
        assert got[0] == lines and got[1] == got[2]
