"""The extended layers and the order table over a few made-up rows, with results worked out by hand."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from lustra.operators import rows as row_steps
from lustra.operators import text as text_steps
from lustra.plans import catalog
from tests.conftest import local_dir

CUSTOMERS = (
    "customer_id string, email string, signup_date string, country string, age string, revenue double, `Last Name` string, "
    "phone_number string, annual_spend string, loyalty_tier string, profile string, ssn string, _batch_id long, _source_file string, _line long"
)
PURCHASES = "order_id long, customer_id string, order_ts timestamp, loaded_at timestamp, amount double, currency string, quantity long, channel string, status string, coupon_code string"


@pytest.fixture(scope="module")
def folder(spark):
    path = local_dir()
    rows = [
        ("C1", " A@x.example", "2024-01-02", "US", "30", 10.0, "Ｌi\x00", "(324) 555-0179", "$1,234.50", "gld", '{"City": "Bonn"}', "000-11-2222", 1, "f", 2),
        ("C2", "b@x.example", "02/03/2024", "de", "400", None, "N/A", None, "2k", "Gold", '{"City": "Rom"}', "000-11-2223", 1, "f", 3),
        # The same person, less complete, so it goes.
        ("C2 ", "b2@x.example", "2024-03-02", None, None, 30.0, None, None, None, None, None, None, 1, "f", 4),
        # No email, so it is set aside.
        ("C3", "n/a", "2024-01-05", "US", "50", 99.0, "Ono", "555-0101", "(250.00)", None, '{"City": "Ulm"}', None, 1, "f", 5),
        ("C4", "d@x.example", "2024-01-06", "US", "40", 40.0, "Roy", "(324) 555-0180", None, "silver", None, "000-11-2224", 2, "g", 2),
    ]
    orders = [
        (1, " C1", "2024-02-01", "2024-02-01", 20.0, "USD", 1, "web", "completed", None),
        (1, " C1", "2024-02-01", "2024-02-01", 20.0, "USD", 1, "web", "completed", None),
        (2, "C4", "2024-03-05", "2024-03-05", None, None, 3, None, "completed", None),
        (3, None, "2024-03-06", "2024-03-07", 40.0, "EUR", None, "web ", "pending", "X"),
        (4, "C1", None, "2024-03-08", 30.0, "USD", 5, "app", None, None),
    ]
    day = lambda text: text and datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    small = {
        "customer_records": (rows, CUSTOMERS),
        "purchases": ([(a, b, day(c), day(d), *rest) for a, b, c, d, *rest in orders], PURCHASES),
        "column_aliases": ([("phone_number", "phone"), ("annual_spend", "spend_text")], "source_name string, canonical_name string"),
        "value_maps": ([("loyalty_tier", "gld", "gold")], "column_name string, raw_value string, canonical_value string"),
        "range_rules": ([("age", 0.0, 120.0)], "column_name string, min_value double, max_value double"),
    }
    for name, (table, schema) in small.items():
        spark.createDataFrame(table, schema).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return path


def cells(table, key, *columns):
    return {r[key]: tuple(r[c] for c in columns) for r in table.collect()}


def test_bronze_repairs_text_and_adds_lineage(spark, folder):
    got = catalog.extended_bronze(spark, folder)
    assert got.columns[:10] == ["customer_id", "email", "signup_date", "country", "age", "revenue", "last_name", "phone", "spend_text", "loyalty_tier"]
    assert cells(got, "_row_number", "customer_id", "email", "last_name", "_source_system") == {
        1: ("C1", "A@x.example", "Li", "crm"),
        2: ("C2", "b@x.example", None, "crm"),
        3: ("C2", "b2@x.example", None, "crm"),
        4: ("C3", None, "Ono", "crm"),
        5: ("C4", "d@x.example", "Roy", "crm"),
    }
    assert {r._ingested_at for r in got.collect()} == {datetime(2025, 1, 1)} and len({r._row_hash for r in got.collect()}) == 5


def test_silver_resolves_checks_and_fills(spark, folder):
    """Kept are C1, C2 and C4. C2's age is out of range, its revenue missing; C4 has no spend and no profile."""
    got = catalog.extended_silver(spark, folder)
    assert not {"ssn", "profile", "profile_ssn"} & set(got.columns)
    assert cells(got, "customer_id", "email", "signup_date", "country", "age", "revenue", "spend_text", "loyalty_tier", "profile_city") == {
        "C1": ("a@x.example", datetime(2024, 1, 2), "US", 30.0, 10.0, 1234.5, "gold", "Bonn"),
        "C2": ("b@x.example", datetime(2024, 3, 2), "de", 35.0, 25.0, 2000.0, "Gold", "Rom"),
        "C4": ("d@x.example", datetime(2024, 1, 6), "US", 40.0, 40.0, 1617.25, "silver", "Bonn"),
    }
    flags = ("age_was_missing", "revenue_was_missing", "spend_text_was_missing", "profile_city_was_missing")
    assert cells(got, "customer_id", *flags) == {"C1": (False,) * 4, "C2": (True, True, False, False), "C4": (False, False, True, True)}


def test_gold_adds_features_and_orders(spark, folder):
    got = catalog.extended_gold(spark, folder)
    names = ("country", "tenure_days", "age_bucket", "is_high_value", "order_count", "total_spend")
    assert cells(got, "customer_id", *names) == {
        "C1": ("US", 365, "25-34", False, 2, 50.0),
        "C2": ("DE", 305, "35-49", False, 0, 0.0),
        "C4": ("US", 361, "35-49", True, 1, 0.0),
    }


def test_default_steps_on_orders(spark, folder):
    """One repeat goes; the median amount is 30 and quantity 3, the commonest currency USD and channel web."""
    got = catalog.clean_purchases(spark, folder)
    assert got.columns == ["order_id", "customer_id", "order_ts", "loaded_at", "amount", "currency", "quantity", "channel", "status"]
    assert cells(got, "order_id", "customer_id", "amount", "currency", "quantity", "channel", "status") == {
        1: ("C1", 20.0, "USD", 1.0, "web", "completed"),
        2: ("C4", 30.0, "USD", 3.0, "web", "completed"),
        3: (None, 40.0, "EUR", 3.0, "web", "pending"),
        4: ("C1", 30.0, "USD", 5.0, "app", "completed"),
    }
    assert got.count() == 4


@pytest.mark.parametrize("steps, name", [(text_steps, "standardize_categorical_values"), (row_steps, "resolve_fuzzy_duplicates")])
def test_what_comes_before_a_step_with_statistics_runs_once(spark, folder, monkeypatch, steps, name):
    seen, plain = spark.sparkContext.accumulator(0), getattr(steps, name)

    def counted(df, *more):
        @F.udf("string")
        def passed(value):
            seen.add(1)
            return value

        return plain(df.withColumn("email", passed.asNondeterministic()("email")), *more)

    monkeypatch.setattr(steps, name, counted)
    assert catalog.extended_silver(spark, folder).count() == 3
    assert seen.value == 5
