"""Anonymous extracts and erasure, over small tables made up for the tests and the landed ones."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from lustra.functions.text import is_valid_email, norm_customer_id, strip
from lustra.operators import privacy
from lustra.plans import catalog
from tests.conftest import assert_same_rows, data_dir, rows_of


def plain_generalisation(rows, least):
    """The rule in plain Python: (country, age band, year) of each row, rare ones made coarser in turn."""
    rows = list(rows)
    for place in (2, 1, 0):
        counts = Counter(rows)
        rows = [r if counts[r] >= least else (*r[:place], None, *r[place + 1 :]) for r in rows]
    counts = Counter(rows)
    return Counter(r for r in rows if counts[r] >= least)


def test_rare_traits_are_lost_in_turn(spark):
    rows = [("DE", "18-24", 2020)] * 3 + [("DE", "18-24", 2021)] * 2 + [("DE", "25-34", 2021)] + [("FR", None, None)] * 2
    rows += [("FR", "65+", 2020)] + [("IT", "65+", 2020)] + [(None, None, None)] * 1
    df = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "country string, age_bucket string, signup_year int, n long")
    out = privacy.shared_traits(df, privacy.TRAITS, 3)
    got = {r.n: (r.country, r.age_bucket, r.signup_year) for r in out.collect()}
    assert got == {
        **{i: ("DE", "18-24", 2020) for i in range(3)},
        # Two of 2021 don't make three with others of their age, nor with all that lost their age.
        **{i: ("DE", None, None) for i in (3, 4, 5)},
        **{i: ("FR", None, None) for i in (6, 7, 8)},
    }
    assert Counter(got.values()) == plain_generalisation(rows, 3)
    assert privacy.shared_traits(df.limit(0), privacy.TRAITS, 3).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_released_persons_share_their_traits(spark, scale):
    persons = catalog.golden_customers(spark, data_dir(scale))
    out = catalog.anonymous_customers(spark, data_dir(scale))
    assert out.columns == [*privacy.TRAITS, *privacy.MEASURES]
    bands = privacy.add_age_bucket(persons).select("country", "age_bucket", F.year("signup_date")).collect()
    assert Counter(tuple(r)[:3] for r in out.collect()) == plain_generalisation(map(tuple, bands), 5)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_erased_persons_leave_no_trace(spark, scale):
    folder = data_dir(scale)
    customers, purchases = catalog.customers(spark, folder), catalog.purchases(spark, folder)
    rules = catalog.table(spark, folder, "value_maps"), catalog.table(spark, folder, "range_rules")
    remaining, orders = privacy.erase_inactive(customers, purchases, *rules)
    assert remaining.schema.names == customers.columns and orders.columns == purchases.columns
    gone = customers.exceptAll(remaining)
    inactive = catalog.golden_customers(spark, folder).where("not is_active")
    assert gone.select("_source_file", "_line").distinct().count() == inactive.agg(F.sum("record_count")).first()[0] > 0
    email = F.lower(strip("email"))
    for key in (norm_customer_id("customer_id"), F.when(is_valid_email(email), email)):
        shared = remaining.select(key.alias("k")).where("k is not null").intersect(gone.select(key.alias("k")))
        assert shared.isEmpty()
    ids = {r[0] for r in gone.select(norm_customer_id("customer_id")).distinct().collect()} - {None}
    want = [[None if c == "customer_id" and key in ids else r[c] for c in purchases.columns]
            for r in purchases.withColumn("_key", norm_customer_id("customer_id")).collect() for key in [r["_key"]]]
    assert Counter(map(repr, map(list, orders.collect()))) == Counter(map(repr, want))
    again, same_orders = privacy.erase_inactive(remaining, orders, *rules)
    assert_same_rows(rows_of(again), rows_of(remaining))
    assert same_orders.where("customer_id is null").count() == orders.where("customer_id is null").count()
