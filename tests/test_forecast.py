"""The order forecast, over made-up orders and the landed ones."""

from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from lustra.operators.forecast import order_forecast
from lustra.plans import catalog
from tests.conftest import data_dir

AT = datetime(2024, 10, 1)


def test_steady_customers_go_on(spark):
    orders = []
    for month in range(21):
        day = datetime(2023 + month // 12, month % 12 + 1, 5)
        orders += [("c1 ", day, day, "completed")] * 2 + [("C2", day, day, "completed"), ("C2", day, day, "Cancelled")]
    orders += [("C3", datetime(2024, 11, 5), datetime(2024, 11, 5), None), (None, AT, AT, None), ("C2", None, AT, None)]
    # Placed before the forecast but loaded after it.
    orders += [("C3", datetime(2024, 9, 5), datetime(2024, 10, 2), None)]
    purchases = spark.createDataFrame([(i, *o, 1.0) for i, o in enumerate(orders)], "order_id long, customer_id string, order_ts timestamp_ntz, loaded_at timestamp_ntz, status string, amount double")
    customers = spark.createDataFrame([("C1", 20230101), ("C2", 20230101), ("C3", 20230101), ("C4", 20241105), (None, 1)], "customer_id string, _batch_id long")
    got = {r.customer_id: (round(r.predicted_orders, 9), r.actual_orders) for r in order_forecast(customers, purchases, AT).collect()}
    assert got == {"C1": (6.0, 0), "C2": (3.0, 0), "C3": (0.0, 1), "C4": (0.0, 0)}
    nothing = order_forecast(customers, purchases.limit(0), AT).collect()
    assert {(r.predicted_orders, r.actual_orders) for r in nothing} == {(0.0, 0)}


def test_forecast_beats_the_mean_and_does_not_look_ahead(spark):
    folder = data_dir("sf0.01")
    customers, purchases = catalog.customers(spark, folder), catalog.purchases(spark, folder)
    found = order_forecast(customers, purchases, AT).toPandas()
    actual = np.sqrt(found.actual_orders)
    error = ((np.sqrt(found.predicted_orders) - actual) ** 2).mean()
    assert error < 0.3 * ((np.sqrt(found.actual_orders.mean()) - actual) ** 2).mean()
    changed = purchases.where((F.col("loaded_at") < F.lit(AT)) | (F.col("order_id") % 2 == 0)).withColumn(
        "customer_id", F.when(F.col("loaded_at") < F.lit(AT), F.col("customer_id")).otherwise(F.lit("C000000042")))
    early = order_forecast(customers.where("_batch_id < 20241001"), changed, AT).toPandas()
    both = early.merge(found, on="customer_id")
    assert len(both) == len(early) and (both.predicted_orders_x == both.predicted_orders_y).all()
