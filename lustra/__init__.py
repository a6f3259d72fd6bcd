"""lustra: composable PySpark steps that turn raw, messy tables into validated,
analytics-ready ones.

Every step is a plain ``DataFrame -> DataFrame`` function (or returns a small
findings table) built from Spark SQL expressions, so Catalyst can fuse, prune
and push down across a whole chain of steps.
"""

__version__ = "0.1.0"

LANDING_ORDER = ("_batch_id", "_source_file", "_line")
"""Columns that give the order in which rows landed, when a table has them."""
