"""The Spark jobs against independent DuckDB statements of their results, on
the landed tables at two scales."""

import duckdb
import pytest

from lustra.plans import catalog
from lustra.plans import reference_sql as sql
from tests.conftest import close, data_dir, rows_of, sorted_rows

TABLES = ("customer_records", "purchases", "value_maps", "column_aliases", "range_rules")

CASES = {
    "duplicate_rows": (catalog.duplicate_rows, sql.DUPLICATE_ROWS),
    "missing_rate": (catalog.missing_rate, sql.MISSING_RATE),
    "email_format": (catalog.email_format, sql.EMAIL_FORMAT),
    "not_empty": (catalog.not_empty, sql.NOT_EMPTY),
    "lifetime_value": (catalog.lifetime_value, sql.LIFETIME_VALUE),
    "period_aggregates": (catalog.monthly_aggregates, sql.PERIOD_AGGREGATES),
    "rfm_scores": (catalog.rfm, sql.RFM_SCORES),
    "customer_segments": (catalog.segments, sql.CUSTOMER_SEGMENTS),
    "orphan_purchases": (catalog.orphans, sql.ORPHAN_PURCHASES),
    "cohort_features": (catalog.cohorts, sql.COHORT_FEATURES),
    "cohort_activity": (catalog.cohort_activity, sql.COHORT_ACTIVITY),
    "quarantine_summary": (catalog.quarantine_summary, sql.QUARANTINE_SUMMARY),
    "quality_by_batch": (catalog.quality_by_batch, sql.QUALITY_BY_BATCH),
    "quality_scores": (catalog.quality_scores, sql.QUALITY_SCORES),
    "dimension_keys": (catalog.dimension_keys, sql.DIMENSION_KEYS),
    "quarantine_rows": (catalog.quarantined, sql.QUARANTINE_ROWS),
    "normalise_email": (catalog.emails, sql.NORMALISE_EMAIL),
    "normalise_country": (catalog.countries, sql.NORMALISE_COUNTRY),
    "parse_boolean": (catalog.active_flags, sql.PARSE_BOOLEAN),
    "phone_numbers": (catalog.phones, sql.PHONE_NUMBERS),
    "tenure_days": (catalog.tenure, sql.TENURE_DAYS),
    "flag_high_value": (catalog.high_value, sql.FLAG_HIGH_VALUE),
    "null_out_of_range": (catalog.in_range, sql.NULL_OUT_OF_RANGE),
    "drop_duplicate_rows": (catalog.distinct_rows, sql.DROP_DUPLICATE_ROWS),
    "segment_monthly_revenue": (catalog.segment_revenue, sql.SEGMENT_MONTHLY_REVENUE),
    "outliers": (catalog.outliers, sql.OUTLIERS),
    "quality_by_file": (catalog.quality_by_file, sql.QUALITY_BY_FILE),
    "late_arrivals": (catalog.late_arrivals, sql.LATE_ARRIVALS),
    "redeliveries": (catalog.redeliveries, sql.REDELIVERY_REPORT),
    "change_history": (catalog.customer_history, sql.CHANGE_HISTORY),
    "order_facts": (catalog.order_facts, sql.ORDER_FACTS),
    "monthly_drift": (catalog.monthly_drift, sql.MONTHLY_DRIFT),
    "personal_values": (catalog.personal_values, sql.PERSONAL_VALUES),
}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    job, statement = CASES[name]
    got = rows_of(job(spark, folder))
    want = sorted_rows(duck(folder).execute(statement).fetchall())
    assert len(got) == len(want)
    mismatched = [(g, w) for g, w in zip(got, want) if not close(g, w)]
    assert not mismatched, mismatched[:3]
