"""Whole jobs on the landed tables: brute-force versions, round trips and laws."""

import hashlib
import json
import math
import re
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lustra.operators.lineage import add_row_hashes
from lustra.plans import catalog
from lustra.session import work_path
from tests.conftest import assert_same_rows, close, data_dir, local_dir, rows_of

SF = "sf0.001"

_ESCAPES = {"b": "\\u0008", "f": "\\u000c", "n": "\\u000a", "r": "\\u000d", "t": "\\u0009"}


def brute_hash(record: dict) -> str:
    """Independent fingerprint: json.dumps, then long-form control escapes and
    plain decimals for doubles."""

    def value(v):
        if v is None or (isinstance(v, float) and math.isnan(v)):
            return "null"
        if isinstance(v, float):
            text = format(v, "f") if "e" in repr(v) else repr(v)
            if "e" in repr(v):
                text = format(__import__("decimal").Decimal(repr(v)), "f")
                if "." not in text:
                    text += ".0"
            return text
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, int):
            return str(v)
        dumped = json.dumps(v, ensure_ascii=False)
        return re.sub(r'\\(["\\/bfnrtu])', lambda m: _ESCAPES.get(m.group(1), m.group(0)), dumped)

    body = ",".join(json.dumps(k, ensure_ascii=False) + ":" + value(record[k]) for k in sorted(record))
    return hashlib.sha256(("{" + body + "}").encode()).hexdigest()


def test_row_hashes_match_brute_force(spark):
    df = catalog.hashed_rows(spark, data_dir(SF))
    for r in df.collect():
        d = r.asDict()
        got = d.pop("_row_hash")
        d.pop("_source_file")
        assert got == brute_hash(d)


def test_row_hash_escapes(spark):
    """Keys and texts with control characters, quotes, backslashes and wide characters."""
    row = {"b": 'x\ny"\\\x00\x1f\t é😀 ', "a": 1.5e-7, 'q"': None, "t": True, "n": -3, "e": ""}
    df = spark.createDataFrame([tuple(row.values())], 'b string, a double, `q"` string, t boolean, n int, e string')
    escaped = 'x\\u000ay\\"\\\\\\u0000\\u001f\\u0009 é😀 '
    text = '{"a":0.00000015,"b":"' + escaped + '","e":"","n":-3,"q\\"":null,"t":true}'
    assert add_row_hashes(df).first()["_row_hash"] == hashlib.sha256(text.encode()).hexdigest()


def test_ingestion_numbers_are_dense_and_ordered(spark):
    df = catalog.ingestion_metadata(spark, data_dir("odd"))
    got = df.select("_batch_id", "_source_file", "_line", "_row_number", "_row_hash").collect()
    numbers = sorted(r._row_number for r in got)
    assert numbers == list(range(1, len(got) + 1))
    ordered = sorted(got, key=lambda r: r._row_number)
    keys = [(r._batch_id, r._source_file, r._line) for r in ordered]
    assert keys == sorted(keys)
    assert {r._source_file for r in got} and df.select("_source_system").distinct().collect()[0][0] == "crm"


def union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for node, keys in rows:
        for k in keys:
            parent[find(("k", k))] = find(("n", node))
    groups = defaultdict(list)
    for node, _ in rows:
        groups[find(("n", node))].append(node)
    first = {}
    for members in groups.values():
        m = min(members)
        for node in members:
            first[node] = m
    return first


def test_identity_clusters_match_union_find(spark):
    folder = data_dir("odd")
    raw = catalog.customers(spark, folder).collect()
    email_ok = re.compile(r"^[\w.+-]+@[\w-]+\.[a-zA-Z]{2,}\Z")
    rows = []
    for r in raw:
        keys = []
        cid = (r.customer_id or "").strip().upper()
        if cid:
            keys.append("i:" + cid)
        em = (r.email or "").strip().lower() if r.email is not None else None
        if em is not None and email_ok.match(em) and not re.search(r"[^\w.+@-]", em.split("@")[0] if "@" in em else em):
            keys.append("e:" + em)
        rows.append(((r._batch_id, r._source_file, r._line), keys))
    first = union_find_clusters(rows)
    got = catalog.identity_clusters(spark, folder).collect()
    by_node = {}
    for r in raw:
        by_node[(r._source_file, r._line)] = first[(r._batch_id, r._source_file, r._line)]
    for g in got:
        f = by_node[(g._source_file, g._line)]
        assert g.cluster_id == f"{f[1]}:{f[2]}"


def upsert_brute_force(spark, folder):
    from lustra.plans.jobs import prepare_customer_rows

    prepared = prepare_customer_rows(catalog.customers(spark, folder)).toPandas()
    prepared = prepared.sort_values(["_batch_id", "_source_file", "_line"])
    return prepared.groupby("customer_id").tail(1)


def test_incremental_merge_equals_stream_upsert_and_brute_force(spark):
    folder = data_dir(SF)
    merged = catalog.incremental_merge(spark, folder)
    streamed = catalog.stream_upsert(spark, folder)
    assert rows_of(merged) == rows_of(streamed.select(*merged.columns))
    want = upsert_brute_force(spark, folder)
    assert merged.count() == len(want)
    got = {r.customer_id: (r._source_file, r._line) for r in merged.collect()}
    for _, w in want.iterrows():
        assert got[w.customer_id] == (w._source_file, w._line)


def test_merge_is_idempotent_and_resumes(spark):
    from lustra.plans.jobs import merge_landing_batches

    folder = data_dir(SF)
    raw = catalog.customers(spark, folder)
    target = work_path(spark, "merge")
    first_half = raw.where(F.col("_batch_id") < 20240101)
    merge_landing_batches(spark, first_half, target, batches_per_step=50)
    resumed = merge_landing_batches(spark, raw, target, batches_per_step=50)
    again = merge_landing_batches(spark, raw, target, batches_per_step=50)
    once = merge_landing_batches(spark, raw, work_path(spark, "merge_once"))
    assert rows_of(resumed) == rows_of(once) == rows_of(again)


def test_a_changed_customer_rewrites_one_bucket(spark):
    from lustra.plans.jobs import merge_landing_batches
    from lustra.plans.versions import PartedTable

    schema = "customer_id string, email string, _batch_id bigint, _source_file string, _line bigint"
    rows = [(f"C{i}", f"c{i}@x.com", 1, "a", i) for i in range(200)]
    target = work_path(spark, "merge")
    merge_landing_batches(spark, spark.createDataFrame(rows, schema), target, buckets=8)
    changed = [("C7", "new@x.com", 2, "b", 1)]
    merged = merge_landing_batches(spark, spark.createDataFrame(rows + changed, schema), target)
    table = PartedTable(spark, target)
    first, second = table.log()
    assert len(first.parts) == 8 and len(second.parts) == 1
    want = {r[0]: r[1] for r in rows + changed}
    assert {r.customer_id: r.email for r in merged.collect()} == want
    assert {r.customer_id: r.email for r in table.read(before=2).collect()} == want | {"C7": "c7@x.com"}


def test_merging_no_rows_gives_an_empty_table(spark):
    from lustra.plans.jobs import merge_landing_batches

    raw = catalog.customers(spark, data_dir(SF))
    merged = merge_landing_batches(spark, raw.limit(0), work_path(spark, "merge"))
    assert merged.columns[0] == "customer_id" and merged.count() == 0


def test_stream_daily_revenue_equals_day_aggregates(spark):
    from lustra.operators.orders import period_aggregates

    folder = data_dir(SF)
    streamed = catalog.stream_daily(spark, folder)
    batch = period_aggregates(catalog.purchases(spark, folder), "day")
    got, want = rows_of(streamed), rows_of(batch.select(*streamed.columns))
    assert len(got) == len(want) and all(close(g, w) for g, w in zip(got, want))


def test_stream_daily_revenue_handles_late_and_moved_orders(spark):
    from datetime import datetime as dt

    from lustra.operators.orders import period_aggregates
    from lustra.streaming import jobs as streams

    schema = "order_id bigint, customer_id string, order_ts timestamp_ntz, loaded_at timestamp_ntz, amount double, status string"
    folder = work_path(spark, "events")
    batches = [
        [(1, "C1", dt(2024, 1, 1, 10), dt(2024, 1, 1, 11), 10.0, "pending"), (2, "C2", dt(2024, 1, 1, 12), dt(2024, 1, 1, 13), 5.0, "completed")],
        [(1, "C1", dt(2024, 1, 1, 10), dt(2024, 2, 1), 12.0, "completed"), (2, "C2", dt(2024, 1, 2, 9), dt(2024, 2, 2), 5.0, "completed")],
        [(3, None, dt(2024, 1, 3, 9), dt(2024, 1, 3, 9), 7.0, "completed"), (3, None, dt(2024, 1, 3, 9), dt(2024, 1, 3, 9), 7.0, "completed")],
        [(1, "C1", dt(2024, 1, 1, 10), dt(2024, 3, 1), 12.0, "cancelled")],
        [(2, "C2", dt(2024, 2, 5, 9), dt(2024, 3, 2), 5.0, "completed"), (None, "C3", dt(2024, 2, 5), dt(2024, 3, 2), 1.0, "completed")],
        [(4, "C4", None, dt(2024, 3, 3), 8.0, "completed"), (3, "C1", dt(2024, 2, 5, 10), dt(2024, 3, 3), 7.0, "completed")],
    ]
    for i, b in enumerate(batches):
        spark.createDataFrame(b, schema).coalesce(1).write.parquet(f"{folder}/part={i}")
    target, checkpoint = work_path(spark, "daily"), work_path(spark, "checkpoint")
    stream = streams.landed_stream(spark, folder, spark.createDataFrame([], schema).schema, files_per_trigger=1)
    streams.stream_daily_revenue(stream, target, checkpoint)
    got = rows_of(streams.daily_revenue_table(spark, target))
    everything = spark.read.parquet(folder).drop("part")
    want = rows_of(period_aggregates(everything, "day").select("period_start", "revenue", "order_count", "customer_count"))
    assert got == want


def test_stream_bronze_and_quarantine_match_batch(spark):
    folder = data_dir(SF)
    assert_same_rows(rows_of(catalog.stream_bronze(spark, folder)), rows_of(catalog.bronze(spark, folder)))
    assert_same_rows(rows_of(catalog.stream_quarantine(spark, folder)), rows_of(catalog.quarantined(spark, folder)))


def test_layered_refresh_equals_gold_and_reruns(spark):
    from lustra.plans import jobs, layers

    folder = data_dir(SF)
    raw = catalog.customers(spark, folder)
    target = work_path(spark, "layers")
    jobs.layered_refresh(spark, raw, target, "silver", signature="t")
    paths = jobs.layered_refresh(spark, raw, target, "gold", signature="t")
    gold = spark.read.parquet(paths["gold"])
    assert rows_of(gold) == rows_of(layers.gold_layer(raw))
    with pytest.raises(ValueError):
        layers.parse_level("platinum")


def test_clean_file_equals_default_run_and_audit(spark):
    folder = data_dir(SF)
    assert rows_of(catalog.clean_customer_file(spark, folder)) == rows_of(catalog.default_clean(spark, folder))
    audit = catalog.audit(spark, folder).first()
    assert audit.rows_in == catalog.customers(spark, folder).count() and audit.cols_in == 27
    assert audit.validation_passed and audit.errors == [] and len(audit.steps) == 14


def test_failed_validation_writes_nothing(spark):
    import os

    from lustra.plans import jobs

    folder = data_dir(SF)
    base = local_dir()
    source = f"{base}/bad.parquet"
    catalog.customers(spark, folder).drop("email").write.parquet(source)
    target = f"{base}/out"
    written, audit = jobs.clean_file(spark, source, output_dir=target)
    assert written is None and os.listdir(target) == ["clean_bad.parquet_audit"]
    row = audit.first()
    assert not row.validation_passed and row.steps == [] and row.rows_out == 0


def test_profile_matches_pandas(spark):
    folder = data_dir(SF)
    prof = {r.column_name: r for r in catalog.profile(spark, folder).collect()}
    pdf = catalog.customers(spark, folder).toPandas()
    for c in ["revenue", "purchase_count", "satisfaction_score", "_line"]:
        s = pd.to_numeric(pdf[c]).dropna()
        p = prof[c]
        assert p.non_null_count == len(s)
        assert close(p.mean, float(s.mean())) and close(p.stddev, float(s.std()))
        assert close(p.p25, float(s.quantile(0.25))) and close(p.p50, float(s.median())) and close(p.p75, float(s.quantile(0.75)))
    approx = {r.column_name: r for r in catalog.approx_profile(spark, folder).collect()}
    s = sorted(pd.to_numeric(pdf["revenue"]).dropna())
    rank = s.index(approx["revenue"].p50)
    assert abs(rank - 0.5 * (len(s) - 1)) <= 0.01 * len(s) + 1


def test_imputation_matches_pandas(spark):
    folder = data_dir("odd")
    pdf = catalog.customers(spark, folder).toPandas()
    cats = catalog.mode_filled(spark, folder).toPandas()
    for c in ["country", "loyalty_tier", "notes"]:
        counts = pdf[c].dropna().value_counts()
        top = sorted(v for v, n in counts.items() if n == counts.max())[0]
        filled = cats[c][pdf[c].isna().values]
        assert (filled == top).all()
    nums = catalog.median_filled(spark, folder).toPandas()
    for c in ["revenue", "purchase_count"]:
        med = pd.to_numeric(pdf[c]).dropna().median()
        assert all(close(v, float(med)) for v in nums[c][pdf[c].isna().values])


def test_approx_threshold_and_distinct_counts(spark):
    folder = data_dir("sf0.01")
    row = catalog.approx_high_value(spark, folder).first()
    revenue = sorted(v for v in catalog.customers(spark, folder).toPandas()["revenue"].dropna())
    rank = revenue.index(row.threshold)
    assert abs(rank - 0.9 * (len(revenue) - 1)) <= 0.01 * len(revenue) + 1
    assert row.high_value_count == sum(v >= row.threshold for v in revenue)
    est = {r.period_start: r.customer_count_est for r in catalog.approx_monthly_customers(spark, folder).collect()}
    exact = {r.period_start: r.customer_count for r in catalog.monthly_aggregates(spark, folder).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_dir(SF)
    one = rows_of(catalog.distinct_rows(spark, folder))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = rows_of(catalog.distinct_rows(spark, folder))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same_rows(one, other)


def test_flattened_profile_columns(spark):
    df = catalog.flattened_profiles(spark, data_dir("sf0.01"))
    assert df.columns[27:] == [
        "profile_address_city", "profile_address_postal_code", "profile_address_city_2",
        "profile_address_postal_code_2", "profile_prefs_newsletter", "profile_prefs_contact_channel",
        "profile_tags", "profile_ssn",
    ]
    raw = catalog.customers(spark, data_dir("sf0.01")).toPandas()
    got = df.toPandas()
    for text, city in zip(raw["profile"], got["profile_address_city"]):
        try:
            doc = json.loads(text.strip()) if text else None
        except ValueError:
            doc = None
        want = doc.get("Address", {}).get("City") if isinstance(doc, dict) and isinstance(doc.get("Address"), dict) else None
        assert city == want


def _land_in_parts(spark, df, parts: int) -> str:
    """Split a table into ``parts`` landed files by landing batch, oldest first."""
    folder = local_dir()
    batches = sorted(r[0] for r in df.select("_batch_id").distinct().collect())
    step = max(1, len(batches) // parts)
    for i in range(0, len(batches), step):
        chunk = batches[i : i + step]
        df.where(F.col("_batch_id").isin(chunk)).coalesce(1).write.parquet(f"{folder}/part={i:05d}")
    return folder


def test_streams_resume_after_stop(spark):
    import os
    import shutil

    from lustra.plans import layers
    from lustra.plans.jobs import merge_landing_batches
    from lustra.plans.versions import PartedTable
    from lustra.streaming import jobs as streams

    raw = catalog.customers(spark, data_dir(SF))
    landed = _land_in_parts(spark, raw, 4)
    names = sorted(os.listdir(landed))
    schema = raw.schema
    inbox = local_dir()
    for name in names[:2]:
        shutil.copytree(f"{landed}/{name}", f"{inbox}/{name}")

    def stream():
        return streams.landed_stream(spark, inbox, schema, files_per_trigger=1)

    bronze, ck_bronze = work_path(spark, "bronze"), work_path(spark, "ck_bronze")
    customers_table, ck_upsert = work_path(spark, "customers"), work_path(spark, "ck_upsert")
    # First run: only the files landed so far, one file per micro-batch.
    streams.stream_bronze_ingest(stream(), bronze, ck_bronze)
    streams.stream_customer_upsert(stream(), customers_table, ck_upsert)
    # More files land; the restarted streams take only the new ones.
    for name in names[2:]:
        shutil.copytree(f"{landed}/{name}", f"{inbox}/{name}")
    streams.stream_bronze_ingest(stream(), bronze, ck_bronze)
    streams.stream_customer_upsert(stream(), customers_table, ck_upsert)

    assert_same_rows(rows_of(spark.read.parquet(bronze).select(*raw.columns)), rows_of(layers.bronze_layer(raw)))
    got = PartedTable(spark, customers_table).read()
    want = merge_landing_batches(spark, raw, work_path(spark, "merge"))
    assert_same_rows(rows_of(got.select(*want.columns)), rows_of(want))


def test_identity_clusters_follow_long_chains(spark):
    from lustra.operators.identity import identity_clusters

    # Made-up rows: C000..C039 form one chain, linked pairwise through
    # shared emails in files g and h; X0..X2 stand alone.
    n = 40
    rows = [(f"X{i}", f"k{i}@chain.example", 1, "f", 100 + i) for i in range(3)] + [
        (f"C{i:03d}", None, 1, "f", n - i) for i in range(n)
    ]
    links = [(f"C{i:03d}", f"m{i}@chain.example", 1, "g", i) for i in range(n - 1)] + [
        (f"C{i + 1:03d}", f"m{i}@chain.example", 1, "h", i) for i in range(n - 1)
    ]
    df = spark.createDataFrame(rows + links, "customer_id string, email string, _batch_id bigint, _source_file string, _line bigint")
    out = identity_clusters(df).collect()
    chain = {r.cluster_id for r in out if r.customer_id.startswith("C")}
    assert chain == {"f:1"}
    assert {r.cluster_id for r in out if r.customer_id.startswith("X")} == {"f:100", "f:101", "f:102"}


@pytest.mark.parametrize("scale", [SF, "odd"])
def test_default_chain_equals_plain_composition(spark, scale):
    """Shared statistics between steps give the same table as each step alone."""
    from datetime import datetime as dt

    from lustra.operators import casts, columns, features, numeric, rows, text

    folder = data_dir(scale)
    df = columns.normalize_column_names(catalog.customers(spark, folder))
    df = columns.drop_high_missing_columns(columns.drop_empty_columns(df), 0.5)
    df = text.normalise_email(text.strip_string_columns(rows.drop_duplicates(df)))
    df = casts.cast_column_types(columns.remove_pii_columns(df))
    df = numeric.impute_missing(numeric.clip_outliers(df, None, 3.0), "median")
    df = features.add_customer_tenure_days(text.normalise_country_code(df), dt(2025, 1, 1))
    df = features.flag_high_value_customers(features.add_age_bucket(df))
    fused = catalog.default_clean(spark, folder)
    assert fused.dtypes == df.dtypes
    assert_same_rows(rows_of(fused), rows_of(df))
    assert_same_rows(rows_of(catalog.gold(spark, folder)), rows_of(
        features.flag_high_value_customers(features.add_age_bucket(features.add_customer_tenure_days(
            text.normalise_country_code(numeric.impute_missing(numeric.clip_outliers(casts.cast_column_types(
                columns.remove_pii_columns(text.normalise_email(rows.drop_duplicates(columns.drop_high_missing_columns(
                    columns.drop_empty_columns(text.strip_string_columns(columns.normalize_column_names(
                        catalog.customers(spark, folder)))), 0.5))))), None, 3.0), "median")), dt(2025, 1, 1))))
    ))


def test_layered_refresh_recovers_from_a_half_written_level(spark):
    from lustra.plans import jobs, layers

    raw = catalog.customers(spark, data_dir(SF))
    target = work_path(spark, "layers")
    jobs.layered_refresh(spark, raw, target, "bronze", signature="t")
    # A stop while writing silver: a partial folder and no manifest.
    spark.createDataFrame([(1,)], "x int").write.parquet(f"{target}/silver")
    paths = jobs.layered_refresh(spark, raw, target, "gold", signature="t")
    assert_same_rows(rows_of(spark.read.parquet(paths["silver"])), rows_of(layers.silver_layer(raw)))
    assert_same_rows(rows_of(spark.read.parquet(paths["gold"])), rows_of(layers.gold_layer(raw)))
    assert_same_rows(rows_of(spark.read.parquet(paths["bronze"])), rows_of(layers.bronze_layer(raw)))
