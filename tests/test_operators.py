"""Operator semantics on small tables built here, odd rows included."""

import calendar
import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lustra.operators import casts, columns, features, numeric, quality, rows, text
from lustra.operators.quality import report_passed, validation_report


def col(df, name):
    return [r[name] for r in df.collect()]


def test_snake_case_names(spark):
    df = spark.createDataFrame([(1, 2, 3, 4, 5, 6, 7)], ["First Name", "customer id", "sign-up-date", "email", "Price ($)", "a - b", "a.b"])
    assert columns.normalize_column_names(df).columns == [
        "first_name", "customer_id", "sign_up_date", "email", "price_", "a_b", "ab"
    ]


def test_repeated_names_get_unique_suffixes():
    assert columns.unique_names(["a", "a", "a_2", "a"]) == ["a", "a_3", "a_2", "a_4"]
    assert columns.unique_names(["a", "a", "a_2"]) == ["a", "a_3", "a_2"]


def test_sparse_columns(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, None), (4, 1.0)], "keep bigint, drop_me double")
    assert columns.drop_high_missing_columns(df, 0.5).columns == ["keep"]
    half = spark.createDataFrame([(1.0,), (None,), (3.0,), (float("nan"),)], "col double")
    assert columns.drop_high_missing_columns(half, 0.5).columns == ["col"]
    empty = spark.createDataFrame([(1, None), (2, None)], "a bigint, e string")
    assert columns.drop_empty_columns(empty).columns == ["a"]


def test_pii_columns_by_name(spark):
    df = spark.createDataFrame([(1, "x", "y", "z")], "id bigint, SSN string, email string, password string")
    assert columns.remove_pii_columns(df).columns == ["id", "email"]


def test_keep_first_duplicate_in_landing_order(spark):
    df = spark.createDataFrame(
        [(1, "second", 2, "f", 1), (1, "first", 1, "f", 1), (1, "first", 3, "f", 9), (2, None, 1, "f", 2), (2, None, 1, "f", 3)],
        "id bigint, val string, _batch_id bigint, _source_file string, _line bigint",
    )
    out = sorted(rows.drop_duplicates(df).collect(), key=lambda r: (r.id, r.val or ""))
    assert [(r.id, r.val, r._batch_id, r._line) for r in out] == [(1, "first", 1, 1), (1, "second", 2, 1), (2, None, 1, 2)]
    by_id = rows.drop_duplicates(df, subset=["id"])
    assert sorted((r.id, r.val) for r in by_id.collect() if r.id == 1) == [(1, "first")]


def test_fuzzy_duplicates_keep_most_complete(spark):
    df = spark.createDataFrame(
        [
            (None, "x", 1, "f", 1),
            ("  ", "y", 1, "f", 2),
            ("A  B", None, 1, "f", 3),
            ("a b", "filled", 1, "f", 4),
        ],
        "customer_id string, other string, _batch_id bigint, _source_file string, _line bigint",
    )
    out = rows.resolve_fuzzy_duplicates(df, key_groups=[["customer_id"]])
    assert sorted(r._line for r in out.collect()) == [1, 2, 4]


def test_quarantine_reasons(spark):
    df = spark.createDataFrame(
        [("C1", None, "2024-01-01", None), ("C2", "a@b.co", "2024-01-01", "US"), ("", "", "", "")],
        "customer_id string, email string, signup_date string, country string",
    )
    valid, rejected = rows.validate_and_quarantine_rows(df)
    assert valid.count() == 2
    assert col(rejected, "_quarantine_reason") == ["missing email; missing country"]


def test_text_repairs(spark):
    df = spark.createDataFrame([("\uff21", "\ufb01", "e\u0301", "a\rb\tc\nd\x00")], "a string, b string, c string, d string")
    out = text.clean_control_characters(text.normalize_unicode_text(df)).first()
    assert (out.a, out.b, out.c, out.d) == ("A", "fi", "\u00e9", "a b\tc\nd ")


def test_strip_is_unicode_aware(spark):
    df = spark.createDataFrame([("  Alice\u3000\n",), ("   ",), (None,), ("\x00x\x00",)], "name string")
    assert col(text.strip_string_columns(df), "name") == ["Alice", "", None, "\x00x\x00"]


def test_null_tokens(spark):
    df = spark.createDataFrame([(" NaN ",), ("N/A",), ("",), ("-",), ("unknown",), ("n.a.",)], "v string")
    assert col(text.standardize_null_values(df), "v") == [None, None, None, "-", "unknown", "n.a."]


def test_phone_numbers(spark):
    values = ["(555) 010-1234", "+44 20 7946 0000", "15550101234", "555-0101", "x", "8785550157.0", None]
    df = spark.createDataFrame([(v,) for v in values], "phone_number string")
    assert col(text.normalize_phone_numbers(df), "phone_number") == [
        "+15550101234", "+442079460000", "+15550101234", "5550101", None, "+87855501570", None
    ]


def test_currency_values(spark):
    values = ["$1,234.50", "(1.5k)", "2M", "-", "1.2.3", "100 RUB", "1.234,56", "1e3", "EUR 300", "", "n/a", None]
    df = spark.createDataFrame([(v,) for v in values], "annual_spend string")
    assert col(text.normalize_currency_values(df), "annual_spend") == [
        1234.5, -1500.0, 2000000.0, None, None, 100.0, 1.23456, 13.0, 300.0, None, None, None
    ]


def test_categorical_map(spark):
    df = spark.createDataFrame([(" Retail ",), ("SMB",), ("n/a",), ("other",), (None,)], "market_segment string")
    maps = spark.createDataFrame(
        [("market_segment", "retail", "Retail"), ("market_segment", "Retail", "Retail"), ("market_segment", "smb", "Small"),
         ("market_segment", "smb", "Big"), ("market_segment", "n/a", None)],
        "column_name string, raw_value string, canonical_value string",
    )
    assert col(text.standardize_categorical_values(df, maps), "market_segment") == ["Retail", "Big", "n/a", "other", None]


def test_declared_casts(spark):
    df = spark.createDataFrame([("25",), ("25.0",), ("abc",), (" 34",)], "age string")
    out = casts.cast_column_types(df)
    assert dict(out.dtypes)["age"] == "bigint"
    assert col(out, "age") == [25, 25, None, 34]
    frac = spark.createDataFrame([("25",), ("28.5",)], "age string")
    out = casts.cast_column_types(frac)
    assert dict(out.dtypes)["age"] == "double" and col(out, "age") == [25.0, 28.5]


def test_dates_and_booleans(spark):
    df = spark.createDataFrame(
        [("05/01/2023", "Yes"), ("31/01/2023", "0"), ("2023-02-30", "1.0"), ("TBD", "maybe"), ("20230105", " t ")],
        "signup_date string, is_active string",
    )
    out = casts.parse_booleans(casts.parse_dates(df)).collect()
    assert [r.signup_date for r in out] == [datetime(2023, 1, 5), datetime(2023, 1, 31), None, None, datetime(2023, 1, 5)]
    assert [r.is_active for r in out] == [True, False, None, None, True]


def test_instants(spark):
    df = spark.createDataFrame(
        [("2024-06-01 12:30:00+02:00",), ("2024-06-01T10:30:00Z",), ("2024-06-01 10:30:00",), ("never",), ("06/01/2024 12:30",)],
        "last_login string",
    )
    out = casts.normalize_dates_and_timezones(df).select(F.unix_seconds("last_login").alias("s"))
    expected = calendar.timegm((2024, 6, 1, 10, 30, 0))
    assert col(out, "s") == [expected, expected, expected, None, None]


def test_flatten_json(spark):
    df = spark.createDataFrame([('{"A": {"b c": 1}}',), ("{bad",), ("[1]",), (None,), ('  {"A": {"b c": 2}, "T": ["x"]}',)], "p string")
    out = casts.parse_nested_json_columns(df, ["p"])
    assert out.columns == ["p", "p_a_b_c", "p_t"]
    assert col(out, "p_a_b_c") == [1, None, None, None, 2]
    assert col(out, "p_t") == [None, None, None, None, ["x"]]


def test_flatten_json_collisions_and_mixed_types(spark):
    df = spark.createDataFrame([('{"Address": {"Zip": 12}}',), ('{"address": {"zip": "007"}}',), ('{"Address": {"Zip": "x1"}}',)], "p string")
    out = casts.parse_nested_json_columns(df, ["p"])
    assert out.columns == ["p", "p_address_zip", "p_address_zip_2"]
    assert col(out, "p_address_zip") == ["12", None, '"x1"']
    assert col(out, "p_address_zip_2") == [None, "007", None]


def test_ranges(spark):
    df = spark.createDataFrame([("-1", 5.0), ("0", float("nan")), ("120", 11.0), ("121", None), ("abc", 1.0)], "age string, s double")
    out = numeric.validate_numeric_ranges(df, {"age": (0, 120), "s": (1.0, 10.0)})
    assert col(out, "age") == [None, "0", "120", None, "abc"]
    got = col(out, "s")
    assert got[0] == 5.0 and math.isnan(got[1]) and got[2:] == [None, None, 1.0]


def test_clip_outliers(spark):
    df = spark.createDataFrame([(10,)] * 98 + [(1000,), (-1000,), (None,)], "val bigint")
    out = col(numeric.clip_outliers(df), "val")
    assert max(v for v in out if v is not None) < 1000 and min(v for v in out if v is not None) > -1000
    assert out[-1] is None
    same = spark.createDataFrame([(5,)] * 4, "val bigint")
    assert numeric.clip_outliers(same).dtypes == [("val", "bigint")]
    small = spark.createDataFrame([(i,) for i in range(1, 6)], "val bigint")
    assert col(numeric.clip_outliers(small), "val") == [1, 2, 3, 4, 5]


def test_imputation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (None,), (4.0,)], "val double")
    assert col(numeric.impute_numeric(df), "val") == [1.0, 2.0, 2.0, 4.0]
    df = spark.createDataFrame([(0.0,), (10.0,), (None,)], "val double")
    assert col(numeric.impute_numeric(df, "mean"), "val") == [0.0, 10.0, 5.0]
    ints = spark.createDataFrame([(2,), (3,), (None,)], "val bigint")
    out = numeric.impute_numeric(ints)
    assert out.dtypes == [("val", "double")] and col(out, "val") == [2.0, 3.0, 2.5]
    cats = spark.createDataFrame([("b",), ("a",), (None,)], "cat string")
    assert col(numeric.impute_categorical(cats), "cat") == ["b", "a", "a"]
    nothing = spark.createDataFrame([(None,), (None,)], "cat string")
    assert col(numeric.impute_categorical(nothing), "cat") == ["unknown", "unknown"]
    with pytest.raises(ValueError):
        numeric.impute_numeric(df, "magic")


def test_missingness_flags(spark):
    df = spark.createDataFrame([(1, None, float("nan")), (2, "x", 1.0)], "a bigint, b string, c double")
    out = numeric.add_missingness_flags(df)
    assert out.columns == ["a", "b", "c", "b_was_missing", "c_was_missing"]
    assert col(out, "c_was_missing") == [True, False]


def test_enrichment(spark):
    df = spark.createDataFrame(
        [("2025-01-01T02:00:00", -1.0), ("2024-12-31", 0.0), ("2020-01-01", 18.0), (None, 65.0), ("2020-01-01", 120.0)],
        "signup_date string, age double",
    )
    out = features.add_age_bucket(features.add_customer_tenure_days(df, datetime(2025, 1, 1)))
    assert col(out, "tenure_days")[:2] == [-1, 1]
    assert col(out, "tenure_days")[3] is None
    assert col(out, "age_bucket") == [None, "<18", "18-24", "65+", None]
    rev = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "revenue double")
    assert col(features.flag_high_value_customers(rev), "is_high_value") == [False, False, False, True, False]


BASE = [("C001", "a@example.com", "2023-01-01", "US", 25, 100.0),
        ("C002", "b@example.com", "2023-06-15", "UK", 34, 250.0),
        ("C003", "c@example.com", "2024-03-10", "DE", 45, 75.0)]
SCHEMA = "customer_id string, email string, signup_date string, country string, age bigint, revenue double"


def findings(report):
    return {(r.check, r.column_name) for r in report.collect()}


def test_validation_report(spark):
    good = spark.createDataFrame(BASE, SCHEMA)
    assert report_passed(validation_report(good))
    dup = spark.createDataFrame(BASE + BASE[:1], SCHEMA)
    rep = validation_report(dup)
    assert report_passed(rep) and ("duplicate_rows", None) in findings(rep)
    bad_email = spark.createDataFrame([("C001", "not-an-email", *BASE[0][2:])] + BASE[1:], SCHEMA)
    assert ("email_format", "email") in findings(validation_report(bad_email))
    missing = spark.createDataFrame(BASE, SCHEMA).drop("email", "country")
    rep = validation_report(missing)
    assert not report_passed(rep) and ("required_columns", "country, email") in findings(rep)
    empty = spark.createDataFrame([], "x string")
    assert not report_passed(validation_report(empty))
    many = spark.createDataFrame(
        [("C100", "x@example.com", "2023-01-01", "US", 30, 999999.0)] + [(f"C{i}", "y@example.com", "2023-01-01", "US", 30, 100.0) for i in range(20)],
        SCHEMA,
    )
    assert ("outliers", "revenue") in findings(validation_report(many))


def test_quantiles_are_exact_with_ties_and_without(spark):
    import numpy as np

    from lustra.operators import stats

    rng = np.random.default_rng(7)
    values = [float(v) for v in rng.lognormal(3, 2, 5001)] + [None, float("nan"), 5.0, 5.0]
    df = spark.createDataFrame([(v, i, i % 3, None) for i, v in enumerate(values)], "x double, y bigint, ties int, none double").repartition(6)
    qs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = stats.exact_quantiles(df, df.columns, qs)
    clean = np.array([v for v in values if v is not None and v == v])
    assert np.allclose(got["x"], np.quantile(clean, qs), rtol=0, atol=1e-12)
    assert np.allclose(got["y"], np.quantile(np.arange(len(values)), qs))
    assert got["ties"] == list(np.quantile(np.arange(len(values)) % 3, qs))
    assert got["none"] == [None] * len(qs)


def test_flatten_json_takes_only_whole_strict_objects(spark):
    texts = ["{'a': 1}", '{"a": 1} x', '{"a": 1}{"a": 2}', '{"a": 1}, {"a": 2}', '{"a": 3}', "{}", '{"a": 4', None]
    out = casts.parse_nested_json_columns(spark.createDataFrame([(t,) for t in texts], "p string"), ["p"])
    assert out.columns == ["p", "p_a"]
    assert col(out, "p_a") == [None] * 4 + [3] + [None] * 3


def test_flatten_json_null_scalar_and_object_at_one_path(spark):
    texts = ['{"a": null}', '{"a": {"b": 1.5}}', '{"a": 7}', '{" K.x y": true}', '{"a": {"b": null}}']
    out = casts.parse_nested_json_columns(spark.createDataFrame([(t,) for t in texts], "p string"), ["p"])
    assert sorted(out.columns) == ["p", "p__k_x_y", "p_a", "p_a_b"]
    assert col(out, "p_a") == [None, None, 7, None, None]
    assert col(out, "p_a_b") == [None, 1.5, None, None, None]
    assert col(out, "p__k_x_y") == [None, None, None, True, None]


def test_whole_numbers_and_money_keep_their_value(spark):
    from lustra.functions.parse import parse_currency

    df = spark.createDataFrame([("9007199254740993",), (" 12 ",), ("3.0",)], "n string")
    assert col(casts.cast_column_types(df, {"n": "integer"}), "n") == [9007199254740993, 12, 3]
    cases = {
        "$1,234.50": 1234.5, "(1.5k)": -1500.0, "250k)": 250.0, "(250": 250.0, "1.2M": 1.2e6, "EUR 300": 300.0, "100 RUB": 100.0,
        "1.234,56": 1.23456, "1e3": 13.0, "-": None, "": None, "n/a": None, " -5 ": -5.0, "2B": 2e9, "5 km": 5.0,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    assert col(df.select(parse_currency("t").alias("v")), "v") == list(cases.values())


def test_a_failing_step_ends_the_run_and_is_named(spark):
    from lustra.plans import jobs

    def broken(df):
        raise ValueError("no luck")

    df = spark.createDataFrame([(1, "a")], "x int, y string")
    late = []
    steps = [("first", lambda d: d), ("broken", broken), ("later", lambda d: late.append(1) or d)]
    out, result, _ = jobs.clean_table(df, skip_validation=True, cleaning=steps, enrichment=[])
    assert out is None and late == []
    assert (result.steps, result.failed_step, result.errors, result.rows_out) == (["first"], "broken", ["broken: no luck"], 0)
    with pytest.raises(RuntimeError, match="no luck"):
        result.require_success()


def test_refresh_notices_new_input_and_keeps_old_tables(spark):
    from lustra.plans import jobs
    from lustra.session import work_path

    base, target = work_path(spark, "landed"), work_path(spark, "layers")
    spark.createDataFrame([("C1", " a ")], "Id string, Name string").write.parquet(base)
    first = jobs.layered_refresh(spark, spark.read.parquet(base), target, "bronze")
    assert jobs.layered_refresh(spark, spark.read.parquet(base), target, "bronze") == first
    spark.createDataFrame([("C2", "b")], "Id string, Name string").write.mode("append").parquet(base)
    second = jobs.layered_refresh(spark, spark.read.parquet(base), target, "bronze")
    assert spark.read.parquet(first["bronze"]).count() == 1
    assert spark.read.parquet(second["bronze"]).count() == 2


def test_a_batch_that_lands_in_two_parts_is_merged_whole(spark):
    from lustra.plans import jobs
    from lustra.session import work_path

    schema = "customer_id string, email string, _batch_id bigint, _source_file string, _line bigint"
    rows = [("C1", "old@x.com", 1, "a", 2), ("C2", "b@x.com", 2, "b", 2), ("C1", "new@x.com", 2, "b", 3)]
    target = work_path(spark, "merged")
    jobs.merge_landing_batches(spark, spark.createDataFrame(rows[:2], schema), target)
    late = jobs.merge_landing_batches(spark, spark.createDataFrame(rows, schema), target)
    whole = jobs.merge_landing_batches(spark, spark.createDataFrame(rows, schema), work_path(spark, "whole"))
    assert sorted(late.collect()) == sorted(whole.collect())
    assert {r.customer_id: r.email for r in late.collect()} == {"C1": "new@x.com", "C2": "b@x.com"}


def test_source_file_is_the_file_read(spark):
    from lustra.operators import lineage
    from lustra.session import work_path

    path = work_path(spark, "some")
    spark.range(3).write.parquet(path)
    out = lineage.add_ingestion_metadata(spark.read.parquet(path), order_by=["id"])
    assert all(path.split("/")[-2] in r._source_file for r in out.collect())
    assert [r._row_number for r in out.orderBy("id").collect()] == [1, 2, 3]


def test_quantiles_where_digits_hardly_help(spark, monkeypatch):
    """Infinite and very large values, many ties, and brackets that miss."""
    import numpy as np

    from lustra.operators import stats

    monkeypatch.setattr(stats, "DIGITS", 60)
    wide = [float(f"{sign}1e{power}") for power in range(-300, 309, 19) for sign in ("", "-")] + [math.inf, math.inf, -math.inf, 0.0, -0.0]
    values = wide + [7.0] * 60
    df = spark.createDataFrame([(v,) for v in values], "x double")
    qs = [0.0, 0.13, 0.5, 0.8, 0.97, 1.0]
    ranks = [round(q * (len(values) - 1)) / (len(values) - 1) for q in qs]
    want = [sorted(values)[round(q * (len(values) - 1))] for q in ranks]
    assert stats.exact_quantiles(df, ["x"], ranks)["x"] == want
    for near in ((0.0, 0.0), (-5.0, -4.0), (1e300, math.inf), (-math.inf, math.inf)):
        assert stats.exact_quantiles(df, ["x"], ranks, {"x": [near] * len(qs)})["x"] == want
    finite = df.where("abs(x) < 1e10")
    assert np.allclose(stats.exact_quantiles(finite, ["x"], qs)["x"], np.quantile([v for v in values if abs(v) < 1e10], qs), rtol=1e-12, atol=0)


def test_rows_repeat_when_grouping_says_so(spark):
    """Digests tell apart what a plain distinct does, whatever is null or nested."""
    nan = float("nan")
    rows = [("a", None, 0.0, [1, None]), (None, "a", 0.0, [None, 1]), ("a", None, -0.0, [1, None]), ("a", None, nan, None), ("a", None, nan, None), (None, None, None, []), (None, None, None, None)]
    df = spark.createDataFrame(rows, "x string, y string, z double, list array<int>")
    assert quality.duplicate_row_count(df) == (7, 7 - df.distinct().count()) == (7, 2)
    assert quality.duplicate_row_count(df.limit(0)) == (0, 0)


def test_rows_without_a_key_all_stay(spark):
    """In every key group, also where they are equal in all columns."""
    data = [(None, None, 1)] * 3 + [(" ", "", 1), (None, "e", 2), (None, "E ", None), ("k", None, 3), ("K", None, 3), ("k", "x", 4)]
    df = spark.createDataFrame(data, "customer_id string, email string, n int").repartition(3)
    got = [tuple(r) for r in rows.resolve_fuzzy_duplicates(df).collect()]
    assert sorted(got, key=str) == sorted([(None, None, 1)] * 3 + [(" ", "", 1), (None, "e", 2), ("k", "x", 4)], key=str)


def test_plan_grows_by_one_grouping_per_key_group(spark):
    df = spark.createDataFrame([("a", "b", "c")], "x string, y string, z string")
    plans = [rows.resolve_fuzzy_duplicates(df, groups)._jdf.queryExecution().analyzed().toString() for groups in (["x"], ["x", "y"], ["x", "y", "z"])]
    assert [plan.count("Aggregate") for plan in plans] == [1, 2, 3]


def test_only_texts_beyond_ascii_go_to_python_for_their_normal_form(spark, monkeypatch):
    from lustra.operators import text as steps

    sent = []
    monkeypatch.setattr(steps, "nfkc", lambda x: sent.append(x) or x)
    df = spark.createDataFrame([("abc",), ("Ｌi",), (None,)], "a string")
    steps.normalize_unicode_text(df)
    assert [r[0] for r in df.select(sent[0]).collect()] == [None, "Ｌi", None]
