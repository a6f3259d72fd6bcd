"""Named jobs over a folder of landed tables.

Each function takes a SparkSession and the folder holding the tables
(``customer_records``, ``purchases``, ``value_maps``, ``column_aliases``,
``range_rules`` as Parquet) and returns the job's result as a DataFrame.
Jobs that write tables write them under the session's shared checkpoint
folder and return what they wrote, read back."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.functions.parse import parse_date
from lustra.operators import casts, columns, drift, features, forecast, history, identity, lineage, numeric, orders, personal_data, privacy, quality, rows, text
from lustra.plans import jobs, layers
from lustra.plans.steps import AS_OF, cast_with_statistics, checkpointed, cleaning_steps, filled_bracket
from lustra.plans.versions import PartedTable
from lustra.session import materialized, work_path
from lustra.sources import files
from lustra.streaming import jobs as streams

AS_OF_UTC = datetime(2025, 1, 1, tzinfo=timezone.utc)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def customers(spark, folder):
    return table(spark, folder, "customer_records")


def purchases(spark, folder):
    return table(spark, folder, "purchases")


# --- checks and profiles -------------------------------------------------------

def duplicate_rows(spark, folder):
    """Rows, rows repeating an earlier one (all columns), and their percentage."""
    return quality.check_duplicate_rows(customers(spark, folder))


def missing_rate(spark, folder):
    """Columns whose null share (NaN counted) is above one half."""
    return quality.check_missing_rate(customers(spark, folder), 0.5)


def email_format(spark, folder):
    """Count of malformed emails as landed, and the first three in landing order."""
    return quality.check_email_format(customers(spark, folder))


def outliers(spark, folder):
    """Numeric columns with values beyond three sample deviations, with mean and deviation."""
    return quality.check_outliers(customers(spark, folder), 3.0)


def not_empty(spark, folder):
    """Shape of the customer and order tables, and whether each is non-empty."""
    found = []
    for name in ("customer_records", "purchases"):
        r = quality.check_not_empty(table(spark, folder, name))
        found.append((name, r["row_count"], r["column_count"], r["passed"]))
    return spark.createDataFrame(found, "table_name string, row_count bigint, column_count bigint, passed boolean")


def profile(spark, folder):
    """Per column: type, rows, non-null count; moments, extremes and exact quartiles of numbers."""
    return quality.profile_table(customers(spark, folder))


def approx_profile(spark, folder):
    """The profile with sketch-based quartiles."""
    return quality.profile_table(customers(spark, folder), approximate=True)


def report(spark, folder):
    """Validation findings: blocking errors and warnings, with the overall verdict."""
    return quality.validation_report(customers(spark, folder))


def quality_scores(spark, folder):
    """Per landed row, the share of data columns holding a value."""
    return features.data_quality_scores(customers(spark, folder))


def quality_by_batch(spark, folder):
    """Per landing batch: rows, duplicates, incomplete rows, malformed emails."""
    return quality.data_quality_by_batch(customers(spark, folder))


def quality_by_file(spark, folder):
    """Per landed file: batch, re-delivery flag, rows, repeats, incomplete rows, completeness."""
    return quality.data_quality_by_file(customers(spark, folder))


def monthly_drift(spark, folder):
    """Per landing month and column: how far values moved since the month before."""
    return drift.monthly_drift(customers(spark, folder))


def personal_values(spark, folder):
    """Per text column: cells holding personal identifiers, and whether removal by name drops them."""
    return personal_data.scan(customers(spark, folder))


# --- column steps ------------------------------------------------------------

def redeliveries(spark, folder):
    """Per landed file: rows repeating content first delivered in an earlier file."""
    return quality.redelivery_report(customers(spark, folder))


def snake_case_names(spark, folder):
    """Customer rows with snake-case column names."""
    return columns.normalize_column_names(customers(spark, folder))


def canonical_names(spark, folder):
    """Customer rows with columns renamed by the alias table."""
    aliases = table(spark, folder, "column_aliases")
    return columns.apply_column_aliases(columns.normalize_column_names(customers(spark, folder)), aliases)


def without_empty_columns(spark, folder):
    """Customer rows without columns that hold no value."""
    return columns.drop_empty_columns(customers(spark, folder))


def without_sparse_columns(spark, folder):
    """Customer rows without columns more than half empty."""
    return columns.drop_high_missing_columns(customers(spark, folder), 0.5)


def without_pii(spark, folder):
    """Customer rows without personal-identifier columns."""
    return columns.remove_pii_columns(customers(spark, folder))


def json_columns(spark, folder):
    """Names of text columns holding JSON objects."""
    found = casts.detect_json_columns(customers(spark, folder))
    return spark.createDataFrame([(c,) for c in found], "column_name string")


# --- text and type steps -------------------------------------------------------

def stripped(spark, folder):
    """Customer rows with white space stripped from every text value."""
    return text.strip_string_columns(customers(spark, folder))


def nfkc_text(spark, folder):
    """Customer rows with every text value in Unicode NFKC form."""
    return text.normalize_unicode_text(customers(spark, folder))


def without_control_characters(spark, folder):
    """Customer rows with control characters replaced by spaces."""
    return text.clean_control_characters(customers(spark, folder))


def null_tokens(spark, folder):
    """Customer rows with text spelling a missing value turned into null."""
    return text.standardize_null_values(customers(spark, folder))


def emails(spark, folder):
    """Customer rows with lower-cased, stripped emails."""
    return text.normalise_email(customers(spark, folder))


def countries(spark, folder):
    """Customer rows with upper-cased, stripped country codes."""
    return text.normalise_country_code(customers(spark, folder))


def mapped_labels(spark, folder):
    """Customer rows with categorical labels replaced from the label-map table."""
    maps = table(spark, folder, "value_maps")
    return text.standardize_categorical_values(columns.normalize_column_names(customers(spark, folder)), maps)


def phones(spark, folder):
    """Customer rows with phone numbers in one digits-only form."""
    return text.normalize_phone_numbers(customers(spark, folder), ["phone_number"])


def money(spark, folder):
    """Customer rows with typed money parsed to numbers."""
    return text.normalize_currency_values(customers(spark, folder), ["annual_spend"])


def declared_types(spark, folder):
    """Customer rows with the declared columns cast to their types."""
    return casts.cast_column_types(customers(spark, folder))


def signup_dates(spark, folder):
    """Customer rows with mixed-format signup dates parsed."""
    return casts.parse_dates(customers(spark, folder), ["signup_date"])


def active_flags(spark, folder):
    """Customer rows with yes/no text parsed to booleans."""
    return casts.parse_booleans(customers(spark, folder), ["is_active"])


def login_instants(spark, folder):
    """Customer rows with login date-times parsed to UTC instants."""
    return casts.normalize_dates_and_timezones(customers(spark, folder), ["last_login"], "UTC")


def flattened_profiles(spark, folder):
    """Customer rows with the JSON profile flattened to one column per leaf path."""
    return casts.parse_nested_json_columns(customers(spark, folder), ["profile"])


# --- numeric steps and rows --------------------------------------------------------

def in_range(spark, folder):
    """Customer rows with numbers outside the rule table's ranges nulled."""
    return numeric.validate_numeric_ranges(customers(spark, folder), table(spark, folder, "range_rules"))


def clipped(spark, folder):
    """Customer rows with numbers clamped to three sample deviations of the mean."""
    return numeric.clip_outliers(customers(spark, folder), None, 3.0)


def missingness_flags(spark, folder):
    """Customer rows with a was-missing flag per column holding a null."""
    return numeric.add_missingness_flags(columns.normalize_column_names(customers(spark, folder)))


def median_filled(spark, folder):
    """Customer rows with missing numbers filled by column medians."""
    return numeric.impute_numeric(customers(spark, folder), "median")


def mode_filled(spark, folder):
    """Customer rows with missing text filled by column modes."""
    return numeric.impute_categorical(customers(spark, folder))


def distinct_rows(spark, folder):
    """Customer rows without repeats of the data columns (first landed kept)."""
    return rows.drop_duplicates(customers(spark, folder))


def resolved_duplicates(spark, folder):
    """Most complete customer row per normalised id, then per normalised email."""
    return rows.resolve_fuzzy_duplicates(customers(spark, folder))


def quarantined(spark, folder):
    """Customer rows with the reason each incomplete row is rejected."""
    return rows.with_quarantine_reason(customers(spark, folder))


def quarantine_summary(spark, folder):
    """Rejected customer rows counted per reason."""
    tagged = rows.with_quarantine_reason(customers(spark, folder))
    return (
        tagged.where(F.col("_quarantine_reason").isNotNull())
        .groupBy(F.col("_quarantine_reason").alias("reason"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    )


# --- lineage ------------------------------------------------------------------

def ingestion_metadata(spark, folder):
    """Customer rows stamped with source, system, load time, row number and hash."""
    return lineage.add_ingestion_metadata(customers(spark, folder), source_system="crm", as_of=AS_OF_UTC)


def hashed_rows(spark, folder):
    """Customer rows with a SHA-256 fingerprint of their content."""
    return lineage.add_row_hashes(customers(spark, folder))


# --- enrichment ---------------------------------------------------------------

def tenure(spark, folder):
    """Customer rows with whole days from signup to the reference time."""
    return features.add_customer_tenure_days(customers(spark, folder), AS_OF)


def age_bands(spark, folder):
    """Customer rows with an age band."""
    return features.add_age_bucket(customers(spark, folder))


def high_value(spark, folder):
    """Customer rows flagged when revenue reaches the 90th percentile."""
    return features.flag_high_value_customers(customers(spark, folder), "revenue", 0.9)


def approx_high_value(spark, folder, accuracy: int = 10_000):
    """Sketch estimate of the 90th-percentile revenue and rows at or above it."""
    df = customers(spark, folder)
    x = F.when(~F.isnan("revenue"), F.col("revenue"))
    threshold = df.agg(F.percentile_approx(x, 0.9, accuracy).alias("t")).first()["t"]
    count = df.where(x >= F.lit(threshold)).count() if threshold is not None else 0
    return spark.createDataFrame([(threshold, count)], "threshold double, high_value_count bigint")


def cohorts(spark, folder):
    """Per customer: signup cohort month, whole months since signup, cohort size."""
    return features.cohort_features(customers(spark, folder), AS_OF)


def dimension_keys(spark, folder):
    """Surrogate keys for dimension values, yyyyMMdd keys for signup dates."""
    return features.dimension_keys(customers(spark, folder))


def high_value_by_country_age(spark, folder):
    """Customers and high-value customers per country and age band, after cleaning."""
    df = columns.normalize_column_names(customers(spark, folder))
    df = text.strip_string_columns(df)
    # Later steps each take statistics of the table; they read the deduplicated
    # columns from the checkpoint instead of recomputing the deduplication.
    df = checkpointed(rows.drop_duplicates(df).select("country", "age", "revenue"))
    # One pass gathers the cast decision, clipping moments and missing counts.
    df, statistics = cast_with_statistics(df)
    df = numeric.clip_outliers(df, None, 3.0, stats=statistics["moments"])
    df = numeric.impute_numeric(df, "median", counts=statistics["missing"], sketches=statistics["sketches"])
    df = text.normalise_country_code(df)
    df = features.add_age_bucket(df)
    df = features.flag_high_value_customers(df, "revenue", 0.9, near=filled_bracket(statistics, "revenue", 0.9))
    return df.groupBy("country", "age_bucket").agg(
        F.count(F.lit(1)).cast("bigint").alias("customer_count"),
        F.count_if(F.col("is_high_value")).cast("bigint").alias("high_value_count"),
    )


# --- order analytics ------------------------------------------------------------

def lifetime_value(spark, folder):
    """Per customer: orders, total spend and mean order value."""
    return orders.customer_lifetime_value(customers(spark, folder), purchases(spark, folder))


def rfm(spark, folder):
    """Per customer with orders: recency, frequency, monetary value and quintile scores."""
    return orders.rfm_metrics(customers(spark, folder), purchases(spark, folder), AS_OF)


def segments(spark, folder):
    """Per customer with orders: RFM scores and segment."""
    return orders.customer_segments(rfm(spark, folder))


def monthly_aggregates(spark, folder):
    """Per month: revenue, orders and distinct customers."""
    return orders.period_aggregates(purchases(spark, folder), "month")


def approx_monthly_customers(spark, folder):
    """Per month: revenue, orders and a sketch estimate of distinct customers."""
    return orders.period_aggregates(purchases(spark, folder), "month", approximate_customers=True)


def late_arrivals(spark, folder):
    """Per order day: orders and revenue, and the part that landed over a day late."""
    return orders.late_arrivals_by_day(purchases(spark, folder))


def segment_revenue(spark, folder):
    """Per RFM segment and month: revenue and orders."""
    return orders.segment_period_revenue(customers(spark, folder), purchases(spark, folder), AS_OF, "month")


def cohort_activity(spark, folder):
    """Per signup cohort and months since it: active customers and cohort size."""
    return orders.cohort_activity(customers(spark, folder), purchases(spark, folder))


def orphans(spark, folder):
    """Orders whose customer id matches no customer record."""
    return orders.orphan_purchases(customers(spark, folder), purchases(spark, folder))


def identity_clusters(spark, folder):
    """Per customer row: the group of rows linked through shared ids or emails."""
    return identity.identity_clusters(customers(spark, folder))


def golden_customers(spark, folder):
    """One best record per person, each field from the newest row that fills it."""
    return identity.golden_records(customers(spark, folder), table(spark, folder, "value_maps"), table(spark, folder, "range_rules"))


def anonymous_customers(spark, folder):
    """Persons for analysis, each sharing their visible traits with at least four others."""
    return privacy.anonymous_extract(materialized(golden_customers(spark, folder)))


def without_inactive_persons(spark, folder):
    """Customer rows without persons whose account is inactive; orders, with
    these persons unlinked, are written beside them."""
    maps, ranges = table(spark, folder, "value_maps"), table(spark, folder, "range_rules")
    remaining, unlinked = privacy.erase_inactive(customers(spark, folder), purchases(spark, folder), maps, ranges)
    target = work_path(spark, "erased")
    unlinked.write.parquet(f"{target}/purchases")
    remaining.write.parquet(f"{target}/customer_records")
    return spark.read.parquet(f"{target}/customer_records")


def customer_history(spark, folder):
    """Per customer: the versions of email, country and revenue, with the batches they held for."""
    return history.change_history(customers(spark, folder), table(spark, folder, "value_maps"))


def order_facts(spark, folder):
    """Each order once, cleaned, with the customer version valid on its day."""
    maps, ranges = table(spark, folder, "value_maps"), table(spark, folder, "range_rules")
    return history.order_facts(purchases(spark, folder), customer_history(spark, folder), maps, ranges)


def next_quarter_orders(spark, folder):
    """Per customer: orders expected in the last quarter of 2024, and those that came."""
    return forecast.order_forecast(customers(spark, folder), purchases(spark, folder), datetime(2024, 10, 1))


# --- layers and jobs --------------------------------------------------------------

def bronze(spark, folder):
    """Bronze layer: snake-case names and stripped text."""
    return layers.bronze_layer(customers(spark, folder))


def silver(spark, folder):
    """Silver layer: bronze, pruned, deduplicated, cast, clipped and imputed."""
    return layers.silver_layer(customers(spark, folder))


def gold(spark, folder):
    """Gold layer: silver with country codes, tenure, age bands and the high-value flag."""
    return layers.gold_layer(customers(spark, folder), AS_OF)


def default_clean(spark, folder):
    """The default validate-then-clean-and-enrich run (no rows if validation fails)."""
    return jobs.default_clean_table(customers(spark, folder), as_of=AS_OF)


def audit(spark, folder):
    """One-row audit of the default run: shapes, steps, verdict and errors."""
    return jobs.run_audit(customers(spark, folder), as_of=AS_OF)


def clean_purchases(spark, folder):
    """The default cleaning steps on the order table, validation skipped."""
    out, result, _ = jobs.clean_table(purchases(spark, folder), skip_validation=True, as_of=AS_OF, measure=False)
    result.require_success()
    return out


def failed_run_audit(spark, folder):
    """Audit of a default run that also insists on readable signup dates: it
    stops at the first cell that would be lost, and the row names step and error."""

    def strict_signup_dates(df):
        lost = df.where(F.col("signup_date").isNotNull() & parse_date("signup_date").isNull()).count()
        if lost:
            raise ValueError(f"{lost} signup dates can't be read")
        return df

    steps = cleaning_steps(AS_OF)
    steps.insert([name for name, _ in steps].index("cast_column_types"), ("strict_signup_dates", strict_signup_dates))
    _, result, _ = jobs.clean_table(customers(spark, folder), cleaning=steps, as_of=AS_OF)
    audit = jobs.audit_frame(spark, result).withColumn("failed_step", F.lit(result.failed_step).cast("string"))
    return audit.select("rows_in", "cols_in", "rows_out", "cols_out", "steps", "failed_step", "validation_passed", "errors")


def clean_customer_file(spark, folder):
    """The customer file read by suffix, cleaned, written and read back."""
    source = f"{folder.rstrip('/')}/customer_records.parquet"
    written, _ = jobs.clean_file(spark, source, output_dir=work_path(spark, "clean"), as_of=AS_OF)
    if written is None:
        return spark.createDataFrame([], "_validation_failed boolean")
    return written


def refreshed_layers(spark, folder):
    """Bronze, silver and gold written as tables (resumable); the gold table."""
    target = work_path(spark, "layers")
    paths = jobs.layered_refresh(spark, customers(spark, folder), target, "gold", as_of=AS_OF)
    return spark.read.parquet(paths["gold"])


def custom_steps(spark, folder):
    """The default run with caller-supplied step lists: a light cleaning
    (names, text repair, null tokens, dedupe) and a quality-score enrichment."""
    cleaning = [
        ("normalize_column_names", columns.normalize_column_names),
        ("clean_control_characters", text.clean_control_characters),
        ("strip_string_columns", text.strip_string_columns),
        ("standardize_null_values", text.standardize_null_values),
        ("drop_duplicates", rows.drop_duplicates),
        ("normalise_email", text.normalise_email),
    ]
    enrichment = [
        ("add_missingness_flags", numeric.add_missingness_flags),
        ("normalise_country_code", text.normalise_country_code),
    ]
    out, result, _ = jobs.clean_table(
        customers(spark, folder), cleaning=cleaning, enrichment=enrichment, as_of=AS_OF, measure=False
    )
    result.require_success()
    return out


def write_parquet_roundtrip(spark, folder):
    """Customer rows written twice to one Parquet folder and read back."""
    target = work_path(spark, "parquet_out")
    files.write_parquet(customers(spark, folder), target)
    files.write_parquet(customers(spark, folder), target)
    return spark.read.parquet(target)


def write_csv_roundtrip(spark, folder):
    """Customer rows written as a header CSV folder and read back."""
    df = files.nan_as_null(customers(spark, folder))
    target = work_path(spark, "csv_out")
    files.write_csv(df, target)
    return files.read_csv_as(spark, target, df.schema)


def read_parquet_table(spark, folder):
    """Customer rows read from Parquet, NaN turned into null."""
    return files.read_parquet(spark, f"{folder.rstrip('/')}/customer_records.parquet")


# --- extended layers ------------------------------------------------------------

def extended_bronze(spark, folder):
    """Extended bronze table: canonical names, text repair, null tokens, lineage."""
    out = layers.extended_bronze(customers(spark, folder), table(spark, folder, "column_aliases"), "crm", AS_OF_UTC)
    target = work_path(spark, "bronze")
    out.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def extended_silver(spark, folder):
    """Extended silver table (rejected rows written beside it)."""
    bronze_table = extended_bronze(spark, folder)
    valid, rejected = layers.extended_silver(
        bronze_table, table(spark, folder, "value_maps"), table(spark, folder, "range_rules")
    )
    target = work_path(spark, "silver")
    rejected.write.mode("overwrite").parquet(target + "/rejects")
    valid.write.mode("overwrite").parquet(target + "/silver")
    return spark.read.parquet(target + "/silver")


def extended_gold(spark, folder):
    """The extended gold layer, written as gold tables under one folder:

    * ``customers``: gold fields on the extended silver table, with surrogate
      keys of the row's dimension values, a quality score (share of data
      columns present before imputation), and per-customer lifetime value, RFM
      scores and segment, and cohort features;
    * ``period_aggregates``: monthly revenue, orders and customers;
    * ``dimension_keys``: the key of every dimension value.

    Returns the customers table read back."""
    silver_table = extended_silver(spark, folder)
    gold_table = layers.gold_steps(silver_table, AS_OF)
    raw = customers(spark, folder)
    buys = purchases(spark, folder)
    ltv = orders.customer_lifetime_value(raw, buys).withColumnRenamed("customer_id", "__key")
    seg = orders.customer_segments(orders.rfm_metrics(raw, buys, AS_OF)).withColumnRenamed("customer_id", "__key")
    coh = features.cohort_features(raw, AS_OF).withColumnRenamed("customer_id", "__key")
    flags = [c for c in gold_table.columns if c.endswith("_was_missing")]
    data = [c for c in silver_table.columns if not c.startswith("_") and c not in flags]
    score = F.lit(1.0) - sum((F.col(c).cast("double") for c in flags), F.lit(0.0)) / F.lit(max(1, len(data)))
    keys = [
        F.sha2(F.concat_ws("|", F.lit(d), F.upper(F.trim(F.col(d)))), 256).alias(f"{d}_key")
        for d in features.TEXT_DIMENSIONS
        if d in gold_table.columns
    ]
    keyed = gold_table.select(
        "*",
        *keys,
        F.date_format("signup_date", "yyyyMMdd").alias("signup_date_key"),
        score.alias("data_quality_score"),
        F.upper(F.col("customer_id")).alias("__key"),
    )
    out = keyed.join(ltv, "__key", "left").join(seg, "__key", "left").join(coh, "__key", "left").drop("__key")
    target = work_path(spark, "gold")
    out.write.parquet(f"{target}/customers")
    orders.period_aggregates(buys, "month").write.parquet(f"{target}/period_aggregates")
    features.dimension_keys(raw).write.parquet(f"{target}/dimension_keys")
    return spark.read.parquet(f"{target}/customers")


# --- incremental and streaming -------------------------------------------------------

def incremental_merge(spark, folder):
    """Customer table after upserting the landing batches in order."""
    return jobs.merge_landing_batches(spark, customers(spark, folder), work_path(spark, "customers"))


def _stream_of(spark, folder, name):
    source = f"{folder.rstrip('/')}/{name}.parquet"
    return streams.landed_stream(spark, streams.file_glob(source), spark.read.parquet(source).schema)


def stream_bronze(spark, folder):
    """Bronze table kept by a stream over the landed rows."""
    target, checkpoint = work_path(spark, "bronze"), work_path(spark, "bronze_checkpoint")
    streams.stream_bronze_ingest(_stream_of(spark, folder, "customer_records"), target, checkpoint)
    return spark.read.parquet(target)


def stream_quarantine(spark, folder):
    """Valid and rejected rows (with reasons) from a stream of landed rows."""
    clean, rejects, checkpoint = (work_path(spark, n) for n in ("clean", "rejects", "checkpoint"))
    streams.stream_quarantine(_stream_of(spark, folder, "customer_records"), clean, rejects, checkpoint)
    valid = spark.read.parquet(clean)
    return valid.unionByName(spark.read.parquet(rejects))


def stream_upsert(spark, folder):
    """Customer table kept current by a stream of landed rows."""
    target, checkpoint = work_path(spark, "customers"), work_path(spark, "checkpoint")
    streams.stream_customer_upsert(_stream_of(spark, folder, "customer_records"), target, checkpoint)
    return PartedTable(spark, target).read()


def stream_daily(spark, folder):
    """Daily revenue, orders and customers kept by a stream of order events."""
    target, checkpoint = work_path(spark, "daily"), work_path(spark, "checkpoint")
    streams.stream_daily_revenue(_stream_of(spark, folder, "purchases"), target, checkpoint)
    return streams.daily_revenue_table(spark, target)
