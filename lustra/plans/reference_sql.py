"""DuckDB SQL stating what the named jobs return, over the landed tables
registered as views under their names (customer_records, purchases,
value_maps, column_aliases, range_rules).

These are an independent statement of each job's result, used by the tests
to check the Spark jobs on real tables."""

# Characters a Unicode-aware strip removes (RE2 syntax).
_WS = r"[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _signup(x: str) -> str:
    s = _strip(x)
    fmts = ["%Y-%m-%d", "%d/%m/%Y", "%m-%d-%Y", "%Y%m%d", "%Y-%m-%dT%H:%M:%S", "%m/%d/%Y", "%Y/%m/%d"]
    return "coalesce(" + ", ".join(f"try_strptime({s}, '{f}')" for f in fmts) + ")"


def _number(x: str) -> str:
    s = _strip(f"CAST({x} AS VARCHAR)")
    return f"CASE WHEN regexp_full_match({s}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') THEN TRY_CAST({s} AS DOUBLE) END"


_EMAIL_OK = r"regexp_full_match(email, '[\p{L}\p{N}_.+\-]+@[\p{L}\p{N}_\-]+\.[a-zA-Z]{2,}')"

_LATEST_ORDERS = f"""
latest AS (
  SELECT order_id, customer_id, order_ts, amount, status FROM purchases
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY loaded_at DESC, status DESC NULLS LAST, customer_id DESC NULLS LAST, order_ts DESC NULLS LAST,
             amount DESC NULLS LAST, currency DESC NULLS LAST, quantity DESC NULLS LAST,
             channel DESC NULLS LAST, coupon_code DESC NULLS LAST) = 1
),
orders AS (
  SELECT *, nullif(upper({_strip('customer_id')}), '') AS ckey FROM latest
  WHERE status IS NULL OR lower({_strip('status')}) <> 'cancelled'
),
known AS (
  SELECT DISTINCT nullif(upper({_strip('customer_id')}), '') AS ckey FROM customer_records
  WHERE nullif(upper({_strip('customer_id')}), '') IS NOT NULL
)"""

DUPLICATE_ROWS = """
SELECT count(*)::BIGINT AS row_count,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_records)))::BIGINT AS duplicate_count,
       100.0 * (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_records))) / count(*) AS duplicate_pct
FROM customer_records
"""

MISSING_RATE = """
WITH counts AS (
  SELECT count(*) AS n,
         count(*) - count(COLUMNS(* EXCLUDE (revenue, satisfaction_score))),
         count(*) - count(nullif(revenue, 'NaN'::DOUBLE)) AS revenue,
         count(*) - count(nullif(satisfaction_score, 'NaN'::DOUBLE)) AS satisfaction_score
  FROM customer_records
), long AS (
  UNPIVOT (SELECT * EXCLUDE (n) FROM counts) ON COLUMNS(*) INTO NAME column_name VALUE null_count
)
SELECT column_name, null_count::BIGINT AS null_count, null_count / (SELECT n FROM counts) AS null_rate
FROM long WHERE null_count / (SELECT n FROM counts) > 0.5
"""

EMAIL_FORMAT = f"""
WITH bad AS (
  SELECT email, _batch_id, _source_file, _line FROM customer_records
  WHERE email IS NOT NULL AND NOT {_EMAIL_OK}
)
SELECT count(*)::BIGINT AS invalid_count,
       (SELECT list(email ORDER BY _batch_id, _source_file, _line) FROM
          (SELECT * FROM bad ORDER BY _batch_id, _source_file, _line LIMIT 3)) AS examples
FROM bad
"""

NOT_EMPTY = """
SELECT 'customer_records' AS table_name, count(*)::BIGINT AS row_count, 27::BIGINT AS column_count, count(*) > 0 AS passed FROM customer_records
UNION ALL
SELECT 'purchases', count(*)::BIGINT, 10::BIGINT, count(*) > 0 FROM purchases
"""

LIFETIME_VALUE = f"""
WITH {_LATEST_ORDERS},
per AS (SELECT ckey, count(*) AS n, sum(amount) AS spend FROM orders WHERE ckey IS NOT NULL GROUP BY ckey)
SELECT k.ckey AS customer_id, coalesce(n, 0)::BIGINT AS order_count, coalesce(spend, 0.0) AS total_spend,
       coalesce(spend, 0.0) / n AS avg_order_value
FROM known k LEFT JOIN per USING (ckey)
"""

PERIOD_AGGREGATES = f"""
WITH {_LATEST_ORDERS}
SELECT date_trunc('month', order_ts)::TIMESTAMP AS period_start, sum(amount) AS revenue,
       count(*)::BIGINT AS order_count, count(DISTINCT ckey)::BIGINT AS customer_count
FROM orders WHERE order_ts IS NOT NULL GROUP BY 1
"""

RFM_SCORES = f"""
WITH {_LATEST_ORDERS},
m AS (
  SELECT ckey AS customer_id,
         floor(date_diff('microsecond', max(order_ts), TIMESTAMP '2025-01-01') / 86400000000.0)::BIGINT AS recency_days,
         count(*)::BIGINT AS frequency, coalesce(sum(amount), 0.0) AS monetary
  FROM orders WHERE ckey IN (SELECT ckey FROM known) AND order_ts IS NOT NULL GROUP BY ckey
), c AS (
  SELECT quantile_cont(recency_days, [0.2, 0.4, 0.6, 0.8]) AS r,
         quantile_cont(frequency, [0.2, 0.4, 0.6, 0.8]) AS f,
         quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS mo FROM m
)
SELECT customer_id, recency_days, frequency, monetary,
  (5 - ((recency_days > r[1])::INT + (recency_days > r[2])::INT + (recency_days > r[3])::INT + (recency_days > r[4])::INT))::INT AS r_score,
  (1 + (frequency > f[1])::INT + (frequency > f[2])::INT + (frequency > f[3])::INT + (frequency > f[4])::INT)::INT AS f_score,
  (1 + (monetary > mo[1])::INT + (monetary > mo[2])::INT + (monetary > mo[3])::INT + (monetary > mo[4])::INT)::INT AS m_score
FROM m, c
"""

CUSTOMER_SEGMENTS = f"""
SELECT customer_id, r_score, f_score, m_score,
  CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'champion'
       WHEN f_score >= 4 THEN 'loyal'
       WHEN r_score >= 4 AND f_score <= 2 THEN 'new'
       WHEN r_score <= 2 AND f_score >= 3 THEN 'at_risk'
       WHEN r_score <= 2 THEN 'lost'
       ELSE 'regular' END AS segment
FROM ({RFM_SCORES})
"""

ORPHAN_PURCHASES = f"""
WITH {_LATEST_ORDERS}
SELECT order_id, customer_id, order_ts, amount FROM orders
WHERE ckey IS NOT NULL AND ckey NOT IN (SELECT ckey FROM known)
"""

_SIGNUPS = f"""
signups AS (
  SELECT nullif(upper({_strip('customer_id')}), '') AS ckey, min({_signup('signup_date')}) AS signup
  FROM customer_records GROUP BY 1 HAVING ckey IS NOT NULL AND min({_signup('signup_date')}) IS NOT NULL
)"""

COHORT_FEATURES = f"""
WITH {_SIGNUPS},
base AS (
  SELECT ckey AS customer_id, date_trunc('month', signup)::TIMESTAMP AS cohort_month,
    ((2025 - year(signup)) * 12 + (1 - month(signup))
      - CASE WHEN (1, 0, 0, 0, 0) < (day(signup), hour(signup), minute(signup), second(signup), microsecond(signup) % 1000000)
             THEN 1 ELSE 0 END)::INT AS months_since_signup
  FROM signups
)
SELECT customer_id, cohort_month, months_since_signup,
       (count(*) OVER (PARTITION BY cohort_month))::BIGINT AS cohort_size FROM base
"""

COHORT_ACTIVITY = f"""
WITH {_LATEST_ORDERS}, {_SIGNUPS},
cohorts AS (SELECT ckey, date_trunc('month', signup)::TIMESTAMP AS cohort_month FROM signups),
sizes AS (SELECT cohort_month, count(*)::BIGINT AS cohort_size FROM cohorts GROUP BY 1),
act AS (
  SELECT c.cohort_month,
         ((year(o.order_ts) - year(c.cohort_month)) * 12 + month(o.order_ts) - month(c.cohort_month))::INT AS month_offset,
         c.ckey
  FROM orders o JOIN cohorts c USING (ckey) WHERE o.order_ts IS NOT NULL
)
SELECT a.cohort_month, a.month_offset, count(DISTINCT a.ckey)::BIGINT AS active_customers, s.cohort_size
FROM act a JOIN sizes s USING (cohort_month) WHERE a.month_offset >= 0
GROUP BY a.cohort_month, a.month_offset, s.cohort_size
"""

QUARANTINE_SUMMARY = """
WITH r AS (
  SELECT nullif(concat_ws('; ',
      CASE WHEN customer_id IS NULL THEN 'missing customer_id' END,
      CASE WHEN email IS NULL THEN 'missing email' END,
      CASE WHEN signup_date IS NULL THEN 'missing signup_date' END,
      CASE WHEN country IS NULL THEN 'missing country' END), '') AS reason
  FROM customer_records
)
SELECT reason, count(*)::BIGINT AS row_count FROM r WHERE reason IS NOT NULL GROUP BY reason
"""

QUALITY_BY_BATCH = f"""
SELECT _batch_id, count(*)::BIGINT AS row_count,
  (count(*) - count(DISTINCT customer_records))::BIGINT AS duplicate_count,
  count(*) FILTER (WHERE customer_id IS NULL OR email IS NULL OR signup_date IS NULL OR country IS NULL)::BIGINT AS rejected_count,
  count(*) FILTER (WHERE email IS NOT NULL AND NOT {_EMAIL_OK})::BIGINT AS invalid_email_count,
  count(*) FILTER (WHERE customer_id IS NULL OR email IS NULL OR signup_date IS NULL OR country IS NULL) / count(*) AS rejected_rate
FROM customer_records GROUP BY _batch_id
"""

QUALITY_SCORES = """
WITH p AS (
  SELECT _source_file, _line, customer_id,
    ((customer_id IS NOT NULL)::INT + (email IS NOT NULL)::INT + (signup_date IS NOT NULL)::INT + (country IS NOT NULL)::INT
     + (age IS NOT NULL)::INT + (revenue IS NOT NULL AND NOT isnan(revenue))::INT + (is_active IS NOT NULL)::INT
     + (first_name IS NOT NULL)::INT + (last_name IS NOT NULL)::INT + (phone_number IS NOT NULL)::INT
     + (annual_spend IS NOT NULL)::INT + (market_segment IS NOT NULL)::INT + (loyalty_tier IS NOT NULL)::INT
     + (purchase_count IS NOT NULL)::INT + (referral_count IS NOT NULL)::INT
     + (satisfaction_score IS NOT NULL AND NOT isnan(satisfaction_score))::INT + (last_login IS NOT NULL)::INT
     + (profile IS NOT NULL)::INT + (ssn IS NOT NULL)::INT + (credit_card IS NOT NULL)::INT + (ip_address IS NOT NULL)::INT
     + (notes IS NOT NULL)::INT + (fax IS NOT NULL)::INT + (legacy_code IS NOT NULL)::INT)::BIGINT AS present_count
  FROM customer_records
)
SELECT _source_file, _line, customer_id, present_count, present_count / 24.0 AS quality_score FROM p
"""

DIMENSION_KEYS = f"""
WITH v AS (
  SELECT 'country' AS dimension, nullif(upper({_strip('country')}), '') AS value FROM customer_records
  UNION SELECT 'market_segment', nullif(upper({_strip('market_segment')}), '') FROM customer_records
  UNION SELECT 'loyalty_tier', nullif(upper({_strip('loyalty_tier')}), '') FROM customer_records
)
SELECT dimension, value, sha256(dimension || '|' || value) AS dim_key FROM v WHERE value IS NOT NULL
UNION
SELECT 'signup_date', strftime(d, '%Y-%m-%d'), strftime(d, '%Y%m%d')
FROM (SELECT {_signup('signup_date')} AS d FROM customer_records) WHERE d IS NOT NULL
"""

QUARANTINE_ROWS = """
SELECT *, nullif(concat_ws('; ',
      CASE WHEN customer_id IS NULL THEN 'missing customer_id' END,
      CASE WHEN email IS NULL THEN 'missing email' END,
      CASE WHEN signup_date IS NULL THEN 'missing signup_date' END,
      CASE WHEN country IS NULL THEN 'missing country' END), '') AS _quarantine_reason
FROM customer_records
"""

NORMALISE_EMAIL = f"SELECT * REPLACE ({_strip('lower(email)')} AS email) FROM customer_records"

NORMALISE_COUNTRY = f"SELECT * REPLACE ({_strip('upper(country)')} AS country) FROM customer_records"

PARSE_BOOLEAN = f"""
SELECT * REPLACE (CASE WHEN lower({_strip('is_active')}) IN ('true', 'yes', '1', 'y', 't') THEN true
                       WHEN lower({_strip('is_active')}) IN ('false', 'no', '0', 'n', 'f') THEN false END AS is_active)
FROM customer_records
"""

PHONE_NUMBERS = f"""
SELECT * REPLACE (
  CASE WHEN regexp_replace(phone_number, '[^0-9]', '', 'g') = '' THEN NULL
       WHEN starts_with({_strip('phone_number')}, '+') THEN '+' || regexp_replace(phone_number, '[^0-9]', '', 'g')
       WHEN length(regexp_replace(phone_number, '[^0-9]', '', 'g')) = 10 THEN '+1' || regexp_replace(phone_number, '[^0-9]', '', 'g')
       WHEN length(regexp_replace(phone_number, '[^0-9]', '', 'g')) > 10 THEN '+' || regexp_replace(phone_number, '[^0-9]', '', 'g')
       ELSE regexp_replace(phone_number, '[^0-9]', '', 'g') END AS phone_number)
FROM customer_records
"""

TENURE_DAYS = f"""
SELECT * REPLACE ({_signup('signup_date')} AS signup_date),
       floor(date_diff('microsecond', {_signup('signup_date')}, TIMESTAMP '2025-01-01 00:00:00') / 86400000000.0)::BIGINT
         AS tenure_days
FROM customer_records
"""

FLAG_HIGH_VALUE = """
SELECT *, coalesce(revenue >= (SELECT quantile_cont(revenue, 0.9) FROM customer_records WHERE NOT isnan(revenue))
                   AND NOT isnan(revenue), false) AS is_high_value
FROM customer_records
"""

NULL_OUT_OF_RANGE = f"""
SELECT * REPLACE (
  CASE WHEN {_number('age')} < 0 OR {_number('age')} > 120 THEN NULL ELSE age END AS age,
  CASE WHEN satisfaction_score < 1 OR satisfaction_score > 10 THEN NULL ELSE satisfaction_score END AS satisfaction_score,
  CASE WHEN purchase_count < 0 THEN NULL ELSE purchase_count END AS purchase_count,
  CASE WHEN referral_count < 0 THEN NULL ELSE referral_count END AS referral_count,
  CASE WHEN revenue < 0 THEN NULL ELSE revenue END AS revenue)
FROM customer_records
"""

DROP_DUPLICATE_ROWS = """
SELECT * FROM customer_records
QUALIFY row_number() OVER (
  PARTITION BY customer_id, email, signup_date, country, age, revenue, is_active, first_name, last_name,
    phone_number, annual_spend, market_segment, loyalty_tier, purchase_count, referral_count,
    satisfaction_score, last_login, profile, ssn, credit_card, ip_address, notes, fax, legacy_code
  ORDER BY _batch_id, _source_file, _line) = 1
"""

SEGMENT_MONTHLY_REVENUE = f"""
WITH {_LATEST_ORDERS},
seg AS (SELECT customer_id AS ckey, segment FROM ({CUSTOMER_SEGMENTS}))
SELECT s.segment, date_trunc('month', o.order_ts)::TIMESTAMP AS period_start, sum(o.amount) AS revenue,
       count(*)::BIGINT AS order_count
FROM orders o JOIN seg s USING (ckey) WHERE o.order_ts IS NOT NULL
GROUP BY 1, 2
"""


def _outliers_of(column: str) -> str:
    value = f"CASE WHEN isnan({column}::DOUBLE) THEN NULL ELSE {column}::DOUBLE END"
    return f"""
SELECT '{column}' AS column_name,
       count(*) FILTER (WHERE abs(v - m) > 3 * s)::BIGINT AS outlier_count, any_value(m) AS mean, any_value(s) AS stddev
FROM (SELECT {value} AS v, avg({value}) OVER () AS m, stddev_samp({value}) OVER () AS s FROM customer_records)
WHERE s IS NOT NULL AND s > 0
HAVING count(*) FILTER (WHERE abs(v - m) > 3 * s) > 0
"""


OUTLIERS = "\nUNION ALL\n".join(
    _outliers_of(c) for c in ("revenue", "purchase_count", "referral_count", "satisfaction_score", "_batch_id", "_line")
)

QUALITY_BY_FILE = f"""
WITH per_row AS (
  SELECT *, count(*) AS n FROM customer_records GROUP BY ALL
)
SELECT _source_file, min(_batch_id) AS _batch_id, contains(_source_file, '_resend') AS is_resend,
  sum(n)::BIGINT AS row_count, sum(n - 1)::BIGINT AS repeated_count,
  sum(CASE WHEN customer_id IS NULL OR email IS NULL OR signup_date IS NULL OR country IS NULL THEN n ELSE 0 END)::BIGINT
    AS rejected_count,
  sum(n * ((customer_id IS NOT NULL)::INT + (email IS NOT NULL)::INT + (signup_date IS NOT NULL)::INT
     + (country IS NOT NULL)::INT + (age IS NOT NULL)::INT + (revenue IS NOT NULL AND NOT isnan(revenue))::INT
     + (is_active IS NOT NULL)::INT + (first_name IS NOT NULL)::INT + (last_name IS NOT NULL)::INT
     + (phone_number IS NOT NULL)::INT + (annual_spend IS NOT NULL)::INT + (market_segment IS NOT NULL)::INT
     + (loyalty_tier IS NOT NULL)::INT + (purchase_count IS NOT NULL)::INT + (referral_count IS NOT NULL)::INT
     + (satisfaction_score IS NOT NULL AND NOT isnan(satisfaction_score))::INT + (last_login IS NOT NULL)::INT
     + (profile IS NOT NULL)::INT + (ssn IS NOT NULL)::INT + (credit_card IS NOT NULL)::INT
     + (ip_address IS NOT NULL)::INT + (notes IS NOT NULL)::INT + (fax IS NOT NULL)::INT
     + (legacy_code IS NOT NULL)::INT)) / sum(n) / 24.0 AS mean_completeness
FROM per_row GROUP BY _source_file
"""

LATE_ARRIVALS = f"""
WITH {_LATEST_ORDERS.replace("SELECT order_id, customer_id, order_ts, amount, status FROM purchases",
                             "SELECT order_id, customer_id, order_ts, amount, status, loaded_at FROM purchases")}
SELECT date_trunc('day', order_ts)::TIMESTAMP AS period_start, count(*)::BIGINT AS order_count, sum(amount) AS revenue,
  count(*) FILTER (WHERE date_diff('microsecond', order_ts, loaded_at) / 3600000000.0 > 24)::BIGINT AS late_order_count,
  coalesce(sum(amount) FILTER (WHERE date_diff('microsecond', order_ts, loaded_at) / 3600000000.0 > 24), 0.0) AS late_revenue,
  max(date_diff('microsecond', order_ts, loaded_at) / 3600000000.0) / 24.0 AS max_delay_days
FROM orders WHERE order_ts IS NOT NULL GROUP BY 1
"""

_DATA_COLUMNS = (
    "customer_id, email, signup_date, country, age, revenue, is_active, first_name, last_name, phone_number, "
    "annual_spend, market_segment, loyalty_tier, purchase_count, referral_count, satisfaction_score, last_login, "
    "profile, ssn, credit_card, ip_address, notes, fax, legacy_code"
)

REDELIVERY_REPORT = f"""
WITH per_file AS (
  SELECT {_DATA_COLUMNS}, _batch_id, _source_file, count(*) AS n FROM customer_records GROUP BY ALL
), firsts AS (
  SELECT {_DATA_COLUMNS}, min({{'b': _batch_id, 'f': _source_file}}) AS first FROM per_file GROUP BY ALL
)
SELECT p._source_file, min(p._batch_id) AS _batch_id, sum(p.n)::BIGINT AS row_count,
       sum(CASE WHEN {{'b': p._batch_id, 'f': p._source_file}} <> f.first THEN p.n ELSE 0 END)::BIGINT AS redelivered_count
FROM per_file p JOIN firsts f ON {" AND ".join(f"p.{c} IS NOT DISTINCT FROM f.{c}" for c in _DATA_COLUMNS.split(", "))}
GROUP BY p._source_file
"""

CHANGE_HISTORY = f"""
WITH names AS (
  SELECT lower({_strip('raw_value')}) AS k, min(canonical_value) AS v FROM value_maps WHERE column_name = 'country' GROUP BY 1
), landed AS (
  SELECT nullif(upper({_strip('customer_id')}), '') AS customer_id, {_strip('lower(email)')} AS email,
         {_strip('upper(coalesce(v, country))')} AS country, CASE WHEN NOT isnan(revenue) THEN revenue END AS revenue, _batch_id
  FROM customer_records LEFT JOIN names ON lower({_strip('country')}) = k
  QUALIFY row_number() OVER (PARTITION BY nullif(upper({_strip('customer_id')}), ''), _batch_id ORDER BY _source_file DESC, _line DESC) = 1
), versions AS (
  SELECT * FROM landed WHERE customer_id IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY _batch_id)
  QUALIFY lag(_batch_id) OVER w IS NULL OR email IS DISTINCT FROM lag(email) OVER w
       OR country IS DISTINCT FROM lag(country) OVER w OR revenue IS DISTINCT FROM lag(revenue) OVER w
)
SELECT customer_id, row_number() OVER w AS version, email, country, revenue, _batch_id AS valid_from,
       lead(_batch_id) OVER w AS valid_to, lead(_batch_id) OVER w IS NULL AS is_current
FROM versions WINDOW w AS (PARTITION BY customer_id ORDER BY _batch_id)
"""

ORDER_FACTS = f"""
WITH history AS ({CHANGE_HISTORY}),
events AS (SELECT * REPLACE (CASE WHEN NOT isnan(amount) THEN amount END AS amount) FROM purchases),
latest AS (
  SELECT * FROM events
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY loaded_at DESC, status DESC NULLS LAST, customer_id DESC NULLS LAST, order_ts DESC NULLS LAST,
             amount DESC NULLS LAST, currency DESC NULLS LAST, quantity DESC NULLS LAST,
             channel DESC NULLS LAST, coupon_code DESC NULLS LAST) = 1
), channels AS (
  SELECT lower({_strip('raw_value')}) AS k, min(canonical_value) AS v FROM value_maps WHERE column_name = 'channel' GROUP BY 1
), amounts AS (SELECT * FROM range_rules WHERE column_name = 'amount'),
quantities AS (SELECT * FROM range_rules WHERE column_name = 'quantity'),
orders AS (
  SELECT order_id, nullif(upper({_strip('customer_id')}), '') AS customer_id, order_ts,
         CASE WHEN amount < (SELECT min_value FROM amounts) OR amount > (SELECT max_value FROM amounts) THEN NULL ELSE amount END AS amount,
         upper({_strip('currency')}) AS currency,
         CASE WHEN quantity < (SELECT min_value FROM quantities) OR quantity > (SELECT max_value FROM quantities) THEN NULL ELSE quantity END AS quantity,
         coalesce(v, channel) AS channel, lower({_strip('status')}) AS status
  FROM latest LEFT JOIN channels ON lower({_strip('channel')}) = k
)
SELECT o.*, h.version AS customer_version, h.country AS customer_country, h.revenue AS customer_revenue
FROM orders o LEFT JOIN history h ON o.customer_id = h.customer_id
 AND h.valid_from <= strftime(order_ts, '%Y%m%d')::BIGINT
 AND (h.valid_to IS NULL OR strftime(order_ts, '%Y%m%d')::BIGINT < h.valid_to)
"""

_DRIFT_CELLS = " UNION ALL ".join(
    [
        f"SELECT _batch_id // 100 AS m, '{c}' AS column_name, lower({_strip(c)}) AS label, NULL::DOUBLE AS x FROM customer_records"
        for c in ("country", "market_segment", "loyalty_tier", "is_active")
    ]
    + [
        f"SELECT _batch_id // 100, '{c}', NULL, {_number(c)} FROM customer_records"
        for c in ("age", "revenue", "purchase_count", "referral_count", "satisfaction_score")
    ]
)

MONTHLY_DRIFT = f"""
WITH cells AS ({_DRIFT_CELLS}),
sizes AS (SELECT _batch_id // 100 AS m, count(*) AS n FROM customer_records GROUP BY 1),
months AS (SELECT m, lag(m) OVER (ORDER BY m) AS p FROM sizes),
shares AS (SELECT m, column_name, label, x, count(*) / any_value(n) AS share FROM cells JOIN sizes USING (m) GROUP BY ALL),
gaps AS (
  SELECT months.m, p, column_name, label, x, sum(CASE WHEN s.m = p THEN -share ELSE share END) AS d
  FROM months JOIN shares s ON s.m = months.m OR s.m = p WHERE p IS NOT NULL GROUP BY ALL
), running AS (SELECT *, sum(d) OVER (PARTITION BY m, column_name ORDER BY x NULLS FIRST) AS total FROM gaps)
SELECT m AS load_month, p AS previous_month, column_name,
       CASE WHEN column_name IN ('country', 'market_segment', 'loyalty_tier', 'is_active') THEN sum(abs(d)) / 2 ELSE max(abs(total)) END AS drift
FROM running GROUP BY m, p, column_name
"""

_PERSONAL = {
    "ssn": r"\d{9}|\d{3}-\d{2}-\d{4}",
    "credit_card": r"(\d{12}|X{12}|\*{12})\d{4}|(\d{4}-\d{4}-\d{4}|X{4}-X{4}-X{4}|\*{4}-\*{4}-\*{4})-\d{4}"
    r"|(\d{4} \d{4} \d{4}|X{4} X{4} X{4}|\*{4} \*{4} \*{4}) \d{4}",
    "ip_address": r"((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)",
}

PERSONAL_VALUES = f"""
WITH cells AS (UNPIVOT (SELECT * EXCLUDE (revenue, purchase_count, referral_count, satisfaction_score, _batch_id, _line) FROM customer_records)
               ON COLUMNS(*) INTO NAME column_name VALUE cell),
found AS ({" UNION ALL ".join(f"SELECT column_name, '{k}' AS kind FROM cells WHERE regexp_matches(cell, '(^|[^A-Za-z0-9])({p})($|[^A-Za-z0-9])')" for k, p in _PERSONAL.items())})
SELECT column_name, kind, count(*) AS cell_count, column_name IN ('ssn', 'credit_card', 'ip_address') AS removed_by_name
FROM found GROUP BY ALL
"""
