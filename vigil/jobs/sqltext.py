"""Small builders for the DuckDB reference SQL kept beside each job.

The reference SQL states what a job returns in a second engine; the tests
run it over the same Parquet tables and compare.
"""

from __future__ import annotations


def r(expr: str, places: int) -> str:
    """Round half away from zero on the value's decimal text, like Spark's round."""
    return (
        f"(CASE WHEN isfinite({expr}) THEN CAST(round(CAST(CAST({expr} AS VARCHAR) "
        f"AS DECIMAL(38,12)), {places}) AS DOUBLE) ELSE {expr} END)"
    )


def ts_from_epoch(expr: str) -> str:
    """Epoch seconds to a UTC timestamp rounded to the microsecond."""
    return f"(TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(CAST(round({expr} * 1000000.0) AS BIGINT)))"


def finite(expr: str) -> str:
    return f"({expr} IS NOT NULL AND isfinite({expr}))"


def round_div(num: str, den: str) -> str:
    """Integer division rounded half away from zero, for exact decimal results."""
    return f"(sign({num}) * ((abs({num}) * 2 + ({den})) // (2 * ({den}))))"


# Valid transactions with defaults written back, as the enrichment reads them.
VALID_TXN = f"""
SELECT event_id, user_id, {ts_from_epoch('ingestion_timestamp')} AS event_time,
       CASE WHEN amount IS NULL OR NOT (isfinite(amount) OR isinf(amount)) THEN 0.0 ELSE amount END AS amount,
       coalesce(hour_of_day, 0) AS hour_of_day, day_of_week,
       coalesce(merchant_category, 'other') AS merchant_category,
       coalesce(location_match, true) AS location_match,
       coalesce(device_known, true) AS device_known,
       coalesce(transactions_last_hour, 1) AS transactions_last_hour,
       amount_vs_user_avg, phase, drift_injected, anomaly_label,
       kafka_partition, kafka_offset, received_at
FROM txn_events
WHERE user_id IS NOT NULL AND {finite('ingestion_timestamp')}
"""

# The enriched transactions, all columns, unrounded window statistics kept as _m and _s.
ENRICHED = f"""
WITH d AS ({VALID_TXN}),
w AS (
  SELECT *, CAST(sum(CAST(amount AS DECIMAL(30,6))) OVER f * 1000000 AS HUGEINT) AS _n,
         count(*) OVER f AS _k,
         CAST(CAST(amount AS DECIMAL(30,6)) * 1000000 AS HUGEINT) AS _a,
         coalesce(stddev_samp(amount) OVER f, 0.0) AS _s
  FROM d
  WINDOW f AS (PARTITION BY user_id ORDER BY epoch_us(event_time)
               RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW)
),
z AS (
  SELECT *,
         CASE WHEN _s <= 1.0 THEN {round_div('_a * _k - _n', '_k * 100')} / 10000.0
              ELSE {r('(amount - CAST(_n AS DOUBLE) / 1000000.0 / _k) / _s', 4)} END AS amount_zscore,
         {round_div('_n', '_k * 100')} / 10000.0 AS amount_mean_60s, {r('_s', 4)} AS amount_std_60s,
         {r('transactions_last_hour / 4.0', 4)} AS tx_velocity_ratio,
         CAST(merchant_category IN ('crypto', 'wire_transfer') AS INTEGER) AS is_high_risk_merchant,
         CAST(hour_of_day BETWEEN 0 AND 5 AS INTEGER) AS is_odd_hour
  FROM w
)
SELECT *, CAST((NOT location_match)::INTEGER + (NOT device_known)::INTEGER + is_high_risk_merchant
               + is_odd_hour + (amount_zscore > 3)::INTEGER AS DOUBLE) AS risk_score_raw
FROM z
"""


def clean_json(expr: str) -> str:
    """Replace bare NaN / Infinity value tokens by null so DuckDB can parse the text."""
    pattern = r"([:\[,]\s*)(-?Infinity|NaN)(\s*[,}\]])"
    once = f"regexp_replace({expr}, '{pattern}', '\\1null\\3', 'g')"
    return f"regexp_replace({once}, '{pattern}', '\\1null\\3', 'g')"


def json_double(j: str, key: str, booleans: bool = True) -> str:
    """A finite double from a JSON number, numeric string or (optionally) boolean; else NULL."""
    path = f"'$.\"{key}\"'"
    bool_branch = (
        f"WHEN 'BOOLEAN' THEN CASE WHEN json_extract_string({j}, {path}) = 'true' THEN 1.0 ELSE 0.0 END "
        if booleans else ""
    )
    raw = f"TRY_CAST(json_extract_string({j}, {path}) AS DOUBLE)"
    return (
        f"(CASE json_type({j}, {path}) {bool_branch}"
        f"WHEN 'VARCHAR' THEN CASE WHEN isfinite({raw}) THEN {raw} END "
        f"WHEN 'DOUBLE' THEN CASE WHEN isfinite({raw}) THEN {raw} END "
        f"WHEN 'BIGINT' THEN {raw} WHEN 'UBIGINT' THEN {raw} WHEN 'HUGEINT' THEN {raw} END)"
    )


def json_object_nonempty(j: str) -> str:
    return f"(coalesce(json_valid({j}), false) AND json_type({j}) = 'OBJECT' AND json_array_length(json_keys({j})) > 0)"
