"""Jobs over the scored history: quality and health views, feature restore,
history lookups and the retraining input window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.columns import floor_to_seconds
from vigil.jobs.sqltext import clean_json, json_double, json_object_nonempty
from vigil.operators.features import restore_features as restore_features_frame
from vigil.operators.ordering import rolling_mean_rows
from vigil.operators.retraining import MIN_TRAINING_ROWS, SHADOW_ROWS, TRAINING_ROWS
from vigil.operators.scoring import adaptive_threshold as adaptive_threshold_frame
from vigil.plans.topk import newest_rows
from vigil.schemas import FEATURE_NAMES, SCORED_COLUMNS
from vigil.session import checkpoint_root
from vigil.sources.tables import read_history as scan_history
from vigil.sources.tables import read_table


def newest_first() -> list:
    """Newest scored event first: time descending, then event id descending, nulls last."""
    return [F.col("timestamp").desc(), F.col("event_id").desc_nulls_last()]


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scored_events")


def _flag() -> F.Column:
    return F.coalesce(F.col("is_anomaly"), F.lit(False))


def _label() -> F.Column:
    return F.coalesce(F.col("anomaly_label"), F.lit(0))


def prediction_error_frame(scored: DataFrame) -> DataFrame:
    """1 where the model's flag disagrees with the true label (nulls: false and 0)."""
    return scored.withColumn("error", (_flag().cast("int") != _label()).cast("int"))


def prediction_error(spark: SparkSession, root: str) -> DataFrame:
    return prediction_error_frame(_scored(spark, root)).select("timestamp", "event_id", "error")


PREDICTION_ERROR_SQL = """
SELECT timestamp, event_id, CAST(CAST(coalesce(is_anomaly, false) AS INTEGER) <> coalesce(anomaly_label, 0) AS INTEGER) AS error
FROM scored_events
"""


def flag_rate_by_phase(spark: SparkSession, root: str) -> DataFrame:
    """Flag rate against true anomaly rate per traffic phase."""
    return _scored(spark, root).groupBy("phase").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(_flag().cast("double")).alias("flag_rate"),
        F.avg((_label() == 1).cast("double")).alias("label_rate"),
        F.avg("threshold_used").alias("mean_threshold"),
    )


FLAG_RATE_BY_PHASE_SQL = """
SELECT phase, count(*) AS rows, avg(CAST(coalesce(is_anomaly, false) AS DOUBLE)) AS flag_rate,
       avg(CAST(coalesce(anomaly_label, 0) = 1 AS DOUBLE)) AS label_rate, avg(threshold_used) AS mean_threshold
FROM scored_events GROUP BY phase
"""


def model_quality_by_version(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, precision, recall and flag rate of each model version's flags."""
    s = _scored(spark, root)
    flag = _flag()
    pos = _label() == 1
    agg = s.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(flag.cast("int") == _label()).alias("_correct"),
        F.count_if(flag & pos).alias("_tp"),
        F.count_if(flag).alias("_flagged"),
        F.count_if(pos).alias("_positives"),
    )
    return agg.select(
        "model_version",
        "rows",
        (F.col("_correct") / F.col("rows")).alias("accuracy"),
        F.when(F.col("_flagged") > 0, F.col("_tp") / F.col("_flagged")).alias("precision"),
        F.when(F.col("_positives") > 0, F.col("_tp") / F.col("_positives")).alias("recall"),
        (F.col("_flagged") / F.col("rows")).alias("flag_rate"),
    )


MODEL_QUALITY_BY_VERSION_SQL = """
WITH s AS (SELECT model_version, coalesce(is_anomaly, false) AS f, coalesce(anomaly_label, 0) AS l FROM scored_events)
SELECT model_version, count(*) AS rows,
       count(*) FILTER (WHERE CAST(f AS INTEGER) = l) / count(*) AS accuracy,
       CASE WHEN count(*) FILTER (WHERE f) > 0 THEN count(*) FILTER (WHERE f AND l = 1) / count(*) FILTER (WHERE f) END AS precision,
       CASE WHEN count(*) FILTER (WHERE l = 1) > 0 THEN count(*) FILTER (WHERE f AND l = 1) / count(*) FILTER (WHERE l = 1) END AS recall,
       count(*) FILTER (WHERE f) / count(*) AS flag_rate
FROM s GROUP BY model_version
"""


def scored_history_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily volume, flags, labels, mean score and distinct users of the scored history."""
    s = _scored(spark, root)
    score = F.col("anomaly_score")
    finite = score.isNotNull() & ~F.isnan(score) & (F.abs(score) != F.lit(float("inf")))
    return s.groupBy(F.to_date("timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("is_anomaly")).alias("flagged"),
        F.count_if(F.col("anomaly_label") == 1).alias("labelled_anomalies"),
        F.avg(F.when(finite, score)).alias("mean_score"),
        F.countDistinct("user_id").alias("users"),
    )


SCORED_HISTORY_BY_DAY_SQL = """
SELECT CAST(timestamp AS DATE) AS event_date, count(*) AS events,
       count(*) FILTER (WHERE is_anomaly) AS flagged,
       count(*) FILTER (WHERE anomaly_label = 1) AS labelled_anomalies,
       avg(anomaly_score) FILTER (WHERE isfinite(anomaly_score)) AS mean_score,
       count(DISTINCT user_id) AS users
FROM scored_events GROUP BY 1
"""

# Upper bounds of the score histogram buckets; the last one takes everything.
SCORE_BOUNDS = [round(0.1 * i, 1) for i in range(11)]


def score_histogram_frame(scored: DataFrame, seconds: int = 60) -> DataFrame:
    """Cumulative counts of scores at or below each bound, per tumbling window.

    One pass computes all twelve counts per window as conditional counts
    (a partial aggregate), then the row is unpivoted into one row per bound.
    """
    s = scored.filter(F.col("anomaly_score").isNotNull()).withColumn(
        "window_start", floor_to_seconds("timestamp", seconds)
    )
    labels = [f"{b:.1f}" for b in SCORE_BOUNDS] + ["+Inf"]
    aggs = [F.count_if(F.col("anomaly_score") <= F.lit(b)).alias(f"c{i}") for i, b in enumerate(SCORE_BOUNDS)]
    aggs.append(F.count(F.lit(1)).alias(f"c{len(SCORE_BOUNDS)}"))
    wide = s.groupBy("window_start").agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(label).alias("le"), F.col(f"c{i}").alias("count")) for i, label in enumerate(labels)
    ]))
    return wide.select("window_start", stacked.alias("b")).select(
        "window_start",
        F.col("b.le").alias("le"),
        F.col("b.count").alias("count"),
        (F.col("b.count") / F.lit(float(seconds))).alias("rate_per_second"),
    )


def score_histogram(spark: SparkSession, root: str) -> DataFrame:
    return score_histogram_frame(_scored(spark, root))


SCORE_HISTOGRAM_SQL = """
WITH s AS (
  SELECT TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds((epoch_us(timestamp) // 60000000) * 60000000) AS window_start,
         anomaly_score FROM scored_events WHERE anomaly_score IS NOT NULL),
b AS (SELECT * FROM (VALUES ('0.0', 0.0), ('0.1', 0.1), ('0.2', 0.2), ('0.3', 0.3), ('0.4', 0.4), ('0.5', 0.5),
                            ('0.6', 0.6), ('0.7', 0.7), ('0.8', 0.8), ('0.9', 0.9), ('1.0', 1.0), ('+Inf', 'inf'::DOUBLE)) t(le, bound))
SELECT window_start, le, count(*) FILTER (WHERE anomaly_score <= bound) AS count,
       count(*) FILTER (WHERE anomaly_score <= bound) / 60.0 AS rate_per_second
FROM s, b GROUP BY window_start, le
"""


def score_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 1000) -> DataFrame:
    """Approximate daily p50, p95 and p99 of anomaly scores.

    ``percentile_approx`` keeps a mergeable quantile summary per partition,
    so the daily answer needs no sort of the day's scores; its rank error is
    at most ``n / accuracy``.
    """
    s = _scored(spark, root).filter(F.col("anomaly_score").isNotNull())
    q = F.percentile_approx("anomaly_score", [0.5, 0.95, 0.99], accuracy)
    return (
        s.groupBy(F.to_date("timestamp").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("event_date", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))
    )


def restore_features(spark: SparkSession, root: str) -> DataFrame:
    """The eleven model features of every stored scored event."""
    return restore_features_frame(_scored(spark, root)).select("timestamp", "event_id", "features")


_J = clean_json("features_json")
#: The feature vector of a row with a stored ``amount`` and its features ``j``.
RESTORED_VECTOR_SQL = f"""
  CASE WHEN {json_object_nonempty('j')} THEN
    [{', '.join(f"coalesce({json_double('j', k)}, 0.0)" for k in FEATURE_NAMES)}]
  ELSE
    [{', '.join(
        "CASE WHEN isfinite(amount) THEN amount ELSE 0.0 END" if k == "amount"
        else {"location_match": "0.5", "device_known": "0.5", "hour_of_day": "12.0", "day_of_week": "3.0"}.get(k, "0.0")
        for k in FEATURE_NAMES)}]
  END"""
RESTORE_FEATURES_SQL = f"""
WITH s AS (SELECT timestamp, event_id, amount, {_J} AS j FROM scored_events)
SELECT timestamp, event_id, {RESTORED_VECTOR_SQL} AS features FROM s
"""


def read_history(
    spark: SparkSession,
    root: str,
    since: str = "2026-03-10T00:00:00Z",
    until: str = "2026-03-17T00:00:00Z",
    user_id: int = 7,
    is_anomaly: bool = True,
) -> DataFrame:
    """One user's flagged scored events in ``[since, until)``, newest first.

    All four predicates are pushed into the Parquet scan.
    """
    rows = scan_history(
        spark, root, "scored_events", since=since, until=until, user_id=user_id, is_anomaly=is_anomaly
    )
    return rows.orderBy(F.col("timestamp").desc()).select(*SCORED_COLUMNS)


READ_HISTORY_SQL = f"""
SELECT {', '.join(SCORED_COLUMNS)} FROM scored_events
WHERE timestamp >= TIMESTAMPTZ '2026-03-10 00:00:00+00' AND timestamp < TIMESTAMPTZ '2026-03-17 00:00:00+00'
  AND user_id = 7 AND is_anomaly
ORDER BY timestamp DESC
"""


def training_window_frame(scored: DataFrame, n: int = TRAINING_ROWS, minimum: int = MIN_TRAINING_ROWS):
    """(newest ``n`` rows, outcome): the outcome is 'insufficient_data' under ``minimum`` rows."""
    rows, total = newest_rows(scored, n, "timestamp", newest_first(), minimum=minimum)
    outcome = "insufficient_data" if total < minimum else "ok"
    return rows, outcome


def training_window(spark: SparkSession, root: str, outcomes: str | None = None) -> DataFrame:
    """The newest 50,000 scored events, or nothing when the table has under 500 rows.

    In the second case the outcome ``insufficient_data`` is added to the
    Parquet table ``outcomes``; by default, one in the work folder.
    """
    rows, outcome = training_window_frame(_scored(spark, root))
    if outcome != "ok":
        spark.range(1).select(F.current_timestamp().alias("decided_at"), F.lit(outcome).alias("outcome")).write.mode(
            "append").parquet(outcomes or f"{checkpoint_root(spark)}/vigil-training-outcomes")
    return rows.select(*SCORED_COLUMNS)


TRAINING_WINDOW_SQL = f"""
SELECT {', '.join(SCORED_COLUMNS)} FROM scored_events
WHERE (SELECT count(*) FROM scored_events) >= 500
ORDER BY timestamp DESC, event_id DESC NULLS LAST LIMIT 50000
"""


def shadow_slice(spark: SparkSession, root: str) -> DataFrame:
    """The 200 newest rows of the training window."""
    rows, _ = training_window_frame(_scored(spark, root), n=SHADOW_ROWS)
    return rows.select(*SCORED_COLUMNS)


SHADOW_SLICE_SQL = f"""
SELECT {', '.join(SCORED_COLUMNS)} FROM scored_events
WHERE (SELECT count(*) FROM scored_events) >= 500
ORDER BY timestamp DESC, event_id DESC NULLS LAST LIMIT 200
"""


def challenger_moments(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean and sample variance of the amount feature over the training window."""
    window, _ = training_window_frame(_scored(spark, root))
    amount = F.col("features")[0]
    return restore_features_frame(window).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.avg(amount).alias("mean"),
        F.var_samp(amount).alias("variance"),
    )


CHALLENGER_MOMENTS_SQL = f"""
WITH w AS (
  SELECT amount, {_J} AS j FROM scored_events
  WHERE (SELECT count(*) FROM scored_events) >= 500
  ORDER BY timestamp DESC, event_id DESC NULLS LAST LIMIT 50000),
a AS (SELECT CASE WHEN {json_object_nonempty('j')} THEN coalesce({json_double('j', 'amount')}, 0.0)
                  ELSE CASE WHEN isfinite(amount) THEN amount ELSE 0.0 END END AS x FROM w)
SELECT count(*) AS n_samples, avg(x) AS mean, var_samp(x) AS variance FROM a
"""


def event_rates(spark: SparkSession, root: str, seconds: int = 60) -> DataFrame:
    """Produced, scored and flagged events per second in one-minute windows.

    Each side is aggregated to one row per window before the two are joined,
    so the join handles window counts, not events.
    """
    produced = (
        read_table(spark, root, "txn_events")
        .groupBy(floor_to_seconds("received_at", seconds).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("produced"))
    )
    scored = (
        _scored(spark, root)
        .groupBy(floor_to_seconds("timestamp", seconds).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("scored"), F.count_if(F.col("is_anomaly")).alias("flagged"))
    )
    both = produced.join(scored, "window_start", "full_outer")
    per_sec = float(seconds)
    return both.select(
        "window_start",
        (F.coalesce(F.col("produced"), F.lit(0)) / per_sec).alias("produced_per_second"),
        (F.coalesce(F.col("scored"), F.lit(0)) / per_sec).alias("scored_per_second"),
        (F.coalesce(F.col("flagged"), F.lit(0)) / per_sec).alias("flagged_per_second"),
    )


EVENT_RATES_SQL = """
WITH p AS (SELECT epoch_us(received_at) // 60000000 AS w, count(*) AS produced FROM txn_events GROUP BY 1),
s AS (SELECT epoch_us(timestamp) // 60000000 AS w, count(*) AS scored, count(*) FILTER (WHERE is_anomaly) AS flagged
      FROM scored_events GROUP BY 1)
SELECT TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(coalesce(p.w, s.w) * 60000000) AS window_start,
       coalesce(produced, 0) / 60.0 AS produced_per_second, coalesce(scored, 0) / 60.0 AS scored_per_second,
       coalesce(flagged, 0) / 60.0 AS flagged_per_second
FROM p FULL OUTER JOIN s ON p.w = s.w
"""


SCORED_ORDER = ["timestamp", "event_id"]


def rolling_flag_rate(spark: SparkSession, root: str, rows: int = 1000, min_rows: int = 100) -> DataFrame:
    """Share of the last 1,000 scored events whose score exceeded the threshold in force."""
    s = _scored(spark, root).select(*SCORED_ORDER, "anomaly_score", "threshold_used")
    exceeded = F.coalesce(F.col("anomaly_score") > F.col("threshold_used"), F.lit(False)).cast("int")
    rated = rolling_mean_rows(s, exceeded, "timestamp", SCORED_ORDER, rows, "flag_rate", min_rows=min_rows)
    return rated.select("timestamp", "event_id", "flag_rate")


ROLLING_FLAG_RATE_SQL = """
SELECT timestamp, event_id,
       CASE WHEN row_number() OVER w >= 100 THEN
         avg(CAST(coalesce(anomaly_score > threshold_used, false) AS INTEGER)) OVER (w ROWS BETWEEN 999 PRECEDING AND CURRENT ROW)
       END AS flag_rate
FROM scored_events WINDOW w AS (ORDER BY timestamp, event_id NULLS FIRST)
"""


# Numeric code of each traffic phase on the status panel.
PHASE_CODES = {"normal": 0, "drift": 1, "attack": 2}


def current_status(spark: SparkSession, root: str, recent: int = 1000) -> DataFrame:
    """Latest model version, threshold and phase, and the flag rate of the last 1,000 events.

    The latest non-null value of each column is a ``max_by`` over the
    (timestamp, event_id) order, a partial aggregate; the recent flag rate
    reads only the newest rows, found by per-bucket counts.
    """
    s = _scored(spark, root)
    order = F.struct("timestamp", "event_id")

    def latest(c: str) -> F.Column:
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order))

    newest, _ = newest_rows(s, recent, "timestamp", newest_first())
    summary = s.select(
        "timestamp", "model_version", "threshold_used", "phase", "event_id",
        F.lit(None).cast("double").alias("_flag"),
    ).unionByName(
        newest.select(
            F.lit(None).cast("timestamp").alias("timestamp"),
            F.lit(None).cast("int").alias("model_version"),
            F.lit(None).cast("double").alias("threshold_used"),
            F.lit(None).cast("string").alias("phase"),
            F.lit(None).cast("string").alias("event_id"),
            F.coalesce(F.col("is_anomaly"), F.lit(False)).cast("double").alias("_flag"),
        )
    )
    code = None
    for name, value in PHASE_CODES.items():
        c = F.col("phase") == F.lit(name)
        code = F.when(c, F.lit(value)) if code is None else code.when(c, F.lit(value))
    return summary.agg(
        F.max("timestamp").alias("as_of"),
        latest("model_version").alias("model_version"),
        latest("threshold_used").alias("threshold"),
        (F.avg("_flag") * F.lit(100.0)).alias("flag_rate_pct"),
        latest("phase").alias("phase"),
    ).withColumn("phase_code", code)


CURRENT_STATUS_SQL = """
WITH o AS (SELECT *, row_number() OVER (ORDER BY timestamp DESC, event_id DESC NULLS LAST) AS back FROM scored_events)
SELECT max(timestamp) AS as_of,
       arg_max(model_version, (timestamp, event_id)) FILTER (WHERE model_version IS NOT NULL) AS model_version,
       arg_max(threshold_used, (timestamp, event_id)) FILTER (WHERE threshold_used IS NOT NULL) AS threshold,
       100.0 * avg(CAST(coalesce(is_anomaly, false) AS DOUBLE)) FILTER (WHERE back <= 1000) AS flag_rate_pct,
       arg_max(phase, (timestamp, event_id)) FILTER (WHERE phase IS NOT NULL) AS phase,
       CASE arg_max(phase, (timestamp, event_id)) FILTER (WHERE phase IS NOT NULL)
         WHEN 'normal' THEN 0 WHEN 'drift' THEN 1 WHEN 'attack' THEN 2 END AS phase_code
FROM o
"""


def adaptive_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Re-run the self-adjusting alert threshold over the stored scores."""
    return adaptive_threshold_frame(_scored(spark, root)).select(
        "timestamp", "event_id", "anomaly_score", "threshold", "is_anomaly"
    )


ADAPTIVE_THRESHOLD_SQL = """
WITH RECURSIVE s AS (
  SELECT timestamp, event_id, anomaly_score, coalesce(anomaly_score, 0.0) AS sc,
         row_number() OVER (ORDER BY timestamp, event_id NULLS FIRST) AS rn
  FROM scored_events),
r AS (
  SELECT 0::BIGINT AS rn, 0.7::DOUBLE AS thr, []::INTEGER[] AS bits
  UNION ALL
  SELECT x.rn,
         CASE WHEN len(x.bits2) >= 100 AND list_sum(x.bits2) / len(x.bits2) > 0.05 THEN least(0.95::DOUBLE, x.thr + 0.01::DOUBLE)
              WHEN len(x.bits2) >= 100 AND list_sum(x.bits2) / len(x.bits2) < 0.001 THEN greatest(0.5::DOUBLE, x.thr - 0.01::DOUBLE)
              ELSE x.thr END,
         x.bits2
  FROM (SELECT s.rn, r.thr,
               list_append(CASE WHEN len(r.bits) >= 1000 THEN r.bits[2:] ELSE r.bits END,
                           CAST(s.sc > r.thr AS INTEGER)) AS bits2
        FROM r JOIN s ON s.rn = r.rn + 1) x)
SELECT s.timestamp, s.event_id, s.anomaly_score, round(r.thr, 4) AS threshold, s.sc > r.thr AS is_anomaly
FROM r JOIN s ON s.rn = r.rn
"""
