"""Drift-detector jobs over the scored history and stored drift events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.columns import floor_to_seconds, seconds_between
from vigil.jobs.routing import ORDINAL_SQL
from vigil.operators.drift import (
    adwin_drift as adwin_detector,
)
from vigil.operators.drift import (
    data_drift_inputs,
    ddm_drift,
    merge_drifts,
    retrain_triggers,
)
from vigil.operators.features import restore_features
from vigil.operators.ordering import phase_changes
from vigil.plans.asof import range_lookup
from vigil.session import checkpoint_root
from vigil.sources.tables import read_table

SCORED_ORDER = ["timestamp", "event_id"]


def ddm_error_drift(spark: SparkSession, root: str) -> DataFrame:
    """Concept drifts of the model's error rate over the scored history, one detector."""
    return ddm_drift(read_table(spark, root, "scored_events")).select(
        "timestamp", "event_id", "drift_type", "feature", "detector"
    )


_DDM_CORE = """
WITH RECURSIVE e AS (
  SELECT timestamp, event_id,
         CAST(CAST(coalesce(is_anomaly, false) AS INTEGER) <> coalesce(anomaly_label, 0) AS INTEGER) AS err,
         row_number() OVER (ORDER BY timestamp, event_id NULLS FIRST) AS rn
  FROM scored_events),
r AS (
  SELECT 0::BIGINT AS rn, 0::BIGINT AS n, 0::BIGINT AS errs, 'inf'::DOUBLE AS pmin, 'inf'::DOUBLE AS smin, false AS fired
  UNION ALL
  SELECT e.rn,
    CASE WHEN fire THEN 0 ELSE n1 END, CASE WHEN fire THEN 0 ELSE e1 END,
    CASE WHEN fire THEN 'inf'::DOUBLE ELSE pmin1 END, CASE WHEN fire THEN 'inf'::DOUBLE ELSE smin1 END, fire
  FROM (
    SELECT r.rn AS prev_rn, n1, e1, pmin1, smin1, (n1 >= 30 AND p + s > pmin1 + 3 * smin1) AS fire
    FROM (
      SELECT r.rn, r.n + 1 AS n1, r.errs + e.err AS e1,
             (r.errs + e.err) / (r.n + 1) AS p,
             sqrt(((r.errs + e.err) / (r.n + 1)) * (1 - (r.errs + e.err) / (r.n + 1)) / (r.n + 1)) AS s,
             r.pmin, r.smin
      FROM r JOIN e ON e.rn = r.rn + 1) r
    CROSS JOIN LATERAL (SELECT
      CASE WHEN n1 >= 30 AND p + s < r.pmin + r.smin THEN p ELSE r.pmin END AS pmin1,
      CASE WHEN n1 >= 30 AND p + s < r.pmin + r.smin THEN s ELSE r.smin END AS smin1)
  ) x JOIN e ON e.rn = x.prev_rn + 1)
"""

DDM_ERROR_DRIFT_SQL = _DDM_CORE + """
SELECT e.timestamp, e.event_id, 'concept' AS drift_type, 'error_rate' AS feature, 'DDM' AS detector
FROM r JOIN e ON e.rn = r.rn WHERE r.fired
"""


def adwin_drift(spark: SparkSession, root: str) -> DataFrame:
    """Data drifts in the mean of amount, amount z-score and anomaly score (one ADWIN each)."""
    scored = restore_features(read_table(spark, root, "scored_events"))
    inputs = data_drift_inputs(scored, F.col("features")[1])
    hits = adwin_detector(inputs, keys=["feature"])
    return hits.select(
        "timestamp", "event_id", F.lit("data").alias("drift_type"), "feature", F.lit("ADWIN").alias("detector")
    )


def merge_drift_events(spark: SparkSession, root: str) -> DataFrame:
    """Stored drift records merged with freshly detected concept drifts, numbered in order."""
    stored = read_table(spark, root, "drift_events")
    concept = ddm_drift(read_table(spark, root, "scored_events"))
    return merge_drifts(stored, concept)


MERGE_DRIFT_EVENTS_SQL = _DDM_CORE + f""",
m AS (
  SELECT timestamp, drift_type, feature, detector FROM drift_events
  UNION ALL
  SELECT e.timestamp, 'concept', 'error_rate', 'DDM' FROM r JOIN e ON e.rn = r.rn WHERE r.fired)
SELECT row_number() OVER (ORDER BY timestamp, {ORDINAL_SQL}) AS seq, timestamp, drift_type, feature, detector,
       CAST({ORDINAL_SQL} AS INTEGER) AS ordinal
FROM m
"""


def drift_counts(spark: SparkSession, root: str, seconds: int = 300) -> DataFrame:
    """Drift events per five-minute window, type and feature, with the running total."""
    d = read_table(spark, root, "drift_events")
    per_window = d.groupBy(floor_to_seconds("timestamp", seconds).alias("window_start"), "drift_type", "feature").agg(
        F.count(F.lit(1)).alias("drifts")
    )
    running = Window.partitionBy("drift_type", "feature").orderBy("window_start").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return per_window.withColumn("total_to_date", F.sum("drifts").over(running))


DRIFT_COUNTS_SQL = """
WITH w AS (
  SELECT TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds((epoch_us(timestamp) // 300000000) * 300000000) AS window_start,
         drift_type, feature, count(*) AS drifts
  FROM drift_events GROUP BY ALL)
SELECT *, sum(drifts) OVER (PARTITION BY drift_type, feature ORDER BY window_start
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_to_date
FROM w
"""


def time_since_drift(
    spark: SparkSession,
    root: str,
    as_of: str = "2026-03-20T00:00:00Z",
    start: str = "2026-03-02T00:00:00Z",
) -> DataFrame:
    """Seconds since the last drift at ``as_of``, or since ``start`` when there was none."""
    d = read_table(spark, root, "drift_events")
    as_of_c = F.lit(as_of).cast("timestamp")
    last = d.filter(F.col("timestamp") <= as_of_c).agg(F.max("timestamp").alias("last_drift"))
    return last.select(
        as_of_c.alias("as_of"),
        "last_drift",
        seconds_between(as_of_c, F.coalesce(F.col("last_drift"), F.lit(start).cast("timestamp"))).alias("seconds"),
    )


TIME_SINCE_DRIFT_SQL = """
SELECT TIMESTAMPTZ '2026-03-20 00:00:00+00' AS as_of, max(timestamp) AS last_drift,
       (epoch_us(TIMESTAMPTZ '2026-03-20 00:00:00+00')
        - epoch_us(coalesce(max(timestamp), TIMESTAMPTZ '2026-03-02 00:00:00+00'))) / 1000000.0 AS seconds
FROM drift_events WHERE timestamp <= TIMESTAMPTZ '2026-03-20 00:00:00+00'
"""


def drift_detection_delay(spark: SparkSession, root: str) -> DataFrame:
    """How long after each traffic phase change the first drift was recorded.

    Phase changes come from the scored history in order; each drift is
    placed in the change interval containing it by an as-of range lookup.
    """
    scored = read_table(spark, root, "scored_events").filter(F.col("phase").isNotNull())
    changes = phase_changes(scored.select("timestamp", "event_id", "phase"), "timestamp", [*SCORED_ORDER, "phase"]).select(
        "event_number", F.col("timestamp").alias("change_time"), "phase"
    )
    # Of changes at one time, all but the last have an empty interval and so no drift.
    intervals = changes.withColumn("next_change", F.lead("change_time").over(Window.orderBy("event_number")))
    drifts = read_table(spark, root, "drift_events").select(F.col("timestamp").alias("drift_time"))
    placed = range_lookup(drifts, intervals, "drift_time", "change_time", "next_change")
    first = placed.groupBy("event_number").agg(F.min("drift_time").alias("first_drift"))
    return intervals.join(first, "event_number", "left").select(
        "change_time",
        "phase",
        "first_drift",
        seconds_between("first_drift", "change_time").alias("delay_seconds"),
    )


DRIFT_DETECTION_DELAY_SQL = """
WITH n AS (
  SELECT timestamp, phase, row_number() OVER (ORDER BY timestamp, event_id NULLS FIRST, phase) AS rn
  FROM scored_events WHERE phase IS NOT NULL),
o AS (SELECT *, coalesce(lag(phase) OVER (ORDER BY rn), 'normal') AS prev FROM n),
c AS (SELECT timestamp AS change_time, phase, lead(timestamp) OVER (ORDER BY rn) AS next_change FROM o WHERE phase <> prev)
SELECT change_time, phase, first_drift, (epoch_us(first_drift) - epoch_us(change_time)) / 1000000.0 AS delay_seconds
FROM (SELECT change_time, phase,
             (SELECT min(d.timestamp) FROM drift_events d
              WHERE d.timestamp >= c.change_time AND (c.next_change IS NULL OR d.timestamp < c.next_change)) AS first_drift
      FROM c)
"""


def detect_drift(spark: SparkSession, root: str) -> DataFrame:
    """The drift-detector job: data drifts (ADWIN on three features) and concept
    drifts (DDM on the error rate) over the scored history, each marked with
    whether it raised a retraining trigger under the shared cooldown."""
    data = adwin_drift(spark, root)
    concept = ddm_error_drift(spark, root)
    checkpoint_root(spark)
    drifts = data.unionByName(concept).checkpoint()
    triggers = retrain_triggers(drifts).select("timestamp", F.col("reason").alias("drift_type"), F.lit(1).alias("place"))
    triggers = triggers.distinct().withColumn("triggered_retrain", F.lit(True))
    # Of several drifts of one type at one time, the first raised the trigger.
    same = Window.partitionBy("timestamp", "drift_type").orderBy("event_id", "feature", "detector")
    placed = drifts.withColumn("place", F.row_number().over(same))
    return placed.join(triggers, ["timestamp", "drift_type", "place"], "left").select(
        "timestamp", "event_id", "drift_type", "feature", "detector",
        F.coalesce(F.col("triggered_retrain"), F.lit(False)).alias("triggered_retrain"),
    )
