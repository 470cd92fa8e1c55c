"""Alert-router and cooldown jobs: de-duplication, routing, outcomes,
notifications, retraining triggers and the stand-in alert backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.alerts import severity
from vigil.functions.columns import round_half_away
from vigil.jobs.alerting import ICON_SQL, RANK_SQL
from vigil.jobs.sqltext import ENRICHED, clean_json, json_double
from vigil.jobs.transactions import TXN_ORDER
from vigil.operators import alerts as A
from vigil.operators.drift import retrain_triggers
from vigil.operators.enrich import enrich
from vigil.operators.ordering import deviation_score
from vigil.operators.router import notify, route_batch
from vigil.plans.blocks import in_order
from vigil.schemas import ALERT_COLUMNS, ALERT_FEATURE_NAMES
from vigil.session import fresh_folder
from vigil.sources.sinks import read_history_table
from vigil.sources.tables import read_table

TTL_SQL = "CASE severity WHEN 'LOW' THEN 600 WHEN 'MEDIUM' THEN 300 WHEN 'HIGH' THEN 120 WHEN 'CRITICAL' THEN 60 ELSE 600 END"
SEVERITY_SQL = (
    "CASE WHEN coalesce(anomaly_score, 0) >= 0.95 THEN 'CRITICAL' WHEN coalesce(anomaly_score, 0) >= 0.90 THEN 'HIGH' "
    "WHEN coalesce(anomaly_score, 0) >= 0.80 THEN 'MEDIUM' ELSE 'LOW' END"
)


def ttl_chain_sql(source: str, keys: list[str], order: str, time_col: str, ttl: str) -> str:
    """Reference SQL for TTL suppression: a recursive walk from each key's first
    row along 'first later row at least one TTL after'."""
    part = f"PARTITION BY {', '.join(keys)}" if keys else ""

    def match(a: str, b: str) -> str:
        conds = [f"{a}.{k} IS NOT DISTINCT FROM {b}.{k}" for k in keys]
        return " AND ".join(conds) if conds else "TRUE"

    key_sel = ", ".join(f"n.{k}" for k in keys)
    key_sel = key_sel + ", " if key_sel else ""
    key_first = ", ".join(keys) + ", " if keys else ""
    return f"""
WITH RECURSIVE src AS ({source}),
f AS (SELECT *, row_number() OVER ({part} ORDER BY {order}) AS _rn, {ttl} AS _ttl FROM src),
nx AS (SELECT a.*, (SELECT min(b._rn) FROM f b WHERE {match('a', 'b')}
                    AND b.{time_col} >= a.{time_col} + to_microseconds(CAST(a._ttl AS BIGINT) * 1000000)) AS _next
       FROM f a),
chain AS (SELECT {key_first}_rn, _next FROM nx WHERE _rn = 1
          UNION ALL
          SELECT {key_sel}n._rn, n._next FROM chain c JOIN nx n ON {match('c', 'n')} AND n._rn = c._next),
kept AS (SELECT nx.* FROM nx JOIN chain c ON {match('nx', 'c')} AND nx._rn = c._rn)
"""


def dedup_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Stored alerts with repeats suppressed: one per (user, severity) per TTL."""
    return A.dedup_alerts(read_table(spark, root, "alerts")).select(*ALERT_COLUMNS)


DEDUP_ALERTS_SQL = ttl_chain_sql(
    "SELECT * FROM alerts", ["user_id", "severity"], "timestamp, event_id NULLS FIRST", "timestamp", TTL_SQL
) + f"SELECT {', '.join(ALERT_COLUMNS)} FROM kept"


def route_alerts(spark: SparkSession, root: str, send=None, minimum: str = "HIGH") -> DataFrame:
    """The alert-router job over the scored history: graded, de-duplicated alert records.

    Fired alerts are appended to a history table, which is the result, and
    those at or above ``minimum`` are notified through ``send``.  What was fired,
    suppressed, sent and failed is counted in a table beside it.
    """
    folder = fresh_folder(spark, "alert-router")
    route_batch(read_table(spark, root, "scored_events"), folder, send=send, minimum=minimum)
    return read_history_table(spark, f"{folder}/alerts").select(*ALERT_COLUMNS)


_FLAGGED_SQL = f"SELECT *, {SEVERITY_SQL} AS severity FROM scored_events WHERE coalesce(is_anomaly, false)"
_JSON = clean_json("features_json")
ROUTE_ALERTS_SQL = ttl_chain_sql(
    _FLAGGED_SQL, ["user_id", "severity"], "timestamp, event_id NULLS FIRST", "timestamp", TTL_SQL
) + f"""
SELECT timestamp, event_id, user_id, anomaly_score, severity, amount, phase,
       CAST(json_object({', '.join(f"'{k}', {json_double('_j', k, booleans=False)}" for k in ALERT_FEATURE_NAMES)})
            AS VARCHAR) AS features_json
FROM (SELECT *, {_JSON} AS _j FROM kept)
"""


def alert_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Flagged events, fired alerts, suppressed repeats and alerts due a notification."""
    return A.alert_outcomes(read_table(spark, root, "scored_events"))


ALERT_OUTCOMES_SQL = ttl_chain_sql(
    _FLAGGED_SQL, ["user_id", "severity"], "timestamp, event_id NULLS FIRST", "timestamp", TTL_SQL
) + f"""
SELECT (SELECT count(*) FROM nx) AS flagged, (SELECT count(*) FROM kept) AS fired,
       (SELECT count(*) FROM nx) - (SELECT count(*) FROM kept) AS suppressed,
       (SELECT count(*) FROM kept WHERE severity IN ('HIGH', 'CRITICAL')) AS notify
"""


def deliver_notifications(spark: SparkSession, root: str, send=None, minimum: str = "HIGH") -> DataFrame:
    """Notify routed alerts at or above the minimum severity; record each delivery.

    The registered job has no webhook configured, so every alert is logged;
    pass ``send`` to deliver through a real or stub endpoint.  The result is
    the stored status table, so reading it again sends nothing.
    """
    folder = fresh_folder(spark, "notifications")
    notify(A.route_alerts(read_table(spark, root, "scored_events")), folder, 0, send, minimum)
    return read_history_table(spark, f"{folder}/deliveries").select("event_id", "severity", "text", "status")


DELIVER_NOTIFICATIONS_SQL = ttl_chain_sql(
    _FLAGGED_SQL, ["user_id", "severity"], "timestamp, event_id NULLS FIRST", "timestamp", TTL_SQL
) + f"""
SELECT event_id, severity,
  {ICON_SQL} || ' *' || severity || '* | Score: `' ||
  printf('%.3f', round(CAST(CAST(coalesce(anomaly_score, 0.0) AS VARCHAR) AS DECIMAL(38,12)), 3)) ||
  '` | Amount: `$' ||
  printf('%.2f', round(CAST(CAST(coalesce(amount, 0.0) AS VARCHAR) AS DECIMAL(38,12)), 2)) ||
  '` | User: `' || coalesce(CAST(user_id AS VARCHAR), 'None') ||
  '` | Phase: `' || coalesce(phase, 'unknown') ||
  '` | `' || strftime(timestamp, '%Y-%m-%dT%H:%M:%S.%fZ') || '`' AS text,
  'logged' AS status
FROM kept WHERE {RANK_SQL.format(c='severity')} >= 2
"""


def retrain_triggers_from_drift(spark: SparkSession, root: str) -> DataFrame:
    """Retraining triggers from stored drift events, with one shared 300 s cooldown."""
    return retrain_triggers(read_table(spark, root, "drift_events"))


ORDINAL_SQL = (
    "CASE feature WHEN 'amount' THEN 0 WHEN 'amount_zscore' THEN 1 WHEN 'anomaly_score' THEN 2 "
    "WHEN 'error_rate' THEN 3 ELSE 4 END"
)
RETRAIN_TRIGGERS_FROM_DRIFT_SQL = ttl_chain_sql(
    f"SELECT *, {ORDINAL_SQL} AS ordinal FROM drift_events", [], "timestamp, ordinal", "timestamp", "300"
) + """
SELECT timestamp, drift_type AS reason, CASE WHEN drift_type = 'concept' THEN 'high' ELSE 'medium' END AS urgency
FROM kept
"""

# Stand-in score: a SQL-expressible blend of the risk count and the deviation score.
STANDIN_BASE = 0.5
STANDIN_RISK_WEIGHT = 0.08
STANDIN_DEVIATION_WEIGHT = 0.3
STANDIN_THRESHOLD = 0.7


def standin_alert_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Alerts over raw transactions in one batch, scored with the SQL-expressible stand-in.

    Enrich, add the global deviation score, blend, flag above 0.7, grade and
    de-duplicate per (user, severity) in transaction order.
    """
    enriched = enrich(read_table(spark, root, "txn_events")).select(*TXN_ORDER, "user_id", "amount", "phase", "risk_score_raw")
    # A place of their own keeps copies of one row in the same order in both steps.
    dev = deviation_score(in_order(enriched, TXN_ORDER, part="part"), "amount", "event_time", ["position"], bucket=F.col("part"))
    score = round_half_away(
        F.least(
            F.lit(1.0),
            F.lit(STANDIN_BASE)
            + F.lit(STANDIN_RISK_WEIGHT) * F.col("risk_score_raw")
            + F.lit(STANDIN_DEVIATION_WEIGHT) * F.col("deviation_score"),
        ),
        6,
    )
    flagged = dev.withColumn("anomaly_score", score).filter(F.col("anomaly_score") > STANDIN_THRESHOLD)
    graded = flagged.withColumn("severity", severity("anomaly_score"))
    kept = A.dedup_alerts(graded, time_col="event_time", tiebreak=("position",))
    return kept.select("event_time", "event_id", "user_id", "anomaly_score", "severity", "amount", "phase")


STANDIN_ALERT_BACKFILL_SQL = ttl_chain_sql(
    f"""
    SELECT *, {SEVERITY_SQL} AS severity FROM (
      SELECT *, CAST(round(CAST(CAST(least(1.0, 0.5 + 0.08 * risk_score_raw + 0.3 * dev) AS VARCHAR) AS DECIMAL(38,12)), 6)
                     AS DOUBLE) AS anomaly_score
      FROM (
        SELECT *, CASE WHEN _dn < 2 OR _dv IS NULL OR _dv <= 0 THEN 0.0
                       ELSE least(1.0, abs(amount - _dm) / sqrt(_dv) / 10.0) END AS dev
        FROM (SELECT *, count(*) OVER w AS _dn, avg(amount) OVER w AS _dm, var_samp(amount) OVER w AS _dv
              FROM ({ENRICHED})
              WINDOW w AS (ORDER BY event_time, event_id, kafka_partition, kafka_offset
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))))
    WHERE anomaly_score > 0.7
    """,
    ["user_id", "severity"],
    "event_time, event_id NULLS FIRST, kafka_partition, kafka_offset, _dn",
    "event_time",
    TTL_SQL,
) + "SELECT event_time, event_id, user_id, anomaly_score, severity, amount, phase FROM kept"
