"""Jobs over the stored alerts: routing, message text, dashboard panels and
the alert history archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.alerts import message_text, minimum_rank, severity_rank
from vigil.functions.columns import floor_to_seconds
from vigil.schemas import ALERT_COLUMNS
from vigil.session import fresh_folder
from vigil.sources.sinks import append_history, read_history_table
from vigil.sources.tables import read_table

ICON_SQL = (
    "CASE severity WHEN 'LOW' THEN '⚠️' WHEN 'MEDIUM' THEN '\U0001f536' "
    "WHEN 'HIGH' THEN '\U0001f6a8' WHEN 'CRITICAL' THEN '\U0001f198' ELSE '\U0001f6a8' END"
)
RANK_SQL = "CASE {c} WHEN 'LOW' THEN 0 WHEN 'MEDIUM' THEN 1 WHEN 'HIGH' THEN 2 WHEN 'CRITICAL' THEN 3 ELSE 0 END"


def route_by_severity_frame(alerts: DataFrame, minimum: str | None) -> DataFrame:
    """Alerts whose severity ranks at or above the configured minimum."""
    return alerts.filter(severity_rank("severity") >= F.lit(minimum_rank(minimum)))


def route_by_severity(spark: SparkSession, root: str, minimum: str = " medium ") -> DataFrame:
    """Stored alerts at or above a minimum severity typed by a user (trimmed, any case)."""
    return route_by_severity_frame(read_table(spark, root, "alerts"), minimum).select(*ALERT_COLUMNS)


ROUTE_BY_SEVERITY_SQL = f"""
SELECT {', '.join(ALERT_COLUMNS)} FROM alerts WHERE {RANK_SQL.format(c='severity')} >= 1
"""


def alert_message(spark: SparkSession, root: str) -> DataFrame:
    """The notification text of every stored alert."""
    a = read_table(spark, root, "alerts")
    return a.select(
        "timestamp",
        "event_id",
        "severity",
        message_text("severity", "anomaly_score", "amount", "user_id", "phase", "timestamp").alias("text"),
    )


ALERT_MESSAGE_SQL = f"""
SELECT timestamp, event_id, severity,
  {ICON_SQL} || ' *' || severity || '* | Score: `' ||
  printf('%.3f', round(CAST(CAST(coalesce(anomaly_score, 0.0) AS VARCHAR) AS DECIMAL(38,12)), 3)) ||
  '` | Amount: `$' ||
  printf('%.2f', round(CAST(CAST(coalesce(amount, 0.0) AS VARCHAR) AS DECIMAL(38,12)), 2)) ||
  '` | User: `' || coalesce(CAST(user_id AS VARCHAR), 'None') ||
  '` | Phase: `' || coalesce(phase, 'unknown') ||
  '` | `' || strftime(timestamp, '%Y-%m-%dT%H:%M:%S.%fZ') || '`' AS text
FROM alerts
"""


def recent_alerts(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` newest alerts for the dashboard table (a top-k, planned as one)."""
    a = read_table(spark, root, "alerts")
    return (
        a.orderBy(F.col("timestamp").desc(), F.col("event_id").desc_nulls_last())
        .limit(n)
        .select("timestamp", "user_id", "severity", "amount", "anomaly_score")
    )


RECENT_ALERTS_SQL = """
SELECT timestamp, user_id, severity, amount, anomaly_score FROM alerts
ORDER BY timestamp DESC, event_id DESC NULLS LAST LIMIT 20
"""


def alert_counts_frame(alerts: DataFrame, seconds: int = 300) -> DataFrame:
    """Alerts per tumbling window and severity, with the rate per second."""
    return (
        alerts.withColumn("window_start", floor_to_seconds("timestamp", seconds))
        .groupBy("window_start", "severity")
        .agg(F.count(F.lit(1)).alias("alerts"))
        .withColumn("rate_per_second", F.col("alerts") / F.lit(float(seconds)))
    )


def alert_counts(spark: SparkSession, root: str) -> DataFrame:
    """Fired alerts by severity in five-minute windows."""
    return alert_counts_frame(read_table(spark, root, "alerts"))


ALERT_COUNTS_SQL = """
SELECT TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds((epoch_us(timestamp) // 300000000) * 300000000) AS window_start,
       severity, count(*) AS alerts, count(*) / 300.0 AS rate_per_second
FROM alerts GROUP BY 1, 2
"""


def top_alerted_users(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` users with most stored alerts, with their critical count and last alert.

    Alerts are aggregated per user first (a partial aggregate before the
    shuffle), so the ranking sorts one row per user.
    """
    a = read_table(spark, root, "alerts").filter(F.col("user_id").isNotNull())
    per_user = a.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(F.col("severity") == "CRITICAL").alias("critical"),
        F.max("timestamp").alias("last_alert"),
    )
    top = per_user.orderBy(F.col("alerts").desc(), F.col("user_id").asc()).limit(n)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("alerts").desc(), F.col("user_id").asc())).cast("int")
    )
    return ranked.select("rank", "user_id", "alerts", "critical", "last_alert")


TOP_ALERTED_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY alerts DESC, user_id) AS INTEGER) AS rank, user_id, alerts, critical, last_alert
FROM (SELECT user_id, count(*) AS alerts, count(*) FILTER (WHERE severity = 'CRITICAL') AS critical,
             max(timestamp) AS last_alert
      FROM alerts WHERE user_id IS NOT NULL GROUP BY user_id)
ORDER BY alerts DESC, user_id LIMIT 20
"""


def severity_by_phase(spark: SparkSession, root: str) -> DataFrame:
    """Alerts per phase and severity, each severity's share of its phase, and mean score."""
    a = read_table(spark, root, "alerts")
    groups = a.groupBy("phase", "severity").agg(
        F.count(F.lit(1)).alias("alerts"), F.avg("anomaly_score").alias("mean_score")
    )
    phase_total = F.sum("alerts").over(Window.partitionBy("phase"))
    return groups.select(
        "phase", "severity", "alerts", (F.col("alerts") / phase_total).alias("share"), "mean_score"
    )


SEVERITY_BY_PHASE_SQL = """
SELECT phase, severity, alerts, alerts / sum(alerts) OVER (PARTITION BY phase) AS share, mean_score
FROM (SELECT phase, severity, count(*) AS alerts, avg(anomaly_score) AS mean_score
      FROM alerts GROUP BY phase, severity)
"""


def archive_alerts(spark: SparkSession, root: str, replay_last: bool = True) -> DataFrame:
    """Append the stored alerts to a date-partitioned history table and read it back.

    The input is appended as one batch keyed by its batch id.  Replaying a
    batch id, as a restarted stream would, adds nothing; the batch is
    replayed on purpose when ``replay_last`` is set.  A streaming source uses
    the same sink through ``foreachBatch`` with the micro-batch id.
    """
    return _archive(spark, read_table(spark, root, "alerts"), "alerts-history", replay_last).select(
        *ALERT_COLUMNS, "event_date"
    )


def _archive(spark: SparkSession, rows: DataFrame, name: str, replay_last: bool) -> DataFrame:
    """Append ``rows`` as one batch, optionally replay it, and read the table back."""
    target = fresh_folder(spark, name)
    append_history(rows, target, batch_id=0)
    if replay_last:
        append_history(rows, target, batch_id=0)
    back = read_history_table(spark, target)
    if back is None:
        return rows.withColumn("event_date", F.to_date("timestamp")).limit(0)
    return back


ARCHIVE_ALERTS_SQL = f"""
SELECT {', '.join(ALERT_COLUMNS)}, CAST(timestamp AS DATE) AS event_date FROM alerts
"""


def archive_drift_events(spark: SparkSession, root: str, replay_last: bool = True) -> DataFrame:
    """Append drift events to a date-partitioned history table, idempotently, and read it back."""
    return _archive(spark, read_table(spark, root, "drift_events"), "drift-history", replay_last).select(
        "timestamp", "drift_type", "feature", "detector", "event_date"
    )


ARCHIVE_DRIFT_EVENTS_SQL = """
SELECT timestamp, drift_type, feature, detector, CAST(timestamp AS DATE) AS event_date FROM drift_events
"""
