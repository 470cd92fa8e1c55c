"""The alert router's batch: decide, store the fired alerts, notify once, and count.

Every step is a history table under one folder, appended by batch id, so a
replayed batch stores nothing twice and sends nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.alerts import deliver_notifications, delivery_counts, flagged, route_alerts
from vigil.schemas import ALERT_COLUMNS
from vigil.sources.sinks import append_history, read_history_table


def notify(alerts: DataFrame, folder: str, batch_id: int, send: Callable[[str, str, float], bool] | None = None,
           minimum: str | None = "HIGH") -> None:
    """Send the alerts of one batch and store each delivery's status in ``deliveries``.

    A write that fails is not tried again, as that would send all messages
    again.  A task that is repeated after a lost executor does so under the same
    idempotency keys.
    """
    append_history(deliver_notifications(alerts, send, minimum), f"{folder}/deliveries", batch_id, retries=1)


def route_batch(scored: DataFrame, folder: str, batch_id: int = 0,
                send: Callable[[str, str, float], bool] | None = None, minimum: str | None = "HIGH") -> None:
    """Route one batch of scored events into the tables ``alerts``, ``deliveries`` and ``counts``."""
    spark = scored.sparkSession
    append_history(route_alerts(scored), f"{folder}/alerts", batch_id)
    alerts = read_history_table(spark, f"{folder}/alerts", batch_id).select(*ALERT_COLUMNS)
    notify(alerts, folder, batch_id, send, minimum)
    deliveries = read_history_table(spark, f"{folder}/deliveries", batch_id)
    # Every flagged event that fired no alert was a repeat.
    counts = flagged(scored).agg(F.count("*").alias("flagged")).join(alerts.agg(F.count("*").alias("fired"))).join(
        delivery_counts(deliveries)).select(
        F.current_timestamp().alias("timestamp"), "fired", (F.col("flagged") - F.col("fired")).alias("suppressed"), "sent", "failed")
    append_history(counts, f"{folder}/counts", batch_id)


def router_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Fired and suppressed alerts, and sent and failed notifications, over all batches: one row."""
    return read_history_table(spark, f"{folder}/counts").agg(
        *[F.sum(c).alias(c) for c in ("fired", "suppressed", "sent", "failed")])
