"""The alert router stores, notifies and counts each alert once. The scored rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from vigil.operators.router import route_batch, router_counts
from vigil.schemas import SCORED_EVENTS
from vigil.sources.sinks import read_history_table

START = dt.datetime(2026, 3, 2)


def _scored(spark, rows):
    return spark.createDataFrame(
        [(START + dt.timedelta(seconds=s), name, user, 10.0, score, True, 0, 1, "normal", False, 0.7, 1.0, "{}")
         for s, name, user, score in rows], SCORED_EVENTS)


def test_each_alert_is_stored_and_sent_once(spark, tmp_path):
    calls = str(tmp_path / "calls")

    def send(text: str, key: str, timeout: float) -> bool:
        with open(calls, "a") as log:
            log.write(key + "\n")
        return "User: `2`" not in text

    folder = str(tmp_path / "router")
    first = _scored(spark, [(0, "a", 1, 0.96), (30, "b", 1, 0.97), (60, "c", 1, 0.96), (5, "d", 2, 0.92), (6, "e", 3, 0.75)])
    for _ in range(2):  # the second run is a replay
        route_batch(first, folder, 0, send)
    route_batch(_scored(spark, [(900, "f", 1, 0.99)]), folder, 1, send)
    alerts = read_history_table(spark, f"{folder}/alerts")
    assert alerts.count() == 5 and sorted(r["event_id"] for r in alerts.collect()) == ["a", "c", "d", "e", "f"]
    assert router_counts(spark, folder).first().asDict() == {"fired": 5, "suppressed": 1, "sent": 3, "failed": 1}
    with open(calls) as log:
        keys = log.read().split()
    assert len(keys) == len(set(keys)) == 4


def test_a_batch_without_alerts_leaves_empty_tables(spark, tmp_path):
    folder = os.path.join(tmp_path, "router")
    route_batch(_scored(spark, [(0, "a", 1, 0.9)]).limit(0), folder)
    assert router_counts(spark, folder).first().asDict() == {"fired": 0, "suppressed": 0, "sent": 0, "failed": 0}
