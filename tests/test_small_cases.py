"""Hand-worked boundary cases for the order-dependent operators."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from vigil.operators.ordering import deviation_score, phase_changes, rule_label
from vigil.schemas import ALERTS, SCORED_EVENTS, TXN_EVENTS

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def since(ts: dt.datetime) -> float:
    """Seconds from T0; collected timestamps come back as naive UTC."""
    return (ts.replace(tzinfo=dt.timezone.utc) - T0).total_seconds()


def _alerts(spark, rows):
    # alerts made up for the test: (seconds after T0, user, severity)
    data = [(at(t), f"a{i}", user, 0.5, sev, 1.0, "normal", None) for i, (t, user, sev) in enumerate(rows)]
    return spark.createDataFrame(data, ALERTS)


def test_phase_changes(spark):
    phases = ["normal", "normal", "drift", "attack", "normal"]
    df = spark.createDataFrame([(at(i), f"e{i}", p) for i, p in enumerate(phases)],
                               "timestamp timestamp, event_id string, phase string")
    out = phase_changes(df, "timestamp", ["timestamp", "event_id"]).orderBy("event_number").collect()
    assert [(r.event_number, r.phase) for r in out] == [(2, "drift"), (3, "attack"), (4, "normal")]


def _txn(spark, amounts):
    # one made-up user with one transaction per second and the given amounts
    data = [(f"e{i}", 1, 1_772_409_600.0 + i, float(a), 12, 1, "grocery", True, True, 1, None, "normal", False, 0, 0, i,
             None) for i, a in enumerate(amounts)]
    return spark.createDataFrame(data, TXN_EVENTS).withColumn(
        "event_time", F.timestamp_seconds("ingestion_timestamp")
    )


def test_prior_mean_ratio_and_label(spark):
    out = rule_label(_txn(spark, [300, 100, 1001])).orderBy("event_time").collect()
    assert [r.user_mean_before for r in out] == [150.0, 300.0, 200.0]
    assert [r.ratio for r in out] == [2.0, 0.3333, 5.005]
    assert [r.rule_label for r in out] == [0, 0, 1]


def test_deviation_score_against_earlier_rows(spark):
    out = deviation_score(_txn(spark, [10, 20, 30, 20, 1000]), "amount", "event_time",
                          ["event_time", "event_id"]).orderBy("event_time").collect()
    assert [round(r.deviation_score, 6) for r in out] == [0.0, 0.0, 0.212132, 0.0, 1.0]


def test_scored_schema_is_declared():
    assert [f.name for f in SCORED_EVENTS.fields][:2] == ["timestamp", "event_id"]
