"""Inputs that once stopped a job or changed its result; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vigil.operators.ordering import user_prior_mean
from vigil.session import fresh_folder
from vigil.sources.sinks import append_history, read_history_table, read_if_exists

BASE = '"user_id": 7, "ingestion_timestamp": 1772400000.5'


def test_history_reads_back_what_was_committed_once(spark):
    path = fresh_folder(spark, "history-test") + "/table"
    assert read_if_exists(spark, path, "x int").count() == 0
    rows = spark.createDataFrame([(dt.datetime(2026, 3, 2), 1)], "timestamp timestamp, x int")
    assert append_history(rows, path, 1)
    assert not append_history(rows, path, 1)
    assert append_history(rows.withColumn("x", F.lit(2)), path, 2)
    assert sorted(r["x"] for r in read_history_table(spark, path).collect()) == [1, 2]


def test_prior_mean_keeps_all_digits(spark):
    at = dt.datetime(2026, 3, 2)
    rows = [(7, at + dt.timedelta(seconds=i), str(i), 0, i, a) for i, a in enumerate([1.0, 1.0, 2.0, 5.0])]
    df = spark.createDataFrame(
        rows, "user_id long, event_time timestamp, event_id string, kafka_partition int, kafka_offset long, amount double")
    last = user_prior_mean(df).where("event_id = '3'").first()
    assert last["user_mean_before"] == pytest.approx(4 / 3, abs=1e-14)
