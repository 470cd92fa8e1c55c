"""Frozen models, segment thresholds and score messages on small cases. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from vigil.schemas import SCORED_EVENTS
from vigil.sources.sinks import to_json_messages
from vigil.streaming.common import run_until_drained
from vigil.streaming.messages import scored_messages, store_scored_messages


def test_messages_come_back_exactly_and_once(spark, tmp_path):
    at = dt.datetime(2026, 3, 2, 1, 2, 3, 456789)
    odd = [(at, " é\n\t\"x\"  ", 2**60 + 1, 0.1 + 0.2, math.nan, True, 1, 3, "", False, math.inf, -0.0, '{"a":  1.50}'),
           (at, None, None, None, -math.inf, None, None, None, None, None, None, None, None)]
    sent, table, checkpoint = (str(tmp_path / n) for n in ("sent", "table", "checkpoint"))
    rows = spark.createDataFrame(odd, SCORED_EVENTS)

    def drain():
        run_until_drained(lambda: store_scored_messages(
            scored_messages(spark, sent, options={"maxFilesPerTrigger": "1"}), table, checkpoint))

    to_json_messages(rows).write.text(sent)
    drain()
    to_json_messages(rows.limit(1)).write.mode("append").text(sent)
    drain()
    drain()
    back = spark.read.schema(SCORED_EVENTS).parquet(table)
    expected = rows.union(rows.limit(1))
    assert back.count() == 3 and back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
