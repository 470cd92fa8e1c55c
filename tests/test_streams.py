"""Streams cut into several micro-batches give the same result as their batch forms."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from support import assert_same_rows
from vigil.jobs import alerting, ingest, routing, streams
from vigil.streaming import stateful

TABLES = {
    "scored_events": "timestamp",
    "drift_events": "timestamp",
    "alerts": "timestamp",
    "txn_messages": "kafka_timestamp",
    "txn_events": "received_at",
}


@pytest.fixture(scope="module")
def split_root(sf_small):
    """The small tables rewritten as four time-ordered files each, oldest file first."""
    root = tempfile.mkdtemp(prefix="vigil-split-")
    for name, time_col in TABLES.items():
        table = pq.read_table(os.path.join(sf_small, f"{name}.parquet")).sort_by(time_col)
        folder = os.path.join(root, f"{name}.parquet")
        os.makedirs(folder)
        step = -(-table.num_rows // 4)
        for i in range(4):
            path = os.path.join(folder, f"part-{i}.parquet")
            pq.write_table(table.slice(i * step, step), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return root


def test_route_alerts_over_micro_batches(spark, split_root):
    assert_same_rows(
        streams.stream_route_alerts(spark, split_root, max_files_per_trigger=1),
        routing.route_alerts(spark, split_root).toPandas(),
    )


def test_retrain_triggers_over_micro_batches(spark, split_root):
    assert_same_rows(
        streams.stream_retrain_triggers(spark, split_root, max_files_per_trigger=1),
        routing.retrain_triggers_from_drift(spark, split_root).toPandas(),
    )


def test_alert_counts_over_micro_batches(spark, split_root):
    assert_same_rows(
        streams.stream_alert_counts(spark, split_root, max_files_per_trigger=1),
        alerting.alert_counts(spark, split_root).toPandas(),
    )


def test_decode_over_micro_batches(spark, split_root):
    assert_same_rows(
        streams.stream_decode_transactions(spark, split_root, max_files_per_trigger=1),
        ingest.decode_raw_transactions(spark, split_root).toPandas(),
    )


def test_drift_detection_over_micro_batches(spark, split_root):
    from vigil.jobs import drift

    batch = drift.adwin_drift(spark, split_root).unionByName(drift.ddm_error_drift(spark, split_root))
    assert_same_rows(
        streams.stream_detect_drift(spark, split_root, max_files_per_trigger=1),
        batch.toPandas(),
    )


def test_drift_detectors_hold_one_frame_of_rows_at_a_time():
    read = []

    def frames():
        for i in range(4):
            read.append(i)
            yield pd.DataFrame({"timestamp": pd.Timestamp("2026-03-02", tz="UTC"), "event_id": [f"{i}-{j}" for j in range(500)],
                                "detector_key": "amount", "value": 100.0 * (i > 1) + np.arange(500) % 7})

    cut = []
    for n, out in enumerate(stateful.fold_detectors(frames(), {})):
        cut.append(out)
        assert len(read) == min(n + 1, 4)
    whole = pd.concat(stateful.fold_detectors(iter([pd.concat(frames(), ignore_index=True)]), {}))
    assert pd.concat(cut)["event_id"].dropna().tolist() == whole["event_id"].dropna().tolist() != []
    assert cut[-1]["saved"].item() == whole["saved"].iloc[-1]


def test_arrival_windows_equal_a_plain_search():
    rng = np.random.default_rng(3)
    user, time = rng.integers(0, 5, 400), rng.integers(0, 900, 400)
    amount = np.round(rng.choice([0.5, 100.0], 400) * rng.random(400), 3)
    wanted = np.arange(100, 400)
    found = stateful.trailing_on_arrival(user, time, amount, wanted, 60)
    for i, (mean, std, z) in zip(wanted, found):
        seen = amount[: i + 1][(user[: i + 1] == user[i]) & (time[: i + 1] > time[i] - 60) & (time[: i + 1] <= time[i])]
        exact = sum(Decimal(str(a)) for a in seen) / len(seen)
        deviation = seen.std(ddof=1) if len(seen) > 1 else 0.0
        assert mean == float(exact.quantize(Decimal("0.0001"), rounding="ROUND_HALF_UP"))
        assert std == pytest.approx(deviation, abs=6e-5)
        assert z == pytest.approx((amount[i] - float(exact)) / (deviation if deviation > 1 else 1), abs=6e-5)


def test_enrichment_is_the_same_however_the_stream_is_cut(spark, sf_small, split_root):
    whole = streams.stream_enrich_transactions(spark, sf_small).toPandas()
    assert_same_rows(streams.stream_enrich_transactions(spark, split_root, max_files_per_trigger=1), whole)


def test_streamed_alerts_are_notified_once(spark, split_root, tmp_path):
    calls = str(tmp_path / "calls")

    def send(text: str, key: str, timeout: float) -> bool:
        with open(calls, "a") as log:
            log.write(key + "\n")
        return True

    alerts = streams.stream_route_alerts(spark, split_root, max_files_per_trigger=1, send=send)
    loud = alerts.where("severity IN ('HIGH', 'CRITICAL')").count()
    with open(calls) as log:
        assert len(log.readlines()) == loud > 0
