"""Approximate daily score quantiles stay within the allowed rank error."""

import math

import numpy as np
import pandas as pd

from vigil.jobs import history


def test_daily_quantiles_within_one_percent_of_rank(spark, sf_mid):
    got = history.score_quantiles_approx(spark, sf_mid).toPandas()
    raw = pd.read_parquet(f"{sf_mid}/scored_events.parquet", columns=["timestamp", "anomaly_score"])
    raw = raw.dropna(subset=["anomaly_score"])
    raw["event_date"] = pd.to_datetime(raw["timestamp"], utc=True).dt.date
    assert len(got) == raw["event_date"].nunique()
    for row in got.itertuples(index=False):
        scores = np.sort(raw.loc[raw["event_date"] == row.event_date, "anomaly_score"].to_numpy())
        n = len(scores)
        assert row.n == n
        for q, value in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            target = math.ceil(q * n)
            first = int(np.searchsorted(scores, value, side="left")) + 1
            last = int(np.searchsorted(scores, value, side="right"))
            assert first <= last, "the answer must be one of the day's scores"
            assert last >= target - 0.01 * n and first <= target + 0.01 * n
