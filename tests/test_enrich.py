import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, duck
from vigil.operators.enrich import enrich


def _one_user(spark, rows):
    # transactions of one made-up user: (seconds since the epoch, amount)
    data = [
        (f"e{i}", 1, float(t), float(a), 12, 1, "grocery", True, True, 1, 1.0, "normal", False, 0, 0, i, None)
        for i, (t, a) in enumerate(rows)
    ]
    from vigil.schemas import TXN_EVENTS

    return spark.createDataFrame(data, TXN_EVENTS)


def test_window_edges(spark):
    # (t, amount): a row exactly 60 s old is outside the window
    out = enrich(_one_user(spark, [(0, 100), (30, 200), (60, 300), (90, 300.5)])).orderBy("event_time")
    got = [(r.amount_mean_60s, r.amount_std_60s, r.amount_zscore) for r in out.collect()]
    assert got == [(100.0, 0.0, 0.0), (150.0, 70.7107, 0.7071), (250.0, 70.7107, 0.7071), (300.25, 0.3536, 0.25)]


def test_zscore_needs_eleven_rows(spark):
    nine = enrich(_one_user(spark, [(i, 100) for i in range(9)] + [(9, 1000)]))
    last = nine.orderBy(F.desc("event_time")).first()
    assert last.amount_zscore == pytest.approx(2.846) and last.risk_score_raw == 0.0
    ten = enrich(_one_user(spark, [(i, 100) for i in range(10)] + [(10, 1000)]))
    last = ten.orderBy(F.desc("event_time")).first()
    assert last.amount_zscore == pytest.approx(3.0151) and last.risk_score_raw == 1.0


def test_window_crosses_time_buckets(spark):
    # rows on both sides of an hour boundary must see each other
    out = enrich(_one_user(spark, [(3590, 10), (3610, 30)]), bucket_seconds=3600).orderBy("event_time")
    assert [r.amount_mean_60s for r in out.collect()] == [10.0, 20.0]
