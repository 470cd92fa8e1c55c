"""Newest-n selection by bucket counts equals a plain sort and limit."""

import datetime as dt

from pyspark.sql import functions as F

from vigil.plans.topk import newest_rows


def test_newest_rows_match_sort_and_limit(spark):
    # made-up events: 500 rows spread over ten hours, several per second
    base = dt.datetime(2026, 3, 2)
    rows = [(base + dt.timedelta(seconds=37 * i % 36_000), f"e{i:04d}") for i in range(500)]
    df = spark.createDataFrame(rows, "timestamp timestamp, event_id string")
    order = [F.col("timestamp").desc(), F.col("event_id").desc_nulls_last()]
    for n in (1, 7, 120, 499, 500, 900):
        got, total = newest_rows(df, n, "timestamp", order, bucket_seconds=3600)
        expected = df.orderBy(*order).limit(n)
        assert total == 500
        assert [tuple(r) for r in got.collect()] == [tuple(r) for r in expected.collect()]


def test_newest_rows_respect_the_minimum(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 2), "a")], "timestamp timestamp, event_id string")
    got, total = newest_rows(df, 10, "timestamp", [F.col("timestamp").desc()], minimum=2)
    assert total == 1 and got.count() == 0
