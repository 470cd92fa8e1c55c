"""Newest-n selection that stays cheap on very large tables.

``orderBy(desc).limit(n)`` keeps n rows per partition and merges them in
one task, which is fine for a dashboard's 20 rows but not for a retraining
window of 50,000 rows over many thousands of partitions.  ``newest_rows``
first counts rows per time bucket (a tiny aggregate over one column), finds
the oldest bucket still needed for the newest n rows, and filters the table
to that time range before sorting.  The time filter reaches the Parquet scan,
so row groups older than the cut-off are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.columns import MICROS


def bucket_counts(df: DataFrame, time_col: str, bucket_seconds: int) -> DataFrame:
    step = bucket_seconds * MICROS
    return df.groupBy(F.floor(F.unix_micros(F.col(time_col)) / F.lit(step)).cast("long").alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def newest_cutoff(df: DataFrame, n: int, time_col: str, bucket_seconds: int = 3600):
    """(total rows, start of the oldest bucket needed for the newest ``n`` rows).

    The start is None when the whole table is needed.  Only the per-bucket
    counts reach the driver, one row per non-empty bucket.
    """
    counts = bucket_counts(df, time_col, bucket_seconds)
    newest_first = Window.orderBy(F.col("bucket").desc()).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("cum", F.sum("rows").over(newest_first))
    summary = ranked.agg(
        F.sum("rows").alias("total"),
        F.max(F.when(F.col("cum") >= n, F.col("bucket"))).alias("cut"),
    ).first()
    total = int(summary["total"] or 0)
    cut = summary["cut"]
    if cut is None:
        return total, None
    return total, int(cut) * bucket_seconds * MICROS


def newest_rows(
    df: DataFrame,
    n: int,
    time_col: str,
    order: Sequence[Column],
    bucket_seconds: int = 3600,
    minimum: int = 0,
) -> tuple[DataFrame, int]:
    """The first ``n`` rows of ``df`` in ``order`` (newest first), and the row count.

    With fewer than ``minimum`` rows in the table the result is empty.
    """
    total, cut_micros = newest_cutoff(df, n, time_col, bucket_seconds)
    if total < minimum:
        return df.limit(0), total
    scoped = df
    if cut_micros is not None:
        scoped = df.filter(F.col(time_col) >= F.timestamp_micros(F.lit(cut_micros)))
    return scoped.orderBy(*order).limit(n), total
