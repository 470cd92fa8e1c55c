"""Window plans that keep hot keys and global order parallel.

A plain ``Window.partitionBy(user)`` sends every row of a user to one task,
and ``Window.orderBy`` with no partition sends the whole table to one task.
Both break when one account carries a large share of the traffic.  The plans
here split each key's timeline into fixed time buckets instead:

* ``trailing_frame``: a bounded trailing time frame (for example the 60 s
  amount window).  Rows near the end of a bucket are copied into the next
  bucket as read-only context, so every bucket can be windowed on its own.
* ``keyed_prefix``: running aggregates over *all earlier rows* of a key.  Each
  bucket is aggregated, the small per-bucket table is turned into running
  offsets, and those offsets are added to a window that stays inside the
  bucket.
* ``with_position``: the 1-based position of each row in a total order,
  built from the same per-bucket counts.

The per-bucket tables have one row per (key, bucket) that holds data, so
their size is bounded by the time span divided by the bucket width, not by
the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.columns import MICROS

BUCKET_COL = "_vg_bucket"
OWN_COL = "_vg_own"


def _bucket_expr(time_col: str, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(time_col)) / F.lit(bucket_seconds * MICROS)).cast("long")


def trailing_frame(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    seconds: int,
    aggregates: dict[str, Column],
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Add window aggregates over each row's trailing time frame ``(t - seconds, t]``.

    The frame includes the row itself and every row of the key with an equal
    time.  ``aggregates`` maps output names to aggregate expressions (for
    example ``F.avg("amount")``); they are evaluated over the frame.

    Rows are shuffled once, by ``keys`` plus a time bucket of
    ``bucket_seconds``.  A row within ``seconds`` of the next bucket's start is
    also placed in that bucket as context, which costs about
    ``seconds / bucket_seconds`` extra rows.
    """
    if bucket_seconds < seconds:
        bucket_seconds = seconds
    width = seconds * MICROS
    step = bucket_seconds * MICROS
    t = F.unix_micros(F.col(time_col))
    bucket = F.floor(t / F.lit(step)).cast("long")
    spill = t > (bucket + 1) * F.lit(step) - F.lit(width)
    buckets = F.when(spill, F.array(bucket, bucket + 1)).otherwise(F.array(bucket))
    staged = (
        df.withColumn("_vg_t", t)
        .withColumn("_vg_home", bucket)
        .withColumn(BUCKET_COL, F.explode(buckets))
        .withColumn(OWN_COL, F.col(BUCKET_COL) == F.col("_vg_home"))
    )
    frame = (
        Window.partitionBy(*keys, BUCKET_COL)
        .orderBy("_vg_t")
        .rangeBetween(-(width - 1), 0)
    )
    out = staged
    for name, agg in aggregates.items():
        out = out.withColumn(name, agg.over(frame))
    return out.filter(F.col(OWN_COL)).drop("_vg_t", "_vg_home", BUCKET_COL, OWN_COL)


def keyed_prefix(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order_cols: Sequence[Column | str],
    sums: dict[str, Column],
    include_current: bool = False,
    bucket_seconds: int = 3600,
    count_name: str | None = None,
    mins: dict[str, Column] | None = None,
    maxs: dict[str, Column] | None = None,
    bucket: Column | None = None,
) -> DataFrame:
    """Running aggregates over all earlier rows of each key, in a total order.

    ``order_cols`` is the full ordering and must start with ``time_col``
    ascending.  ``sums``, ``mins`` and ``maxs`` map output names to
    expressions whose running sum, minimum or maximum is wanted;
    ``count_name`` optionally adds the running row count.  With
    ``include_current`` the row itself is part of its own aggregates.  Sums
    over no rows are 0; minima and maxima over no rows are null.  ``bucket``
    replaces the time buckets by ranges of about equally many rows, such as
    those of ``vigil.plans.blocks.in_order``.

    No task sees more than one (key, bucket): the per-bucket totals are
    aggregated first (a partial, map-side aggregate), turned into offsets by a
    window over the small bucket table, and joined back.
    """
    staged = df.withColumn(BUCKET_COL, _bucket_expr(time_col, bucket_seconds) if bucket is None else bucket)
    specs: list[tuple[str, str, Column]] = [(name, "sum", expr) for name, expr in sums.items()]
    if count_name:
        specs.append((count_name, "sum", F.lit(1).cast("long")))
    specs += [(name, "min", expr) for name, expr in (mins or {}).items()]
    specs += [(name, "max", expr) for name, expr in (maxs or {}).items()]
    agg_fn = {"sum": F.sum, "min": F.min, "max": F.max}
    for i, (_, _, expr) in enumerate(specs):
        staged = staged.withColumn(f"_vg_v_{i}", expr)

    totals = staged.groupBy(*keys, BUCKET_COL).agg(
        *[agg_fn[kind](f"_vg_v_{i}").alias(f"_vg_tot_{i}") for i, (_, kind, _) in enumerate(specs)]
    )
    before = Window.partitionBy(*keys).orderBy(BUCKET_COL).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        BUCKET_COL,
        *[agg_fn[kind](f"_vg_tot_{i}").over(before).alias(f"_vg_off_{i}") for i, (_, kind, _) in enumerate(specs)],
    )
    joined = null_safe_join(staged, offsets, [*keys, BUCKET_COL])
    end = 0 if include_current else -1
    inner = (
        Window.partitionBy(*keys, BUCKET_COL)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, end)
    )
    out = joined
    for i, (name, kind, _) in enumerate(specs):
        running = agg_fn[kind](f"_vg_v_{i}").over(inner)
        off = F.col(f"_vg_off_{i}")
        if kind == "sum":
            value = F.coalesce(off, F.lit(0)) + F.coalesce(running, F.lit(0))
        elif kind == "min":
            value = F.least(off, running)
        else:
            value = F.greatest(off, running)
        out = out.withColumn(name, value)
    drop = [BUCKET_COL] + [f"_vg_v_{i}" for i in range(len(specs))] + [f"_vg_off_{i}" for i in range(len(specs))]
    return out.drop(*drop)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order_cols: Sequence[Column | str],
    value_col: str,
    name: str,
    bucket_seconds: int = 3600,
    bucket: Column | None = None,
) -> DataFrame:
    """Add the value of the previous row of the same key in a total order.

    The previous row is found inside the row's time bucket; the first row of
    a bucket takes the last value of the nearest earlier non-empty bucket
    from a small per-bucket table.  The first row of a key gets null.
    """
    bucket = _bucket_expr(time_col, bucket_seconds) if bucket is None else bucket
    staged = df.withColumn(BUCKET_COL, bucket).withColumn("_vg_ord", F.struct(*[
        (c if isinstance(c, Column) else F.col(c)) for c in order_cols
    ]))
    last_of_bucket = staged.groupBy(*keys, BUCKET_COL).agg(
        F.max_by(F.col(value_col), F.col("_vg_ord")).alias("_vg_last")
    )
    carried = last_of_bucket.select(
        *keys,
        BUCKET_COL,
        F.lag("_vg_last").over(Window.partitionBy(*keys).orderBy(BUCKET_COL)).alias("_vg_carry"),
        F.lag(BUCKET_COL).over(Window.partitionBy(*keys).orderBy(BUCKET_COL)).alias("_vg_has_prev"),
    )
    joined = null_safe_join(staged, carried, [*keys, BUCKET_COL])
    inner = Window.partitionBy(*keys, BUCKET_COL).orderBy(*order_cols)
    first_in_bucket = F.row_number().over(inner) == 1
    prev = F.when(first_in_bucket, F.col("_vg_carry")).otherwise(F.lag(value_col).over(inner))
    return joined.withColumn(name, prev).drop(BUCKET_COL, "_vg_ord", "_vg_carry", "_vg_has_prev")


def rolling_rows_sum(
    df: DataFrame,
    position_col: str,
    prefix_col: str,
    rows: int,
    name: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Sum over the last ``rows`` rows (the current one included) from a prefix sum.

    ``prefix_col`` is the running sum through each row and ``position_col``
    its 1-based position.  The sum is ``prefix[k] - prefix[k - rows]``; the
    second term is fetched by an equi-join on position, which spreads evenly
    because positions are unique.
    """
    earlier = df.select(
        *keys,
        (F.col(position_col) + F.lit(rows)).alias(position_col),
        F.col(prefix_col).alias("_vg_prefix_before"),
    )
    joined = null_safe_join(df, earlier, [*keys, position_col], how="left")
    return joined.withColumn(
        name, F.col(prefix_col) - F.coalesce(F.col("_vg_prefix_before"), F.lit(0))
    ).drop("_vg_prefix_before")


def with_position(
    df: DataFrame,
    time_col: str,
    order_cols: Sequence[Column | str],
    name: str = "position",
    keys: Sequence[str] = (),
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Add the 1-based position of each row in the given total order.

    Positions are per key when ``keys`` is given, otherwise global.  Rows
    that tie on every order column get distinct, arbitrary positions.
    """
    return keyed_prefix(
        df,
        keys,
        time_col,
        order_cols,
        sums={},
        include_current=True,
        bucket_seconds=bucket_seconds,
        count_name=name,
    )


def null_safe_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` where a null key matches a null key.

    The right side's key columns are dropped, so the result has the left
    side's columns followed by the right side's other columns.
    """
    renamed = right
    for i, k in enumerate(on):
        renamed = renamed.withColumnRenamed(k, f"_vg_rk_{i}")
    cond = None
    for i, k in enumerate(on):
        c = left[k].eqNullSafe(renamed[f"_vg_rk_{i}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_vg_rk_{i}" for i in range(len(on))])


def nulls_first_time(time_col: str) -> Column:
    """Times used for bucketing cannot be null; a null time sorts first."""
    return F.coalesce(F.col(time_col), F.timestamp_micros(F.lit(-(2**62))))
