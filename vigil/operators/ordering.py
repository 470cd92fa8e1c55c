"""Order-dependent operators over transactions and scores: rule labels,
trailing counts, phase changes, rolling rates and deviation scores.

Each takes ``keys``: an empty list means one global state in the table's
total order, a key column gives one state per key.  All run as bucketed
window plans (see ``vigil.plans.windows``), so neither a hot key nor the
global order sends the table to one task.  Buckets are ranges of time for
keys.  For the global order, rows are sorted into ranges of about equally many
(``vigil.plans.blocks.in_order``), so a busy hour is spread over many tasks; this
writes the table once, so pass only the columns that are needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions import features as FF
from vigil.plans.blocks import in_order
from vigil.plans.windows import keyed_prefix, rolling_rows_sum, trailing_frame, with_position, with_previous

PLACE, PART = "_vg_place", "_vg_range"

# The producer's assumed average amount of a user with no history.
PRIOR_MEAN = 150.0
# Decimal type for exact sums of money amounts.
AMOUNT_DECIMAL = "decimal(38,12)"


def user_prior_mean(
    df: DataFrame,
    keys: Sequence[str] = ("user_id",),
    time_col: str = "event_time",
    order: Sequence[str] = ("event_time", "event_id", "kafka_partition", "kafka_offset"),
    prior: float = PRIOR_MEAN,
    bucket_seconds: int = 86_400,
) -> DataFrame:
    """Add ``user_mean_before``: the mean of the key's earlier amounts, ``prior`` when none.

    The running sum is exact (decimal), so the mean does not depend on how
    the history was split into buckets.
    """
    pre = keyed_prefix(
        df,
        list(keys),
        time_col,
        list(order),
        sums={"_vg_sum": F.col("amount").cast(AMOUNT_DECIMAL)},
        count_name="_vg_n",
        bucket_seconds=bucket_seconds,
    )
    mean = F.col("_vg_sum").cast("double") / F.col("_vg_n")
    return (
        pre.withColumn("user_mean_before", F.when(F.col("_vg_n") > 0, mean).otherwise(F.lit(prior)))
        .withColumn(
            "_vg_over_5x",
            F.when(
                F.col("_vg_n") > 0,
                F.col("amount").cast(AMOUNT_DECIMAL) * F.col("_vg_n") > F.lit(5) * F.col("_vg_sum"),
            ).otherwise(F.col("amount") > F.lit(5 * prior)),
        )
        .drop("_vg_sum", "_vg_n")
    )


def rule_label(df: DataFrame, **kwargs) -> DataFrame:
    """The producer's rule-based label with the user's prior mean, the amount ratio
    and the number of the first rule that fired."""
    with_mean = user_prior_mean(df, **kwargs)
    hit = (
        F.when(F.col("_vg_over_5x"), F.lit(1))
        .when(F.col("transactions_last_hour") > 10, F.lit(2))
        .when(~F.col("location_match") & ~F.col("device_known"), F.lit(3))
        .when(F.col("merchant_category").isin(*FF.HIGH_RISK_MERCHANTS) & (F.col("amount") > 1000), F.lit(4))
        .when(F.col("hour_of_day").isin(*FF.LABEL_NIGHT_HOURS) & (F.col("amount") > 500), F.lit(5))
    )
    return (
        with_mean.withColumn("ratio", FF.amount_ratio("amount", "user_mean_before"))
        .withColumn("rule_hit", hit)
        .withColumn("rule_label", F.col("rule_hit").isNotNull().cast("int"))
        .drop("_vg_over_5x")
    )


def trailing_count(
    df: DataFrame,
    keys: Sequence[str] = ("user_id",),
    seconds: int = 3600,
    time_col: str = "event_time",
    name: str = "txn_count_1h",
    bucket_seconds: int = 86_400,
) -> DataFrame:
    """Rows of the same key in ``(t - seconds, t]``, the row and equal times included."""
    return trailing_frame(df, list(keys), time_col, seconds, {name: F.count(F.lit(1))}, bucket_seconds)


def phase_changes(
    df: DataFrame,
    time_col: str,
    order: Sequence[str],
    phase_col: str = "phase",
    initial: str = "normal",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Rows whose phase differs from the previous row's, with their 0-based position.

    The phase before the first row is ``initial``.
    """
    if keys:
        numbered = with_position(df, time_col, list(order), name=PLACE, keys=list(keys))
        # the position breaks ties, so rows equal in every order column are seen in one order by both steps
        prev = with_previous(numbered, list(keys), time_col, [*order, PLACE], phase_col, "_vg_prev")
    else:
        prev = with_previous(in_order(df, order, PLACE, PART), [], time_col, [PLACE], phase_col, "_vg_prev",
                             bucket=F.col(PART)).drop(PART)
    before = F.coalesce(F.col("_vg_prev"), F.lit(initial))
    changed = prev.filter(~F.col(phase_col).eqNullSafe(before))
    return changed.withColumn("event_number", (F.col(PLACE) - 1).cast("long")).drop(PLACE, "_vg_prev")


def rolling_mean_rows(
    df: DataFrame,
    value: Column,
    time_col: str,
    order: Sequence[str],
    rows: int,
    name: str,
    min_rows: int = 1,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Mean of ``value`` over the last ``rows`` rows in order, the current row included.

    Null before ``min_rows`` rows.  Built from an exact running sum and
    position, and one join on position for the sum ``rows`` rows back.
    """
    valued = df.withColumn("_vg_val", value.cast("long"))
    if not keys:
        valued, order = in_order(valued, order, PLACE, PART), [PLACE]
    pre = keyed_prefix(
        valued,
        list(keys),
        time_col,
        list(order),
        sums={"_vg_cum": F.col("_vg_val")},
        include_current=True,
        count_name="_vg_pos",
        bucket=None if keys else F.col(PART),
    )
    summed = rolling_rows_sum(pre, "_vg_pos", "_vg_cum", rows, "_vg_win", keys=list(keys))
    width = F.least(F.col("_vg_pos"), F.lit(rows))
    rate = F.when(F.col("_vg_pos") >= min_rows, F.col("_vg_win") / width)
    return summed.withColumn(name, rate).drop("_vg_val", "_vg_cum", "_vg_pos", "_vg_win", PLACE, PART)


def deviation_score(
    df: DataFrame,
    value_col: str,
    time_col: str,
    order: Sequence[str],
    keys: Sequence[str] = (),
    name: str = "deviation_score",
    bucket_seconds: int = 3600,
    shift: float | None = None,
    bucket: Column | None = None,
    learned: tuple[str, str, str] | None = None,
) -> DataFrame:
    """``min(1, |x - mean| / std / 10)`` against all earlier rows of the key.

    Mean and sample standard deviation come from running sums of the value
    shifted by its overall mean, which keeps the variance accurate.  The
    score is 0 with fewer than two earlier rows or when every earlier value
    is equal (checked exactly with a running minimum and maximum).  ``shift``
    only conditions the sums (any value near the mean will do); when it is
    not given, the mean of ``df`` is computed, which runs ``df``'s plan once
    more, so callers with a costly ``df`` pass one from a cheap scan.
    ``learned`` names columns with the count, mean and sample variance of values
    that the key's model learned before its first row.
    """
    if not keys and bucket is None:
        df, order, bucket = in_order(df, order, PLACE, PART), [PLACE], F.col(PART)
    if shift is None:
        shift = df.agg(F.avg(value_col).alias("c")).first()["c"] or 0.0
    x = F.col(value_col) - F.lit(float(shift))
    pre = keyed_prefix(
        df,
        list(keys),
        time_col,
        list(order),
        sums={"_vg_s1": x, "_vg_s2": x * x},
        count_name="_vg_n",
        mins={"_vg_lo": F.col(value_col)},
        maxs={"_vg_hi": F.col(value_col)},
        bucket_seconds=bucket_seconds,
        bucket=bucket,
    )
    if learned is not None:
        count, mean, variance = (F.coalesce(c, F.lit(0)) for c in learned)
        away = mean - F.lit(float(shift))
        # Values that differ have no single one that all later values could equal.
        least = F.when(count > 0, F.when(variance > 0, F.lit(float("-inf"))).otherwise(mean))
        pre = pre.withColumns({
            "_vg_n": F.col("_vg_n") + count, "_vg_s1": F.col("_vg_s1") + count * away,
            "_vg_s2": F.col("_vg_s2") + F.greatest(count - 1, F.lit(0)) * variance + count * away * away,
            "_vg_lo": F.least("_vg_lo", least), "_vg_hi": F.greatest("_vg_hi", F.when(count > 0, mean))})
    n = F.col("_vg_n")
    mean = F.col("_vg_s1") / n
    var = (F.col("_vg_s2") - F.col("_vg_s1") * F.col("_vg_s1") / n) / (n - F.lit(1))
    flat = (n < 2) | (F.col("_vg_lo") == F.col("_vg_hi")) | (var <= 0)
    score = F.when(flat, F.lit(0.0)).otherwise(
        F.least(F.lit(1.0), F.abs(x - mean) / F.sqrt(var) / F.lit(10.0))
    )
    return pre.withColumn(name, score).drop("_vg_s1", "_vg_s2", "_vg_n", "_vg_lo", "_vg_hi", PLACE, PART)


def registry_intervals(versions: DataFrame, start_version: int = 1) -> DataFrame:
    """Intervals of the model in force: from each promotion time to the next.

    A stored model replaces the live one only when its version is higher, so
    the version in force is the running maximum, never below the start-up
    version.  The registry is a small, fixed-size table; the window over it
    has no partition on purpose.
    """
    per_time = versions.filter(F.col("trained_at").isNotNull() & F.col("version").isNotNull()).groupBy(
        "trained_at"
    ).agg(F.max("version").alias("_vg_v"))
    w = Window.orderBy("trained_at")
    return per_time.select(
        F.col("trained_at").alias("valid_from"),
        F.lead("trained_at").over(w).alias("valid_until"),
        F.greatest(F.lit(start_version), F.max("_vg_v").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .cast("int")
        .alias("model_version"),
    )
