"""Per-transaction risk features.

``apply_defaults`` cleans a transaction table, ``trailing_amount_stats``
computes the per-user amount window, and ``enrich`` adds all seven features
the scorer consumes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions import features as FF
from vigil.functions.columns import epoch_seconds_to_timestamp, is_finite, round_half_away
from vigil.plans.windows import trailing_frame

# Amounts are money with a few decimals; window means are taken in this exact type.
AMOUNT_DECIMAL = "decimal(30,6)"


def valid_transactions(df: DataFrame) -> DataFrame:
    """Keep rows with a user and a finite event time, and add ``event_time``.

    A row without a user cannot be windowed or keyed, and a row without a
    time cannot be ordered, so both are rejected rather than defaulted.
    """
    return df.filter(F.col("user_id").isNotNull() & is_finite("ingestion_timestamp")).withColumn(
        "event_time", epoch_seconds_to_timestamp("ingestion_timestamp")
    ).filter(F.col("event_time").isNotNull())


def rejected_transactions(df: DataFrame) -> DataFrame:
    """The rows ``valid_transactions`` drops, with the reason."""
    reason = (
        F.when(F.col("user_id").isNull(), F.lit("missing user_id"))
        .otherwise(F.lit("missing or non-finite ingestion_timestamp"))
    )
    timed = is_finite("ingestion_timestamp") & epoch_seconds_to_timestamp("ingestion_timestamp").isNotNull()
    return df.filter(~(F.col("user_id").isNotNull() & timed)).withColumn(
        "reason", reason
    )


def apply_defaults(df: DataFrame) -> DataFrame:
    """Fill absent client fields and write the defaults back into the row.

    amount 0.0 (also for NaN), transactions_last_hour 1, merchant 'other',
    hour_of_day 0, location_match and device_known true.
    """
    return df.withColumns({
        "amount": F.when(F.col("amount").isNull() | F.isnan("amount"), F.lit(0.0)).otherwise(F.col("amount")),
        "transactions_last_hour": F.coalesce(F.col("transactions_last_hour"), F.lit(1)),
        "merchant_category": F.coalesce(F.col("merchant_category"), F.lit("other")),
        "hour_of_day": F.coalesce(F.col("hour_of_day"), F.lit(0)),
        "location_match": F.coalesce(F.col("location_match"), F.lit(True)),
        "device_known": F.coalesce(F.col("device_known"), F.lit(True)),
    })


def trailing_amount_stats(
    df: DataFrame,
    keys: Sequence[str] = ("user_id",),
    seconds: int = 60,
    time_col: str = "event_time",
    amount_col: str = "amount",
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Mean and sample std of each key's amounts in ``(t - seconds, t]``.

    The frame includes the row itself and all rows at an equal time; the
    standard deviation of a single row is 0.  The mean is kept as an exact
    decimal (``_mean``) so that rounding it to 4 places does not depend on
    the order in which a frame was summed.
    """
    stats = trailing_frame(
        df.withColumn("_amount_dec", F.col(amount_col).cast(AMOUNT_DECIMAL)),
        list(keys),
        time_col,
        seconds,
        {"_mean": F.avg("_amount_dec"), "_std": F.stddev_samp(amount_col)},
        bucket_seconds=bucket_seconds,
    )
    return stats.withColumn("_std", F.coalesce(F.col("_std"), F.lit(0.0)))


def add_risk_features(df: DataFrame, mean_col: str = "_mean", std_col: str = "_std") -> DataFrame:
    """The seven features from the window statistics and the row's own fields.

    With a deviation of at most 1 the z-score is the plain difference of
    amount and mean, taken in exact decimals; otherwise it is divided by the
    deviation in double precision.
    """
    exact_diff = F.round(F.col("_amount_dec") - F.col(mean_col), 4).cast("double")
    z = F.when(F.col(std_col) <= 1.0, exact_diff).otherwise(
        round_half_away(FF.amount_zscore("amount", F.col(mean_col).cast("double"), std_col), 4)
    )
    return (
        df.withColumn("amount_zscore", z)
        .withColumn("amount_mean_60s", F.round(F.col(mean_col), 4).cast("double"))
        .withColumn("amount_std_60s", round_half_away(F.col(std_col), 4))
        .withColumn("tx_velocity_ratio", FF.velocity_ratio("transactions_last_hour"))
        .withColumn("is_high_risk_merchant", FF.high_risk_merchant("merchant_category"))
        .withColumn("is_odd_hour", FF.odd_hour("hour_of_day"))
        .withColumn(
            "risk_score_raw",
            FF.risk_score("location_match", "device_known", "is_high_risk_merchant", "is_odd_hour", "amount_zscore"),
        )
        .drop(mean_col, std_col, "_amount_dec")
    )


def enrich(
    transactions: DataFrame,
    keys: Sequence[str] = ("user_id",),
    seconds: int = 60,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Valid transactions with defaults written back and the seven features.

    One shuffle, by user and time bucket; no Python runs.
    """
    return enrich_cleaned(apply_defaults(valid_transactions(transactions)), keys, seconds, bucket_seconds)


def enrich_cleaned(cleaned: DataFrame, keys: Sequence[str] = ("user_id",), seconds: int = 60,
                   bucket_seconds: int = 3600) -> DataFrame:
    """The seven features for transactions that have an ``event_time`` and no missing fields, as decoding leaves them."""
    return add_risk_features(trailing_amount_stats(cleaned, keys, seconds, bucket_seconds=bucket_seconds))
