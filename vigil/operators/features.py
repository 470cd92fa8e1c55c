"""Model feature vectors: from enriched rows, and restored from stored JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions import jsontext as J
from vigil.functions.columns import finite_or
from vigil.functions.features import feature_vector
from vigil.schemas import FEATURE_NAMES

# Values the retraining fallback uses when a stored row has no usable features.
FALLBACK_FEATURES = {
    "location_match": 0.5,
    "device_known": 0.5,
    "hour_of_day": 12.0,
    "day_of_week": 3.0,
}


def with_feature_vector(enriched: DataFrame, name: str = "features") -> DataFrame:
    """Add the eleven-double feature vector of an enriched transaction."""
    return enriched.withColumn(name, feature_vector())


def restored_features(features_json="features_json", amount="amount") -> Column:
    """The eleven model features read back from a scored row's JSON.

    Numbers, numeric strings and booleans (1/0) are read; anything else is 0.
    When the JSON is missing, blank, not an object or empty, the retraining
    fallback applies: the stored amount, location and device 0.5, hour 12,
    weekday 3, all others 0.
    """
    v = J.parse_lenient(F.col(features_json) if isinstance(features_json, str) else features_json)
    from_json = F.array(*[F.coalesce(J.get_double(v, k), F.lit(0.0)) for k in FEATURE_NAMES])
    stored_amount = finite_or(F.col(amount) if isinstance(amount, str) else amount, 0.0)
    fallback = F.array(*[
        stored_amount if k == "amount" else F.lit(float(FALLBACK_FEATURES.get(k, 0.0)))
        for k in FEATURE_NAMES
    ])
    return F.when(J.is_nonempty_object(v), from_json).otherwise(fallback)


def restore_features(
    scored: DataFrame,
    name: str = "features",
    features_json: str = "features_json",
    amount: str = "amount",
) -> DataFrame:
    """Add the restored feature vector, parsing the JSON once and reading each key once.

    Same result as ``restored_features``; use this form on large tables, since
    a column expression that reads many keys would repeat the reads inside
    its conditional branches.
    """
    prefix = "_vg_r_"
    staged = scored.withColumn("_vg_rv", J.parse_lenient(F.col(features_json)))
    staged = staged.withColumn("_vg_rok", J.is_nonempty_object(F.col("_vg_rv")))
    staged = J.with_fields(staged, "_vg_rv", FEATURE_NAMES, kinds=("num",), prefix=prefix)
    from_json = F.array(*[F.coalesce(J.field_double(k, prefix), F.lit(0.0)) for k in FEATURE_NAMES])
    stored_amount = finite_or(F.col(amount), 0.0)
    fallback = F.array(*[
        stored_amount if k == "amount" else F.lit(float(FALLBACK_FEATURES.get(k, 0.0)))
        for k in FEATURE_NAMES
    ])
    out = staged.withColumn(name, F.when(F.col("_vg_rok"), from_json).otherwise(fallback))
    return J.drop_fields(out, prefix).drop("_vg_rv", "_vg_rok")
