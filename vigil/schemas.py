"""Declared schemas of the monitored tables and records.

Nothing is inferred: every reader and decoder uses these types.
"""

from __future__ import annotations

from pyspark.sql import types as T

TXN_EVENTS = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("ingestion_timestamp", T.DoubleType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("hour_of_day", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("merchant_category", T.StringType()),
    T.StructField("location_match", T.BooleanType()),
    T.StructField("device_known", T.BooleanType()),
    T.StructField("transactions_last_hour", T.IntegerType()),
    T.StructField("amount_vs_user_avg", T.DoubleType()),
    T.StructField("phase", T.StringType()),
    T.StructField("drift_injected", T.BooleanType()),
    T.StructField("anomaly_label", T.IntegerType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

TXN_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_timestamp", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

SCORED_EVENTS = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("anomaly_score", T.DoubleType()),
    T.StructField("is_anomaly", T.BooleanType()),
    T.StructField("anomaly_label", T.IntegerType()),
    T.StructField("model_version", T.IntegerType()),
    T.StructField("phase", T.StringType()),
    T.StructField("drift_injected", T.BooleanType()),
    T.StructField("threshold_used", T.DoubleType()),
    T.StructField("risk_score_raw", T.DoubleType()),
    T.StructField("features_json", T.StringType()),
])

ALERTS = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("anomaly_score", T.DoubleType()),
    T.StructField("severity", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("phase", T.StringType()),
    T.StructField("features_json", T.StringType()),
])

DRIFT_EVENTS = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("drift_type", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("detector", T.StringType()),
])

RETRAIN_TRIGGERS = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("reason", T.StringType()),
    T.StructField("urgency", T.StringType()),
])

MODEL_VERSIONS = T.StructType([
    T.StructField("version", T.IntegerType()),
    T.StructField("trained_at", T.TimestampType()),
    T.StructField("trigger_reason", T.StringType()),
    T.StructField("precision_score", T.DoubleType()),
    T.StructField("n_samples", T.IntegerType()),
])

METRIC_SAMPLES = T.StructType([
    T.StructField("scraped_at", T.TimestampType()),
    T.StructField("job", T.StringType()),
    T.StructField("instance", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("labels", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

ACCOUNT_SEGMENTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("segment", T.StringType()),
])

TABLES = {
    "txn_events": TXN_EVENTS,
    "txn_messages": TXN_MESSAGES,
    "scored_events": SCORED_EVENTS,
    "alerts": ALERTS,
    "drift_events": DRIFT_EVENTS,
    "retrain_triggers": RETRAIN_TRIGGERS,
    "model_versions": MODEL_VERSIONS,
    "metric_samples": METRIC_SAMPLES,
    "account_segments": ACCOUNT_SEGMENTS,
}

# The eleven model features, in the order the scorer consumes them.
FEATURE_NAMES = [
    "amount",
    "amount_zscore",
    "tx_velocity_ratio",
    "amount_vs_user_avg",
    "is_high_risk_merchant",
    "is_odd_hour",
    "location_match",
    "device_known",
    "risk_score_raw",
    "hour_of_day",
    "day_of_week",
]

STORED_MODELS = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("amount_count", T.LongType()),
    T.StructField("amount_mean", T.DoubleType()),
    T.StructField("amount_variance", T.DoubleType()),
    T.StructField("reference_block", T.ArrayType(T.StructType([T.StructField(n, T.DoubleType()) for n in FEATURE_NAMES]))),
])
TABLES["stored_models"] = STORED_MODELS

# The six explanatory features packed into an alert record.
ALERT_FEATURE_NAMES = [
    "amount_zscore",
    "risk_score_raw",
    "is_high_risk_merchant",
    "is_odd_hour",
    "tx_velocity_ratio",
    "amount_vs_user_avg",
]

ENRICHED_COLUMNS = [
    "event_id", "user_id", "event_time", "amount", "hour_of_day", "day_of_week",
    "merchant_category", "location_match", "device_known", "transactions_last_hour",
    "amount_vs_user_avg", "phase", "drift_injected", "anomaly_label",
    "amount_mean_60s", "amount_std_60s", "amount_zscore", "tx_velocity_ratio",
    "is_high_risk_merchant", "is_odd_hour", "risk_score_raw",
]

SCORED_COLUMNS = [f.name for f in SCORED_EVENTS.fields]
ALERT_COLUMNS = [f.name for f in ALERTS.fields]
