"""Ingest and publish jobs: decode the raw topic, shape and store the scored
history, and publish scored events as JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.jobs.sqltext import ENRICHED, clean_json, json_double
from vigil.operators.enrich import enrich
from vigil.operators.scoring import standin_score
from vigil.schemas import FEATURE_NAMES, SCORED_COLUMNS, SCORED_EVENTS
from vigil.session import fresh_folder
from vigil.sources.messages import DECODED_COLUMNS, decode_transactions
from vigil.sources.sinks import append_batches, append_history, merge_history, read_history_table, remove_merged, to_json_messages
from vigil.sources.tables import read_table
from vigil.streaming.common import run_until_drained, stream_table

STANDIN_THRESHOLD = 0.7


def decode_raw_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Typed transactions from the raw topic, with unusable records quarantined.

    Both outputs are appended to their own history tables (typed rows by
    event date, quarantined records by broker time); the typed table is read
    back as the result.
    """
    good, bad = decode_transactions(read_table(spark, root, "txn_messages"))
    typed_path = fresh_folder(spark, "decoded")
    quarantine_path = fresh_folder(spark, "quarantine")
    append_history(good, typed_path, batch_id=0, time_col="event_time")
    append_history(bad, quarantine_path, batch_id=0, time_col="kafka_timestamp")
    return read_history_table(spark, typed_path).select(*DECODED_COLUMNS)


_M = clean_json("payload")


def _int_sql(j: str, key: str) -> str:
    d = json_double(j, key, booleans=False)
    return f"(CASE WHEN {d} = floor({d}) THEN CAST({d} AS BIGINT) END)"


def _bool_sql(j: str, key: str) -> str:
    s = f"lower(json_extract_string({j}, '$.\"{key}\"'))"
    return (
        f"(CASE WHEN json_type({j}, '$.\"{key}\"') IN ('BOOLEAN', 'VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN "
        f"CASE WHEN {s} IN ('true', '1') THEN true WHEN {s} IN ('false', '0') THEN false END END)"
    )


def _text_sql(j: str, key: str) -> str:
    return f"(CASE WHEN json_type({j}, '$.\"{key}\"') = 'VARCHAR' THEN json_extract_string({j}, '$.\"{key}\"') END)"


DECODE_RAW_TRANSACTIONS_SQL = f"""
WITH m AS (SELECT kafka_partition, kafka_offset, {_M} AS j FROM txn_messages WHERE topic = 'raw-transactions'),
o AS (SELECT * FROM m WHERE coalesce(json_valid(j), false) AND json_type(j) = 'OBJECT'),
u AS (SELECT * FROM o WHERE {_int_sql('j', 'user_id')} IS NOT NULL
                        AND {json_double('j', 'ingestion_timestamp', booleans=False)} IS NOT NULL)
SELECT kafka_partition, kafka_offset, {_text_sql('j', 'event_id')} AS event_id,
       {_int_sql('j', 'user_id')} AS user_id,
       TIMESTAMPTZ '1970-01-01 00:00:00+00'
         + to_microseconds(CAST(round({json_double('j', 'ingestion_timestamp', booleans=False)} * 1000000.0) AS BIGINT))
         AS event_time,
       coalesce({json_double('j', 'amount', booleans=False)}, 0.0) AS amount,
       CAST(coalesce({_int_sql('j', 'hour_of_day')}, 0) AS INTEGER) AS hour_of_day,
       CAST({_int_sql('j', 'day_of_week')} AS INTEGER) AS day_of_week,
       coalesce({_text_sql('j', 'merchant_category')}, 'other') AS merchant_category,
       coalesce({_bool_sql('j', 'location_match')}, true) AS location_match,
       coalesce({_bool_sql('j', 'device_known')}, true) AS device_known,
       CAST(coalesce({_int_sql('j', 'transactions_last_hour')}, 1) AS INTEGER) AS transactions_last_hour,
       {json_double('j', 'amount_vs_user_avg', booleans=False)} AS amount_vs_user_avg,
       {_text_sql('j', 'phase')} AS phase,
       {_bool_sql('j', 'drift_injected')} AS drift_injected,
       CAST({_int_sql('j', 'anomaly_label')} AS INTEGER) AS anomaly_label
FROM u
"""


def scored_history_rows(enriched: DataFrame) -> DataFrame:
    """Shape enriched, stand-in-scored transactions into the 13-column history table."""
    score = standin_score()
    feats = F.to_json(
        F.struct(*[F.col(k) for k in FEATURE_NAMES]),
        {"ignoreNullFields": "false"},
    )
    return enriched.select(
        F.col("event_time").alias("timestamp"),
        "event_id",
        "user_id",
        "amount",
        score.alias("anomaly_score"),
        (score > F.lit(STANDIN_THRESHOLD)).alias("is_anomaly"),
        "anomaly_label",
        F.lit(1).alias("model_version"),
        "phase",
        "drift_injected",
        F.lit(STANDIN_THRESHOLD).alias("threshold_used"),
        "risk_score_raw",
        feats.alias("features_json"),
    )


def write_scored_history(spark: SparkSession, root: str, replay: bool = True) -> DataFrame:
    """Fill the scored history table from the transactions, with a stand-in score.

    The rows are appended by batch id to a date-partitioned table; replaying
    the batch adds nothing.  The table is read back as the result.
    """
    rows = scored_history_rows(enrich(read_table(spark, root, "txn_events")))
    target = fresh_folder(spark, "scored-history")
    append_history(rows, target, batch_id=0)
    if replay:
        append_history(rows, target, batch_id=0)
    return read_history_table(spark, target).select(*SCORED_COLUMNS)


WRITE_SCORED_HISTORY_SQL = f"""
SELECT event_time AS timestamp, event_id, user_id, amount, least(1.0, 0.5 + 0.08 * risk_score_raw) AS anomaly_score,
       least(1.0, 0.5 + 0.08 * risk_score_raw) > 0.7 AS is_anomaly, anomaly_label, 1 AS model_version, phase,
       drift_injected, 0.7 AS threshold_used, risk_score_raw,
       CAST(json_object({', '.join(f"'{k}', {k}" for k in FEATURE_NAMES)}) AS VARCHAR) AS features_json
FROM ({ENRICHED})
"""


def compact_history(spark: SparkSession, root: str) -> DataFrame:
    """Keep the scored history in few files although it is appended hour by hour.

    Each hour of events is a batch with files of its own.  Merging them leaves
    each day with as many files as its rows need, and the small files go.  All
    batches are then sent again, as after a restart, which adds nothing.
    """
    scored = read_table(spark, root, "scored_events").select(*SCORED_COLUMNS)
    target = fresh_folder(spark, "hourly-history")
    hour = F.coalesce(F.floor(F.unix_seconds("timestamp") / 3600), F.lit(-1))
    append_batches(scored, target, hour)
    merge_history(spark, target)
    remove_merged(spark, target)
    append_batches(scored, target, hour)
    back = read_history_table(spark, target)
    if back is None:
        back = scored.withColumn("event_date", F.to_date("timestamp"))
    return back.select(*SCORED_COLUMNS, "event_date")


COMPACT_HISTORY_SQL = f"SELECT {', '.join(SCORED_COLUMNS)}, CAST(timestamp AS DATE) AS event_date FROM scored_events"


def publish_scored_events(spark: SparkSession, root: str) -> DataFrame:
    """Publish every scored event as a JSON message to a folder sink, by a checkpointed stream.

    The stream reads the scored table, encodes each row with all 13 columns
    (nulls kept, timestamps as ISO-8601 UTC), and appends to a text sink whose
    commit log makes each micro-batch land exactly once.  The query is run
    until the input is drained, then restarted from its checkpoint to show
    that a restart re-sends nothing.
    """
    out = fresh_folder(spark, "published")
    checkpoint = fresh_folder(spark, "published-checkpoint")

    def start():
        source = stream_table(spark, root, "scored_events", SCORED_EVENTS)
        return (
            to_json_messages(source)
            .writeStream.format("text")
            .option("path", out)
            .option("checkpointLocation", checkpoint)
        )

    run_until_drained(start)
    run_until_drained(start)
    return spark.read.text(out)


PUBLISH_SCORED_EVENTS_SQL = f"""
SELECT CAST(json_object('timestamp', strftime(timestamp, '%Y-%m-%dT%H:%M:%S.%fZ'),
       {', '.join(f"'{c}', {c}" for c in SCORED_COLUMNS if c != 'timestamp')}) AS VARCHAR) AS value
FROM scored_events
"""
