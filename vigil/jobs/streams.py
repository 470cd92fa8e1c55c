"""Streaming jobs: each reads a table as a stream with a declared schema, keeps
its state in a checkpoint, writes each micro-batch exactly once, and is run
until its input is drained, stopped and restarted from the checkpoint.  The
result is the sink read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.operators.features import with_feature_vector
from vigil.operators.online import score_online
from vigil.operators.router import notify
from vigil.plans.blocks import stored
from vigil.schemas import ALERTS, DRIFT_EVENTS, SCORED_EVENTS, TXN_EVENTS, TXN_MESSAGES
from vigil.session import fresh_folder
from vigil.sources.models import load_snapshot, save_snapshot
from vigil.sources.messages import DECODED_COLUMNS, decode_transactions
from vigil.sources.sinks import append_history, read_history_table, read_if_exists
from vigil.sources.tables import read_table
from vigil.streaming import stateful
from vigil.streaming.common import run_until_drained, stream_table

HEARTBEAT = "_vg_heartbeat"
DETECTOR_STATES = "step long, feature string, saved binary"


def _windowed_counts(
    spark: SparkSession,
    root: str,
    table: str,
    schema: T.StructType,
    time_col: str,
    seconds: int,
    lateness_seconds: int,
    by: list[str],
    count_name: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Tumbling-window counts from a table stream, emitted once per window when it closes.

    The watermark trails the newest event time by ``lateness_seconds``;
    later rows are dropped and a window is written once, final, when the
    watermark passes its end.  At shutdown the job adds a heartbeat record
    to its own control folder, timed just past the last window's close, so
    the restarted query advances the watermark and closes the open windows.
    Heartbeats pass through the watermark but are never counted, and the
    heartbeat's own window is empty and dropped.
    """
    out = fresh_folder(spark, f"{name}-out")
    checkpoint = fresh_folder(spark, f"{name}-checkpoint")
    control = fresh_folder(spark, f"{name}-control")
    control_schema = T.StructType([*schema.fields, T.StructField(HEARTBEAT, T.BooleanType())])

    def start():
        data = stream_table(spark, root, table, schema, max_files_per_trigger).withColumn(HEARTBEAT, F.lit(False))
        beats = spark.readStream.schema(control_schema).parquet(control)
        both = data.unionByName(beats)
        counted = (
            both.withWatermark(time_col, f"{lateness_seconds} seconds")
            .groupBy(F.window(time_col, f"{seconds} seconds").alias("w"), *by)
            .agg(F.count_if(~F.col(HEARTBEAT)).alias(count_name))
            .filter(F.col(count_name) > 0)
            .select(F.col("w.start").alias("window_start"), *by, count_name)
        )
        return (
            counted.writeStream.outputMode("append")
            .format("parquet")
            .option("path", out)
            .option("checkpointLocation", checkpoint)
        )

    run_until_drained(start)
    newest = read_table(spark, root, table).agg(F.max(time_col).alias("m")).first()["m"]
    if newest is not None:
        beat = spark.createDataFrame([(True,)], f"{HEARTBEAT} boolean").select(
            *[
                (F.lit(newest).cast("timestamp") + F.expr(f"INTERVAL {seconds + lateness_seconds + 1} SECONDS")).alias(f.name)
                if f.name == time_col
                else F.lit(None).cast(f.dataType).alias(f.name)
                for f in schema.fields
            ],
            HEARTBEAT,
        )
        for _ in range(2):
            beat.write.mode("append").parquet(control)
            run_until_drained(start)
    return spark.read.parquet(out)


def stream_alert_counts(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Five-minute alert counts by severity, finalised once each window closes (10 min lateness)."""
    counts = _windowed_counts(spark, root, "alerts", ALERTS, "timestamp", 300, 600, ["severity"], "alerts",
                              "alert-counts", max_files_per_trigger)
    return counts.select(
        "window_start", "severity", "alerts", (F.col("alerts") / F.lit(300.0)).alias("rate_per_second")
    )


def stream_event_rates(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-minute produced-event rates from the transaction stream (2 min lateness on arrival time)."""
    counts = _windowed_counts(spark, root, "txn_events", TXN_EVENTS, "received_at", 60, 120, [], "produced",
                              "event-rates", max_files_per_trigger)
    return counts.select("window_start", "produced", (F.col("produced") / F.lit(60.0)).alias("produced_per_second"))


def _stateful_to_history(
    spark: SparkSession,
    root: str,
    table: str,
    schema: T.StructType,
    transform,
    time_col: str,
    name: str,
    max_files_per_trigger: int | None = None,
    then=None,
) -> DataFrame:
    """Run ``transform`` over a table stream into an idempotent history sink, restart, read back.

    ``then`` is called with the stored rows of each batch and its id.
    """
    target = fresh_folder(spark, f"{name}-history")
    checkpoint = fresh_folder(spark, f"{name}-checkpoint")

    def write(batch: DataFrame, batch_id: int) -> None:
        append_history(batch, target, batch_id, time_col=time_col)
        if then is not None:
            then(read_history_table(batch.sparkSession, target, batch_id), batch_id)

    def start():
        source = stream_table(spark, root, table, schema, max_files_per_trigger)
        return (
            transform(source)
            .writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint)
        )

    run_until_drained(start)
    run_until_drained(start)
    back = read_history_table(spark, target)
    return back.drop("event_date") if back is not None else None


def stream_route_alerts(spark: SparkSession, root: str, max_files_per_trigger: int | None = None, send=None,
                        minimum: str = "HIGH") -> DataFrame:
    """Alerts routed continuously from the scored stream, de-duplication state checkpointed.

    Each batch's alerts are stored, then those at or above ``minimum`` are notified through ``send``.
    """
    folder = fresh_folder(spark, "stream-notifications")
    out = _stateful_to_history(
        spark, root, "scored_events", SCORED_EVENTS, stateful.route_alerts_stream, "timestamp", "stream-alerts",
        max_files_per_trigger, lambda alerts, batch_id: notify(alerts, folder, batch_id, send, minimum),
    )
    return out.select(*[f.name for f in ALERTS.fields]) if out is not None else spark.createDataFrame([], ALERTS)


def stream_retrain_triggers(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Retraining triggers raised continuously from the drift stream, cooldown checkpointed."""
    out = _stateful_to_history(
        spark, root, "drift_events", DRIFT_EVENTS, stateful.retrain_triggers_stream, "timestamp", "stream-triggers",
        max_files_per_trigger,
    )
    schema = "timestamp timestamp, reason string, urgency string"
    return out.select("timestamp", "reason", "urgency") if out is not None else spark.createDataFrame([], schema)


def stream_enrich_transactions(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Transactions enriched continuously in arrival order, per-user window state checkpointed."""
    out = _stateful_to_history(
        spark, root, "txn_events", TXN_EVENTS, stateful.enrich_stream, "event_time", "stream-enrich",
        max_files_per_trigger,
    )
    return out.select(*stateful.ENRICH_STREAM_COLUMNS)


def stream_detect_drift(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Data and concept drift detected continuously over the scored stream.

    Each batch's drifts are stored, then the states of the detectors.  A batch
    that is run again finds its drifts stored and starts from the same states.
    """
    target, checkpoint = fresh_folder(spark, "stream-drift-history"), fresh_folder(spark, "stream-drift-checkpoint")
    states = f"{fresh_folder(spark, 'stream-drift-detectors')}/data"
    columns = stateful.DRIFT_STREAM_SCHEMA.names

    def write(batch: DataFrame, batch_id: int) -> None:
        # A few thousand bytes for each of the four detectors.
        earlier = read_if_exists(spark, states, DETECTOR_STATES).where(F.col("step") < batch_id)
        newest = earlier.groupBy("feature").agg(F.max_by("saved", "step").alias("saved")).collect()
        found = stored(stateful.detect_drift_batch(batch, {r["feature"]: bytes(r["saved"]) for r in newest}), "stream-drifts")
        append_history(found.where("saved IS NULL").select(*columns), target, batch_id, time_col="timestamp")
        found.where("saved IS NOT NULL").select(F.lit(batch_id).cast("long").alias("step"), "feature", "saved").coalesce(
            1).write.mode("append").parquet(states)

    def start():
        source = stream_table(spark, root, "scored_events", SCORED_EVENTS, max_files_per_trigger)
        return source.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)

    run_until_drained(start)
    run_until_drained(start)
    out = read_history_table(spark, target)
    return out.select(*columns) if out is not None else spark.createDataFrame([], stateful.DRIFT_STREAM_SCHEMA)


def stream_decode_transactions(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw topic decoded continuously into typed rows and a quarantine, exactly once per batch."""
    typed = fresh_folder(spark, "stream-decoded")
    quarantine = fresh_folder(spark, "stream-quarantine")
    checkpoint = fresh_folder(spark, "stream-decode-checkpoint")

    def write(batch: DataFrame, batch_id: int) -> None:
        good, bad = decode_transactions(batch)
        append_history(good, typed, batch_id, time_col="event_time")
        append_history(bad, quarantine, batch_id, time_col="kafka_timestamp")

    def start():
        source = stream_table(spark, root, "txn_messages", TXN_MESSAGES, max_files_per_trigger)
        return source.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)

    run_until_drained(start)
    run_until_drained(start)
    back = read_history_table(spark, typed)
    return back.select(*DECODED_COLUMNS)


# The final result of each stream equals its batch form over the same rows.
STREAM_EVENT_RATES_SQL = """
SELECT TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds((epoch_us(received_at) // 60000000) * 60000000) AS window_start,
       count(*) AS produced, count(*) / 60.0 AS produced_per_second
FROM txn_events GROUP BY 1
"""


SCORE_EXTRA = (
    "amount_vs_user_avg", "day_of_week", "phase", "drift_injected", "anomaly_label", "kafka_partition", "kafka_offset",
)
STREAM_SCORED_COLUMNS = [
    "event_time", "event_id", "user_id", "amount", "model_version", "tree_score", "deviation_score",
    "anomaly_score", "threshold_used", "is_anomaly", "phase", "drift_injected", "anomaly_label", "risk_score_raw",
]


def stream_score_transactions(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The online scorer run continuously: enrich, then score and learn, across restarts.

    Two linked queries.  The first enriches the transaction stream with
    per-user state into a table.  The second reads that table as a stream and
    scores each micro-batch in event order, going on from the live model that
    the batch before it left.  The registry is read anew for every batch, so a
    promoted model takes over at its time.  A batch that is run again finds its
    rows stored and starts from the same model.
    """
    enriched_path, scored_path, snapshots = (
        f"{fresh_folder(spark, name)}/data" for name in ("stream-score-enriched", "stream-scored", "stream-live-models"))
    enrich_checkpoint = fresh_folder(spark, "stream-score-enrich-checkpoint")
    score_checkpoint = fresh_folder(spark, "stream-score-checkpoint")

    def enriched() -> DataFrame:
        return stateful.enrich_stream(stream_table(spark, root, "txn_events", TXN_EVENTS, max_files_per_trigger), extra=SCORE_EXTRA)

    def start_enrich():
        return enriched().writeStream.format("parquet").option("path", enriched_path).option(
            "checkpointLocation", enrich_checkpoint)

    def score_micro_batch(batch: DataFrame, batch_id: int) -> None:
        scored, live = score_online(
            with_feature_vector(batch), read_table(spark, root, "model_versions"), read_table(spark, root, "stored_models"),
            load_snapshot(spark, snapshots, before=batch_id), to_end=True)
        append_history(scored.withColumnRenamed("threshold", "threshold_used").select(*STREAM_SCORED_COLUMNS), scored_path,
                       batch_id, time_col="event_time")
        save_snapshot(spark, snapshots, batch_id, live)

    def start_score():
        reader = spark.readStream.schema(enriched().schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(enriched_path).writeStream.foreachBatch(score_micro_batch).option(
            "checkpointLocation", score_checkpoint)

    for start in (start_enrich, start_enrich, start_score, start_score):
        run_until_drained(start)
    return read_history_table(spark, scored_path).select(*STREAM_SCORED_COLUMNS)
