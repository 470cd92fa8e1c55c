"""Streaming forms of the stateful operators.

Each runs as ``groupBy(key).applyInPandasWithState``: Spark routes a key's
rows of a micro-batch to one task, the function sorts them, folds them from
the key's checkpointed state and stores the new state.  State lives in the
state store and survives a stop and restart from the checkpoint; a replayed
micro-batch recomputes from the state as of its start, so outputs written
by batch id stay exactly once.

Drift detectors are the exception: each reads all rows of a micro-batch in
order, too many to hold at once, so Spark sorts them and the caller keeps the states.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vigil.functions.alerts import SEVERITY_TTL_SECONDS, severity
from vigil.functions.columns import MICROS, finite_or
from vigil.operators import features as FX
from vigil.operators.alerts import alert_record, flagged
from vigil.operators.drift import (
    DDM_START, FEATURE_ORDINAL, OTHER_ORDINAL, RETRAIN_COOLDOWN_SECONDS, Adwin, ddm_firings, prediction_error)
from vigil.schemas import ALERTS
from vigil.session import ship_code

NULL_USER = "<none>"


def _ttl_micros(sev: str) -> int:
    return SEVERITY_TTL_SECONDS.get(sev, SEVERITY_TTL_SECONDS["LOW"]) * MICROS


def route_alerts_stream(scored: DataFrame) -> DataFrame:
    """Alert records from a scored stream, de-duplicated per (user, severity) across batches.

    The state of a key is its last emitted time.  Rows arrive in table
    order; within a batch each key's rows are sorted by (timestamp,
    event_id).  A suppressed row never extends the TTL.
    """
    ship_code(scored.sparkSession)
    graded = (
        flagged(scored)
        .withColumn("severity", severity("anomaly_score"))
        .withColumn("_vg_user", F.coalesce(F.col("user_id").cast("string"), F.lit(NULL_USER)))
        .withColumn("t_us", F.unix_micros("timestamp"))
    )
    out_schema = T.StructType([*graded.schema.fields])
    state_schema = T.StructType([T.StructField("last_emitted", T.LongType())])

    def fold(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(batches), ignore_index=True)
        pdf = pdf.sort_values(["t_us", "event_id"], na_position="first", kind="mergesort")
        last = state.get[0] if state.exists else None
        ttl = _ttl_micros(key[1])
        keep = []
        for t in pdf["t_us"].to_numpy(dtype=np.int64):
            if last is None or t >= last + ttl:
                keep.append(True)
                last = int(t)
            else:
                keep.append(False)
        state.update((last,))
        yield pdf[np.array(keep, dtype=bool)]

    kept = graded.groupBy("_vg_user", "severity").applyInPandasWithState(
        fold, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )
    return alert_record(kept).select(*[f.name for f in ALERTS.fields])


def retrain_triggers_stream(drifts: DataFrame, cooldown_seconds: int = RETRAIN_COOLDOWN_SECONDS) -> DataFrame:
    """Retraining triggers from a drift stream with one cooldown kept across batches."""
    ship_code(drifts.sparkSession)
    ordinal = F.lit(OTHER_ORDINAL)
    for name, i in reversed(list(FEATURE_ORDINAL.items())):
        ordinal = F.when(F.col("feature") == name, F.lit(i)).otherwise(ordinal)
    staged = drifts.withColumn("ord_key", ordinal).withColumn("t_us", F.unix_micros("timestamp")).withColumn(
        "one_key", F.lit(0)
    )
    out_schema = T.StructType([
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("reason", T.StringType()),
        T.StructField("urgency", T.StringType()),
    ])
    state_schema = T.StructType([T.StructField("last_trigger", T.LongType())])
    cooldown = cooldown_seconds * MICROS

    def fold(key, batches, state: GroupState):
        pdf = pd.concat(list(batches), ignore_index=True).sort_values(["t_us", "ord_key"], kind="mergesort")
        last = state.get[0] if state.exists else None
        rows = []
        for rec in pdf.itertuples(index=False):
            if last is None or rec.t_us >= last + cooldown:
                last = int(rec.t_us)
                rows.append((rec.timestamp, rec.drift_type, "high" if rec.drift_type == "concept" else "medium"))
        state.update((last,))
        yield pd.DataFrame(rows, columns=["timestamp", "reason", "urgency"])

    return staged.groupBy("one_key").applyInPandasWithState(
        fold, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )


ENRICH_STREAM_COLUMNS = [
    "event_id", "user_id", "event_time", "amount", "merchant_category", "hour_of_day", "location_match",
    "device_known", "transactions_last_hour", "received_at", "amount_mean_60s", "amount_std_60s",
    "amount_zscore", "tx_velocity_ratio", "is_high_risk_merchant", "is_odd_hour", "risk_score_raw",
]


# Groups that users are dealt into.  A group's rows of one time bucket share a state, so that few rows do not cost a call each.
USER_GROUPS = 16
# Rows of all windows that are looked at together.
WINDOW_ROWS = 1_000_000


def _round4(exact: Callable[[int], Decimal], near: np.ndarray, error: np.ndarray) -> np.ndarray:
    """Values rounded half up to 4 places; ``exact`` is asked only for those that are within ``error`` of a tie."""
    scaled = np.abs(near) * 1e4
    out = np.copysign(np.floor(scaled + 0.5), near) / 1e4
    for i in np.flatnonzero(np.abs(scaled - np.floor(scaled) - 0.5) <= error * 1e4 + 1e-9):
        out[i] = float(exact(i).quantize(Decimal("0.0001"), rounding="ROUND_HALF_UP"))
    return out


def _amount_stats(windows: np.ndarray, amount: np.ndarray) -> np.ndarray:
    """Mean, deviation and z-score of each row's ``amount`` in its window; all windows have the same size."""
    n = windows.shape[1]
    mean, std = windows.mean(axis=1), windows.std(axis=1, ddof=1) if n > 1 else np.zeros(len(windows))
    error = np.abs(windows).max(axis=1) * n * 1e-15

    def exact_mean(i: int) -> Decimal:
        return sum(Decimal(repr(a)) for a in windows[i].tolist()) / n

    z = _round4(lambda i: Decimal(repr(float(amount[i]))) - exact_mean(i), amount - mean, error)
    wide = std > 1.0
    z[wide] = [round(v, 4) for v in ((amount[wide] - mean[wide]) / std[wide]).tolist()]
    return np.column_stack([_round4(exact_mean, mean, error), [round(v, 4) for v in std.tolist()], z])


def trailing_on_arrival(user: np.ndarray, time: np.ndarray, amount: np.ndarray, wanted: np.ndarray, width: int) -> np.ndarray:
    """``_amount_stats`` of the rows numbered ``wanted``, each over its user's rows in ``(time - width, time]`` up to itself.

    Rows are in order of arrival.
    """
    order = np.lexsort((time, user))
    place = np.unique(user, return_inverse=True)[1] * (np.ptp(time) + width + 1) + time - time.min()
    place = place[order]
    at = np.argsort(order)[wanted]
    first = np.searchsorted(place, place[at] - width, "right")
    sizes = np.searchsorted(place, place[at], "right") - first
    out = np.empty((len(wanted), 3))
    part = np.cumsum(sizes) // WINDOW_ROWS
    edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
    for a, b in zip(edges[:-1], edges[1:]):
        row = np.repeat(np.arange(a, b), sizes[a:b])
        inside = order[np.arange(len(row)) - np.repeat(np.cumsum(sizes[a:b]) - sizes[a:b], sizes[a:b]) + first[row]]
        seen = inside <= wanted[row]
        inside, counts = amount[inside[seen]], np.bincount(row[seen] - a, minlength=b - a)
        starts = np.cumsum(counts) - counts
        for n in np.unique(counts):
            same = np.flatnonzero(counts == n)
            out[a + same] = _amount_stats(inside[starts[same][:, None] + np.arange(n)], amount[wanted[a + same]])
    return out


def enrich_stream(
    transactions: DataFrame,
    seconds: int = 60,
    bucket_seconds: int = 86_400,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Enrich a transaction stream in arrival order with per-user state.

    A row's window holds the user's rows that arrived no later than it with
    event time in ``(t - seconds, t]``.  A state holds the users, event times and
    amounts of one group of users in one time bucket.  Rows near the end of a
    bucket are copied into the next one, so however late a row comes, it sees its
    whole window, and no state grows with a user's history.  Means are exact
    decimals, as in the batch form.  Columns named in ``extra`` are passed through.
    """
    ship_code(transactions.sparkSession)
    from vigil.operators.enrich import apply_defaults, valid_transactions

    valid = apply_defaults(valid_transactions(transactions))
    fields = {f.name: f for f in valid.schema.fields}
    kept = [*ENRICH_STREAM_COLUMNS[:10], *extra]
    out_schema = T.StructType([
        *[fields[c] for c in ENRICH_STREAM_COLUMNS[:10]],
        T.StructField("amount_mean_60s", T.DoubleType()),
        T.StructField("amount_std_60s", T.DoubleType()),
        T.StructField("amount_zscore", T.DoubleType()),
        T.StructField("tx_velocity_ratio", T.DoubleType()),
        T.StructField("is_high_risk_merchant", T.IntegerType()),
        T.StructField("is_odd_hour", T.IntegerType()),
        T.StructField("risk_score_raw", T.DoubleType()),
        *[fields[c] for c in extra],
    ])
    state_schema = T.StructType([T.StructField("history", T.BinaryType())])
    width = seconds * MICROS
    bucket = bucket_seconds * MICROS
    t_us = F.unix_micros("event_time")
    own = F.floor(t_us / bucket)
    following = F.floor((t_us + width) / bucket)
    placed = valid.select(
        *dict.fromkeys([*kept, "kafka_partition", "kafka_offset"]), t_us.alias("t_us"),
        F.unix_micros("received_at").alias("arrival_us"), F.pmod(F.xxhash64("user_id"), F.lit(USER_GROUPS)).alias("user_group"),
        own.alias("own"), F.explode(F.array_distinct(F.array(own, following))).alias("bucket"))

    def fold(key, batches, state: GroupState):
        pdf = pd.concat(list(batches), ignore_index=True)
        pdf = pdf.sort_values(["arrival_us", "kafka_partition", "kafka_offset"], kind="mergesort", ignore_index=True)
        new = [pdf[c].to_numpy(kind) for c, kind in (("user_id", np.int64), ("t_us", np.int64), ("amount", np.float64))]
        # in order of arrival
        old = pickle.loads(state.get[0]) if state.exists else [column[:0] for column in new]
        history = [np.concatenate(both) for both in zip(old, new)]
        state.update((pickle.dumps(history),))
        at_home = np.flatnonzero(pdf["own"].to_numpy() == key[1])
        out = pdf.loc[at_home, kept].copy()
        stats = trailing_on_arrival(*history, at_home + len(old[0]), width)
        out["amount_mean_60s"], out["amount_std_60s"], out["amount_zscore"] = stats.T
        out["tx_velocity_ratio"] = out["transactions_last_hour"] / 4.0
        out["is_high_risk_merchant"] = out["merchant_category"].isin(["crypto", "wire_transfer"]).astype(int)
        out["is_odd_hour"] = out["hour_of_day"].between(0, 5).astype(int)
        out["risk_score_raw"] = (
            (~out["location_match"].astype(bool)).astype(float) + ~out["device_known"].astype(bool)
            + out["is_high_risk_merchant"] + out["is_odd_hour"] + (out["amount_zscore"] > 3))
        yield out[[f.name for f in out_schema.fields]]

    return placed.groupBy("user_group", "bucket").applyInPandasWithState(
        fold, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )


DRIFT_STREAM_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("drift_type", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("detector", T.StringType()),
])


# Drifts, and after them one row for each detector that saw rows, with its name in ``feature`` and its state in ``saved``.
DETECTED = T.StructType([*DRIFT_STREAM_SCHEMA.fields, T.StructField("saved", T.BinaryType())])


def fold_detectors(batches: Iterator[pd.DataFrame], saved: dict[str, bytes]) -> Iterator[pd.DataFrame]:
    """Run detectors on from their ``saved`` states over rows sorted by detector and time, one frame of them at a time."""
    name, state = None, None

    def ended() -> pd.DataFrame:
        return pd.DataFrame([(None, None, None, name, None, pickle.dumps(state))], columns=DETECTED.names)

    for pdf in batches:
        for key, rows in pdf.groupby("detector_key", sort=False):
            if key != name:
                if name is not None:
                    yield ended()
                name, state = key, pickle.loads(saved[key]) if key in saved else None
            values = rows["value"].to_numpy()
            concept = name == "error_rate"
            if concept:
                hits, state = ddm_firings(values.astype(int), state or DDM_START)
            else:
                state = state or Adwin()
                hits = state.updates(values.tolist())
            out = rows.loc[hits, ["timestamp", "event_id"]].copy()
            out["drift_type"], out["feature"], out["detector"] = (
                "concept" if concept else "data", name, "DDM" if concept else "ADWIN")
            out["saved"] = None
            yield out
    if name is not None:
        yield ended()


def detect_drift_batch(scored: DataFrame, saved: dict[str, bytes]) -> DataFrame:
    """Data drift (ADWIN per feature) and concept drift (DDM) in one micro-batch, as ``DETECTED``.

    Each detector reads its rows in order from a sorted partition, so a task holds
    a few thousand rows however many a micro-batch has.
    """
    ship_code(scored.sparkSession)
    scored = prediction_error(FX.restore_features(scored))
    values = {"amount": F.col("amount"), "amount_zscore": F.col("features")[1], "anomaly_score": F.col("anomaly_score"),
              "error_rate": F.col("error")}
    pairs = F.array(*[F.struct(F.lit(k).alias("detector_key"), finite_or(v.cast("double"), 0.0).alias("value"))
                      for k, v in values.items()])
    inputs = scored.select("timestamp", "event_id", F.explode(pairs).alias("p")).select(
        "timestamp", "event_id", "p.detector_key", "p.value")
    order = [F.col(c).asc_nulls_first() for c in ("detector_key", "timestamp", "event_id")]
    partitions = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return inputs.repartition(partitions, "detector_key").sortWithinPartitions(*order).mapInPandas(
        lambda batches: fold_detectors(batches, saved), DETECTED)
