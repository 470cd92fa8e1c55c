"""Reviews of thresholds and stored models over the scored history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.alerts import severity
from vigil.jobs.history import RESTORED_VECTOR_SQL
from vigil.jobs.routing import SEVERITY_SQL, TTL_SQL, ttl_chain_sql
from vigil.jobs.sqltext import clean_json
from vigil.operators.alerts import dedup_alerts
from vigil.operators.features import restore_features
from vigil.operators.models import with_frozen_scores
from vigil.operators.scoring import adaptive_threshold, ensemble
from vigil.plans.blocks import in_order
from vigil.plans.suppress import EMITTED_COL
from vigil.plans.windows import keyed_prefix
from vigil.schemas import FEATURE_NAMES
from vigil.sources.tables import read_table


def _score() -> Column:
    """The stored score; a missing one and NaN count as 0."""
    return F.coalesce(F.nanvl("anomaly_score", F.lit(0.0)), F.lit(0.0))


def keyed_adaptive_threshold(spark: SparkSession, root: str) -> DataFrame:
    """The self-adjusting alert threshold, kept separately for each customer segment.

    Rows of accounts without a segment share one threshold.  Each segment is
    one ordered fold, since a threshold depends on all earlier flags.
    """
    segments = read_table(spark, root, "account_segments")
    rows = read_table(spark, root, "scored_events").join(segments, "user_id", "left").select(
        "segment", "timestamp", "event_id", "anomaly_score", _score().alias("score"),
        F.isnan("anomaly_score").alias("not_a_number"))
    out = adaptive_threshold(rows, ["segment"], ["timestamp", "event_id", "anomaly_score"], "score", ["not_a_number"])
    # The fold passes rows through pandas, which does not tell NaN from null.
    score = F.when(F.col("not_a_number"), F.lit(float("nan"))).otherwise(F.col("anomaly_score"))
    return out.select("segment", "timestamp", "event_id", score.alias("anomaly_score"), "threshold", "is_anomaly")


KEYED_ADAPTIVE_THRESHOLD_SQL = """
WITH RECURSIVE s AS (
  SELECT segment, timestamp, event_id, anomaly_score,
         CASE WHEN anomaly_score IS NULL OR isnan(anomaly_score) THEN 0.0 ELSE anomaly_score END AS sc,
         row_number() OVER (PARTITION BY segment
                            ORDER BY timestamp, event_id NULLS FIRST, anomaly_score NULLS FIRST) AS rn
  FROM scored_events LEFT JOIN account_segments USING (user_id)),
r AS (
  SELECT DISTINCT segment, 0::BIGINT AS rn, 0.7::DOUBLE AS thr, []::INTEGER[] AS bits FROM s
  UNION ALL
  SELECT segment, rn,
         CASE WHEN len(bits) >= 100 AND list_sum(bits) / len(bits) > 0.05 THEN least(0.95::DOUBLE, thr + 0.01::DOUBLE)
              WHEN len(bits) >= 100 AND list_sum(bits) / len(bits) < 0.001 THEN greatest(0.5::DOUBLE, thr - 0.01::DOUBLE)
              ELSE thr END,
         bits
  FROM (SELECT s.segment, s.rn, r.thr,
               list_append(CASE WHEN len(r.bits) >= 1000 THEN r.bits[2:] ELSE r.bits END,
                           CAST(s.sc > r.thr AS INTEGER)) AS bits
        FROM r JOIN s ON s.rn = r.rn + 1 AND s.segment IS NOT DISTINCT FROM r.segment))
SELECT s.segment, s.timestamp, s.event_id, s.anomaly_score, round(r.thr, 4) AS threshold, s.sc > r.thr AS is_anomaly
FROM r JOIN s ON s.rn = r.rn AND s.segment IS NOT DISTINCT FROM r.segment
"""


def threshold_tradeoff(spark: SparkSession, root: str) -> DataFrame:
    """What each alert threshold from 0.50 to 0.95 would have flagged, missed and sent out.

    A row is copied once for each threshold that it exceeds, and repeats are
    suppressed within each threshold as the alert router does.
    """
    true = F.coalesce(F.col("anomaly_label") == 1, F.lit(False))
    scored = read_table(spark, root, "scored_events").select(
        "timestamp", "event_id", "user_id", severity("anomaly_score").alias("severity"), _score().alias("score"),
        true.alias("true"))
    grid = F.array(*[F.lit(i / 100) for i in range(50, 96)])
    flagged = scored.where("score > 0.5").withColumn(
        "threshold", F.explode(F.filter(grid, lambda t: F.col("score") > t))).drop("score")
    per_threshold = dedup_alerts(flagged, keys=("threshold", "user_id", "severity"), flag_only=True).groupBy(
        "threshold").agg(F.count("*").alias("n"), F.count_if("true").alias("hits"), F.count_if(EMITTED_COL).alias("fired"))
    totals = scored.agg(F.count_if("true").alias("all_true")).withColumn("threshold", F.explode(grid))
    n, hits = (F.coalesce(c, F.lit(0)) for c in ("n", "hits"))
    return totals.join(per_threshold, "threshold", "left").select(
        "threshold", n.alias("flagged"), (n - hits).alias("false_positives"),
        F.when(n > 0, hits / n).alias("precision"), F.when(F.col("all_true") > 0, hits / F.col("all_true")).alias("recall"),
        F.coalesce("fired", F.lit(0)).alias("alerts"))


THRESHOLD_TRADEOFF_SQL = ttl_chain_sql(
    f"""SELECT t.i / 100.0::DOUBLE AS threshold, timestamp, event_id, user_id, {SEVERITY_SQL} AS severity, anomaly_label
        FROM scored_events JOIN range(50, 96) t(i) ON anomaly_score > t.i / 100.0::DOUBLE AND NOT isnan(anomaly_score)""",
    ["threshold", "user_id", "severity"], "timestamp, event_id NULLS FIRST", "timestamp", TTL_SQL,
) + """,
a AS (SELECT count(*) FILTER (WHERE anomaly_label = 1) AS n FROM scored_events),
g AS (SELECT threshold, count(*) AS n, count(*) FILTER (WHERE anomaly_label = 1) AS hits FROM f GROUP BY 1),
k AS (SELECT threshold, count(*) AS n FROM kept GROUP BY 1)
SELECT t.i / 100.0::DOUBLE AS threshold, coalesce(g.n, 0) AS flagged, coalesce(g.n - g.hits, 0) AS false_positives,
       g.hits / g.n AS precision, CASE WHEN a.n > 0 THEN coalesce(g.hits, 0) / a.n END AS recall, coalesce(k.n, 0) AS alerts
FROM range(50, 96) t(i) CROSS JOIN a LEFT JOIN g ON g.threshold = t.i / 100.0::DOUBLE
LEFT JOIN k ON k.threshold = t.i / 100.0::DOUBLE
"""


def _feature_moments(vectors: DataFrame, prefix: str) -> DataFrame:
    """Mean and sample standard deviation of each feature for each version, one row each."""
    def moments(i: int, name: str) -> Column:
        x = F.col("features")[i]
        spread = F.when(F.count(x) > 1, F.when(F.min(x) == F.max(x), F.lit(0.0)).otherwise(F.stddev_samp(x)))
        return F.struct(F.lit(name).alias("feature"), F.avg(x).alias(f"{prefix}_mean"), spread.alias(f"{prefix}_std"))

    each = F.array(*[moments(i, name) for i, name in enumerate(FEATURE_NAMES)])
    return vectors.groupBy("version").agg(F.count("*").alias(f"{prefix}_rows"), each.alias("each")).select(
        "version", f"{prefix}_rows", F.inline("each"))


def serving_skew(spark: SparkSession, root: str) -> DataFrame:
    """Features that each stored model was built on against those it met in service.

    ``shift`` is the move of the mean in standard deviations of the reference.
    """
    models = read_table(spark, root, "stored_models")
    block = models.select("version", F.explode("reference_block").alias("row")).select(
        "version", F.array(*[F.coalesce(F.col("row")[n], F.lit(0.0)) for n in FEATURE_NAMES]).alias("features"))
    served = restore_features(read_table(spark, root, "scored_events")).select(
        F.col("model_version").cast("long").alias("version"), "features")
    rows = models.select("version", F.explode(F.array(*[F.lit(n) for n in FEATURE_NAMES])).alias("feature"))
    both = rows.join(_feature_moments(block, "reference"), ["version", "feature"], "left").join(
        _feature_moments(served, "serving"), ["version", "feature"], "left")
    moved = (F.col("serving_mean") - F.col("reference_mean")) / F.nullif("reference_std", F.lit(0.0))
    return both.select("version", "feature", F.coalesce("serving_rows", F.lit(0)).alias("serving_rows"), "reference_mean",
                       "serving_mean", "reference_std", "serving_std", moved.alias("shift"))


_MOMENTS_SQL = """
  SELECT version, i, count(*) AS n, avg(x[i]) AS mean,
         CASE WHEN count(*) < 2 THEN NULL WHEN min(x[i]) = max(x[i]) THEN 0 ELSE stddev_samp(x[i]) END AS std"""
SERVING_SKEW_SQL = f"""
WITH s AS (SELECT model_version AS version, amount, {clean_json("features_json")} AS j FROM scored_events),
served AS (SELECT version, {RESTORED_VECTOR_SQL} AS x FROM s),
rows AS (SELECT version, unnest(reference_block) AS r FROM stored_models),
block AS (SELECT version, [{', '.join(f"coalesce(r.{n}, 0)" for n in FEATURE_NAMES)}] AS x FROM rows),
a AS ({_MOMENTS_SQL} FROM block, range(1, 12) t(i) GROUP BY ALL),
b AS ({_MOMENTS_SQL} FROM served, range(1, 12) t(i) GROUP BY ALL)
SELECT m.version, {FEATURE_NAMES}[t.i] AS feature, coalesce(b.n, 0) AS serving_rows, a.mean AS reference_mean,
       b.mean AS serving_mean, a.std AS reference_std, b.std AS serving_std, (b.mean - a.mean) / nullif(a.std, 0) AS shift
FROM stored_models m CROSS JOIN range(1, 12) t(i)
LEFT JOIN a ON a.version = m.version AND a.i = t.i LEFT JOIN b ON b.version = m.version AND b.i = t.i
"""


def rescore_history(spark: SparkSession, root: str) -> DataFrame:
    """The scored history under the newest stored model, frozen, beside the flags it got at the time.

    Without a stored model there are no rows.
    """
    scored = restore_features(read_table(spark, root, "scored_events"))
    model = read_table(spark, root, "stored_models").orderBy(F.desc("version")).first()
    if model is None:
        scored, model = scored.limit(0), {"version": None, "amount_count": 0, "reference_block": []}
    score = ensemble("tree_score", "deviation_score")
    return with_frozen_scores(scored, model).select(
        "timestamp", "event_id", F.lit(model["version"]).cast("long").alias("model_version"), "deviation_score",
        "tree_score", score.alias("anomaly_score"),
        (score > F.coalesce("threshold_used", F.lit(0.7))).alias("is_anomaly"),
        F.coalesce("is_anomaly", F.lit(False)).alias("was_anomaly"))


def feature_separation(spark: SparkSession, root: str) -> DataFrame:
    """How well each feature alone tells truly anomalous events from the others.

    ``separation`` is the share of pairs of one anomalous and one other event in
    which the anomalous one has the greater value; equal values count half.
    Events are counted by value first.  One order over all features and values
    then gives how many others lie below each value.
    """
    anomalous = F.coalesce(F.col("anomaly_label") == 1, F.lit(False))
    scored = restore_features(read_table(spark, root, "scored_events")).select("features", anomalous.alias("anomalous"))
    counts = scored.select("anomalous", F.posexplode("features").alias("place", "value")).groupBy("place", "value").agg(
        F.count_if("anomalous").alias("hits"), F.count_if(~F.col("anomalous")).alias("others"))
    ordered = in_order(counts, ["place", "value"], part="part")
    below = keyed_prefix(ordered, [], "place", ["position"], sums={"below": F.col("others")}, bucket=F.col("part"))
    exact = "decimal(38,0)"
    # Each feature before this one has all the others below its end.
    wins = below.groupBy("place").agg(
        F.sum("hits").alias("anomalous_rows"), F.sum("others").alias("other_rows"), F.min("below").alias("start"),
        F.sum(F.col("hits").cast(exact) * (2 * F.col("below") + F.col("others"))).cast("double").alias("twice"))
    pairs = F.col("anomalous_rows").cast("double") * F.col("other_rows")
    share = F.when(pairs > 0, F.col("twice") / (2 * pairs) - F.col("start") / F.col("other_rows"))
    names = spark.createDataFrame(list(enumerate(FEATURE_NAMES)), "place int, feature string")
    return names.join(wins, "place", "left").select(
        "feature", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("anomalous_rows", "other_rows")], share.alias("separation"))


FEATURE_SEPARATION_SQL = f"""
WITH s AS (SELECT coalesce(anomaly_label = 1, false) AS hit, amount, {clean_json("features_json")} AS j FROM scored_events),
v AS (SELECT hit, {RESTORED_VECTOR_SQL} AS x FROM s),
e AS (SELECT t.i, hit, x[t.i] AS value FROM v, range(1, 12) t(i)),
c AS (SELECT i, value, count(*) FILTER (WHERE hit) AS hits, count(*) FILTER (WHERE NOT hit) AS others FROM e GROUP BY ALL),
b AS (SELECT *, sum(others) OVER (PARTITION BY i ORDER BY value) - others AS below FROM c)
SELECT {FEATURE_NAMES}[t.i] AS feature, CAST(coalesce(sum(hits), 0) AS BIGINT) AS anomalous_rows,
       CAST(coalesce(sum(others), 0) AS BIGINT) AS other_rows,
       CAST(sum(hits * (below + others / 2)) AS DOUBLE) / nullif(sum(hits) * sum(others), 0) AS separation
FROM range(1, 12) t(i) LEFT JOIN b ON b.i = t.i GROUP BY t.i
"""
