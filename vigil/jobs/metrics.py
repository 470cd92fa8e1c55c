"""Jobs over scraped service metrics: counter rates across restarts, restarts
themselves, latest gauges, headline totals, retraining activity and latency
percentiles estimated from histogram buckets.

A series is (instance, metric, labels).  Each series holds one sample per
scrape, so windows partitioned by series stay small however many instances
there are; the per-series work runs in parallel across series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.columns import epoch_seconds_to_timestamp, seconds_between
from vigil.sources.tables import read_table

SERIES = ["instance", "metric", "labels"]
# Metric name endings that mark a cumulative counter; everything else is a gauge.
COUNTER_SUFFIXES = ("_total", "_bucket", "_count", "_sum")
# Latency histograms and the percentiles the dashboard shows for each.
LATENCY_FAMILIES = {
    "processing_latency_seconds": (0.5, 0.95, 0.99),
    "enrichment_latency_seconds": (0.5, 0.95, 0.99),
    "retraining_duration_seconds": (0.5, 0.99),
}


def is_counter(metric="metric") -> Column:
    m = F.col(metric)
    cond = None
    for suffix in COUNTER_SUFFIXES:
        c = m.endswith(suffix)
        cond = c if cond is None else cond | c
    return cond


def clean_samples(samples: DataFrame) -> DataFrame:
    """Drop NaN staleness markers and keep one of each repeated sample."""
    return samples.filter(~F.isnan("value")).dropDuplicates(["instance", "metric", "labels", "scraped_at"])


def counter_steps(samples: DataFrame) -> DataFrame:
    """Per counter sample: the previous kept sample of its series and the increase.

    The increase is ``v - prev`` when the counter grew and ``v`` when it fell
    (the process restarted from 0).  The first sample of a series has no
    previous sample; ``first_value`` carries what it contributes to a total.
    """
    w = Window.partitionBy(*SERIES).orderBy("scraped_at")
    prev = F.lag("value").over(w)
    prev_at = F.lag("scraped_at").over(w)
    return (
        samples.withColumn("prev_value", prev)
        .withColumn("prev_at", prev_at)
        .withColumn(
            "increase",
            F.when(F.col("prev_value").isNull(), F.lit(None).cast("double"))
            .when(F.col("value") >= F.col("prev_value"), F.col("value") - F.col("prev_value"))
            .otherwise(F.col("value")),
        )
        .withColumn("reset", F.col("prev_value").isNotNull() & (F.col("value") < F.col("prev_value")))
    )


def _counters(spark: SparkSession, root: str) -> DataFrame:
    return clean_samples(read_table(spark, root, "metric_samples").filter(is_counter()))


def counter_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per-second rate of every counter between consecutive scrapes, across restarts."""
    steps = counter_steps(_counters(spark, root)).filter(F.col("prev_value").isNotNull())
    return steps.select(
        "scraped_at", "instance", "metric", "labels", "increase",
        (F.col("increase") / seconds_between("scraped_at", "prev_at")).alias("rate"),
    )


_COUNTER_STEPS_SQL = """
WITH c AS (
  SELECT DISTINCT ON (instance, metric, labels, scraped_at) scraped_at, job, instance, metric, labels, value
  FROM metric_samples
  WHERE (isfinite(value) OR isinf(value)) AND (metric LIKE '%\\_total' ESCAPE '\\' OR metric LIKE '%\\_bucket' ESCAPE '\\'
        OR metric LIKE '%\\_count' ESCAPE '\\' OR metric LIKE '%\\_sum' ESCAPE '\\')),
l AS (
  SELECT *, lag(value) OVER w AS prev_value, lag(scraped_at) OVER w AS prev_at
  FROM c WINDOW w AS (PARTITION BY instance, metric, labels ORDER BY scraped_at)),
steps AS (
  SELECT *, CASE WHEN prev_value IS NULL THEN NULL WHEN value >= prev_value THEN value - prev_value ELSE value END AS increase
  FROM l)
"""

COUNTER_RATES_SQL = _COUNTER_STEPS_SQL + """
SELECT scraped_at, instance, metric, labels, increase,
       increase / ((epoch_us(scraped_at) - epoch_us(prev_at)) / 1000000.0) AS rate
FROM steps WHERE prev_value IS NOT NULL
"""


def process_restarts(spark: SparkSession, root: str) -> DataFrame:
    """Restarts per instance: scrapes where at least one counter series fell."""
    steps = counter_steps(_counters(spark, root)).filter(F.col("reset"))
    return steps.groupBy("instance", "scraped_at").agg(
        F.first("job").alias("job"), F.count(F.lit(1)).alias("series_reset")
    ).select("instance", "scraped_at", "job", "series_reset")


PROCESS_RESTARTS_SQL = _COUNTER_STEPS_SQL + """
SELECT instance, scraped_at, any_value(job) AS job, count(*) AS series_reset
FROM steps WHERE prev_value IS NOT NULL AND value < prev_value GROUP BY instance, scraped_at
"""


def _series_totals(steps: DataFrame) -> DataFrame:
    """Total growth of each counter series: its first value plus every later increase."""
    contribution = F.when(F.col("prev_value").isNull(), F.col("value")).otherwise(F.col("increase"))
    return steps.groupBy(*SERIES).agg(F.sum(contribution).alias("total"))


def flow_totals(spark: SparkSession, root: str) -> DataFrame:
    """Events produced, enriched, scored and flagged, summed over all instances."""
    wanted = {
        "produced": "events_produced_total",
        "enriched": "events_enriched_total",
        "scored": "events_processed_total",
        "flagged": "anomalies_detected_total",
    }
    samples = _counters(spark, root).filter(F.col("metric").isin(*wanted.values()))
    totals = _series_totals(counter_steps(samples))
    return totals.agg(*[
        F.coalesce(F.sum(F.when(F.col("metric") == m, F.col("total"))), F.lit(0.0)).alias(name)
        for name, m in wanted.items()
    ])


FLOW_TOTALS_SQL = _COUNTER_STEPS_SQL + """
, t AS (SELECT metric, sum(CASE WHEN prev_value IS NULL THEN value ELSE increase END) AS total FROM steps GROUP BY metric)
SELECT coalesce((SELECT sum(total) FROM t WHERE metric = 'events_produced_total'), 0.0) AS produced,
       coalesce((SELECT sum(total) FROM t WHERE metric = 'events_enriched_total'), 0.0) AS enriched,
       coalesce((SELECT sum(total) FROM t WHERE metric = 'events_processed_total'), 0.0) AS scored,
       coalesce((SELECT sum(total) FROM t WHERE metric = 'anomalies_detected_total'), 0.0) AS flagged
"""


def gauge_latest(spark: SparkSession, root: str) -> DataFrame:
    """The latest non-NaN value of every gauge per instance."""
    g = read_table(spark, root, "metric_samples").filter(~is_counter() & ~F.isnan("value"))
    latest = g.groupBy("instance", "metric").agg(
        F.max_by(F.struct("job", "scraped_at", "value"), "scraped_at").alias("s")
    )
    return latest.select("instance", "metric", "s.job", "s.scraped_at", "s.value")


GAUGE_LATEST_SQL = """
SELECT instance, metric, arg_max(job, scraped_at) AS job, max(scraped_at) AS scraped_at, arg_max(value, scraped_at) AS value
FROM metric_samples
WHERE (isfinite(value) OR isinf(value)) AND NOT (metric LIKE '%\\_total' ESCAPE '\\' OR metric LIKE '%\\_bucket' ESCAPE '\\'
      OR metric LIKE '%\\_count' ESCAPE '\\' OR metric LIKE '%\\_sum' ESCAPE '\\')
GROUP BY instance, metric
"""


def retraining_summary(spark: SparkSession, root: str, job: str = "retraining-worker") -> DataFrame:
    """Retraining runs and promotions (counter growth) and the last finished run.

    Counter contributions and the last-run gauge are unioned and reduced in
    one aggregate, so the summary is a single pass over the worker's samples.
    """
    samples = read_table(spark, root, "metric_samples").filter((F.col("job") == job) & ~F.isnan("value"))
    counters = clean_samples(samples.filter(F.col("metric").isin("retraining_runs_total", "model_promotions_total")))
    steps = counter_steps(counters).select(
        "metric",
        F.when(F.col("prev_value").isNull(), F.col("value")).otherwise(F.col("increase")).alias("contribution"),
        F.lit(None).cast("double").alias("last"),
    )
    gauge = samples.filter((F.col("metric") == "last_retraining_timestamp") & (F.col("value") > 0)).select(
        "metric", F.lit(None).cast("double").alias("contribution"), F.col("value").alias("last")
    )
    both = steps.unionByName(gauge)
    return both.agg(
        F.coalesce(F.sum(F.when(F.col("metric") == "retraining_runs_total", F.col("contribution"))), F.lit(0.0)).alias(
            "runs"
        ),
        F.coalesce(F.sum(F.when(F.col("metric") == "model_promotions_total", F.col("contribution"))), F.lit(0.0)).alias(
            "promotions"
        ),
        epoch_seconds_to_timestamp(F.max("last")).alias("last_run"),
    )


RETRAINING_SUMMARY_SQL = """
WITH c AS (
  SELECT DISTINCT ON (instance, metric, labels, scraped_at) instance, metric, labels, scraped_at, value
  FROM metric_samples
  WHERE job = 'retraining-worker' AND (isfinite(value) OR isinf(value)) AND metric IN ('retraining_runs_total', 'model_promotions_total')),
l AS (SELECT *, lag(value) OVER (PARTITION BY instance, metric, labels ORDER BY scraped_at) AS p FROM c),
t AS (SELECT metric, sum(CASE WHEN p IS NULL THEN value WHEN value >= p THEN value - p ELSE value END) AS total FROM l GROUP BY metric)
SELECT coalesce((SELECT sum(total) FROM t WHERE metric = 'retraining_runs_total'), 0.0) AS runs,
       coalesce((SELECT sum(total) FROM t WHERE metric = 'model_promotions_total'), 0.0) AS promotions,
       (SELECT TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(CAST(round(max(value) * 1000000.0) AS BIGINT))
        FROM metric_samples WHERE job = 'retraining-worker' AND metric = 'last_retraining_timestamp'
          AND (isfinite(value) OR isinf(value)) AND value > 0) AS last_run
"""


def bucket_quantiles(steps: DataFrame, qs_by_family: dict[str, tuple]) -> DataFrame:
    """Quantiles estimated from per-scrape histogram bucket increases.

    ``steps`` has instance, family, scraped_at, bound (``+Inf`` as infinity)
    and step.  Buckets are cumulative, so a bucket's step counts every
    observation at or below its bound and the +Inf step is the total.  For
    each quantile q: rank = q × total; the first bucket whose step reaches
    the rank is interpolated linearly from the previous bound (0 for the
    lowest) by the rank's position inside that bucket; a rank in the +Inf
    bucket gives the highest finite bound.  A scrape with a zero total gives
    null.
    """
    key = ["instance", "family", "scraped_at"]
    by_bound = Window.partitionBy(*key).orderBy("bound")
    whole = Window.partitionBy(*key)
    inf = float("inf")
    ranked = (
        steps.withColumn("cum", F.col("step"))
        .withColumn("prev_cum", F.coalesce(F.lag("step").over(by_bound), F.lit(0.0)))
        .withColumn("prev_bound", F.coalesce(F.lag("bound").over(by_bound), F.lit(0.0)))
        .withColumn("total", F.max(F.when(F.col("bound") == inf, F.col("step"))).over(whole))
        .withColumn("top_finite", F.max(F.when(F.col("bound") != inf, F.col("bound"))).over(whole))
    )
    qs = F.create_map(*[x for fam, q in qs_by_family.items() for x in (F.lit(fam), F.array(*[F.lit(v) for v in q]))])
    exploded = ranked.withColumn("q", F.explode(qs[F.col("family")])).withColumn("rank", F.col("q") * F.col("total"))
    hit = exploded.filter((F.col("total") > 0) & (F.col("cum") >= F.col("rank")))
    first = hit.groupBy(*key, "q").agg(
        F.min_by(F.struct("bound", "prev_bound", "cum", "prev_cum", "rank", "top_finite"), "bound").alias("b")
    )
    value = (
        F.when(F.col("b.bound") == inf, F.col("b.top_finite"))
        .otherwise(
            F.col("b.prev_bound")
            + (F.col("b.bound") - F.col("b.prev_bound"))
            * (F.col("b.rank") - F.col("b.prev_cum"))
            / (F.col("b.cum") - F.col("b.prev_cum"))
        )
    )
    answered = first.select(*key, "q", value.alias("value"))
    scrapes = ranked.select(*key).distinct().withColumn("q", F.explode(qs[F.col("family")]))
    return scrapes.join(answered, [*key, "q"], "left").select("scraped_at", "instance", "family", "q", "value")


def latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Latency percentiles per scrape from the histogram bucket counters."""
    names = [f"{fam}_bucket" for fam in LATENCY_FAMILIES]
    buckets = clean_samples(read_table(spark, root, "metric_samples").filter(F.col("metric").isin(*names)))
    steps = counter_steps(buckets).filter(F.col("prev_value").isNotNull())
    le = F.regexp_extract("labels", r"(?:^|,)le=([^,]*)", 1)
    shaped = steps.select(
        "instance",
        F.regexp_replace("metric", "_bucket$", "").alias("family"),
        "scraped_at",
        F.when(le == "+Inf", F.lit(float("inf"))).otherwise(le.try_cast("double")).alias("bound"),
        F.col("increase").alias("step"),
    )
    return bucket_quantiles(shaped, LATENCY_FAMILIES)


LATENCY_QUANTILES_SQL = """
WITH c AS (
  SELECT DISTINCT ON (instance, metric, labels, scraped_at) instance, metric, labels, scraped_at, value
  FROM metric_samples
  WHERE (isfinite(value) OR isinf(value)) AND metric IN ('processing_latency_seconds_bucket', 'enrichment_latency_seconds_bucket',
                                        'retraining_duration_seconds_bucket')),
l AS (SELECT *, lag(value) OVER (PARTITION BY instance, metric, labels ORDER BY scraped_at) AS p FROM c),
s AS (SELECT instance, regexp_replace(metric, '_bucket$', '') AS family, scraped_at,
             CASE WHEN regexp_extract(labels, '(^|,)le=([^,]*)', 2) = '+Inf' THEN 'inf'::DOUBLE
                  ELSE TRY_CAST(regexp_extract(labels, '(^|,)le=([^,]*)', 2) AS DOUBLE) END AS bound,
             CASE WHEN value >= p THEN value - p ELSE value END AS step
      FROM l WHERE p IS NOT NULL),
r AS (SELECT *, step AS cum,
             coalesce(lag(step) OVER (PARTITION BY instance, family, scraped_at ORDER BY bound), 0.0) AS prev_cum,
             coalesce(lag(bound) OVER (PARTITION BY instance, family, scraped_at ORDER BY bound), 0.0) AS prev_bound,
             max(step) FILTER (WHERE bound = 'inf'::DOUBLE) OVER (PARTITION BY instance, family, scraped_at) AS total,
             max(bound) FILTER (WHERE bound <> 'inf'::DOUBLE) OVER (PARTITION BY instance, family, scraped_at) AS top_finite
      FROM s),
q AS (SELECT * FROM (VALUES ('processing_latency_seconds', 0.5), ('processing_latency_seconds', 0.95),
                            ('processing_latency_seconds', 0.99), ('enrichment_latency_seconds', 0.5),
                            ('enrichment_latency_seconds', 0.95), ('enrichment_latency_seconds', 0.99),
                            ('retraining_duration_seconds', 0.5), ('retraining_duration_seconds', 0.99)) t(family, q)),
scr AS (SELECT DISTINCT instance, family, scraped_at FROM r),
hit AS (SELECT r.instance, r.family, r.scraped_at, q.q, arg_min(
            CASE WHEN r.bound = 'inf'::DOUBLE THEN r.top_finite
                 ELSE r.prev_bound + (r.bound - r.prev_bound) * (q.q * r.total - r.prev_cum) / (r.cum - r.prev_cum) END,
            r.bound) AS value
        FROM r JOIN q ON r.family = q.family
        WHERE r.total > 0 AND r.cum >= q.q * r.total
        GROUP BY ALL)
SELECT scr.scraped_at, scr.instance, scr.family, q.q, hit.value
FROM scr JOIN q ON scr.family = q.family
LEFT JOIN hit ON hit.instance = scr.instance AND hit.family = scr.family AND hit.scraped_at = scr.scraped_at AND hit.q = q.q
"""
