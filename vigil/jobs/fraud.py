"""Fraud questions over payments and alerts: tested cards, and what freezing accounts would stop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.columns import finite_or
from vigil.jobs.sqltext import VALID_TXN
from vigil.operators.enrich import valid_transactions
from vigil.plans.windows import keyed_prefix, with_previous
from vigil.sources.tables import read_table

# Sums of money are exact, so they do not depend on how the rows were spread.
MONEY = "decimal(38,6)"
RUN_GAP_SECONDS = 60
TEST_PAYMENTS = 10
TEST_FACTOR = 5


def payments(spark: SparkSession, root: str) -> DataFrame:
    """Each payment once, as it was first received; a missing or non-finite amount is 0."""
    first = F.struct("received_at", "kafka_partition", "kafka_offset")
    kept = ("user_id", "event_time", "amount", "anomaly_label")
    usable = valid_transactions(read_table(spark, root, "txn_events")).withColumn("amount", finite_or("amount", 0.0))
    return usable.groupBy("event_id").agg(F.min_by(F.struct(*kept), first).alias("p")).select("event_id", "p.*")


PAYMENTS_SQL = f"""
SELECT event_id, user_id, event_time, CASE WHEN isfinite(amount) THEN amount ELSE 0.0 END AS amount, anomaly_label
FROM ({VALID_TXN})
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, kafka_partition, kafka_offset) = 1
"""


def card_testing_runs(spark: SparkSession, root: str) -> DataFrame:
    """Quick runs of payments that end in a far larger one, as when a stolen card is tested.

    A run goes on while the next payment comes within 60 s.  It counts if a
    payment with at least ten before it in the run is over five times their mean.
    """
    order = ["event_time", "event_id"]
    paid = payments(spark, root).withColumn("money", F.col("amount").cast(MONEY))
    after = with_previous(paid, ["user_id"], "event_time", order, "event_time", "last")
    gap = F.unix_micros("event_time") - F.unix_micros("last")
    starts = F.coalesce(gap > RUN_GAP_SECONDS * 1_000_000, F.lit(True)).cast("int")
    # Sums over all earlier payments of the account; less those at the run's start, they are sums within the run.
    summed = keyed_prefix(after.withColumn("starts", starts), ["user_id"], "event_time", order,
                          sums={"spent": F.col("money"), "begun": F.col("starts")}, count_name="n")
    placed = summed.withColumn("run", F.col("begun") + F.col("starts"))
    runs = placed.groupBy("user_id", "run").agg(
        F.min("event_time").alias("run_start"), F.max("event_time").alias("run_end"), F.count("*").alias("payments"),
        F.sum("money").cast("double").alias("total_amount"), F.min("n").alias("n_start"), F.min_by("spent", "n").alias("spent_start"))
    inside = placed.join(runs.where(F.col("payments") > TEST_PAYMENTS), ["user_id", "run"])
    before = F.col("n") - F.col("n_start")
    mean = (F.col("spent") - F.col("spent_start")).cast("double") / before
    hits = inside.where(before >= TEST_PAYMENTS).withColumn("mean_before", mean).where(
        F.col("amount") > TEST_FACTOR * F.col("mean_before"))
    columns = ["user_id", "run_start", "run_end", "payments", "total_amount"]
    return hits.groupBy("run", *columns).agg(
        F.min_by(F.struct("event_id", "amount", "mean_before"), F.struct(*order)).alias("hit")).select(
        *columns, F.col("hit.event_id").alias("hit_event_id"), F.col("hit.amount").alias("hit_amount"), "hit.mean_before")


CARD_TESTING_RUNS_SQL = f"""
WITH p AS (SELECT *, CAST(amount AS DECIMAL(38,6)) AS money FROM ({PAYMENTS_SQL})),
s AS (SELECT *, coalesce(epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 60000000, true)::INTEGER AS starts
      FROM p WINDOW w AS (PARTITION BY user_id ORDER BY event_time, event_id)),
r AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS run FROM s),
b AS (SELECT *, count(*) OVER w AS n, CAST(sum(money) OVER w AS DOUBLE) / nullif(count(*) OVER w, 0) AS mean_before
      FROM r WINDOW w AS (PARTITION BY user_id, run ORDER BY event_time, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
h AS (SELECT * FROM b WHERE n >= 10 AND amount > 5 * mean_before
      QUALIFY row_number() OVER (PARTITION BY user_id, run ORDER BY event_time, event_id) = 1),
t AS (SELECT user_id, run, min(event_time) AS run_start, max(event_time) AS run_end, count(*) AS payments,
             CAST(sum(money) AS DOUBLE) AS total_amount FROM r GROUP BY ALL)
SELECT t.user_id, run_start, run_end, payments, total_amount, event_id AS hit_event_id, amount AS hit_amount, mean_before
FROM h JOIN t ON t.user_id = h.user_id AND t.run = h.run
"""


def account_freeze_effect(spark: SparkSession, root: str) -> DataFrame:
    """What freezing each account at its first serious alert would have stopped, and what fraud it would have missed."""
    frozen = read_table(spark, root, "alerts").where(
        F.col("severity").isin("HIGH", "CRITICAL") & F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min("timestamp").alias("frozen_at"))
    stopped, fraud = F.col("event_time") > F.col("frozen_at"), F.coalesce(F.col("anomaly_label") == 1, F.lit(False))

    def spent(which: Column) -> Column:
        return F.sum(F.when(which, F.col("amount").cast(MONEY))).cast("double")

    # Payments are added up before the accounts without any come in, so that a busy account can be split.
    effect = payments(spark, root).join(frozen, "user_id").groupBy("user_id").agg(
        spent(fraud & ~stopped).alias("missed_fraud"), spent(fraud & stopped).alias("stopped_fraud"),
        spent(~fraud & stopped).alias("stopped_genuine"), F.count_if(stopped).alias("stopped_payments"))
    return frozen.join(effect, "user_id", "left").na.fill(0)


ACCOUNT_FREEZE_EFFECT_SQL = f"""
WITH f AS (SELECT user_id, min(timestamp) AS frozen_at FROM alerts
           WHERE severity IN ('HIGH', 'CRITICAL') AND user_id IS NOT NULL GROUP BY 1),
p AS (SELECT f.user_id, frozen_at, CAST(amount AS DECIMAL(38,6)) AS money, coalesce(anomaly_label = 1, false) AS fraud,
             event_time > frozen_at AS stopped
      FROM f LEFT JOIN ({PAYMENTS_SQL}) t ON t.user_id = f.user_id)
SELECT user_id, frozen_at, CAST(coalesce(sum(money) FILTER (WHERE fraud AND NOT stopped), 0) AS DOUBLE) AS missed_fraud,
       CAST(coalesce(sum(money) FILTER (WHERE fraud AND stopped), 0) AS DOUBLE) AS stopped_fraud,
       CAST(coalesce(sum(money) FILTER (WHERE NOT fraud AND stopped), 0) AS DOUBLE) AS stopped_genuine,
       count(*) FILTER (WHERE stopped) AS stopped_payments
FROM p GROUP BY 1, 2
"""
