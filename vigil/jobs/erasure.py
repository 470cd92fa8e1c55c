"""Erasing an account: every stored table written anew without its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions import jsontext as J
from vigil.jobs.ingest import _int_sql, _text_sql
from vigil.jobs.sqltext import clean_json
from vigil.session import fresh_folder, remove_fresh
from vigil.sources.tables import table_path

TABLES = ("txn_events", "txn_messages", "scored_events", "alerts", "account_segments")
USER, EVENT = "_vg_user", "_vg_event"


def _owned(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table with all its own columns, and the user and event that each row is about."""
    # The files' own schema is used, so that columns this library does not know are kept too.
    rows = spark.read.parquet(table_path(root, name))
    if name == "txn_messages":
        # Of a key that an object repeats, the last value counts.
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
        parsed = J.with_fields(rows.withColumn("_vg_v", J.parse_lenient(F.col("payload"))), "_vg_v", ["user_id", "event_id"])
        is_object = J.is_object(F.col("_vg_v"))
        return parsed.select(*rows.columns, F.when(is_object, J.field_integer("user_id")).alias(USER),
                             F.when(is_object, J.field_text("event_id")).alias(EVENT))
    event = F.col("event_id") if "event_id" in rows.columns else F.lit(None).cast("string")
    return rows.withColumn(USER, F.col("user_id")).withColumn(EVENT, event)


def without_account(rows: DataFrame, events: DataFrame, user_id: int) -> DataFrame:
    """The rows that do not belong to the account.

    A row without a user belongs to it if its event is among ``events``, the
    account's events in all tables.  Only such rows are joined.
    """
    unclear = F.col(USER).isNull() & F.col(EVENT).isNotNull()
    others = rows.where(~unclear & ~F.col(USER).eqNullSafe(F.lit(user_id)))
    return others.unionByName(rows.where(unclear).join(events, EVENT, "left_anti")).drop(USER, EVENT)


def erase(spark: SparkSession, root: str, target: str, user_id: int) -> DataFrame:
    """Write the tables of ``root`` to ``target`` without the account, and report the rows removed and kept.

    ``target`` then replaces ``root``, which is left as it is: until the change
    over, readers see whole tables, and a run that stops is simply repeated into
    another folder.
    """
    tables = {name: _owned(spark, root, name) for name in TABLES}
    account = None
    for rows in tables.values():
        own = rows.where((F.col(USER) == user_id) & F.col(EVENT).isNotNull()).select(EVENT)
        account = own if account is None else account.unionByName(own)
    found = fresh_folder(spark, "account-events")
    account.distinct().write.parquet(f"{found}/data")
    events = spark.read.schema(account.schema).parquet(f"{found}/data")
    report = []
    for name, rows in tables.items():
        without_account(rows, events, user_id).write.parquet(table_path(target, name))
        kept = spark.read.parquet(table_path(target, name)).count()
        report.append((name, rows.count() - kept, kept))
    remove_fresh(spark, found)  # The list of events is the account's data too.
    return spark.createDataFrame(report, "table_name string, removed long, kept long")


def erase_account(spark: SparkSession, root: str, user_id: int = 7) -> DataFrame:
    """Erase one account from every stored table, as a customer's request for deletion demands."""
    return erase(spark, root, fresh_folder(spark, "erased"), user_id)


_M = clean_json("payload")
_OBJECT = "coalesce(json_valid(j), false) AND json_type(j) = 'OBJECT'"

ERASE_ACCOUNT_SQL = f"""
WITH m AS (SELECT {_M} AS j FROM txn_messages),
o AS (SELECT CASE WHEN {_OBJECT} THEN j END AS j FROM m),
a AS (
  SELECT 'txn_events' AS table_name, user_id, event_id FROM txn_events
  UNION ALL SELECT 'txn_messages', {_int_sql('j', 'user_id')}, {_text_sql('j', 'event_id')} FROM o
  UNION ALL SELECT 'scored_events', user_id, event_id FROM scored_events
  UNION ALL SELECT 'alerts', user_id, event_id FROM alerts
  UNION ALL SELECT 'account_segments', user_id, NULL FROM account_segments
),
e AS (SELECT DISTINCT event_id FROM a WHERE user_id = 7 AND event_id IS NOT NULL),
b AS (SELECT table_name, coalesce(a.user_id = 7, e.event_id IS NOT NULL) AS gone FROM a LEFT JOIN e USING (event_id))
SELECT table_name, count(*) FILTER (gone) AS removed, count(*) FILTER (NOT gone) AS kept FROM b GROUP BY table_name
"""
