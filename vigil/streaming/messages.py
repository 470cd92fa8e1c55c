"""Take in the score topic's JSON messages as a stream of typed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vigil.schemas import SCORED_EVENTS


def scored_messages(spark: SparkSession, path: str | None = None, source: str = "text",
                    options: dict[str, str] | None = None, message: str | Column = "value") -> DataFrame:
    """Scored events from a stream of JSON messages, one row each, with the declared schema.

    ``source`` and ``options`` are those of ``readStream``, and ``message`` is
    the column that holds the JSON text, as text or bytes.
    """
    raw = spark.readStream.format(source).options(**(options or {})).load(path)
    text = (F.col(message) if isinstance(message, str) else message).cast("string")
    return raw.select(F.from_json(text, SCORED_EVENTS).alias("event")).select("event.*")


def store_scored_messages(messages: DataFrame, table: str, checkpoint: str) -> DataStreamWriter:
    """Append a stream of scored events to a Parquet folder, each once, across restarts."""
    return messages.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
