"""Shared streaming helpers: table sources with declared schemas and running a
query until its input is drained."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming read of table ``name`` under ``root`` (a Parquet file or a folder of them).

    The path is given as a glob so that both a single file and a folder of
    files are accepted by the file source.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{root.rstrip('/')}/{name}.parque[t]"
    return reader.parquet(path)


def run_until_drained(start: Callable[[], DataStreamWriter], timeout_seconds: float | None = None) -> None:
    """Start a query with an available-now trigger and wait until it has read all input.

    ``start`` builds the writer (with its checkpoint location) fresh each time,
    so calling this twice with the same checkpoint is a stop and restart.
    """
    query = start().trigger(availableNow=True).start()
    try:
        if timeout_seconds is None:
            query.awaitTermination()
        else:
            query.awaitTermination(timeout_seconds)
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()
