"""Batch readers for the monitored tables, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of ``root`` as Parquet with its declared schema.

    Declaring the schema keeps the plan stable and lets Catalyst prune columns
    and push filters into the scan.
    """
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_history(
    spark: SparkSession,
    root: str,
    name: str,
    since=None,
    until=None,
    time_col: str = "timestamp",
    **equals,
) -> DataFrame:
    """Scan a history table between ``since`` (inclusive) and ``until``
    (exclusive), keeping rows whose columns equal the given values.

    The range and equality predicates reach the Parquet scan as pushed
    filters, and partition pruning applies when the table is partitioned by
    date.
    """
    from pyspark.sql import functions as F

    df = read_table(spark, root, name)
    if since is not None:
        df = df.filter(F.col(time_col) >= F.lit(since).cast("timestamp"))
    if until is not None:
        df = df.filter(F.col(time_col) < F.lit(until).cast("timestamp"))
    for column, value in equals.items():
        df = df.filter(F.col(column) == F.lit(value))
    return df
