"""Small helpers shared by the corpus operators: stored intermediates and row numbers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.session import fresh_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    What is built on the result starts from files, so a lost executor costs a
    re-read and not a recomputation of everything before.
    """
    path = f"{fresh_folder(df.sparkSession, name)}/data"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, *wanted: str) -> list[str]:
    """Column names that no column of ``df`` uses, in any case."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in wanted:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        out.append(name)
    return out


def numbered(df: DataFrame, name: str) -> DataFrame:
    """Add a unique row number, the same at each read of the same stored table.

    Row numbers tell apart rows whose own key is null or repeated.  They hold
    for tables read from files; store a computed input first.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


#: No more keys than this can each hold more than one of as many equal parts of a table.
HOT_KEYS = 10_000


def join_counted(rows: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """Join the stored ``rows`` with ``found``, which has one row for each key and the key's number of rows as ``n``.

    Keys with more than a ten-thousandth of all rows, so fewer than 10,000 keys,
    are broadcast, and their rows stay where they are.  The others are shuffled.
    """
    bound = rows.count() // HOT_KEYS
    hot = F.broadcast(found.where(F.col("n") > bound))
    rest = rows.join(hot.select(key), key, "left_anti").join(found.where(F.col("n") <= bound), key)
    return rows.join(hot, key).unionByName(rest)


def placed(df: DataFrame, key: str, order: list[str], name: str = "place") -> DataFrame:
    """Add each row's place among the rows of its key, from 0, in ``order`` (nulls first).

    Rows are sorted into ranges, so a key with many rows is spread over several
    tasks.  Only the counts by key and range are added up across them.
    """
    row, part, before = free_name(df, "row", "part", "before")
    texts = {c for c, kind in df.dtypes if kind == "string"}
    # Ranges are drawn from a sample of what they sort by, so long texts take part with their first letters only.
    ranges = [(F.left(c, F.lit(32)) if c in texts else F.col(c)).asc_nulls_first() for c in (key, *order)]
    exact = [F.col(c).asc_nulls_first() for c in (key, *order)]
    rows = stored(df.repartitionByRange(*ranges).sortWithinPartitions(*exact)
                  .withColumn(row, F.monotonically_increasing_id()), "ordered-rows")
    rows = rows.withColumn(part, F.shiftright(row, 33))
    earlier = Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(key, part).agg(F.min(row).alias("_start"), F.count("*").alias("_n")).select(
        F.col(key).alias("_key"), F.col(part).alias("_part"), "_start", F.sum("_n").over(earlier).alias(before))
    found = rows.join(starts, F.col(key).eqNullSafe(F.col("_key")) & (F.col(part) == F.col("_part")))
    place = F.col(row) - F.col("_start") + F.coalesce(before, F.lit(0))
    return found.select(*df.columns, place.alias(name))


def running(df: DataFrame, key: str, place: str, totals: dict[str, Callable[[Column], Column]],
            span: int = 4096) -> DataFrame:
    """Replace each column of ``totals`` by its total over the key's rows with a smaller ``place``.

    A total is ``F.sum`` or ``F.bit_xor``, over long columns without nulls.  Rows are
    taken together in spans of ``span`` places, so a long key is spread over many tasks.
    """
    joined = {F.sum: lambda a, b: a + b, F.bit_xor: lambda a, b: a.bitwiseXOR(b)}
    zero, part = F.lit(0).cast("long"), F.floor(F.col(place) / span)
    rows = df.withColumn("_span", part)
    whole = rows.groupBy(key, "_span").agg(*[total(F.col(c)).alias(f"_{c}") for c, total in totals.items()])
    spans = Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    before = whole.select(key, "_span", *[t(F.col(f"_{c}")).over(spans).alias(f"_{c}") for c, t in totals.items()])
    inside = Window.partitionBy(key, "_span").orderBy(place).rowsBetween(Window.unboundedPreceding, -1)
    # A key within its first span, as nearly all are, has nothing before it.
    return rows.withColumns({c: F.coalesce(t(F.col(c)).over(inside), zero) for c, t in totals.items()}).join(
        before.where("_span > 0"), [key, "_span"], "left").select(
        *[joined[totals[c]](F.col(c), F.coalesce(f"_{c}", zero)).alias(c) if c in totals else c for c in df.columns])
