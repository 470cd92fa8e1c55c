"""Remove runs of lines that stood in an earlier document, found by winnowing.

Every line is hashed, and the smaller hash of each two following lines is kept as a
fingerprint.  Equal runs of two lines or more therefore share a fingerprint at each
step, and about a third of the lines are never keys.  Only fingerprints that occur
more than once go on: they are extended to the lines before and after them, and both
lines of such a pair are deleted wherever the pair is not at its first place.
Pairs that overlap make up longer runs.  A line of 50 words or more is always a
fingerprint, and a run of its own.

Lines are compared without the spaces around them; lines without a word are
never deleted and do not interrupt a run.  The first place is the smallest row
number, then the smallest line.

Defined results: null texts stay null and empty ones empty.  The second of two
repeated rows loses all its lines if it has two or more, or a long one.  Other
columns pass through; existing columns ``n_lines`` and ``n_removed`` are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.tables import free_name, join_counted, numbered, stored

#: Words that make a single line a run.
LONG = 50


def _lines(text: Column) -> Column:
    """Hash, number and length class of every line with a word."""
    def line_of(line: Column, i: Column) -> Column:
        bare = F.btrim(line, F.lit(" \t\r\f\x0b"))
        long = (F.length(bare) >= 2 * LONG - 1) & (F.size(F.split(bare, r"\s+")) >= LONG)
        return F.struct(F.xxhash64(bare).alias("hash"), i.alias("line"), (bare != "").alias("full"), long.alias("long"))

    return F.filter(F.transform(F.split(text, "\n"), line_of), lambda x: x["full"])


def _fingerprints(lines: Column) -> Column:
    """Lines with the smallest hash of a window of two, each with the neighbours that it was smallest against."""
    def against(x: Column, i: Column) -> Column:
        before, after = F.get(lines, i - 1), F.get(lines, i + 1)
        return F.struct(
            x["hash"].alias("mark"), x["line"].alias("at"), x["long"].alias("long"),
            F.when(x["hash"] < before["hash"], F.struct(before["hash"].alias("hash"), before["line"].alias("line"))).alias("before"),
            F.when(x["hash"] <= after["hash"], F.struct(after["hash"].alias("hash"), after["line"].alias("line"))).alias("after"))

    return F.filter(F.transform(lines, against), lambda x: x["long"] | x["before"].isNotNull() | x["after"].isNotNull())


def _runs() -> Column:
    """The runs around one fingerprint: with the line before it, with the line after it, and a long line alone."""
    def run(key: Column, at: Column, last: Column) -> Column:
        return F.struct(key.alias("run"), at.alias("at"), last.alias("last"))

    return F.array_compact(F.array(
        F.when(F.col("before").isNotNull(), run(F.xxhash64("before.hash", "mark"), F.col("before.line"), F.col("at"))),
        F.when(F.col("after").isNotNull(), run(F.xxhash64("mark", "after.hash"), F.col("at"), F.col("after.line"))),
        F.when(F.col("long"), run(F.xxhash64("mark"), F.col("at"), F.col("at")))))


def fingerprints(rows: DataFrame) -> DataFrame:
    """The fingerprints of every text: ``row``, ``mark``, the line ``at`` which it stands, and its neighbours."""
    lines = rows.where(F.col("text").isNotNull()).select("row", _lines(F.col("text")).alias("lines"))
    return lines.select("row", F.explode(_fingerprints(F.col("lines"))).alias("m")).select("row", "m.*")


def repeated_line_numbers(rows: DataFrame) -> DataFrame:
    """Lines to delete: columns ``row`` and ``lines``, for rows that have any.

    ``rows`` has a unique ``row`` and a ``text``.
    """
    marks = stored(fingerprints(rows), "line-fingerprints")
    often = stored(marks.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1"), "repeated-fingerprints")
    runs = stored(join_counted(marks, often, "mark").select("row", F.explode(_runs()).alias("r")).select("row", "r.*"), "line-runs")
    first = stored(runs.groupBy("run").agg(F.min(F.struct("row", "at")).alias("first"), F.count("*").alias("n")).where("n > 1"), "first-runs")
    later = join_counted(runs, first, "run").where(F.struct("row", "at") > F.col("first"))
    found = later.select("row", F.explode(F.array("at", "last")).alias("line"))
    return found.groupBy("row").agg(F.collect_set("line").alias("lines"))


def remove_repeated_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """Delete later repeated runs from ``text``, and add ``n_lines`` (before) and ``n_removed``."""
    row, gone = free_name(docs, "row", "gone")
    whole = numbered(docs, row)
    found = repeated_line_numbers(whole.select(F.col(row).alias("row"), F.col(text).alias("text")))
    joined = whole.join(found.select(F.col("row").alias(row), F.col("lines").alias(gone)), row, "left")
    lines = F.split(F.col(text), "\n")
    left = F.transform(F.array(lines), lambda all_: F.array_join(F.transform(F.array_except(
        F.sequence(F.lit(0), F.size(all_) - 1), gone), lambda i: F.get(all_, i)), "\n"))
    kept = [c for c in docs.columns if c.lower() not in ("n_lines", "n_removed")]
    return joined.select(
        *[F.when(F.col(gone).isNull(), F.col(text)).otherwise(F.get(left, F.lit(0))).alias(c) if c == text else F.col(c) for c in kept],
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size(gone), F.lit(0)).cast("long").alias("n_removed"))
