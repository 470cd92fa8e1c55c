"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    c = col(c)
    return (
        c.isNotNull()
        & ~F.isnan(c)
        & (c != F.lit(float("inf")))
        & (c != F.lit(float("-inf")))
    )


def finite_or_null(c) -> Column:
    c = col(c)
    return F.when(is_finite(c), c)


def finite_or(c, default: float) -> Column:
    return F.coalesce(finite_or_null(c), F.lit(float(default)))


def round_half_away(c, places: int) -> Column:
    """Round half away from zero, as a person would round the printed value.

    Spark's ``round`` on a double rounds its decimal text half-up, which is
    half away from zero for negatives too.
    """
    return F.round(col(c), places)


def epoch_seconds_to_timestamp(c) -> Column:
    """Epoch seconds (a double) to a timestamp, rounded to the microsecond; null beyond the range of a timestamp."""
    return F.timestamp_micros(F.round(col(c) * F.lit(float(MICROS))).try_cast("long"))


def micros(c) -> Column:
    return F.unix_micros(col(c))


def seconds_between(later, earlier) -> Column:
    """Difference of two timestamps in seconds, with microsecond precision."""
    return (micros(later) - micros(earlier)).cast("double") / F.lit(float(MICROS))


def floor_to_seconds(c, seconds: int) -> Column:
    """Truncate a timestamp down to a multiple of ``seconds`` since the epoch."""
    step = seconds * MICROS
    return F.timestamp_micros(F.floor(micros(c) / F.lit(step)).cast("long") * F.lit(step))


def lenient_double(c) -> Column:
    """Read text or a number as a double; anything unreadable or non-finite is null."""
    return finite_or_null(col(c).cast("string").try_cast("double"))


def lenient_boolean(c) -> Column:
    """true/false, 0/1 and their text forms in any case; anything else is null."""
    text = F.lower(col(c).cast("string"))
    return (
        F.when(text.isin("true", "1"), F.lit(True))
        .when(text.isin("false", "0"), F.lit(False))
    )
