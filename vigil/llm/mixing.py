"""Mix sources to target weights by Pfair scheduling.

Each source offers blocks of rows.  Block k of a source with weight w may start
at slot k / w, rounded down, and must be placed by (k + 1) / w, rounded up.
Placing the released block with the earliest deadline keeps every source within
one block of its target share at every slot.  The whole table is scheduled, with
weights in shares so fine that small sources are not lifted.

No document is left out: the schedule runs until each source has given all its
rows.  Where target weights ask for more of a source than it has, it starts again
from its first row (the next epoch).  Without target weights, each source's
weight is its own share, and every row comes once.

Defined results: rows without a source are a source of their own.  Texts are
not looked at.  Repeated rows are rows like others.  An empty table gives an
empty schedule.
"""

from __future__ import annotations

import heapq
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.tables import free_name, numbered

#: Weights are rounded to whole shares of this. Over a billion slots, that moves a source by a thousandth of a block.
PERIOD = 1 << 40
#: Rows are numbered in groups of ``GROUP_ROWS``, or in larger ones where that would make more than ``GROUPS``.
GROUP_ROWS, GROUPS = 1 << 10, 1 << 16
#: Blocks have at least 16 rows, and so many that no table has more than this many blocks, as the driver schedules them.
BLOCK_ROWS, BLOCKS = 16, 1 << 21


def pfair_period(shares: list[int], blocks: list[int] | None = None) -> array:
    """The source of each slot, until each source has given its ``blocks``; by default, one period of ``sum(shares)`` slots."""
    period = sum(shares)
    left = list(shares if blocks is None else blocks)
    unfinished = sum(n > 0 for n in left)
    waiting = [(0, i, 0) for i, share in enumerate(shares) if share]
    heapq.heapify(waiting)
    ready: list[tuple[int, int, int]] = []
    out = array("i")
    while unfinished:
        while waiting and waiting[0][0] <= len(out):
            _, i, k = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(k + 1) * period // shares[i]), i, k))
        _, i, k = heapq.heappop(ready)
        out.append(i)
        left[i] -= 1
        unfinished -= left[i] == 0
        heapq.heappush(waiting, ((k + 1) * period // shares[i], i, k + 1))
    return out


def whole_shares(weights: list[float], period: int) -> list[int]:
    """Shares of ``period`` slots nearest to the weights, at least one each."""
    total = sum(weights)
    exact = [w / total * period for w in weights]
    shares = [max(1, int(x)) for x in exact]
    by_rest = sorted(range(len(weights)), key=lambda i: int(exact[i]) - exact[i])
    while sum(shares) < period:
        for i in by_rest[: period - sum(shares)]:
            shares[i] += 1
    while sum(shares) > period:
        shares[max(range(len(shares)), key=lambda i: shares[i] - exact[i] if shares[i] > 1 else -period)] -= 1
    return shares


def mixture(docs: DataFrame, source: str = "source", weights: dict[str | None, float] | None = None,
            block_rows: int | None = None) -> DataFrame:
    """Add ``position``, the place in the mixed order, and ``epoch``, from 0; a row may occur in several epochs.

    ``weights`` gives each source's target weight; sources that it lacks get
    none and are an error.  Rows are put in a random order within their source.
    ``docs`` must give the same rows at each read.
    """
    spark = docs.sparkSession
    sizes = {r[0]: r[1] for r in docs.groupBy(source).count().collect()}
    names = sorted(sizes, key=lambda s: (s is not None, s))
    if weights is not None and (missing := [s for s in names if not weights.get(s)]):
        raise ValueError(f"no target weight for {missing[:5]}")
    block_rows = block_rows or max(BLOCK_ROWS, -(-sum(sizes.values()) // BLOCKS))
    full = [-(-sizes[s] // block_rows) for s in names]
    shares = full if weights is None or not names else whole_shares([weights[s] for s in names], PERIOD)
    #: The schedule ends with the slot in which the last source gives its last rows.
    order = np.array(pfair_period(shares, full), np.int64)
    blocks = np.bincount(order, minlength=len(names))
    group_rows = max(GROUP_ROWS, sum(sizes.values()) // GROUPS)
    # A source that gives each of its blocks once ends with its last row, and does not fill up that block.
    given_rows = [sizes[s] if blocks[i] == full[i] else int(blocks[i]) * block_rows for i, s in enumerate(names)]
    turns = [(s, i, sizes[s], given_rows[i], -(-sizes[s] // group_rows)) for i, s in enumerate(names)]
    own, which, size, given, groups, group, rank, before, turn, row, number = free_name(
        docs, "own", "which", "size", "given", "groups", "group", "rank", "before", "turn", "row", "number")
    plan = F.broadcast(spark.createDataFrame(turns, f"{own} string, {which} long, {size} long, {given} long, {groups} int"))
    slots = np.argsort(order, kind="stable")
    rows_of_slot = np.full(len(order), block_rows)
    for i, end in enumerate(np.cumsum(blocks)):
        rows_of_slot[slots[end - 1]] -= int(blocks[i]) * block_rows - given_rows[i]
    placed = spark.createDataFrame(pa.table({
        "source": order[slots], "block": np.arange(len(order)) - np.repeat(np.cumsum(blocks) - blocks, blocks),
        "start": (np.cumsum(rows_of_slot) - rows_of_slot)[slots]}))

    joined = numbered(docs, row).join(plan, F.col(source).eqNullSafe(F.col(own)))
    dealt = joined.withColumn(group, F.pmod(F.xxhash64(row), F.col(groups)))
    counts = dealt.groupBy(F.col(own).alias("s"), F.col(group).alias("g")).agg(F.count("*").alias("n"))
    earlier = counts.withColumn(before, F.sum("n").over(Window.partitionBy("s").orderBy("g")) - F.col("n")).drop("n")
    ranked = dealt.select(row, own, group, which, size, given, F.row_number().over(
        Window.partitionBy(own, group).orderBy(F.xxhash64(F.lit(1), row), row)).alias(rank))
    ranked = ranked.join(F.broadcast(earlier), F.col(own).eqNullSafe(F.col("s")) & (F.col(group) == F.col("g")))
    number_in_source = F.col(before) + F.col(rank) - 1
    turns_of_row = ranked.select(row, which, size, F.explode(
        F.when(number_in_source < F.col(given), F.sequence(number_in_source, F.col(given) - 1, F.col(size)))).alias(number))
    in_block = turns_of_row.withColumn(turn, F.floor(F.col(number) / block_rows)).join(
        placed, (F.col(which) == placed["source"]) & (F.col(turn) == placed["block"]))
    schedule = in_block.select(row, (F.col("start") + F.col(number) % block_rows).alias("position"),
                               F.floor(F.col(number) / F.col(size)).cast("int").alias("epoch"))
    kept = [c for c in docs.columns if c.lower() not in ("position", "epoch")]
    return numbered(docs, row).join(schedule, row).select(*kept, "position", "epoch")
