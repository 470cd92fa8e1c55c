"""Uniform shuffle into shards of exact sizes, with one exchange.

How many rows each input partition sends to each block of a shard is drawn
from the law that a uniform shuffle of all rows would follow, the multivariate
hypergeometric one.  A partition deals its rows to the blocks in random order,
the rows are exchanged, and each block puts its own in random order.  Every
order of the table is then equally likely, and every shard has its exact size.

No one holds the whole matrix: a task halves the partitions again and again
and draws what its own half gets.  Draws depend on the seed and the place
alone, so a repeated task sends the same rows to the same blocks.

Defined results: rows are dealt whatever they hold, nulls and repeated rows
included, and an empty table gives an empty result.  Existing columns named
``shard`` or ``slot`` are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.tables import free_name, numbered
from vigil.session import ship_code


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """Good ones among ``draws`` of ``good + bad``, for any size.

    Inverts the distribution over 12 standard deviations around its mode; what
    lies beyond has less weight than a float can tell from 0.
    """
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    total = good + bad
    mode = min(high, max(low, (draws + 1) * (good + 1) // (total + 2)))
    reach = 12 * int((draws * (good / total) * (bad / total)) ** 0.5) + 30
    k = np.arange(max(low, mode - reach), min(high, mode + reach), dtype=float)
    steps = np.log((good - k) * (draws - k)) - np.log((k + 1) * (bad - draws + k + 1))
    logs = np.concatenate(([0.0], np.cumsum(steps)))
    weights = np.cumsum(np.exp(logs - logs.max()))
    return max(low, mode - reach) + int(np.searchsorted(weights, rng.random() * weights[-1], "right"))


def allotment(counts: list[int], sizes: list[int], partition: int, seed: int) -> np.ndarray:
    """Rows that one partition sends to each block: its row of the communication matrix."""
    low, high, room = 0, len(counts), np.array(sizes, dtype=np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left, draws, rest = np.zeros_like(room), sum(counts[low:middle]), int(room.sum())
        for i, size in enumerate(room.tolist()):
            rest -= size
            left[i] = hypergeometric(rng, size, rest, draws)
            draws -= int(left[i])
        if partition < middle:
            high, room = middle, left
        else:
            low, room = middle, room - left
    return room


def _even(total: int, parts: int) -> list[int]:
    return [total // parts + (i < total % parts) for i in range(parts)]


def keep_order(dealt: DataFrame, order: list[str]) -> DataFrame:
    """Number the rows of each shard anew, in ``order``, which begins with a column that splits a shard into many parts."""
    part, *_ = order
    sizes = dealt.groupBy("shard", part).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy(part)) - F.col("n")
    starts = F.broadcast(sizes.select("shard", part, before.alias("before")))  # a row for each shard and file
    inside = F.row_number().over(Window.partitionBy("shard", part).orderBy(*order))
    return dealt.withColumn("slot", inside).join(starts, ["shard", part]).withColumn(
        "slot", F.col("before") + F.col("slot") - 1).drop("before")


def shuffle_into_shards(docs: DataFrame, shards: int = 8, seed: int = 42, block_rows: int = 1 << 18) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place in its shard from 0.

    Shard sizes differ by one row at most.  A shard is put in order in blocks
    of up to ``block_rows`` rows, each a task of its own.  ``docs`` is read
    twice and must be a stored table, so that both reads see the same partitions.
    """
    ship_code(docs.sparkSession)
    held = {r[0]: r[1] for r in docs.groupBy(F.spark_partition_id().alias("p")).count().collect()}
    counts = [held.get(p, 0) for p in range(max(held, default=-1) + 1)]
    cut = [_even(size, max(1, -(-size // block_rows))) for size in _even(sum(counts), shards)]
    sizes = [n for blocks in cut for n in blocks]
    shard_of = np.repeat(np.arange(shards), [len(blocks) for blocks in cut])
    base = np.concatenate([np.cumsum([0, *blocks[:-1]]) for blocks in cut])

    @F.pandas_udf("block int, shard int, base long, pick long")
    def deal(ids: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        order = None
        for part in ids:
            number = part.to_numpy()
            if order is None and len(number):
                partition = int(number[0] >> 33)
                rng = np.random.default_rng([seed, partition])
                order = rng.permutation(np.repeat(np.arange(len(sizes)), allotment(counts, sizes, partition, seed)))
                pick = rng.integers(0, 1 << 63, len(order))
            at = number & ((1 << 33) - 1)
            if len(at) and at[-1] >= len(order):
                raise RuntimeError("the table's partitions changed between two reads; store it first")
            block = order[at] if len(at) else at
            yield pd.DataFrame({"block": block, "shard": shard_of[block], "base": base[block], "pick": pick[at] if len(at) else at})

    row, dealt = free_name(docs, "row", "dealt")
    inside = Window.partitionBy(f"{dealt}.block").orderBy(f"{dealt}.pick", row)
    placed = numbered(docs, row).withColumn(dealt, deal(row))
    slot = F.col(f"{dealt}.base") + F.row_number().over(inside) - 1
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    return placed.select(*kept, F.col(f"{dealt}.shard").alias("shard"), slot.alias("slot"))
