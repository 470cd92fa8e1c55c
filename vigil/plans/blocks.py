"""Total order and ordered folds in blocks of a bounded number of rows.

``in_order`` sorts a table into ranges of about equal size, whatever its times
look like, and numbers its rows.

``fold_blocks`` runs a fold whose state depends on its own earlier output, so
that no window function can express it.  It does not wait for one block to end
before it starts the next.  Every block is folded at once from guessed states.
Then the true states are followed from the first block on, as long as the state
that one block ends with is one that the next was folded from.  Where it is not,
the states that blocks ended with are the next guesses.  Folds that forget their
beginning, as thresholds and drift detectors do, need two or three passes; in the
worst case there is one for each block.
"""

from __future__ import annotations

import itertools
import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.session import fresh_folder, ship_code

# Rows that one task holds at a time.
BLOCK_ROWS = 100_000
BLOCK_COL = "_vg_block"
LOG = logging.getLogger(__name__)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back, so nothing before it runs twice."""
    path = f"{fresh_folder(df.sparkSession, name)}/data"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_order(df: DataFrame, order: Sequence[str], position: str = "position", part: str | None = None) -> DataFrame:
    """``df`` as a stored table with each row's place in ``order`` (nulls first), from 1.

    Rows that are equal in ``order`` get places of their own, fixed by the
    stored table.  ``part`` names a column for the range that a row is in;
    ranges are numbered in order and hold about equally many rows.
    """
    by = [F.col(c).asc_nulls_first() for c in order]
    rows = stored(df.repartitionByRange(*by).sortWithinPartitions(*by).withColumn(
        "_vg_id", F.monotonically_increasing_id()), "ordered")
    rows = rows.withColumn("_vg_part", F.shiftright("_vg_id", 33))
    # One row for each task that wrote the table.
    sizes = rows.groupBy("_vg_part").agg(F.count("*").alias("_vg_n"), F.min("_vg_id").alias("_vg_first"))
    before = F.sum("_vg_n").over(Window.orderBy("_vg_part")) - F.col("_vg_n")
    starts = sizes.select("_vg_part", (before - F.col("_vg_first") + 1).alias("_vg_shift"))
    keep = [] if part is None else [F.col("_vg_part").alias(part)]
    return rows.join(F.broadcast(starts), "_vg_part").select(
        *df.columns, *keep, (F.col("_vg_id") + F.col("_vg_shift")).alias(position))


class BlockFold(ABC):
    """A fold over rows in order whose states are short byte strings, equal if and only if the states are."""

    start: bytes  # the state before the first row
    columns: Sequence[str]  # what states depend on
    context = 0  # earlier rows that guesses and the writing of states may look at

    def guesses(self, before: pa.Table) -> list[bytes]:
        """States that a block may start with, given the rows before it."""
        return [self.start]

    @abstractmethod
    def exits(self, before: pa.Table, rows: pa.Table, entries: list[bytes]) -> list[bytes]:
        """The state after ``rows`` for each state in ``entries``."""

    @abstractmethod
    def output(self, before: pa.Table, rows: pa.Table, entry: bytes) -> pa.Table:
        """The result for ``rows``, which start with the state ``entry``."""


def _split(table: pa.Table, position: str, block_rows: int) -> tuple[int, pa.Table, pa.Table]:
    """Number of the block, the rows before it and its own rows, in order."""
    block = table[BLOCK_COL][0].as_py()
    table = table.drop_columns([BLOCK_COL]).sort_by(position)
    earlier = pc.sum(pc.less_equal(table[position], block * block_rows)).as_py()
    return block, table.slice(0, earlier), table.slice(earlier)


def fold_blocks(rows: DataFrame, fold: BlockFold, schema: T.StructType, position: str = "position",
                block_rows: int = BLOCK_ROWS, to_end: bool = False) -> tuple[DataFrame, bytes]:
    """The output of ``fold`` over ``rows``, whose ``position`` counts from 1, and a state.

    That is the state after the last row if ``to_end`` is true, and the one
    before the last block otherwise.  ``rows`` is read several times, so it
    should be a stored table.
    """
    if fold.context > block_rows:
        raise ValueError("a block must hold all rows that the next one looks back at")
    spark = rows.sparkSession
    ship_code(spark)
    count = rows.agg(F.max(position)).first()[0] or 0
    blocks = -(-count // block_rows)
    own = F.floor((F.col(position) - 1) / block_rows)
    after = F.floor((F.col(position) - 1 + fold.context) / block_rows)

    def placed(some: DataFrame) -> DataFrame:
        homes = F.array_distinct(F.array(own, F.least(after, F.lit(blocks - 1))))
        return some.withColumn(BLOCK_COL, F.explode(homes))

    tried_schema = "_vg_block long, entry binary, exit binary"

    def tried_rows(block: int, entries: list[bytes], exits: list[bytes]) -> pa.Table:
        return pa.table({BLOCK_COL: pa.array([block] * len(entries), pa.int64()), "entry": pa.array(entries, pa.binary()),
                         "exit": pa.array(exits, pa.binary())})

    def guess(table: pa.Table) -> pa.Table:
        block, before, own_rows = _split(table, position, block_rows)
        entries = fold.guesses(before) if block else [fold.start]
        return tried_rows(block, entries, fold.exits(before, own_rows, entries))

    def again(table: pa.Table, wanted: pa.Table) -> pa.Table:
        block, before, own_rows = _split(table, position, block_rows)
        entries = wanted["entry"].to_pylist()
        return tried_rows(block, entries, fold.exits(before, own_rows, entries))

    narrow = placed(rows.select(position, *fold.columns))
    state, true, passes = fold.start, [], 0
    tried = None
    followed = blocks if to_end else blocks - 1
    while len(true) < followed:
        if tried is None:
            # Blocks are small but take long, so partitions are not merged by their size.
            partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
            new = narrow.repartition(partitions, BLOCK_COL).groupBy(BLOCK_COL).applyInArrow(guess, tried_schema)
        else:
            ended = tried.where(F.col(BLOCK_COL) >= len(true)).select(F.col(BLOCK_COL) + 1, F.col("exit"))
            reached = spark.createDataFrame([(len(true), state)], "_vg_block long, entry binary")
            wanted = reached.union(ended).where(F.col(BLOCK_COL) < blocks).distinct().join(
                tried, [BLOCK_COL, "entry"], "left_anti")
            new = narrow.join(wanted.select(BLOCK_COL).distinct(), BLOCK_COL, "left_semi").groupBy(BLOCK_COL).cogroup(
                wanted.groupBy(BLOCK_COL)).applyInArrow(again, tried_schema)
        new = stored(new, "folded-blocks")
        tried = new if tried is None else tried.union(new)
        passes += 1
        # Only the states of one range of blocks are here at a time.
        results = tried.where(F.col(BLOCK_COL) >= len(true)).orderBy(BLOCK_COL).toLocalIterator()
        for block, found in itertools.groupby(results, lambda r: r[0]):
            ends = {bytes(r["entry"]): bytes(r["exit"]) for r in found}
            if len(true) == followed or block != len(true) or state not in ends:
                break
            true.append(state)
            state = ends[state]
    LOG.info("folded %d blocks after %d passes", blocks, passes)

    def write(table: pa.Table, entry: pa.Table) -> pa.Table:
        _, before, own_rows = _split(table, position, block_rows)
        return fold.output(before, own_rows, entry["entry"][0].as_py())

    starts = true if to_end else [*true, state]
    entries = spark.createDataFrame(list(enumerate(starts[:blocks])), "_vg_block long, entry binary")
    out = placed(rows).groupBy(BLOCK_COL).cogroup(entries.groupBy(BLOCK_COL)).applyInArrow(write, schema)
    return out, state
