"""Tree of common conversation beginnings, for sharing the work on equal prefixes.

Each node is a sequence of first turns that at least one conversation starts
with.  Turns are taken in blocks of fixed length: conversations are grouped by
the digest of everything up to a block's end, so a block that many share is
looked at once.  Where only one block follows a beginning, its turns are nodes with
the same conversations.  Only where several blocks follow the same beginning are
their turns compared one by one.

A digest is the exclusive-or of one 128-bit hash for each turn and its place, so
the digest of a beginning can be added up by many tasks, however long one
conversation is.

The numbers for whole subtrees need no walk through the tree.  A node belongs
to its smallest conversation, and what belongs to a conversation is the end of
its path.  So a subtree holds all that belongs to the conversations through its
top, but for what lies above the top.

Defined results: missing roles and texts count as empty.  Turns are ordered by
number, missing ones first; equal numbers by role and text.  Repeated rows are
turns of their own.  Without a conversation there is no node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.tables import placed, running, stored

# Turns in a block.
BLOCK = 4
# Conversations whose numbers are joined to one text at a time when they are hashed.
IDS = 4096

NODE = ["depth", "high", "low"]


def _digest(turns: Column | str, half: str) -> Column:
    """The digest of all turns up to the end of ``turns``, which begin a block."""
    return F.aggregate(turns, F.col(f"before_{half}"), lambda total, turn: total.bitwiseXOR(turn[half]))


def _nodes(blocks: DataFrame, totals: dict[str, Callable[[str], Column]]) -> DataFrame:
    """One row for each node below the root, with ``totals`` over its conversations.

    ``blocks`` has a row for each conversation and block: its number, the digest before it, its turns.
    """
    def added() -> list[Column]:
        return [total(c).alias(c) for c, total in totals.items()]

    kinds = blocks.withColumns({c: _digest("turns", c) for c in ("high", "low")})
    same = ["block", "before_high", "before_low"]
    kinds = kinds.groupBy(*same, "high", "low", F.size("turns").alias("length")).agg(
        *added(), F.any_value("turns").alias("turns")).drop("high", "low")
    kinds = stored(kinds, "conversation-blocks")
    only = kinds.groupBy(*same).agg(F.count("*").alias("n"), *[F.any_value(c).alias(c) for c in ("turns", *totals)])
    only = stored(only.where("n = 1").drop("n"), "lone-blocks")
    several = kinds.join(only.select(*same), same, "left_anti")

    def opened(rows: DataFrame) -> DataFrame:
        """A row for each turn, with the digests up to it and before it."""
        upto = {c: _digest(F.slice("turns", 1, F.col("at") + 1), c) for c in ("high", "low")}
        return rows.select("*", F.posexplode("turns").alias("at", "turn")).select(
            (F.col("block") * BLOCK + F.col("at") + 1).alias("depth"), *[v.alias(c) for c, v in upto.items()],
            *[v.bitwiseXOR(F.col("turn")[c]).alias(f"parent_{c}") for c, v in upto.items()],
            F.col("turn")["size"].alias("size"), *totals)

    compared = opened(several).groupBy(*NODE, "parent_high", "parent_low", "size").agg(*added())
    return opened(only).unionByName(compared)


def _id_digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hash the texts of each node one after the other; a node's rows stand together, in order."""
    node, state = None, None
    for frame in frames:
        done = []
        for *key, ids in frame[[*NODE, "ids"]].itertuples(index=False):
            if key == node:
                state.update(b"," + ids.encode())
                continue
            if state:
                done.append((*node, state.hexdigest()))
            node, state = key, hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
    if state:
        yield pd.DataFrame([(*node, state.hexdigest())], columns=[*NODE, "ends_sha256"])


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the tree, from the root that every conversation starts with.

    ``turns`` has the columns conv_id, turn, role and text.  ``conversations`` lists
    every conv_id once, also those without a turn; by default, those of ``turns``.

    Returns for each node its smallest conversation (``conv_id``), ``depth``, the
    smallest conversation of its parent, the numbers of its conversations, of its
    children and of the leaves below it, ``saved_bytes`` (the text of its subtree
    that need not be read again for the second and later conversations) and a digest
    of the conversations that end there.
    """
    if conversations is None:
        conversations = turns.select("conv_id").distinct()
    text = {c: F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")}
    rows = placed(turns.select("conv_id", "turn", *[v.alias(c) for c, v in text.items()]), "conv_id",
                  ["turn", "role", "text"])
    hashed = rows.select("conv_id", "place", F.octet_length("text").cast("long").alias("size"), *[
        F.xxhash64(F.lit(i), "place", "role", "text").alias(c) for i, c in enumerate(("high", "low"))])
    blocks = hashed.groupBy("conv_id", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", "high", "low", "size"))).alias("turns"),
        *[F.bit_xor(c).alias(f"before_{c}") for c in ("high", "low")])
    blocks = stored(running(blocks, "conv_id", "block", {"before_high": F.bit_xor, "before_low": F.bit_xor}),
                    "conversation-turns")

    nodes = stored(_nodes(blocks.withColumns({"n_convs": F.lit(1).cast("long"), "owner": F.col("conv_id")}),
                          {"n_convs": F.sum, "owner": F.min}), "conversation-nodes")
    children = nodes.groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_high").alias("high"),
                             F.col("parent_low").alias("low")).agg(F.count("*").alias("n_children"))
    own = nodes.join(children, NODE, "left").na.fill(0, ["n_children"]).withColumns({
        "n_leaves": (F.col("n_children") == 0).cast("long"), "saved_bytes": (F.col("n_convs") - 1) * F.col("size")})
    own = stored(own, "conversation-shares")
    sums = {"n_leaves": F.sum, "saved_bytes": F.sum}
    shares = own.groupBy(F.col("owner").alias("conv_id")).agg(*[F.sum(c).alias(c) for c in sums])
    through = _nodes(blocks.join(shares, "conv_id"), sums).select(*NODE, *[F.col(c).alias(f"all_{c}") for c in sums])
    above = running(own, "owner", "depth", sums).join(through, NODE).withColumns(
        {c: F.col(f"all_{c}") - F.col(c) for c in sums})

    ends = hashed.groupBy("conv_id").agg(F.count("*").alias("depth"), F.bit_xor("high").alias("high"),
                                         F.bit_xor("low").alias("low"))
    ends = conversations.select("conv_id").join(ends, "conv_id", "left").na.fill(0, NODE)
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    ends = ends.groupBy(*NODE, F.floor(F.col("conv_id") / IDS).alias("part")).agg(ids.alias("ids"))
    ends = ends.repartition(*NODE).sortWithinPartitions(*NODE, "part").mapInPandas(
        _id_digests, "depth long, high long, low long, ends_sha256 string")

    every = conversations.agg(F.min("conv_id").alias("owner"), F.count("*").alias("n_convs")).where("n_convs > 0")
    top = own.agg(F.coalesce(F.count_if(F.col("depth") == 1), F.lit(0)).alias("n_children"),
                  F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"),
                  F.coalesce(F.sum("saved_bytes"), F.lit(0)).alias("saved_bytes"))
    zero = F.lit(0).cast("long")
    root = every.join(top).withColumns({c: zero for c in NODE}).withColumn("parent_conv_id", F.lit(None).cast("long"))
    parents = own.select((F.col("depth") + 1).alias("depth"), F.col("high").alias("parent_high"),
                         F.col("low").alias("parent_low"), F.col("owner").alias("parent_conv_id")).unionByName(
        every.select((zero + 1).alias("depth"), zero.alias("parent_high"), zero.alias("parent_low"),
                     F.col("owner").alias("parent_conv_id")))
    below = stored(above, "conversation-subtrees").join(stored(parents, "conversation-parents"),
                                                        ["depth", "parent_high", "parent_low"])
    columns = [*NODE, "owner", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    return below.select(*columns).unionByName(root.select(*columns)).join(ends, NODE, "left").select(
        F.col("owner").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
