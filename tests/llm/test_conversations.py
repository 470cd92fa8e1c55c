"""The tree of common beginnings against a plain walk over all prefixes. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from vigil.llm import conversations
from vigil.llm.conversations import conversation_tree
from vigil.llm.tables import placed, running

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_tree(turns, every):
    said = {c: [] for c in every}
    for conv, turn, role, text in turns:
        said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: tuple(t[2:] for t in sorted(v)) for c, v in said.items()}
    members, leaves, saved, children = defaultdict(list), {}, {}, defaultdict(list)
    for c in sorted(said):
        for d in range(len(said[c]) + 1):
            members[said[c][:d]].append(c)
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[k] for k in below) or 1
        saved[node] = sum(saved[k] for k in below) + (len(members[node]) - 1) * len(node[-1][1].encode() if node else "")
        if node:
            children[node[:-1]].append(node)
    return {(m[0], len(n), members[n[:-1]][0] if n else None, len(m), len(children[n]), leaves[n], saved[n],
             hashlib.sha256(",".join(str(c) for c in m if len(said[c]) == len(n)).encode()).hexdigest())
            for n, m in members.items()}


@pytest.mark.parametrize("seed, choices, longest", [(1, 2, 13), (2, 4, 6)])
def test_equals_a_plain_walk(spark, monkeypatch, seed, choices, longest):
    monkeypatch.setattr(conversations, "IDS", 16)
    rng = random.Random(seed)
    turns = []
    for conv in range(120):
        for turn in range(rng.randint(0, longest)):
            row = (conv, turn if rng.random() < 0.95 else None, rng.choice(["user", "user", None]),
                   rng.choice(["yes", "né", None, ""][:choices]))
            turns += [row] * (2 if rng.random() < 0.05 else 1)
    every = spark.range(120).withColumnRenamed("id", "conv_id")
    rows = spark.createDataFrame(turns, SCHEMA).withColumn("Depth", F.lit("x"))
    assert {tuple(r) for r in conversation_tree(rows, every).collect()} == plain_tree(turns, range(120))


def test_no_conversation_and_no_turn(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_tree(none).count() == 0
    two = spark.createDataFrame([(7,), (3,)], "conv_id long")
    assert {tuple(r) for r in conversation_tree(none, two).collect()} == plain_tree([], [3, 7])


def test_places_and_running_totals_of_a_key_over_many_tasks(spark):
    rows = spark.range(5000).select((F.col("id") % 10 == 0).cast("long").alias("key"), F.hash("id").alias("at"),
                                    (F.col("id") % 7).alias("x"))
    got = running(placed(rows, "key", ["at"]), "key", "place", {"x": F.sum}, span=100).collect()
    values = defaultdict(list)
    for row in rows.collect():
        values[row.key].append((row["at"], row.x))
    for key, pairs in values.items():
        total = 0
        own = sorted((r.place, r["at"], r.x) for r in got if r.key == key)
        for place, (at, x) in enumerate(sorted(pairs)):
            assert own[place] == (place, at, total)
            total += x
