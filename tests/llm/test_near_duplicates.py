"""The bound that large buckets are searched with, on made-up multisets of shingles."""

from __future__ import annotations

import numpy as np

from vigil.llm import near_duplicates
from vigil.llm.near_duplicates import common_parts, probability_jaccard


def test_no_pair_is_more_alike_than_its_bound(monkeypatch):
    monkeypatch.setattr(near_duplicates, "COLUMNS", 7)
    rng = np.random.default_rng(2)
    base = rng.integers(0, 60, 80).astype(np.uint64)
    sets = [np.where(rng.uniform(size=80) < change, rng.integers(0, 90, 80).astype(np.uint64), base)[: rng.integers(1, 81)]
            for change in rng.uniform(0, 0.5, 40)]
    sets[3], sets[4] = sets[5], np.array([1000], np.uint64)
    asks = rng.uniform(size=40) < 0.4
    asks[[3, 5]] = True, False
    bound = common_parts(np.concatenate(sets), np.repeat(np.arange(40), [len(s) for s in sets]), asks)
    index = np.array([[probability_jaccard(sets[i], sets[j]) for j in np.flatnonzero(~asks)] for i in np.flatnonzero(asks)])
    assert (index <= bound + 1e-5).all() and index.max() > 0.99 and (bound < 0.8).any()
    assert common_parts(np.zeros(0, np.uint64), np.zeros(0, int), np.array([True, False])).tolist() == [[0.0]]
