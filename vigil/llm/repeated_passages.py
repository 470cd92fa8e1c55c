"""Remove long passages that also stand elsewhere, found with suffix arrays.

A passage of ``length`` bytes is repeated if the same bytes start anywhere
else, in the same document or another.  All bytes under a repeated passage go.

1. Every passage has an anchor, the smallest hash of the short strings in it.
   Neighbouring passages with one anchor form a stretch, and equal passages
   always have equal anchors.  A stretch whose anchor occurs only once, in
   it or elsewhere, holds no repeat and is left there.
2. Equal stretches are repeats as a whole.  Different stretches with an equal
   anchor meet in one task, each once, however many copies it has.  A suffix
   array over them brings equal passages next to each other.  If an anchor has
   more text than fits one array, as a common phrase does, its passages
   are dealt out by their own hashes and those that come twice are repeats.
3. The places found are carried back to all copies, and cut out of the texts.

Defined results: a null text is an empty one.  Repeated rows are repeats of
each other.  Matches never cross documents, and all are judged on the input.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.hashing import _BASE, _UNBASE, blocks, mix, powers, span_hashes
from vigil.llm.suffix_array import common_prefixes, suffix_array
from vigil.llm.tables import stored
from vigil.session import ship_code

#: Bytes that are hashed for an anchor.
GRAM = 24
#: Bytes of stretches that share a suffix array; an anchor with more has its passages counted by hash.
SHARD = 1 << 20
#: A stretch to compare, or a range of passages to count; ``part`` is the anchor or the passage's hash.
COMPARED = "part long, anchor long, code long, bytes binary, low int, high int, sure boolean"


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` following values."""
    n = len(values) - width + 1
    full = -(-len(values) // width) * width
    padded = np.full(full, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    cut = padded.reshape(-1, width)
    onward = np.minimum.accumulate(cut, axis=1).ravel()
    back = np.minimum.accumulate(cut[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], onward[width - 1:width - 1 + n])


def _anchored_twice(grams: np.ndarray, least: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Whether a stretch has its anchor at two places, so that it may repeat itself."""
    width = len(grams) - len(least)
    around = np.concatenate([np.zeros(width, np.uint64), least, np.zeros(width, np.uint64)])
    place = np.flatnonzero(~_sliding_least(~around, width + 1) == grams)  # grams that are the least of some passage
    value = np.append(grams[place], np.uint64(0))
    at, end = np.searchsorted(place, start), np.searchsorted(place, stop + width)
    found = np.zeros(len(start), np.int64)
    alive = np.flatnonzero(at < end)
    while len(alive):
        found[alive] += value[at[alive]] == least[start[alive]]
        at[alive] += 1
        alive = alive[(at[alive] < end[alive]) & (found[alive] < 2)]
    return found > 1


def stretches(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Text, first byte, number of passages, anchor, content hash and self-repetition of every stretch."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64, bool))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=sums[1:])
    back = powers(_UNBASE, len(data) + 1)
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * back[:-GRAM])
    least = _sliding_least(grams, length - GRAM + 1)
    first = np.ones(len(least), bool)
    first[1:] = least[1:] != least[:-1]
    inside = np.zeros(len(least) + 1, bool)
    for end, text in zip(ends.tolist(), texts):
        if len(text) >= length:
            first[end - len(text)] = True
            inside[end - len(text):end - length + 1] = True
    start = np.flatnonzero(first & inside[:-1])
    stop = np.flatnonzero(inside[:-1] & ~(inside[1:] & np.append(~first[1:], False))) + 1
    code = mix((sums[stop + length - 1] - sums[start]) * back[start] + (stop - start).astype(np.uint64))
    owner = np.searchsorted(ends, start, "right")
    begin = np.concatenate(([0], ends))[owner]
    return owner, start - begin, stop - start, least[start], code, _anchored_twice(grams, least, start, stop)


def repeated_passages(parts: list[bytes], length: int) -> list[tuple[int, int, int]]:
    """Passages that start at two places or more: part, first start and end of each run of starts."""
    text = np.frombuffer(b"".join(parts), np.uint8)
    sizes = np.array([len(p) for p in parts])
    ends = np.cumsum(sizes)
    order = suffix_array(text)
    shared = common_prefixes(text, order)[order] >= length
    whole = np.arange(len(text)) + length <= np.repeat(ends, sizes)
    group = np.cumsum(~shared)
    several = np.bincount(group, weights=whole[order]) > 1
    hit = np.zeros(len(text) + 2, np.int8)
    hit[order + 1] = several[group] & whole[order]
    edges = np.flatnonzero(np.diff(hit)).reshape(-1, 2)
    part = np.searchsorted(ends, edges[:, 0], "right")
    edges = edges - (ends - sizes)[part][:, None]
    return list(zip(part.tolist(), edges[:, 0].tolist(), edges[:, 1].tolist()))


def _stretch_rows(length: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [t.encode() for t in frame["text"]]
            for part in blocks([len(t) for t in texts], 1_000_000):
                owner, start, size, anchor, code, again = stretches(texts[part], length)
                yield pd.DataFrame({"row": frame["row"].to_numpy()[part][owner], "start": start, "size": size,
                                    "anchor": anchor.view(np.int64), "code": code.view(np.int64), "again": again})

    return run


def _passages(rows: list[tuple], length: int) -> pd.DataFrame:
    """One place of every different passage in stretches, under its hash, and the ranges of those that come twice here.

    A passage that comes twice here is sure to be repeated.  Its own place is in
    a range already, so the row under its hash is empty and only tells others.
    """
    sizes = np.array([len(r[2]) for r in rows])
    number = sizes - length + 1
    owner = np.repeat(np.arange(len(rows)), number)
    low = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
    at = low + (np.cumsum(sizes) - sizes)[owner]
    hashes = span_hashes(np.frombuffer(b"".join(r[2] for r in rows), np.uint8), at, at + length)
    different, first, group, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    sure = count[group] > 1
    opens = np.flatnonzero(sure & ~(np.append(False, sure[:-1]) & (low > 0)))
    closes = np.flatnonzero(sure & ~(np.append(sure[1:], False) & (low < number[owner] - 1)))
    anchor, code = (np.array([r[k] for r in rows], np.int64) for k in (0, 1))
    place = np.concatenate([first, opens])
    return pd.DataFrame({
        "part": np.concatenate([different.view(np.int64), code[owner[opens]]]), "anchor": anchor[owner[place]],
        "code": code[owner[place]], "bytes": None, "low": low[place],
        "high": np.concatenate([low[first] + (count == 1), low[closes] + 1]), "sure": sure[place]})


def _cut_stretches(length: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [t.encode() for t in frame["text"]]
            for part in blocks([len(t) for t in texts], 1_000_000):
                small, large = [], []
                for raw, wanted in zip(texts[part], frame["wanted"].iloc[part]):
                    for w in wanted:
                        (large if w["large"] else small).append(
                            (w["anchor"], w["code"], raw[w["start"]:w["start"] + w["size"] + length - 1]))
                if small:
                    yield pd.DataFrame([(r[0], *r, 0, 0, False) for r in small],
                                       columns=["part", "anchor", "code", "bytes", "low", "high", "sure"])
                if large:
                    yield _passages(large, length)

    return run


def _repeats(length: int):
    """Find repeats among rows that come sorted by part; a shard of stretches ends where an anchor does."""
    columns = ["anchor", "code", "low", "high"]

    def found(rows: list[tuple]) -> pd.DataFrame:
        spans = repeated_passages([r[2] for r in rows], length)
        return pd.DataFrame([(*rows[i][:2], low, high) for i, low, high in spans], columns=columns)

    def counted(places: pd.DataFrame) -> pd.DataFrame:
        by = places.groupby("part")["sure"]
        again = (by.transform("size") > 1) | by.transform("any")
        return places.loc[again & (places["low"] < places["high"]), columns]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[tuple] = []
        size = 0
        open_ = None  # places of a hash that may go on in the next frame
        for frame in frames:
            of_hash = frame["bytes"].isna()
            if of_hash.any():
                places = frame[of_hash].drop(columns="bytes")
                places = places if open_ is None else pd.concat([open_, places], ignore_index=True)
                last = places["part"] == places["part"].iloc[-1]
                yield counted(places[~last])
                open_ = places[last]
            for row in frame.loc[~of_hash, ["anchor", "code", "bytes"]].itertuples(index=False, name=None):
                if size >= SHARD and row[0] != rows[-1][0]:
                    yield found(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[2])
        if open_ is not None:
            yield counted(open_)
        if rows:
            yield found(rows)

    return run


def repeated_spans(rows: DataFrame, length: int = 200) -> DataFrame:
    """Where repeated passages start: ``row`` and an array ``spans`` of byte ranges of starts.

    ``rows`` has a unique ``row`` and a ``text``, and gives the same at each read.
    """
    ship_code(rows.sparkSession)
    texts = rows.where(F.octet_length("text") >= length)
    every = texts.select("row", "text").mapInPandas(
        _stretch_rows(length), "row long, start int, size int, anchor long, code long, again boolean")
    often = every.groupBy("anchor").agg(F.count("*").alias("n"), F.max("again").alias("again")).where("n > 1 or again").select("anchor")
    shared = stored(every.join(often, "anchor"), "stretches")

    kinds = shared.groupBy("anchor", "code").agg(
        F.count("*").alias("n"), F.min(F.struct("row", "start", "size")).alias("one"), F.max("again").alias("again"))
    several = kinds.groupBy("anchor").agg(
        F.count("*").alias("kinds"), F.max("again").alias("again"), (F.sum(F.col("one.size") + length - 1) > SHARD).alias("large")
    ).where("kinds > 1 or again").select("anchor", "large")
    copied = kinds.where("n > 1").select("anchor", "code", F.lit(0).alias("low"), F.col("one.size").alias("high"))
    wanted = kinds.join(several, "anchor").groupBy("one.row").agg(
        F.collect_list(F.struct("anchor", "code", "one.start", "one.size", "large")).alias("wanted"))
    cut = texts.join(wanted, "row").select("text", "wanted").mapInPandas(_cut_stretches(length), COMPARED)
    met = cut.repartition("part").sortWithinPartitions("part").mapInPandas(
        _repeats(length), "anchor long, code long, low int, high int")
    places = shared.join(copied.unionByName(met), ["anchor", "code"])
    return places.groupBy("row").agg(F.collect_list(F.struct(
        (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))).alias("spans"))


def cut_text(text: str | None, spans: list[dict] | None, length: int) -> tuple[bytes, int, int]:
    """What is left of a text, the bytes removed, and the number of gaps."""
    raw = (text or "").encode()
    left, at, removed, gaps = [], 0, 0, 0
    end = -1
    for low, high in sorted((s["low"], s["high"] + length - 1) for s in (spans if spans is not None else [])):
        gaps += low > end
        low = max(low, end)
        if high > low:
            left.append(raw[at:low])
            removed += high - low
            at = end = high
    left.append(raw[at:])
    return b"".join(left), removed, gaps


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """One row per document: ``key``, ``kept`` (the bytes left), ``kept_sha256``, ``n_bytes``, ``n_removed`` and ``n_spans``.

    What is left is binary, since a passage may start or end inside a character.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    joined = rows.join(repeated_spans(rows.select("row", "text"), length), "row", "left")

    @F.pandas_udf("kept binary, kept_sha256 string, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for own, found in zip(texts, spans):
            kept, removed, gaps = cut_text(own, found, length)
            out.append((kept, hashlib.sha256(kept).hexdigest(), len(kept) + removed, removed, gaps))
        return pd.DataFrame(out, columns=["kept", "kept_sha256", "n_bytes", "n_removed", "n_spans"])

    return joined.select(F.col("key").alias(key), cut("text", "spans").alias("c")).select(key, "c.*")
