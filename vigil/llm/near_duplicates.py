"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

A document is the weighted set of its five-word shingles: words are runs of
letters and digits in any case, a weight is how often the shingle occurs.  The
similarity of two documents is their probability Jaccard index.

1. Each shingle sends out points of a Poisson process whose rate is its weight.
   Each point hits a random register, and a register keeps the shingle that
   hit it first.  A shingle stops once its next point comes later than every
   register's first hit.
2. Runs of registers form bands; documents that share a band are candidates.
3. Candidates are verified on their whole texts, and verified links are joined
   to classes.

Equal texts are one text up to the last step.  In a bucket of up to
``PAIRED`` different texts all pairs are compared.  In a larger one, each text
is first compared with the hub, the member with the most company over all
bands, and that is the text that the others were edited from.  Texts that this
leaves outside the bucket's main class are then held against all texts that
meet this class in a bucket, in blocks.  There an upper bound of the index is
worked out for all pairs at once, and the index itself only where the bound
allows a link, so large buckets lose none either.

Defined results: a text that is null or has no word is alone in its class.
Repeated rows, and rows without a key, are documents of their own with equal
texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.components import components
from vigil.llm.hashing import blocks, mix, shingle_hashes
from vigil.llm.tables import free_name, numbered, stored
from vigil.session import ship_code

WIDTH = 5
BANDS = 24
ROWS = 6
PAIRED = 16
#: Texts, and characters of texts, on each side of a block.
BLOCK, BLOCK_CHARS = 250, 2_000_000
#: Shingles whose weights are multiplied at a time.
COLUMNS = 8192


def signatures(hashes: np.ndarray, owner: np.ndarray, n: int, registers: int) -> np.ndarray:
    """ProbMinHash signatures of ``n`` documents, one row of shingle hashes each."""
    key = np.sort((owner.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)))
    first = np.flatnonzero(np.diff(key, prepend=key[:1] + np.uint64(1)))
    weight = np.diff(first, append=len(key)).astype(float)
    shingle, doc = key[first] & np.uint64((1 << 48) - 1), (key[first] >> np.uint64(48)).astype(np.int64)
    when, who = np.full(n * registers, np.inf), np.zeros(n * registers, np.uint64)
    time, turn, latest = np.zeros(len(first)), 0, np.full(n, np.inf)
    while len(shingle):
        turn += 1
        draw = mix(shingle * np.uint64(2 * turn + 1) + np.uint64(turn))
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)) / weight
        if turn < 8 or turn % 8 == 0:
            latest = when.reshape(n, registers).max(axis=1)
        alive = time < latest[doc]
        shingle, doc, weight, time, draw = (x[alive] for x in (shingle, doc, weight, time, draw))
        slot = doc * registers + (mix(draw + np.uint64(turn)) % np.uint64(registers)).astype(np.int64)
        sooner = np.flatnonzero(time < when[slot])
        sooner = sooner[np.argsort(-time[sooner])]  # of several points in a slot, the last assignment stays
        when[slot[sooner]], who[slot[sooner]] = time[sooner], shingle[sooner]
    return who.reshape(n, registers)


def probability_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Probability Jaccard index of two multisets of shingle hashes."""
    if not len(a) or not len(b):
        return 0.0
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x = np.bincount(at[: len(a)], minlength=len(ids)).astype(float)
    y = np.bincount(at[len(a):], minlength=len(ids)).astype(float)
    with np.errstate(divide="ignore"):
        ratio = x / y
    order = np.argsort(ratio, kind="stable")
    x, y, ratio = x[order], y[order], ratio[order]
    upto = np.searchsorted(ratio, ratio, "right")
    more_x = x.sum() - np.cumsum(x)[upto - 1]
    less_y = np.cumsum(y)[upto - 1]
    both = (x > 0) & (y > 0)
    return float(np.sum(1 / (more_x[both] / x[both] + less_y[both] / y[both])))


def common_parts(hashes: np.ndarray, owner: np.ndarray, asks: np.ndarray) -> np.ndarray:
    """An upper bound of the index for each text that ``asks`` with each that does not.

    The index is at most the part of one text's shingles that the other has too,
    whichever of the two parts is less.
    """
    _, ids = np.unique(hashes, return_inverse=True)
    both = np.flatnonzero((np.bincount(ids[asks[owner]], minlength=ids.max(initial=0) + 1) > 0)
                          & (np.bincount(ids[~asks[owner]], minlength=ids.max(initial=0) + 1) > 0))
    place = np.full(ids.max(initial=0) + 1, -1)
    place[both] = np.arange(len(both))
    column, weight = place[ids], 1 / np.maximum(np.bincount(owner, minlength=len(asks)), 1)
    order = np.argsort(column, kind="stable")
    column, text = column[order], owner[order]
    of_asking, of_others = np.zeros((2, asks.sum(), (~asks).sum()))
    for start in range(0, len(both), COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        parts = np.zeros((len(asks), COLUMNS), np.float32)
        np.add.at(parts, (text[part], column[part] - start), weight[text[part]])
        there = (parts > 0).astype(np.float32)
        of_asking += parts[asks] @ there[~asks].T
        of_others += there[asks] @ parts[~asks].T
    return np.minimum(of_asking, of_others)


def _band_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        texts = frame["text"].tolist()
        for part in blocks([len(t) for t in texts], 2_000_000):
            hashes, owner = shingle_hashes(texts[part], WIDTH)
            n = len(texts[part])
            registers = signatures(hashes, owner, n, BANDS * ROWS)
            marks = registers.reshape(n, BANDS, ROWS)
            band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS))
            for k in range(ROWS):
                band = mix(band * np.uint64(31) + marks[:, :, k])
            some = np.bincount(owner, minlength=n) > 0
            if not some.any():
                continue
            yield pd.DataFrame({
                "row": frame["row"].to_numpy()[part][some], "content": frame["content"].to_numpy()[part][some],
                "bands": list(band.view(np.int64)[some])})


def _verified(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        texts = [*frame["text_a"], *frame["text_b"]]
        n, value = len(frame), np.zeros(len(frame))
        for part in blocks([len(x) + len(y) for x, y in zip(texts[:n], texts[n:])], 2_000_000):
            size = part.stop - part.start
            hashes, owner = shingle_hashes(texts[part] + texts[n:][part], WIDTH)
            cut = np.searchsorted(owner, np.arange(2 * size + 1))
            sets = [hashes[i:j] for i, j in zip(cut, cut[1:])]
            value[part] = [probability_jaccard(x, y) for x, y in zip(sets, sets[size:])]
        yield pd.DataFrame({"a": frame["a"], "b": frame["b"], "similarity": value})


def _buckets(texts: DataFrame) -> DataFrame:
    """Rows that share a band with another text, with the number of texts in it."""
    entries = texts.select("row", F.explode("bands").alias("band"))
    return entries.join(entries.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band")


def _candidates(buckets: DataFrame) -> DataFrame:
    """Pairs of rows to compare: all of a small bucket, and each row with the hub of a large one."""
    small = buckets.where(F.col("n") <= PAIRED)
    pairs = small.select("band", F.col("row").alias("a")).join(
        small.select("band", F.col("row").alias("b")), "band").where("a > b").select("a", "b")
    large = buckets.where(F.col("n") > PAIRED)
    company = buckets.groupBy("row").agg(F.sum("n").alias("company"))
    hubs = large.join(company, "row").groupBy("band").agg(
        F.max(F.struct("company", (-F.col("row")).alias("least"))).alias("hub"))
    spokes = large.join(hubs, "band").select(F.col("row").alias("a"), (-F.col("hub.least")).alias("b"))
    return _ordered(pairs.unionByName(spokes))


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _links_across(buckets: DataFrame, texts: DataFrame, roots: DataFrame, similarity: float) -> DataFrame:
    """Links between different classes that meet in a large bucket: columns ``a`` and ``b``."""
    large = buckets.where(F.col("n") > PAIRED).join(roots, "row", "left").withColumn("root", F.coalesce("root", "row"))
    main = large.groupBy("band", "root").agg(F.count("*").alias("size")).groupBy("band").agg(
        F.sum("size").alias("all"), F.max(F.struct("size", "root")).alias("main"))
    mixed = main.where(F.col("main.size") < F.col("all")).select("band", F.col("main.root").alias("main"))
    met = stored(large.join(mixed, "band").select("main", "row", "root").distinct().join(texts, "row"), "meetings")
    outside = F.col("root") != F.col("main")

    def parts(rows: Column) -> Column:
        size = F.when(rows, F.length("text"))
        return F.ceil(F.greatest(F.count(size) / BLOCK, F.sum(size) / BLOCK_CHARS))

    blocks_of = met.join(met.groupBy("main").agg(parts(F.lit(True)).alias("xs"), parts(outside).alias("ys")), "main")
    row = ("main", "row", "root", "text")

    def own(n: str) -> Column:
        return F.pmod(F.xxhash64("row"), F.col(n))

    def each(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    members = blocks_of.select(*row, F.lit(False).alias("asks"), own("xs").alias("x"), each("ys").alias("y"))
    asking = blocks_of.where(outside).select(*row, F.lit(True).alias("asks"), each("xs").alias("x"), own("ys").alias("y"))

    def linked(block: pd.DataFrame) -> pd.DataFrame:
        row, root, asks = (block[c].to_numpy() for c in ("row", "root", "asks"))
        hashes, owner = shingle_hashes(block["text"].tolist(), WIDTH)
        sets = np.split(hashes, np.searchsorted(owner, np.arange(1, len(block))))
        asking, others = np.flatnonzero(asks), np.flatnonzero(~asks)
        # Sums of single-precision parts may be a little too small.
        near = (common_parts(hashes, owner, asks) >= similarity - 1e-3) & (root[asking][:, None] != root[others])
        found = [(row[i], row[j]) for i, j in zip(asking[np.nonzero(near)[0]], others[np.nonzero(near)[1]])
                 if probability_jaccard(sets[i], sets[j]) >= similarity]
        return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

    return members.unionByName(asking).groupBy("main", "x", "y").applyInPandas(linked, "a long, b long")


def _links(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose whole texts are similar enough."""
    pairs = stored(pairs, "candidates")
    wanted = pairs.select(F.col("a").alias("row")).union(pairs.select("b")).distinct()
    # Candidates and copies grow with the corpus, so both joins with texts shuffle at any size.
    whole = stored(texts.join(wanted.hint("merge"), "row"), "texts")
    return stored(pairs.join(whole.select(F.col("row").alias("a"), F.col("text").alias("text_a")), "a")
                  .join(whole.select(F.col("row").alias("b"), F.col("text").alias("text_b")), "b")
                  .mapInPandas(_verified, "a long, b long, similarity double")
                  .where(F.col("similarity") >= similarity).select("a", "b"), "similar")


def near_duplicate_rows(rows: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The class of each text with a word: columns ``row`` and ``root``, its class's smallest row.

    ``rows`` has a unique ``row`` and a ``text``, and gives the same at each read.
    """
    ship_code(rows.sparkSession)
    texts = rows.where(F.col("text").isNotNull())
    marked = stored(texts.select("row", F.md5("text").alias("content"), "text").mapInPandas(
        _band_rows, "row long, content string, bands array<long>"), "bands")
    first = marked.groupBy("content").agg(F.min("row").alias("row"))
    different = marked.join(first.select("row"), "row")
    buckets = stored(_buckets(different), "buckets")
    roots = components(_links(_candidates(buckets), texts, similarity))
    missed = stored(_links_across(buckets, different.select("row").join(texts, "row"), roots, similarity), "missed")
    if not missed.isEmpty():
        roots = components(roots.select(F.col("row").alias("a"), F.col("root").alias("b")).unionByName(missed))
    of_text = first.join(roots, "row", "left").select("content", F.coalesce("root", "row").alias("root"))
    return marked.select("row", "content").join(of_text, "content").select("row", "root")


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text",
                           similarity: float = 0.8) -> DataFrame:
    """One row per document: ``key``, ``class_id`` (the smallest key of its class) and ``class_size``."""
    rows = numbered(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "row")
    members = rows.select("row", "key").join(near_duplicate_rows(rows, similarity), "row", "left").select(
        "key", F.coalesce("root", "row").alias("root"))
    classes = members.groupBy("root").agg(F.min("key").alias("class_id"), F.count("*").alias("class_size"))
    return members.join(classes, "root").select(F.col("key").alias(key), "class_id", "class_size")


def drop_near_duplicates(docs: DataFrame, text: str = "text", similarity: float = 0.8) -> DataFrame:
    """Keep the first document of each class, with its columns as they are."""
    (row,) = free_name(docs, "row")
    whole = numbered(docs, row)
    rows = whole.select(F.col(row).alias("row"), F.col(text).alias("text"))
    spare = near_duplicate_rows(rows, similarity).where("row <> root").select(F.col("row").alias(row))
    return whole.join(spare.hint("merge"), row, "left_anti").select(*docs.columns)
