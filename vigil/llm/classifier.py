"""Quality classifier: averaged embeddings of words and character n-grams.

Words, pairs of words and runs of 3 to 5 bytes are hashed to buckets.  Each
bucket has a learned vector; a document is the average of its vectors, and a
softmax layer turns it into class probabilities.  Vectors and layer are
trained together by stochastic gradient descent, one document a step.

For scoring, each vector is multiplied with the layer once.  A document then
needs one number per feature, so whole texts are scored at the speed of a
lookup.

Defined results: null and empty texts are scored as texts without a word.
Labelled rows without a label or a text are left out of training.  If a
document has several labels, the lowest counts.  An existing column ``score``
is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.hashing import blocks, word_hashes
from vigil.session import ship_code

BUCKETS = 1 << 16
PAD = b"\0" * 6


def features(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bucket numbers of each kind of feature, and where those of each text start and end."""
    words, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    yield (words % np.uint64(BUCKETS)).astype(np.int64), ends - counts, ends
    # A word that follows itself is one feature, whatever the word.
    pairs = np.where(words[:-1] == words[1:], np.uint64(0), words[:-1] * np.uint64(3) + words[1:])
    yield (pairs % np.uint64(BUCKETS)).astype(np.int64), ends - counts, np.maximum(ends - 1, ends - counts)
    raw = [t.encode() for t in texts]
    data = np.frombuffer(b"".join(r + PAD for r in raw) + PAD, np.uint8).astype(np.uint32)
    size = np.array([len(r) for r in raw])
    start = np.cumsum(size + len(PAD)) - size - len(PAD)
    run = data[:-5]
    for width in range(2, 6):
        run = run * np.uint32(0x01000193) + data[width - 1: width - 6 or None]
        if width > 2:
            yield ((run * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int64), start, start + size + 1


def _bags(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for text in frame["text"]:
            ids = np.concatenate([own[a[0]:b[0]] for own, a, b in features([text])])
            bucket, count = np.unique(ids, return_counts=True)
            rows.append((bucket.astype(np.uint16).tobytes(), (count / len(ids)).astype(np.float32).tobytes()))
        yield pd.DataFrame({"label": frame["label"], "bucket": [r[0] for r in rows], "share": [r[1] for r in rows]})


def fit(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int = 8, epochs: int = 5,
        rate: float = 2.0, seed: int = 1) -> tuple[np.ndarray, float]:
    """Train on bags of buckets; returns each bucket's part in the log-odds of label 1, and their base."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (BUCKETS, size))
    layer, base = np.zeros((2, size)), np.zeros(2)
    steps = epochs * len(bags)
    for step in range(steps):
        if step % len(bags) == 0:
            order = rng.permutation(len(bags))
        i = order[step % len(bags)]
        bucket, share = bags[i]
        mean = share @ vectors[bucket]
        odds = layer @ mean + base
        odds = np.exp(odds - odds.max())
        error = odds / odds.sum()
        error[int(labels[i])] -= 1
        pace = rate * (1 - step / steps)
        back = error @ layer
        layer -= pace * np.outer(error, mean)
        base -= 0.1 * pace * error
        # Shares are small, so the vectors' step is scaled up to the size of a single feature's.
        vectors[bucket] -= pace * len(bucket) ** 0.5 * share[:, None] * back
    return vectors @ (layer[1] - layer[0]), float(base[1] - base[0])


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "label", text: str = "text",
          sample: int = 4000) -> tuple[np.ndarray, float]:
    """Fit the classifier to at most ``sample`` labelled documents, chosen by a hash of their key.

    ``labels`` has one column for the key and one of 0 and 1.  Only the chosen
    documents' bags of features reach the driver, each of at most ``BUCKETS`` numbers.
    Without documents of both labels there is nothing to tell apart: every
    document then scores alike, by how often each label occurs.
    """
    ship_code(docs.sparkSession)
    chosen = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(F.col(key).alias("key"))
              .agg(F.min(label).cast("int").alias("label")).orderBy(F.xxhash64("key"), "key").limit(sample))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.col("text").isNotNull())
    bags = rows.join(F.broadcast(chosen), "key").select("label", "text").mapInPandas(
        _bags, "label int, bucket binary, share binary").toPandas()
    if bags["label"].nunique() < 2:
        ones = int(bags["label"].sum())
        return np.zeros(BUCKETS), float(np.log((ones + 1) / (len(bags) - ones + 1)))
    rows = sorted(zip(map(bytes, bags["bucket"]), map(bytes, bags["share"]), bags["label"]))  # whichever task was first
    return fit([(np.frombuffer(b, np.uint16), np.frombuffer(s, np.float32)) for b, s, _ in rows],
               np.array([label for *_, label in rows]))


def score(docs: DataFrame, model: tuple[np.ndarray, float], text: str = "text") -> DataFrame:
    """Add ``score``, the probability of label 1, for every whole text."""
    ship_code(docs.sparkSession)
    parts, base = model
    shared = docs.sparkSession.sparkContext.broadcast(parts.astype(np.float32))

    @F.pandas_udf("double")
    def probability(column: pd.Series) -> pd.Series:
        texts, odds = column.fillna("").tolist(), np.zeros(len(column))
        for part in blocks([len(t) for t in texts], 1_000_000):
            total, n = 0, 0
            for ids, start, end in features(texts[part]):
                sums = np.concatenate(([0.0], np.cumsum(shared.value[ids], dtype=np.float64)))
                total, n = total + sums[end] - sums[start], n + end - start
            odds[part] = total / n + base
        return pd.Series(1 / (1 + np.exp(-odds)))

    return docs.withColumn("score", probability(F.col(text)))
