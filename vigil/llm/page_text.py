"""Main text of web pages, by a recurrent network that reads a page's blocks in both directions.

Each block of text becomes a vector: the hashed names of the elements around it, its
hashed words, and its length, links and place.  A long short-term memory reads the
blocks from the top and another one from the bottom, so every block is judged by what
stands before and after it on the whole page.

The network learns from made-up pages of many layouts (``page_layouts``), filled with
words of a bounded number of given pages.  It is small and is sent to all tasks.

Defined results: a null or empty page, and one without main text, gives an empty text.
An existing column ``main_text`` is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.hashing import blocks as runs
from vigil.llm.hashing import word_hashes
from vigil.llm.html_blocks import MARKS, Block, text_blocks
from vigil.llm.page_layouts import made_page
from vigil.session import ship_code

WORDS = 256
HIDDEN = 16
INPUT = 24
# Blocks that go through the network at once; what limits memory.
TOGETHER = 20_000


def _bits(masks: list[int]) -> np.ndarray:
    data = b"".join(m.to_bytes(MARKS // 8, "little") for m in masks)
    return np.unpackbits(np.frombuffer(data, np.uint8), bitorder="little").reshape(-1, MARKS)


def block_vectors(pages: list[list[Block]]) -> np.ndarray:
    """One row for each block of all pages in order."""
    blocks = [b for page in pages for b in page]
    texts = [b.text for b in blocks]
    hashes, counts = word_hashes(texts)
    owner = np.repeat(np.arange(len(blocks)), counts)
    words = np.bincount(owner * WORDS + (hashes % np.uint64(WORDS)).astype(np.int64), minlength=len(blocks) * WORDS)
    words = words.reshape(-1, WORDS) / np.maximum(np.sqrt((words.reshape(-1, WORDS) ** 2.0).sum(axis=1)), 1)[:, None]
    size = np.array([len(t) for t in texts])
    place = np.concatenate([np.arange(len(p)) / len(p) for p in pages if p])
    plain = np.column_stack([
        np.log1p(size) / 5, np.minimum(np.array([b.linked for b in blocks]) / np.maximum(size, 1), 1), place,
        [t[-1] in ".!?:" for t in texts], np.ones(len(blocks))])
    return np.hstack([_bits([b.marks for b in blocks]), _bits([b.own for b in blocks]), words, plain]).astype(np.float32)


WIDTH = 2 * MARKS + WORDS + 5


@dataclass
class Network:
    """Weights of the block labeller; ``gates`` holds those of both directions."""

    inward: np.ndarray  # (WIDTH, INPUT)
    gates: np.ndarray  # (2, INPUT + HIDDEN + 1, 4 HIDDEN)
    outward: np.ndarray  # (2 HIDDEN + INPUT + 1,)

    @classmethod
    def fresh(cls, rng: np.random.Generator) -> Network:
        gates = rng.normal(size=(2, INPUT + HIDDEN + 1, 4 * HIDDEN)) / np.sqrt(INPUT + HIDDEN)
        gates[:, -1] = np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)  # remember at first
        # A name or word that training never meets keeps its zeros and so says nothing.
        weights = np.zeros((WIDTH, INPUT)), gates, rng.normal(size=2 * HIDDEN + INPUT + 1) * 0.1
        return cls(*(w.astype(np.float32) for w in weights))

    def weights(self) -> list[np.ndarray]:
        return [self.inward, self.gates, self.outward]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _read(gates: np.ndarray, x: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, list]:
    """Read (steps, pages, INPUT) in order; a page that has ended keeps its state."""
    steps, pages, _ = x.shape
    h, c = np.zeros((pages, HIDDEN), x.dtype), np.zeros((pages, HIDDEN), x.dtype)
    out, seen = np.empty((steps, pages, HIDDEN), x.dtype), []
    drive = x @ gates[:INPUT] + gates[-1]
    for t in range(steps):
        z = drive[t] + h @ gates[INPUT:-1]
        i, f, o = (_sigmoid(z[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
        g = np.tanh(z[:, 3 * HIDDEN:])
        new = f * c + i * g
        curve = np.tanh(new)
        seen.append((i, f, o, g, c, curve, h))
        on = there[t][:, None]
        h, c = np.where(on, o * curve, h), np.where(on, new, c)
        out[t] = h
    return out, seen


def _read_back(gates: np.ndarray, x: np.ndarray, there: np.ndarray, seen: list, error: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the gates and the input, from the error of each step's output."""
    slope, back = np.zeros_like(gates), np.zeros_like(x)
    dh, dc = np.zeros_like(error[0]), np.zeros_like(error[0])
    for t in range(len(x) - 1, -1, -1):
        i, f, o, g, c, curve, h = seen[t]
        on = there[t][:, None]
        dh = dh + error[t]
        new = np.where(on, dc + dh * o * (1 - curve * curve), 0)
        dz = np.hstack([new * g * i * (1 - i), new * c * f * (1 - f), np.where(on, dh * curve, 0) * o * (1 - o),
                        new * i * (1 - g * g)])
        slope[:INPUT] += x[t].T @ dz
        slope[INPUT:-1] += h.T @ dz
        slope[-1] += dz.sum(axis=0)
        back[t] = dz @ gates[:INPUT].T
        dh, dc = np.where(on, 0, dh) + dz @ gates[INPUT:-1].T, np.where(on, new * f, dc)
    return slope, back


def _padded(rows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple]:
    """Rows of several pages side by side, a mask of the places used, and the way back."""
    page = np.repeat(np.arange(len(lengths)), lengths)
    step = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    x = np.zeros((lengths.max(), len(lengths), rows.shape[1]), rows.dtype)
    x[step, page] = rows
    return x, np.arange(lengths.max())[:, None] < lengths, (step, page)


def _forward(net: Network, rows: np.ndarray, lengths: np.ndarray):
    x, there, places = _padded(np.tanh(rows @ net.inward), lengths)
    down, first = _read(net.gates[0], x, there)
    up, second = _read(net.gates[1], x[::-1], there[::-1])
    joint = np.concatenate([down, up[::-1], x, np.ones((*there.shape, 1), x.dtype)], axis=2)
    return _sigmoid(joint @ net.outward), joint, x, there, places, first, second


def _slopes(net: Network, rows: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    chance, joint, x, there, places, first, second = _forward(net, rows, lengths)
    error = np.zeros_like(chance)
    error[places] = (chance[places] - labels) / len(rows)
    outward = np.tensordot(error, joint, axes=([0, 1], [0, 1]))
    spread = error[:, :, None] * net.outward
    down, back = _read_back(net.gates[0], x, there, first, spread[:, :, :HIDDEN])
    up, turned = _read_back(net.gates[1], x[::-1], there[::-1], second, spread[::-1, :, HIDDEN:2 * HIDDEN])
    back = (back + turned[::-1] + spread[:, :, 2 * HIDDEN:-1])[places]
    return [rows.T @ (back * (1 - x[places] ** 2)), np.stack([down, up]), outward]


def fit(words: list[str], pages: int = 3000, epochs: int = 8, rate: float = 0.01, seed: int = 1) -> Network:
    """Train on made-up pages that are filled with ``words``."""
    rng = np.random.default_rng(seed)
    rows, labels = [], []
    for i in range(pages):
        html, kept = made_page(seed * 1_000_003 + i, words)
        found = text_blocks(html)
        if found:
            rows.append(block_vectors([found]))
            # Half of the pages are read without their words, so that odd words alone decide nothing.
            rows[-1][:, 2 * MARKS:2 * MARKS + WORDS] *= rng.random() < 0.5
            labels.append(np.array([any(a <= b.start < z for a, z in kept) for b in found], np.float32))
    net = Network.fresh(rng)
    mean, square = ([np.zeros_like(w) for w in net.weights()] for _ in range(2))
    batch, step = 32, 0
    for epoch in range(epochs):
        # Pages of like length go together, in batches of random order.
        order = np.array(sorted(range(len(rows)), key=lambda i: (len(rows[i]), rng.random())))
        starts = rng.permutation(np.arange(0, len(order), batch))
        for start in starts:
            some = order[start:start + batch]
            step += 1
            pace = rate * (1 - (epoch * len(starts) + step % len(starts)) / (epochs * len(starts) + 1)) ** 0.5
            slopes = _slopes(net, np.concatenate([rows[i] for i in some]), np.array([len(rows[i]) for i in some]),
                             np.concatenate([labels[i] for i in some]))
            for w, m, s, slope in zip(net.weights(), mean, square, slopes):
                m += 0.1 * (slope - m)
                s += 0.01 * (slope * slope - s)
                w -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return net


def chances(net: Network, pages: list[list[Block]]) -> list[np.ndarray]:
    """For each block of each page, how likely it belongs to the main text."""
    out: list[np.ndarray] = [np.zeros(0)] * len(pages)
    order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
    for part in runs([len(pages[i]) for i in order], TOGETHER):
        some = order[part]
        lengths = np.array([len(pages[i]) for i in some])
        found, *_, places, _, _ = _forward(net, block_vectors([pages[i] for i in some]), lengths)
        for i, own in zip(some, np.split(found[places], np.cumsum(lengths)[:-1])):
            out[i] = own
    return out


def main_texts(net: Network, pages: list[str]) -> list[str]:
    """The main text of each page, its blocks joined by line ends."""
    found = [text_blocks(p) for p in pages]
    return ["\n".join(b.text for b, c in zip(blocks, chance) if c >= 0.5)
            for blocks, chance in zip(found, chances(net, found))]


def train(pages: DataFrame, html: str = "html", sample: int = 200) -> Network:
    """A network fitted with the words of ``sample`` pages, chosen by a hash of their content."""
    chosen = pages.where(F.col(html).isNotNull()).select(F.left(html, F.lit(20_000)).alias("html"))
    chosen = chosen.orderBy(F.xxhash64("html"), "html").limit(sample).toPandas()["html"]
    return fit([w for page in chosen for b in text_blocks(page) for w in b.text.split()[:200]])


def with_main_text(pages: DataFrame, net: Network, html: str = "html") -> DataFrame:
    """Add ``main_text``, taken from the whole page."""
    ship_code(pages.sparkSession)
    shared = pages.sparkSession.sparkContext.broadcast(net)

    @F.pandas_udf("string")
    def extract(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in columns:
            texts = column.fillna("").tolist()
            yield pd.Series([t for part in runs([len(t) for t in texts], 4_000_000)
                             for t in main_texts(shared.value, texts[part])], dtype=object)

    return pages.withColumn("main_text", extract(F.col(html)))
