"""Whitening of embeddings: uncorrelated components of equal variance.

Entries are held as whole numbers (fixed point), so sums over all vectors are
exact and the same whatever task adds them.  One pass sums the vectors, a
second multiplies them after the rounded mean is taken off; both add up in a
tree of tasks, and only one matrix as wide as the vectors reaches the driver.
Its leading eigenvectors are sent to all tasks, which project every vector.

Defined results: a vector that is null or holds a null, non-finite or very large
entry (2^32 or more) is left out.  Vectors whose length is not the most frequent
one are left out too; of equally frequent lengths the greatest counts.  Components
along which the vectors do not differ have no scale and are left out, so equal
vectors have none.  Existing columns ``deviation`` and ``whitened`` are replaced.
"""

from __future__ import annotations

import operator
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.llm.eigen import leading
from vigil.session import ship_code

# Variance below this part of the largest is rounding error, not a component.
LEAST_VARIANCE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """What turns a vector into its components; of fixed size however many vectors it was fitted to."""

    n: int
    sums: tuple[int, ...]  # of each dimension, exact
    components: np.ndarray  # unit rows, by falling variance
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def project(self, x: np.ndarray) -> np.ndarray:
        base = [s // self.n for s in self.sums]
        rest = np.array([s % self.n / self.n for s in self.sums])
        return ((x - np.array(base, np.int64)) - rest) @ self.components.T / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> pa.Array:
        """For each vector the exact sum of ``(n x - sum)^2`` over its dimensions."""
        kind = pa.decimal128(38, 0)
        away = self.n * x.astype(float) - np.array(self.sums, float)
        if (away * away).sum(axis=1).max(initial=0) < 2.0 ** 61 and self.n * np.abs(x).max(initial=0) < 2.0 ** 62:
            exact = self.n * x - np.array(self.sums, np.int64)
            return pa.array((exact * exact).sum(axis=1)).cast(kind)
        exact = self.n * x.astype(object) - np.array(self.sums, object)
        return pa.array([Decimal(int(v)) for v in (exact * exact).sum(axis=1)], kind)


# The model of a table without vectors; it fits none.
NOTHING = Whitening(0, (), np.zeros((0, 0)), np.zeros(0), 0.0)


def fixed_point(df: DataFrame, vector: str, scale: int = 1024, shift: int = 0) -> DataFrame:
    """Turn each entry ``c`` into the whole number ``floor(scale c) + shift``; drop rows that have none."""
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + F.lit(shift).cast("long"))
    usable = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < 2.0 ** 32))
    return df.where(F.col(vector).isNotNull() & usable).withColumn(vector, whole)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _added(df: DataFrame, width: int, moment: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``moment(vectors)``, an array of fixed size, over all batches, added in a tree of tasks."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            part = moment(_matrix(batch.column(0), width))
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"part": [pickle.dumps(total)]})

    parts = df.mapInArrow(partial, "part binary").rdd.map(lambda row: pickle.loads(row[0]))
    return parts.treeAggregate(0, operator.add, operator.add)


def fit(df: DataFrame, vector: str, components: int = 8) -> Whitening:
    """Find the leading components of whole-number vectors."""
    ship_code(df.sparkSession)
    lengths = df.groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if lengths is None or lengths["width"] < 1:
        return NOTHING
    width, n = lengths["width"], lengths["count"]
    chosen = df.where(F.size(vector) == width).select(vector)
    sums = tuple(map(int, _added(chosen, width, lambda x: x.sum(axis=0).astype(object))))  # whole numbers of any size
    middle = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        away = (x - middle).astype(float)
        return (away.T @ away).ravel()

    rest = np.array([(s - n * int(m)) / n for s, m in zip(sums, middle)])
    covariance = _added(chosen, width, products).reshape(width, width) / n - np.outer(rest, rest)
    values, vectors = leading(covariance, components)
    real = values > LEAST_VARIANCE * max(values.max(), 0.0)
    model = Whitening(n, sums, vectors[real], values[real], float(np.trace(covariance)))

    def spread(x: np.ndarray) -> np.ndarray:
        w = np.column_stack([np.ones(len(x)), model.project(x)])
        return (w.T @ w).ravel()

    if not real.any():
        return model
    moments = _added(chosen, width, spread).reshape(real.sum() + 1, -1) / n
    measured = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return replace(model, identity_error=float(np.abs(measured - np.eye(real.sum())).max()))


def whiten(df: DataFrame, model: Whitening, vector: str) -> DataFrame:
    """Add ``deviation``, the exact scaled distance from the mean, and ``whitened``, one number a component."""
    ship_code(df.sparkSession)
    width, shared = len(model.sums), df.sparkSession.sparkContext.broadcast(model)
    rows = df.where((F.size(vector) == width) & F.lit(model.n > 0)).drop("deviation", "whitened")
    at = rows.columns.index(vector)
    schema = T.StructType([*rows.schema.fields, T.StructField("deviation", T.DecimalType(38, 0)),
                           T.StructField("whitened", T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(at), width)
            found = shared.value.project(x)
            ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * found.shape[1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, shared.value.deviations(x), pa.ListArray.from_arrays(ends, pa.array(found.ravel()))],
                names=schema.names)

    return rows.mapInArrow(run, schema)
