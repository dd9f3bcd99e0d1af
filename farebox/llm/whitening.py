"""Whitening of embeddings: their leading principal components, each scaled to variance 1.

Entries are read as whole 256ths, so counts, sums and products are exact and no order of adding them up
changes the result. Each distinct vector counts once, so copies don't pull the components towards them.
Tasks send one sum for each pair of dimensions; the driver splits the covariance of that size into
components (see :mod:`farebox.llm.spectral`) and every task projects its own rows.

Vectors that are null, or hold null, NaN or infinite entries, are left out, as are those whose length isn't
the most frequent one. Repeated ids are whitened row by row. Where a direction has no variance (one distinct
vector, say), ``whitened`` is null. A table without vectors gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.spectral import EPS, leading

STEPS = 256  # parts of 1 that entries are rounded down to
COMPONENTS = 4


@dataclass(frozen=True)
class Whitening:
    """n and sums of the distinct vectors, and the components: eigenvalues, unit vectors (columns), shares of variance."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    identity_error: float | None

    @property
    def scaled(self) -> np.ndarray:
        """Unit vectors over the root of their variance; NaN without variance."""
        return self.vectors / np.sqrt(np.where(self.explained > len(self.sums) * EPS, self.values, np.nan))


def whole_steps(vectors: DataFrame, id_column: str, column: str) -> DataFrame:
    """The id and ``x``, the entries as whole steps, of all rows whose vector is complete."""
    finite = F.forall(column, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    steps = F.transform(column, lambda c: F.floor(c.cast("double") * STEPS))
    rows = vectors.where(F.col(column).isNotNull() & finite).select(F.col(id_column), steps.alias("x"))
    length = rows.agg(F.mode(F.size("x"), True)).first()[0]
    return rows.where(F.size("x") == F.lit(length))


def matrix(lists: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact sums, over a task's vectors, of all products of two entries, 1 being the entry before the first."""
    total = 0
    for batch in batches:
        if not len(batch):
            continue
        x = np.c_[np.ones(len(batch), np.int64), matrix(batch.column(0))]
        largest = int(np.abs(x).max())
        if largest**2 < 1 << 52:  # doubles hold such sums exactly, if few enough rows are added
            rows = max(1, (1 << 53) // largest**2)
            parts = [x[i : i + rows].astype(float) for i in range(0, len(x), rows)]
            total = total + sum((p.T @ p).astype(np.int64).astype(object) for p in parts)
        else:
            total = total + x.astype(object).T @ x.astype(object)
    if isinstance(total, np.ndarray):
        sums = pa.array(map(Decimal, total[np.triu_indices(len(total))]), pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums), dtype=np.int32)), sums], ["cell", "total"])


def fit(steps: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The components of the distinct vectors ``x``; None if there are none."""
    partial = steps.select("x").distinct().mapInArrow(products, "cell int, total decimal(38,0)")
    cells = partial.groupBy("cell").agg(F.sum("total").alias("total")).collect()  # one for each pair of dimensions
    if not cells:
        return None
    size = int((2 * len(cells)) ** 0.5)
    sums = np.zeros((size, size), object)
    rows, columns = np.triu_indices(size)
    for cell in cells:
        i, j = rows[cell["cell"]], columns[cell["cell"]]
        sums[i, j] = sums[j, i] = int(cell["total"])
    n, first = sums[0, 0], sums[0, 1:]
    covariance = ((n * sums[1:, 1:] - np.outer(first, first)) / n**2).astype(float)
    values, vectors = leading(covariance, min(components, size - 1))
    total = np.trace(covariance)
    model = Whitening(n, list(first), values, vectors, values / total if total else 0 * values, None)
    varied = model.scaled[:, ~np.isnan(model.scaled).any(axis=0)]
    error = np.abs(varied.T @ covariance @ varied - np.eye(varied.shape[1])).max() if varied.size else None
    return Whitening(n, list(first), values, vectors, model.explained, error)


def apply(steps: DataFrame, model: Whitening) -> DataFrame:
    """The id, ``deviation`` (squared distance from the mean, times n squared) and the list ``whitened``.

    ``deviation`` is exact, and null if it is too large for a long.
    """
    sums, n, scaled = np.array(model.sums, object), model.n, model.scaled

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1)) if len(batch) else np.zeros((0, len(sums)), np.int64)
            furthest = n * int(np.abs(x).max(initial=0)) + int(max(abs(sums), default=0))
            exact = np.int64 if len(sums) * furthest**2 < 1 << 63 else object
            centred = n * x.astype(exact) - sums.astype(exact)
            far = [int(d) if d < 1 << 63 else None for d in (centred**2).sum(axis=1)]
            places = (centred / n).astype(float) @ scaled
            flat = pa.array(places.ravel(), from_pandas=True)  # NaN becomes null
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * scaled.shape[1], flat)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(far, pa.int64()), lists], ["id", "deviation", "whitened"])

    name, kind = steps.schema[0].name, steps.schema[0].dataType.simpleString()
    found = steps.mapInArrow(whitened, f"id {kind}, deviation long, whitened array<double>")
    return found.withColumnRenamed("id", name)


def run_whiten(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row for each vector and component, with the components' figures."""
    steps = whole_steps(spark.read.parquet(f"{source_dir}/embeddings.parquet"), "vec_id", "embedding")
    model = fit(steps)
    if model is None:
        return steps.selectExpr(
            "vec_id", "0 AS component", "0L AS n", "0L AS deviation", "0D AS whitened", "0D AS explained", "0D AS identity_error"
        ).limit(0)
    explained = F.array(*[F.lit(float(share)) for share in model.explained])
    rows = apply(steps, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(model.identity_error).cast("double").alias("identity_error"),
    )
