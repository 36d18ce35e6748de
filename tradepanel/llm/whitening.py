"""Whitening of embeddings: uncorrelated components of equal variance.

Vectors are integers (floats rounded to a grid), so the sums over all rows are exact: the
covariance doesn't depend on how Spark deals out the rows, and large offsets cost no digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradepanel.llm.spectral import EPSILON, eigenvectors

EXACT = pa.decimal128(38, 0)


def on_grid(vector: Column, steps: int, shift: int = 0) -> Column:
    """A float vector in whole steps of 1/steps, plus shift; null if an entry is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(steps * x.cast("double")).cast("long") + shift))


@dataclass(frozen=True)
class Whitening:
    """What whitening needs of the vectors it was fitted to; its size depends on their length only."""

    count: int
    sums: list[int]  # of each dimension
    components: np.ndarray  # a unit eigenvector in each column, by falling eigenvalue
    variances: np.ndarray  # their eigenvalues
    explained: np.ndarray  # share of all variance
    identity_error: float  # largest entry of the whitened vectors' covariance minus the identity


def lines(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def exact_products(rows: np.ndarray) -> np.ndarray:
    """Sums over the rows of the products of each two columns, as Python integers."""
    most = max(1, int(np.abs(rows).max(initial=0))) ** 2
    step, total = 2**53 // most, np.zeros((rows.shape[1],) * 2, object)
    if not step:
        return rows.T.astype(object) @ rows.astype(object)
    for start in range(0, len(rows), step):
        part = rows[start : start + step].astype(float)  # every sum stays below 2**53, so it is exact
        total += (part.T @ part).astype(np.int64).astype(object)
    return total


def fit_whitening(vectors: DataFrame, components: int = 32, vector_column: str = "vector") -> Whitening:
    """Fit to all integer vectors, by their covariance with divisor count.

    Null and empty vectors take no part, nor do those that aren't of the most common length. Components without
    variance are left out, so there may be fewer than asked for; without rows there are none.
    """
    rows = vectors.select(F.col(f"`{vector_column}`").alias("vector")).where(F.size("vector") > 0)
    totals = rows.select(F.size("vector").alias("length"), F.posexplode("vector")).groupBy("length", "pos")
    totals = totals.agg(F.count("col").alias("count"), F.sum(F.col("col").cast("decimal(20,0)")).alias("sum"))
    common = totals.groupBy("pos").agg(F.max(F.struct("count", "length", "sum")).alias("of")).orderBy("pos").select("of.*").collect()
    if not common:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    size, count = common[0]["length"], common[0]["count"]
    sums = [int(row["sum"]) for row in common[:size]]
    centre = [total // count for total in sums]
    upper = np.triu_indices(size)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size), object)
        for batch in batches:
            total += exact_products(lines(batch["vector"], size) - np.array(centre, np.int64))
        yield pa.RecordBatch.from_pydict({"a": upper[0].astype(np.int32), "b": upper[1].astype(np.int32), "total": pa.array(map(Decimal, total[upper]), EXACT)})

    whole = rows.where(F.size("vector") == size)
    sent = whole.mapInArrow(products, "a int, b int, total decimal(38,0)").groupBy("a", "b").agg(F.sum("total").alias("total")).collect()
    covariance, rest = np.zeros((size, size)), [total - count * middle for total, middle in zip(sums, centre)]
    for a, b, total in sent:
        # centred on whole numbers above; the rest of the mean goes here, still exactly
        covariance[a, b] = covariance[b, a] = (count * int(total) - rest[a] * rest[b]) / count**2
    values, found = eigenvectors(covariance)
    kept = np.flatnonzero(values > size * EPSILON * values.max(initial=0))[:components]
    values, found = values[kept], found[:, kept]
    scaled = found / np.sqrt(values)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(kept))).max(initial=0)
    return Whitening(count, sums, found, values, values / np.trace(covariance) if len(kept) else values, float(error))


def whiten(vectors: DataFrame, fitted: Whitening, id_column: str = "vec_id", vector_column: str = "vector") -> DataFrame:
    """The id of each vector, whitened (a double for each component) and deviation.

    deviation is the sum over the dimensions of (count * entry - sum)**2, exactly. The rows
    that fit_whitening leaves out, by null or length, have no row here either.
    """
    size, count = len(fitted.sums), fitted.count
    turn, sums = fitted.components / np.sqrt(fitted.variances), fitted.sums
    reach = max(map(abs, sums), default=0)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = lines(batch["vector"], size)
            kind = np.int64 if count * max(1, int(np.abs(rows).max(initial=0))) + reach < 2**62 else object
            off = count * rows.astype(kind) - np.array(sums, kind)
            if size * int(np.abs(off).max(initial=0)) ** 2 >= 2**63:
                off = off.astype(object)
            out = (off / count).astype(float) @ turn
            ends = np.arange(len(rows) + 1, dtype=np.int32) * out.shape[1]
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"],
                "whitened": pa.ListArray.from_arrays(ends, out.ravel()),
                "deviation": pa.array(map(Decimal, (off * off).sum(1).tolist()), EXACT),
            })

    kind = vectors.schema[id_column].dataType.simpleString()
    rows = vectors.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{vector_column}`").alias("vector")).where((F.size("vector") == size) & F.lit(size > 0))
    return rows.mapInArrow(work, f"id {kind}, whitened array<double>, deviation decimal(38,0)").withColumnRenamed("id", id_column)
