"""Whitening of embeddings: directions without correlation, each with variance one.

Vectors are read on a whole-number grid, so that counts, sums and deviations are exact. Each distinct
vector counts once in the fit. Tasks reduce their centred rows to one small triangle by QR, block by
block; triangles are reduced again in the same way until one is left, whose singular values and vectors
give the directions. What one task or the driver holds depends on the number of dimensions alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchflow.llm.bidiagonal import EPS, right_singular_vectors
from merchflow.llm.store import stored

OUTPUT = (
    "vec_id {id}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
)
MERGED_AT_ONCE = 64  # triangles that one task reduces


def on_grid(embedding: Column, steps: int = 64, offset: int = 1_000_000) -> Column:
    """Each entry as the whole number of grid steps below it, plus ``offset``; null if an entry is no finite number.

    Entries stop at 2 ** 52 grid steps, where doubles no longer hold fractions.
    """
    top = F.lit(2.0**52)
    finite = F.forall(embedding, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(embedding, lambda c: F.floor(F.greatest(F.least(c.cast("double") * steps, top), -top)) + offset))


def _matrix(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    column = batch.column(batch.schema.get_field_index("x"))
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _summed(vectors: DataFrame, dims: int, values: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of ``values``, an array that each task adds up for itself."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = values(_matrix(batch, dims))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total), dtype=np.int32), "value": total})

    sums = vectors.select("x").mapInArrow(add, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([row["value"] for row in sums.orderBy("place").collect()])


def _triangle(vectors: DataFrame, dims: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The triangle R of the centred rows' QR: R'R is their scatter matrix."""

    def reduced(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, dims))
        for block in blocks:
            held = np.linalg.qr(np.vstack([held, block]), mode="r")
        if len(held):
            yield pa.RecordBatch.from_pydict({"x": pa.array([held.ravel()])})

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduced(centred(_matrix(b, dims)) for b in batches if b.num_rows)

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduced(_matrix(b, dims) for b in batches if b.num_rows)

    triangles = stored(vectors.select("x").mapInArrow(first, "x array<double>"), "triangles")
    while (left := triangles.count()) > 1:
        merged = triangles.repartition(-(-left // MERGED_AT_ONCE)).mapInArrow(again, "x array<double>")
        triangles = stored(merged, "triangles")
    triangle = np.zeros((dims, dims))
    rows = np.array(triangles.first()["x"]).reshape(-1, dims)
    triangle[: len(rows)] = rows
    return triangle


def whiten(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 16) -> DataFrame:
    """One row per usable vector and component: its place on the whitened direction, and how good the fit is.

    ``n``: distinct vectors. ``deviation``: squared distance to the mean, times n squared, exact; null where
    it exceeds a bigint. ``explained``: the component's share of all variance. ``identity_error``: the
    largest difference between the whitened vectors' covariance and the identity. Left out are vectors that
    are null or hold a null or an entry that isn't finite, vectors whose length isn't the commonest (the
    greater of equally common ones), and components without variance. So an empty table, or one whose
    vectors are all equal, gives no rows. Repeated rows and null ids come back as they are.
    """
    rows = embeddings.select(F.col(id_col).alias("vec_id"), on_grid(F.col(vector_col)).alias("x")).where("x is not null")
    lengths = rows.groupBy(F.size("x").alias("dims")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("dims"))
    common = lengths.first()
    schema = OUTPUT.format(id=rows.schema["vec_id"].dataType.simpleString())
    if common is None or common["dims"] == 0:
        return embeddings.sparkSession.createDataFrame([], schema)
    dims = common["dims"]
    rows = rows.where(F.size("x") == dims)
    fit = stored(rows.select("x").distinct(), "distinct-vectors")
    n = fit.count()
    sums = _summed(fit, dims, lambda x: x.sum(axis=0), "bigint")

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n  # subtracted before rounding

    triangle = _triangle(fit, dims, centred)
    if not triangle.any():
        return embeddings.sparkSession.createDataFrame([], schema)
    values, directions = right_singular_vectors(triangle, min(components, dims))
    variances = values / n
    used = [j for j in range(min(components, dims)) if variances[j] > EPS * dims * variances[0]]
    turned = directions[:, used] / np.sqrt(variances[used])
    explained = variances[used] / variances.sum()

    def products(x: np.ndarray) -> np.ndarray:
        white = centred(x) @ turned
        return (white.T @ white).ravel()

    covariance = _summed(fit, dims, products, "double").reshape(len(used), -1) / n
    error = float(np.abs(covariance - np.eye(len(used))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, dims)
            off = n * x - sums
            fits = n * np.abs(x - sums / n).max(axis=1, initial=0) < (2**62 / dims) ** 0.5
            deviation = pa.array((off**2).sum(axis=1), mask=~fits)
            each = np.repeat(np.arange(len(x)), len(used))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(each)),
                    pa.array(np.tile(np.array(used, dtype=np.int32) + 1, len(x))),
                    pa.array(np.full(len(each), n)),
                    deviation.take(pa.array(each)),
                    pa.array((centred(x) @ turned).ravel()),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(each), error)),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(project, schema)
