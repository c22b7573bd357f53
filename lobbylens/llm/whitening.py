"""Whiten embeddings: project them on their strongest principal components, each scaled to a variance of one.

Every entry c becomes the whole number floor(256 * c). The fit list holds each distinct vector of such numbers once. Its
scatter matrix comes from bit slices: a dimension's numbers, shifted to start at zero, are split into bit planes, each packed
across rows into 64-bit words. The bits that two planes have in common, weighted by the planes' values, add up to the exact
sum of products of two dimensions. The matrix is centred as whole numbers and only then turned into doubles for its
eigenvectors.

* Vectors that are null, empty or hold null or non-finite entries have no rows in the result. Zero vectors take part.
* Vectors of different lengths are whitened apart from each other.
* A component along which the fit list does not vary has no ``whitened`` value. A ``deviation`` too large for a long is null.
* The driver holds one matrix of dimension by dimension for each vector length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCALE = 256
COMPONENTS = 4
#: Rows packed together, which bounds the bit planes in memory.
BLOCK_ROWS = 1 << 14
#: Sums of products are added up in two parts, so that no part leaves its type's range.
_LOW_BITS = 40


def finite(vector: Column) -> Column:
    """Whether a vector has entries, all of them numbers."""
    numbers = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(numbers & (F.size(vector) > 0), F.lit(False))


def scatter(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums of products of every two columns of whole numbers, and each column's sum, as Python integers."""
    count, width = rows.shape
    least = rows.min(axis=0)
    shifted = (rows - least).astype(np.uint64)
    sizes = [max(1, int(x).bit_length()) for x in shifted.max(axis=0)]
    planes = np.zeros((sum(sizes), -(-count // 64) * 8), np.uint8)
    dimension = np.repeat(np.arange(width), sizes)
    bit = np.concatenate([np.arange(x) for x in sizes]).astype(np.uint64)
    for k, (own, place) in enumerate(zip(dimension, bit)):
        packed = np.packbits((shifted[:, own] >> place).astype(np.uint8) & 1)
        planes[k, : len(packed)] = packed
    packed = planes.view(np.uint64)
    common = np.zeros((len(bit), len(bit)), np.int64)
    for k in range(len(bit)):
        common[k, k:] = np.bitwise_count(packed[k:] & packed[k]).sum(axis=1, dtype=np.int64)
    common = common + np.triu(common, 1).T
    exact = np.int64 if 2 * max(sizes) + count.bit_length() < 62 else object
    weights = np.array([1 << int(x) for x in bit], exact)
    starts = np.flatnonzero(bit == 0)
    weighted = common.astype(exact) * weights[:, None] * weights
    products = np.add.reduceat(np.add.reduceat(weighted, starts, axis=0), starts, axis=1).astype(object)
    sums = np.add.reduceat(np.diag(common).astype(exact) * weights, starts).astype(object)
    # Undo the shift: sum (a + s)(b + t) = sum ab + t sum a + s sum b + n s t.
    least = least.astype(object)
    return products + np.outer(sums, least) + np.outer(least, sums) + count * np.outer(least, least), sums + count * least


@dataclass(frozen=True)
class Whitening:
    """What the fit list of one vector length says: its rows and sums, and the axes that whiten, strongest first."""

    count: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float


def fitted(count: int, sums: np.ndarray, products: np.ndarray, components: int = COMPONENTS) -> Whitening:
    """Eigenvectors over the roots of their eigenvalues, from exact sums; columns without variance are NaN."""
    covariance = ((count * products - np.outer(sums, sums)) / count**2).astype(np.float64)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    total = np.trace(covariance)
    varies = values > total * len(sums) * np.finfo(float).eps
    axes = vectors / np.sqrt(np.where(varies, values, np.nan))
    own = axes[:, varies]
    error = np.abs(own.T @ covariance @ own - np.eye(own.shape[1])).max(initial=0.0)
    return Whitening(count, sums, axes, np.maximum(values, 0) / total if total else np.zeros(len(values)), float(error))


def _partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's sums by vector length. Dimension -1 stands for the constant 1, whose products are the plain sums."""
    found: dict[int, np.ndarray] = {}
    for batch in batches:
        for size in np.unique(batch["size"].to_numpy()):
            column = batch["vector"].filter(pa.array(batch["size"].to_numpy() == size))
            rows = column.flatten().to_numpy().reshape(-1, size)
            for part in (rows[k : k + BLOCK_ROWS] for k in range(0, len(rows), BLOCK_ROWS)):
                products, sums = scatter(part)
                whole = np.block([[products, sums[:, None]], [sums[None, :], np.array([[len(part)]], object)]])
                found[size] = found.get(size, 0) + whole
    for size, whole in found.items():
        first, second = np.triu_indices(size + 1)
        values = whole[first, second]
        high = [int(x) >> _LOW_BITS for x in values]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(values), size, np.int64)), pa.array(first), pa.array(second),
             pa.array(high, pa.decimal128(38, 0)), pa.array([int(x) & ((1 << _LOW_BITS) - 1) for x in values], pa.decimal128(38, 0))],
            ["size", "first", "second", "high", "low"],
        )


def fit(distinct: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """The whitening of each vector length in a table of distinct whole-number vectors (``vector``, ``size``)."""
    partial = distinct.select("size", "vector").mapInArrow(_partial, "size long, first long, second long, high decimal(38,0), low decimal(38,0)")
    summed = partial.groupBy("size", "first", "second").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect()
    whole: dict[int, np.ndarray] = {}
    for row in summed:
        own = whole.setdefault(row["size"], np.zeros((row["size"] + 1,) * 2, object))
        own[row["first"], row["second"]] = own[row["second"], row["first"]] = (int(row["high"]) << _LOW_BITS) + int(row["low"])
    return {size: fitted(own[-1, -1], own[-1, :-1], own[:-1, :-1], components) for size, own in whole.items()}


def _exact_deviation(rows: np.ndarray, model: Whitening) -> list[int | None]:
    """Sum over dimensions of the squares of n * x - S."""
    most = model.count * int(np.abs(rows).max(initial=0)) + max(abs(int(x)) for x in model.sums)
    exact = np.int64 if most**2 * rows.shape[1] < 1 << 63 else object
    off = model.count * rows.astype(exact) - model.sums.astype(exact)
    return [int(x) if x < 1 << 63 else None for x in (off * off).sum(axis=1)]


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """For each vector and component: the fit list's rows ``n``, the vector's ``deviation`` from the mean, its ``whitened``
    value, the share of variance ``explained``, and the largest ``identity_error`` of the whitened covariance."""
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    own = vectors.where(finite(F.col(vector_col))).select(F.col(id_col).alias("vec_id"), whole.alias("vector"), F.size(vector_col).cast("long").alias("size"))
    models = vectors.sparkSession.sparkContext.broadcast(fit(own.select("size", "vector").distinct(), components))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes):
                model, rows = models.value[int(size)], batch.filter(pa.array(sizes == size))
                numbers = rows["vector"].flatten().to_numpy().reshape(-1, size)
                count, used = len(numbers), model.axes.shape[1]
                centred = numbers - (model.sums / model.count).astype(np.float64)
                deviation = np.repeat(np.array(_exact_deviation(numbers, model), object), used)
                values = (centred @ model.axes).ravel()
                yield pa.RecordBatch.from_arrays(
                    [rows["vec_id"].take(pa.array(np.repeat(np.arange(count), used))), pa.array(np.tile(np.arange(1, used + 1, dtype=np.int32), count)),
                     pa.array(np.full(count * used, model.count, np.int64)), pa.array(deviation, pa.int64()), pa.array(values, mask=np.isnan(values)),
                     pa.array(np.tile(model.explained, count)), pa.array(np.full(count * used, model.identity_error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    id_type = own.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return own.mapInArrow(project, schema).withColumnRenamed("vec_id", id_col)


def whitened_embeddings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings on their four strongest components."""
    return whiten(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
