"""Whitening of embedding vectors with exactly summed covariances.

Vectors are scaled to whole numbers. Covariances come from variances alone, by polarisation:

    2 cov(a, b) = var(a + b) - var(a) - var(b)

So every task sums plain squares, one for each dimension and one for each pair of dimensions. Values are centred on the
whole number nearest to the mean before they are squared. Sums are exact, whatever the order of rows and tasks, and what
centring on a whole number leaves over is taken off exactly at the end. Only the sums, one for each pair of dimensions,
reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.sources.storage import work_dir

#: Whole steps per unit of an entry.
STEPS = 256
#: Scaled entries are held within this, so that the sums of all squares fit 38 digits.
LARGEST = 1 << 44
#: Rows whose squares are summed at once.
ROWS = 4096


@dataclass
class Whitening:
    """What a set of distinct scaled vectors has in common: their number, sums, and the directions of most variance."""

    count: int
    sums: list[int]
    #: Covariance matrix of the scaled vectors, divisor `count`.
    covariance: np.ndarray
    #: Variance along each kept direction, largest first, and the directions as unit columns.
    variances: np.ndarray
    directions: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Each direction's share of the whole variance; 0 where there is none."""
        total = np.trace(self.covariance)
        return self.variances / total if total > 0 else np.zeros(len(self.variances))

    def project(self, scaled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whitened coordinates of scaled vectors (rows), NaN along directions without variance, and deviations.

        The deviation is the sum of (count * x - sums) ** 2 over the dimensions.
        """
        reach = self.count * int(np.abs(scaled).max(initial=0)) + max(map(abs, self.sums), default=0)
        exact = np.int64 if reach < 1 << 62 else object
        centred = scaled.astype(exact) * self.count - np.array(self.sums, exact)
        # Squares may outgrow 64 bits where the values themselves do not.
        short = (centred.astype(float) ** 2).sum(axis=1).max(initial=0) < 1 << 62
        squared = centred if short else centred.astype(object)
        deviations = (squared * squared).sum(axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            scale = np.where(self.variances > 0, 1 / np.sqrt(self.variances), np.nan)
        return (centred / self.count).astype(float) @ self.directions * scale, deviations


def usable(vector: Column) -> Column:
    """True for vectors that are not null and hold finite numbers only."""
    return vector.isNotNull() & F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))


def scaled(vector: Column) -> Column:
    """Entries as whole steps, rounded down."""
    return F.transform(vector, lambda c: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(c.cast("double") * STEPS))))


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """Vectors as rows of equal length; missing last entries are 0."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == dimensions).all():
        return flat.reshape(len(lengths), dimensions)
    matrix = np.zeros((len(lengths), dimensions), np.int64)
    matrix[np.arange(dimensions) < lengths[:, None]] = flat
    return matrix


def _total(vectors: DataFrame, dimensions: int, terms: int, add: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """Exact sums over all vectors of the `terms` whole numbers that `add` gives for a block of them."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, object)
        for batch in batches:
            matrix = _matrix(batch.column(0), dimensions)
            for first in range(0, len(matrix), ROWS):
                total += add(matrix[first : first + ROWS]).astype(object)
        yield pa.RecordBatch.from_arrays([pa.array(range(terms), pa.int32()),
                                          pa.array([Decimal(int(t)) for t in total], pa.decimal128(38))], names=["term", "total"])

    result = [0] * terms
    for row in vectors.mapInArrow(partial, "term int, total decimal(38,0)").groupBy("term").agg(
            F.sum("total").alias("total")).collect():
        result[row.term] = int(row.total)
    return result


def _squares(matrix: np.ndarray) -> np.ndarray:
    """Sums of squares of every column and, after each, of its sums with all later columns."""
    reach = 2 * int(np.abs(matrix).max(initial=0))
    columns = np.ascontiguousarray(matrix.T if reach * reach * len(matrix) < 1 << 63 else matrix.T.astype(object))
    found = []
    for i, column in enumerate(columns):
        both = columns[i:] + column
        both[0] = column
        found.append((both * both).sum(axis=1) if both.dtype == object else np.einsum("ij,ij->i", both, both))
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def fit(distinct: DataFrame, components: int) -> Whitening:
    """Covariances and the `components` directions of most variance of a stored table of distinct scaled vectors.

    `distinct` has one column, an array of long. Shorter vectors count as ending in zeros. Each direction's largest
    entry is positive. With no vectors there are no directions.
    """
    name = distinct.columns[0]
    count, dimensions = distinct.agg(F.count(F.lit(1)), F.max(F.size(name))).first()
    dimensions = dimensions or 0
    if not dimensions:
        return Whitening(count, [], np.zeros((0, 0)), np.zeros(0), np.zeros((0, 0)))
    sums = _total(distinct, dimensions, dimensions, lambda matrix: matrix.sum(axis=0))
    centre = [(2 * s + count) // (2 * count) for s in sums]
    left = [s - count * c for s, c in zip(sums, centre, strict=True)]
    squares = iter(_total(distinct, dimensions, dimensions * (dimensions + 1) // 2,
                          lambda matrix: _squares(matrix - np.array(centre, np.int64))))
    # Variances times count ** 2, as whole numbers: of each dimension, and of each sum of two.
    variance = {(i, j): count * next(squares) - (left[i] + (left[j] if j > i else 0)) ** 2
                for i in range(dimensions) for j in range(i, dimensions)}
    covariance = np.empty((dimensions, dimensions))
    for (i, j), both in variance.items():
        doubled = both - variance[i, i] - variance[j, j] if j > i else 2 * both
        covariance[i, j] = covariance[j, i] = doubled / (2 * count * count)
    values, vectors = np.linalg.eigh(covariance)
    kept = np.argsort(-values, kind="stable")[:components]
    values, vectors = values[kept], vectors[:, kept]
    # What is left of the largest variance's rounding errors is no variance.
    values = np.where(values > dimensions * np.finfo(float).eps * max(values.max(), 0), values, 0.0)
    vectors = vectors * np.where(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(kept))] < 0, -1.0, 1.0)
    return Whitening(count, sums, covariance, values, vectors)


def project(vectors: DataFrame, column: str, whitening: Whitening) -> DataFrame:
    """Replace the scaled vectors in `column` by a struct: `deviation` and the array `whitened`.

    A deviation beyond a long is null, and so is the value along a direction without variance.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(whitening)
    place, others = vectors.columns.index(column), [f for f in vectors.schema.fields if f.name != column]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white, deviations = shared.value.project(_matrix(batch.column(place), len(shared.value.sums)))
            ends = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
            found = pa.StructArray.from_arrays(
                [pa.array([d if d < 1 << 63 else None for d in deviations.tolist()], pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(white.ravel(), from_pandas=True))], names=["deviation", "whitened"])
            yield pa.RecordBatch.from_arrays([*(c for k, c in enumerate(batch.columns) if k != place), found],
                                             names=[*(f.name for f in others), column])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others)
    return vectors.mapInArrow(apply, f"{schema}`{column}` struct<deviation:long,whitened:array<double>>")


def identity_error(distinct: DataFrame, whitening: Whitening) -> float | None:
    """How far the covariance of the whitened vectors is from the identity: the largest difference of an entry.

    Directions without variance are left out; null if none is left.
    """
    kept = np.flatnonzero(whitening.variances > 0).tolist()
    if not kept:
        return None
    name = distinct.columns[0]
    white = project(distinct, name, whitening).select(F.col(f"{name}.whitened").alias("w"))
    entries = [F.abs(F.covar_pop(F.col("w")[i], F.col("w")[j]) - float(i == j)) for i in kept for j in kept if i <= j]
    return max(white.agg(*entries).first())


def whiten(vectors: DataFrame, column: str = "embedding", components: int = 4) -> tuple[DataFrame, Whitening, float | None]:
    """Whiten an array column: the rows, what was fitted, and the largest error of the whitened covariance.

    Rows with a null vector or with null or non-finite entries are dropped; all others stay, repeated ones too, with
    their other columns, and get a column `white` with `deviation` and `whitened`, one value per component. Copies of a
    scaled vector count once in the fit, so a vector that fills much of the table does not pull the directions. Shorter
    vectors count as ending in zeros, and entries beyond 2 ** 36 as that. A column `white` is replaced. An empty table stays empty.
    """
    vectors = vectors.drop("white") if column != "white" else vectors
    steps = vectors.filter(usable(F.col(column))).withColumn(column, scaled(F.col(column)))
    location = work_dir(vectors.sparkSession, "vectors")
    steps.select(column).distinct().write.parquet(location)
    distinct = vectors.sparkSession.read.parquet(location)
    fitted = fit(distinct, components)
    return (project(steps, column, fitted).withColumnRenamed(column, "white"), fitted, identity_error(distinct, fitted))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Four whitened components of every stored embedding, one row each, with measures of the fit."""
    rows, fitted, error = whiten(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding"))
    shares = F.array(*[F.lit(float(share)) for share in fitted.explained]).cast("array<double>")
    return (rows.select("vec_id", "white.deviation", F.posexplode("white.whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.count).cast("long").alias("n"), "deviation",
                    "whitened", F.get(shares, F.col("place")).alias("explained"),
                    F.lit(error).cast("double").alias("identity_error")))
