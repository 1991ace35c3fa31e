"""Whitening of embeddings: projections on the directions of most variance,
each scaled to variance one.

The directions are the right singular vectors of the centred rows. Blocks of
rows are reduced by QR factorisations, first within each partition, then over
a tree of partitions, to one small triangular matrix; only that is solved in
one place. Rows are centred with exact integer sums before anything is
multiplied, so a mean far from zero costs no precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.singular import NOISE, leading_directions
from tillcast.session import python_workers

#: Directions returned.
COMPONENTS = 8

#: Components become whole numbers: floor(SCALE * c) + OFFSET. Components
#: beyond LARGEST count as that.
SCALE, OFFSET, LARGEST = 1024, 100_000, 2.0 ** 30

#: Rows factorised at once for each column, and partial results joined by one task.
BLOCK_ROWS, FAN = 16, 32

WHITENED = ("component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")


def whole_numbers(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of whole numbers."""
    values = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    return np.floor(np.clip(values, -LARGEST, LARGEST) * SCALE).astype(np.int64) + OFFSET


def _reduce(vectors: DataFrame, start: Callable[[pa.Array], np.ndarray],
            join: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Join what ``start`` makes of every batch of vectors into one array, in
    each partition first and then ``FAN`` partitions at a time."""
    def fold(parts: Iterator[np.ndarray], node: int) -> Iterator[pa.RecordBatch]:
        whole = None
        for part in parts:
            whole = part if whole is None else join(whole, part)
        if whole is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([whole.tobytes()], pa.binary()),
                                              pa.array([whole.dtype.str]), pa.array([whole.shape[-1]])],
                                             names=["node", "state", "kind", "width"])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return fold((start(b.column(0)) for b in batches if b.num_rows), TaskContext.get().partitionId())

    def later(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return fold((read(*row) for b in batches for row in zip(*(b.column(i).to_pylist() for i in (1, 2, 3)))),
                    key[0].as_py())

    def read(state: bytes, kind: str, width: int) -> np.ndarray:
        return np.frombuffer(state, kind).reshape(-1, width)

    schema = "node bigint, state binary, kind string, width bigint"
    states = vectors.mapInArrow(first, schema).checkpoint()
    while states.count() > 1:
        states = (states.withColumn("node", F.floor(F.col("node") / FAN)).groupBy("node")
                  .applyInArrow(later, schema).checkpoint())
    return read(*states.first()[1:])


def _sums(column: pa.Array) -> np.ndarray:
    rows = whole_numbers(column)
    return np.append(rows.sum(axis=0), len(rows))[None]


class Centre:
    """Number of rows and exact sums of their columns."""

    def __init__(self, sums: np.ndarray):
        self.n = int(sums[0, -1])
        self.whole, self.rest = np.divmod(sums[0, :-1], self.n)

    def centred(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Rows without the mean, and as exact distances from the whole part of it."""
        away = whole_numbers(column) - self.whole
        return away - self.rest / self.n, away

    def deviations(self, away: np.ndarray) -> list[int | None]:
        """Sums of (n * x - sum) ** 2; null beyond what a long holds."""
        size = ((away * float(self.n) - self.rest) ** 2).sum(axis=1)
        exact = ((away * self.n - self.rest) ** 2).sum(axis=1)
        return [d if s < 2.0 ** 63 * (1 - 1e-9) else None for d, s in zip(exact.tolist(), size.tolist())]


def _triangle(rows: np.ndarray) -> np.ndarray:
    """The triangular factor of rows, taken in blocks."""
    width, whole = rows.shape[1], np.zeros((0, rows.shape[1]))
    for at in range(0, len(rows), BLOCK_ROWS * width):
        whole = np.linalg.qr(np.concatenate([whole, rows[at:at + BLOCK_ROWS * width]]), mode="r")
    return whole


def _moments(rows: np.ndarray) -> np.ndarray:
    """Number of rows, mean and centred products, one below the other."""
    mean = rows.mean(axis=0)
    return np.vstack([np.full(rows.shape[1], len(rows)), mean, (rows - mean).T @ (rows - mean)])


def _join_moments(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    n, apart = a[0, 0] + b[0, 0], b[1] - a[1]
    return np.vstack([a[:1] + b[:1], a[1:2] + apart * b[0, 0] / n,
                      a[2:] + b[2:] + np.outer(apart, apart) * a[0, 0] * b[0, 0] / n])


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", most: int = COMPONENTS) -> DataFrame:
    """Each vector's place along the ``most`` directions of most variance, one
    row for each vector and direction.

    ``component`` numbers directions from 1 by falling variance; ``whitened``
    is the place, scaled to variance one over all rows; ``explained`` the
    direction's share of all variance; ``identity_error`` how far the places'
    covariance is from the identity at most. ``n`` is the number of vectors
    and ``deviation`` the sum of (n * x - sum of x) ** 2 over the components
    as whole numbers x, null if no long holds it.

    Vectors that are null or hold null or non-finite components are left out.
    Vectors of each length are a set of their own. A direction without
    variance, as when all vectors are equal, has null places and explains 0.
    Repeated rows and ids count each by itself. Without usable vectors the
    result is empty.
    """
    spark = vectors.sparkSession
    python_workers(spark)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.where(finite).select(F.col(key), F.col(vector).alias("_vector"))
    result = spark.createDataFrame([], f"{key} {vectors.schema[key].dataType.simpleString()}, {WHITENED}")
    for (width,) in usable.select(F.size("_vector")).distinct().sort(F.size("_vector")).collect():
        if width:
            result = result.unionByName(_whiten(usable.where(F.size("_vector") == width), key, most))
    return result


def _whiten(vectors: DataFrame, key: str, most: int) -> DataFrame:
    only = vectors.select("_vector")
    centre = Centre(_reduce(only, _sums, np.add))
    triangle = _reduce(only, lambda column: _triangle(centre.centred(column)[0]),
                       lambda a, b: _triangle(np.concatenate([a, b])))
    width = triangle.shape[1]
    values, directions = leading_directions(np.pad(triangle, ((0, width - len(triangle)), (0, 0))), most)
    varied = values > NOISE * max(values[0], 1)
    scaled = directions[:, varied] / np.sqrt(values[varied] / centre.n)
    error = None
    if varied.any():
        moments = _reduce(only, lambda column: _moments(centre.centred(column)[0] @ scaled), _join_moments)
        error = float(np.abs(moments[2:] / centre.n - np.eye(varied.sum())).max())
    explained = values * varied / max((triangle ** 2).sum(), 1e-300)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred, away = centre.centred(batch.column(1))
            rows, each = batch.num_rows, len(values)
            places = np.full((rows, each), np.nan)
            places[:, varied] = centred @ scaled
            row = pa.array(np.repeat(np.arange(rows), each))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(row), pa.array(np.tile(np.arange(1, each + 1, dtype=np.int32), rows)),
                 pa.array(np.full(rows * each, centre.n)), pa.array(centre.deviations(away), pa.int64()).take(row),
                 pa.array(places.ravel(), from_pandas=True), pa.array(np.tile(explained, rows)),
                 pa.array([error] * rows * each, pa.float64())],
                names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, f"{key} {vectors.schema[key].dataType.simpleString()}, {WHITENED}")
