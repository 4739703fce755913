"""Whiten embeddings: rotate them to uncorrelated components of variance 1.

Method: Golub-Kahan-Lanczos bidiagonalisation of the centred vectors X.  Each
step multiplies X by a short vector and the result by the transpose of X, in
one pass over the table.  A left vector is as long as the table; since it is
X times a short vector, only the short one is kept and tasks compute the
rest anew.  Both sides are orthogonalised against all earlier vectors.  The
singular values of the small bidiagonal matrix give the deviations, its right
singular vectors the components.

There are as many steps as dimensions, so that directions of equal variance are
all found.  A step sends one number for each dimension to the driver, however
long the table is.

Each number c of a vector counts as the whole number ``floor(64 * c)``, shifted
by ``SHIFT``.  Sums are exact, and vectors are centred before they are
multiplied.  Repeated vectors count once in the fit; every row is whitened.

Defined results: vectors that are null, empty or hold null or non-finite
numbers are dropped, as are those not of the most common length (of the
longest, if several are).  Components without variance are left out, so equal
vectors alone give no rows.  A ``deviation`` beyond 64 bits is null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadpanel.session import save_stage

SCALE = 64
SHIFT = 1_000_000
#: Larger numbers count as this.
MOST = 2.0**32
COMPONENTS = 16
#: A squared singular value below this share of the largest is rounding error.
NOTHING = 1e-20
LONGS = np.iinfo(np.int64).max


@dataclass
class Centre:
    """The number of fitted vectors and the whole and remaining part of each dimension's mean."""

    rows: int
    whole: np.ndarray
    rest: np.ndarray

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.whole) - self.rest / self.rows

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Exact sums over the dimensions of ``(rows * x - sum)**2``."""
        near = vectors - self.whole
        most = (int(np.abs(near).max(initial=0)) + 1) * self.rows
        if most * most * vectors.shape[1] > LONGS:
            near = near.astype(object)
        found = ((near * self.rows - self.rest) ** 2).sum(1).tolist()
        return [x if x <= LONGS else None for x in found]


@dataclass
class Whitening:
    """Unit components as columns, with the standard deviation of each and its share of the total variance."""

    centre: Centre
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return self.centre(vectors) @ self.components / self.deviations


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a batch, all of one length, as rows."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def add_up(vectors: DataFrame, kind: str, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sums over the table of the numbers that ``measure`` makes from some rows."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                own = measure(matrix(batch["vector"]))
                total = own if total is None else total + own
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "value"])

    found = vectors.select("vector").mapInArrow(sums, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).toArrow().sort_by("at")
    return found["value"].to_numpy()


def right_vectors(product: Callable[[np.ndarray], np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Right singular vectors of X, as columns, and its singular values; ``product(q)`` is the transpose of X times Xq.

    The left vector of a step is X times a column of ``short``, and ``back``
    holds the transpose of X times each left vector.
    """
    random = np.random.default_rng(0)
    right, short, back = (np.zeros((size, size)) for _ in range(3))
    diagonal, beside = np.zeros(size), np.zeros(size)
    start, scale = random.normal(size=size), 0.0
    for step in range(size):
        for _ in range(2):
            start -= right[:, :step] @ (right[:, :step].T @ start)
        right[:, step] = start / np.linalg.norm(start)
        last = step - 1
        query = right[:, step] - (beside[last] * short[:, last] if step else 0)
        image = product(query)
        for _ in range(2):
            overlap = short[:, :step].T @ image
            query, image = query - short[:, :step] @ overlap, image - back[:, :step] @ overlap
        square = float(query @ image)
        scale = max(scale, square)
        if square > NOTHING * scale:
            diagonal[step] = np.sqrt(square)
            short[:, step], back[:, step] = query / diagonal[step], image / diagonal[step]
        start = back[:, step] - diagonal[step] * right[:, step]
        for _ in range(2):
            start -= right[:, : step + 1] @ (right[:, : step + 1].T @ start)
        beside[step] = np.linalg.norm(start)
        if beside[step] ** 2 <= NOTHING * scale:  # these directions are complete; go on with a new one
            beside[step], start = 0, random.normal(size=size)
    _, values, turned = np.linalg.svd(np.diag(diagonal) + np.diag(beside[:-1], 1))
    return right @ turned.T, values


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on the whole numbers of ``vector``, all of one length; None if the table is empty."""
    sums = add_up(vectors, "long", lambda x: np.append(x.sum(0), len(x)))
    if not len(sums):
        return None
    rows = int(sums[-1])
    centre = Centre(rows, sums[:-1] // rows, sums[:-1] % rows)

    def product(query: np.ndarray) -> np.ndarray:
        return add_up(vectors, "double", lambda x: (y := centre(x)).T @ (y @ query))

    found, values = right_vectors(product, len(sums) - 1)
    total = add_up(vectors, "double", lambda x: np.array([(centre(x) ** 2).sum()]))[0]
    some = np.flatnonzero(values**2 > 1e-14 * total)[:components]
    return Whitening(centre, found[:, some], values[some] / np.sqrt(rows), values[some] ** 2 / max(total, 1e-300))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    size = len(model.deviations)
    if not size:
        return 0.0
    products = add_up(vectors, "double", lambda x: ((y := model(x)).T @ y).ravel())
    return float(np.abs(products.reshape(size, size) / model.centre.rows - np.eye(size)).max())


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and the whole numbers ``vector`` of the usable rows."""
    number = lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(MOST)), F.lit(-MOST))) + SHIFT
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.where(usable & (F.size("embedding") > 0)).select(F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", number).alias("vector"))
    rows = save_stage(embeddings.sparkSession, rows, "whole-vectors")
    common = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).head()
    return rows.where(F.size("vector") == (common.length if common else 0))


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each usable row of ``vec_id, embedding`` with its leading components.

    ``whitened`` holds one number for each component, the strongest first, and
    ``explained`` the component's share of the total variance.  ``deviation``
    is the squared distance from the mean, times the squared number ``n`` of
    different vectors.  ``identity_error`` says how far the whitened vectors
    are from uncorrelated.
    """
    spark = embeddings.sparkSession
    rows = whole_vectors(embeddings)
    different = save_stage(spark, rows.select("vector").distinct(), "different-vectors")
    model = fit_whitening(different, components)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                vectors = matrix(batch["vector"])
                yield pa.record_batch([batch["vec_id"], pa.array(model.centre.deviations(vectors), pa.int64()), pa.array(list(model(vectors)), pa.list_(pa.float64()))], names=["vec_id", "deviation", "whitened"])

    found = rows.mapInArrow(apply, "vec_id long, deviation long, whitened array<double>")
    explained = F.array(*map(F.lit, model.explained.tolist() if model else [])).cast("array<double>")
    return found.select(
        "vec_id",
        F.lit(model.centre.rows if model else 0).cast("long").alias("n"),
        "deviation", "whitened", explained.alias("explained"),
        F.lit(identity_error(different, model) if model else 0.0).alias("identity_error"),
    )


def embeddings_whitened(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen strongest components of all embeddings, one row for each vector and component."""
    found = whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    values = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "value")
    return found.select("vec_id", "n", "deviation", "identity_error", values).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "value.whitened", "value.explained", "identity_error"
    )
