"""Whitening of embeddings: their leading directions, each scaled to variance one.

The directions are the top eigenvectors of the covariance of all vectors.
They come from subspace iteration: a small block of directions is multiplied
by the covariance again and again, each product one pass over the centred
vectors on the cluster. The passes follow the Chebyshev recurrence, whose
polynomial stays small on the unwanted part of the spectrum and grows fast
above it. After some passes the block is made orthogonal (QR) and turned to
the eigenvectors within it (Rayleigh-Ritz). It ends when the covariance maps
every wanted direction to a multiple of itself, up to ``TOLERANCE``.

Entries are kept as whole numbers, ``floor(1024 * c) + 100000``, so sums and
distances are exact however the vectors are spread. Only blocks of directions
and their products reach the driver, never vectors.

Vectors that are null, have another length than most, or hold a null, a
non-finite or a very large entry (beyond 2**40) are left out. Repeated rows
count each time. Directions without variance are left out, so equal vectors,
or a single one, have none.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.llm.store import stored

SCALE, OFFSET = 1024, 100_000
#: Largest part of the leading eigenvalue by which a direction may miss being an eigenvector.
TOLERANCE = 1e-13
#: Directions in the block beyond the wanted ones; more of them separate close eigenvalues faster.
SPARE = 24
#: A polynomial may make the leading direction grow this much against the last; more would drown the others in rounding.
GROWTH = 1e10
MAX_CYCLES = 200
_CHUNK = 1 << 20


@dataclass(frozen=True)
class Whitening:
    n: int
    sums: np.ndarray
    directions: np.ndarray  # one column each, by falling variance
    variances: np.ndarray
    total_variance: float
    identity_error: float


def usable(vector: Column, size: int) -> Column:
    """Whether a vector takes part."""
    fits = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) <= 2.0**40, F.lit(False)))
    return F.coalesce((F.size(vector) == size) & fits, F.lit(False))


def _whole(vectors: np.ndarray) -> np.ndarray:
    return np.floor(SCALE * vectors.astype(np.float64)).astype(np.int64) + OFFSET


def _packed(vectors: DataFrame, column: str, size: int) -> DataFrame:
    """All usable vectors as few rows of packed whole numbers, which later passes read fast."""
    rows = max(1, _CHUNK // size)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _whole(batch.column(0).flatten().to_numpy().reshape(-1, size))
            yield pa.RecordBatch.from_pydict({"x": [x[i : i + rows].tobytes() for i in range(0, len(x), rows)]}, pa.schema([("x", pa.binary())]))

    doubles = vectors.where(usable(F.col(column), size)).select(F.col(column).cast("array<double>").alias("v"))
    return stored(doubles.mapInArrow(pack, "x binary"), "vectors")


def _summed(packed: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of ``part``, which turns some of them into one array."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for chunk in batch.column(0):
                one = part(np.frombuffer(chunk.as_py(), np.int64).reshape(-1, size)).ravel()
                total = one if total is None else total + one
        if total is not None:
            yield pa.RecordBatch.from_pydict({"cell": np.arange(len(total)), "value": total})

    cells = packed.mapInArrow(partial, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sorted(cells.collect())])


def fit(vectors: DataFrame, column: str = "embedding", components: int = 8) -> Whitening | None:
    """The whitening of all usable vectors, or None where there are none."""
    lengths = vectors.groupBy(F.size(column).alias("size")).count().where("size > 0")
    common = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return None
    size = common["size"]
    packed = _packed(vectors, column, size)
    counted = _summed(packed, size, lambda x: np.r_[x.sum(axis=0), len(x)], "long")
    if not len(counted):
        return None
    sums, n = counted[:-1], int(counted[-1])
    mean = sums / n

    def covariance_times(block: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)

        return _summed(packed, size, product, "double").reshape(block.shape) / n

    total = float(_summed(packed, size, lambda x: np.square(x - mean).sum(axis=0), "double").sum() / n)
    found, variances, products = _leading(covariance_times, size, min(components, size))
    kept = variances > max(total, 1.0) * 1e-12
    found, variances, products = found[:, kept], variances[kept], products[:, kept]
    found, products = found * (sign := np.sign(found[np.abs(found).argmax(axis=0), np.arange(kept.sum())])), products * sign
    whitened = found.T @ products / np.sqrt(np.outer(variances, variances))
    error = float(np.abs(whitened - np.eye(len(whitened))).max(initial=0))
    return Whitening(n, sums, found, variances, total, error)


def _leading(times: Callable[[np.ndarray], np.ndarray], size: int, wanted: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(eigenvectors, eigenvalues, products with the matrix) of a positive semidefinite matrix, by falling eigenvalue."""
    block = np.linalg.qr(np.random.default_rng(0).standard_normal((size, min(size, wanted + SPARE))))[0]
    low = None
    for _ in range(MAX_CYCLES):
        product = times(block)
        inner = block.T @ product
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        missed = np.linalg.norm(product[:, :wanted] - block[:, :wanted] * values[:wanted], axis=0).max()
        if missed <= TOLERANCE * values[0] or values[0] <= 0:
            return block[:, :wanted], values[:wanted], product[:, :wanted]
        if low is None:  # random directions see most of the spectrum, so its lower end is near their smallest value
            low = max(0.0, values[-1] - (values[0] - values[-1]) / 2)
        centre, half = (values[-1] + low) / 2, max((values[-1] - low) / 2, 1e-9 * values[0])
        growth = math.acosh(max((values[0] - centre) / half, 1.0001))
        before, block = block, (product - centre * block) / half
        for _ in range(min(max(int(math.log(GROWTH) / growth), 2), 16) - 1):
            before, block = block, 2 * (times(block) - centre * block) / half - before
        block = np.linalg.qr(block)[0]
    raise RuntimeError(f"no {wanted} leading directions after {MAX_CYCLES} cycles")


def whiten(vector: Column, model: Whitening) -> Column:
    """(whitened, deviation) of a usable vector.

    ``whitened`` holds its distance from the mean along each direction, in
    standard deviations. ``deviation`` is n*n times its squared distance from
    the mean as an exact whole number, null where that exceeds 64 bits.
    """
    n, sums, scaled = np.int64(model.n), model.sums, model.directions / np.sqrt(model.variances)

    @F.pandas_udf("whitened array<double>, deviation long")
    def of(vectors: pd.Series) -> pd.DataFrame:
        if not len(vectors):
            return pd.DataFrame({"whitened": [], "deviation": []})
        x = _whole(np.stack(vectors.to_list()))
        apart = n * x - sums
        exact = pd.Series(np.square(apart).sum(axis=1), dtype="Int64")
        fits = np.square(n * (x - sums / n)).sum(axis=1) < 9.2e18
        return pd.DataFrame({"whitened": list((x - sums / n) @ scaled), "deviation": exact.where(fits)})

    return of(vector.cast("array<double>"))
