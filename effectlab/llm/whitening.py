"""Principal components and whitened embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows X stay distributed.  One pass takes a block of directions V and
returns X'(XV): every task multiplies its rows by V and the result by its rows
again.  The left vectors U are never stored, because each is X times a small
matrix P that the driver keeps; norms and inner products of left vectors follow
from P and X'U.  Eight directions at a time make an eighth of the passes of a
single one, and find components of equal variance as well.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectlab.llm.storage import materialize

STEPS_PER_UNIT = 256
BLOCK = 8
BLOCK_BYTES = 4 << 20
SEED = 7
EPS = np.finfo(float).eps


class Components(NamedTuple):
    """What the fit list says: n vectors with sums per dimension, and its leading components (columns)."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def _matrix(column: pa.ListArray) -> np.ndarray:
    values = column.flatten().to_numpy()
    return values.reshape(len(column), -1)


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Many vectors in one binary value, so that every later pass reads them as one matrix."""
    for batch in (b for b in batches if len(b)):
        rows = _matrix(batch.column(0))
        step = max(BLOCK_BYTES // (rows.itemsize * rows.shape[1]), 1)
        yield pa.RecordBatch.from_pydict({"rows": [rows[at:at + step].tobytes() for at in range(0, len(rows), step)]})


def _summed(blocks: DataFrame, width: int, kind: str, part) -> np.ndarray:
    """Sum over all blocks of ``part(matrix)``, a matrix of any one shape; flat, in numbers of the Spark type ``kind``."""

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for value in (v for batch in batches for v in batch.column(0)):
            found = part(np.frombuffer(value.as_buffer(), np.int64).reshape(-1, width))
            total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    partials = blocks.mapInArrow(partial, f"place long, value {kind}")
    found = partials.groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    return found.sort_values("place")["value"].to_numpy()


def _apart(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormal directions of ``block`` that ``basis`` doesn't span yet."""
    size = np.linalg.norm(block)
    for _ in range(2):
        block = block - basis @ (basis.T @ block)
    left, values, _ = np.linalg.svd(block, full_matrices=False)
    left = left[:, values > 100 * EPS * size]
    return left - basis @ (basis.T @ left)


def _bidiagonalise(product, width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Leading right singular vectors (columns) and squared singular values of X, where ``product(V)`` is X'(XV).

    Ends when the wanted vectors no longer change or the directions span all dimensions.
    """
    new = np.linalg.qr(np.random.default_rng(SEED).standard_normal((width, min(BLOCK, width))))[0]
    right, left, back = new[:, :0], new[:, :0], new[:, :0]  # V; P with U = XP; X'U
    while True:
        right = np.hstack([right, new])
        p, b = new, product(new)
        for _ in range(2):  # full reorthogonalisation of X·new against every earlier left vector
            shared = left.T @ b
            p, b = p - left @ shared, b - back @ shared
        inner = p.T @ b
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        largest = max([*values, *np.linalg.norm(back, axis=0) ** 2])
        turn = turn[:, values > width * EPS * largest] / np.sqrt(values[values > width * EPS * largest])
        left, back = np.hstack([left, p @ turn]), np.hstack([back, b @ turn])
        if not left.size:
            return left, np.empty(0)
        u, sizes, vt = np.linalg.svd(back.T @ right, full_matrices=False)
        found, sizes = right @ vt[:wanted].T, sizes[:wanted]
        open_ends = np.linalg.norm(back @ u[:, :wanted] - found * sizes, axis=0)
        new = _apart(back[:, back.shape[1] - turn.shape[1]:], right) if turn.size else new[:, :0]
        if right.shape[1] >= width or not new.size or (open_ends <= width * EPS * sizes[0]).all():
            return found, sizes ** 2


def fit_components(vectors: DataFrame, width: int, wanted: int) -> Components | None:
    """Components of the distinct values of the column ``x`` (arrays of ``width`` longs); None without rows."""
    blocks = materialize(vectors.select("x").distinct().mapInArrow(_pack, "rows binary"), "vectors")
    found = _summed(blocks, width, "long", lambda x: np.append(x.sum(0), len(x)))
    if not found.size:
        return None
    n, sums = int(found[-1]), found[:-1]
    mean = sums / n

    def product(directions: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            x = x - mean
            return x.T @ (x @ directions)

        return _summed(blocks, width, "double", part).reshape(width, -1)

    total = float(_summed(blocks, width, "double", lambda x: ((x - mean) ** 2).sum(0)).sum()) / n
    directions, squares = _bidiagonalise(product, width, wanted)
    real = squares > width * EPS * n * total
    directions, variances = directions[:, real], squares[real] / n
    directions = directions * np.sign(directions[np.abs(directions).argmax(0), range(len(variances))])
    error = 0.0
    if len(variances):
        scaled = directions / np.sqrt(variances)
        error = float(np.abs(scaled.T @ product(scaled) / n - np.eye(len(variances))).max())
    return Components(n, sums, directions, variances, total, error)


def whitened_embeddings(embeddings: DataFrame, wanted: int = 4, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per usable vector and component: its place on the component, in standard deviations.

    Every entry is first rounded down to a multiple of 1/256 and counted in such
    steps.  Components are fitted on the distinct vectors, so copies don't pull
    them.  Columns: vec_id, component (from 1, by falling variance), n (distinct
    vectors), deviation (squared distance from the mean times n squared, exact),
    whitened, explained (share of the total variance) and identity_error (how far
    the whitened vectors' covariance is from the identity).

    A vector that is null or empty, has a null, NaN or infinite entry, or is
    shorter than the longest usable one has no rows.  Repeated rows keep theirs.
    Components without variance are left out, so equal vectors alone, or an
    empty table, give no rows.  A deviation beyond 64 bits is an error.
    """
    vec = F.col(vector)
    finite = F.forall(vec, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    usable = embeddings.where(F.coalesce(finite & (F.size(vec) > 0), F.lit(False))).select(
        F.col(key).cast("long").alias("vec_id"), F.transform(vec, lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT)).alias("x"))
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    width = usable.agg(F.max(F.size("x"))).first()[0] or 0
    usable = usable.where(F.size("x") == width)
    fit = fit_components(usable, width, wanted) if width else None
    if fit is None or not len(fit.variances):
        return embeddings.sparkSession.createDataFrame([], schema)
    mean, scaled, parts = fit.sums / fit.n, fit.directions / np.sqrt(fit.variances), len(fit.variances)

    def whiten(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if len(b)):
            x = _matrix(batch.column(1))
            if (((fit.n * (x - mean)) ** 2).sum(1) >= 2.0 ** 63).any():
                raise OverflowError("a squared deviation takes more than 64 bits")
            rows = np.repeat(np.arange(len(x)), parts)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows)), pa.array(np.tile(np.arange(1, parts + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(rows), fit.n)), pa.array(((fit.n * x - fit.sums) ** 2).sum(1)[rows]),
                pa.array(((x - mean) @ scaled).ravel()), pa.array(np.tile(fit.variances / fit.total_variance, len(x))),
                pa.array(np.full(len(rows), fit.identity_error))], schema_names)

    schema_names = [column.split()[0] for column in schema.split(", ")]
    return usable.mapInArrow(whiten, schema)
