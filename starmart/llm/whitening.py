"""Whitening of embeddings: principal directions scaled to unit variance, from singular values.

The covariance matrix is never formed, since that would square the condition number:

1. *Blockwise QR.*  Every partition reduces its centred vectors to a triangular factor;
   the factors are stacked and reduced again until one, R, is left.
2. *Bidiagonal form.*  Householder reflections turn R into a bidiagonal matrix with the
   same singular values.
3. *dqds.*  Shifted quotient-difference sweeps find these with high relative accuracy.
4. *Twisted factorisations* give the singular vectors, each from a start in the
   middle where the vector is largest.

Steps 2 to 4 work on one matrix with as many rows as a vector has entries.  Vectors are
fixed-point numbers, so sums and deviations are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.shared import stored

# Entries are counted in steps of 1 / STEPS.
STEPS = 256
# Entries from this size on are no embedding; they count as not finite.
TOO_LARGE = 2.0**22
# Vectors whose factor is computed at a time.
_BLOCK = 4096
_EPS = np.finfo(float).eps


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right reflections V with r = U B V'."""
    a, size = r.astype(float), len(r)
    v = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray:
        w = x.copy()
        w[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(w)
        return w / length if length else w

    for i in range(size):
        w = reflector(a[i:, i])
        a[i:, i:] -= 2 * np.outer(w, w @ a[i:, i:])
        if i < size - 2:
            w = reflector(a[i, i + 1 :])
            a[i:, i + 1 :] -= 2 * np.outer(a[i:, i + 1 :] @ w, w)
            v[:, i + 1 :] -= 2 * np.outer(v[:, i + 1 :] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _sweep(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, float] | None:
    """One dqds transform and its smallest pivot; None if the shift exceeds the smallest value."""
    new_q, new_e = np.empty_like(q), np.empty_like(e)
    d = smallest = q[0] - shift
    for i in range(len(e)):
        new_q[i] = d + e[i]
        if d < 0 or new_q[i] <= 0:
            return None
        ratio = q[i + 1] / new_q[i]
        new_e[i] = e[i] * ratio
        d = d * ratio - shift
        smallest = min(smallest, d)
    new_q[-1] = d
    return (new_q, new_e, smallest) if d >= 0 else None


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of an unreduced bidiagonal matrix, largest first."""
    found, parts = [], [(diagonal**2, above**2, 0.0)]
    while parts:
        q, e, total = parts.pop()
        guess = 0.0
        while len(q) > 1:
            small = np.flatnonzero(e <= _EPS**2 * (total + np.minimum(q[:-1], q[1:])))
            if len(small):
                at = small[-1] + 1
                parts.append((q[:at], e[: at - 1], total))
                q, e, guess = q[at:], e[at:], 0.0
                continue
            while (step := _sweep(q, e, guess)) is None:
                guess = guess / 4 if guess > _EPS * (total + q.min()) else 0.0
            q, e, smallest = step
            total += guess
            # The smallest pivot bounds the smallest value from above, closely once e is small.
            guess = max(0.0, smallest - np.sqrt(e[-1] * min(smallest, q[-1])) if smallest else 0.0)
        found.append(q[0] + total)
    return np.sort(found)[::-1]


def twisted_vector(diagonal: np.ndarray, above: np.ndarray, value: float) -> np.ndarray:
    """The unit eigenvector of B'B for an eigenvalue, B the bidiagonal matrix."""
    d, low = diagonal**2, above / diagonal[:-1]
    size = len(d)
    s, p = np.empty(size), np.empty(size)
    down, up = np.empty(size - 1), np.empty(size - 1)
    s[0], p[-1] = -value, d[-1] - value
    for i in range(size - 1):
        pivot = s[i] + d[i] or _EPS * value
        down[i] = d[i] * low[i] / pivot
        s[i + 1] = down[i] * low[i] * s[i] - value
    for i in range(size - 2, -1, -1):
        pivot = d[i] * low[i] ** 2 + p[i + 1] or _EPS * value
        up[i] = low[i] * d[i] / pivot
        p[i] = p[i + 1] * d[i] / pivot - value
    twist = int(np.argmin(np.abs(s + p + value)))
    z = np.zeros(size)
    z[twist] = 1
    for i in range(twist - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(twist, size - 1):
        z[i + 1] = -up[i] * z[i]
    return z / np.linalg.norm(z)


def principal_directions(r: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of r'r and their unit eigenvectors as columns."""
    diagonal, above, v = bidiagonal(r)
    scale = max(np.abs(diagonal).max(), np.abs(above).max(initial=0.0))
    if scale == 0:
        return np.zeros(count), np.eye(len(r))[:, :count]
    diagonal = np.where(np.abs(diagonal) < _EPS * scale, _EPS * scale, diagonal)
    cuts = [0, *(np.flatnonzero(np.abs(above) <= 4 * _EPS * scale) + 1), len(r)]
    pairs = []
    for a, b in zip(cuts, cuts[1:]):  # repeated values lie in parts of their own
        values = squared_singular_values(diagonal[a:b], above[a : b - 1])
        pairs += [(value, a, b) for value in values]
    pairs = sorted(pairs, key=lambda x: -x[0])[:count]
    z = np.zeros((len(r), len(pairs)))
    for i, (value, a, b) in enumerate(pairs):
        z[a:b, i] = twisted_vector(diagonal[a:b], above[a : b - 1], value)
        for _ in range(2):  # neighbours with almost the same value
            z[:, i] -= z[:, :i] @ (z[:, :i].T @ z[:, i])
            z[:, i] /= np.linalg.norm(z[:, i])
    return np.array([value for value, _, _ in pairs]), v @ z


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _folded(
    vectors: DataFrame, start: Callable[[np.ndarray], np.ndarray], join: Callable[[list[np.ndarray]], np.ndarray], kind: str = "f8"
) -> np.ndarray:
    """``start`` of every block of ``vectors``, joined within partitions, then across them in steps."""

    def row(part: int, held: np.ndarray) -> dict[str, list]:
        return {"part": [part], "block": [held.tobytes()], "width": [held.shape[1]]}

    def arrays(table: pa.Table) -> list[np.ndarray]:
        return [np.frombuffer(b, kind).reshape(-1, w) for b, w in zip(table["block"].to_pylist(), table["width"].to_pylist())]

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for first in range(0, batch.num_rows, _BLOCK):
                part = start(_matrix(batch.column(0).slice(first, _BLOCK)))
                held = part if held is None else join([held, part])
        if held is not None:
            yield pa.RecordBatch.from_pydict(row(TaskContext.get().partitionId(), held))

    def of_group(table: pa.Table) -> pa.Table:
        return pa.table(row(table["part"][0].as_py(), join(arrays(table))))

    schema = "part long, block binary, width long"
    parts = vectors.mapInArrow(of_partition, schema)
    for groups in (256, 16):
        parts = parts.groupBy(F.pmod("part", F.lit(groups))).applyInArrow(of_group, schema)
    return join(arrays(parts.toArrow()))


@dataclass(frozen=True)
class Whitening:
    """What a fit learnt: ``n`` different vectors with ``sums`` per dimension, and the directions."""

    n: int
    sums: np.ndarray
    directions: np.ndarray  # one column per component, divided by its standard deviation
    explained: list[float | None]
    identity_error: float | None


def steps(vector: Column) -> Column:
    """The entries of a vector as whole numbers of steps, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS).cast("int"))


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector is complete, finite and, if lengths differ, of the commonest length."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) >= TOO_LARGE))
    good = vectors.filter(F.col(vector).isNotNull() & (F.size(vector) > 0) & ~bad)
    lengths = good.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return good.filter(F.size(vector) == (lengths["size"] if lengths else 0))


def _sum(parts: list[np.ndarray]) -> np.ndarray:
    return np.sum(parts, axis=0)


def _triangle(parts: list[np.ndarray]) -> np.ndarray:
    return np.linalg.qr(np.vstack(parts), mode="r")


def fit(vectors: DataFrame, vector: str = "embedding", components: int = 4) -> Whitening | None:
    """Learn from each different vector of :func:`usable` rows once; None if there is none."""
    different = stored(vectors.select(steps(F.col(vector)).alias("x")).distinct(), "different-vectors")
    n = different.count()
    if not n:
        return None
    sums = _folded(different, lambda x: x.sum(axis=0, keepdims=True, dtype=np.int64), _sum, "i8")[0]
    mean = sums / n
    r = _folded(different, lambda x: _triangle([x - mean]), _triangle)
    r = np.vstack([r, np.zeros((len(mean) - len(r), len(mean)))])
    values, directions = principal_directions(r, min(components, len(mean)))
    total = float((r**2).sum())
    flat = values <= (_EPS * len(mean)) ** 2 * total
    scaled = directions * np.sqrt(n / np.where(flat, np.nan, values))
    used = scaled[:, ~flat]

    def products(x: np.ndarray) -> np.ndarray:
        """Summed products of the whitened entries; the last column, of ones, gives their sums."""
        y = np.column_stack([(x - mean) @ used, np.ones(len(x))])
        return y.T @ y

    found = _folded(different, products, _sum) / n
    covariance = found[:-1, :-1] - np.outer(found[-1, :-1], found[-1, :-1])
    error = float(np.abs(covariance - np.eye(len(covariance))).max()) if len(covariance) else None
    return Whitening(n, sums, scaled, [v / total if total else None for v in values.tolist()], error)


def whitened(vector: Column, model: Whitening) -> Column:
    """A struct per vector: its exact ``deviation`` from the mean, and its ``whitened`` entries."""

    @F.arrow_udf("deviation long, whitened array<double>")
    def project(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mean = model.sums / model.n
        for column in columns:
            x = _matrix(column).astype(np.int64) if len(column) else np.zeros((0, len(mean)), np.int64)
            far = x * model.n - model.sums
            deviation = pa.array((far**2).sum(axis=1), mask=(far.astype(float) ** 2).sum(axis=1) >= 2.0**63)
            y = pa.array(((x - mean) @ model.directions).tolist(), pa.list_(pa.float64()))
            yield pa.StructArray.from_arrays([deviation, y], names=["deviation", "whitened"])

    return project(steps(vector))


def whiten(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", components: int = 4) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error), a row per vector and component.

    Vectors are taken in steps of 1 / 256.  Null and empty vectors and those with null,
    NaN, infinite or huge entries are left out, as are those whose length is not the
    commonest one.  Every different vector counts once in the fit; repeated rows and null
    ids stay in the result.  ``deviation`` is the sum over dimensions of (n * x - sum)^2,
    null beyond 64 bits.  Components without any variance have null whitened entries.
    Other columns are ignored.
    """
    good = usable(vectors, vector)
    model = fit(good, vector, components)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    found = good.select(F.col(vec_id).alias("vec_id"), whitened(F.col(vector), model).alias("w"))
    rows = found.select("vec_id", "w.deviation", F.posexplode("w.whitened").alias("at", "whitened"))
    explained = F.element_at(F.array(*[F.lit(e).cast("double") for e in model.explained]), F.col("at") + 1)
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        F.nanvl("whitened", F.lit(None)).alias("whitened"), explained.alias("explained"),
        F.lit(model.identity_error).cast("double").alias("identity_error"),
    )
