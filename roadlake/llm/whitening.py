"""Whitening of embeddings by their principal components.

The covariance matrix is summed up in Spark; only that matrix, whose size depends
on the dimensions and not on the rows, is decomposed on the driver. Its leading
eigenvectors come from FEAST: a contour in the complex plane is drawn around an
interval of eigenvalues, and a quadrature along it filters all other directions
out of a small subspace.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.staging import staged

COMPONENTS = 4
#: Entries are cut to whole multiples of 1 / SCALE.
SCALE = 256
#: Points of the Gauss-Legendre quadrature on the upper half of the contour.
CONTOUR_POINTS = 8
#: Eigenvalues below this share of the trace count as zero: such directions hold rounding errors only.
LEAST_SHARE = 1e-12
_LONG_MAX = 2**63 - 1


def count_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix lie below ``shift``, by its inertia.

    Symmetric elimination keeps the number of negative eigenvalues. Pivots are the
    largest entry left: one on the diagonal, or else a pair of rows, which always
    has one negative eigenvalue.
    """
    rest, negative = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        at = int(diagonal.argmax())
        i, j = np.unravel_index(np.abs(rest).argmax(), rest.shape)
        if not rest[i, j]:
            break
        pivot = [at] if diagonal[at] >= 0.64 * abs(rest[i, j]) else [i, j]
        negative += 1 if len(pivot) == 2 else int(rest[at, at] < 0)
        others = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
    return negative


def _interval(matrix: np.ndarray, wanted: int) -> tuple[float, float, int]:
    """An interval that holds the ``wanted`` largest eigenvalues, and how many it holds in all."""
    high = float(np.abs(matrix).sum(axis=1).max()) * 1.01
    low, above = 0.0, high
    inside = len(matrix) - count_below(matrix, low)
    while inside > wanted and above - low > 1e-9 * high:
        middle = (low + above) / 2
        found = len(matrix) - count_below(matrix, middle)
        if found >= wanted:
            low, inside = middle, found
        else:
            above = middle
    return low, high, inside


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest positive eigenvalues, falling, and their unit eigenvectors as columns.

    An eigenvalue below LEAST_SHARE of the trace counts as zero and is left out.
    The contour's interval comes from inertia counts, which also tell how many
    eigenvalues must be found in it, so none is missed.
    """
    size, trace = len(matrix), float(np.trace(matrix))
    wanted = min(wanted, size - count_below(matrix, LEAST_SHARE * trace)) if trace > 0 else 0
    if not wanted:
        return np.zeros(0), np.zeros((size, 0))
    low, high, inside = _interval(matrix, wanted)
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(CONTOUR_POINTS)
    turns = np.exp(1j * np.pi / 2 * (nodes + 1))
    basis = np.random.default_rng(0).standard_normal((size, min(size, 2 * inside + 4)))
    for _ in range(200):
        filtered = np.zeros_like(basis)
        for turn, weight in zip(turns, weights):
            solved = np.linalg.solve((centre + radius * turn) * np.eye(size) - matrix, basis)
            filtered += weight / 2 * (radius * turn * solved).real
        basis, _ = np.linalg.qr(filtered)
        # Rayleigh-Ritz: the small matrix has the eigenvalues of the large one within the subspace.
        values, vectors = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ vectors
        found = values > low
        errors = np.linalg.norm(matrix @ basis[:, found] - basis[:, found] * values[found], axis=0)
        if found.sum() == inside and errors.max() <= 1e-15 * size * high:
            return values[::-1][:wanted], basis[:, ::-1][:, :wanted]
    raise ArithmeticError(f"{inside} eigenvalues above {low} were expected, {found.sum()} found")


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column as a matrix, one row for each list."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _moments(fit: DataFrame, means: np.ndarray, project: np.ndarray | None = None) -> np.ndarray:
    """The covariance of the vectors in ``x``, or of their projections, with the number of rows as divisor.

    Each task sums up its rows; of every task one row for each dimension is shuffled.
    """
    size = len(means) if project is None else project.shape[1]

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros((size, size)), 0
        for batch in batches:
            if len(batch):
                centred = _matrix(batch.column(0)) - means
                centred = centred if project is None else centred @ project
                total, rows = total + centred.T @ centred, rows + len(batch)
        columns = [np.repeat(np.arange(size), size), np.tile(np.arange(size), size), total.reshape(-1)]
        yield pa.RecordBatch.from_arrays(
            [*map(pa.array, columns), pa.array([rows] * size**2, pa.int64())], ["i", "j", "total", "rows"]
        )

    cells = fit.select("x").mapInArrow(summed, "i long, j long, total double, rows long").groupBy("i", "j")
    covariance = np.zeros((size, size))
    for i, j, value in cells.agg(F.sum("total") / F.sum("rows")).collect():
        covariance[i, j] = value
    return (covariance + covariance.T) / 2


def _deviations(x: np.ndarray, count: int, sums: list[int]) -> list[int | None]:
    """The exact sum over the dimensions of (count * x - sum) squared; null where no long can hold it."""
    most = count * int(np.abs(x).max(initial=0)) + max(map(abs, sums))
    if most * most * len(sums) <= _LONG_MAX:
        return ((count * x - np.array(sums, np.int64)) ** 2).sum(axis=1).tolist()
    exact = [sum((count * value - s) ** 2 for value, s in zip(row, sums)) for row in x.tolist()]
    return [value if value <= _LONG_MAX else None for value in exact]


def whiten(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) of every usable embedding.

    ``vectors`` has the columns ``vec_id`` and ``embedding``; others are not read.
    An embedding that is null or empty, or holds a null or an entry that is not
    finite, is left out. The others must have equal lengths. Entries become whole
    numbers of 1 / ``scale``, rounded down. The components are fitted on each
    distinct vector once, so copies do not pull them, and are numbered from 1 by
    falling variance. Every usable row has one result for each component, fewer than
    ``components`` if the vectors vary in fewer directions. ``whitened`` has
    variance 1 over the fitted vectors and no correlation with other components;
    ``identity_error`` is the largest departure from that, and ``explained`` the
    component's share of all variance. ``deviation`` is the exact squared distance
    from the mean, times ``n`` squared, in the whole numbers; it is null where it exceeds a long.
    """
    entries = F.col("embedding").cast("array<double>")
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(entries, lambda c: F.floor(c * scale).cast("long"))
    rows = vectors.where((F.size("embedding") > 0) & usable).select(F.col("vec_id").cast("long"), whole.alias("x"))
    fit = staged(rows.select("x").distinct(), "distinct-vectors")
    totals = fit.select(F.posexplode("x").alias("i", "value")).groupBy("i").agg(
        F.count("*").alias("n"), F.sum(F.col("value").cast("decimal(38,0)")).alias("total")
    )
    found = sorted(totals.collect())
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not found:
        return vectors.sparkSession.createDataFrame([], schema)
    if len({n for _, n, _ in found}) > 1:
        raise ValueError("embeddings have different lengths")
    count, sums = found[0][1], [int(total) for _, _, total in found]
    means = np.array([total / count for total in sums])

    covariance = _moments(fit, means)
    values, directions = leading_eigenpairs(covariance, components)
    project = directions / np.sqrt(values)
    error = float(np.abs(_moments(fit, means, project) - np.eye(len(values))).max(initial=0.0))
    shares = values / np.trace(covariance) if len(values) else values

    def whitened(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(values)
        for batch in batches:
            x = _matrix(batch.column(1)) if len(batch) else np.zeros((0, len(means)), np.int64)
            deviations = pa.array(_deviations(x, count, sums), pa.int64())
            row = np.repeat(np.arange(len(batch)), width)
            columns = [
                batch.column(0).take(pa.array(row)),
                pa.array(np.tile(np.arange(1, width + 1), len(batch)), pa.int32()),
                pa.array(np.full(len(row), count)),
                deviations.take(pa.array(row)),
                pa.array(((x - means) @ project).reshape(-1)),
                pa.array(np.tile(shares, len(batch))),
                pa.array(np.full(len(row), error)),
            ]
            yield pa.RecordBatch.from_arrays(
                columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
            )

    return rows.mapInArrow(whitened, schema)
