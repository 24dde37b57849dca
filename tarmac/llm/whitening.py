"""Whitens vectors: leading principal components by contour integration, each scaled to unit variance.

Entries become whole numbers first, so that sums over any number of rows are exact. Mean and
covariance are taken over each distinct vector once; Spark adds up whole-number products
around the rounded mean, and only the table of dims x dims sums reaches the driver.

The components are the eigenvectors of the largest eigenvalues, found by the FEAST method. The
number of eigenvalues above a value is the number of positive pivots of the covariance less that value
(its inertia), which places intervals around the wanted ones. A contour around each
interval, integrated by quadrature with one complex shifted solve for each of its points, projects
a few random vectors onto the eigenvectors inside. Rayleigh-Ritz steps extract these, and the
projection repeats until they satisfy the eigenvalue equation to rounding. If their number isn't
the inertia count, some are missing and the search goes on with more vectors.

Defined results: vectors that are null, or have null, non-finite or too large entries (over 2^40), are
left out, as are those whose number of dimensions isn't the most frequent one (of equally frequent ones, the
greatest). There are no more components than directions with any variance: none if all vectors are
equal, and a table without usable vectors gives no rows. Rows with equal or null vec_id stay rows of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.staging import stored

COMPONENTS = 16
#: An entry c becomes floor(STEPS * c) + OFFSET.
STEPS, OFFSET = 64, 1_000_000
LARGEST = 2.0**40
#: Points of the quadrature on the upper half of the contour.
POINTS = 12
ROUNDS = 60
#: The upper end of an interval over its lower end, at most: eigenvalues far below then stay far from its contour.
SLICE = 4


def positive_pivots(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of the symmetric ``matrix`` lie above ``shift``: by Sylvester's law of inertia as many as
    the pivots of the shifted matrix that are positive. The greatest pivot left is taken first; where
    the diagonal is too small for that, two rows are eliminated together."""
    left = matrix - shift * np.eye(len(matrix))
    positive = 0
    while len(left):
        diagonal = np.abs(np.diag(left))
        i = int(diagonal.argmax())
        aside = np.abs(left - np.diag(np.diag(left)))
        if diagonal[i] >= 0.64 * aside.max():
            positive += left[i, i] > 0
            chosen = [i]
            if not left[i, i]:
                return positive
        else:
            chosen = list(np.unravel_index(int(aside.argmax()), aside.shape))
            positive += 1  # a pair whose product outweighs its diagonal has one eigenvalue of either sign
        rest = np.setdiff1d(np.arange(len(left)), chosen)
        across = left[np.ix_(rest, chosen)]
        left = left[np.ix_(rest, rest)] - across @ np.linalg.solve(left[np.ix_(chosen, chosen)], across.T)
        left = (left + left.T) / 2
    return int(positive)


def _projected(matrix: np.ndarray, vectors: np.ndarray, low: float, high: float) -> np.ndarray:
    """``vectors`` projected onto the eigenvectors with eigenvalues from ``low`` to ``high``: the contour integral of
    the resolvent over a circle around the interval, by Gauss-Legendre quadrature."""
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    middle, radius = (low + high) / 2, (high - low) / 2
    total = np.zeros_like(vectors)
    for node, weight in zip(nodes, weights, strict=True):
        turn = np.exp(1j * np.pi * (node + 1) / 2)
        shifted = (middle + radius * turn) * np.eye(len(matrix)) - matrix
        total += weight / 2 * np.real(radius * turn * np.linalg.solve(shifted, vectors.astype(complex)))
    return total


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues of ``matrix`` from ``low`` to ``high``, rising, and their eigenvectors as columns."""
    size = len(matrix)
    rounding = 8 * size * np.finfo(float).eps * np.abs(matrix).sum(1).max()
    vectors = np.random.default_rng(size).standard_normal((size, min(size, count + count // 2 + 4)))
    best = np.inf
    for turn in range(ROUNDS):
        basis = np.linalg.qr(_projected(matrix, vectors, low, high))[0]
        small = basis.T @ matrix @ basis
        values, within = np.linalg.eigh((small + small.T) / 2)
        vectors = basis @ within
        inside = (values >= low) & (values <= high)
        errors = np.linalg.norm(matrix @ vectors - vectors * values, axis=0)
        if inside.sum() == count:
            error = errors[inside].max()
            if error <= rounding and error >= best / 2:  # a further round no longer helps
                return values[inside], vectors[:, inside]
            best = min(best, error)
        if turn % 10 == 9 and vectors.shape[1] < size:
            more = np.random.default_rng(turn).standard_normal((size, min(size - vectors.shape[1], count + 4)))
            vectors = np.concatenate([vectors, more], axis=1)
    raise ArithmeticError(f"{inside.sum()} eigenvectors found where the inertia counts {count}")


def clear_of_eigenvalues(matrix: np.ndarray, value: float) -> float:
    """``value``, or one just below it, such that no eigenvalue is equal to it but for rounding."""
    while positive_pivots(matrix, value * (1 - 1e-9)) != positive_pivots(matrix, value * (1 + 1e-9)):
        value *= 1 - 1e-7
    return value


def leading_components(matrix: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix, falling, and their eigenvectors as columns."""
    size, top = len(matrix), float(np.abs(matrix).sum(1).max()) if len(matrix) else 0.0
    values, vectors = [np.zeros(0)], [np.zeros((size, 0))]
    nothing = top * size * 1e-14
    wanted = min(components, positive_pivots(matrix, nothing)) if top else 0
    high, above = top * (1 + 1e-6), 0
    while above < wanted:
        low = clear_of_eigenvalues(matrix, max(high / SLICE, nothing))
        count = positive_pivots(matrix, low) - above
        under, over = low, high
        for _ in range(40):  # leaves out what isn't wanted, unless it is as large as the last one that is
            if above + count <= wanted:
                break
            middle = (under + over) / 2
            enough = positive_pivots(matrix, middle) >= wanted
            under, over = (middle, over) if enough else (under, middle)
            low = clear_of_eigenvalues(matrix, under)
            count = positive_pivots(matrix, low) - above
        if count:
            found = eigenpairs_between(matrix, low, high, count)
            values.append(found[0][::-1])
            vectors.append(found[1][:, ::-1])
        high, above = low, above + count
    return np.concatenate(values)[:wanted], np.concatenate(vectors, axis=1)[:, :wanted]


def _entries(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def sums_of_products(rows: DataFrame, column: str, centre: np.ndarray, directions: np.ndarray | None = None) -> np.ndarray:
    """Sum over all rows of the outer product of ``column`` less ``centre`` with itself, projected on ``directions`` first if given."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                x = _entries(batch.column(0)) - centre
                if directions is not None:
                    x = x @ directions
                total = total + x.astype(np.float64).T @ x
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_pydict({"i": i.astype(np.int32), "j": j.astype(np.int32), "total": total[i, j]})

    found = rows.select(column).mapInArrow(run, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).toPandas()
    size = centre.shape[-1] if directions is None else directions.shape[1]
    sums = np.zeros((size, size))
    sums[found["i"], found["j"]] = found["total"]
    sums[found["j"], found["i"]] = found["total"]
    return sums


def whole_entries(vectors: DataFrame, column: str) -> DataFrame:
    """vec_id and x, the entries as whole numbers, of the usable vectors with the most frequent number of dimensions."""
    entries = F.col(column).cast("array<double>")
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c) <= LARGEST, F.lit(False))) & (F.size(entries) > 0)
    x = F.transform(entries, lambda c: F.floor(c * STEPS) + OFFSET)
    found = vectors.where(usable).select(F.col("vec_id").cast("bigint"), x.alias("x"))
    dims = found.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    return found.where(F.size("x") == (dims["dims"] if dims else 0))


def whiten(vectors: DataFrame, components: int = COMPONENTS, column: str = "embedding") -> DataFrame:
    """A row for every usable vector and component, numbered from 1 by falling variance.

    vec_id, component, n (distinct vectors), deviation (the sum over dimensions of (n * x - S)^2, where x are the entries as
    whole numbers and S their sums over distinct vectors; null where it doesn't fit into 64 bits), whitened (the
    coordinate), explained (the component's share of all variance) and identity_error (the largest difference
    between the covariance of all coordinates of distinct vectors and the identity matrix).
    """
    spark = vectors.sparkSession
    rows = stored(whole_entries(vectors, column), "whole_entries")
    distinct = stored(rows.select("x").distinct(), "distinct_vectors")
    sums = distinct.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("s"), F.count("x").alias("n")).orderBy("i").collect()
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if not sums:
        return spark.createDataFrame([], schema)
    n, totals = sums[0]["n"], [int(r["s"]) for r in sums]
    centre = np.array([(2 * s + n) // (2 * n) for s in totals], np.int64)
    beside = np.array([s - n * int(c) for s, c in zip(totals, centre, strict=True)], np.int64)
    off = beside / n
    covariance = sums_of_products(distinct, "x", centre) / n - np.outer(off, off)
    variances, directions = leading_components(covariance, components)
    if not len(variances):
        return spark.createDataFrame([], schema)
    scaled = directions / np.sqrt(variances)
    spread = sums_of_products(distinct, "x", centre + off, scaled) / n
    error = float(np.abs(spread - np.eye(len(variances))).max())
    explained = variances / np.trace(covariance)
    k = len(variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _entries(batch.column("x")) - centre
            if n * (float(np.abs(x).max()) + 1) * np.sqrt(x.shape[1]) < 2**31:
                deviations = np.square(n * x - beside).sum(1).tolist()
            else:
                exact = (sum((n * c - b) ** 2 for c, b in zip(row, beside.tolist(), strict=True)) for row in x.tolist())
                deviations = [d if d < 2**63 else None for d in exact]
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), k))),
                    "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)),
                    "n": np.full(len(x) * k, n),
                    "deviation": pa.array(deviations, pa.int64()).take(pa.array(np.repeat(np.arange(len(x)), k))),
                    "whitened": ((x - off) @ scaled).ravel(),
                    "explained": np.tile(explained, len(x)),
                    "identity_error": np.full(len(x) * k, error),
                }
            )

    return rows.mapInArrow(run, schema)
