"""Whitening embeddings with exactly known principal components.

Vectors become whole numbers, so the sums behind their covariance are exact. The characteristic polynomial of that integer matrix is
found modulo many primes, each by a reduction to Hessenberg form, and put together by the Chinese remainder theorem. All its
roots are real, so the number of roots above any point is the number of sign changes of the polynomial shifted there:
bisection isolates each root and narrows it down as far as wanted. Components follow by inverse iteration on the null space
of each root, in fixed-point numbers long enough that close roots don't blur.

Sums are taken in one pass per task and primes are spread over tasks. What reaches the driver depends on the number of dimensions alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType, StructField, StructType

from fieldcast.llm import tables

COMPONENTS = 8
DIGITS = 192  # bits to which roots are known, relative to the largest
SMALL = 1 << 20  # products of differences below this add up exactly in doubles, 8,192 at a time
ROWS = 8192


class Whitening(NamedTuple):
    """``centre``: whole numbers near the means; ``left``: the sums of what remains. ``directions``: a row for each component."""

    n: int
    centre: np.ndarray
    left: list[int]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def finite(vector: Column) -> Column:
    """Whether a vector and all its entries are there and finite. Entries of 2**40 or more count as infinite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) >= 2.0**40))
    return vector.isNotNull() & ~bad


def padded(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones end in zeros."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    lengths = np.diff(vectors.offsets.to_numpy())
    if (lengths == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(vectors), width), np.int64)
    row = np.repeat(np.arange(len(vectors)), lengths)
    out[row, np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = flat
    return out


def products(z: np.ndarray) -> np.ndarray:
    """The exact sum of outer products of the rows, as Python integers."""
    small = np.abs(z).max(axis=1, initial=0) < SMALL
    total = np.zeros((z.shape[1], z.shape[1]), object)
    for start in range(0, len(z), ROWS):
        part = z[start : start + ROWS]
        x = part[small[start : start + ROWS]].astype(float)
        total += (x.T @ x).astype(np.int64).astype(object)
        for row in part[~small[start : start + ROWS]].astype(object):
            total += np.outer(row, row)
    return total


def scatter(rows: DataFrame, centre: np.ndarray) -> tuple[int, list[int], np.ndarray]:
    """Number of rows, and sums and products of their differences from ``centre``, all exact."""
    width = len(centre)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, squares = 0, np.zeros(width, object), np.zeros((width, width), object)
        for batch in batches:
            z = padded(batch.column(0), width) - centre
            n, sums, squares = n + len(z), sums + z.sum(axis=0).astype(object), squares + products(z)
        listed = [Decimal(x) for x in [n, *sums, *squares.ravel()]]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(listed)), pa.int32()), pa.array(listed, pa.decimal128(38, 0))], ["i", "x"])

    parts = rows.select("vector").mapInArrow(run, "i int, x decimal(38,0)").groupBy("i").agg(F.sum("x").alias("x"))
    found = {r.i: int(r.x) for r in parts.collect()}  # width * (width + 1) + 1 numbers
    every = [found.get(i, 0) for i in range(1 + width + width * width)]
    return every[0], every[1 : width + 1], np.array(every[width + 1 :], object).reshape(width, width)


def primes(many: int) -> list[int]:
    """The largest primes below 2**31."""
    found, n = [], (1 << 31) - 1
    while len(found) < many:
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        tests = ([pow(a, odd << k, n) for k in range(twos)] for a in (2, 3, 5, 7))  # these bases suffice below 3 * 10**9
        if all(powers[0] == 1 or n - 1 in powers for powers in tests):
            found.append(n)
        n -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo a prime below 2**31, the constant first."""
    h, d = (matrix % p).astype(np.int64), len(matrix)
    for k in range(1, d - 1):  # reduce to Hessenberg form by similar matrices
        pivots = np.flatnonzero(h[k:, k - 1])
        if not len(pivots):
            continue
        i = k + int(pivots[0])
        h[[k, i]] = h[[i, k]]
        h[:, [k, i]] = h[:, [i, k]]
        factor = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1 :] = (h[k + 1 :] - factor[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factor % p).sum(axis=1)) % p
    found = np.zeros((d + 1, d + 1), np.int64)  # the polynomials of all leading parts
    found[0, 0] = 1
    for k in range(d):
        chain = [1]  # products of entries below the diagonal, from the right
        for j in range(k, 0, -1):
            chain.append(chain[-1] * int(h[j, j - 1]) % p)
        weights = h[: k + 1, k] * np.array(chain[::-1], np.int64) % p
        found[k + 1, 1:] = found[k, :-1]
        found[k + 1] = (found[k + 1] - (weights[:, None] * found[: k + 1] % p).sum(axis=0)) % p
    return found[d]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The exact coefficients for an integer matrix without negative eigenvalues, the constant first."""
    d, trace = len(matrix), int(np.trace(matrix))
    bound = max(math.comb(d, k) * trace**k // d**k + 1 for k in range(d + 1))  # equal eigenvalues give the largest
    chosen = primes(2 + (2 * bound).bit_length() // 30)

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"p": part["p"], "rests": [polynomial_modulo(matrix, int(p)) for p in part["p"]]})

    tasks = min(len(chosen), spark.sparkContext.defaultParallelism)
    rests = spark.createDataFrame([(p,) for p in chosen], "p long").repartition(tasks).mapInPandas(run, "p long, rests array<long>").collect()
    modulus, coefficients = 1, [0] * (d + 1)
    for r in rests:
        step = pow(modulus, -1, r.p)
        coefficients = [c + modulus * ((x - c) * step % r.p) for c, x in zip(coefficients, r.rests)]
        modulus *= r.p
    return [c - modulus if 2 * c > modulus else c for c in coefficients]


def roots_above(coefficients: list[int], point: int) -> int:
    """How many roots lie above ``point``. Exact if all roots are real: the sign changes after a shift by ``point``."""
    shifted = list(coefficients)
    for done in range(len(shifted) - 1):
        for k in range(len(shifted) - 2, done - 1, -1):
            shifted[k] += point * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def value(coefficients: list[int], point: int) -> int:
    total = 0
    for c in reversed(coefficients):
        total = total * point + c
    return total


def largest_roots(coefficients: list[int], many: int, top: int) -> tuple[list[int], int]:
    """The largest positive roots, repeated ones repeated, and the number of binary places they are given with.

    ``top`` is not below any root. A root that stands alone in its interval is narrowed down by the polynomial's sign, which changes there.
    """
    places = max(DIGITS - top.bit_length(), 0)
    d = len(coefficients) - 1
    scaled = [c << places * (d - k) for k, c in enumerate(coefficients)]
    roots = []
    for k in range(1, min(many, roots_above(scaled, 0)) + 1):
        low, high, above_low, above_high = 0, top << places, None, 0
        while high - low > 1:
            middle = (low + high) // 2
            if above_low == k and above_high == k - 1:
                v = value(scaled, middle)
                low, high = (low, middle) if v == 0 or (v > 0) == (k % 2 == 1) else (middle, high)
                continue
            above = roots_above(scaled, middle)
            if above >= k:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        roots.append(high)
    return roots, places


def null_vectors(matrix: np.ndarray, root: int, places: int, many: int) -> list[np.ndarray]:
    """``many`` orthogonal unit vectors that ``matrix`` stretches by ``root`` (given with ``places`` binary places), by inverse iteration."""
    d, bits = len(matrix), 2 * DIGITS
    one = 1 << bits
    a = np.array([[(int(x) << places + bits) for x in row] for row in matrix], object)
    a[np.arange(d), np.arange(d)] -= root << bits
    a = a >> root.bit_length()  # entries near one
    order, factors = np.arange(d), np.zeros((d, d), object)
    for k in range(d):
        i = k + int(np.abs(a[k:, k]).argmax())
        a[[k, i]], factors[[k, i]], order[[k, i]] = a[[i, k]], factors[[i, k]], order[[i, k]]
        a[k, k] = a[k, k] or 1
        factors[k + 1 :, k] = (a[k + 1 :, k] << bits) // a[k, k]
        a[k + 1 :, k:] -= factors[k + 1 :, k, None] * a[k, k:] >> bits
    found: list[np.ndarray] = []
    for j in range(many):
        x = np.array([one // (1 + (i * 7 + j * 3) % 11) for i in range(d)], object)
        for _ in range(3):
            x = x[order]
            for k in range(d):
                x[k + 1 :] -= factors[k + 1 :, k] * x[k] >> bits
            for k in reversed(range(d)):
                x[k] = (x[k] << bits) // a[k, k]
                x[:k] -= a[:k, k] * x[k] >> bits
            for _ in range(2):
                x = x * one // (math.isqrt(int((x * x).sum())) or 1)
                for other in found:
                    x = x - other * (int((x * other).sum()) >> bits) // one
        found.append(x * one // (math.isqrt(int((x * x).sum())) or 1))
    return [np.array([int(e) / one for e in x]) for x in found]


def fit_whitening(rows: DataFrame, components: int = COMPONENTS) -> Whitening:
    """The means and the strongest components of ``vector`` (whole numbers), from all rows.

    Components are numbered by falling variance, with their largest entry positive. Those without any variance
    are left out, so there may be fewer. Roots equal to 192 bits count as one, with any orthogonal components.
    """
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    none = np.zeros(0)
    if not width:
        return Whitening(rows.count(), none.astype(np.int64), [], none.reshape(0, 0), none, none)
    first = rows.agg(*[F.round(F.avg(F.coalesce(F.get("vector", F.lit(i)), F.lit(0)))).cast("long") for i in range(width)]).first()
    centre = np.array(first, np.int64)
    n, left, squares = scatter(rows, centre)
    matrix = n * squares - np.outer(np.array(left, object), np.array(left, object))  # n * n times the covariance
    trace = int(np.trace(matrix))
    if not trace:
        return Whitening(n, centre, left, none.reshape(0, width), none, none)
    roots, places = largest_roots(characteristic_polynomial(rows.sparkSession, matrix), components, trace)
    directions = [v for root in sorted(set(roots), reverse=True) for v in null_vectors(matrix, root, places, roots.count(root))]
    directions = np.array([v * np.sign(v[np.abs(v).argmax()]) for v in directions])
    share = lambda whole: np.array([root / (whole << places) for root in roots])
    return Whitening(n, centre, left, directions, share(n * n), share(trace))


def whiten(rows: DataFrame, fit: Whitening) -> DataFrame:
    """Adds ``whitened`` (an entry for each component) and ``deviation``.

    ``deviation`` is the exact squared distance of ``n * vector`` from the sum of all vectors. ``rows`` has ``vector`` as in
    ``fit_whitening``. Other columns stay; columns of these two names are replaced.
    """
    keep = rows.drop("whitened", "deviation")
    names, width = keep.columns, len(fit.centre)
    means = np.array([x / fit.n for x in fit.left])
    scaled = fit.directions / np.sqrt(fit.variances)[:, None] if width else fit.directions
    biggest = max(map(abs, fit.left), default=0)

    def deviations(z: np.ndarray) -> pa.Array:
        if width * (fit.n * int(np.abs(z).max(initial=0)) + biggest) ** 2 < 1 << 63:
            away = fit.n * z - np.array(fit.left, np.int64)
            return pa.array((away * away).sum(axis=1).astype(np.int64)).cast(pa.decimal128(38, 0))
        away = fit.n * z.astype(object) - np.array(fit.left, object)
        return pa.array([Decimal(x) for x in (away * away).sum(axis=1)], pa.decimal128(38, 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            z = padded(batch.column("vector"), width) - fit.centre
            found = (z - means) @ scaled.T
            offsets = pa.array(np.arange(len(z) + 1, dtype=np.int32) * found.shape[1])
            whitened = pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, whitened, deviations(z)], [*names, "whitened", "deviation"])

    schema = StructType([*keep.schema, StructField("whitened", ArrayType(DoubleType())), StructField("deviation", DecimalType(38, 0))])
    return keep.mapInArrow(run, schema)


def identity_error(whitened: DataFrame, many: int) -> float:
    """The largest difference between the covariance of ``whitened`` and the identity matrix."""
    entry = lambda i: F.get("whitened", F.lit(i))
    pairs = [(i, j) for i in range(many) for j in range(i + 1)]
    if not pairs:
        return 0.0
    found = whitened.agg(*[F.covar_pop(entry(i), entry(j)) for i, j in pairs]).first()
    return max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs))


def whole_numbers(vector: Column) -> Column:
    """Each entry times 1,024, rounded down, plus 100,000."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * 1024).cast("long") + 100_000)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete embedding along the eight strongest components, scaled to unit variance.

    ``deviation`` is null where it is too large for a long.
    """
    rows = tables.embeddings(spark, folder).where(finite(F.col("embedding"))).select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    fit = fit_whitening(rows)
    done = tables.stored(whiten(rows, fit).drop("vector"), "whitened_rows")
    explained = F.lit(fit.explained.tolist()).cast("array<double>")
    return done.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(fit.n).cast("long").alias("n"),
        F.expr("try_cast(deviation as long)").alias("deviation"), "whitened", F.get(explained, F.col("at")).alias("explained"),
        F.lit(identity_error(done, len(fit.variances))).alias("identity_error"),
    )
