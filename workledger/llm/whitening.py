"""Whitening of vectors with principal components from exact arithmetic.

The scatter matrix of whole-number vectors is a matrix of integers, summed exactly by
Spark.  Its characteristic polynomial is found modulo many primes, one task row each,
by reduction to Hessenberg form, and put together by the Chinese remainder theorem.
A symmetric matrix has only real eigenvalues, so the sign changes of the shifted
polynomial count those above any point, equal ones included; halving intervals
isolates each eigenvalue to any precision.  Its components come from inverse iteration,
which solves towards the null space of the matrix less the eigenvalue.

All but the sums and the projection of the rows depends on the number of dimensions
alone.  It is meant for up to a few hundred.
"""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.llm.vectors import is_finite, matrix, whole_steps
from workledger.session import cut_lineage
from workledger.sources.tables import read_table

LARGEST_PRIME = (1 << 31) - 1
# Digits (of base 2) behind the point: of eigenvalues, and of the arithmetic that finds components.
ROOT_BITS, SOLVE_BITS = 64, 256
LIMB = 48


def product_sums(rows: DataFrame, width: int) -> np.ndarray:
    """Exact sums of products over all rows of each two entries of (1, vector), as Python integers."""

    def sums(batches):
        total = np.zeros((width + 1, width + 1), object)
        for batch in batches:
            entries = np.column_stack([np.ones(len(batch), np.int64), matrix(batch["vector"], width)])
            largest = max(int(entries.max()), -int(entries.min()))
            # Doubles add exactly below 2**53.
            step = (1 << 53) // largest**2
            for start in range(0, len(entries), step or len(entries)):
                some = entries[start : start + (step or len(entries))].astype(float if step else object)
                product = some.T @ some
                total = total + (product.astype(np.int64) if step else product).astype(object)
        i, j = np.triu_indices(width + 1)
        values = total[i, j]
        # Sums may need more digits than a decimal has, so they travel in three parts.
        low, mid, high = values & (1 << LIMB) - 1, values >> LIMB & (1 << LIMB) - 1, values >> 2 * LIMB
        yield pd.DataFrame({"i": i, "j": j, "low": low.astype(np.int64), "mid": mid.astype(np.int64), "high": high.astype(np.int64)})

    part = lambda name: F.sum(F.col(name).cast("decimal(38,0)")).alias(name)
    parts = rows.mapInPandas(sums, "i int, j int, low long, mid long, high long").groupBy("i", "j").agg(part("low"), part("mid"), part("high"))
    out = np.zeros((width + 1, width + 1), object)
    for r in parts.collect():
        out[r["i"], r["j"]] = out[r["j"], r["i"]] = int(r["low"]) + (int(r["mid"]) << LIMB) + (int(r["high"]) << 2 * LIMB)
    return out


def primes_below(limit: int, bits: float) -> list[int]:
    """The largest primes up to ``limit``, below 2**31, whose product has more than ``bits`` binary digits."""

    def is_prime(n: int) -> bool:
        # These four bases decide every number below 3.2 * 10**9.
        odd = (n - 1) >> (twos := ((n - 1) & (1 - n)).bit_length() - 1)
        for base in (2, 3, 5, 7):
            x = pow(base, odd, n)
            if x in (1, n - 1):
                continue
            if not any((x := x * x % n) == n - 1 for _ in range(twos - 1)):
                return False
        return True

    found, n = [], limit | 1
    while bits >= 0:
        if is_prime(n):
            found.append(n)
            bits -= math.log2(n)
        n -= 2
    return found


def polynomial_modulo(square: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients, constant term first, of the characteristic polynomial modulo a prime below 2**31."""
    h = (square % prime).astype(np.int64)
    size = len(h)
    for k in range(1, size - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        pivot = k + below[0]
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        # Clear the column below the subdiagonal, with the matching change of columns.
        times = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, prime) % prime
        h[k + 1 :] = (h[k + 1 :] - times[:, None] * h[k] % prime) % prime
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * times % prime).sum(axis=1)) % prime
    leading = np.zeros((size + 1, size + 1), np.int64)  # polynomials of the leading blocks
    leading[0, 0] = 1
    for k in range(size):
        grown = np.roll(leading[k], 1) - h[k, k] * leading[k] % prime
        chain = 1
        for i in range(k - 1, -1, -1):
            chain = chain * int(h[i + 1, i]) % prime
            grown -= int(h[i, k]) * chain % prime * leading[i] % prime
        leading[k + 1] = grown % prime
    return leading[size]


def characteristic_polynomial(spark: SparkSession, scatter: np.ndarray) -> list[int]:
    """Exact coefficients, constant term first, for a positive semidefinite matrix of integers."""
    size = len(scatter)
    # The coefficients add up to the product of (1 + eigenvalue), greatest where all are equal.
    bits = size * math.log2(1 + int(scatter.trace()) / size) + 2
    primes = primes_below(LARGEST_PRIME, bits)

    def residues(batches):
        for batch in batches:
            yield pd.DataFrame({"prime": batch["prime"], "residues": [polynomial_modulo(scatter, int(p)) for p in batch["prime"]]})

    rows = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(min(len(primes), spark.sparkContext.defaultParallelism), "prime")
    found = {r["prime"]: r["residues"] for r in rows.mapInPandas(residues, "prime long, residues array<long>").collect()}
    value, modulus = [0] * (size + 1), 1
    for p in primes:
        back = pow(modulus, -1, p)
        value = [v + modulus * ((r - v) * back % p) for v, r in zip(value, found[p])]
        modulus *= p
    return [v - modulus if v > modulus // 2 else v for v in value]


def largest_roots(polynomial: list[int], most: int) -> tuple[list[int], int]:
    """Up to ``most`` positive roots, largest first and repeated by multiplicity, of a
    polynomial that has only real roots: whole multiples of 2**-digits, and the digits."""
    while polynomial and polynomial[0] == 0:
        polynomial = polynomial[1:]
    degree = len(polynomial) - 1
    if degree < 1:
        return [], 0
    # No root is below constant / linear term.
    digits = ROOT_BITS + max(abs(polynomial[1]).bit_length() - abs(polynomial[0]).bit_length() + 1, 0)
    scaled = [c << digits * (degree - k) for k, c in enumerate(polynomial)]

    def above(point: int) -> int:
        """How many roots are greater, by the sign changes of the polynomial moved to the point."""
        moved = scaled.copy()
        for k in range(degree):
            for j in range(degree - 1, k - 1, -1):
                moved[j] += point * moved[j + 1]
        signs = [c > 0 for c in moved if c]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def is_odd_above(point: int) -> bool:
        value = 0
        for c in reversed(scaled):
            value = value * point + c
        return value < 0

    total = abs(polynomial[-2]) << digits
    found, work = [], [(0, total, degree, 0)]
    while work and len(found) < most:
        low, high, above_low, above_high = work.pop()
        inside = above_low - above_high
        if not inside:
            continue
        while high - low > 1 + (low >> ROOT_BITS):
            middle = (low + high) // 2
            if inside == 1:
                # One root is left, so the sign tells on which side it lies.
                low, high = (middle, high) if is_odd_above(middle) != bool(above_high % 2) else (low, middle)
                continue
            above_middle = above(middle)
            if above_low > above_middle > above_high:
                work += [(low, middle, above_low, above_middle), (middle, high, above_middle, above_high)]
                break
            low, high = (middle, high) if above_middle == above_low else (low, middle)
        else:
            found += [high] * inside
    return found[:most], digits


def eigenvectors(scatter: np.ndarray, roots: list[int], digits: int) -> np.ndarray:
    """A unit eigenvector in each column, by inverse iteration with long fixed-point numbers."""
    size, trace = len(scatter), int(scatter.trace())
    found = np.zeros((size, len(roots)))
    start = np.random.default_rng(0)
    for k, root in enumerate(roots):
        rows = (scatter << SOLVE_BITS) // trace
        rows[np.diag_indices(size)] -= (root << SOLVE_BITS - digits if digits <= SOLVE_BITS else root >> digits - SOLVE_BITS) // trace
        # Equal eigenvalues share a space, so a component starts and stays across the earlier ones of that space.
        close = [j for j in range(k) if roots[j] - root <= root >> 40]
        across = lambda v: v - found[:, close] @ (found[:, close].T @ v)
        vector = across(start.standard_normal(size))
        for _ in range(2):
            vector = _solve(rows, vector)
            vector = across(across(vector / np.linalg.norm(vector)))
            vector /= np.linalg.norm(vector)
        found[:, k] = vector
    return found


def _solve(square: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The direction that ``square`` maps to ``right``; a zero pivot counts as the smallest number."""
    size = len(square)
    whole = np.array([int(x * (1 << 60)) << SOLVE_BITS - 60 for x in right], object)
    rows = np.column_stack([square, whole])
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(rows[k:, k])))
        rows[[k, pivot]] = rows[[pivot, k]]
        rows[k, k] = rows[k, k] or 1
        times = (rows[k + 1 :, k] << SOLVE_BITS) // rows[k, k]
        rows[k + 1 :, k:] -= times[:, None] * rows[k, k:] >> SOLVE_BITS
    out = np.zeros(size, object)
    for k in range(size - 1, -1, -1):
        out[k] = ((rows[k, size] - (int(rows[k, k + 1 : size] @ out[k + 1 :]) >> SOLVE_BITS)) << SOLVE_BITS) // rows[k, k]
    most = max(abs(x) for x in out) or 1
    return np.array([x / most for x in out])


def whitened(rows: DataFrame, components: int = 32) -> DataFrame:
    """Each row's whitened components: uncorrelated over all rows, each with variance 1.

    ``rows`` has ``vec_id`` and ``vector`` (array of long); further columns are ignored.
    Returns for each row and component (from 1, by falling variance): ``vec_id``,
    ``component``, ``n`` (number of rows), ``deviation`` (exact: the sum over dimensions
    of the square of n * x less the dimension's sum; null beyond 38 digits), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error`` (how far
    the covariance of the result is from the identity, at most).

    Rows whose vector is null or holds a null take no part; repeated rows count each time.
    Vectors of different length count as ending in zeros.  Components without any variance
    can't be whitened and are left out, so equal vectors alone, or no rows, give no result.
    """
    spark = rows.sparkSession
    rows = rows.where(F.forall("vector", lambda x: x.isNotNull())).select("vec_id", "vector")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    sums = product_sums(rows, width)
    n, totals = int(sums[0, 0]), sums[0, 1:]
    scatter = n * sums[1:, 1:] - np.outer(totals, totals)
    roots, digits = largest_roots(characteristic_polynomial(spark, scatter), components) if scatter.any() else ([], 0)
    axes = eigenvectors(scatter, roots, digits)
    # The scatter is n * n times the covariance.
    spread = np.array([math.sqrt(r / (n * n << digits)) for r in roots])
    explained = [r / (int(scatter.trace()) << digits) for r in roots]

    def project(batches):
        for batch in batches:
            vectors = matrix(batch["vector"], width)
            most = n * max(int(vectors.max()), -int(vectors.min())) + max(map(abs, totals))
            kind = np.int64 if width * most**2 < 1 << 63 else object
            away = n * vectors.astype(kind) - totals.astype(kind)
            squares = [Decimal(int(d)) if d < 10**38 else None for d in (away * away).sum(axis=1)]
            yield pd.DataFrame({"vec_id": batch["vec_id"], "deviation": squares, "w": list((away / n).astype(float) @ axes / spread)})

    schema = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, deviation decimal(38,0), w array<double>"
    if not roots:
        done, error = spark.createDataFrame([], schema), 0.0
    else:
        done = cut_lineage(rows.mapInPandas(project, schema))
        error = float(np.abs(_covariance(done, n, len(roots)) - np.eye(len(roots))).max())
    return done.select("vec_id", "deviation", F.posexplode("w").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.lit(explained).cast("array<double>"), F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def _covariance(done: DataFrame, n: int, size: int) -> np.ndarray:
    """Covariance of the centred columns ``w``, summed task by task."""

    def sums(batches):
        total = np.zeros((size, size))
        for batch in batches:
            some = np.stack(batch["w"])
            total += some.T @ some
        yield pd.DataFrame({"i": range(size), "row": list(total)})

    parts = done.mapInPandas(sums, "i int, row array<double>").select("i", F.posexplode("row").alias("j", "x")).groupBy("i", "j").agg(F.sum("x").alias("x"))
    out = np.zeros((size, size))
    for r in parts.collect():
        out[r["i"], r["j"]] = r["x"] / n
    return out


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 32 main components of every embedding, whitened.

    Entries count as floor(64 * c).  A common offset would change nothing, as every
    figure is taken from the mean.
    """
    rows = read_table(spark, base, "embeddings").where(is_finite("embedding")).select("vec_id", whole_steps("embedding", 64).alias("vector"))
    return whitened(rows, 32).withColumn("deviation", F.expr("try_cast(deviation as long)"))
