"""Whitening of embeddings by an exact characteristic polynomial.

Entries are integers, so the scatter matrix of a table of any size is exact. Its
characteristic polynomial is computed modulo many primes, by reduction to
Hessenberg form, and put together by Chinese remaindering. All its roots are real,
so the sign changes of its shifted coefficients count the roots above any number.
Counting and bisection give each root to far more digits than a double holds. The
components are the null vectors of the matrix less each root, by inverse iteration
with decimals.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Entries are taken apart into digits of this size, whose products add up exactly in doubles.
DIGIT_BITS, AT_ONCE = 20, 1 << 13
#: Roots are found to this many bits, components with this many decimal digits.
ROOT_BITS, DIGITS = 128, 50
PRIMES_PER_TASK = 16


@dataclass
class Whitening:
    """Centre, components and their variances, fitted to ``n`` vectors of ``size`` integers."""

    n: int
    size: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def _vectors(frame: pd.DataFrame, size: int) -> np.ndarray:
    return np.array(frame["x"].tolist(), np.int64).reshape(len(frame), size)


def _products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` as Python integers of any size."""
    digits = []
    while len(x) and np.abs(x).max() >> DIGIT_BITS:
        digits.append((x & (1 << DIGIT_BITS) - 1).astype(float))
        x = x >> DIGIT_BITS
    digits.append(x.astype(float))
    total = np.zeros((x.shape[1],) * 2, object)
    for i, a in enumerate(digits):
        for j, b in enumerate(digits):
            for k in range(0, len(x), AT_ONCE):
                part = (a[k:k + AT_ONCE].T @ b[k:k + AT_ONCE]).astype(np.int64).astype(object)
                total += part << DIGIT_BITS * (i + j)
    return total


def scatter(vectors: DataFrame) -> tuple[int, list[int], np.ndarray]:
    """Number, sums and n² times the covariance of the vectors ``x``, all exact.

    Every task sends one row for each pair of dimensions, whatever its number of
    vectors. Vectors of another length than most have are left out.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for frame in frames:
            for size, part in frame.groupby(frame["x"].map(len)):
                x = np.column_stack([_vectors(part, size), np.ones(len(part), np.int64)])
                totals[size] = totals.get(size, 0) + _products(x)
        for size, total in totals.items():
            i, j = np.triu_indices(size + 1)
            yield pd.DataFrame({"size": size, "i": i, "j": j, "v": [Decimal(v) for v in total[i, j]]})

    sums = (vectors.select("x").mapInPandas(run, "size int, i int, j int, v decimal(38,0)")
            .groupBy("size", "i", "j").agg(F.sum("v").alias("v")))
    counts = sums.where("i = size AND j = size")
    most = counts.orderBy(F.desc("v"), F.desc("size")).first()
    if most is None:
        return 0, [], np.zeros((0, 0), object)
    size, n = most["size"], int(most["v"])
    total = np.zeros((size + 1, size + 1), object)
    for r in sums.where(F.col("size") == size).collect():
        total[r["i"], r["j"]] = total[r["j"], r["i"]] = int(r["v"])
    s = total[:size, size]
    return n, s.tolist(), n * total[:size, :size] - np.outer(s, s)


def _primes(below: int, product: int) -> list[int]:
    """Primes under ``below``, from the largest on, until they multiply to more than ``product``."""
    found, p = [], below - 1 | 1
    while product > 0:
        p -= 2
        if all(pow(a, p - 1, p) == 1 for a in (2, 3, 5, 7)) and _is_prime(p):
            found.append(p)
            product //= p
    return found


def _is_prime(p: int) -> bool:
    return bool((p % np.arange(3, int(p ** 0.5) + 1, 2)).all())


def polynomials_modulo(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """The characteristic polynomial of an integer matrix modulo each prime, x⁰ first."""
    n, many = len(matrix), np.arange(len(primes))
    q = primes[:, None]
    h = np.array([(matrix % int(p)).astype(np.int64) for p in primes]).reshape(len(primes), n, n)
    for k in range(1, n - 1):
        # Bring a nonzero entry below the diagonal, then clear the rest of its column.
        pivot = k + (h[:, k:, k - 1] != 0).argmax(axis=1)
        h[many, pivot], h[:, k] = h[:, k].copy(), h[many, pivot]
        h[many, :, pivot], h[:, :, k] = h[:, :, k].copy(), h[many, :, pivot]
        inverse = np.array([pow(int(a), -1, int(p)) if a else 0
                            for a, p in zip(h[:, k, k - 1], primes, strict=True)])
        factor = h[:, k + 1:, k - 1] * inverse[:, None] % q
        h[:, k + 1:] = (h[:, k + 1:] - factor[:, :, None] * h[:, None, k] % q[:, None]) % q[:, None]
        h[:, :, k] = (h[:, :, k] + (h[:, :, k + 1:] * factor[:, None] % q[:, None]).sum(axis=2)) % q
    p = np.zeros((n + 1, len(primes), n + 1), np.int64)
    p[0, :, 0] = 1
    for k in range(1, n + 1):
        p[k, :, 1:] = p[k - 1, :, :-1]
        p[k] = (p[k] - h[:, k - 1, k - 1, None] * p[k - 1]) % q
        chain = np.ones(len(primes), np.int64)
        for i in range(k - 1, 0, -1):
            chain = chain * h[:, i, i - 1] % primes
            p[k] = (p[k] - (h[:, i - 1, k - 1] * chain % primes)[:, None] * p[i - 1]) % q
    return p[n]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The coefficients of det(x - matrix), x⁰ first; tasks share out the primes."""
    norm = 1 + max(sum(abs(int(v)) for v in row) for row in matrix)
    primes = _primes(1 << 31, 2 * (norm + 1) ** len(matrix))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for k in range(0, len(frame), PRIMES_PER_TASK):
                some = frame["prime"].to_numpy()[k:k + PRIMES_PER_TASK]
                yield pd.DataFrame({"prime": some, "c": list(polynomials_modulo(matrix, some))})

    tasks = -(-len(primes) // PRIMES_PER_TASK)
    rows = (spark.createDataFrame(pd.DataFrame({"prime": primes})).repartition(tasks)
            .mapInPandas(run, "prime long, c array<long>").collect())
    value, modulus = [0] * (len(matrix) + 1), 1
    for r in rows:
        inverse = pow(modulus, -1, r["prime"])
        value = [v + modulus * ((c - v) * inverse % r["prime"])
                 for v, c in zip(value, r["c"], strict=True)]
        modulus *= r["prime"]
    return [v - modulus if 2 * v > modulus else v for v in value]


def _roots_above(polynomial: list[int], x: int) -> int:
    """How many roots exceed ``x``: exact for polynomials whose roots are all real."""
    c = polynomial[::-1]
    signs = []
    for end in range(len(c), 0, -1):
        for i in range(1, end):
            c[i] += x * c[i - 1]
        signs.append(c[end - 1])
    signs = [v > 0 for v in signs if v]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def _value(polynomial: list[int], x: int) -> int:
    total = 0
    for c in reversed(polynomial):
        total = total * x + c
    return total


def largest_roots(polynomial: list[int], most: int) -> list[tuple[int, int]]:
    """The ``most`` largest positive roots times 2 ** ROOT_BITS, and how often each occurs.

    The roots are all real and none is negative. They are right to ROOT_BITS
    bits; those that agree so far count as one.
    """
    degree = len(polynomial) - 1
    scaled = [c << ROOT_BITS * (degree - i) for i, c in enumerate(polynomial)]
    # A part (low, high] holds ``count`` roots, and ``above`` are larger; the sum of all is a bound.
    high = -polynomial[-2] << ROOT_BITS
    parts = [(0, high, _roots_above(scaled, 0), 0)]
    found, left = [], most
    while parts and left > 0:
        low, high, count, above = parts.pop()
        if not count:
            continue
        if high - low <= max(1, low >> ROOT_BITS):
            found.append((high, count))
            left -= count
            continue
        middle = (low + high) // 2
        if count > 1:
            upper = _roots_above(scaled, middle) - above
            parts += [(low, middle, count - upper, above + upper), (middle, high, upper, above)]
            continue
        # Between a single root and the next larger one, the sign follows from their number.
        value = _value(scaled, middle)
        parts.append((low, middle, 1, above) if value == 0 or (value > 0) == (above % 2 == 0)
                     else (middle, high, 1, above))
    return found


def null_vectors(matrix: np.ndarray, root: int, count: int) -> np.ndarray:
    """``count`` orthonormal columns that a symmetric matrix scales by ``root`` / 2 ** ROOT_BITS."""
    n = len(matrix)
    with decimal.localcontext(prec=DIGITS):
        to_decimal = np.vectorize(Decimal, otypes=[object])
        a = to_decimal(matrix)
        a[np.diag_indices(n)] -= Decimal(root) / (1 << ROOT_BITS)
        tiny = Decimal(max(1, root >> ROOT_BITS)).scaleb(10 - DIGITS)
        b = to_decimal(np.random.default_rng(n).integers(1, 10 ** 6, (n, count)).astype(object))
        order = []
        for k in range(n):
            pivot = k + int(np.argmax(np.abs(a[k:, k])))
            a[[k, pivot]] = a[[pivot, k]]
            order.append(pivot)
            a[k, k] = a[k, k] if abs(a[k, k]) > tiny else tiny
            a[k + 1:, k] /= a[k, k]
            a[k + 1:, k + 1:] -= np.outer(a[k + 1:, k], a[k, k + 1:])
        for _ in range(2):
            for k, pivot in enumerate(order):
                b[[k, pivot]] = b[[pivot, k]]
            for k in range(n):
                b[k + 1:] -= np.outer(a[k + 1:, k], b[k])
            for k in reversed(range(n)):
                b[k] = (b[k] - a[k, k + 1:] @ b[k + 1:]) / a[k, k]
            for j in range(count):
                for _ in range(2):
                    b[:, j] = b[:, j] - b[:, :j] @ (b[:, :j].T @ b[:, j]) if j else b[:, j]
                    b[:, j] = b[:, j] / (b[:, j] @ b[:, j]).sqrt()
        return b.astype(float)


def components_of(spark: SparkSession, matrix: np.ndarray, roots: list[tuple[int, int]]) -> np.ndarray:
    """The unit components of all roots as columns, in their order; one task for each root."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for place, root, count in frame.itertuples(index=False):
                vectors = null_vectors(matrix, int(root), count)
                yield pd.DataFrame({"place": place, "j": range(count), "v": list(vectors.T)})

    rows = pd.DataFrame([(i, str(r), c) for i, (r, c) in enumerate(roots)],
                        columns=["place", "root", "count"])
    found = (spark.createDataFrame(rows, "place int, root string, count int").repartition(len(rows))
             .mapInPandas(run, "place int, j int, v array<double>").collect())
    return np.array([r["v"] for r in sorted(found, key=lambda r: (r["place"], r["j"]))]).T


def fit_whitening(vectors: DataFrame, most: int = 32) -> Whitening:
    """Fit up to ``most`` components to the integer vectors ``x``, by falling variance.

    Directions without any variance are no components. Without vectors, or when
    all are the same, there are none.
    """
    spark = vectors.sparkSession
    n, sums, matrix = scatter(vectors)
    size, trace = len(sums), sum(np.diag(matrix).tolist())
    if not trace:
        return Whitening(n, size, sums, np.zeros((size, 0)), np.zeros(0), 0.0)
    roots = largest_roots(characteristic_polynomial(spark, matrix), most)
    components = components_of(spark, matrix, roots)[:, :most]
    variances = [r / (n * n << ROOT_BITS) for r, count in roots for _ in range(count)][:most]
    return Whitening(n, size, sums, components, np.array(variances), trace / n ** 2)


def whiten(vectors: DataFrame, key: str, model: Whitening) -> DataFrame:
    """Project integer vectors ``x`` on the components, each scaled to unit variance.

    Returns ``key``, ``whitened`` and ``deviation``, the exact sum of squares of
    n times an entry less the sum of its dimension. Vectors of another length
    than the model's are left out.
    """
    scaled = model.components / np.sqrt(model.variances)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x = _vectors(frame, model.size)
            small = model.size * (2 * model.n * (int(np.abs(x).max(initial=0)) + 1)) ** 2 < 1 << 63
            centred = x.astype(np.int64 if small else object) * model.n - np.array(
                model.sums, np.int64 if small else object)
            yield pd.DataFrame({
                key: frame[key], "whitened": list((centred / model.n).astype(float) @ scaled),
                "deviation": [Decimal(int(v)) for v in (centred ** 2).sum(axis=1)]})

    kind = vectors.schema[key].dataType.simpleString()
    return vectors.where(F.size("x") == model.size).select(key, "x").mapInPandas(
        run, f"`{key}` {kind}, whitened array<double>, deviation decimal(38,0)")


def identity_error(whitened: DataFrame) -> float | None:
    """The largest absolute entry of the covariance of ``whitened`` less the identity."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for frame in frames:
            if len(frame):
                w = np.column_stack([np.stack(frame["whitened"].tolist()), np.ones(len(frame))])
                total = total + w.T @ w
        if not np.isscalar(total):
            i, j = np.indices(total.shape).reshape(2, -1)
            yield pd.DataFrame({"i": i, "j": j, "v": total.ravel()})

    sums = whitened.select("whitened").mapInPandas(run, "i int, j int, v double").groupBy("i", "j")
    found = {(r["i"], r["j"]): r["v"] for r in sums.agg(F.sum("v").alias("v")).collect()}
    size = int(len(found) ** 0.5) - 1
    if size < 1:
        return None
    total = np.array([[found[i, j] for j in range(size + 1)] for i in range(size + 1)]) / found[size, size]
    mean = total[:size, size]
    return float(np.abs(total[:size, :size] - np.outer(mean, mean) - np.eye(size)).max())


def integer_vectors(table: DataFrame, key: str, vector: str, scale: float) -> DataFrame:
    """``key`` and ``x``, the entries of ``vector`` times ``scale``, rounded down.

    Rows whose vector is NULL or empty or holds NULL or non-finite entries are dropped.
    """
    def coded(e: Column) -> Column:
        e = e.cast("double") * scale
        return F.when(F.abs(e) < float(1 << 62), F.floor(e))

    x = F.transform(vector, coded)
    return table.where((F.size(x) > 0) & ~F.exists(x, F.isnull)).select(key, x.alias("x"))


def whiten_embeddings(vectors: DataFrame, key: str, most: int = 32) -> DataFrame:
    """Fit a whitening to the integer vectors ``x`` and apply it; one row per vector and component.

    Returns ``key``, ``component`` (from 1, by falling variance), ``n`` vectors,
    ``deviation`` (see :func:`whiten`), ``whitened``, ``explained`` (the component's
    share of the variance) and ``identity_error``. Repeated rows are kept. A table
    without vectors, or with equal ones only, gives no rows.
    """
    model = fit_whitening(vectors, most)
    rows = whiten(vectors, key, model)
    share = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    return rows.select(
        key, "deviation", F.posexplode("whitened").alias("_place", "whitened")).select(
        key, (F.col("_place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        "deviation", "whitened", F.get(share, F.col("_place")).alias("explained"),
        F.lit(identity_error(rows)).cast("double").alias("identity_error"))
