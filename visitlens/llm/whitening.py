"""Whitening of embeddings by the exact characteristic polynomial of their scatter.

Vectors are scaled to whole numbers, so their scatter matrix is one of whole numbers too and is summed up
without rounding. Its characteristic polynomial is found modulo many primes, each by reduction to Hessenberg
form in a task of its own, and put together by the Chinese remainder theorem. The roots of the polynomial are
isolated by counting sign changes, which is exact as all of them are real, and then halved down to far more
digits than a double has. Each component spans the null space of the matrix less its root; inverse iteration
with long decimals finds it, also where two eigenvalues almost agree.

Only sums over the vectors reach the driver: as many numbers as the matrix has.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCALE = 1024
COMPONENTS = 8
DIGITS = 80  # of the decimals in inverse iteration
BITS = 96  # of a root behind the binary point
EXACT = 2.0**53


def whole_numbers(vectors: pa.Array, size: int) -> np.ndarray:
    """``floor(SCALE * c)`` of every entry, one row for each vector."""
    return np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False)).astype(np.int64).reshape(-1, size)


def _products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` without rounding, as Python numbers: in doubles as long as every sum is exact."""
    largest = float(np.abs(rows).max(initial=1)) ** 2
    if largest >= EXACT:
        rows = rows.astype(object)
        return rows.T @ rows
    step, out = int(EXACT // largest), np.zeros((rows.shape[1],) * 2, object)
    for a in range(0, len(rows), step):
        part = rows[a : a + step].astype(np.float64)
        out += (part.T @ part).astype(np.int64).astype(object)
    return out


def _sums(size: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            numbers = whole_numbers(batch.column(0), size)
            # With a one before each vector, the products also hold the sums and the number of vectors.
            total += _products(np.hstack([np.ones((len(numbers), 1), np.int64), numbers]))
        i, j = np.triu_indices(size + 1)
        values = pa.array([Decimal(int(x)) for x in total[i, j]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), values], ["i", "j", "value"])

    return read


def _primes(least_product: int) -> list[int]:
    """Primes below 2^31, from the greatest down, until their product exceeds a number."""
    small = [p for p in range(2, 46341) if all(p % q for q in range(2, math.isqrt(p) + 1))]
    found, product, n = [], 1, 2**31 - 1
    while product <= least_product:
        if all(n % p for p in small):
            found.append(n)
            product *= n
        n -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """The characteristic polynomial of a matrix of whole numbers modulo a prime, lowest power first."""
    a, d = (matrix % p).astype(np.int64), len(matrix)
    for m in range(1, d - 1):
        pivots = np.flatnonzero(a[m:, m - 1])
        if not len(pivots):
            continue
        i = m + pivots[0]
        a[[m, i]] = a[[i, m]]
        a[:, [m, i]] = a[:, [i, m]]
        factor = a[m + 1 :, m - 1] * pow(int(a[m, m - 1]), -1, p) % p
        a[m + 1 :] = (a[m + 1 :] - factor[:, None] * a[m] % p) % p
        a[:, m] = (a[:, m] + (a[:, m + 1 :] * factor % p).sum(axis=1)) % p
    # Polynomials of the leading blocks, each from those before it.
    blocks = np.zeros((d + 1, d + 1), np.int64)
    blocks[0, 0] = 1
    for k in range(1, d + 1):
        below, weights = 1, np.zeros(k, np.int64)
        for i in range(k - 1, -1, -1):
            weights[i] = int(a[i, k - 1]) * below % p
            below = below * int(a[i, i - 1]) % p if i else 0
        blocks[k, 1:] = blocks[k - 1, :-1]
        blocks[k] = (blocks[k] - (weights[:, None] * blocks[:k] % p).sum(axis=0)) % p
    return blocks[d]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, lowest power first, for a matrix without negative eigenvalues; one task or more for each few primes."""
    d = len(matrix)
    # The sizes of all coefficients add up to the product of 1 + eigenvalue, largest if these are all equal.
    bound = (int(matrix.trace()) // d + 2) ** d
    primes = _primes(2 * bound)
    shared = spark.sparkContext.broadcast(matrix)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"p": rows["p"], "rest": [polynomial_modulo(shared.value, int(p)).tolist() for p in rows["p"]]})

    rows = spark.createDataFrame([(p,) for p in primes], "p long").repartition(spark.sparkContext.defaultParallelism)
    rests = rows.mapInPandas(reduce, "p long, rest array<long>").collect()
    product, out = math.prod(primes), [0] * (d + 1)
    for p, rest in rests:
        others = product // p
        share = others * pow(others, -1, p)
        out = [x + share * r for x, r in zip(out, rest)]
    return [x - product if (x := value % product) > product // 2 else x for value in out]


def largest_roots(polynomial: list[int], k: int, bits: int = BITS) -> list[int]:
    """The ``k`` largest roots above 0 of a polynomial with real roots only, repeated as often as they occur.

    They are given in units of ``2**-bits``, rounded down.
    """
    d = len(polynomial) - 1
    scaled = [c << bits * (d - i) for i, c in enumerate(polynomial)]

    def above(x: int) -> int:
        """How many roots lie above x: sign changes of the polynomial moved by x."""
        c = scaled[::-1]
        for end in range(d, 0, -1):
            for i in range(1, end + 1):
                c[i] += x * c[i - 1]
        signs = [v > 0 for v in c if v]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def value(x: int) -> int:
        out = 0
        for c in reversed(scaled):
            out = out * x + c
        return out

    known = {0: above(0), (top := 1 << (abs(scaled[-2]) + 1).bit_length()): 0}
    roots = []
    for place in range(1, min(k, known[0]) + 1):
        low, high = max(x for x, n in known.items() if n >= place), min(x for x, n in known.items() if n < place)
        while high - low > 1 and known[low] - known[high] > 1:
            middle = (low + high) // 2
            known[middle] = above(middle)
            low, high = (middle, high) if known[middle] >= place else (low, middle)
        # One root is left between them, so the sign tells on which side of it a number lies.
        sign = value(high)
        if sign == 0:
            low = high
        while high - low > 1:
            middle = (low + high) // 2
            at = value(middle)
            if at == 0 or (at > 0) == (sign > 0):
                high = middle
            else:
                low = middle
        roots.append(low)
    return roots


def null_space(matrix: np.ndarray, root: Decimal, k: int) -> np.ndarray:
    """``k`` orthogonal unit vectors that the matrix stretches by ``root``, as columns."""
    d = len(matrix)
    with localcontext() as context:
        context.prec = DIGITS
        number = np.frompyfunc(lambda x: Decimal(int(x)), 1, 1)
        left = number(matrix)
        left[np.arange(d), np.arange(d)] -= root
        least = Decimal(10) ** (10 - DIGITS) * (1 + abs(left).max())
        order = np.arange(d)
        for m in range(d):
            i = m + int(np.argmax(abs(left[m:, m])))
            left[[m, i]], order[[m, i]] = left[[i, m]], order[[i, m]]
            if abs(left[m, m]) < least:
                left[m, m] = least
            left[m + 1 :, m] /= left[m, m]
            left[m + 1 :, m + 1 :] -= np.outer(left[m + 1 :, m], left[m, m + 1 :])
        found = number(np.random.default_rng(1).integers(-1000, 1000, (d, k)))
        for _ in range(4):
            found = found[order]
            for m in range(d):
                found[m + 1 :] -= np.outer(left[m + 1 :, m], found[m])
            for m in range(d - 1, -1, -1):
                found[m] = (found[m] - (left[m, m + 1 :, None] * found[m + 1 :]).sum(axis=0)) / left[m, m]
            for j in range(k):
                for _ in range(2):
                    for i in range(j):
                        found[:, j] -= (found[:, i] @ found[:, j]) * found[:, i]
                    found[:, j] /= (found[:, j] @ found[:, j]).sqrt()
        return found.astype(np.float64)


@dataclass
class Whitening:
    """What the vectors taught: their number and sums, the components as columns, and the roots of ``n * n * V``."""

    size: int
    n: int
    sums: np.ndarray
    components: np.ndarray
    roots: np.ndarray
    trace: float


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is there and has finite entries only, as doubles."""
    entries = F.col(column).cast("array<double>")
    return vectors.withColumn(column, entries).where(F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))


def fit(vectors: DataFrame, column: str, k: int = COMPONENTS) -> Whitening | None:
    """Learn the ``k`` strongest components of usable vectors; None without vectors."""
    spark = vectors.sparkSession
    size = (vectors.agg(F.max(F.size(column))).first()[0]) or 0
    if not size:
        return None
    parts = vectors.where(F.size(column) == size).select(column).mapInArrow(_sums(size), "i long, j long, value decimal(38,0)")
    total = np.zeros((size + 1, size + 1), object)
    for i, j, value in parts.groupBy("i", "j").agg(F.sum("value")).collect():
        total[i, j] = total[j, i] = int(value)
    n, sums = total[0, 0], total[0, 1:]
    matrix = n * total[1:, 1:] - np.outer(sums, sums)
    roots = largest_roots(characteristic_polynomial(spark, matrix), k)
    shared = spark.sparkContext.broadcast(matrix)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for root, times in zip(rows["root"], rows["times"]):
                with localcontext() as context:
                    context.prec = DIGITS
                    exact = Decimal(root) / (1 << BITS)
                yield pd.DataFrame({"root": root, "vector": null_space(shared.value, exact, int(times)).T.tolist()})

    # Roots that agree in all their digits share one null space.
    kinds = [(str(root), roots.count(root)) for root in dict.fromkeys(roots)]
    tasks = spark.createDataFrame(kinds, "root string, times int").repartition(max(1, len(kinds)))
    found = sorted(tasks.mapInPandas(solve, "root string, vector array<double>").collect(), key=lambda r: -int(r[0]))
    components = np.array([v for _, v in found]).reshape(-1, size).T
    values = np.array([int(r) / 2**BITS for r in roots])
    return Whitening(size, n, sums, components, values, float(matrix.trace()))


def _apply(model: Whitening, column: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch = model.components / np.sqrt(model.roots)
        for batch in batches:
            numbers, sums = whole_numbers(batch.column(column), model.size), model.sums
            farthest = model.n * int(np.abs(numbers).max(initial=0)) + max(map(abs, sums))
            if farthest**2 * model.size < 2**63:
                sums = sums.astype(np.int64)
            else:
                numbers = numbers.astype(object)
            apart = numbers * model.n - sums
            deviation = pa.array([x if x < 2**63 else None for x in (apart * apart).sum(axis=1).tolist()], pa.int64())
            white = pa.array(list(apart.astype(np.float64) @ stretch), pa.list_(pa.float64()))
            kept = [name for name in batch.schema.names if name != column]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), deviation, white], [*kept, "deviation", "whitened"])

    return read


def whiten(vectors: DataFrame, column: str = "embedding", k: int = COMPONENTS) -> tuple[DataFrame, Whitening | None]:
    """The rows with usable vectors, these replaced by their strength along the ``k`` main components.

    Adds ``whitened``, whose entries have variance 1 and no correlation, and ``deviation``, the squared distance
    from the mean times ``n * n`` in whole numbers (null where a long can't hold it); columns with these names are
    replaced. Rows whose vector is null or has null or infinite entries or NaN are left out, and so are those of
    other than the greatest length. Repeated rows count each. Directions without any variance have no component,
    so equal vectors give an empty ``whitened``. Without usable vectors the result is empty.
    """
    good = usable(vectors, column).drop("deviation", "whitened")
    model = fit(good, column, k)
    schema = T.StructType([f for f in good.schema.fields if f.name != column])
    schema = schema.add("deviation", "long").add("whitened", T.ArrayType(T.DoubleType()))
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema), None
    return good.where(F.size(column) == model.size).mapInArrow(_apply(model, column), schema), model


def identity_error(rows: DataFrame, k: int) -> float:
    """How far the covariance of ``whitened`` lies from the identity: the largest difference of an entry."""
    entries = [F.col("whitened")[i] for i in range(k)]
    apart = [F.abs(F.covar_pop(entries[i], entries[j]) - int(i == j)) for i in range(k) for j in range(i + 1)]
    return max(rows.agg(*apart).first(), default=0.0)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main components of all embeddings, one row for each embedding and component."""
    rows, model = whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding"))
    rows = rows.checkpoint()
    k = len(model.roots) if model else 0
    shares = F.array(*[F.lit(float(x) / model.trace) for x in model.roots]) if k else F.array(F.lit(0.0))
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n if model else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(identity_error(rows, k) if k else 0.0).alias("identity_error"),
    )
