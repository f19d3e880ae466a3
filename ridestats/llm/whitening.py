"""Whitening of embeddings by principal components, from exact integer sums.

The covariance of two dimensions follows from variances alone:
2 cov(a, b) = var(a + b) - var(a) - var(b). So the tasks only add up squared
centred values, one sum for each dimension and one for each pair of dimensions
added together. Entries are turned into whole numbers first and centred by whole
numbers near their means, so the sums are exact, whatever the order of the rows
or the number of tasks. The driver gets one row of sums per pair of dimensions
and never a vector.

Vectors that are null or hold a null or an entry that is not finite are left out.
Entries are taken from -524288 to 524288; larger ones count as these. Vectors of
another length than most have none of the missing entries and are left out too.
Repeated rows count as often as they stand there. A component along which the
vectors do not differ has no scale, so nothing is divided by it: its whitened
values are null. Without vectors there are no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType, StructField, StructType

from ridestats.tasks import ship_by_value

SCALE = 1024  # steps of an entry per unit
SHIFT = 100_000  # makes usual entries positive
LARGEST = 1 << 29  # steps of the largest entry

_SUMS = "first int, second int, total decimal(38,0), squares decimal(38,0)"


def usable(vector: str | Column) -> Column:
    """True for a vector whose entries are all there and finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~bad


def _whole(vectors: pa.Array) -> np.ndarray:
    """A column of equally long vectors as a matrix of whole numbers."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64)
    steps = np.floor(SCALE * values.clip(-LARGEST, LARGEST)).clip(-LARGEST, LARGEST)
    return steps.astype(np.int64).reshape(len(vectors), -1) + SHIFT


def _exact_sum(values: np.ndarray, squared: bool) -> np.ndarray:
    """Column sums of whole numbers, or of their squares, added up in blocks that cannot overflow."""
    top = max(int(np.abs(values).max(initial=0)), 1) ** (2 if squared else 1)
    block = max((1 << 62) // top, 1)
    total = np.zeros(values.shape[1], dtype=object)
    for first in range(0, len(values), block):
        part = values[first : first + block]
        total = total + (part * part if squared else part).sum(axis=0).astype(object)
    return total


def _add_up(centre: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that gives one row of sums per dimension and, around a centre, per pair of dimensions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], tuple[int, int]] = {}

        def add(first: int, seconds: range, values: np.ndarray) -> None:
            squares = _exact_sum(values, True) if centre is not None else [0] * len(seconds)
            for second, total, square in zip(seconds, _exact_sum(values, False), squares):
                old = sums.get((first, second), (0, 0))
                sums[first, second] = (old[0] + int(total), old[1] + int(square))

        for batch in batches:
            x = _whole(batch.column(0))
            if not len(x):
                continue
            if centre is None:
                add(0, range(x.shape[1]), x)
                continue
            x -= centre
            for k in range(x.shape[1]):
                # The dimension itself stands for its pair with itself.
                pairs = x[:, k:] + x[:, k : k + 1]
                pairs[:, 0] = x[:, k]
                add(k, range(k, x.shape[1]), pairs)
        rows = [(*at, *found) for at, found in sums.items()]
        columns = list(zip(*rows)) if rows else [[], [], [], []]
        kinds = [pa.int32(), pa.int32(), pa.decimal128(38, 0), pa.decimal128(38, 0)]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["first", "second", "total", "squares"])

    return run


def _sums(vectors: DataFrame, centre: np.ndarray | None) -> dict[tuple[int, int], tuple[int, int]]:
    parts = vectors.mapInArrow(_add_up(centre), _SUMS)
    found = parts.groupBy("first", "second").agg(F.sum("total").alias("total"), F.sum("squares").alias("squares"))
    return {(r["first"], r["second"]): (int(r["total"]), int(r["squares"])) for r in found.collect()}


@dataclass
class Whitening:
    """What whitens a vector: number of vectors, sums of the dimensions, components in columns, their variances."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    @property
    def has_scale(self) -> np.ndarray:
        """Which components have a variance above the rounding errors of the largest one."""
        return self.variances > self.variances.max(initial=0) * len(self.sums) * np.finfo(float).eps


def covariance(n: int, sums: dict[tuple[int, int], tuple[int, int]]) -> np.ndarray:
    """The covariance matrix of the dimensions, each entry rounded once, from the sums of dimensions and pairs."""
    size = 1 + max(k for k, _ in sums)
    # n * n times the variance of each dimension and of each pair added together, as whole numbers
    spread = {at: n * squares - total * total for at, (total, squares) in sums.items()}
    found = np.empty((size, size))
    for (a, b), both in spread.items():
        entry = both if a == b else Fraction(both - spread[a, a] - spread[b, b], 2)
        found[a, b] = found[b, a] = float(Fraction(entry) / (n * n))
    return found


def fitting_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector can be used and has the most frequent length, of equally frequent ones the largest."""
    rows = rows.where(usable(vector))
    lengths = rows.groupBy(F.size(vector).alias("length")).count()
    most = lengths.agg(F.max_by("length", F.struct("count", "length"))).first()[0]
    return rows.where(F.size(vector) == F.lit(most))


def fit(rows: DataFrame, vector: str, n_components: int) -> Whitening | None:
    """The principal components of all vectors of ``rows``, as ``fitting_vectors`` gives them; None without any."""
    vectors = rows.select(vector)
    n = vectors.count()
    if not n:
        return None
    totals = _sums(vectors, None)
    sums = [totals[0, k][0] for k in range(len(totals))]
    centre = np.array([round(Fraction(s, n)) for s in sums], dtype=np.int64)
    matrix = covariance(n, _sums(vectors, centre))
    variances, components = np.linalg.eigh(matrix)
    order = np.argsort(-variances, kind="stable")[:n_components]
    trace = float(np.trace(matrix))
    explained = variances[order] / trace if trace else np.zeros(len(order))
    return Whitening(n, sums, components[:, order], variances[order].clip(0), explained.clip(0))


def whitener(model: Whitening) -> Callable[[str | Column], Column]:
    """A function of a vector column that gives its ``whitened`` values and its ``deviation``.

    The deviation is the sum of (n * x - sum of x) squared over the dimensions, exact; null beyond 38 digits.
    """
    n, limit = model.n, 10**38
    sums = np.array(model.sums, dtype=object)
    means = [divmod(s, n) for s in model.sums]
    whole, rest = np.array([m for m, _ in means], dtype=np.int64), np.array([r / n for _, r in means])
    scale = np.where(model.has_scale, np.sqrt(model.variances), 1.0)
    has_scale, components = model.has_scale, model.components
    kind = StructType([StructField("whitened", ArrayType(DoubleType())), StructField("deviation", DecimalType(38, 0))])

    @F.arrow_udf(kind)
    def whitened(vectors: pa.Array) -> pa.Array:
        x = _whole(vectors) if len(vectors) else np.empty((0, len(sums)), dtype=np.int64)
        found = ((x - whole) - rest) @ components / scale
        missing = np.broadcast_to(~has_scale, found.shape).ravel()
        values = pa.array(found.ravel(), mask=missing)
        far = int(np.abs(x - whole).max(initial=0)) + 1
        if (far * n) ** 2 * len(sums) < 1 << 63:  # fits 64 bits, as usual
            away = n * (x - whole) - np.array([r for _, r in means], dtype=np.int64)
            deviation = (away * away).sum(axis=1).tolist()
        else:
            deviation = [d if d < limit else None for d in ((n * x.astype(object) - sums) ** 2).sum(axis=1)]
        ends = pa.array(np.arange(len(x) + 1) * found.shape[1], pa.int32())
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(ends, values), pa.array(deviation, pa.decimal128(38, 0))], ["whitened", "deviation"]
        )

    return whitened


def identity_error(rows: DataFrame, whitened: str, model: Whitening) -> float:
    """How far the covariance of the whitened values of ``rows`` is from the identity, at its worst entry."""
    used = np.flatnonzero(model.has_scale)
    if not len(used):
        return 0.0
    pairs = [(a, b) for a in used.tolist() for b in used.tolist() if a <= b]
    entries = rows.agg(*(F.covar_pop(F.col(whitened)[a], F.col(whitened)[b]) for a, b in pairs)).first()
    return max(abs(entry - (a == b)) for entry, (a, b) in zip(entries, pairs))


ship_by_value(__name__)
