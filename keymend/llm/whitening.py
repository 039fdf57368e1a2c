"""Whiten vectors: turn them onto their main directions, each with variance 1 and none correlated.

Spark sums the products of all centred vectors. What is left is a square table as wide as a vector,
which is factored on its own: by a Cholesky factor with pivots, whose columns are then rotated until
they stand at right angles. Their directions are the components, their lengths the variances.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keymend.llm.batches import map_batches
from keymend.operators.materialize import materialize

#: Vectors worked on at once.
CHUNK = 4096


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """A factor whose product with its transpose is the matrix; its rows stay in the matrix's order.

    The largest remaining variance comes first. The factor ends where only rounding is left.
    """
    rest, columns = scatter.astype(float).copy(), []
    least = len(rest) * np.finfo(float).eps * max(rest.diagonal().max(initial=0), 0)
    while len(columns) < len(rest):
        pivot = int(np.argmax(rest.diagonal()))
        if not rest[pivot, pivot] > least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        rest[pivot, :] = rest[:, pivot] = 0
        columns.append(column)
    return np.stack(columns, axis=1) if columns else np.zeros((len(rest), 0))


def rotate_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are at right angles (one-sided Jacobi).

    In each step all columns are paired off and turned together; after a sweep every two have met.
    """
    turned = factor.copy()
    seats = np.arange(turned.shape[1] + turned.shape[1] % 2)
    half = len(seats) // 2
    for _ in range(sweeps):
        widest = 0.0
        for _ in range(len(seats) - 1):
            left, right = seats[:half], seats[half:][::-1]
            real = np.maximum(left, right) < turned.shape[1]
            a, b = turned[:, left[real]], turned[:, right[real]]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            angle = np.abs(ab) / np.sqrt(np.maximum(aa * bb, np.finfo(float).tiny))
            widest = max(widest, angle.max(initial=0))
            ratio = (bb - aa) / np.where(ab == 0, 1, 2 * ab)
            tangent = np.where(ab == 0, 0, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)))
            cosine = 1 / np.hypot(1, tangent)
            sine = cosine * tangent
            turned[:, left[real]], turned[:, right[real]] = cosine * a - sine * b, sine * a + cosine * b
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
        if widest < 1e-15 * max(len(factor), 10):
            break
    return turned


@dataclass
class Whitening:
    """What whitening needs: the fitted vectors' number and sums, and components by falling variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """n times each vector less the sums, in whole numbers of any size."""
        largest = max(int(np.abs(vectors).max(initial=0)), 1) * self.n * 2
        return vectors * self.n - self.sums if largest < 2**62 else vectors.astype(object) * self.n - self.sums.astype(object)

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        """Centred vectors, each along every component in units of its standard deviation."""
        return (self.deviations(vectors) / self.n).astype(float) @ self.components / np.sqrt(self.variances)


def to_whole_numbers(df: DataFrame, vector_col: str, per_unit: int = 64, shift: int = 1_000_000) -> DataFrame:
    """Replace each vector by floor(per_unit * entry) + shift, as longs.

    Left out are rows whose vector is null, empty or holds a null, NaN or infinity, and rows whose vector
    isn't as long as most others. Entries beyond 2**60 count as that.
    """
    vector, far = F.col(f"`{vector_col}`"), F.lit(2.0**60)
    usable = df.where(F.size(vector) > 0).where(F.forall(vector, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False))))
    length = usable.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    numbers = F.transform(vector, lambda v: F.floor(F.greatest(F.least(v.cast("double") * per_unit, far), -far)).cast("long") + shift)
    return usable.where(F.size(vector) == (length[0] if length else 0)).withColumn(vector_col, numbers)


def _chunks(batches: Iterator[pa.RecordBatch], at: int, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for first in range(0, batch.num_rows, CHUNK):
            part = batch.slice(first, CHUNK)
            yield part, part.column(at).flatten().to_numpy().reshape(-1, width)


def _product_sum(vectors: DataFrame, width: int, rows: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all vectors of the outer product of what `rows` makes of each.

    A task sends one row for each line of its sum, and a line's rows are added up in one group.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, part in _chunks(batches, 0, width):
            made = rows(part)
            total = made.T @ made if total is None else total + made.T @ made
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], names=["line", "sums"])

    def added(group: pa.Table) -> pa.Table:
        sums = np.sum([s.values.to_numpy() for s in group.column("sums")], axis=0)
        return pa.table({"line": group.column("line")[:1], "sums": pa.array([sums], pa.list_(pa.float64()))})

    schema = "line int, sums array<double>"
    lines = vectors.mapInArrow(partial, schema).groupBy("line").applyInArrow(added, schema).toArrow().sort_by("line")
    return np.stack([s.values.to_numpy() for s in lines.column("sums")])


def fit_whitening(df: DataFrame, vector_col: str, components: int = 16) -> Whitening:
    """Learn to whiten whole-number vectors from each different vector once.

    Vectors are arrays of longs of one length, without nulls. Only a square table as wide as a vector
    comes to the driver. Directions without any variance give no component, so there may be fewer
    than asked for. Without vectors there are none, and whitening gives no rows.
    """
    different = materialize(df.select(F.col(f"`{vector_col}`").alias("x")).distinct())
    sums = different.select(F.posexplode("x")).groupBy("pos").agg(F.count("col"), F.sum(F.col("col").cast("decimal(38,0)"))).orderBy("pos").collect()
    if not sums:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    n, total = sums[0][1], [int(s[2]) for s in sums]
    exact = np.array(total, np.int64 if max(map(abs, total)) < 2**62 else object)
    blank = Whitening(n, exact, np.eye(len(total)), np.ones(len(total)), np.ones(len(total)))
    scatter = _product_sum(different, len(total), blank.whiten)
    turned = rotate_columns(pivoted_cholesky(scatter))
    lengths = np.sqrt((turned * turned).sum(0))
    order = [i for i in np.argsort(-lengths, kind="stable") if lengths[i] > 0][:components]
    variances = lengths[order] ** 2 / n
    model = Whitening(n, exact, turned[:, order] / lengths[order], variances, variances * n / max(np.trace(scatter), np.finfo(float).tiny))
    if order:  # centred vectors have a mean of exactly 0, and so do whitened ones
        covariance = _product_sum(different, len(total), model.whiten) / n
        model.identity_error = float(np.abs(covariance - np.eye(len(order))).max())
    return model


def whiten(df: DataFrame, model: Whitening, id_col: str, vector_col: str) -> DataFrame:
    """(id, component, deviation, whitened) for every row and component, numbered from 1.

    `deviation` is the exact sum of squares of n times the vector less the sums of all fitted ones, a
    decimal, or null beyond 38 digits. Repeated ids and null ids give their rows each.
    """
    shared, width = df.sparkSession.sparkContext.broadcast(model), len(model.components)
    chosen = df.where(F.lit(model.n > 0)).select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").alias("x"))
    schema = chosen.limit(0).selectExpr("id", "1 as component", "cast(0 as decimal(38,0)) as deviation", "cast(0 as double) as whitened").schema

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        count = len(fitted.variances)
        for part, vectors in _chunks(batches, 1, width):
            apart = fitted.deviations(vectors)
            if apart.dtype != object and float(np.abs(apart).max(initial=0)) ** 2 * width >= 2**62:
                apart = apart.astype(object)
            squares = [v if v < 10**38 else None for v in (apart * apart).sum(1).tolist()]
            rows = np.repeat(np.arange(len(vectors)), count)
            yield pa.RecordBatch.from_arrays([
                part.column(0).take(pa.array(rows)), pa.array(np.tile(np.arange(1, count + 1), len(vectors)), pa.int32()),
                pa.array(squares, pa.decimal128(38, 0)).take(pa.array(rows)), pa.array(fitted.whiten(vectors).ravel())], names=["id", "component", "deviation", "whitened"])

    return map_batches(chosen, whitened, schema)
