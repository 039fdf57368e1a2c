"""Approximate nearest neighbours by cross-polytope hashing with exact reranking."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keymend.operators.materialize import materialize

#: Vectors of one hash cell are handed on in blocks of at most this many.
BLOCK = 1024
_BLOCKS = "table_no int, cell int, ids binary, vectors binary"
_PAIRS = "query_id long, vec_id long, score double"


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of the rows; their length is a power of two."""
    n, width = x.shape
    step = 1
    while step < width:
        x = x.reshape(n, width // (2 * step), 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], 2).reshape(n, width)
        step *= 2
    return x / np.sqrt(width)


def signed_axes(x: np.ndarray, table: int, probes: int = 1, seed: int = 11) -> np.ndarray:
    """The `probes` signed axes nearest to each vector after the table's pseudo-rotation.

    The rotation is three rounds of random signs and a Hadamard transform; vectors are padded
    with zeros to a power of two. Axis i is cell i, its opposite i + width.
    """
    width = 1 << max(0, (x.shape[1] - 1).bit_length())
    y = np.zeros((len(x), width))
    y[:, :x.shape[1]] = x
    signs = np.random.default_rng([seed, table]).choice([-1.0, 1.0], (3, width))
    for s in signs:
        y = hadamard(y * s)
    probes = min(probes, 2 * width)
    return np.argpartition(np.concatenate([-y, y], axis=1), probes - 1, axis=1)[:, :probes]


def _packer(tables: int, probes: int, all_cells: bool = False) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column(0).to_numpy()
            x = batch.column(1).flatten().to_numpy().reshape(len(ids), -1)
            level = x / np.abs(x).max(1, keepdims=True)  # the nearest axis doesn't depend on the length
            out = []
            for table in range(tables):
                cells = signed_axes(level, table, probes)
                if all_cells:
                    cells = np.tile(np.arange(2 * (1 << max(0, (x.shape[1] - 1).bit_length()))), (len(ids), 1))
                row = np.repeat(np.arange(len(ids)), cells.shape[1])
                cells = cells.ravel()
                order = np.argsort(cells, kind="stable")
                cuts = np.flatnonzero(np.diff(cells[order])) + 1
                for group in np.split(order, cuts):
                    for a in range(0, len(group), BLOCK):
                        rows = row[group[a:a + BLOCK]]
                        out.append((table, int(cells[group[0]]), ids[rows].tobytes(), x[rows].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
                names=["table_no", "cell", "ids", "vectors"])

    return pack


def _nearest(k: int) -> Callable:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for q_ids, q, ids, x in zip(*[c.to_pylist() for c in batch.columns]):
                q_ids, ids = np.frombuffer(q_ids, np.int64), np.frombuffer(ids, np.int64)
                q, x = np.frombuffer(q).reshape(len(q_ids), -1), np.frombuffer(x).reshape(len(ids), -1)
                some = max(1, (1 << 21) // x.size)  # queries at a time, for bounded memory
                for a in range(0, len(q), some):
                    far = np.sqrt(((q[a:a + some, None] - x) ** 2).sum(2))
                    far[q_ids[a:a + some, None] == ids] = np.inf
                    limit = np.partition(far, k - 1, axis=1)[:, k - 1:k] if len(ids) > k else np.inf
                    row, col = np.nonzero((far <= limit) & (far < np.inf))
                    found.append((q_ids[a + row], ids[col], far[row, col]))
            if not found:
                continue
            query, near, far = (np.concatenate(c) for c in zip(*found))
            order = np.lexsort((near, far, query))  # the batch's k nearest of each query, once each
            query, near, far = query[order], near[order], far[order]
            new = np.append(True, (np.diff(query) != 0) | (np.diff(near) != 0))
            query, near, far = query[new], near[new], far[new]
            at = np.arange(len(query)) - np.searchsorted(query, query)
            keep = at < k
            yield pa.RecordBatch.from_arrays([pa.array(query[keep]), pa.array(near[keep]), pa.array(far[keep])], names=["query_id", "vec_id", "score"])

    return compare


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, tables: int = 8, probes: int = 12,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k nearest vectors by Euclidean distance.

    Every vector is indexed in `tables` hash tables, each of which cuts the sphere into one
    cell per signed axis. A query looks into its `probes` nearest cells of each table, and
    what lies there is compared exactly, in blocks, in double precision. More probes find
    more of the true neighbours. A query that finds fewer than k that way is compared with
    all vectors. Equal distances rank by id; a vector isn't its own neighbour.

    Vectors that are null or zero, hold null or non-finite components, or differ in length
    from most vectors take no part. Without any, the result is empty.
    """
    def usable(df: DataFrame) -> DataFrame:
        x = F.col(f"`{vector_col}`").cast("array<double>")
        whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
        return df.select(F.col(f"`{id_col}`").cast("long").alias("id"), x.alias("x")).where(whole & F.col("id").isNotNull())

    vectors, queries = usable(vectors), usable(queries)
    length = vectors.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = F.lit(length["n"] if length else 0)
    vectors, queries = vectors.where(F.size("x") == length), queries.where(F.size("x") == length)

    def search(queries: DataFrame, tables: int, probes: int, all_cells: bool = False) -> DataFrame:
        index = vectors.mapInArrow(_packer(tables, 1), _BLOCKS)
        asked = queries.mapInArrow(_packer(tables, probes, all_cells), _BLOCKS).select(
            "table_no", "cell", F.col("ids").alias("q_ids"), F.col("vectors").alias("q"))
        pairs = asked.join(index, ["table_no", "cell"]).select("q_ids", "q", "ids", "vectors")
        found = pairs.mapInArrow(_nearest(k), _PAIRS).distinct()
        best = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    found = materialize(search(queries, tables, probes))
    full = found.where(F.col("rank") == k).select("query_id")
    short = materialize(queries.join(full, F.col("id") == F.col("query_id"), "left_anti"))
    rest = search(short, 1, 1, all_cells=True)
    return found.join(short, F.col("query_id") == F.col("id"), "left_anti").unionByName(rest).select("query_id", "rank", "vec_id", "score")
