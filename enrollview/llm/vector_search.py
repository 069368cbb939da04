"""Nearest vectors by cosine with collision-counting hashing.

Every block of vectors keeps one sorted array of projections per hash
function. A query opens a window around its own projection in each array and
widens all windows step by step. A vector that lies in enough windows is
compared exactly. Queries stop widening when their nearest vectors are closer
than any vector outside the windows is likely to be.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 48
#: A vector is compared once it lies in this share of a query's windows.
COLLISION_SHARE = 0.6
#: Half the width of a window at distance 1, and how much wider each step is.
HALF_WIDTH, WIDENING = 1.0, 1.5
FIRST_DISTANCE = 0.15
BLOCK_VECTORS = 20_000
#: Queries that a task holds while it searches one block.
BATCH_QUERIES = 50_000
#: Queries whose windows are found together.
QUERIES_AT_A_TIME = 256


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class CollisionIndex:
    """Sorted projections of unit vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors, self.units = ids, vectors, _unit(vectors).astype(np.float32)
        self.axes = np.random.default_rng(3).standard_normal((vectors.shape[1], PROJECTIONS)).astype(np.float32)
        projected = (self.units @ self.axes).T
        self.order = np.argsort(projected, axis=1, kind="stable")
        self.sorted = np.take_along_axis(projected, self.order, 1)

    def _windows(self, places: np.ndarray, half: float) -> tuple[list[list[int]], list[list[int]]]:
        """First and last rank of every query's window in every array."""
        sides = ((places - half, "left"), (places + half, "right"))
        low, high = (np.stack([np.searchsorted(row, edge[:, p], side) for p, row in enumerate(self.sorted)], 1) for edge, side in sides)
        return low.tolist(), high.tolist()

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(query, ids, cosines) of the ``k`` nearest vectors found, nearest first, ties to the smaller id."""
        units = _unit(queries).astype(np.float32)
        places = units @ self.axes
        steps = [FIRST_DISTANCE]
        while steps[-1] * HALF_WIDTH < 2 * np.abs(self.sorted).max():
            steps.append(steps[-1] * WIDENING)
        for first in range(0, len(queries), QUERIES_AT_A_TIME):
            some = slice(first, first + QUERIES_AT_A_TIME)
            windows = [self._windows(places[some], HALF_WIDTH * distance) for distance in steps]
            for i, query_id in enumerate(query_ids[some]):
                checked, scores = self._search(query_id, units[first + i], steps, [(low[i], high[i]) for low, high in windows], k)
                # All that single precision cannot tell from the k-th are compared exactly.
                close = checked[scores >= np.sort(scores)[-k:][0] - 1e-5] if len(scores) else checked
                exact = _cosines(self.vectors[close], queries[first + i])
                best = np.lexsort([self.ids[close], -exact])[:k]
                yield first + i, self.ids[close[best]], exact[best]

    def _search(self, query_id: int, unit: np.ndarray, steps: list[float], windows: list, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows compared with a query and their cosines."""
        collisions, open_to_check = np.zeros(len(self.ids), np.uint8), self.ids != query_id
        checked, scores = np.zeros(0, np.int64), np.zeros(0, np.float32)
        low, high = windows[0][0], windows[0][0]
        for distance, (wider_low, wider_high) in zip(steps, windows):
            for order, start, left, right, end in zip(self.order, wider_low, low, high, wider_high):
                collisions[order[start:left]] += 1
                collisions[order[right:end]] += 1
            low, high = wider_low, wider_high
            new = np.flatnonzero(open_to_check & (collisions >= COLLISION_SHARE * PROJECTIONS))
            open_to_check[new] = False
            checked, scores = np.concatenate([checked, new]), np.concatenate([scores, self.units[new] @ unit])
            if len(scores) >= k and 2 - 2 * np.partition(scores, -k)[-k] <= distance**2:
                break
        return checked, scores


def _cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosines in double precision, summed in the same order for every vector."""
    norms = np.sqrt((vectors * vectors).sum(1)) * np.sqrt((query * query).sum())
    return (vectors * query).sum(1) / norms


def _search_block(k: int):
    def search(block: pa.Table, batch: pa.Table) -> pa.Table:
        rows = ([], [], [])
        if block.num_rows and batch.num_rows:
            index = CollisionIndex(block["vec_id"].to_numpy(), _matrix(block["embedding"]))
            query_ids = batch["vec_id"].to_numpy()
            for q, ids, scores in index.nearest(query_ids, _matrix(batch["embedding"]), k):
                for column, values in zip(rows, (np.repeat(query_ids[q], len(ids)), ids, scores)):
                    column.append(values)
        joined = [np.concatenate(x) if x else np.zeros(0) for x in rows]
        return pa.table({"query_id": pa.array(joined[0], pa.int64()), "vec_id": pa.array(joined[1], pa.int64()), "score": pa.array(joined[2], pa.float64())})

    return search


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest other vectors of each query: query_id, rank, vec_id, score (cosine), ties to the smaller vec_id.

    ``vectors`` has vec_id and embedding; ``is_query`` picks the queries among
    them. Rows without vec_id and vectors that are null, zero or hold a null or
    non-finite component take no part; vectors of different lengths are not
    compared. Repeated rows are one vector. A query with fewer than ``k`` others
    gets all of them.
    """
    parts = vectors.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    parts = parts.withColumn("length", F.size("embedding"))
    n_vectors, n_queries = parts.agg(F.count("*"), F.count_if(is_query)).first()
    n_blocks, n_batches = max(1, -(-n_vectors // BLOCK_VECTORS)), max(1, -(-n_queries // BATCH_QUERIES))
    block, batch = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)), F.pmod(F.xxhash64("vec_id", F.lit("batch")), F.lit(n_batches))
    every_block, every_batch = (F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))) for n in (n_blocks, n_batches))
    # Every block of vectors meets every batch of queries in one task.
    blocks = parts.dropDuplicates(["vec_id"]).withColumn("block", block).withColumn("batch", every_batch)
    batches = parts.filter(is_query).dropDuplicates(["vec_id"]).withColumn("batch", batch).withColumn("block", every_block)
    met = blocks.groupBy("length", "block", "batch").cogroup(batches.groupBy("length", "block", "batch"))
    found = met.applyInArrow(_search_block(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
