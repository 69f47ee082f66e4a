"""Approximate nearest neighbours by a hierarchical k-means tree.

The tree is fitted on a bounded sample and small enough to ship everywhere;
every vector is indexed in the leaf it falls into. A query walks the tree
best-bin-first: a priority queue always opens the closest node seen so far.
How many leaves a query visits is calibrated: sample queries are answered
exactly over all rows, and visits are widened until the target recall is met.

The largest inner product is a smallest distance once every vector gets one
more coordinate that brings it to the length of the longest; queries get a zero
there.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class Tree:
    """Nested k-means centres; ``leaf_of`` and ``leaves_by_distance`` speak of leaf numbers."""

    def __init__(self, points: np.ndarray, branching: int, leaf_points: int, seed: int = 7):
        self.centres: list[np.ndarray] = []
        self.children: list[list[int]] = []  # a negative child is leaf -1 - child
        self.leaf_count = 0
        self._rng = np.random.default_rng(seed)
        self._grow(points, branching, leaf_points)

    def _grow(self, points: np.ndarray, branching: int, leaf_points: int) -> int:
        centres, owner = k_means(points, branching, self._rng)
        node = len(self.centres)
        self.centres.append(centres)
        self.children.append([])
        for i in range(len(centres)):
            inside = points[owner == i]
            if len(inside) > leaf_points and len(centres) > 1:
                self.children[node].append(self._grow(inside, branching, leaf_points))
            else:
                self.leaf_count += 1
                self.children[node].append(-self.leaf_count)
        return node

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Leaf that every point falls into."""
        leaves = np.zeros(len(points), np.int64)
        todo = [(0, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            nearest = distances(points[rows], self.centres[node]).argmin(1)
            for i, child in enumerate(self.children[node]):
                inside = rows[nearest == i]
                if child < 0:
                    leaves[inside] = -1 - child
                elif len(inside):
                    todo.append((child, inside))
        return leaves

    def leaves_by_distance(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in the order in which a best-bin-first search opens them."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield -1 - node
                continue
            for distance, child in zip(distances(query[None], self.centres[node])[0].tolist(), self.children[node]):
                heapq.heappush(queue, (distance, child))


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every centre."""
    return (points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1)


def k_means(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Centres, at most ``k`` and none empty, and the centre of every point."""
    distinct = np.unique(points, axis=0)
    centres = distinct[rng.permutation(len(distinct))[:k]]
    for _ in range(rounds):
        owner = distances(points, centres).argmin(1)
        used, owner = np.unique(owner, return_inverse=True)
        sums = np.zeros((len(used), points.shape[1]))
        np.add.at(sums, owner, points)
        centres = sums / np.bincount(owner)[:, None]
    return centres, distances(points, centres).argmin(1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def best_of(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
            k: int, least: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every query its ``k`` best of some vectors: (query row, vector row, score).

    Scores below a query's ``least`` may be left out.
    Ties go to the smaller id. A matrix product may round equal vectors
    differently, so it only preselects; scores are summed alike for all.
    """
    rough = queries @ vectors.T
    rough[query_ids[:, None] == ids] = -np.inf
    bar = kth_best(rough, k)
    if least is not None:
        bar = np.maximum(bar, least)
    bar = bar - 1e-9 * (1 + np.abs(queries).sum(1) * np.abs(vectors).max())
    at, of = np.nonzero((rough >= bar[:, None]) & (rough > -np.inf))
    scores = np.einsum("ij,ij->i", queries[at], vectors[of])
    return top_rows(at, of, scores, ids[of], k)


def kth_best(scores: np.ndarray, k: int) -> np.ndarray:
    """The k-th largest score of every row, minus infinity where there are fewer."""
    place = scores.shape[1] - k
    return np.partition(scores, place, axis=1)[:, place] if place >= 0 else np.full(len(scores), -np.inf)


def top_rows(at, of, scores, ids, k):
    """Keep the ``k`` best rows of every group ``at``."""
    order = np.lexsort((ids, -scores, at))
    at, of, scores = at[order], of[order], scores[order]
    first = np.searchsorted(at, at)
    keep = np.arange(len(at)) - first < k
    return at[keep], of[keep], scores[keep]


def usable(vector: str) -> F.Column:
    """Whether a vector is there, has only finite components and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95,
                       sample_rows: int = 8192, calibration_queries: int = 200, branching: int = 16,
                       leaf_points: int = 64, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product, for every query.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id. A query never finds rows of its own id, and finds fewer
    than ``k`` only where there are fewer. Rows whose id or vector is null, or
    whose vector is zero or holds null or non-finite components, take no part.
    All vectors must have one dimension. ``sample_rows`` and
    ``calibration_queries`` bound what the driver gathers, at any input size.
    """
    spark = vectors.sparkSession
    pick = lambda df: df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")).where(
        F.col("id").isNotNull() & usable("vector"))
    rows, asked = pick(vectors), pick(queries)
    found = "query_id long, vec_id long, score double"
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    count, longest, least, most = rows.agg(
        F.count("*"), F.sqrt(F.max(square)), F.min(F.size("vector")), F.max(F.size("vector"))).first()
    result = "query_id long, rank int, vec_id long, score double"
    if not count:
        return spark.createDataFrame([], result)
    if least != most:
        raise ValueError(f"vectors have between {least} and {most} components")

    def sampled(df: DataFrame, size: int, of: int) -> tuple[np.ndarray, np.ndarray]:
        share = min(1.0, size / max(of, 1))
        part = df.where(F.xxhash64("id", F.lit(3)) / F.lit(2.0**64) + 0.5 <= share).limit(2 * size).toArrow()
        part = part if len(part) else df.limit(1).toArrow()
        if not len(part):
            return np.zeros(0, np.int64), np.zeros((0, 0))
        return np.asarray(part["id"]), _matrix(part["vector"].combine_chunks())

    def lifted(points: np.ndarray) -> np.ndarray:
        points = points / longest
        return np.c_[points, np.sqrt(np.maximum(0, 1 - (points**2).sum(1)))]

    point_ids, points = sampled(rows, sample_rows, count)
    tree = Tree(lifted(points), branching, leaf_points)
    shared = spark.sparkContext.broadcast(tree)  # as large as the sample allows
    known = spark.sparkContext.broadcast((point_ids, points, tree.leaf_of(lifted(points))))
    test_ids, test = sampled(asked, calibration_queries, asked.count())
    if not len(test):
        return spark.createDataFrame([], result)

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                matrix = _matrix(batch.column(1))
                at, of, scores = best_of(test_ids, test, np.asarray(batch.column(0)), matrix, k)
                leaves = shared.value.leaf_of(lifted(matrix[np.unique(of)]))
                yield pa.record_batch([pa.array(at), batch.column(0).take(pa.array(of)), pa.array(scores),
                                       pa.array(leaves[np.searchsorted(np.unique(of), of)])],
                                      ["query_id", "vec_id", "score", "leaf"])

    def top(df: DataFrame) -> DataFrame:
        nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return df.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)

    truth = top(rows.mapInArrow(exact, found + ", leaf long")).select("query_id", "leaf").toArrow()
    places = np.zeros((len(test), tree.leaf_count), np.int64)
    for i, query in enumerate(test):
        order = list(tree.leaves_by_distance(np.append(query / longest, 0.0)))
        places[i, order] = np.arange(len(order))
    needed = np.sort(places[np.asarray(truth["query_id"]), np.asarray(truth["leaf"])])
    visits = int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]) + 1 if len(needed) else tree.leaf_count

    def by_leaf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                matrix = _matrix(batch.column(1))
                yield from blocks(shared.value.leaf_of(lifted(matrix)), np.arange(len(matrix)),
                                  np.asarray(batch.column(0)), matrix)

    def blocks(leaves, of, ids, matrix):
        order = np.argsort(leaves, kind="stable")
        leaves, of = leaves[order], of[order]
        starts = np.flatnonzero(np.r_[True, leaves[1:] != leaves[:-1]])
        parts = [of[a:b] for a, b in zip(starts, [*starts[1:], len(of)])]
        yield pa.record_batch([pa.array(leaves[starts]), pa.array([ids[p].tobytes() for p in parts]),
                               pa.array([matrix[p].tobytes() for p in parts])], ["leaf", "ids", "matrix"])

    sizes = dict(rows.mapInArrow(by_leaf, "leaf long, ids binary, matrix binary").groupBy("leaf").agg(
        F.sum(F.octet_length("ids") / 8)).collect())  # one row per leaf

    def least_scores(ids: np.ndarray, matrix: np.ndarray, opened: np.ndarray) -> np.ndarray:
        """What the sample offers in the leaves that a query opens: no worse row can be among its best."""
        point_ids, points, leaves = known.value
        near = matrix @ points.T
        near[(ids[:, None] == point_ids) | ~opened[:, leaves]] = -np.inf
        return kth_best(near, k)

    def visited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                matrix, leaves, of = _matrix(batch.column(1)), [], []
                for i, query in enumerate(matrix):
                    reached = 0
                    for n, leaf in enumerate(shared.value.leaves_by_distance(np.append(query / longest, 0.0))):
                        if n >= visits and reached > k:
                            break
                        reached += sizes.get(leaf, 0)
                        leaves.append(leaf)
                        of.append(i)
                ids = np.asarray(batch.column(0))
                opened = np.zeros((len(ids), shared.value.leaf_count), bool)
                opened[of, leaves] = True
                bars = np.concatenate([least_scores(ids[i:i + 512], matrix[i:i + 512], opened[i:i + 512])
                                       for i in range(0, len(ids), 512)])
                # the bar travels as one more coordinate
                yield from blocks(np.array(leaves), np.array(of), ids, np.c_[matrix, bars])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, size = [], 0
        for batch in batches:
            for query_ids, query, ids, matrix in zip(*(c.to_pylist() for c in batch.columns)):
                query_ids, ids = np.frombuffer(query_ids, np.int64), np.frombuffer(ids, np.int64)
                query = np.frombuffer(query).reshape(len(query_ids), -1)
                at, of, scores = best_of(query_ids, np.ascontiguousarray(query[:, :-1]), ids,
                                         np.frombuffer(matrix).reshape(len(ids), -1), k, query[:, -1])
                kept.append((query_ids[at], ids[of], scores))
                size += len(at)
                if size > 1 << 20:
                    kept = [_merge(kept, k)]
                    size = len(kept[0][0])
                    if size > 1 << 19:
                        yield pa.record_batch([*map(pa.array, kept[0])], ["query_id", "vec_id", "score"])
                        kept, size = [], 0
        if kept:
            yield pa.record_batch([*map(pa.array, _merge(kept, k))], ["query_id", "vec_id", "score"])

    indexed = rows.mapInArrow(by_leaf, "leaf long, ids binary, matrix binary")
    wanted = asked.mapInArrow(visited, "leaf long, query_ids binary, queries binary")
    hits = wanted.join(indexed, "leaf").select("query_ids", "queries", "ids", "matrix").mapInArrow(search, found)
    return top(hits).select("query_id", "rank", "vec_id", "score")


def _merge(parts, k):
    queries, ids, scores = map(np.concatenate, zip(*parts))
    return top_rows(queries, ids, scores, ids, k)
