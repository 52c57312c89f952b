"""Nearest neighbours by inner product, searched in balanced posting lists.

Centroids and the search's reach are fitted to a bounded sample; then every
vector is indexed. A vector between several centroids goes to the list of each.
A graph over the centroids, held in memory by each task, finds the lists near a
vector. The walk over it keeps a beam of near centroids open, so that it gets
past one that is nearer than all its neighbours. A query's lists are all that
are at most a certain ratio farther away than the nearest one; the ratio is the
smallest with which the walk reached the wanted recall on the sample. Long lists
are searched in blocks, so none has to fit a task. Blocks of several lists share
a task, which returns the best vectors of each query over all of them.

Vectors get one more component that makes all of them equally long. Distance
order then equals the order of inner products, whatever the vectors' lengths.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alarmlens.llm.storage import stored

NEIGHBOURS = 20
# Vectors that the index is fitted to, at most, and how many of them share a list.
FIT_VECTORS = 20_000
LIST_VECTORS = 400
# Vectors of the sample whose neighbours are looked up to fit the ratio. Clustered ones miss together, so few would mislead.
FIT_QUERIES = 1000
# A vector joins up to so many lists, if they are hardly farther than its nearest.
MOST_LISTS = 3
BOUNDARY_RATIO = 1.15
# Centroids that the walk over the graph keeps open at least.
BEAM = 16
# A ratio that takes in every list, and the least distance that ratios refer to.
EVERY_LIST = 1e200
LEAST_DISTANCE = 1e-12
# Part of the true neighbours in the sample that the search has to reach.
RECALL = 0.96
# Vectors of a list and queries compared at once, and vectors that a task holds.
BLOCK_VECTORS = 8192
TASK_VECTORS = 32_768
BLOCK_QUERIES = 1024


@dataclass(frozen=True)
class Index:
    """Centroids with their neighbours in the graph, the longest vector and the query ratio."""

    centroids: np.ndarray
    graph: np.ndarray
    longest: float
    ratio: float = 1.0

    def distances(self, vectors: np.ndarray, ratio: float) -> np.ndarray:
        """Distance of each vector from the centroids met by a best-first walk over the graph.

        The walk goes on while it has an open centroid that is one of the
        ``BEAM`` nearest so far or within ``ratio`` of the nearest. Centroids
        that it does not meet keep an infinite distance.
        """
        rows, found = np.arange(len(vectors)), np.full((len(vectors), len(self.centroids)), np.inf)
        done = np.zeros(found.shape, dtype=bool)
        next_to = np.zeros(len(vectors), dtype=np.int64)
        beam = min(BEAM, len(self.centroids)) - 1
        while len(rows):
            near = self.graph[next_to]
            row, place = np.nonzero(np.isinf(found[rows[:, None], near]))
            row, new = rows[row], near[row, place]
            gaps = vectors[row] - self.centroids[new]
            found[row, new] = np.sqrt(np.einsum("ij,ij->i", gaps, gaps))
            done[rows, next_to] = True
            met = found[rows]
            ahead = np.where(done[rows], np.inf, met)
            next_to, nearest = ahead.argmin(axis=1), ahead.min(axis=1)
            reach = np.maximum(_reach(met, ratio), np.partition(met, beam, axis=1)[:, beam])
            going = np.isfinite(nearest) & (nearest <= reach)
            rows, next_to = rows[going], next_to[going]
        return found

    def lists(self, vectors: np.ndarray, ratio: float, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Row and list for every list within ``ratio`` of a vector's nearest, the ``most`` nearest at most."""
        found = self.distances(vectors, ratio)
        near = found <= _reach(found, ratio)[:, None]
        if most < found.shape[1]:
            near &= found <= np.partition(found, most - 1, axis=1)[:, most - 1 : most]
        return np.nonzero(near)


def _reach(distances: np.ndarray, ratio: float) -> np.ndarray:
    """The distance up to which lists count, for each row of distances."""
    return ratio * np.maximum(distances.min(axis=1), LEAST_DISTANCE)


def extended(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with the component that brings each to the length ``longest``."""
    rest = np.sqrt(np.maximum(longest**2 - np.einsum("ij,ij->i", vectors, vectors), 0))
    return np.concatenate((vectors, rest[:, None]), axis=1)


def fit_index(vectors: np.ndarray, longest: float, neighbours: int = NEIGHBOURS) -> Index:
    """Fit centroids to a sample by k-means with a penalty on long lists, then the ratio."""
    pick = np.random.default_rng(7)
    vectors = vectors[np.sort(pick.permutation(len(vectors))[:FIT_VECTORS])]
    points = extended(vectors, longest)
    count = max(1, len(points) // LIST_VECTORS)
    centroids = points[pick.choice(len(points), count, replace=False)].copy()
    burden, parts = np.zeros(count), 1 + len(points) // 2_000

    def nearest(burden: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [((centroids**2).sum(axis=1) - 2 * part @ centroids.T + burden).argmin(axis=1) for part in np.array_split(points, parts)]
        )

    for _ in range(10):
        own = nearest(burden)
        sizes = np.bincount(own, minlength=count)
        burden += 0.02 * longest**2 * np.clip(sizes / (len(points) / count) - 1, -1, 1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, points)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    # A query whose nearest list holds hardly a vector would find too few, so such lists are given up.
    filled = np.bincount(nearest(np.zeros(count)), minlength=count) > neighbours
    if filled.any():
        centroids, count = centroids[filled], int(filled.sum())
    gaps = ((centroids[:, None, :] - centroids[None]) ** 2).sum(axis=2)
    graph = np.argsort(gaps, axis=1)[:, :16]
    # A ring keeps every centroid within reach of every other.
    graph = np.concatenate((graph, (np.arange(count)[:, None] + [1, count - 1]) % count), axis=1)
    index = Index(centroids, graph, longest)

    # The ratio at which a query meets one of a neighbour's lists, for queries of the sample.
    member, of = index.lists(points, BOUNDARY_RATIO, MOST_LISTS)
    inside = np.zeros((len(points), count), dtype=bool)
    inside[member, of] = True
    queries = pick.choice(len(points), min(len(points), FIT_QUERIES), replace=False)
    k = min(neighbours, len(points) - 1)
    if k < 1:
        return index
    best = []
    for query in queries:
        nearness = vectors @ vectors[query]
        nearness[query] = -np.inf
        best.append(np.argpartition(-nearness, k - 1)[:k])
    apart = np.sqrt(((points[queries][:, None, :] - centroids[None]) ** 2).sum(axis=2))
    apart /= np.maximum(apart.min(axis=1, keepdims=True), LEAST_DISTANCE)
    holding = inside[np.array(best)]
    needed = np.where(holding, apart[:, None, :], np.inf).min(axis=2)

    def recall(ratio: float) -> float:
        asked, of = index.lists(points[queries], ratio, count)
        searched = np.zeros((len(queries), count), dtype=bool)
        searched[asked, of] = True
        return float((holding & searched[:, None, :]).any(axis=2).mean())

    ratios = [*(np.unique(needed) + 1e-6).tolist(), EVERY_LIST]
    return Index(centroids, graph, longest, ratios[bisect_left(ratios, RECALL, key=recall)])


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _assigned(vectors: DataFrame, index: Index, ratio: float, most: int) -> DataFrame:
    """Each vector (``id``, ``vector``) with every list it belongs to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                part = batch.slice(start, 2048)
                member, of = index.lists(extended(_matrix(part.column(1)), index.longest), ratio, most)
                yield pa.RecordBatch.from_arrays([*part.take(pa.array(member)).columns, pa.array(of)], names=["id", "vector", "list"])

    return vectors.mapInArrow(run, "id long, vector array<double>, list long")


def _nearest(queries: pa.Table, vectors: pa.Table, neighbours: int) -> pa.Table:
    """The nearest vectors of one block for each query of another, ties to smaller ids."""
    out: list[tuple] = []
    if queries.num_rows and vectors.num_rows:
        ids, points = vectors.column("id").to_numpy(), _matrix(vectors.column("vector"))
        asking, asked = queries.column("id").to_numpy(), _matrix(queries.column("vector"))
        for start in range(0, len(asked), BLOCK_QUERIES):
            rough = asked[start : start + BLOCK_QUERIES] @ points.T
            rough[asking[start : start + BLOCK_QUERIES, None] == ids] = -np.inf
            for query, row in enumerate(rough, start):
                few = np.arange(len(row))
                if len(row) > neighbours:
                    # The product's last digits depend on its order of sums, so near ties stay in.
                    bound = np.partition(row, -neighbours)[-neighbours]
                    few = np.flatnonzero(row >= bound - 1e-12 * max(1.0, abs(bound)))
                few = few[ids[few] != asking[query]]
                exact = (points[few] * asked[query]).sum(axis=1)
                order = np.lexsort((ids[few], -exact))[:neighbours]
                out.append((np.full(len(order), asking[query]), ids[few][order], exact[order]))
    query, found, score = (np.concatenate(x) for x in zip(*out, strict=True)) if out else ([], [], [])
    return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(found, pa.int64()), "score": pa.array(score, pa.float64())})


def _best(found: pa.Table, neighbours: int) -> pa.Table:
    """The best vectors of each query, each once, of what several lists gave."""
    query, vector, score = (found.column(name).to_numpy() for name in ("query_id", "vec_id", "score"))
    order = np.lexsort((vector, -score, query))
    query, vector = query[order], vector[order]
    # A vector has the same score in each of its lists, so repeats are neighbours.
    new = np.ones(len(order), dtype=bool)
    new[1:] = (query[1:] != query[:-1]) | (vector[1:] != vector[:-1])
    order, query = order[new], query[new]
    place = np.arange(len(order)) - np.searchsorted(query, query)
    return found.take(pa.array(order[place < neighbours]))


def dealt_blocks(sizes: list[int], tasks: int) -> list[list[int]]:
    """For each list the task of each of its blocks, with about as many vectors for every task."""
    blocks = [max(1, -(-size // BLOCK_VECTORS)) for size in sizes]
    load = [(0, task) for task in range(max(tasks, -(-sum(sizes) // TASK_VECTORS)))]
    dealt: list[list[int]] = [[] for _ in sizes]
    for own in sorted(range(len(sizes)), key=lambda k: -sizes[k] / blocks[k]):
        for _ in range(blocks[own]):
            held, task = heapq.heappop(load)
            dealt[own].append(task)
            heapq.heappush(load, (held + sizes[own] // blocks[own], task))
    return dealt


def usable(vector: str) -> Column:
    """True for vectors that are neither null nor zero and hold finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame,
    queries: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    neighbours: int = NEIGHBOURS,
) -> DataFrame:
    """The nearest vectors of every row for which ``queries`` is true, among all others.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner
    product in double precision. Vectors that are null, zero or not finite, and
    rows without an id, take no part. Of rows with equal ids and vectors one
    takes part. All vectors have the same number of components.
    """
    chosen = vectors.where(F.col(id_col).isNotNull() & usable(vector_col))
    chosen = chosen.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), queries.alias("asks")
    )
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    longest = chosen.agg(F.max(length)).first()[0]
    if longest is None:
        return chosen.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = chosen.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(FIT_VECTORS).toArrow()
    index = fit_index(_matrix(sample.column("vector")), longest, neighbours)

    postings = stored(_assigned(chosen.select("id", "vector"), index, BOUNDARY_RATIO, MOST_LISTS))
    asked = stored(_assigned(chosen.where("asks").select("id", "vector"), index, index.ratio, len(index.centroids)))
    # One number for each list: how many vectors it has.
    sizes = [0] * len(index.centroids)
    for row in postings.groupBy("list").count().collect():
        sizes[row.list] = row["count"]
    dealt = dealt_blocks(sizes, chosen.sparkSession.sparkContext.defaultParallelism)
    tasks = F.get(F.array(*[F.array(*[F.lit(task) for task in own]) for own in dealt]), F.col("list").cast("int"))
    postings = postings.withColumn("block", F.pmod(F.xxhash64("id"), F.size(tasks)).cast("int")).withColumn("task", F.get(tasks, F.col("block")))
    asked = asked.select("*", F.posexplode(tasks).alias("block", "task"))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        """Search each block of a task for the queries that ask for its list."""
        found = [_nearest(left.slice(0, 0), right.slice(0, 0), neighbours)]
        for block in left.select(["list", "block"]).group_by(["list", "block"]).aggregate([]).to_pylist():
            asking, held = (t.filter((pc.field("list") == block["list"]) & (pc.field("block") == block["block"])) for t in (left, right))
            found.append(_nearest(asking, held, neighbours))
        return _best(pa.concat_tables(found), neighbours)

    cells = asked.groupBy("task").cogroup(postings.groupBy("task"))
    found = cells.applyInArrow(run, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
