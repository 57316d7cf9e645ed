"""Approximate nearest neighbours over balanced posting lists.

Halving a bounded sample of distinct vectors again and again gives clusters of equal
size, whose means are the centroids. Copies of a vector don't add centroids, which
would hide others from the search. A graph that links each centroid to its nearest ones is searched
from task memory. Every vector joins the list of its nearest centroid, and also the
lists of others that are almost as near. A query visits the lists whose centroids are
near in proportion to the nearest one. Lists that outgrow a part are split, and the
parts are searched on their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payline.operators.relational import materialize

#: Distinct vectors that centroids are fitted on, at most; all vectors are indexed.
SAMPLE = 50_000
LIST_VECTORS = 400
MOST_LISTS = 4096
LINKS = 24
BEAM = 48
COPIES, COPY_RATIO = 4, 1.15
VISIT_RATIO, LEAST_VISITS, MOST_VISITS = 1.6, 12, 48
PART_VECTORS = 20_000
NEAREST = 10


@dataclass
class Centroids:
    points: np.ndarray
    links: np.ndarray

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Centroids near each vector and their distances, nearest first, by search along the links."""
        n, beam = len(vectors), min(BEAM, len(self.points))
        spread = np.linspace(0, len(self.points) - 1, beam).astype(np.int64)
        found = np.broadcast_to(spread, (n, beam))
        far = self._distances(vectors, found)
        while True:
            best = np.argsort(far, axis=1, kind="stable")[:, : max(4, beam // 6)]
            near = self.links[np.take_along_axis(found, best, axis=1)].reshape(n, -1)
            both = np.sort(np.concatenate([found, near], axis=1), axis=1)
            distance = self._distances(vectors, both)
            distance[:, 1:][both[:, 1:] == both[:, :-1]] = np.inf
            order = np.argsort(distance, axis=1, kind="stable")[:, :beam]
            closer = np.take_along_axis(distance, order, axis=1)
            done = closer.sum() >= np.sort(far, axis=1).sum() or not np.isfinite(closer).all()
            found, far = np.take_along_axis(both, order, axis=1), closer
            if done:
                return found, far

    def _distances(self, vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.points[ids] - vectors[:, None, :]) ** 2).sum(axis=2))


def fit_centroids(sample: np.ndarray, lists: int) -> Centroids:
    """Means of up to ``lists`` equal parts of the sample's distinct vectors, each cut in two along the line between two means."""
    sample = np.unique(sample, axis=0)
    parts = [np.arange(len(sample))]
    while len(parts) < lists:
        parts.sort(key=len)
        own = parts.pop()
        if len(own) < 2:
            parts.append(own)
            break
        x = sample[own]
        a, b = x[0], x[np.argmax(((x - x[0]) ** 2).sum(axis=1))]
        for _ in range(4):
            side = ((x - a) ** 2).sum(axis=1) <= ((x - b) ** 2).sum(axis=1)
            if side.all() or not side.any():
                break
            a, b = x[side].mean(axis=0), x[~side].mean(axis=0)
        order = np.argsort(x @ (b - a), kind="stable")
        parts += [own[order[: len(own) // 2]], own[order[len(own) // 2 :]]]
    points = np.unique(np.array([sample[p].mean(axis=0) for p in parts], np.float32), axis=0)
    links = np.array([np.argsort(((points - p) ** 2).sum(axis=1), kind="stable")[: LINKS + 1] for p in points])
    return Centroids(points, links)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def usable(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, embedding) that take part: not null, not zero, every component finite, one row per vec_id.

    Of several rows with one vec_id the smallest vector stays. Of several lengths, the most
    frequent one stays, the shortest among equals.
    """
    fine = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))
    good = vectors.where(F.forall("embedding", fine) & F.exists("embedding", lambda v: v != 0)).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    good = materialize(good)
    length = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("embedding") == (length["n"] if length else 0))


def distinct_sample(good: DataFrame, most: int = SAMPLE) -> tuple[np.ndarray, int]:
    """Up to ``most`` distinct vectors of ``good``, chosen by their hash, and about how many there are."""
    hashed = good.select("embedding", F.xxhash64("embedding").alias("h"))
    distinct = hashed.agg(F.approx_count_distinct("h", 0.02)).first()[0]
    few = hashed.where(F.pmod("h", F.lit(1 << 40)) <= int((1 << 40) * min(1.0, 1.2 * most / max(1, distinct))))
    few = few.groupBy("h").agg(F.first("embedding").alias("embedding")).orderBy("h").limit(most)
    return _matrix(few.select("embedding").toArrow().column(0).combine_chunks()).astype(np.float32), distinct


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEAREST) -> DataFrame:
    """The ``k`` nearest of ``vectors`` to each of ``queries`` (both vec_id, embedding), other than itself.

    One row per neighbour: query_id, rank from 1, vec_id, and score, the Euclidean
    distance in double precision. Ties go to the smaller vec_id. Rows that
    :func:`usable` leaves out take no part. An empty side gives an empty result.
    """
    spark = vectors.sparkSession
    good = usable(vectors.select("vec_id", "embedding"))
    out = "query_id long, vec_id long, score double"
    if good.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample, distinct = distinct_sample(good)
    centroids = fit_centroids(sample, max(1, min(MOST_LISTS, distinct // LIST_VECTORS, len(sample) // 4)))

    def join_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, 256):
                batch = whole.slice(i, 256)
                found, far = centroids.nearest(_matrix(batch.column("embedding")).astype(np.float32))
                row, rank = np.nonzero(far[:, :COPIES] <= COPY_RATIO * far[:, :1])
                rows = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(found[row, rank])], names=["vec_id", "embedding", "list"])

    posted = materialize(good.mapInArrow(join_lists, "vec_id long, embedding array<float>, list long"))
    sizes = np.zeros(len(centroids.points), np.int64)
    for row in posted.groupBy("list").count().collect():  # at most MOST_LISTS rows
        sizes[row["list"]] = row["count"]
    parts = -(-sizes // PART_VECTORS)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, 256):
                batch = whole.slice(i, 256)
                found, far = centroids.nearest(_matrix(batch.column("embedding")).astype(np.float32))
                enough = np.cumsum(sizes[found], axis=1) - sizes[found] < 5 * COPIES * (k + 1)
                wanted = (far <= VISIT_RATIO * far[:, :1]) & (np.arange(far.shape[1]) < MOST_VISITS)
                wanted |= enough | (np.arange(far.shape[1]) < LEAST_VISITS)
                row, rank = np.nonzero(wanted)
                lists = found[row, rank]
                again = parts[lists]
                part = np.arange(again.sum()) - np.repeat(np.cumsum(again) - again, again)
                rows = batch.take(pa.array(np.repeat(row, again)))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(np.repeat(lists, again)), pa.array(part)], names=["query_id", "target", "list", "part"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("vec_id").fill_null(0).to_numpy()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids % np.maximum(parts[batch.column("list").to_numpy()], 1))], names=["vec_id", "embedding", "list", "part"])

    def search(posting: pa.Table, asked: pa.Table) -> pa.Table:
        if not posting.num_rows or not asked.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        order = np.argsort(ids := posting.column("vec_id").to_numpy(), kind="stable")
        ids = ids[order]
        points = _matrix(posting.column("embedding").combine_chunks()).astype(np.float64)[order]
        asking, near, score = [], [], []
        for query, target in zip(asked.column("query_id").to_pylist(), _matrix(asked.column("target").combine_chunks()).astype(np.float64)):
            far = np.sqrt(((points - target) ** 2).sum(axis=1))
            far[ids == query] = np.inf
            best = np.argsort(far, kind="stable")[:k]
            best = best[np.isfinite(far[best])]
            asking += [query] * len(best)
            near.append(ids[best])
            score.append(far[best])
        return pa.table({"query_id": pa.array(asking, pa.int64()), "vec_id": np.concatenate(near), "score": np.concatenate(score)})

    own = good.join(queries.select("vec_id").distinct(), "vec_id", "left_semi")
    asked = own.mapInArrow(visit, "query_id long, target array<float>, list long, part long")
    posting = posted.mapInArrow(split, "vec_id long, embedding array<float>, list long, part long")
    found = posting.groupBy("list", "part").cogroup(asked.groupBy("list", "part")).applyInArrow(search, out)
    best = found.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_set(F.struct("score", "vec_id"))), 1, k).alias("best"))
    best = best.select("query_id", F.posexplode("best").alias("rank", "hit"))
    return best.select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score")


def hundredth_neighbours(vectors: DataFrame) -> DataFrame:
    """Neighbours of every vector whose vec_id is divisible by 100, among all vectors."""
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
