"""Nearest neighbours by cosine with one vantage-point tree per shard.

Vectors are scaled to length one, where a larger cosine is a smaller Euclidean
distance, so the triangle inequality holds. A tree keeps each subtree's points
ordered by whether they lie inside or outside a ball around its first point.
A search skips a side that cannot hold anything nearer than what it has.
``relax`` multiplies the distance to the ball's surface in that test: 1 searches
exactly, larger values skip more and may miss neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evpanel.llm.staging import staged

SHARD_VECTORS = 8192
QUERY_BLOCK = 1024
LEAF = 96
DECIMALS = 12  # cosines that agree so far are equal
SLACK = 1e-6  # distances near zero are not more exact than this


def build_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the points in the tree, and the ball radius at each inner node.

    The node over positions [a, b) has its vantage point at a, the nearer half
    of the rest before the middle and the others from it on.
    """
    order, radius = np.arange(len(points)), np.zeros(len(points))
    open_ranges = [(0, len(points))]
    while open_ranges:
        a, b = open_ranges.pop()
        if b - a <= LEAF:
            continue
        rest = order[a + 1 : b]
        apart = np.linalg.norm(points[rest] - points[order[a]], axis=1)
        half = len(rest) // 2
        split = np.argpartition(apart, half)
        order[a + 1 : b] = rest[split]
        radius[a] = apart[split[half]]
        open_ranges += [(a + 1, a + 1 + half), (a + 1 + half, b)]
    return order, radius


class TreeSearch:
    """Searches one tree for a block of queries at once.

    Of points with the same cosine, up to DECIMALS places, those with the
    smallest names go first.
    """

    def __init__(self, points: np.ndarray, radius: np.ndarray, names: np.ndarray, queries: np.ndarray, k: int, relax: float):
        self.points, self.radius, self.names, self.queries, self.relax = points, radius, names, queries, relax
        self.k = k
        self.near = np.full((len(queries), k), np.inf)  # negated cosines, nearest first
        self.found = np.full((len(queries), k), -1, dtype=np.int64)
        if len(points):
            self._visit(0, len(points), np.arange(len(queries)))

    def _offer(self, who: np.ndarray, cosine: np.ndarray, a: int) -> None:
        """Take in the points from position a on that are as near as the last ones known."""
        near = -np.round(cosine, DECIMALS)
        hit = np.flatnonzero((near <= self.near[who, -1:]).any(axis=1))
        who = who[hit]
        found = np.broadcast_to(np.arange(a, a + near.shape[1]), (len(who), near.shape[1]))
        near = np.concatenate([self.near[who], near[hit]], axis=1)
        found = np.concatenate([self.found[who], found], axis=1)
        best = np.lexsort((self.names[found], near), axis=1)[:, : self.k]
        self.near[who] = np.take_along_axis(near, best, axis=1)
        self.found[who] = np.take_along_axis(found, best, axis=1)

    def _visit(self, a: int, b: int, who: np.ndarray) -> None:
        if not len(who) or a >= b:
            return
        if b - a <= LEAF:
            self._offer(who, self.queries[who] @ self.points[a:b].T, a)
            return
        cosine = self.queries[who] @ self.points[a : a + 1].T
        self._offer(who, cosine, a)
        depth = np.sqrt(np.maximum(2 - 2 * cosine[:, 0], 0)) - self.radius[a]
        inside, middle = depth < 0, a + 1 + (b - a - 1) // 2
        self._visit(a + 1, middle, who[inside])
        self._visit(middle, b, who[~inside])
        farthest = np.sqrt(np.maximum(2 + 2 * self.near[who, -1], 0))
        reach = np.abs(depth) * self.relax <= farthest + SLACK
        self._visit(middle, b, who[inside & reach])
        self._visit(a + 1, middle, who[~inside & reach])


def usable(vector: Column) -> Column:
    """Has a direction: no null or non-finite component and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def build_index(vectors: DataFrame, id_col: str, vector_col: str, copies: int) -> DataFrame:
    """One tree per shard over all usable vectors, written to shared storage.

    Vectors of a shard with the same direction take one place, which names the
    ``copies`` smallest of their ids: no more can be among the nearest.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")
    ).filter(F.col("id").isNotNull() & usable(F.col("vector")))
    shards = max(1, -(-rows.count() // SHARD_VECTORS))

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                members = batch.column("members")[row].values
                ids = members.field("id").to_numpy()
                own = members.field("vector")
                for width in np.unique(sizes := own.value_lengths().to_numpy()):
                    alike = np.flatnonzero(sizes == width)
                    matrix = own.take(pa.array(alike)).flatten().to_numpy().reshape(len(alike), -1)
                    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
                    directions, inverse = np.unique(unit.round(DECIMALS) + 0.0, axis=0, return_inverse=True)
                    by_id = np.lexsort((ids[alike], inverse := inverse.ravel()))
                    first = np.searchsorted(inverse[by_id], np.arange(len(directions)))
                    distinct = matrix[by_id[first]]
                    names = [ids[alike][by_id[a:b]][:copies] for a, b in zip(first, [*first[1:], len(by_id)], strict=True)]
                    order, radius = build_tree(unit[by_id[first]])
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([batch.column("shard")[row].as_py()], pa.int64()),
                            pa.array([int(width)], pa.int32()),
                            pa.array([[names[i].tolist() for i in order]], pa.list_(pa.list_(pa.int64()))),
                            pa.array([distinct[order].tobytes()], pa.binary()),
                            pa.array([radius.tobytes()], pa.binary()),
                        ],
                        ["shard", "width", "ids", "points", "radius"],
                    )

    grouped = rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard")).agg(
        F.collect_list(F.struct("id", "vector")).alias("members")
    )
    return staged(
        grouped.mapInArrow(plant, "shard long, width int, ids array<array<long>>, points binary, radius binary"), "trees"
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    relax: float = 1.0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The k vectors with the largest cosine to each query, itself left out.

    Returns query_id, rank (from 1), vec_id and score, the cosine in double
    precision; scores that agree to 12 decimals rank by the smaller id. Vectors that are null, zero
    or hold a null or non-finite component take no part on either side, and only
    vectors of equal length are compared. A query with fewer candidates gets
    them all. Without vectors or queries the result is empty.

    Queries visit the shards in blocks: a unit of work is one block and one tree.
    """
    index = build_index(vectors, id_col, vector_col, k + 1)
    asked = queries.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")
    ).filter(F.col("id").isNotNull() & usable(F.col("vector")))
    asked = asked.dropDuplicates(["id"]).withColumn("width", F.size("vector"))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    blocked = asked.groupBy("width", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct("id", "vector")).alias("asked")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                asked = batch.column("asked")[row].values
                names = asked.field("id").to_numpy()
                raw = asked.field("vector").flatten().to_numpy().reshape(len(names), -1)
                points = np.frombuffer(batch.column("points")[row].as_py()).reshape(-1, raw.shape[1])
                radius = np.frombuffer(batch.column("radius")[row].as_py())
                ids = batch.column("ids")[row].as_py()
                lengths = np.linalg.norm(points, axis=1)
                sizes = np.linalg.norm(raw, axis=1)
                smallest = np.array([own[0] for own in ids])
                tree = TreeSearch(points / lengths[:, None], radius, smallest, raw / sizes[:, None], k + 1, relax)
                out = []
                for n, name in enumerate(names.tolist()):
                    at = tree.found[n][tree.found[n] >= 0]
                    scores = (points[at] * raw[n]).sum(axis=1) / (lengths[at] * sizes[n])
                    matches = [(-round(s, DECIMALS), i, s) for s, p in zip(scores.tolist(), at, strict=True) for i in ids[p] if i != name]
                    out += [(name, i, s) for _, i, s in sorted(matches)[:k]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([o[c] for o in out], t) for c, t in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                    ["query_id", "vec_id", "score"],
                )

    # Both sides name each unit before they meet: the width is the same for most rows.
    shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    trees = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    blocked = blocked.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    units = trees.join(blocked.hint("merge"), ["shard", "block", "width"]).select("ids", "points", "radius", "asked")
    matches = units.mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc(F.round("score", DECIMALS)), "vec_id"))
    return matches.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
