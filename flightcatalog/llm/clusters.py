"""Exact k-means on whole-number vectors by Shallot search.

Each vector remembers its centroid, the second-nearest one, an upper bound of its
distance to the first and a lower bound of its distance to all others.  While the
bounds stay apart, nothing is computed.  Otherwise the search starts from the closer
of the two centroids and walks that centroid's neighbours from near to far, only as
far as one could still beat the second best found, so the ball shrinks on the way.
Whatever the bounds leave is compared in whole numbers, so ties are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightcatalog.llm.tables import discard, stored

#: Components must be smaller than this in size: sums of squares then fit 64 bits.
LARGEST = 1 << 27
#: Room for rounding in bounds, relative to the distances.
SLACK = 1e-9
SEARCHED = "cluster int, second int, upper double, lower double"


class Centroids:
    """Centroids with their neighbours in order of distance, and how far each moved."""

    def __init__(self, points: np.ndarray, before: np.ndarray | None = None):
        self.points = points.astype(np.int64)
        gaps = (self.points[:, None, :] - self.points[None, :, :]).astype(float)
        apart = np.sqrt((gaps**2).sum(2))
        self.neighbours = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.neighbours, 1)
        moved = points - (points if before is None else before)
        self.moved = np.sqrt((moved.astype(float) ** 2).sum(1))

    def distances(self, vectors: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Squared distance of each vector to the centroid of its number."""
        return ((vectors - self.points[numbers]) ** 2).sum(1)

    def search(self, vectors: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
        """Nearest and second-nearest centroid of every vector, with both squared
        distances, from two different candidates.  The smaller number wins a tie."""
        to_first, to_second = self.distances(vectors, first), self.distances(vectors, second)
        swap = (to_second < to_first) | ((to_second == to_first) & (second < first))
        first, second = np.where(swap, second, first), np.where(swap, first, second)
        to_first, to_second = np.where(swap, to_second, to_first), np.where(swap, to_first, to_second)
        start, reach = first.copy(), np.sqrt(to_first)
        known = first.copy(), second.copy()
        alive = np.arange(len(vectors))
        for step in range(len(self.points)):
            # A centroid outside the ball around the start is farther than the second.
            ball = (reach[alive] + np.sqrt(to_second[alive])) * (1 + SLACK)
            alive = alive[self.apart[start[alive], step] <= ball]
            if not len(alive):
                break
            other = self.neighbours[start[alive], step]
            new = (other != known[0][alive]) & (other != known[1][alive])
            rows, other = alive[new], other[new]
            distance = self.distances(vectors[rows], other)
            best = (distance < to_first[rows]) | ((distance == to_first[rows]) & (other < first[rows]))
            next_best = ~best & (distance < to_second[rows])
            won, lost = rows[best], rows[next_best]
            second[won], to_second[won] = first[won], to_first[won]
            first[won], to_first[won] = other[best], distance[best]
            second[lost], to_second[lost] = other[next_best], distance[next_best]
        return first, second, to_first, to_second

    def assign(self, vectors: np.ndarray, first, second, upper, lower) -> tuple[np.ndarray, ...]:
        """Bring the remembered centroids and bounds of every vector up to date."""
        if len(self.points) == 1:
            return first, second, upper, lower
        first, second = first.copy(), second.copy()
        upper = (upper + self.moved[first]) * (1 + SLACK)
        lower = (lower - self.moved.max()) * (1 - SLACK)
        # Half the way to the nearest other centroid bounds as well as ``lower``.
        safe = np.maximum(lower, self.apart[first, 1] / 2 * (1 - SLACK))
        unsure = np.flatnonzero(upper >= safe)
        upper[unsure] = np.sqrt(self.distances(vectors[unsure], first[unsure])) * (1 + SLACK)
        unsure = unsure[upper[unsure] >= safe[unsure]]
        if len(unsure):
            found = self.search(vectors[unsure], first[unsure], second[unsure])
            first[unsure], second[unsure] = found[:2]
            upper[unsure], lower[unsure] = np.sqrt(found[2]) * (1 + SLACK), np.sqrt(found[3]) * (1 - SLACK)
        return first, second, upper, lower


def _points(batch: pa.RecordBatch) -> np.ndarray:
    flat = batch.column("point").flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(batch.num_rows, -1).astype(np.int64)


def _assigned(centroids: Centroids) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A step that brings the state of every vector up to date."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                state = (batch.column(c.split()[0]).to_numpy() for c in SEARCHED.split(", "))
                first, second, upper, lower = centroids.assign(_points(batch), *state)
                columns = [first.astype(np.int32), second.astype(np.int32), upper, lower]
                names = ["vec_id", "point", *(c.split()[0] for c in SEARCHED.split(", "))]
                yield pa.RecordBatch.from_arrays([*batch.select(["vec_id", "point"]), *map(pa.array, columns)], names)

    return step


def _measured(centroids: Centroids) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A step that gives every vector its exact squared distance."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster = batch.column("cluster")
                distance = centroids.distances(_points(batch), cluster.to_numpy())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), cluster, pa.array(distance)], ["vec_id", "cluster", "distance"]
                )

    return step


def _means(rows: DataFrame, points: np.ndarray) -> np.ndarray:
    """Floor of the mean of each cluster's vectors; empty clusters keep their point."""
    totals = [F.sum(F.get("point", F.lit(i)).cast("long")) for i in range(points.shape[1])]
    means = points.copy()
    for row in rows.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.array(*totals).alias("total")).collect():
        means[row["cluster"]] = [total // row["n"] for total in row["total"]]
    return means


def whole_vectors(vectors: DataFrame, components: int, scale: int) -> DataFrame:
    """The vectors with exactly ``components`` finite components as (vec_id, point),
    each component x as floor(scale * x)."""
    usable = (F.size("embedding") == components) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    )

    def whole(x: Column) -> Column:
        value = F.floor(scale * x.cast("double"))
        return F.when(F.abs(value) < LARGEST, value.cast("int")).otherwise(
            F.raise_error(F.lit(f"components must be smaller than {LARGEST} in size once scaled")).cast("int")
        )

    return vectors.filter(usable).select("vec_id", F.transform("embedding", whole).alias("point"))


def cluster_vectors(points: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """Cluster whole-number vectors (vec_id, point), all with as many components.

    The first centroids are the ``k`` vectors (all, if fewer) whose id hashes lowest
    with ``seed``.  Each of ``rounds`` rounds assigns every vector to the nearest
    centroid and moves each centroid to the floor of its vectors' mean; then vectors
    are assigned once more.  Returns vec_id, cluster, distance (squared), centroid
    (its components), cluster_inertia and inertia (distances summed over the cluster
    and over all).  Rows that repeat an id are vectors of their own; a row without an
    id is no first centroid while others are left.  An empty table gives an empty result.
    """
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    chosen = points.orderBy(key.asc_nulls_last(), "point").limit(k).select("point").collect()
    if not chosen:
        return points.select(
            "vec_id", *(F.lit(None).cast(t).alias(c) for c, t in (
                ("cluster", "int"), ("distance", "long"), ("centroid", "array<long>"),
                ("cluster_inertia", "long"), ("inertia", "long"),
            ))
        ).limit(0)
    centers = np.array([row["point"] for row in chosen], np.int64)
    centroids = Centroids(centers)
    state = {"cluster": 0, "second": min(1, len(centers) - 1), "upper": float("inf"), "lower": 0.0}
    rows = points.select("*", *(F.lit(v).alias(c) for c, v in state.items()))
    schema = f"vec_id long, point array<int>, {SEARCHED}"
    for left in range(rounds, -1, -1):
        # Each round reads the vectors with what the last one remembered of them.
        new = stored(rows.mapInArrow(_assigned(centroids), schema), "clusters")
        if left < rounds:
            discard(rows)
        rows = new
        if left:
            moved = _means(rows, centers)
            centroids, centers = Centroids(moved, centers), moved
    measured = stored(rows.mapInArrow(_measured(centroids), "vec_id long, cluster int, distance long"), "distances")
    discard(rows)
    sums = {row["cluster"]: row["total"] for row in measured.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    known = points.sparkSession.createDataFrame(
        [(i, center.tolist(), sums.get(i, 0), sum(sums.values())) for i, center in enumerate(centers)],
        "cluster int, centroid array<long>, cluster_inertia long, inertia long",
    )
    return measured.join(F.broadcast(known), "cluster").select(  # one row a centroid
        "vec_id", "cluster", "distance", "centroid", "cluster_inertia", "inertia"
    )
