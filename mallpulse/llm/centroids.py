"""k-means over integer vectors, with the nearest centroid found by a tournament.

Whether a vector is nearer to one centroid than to another depends on its side
of their bisector: a linear test against a normal and a threshold, computed once
for each pair.  Centroid 0 meets number 1, the winner meets number 2, and so on;
a vector on the bisector stays with the smaller number.  Distances are computed
for winners only.  All numbers are integers, so results are exact and don't
depend on the order of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallpulse.session import materialize

#: Below this, 64-bit arithmetic holds every squared distance of 64 components; larger vectors take Python's integers.
_SMALL = 2 ** 26
#: From here on doubles no longer tell neighbouring integers apart.
_EXACT = 2 ** 53
_MAX_LONG = 2 ** 63 - 1


def integer_vectors(rows: DataFrame, vector: str, size: int, factor: int) -> DataFrame:
    """(vec_id, v): floor(factor * x) for each component x of the vectors of exactly ``size`` usable components.

    A component that is null, not finite, or too large for an exact product isn't usable.
    """
    scaled = F.transform(F.col(vector), lambda x: F.lit(float(factor)) * x.cast("double"))
    usable = (F.size(vector) == size) & F.forall("scaled", lambda x: F.coalesce(F.abs(x) < _EXACT, F.lit(False)))
    return rows.select("vec_id", scaled.alias("scaled"), F.col(vector)).where(usable).select(
        "vec_id", F.transform("scaled", lambda x: F.floor(x)).alias("v"))


def nearest(vectors: np.ndarray, centroids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid, the smaller one if two are equally near, and the squared distance."""
    small = max(np.abs(vectors).max(initial=0), *(abs(x) for c in centroids for x in c)) < _SMALL
    kind = np.int64 if small else object
    vectors, points = vectors.astype(kind), np.array(centroids, kind)
    normals = 2 * (points[None] - points[:, None])
    squares = (points * points).sum(1)
    thresholds = squares[None] - squares[:, None]
    winner = np.zeros(len(vectors), np.int64)
    for rival in range(1, len(points)):
        side = (vectors * normals[winner, rival]).sum(1) - thresholds[winner, rival]
        winner[side > 0] = rival
    return winner, ((vectors - points[winner]) ** 2).sum(1)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _cluster_sums(vectors: DataFrame, centroids: list[list[int]]) -> dict[int, list[int]]:
    """For each cluster its vectors' componentwise sums and, last, their number; at most one row per cluster and place comes back."""
    size = len(centroids[0])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), size + 1), object)
        for batch in batches:
            rows = _matrix(batch["v"], size)
            winner, _ = nearest(rows, centroids)
            for cluster in np.unique(winner):
                mine = rows[winner == cluster]
                totals[cluster, :size] += mine.sum(0, dtype=np.int64 if np.abs(mine).max() < _SMALL else object)
                totals[cluster, size] += len(mine)
        cluster, place = np.indices(totals.shape)
        yield pa.RecordBatch.from_arrays([pa.array(cluster.ravel()), pa.array(place.ravel()), pa.array([int(t) for t in totals.ravel()], pa.decimal128(38, 0))],
                                         names=["cluster", "place", "total"])
    found: dict[int, list[int]] = {}
    sums = vectors.select("v").mapInArrow(add, "cluster long, place long, total decimal(38,0)").groupBy("cluster", "place").agg(F.sum("total").alias("total"))
    for row in sums.collect():
        found.setdefault(row["cluster"], [0] * (size + 1))[row["place"]] = int(row["total"])
    return found


def cluster(rows: DataFrame, vector: str = "embedding", size: int = 64, factor: int = 1024, k: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) for every usable vector of ``rows``.

    See :func:`integer_vectors` for what is usable; other rows are left out.  The
    first centroids are the ``k`` vectors, or all if there are fewer, whose ids have
    the smallest hashes with ``seed``.  In each round they move to the floor of
    their vectors' mean; one without vectors stays.  Repeated rows count each time;
    a null id hashes like an empty one.  Squared distances and their sums are null
    where they exceed 64 bits.
    """
    vectors = materialize(integer_vectors(rows, vector, size, factor), "vectors")
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    centroids = [list(r["v"]) for r in vectors.orderBy(key, "v").limit(k).collect()]
    for _ in range(rounds if centroids else 0):
        for number, (*total, count) in _cluster_sums(vectors, centroids).items():
            if count:
                centroids[number] = [t // count for t in total]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            winner, distance = nearest(_matrix(batch["v"], size), centroids)
            distance = pa.array([d if d <= _MAX_LONG else None for d in distance.tolist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(winner.astype(np.int32)), distance], names=["vec_id", "cluster", "distance"])
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    assigned = materialize(vectors.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long"), "assigned")

    total = F.when(F.count("distance") == F.count("*"), F.sum(F.col("distance").cast("decimal(38,0)")).try_cast("long"))
    inertia = [(r["cluster"], r["inertia"]) for r in assigned.groupBy("cluster").agg(total.alias("inertia")).collect()]
    parts = [i for _, i in inertia]
    everything = None if None in parts or sum(parts) > _MAX_LONG else sum(parts)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    facts = rows.sparkSession.createDataFrame([(c, i, everything, digests[c]) for c, i in inertia],
                                              "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
