"""Clusters of vectors around centroids, by k-means with geometrically tightened bounds.

Each vector keeps a lower bound of its distance to all centroids but its own. While its distance to its own
centroid is below that bound, no other can be nearer, and the vector isn't compared with them. When centroids
move, the bounds have to be loosened. The usual way takes the full drift of the farthest moved centroid. Here
each cluster is bounded by a sphere, and only the part of a drift that can bring a centroid closer to that
sphere counts (Rysavy and Hamerly, "Geometric Methods to Accelerate k-Means Algorithms").

All arithmetic that decides a result is on integers, so reruns and any partitioning give the same clusters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.storage import Steps
from tillroll.sources.tables import read_source

CLUSTERS, ROUNDS, SEED = 40, 5, 2
DIMENSIONS, SCALE = 64, 256
#: Larger components would make squared distances inexact.
LARGEST = 2**22
#: Bounds are rounded; a vector this close to its bound is compared with all centroids.
MARGIN = 1e-6

_STATE = "vec_id long, vector array<long>, cluster int, distance long, others double"


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector of the whole embeddings table."""
    return cluster_vectors(read_source(spark, f"{folder}/embeddings.parquet"))


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, seed: int = SEED) -> DataFrame:
    """Assign each vector to the nearest of `clusters` centroids after `rounds` rounds.

    `vectors` has vec_id and embedding (a list of numbers); other columns are ignored. Components become the
    integers floor(256 * x). The first centroids are the vectors with the smallest hash of seed and vec_id. Each
    round assigns every vector to its nearest centroid (the smaller number if two are equally near) and moves
    each centroid to the floor of its vectors' mean; a centroid without vectors stays.

    Returns one row per input row that has exactly `dimensions` components, none of them null, NaN, infinite or
    of 16,384 or more in size: vec_id, cluster, distance (squared), cluster_inertia and inertia (distances summed
    over the cluster and over all), centroid_sha256 (of the centroid's numbers, joined by commas). Repeated rows
    are clustered alike and each count. A row without vec_id is clustered but never starts a centroid. With
    fewer vectors than `clusters` there are fewer centroids, and none for an empty table.
    """
    steps = Steps(vectors.sparkSession)
    # A few numbers for each centroid are all that passes through the driver.
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    sound = (F.size("embedding") == dimensions) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < LARGEST / SCALE))
    state = steps.save(vectors.where(sound).select("vec_id", whole.alias("vector"), F.lit(0).alias("cluster")), "vectors")
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = state.where("vec_id IS NOT NULL").select("vector", rank.alias("rank")).orderBy("rank", "vector").limit(clusters)
    centers = np.array([row.vector for row in first.collect()], np.int64).reshape(-1, dimensions)

    loosen: np.ndarray | None = None
    for left in range(rounds, -1, -1):
        state = steps.save(state.mapInArrow(_assigner(centers, loosen), _STATE), "vectors")
        found = _moments(state, dimensions)
        if left:
            moved = centers.copy()
            for row in found:
                moved[row.cluster] = np.array(row.sums, object) // row["count"]
            radii = np.zeros(len(centers))
            radii[[row.cluster for row in found]] = [row.farthest**0.5 for row in found]
            centers, loosen = moved, loosening(centers, moved, radii)

    inertia = sum(row.inertia for row in found)
    hashed = [(row.cluster, row.inertia, inertia, ",".join(map(str, centers[row.cluster].tolist()))) for row in found]
    totals = vectors.sparkSession.createDataFrame(hashed, "cluster int, cluster_inertia long, inertia long, centroid string")
    return (
        state.join(F.broadcast(totals), "cluster")
        .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"))
    )


def loosening(old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """How much nearer any other centroid can have come to a vector of each cluster.

    `radii` are those of spheres around the old centroids that hold their clusters' vectors.

    Let a centroid move from a to b, with the midpoint m. For a vector x, |x-a| - |x-b| is
    (|x-a|^2 - |x-b|^2) / (|x-a| + |x-b|). The numerator is 2 (b-a)(x-m) and the denominator at least 2 |x-m|,
    so the gain is at most |b-a| cos(angle between b-a and x-m). That angle is smallest where the sphere comes
    closest to the line of the drift, in the plane of that line and the sphere's centre.
    """
    if not len(old):
        return np.zeros(0)
    old, new = old.astype(np.float64), new.astype(np.float64)
    drift, middle = new - old, (old + new) / 2
    length = np.linalg.norm(drift, axis=1)
    to_sphere = old[:, None] - middle[None]
    away = np.linalg.norm(to_sphere, axis=2)
    along = np.einsum("ijk,jk->ij", to_sphere, drift)
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip(along / (away * length), -1, 1)) - np.arcsin(np.clip(radii[:, None] / away, 0, 1))
        gain = length * np.cos(np.clip(angle, 0, np.pi / 2))
    # A sphere around the midpoint can lie in any direction from it.
    gain = np.where(away > radii[:, None], gain, length)
    gain = np.where(length > 0, gain, 0.0)
    np.fill_diagonal(gain, 0)
    return gain.max(axis=1)


def _matrix(column: pa.ListArray) -> np.ndarray:
    """Lists of one length as the rows of a matrix; their sums and squares are exact in double precision."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _assigner(centers: np.ndarray, loosen: np.ndarray | None):
    """A function that assigns batches of vectors to centroids, comparing all of them only where bounds don't decide."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exact = centers.astype(np.float64)
        for batch in batches:
            if not batch.num_rows:
                continue
            rows, cluster = _matrix(batch["vector"]), batch["cluster"].to_numpy().copy()
            distance, others = ((rows - exact[cluster]) ** 2).sum(axis=1), np.full(len(rows), -np.inf)
            if loosen is not None:
                others = batch["others"].to_numpy() - loosen[cluster]
            open_rows = np.flatnonzero(np.sqrt(distance) + MARGIN >= others)
            scanned = rows[open_rows]
            each = (scanned**2).sum(axis=1)[:, None] + (exact**2).sum(axis=1) - 2 * scanned @ exact.T
            nearest = each.argmin(axis=1)
            cluster[open_rows], distance[open_rows] = nearest, each[np.arange(len(each)), nearest]
            each[np.arange(len(each)), nearest] = np.inf
            others[open_rows] = np.sqrt(each.min(axis=1, initial=np.inf))
            columns = [batch["vec_id"], batch["vector"], pa.array(cluster, pa.int32()), pa.array(distance.astype(np.int64)), pa.array(others)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "cluster", "distance", "others"])

    return assign


def _moments(state: DataFrame, dimensions: int) -> list:
    """Number, sums, farthest squared distance and inertia of each cluster, added up within tasks first."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, cluster, distance = _matrix(batch["vector"]), batch["cluster"].to_numpy(), batch["distance"].to_numpy()
            present = np.unique(cluster)
            parts = [cluster == number for number in present]
            columns = [
                pa.array(present, pa.int32()),
                pa.array([int(part.sum()) for part in parts], pa.int64()),
                pa.array([rows[part].sum(axis=0).astype(np.int64) for part in parts], pa.list_(pa.int64())),
                pa.array([int(distance[part].max()) for part in parts], pa.int64()),
                pa.array([int(distance[part].sum()) for part in parts], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["cluster", "count", "sums", "farthest", "inertia"])

    parts = state.mapInArrow(add_up, "cluster int, count long, sums array<long>, farthest long, inertia long")
    sums = F.array(*[F.sum(F.col("sums")[place]) for place in range(dimensions)])
    return parts.groupBy("cluster").agg(
        F.sum("count").alias("count"), sums.alias("sums"), F.max("farthest").alias("farthest"), F.sum("inertia").alias("inertia")
    ).collect()
