"""Exact integer k-means, with most centroids ruled out by a few rotated coordinates.

Vectors become integers, so every sum is exact and the result doesn't depend on
how the rows are dealt to tasks.  A rotation to the principal axes of the data
packs most of the spread into the leading coordinates; a vector keeps those and
the length of the rest.  For a centroid, the squared distance of the leading
coordinates plus the squared difference of the two rest lengths never exceeds
the true squared distance.  Only centroids that this bound leaves within reach
are compared in full, in integers.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaframe.llm.frames import is_finite_vector, map_batches, matrix, totals
from voltaframe.session import stored

CLUSTERS, ROUNDS, SEED = 8, 10, 3
COMPONENTS = 64
#: A component x becomes floor(SCALE * x), held within +-LIMIT so that squared distances fit in 64 bits.
SCALE, LIMIT = 1024, 2**27
#: Rotated coordinates that a vector keeps, and by how much rounding may falsify a bound on the distance.
LEADING, SLACK = 8, 0.01


def integers(column: pa.Array) -> np.ndarray:
    return np.clip(np.floor(SCALE * matrix(column)), -LIMIT, LIMIT).astype("i8")


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """The principal axes of all vectors as columns, widest spread first."""
    def moments(batch: pa.RecordBatch) -> np.ndarray:
        x = integers(batch.column(0)).astype("f8")
        return np.r_[len(x), x.sum(axis=0), (x.T @ x).ravel()]

    sums = totals(vectors.select("embedding"), moments, 1 + width + width**2, "double")
    mean = sums[1:width + 1] / max(1, sums[0])
    return np.linalg.eigh(sums[width + 1:].reshape(width, width) / max(1, sums[0]) - np.outer(mean, mean))[1][:, ::-1]


def rotated(points: np.ndarray, axes: np.ndarray, leading: int = LEADING) -> np.ndarray:
    """The leading rotated coordinates of each point, and the length of what they leave out."""
    turned = points @ axes
    return np.c_[turned[:, :leading], np.sqrt((turned[:, leading:] ** 2).sum(axis=1))]


def nearest(points: np.ndarray, outlines: np.ndarray, centroids: np.ndarray, centroid_outlines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each point, ties to the smaller number, and its squared distance.

    The outlines are the rotated coordinates and rest lengths of points and centroids.
    """
    bound = np.stack([((outlines - c) ** 2).sum(axis=1) for c in centroid_outlines], axis=1)
    cluster = bound.argmin(axis=1)
    distance = ((points - centroids[cluster]) ** 2).sum(axis=1)
    reach = (np.sqrt(distance) + SLACK) ** 2
    within = bound <= reach[:, None]
    within[np.arange(len(points)), cluster] = False
    for c, centroid in enumerate(centroids):
        at = np.flatnonzero(within[:, c])
        true = ((points[at] - centroid) ** 2).sum(axis=1)
        better = (true < distance[at]) | (true == distance[at]) & (c < cluster[at])
        cluster[at[better]], distance[at[better]] = c, true[better]
    return cluster, distance


def cluster(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED,
            components: int = COMPONENTS) -> DataFrame:
    """Cluster all rows of ``vectors(vec_id, embedding)`` that have ``components`` finite components.

    Returns ``vec_id, cluster, distance, cluster_inertia, inertia,
    centroid_sha256`` per such row; distances are squared and in units of
    1/1024.  The first centroids are the vectors with the smallest hashes of
    ``vec_id``, fewer if there are fewer vectors.  A centroid without vectors
    stays where it is.  Repeated rows count as often as they occur, rows without
    an id are clustered too, and an empty table gives an empty result.  Other
    columns are not read.
    """
    usable = vectors.where(is_finite_vector(F.col("embedding")) & (F.size("embedding") == components)).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    axes = principal_axes(usable, components)

    def outline(batch: pa.RecordBatch) -> dict[str, list]:
        points = integers(batch.column(1))
        return {"vec_id": batch.column(0), "point": list(points), "outline": list(rotated(points, axes))}

    points = stored(map_batches(usable, outline, "vec_id long, point array<int>, outline array<double>"), "points")
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = points.orderBy(key, "point").select("point").limit(clusters).collect()
    centroids = np.array([r["point"] for r in first], "i8").reshape(len(first), components)
    n = len(centroids)

    def assigned(batch: pa.RecordBatch, to: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = matrix(batch.column("point")).astype("i8")
        return x, *nearest(x, matrix(batch.column("outline")), to, rotated(to, axes))

    def sums(to: np.ndarray) -> np.ndarray:
        """Per cluster: its number of vectors, their summed distance and the sums of their components."""
        def add(batch: pa.RecordBatch) -> np.ndarray:
            x, at, distance = assigned(batch, to)
            out = np.zeros((n, components + 2), "i8")
            np.add.at(out, at, np.c_[np.ones(len(x), "i8"), distance, x])
            return out.ravel()

        return totals(points.select("point", "outline"), add, n * (components + 2)).reshape(n, components + 2)

    for _ in range(rounds if n else 0):
        found = sums(centroids)
        filled = found[:, 0] > 0
        centroids[filled] = found[filled, 2:] // found[filled, :1]
    inertia = sums(centroids)[:, 1] if n else np.zeros(0, "i8")
    digests = np.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()])

    def label(batch: pa.RecordBatch) -> dict[str, list]:
        _, at, distance = assigned(batch, centroids)
        return {"vec_id": batch.column("vec_id"), "cluster": at, "distance": distance, "cluster_inertia": inertia[at],
                "inertia": np.full(len(at), inertia.sum()), "centroid_sha256": digests[at].tolist()}

    return map_batches(points, label, "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
