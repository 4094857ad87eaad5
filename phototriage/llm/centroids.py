"""Exact k-means over vectors of integers, with most distances never computed.

Every vector remembers its nearest and second-nearest centroid, an upper bound on the distance to
the first and a lower bound on the distance to all others.  While the bounds don't meet, nothing
is computed for it.  Otherwise the search starts from the closer of the two centroids, goes through
that centroid's neighbours from near to far, and ends where the triangle inequality rules the rest
out; each better centroid found shrinks that ball.  Distances are compared as integers.

Each round is one pass that stores the vectors with what they remember and, for each task, the sums
of its clusters; only those sums are shuffled, so a cluster may hold most of the vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phototriage.llm.common import materialise

CLUSTERS, ROUNDS, SIZE, SCALE, SEED = 40, 5, 64, 256, 2
# Largest scaled component: 64 squared differences of such numbers still fit into 64 bits.
LIMIT = 1 << 27
BLOCK = 8192
STATE = "id bigint, x array<int>, near int, second int, upper double, lower double, distance bigint, sums array<bigint>, n bigint"
# Bounds and radii are widened by this share, far more than rounding can add up to.
SLACK = 1e-9


def scaled_vectors(vectors: DataFrame, *, id_col: str, vector_col: str, size: int = SIZE, scale: int = SCALE) -> DataFrame:
    """``id, x``: components times ``scale``, rounded down, of the vectors with ``size`` finite components.

    A vector with a component that would pass ``LIMIT`` is left out as well: its distances need
    not fit into 64 bits.
    """
    x = F.transform(F.col(vector_col), lambda v: F.floor(v.cast("double") * scale))
    fits = F.forall(F.col(vector_col), lambda v: F.coalesce(F.abs(v.cast("double")) < LIMIT / scale, F.lit(False)))
    return (vectors.filter((F.size(vector_col) == size) & fits)
            .select(F.col(id_col).cast("bigint").alias("id"), x.cast("array<int>").alias("x")))


def first_centroids(rows: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest keyed hashes, in that order."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    return np.array([r["x"] for r in rows.select("x", key.alias("key")).orderBy("key", "x").limit(clusters).collect()], np.int64)


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of ``a`` and ``b``."""
    difference = a - b
    return np.einsum("ij,ij->i", difference, difference)


class Search:
    """Nearest centroids, found from bounds and sorted neighbours."""

    def __init__(self, centroids: np.ndarray, moved: np.ndarray):
        self.centroids, self.moved = centroids, moved
        k = len(centroids)
        between = np.sqrt(np.stack([squared(centroids, c) for c in centroids]).astype(float))
        np.fill_diagonal(between, -1)  # a centroid is its own first neighbour, before others at the same place
        self.neighbours = np.argsort(between, axis=1, kind="stable")
        self.reach = np.take_along_axis(between, self.neighbours, axis=1)
        # How far any other centroid than this one has moved at most.
        self.others = np.array([np.delete(moved, i).max(initial=0.0) for i in range(k)])

    def assign(self, x, near, second, upper, lower) -> tuple[np.ndarray, ...]:
        """The four remembered columns for the moved centroids; equal distances go to the smaller number."""
        upper = (upper + self.moved[near]) * (1 + SLACK)
        lower = (lower - self.others[near]) * (1 - SLACK)
        open_ = np.flatnonzero(upper >= lower)
        if len(open_) and len(self.centroids) > 1:
            near[open_], second[open_], upper[open_], lower[open_] = self._scan(x[open_], near[open_], second[open_])
        return near, second, upper, lower

    def _scan(self, x: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
        da, db = squared(x, self.centroids[a]), squared(x, self.centroids[b])
        swap = (db < da) | ((db == da) & (b < a))
        start, other = np.where(swap, b, a), np.where(swap, a, b)
        best, next_ = np.where(swap, db, da), np.where(swap, da, db)
        near, second, radius = start.copy(), other.copy(), np.sqrt(best.astype(float))
        left = np.arange(len(x))
        for step in range(1, len(self.centroids)):
            # A centroid as close as the second one lies within this ball around the start.
            ball = (radius[left] + np.sqrt(next_[left].astype(float))) * (1 + SLACK)
            left = left[self.reach[start[left], step] <= ball]
            if not len(left):
                break
            c = self.neighbours[start[left], step]
            rows, c = left[c != other[left]], c[c != other[left]]
            d = squared(x[rows], self.centroids[c])
            first = (d < best[rows]) | ((d == best[rows]) & (c < near[rows]))
            middle = ~first & (d < next_[rows])
            won, lost = rows[first], rows[middle]
            second[won], next_[won] = near[won], best[won]
            near[won], best[won] = c[first], d[first]
            second[lost], next_[lost] = c[middle], d[middle]
        return near, second, np.sqrt(best.astype(float)) * (1 + SLACK), np.sqrt(next_.astype(float)) * (1 - SLACK)


def assign_all(state: DataFrame, centroids: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``state`` for the given centroids, and for each task and cluster a row without ``x`` that has its sums."""
    clusters, size = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(centroids, moved)
        sums, counts = np.zeros((clusters, size), np.int64), np.zeros(clusters, np.int64)
        spread = [0] * clusters
        schema = None
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK):
                part = batch.slice(first, BLOCK)
                x = part.column("x").flatten().to_numpy().reshape(-1, size).astype(np.int64)
                near, second, upper, lower = search.assign(x, *(
                    part.column(c).to_numpy().copy() for c in ("near", "second", "upper", "lower")))
                distance = squared(x, centroids[near])
                order = np.argsort(near, kind="stable")
                found, starts = np.unique(near[order], return_index=True)
                sums[found] += np.add.reduceat(x[order], starts)
                counts += np.bincount(near, minlength=clusters)
                for c, d in zip(found.tolist(), np.add.reduceat(distance[order], starts).tolist()):
                    spread[c] += d
                out = [part.column("id"), part.column("x"), pa.array(near), pa.array(second), pa.array(upper), pa.array(lower),
                       pa.array(distance), pa.nulls(len(x), pa.list_(pa.int64())), pa.nulls(len(x), pa.int64())]
                names = ["id", "x", "near", "second", "upper", "lower", "distance", "sums", "n"]
                result = pa.RecordBatch.from_arrays(out, names=names)
                schema = result.schema
                yield result
        if schema:
            yield pa.RecordBatch.from_pylist(
                [{"near": c, "distance": spread[c], "sums": sums[c].tolist(), "n": int(counts[c])} for c in np.flatnonzero(counts).tolist()],
                schema=schema)

    return state.mapInArrow(run, STATE)


def cluster_vectors(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = CLUSTERS,
                    rounds: int = ROUNDS, size: int = SIZE, scale: int = SCALE, seed: int = SEED) -> DataFrame:
    """``<id_col>, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for every usable vector.

    Vectors that are null, of another length, or hold null, non-finite or huge components are left
    out (see ``scaled_vectors``).  Repeated rows count as often as they occur.  With fewer vectors
    than ``clusters`` there are as many clusters as vectors.
    """
    spark = vectors.sparkSession
    rows = scaled_vectors(vectors, id_col=id_col, vector_col=vector_col, size=size, scale=scale)
    centroids = first_centroids(rows, clusters, seed)
    if not len(centroids):
        return spark.createDataFrame([], f"`{id_col}` bigint, cluster int, distance bigint, cluster_inertia bigint, "
                                         "inertia bigint, centroid_sha256 string")
    k = len(centroids)
    # Nothing is known yet: bounds that meet make every vector search.
    state = rows.selectExpr("id", "x", "0 near", f"{min(1, k - 1)} second", "double('inf') upper", "0D lower")
    moved = np.zeros(k)
    for turn in range(rounds + 1):
        state = materialise(assign_all(state, centroids, moved), "centroids")
        tasks = state.filter("x IS NULL")
        state = state.filter("x IS NOT NULL")
        if turn == rounds:
            break
        # k x size numbers, however many vectors there are.
        totals = tasks.select("near", "n", F.posexplode("sums").alias("i", "sum")).groupBy("near", "i").agg(
            F.sum("sum"), F.sum("n")).collect()
        after = centroids.copy()
        for c, i, total, n in totals:
            after[c, i] = total // n
        moved, centroids = np.sqrt(squared(after, centroids).astype(float)), after
    spread = dict(tasks.groupBy("near").agg(F.sum("distance")).collect())
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = spark.createDataFrame([(c, s, digest[c]) for c, s in spread.items()],
                                  "near int, cluster_inertia bigint, centroid_sha256 string")
    return state.join(F.broadcast(about), "near").select(  # one row for each cluster
        F.col("id").alias(id_col), F.col("near").alias("cluster"), "distance", "cluster_inertia",
        F.lit(sum(spread.values())).cast("bigint").alias("inertia"), "centroid_sha256")


def clustered_embeddings(spark, data_dir: str) -> DataFrame:
    """All embeddings in 40 clusters."""
    return cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
