import hashlib
import math

import numpy as np

from phototriage.llm import centroids


def plain_clusters(rows, k, rounds, size):
    """The same clustering with every distance computed; ``rows`` are (id, vector)."""
    kept = [(i, [math.floor(256 * float(v)) for v in x]) for i, x in rows
            if x is not None and len(x) == size and all(v is not None and math.isfinite(v) for v in x)]
    kept.sort(key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())
    x = np.array([v for _, v in kept], np.int64)
    centres = x[:k].copy()
    for turn in range(rounds + 1):
        distance = ((x[:, None] - centres[None]) ** 2).sum(axis=2)
        near = distance.argmin(axis=1)
        if turn < rounds:
            for c in set(near.tolist()):
                centres[c] = x[near == c].sum(axis=0) // (near == c).sum()
    least = distance.min(axis=1)
    return sorted((i, int(c), int(d), int(least[near == c].sum()), int(least.sum()),
                   hashlib.sha256(",".join(map(str, centres[c].tolist())).encode()).hexdigest())
                  for (i, _), c, d in zip(kept, near, least))


def test_equals_plain_clustering(spark, mid_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{mid_dir}/embeddings.parquet").select("vec_id", "embedding").collect()]
    found = centroids.clustered_embeddings(spark, mid_dir).collect()
    assert sorted(map(tuple, found)) == plain_clusters(rows, 40, 5, 64)


def test_ties_copies_and_unusable_vectors(spark):
    rng = np.random.default_rng(4)
    # A coarse grid: many vectors lie equally far from several centroids, and many are copies.
    rows = [(i, (rng.integers(-2, 3, 3) / 64).tolist()) for i in range(400)]
    rows += [(900, None), (901, [0.0, 1.0]), (902, [0.0, None, 1.0]), (903, [0.0, float("nan"), 1.0]),
             (904, [float("inf"), 0.0, 0.0]), (905, [])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").repartition(5)
    for k in (1, 2, 30):
        found = centroids.cluster_vectors(table, clusters=k, rounds=4, size=3).collect()
        assert sorted(map(tuple, found)) == plain_clusters(rows, k, 4, 3)
    few = centroids.cluster_vectors(table.filter("vec_id in (1, 2, 900)"), size=3)
    assert few.count() == 2
    none = centroids.cluster_vectors(table.filter("vec_id >= 900"), size=3)
    assert none.count() == 0 and none.columns == few.columns


def test_bounds_spare_most_searches():
    rng = np.random.default_rng(1)
    centres = rng.integers(-900, 900, (20, 8))
    x = np.repeat(centres, 50, axis=0) + rng.integers(-20, 20, (1000, 8))
    start = np.zeros(1000, int), np.ones(1000, int), np.full(1000, np.inf), np.zeros(1000)
    known = centroids.Search(centres, np.zeros(20)).assign(x, *start)
    moved = centres + 1
    search = centroids.Search(moved, np.sqrt(((moved - centres) ** 2).sum(axis=1)))
    searched = []
    scan = search._scan
    search._scan = lambda x, *rest: searched.append(len(x)) or scan(x, *rest)
    near = search.assign(x, *known)[0]
    assert (near == ((x[:, None] - moved[None]) ** 2).sum(axis=2).argmin(axis=1)).all()
    assert sum(searched) < 100
