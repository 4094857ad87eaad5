"""Near-duplicate clusters and pairs against a dense comparison of all vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from phototriage.operators import clustering, pairs, splits
from phototriage.operators.vectors import l2_norm
from tests import brute

RADIUS = 0.3


def _vectors(copies: int, seed: int = 4):
    """Unit vectors: one large burst of near copies, small bursts, chains and strangers."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((60, 8))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    sizes = [copies] + [int(n) for n in rng.integers(1, 9, 59)]
    rows = [c + rng.standard_normal(8) * spread for c, n, spread in zip(centres, sizes, rng.uniform(0.01, 0.12, 60))
            for _ in range(n)]
    x = np.array(rows)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    ids = rng.permutation(len(x)) * 3 + 1
    return ids, x


def _table(spark, ids, x):
    return spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, x)], "photo_id bigint, vec array<double>")


def _dbscan(ids, near, min_samples):
    core = near.sum(1) >= min_samples
    links = [(ids[i], ids[j]) for i, j in zip(*np.nonzero(near)) if i < j and core[i] and core[j]]
    roots = brute.union_find_components([i for i, c in zip(ids, core) if c], links)
    number = {root: n for n, root in enumerate(sorted(set(roots.values())))}
    out = {}
    for i, key in enumerate(ids):
        beside = [number[roots[ids[j]]] for j in np.nonzero(near[i])[0] if core[j]]
        role = "core" if core[i] else "border" if beside else "noise"
        out[int(key)] = (number[roots[key]] if core[i] else min(beside, default=-1), role)
    return out


@pytest.mark.parametrize("copies", [5, 2500])
def test_clusters_match_a_dense_comparison(spark, copies):
    ids, x = _vectors(copies)
    near = brute.pair_distances(ids, x) <= RADIUS
    table = _table(spark, ids, x)
    got = {r.photo_id: (r.cluster, r.role) for r in clustering.dbscan(table, RADIUS, 4).collect()}
    want = _dbscan(ids, near, 4)
    assert got == want and {role for _, role in want.values()} == {"core", "border", "noise"}

    alike = x @ x.T >= 0.955
    roots = brute.union_find_components(ids, [(ids[i], ids[j]) for i, j in zip(*np.nonzero(np.triu(alike, 1)))])
    got = {r.photo_id: r.cluster for r in clustering.threshold_clusters(table, 0.955).collect()}
    assert got == roots


def test_links_stay_few_in_a_burst(spark):
    ids, x = _vectors(2500)
    blocks = pairs.NearBlocks(_table(spark, ids, x), RADIUS)
    # The burst holds three million pairs.
    assert blocks.links().count() < 20 * len(ids)


def test_pairs_match_a_dense_comparison(spark):
    ids, x = _vectors(40)
    distance = brute.pair_distances(ids, x)
    want = {tuple(sorted((int(ids[i]), int(ids[j])))) for i, j in zip(*np.nonzero(np.triu(distance <= RADIUS, 1)))}
    got = [(r.a, r.b) for r in clustering.neighbour_pairs(_table(spark, ids, x), RADIUS).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_no_vectors(spark):
    table = spark.createDataFrame([], "photo_id bigint, vec array<double>")
    assert clustering.dbscan(table).count() == clustering.threshold_clusters(table).count() == 0
    assert clustering.neighbour_pairs(table).count() == 0


def test_noise_can_be_split_photo_by_photo(spark):
    rows = [(f"n{i}", -1) for i in range(16) for _ in range(2)] + [("a", 0), ("b", 0), ("c", 0), ("d", 1)] * 2
    boxes = spark.createDataFrame(rows, "name string, cluster int")
    together, apart = (splits.cluster_split(boxes, out="side", noise=noise) for noise in ("group", "singletons"))
    assert together.columns == apart.columns == ["name", "cluster", "side"]
    assert together.filter("side = 'val'").count() == 8
    assert {r.side for r in together.filter("cluster = -1").collect()} == {"train"}
    assert apart.filter("side = 'val'").count() == 8
    assert all(r.n == 1 for r in apart.groupBy("name").agg(F.countDistinct("side").alias("n")).collect())


def test_names_of_the_validation_side_come_from_counts(spark):
    counts = spark.createDataFrame([("a", 0, 3), ("b", 1, 1), ("c", 1, 1), ("d", -1, 5)], "name string, cluster int, n bigint")
    assert {r.name for r in splits.validation_names(counts, 0.2).collect()} == {"b", "c"}
    assert {r.name for r in splits.validation_names(counts, 0.3).collect()} == {"b", "c", "a"}


def test_pairs_among_vectors_of_very_different_length(spark):
    """One long vector makes the rounding of all others coarse; no pair may be lost or invented."""
    ids, x = _vectors(40)
    x[7] *= 500
    x[8] = 0
    distance = brute.pair_distances(ids, x)
    want = {tuple(sorted((int(ids[i]), int(ids[j])))) for i, j in zip(*np.nonzero(np.triu(distance <= RADIUS, 1)))}
    blocks = pairs.NearBlocks(_table(spark, ids, x), RADIUS, block_rows=16)
    assert {(r.a, r.b) for r in blocks.pairs().collect()} == want


def test_only_vectors_with_a_possible_partner_are_compared_whole(spark):
    ids, x = _vectors(40)
    lonely = np.eye(8)[:, :] * -1.0
    near = brute.pair_distances(range(len(x) + 8), np.vstack([x, lonely])) <= RADIUS + 0.1
    alone = {-1 - i for i in range(8) if near[len(x) + i].sum() == 1}
    blocks = pairs.NearBlocks(_table(spark, [*ids, *range(-1, -9, -1)], np.vstack([x, lonely])), RADIUS)
    assert alone and not alone & {r.id for r in blocks.met.select("id").distinct().collect()}


def test_vectors_are_sent_to_as_many_units_in_larger_tables(spark, monkeypatch):
    """Copies of a vector follow the number of blocks, which must not follow the number of vectors."""
    monkeypatch.setattr(pairs, "ROW_VECTORS", 16)
    monkeypatch.setattr(pairs, "TILE", 64)
    monkeypatch.setattr(pairs, "ROUNDED_TILE", 32)
    units = []
    for n in (1000, 4000):
        x = np.random.default_rng(n).standard_normal((n, 32))
        x[1::2] = x[::2]
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        blocks = pairs.NearBlocks(_table(spark, range(n), x), RADIUS)
        near = brute.pair_distances(range(n), x) <= RADIUS
        assert {(r.a, r.b) for r in blocks.pairs().collect()} == {(int(i), int(j)) for i, j in zip(*np.nonzero(np.triu(near, 1)))}
        units.append(blocks.met.select("u1", "u2").distinct().count())
    assert units[1] <= 1.5 * units[0]


def test_links_that_rounded_vectors_settle_need_no_whole_ones(spark):
    x = np.repeat(np.random.default_rng(3).standard_normal((50, 32)), 2, axis=0)
    x[1::2] += 0.01
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    blocks = pairs.NearBlocks(_table(spark, range(100), x), RADIUS)
    blocks.placed = blocks.placed.limit(0)
    assert {(r.a, r.b) for r in blocks.links().filter("a != b").collect()} == {(i + 1, i) for i in range(0, 100, 2)}


@pytest.mark.parametrize("min_samples", [1, 7])
def test_density_decides_who_is_core(spark, min_samples):
    ids, x = _vectors(30)
    got = {r.photo_id: (r.cluster, r.role) for r in clustering.dbscan(_table(spark, ids, x), RADIUS, min_samples).collect()}
    assert got == _dbscan(ids, brute.pair_distances(ids, x) <= RADIUS, min_samples)


def test_vectors_can_come_as_stored_with_their_norm(spark):
    """Stored numbers are half as long as those of unit vectors; clusters and distances are the same."""
    ids, x = _vectors(40)
    stored = spark.createDataFrame([(int(i), (v * (1 + i % 5)).tolist()) for i, v in zip(ids, x)], "photo_id bigint, vec array<float>")
    stored = stored.withColumn("norm", l2_norm(F.col("vec")))
    unit = stored.select("photo_id", F.transform("vec", lambda v: v.cast("double") / F.col("norm")).alias("vec"))
    assert pairs.NearBlocks(stored, RADIUS).placed.schema["vec"].dataType.simpleString() == "array<float>"
    for job in (clustering.dbscan, clustering.neighbour_pairs):
        assert sorted(map(tuple, job(stored).collect())) == sorted(map(tuple, job(unit).collect()))


def test_each_vector_is_sent_to_few_tasks_and_none_gets_a_burst_whole(spark, monkeypatch):
    monkeypatch.setattr(pairs, "ROW_VECTORS", 8)
    ids, x = _vectors(2500)
    blocks = pairs.NearBlocks(_table(spark, ids, x), RADIUS)
    held = [r.n for r in blocks.sent.groupBy("u1").agg(F.sum("n").alias("n")).collect()]
    assert sum(held) == (blocks.p + 1) * len(ids) and max(held) < 0.4 * len(ids)


@pytest.mark.parametrize("p", pairs.PRIMES[:3])
def test_lines_compare_each_pair_of_groups_once(p):
    met = np.zeros((p * p, p * p), int)
    for line in range(p * (p + 1)):
        slope, at = divmod(line, p)
        groups = np.array([g for g in range(p * p) if (g // p == at if slope == p else g % p == (at + slope * (g // p)) % p)])
        for a, b, same in pairs._tiles(line, groups, p):
            met[groups[a.start], groups[b.start]] += 1
            assert same == (a == b)
    assert (met + np.triu(met.T, 1) + np.tril(met.T, -1) == 1).all()
