import numpy as np
import pytest

from phototriage.llm import caps


def brute_force(vectors, threshold):
    x = np.array([v for _, v in vectors], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= threshold
    np.fill_diagonal(near, False)
    root = np.arange(len(x))
    while True:
        low = np.minimum(root, np.where(near, root[None, :], len(x)).min(axis=1))
        if np.array_equal(low, root):
            return near.sum(axis=1), root
        root = low


def made_up_vectors(n_groups, group, dims=64, seed=1):
    """Groups around random centres at cosines near the threshold, and some equal vectors."""
    rng = np.random.default_rng(seed)
    rows = []
    for _ in range(n_groups):
        centre = rng.standard_normal(dims)
        for _ in range(group):
            rows.append((centre + rng.uniform(0.1, 0.4) * rng.standard_normal(dims)).astype(np.float32))
    rows += rows[:20] + rows[:5]
    return [(i, [float(v) for v in r]) for i, r in enumerate(rows)]


def test_links_and_groups(spark, monkeypatch):
    vectors = made_up_vectors(250, 6)
    links, roots = brute_force(vectors, 0.9)
    df = spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>")
    for group_rows in (2048, 16):  # the second cuts the caps into parts
        monkeypatch.setattr(caps, "GROUP_ROWS", group_rows)
        found = sorted(caps.linked_vectors(df).collect())
        assert all(r.n_links <= n for r, n in zip(found, links))  # no pair counts twice
        assert sum(r.n_links for r in found) >= 0.995 * links.sum()
        assert np.mean([r.component_id == c for r, c in zip(found, roots)]) > 0.995


@pytest.mark.parametrize("n", [50_000, 10 ** 6, 3 * 10 ** 7, 10 ** 9])
def test_pairs_at_the_threshold_share_as_many_caps_at_any_size(n):
    rng = np.random.default_rng(5)
    x, y = rng.standard_normal((2, 300, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y = 0.9 * x + np.sqrt(1 - 0.9 ** 2) * y / np.linalg.norm(y, axis=1, keepdims=True)
    code = caps.CapCode(n, 64, 0.9)
    shared = [len(np.intersect1d(*code.caps(np.stack(pair)))) for pair in zip(x, y)]
    assert abs(np.mean(shared) - caps.SHARED) < 0.15 * caps.SHARED
    assert np.mean(np.array(shared) == 0) < 0.01


def test_vectors_of_every_length_are_compared(spark):
    rng = np.random.default_rng(2)
    rows = []
    for dims, n in ((64, 30), (20, 12), (3, 4), (1, 2)):
        for _ in range(n):
            x = rng.standard_normal(dims)
            rows += [(len(rows) + k, [float(v) for v in x * (k + 1)]) for k in range(2)]
    found = caps.linked_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()
    component = {r.id: r.component_id for r in found}
    assert len(found) == len(rows) and all(component[i] == component[i ^ 1] for i in component)
    assert all(len(rows[i][1]) == len(rows[c][1]) for i, c in component.items())


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [nan, 1.0]), (6, [inf, 0.0]), (7, [None, 1.0]),
            (8, [1.0, 0.0]), (9, [1.0, 0.0, 0.0]), (10, []), (None, [1.0, 0.0]), (1, [1.0, 0.0])]
    found = caps.linked_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()
    assert len(found) == len(rows)
    assert {(r.id, r.n_links, r.component_id) for r in found} == {
        (1, 3, 1), (2, 3, 1), (8, 3, 1), (None, 0, None), *[(i, 0, i) for i in (3, 4, 5, 6, 7, 9, 10)]}
    assert caps.linked_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0
