"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; it holds the vectors that point towards it beyond a fixed height, a cap of
the sphere.  Close vectors share many caps, distant ones hardly any.  The directions are a random
product code: the sum of one short random vector for each half of the coordinates.  With ``k``
short vectors a half there are ``k * k`` directions, and all caps that hold a vector are listed from
two sorted rows of ``k`` scores without trying the others.

Vectors meet by cap and are compared exactly.  A pair that shares several caps counts in the first
of them alone, so nothing has to list pairs.  The height follows the number of vectors: caps hold
about ``CAP_ROWS`` unrelated vectors at any size, and there are enough of them for ``SHARED`` caps
to hold both vectors of a pair that just reaches the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, cos, pi, sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phototriage.llm.common import materialise
from phototriage.operators.components import component_roots

THRESHOLD = 0.9
CAP_ROWS = 32
SHARED = 38
CODES = 4
# Directions for vectors of at least so many coordinates all have the same length.
FIXED_LENGTH_DIMS = 16
# Vectors of one cap that a task compares at once; fuller caps are cut into more groups.
GROUP_ROWS = 2048


def _cap_shares(inside: float, dims: int, threshold: float) -> tuple[float, float]:
    """Height of the caps that hold the share ``inside`` of all vectors, and the share of pairs at the
    threshold that such a cap holds both of.

    Directions have the length ``sqrt(dims)`` and a random turn, so a vector's angle to one is spread
    as between random vectors.  Only with few coordinates are lengths random and scores normal.
    """
    across = sqrt(1 - threshold ** 2)
    if dims < FIXED_LENGTH_DIMS:
        normal = NormalDist()
        height = normal.inv_cdf(1 - inside)
        steps = np.linspace(height, height + 6, 600)
        density = np.exp(-steps ** 2 / 2) / sqrt(2 * pi)
        second = np.array([1 - normal.cdf((height - threshold * s) / across) for s in steps])
        return height, float(np.sum(density * second) * (steps[1] - steps[0]))

    angles = np.linspace(0, pi, 200_001)

    def within(power: int) -> np.ndarray:
        """Chance of an angle up to each of ``angles`` if its density goes with this power of the sine."""
        density = np.sin(angles) ** power
        total = np.concatenate([[0], np.cumsum(density[1:] + density[:-1])])
        return total / total[-1]

    first = within(dims - 2)
    widest = float(np.interp(inside, first, angles))
    # Integrate over the first vector's angle; the second's depends on the turn around the first.
    edges = np.linspace(0, widest, 4001)
    middle = (edges[1:] + edges[:-1]) / 2
    needed = (cos(widest) - threshold * np.cos(middle)) / (across * np.sin(middle))
    second = np.interp(np.arccos(np.clip(needed, -1, 1)), angles, within(dims - 3))
    return sqrt(dims) * cos(widest), float(np.sum(np.diff(np.interp(edges, angles, first)) * second))


class CapCode:
    """A product code of directions for ``n`` vectors of ``dims`` coordinates."""

    def __init__(self, n: int, dims: int, threshold: float, seed: int = 3):
        self.height, both = _cap_shares(min(0.02, CAP_ROWS / max(n, 1)), dims, threshold)
        # Directions of one code are alike in parts; several codes make the number of shared caps even.
        self.size = ceil(sqrt(SHARED / CODES / both))
        rng = np.random.default_rng(seed)
        self.halves = [slice(0, dims // 2), slice(dims // 2, dims)]
        self.codes = [self._draw(rng, dims) for _ in range(CODES)]

    def _draw(self, rng: np.random.Generator, dims: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """A random rotation and the short vectors for each half of the turned coordinates."""
        turn = np.linalg.qr(rng.standard_normal((dims, dims)))[0]
        parts = [rng.standard_normal((self.size, h.stop - h.start), np.float32) for h in self.halves]
        if dims >= FIXED_LENGTH_DIMS:  # equal lengths spread the caps more evenly; with few coordinates they'd miss the height
            parts = [c * np.float32(sqrt(c.shape[1])) / np.linalg.norm(c, axis=1, keepdims=True) for c in parts]
        return turn, parts

    def caps(self, x: np.ndarray) -> list[np.ndarray]:
        """Numbers of the caps that hold each row of ``x`` (length 1), ascending."""
        found = [self._caps_of_code(x, *code) for code in self.codes]
        return [np.concatenate([c + k * self.size ** 2 for k, c in enumerate(caps)]) for caps in zip(*found)]

    def _caps_of_code(self, x: np.ndarray, turn: np.ndarray, parts: list[np.ndarray]) -> list[np.ndarray]:
        x = (x @ turn).astype(np.float32)
        a, b = (x[:, h] @ c.T for h, c in zip(self.halves, parts))
        order = np.argsort(-b, axis=1)
        found = []
        for scores, other, by in zip(a, b, order):
            falling = -other[by]  # ascending, so a search tells how many reach the height
            reach = np.searchsorted(falling, scores - np.float32(self.height), "right")
            first = np.repeat(np.arange(self.size), reach)
            within = np.arange(len(first)) - np.repeat(np.cumsum(reach) - reach, reach)
            found.append(np.sort(first * self.size + by[within]))
        return found


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Rows of a list column in double precision, scaled to length 1."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _links_of_cap(x: np.ndarray, copies: np.ndarray, earlier: pa.ListArray, own: np.ndarray, split: bool,
                  threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """How many vectors each row links with in this cap, and the first row reachable over these links.

    ``earlier`` has the caps before this one that hold each row.  Left out are pairs that share one and, in a group of two parts, pairs of one part.
    """
    near = x @ x.T >= threshold
    np.fill_diagonal(near, False)
    if split:
        near &= own[:, None] != own[None, :]
    if near.any():
        rows = np.flatnonzero(near.any(axis=1))
        earlier = earlier.take(pa.array(rows))
        owner = np.repeat(np.arange(len(rows)), earlier.value_lengths().to_numpy(zero_copy_only=False))
        _, at, holders = np.unique(earlier.flatten().to_numpy(zero_copy_only=False), return_inverse=True, return_counts=True)
        # Caps that hold one row alone are shared by no pair; the others are looked at a few at a time.
        at, owner = (np.cumsum(holders > 1) - 1)[at][holders[at] > 1], owner[holders[at] > 1]
        for start in range(0, int((holders > 1).sum()), 1024):
            some = (at >= start) & (at < start + 1024)
            held = np.zeros((len(rows), 1024), np.float32)
            held[owner[some], at[some] - start] = 1
            near[np.ix_(rows, rows)] &= held @ held.T == 0
    first = np.arange(len(x))
    rows = np.flatnonzero(near.any(axis=1))
    near_rows = near[np.ix_(rows, rows)]
    while len(rows):
        lower = np.minimum(first[rows], np.where(near_rows, first[rows][None, :], len(x)).min(axis=1))
        if np.array_equal(lower, first[rows]):
            break
        first[rows] = lower
    return near @ copies, first


def vector_links(vectors: DataFrame, n: int, dims: int, threshold: float) -> DataFrame:
    """``node, other, links`` for ``vectors`` (``node, copies, vec``): numbers of linked vectors by cap.

    The pairs ``node, other`` connect what the links connect: in each cap every linked row names
    the first row that the cap's links lead to.
    """
    code = CapCode(n, dims, threshold)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1024) for i in range(0, batch.num_rows, 1024)):
                caps = code.caps(unit_vectors(part.column("vec")))
                rows = pa.array(np.repeat(np.arange(part.num_rows), [len(c) for c in caps]))
                earlier = pa.array([c[:k] for c in caps for k in range(len(c))], pa.list_(pa.int64()))
                flat = np.concatenate(caps) if caps else np.zeros(0, np.int64)
                yield pa.RecordBatch.from_arrays([*part.take(rows).columns, pa.array(flat.astype(np.int64)), earlier],
                                                 names=["node", "copies", "vec", "cap", "earlier"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in (*batches, None):
            if batch is not None:
                held = pa.concat_tables([held, pa.Table.from_batches([batch])]) if held else pa.Table.from_batches([batch])
                if not held.num_rows:
                    continue
            if held is None or not held.num_rows:
                return
            cap, part = (held.column(c).to_numpy() for c in ("cap", "part"))
            ends = np.flatnonzero((cap[1:] != cap[:-1]) | (part[1:] != part[:-1])) + 1
            if batch is None:
                ends = np.append(ends, held.num_rows)
            start, out = 0, []
            for end in ends.tolist():
                if end - start > 1:
                    group = held.slice(start, end - start).combine_chunks()
                    node, own, copies = (group.column(c).to_numpy() for c in ("node", "own", "copies"))
                    earlier = group.column("earlier").combine_chunks()
                    links, first = _links_of_cap(unit_vectors(group.column("vec").combine_chunks()), copies, earlier, own,
                                                 len(set(divmod(int(part[start]), 1 << 20))) > 1, threshold)
                    some = links > 0
                    out.append((node[some], node[first[some]], links[some]))
                start = end
            held = held.slice(start)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*out)],
                                                 names=["node", "other", "links"])

    placed = materialise(vectors.mapInArrow(
        place, "node bigint, copies bigint, vec array<float>, cap bigint, earlier array<bigint>"), "caps")
    # Few caps are cut, and only those are stored and joined, so the rows of the others move just once.
    crowded = materialise(placed.groupBy("cap").count().filter(F.col("count") > GROUP_ROWS).select(
        "cap", F.ceil(F.col("count") / GROUP_ROWS).cast("int").alias("parts")), "crowded-caps")
    grouped = placed.join(crowded, "cap", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    grouped = grouped.withColumn("own", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    grouped = grouped.withColumn("part", F.explode(F.expr(
        "transform(sequence(0, parts - 1), i -> shiftleft(cast(least(i, own) as bigint), 20) + greatest(i, own))"))).drop("parts")
    return grouped.repartition("cap", "part").sortWithinPartitions("cap", "part").mapInArrow(
        compare, "node bigint, other bigint, links bigint")


def linked_vectors(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding",
                   threshold: float = THRESHOLD) -> DataFrame:
    """``id, n_links, component_id`` for every row of ``vectors``.

    ``n_links`` counts the other vectors at a cosine of at least ``threshold``, ``component_id`` is
    the smallest id reachable over such links.  Vectors that are null or zero, or have null or
    non-finite components, link with nothing; the others link with vectors of their own length, for
    each of which the search runs once.  Equal vectors are compared once and count as often as they
    occur; rows without an id stay alone.
    """
    vec = F.col(vector_col).cast("array<float>")
    rows = materialise(vectors.select(F.col(id_col).cast("bigint").alias("id"), vec.alias("vec")), "vectors")
    finite = F.forall("vec", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("vec", lambda v: v != 0)
    usable = rows.filter(F.col("id").isNotNull() & F.coalesce(finite, F.lit(False)))
    distinct = materialise(usable.groupBy("vec").agg(
        F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    links = rows.sparkSession.createDataFrame([], "node bigint, other bigint, links bigint")
    for dims, n in sorted(distinct.groupBy(F.size("vec")).count().filter("count > 1").collect()):
        same = distinct.filter(F.size("vec") == dims).select("node", "copies", "vec")
        links = links.unionByName(materialise(vector_links(same, n, dims, threshold), "links"))
    roots = component_roots(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    totals = links.groupBy("node").agg(F.sum("links").alias("links"))
    named = distinct.join(totals, "node", "left").join(roots, "node", "left").select(
        "vec", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("component_id"))
    found = usable.join(materialise(named, "linked"), "vec", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    rest = rows.filter(F.col("id").isNull() | ~F.coalesce(finite, F.lit(False)))
    return found.unionByName(rest.select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id")))


def near_duplicate_vectors(spark, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding; the one with the group's smallest id is kept."""
    found = linked_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
