"""Exact and approximate similarity self-joins of embedding vectors.

**Exact join.**  Every pair within Euclidean distance ``radius`` is found, none missed:

1. Vectors are dealt to ``p * p`` groups, the points of a plane with coordinates modulo the prime ``p``.
   A task compares the groups on one line of that plane.  Two points share exactly one line, so each
   pair of vectors meets once, although a vector is sent to ``p + 1`` tasks only.  No task gets more
   than its share, however many copies a burst holds.
2. Vectors travel rounded to one byte per coordinate, many to a row.  The rounding moves them by a
   known distance at most, so matrix products over rounded vectors tell of most pairs for certain
   whether they are near.
3. The ``n_dims`` leading principal directions of a bounded sample of the vectors give each vector a
   grid cell, ``floor(x . v_k / radius)`` per direction.  A projection on orthonormal directions never
   lengthens a difference, so two vectors within ``radius`` lie in the same or adjacent cells, and
   products are only computed where cells touch.
4. Whole vectors follow only where that leaves a doubt, or where exact distances are wanted.

All steps take a task's pairs in square tiles, so memory does not grow with their number.

**Approximate join.**  Locality-sensitive hashing, for collections where even the pruned exact join is
too costly.  A key joins the grid positions along several random directions, and vectors meet where
they share the key of one of several tables.  The number of directions grows with the logarithm of the
number of vectors, so a vector meets about as many strangers at any size.  Every returned pair
carries its exact distance.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phototriage.session import checkpoint_root

MAX_DIRECTION_SAMPLE = 20000
# Pairs whose differences a task holds at once.
PAIRS_AT_ONCE = 1 << 16
# Primes that may span the plane of groups, and the vectors that a task may hold at once, which decides.
PRIMES, TASK_ROWS = (5, 7, 11, 13, 17, 19, 23, 29, 31), 1 << 21
# Rounded vectors of a row.
ROW_VECTORS = 1024
# Vectors of either side that a task compares at once; the products of rounded ones should fit its cache.
TILE, ROUNDED_TILE = 1024, 512
# Doubtful vectors that are sent to all tasks rather than shuffled with all others.
FEW_DOUBTFUL = 1 << 16
# Vectors are rounded to whole numbers up to this one.
TOP = 127

PAIR_SCHEMA = T.StructType([
    T.StructField("a", T.LongType()),
    T.StructField("b", T.LongType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("cosine", T.DoubleType()),
])


def _directions(vecs: DataFrame, vec_col: str, n_dims: int,
                max_sample: int = MAX_DIRECTION_SAMPLE) -> list[list[float]]:
    """The ``n_dims`` leading principal directions of a bounded uniform sample of the vectors.

    The sample is the ``max_sample`` rows of smallest id hash (a map-side top-k, so only that
    many rows reach the driver whatever the table size).  Any orthonormal directions keep the
    join exact; well-spread ones only make the grid cells smaller.
    """
    rows = (vecs.select(vec_col, "norm").orderBy(F.xxhash64(F.col("id"), F.lit(11))).limit(max_sample)
            .collect())
    if not rows:
        return []
    x = np.asarray([r[0] for r in rows], dtype=np.float64) / np.asarray([[r[1]] for r in rows])
    x = x - x.mean(axis=0, keepdims=True)
    _, _, vt = np.linalg.svd(x, full_matrices=False)
    k = min(n_dims, vt.shape[0])
    return [list(map(float, vt[i])) for i in range(k)]


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """An Arrow list column of equal-length vectors as an ``n x d`` NumPy matrix."""
    n = len(vectors)
    return vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(n, -1) if n else np.zeros((0, 0))


def _divided(table: pa.Table) -> np.ndarray:
    """The vectors of a table in double precision, each divided by its norm."""
    return _matrix(table.column("vec")).astype(np.float64) / table.column("norm").to_numpy()[:, None]


def _unit(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, vectors and groups of what meets in a task, in the order of the groups."""
    groups = table.column("u2").to_numpy()
    order = np.argsort(groups, kind="stable")
    return table.column("id").to_numpy()[order], _divided(table)[order], groups[order]


def _rounded_unit(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The same of rounded vectors, many to a row, in the order of groups and grid cells; also their cells."""
    groups, n = table.column("u2").to_numpy(), table.column("n").to_numpy()
    cells = np.column_stack([table.column(c).to_numpy() for c in table.column_names if c.startswith("c")])
    order = np.lexsort([*cells.T[::-1], groups])
    ids, x = (np.frombuffer(b"".join(table.column(c)[i].as_py() for i in order), kind) for c, kind in (("ids", np.int64), ("vecs", np.int8)))
    return ids, x.reshape(len(ids), -1), np.repeat(groups[order], n[order]), np.repeat(cells[order], n[order], axis=0)


def _packed(directions: np.ndarray, width: float, step: float, most: int):
    """Rounds vectors and puts those of one grid cell together, ``most`` to a row."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            x, ids = _divided(table), table.column("id").to_numpy()
            cells, members = np.unique(np.floor(x @ directions.T / width).astype(np.int64), axis=0, return_inverse=True)
            rounded, order = np.rint(x / step).astype(np.int8), np.argsort(members.ravel(), kind="stable")
            ends = np.cumsum(np.bincount(members.ravel()))
            parts = [(c, order[at:min(at + most, end)]) for c, start, end in zip(cells, [0, *ends], ends) for at in range(start, end, most)]
            yield pa.RecordBatch.from_pydict(
                {f"c{k}": [int(c[k]) for c, _ in parts] for k in range(len(directions))}
                | {"n": [len(rows) for _, rows in parts], "ids": [ids[rows].tobytes() for _, rows in parts],
                   "vecs": [rounded[rows].tobytes() for _, rows in parts]})

    return pack


def _tiles(line: int, groups: np.ndarray, p: int, size: int = TILE) -> Iterator[tuple[slice, slice, bool]]:
    """Pairs of slices that cover each pair of vectors that a line has to compare, and whether both are the same.

    A group is compared with itself on the one of its lines whose slope its number gives.
    """
    ends = [0, *(np.flatnonzero(np.diff(groups)) + 1), len(groups)]
    parts = [[slice(at, min(at + size, end)) for at in range(start, end, size)] for start, end in zip(ends, ends[1:])]
    for i, own in enumerate(parts):
        others = [b for part in parts[i + 1:] for b in part]
        alone = own and groups[own[0].start] % (p + 1) == line // p
        for k, a in enumerate(own):
            for b in [*(own[k:] if alone else []), *others]:
                yield a, b, a is b


def _near(xa: np.ndarray, xb: np.ndarray, radius: float, min_cosine: float | None) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors of two tiles are near each other, and all their products.

    Near means within ``radius`` or, where it is given, of at least ``min_cosine``.
    """
    cos = xa @ xb.T
    if min_cosine is not None:
        return cos >= min_cosine, cos
    r2 = radius * radius
    sq = (xa * xa).sum(1)[:, None] + (xb * xb).sum(1)[None, :] - 2.0 * cos
    hit = sq <= r2
    # Close to the radius the differences decide, not the expanded form.
    ra, rb = np.nonzero(np.abs(sq - r2) <= 1e-9 * r2 + 1e-12)
    hit[ra, rb] = np.sqrt(((xa[ra] - xb[rb]) ** 2).sum(1)) <= radius * (1.0 + 1e-12)
    return hit, cos


def _with_norms(x: np.ndarray, first: bool) -> np.ndarray:
    """Rounded vectors such that products of first and second ones are minus half their squared distance.

    All these are halves of whole numbers, which the chosen type holds exactly.
    """
    x = x.astype(np.float32 if x.shape[1] <= 256 else np.float64)
    norms, ones = -0.5 * (x * x).sum(1, keepdims=True), np.ones((len(x), 1), x.dtype)
    return np.hstack([x, norms, ones] if first else [x, ones, norms])


def _rounded_tiles(line: int, x: np.ndarray, groups: np.ndarray, cells: np.ndarray, p: int) -> Iterator[tuple[slice, slice, bool, np.ndarray]]:
    """The tiles of rounded vectors whose cells touch, with minus half the squared distances of their pairs."""
    last, spans = None, {}
    for a, b, same in _tiles(line, groups, p, ROUNDED_TILE):
        for part in (a, b):
            if part.start not in spans:
                spans[part.start] = cells[part].min(axis=0), cells[part].max(axis=0)
        (low_a, high_a), (low_b, high_b) = spans[a.start], spans[b.start]
        if (low_a > high_b + 1).any() or (low_b > high_a + 1).any():
            continue
        if last != a.start:
            last, own = a.start, _with_norms(x[a], True)
        products = own @ _with_norms(x[b], False).T
        if same:
            np.fill_diagonal(products, -np.inf)
        yield a, b, same, products


def _half_square(reach: float, dims: int) -> float:
    """What the product of two rounded vectors within ``reach`` is at least; beyond all products if none can be."""
    return -0.5 * min(math.floor(reach * reach), 4 * TOP * TOP * dims) if reach >= 0 else math.inf


def _unit_partners(reach: float, p: int):
    """Which vectors of a unit have another one within ``reach``, judged by their rounded coordinates."""
    def score(table: pa.Table) -> pa.Table:
        line = table.column("u1")[0].as_py()
        ids, x, groups, cells = _rounded_unit(table)
        found = np.zeros(len(ids), bool)
        farthest = _half_square(reach, x.shape[1])
        for a, b, _, products in _rounded_tiles(line, x, groups, cells, p):
            rows = np.flatnonzero(products.max(axis=1) >= farthest)
            found[a.start + rows] = True
            found[b] |= (products[rows] >= farthest).any(axis=0)
        return pa.table({"id": ids[found], "u1": pa.repeat(table.column("u1")[0], int(found.sum())), "u2": groups[found]})

    return score


def _unit_pairs(radius: float, min_cosine: float | None, p: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        ids, x, groups = _unit(table)
        for a, b, same in _tiles(table.column("u1")[0].as_py(), groups, p):
            hit, cos = _near(x[a], x[b], radius, min_cosine)
            hit &= ids[a, None] < ids[None, b] if same else ids[a, None] != ids[None, b]
            ra, rb = np.nonzero(hit)
            distance = np.empty(len(ra))
            for at in range(0, len(ra), PAIRS_AT_ONCE):
                part = slice(at, at + PAIRS_AT_ONCE)
                distance[part] = np.sqrt(((x[a][ra[part]] - x[b][rb[part]]) ** 2).sum(1))
            one, other = ids[a][ra], ids[b][rb]
            if len(ra):
                yield pa.RecordBatch.from_pydict({"a": np.minimum(one, other), "b": np.maximum(one, other),
                                                  "distance": distance, "cosine": cos[ra, rb]})

    return score


def _spanning(ia: np.ndarray, ib: np.ndarray, hit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links ``node, smallest node`` that connect what the hits between two tiles connect."""
    none = np.iinfo(np.int64).max
    la, lb = ia.copy(), ib.copy()
    while True:
        nb = np.minimum(lb, np.where(hit, la[:, None], none).min(0, initial=none))
        na = np.minimum(la, np.where(hit, nb[None, :], none).min(1, initial=none))
        if np.array_equal(na, la) and np.array_equal(nb, lb):
            break
        la, lb = na, nb
    return np.concatenate([ia, ib]), np.concatenate([la, lb])


def _tile_links(ia: np.ndarray, ib: np.ndarray, hit: np.ndarray, same: bool, least: int) -> dict[str, np.ndarray]:
    """Links of a tile: spanning ones among vectors with ``least`` hits in it, and all pairs of the others."""
    core_a, core_b = hit.sum(1) >= least, hit.sum(0) >= least
    nodes, roots = _spanning(ia[core_a], ib[core_b], hit[core_a][:, core_b])
    ra, rb = np.nonzero(hit & ~(core_a[:, None] & core_b[None, :]))
    if same:
        once = ia[ra] < ib[rb]
        ra, rb = ra[once], rb[once]
    return {"a": np.concatenate([nodes, ia[ra]]), "b": np.concatenate([roots, ib[rb]]), "core": np.arange(len(nodes) + len(ra)) < len(nodes)}


def _unit_sure_links(sure: float, reach: float, least: int, p: int):
    """Links of the pairs within ``sure``, and the vectors of those between ``sure`` and ``reach`` (with their groups)."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        line = table.column("u1")[0].as_py()
        ids, x, groups, cells = _rounded_unit(table)
        doubtful = np.zeros(len(ids), bool)
        nearest, farthest = _half_square(sure, x.shape[1]), _half_square(reach, x.shape[1])
        for a, b, same, products in _rounded_tiles(line, x, groups, cells, p):
            rows = np.flatnonzero(products.max(axis=1) >= farthest)
            if not len(rows):
                continue
            products = products[rows]
            hit = products >= nearest
            doubt = (products >= farthest) & ~hit
            doubtful[a.start + rows] |= doubt.any(axis=1)
            doubtful[b] |= doubt.any(axis=0)
            links = _tile_links(ids[a][rows], ids[b], hit, same, least)
            none = pa.nulls(len(links["a"]), pa.int64())
            yield pa.RecordBatch.from_pydict(links | {"u1": none, "u2": none})
        n = int(doubtful.sum())
        yield pa.RecordBatch.from_pydict({"a": ids[doubtful], "b": pa.nulls(n, pa.int64()), "core": pa.nulls(n, pa.bool_()),
                                          "u1": pa.repeat(table.column("u1")[0], n), "u2": groups[doubtful]})

    return score


def _unit_doubtful_links(radius: float, min_cosine: float | None, step: float, sure: float, least: int, p: int):
    """Links of the near pairs that rounded vectors leave in doubt."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        ids, x, groups = _unit(table)
        rounded = np.rint(x / step)
        nearest = _half_square(sure, x.shape[1])
        for a, b, same in _tiles(table.column("u1")[0].as_py(), groups, p):
            hit = _near(x[a], x[b], radius, min_cosine)[0]
            hit &= _with_norms(rounded[a], True) @ _with_norms(rounded[b], False).T < nearest
            if same:
                np.fill_diagonal(hit, False)
            yield pa.RecordBatch.from_pydict(_tile_links(ids[a], ids[b], hit, same, least))

    return score


class NearBlocks:
    """Vectors dealt to tasks such that each two meet once; they can be compared several times.

    ``radius`` bounds the Euclidean distance of near vectors; with ``min_cosine``, that decides instead
    (``radius`` must then cover it).  A task holds about ``block_rows`` vectors at most.

    Vectors are divided by their ``norm`` where ``vecs`` has such a column.  So unit vectors can come as
    the shorter numbers they are stored in, which halves what is written and sent of them.
    """

    def __init__(self, vecs: DataFrame, radius: float, min_cosine: float | None = None, *, id_col: str = "photo_id",
                 vec_col: str = "vec", n_dims: int = 2, block_rows: int = TASK_ROWS):
        if radius < 0:
            raise ValueError("radius must be non-negative")
        self.near = (radius, min_cosine)
        # The vectors feed several branches of the plan (directions, sizes, tasks); writing them
        # once to the shared checkpoint folder spares recomputing their lineage in each branch.
        checkpoint_root(vecs.sparkSession)
        kind = "array<float>" if vecs.schema[vec_col].dataType == T.ArrayType(T.FloatType()) else "array<double>"
        norm = F.col("norm").cast("double") if "norm" in vecs.columns else F.lit(1.0)
        self.placed = vecs.select(F.col(id_col).cast("bigint").alias("id"), F.col(vec_col).cast(kind).alias("vec"), norm.alias("norm")).checkpoint()
        width = radius * (1.0 + 1e-9) + 1e-12

        square = F.aggregate("vec", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
        largest = self.placed.agg(
            F.count(F.lit(1)).alias("n"), F.max(F.array_max(F.transform("vec", F.abs)) / F.col("norm")).alias("top"),
            F.max(F.size("vec")).alias("dims"), F.min(square / F.col("norm") / F.col("norm")).alias("square")).first()
        directions = np.asarray(_directions(self.placed, "vec", n_dims) or np.zeros((1, largest.dims or 0)))
        self.step = (largest.top or 1.0) / TOP
        self.p = p = next((p for p in PRIMES if largest.n <= p * block_rows), PRIMES[-1])

        cells = ", ".join(f"c{k} bigint" for k in range(len(directions)))
        packed = self.placed.mapInArrow(_packed(directions, width, self.step, min(block_rows, ROW_VECTORS)), f"{cells}, n bigint, ids binary, vecs binary")
        # A group's column, row and number; its lines are numbered by slope, upright ones last.
        group = F.pmod(F.xxhash64("ids"), F.lit(p * p))
        across, up = F.floor(F.col("u2") / p), F.col("u2") % p
        lines = F.array(*[F.lit(m * p) + F.pmod(up - F.lit(m) * across, F.lit(p)) for m in range(p)], F.lit(p * p) + across)
        sent = packed.withColumn("u2", group).withColumn("u1", F.explode(lines))
        # Comparing is heavy for the few bytes of a line, so the number of tasks is stated; more than lines, since some get several.
        self.sent = sent.repartition(4 * p * (p + 1), "u1")

        # Rounding moves each of two vectors by half a step per coordinate at most.
        moved = math.sqrt(largest.dims or 0) * (1.0 + 1e-9)
        self.reach = width / self.step * (1.0 + 1e-9) + moved
        # Vectors this close surely reach the cosine, however short they are.
        near = radius if min_cosine is None else math.sqrt(max(0.0, 2.0 * (largest.square or 0.0) - 2.0 * min_cosine))
        self.sure = (near * (1.0 - 1e-9) - 1e-9) / self.step - moved

    @functools.cached_property
    def met(self) -> DataFrame:
        """``id, u1, u2``: the vectors of group ``u2`` that may have a partner among those that meet on line ``u1``."""
        return self.sent.groupBy("u1").applyInArrow(_unit_partners(self.reach, self.p), "id bigint, u1 bigint, u2 bigint").checkpoint()

    def pairs(self) -> DataFrame:
        """All unordered pairs of near vectors: ``a, b, distance, cosine`` with ``a < b``."""
        return self.met.join(self.placed, "id").groupBy("u1").applyInArrow(_unit_pairs(*self.near, self.p), PAIR_SCHEMA)

    def links(self, least: int = 1) -> DataFrame:
        """Links that tell what all near pairs would of vectors with ``least`` others near them: ``a, b, core``.

        Where ``core`` is true, both vectors surely have so many, and these links connect what the pairs among
        such vectors connect (``b`` may be ``a`` itself).  All other near pairs follow once each with ``core``
        false, so they tell exactly how many are near a vector that no true link names.  Their number is
        bounded by ``least``, however many pairs a burst of copies holds.
        """
        least = max(1, least)
        schema = "a bigint, b bigint, core boolean"
        found = self.sent.groupBy("u1").applyInArrow(
            _unit_sure_links(self.sure, self.reach, least, self.p), f"{schema}, u1 bigint, u2 bigint").checkpoint()
        doubtful = found.filter("u1 IS NOT NULL").select(F.col("a").alias("id"), "u1", "u2")
        # Few doubtful vectors are looked up where the whole ones are, which then need not be shuffled.
        if doubtful.limit(FEW_DOUBTFUL + 1).count() <= FEW_DOUBTFUL:
            doubtful = F.broadcast(doubtful)
        settled = self.placed.join(doubtful, "id").groupBy("u1").applyInArrow(
            _unit_doubtful_links(*self.near, self.step, self.sure, least, self.p), schema)
        return found.filter("u1 IS NULL").select("a", "b", "core").unionByName(settled)


def exact_pairs(vecs: DataFrame, radius: float, min_cosine: float | None = None, **options) -> DataFrame:
    """All unordered pairs ``a < b`` of near vectors: ``a, b, distance, cosine`` (see :class:`NearBlocks`)."""
    return NearBlocks(vecs, radius, min_cosine, **options).pairs()


def _shared_chance(distance: float, width: float) -> float:
    """Chance that two vectors ``distance`` apart fall between the same grid lines of a normal direction."""
    reach = width / distance
    return math.erf(reach / math.sqrt(2)) - math.sqrt(2 / math.pi) / reach * (1 - math.exp(-reach * reach / 2))


def approx_pairs(vecs: DataFrame, radius: float, *, id_col: str = "photo_id", vec_col: str = "vec",
                 recall: float = 0.9, strangers: int = 4, seed: int = 5) -> DataFrame:
    """Pairs of unit vectors within ``radius`` by hashing: ``a, b, distance`` with ``a < b``.

    A pair right at the radius is found with a chance of about ``recall``, closer ones more often.
    Keys join so many directions that a vector meets about ``strangers`` orthogonal ones per table.
    """
    if radius <= 0:
        raise ValueError("radius must be positive")
    checkpoint_root(vecs.sparkSession)
    base = vecs.select(F.col(id_col).alias("id"), F.col(vec_col).cast("array<double>").alias("vec"))
    size = base.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vec")).alias("dims"),
                    F.max(F.array_max(F.transform("vec", F.abs))).alias("top")).first()
    if not size.n:
        return base.sparkSession.createDataFrame([], "a bigint, b bigint, distance double")
    width = 4.0 * radius
    apart = _shared_chance(math.sqrt(2.0), width)
    per_key = max(1, math.ceil(math.log(max(1.0, size.n / strangers)) / -math.log(apart)))
    together = _shared_chance(radius, width) ** per_key
    n_tables = max(1, math.ceil(math.log(1.0 - recall) / math.log1p(-together)))

    @F.pandas_udf("array<bigint>")
    def table_keys(vectors: pd.Series) -> pd.Series:
        rng = np.random.default_rng(seed)
        directions = rng.standard_normal((size.dims, n_tables * per_key))
        starts = rng.uniform(0, width, n_tables * per_key)
        mix = rng.integers(1, 1 << 62, per_key) | 1
        cells = np.floor((np.stack(vectors.to_list()) @ directions + starts) / width).astype(np.int64)
        return pd.Series(list((cells.reshape(len(vectors), n_tables, per_key) * mix).sum(axis=2)))

    # Vectors travel once for each table, so they are rounded to one byte per coordinate.  That moves the
    # difference of two by one step per coordinate at most.
    step = (size.top or 1.0) / TOP
    reach = radius / step * (1.0 + 1e-9) + math.sqrt(size.dims) * (1.0 + 1e-9)
    rounded = F.transform("vec", lambda x: F.rint(x / F.lit(step)).cast("tinyint"))
    keyed = base.withColumns({"keys": table_keys("vec"), "rounded": rounded}).checkpoint()
    placed = keyed.select("id", "rounded", F.posexplode("keys").alias("table", "key"))
    # Never broadcast: Spark's estimate does not know how many rows the keys make.
    a, b = placed.alias("a"), placed.hint("merge").alias("b")
    met = a.join(b, (F.col("a.table") == F.col("b.table")) & (F.col("a.key") == F.col("b.key")) & (F.col("a.id") < F.col("b.id")))
    maybe = met.filter(_square_gap("a.rounded", "b.rounded", "int") <= F.lit(math.floor(reach * reach))).select(
        F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()
    # Whole vectors follow for the few pairs that may be near.
    whole = [keyed.select(F.col("id").alias(c), F.col("vec").alias(f"{c}_vec")) for c in ("a", "b")]
    distance = F.sqrt(_square_gap("a_vec", "b_vec", "double"))
    return maybe.join(whole[0], "a").join(whole[1], "b").select("a", "b", distance.alias("distance")).filter(
        F.col("distance") <= F.lit(float(radius)))


def _square_gap(one: str, other: str, kind: str) -> Column:
    """Squared Euclidean distance of two array columns, computed in numbers of type ``kind``."""
    gaps = F.zip_with(one, other, lambda x, y: x.cast(kind) - y.cast(kind))
    return F.aggregate(gaps, F.lit(0).cast(kind), lambda total, gap: total + gap * gap)


def cosine_radius(min_cosine: float) -> float:
    """Euclidean radius on unit vectors equivalent to ``cosine >= min_cosine``."""
    return math.sqrt(max(0.0, 2.0 - 2.0 * min_cosine))
