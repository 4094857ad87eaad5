"""SimHash near-duplicates, compared over bit planes.

A text's fingerprint has a bit set where over half of its word shingles' hashes have it.  Two
fingerprints that differ in at most ``radius`` bits agree on all but ``radius`` of any set of bit
blocks, so fingerprints meet in buckets, one for each choice of agreeing blocks; no link is lost.

Inside a task the fingerprints of many buckets lie in bucket order as 64 bit planes: one bit
vector for each bit position.  A plane XORed with itself shifted by ``s`` compares every row with
the row ``s`` places on; carry-save counters add up the differing planes for all rows at once, and
a block is abandoned as soon as every pair in it is beyond the radius.  Only links that join two
groups are returned, so a large group of near copies gives one link for each member, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phototriage.llm.common import first_of_each, materialise, row_key, with_row_key
from phototriage.operators.components import component_roots

SEED = 42
SHINGLE_WORDS = 3
RADIUS = 2
# Fingerprints of one bucket that a task compares as one block; larger buckets are cut into more.
BUCKET_ROWS = 4096


def text_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text; 0 for a text without words.

    Shingles count as often as they occur; a text shorter than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*[words[i:] for i in range(n)]))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(words) - n + 1)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(counts * 2 > len(hashes), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprints(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id, id_key, text_key, fp`` for every row; ``fp`` is the fingerprint as a signed integer."""
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), *row_key(id_col, text_col),
                       F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            fps = np.fromiter((text_fingerprint(t.as_py() or b"", shingle_words) for t in texts),
                              np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(fps.view(np.int64))],
                                             names=["id", "id_key", "text_key", "fp"])

    return rows.mapInArrow(run, "id bigint, id_key bigint, text_key bigint, fp bigint")


def _block_masks(radius: int) -> list[int]:
    """Bit masks such that any two fingerprints within ``radius`` agree on at least one of them."""
    edges = [round(64 * i / (radius + 3)) for i in range(radius + 4)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _shifted(plane: np.ndarray, by: int) -> np.ndarray:
    """The bit vector ``plane`` moved ``by`` places towards its start."""
    words, bits = divmod(by, 64)
    low = plane[words:]
    if not bits:
        return low
    high = np.append(low[1:], np.uint64(0))
    return (low >> np.uint64(bits)) | (high << np.uint64(64 - bits))


def _pack(flags: np.ndarray) -> np.ndarray:
    """Booleans, along the last axis, as 64-bit words."""
    packed = np.packbits(flags, axis=-1, bitorder="little")
    pad = -packed.shape[-1] % 8
    return np.ascontiguousarray(np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, pad)])).view("<u8")


def _within(planes: np.ndarray, shift: int, same: np.ndarray, radius: int) -> np.ndarray:
    """Bit vector of the rows that lie within ``radius`` of the row ``shift`` places on.

    ``same`` has the rows whose partner is in the same bucket.  The counters start at
    ``2**k - 1 - radius``, so that a row passes the radius exactly when the last carry comes out.
    """
    depth = max(1, radius.bit_length())
    start = (1 << depth) - 1 - radius
    ones = np.uint64(0xFFFFFFFFFFFFFFFF)
    counter = [np.full_like(same, ones if start >> k & 1 else 0) for k in range(depth)]
    alive = same.copy()
    for b, plane in enumerate(planes):
        moved = _shifted(plane, shift)
        carry = plane[:len(moved)] ^ moved
        for k in range(depth):
            counter[k], carry = counter[k] ^ carry, counter[k] & carry
        alive &= ~carry
        if b % 8 == 7 and not alive.any():
            break
    return alive


def joining_links(bucket: np.ndarray, fps: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs that connect all fingerprints within ``radius`` of each other in a bucket.

    ``bucket`` numbers the rows' buckets in ascending order.  Links between rows that earlier
    links already connect are left out.
    """
    root = np.arange(len(fps))
    left, right = [], []

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    rows, shift = np.arange(len(fps)), 1
    while len(rows) > shift:
        # Rows of buckets that still have partners this far on; packed again as they get fewer.
        _, inverse, sizes = np.unique(bucket[rows], return_inverse=True, return_counts=True)
        rows = rows[sizes[inverse] > shift]
        if not len(rows):
            break
        own = bucket[rows]
        bits = np.unpackbits(fps[rows].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        planes = _pack(bits.T.copy())
        for s in range(shift, min(2 * shift, len(rows))):
            words = planes.shape[1] - s // 64
            same = np.zeros(words * 64, bool)
            same[:len(rows) - s] = own[:-s] == own[s:]
            if not same.any():
                continue
            near = _within(planes, s, _pack(same), radius)
            hits = np.flatnonzero(np.unpackbits(near.view(np.uint8), bitorder="little"))
            a, b = rows[hits], rows[hits + s]
            for i, j in zip(a[root[a] != root[b]].tolist(), b[root[a] != root[b]].tolist()):
                p, q = find(i), find(j)
                if p != q:
                    root[max(p, q)] = min(p, q)
                    left.append(i)
                    right.append(j)
            while not np.array_equal(root, root[root]):
                root[:] = root[root]
        shift *= 2
    return np.array(left, np.int64), np.array(right, np.int64)


def _link_batches(radius: int):
    """Links of a stream of rows sorted by bucket; whole buckets are compared together."""

    def links(table: pa.Table) -> pa.RecordBatch:
        node = table.column("node").to_numpy()
        keys = [table.column(c).to_numpy() for c in ("band", "key", "part")]
        new = np.zeros(len(node), bool)
        for k in keys:
            new[1:] |= k[1:] != k[:-1]
        a, b = joining_links(np.cumsum(new), table.column("fp").to_numpy().view(np.uint64), radius)
        return pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held is not None else table
            last = [held.column(c)[-1].as_py() for c in ("band", "key", "part")]
            open_rows = np.logical_and.reduce(
                [held.column(c).to_numpy() == v for c, v in zip(("band", "key", "part"), last)])
            cut = int(np.argmax(open_rows))
            if cut:
                yield links(held.slice(0, cut))
                held = held.slice(cut)
        if held is not None:
            yield links(held)

    return run


def fingerprint_links(distinct: DataFrame, radius: int = RADIUS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``a, b``: links that connect the rows of ``distinct`` (``node, fp``) within ``radius`` bits.

    A bucket of more than ``bucket_rows`` fingerprints is cut into parts, and each pair of parts
    is compared in a group of its own, so no task holds the whole bucket.
    """
    masks = _block_masks(radius)
    bands = distinct.select("node", "fp", F.posexplode(
        F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks])).alias("band", "key"))
    sizes = bands.groupBy("band", "key").count().filter(F.col("count") > 1)
    parts = F.ceil(F.col("count") / F.lit(bucket_rows)).cast("int")
    own = F.pmod(F.xxhash64("fp"), parts).cast("int")
    grouped = bands.join(sizes, ["band", "key"]).withColumn("n", parts).withColumn("own", own)
    grouped = grouped.select("node", "fp", "band", "key", F.explode(F.expr(
        "transform(sequence(0, n - 1), i -> least(i, own) * n + greatest(i, own))")).alias("part"))
    placed = grouped.repartition("band", "key", "part").sortWithinPartitions("band", "key", "part")
    return placed.mapInArrow(_link_batches(radius), "a bigint, b bigint")


def simhash_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``id, id_key, text_key, fp, group, component_id`` for every row of ``docs``.

    ``group`` names the rows reachable over links of at most ``radius`` differing bits (it is one
    of their fingerprints), ``component_id`` is their smallest id, null where no row has one.
    Null and empty texts have fingerprint 0 and link like any other.  Repeated rows are returned
    as often as they occur.
    """
    table = materialise(fingerprints(docs, id_col=id_col, text_col=text_col, shingle_words=shingle_words), "simhash")
    distinct = materialise(table.groupBy(F.col("fp").alias("node")).agg(F.min("id").alias("id")), "simhash-distinct")
    links = component_roots(fingerprint_links(distinct.withColumn("fp", F.col("node")), radius))
    grouped = distinct.join(links, "node", "left").select(
        F.col("node").alias("fp"), "id", F.coalesce("root", "node").alias("group"))
    smallest = grouped.groupBy("group").agg(F.min("id").alias("component_id"))
    groups = materialise(grouped.drop("id").join(smallest, "group"), "simhash-groups")
    return table.join(groups, "fp").select("id", "id_key", "text_key", "fp", "group", "component_id")


def near_duplicate_groups(spark, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"),
                        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row of each near-duplicate group, with the columns of ``docs``.

    The row with the group's smallest id stays; among rows with that id, the smallest text hash.
    """
    found = simhash_groups(docs, id_col=id_col, text_col=text_col, shingle_words=shingle_words, radius=radius)
    kept = found.groupBy("group").agg(F.min(F.struct(F.col("id").isNull(), "id_key", "text_key")).alias("best"))
    kept = materialise(kept.select("best.id_key", "best.text_key"), "simhash-kept")
    rows = with_row_key(docs, id_col, text_col).join(kept, ["id_key", "text_key"])
    return first_of_each(rows).select("row.*")
