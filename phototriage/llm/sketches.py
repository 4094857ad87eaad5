"""Document fingerprints that keep every shingle hash below a fixed fraction of all hashes.

Because the bar is the same for all texts, a long text keeps many hashes and a short one few, and
the share of a short text's hashes found in a long one's estimates how much of it is contained
there.  :func:`union` of two sketches is the sketch of both texts together.

A hash is kept as its upper 24 bits.  Two unrelated texts therefore share about one hash in 17 million
for each word of the larger one: 0.1 % of a sketch for 20,000 words, 6 % for a million.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phototriage.llm.common import materialise, row_key, text_blocks
from phototriage.llm.substrings import RunHasher, word_hashes

SHINGLE_WORDS = 5
# Of every three hashes one is kept: 96 % of passages of twelve words then have a hash below the bar.
KEEP_ONE_IN = 3
HASH_BITS = 24
# A text and its edited text share about half their hashes, so both sketches are stored as one list of
# hashes with a bit for each that says which sketch holds it.
STORED = ("doc_id bigint, n_chars bigint, edited_sha256 binary, hashes binary, in_text binary, in_edited binary, "
          "near_edited double, near_next double")
RESULT = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def _bar(keep_one_in: int) -> int:
    return (1 << HASH_BITS) // keep_one_in


def sketch_texts(texts: list[str], shingle_words: int = SHINGLE_WORDS, keep_one_in: int = KEEP_ONE_IN) -> list[np.ndarray]:
    """Sorted distinct 24-bit hashes kept of each text.

    A text shorter than a shingle is one shingle.  A text none of whose hashes is below the bar
    keeps its smallest as a stand-in, so only texts without words have an empty sketch.  A stand-in
    finds equal texts, but not a longer text that contains this one.
    """
    words, counts = word_hashes(pa.array([t.encode() for t in texts], pa.binary()))
    shingles = np.where(counts == 0, 0, np.maximum(counts - shingle_words + 1, 1))
    owner = np.repeat(np.arange(len(texts)), shingles)
    start = np.arange(len(owner)) - (np.cumsum(shingles) - shingles)[owner] + (np.cumsum(counts) - counts)[owner]
    hashes = RunHasher(words).runs(start, start + np.minimum(counts, shingle_words)[owner])
    hashes = (hashes >> np.uint64(64 - HASH_BITS)).astype(np.uint32)
    low = hashes < _bar(keep_one_in)
    kept = np.split(hashes[low], np.cumsum(np.bincount(owner[low], minlength=len(texts)))[:-1])
    ends = np.cumsum(shingles)
    return [np.unique(k if len(k) or not n else hashes[e - n:e].min(keepdims=True)) for k, n, e in zip(kept, shingles, ends)]


def union(a: np.ndarray, b: np.ndarray, keep_one_in: int = KEEP_ONE_IN) -> np.ndarray:
    """The sketch of two texts together; a stand-in stays only if neither text has a hash below the bar."""
    both = np.union1d(a, b)
    low = both[both < _bar(keep_one_in)]
    return low if len(low) else both[:1]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the smaller sketch that the larger one holds; 1 for two empty sketches."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    return len(np.intersect1d(a, b)) / min(len(np.unique(a)), len(np.unique(b)))


def as_bytes(sketch: np.ndarray) -> bytes:
    """Three bytes for each hash, in order."""
    return sketch.astype(">u4").view(np.uint8).reshape(-1, 4)[:, 1:].tobytes()


def _packed(hashes: np.ndarray) -> bytes:
    """The gaps between sorted hashes, all high bytes first: they are small and alike, so they compress well."""
    return np.frombuffer(as_bytes(np.diff(hashes, prepend=0)), np.uint8).reshape(-1, 3).T.tobytes()


def _unpacked(stored: bytes) -> np.ndarray:
    high, middle, low = np.frombuffer(stored, np.uint8).reshape(3, -1).astype(np.uint32)
    return np.cumsum((high << 16) + (middle << 8) + low, dtype=np.uint32)


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by the first half as many characters of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _compare(ids: list, texts: list[str]) -> dict[str, list]:
    """Result columns for all texts but the last, each with the one after it as its next."""
    new = [edited(a, b) for a, b in zip(texts, texts[1:])]
    own, other = sketch_texts(texts), sketch_texts(new) if new else []
    both = [np.union1d(a, b) for a, b in zip(own, other)]
    return {
        "doc_id": ids[:-1], "n_chars": [len(t) for t in texts[:-1]],
        "edited_sha256": [hashlib.sha256(t.encode()).digest() for t in new],
        "hashes": [_packed(h) for h in both],
        "in_text": [np.packbits(np.isin(h, s)).tobytes() for h, s in zip(both, own)],
        "in_edited": [np.packbits(np.isin(h, s)).tobytes() for h, s in zip(both, other)],
        "near_edited": [likeness(a, b) for a, b in zip(own, other)],
        "near_next": [likeness(a, b) for a, b in zip(own, own[1:])],
    }


def _spelled(hashes: bytes, held: bytes) -> str:
    """Six hexadecimal digits for each hash whose bit is set."""
    rows = _unpacked(hashes)
    return as_bytes(rows[np.unpackbits(np.frombuffer(held, np.uint8), count=len(rows)).astype(bool)]).hex()


def _with_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        stored = batch.column("hashes").to_pylist()
        spelled = [pa.array([_spelled(h, b) for h, b in zip(stored, batch.column(c).to_pylist())], pa.string())
                   for c in ("in_text", "in_edited")]
        digests = pa.array([d.hex() for d in batch.column("edited_sha256").to_pylist()], pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], digests, *spelled, *batch.columns[6:8]],
                                         names=[f.split()[0] for f in RESULT.split(", ")])


def _rows(columns: dict[str, list], edge: str | None, keys: list[tuple], texts: list[str]) -> pa.RecordBatch:
    n = len(columns["doc_id"]) if columns else len(keys)
    types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.binary(), pa.float64(), pa.float64()]
    names = [f.split()[0] for f in STORED.split(", ")]
    arrays = [pa.array(columns[c] if columns else [None] * n, t) for c, t in zip(names, types)]
    id_, id_key, text_key = zip(*keys) if keys else ([None] * n,) * 3
    extra = [pa.array([edge] * n, pa.string()), pa.array(id_, pa.int64()), pa.array(id_key, pa.int64()),
             pa.array(text_key, pa.int64()), pa.array(texts or [None] * n, pa.string())]
    return pa.RecordBatch.from_arrays([*arrays, *extra], names=[*names, "edge", "id", "id_key", "text_key", "text"])


def fingerprint_texts(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of its edited text, and how alike they and the next text are.

    The next text is that of the next smaller id (equal ids by text hash, null ids last); after the
    last comes the first.  Null and empty texts have an empty fingerprint.  Texts are sorted once by
    ranges of ids; only the first and last text of each range are looked at again.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), *row_key(id_col, text_col),
                       F.coalesce(text_col, F.lit("")).alias("text"))
    order = [F.desc("id_key"), F.desc("text_key")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for block in text_blocks(batch, "text"):
                keys = list(zip(*[block.column(c).to_pylist() for c in ("id", "id_key", "text_key")]))
                texts = block.column("text").to_pylist()
                if last is None:
                    yield _rows({}, "first", keys[:1], texts[:1])
                else:
                    keys, texts = [last[0], *keys], [last[1], *texts]
                yield _rows(_compare([k[0] for k in keys], texts), None, [], [])
                last = keys[-1], texts[-1]
        if last is not None:
            yield _rows({}, "last", [last[0]], [last[1]])

    found = materialise(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        run, f"{STORED}, edge string, id bigint, id_key bigint, text_key bigint, text string"), "sketches", compression="zstd")
    # Two rows for each range: its last text is followed by the next range's first.
    firsts = found.filter("edge = 'first'").select("id_key", "text_key").collect()
    starts = sorted(((r.id_key, r.text_key) for r in firsts), reverse=True)
    lasts = sorted(((r.id_key, r.text_key) for r in found.filter("edge = 'last'").select("id_key", "text_key").collect()), reverse=True)
    after = found.sparkSession.createDataFrame(
        [(*last, *start) for last, start in zip(lasts, [*starts[1:], *starts[:1]])],
        "id_key bigint, text_key bigint, next_id bigint, next_text bigint")
    following = found.filter("edge = 'first'").select(
        F.col("id_key").alias("next_id"), F.col("text_key").alias("next_text"), F.col("text").alias("following")).dropDuplicates(["next_id", "next_text"])
    seams = found.filter("edge = 'last'").select("id", "id_key", "text_key", "text").join(
        after, ["id_key", "text_key"]).join(following, ["next_id", "next_text"]).select("id", "text", "following")

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                yield _rows(_compare([r["id"], None], [r["text"], r["following"]]), None, [], []).select(range(8))

    names = [f.split()[0] for f in STORED.split(", ")]
    whole = found.filter("edge is null").select(*names).unionByName(seams.mapInArrow(close, STORED))
    return whole.mapInArrow(_with_fingerprints, RESULT)


def document_fingerprints(spark, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and their likeness to an edited text and to the next document."""
    return fingerprint_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
