"""Removes word passages that occur more than once anywhere in a collection.

The collection is a De Bruijn graph: every run of ``window`` words is an edge, and a passage is
repeated where an edge has more than one source coordinate.  There are as many edges as words, so
they are never listed one by one:

1. Each edge is filed under its minimizer, the ``anchor`` run of words in it with the smallest
   hash.  Neighbouring edges mostly share it, and form a path that is known by one hash of all its
   words.  Equal edges have equal minimizers at equal places, wherever they occur.
2. A join by anchor brings all occurrences together.  If all paths through an anchor are the same,
   the path doesn't branch and is repeated as a whole.  So is a path that occurs twice.
3. Only paths that branch - the ends of passages, and places where copies differ - are taken apart
   into single edges, which are then compared by hash.
4. The source coordinates of all repeated edges meet at their documents, where the words that any
   of them covers are removed.

Hashes of words are 64 bits wide; an edge counts as repeated only if its anchor and its path or its
own hash agree, so chance agreement stays negligible for trillions of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phototriage.llm.common import materialise, row_key, text_blocks

WINDOW_WORDS = 35
ANCHOR_WORDS = 12
PATH = "id_key bigint, text_key bigint, start int, edges int, anchor bigint, path bigint"
BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
UNBASE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTES = np.random.default_rng(1).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of ``x``; different values stay different."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


@lru_cache(maxsize=4)
def _powers_upto(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    return _powers_upto(base, 1 << max(16, n.bit_length()))[:n]


class RunHasher:
    """Hashes of runs of numbers, by differences of running sums."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(BASE, len(values)), out=self.sums[1:])
        self.back = _powers(UNBASE, len(values) + 1)

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the numbers from each start to before each end."""
        return scramble((self.sums[ends] - self.sums[starts]) * self.back[starts])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` (UTF-8, no nulls), one text after the other, and the words in each."""
    data = np.frombuffer(b"\n".join([*texts.to_pylist(), b""]), np.uint8)
    space = np.ones(len(data) + 1, bool)
    space[1:] = (data == 32) | (data - np.uint8(9) <= 4)
    starts, ends = np.flatnonzero(space[:-1] & ~space[1:]), np.flatnonzero(~space[:-1] & space[1:])
    bounds = np.cumsum([len(t) + 1 for t in texts.to_pylist()])
    counts = np.diff(np.searchsorted(starts, bounds), prepend=0)
    return RunHasher(BYTES[data]).runs(starts, ends), counts


def minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of each ``width`` neighbours, the first of equals."""
    windows = np.lib.stride_tricks.sliding_window_view(hashes, width)
    return np.concatenate([windows[i:i + 65536].argmin(axis=1) + np.arange(i, min(i + 65536, len(windows)))
                           for i in range(0, len(windows), 65536)])


def edge_paths(words: np.ndarray, counts: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Text number, first edge, edges, anchor hash and path hash of all paths."""
    if len(words) < window:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hasher, owner = RunHasher(words), np.repeat(np.arange(len(counts)), counts)
    first = np.arange(len(words) - anchor + 1)
    anchors = hasher.runs(first, first + anchor)
    least = minimizers(anchors, window - anchor + 1)
    edge = np.flatnonzero(owner[:len(least)] == owner[window - 1:])  # edges within one text
    if not len(edge):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    new = np.ones(len(edge), bool)
    new[1:] = (least[edge[1:]] != least[edge[:-1]]) | (owner[edge[1:]] != owner[edge[:-1]])
    at = np.flatnonzero(new)
    start, length = edge[at], np.diff(at, append=len(edge))
    text_start = (np.cumsum(counts) - counts)[owner[start]]
    return owner[start], start - text_start, length, anchors[least[start]], hasher.runs(start, start + length + window - 1)


def _documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("bigint").alias("id"), *row_key(id_col, text_col),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))


def _paths(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                text, start, edges, anchors, paths = edge_paths(*word_hashes(block.column("text")), window, anchor)
                keys = block.select(["id_key", "text_key"]).take(pa.array(text))
                yield pa.RecordBatch.from_arrays(
                    [*keys.columns, pa.array(start.astype(np.int32)), pa.array(edges.astype(np.int32)),
                     pa.array(anchors.view(np.int64)), pa.array(paths.view(np.int64))],
                    names=["id_key", "text_key", "start", "edges", "anchor", "path"])

    return docs.select("id_key", "text_key", "text").mapInArrow(run, PATH)


def _branching_edges(docs: DataFrame, branches: DataFrame, window: int) -> DataFrame:
    """``id_key, text_key, start, anchor, edge``: the single edges of the paths in ``branches`` (one array a text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                words, counts = word_hashes(block.column("text"))
                lists = block.column("paths")
                start, edges, anchors = (lists.flatten().field(i).to_numpy() for i in range(3))
                text = np.repeat(np.arange(block.num_rows), lists.value_lengths().to_numpy())
                each = np.repeat(np.arange(len(start)), edges)
                at = start[each] + np.arange(len(each)) - (np.cumsum(edges) - edges)[each]
                first = at + (np.cumsum(counts) - counts)[text[each]]
                keys = block.select(["id_key", "text_key"]).take(pa.array(text[each]))
                yield pa.RecordBatch.from_arrays(
                    [*keys.columns, pa.array(at.astype(np.int32)), pa.array(anchors[each]),
                     pa.array(RunHasher(words).runs(first, first + window).view(np.int64))],
                    names=["id_key", "text_key", "start", "anchor", "edge"])

    return docs.join(branches, ["id_key", "text_key"]).select("id_key", "text_key", "text", "paths").mapInArrow(
        run, "id_key bigint, text_key bigint, start int, anchor bigint, edge bigint")


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """``id_key, text_key, start, edges``: runs of edges that occur more than once in ``docs``.

    ``docs`` has ``id_key, text_key, text``, the text as binary.
    """
    paths = materialise(_paths(docs, window, anchor), "paths")
    anchors = paths.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("path").alias("a"), F.max("path").alias("b"))
    anchors = anchors.filter("n > 1").select("anchor", (F.col("a") != F.col("b")).alias("branches"))
    shared = materialise(paths.join(materialise(anchors, "anchors"), "anchor"), "shared-paths")
    whole = shared.filter("not branches").select("id_key", "text_key", "start", "edges")
    branching = shared.filter("branches")
    again = materialise(branching.groupBy("anchor", "path").count().select(
        "anchor", "path", (F.col("count") > 1).alias("repeated")), "branches")
    told = materialise(branching.join(again, ["anchor", "path"]), "told-branches")
    # A path that occurs once may still share some edges with another, which may itself occur often:
    # one occurrence of each path is enough to find them.
    one = told.groupBy("anchor", "path").agg(F.min(F.struct("id_key", "text_key", "start", "edges")).alias("p")).select("p.*", "anchor")
    lists = one.groupBy("id_key", "text_key").agg(F.collect_list(F.struct("start", "edges", "anchor")).alias("paths"))
    single = materialise(_branching_edges(docs, lists, window), "edges")
    twice = single.groupBy("anchor", "edge").count().filter("count > 1").select("anchor", "edge")
    edges = single.join(materialise(twice, "repeated-edges"), ["anchor", "edge"]).select("id_key", "text_key", "start", F.lit(1).alias("edges"))
    return whole.unionByName(told.filter("repeated").select("id_key", "text_key", "start", "edges")).unionByName(edges)


def remove_repeats(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                   window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """``id, n_words, n_removed, kept_text`` for every row of ``docs``.

    Every word covered by a run of ``window`` words that also starts anywhere else in ``docs``, the
    same text included, is removed; the words that stay are joined by one space.  Null and empty
    texts have no words.  Repeated rows are copies of each other like any other two texts.
    """
    rows = _documents(docs, id_col, text_col)
    spans = repeated_spans(rows, window, anchor).groupBy("id_key", "text_key").agg(
        F.collect_set(F.struct("start", "edges")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                n_words, n_kept, kept_text = [], [], []
                lists = block.column("spans")
                for text, spans in zip(block.column("text").to_pylist(), lists):
                    words = text.split()
                    kept = words
                    if spans.is_valid:
                        start, edges = (spans.values.field(i).to_numpy() for i in (0, 1))
                        steps = np.zeros(len(words) + 1, np.int64)
                        np.add.at(steps, start, 1)
                        np.add.at(steps, start + edges + window - 1, -1)
                        kept = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
                    n_words.append(len(words))
                    n_kept.append(len(words) - len(kept))
                    kept_text.append(b" ".join(kept))
                yield pa.RecordBatch.from_arrays(
                    [block.column("id"), pa.array(n_words, pa.int64()), pa.array(n_kept, pa.int64()),
                     pa.array(kept_text, pa.binary()).cast(pa.string())], names=["id", "n_words", "n_removed", "kept_text"])

    joined = rows.join(materialise(spans, "spans"), ["id_key", "text_key"], "left").select("id", "text", "spans")
    return joined.mapInArrow(run, "id bigint, n_words bigint, n_removed bigint, kept_text string")


def documents_without_repeats(spark, data_dir: str) -> DataFrame:
    """How many words of every document are repeated passages, and a digest of the rest."""
    found = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
