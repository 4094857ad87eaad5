"""Ranked lexical search: the best documents for each query text, by exact integer scores.

Terms are runs of letters, digits and non-ASCII characters; only A to Z are lower-cased.  A term
weighs more the fewer documents hold it, and a document's gain from a term levels off with its
occurrences, later in long documents.

One pass over the texts keeps each document's length and its counts of the query terms.  Then
blocks of documents are multiplied with tiles of queries as dense matrices, whose columns are only
the terms that the tile's queries hold.  Factors are below 2**20 and a product sums at most 2**12
of them, so double precision holds every sum exactly.  Tasks keep the best documents of each query
from block to block, equal scores by document id, and only those are shuffled.

Queries are read in groups of a bounded number of words; each group passes over the documents once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phototriage.llm.common import materialise

TOP = 10
# Words of the queries that are answered in one pass over the documents.
GROUP_WORDS = 1_000_000
DOC_ROWS, QUERY_ROWS, COLUMNS = 1024, 256, 2048
DIGIT = 20
# A to Z in lower case; a blank for each ASCII character that is neither letter nor digit.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
PIECE = 1 << 20
SEARCH_SQL = r"""
WITH doc_terms AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
item_terms AS (
    SELECT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
tf AS (SELECT doc_id, term, count(*) AS tf FROM doc_terms GROUP BY ALL),
size AS (SELECT doc_id, count(*) AS n FROM doc_terms GROUP BY ALL),
total AS (SELECT count(*) AS docs, sum(n)::BIGINT AS words FROM size),
weight AS (SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
           FROM tf, total GROUP BY term, docs),
score AS (
    SELECT item_id, doc_id,
           sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * docs) // words))))::BIGINT AS score
    FROM item_terms JOIN tf USING (term) JOIN weight USING (term) JOIN size USING (doc_id), total
    GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank, doc_id, score
FROM score WHERE score > 0 QUALIFY rank <= 10
"""


def term_counts(text: bytes, numbers: dict[bytes, int]) -> tuple[int, Counter]:
    """Number of terms in ``text`` (UTF-8), and occurrences by number of those in ``numbers``."""
    text, found, n, start = text.translate(TERM_BYTES), Counter(), 0, 0
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = len(text) if end < 0 else end
        terms = text[start:end].split()
        found.update(map(numbers.get, terms))
        n, start = n + len(terms), end
    found.pop(None, None)
    return n, found


def query_groups(queries: DataFrame, max_words: int = GROUP_WORDS) -> Iterator[list[tuple[str | None, Counter]]]:
    """Lists of (id, term counts), each of about ``max_words`` words at most; equal rows come once."""
    group, held = [], 0
    for row in queries.distinct().toLocalIterator():
        terms = Counter((row["text"] or "").encode().translate(TERM_BYTES).split())
        if group and held + terms.total() > max_words:
            yield group
            group, held = [], 0
        group.append((row["id"], terms))
        held += terms.total()
    if group:
        yield group


def count_query_terms(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """``doc_id, n, terms, counts`` of every document with a term: all its terms, and those of ``terms`` by place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = {t: i for i, t in enumerate(terms)}
        for batch in batches:
            kept, sizes, found = [], [], []
            for i, text in enumerate(batch.column("text")):
                n, counts = term_counts(text.as_py(), numbers)
                if n:
                    kept.append(i)
                    sizes.append(n)
                    found.append(counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(kept, pa.int64())), pa.array(sizes, pa.int64()),
                 pa.array([list(c) for c in found], pa.list_(pa.int32())),
                 pa.array([list(c.values()) for c in found], pa.list_(pa.int64()))],
                names=["doc_id", "n", "terms", "counts"])

    return docs.filter("text IS NOT NULL").select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id bigint, n bigint, terms array<int>, counts array<bigint>")


class QueryTile:
    """Up to ``QUERY_ROWS`` queries: ``weights`` at (``query``, ``term``), and the terms they hold."""

    def __init__(self, query: np.ndarray, term: np.ndarray, weights: np.ndarray, rows: int):
        self.terms, self.column = np.unique(term, return_inverse=True)
        self.query, self.weights, self.rows = query, weights, rows

    def scores(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, rows: int) -> np.ndarray:
        """Exact scores (documents by queries) for ``impact`` at (``doc``, ``term``)."""
        total = np.zeros((rows, self.rows), np.int64)
        place = np.searchsorted(self.terms, term)
        held = self.terms[np.minimum(place, len(self.terms) - 1)] == term if len(self.terms) else np.zeros(len(term), bool)
        doc, place, impact = doc[held], place[held], impact[held]
        for first in range(0, len(self.terms), COLUMNS):
            width = min(COLUMNS, len(self.terms) - first)
            there = (place >= first) & (place < first + width)
            left = np.zeros((rows, width))
            left[doc[there], place[there] - first] = impact[there]
            there = (self.column >= first) & (self.column < first + width)
            weights, shift = self.weights[there], 0
            while weights.any():  # one turn, unless a query repeats a term very often
                right = np.zeros((width, self.rows))
                right[self.column[there] - first, self.query[there]] = weights & ((1 << DIGIT) - 1)
                total += (left @ right).astype(np.int64) << shift
                weights, shift = weights >> DIGIT, shift + DIGIT
        return total


def query_tiles(group: list[tuple[str | None, Counter]], number: dict[bytes, int], weight: list[int]) -> list[QueryTile]:
    tiles = []
    for first in range(0, len(group), QUERY_ROWS):
        part = [(q, number[t], c * weight[number[t]]) for q, (_, terms) in enumerate(group[first:first + QUERY_ROWS])
                for t, c in terms.items()]
        tiles.append(QueryTile(*np.array(part, np.int64).reshape(-1, 3).T, min(QUERY_ROWS, len(group) - first)))
    return tiles


def keep_best(query: np.ndarray, doc_id: np.ndarray, score: np.ndarray, top: int) -> tuple[np.ndarray, ...]:
    """The ``top`` rows of each query: highest score first, then smallest document id."""
    order = np.lexsort((doc_id, -score, query))
    query = query[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    order = order[rank < top]
    return query[rank < top], doc_id[order], score[order]


def rank_blocks(stored: DataFrame, tiles: list[QueryTile], docs: int, words: int, top: int) -> DataFrame:
    """``query, doc_id, score``: the best ``top`` documents of each query among those of each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64),) * 3 for _ in tiles]
        least = [np.ones(t.rows, np.int64) for t in tiles]
        for batch in batches:
            for first in range(0, batch.num_rows, DOC_ROWS):
                block = batch.slice(first, DOC_ROWS)
                rows, ids = block.num_rows, block.column("doc_id").to_numpy()
                # Python's integers, since the product may pass 64 bits in very large tables.
                length = np.array([25 + 75 * n * docs // words for n in block.column("n").to_pylist()], np.int64)
                lists = block.column("terms")
                doc = np.repeat(np.arange(rows), np.diff(lists.offsets.to_numpy()))
                term, tf = lists.flatten().to_numpy(), block.column("counts").flatten().to_numpy()
                impact = 1_000_000_000 * tf // (1000 * tf + 8 * length[doc])
                for k, tile in enumerate(tiles):
                    score = tile.scores(doc, term, impact, rows)
                    row, query = np.nonzero(score >= least[k])
                    best[k] = keep_best(*(np.concatenate(p) for p in zip(best[k], (query, ids[row], score[row, query]))), top)
                    # A later document must reach the last place of a full list, ties included.
                    full = np.flatnonzero(np.bincount(best[k][0], minlength=tile.rows) == top)
                    least[k][full] = best[k][2][np.searchsorted(best[k][0], full, "right") - 1]
        for k, (query, ids, score) in enumerate(best):
            yield pa.RecordBatch.from_arrays([pa.array(query + k * QUERY_ROWS), pa.array(ids), pa.array(score)],
                                             names=["query", "doc_id", "score"])

    return stored.filter("size(terms) > 0 AND doc_id IS NOT NULL").mapInArrow(run, "query bigint, doc_id bigint, score bigint")


def search(docs: DataFrame, queries: DataFrame, *, doc_id: str = "doc_id", doc_text: str = "text", query_id: str = "item_id",
           query_text: str = "text", top: int = TOP) -> DataFrame:
    """``<query_id>, rank, doc_id, score``: the ``top`` documents of each query with a score above 0.

    Null texts have no terms.  Repeated rows of ``queries`` are answered once, rows that share
    only their id each on their own.  Each repeated row of ``docs`` takes a rank; a document
    without an id counts in the statistics but cannot be named as a result.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(doc_text).alias("text"))
    id_type = queries.schema[query_id].dataType
    asked = queries.select(F.col(query_id).cast("string").alias("id"), F.col(query_text).alias("text"))
    found = spark.createDataFrame([], "id string, rank int, doc_id bigint, score bigint")
    for group in query_groups(asked):
        terms = sorted({t for _, counts in group for t in counts})
        stored = materialise(count_query_terms(docs, terms), "query-terms")
        n_docs, words = stored.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        if not n_docs:
            break
        # At most one row for each term of the group.
        holding = dict(stored.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(terms))]
        tiles = query_tiles(group, {t: i for i, t in enumerate(terms)}, weight)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        best = (rank_blocks(stored, tiles, n_docs, words, top).withColumn("rank", F.row_number().over(order))
                .filter(F.col("rank") <= top))
        names = spark.createDataFrame([(i, q) for i, (q, _) in enumerate(group)], "query bigint, id string")
        found = found.union(materialise(best.join(names, "query").select("id", "rank", "doc_id", "score"), "ranked"))
    return found.select(F.col("id").cast(id_type).alias(query_id), "rank", "doc_id", "score")


def documents_for_benchmark(spark, data_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return search(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
