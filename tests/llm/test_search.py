import math
import re
from collections import Counter

import duckdb

from phototriage.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(docs, queries, top):
    """The whole ranking in plain integers; ``docs`` and ``queries`` are (id, text)."""
    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, words = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    found = []
    for query, text in queries:
        scores = []
        for doc, c in counts:
            m = 25 + 75 * c.total() * n_docs // words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        found += [(query, k + 1, doc, -s) for k, (s, doc) in enumerate(sorted(scores)[:top])]
    return found


def test_equals_reference_sql(spark, small_dir):
    con = duckdb.connect()
    for t in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    expected = con.execute(search.SEARCH_SQL).fetchall()
    assert sorted(map(tuple, search.documents_for_benchmark(spark, small_dir).collect())) == sorted(expected)


def test_small_tiles_and_groups_change_nothing(spark, monkeypatch):
    texts = [f"tie word{i % 3} Word{i % 7} É x {'many ' * (i % 5)}" for i in range(60)] + [None, "", "-- !!"]
    docs = list(enumerate(texts))[::-1] + [(None, "tie only here")]
    queries = [(1, "tie"), (2, "word1 WORD1 word5, many"), (3, None), (4, "nowhere"), (5, "É x é"), (6, "many " * 70_000 + "word2")]
    expected = sorted(plain_ranking(docs, queries, 10))
    rows = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3)
    asked = spark.createDataFrame(queries + queries[:1], "item_id bigint, text string")
    assert sorted(map(tuple, search.search(rows, asked).collect())) == expected
    for name, value in (("DOC_ROWS", 7), ("QUERY_ROWS", 2), ("COLUMNS", 2), ("DIGIT", 11), ("PIECE", 5)):
        monkeypatch.setattr(search, name, value)
    monkeypatch.setattr(search.query_groups, "__defaults__", (5,))
    assert sorted(map(tuple, search.search(rows, asked).collect())) == expected


def test_odd_rows(odd_docs, no_docs, spark):
    asked = spark.createDataFrame([("a", "Fox word7"), (None, "a text")], "item_id string, text string")
    found = search.search(odd_docs, asked).collect()
    assert sorted((r.rank, r.doc_id) for r in found if r.item_id == "a") == [(1, 5), (2, 6), (3, 1), (4, 1)]
    assert search.search(no_docs, asked).count() == search.search(odd_docs, asked.limit(0)).count() == 0
