import numpy as np
import pytest
from pyspark.sql import functions as F

from phototriage.llm import mixing


def test_permutation_is_one_to_one():
    for n in (1, 2, 3, 17, 256, 1000, 5000):
        found = mixing.permuted(np.arange(n), n, 11)
        assert sorted(found.tolist()) == list(range(n))
    assert not np.array_equal(found, mixing.permuted(np.arange(n), n, 12))


def test_shards_share_all_slots():
    slots = np.array([0, 1, 70, 12345])
    at = np.zeros(4, int)
    for shard in range(13):
        first, count = mixing.shard_slots(shard, 13, slots, 3)
        assert np.array_equal(first, at)
        at += count
    assert np.array_equal(at, slots)


def test_targets_stop_at_the_cap():
    targets = mixing.share_out(np.array([10, 1000, 5, 0]), np.array([5.0, 2.0, 1.0, 5.0]))
    assert targets.tolist() == [30.0, 970.0, 15.0, 0.0]


def test_taken_words(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    found = mixing.mixed_documents(spark, mid_dir).toPandas()
    source = {r.doc_id: (r.source, len((r.text or "").encode().split())) for r in docs.collect()}
    assert all(source[d][1] == n for d, n in zip(found.doc_id, found["size"]))
    assert len(found) == len(source) and (found.taken <= 3 * found["size"]).all()
    by = found.assign(source=[source[d][0] for d in found.doc_id]).groupby("source")
    assert (by["size"].sum() == by.source_size.first()).all()
    assert ((by.taken.sum() - by.target.first()).abs() <= 1).all()
    assert by.target.first().sum() == pytest.approx(found["size"].sum())
    again = mixing.mixed_documents(spark, mid_dir).toPandas()
    assert found.sort_values("doc_id").reset_index(drop=True).equals(again.sort_values("doc_id").reset_index(drop=True))


def test_the_texts_hold_the_taken_words(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    words = F.size(F.regexp_extract_all("text", F.lit(f"({mixing.WORD})"), F.lit(1)))
    mixed = mixing.mixed_texts(docs)
    assert mixed.schema.fieldNames() == docs.columns
    assert all(r.text in texts[r.doc_id] and r.n_chars == len(r.text) for r in mixed.collect())
    taken = {r.doc_id: r.taken for r in mixing.mixed_documents(spark, small_dir).collect() if r.taken}
    assert {r.doc_id: r.n for r in mixed.groupBy("doc_id").agg(F.sum(words).alias("n")).collect()} == taken


def test_odd_rows(odd_docs, no_docs):
    found, _ = mixing.mix_sources(odd_docs)
    rows = found.collect()
    assert len(rows) == odd_docs.count()
    assert all(r.taken == r.size == 0 for r in rows if r.id in (2, 3, 4))
    mixed = mixing.mixed_texts(odd_docs)
    assert mixed.columns == odd_docs.columns and mixed.count() > 0
    assert mixing.mix_sources(no_docs)[0].count() == mixing.mixed_texts(no_docs).count() == 0
