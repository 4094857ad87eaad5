from pyspark.sql import functions as F

from phototriage.llm import language


def test_held_out_accuracy(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    found = language.document_languages(spark, mid_dir).join(docs.select("doc_id", "lang"), "doc_id")
    row = found.filter("held_out and lang is not null").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("right"), F.min("score").alias("low")).first()
    assert row.right > 0.97 and row.low >= 0


def test_the_label_of_a_held_out_text_is_not_used(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").limit(300)
    changed = docs.withColumn("lang", F.when(language.held_out(), F.lit("xx")).otherwise(F.col("lang")))
    a, b = (language.identify(d, language.fit_on_documents(d), keep=[F.col("doc_id")]).sort("doc_id").collect()
            for d in (docs, changed))
    assert a == b


def test_rare_labels_are_sampled_too(spark):
    docs = spark.range(2401).selectExpr("id AS doc_id", "concat('text ', id) AS text", "concat('l', id div 2) AS lang")
    sample = language.labelled_sample(docs, text_col="text", label_col="lang", order=F.col("doc_id"), per_language=5)
    assert sample.select("lang").distinct().count() == 1201


def test_odd_rows(odd_docs, no_docs):
    model = language.fit_on_documents(odd_docs)
    found = language.identify(odd_docs, model, keep=[F.col("doc_id")]).collect()
    assert len(found) == odd_docs.count()
    assert {r.lang_pred for r in found if r.doc_id in (2, 3, 4)} == {"und"}
    assert all(r.lang_pred in ("en", "de") for r in found if r.doc_id in (1, 5, 6, 7))
    kept = language.drop_unidentified(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == 6
    assert language.drop_unidentified(no_docs).count() == 0


def test_a_thousand_languages(spark):
    """Each label has words of its own; the sample is shared out among all of them."""
    docs = spark.range(8000).selectExpr("id AS doc_id", "concat('l', id % 1000) AS lang", """
        concat_ws(' ', transform(sequence(1, 12), i -> translate(cast((id % 1000) * 7919 + 1000003 * (i % 4) AS string), '0123456789', 'abcdefghij')))
        AS text""").withColumn("text", F.concat("text", F.lit(" "), F.translate(F.col("doc_id").cast("string"), "0123456789", "klmnopqrst")))
    sample = language.labelled_sample(docs, text_col="text", label_col="lang", order=F.col("doc_id"), per_language=600, in_all=3000)
    assert sample.count() == 3000 and sample.select("lang").distinct().count() == 1000
    found = language.identify(docs, language.fit_languages(sample), keep=[F.col("doc_id"), F.col("lang")])
    assert found.filter("lang = lang_pred").count() > 0.98 * docs.count()
