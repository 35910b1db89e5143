"""Language identification: held-out accuracy and odd texts."""

from pyspark.sql import functions as F

from wattline.llm import language, queries


def test_held_out_documents_are_recognised(spark, root_mid):
    docs = spark.read.parquet(f"{root_mid}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, root_mid).join(docs, "doc_id").where("held_out")
    right, total = found.select(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 100 and right / total > 0.97


def test_odd_texts_and_tables(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "", None),
            (5, "12 -- 34", "de"), (6, "The dog", None), (6, "The dog", None), (7, "die KATZE " * 5000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("old"))
    found = language.identify(docs, language.train(docs)).collect()
    assert [r.lang_pred for r in sorted(found)] == ["en", "de", "und", "und", "und", "en", "en", "de"]
    assert all(0 <= r.score <= 1 for r in found) and found[0].asDict().keys() == {"doc_id", "text", "lang", "lang_pred", "score"}
    empty = language.train(docs.limit(0))
    assert {r.lang_pred for r in language.identify(docs, empty).collect()} == {"und"}
    assert language.identify(docs.limit(0), empty).count() == 0
