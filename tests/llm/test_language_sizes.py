"""Language identification where a language has very many labelled texts."""

from pyspark.sql import functions as F

from clickpath.llm import language


def test_learns_from_a_language_of_millions_of_texts(spark):
    docs = spark.range(11_000_000).select(F.col("id").alias("doc_id"), F.lit("one and the same text").alias("text"), F.lit("en").alias("lang"))
    assert language.train(docs, sample_docs=20).languages == ["en"]
