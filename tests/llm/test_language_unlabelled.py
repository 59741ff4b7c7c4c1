"""Language identification and the stages behind it where no text has a label."""

import corpus_pipeline
from clickpath.llm import language

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_without_labels_only_texts_without_letters_go(spark):
    docs = spark.createDataFrame([(1, "some text", None, "a", 9), (2, "12 !", None, "a", 4), (3, None, None, "a", 0)], DOCS)
    assert [r["lang_pred"] for r in language.identify(docs).collect()] == ["und"] * 3
    assert [r["doc_id"] for r in language.keep_identified(docs).collect()] == [1]


def test_no_documents_pass_all_stages(spark, tmp_path):
    docs = spark.createDataFrame([], DOCS)
    assert language.identify(docs).count() == 0
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
    assert docs.count() == 0
