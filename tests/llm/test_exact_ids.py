"""Large ids beside nulls come back unchanged, and extra columns never clash; all rows are made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from clickpath.llm import language, mixture, near_text, packing, secrets, warc
from clickpath.llm.stored import stored
from clickpath.llm.tokens import encoder, tokenizer_file

LARGE = 2**60
CLASHING = ["place", "range_start", "has_letter_", "spans", "base_spans", "score", "lang_pred", "row_", "size", "position", "positions", "target", "limit", "other"]


def test_large_ids_stay_exact(spark):
    docs = spark.createDataFrame([(LARGE + 1, "a b"), (None, "c"), (LARGE + 3, "d")], "doc_id long, text string").coalesce(1)
    assert {r["doc_id"] for r in packing.pack_documents(docs).collect()} == {LARGE + 1, None, LARGE + 3}


def test_large_page_ids_stay_exact(spark, tmp_path):
    pages = spark.createDataFrame([(LARGE + i, None, "same") for i in (1, 3)] + [(None, None, "x")], "page_id long, url string, html string")
    warc.write_warc(pages.coalesce(1), str(tmp_path / "warc"))
    assert {(r["page_id"], r["refers_to"]) for r in warc.read_warc(spark, str(tmp_path / "warc")).collect()} == {(LARGE + 1, None), (LARGE + 3, LARGE + 1), (None, None)}


def test_stages_hand_on_any_column(spark):
    rows = [(i, f"words of text number {i} and {i * i}", "en", "s", 5, *([f"own {i}"] * len(CLASHING))) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in CLASHING))
    for stage in (language.keep_identified, near_text.drop_near_duplicates, secrets.redact, mixture.in_training_order):
        done = stage(docs)
        assert done.columns == docs.columns
        assert all(r[c] == f"own {r['doc_id']}" for r in done.collect() for c in CLASHING)


def test_sequences_follow_the_training_order_and_hold_every_token(spark):
    texts = [f"document {i} " + "word " * (i * 37 % 900) for i in range(400)]
    docs = stored(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartitionByRange(3, "doc_id").sortWithinPartitions("doc_id"), "ordered")
    pieces = packing.pack_in_order(docs, group_rows=50).orderBy("doc_id", "piece").collect()
    ids = {}
    for r in pieces:
        ids.setdefault(r["doc_id"], []).extend(r["ids"])
    for i, own in enumerate(encoder(tokenizer_file("byte_bpe_50k.json")).encode(texts)):
        assert ids[i] == [*own.tolist(), 0]
    assert np.corrcoef([(r["doc_id"], r["sequence_id"]) for r in pieces], rowvar=False)[0, 1] > 0.8
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").filter(F.size("ids") != F.col("length")).count() == 0
