"""Which strings count as random, and texts with very many credentials; all keys here are made up for the test."""

import random
import time

import pytest
from pyspark.sql import functions as F

from clickpath.llm import secrets

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
ORDINARY = [
    "/2024/05/13/summer-festival-2024-guide", "data/raw/2023/q4/sales_report_v2", "123e4567-e89b-12d3-a456-426614174000", "ISBN-978-3-16-148410-0",
    "customer_orders_2024_01_31_backup", "/api/v2/users/10293847/settings", "getUserAccountById2AndName", "experiment-2024-06-01-run-17", "lib/python3/site-packages/numpy2",
]


@pytest.fixture(scope="module")
def keys():
    rng = random.Random(11)
    return ["".join(rng.choices(ALPHABET, k=rng.randint(24, 44))) for _ in range(60)]


@pytest.mark.parametrize("alphabet", [ALPHABET, "0123456789abcdef"])
def test_identifiers_are_no_keys(spark, small_dir, keys, alphabet):
    rng = random.Random(12)
    known = [f"the service reads its settings and starts token={''.join(rng.choices(alphabet, k=40))}" for _ in range(50)]
    texts = known + [f"see {name} for more" for name in ORDINARY] + [f"lone {key} here" for key in keys]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    corpus = spark.read.parquet(f"{small_dir}/documents.parquet").select(-1 - F.col("doc_id"), "text")
    found = {r["doc_id"]: r["spans"] for r in secrets.scan(docs, secrets.train_ratios(docs.union(corpus))).collect()}
    assert [name for i, name in enumerate(ORDINARY, len(known)) if found[i]] == []
    lone = [found[i] for i in range(len(known) + len(ORDINARY), len(texts))]
    assert sum(len(spans) == 1 and (spans[0]["start"], spans[0]["match"]) == (5, key) for spans, key in zip(lone, keys, strict=True)) >= 57


def test_a_long_list_of_hashes_takes_seconds(spark):
    rng = random.Random(13)
    hashes = [f"{rng.getrandbits(160):040x}" for _ in range(30_000)]
    blob = "".join(rng.choices(ALPHABET, k=300_000))
    known = [(i, f"some ordinary sentence about training pipelines and tables token={''.join(rng.choices(ALPHABET, k=36))}") for i in range(3, 60)]
    docs = spark.createDataFrame([(1, " ".join(hashes)), (2, "data " + blob + " end"), *known], "doc_id long, text string")
    began = time.monotonic()
    rows = {r["doc_id"]: r for r in secrets.redact(docs).collect()}
    assert rows[1]["text"] == " ".join(["[SECRET]"] * len(hashes)) and rows[2]["text"] == "data [SECRET] end"
    spans = next(r["spans"] for r in secrets.scan(docs).collect() if r["doc_id"] == 1)
    assert [s["start"] for s in spans] == [41 * i for i in range(len(hashes))]
    assert time.monotonic() - began < 120
