"""Text-corpus operators against brute force, on small rows made up for the tests and on the smallest tables."""

import hashlib
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickpath.llm import graph_search, language, links, mixture, near_text, near_vectors, packing, quotes, secrets, setsketch, token_files, warc
from clickpath.llm.tokens import encoder, tokenizer_file

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, spread string"
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark, texts, **columns):
    """Documents with two extra columns whose names the operators use themselves."""
    value = lambda name, i: columns[name][i] if name in columns else None
    rows = [(i, t, value("lang", i), value("source", i), len(t or ""), "own", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(400)]
    base = [" ".join(rng.choices(words, k=n)) for n in (60, 80, 200, 3, 1, 3000)]
    near = [" ".join(w if rng.random() > 0.02 else "edit" for w in t.split(" ")) for t in base[:3] for _ in range(12)]
    return [None, "", " \n\t ", "one", "One", "a b c", *base, base[0], base[0].upper(), *near, "x y  z", "\U0001f642 ok"]


def test_encoder_equals_tokenizer(odd_texts):
    from tokenizers import Tokenizer

    extra = ["a \nb", "\r\n c", " lead", "tail ", "<|endoftext|> x", "it's  I'll", "ΣΑΣ Été", "1234 5", "\0 a"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        plain = Tokenizer.from_file(tokenizer_file(name))
        for text, ids in zip(odd_texts + extra, encoder(tokenizer_file(name)).encode(odd_texts + extra), strict=True):
            assert ids.tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_packing_places_every_token_once(spark, odd_texts):
    docs = documents(spark, odd_texts)
    placed = packing.pack_documents(docs.union(docs.limit(3)))
    rows = placed.collect()
    assert sum(r["length"] for r in rows if r["piece"] == 0 and r["doc_id"] == 0) in (1, 2)
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE_TOKENS
    assert len(sequences) == -(-sum(r["length"] for r in rows) // packing.SEQUENCE_TOKENS)
    placed = packing.pack_documents(docs)
    ids = {r["sequence_id"]: r["ids"] for r in packing.sequences(docs, placed, tokenizer_file("byte_bpe_50k.json")).collect()}
    for r in placed.collect():
        part = np.array(ids[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]], "<u4")
        assert zlib.crc32(part.tobytes()) == r["ids_crc32"]
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_bins_never_fall_below_the_bound():
    rng = np.random.default_rng(2)
    for lengths in (rng.integers(1, 101, 300), rng.integers(40, 70, 300), np.full(9, 51), np.array([100]), np.array([34, 34, 34, 66])):
        bins, _ = packing.best_fit_decreasing(lengths, 100)
        assert np.bincount(bins, weights=lengths).max() <= 100
        assert packing.fewest_bins(lengths, 100) <= bins.max() + 1
    assert packing.fewest_bins(np.full(9, 51), 100) == 9


def test_token_files_round_trip(spark, odd_texts, tmp_path):
    path, name = str(tmp_path / "tokens"), tokenizer_file("word_bpe_49k.json")
    token_files.write_tokens(documents(spark, odd_texts), path, name, files=3)
    want, start = encoder(name).encode(odd_texts), 0
    got = {r["doc_id"]: r for r in token_files.checksums(spark, path).collect()}
    positions = {r["doc_id"]: (r["start"], r["n_tokens"]) for r in token_files.read_positions(spark, path).collect()}
    for doc, ids in enumerate(want):
        ids = np.append(ids, 1).astype("<u4")
        assert got[doc][1:] == (start, len(ids), zlib.crc32(ids.tobytes())) and positions[doc] == (start, len(ids))
        start += len(ids)
    assert [r["doc_id"] for r in token_files.read_tokens(spark, path, 4, 6).orderBy("doc_id").collect()] == [4, 5, 6]


def test_near_documents_equal_brute_force(spark, odd_texts):
    def shingles(text):
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()

    sets = [shingles(t) for t in odd_texts]
    group = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and sets[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    rows = near_text.near_duplicates(documents(spark, odd_texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(sets[i]), group[i]) for i in range(len(sets))}
    assert near_text.near_duplicates(documents(spark, odd_texts).limit(0)).count() == 0


def test_sketches_merge_and_estimate():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 1 << 63, 900, dtype=np.uint64)
    a, b = setsketch.sketch(values[:600]), setsketch.sketch(values[300:])
    assert (np.maximum(a, b) == setsketch.sketch(values)).all()
    sizes = np.array([600]), np.array([600])
    assert not setsketch.may_reach(a[None], b[None], *sizes, 0.8)[0] and setsketch.may_reach(a[None], b[None], *sizes, 1 / 3)[0]


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in links.components(chain).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {101: 100}


def vectors(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(300, 16))
    points[100:140] = points[100] + 0.03 * rng.normal(size=(40, 16))
    points[140:150] = points[3]
    rows = [(i, [float(x) for x in p], i % 2 if i != 5 else None) for i, p in enumerate(points)]
    rows += [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, [1.0, 2.0], 0)]
    return points, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")


def test_near_vectors_equal_brute_force(spark):
    points, frame = vectors(spark)
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    labels = np.array([i % 2 if i != 5 else -1 - i for i in range(len(points))])
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels) & ~np.eye(len(points), dtype=bool)
    got = {r["vec_id"]: r for r in near_vectors.near_vectors(frame).collect()}
    assert [got[i]["n_links"] for i in range(len(points))] == linked.sum(axis=1).tolist()
    assert all(got[i]["component_id"] == min([i, *np.flatnonzero(linked[i])]) for i in range(len(points)))
    assert all(got[i][1:] == (0, i, True) for i in range(900, 905))


def test_graph_search_finds_the_nearest(spark):
    points, frame = vectors(spark)
    rows = frame.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    index = graph_search.build_index(rows, shard_rows=120)
    found = graph_search.search(index, rows.filter("id % 10 = 0")).collect()
    hits = 0
    for query in range(0, 300, 10):
        distance = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(300), distance))[:10]
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert [m[0] for m in mine] == list(range(1, 11)) and all(abs(distance[v] - s) < 1e-12 for _, v, s in mine)
        hits += len(set(best) & {v for _, v, _ in mine})
    assert hits >= 0.97 * 300


def test_secrets_equal_python_patterns_and_are_redacted(spark):
    # All credentials here are made up for the test.
    texts = [None, "", "plain words only", "\U0001f642 Password = 'hunter2x' and token:abc", "api_key=" + "0123456789abcdef" * 2,
             "AKIA" + "Q7" * 9 + " secret=token=abcdefgh", "password=" + "Zk3" * 9, "deadbeef" * 4 + " " + "deadbeef" * 2]
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    docs = documents(spark, texts)
    got = {r["doc_id"]: r["base_spans"] for r in secrets.scan(docs).collect()}
    for i, text in enumerate(t or "" for t in texts):
        spans = [(m.start(), m.end(), 0) for m in assign.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), m.end(), 1) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), m.end(), 2) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [tuple(s)[:3] for s in got[i]] == sorted(spans, key=lambda s: (s[0], s[2]))
    clean = {r["doc_id"]: r["text"] for r in secrets.redact(docs).collect()}
    assert clean[3] == "\U0001f642 [SECRET]' and token:abc" and clean[2] == texts[2] and clean[0] is None


def test_random_strings_are_told_from_words(spark):
    # Made-up keys train the model; another one stands alone, without any hint around it.
    rng = random.Random(4)
    key = lambda: "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnpqrstuvwxyz0123456789", k=36))
    texts = [f"some ordinary sentence about training pipelines and tables token={key()}" for _ in range(60)]
    texts += [f"lone {key()} here", "training_pipeline_sentence_tables_2024 here"]
    found = {r["doc_id"]: [s["kind_order"] for s in r["spans"]] for r in secrets.scan(documents(spark, texts)).collect()}
    assert found[60] == [3] and found[61] == []


def test_languages_of_held_out_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    found = language.identify(docs, language.train(docs)).filter(language.is_held_out()).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.95 * len(found)
    odd = language.identify(documents(spark, [None, "", "123 !?", "é"], lang=["en", None, "fr", "de"])).collect()
    assert [r["lang_pred"] == "und" for r in odd] == [True, True, True, False] and all(0 <= r["score"] <= 1 for r in odd)
    many = language.codewords(40)
    assert min((a != b).sum() for a, b in combinations(many, 2)) >= 3


def test_mixture_meets_its_targets(spark):
    rng = random.Random(6)
    sources = [rng.choice(["a", "a", "a", "b", "c", None]) for _ in range(900)]
    docs = documents(spark, [None if i == 3 else "w " * rng.randint(0, 30) for i in range(900)], source=sources)
    rows = mixture.mix(docs).collect()
    assert len(rows) == 900 and rows[0]["spread"] == "own"
    by = {}
    for r in rows:
        assert 0 <= r["copies"] <= 3 and all(0 <= p <= 1 for p in r["positions"])
        taken = by.setdefault(r["source"], [r["target"], r["source_size"], 0, 0])
        taken[2] += r["size"]
        taken[3] += r["copies"] * r["size"]
    total = sum(t[2] for t in by.values())
    assert abs(sum(t[0] for t in by.values()) - total) < 1e-6
    assert all(t[1] == t[2] and abs(t[3] - t[0]) <= 30 and t[0] <= 3 * t[1] + 1e-6 for t in by.values())
    free = [t[0] / w for t, w in zip((by["a"], by["b"], by["c"], by[None]), (5, 2, 1, 5), strict=True) if t[0] < 3 * t[1] - 1e-6]
    assert max(free) - min(free) < 1e-6


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>a</p>", "<p>a</p>", None, "", "é\r\n\r\nWARC/1.1\r\n", "x" * 300_000, "<p>a</p>"]
    pages = spark.createDataFrame([(i, None if i == 4 else f"http://h/{i} \n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    manifests = []
    for name in ("one", "two"):
        files = warc.write_warc(pages, str(tmp_path / name), shard_bytes=1000, file_bytes=200)
        manifests.append({r["file"]: hashlib.md5((tmp_path / name / r["file"]).read_bytes()).digest() for r in files.collect()})
        assert not list((tmp_path / name).glob("*.tmp"))
    assert manifests[0] == manifests[1] and len(manifests[0]) > 1
    got = {r["page_id"]: r for r in warc.read_warc(spark, str(tmp_path / "one")).collect()}
    for i, text in enumerate(h or "" for h in html):
        first = [h or "" for h in html].index(text)
        assert got[i]["payload_bytes"] == len(text.encode()) and got[i]["refers_to"] == (None if first == i else first)
        assert got[i]["html"] == (text if first == i else None)


def test_replies_follow_what_they_quote(spark):
    # A made-up thread: two answers to the first message, one of them answered with nested quotes.
    rows = [(1, 0, "a", "Shall we meet?\nAt noon?"), (1, 1, "b", "> Shall we  meet?\nYes."), (1, 2, "c", "> At noon?\nLater."),
            (1, 3, "a", "> > Shall we meet?\n> Yes.\nGood, then I will book the table by the window."), (2, 0, "d", "> Good, then I will book the table by the window.\nForwarded."), (2, 1, "d", None), (2, 1, "d", None)]
    got = quotes.reply_threads(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert {(r["conv_id"], r["turn"]): (r["text"], r["parent_conv"], r["parent_turn"], r["depth"], r["thread_turn"]) for r in got} == {
        (1, 0): ("Shall we meet?\nAt noon?", None, None, 0, 0), (1, 1): ("Yes.", 1, 0, 1, 0), (1, 2): ("Later.", 1, 0, 1, 0),
        (1, 3): ("Good, then I will book the table by the window.", 1, 1, 2, 0), (2, 0): ("Forwarded.", 1, 3, 3, 0), (2, 1): ("", None, None, 0, 1)}


def test_pipeline_keeps_clean_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, small_dir)
    assert docs.columns == spark.read.parquet(f"{small_dir}/documents.parquet").columns
    assert docs.count() == docs.select("doc_id").distinct().count() > 150
    assert corpus_pipeline.run(spark, small_dir).select("sequence_id").distinct().count() > 10
