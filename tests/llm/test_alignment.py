"""Aligned tokens against whole texts encoded in plain Python."""

import random
from collections import Counter
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clickpath.llm import alignment
from clickpath.llm.tokens import tokenizer_file

FILES = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


def plain_groups(texts):
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    a_bytes, b_bytes = alignment.byte_level_tokens(a), alignment.piece_tokens(b)
    for text in texts:
        ids = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        if not text or any(b"".join(table[i] for i in own) != (" " + text).encode() for table, own in zip((a_bytes, b_bytes), ids, strict=True)):
            yield []
            continue
        ends = [{sum(len(table[i]) for i in own[: n + 1]): n + 1 for n in range(len(own))} for table, own in zip((a_bytes, b_bytes), ids, strict=True)]
        i, groups = (0, 0), []
        for end in sorted(ends[0].keys() & ends[1].keys()):
            j = ends[0][end], ends[1][end]
            groups.append((ids[0][i[0] : j[0]], ids[1][i[1] : j[1]]))
            i = j
        yield groups


@pytest.mark.parametrize("sizes", [{}, {"run_links": 50, "merge_bytes": 1000}])
def test_alignment_equals_whole_texts(spark, sizes):
    rng = random.Random(3)
    words = ["the", "tokenizer", "zebra,", "Été", "  ", "\n", "\U0001f642", "<|endoftext|>", "</s>", "don't", "x_1=2", "\t", "ß\0", " ", "12345", "***"]
    texts = [None, "", " ", "a▁b", "\n", " lead", "tail ", "the", "the", *(" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(150)), "the " * 3000]
    rows = spark.createDataFrame([(i if i != 8 else None, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    got = {r["doc_id"]: r for r in alignment.align_tokens(rows, *FILES, **sizes).collect()}
    groups = list(plain_groups(texts))
    links = Counter((a[-1], b[-1]) for own in groups for a, b in own)
    highest = Counter()
    for (_, b), n in links.items():
        highest[b] = max(highest[b], n)
    assert len(got) == len(texts)
    for i, own in enumerate(groups):
        r = got[i if i != 8 else None]
        ends = [(a[-1], b[-1]) for a, b in own]
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own)
        assert (r["n_a"], r["n_b"]) == tuple(sum(len(g[side]) for g in own) for side in (0, 1)), texts[i]
        assert r["n_groups"] == r["n_links"] == len(own) and r["groups_sha256"] == (sha256(text.encode()).hexdigest() if own else "")
        assert r["count_sum"] == sum(links[pair] for pair in ends) and r["n_best"] == sum(links[pair] == highest[pair[1]] for pair in ends)
    assert alignment.align_tokens(rows.limit(0), *FILES).count() == 0
