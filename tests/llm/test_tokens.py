"""Word-wise encoding gives the tokenizer's own ids, also after rare words were forgotten."""

import pytest
from tokenizers import Tokenizer

from clickpath.llm import tokens


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_forgetting_rare_words_changes_no_ids(monkeypatch, name):
    monkeypatch.setattr(tokens, "CHUNK_CHARS", 100)
    path = tokens.tokenizer_file(name)
    texts = [f"the word{i % 70} and  the Other{i * 7 % 90}\tline\n of text É{i}" for i in range(300)]
    texts += ["", None, " ", "plain words only here " * 20]
    whole = Tokenizer.from_file(path)
    encoder = tokens.WordEncoder(path, memo_bytes=8_000)
    for _ in range(2):
        assert [ids.tolist() for ids in encoder.encode(texts)] == [whole.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_long_words_do_not_fill_the_memory():
    # Made-up source code: indented lines, each of them new.
    encoder = tokens.WordEncoder(tokens.tokenizer_file("byte_bpe_50k.json"), memo_bytes=1 << 20)
    for start in range(0, 6000, 300):
        encoder.encode([f"\t\tcall_{i}(\n        value_{i}_{'x' * 500}" for i in range(start, start + 300)])
        assert encoder._bytes < 2 << 20 and len(encoder._numbers) < 8000


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_of_letters_skip_the_cutting_of_texts(monkeypatch, name):
    path = tokens.tokenizer_file(name)
    # Letters that change in lower case or have several forms, and scripts with and without spaces.
    words = ["Straße", "ÜBERMUT", "İstanbul", "ΟΔΟΣ", "ǅep", "ﬁnd", "e\u0301te\u0301", "한국어", "\u1112\u1161\u11ab", "привет", "日本語", "नमस्ते", "𝔘nicode", "don't", "x2", "\0a"]
    texts = [" ".join(words), *words, *(f" {word}\n{word}!" for word in words)]
    encoder = tokens.WordEncoder(path)
    cut_as_text = []
    slow = encoder._tokenizer

    class Watched:
        normalizer, model = slow.normalizer, slow.model

        def encode_batch_fast(self, batch, **options):
            cut_as_text.extend(batch)
            return slow.encode_batch_fast(batch, **options)

    monkeypatch.setattr(encoder, "_tokenizer", Watched())
    assert [ids.tolist() for ids in encoder.encode(texts)] == [slow.encode(text, add_special_tokens=False).ids for text in texts]
    assert "x2" in cut_as_text
    assert not {word.removeprefix(" ").lower() for word in cut_as_text} & {"straße", "übermut", "привет", "日本語"}
