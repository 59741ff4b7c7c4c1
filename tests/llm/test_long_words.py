"""Shingles of texts with words of several megabytes."""

import numpy as np

from clickpath.llm import shingles


def test_a_long_word_is_one_word(monkeypatch):
    long = "xyzw" * 1_250_000
    assert [len(s) for s in shingles.shingle_sets([f"a b c {long}", f"{long} a {long}x b c"])] == [1, 2]
    whole = shingles.word_hashes(b"ab  cdefghijklmnopqrstu v\twx " * 9)
    shingles._scales()
    monkeypatch.setattr(shingles, "PART_BYTES", 8)
    assert np.array_equal(shingles.word_hashes(b"ab  cdefghijklmnopqrstu v\twx " * 9), whole)
