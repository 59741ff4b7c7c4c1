"""Filters of the vector links at the sizes of large tables, on random vectors."""

import numpy as np
import pytest

from clickpath.llm import near_vectors


def _unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("words", [128, 4096])
def test_close_vectors_share_a_filter_at_any_size(words):
    rng = np.random.default_rng(1)
    vectors = _unit(rng.normal(size=(500, 64)))
    aside = rng.normal(size=vectors.shape)
    aside = _unit(aside - (aside * vectors).sum(axis=1, keepdims=True) * vectors)
    close = 0.981 * vectors + np.sqrt(1 - 0.981**2) * aside
    filters = near_vectors.exceeded_filters(vectors, words)
    assert abs(np.mean([len(f) for f in filters]) - near_vectors.FILTERS) < 4
    assert all(len(np.intersect1d(a, b)) for a, b in zip(filters, near_vectors.exceeded_filters(close, words), strict=True))


def test_narrow_vectors_exceed_few_filters():
    for width in (1, 2, 3):
        vectors = _unit(np.random.default_rng(width).normal(size=(200, width)))
        assert np.mean([len(f) for f in near_vectors.exceeded_filters(vectors, 128)]) < 3 * near_vectors.FILTERS
