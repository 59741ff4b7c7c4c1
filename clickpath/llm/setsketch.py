"""SetSketch registers: small, mergeable summaries of sets that tell how alike two sets are.

Register i of a set holds ``floor(1 - log_BASE(h))``, cut to a byte, for the smallest
exponentially distributed hash h of any element under hash function i.  Merging two
sets takes the larger of their registers.
"""

from __future__ import annotations

import numpy as np

REGISTERS = 252
BASE = 1.1
RATE = 20.0

_random = np.random.default_rng(11_235_813)
_FACTORS = _random.integers(0, 1 << 31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, REGISTERS, dtype=np.uint32)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The registers of a non-empty set of 64-bit hashes."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    most = np.zeros(REGISTERS, np.uint32)
    for at in range(0, len(short), 512):
        part = short[at : at + 512, None] * _FACTORS + _SHIFTS
        np.maximum(most, part.max(axis=0), out=most)
    smallest = -np.log1p(-((2.0**32 - most) / (2.0**32 + 1))) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, 255).astype(np.uint8)


def _larger(u: np.ndarray) -> np.ndarray:
    """Probability that one register exceeds the other, for a share ``u`` of elements that only it has."""
    return -np.log1p(-u * (BASE - 1) / BASE) / np.log(BASE)


def log_likelihood(more: np.ndarray, less: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, similarity: np.ndarray) -> np.ndarray:
    """How likely ``more`` larger and ``less`` smaller registers are at each similarity.

    All arguments but ``similarity`` hold one value per pair of sets; the result has
    a row per pair and a column per similarity.  Similarities that sets of these
    sizes can't have count as the greatest that they can.
    """
    a = (size_a / (size_a + size_b))[:, None]
    b = 1 - a
    j = np.minimum(similarity[None, :], np.minimum(a / b, b / a))
    up, down = _larger(np.maximum(a - b * j, 1e-9)), _larger(np.maximum(b - a * j, 1e-9))
    same = np.maximum(1 - up - down, 1e-9)
    more, less = more[:, None], less[:, None]
    return more * np.log(up) + less * np.log(down) + (REGISTERS - more - less) * np.log(same)


def may_reach(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, least: float, doubt: float = 12.0) -> np.ndarray:
    """Whether pairs of sketches leave open that the sets' similarity is ``least`` or more.

    A pair is ruled out when its sizes forbid it, or when the best similarity below
    ``least`` explains the registers better by a factor of exp(``doubt``).
    """
    levels = np.linspace(0, 1, 51)
    found = log_likelihood((a > b).sum(axis=1), (a < b).sum(axis=1), size_a.astype(float), size_b.astype(float), np.append(levels, least))
    reaching = np.append(levels, least) >= least
    possible = np.minimum(size_a, size_b) >= least * np.maximum(size_a, size_b) - 1e-9
    return possible & (found[:, reaching].max(axis=1) >= found.max(axis=1) - doubt)
