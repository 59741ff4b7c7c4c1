"""Sets of hashed word shingles, computed for many whole texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 4
#: Bytes whose words are hashed at once.
PART_BYTES = 1 << 18

_random = np.random.default_rng(20_240_601)
_odd = lambda n: _random.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE = _odd(256)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_PLACE = _odd(SHINGLE_WORDS + 1)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.multiply.accumulate(np.full(PART_BYTES + 1, base, np.uint64))


_tables: list[np.ndarray] = []


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _scales() -> list[np.ndarray]:
    """Powers of the base and of its inverse."""
    if not _tables:  # built once per worker, when first needed
        _tables.extend([_powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))])
    return _tables


def _word_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word of at most ``PART_BYTES`` bytes of text."""
    ups, downs = _scales()
    edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True, append=True))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * ups[: len(data)])])
    starts, ends = edges[::2], edges[1::2]
    return _mixed((sums[ends] - sums[starts]) * downs[starts])


def _long_word_hash(data: np.ndarray) -> np.ndarray:
    """The same hash of a single word of any length, summed over its parts."""
    ups, total = _scales()[0], 0
    for at in range(0, len(data), PART_BYTES):
        part = _BYTE[data[at : at + PART_BYTES]]
        total += int((part * ups[: len(part)]).sum()) * pow(_BASE, at - 1, 1 << 64)
    return _mixed(np.array([total % (1 << 64)], np.uint64))


def _word_end(data: np.ndarray, at: int) -> int:
    """Where the first white space from ``at`` on is."""
    while at < len(data):
        gaps = np.flatnonzero(_SPACE[data[at : at + PART_BYTES]])
        if len(gaps):
            return at + int(gaps[0])
        at += PART_BYTES
    return len(data)


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of each word; words are runs of bytes other than ASCII white space, A-Z lower-cased."""
    data = np.frombuffer(text, np.uint8)
    if len(data) <= PART_BYTES:
        return _word_hashes(data)
    parts, at = [], 0
    while at < len(data):
        end = min(at + PART_BYTES, len(data))
        if end < len(data):
            gaps = np.flatnonzero(_SPACE[data[at:end]])
            if not len(gaps):
                end = _word_end(data, end)
                parts.append(_long_word_hash(data[at:end]))
                at = end
                continue
            end = at + int(gaps[-1]) + 1
        parts.append(_word_hashes(data[at:end]))
        at = end
    return np.concatenate(parts)


def shingle_sets(texts: list[str | None], words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer than ``words`` words is one shingle; without words, or null, it
    has none.
    """
    for text in texts:
        hashes = word_hashes((text or "").encode("utf-8", "replace"))
        size = min(words, len(hashes))
        if not size:
            yield hashes
            continue
        last = len(hashes) - size + 1
        total = np.full(last, size, np.uint64) * _PLACE[-1]
        for k in range(size):
            total += hashes[k : k + last] * _PLACE[k]
        ordered = np.sort(_mixed(total))
        yield ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])]
