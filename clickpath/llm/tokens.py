"""Token ids of whole texts, with each distinct word run through the tokenizer once.

Text is cut in front of spaces that follow another character, where no supported
vocabulary can form a token across the cut.  Each Python worker remembers the ids of
the words it has met, so a frequent word costs one dictionary lookup.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain
from string import ascii_lowercase, ascii_uppercase

import numpy as np

#: Bytes of words and ids that a worker remembers before it forgets all but the most frequent.
MEMO_BYTES = 96 << 20
#: About what Python needs to remember an empty word.
_WORD_BYTES = 180
#: Characters of text that are cut into words at once.
CHUNK_CHARS = 1_000_000
#: Signs that end a token where they follow a letter.  An apostrophe doesn't: it can belong to the letters behind it.
PUNCTUATION = '!"#$%&()*+,-./:;=?@[]^_`{}~'

#: White space in front of more white space belongs together with it.
_SPACES = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))
_ASCII_SPACES = _SPACES[:10]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of tokenizer file ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def spaced_words(text: str, signs: str = " ") -> list[str]:
    """``text`` cut in front of each of ``signs`` that doesn't follow white space; joined, the parts are the text."""
    spaces = _ASCII_SPACES if text.isascii() else _SPACES
    if "\0" in text or any(space + sign in text for sign in signs for space in spaces):
        return re.split(rf"(?<=\S)(?=[{signs}])", text)
    for sign in signs:
        text = text.replace(sign, "\0" + sign)
    return text.split("\0")


def byte_characters() -> dict[int, str]:
    """How a byte-level vocabulary writes each byte.

    Printable Latin-1 characters stand for their own byte, the characters from 256 on for
    the other bytes in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


class _Numbering(dict):
    """Numbers words in the order in which they are first looked up."""

    def __init__(self) -> None:
        super().__init__()
        self.fresh: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.fresh.append(word)
        return number


class WordMemo:
    """Numbers (unsigned, 32 bits) that belong to words, computed once per word and kept within ``memo_bytes``.

    Words count by their length, so long ones without spaces can't fill the memory.
    """

    def __init__(self, memo_bytes: int) -> None:
        self._memo_bytes = memo_bytes
        self._numbers = _Numbering()
        self._uses = np.zeros(0, dtype=np.int64)
        self._flat = np.zeros(1 << 16, dtype=np.uint32)
        self._ends = np.zeros(1, dtype=np.int64)
        self._bytes = 0

    def _fresh(self, words: list[str]) -> list:
        """What belongs to each of these words, which no rule splits."""
        raise NotImplementedError

    def _known(self, number: int):
        """What belongs to the word with this number, as ``_fresh`` gives it."""
        return self._flat[self._ends[number] : self._ends[number + 1]].tolist()

    def _together(self, letters, signs):
        """What belongs to a word, from what belongs to its two parts."""
        return letters + signs

    def _compute(self, words: list[str]) -> list:
        """What belongs to each of these new words.  Punctuation behind letters is looked up on its own."""
        first = len(self._numbers) - len(words)
        parts: list[tuple[int, int] | None] = []
        for word in words:  # grows by the parts that are new themselves
            letters = word.rstrip(PUNCTUATION)
            split = letters != word and letters[-1:].isalpha()
            parts.append((self._numbers[letters], self._numbers[word[len(letters) :]]) if split else None)
        fresh = iter(self._fresh([w for w, part in zip(words, parts, strict=True) if part is None]))
        own = [next(fresh) if part is None else None for part in parts]
        found = lambda number: own[number - first] if number >= first else self._known(number)
        return [x if part is None else self._together(*map(found, part)) for x, part in zip(own, parts, strict=True)]

    def _joined(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What belongs to the words with these numbers, one after another, and where each word's part ends."""
        lengths = self._ends[words + 1] - self._ends[words]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        return self._flat[np.arange(total) + np.repeat(self._ends[words + 1] - ends, lengths)], np.concatenate([[0], ends])

    def _forget_rare(self) -> np.ndarray:
        """Keep the most frequent words that fill a quarter of the memory; returns their former numbers."""
        words = list(self._numbers)
        order = np.argsort(-self._uses, kind="stable")
        sizes = _WORD_BYTES + 2 * np.fromiter(map(len, words), np.int64, len(words)) + 4 * np.diff(self._ends)
        filled = np.cumsum(sizes[order])
        kept = order[filled <= self._memo_bytes // 4]
        self._flat, self._ends = self._joined(kept)
        self._uses = self._uses[kept]
        self._bytes = int(sizes[kept].sum())
        self._numbers = _Numbering()
        self._numbers.update((words[old], new) for new, old in enumerate(kept.tolist()))
        return kept

    def _learn(self) -> None:
        """Compute what belongs to the words met since the last call."""
        fresh = self._numbers.fresh
        if not fresh:
            return
        computed = self._compute(fresh)
        self._numbers.fresh = []
        lengths = np.fromiter(map(len, computed), np.int64, len(computed))
        begin = int(self._ends[-1])
        end = begin + int(lengths.sum())
        if end > len(self._flat):
            self._flat = np.concatenate([self._flat[:begin], np.zeros(max(end, begin + (begin >> 1)) - begin, np.uint32)])
        self._flat[begin:end] = np.fromiter(chain.from_iterable(computed), np.uint32, end - begin)
        self._ends = np.concatenate([self._ends, begin + np.cumsum(lengths)])
        self._bytes += _WORD_BYTES * len(fresh) + 2 * sum(map(len, fresh)) + 4 * (end - begin)

    def _look_up(self, cut: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The number of every word of these texts, and how many words each text has."""
        if self._bytes > self._memo_bytes:
            self._forget_rare()
        counts = np.fromiter(map(len, cut), np.int64, len(cut))
        words = np.fromiter(map(self._numbers.__getitem__, chain.from_iterable(cut)), np.int64, int(counts.sum()))
        self._learn()
        uses = np.bincount(words, minlength=len(self._numbers))
        uses[: len(self._uses)] += self._uses
        self._uses = uses
        return words, counts


def in_chunks(texts: list[str]) -> Iterable[list[str]]:
    """``texts`` in lists of about ``CHUNK_CHARS`` characters."""
    begin = size = 0
    for at, text in enumerate(texts):
        size += len(text)
        if size >= CHUNK_CHARS or at == len(texts) - 1:
            yield texts[begin : at + 1]
            begin, size = at + 1, 0


class WordEncoder(WordMemo):
    """Encodes texts to the ids that ``Tokenizer.encode(text, add_special_tokens=False)`` gives."""

    def __init__(self, path: str, memo_bytes: int = MEMO_BYTES) -> None:
        from tokenizers import Tokenizer

        super().__init__(memo_bytes)
        self._tokenizer = Tokenizer.from_file(path)
        # A vocabulary that keeps spaces puts each one at the front of the word behind it.
        self._keeps_spaces = len(self._ids(" a")) != len(self._ids("a")) or self._ids(" a") != self._ids("a")
        self._ignores_case = self._ids(ascii_uppercase) == self._ids(ascii_lowercase)
        self._written = byte_characters() | {0: "\0"}
        self._merges_letters = self._letters_stay_whole()

    def _letters_stay_whole(self) -> bool:
        """Whether a word of letters alone reaches the vocabulary's merges in one piece, written byte by byte."""
        cutter, normalizer = self._tokenizer.pre_tokenizer, self._tokenizer.normalizer
        added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        if cutter is None or any(map(str.isalpha, added)) or normalizer and normalizer.normalize_str("a\0b") != "a\0b":
            return False
        word = " " * self._keeps_spaces + "".join(filter(str.isalpha, map(chr, range(sys.maxunicode + 1))))
        return [piece for piece, _ in cutter.pre_tokenize_str(word)] == [self._in_bytes(word)]

    def _in_bytes(self, text: str) -> str:
        """``text`` as a byte-level vocabulary writes it, but for zeros, which stay."""
        return text.encode().decode("latin-1").translate(self._written)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _fresh(self, words: list[str]) -> list[list[int]]:
        # Words of letters alone go straight to the merges: cutting them as texts would take twice as long as that.
        lettered = [word for word in words if word.removeprefix(" ").isalpha()] if self._merges_letters else []
        normalizer, merge = self._tokenizer.normalizer, self._tokenizer.model.tokenize
        plain = normalizer.normalize_str("\0".join(lettered)) if normalizer else "\0".join(lettered)
        forms = zip(lettered, plain.split("\0"), self._in_bytes(plain).split("\0"), strict=False)
        ids = {word: [token.id for token in merge(written)] for word, normal, written in forms if normal.removeprefix(" ").isalpha()}
        others = [word for word in words if word not in ids]
        ids.update(zip(others, (x.ids for x in self._tokenizer.encode_batch_fast(others, add_special_tokens=False)), strict=True))
        return [ids[word] for word in words]

    def _words(self, text: str) -> list[str]:
        if self._keeps_spaces:
            return spaced_words(text, " \n")
        # Lower-casing ASCII letters first leaves fewer distinct words; the tokenizer does the rest.
        return (text.encode().lower().decode() if self._ignores_case and "<|" not in text else text).replace("\n", " ").split(" ")

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers; a null text counts as empty."""
        out: list[np.ndarray] = []
        for chunk in in_chunks([t or "" for t in texts]):
            words, counts = self._look_up([self._words(t) for t in chunk])
            ids, ends = self._joined(words)
            out += np.split(ids, ends[np.cumsum(counts)][:-1])
        return out


@lru_cache(maxsize=1)
def encoder(path: str, memo_bytes: int = MEMO_BYTES) -> WordEncoder:
    """This worker's encoder for one tokenizer file, kept between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path, memo_bytes)


def with_end_token(ids: Iterable[np.ndarray], end_id: int) -> list[np.ndarray]:
    """Each document's ids followed by ``end_id``."""
    tail = np.array([end_id], dtype=np.uint32)
    return [np.concatenate([x, tail]) for x in ids]
