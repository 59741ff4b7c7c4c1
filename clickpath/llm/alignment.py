"""Which tokens of two tokenizers stand for each other, counted over a whole corpus.

Both tokenizers cut the same text.  Wherever a token of each ends at the same byte, the
two are linked.  How often a pair of ids is linked anywhere is counted outside memory:

1. While documents are read, their links go to runs: sorted by the second tokenizer's
   id, cut into parts by the last bits of that id, packed with zstd.
2. The runs of each part are merged through a heap, which adds up every pair's links.
3. In the same order, an id's most frequent partner is known once its pairs have passed,
   and each run hands its documents what their pairs count.

A part with many runs is split between tasks by runs, so neither a frequent word nor a
large corpus ends up in one task.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.stored import stored
from clickpath.llm.tokens import PUNCTUATION, WordMemo, byte_characters, in_chunks, spaced_words, tokenizer_file
from clickpath.sources.tables import read_table

#: Parts by the last four bits of the second id.
PARTS = 16
#: Links that a task gathers before it writes them as runs.
RUN_LINKS = 2_000_000
#: Packed bytes of runs that one task merges.
MERGE_BYTES = 16 << 20
MEMO_BYTES = 96 << 20

ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, part int, run binary"


def byte_level_tokens(tokenizer) -> list[bytes]:
    """The bytes of every token of a byte-level vocabulary, by id."""
    byte_of = {character: b for b, character in byte_characters().items()}
    return [bytes(byte_of[c] for c in tokenizer.id_to_token(i)) if i is not None else b"" for i in range(tokenizer.get_vocab_size())]


def piece_tokens(pieces) -> list[bytes]:
    """The bytes of every piece, by id."""
    return [bytes([int(text[3:5], 16)]) if pieces.is_byte(i) else text.replace("▁", " ").encode() for i, text in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))]


class WordAligner(WordMemo):
    """Aligns the tokens of texts word by word.

    No piece may hold a space or line feed behind another character, or punctuation behind
    a letter.  What belongs to a word: how many tokens each tokenizer gives it, then its
    links, with the second id in the upper 16 bits and the first id in the lower ones.
    """

    def __init__(self, byte_level_path: str, pieces_path: str, memo_bytes: int = MEMO_BYTES) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        super().__init__(memo_bytes)
        self._a, self._b = Tokenizer.from_file(byte_level_path), SentencePieceProcessor(model_file=pieces_path)
        self._a.encode_special_tokens = True
        self._a_bytes, self._b_bytes = byte_level_tokens(self._a), piece_tokens(self._b)
        if max(len(self._a_bytes), len(self._b_bytes)) > 1 << 16:
            raise ValueError("vocabularies of more than 65,536 tokens can't be aligned")
        crossing = re.compile(rf"\S |.\n|\n.|[^\W\d_][{re.escape(PUNCTUATION)}]", re.DOTALL)
        letter = lambda found: found[0].isalpha() or found[-1] not in PUNCTUATION
        if any(letter(found) for i, text in enumerate(self._b_bytes) if not self._b.is_control(i) and not self._b.is_unknown(i) for found in crossing.findall(text.decode(errors="replace"))):
            raise ValueError("pieces that reach across words can't be aligned")
        self._a_sizes, self._b_sizes = (np.fromiter(map(len, table), np.int64, len(table)) for table in (self._a_bytes, self._b_bytes))
        # Every id as text, with each sign that can follow it.
        self._names = [f"{i}{sign}" for i in range(max(len(self._a_bytes), len(self._b_bytes))) for sign in ",|;"]
        self._groups: list[str] = []

    def _forget_rare(self) -> np.ndarray:
        kept = super()._forget_rare()
        self._groups = [self._groups[number] for number in kept]
        return kept

    def _pieces(self, words: list[str]) -> list[list[int]]:
        """The second tokenizer's ids.  It puts a space in front of whatever it gets."""
        # Behind a line feed a word is cut as it is within a text; the space and the line feed go again.
        ids = self._b.encode([w[1:] if w[0] == " " and len(w) > 1 else "\n" + w for w in words], num_threads=1)
        return [own if w[0] == " " and len(w) > 1 else own[2:] for w, own in zip(words, ids, strict=True)]

    def _fresh(self, words: list[str]) -> list[tuple[list[int], str]]:
        spells = lambda ids, table, word: b"".join(map(table.__getitem__, ids)) == word.encode()
        a = [encoding.ids for encoding in self._a.encode_batch_fast(words, add_special_tokens=False)]
        b = self._pieces(words)
        spelled = [spells(x, self._a_bytes, word) and spells(y, self._b_bytes, word) for x, y, word in zip(a, b, words, strict=True)]
        found = iter(self._matched([x for x, ok in zip(a, spelled, strict=True) if ok], [y for y, ok in zip(b, spelled, strict=True) if ok]))
        return [next(found) if ok else ([0, 0], "") for ok in spelled]

    def _matched(self, a: list[list[int]], b: list[list[int]]) -> Iterator[tuple[list[int], str]]:
        """Numbers of tokens, links and groups of words, from both tokenizers' ids of each.

        Both spell the same bytes, so all words can be laid end to end.
        """
        counts = [np.fromiter(map(len, side), np.int64, len(side)) for side in (a, b)]
        a_ids, b_ids = (np.fromiter(chain.from_iterable(side), np.int64, int(n.sum())) for side, n in zip((a, b), counts, strict=True))
        if not len(a_ids):
            return
        a_ends, b_ends = np.cumsum(self._a_sizes[a_ids]), np.cumsum(self._b_sizes[b_ids])
        partners = np.searchsorted(b_ends, a_ends)
        a_last = b_ends[partners] == a_ends
        b_last = np.zeros(len(b_ids), bool)
        b_last[partners[a_last]] = True
        links = (b_ids[b_last] << 16 | a_ids[a_last]).tolist()
        # Tokens in order of their groups, the first tokenizer's in front, each with the sign behind it.
        group = np.concatenate([2 * (np.cumsum(a_last) - a_last), 2 * (np.cumsum(b_last) - b_last) + 1])
        named = np.concatenate([3 * a_ids + a_last, 3 * b_ids + 2 * b_last])[np.argsort(group, kind="stable")]
        names = list(map(self._names.__getitem__, named.tolist()))
        links_before = np.concatenate([[0], np.cumsum(a_last)[np.cumsum(counts[0]) - 1]]).tolist()
        at = 0
        for n_a, n_b, begin, end in zip(counts[0].tolist(), counts[1].tolist(), links_before[:-1], links_before[1:], strict=True):
            yield [n_a, n_b, *links[begin:end]], "".join(names[at : at + n_a + n_b])[:-1]
            at += n_a + n_b

    def _known(self, number: int) -> tuple[list[int], str]:
        return super()._known(number), self._groups[number]

    def _together(self, letters: tuple[list[int], str], signs: tuple[list[int], str]) -> tuple[list[int], str]:
        (a, groups_a), (b, groups_b) = letters, signs
        return ([a[0] + b[0], a[1] + b[1], *a[2:], *b[2:]], f"{groups_a};{groups_b}") if a[0] and b[0] else ([0, 0], "")

    def _compute(self, words: list[str]) -> list[list[int]]:
        computed = super()._compute(words)
        self._groups += [groups for _, groups in computed]
        self._bytes += sum(len(groups) for _, groups in computed)
        return [links for links, _ in computed]

    def align(self, texts: list[str | None]) -> Iterator[tuple[int, int, str, np.ndarray]]:
        """For each text, its numbers of tokens, its groups and its links.

        A text that is null or empty, or that the tokens don't spell, has none.
        """
        for chunk in in_chunks([t or "" for t in texts]):
            cut = [[w for w in spaced_words(" " + t, " \n") if w] if t else [] for t in chunk]
            words, counts = self._look_up(cut)
            flat, ends = self._joined(words)
            n_a, n_b = flat[ends[:-1]], flat[ends[:-1] + 1]
            at = 0
            for count in counts.tolist():
                own = slice(at, at + count)
                at += count
                if not count or not n_a[own].all():
                    yield 0, 0, "", np.zeros(0, np.uint32)
                    continue
                links = np.ones(ends[at] - ends[own.start], bool)
                starts = ends[own] - ends[own.start]
                links[starts] = links[starts + 1] = False
                groups = ";".join(map(self._groups.__getitem__, words[own].tolist()))
                yield int(n_a[own].sum()), int(n_b[own].sum()), groups, flat[ends[own.start] : ends[at]][links]


@lru_cache(maxsize=1)
def aligner(byte_level_path: str, pieces_path: str) -> WordAligner:
    """This worker's aligner, kept between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordAligner(byte_level_path, pieces_path)


def packed_runs(links: np.ndarray, documents: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Each part's number and packed run: pairs in order, with their documents and how often each holds them."""
    import zstandard

    keys = ((links.astype(np.uint64) >> 16) % PARTS) << 60 | links.astype(np.uint64) << 28 | documents.astype(np.uint64)
    keys, counts = np.unique(keys, return_counts=True)
    edges = np.searchsorted(keys, np.arange(1, PARTS, dtype=np.uint64) << 60)
    packer = zstandard.ZstdCompressor(level=1)
    for part, (own, times) in enumerate(zip(np.split(keys, edges), np.split(counts, edges), strict=True)):
        if len(own):
            columns = np.stack([own >> 28 & 0xFFFFFFFF, own & 0xFFFFFFF, times.astype(np.uint64)]).astype("<u4")
            yield part, packer.compress(columns.tobytes())


def unpacked(run: bytes) -> np.ndarray:
    """The run's pairs, documents and counts, as three rows."""
    import zstandard

    return np.frombuffer(zstandard.ZstdDecompressor().decompress(run), "<u4").reshape(3, -1)


def _first_of(values: np.ndarray) -> np.ndarray:
    """Where each stretch of equal values begins."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))


def _align(byte_level: str, pieces: str, run_links: int):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, kind) for name, kind in zip([f.split()[0] for f in ALIGNED.split(", ")], [pa.int64()] * 6 + [pa.string(), pa.int32(), pa.binary()], strict=True)])
        links: list[np.ndarray] = []
        first = gathered = 0

        def runs() -> pa.RecordBatch:
            owners = np.repeat(np.arange(len(links)), [len(x) for x in links])
            rows = [{"row": first, "part": part, "run": run} for part, run in packed_runs(np.concatenate(links), owners)]
            return pa.RecordBatch.from_pylist(rows, schema)

        for batch in batches:
            facts = []
            texts = aligner(byte_level, pieces).align(batch["text"].to_pylist())
            for row, doc_id, (n_a, n_b, groups, own) in zip(batch["row"].to_pylist(), batch["doc_id"].to_pylist(), texts, strict=True):
                first = first if links else row
                links.append(own)
                gathered += len(own)
                digest = sha256(groups.encode()).hexdigest() if groups else ""
                facts.append({"row": row, "doc_id": doc_id, "n_a": n_a, "n_b": n_b, "n_groups": len(own), "n_links": len(own), "groups_sha256": digest})
                if gathered >= run_links:
                    yield runs()
                    links, gathered = [], 0
            yield pa.RecordBatch.from_pylist(facts, schema)
        if links:
            yield runs()

    return align


def _merge(group: pd.DataFrame) -> pd.DataFrame:
    """Every pair's links in these runs, merged in the order of pairs."""

    def totals(run: bytes) -> Iterator[tuple[int, int]]:
        pairs, _, counts = unpacked(run)
        begins = _first_of(pairs)
        pairs, sums = pairs[begins], np.add.reduceat(counts.astype(np.int64), begins)
        for at in range(0, len(pairs), 1024):
            yield from zip(pairs[at : at + 1024].tolist(), sums[at : at + 1024].tolist(), strict=True)

    merged = groupby(heapq.merge(*map(totals, group["run"])), itemgetter(0))
    counted = np.array([(pair, sum(n for _, n in same)) for pair, same in merged], np.int64).reshape(-1, 2)
    return pd.DataFrame({"part": group["part"].iloc[0], "pair": counted[:, 0], "links": counted[:, 1]})


def _hand_back(runs: pd.DataFrame, counted: pd.DataFrame) -> pd.DataFrame:
    """What the pairs of each document in these runs count, and how many of them are their second id's most frequent."""
    out = []
    if len(runs):
        counted = counted.sort_values("pair")
        pairs, links = counted["pair"].to_numpy(), counted["links"].to_numpy()
        begins = _first_of(pairs >> 16)
        best = links == np.repeat(np.maximum.reduceat(links, begins), np.diff([*begins, len(pairs)]))
        for first, run in zip(runs["row"], runs["run"], strict=True):
            held, documents, times = unpacked(run)
            places, times = np.searchsorted(pairs, held), times.astype(np.int64)
            sums = np.zeros((2, int(documents.max()) + 1), np.int64)
            np.add.at(sums[0], documents, times * best[places])
            np.add.at(sums[1], documents, times * links[places])
            own = np.flatnonzero(sums[1])
            out.append(pd.DataFrame({"row": first + own, "n_best": sums[0, own], "count_sum": sums[1, own]}))
    return pd.concat(out) if out else pd.DataFrame({"row": [], "n_best": [], "count_sum": []}, dtype="int64")


def align_tokens(documents: DataFrame, byte_level: str, pieces: str, run_links: int = RUN_LINKS, merge_bytes: int = MERGE_BYTES) -> DataFrame:
    """How the tokens of each document's text (doc_id, text) in two vocabularies match.

    ``byte_level`` names a byte-level tokenizer file, which gets a space in front of the
    text, ``pieces`` a sentence-piece model, which adds one itself.  Strings of special
    tokens are plain text.  Per row: doc_id, n_a and n_b tokens, n_groups between common
    ends, n_links, n_best links whose count is the highest of their second id, count_sum
    over all links, and groups_sha256 of the groups' ids.

    Null and empty texts, and texts that tokens don't spell byte by byte, count 0 and have
    an empty digest.  Every row counts, repeated ones and those without doc_id too.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text").withColumn("row", F.monotonically_increasing_id())
    aligned = stored(rows.mapInArrow(_align(byte_level, pieces, run_links), ALIGNED), "aligned-tokens")
    runs = aligned.filter("run is not null").select("row", "part", "run")
    tasks = runs.groupBy("part").agg(F.ceil(F.sum(F.octet_length("run")) / merge_bytes).alias("tasks"))
    tasks = F.broadcast(stored(tasks, "merge-tasks"))  # a row for each of the few parts
    dealt = runs.join(tasks, "part").withColumn("task", F.pmod(F.xxhash64("row"), "tasks"))
    merged = dealt.groupBy("part", "task").applyInPandas(_merge, "part int, pair long, links long")
    counted = stored(merged.groupBy("part", "pair").agg(F.sum("links").alias("links")), "pair-links")
    served = counted.join(tasks, "part").select("part", "pair", "links", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1)).alias("task"))
    shares = dealt.groupBy("part", "task").cogroup(served.groupBy("part", "task")).applyInPandas(_hand_back, "row long, n_best long, count_sum long")
    sums = shares.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    none = F.lit(0).cast("long")
    return (
        aligned.filter("run is null")
        .join(sums, "row", "left")
        .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256")
    )


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the tokens of every document in a byte-level and in a sentence-piece vocabulary."""
    return align_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
