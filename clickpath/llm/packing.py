"""Pack tokenized documents into fixed-length training sequences.

Documents are spread over small groups, and each group is packed by best-fit
decreasing.  Dual-feasible functions bound from below how many sequences a group
needs.  A group that meets its bound keeps its full sequences and passes on only
its emptiest one; a group with a gap passes on every sequence that has room.
Passed-on documents are dealt to new, fewer groups and packed again.

Documents in a training order are grouped with their neighbours, and sequences are numbered
by their first token, so the sequences follow that order too.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.llm.stored import stored, widened
from clickpath.llm.tokens import MEMO_BYTES, encoder, tokenizer_file, with_end_token
from clickpath.llm.workers import in_slices
from clickpath.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Pieces per group; a group is packed in one go by one task.
GROUP_ROWS = 2_500
ROUNDS = 5

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Pieces that a document can have; they are numbered together with its place.
_MOST_PIECES = 1 << 24


def cut_points(tokens: int, capacity: int) -> list[int]:
    """Starts of a document's pieces: whole sequences at its end, any rest in front."""
    rest = tokens % capacity
    return [0, *range(rest, tokens, capacity)] if rest else list(range(0, tokens, capacity))


def token_pieces(
    documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID, memo_bytes: int = MEMO_BYTES, with_ids: bool = False
) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens of each row's text and end token.

    A null or empty text is a single end token.  Repeated rows stay repeated.  A column
    ``place`` of ``documents`` becomes the pieces' own, ``with_ids`` adds their token ids, and
    ``memo_bytes`` is what a worker may remember of words.
    """
    placed = "place" in documents.columns
    added = ", place long" * placed + ", ids array<int>" * with_ids
    kinds = [*_PIECE_TYPES, *[pa.int64()] * placed, *[pa.list_(pa.int32())] * with_ids]
    names = [field.split()[0] for field in (PIECES + added).split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, memo_bytes).encode
        for batch in in_slices(batches):
            rows = []
            places = batch["place"].to_pylist() if placed else [None] * len(batch)
            for doc, place, ids in zip(batch["doc_id"].to_pylist(), places, with_end_token(encode(batch["text"].to_pylist()), end_id), strict=True):
                starts = cut_points(len(ids), capacity)
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                    own = [place * _MOST_PIECES + piece] if placed else []
                    rows.append((doc, piece, a, b - a, zlib.crc32(ids[a:b].astype("<u4").tobytes()), *own, *[ids[a:b].astype(np.int32)] * with_ids))
            columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)], names=names)

    return documents.select(F.col("doc_id").cast("long"), "text", *["place"] * placed).mapInArrow(cut, PIECES + added)


_PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each length; longest first, into the fullest bin with room."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room for exactly r tokens
    opened = 0
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        if fits := rooms >> length:
            room = length + (fits & -fits).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, opened
            opened += 1
        bins[at], offsets[at] = chosen, capacity - room
        if left := room - length:
            by_room[left].append(chosen)
            rooms |= 1 << left
    return bins, offsets


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can go below, from two families of dual-feasible functions."""
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.float64)
    sizes = np.arange(capacity + 1)
    # Lengths below t count nothing, those above capacity - t a whole bin, the rest their share.
    mass = np.concatenate([[0], np.cumsum(counts * sizes)])
    number = np.concatenate([[0], np.cumsum(counts)])
    t = np.arange(capacity // 2 + 1)
    shares = (number[-1] - number[capacity - t + 1]) + (mass[capacity - t + 1] - mass[t]) / capacity
    best = float(shares.max())
    # Shares rounded down to multiples of 1/k, exact multiples of 1/(k + 1) kept.
    for k in range(1, 9):
        scaled = (k + 1) * sizes
        rounded = np.where(scaled % capacity == 0, sizes / capacity, (scaled // capacity) / k)
        best = max(best, float((counts * rounded).sum()))
    return int(np.ceil(best - 1e-6))


def _pack_group(capacity: int, last: bool):
    def pack(group: pa.Table) -> pa.Table:
        lengths = group["length"].to_numpy().astype(np.int64)
        bins, offsets = best_fit_decreasing(lengths, capacity)
        fill = np.bincount(bins, weights=lengths).astype(np.int64)
        if last:
            again = np.zeros(len(fill), bool)
        elif len(fill) == fewest_bins(lengths, capacity):
            again = (np.arange(len(fill)) == fill.argmin()) & (fill < capacity)
        else:
            again = fill < capacity
        first = np.full(len(fill), np.iinfo(np.int64).max)
        np.minimum.at(first, bins, group["place"].to_numpy())
        for name, values in (("sequence_id", first[bins]), ("offset", offsets), ("again", again[bins])):
            group = group.append_column(name, pa.array(values))
        return group

    return pack


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_rows: int = GROUP_ROWS, rounds: int = ROUNDS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each row's ``length`` tokens.

    Every row is placed once; no sequence holds more than ``capacity`` tokens, and
    its rows follow each other without gaps.  Other columns pass through unless
    they are called bucket, again, sequence_id or offset.

    A column ``place`` of different numbers, where there is one, is kept as order: pieces
    meet their neighbours, and a sequence's id is the smallest place in it.
    """
    ordered = "place" in pieces.columns
    pieces = pieces.drop("bucket", "again", "sequence_id", "offset")
    waiting = stored(pieces if ordered else pieces.withColumn("place", F.monotonically_increasing_id()), "pieces")
    schema = widened(waiting.schema, "bucket long, sequence_id long, offset long, again boolean")
    end = (waiting.agg(F.max("place")).first()[0] or 0) + 1 if ordered else 0
    placed: list[DataFrame] = []
    for turn in range(rounds):
        buckets = max(-(-waiting.count() // group_rows), 1)
        last = buckets == 1 or turn == rounds - 1
        bucket = F.pmod(F.xxhash64(F.lit(turn), "place"), F.lit(buckets))
        if ordered:  # whole sequences need no neighbours, so a very long document is spread
            bucket = F.when(F.col("length") == capacity, bucket).otherwise(F.floor(F.col("place") / float(end) * buckets).cast("long"))
        packed = stored(waiting.withColumn("bucket", bucket).groupBy("bucket").applyInArrow(_pack_group(capacity, last), schema), "packed")
        placed.append(packed.filter(~F.col("again")))
        if last:
            break
        waiting = packed.filter("again").drop("bucket", "sequence_id", "offset", "again")
    return reduce(DataFrame.unionByName, placed).drop("bucket", "again", *[] if ordered else ["place"])


def _in_files(documents: DataFrame) -> DataFrame:
    """``documents`` where each row's file and place in it are known; written first if they come from no file."""
    try:
        documents.select("_metadata.file_name", "_metadata.row_index")
    except AnalysisException:
        return stored(documents, "ordered-documents")
    return documents


def pack_in_order(documents: DataFrame, tokenizer: str | None = None, memo_bytes: int = MEMO_BYTES, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with its token ``ids``.

    ``documents`` are in training order: the rows of the Parquet files that they are read
    from, file by file, or else as Spark writes them.  Sorted by sequence_id, the result follows it but for neighbours within
    some ``group_rows`` pieces, which are packed together.  A document may occur several times.
    """
    named = _in_files(documents).select("doc_id", "text", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = named.groupBy("file").agg(F.max("row").alias("rows"))  # one row per file
    starts = stored(files.select("file", F.coalesce(F.sum(F.col("rows") + 1).over(before), F.lit(0)).alias("start")), "file-starts")
    placed = named.join(starts, "file").select("doc_id", "text", (F.col("start") + F.col("row")).alias("place"))
    pieces = stored(token_pieces(placed, tokenizer or tokenizer_file("byte_bpe_50k.json"), memo_bytes=memo_bytes, with_ids=True), "token-pieces")
    return pack(pieces.drop("ids"), group_rows=group_rows).join(pieces.select("place", "ids"), "place").drop("place")


def sequences(documents: DataFrame, placed: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """The packed training sequences themselves: sequence_id and its token ids in order.

    ``documents`` must have unique doc_ids, and ``placed`` come from them.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = with_end_token(encoder(tokenizer).encode(batch["text"].to_pylist()), end_id)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.list_(pa.int64()))], names=["doc_id", "ids"])

    tokens = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<long>")
    parts = placed.join(tokens, "doc_id").select(
        "sequence_id", F.struct("offset", F.slice("ids", F.col("start").cast("int") + 1, F.col("length").cast("int")).alias("ids")).alias("part")
    )
    ordered = F.transform(F.sort_array(F.collect_list("part")), lambda part: part["ids"])
    return parts.groupBy("sequence_id").agg(F.flatten(ordered).alias("ids"))


def pack_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    return pack(token_pieces(documents, tokenizer or tokenizer_file("byte_bpe_50k.json")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
