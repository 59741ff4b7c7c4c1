"""Token ids in Parquet files that allow selective reads.

Rows lie in doc_id order, ids in a dictionary-encoded list column.  Small row
groups and pages with indexes let a reader fetch a few documents' tokens, or only
the lengths and positions, without reading the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.llm.tokens import encoder, tokenizer_file, with_end_token
from clickpath.sources.tables import new_run_dir, read_table

END_ID = 1
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10

FILE_COLUMNS = "doc_id long, chunk int, chunk_start long, n_tokens long, ids array<int>"


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, files: int | None = None) -> None:
    """Encode whole texts and write them to ``path`` in ascending doc_id order.

    A null or empty text is a single end token.  ``chunk`` numbers the files in
    order and ``chunk_start`` counts the ids before a document in its file.  The
    folder must not exist yet.
    """
    spark = documents.sparkSession
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            ids = with_end_token(encoder(tokenizer).encode(batch["text"].to_pylist()), end_id)
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            ends = np.cumsum(lengths)
            flat = np.concatenate(ids).astype(np.int32) if ids else np.zeros(0, np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(flat))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["chunk"], pa.array(before + ends - lengths), pa.array(lengths), lists],
                names=["doc_id", "chunk", "chunk_start", "n_tokens", "ids"],
            )
            before += int(ends[-1]) if len(ends) else 0

    (
        documents.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(files, "doc_id")
        .sortWithinPartitions("doc_id")
        .withColumn("chunk", F.spark_partition_id())
        .mapInArrow(encode, FILE_COLUMNS)
        .write.option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.size", PAGE_BYTES)
        .option("parquet.dictionary.page.size", 1 << 20)
        .option("parquet.enable.dictionary", "true")
        .parquet(path)
    )


def read_positions(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start and n_tokens of every document; the ids themselves are not read.

    ``start`` counts the ids of all documents before it, over all files.
    """
    meta = spark.read.schema(FILE_COLUMNS).parquet(path).select("doc_id", "chunk", "chunk_start", "n_tokens")
    return meta.join(_chunk_starts(meta), "chunk").select("doc_id", (F.col("base") + F.col("chunk_start")).alias("start"), "n_tokens")


def _chunk_starts(tokens: DataFrame) -> DataFrame:
    """The ids in all files before each file; one row per file."""
    totals = tokens.groupBy("chunk").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("chunk", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))


def read_tokens(spark: SparkSession, path: str, first_doc: int | None = None, last_doc: int | None = None) -> DataFrame:
    """doc_id and ids; a range of doc_ids reads only the pages that hold it."""
    tokens = spark.read.schema(FILE_COLUMNS).parquet(path)
    if first_doc is not None:
        tokens = tokens.filter(F.col("doc_id") >= first_doc)
    if last_doc is not None:
        tokens = tokens.filter(F.col("doc_id") <= last_doc)
    return tokens.select("doc_id", "ids")


def checksums(spark: SparkSession, path: str) -> DataFrame:
    """Position, length and CRC-32 of every document's ids, read back from the files."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            flat, offsets = ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["chunk"], batch["chunk_start"], pa.array(np.diff(offsets).astype(np.int64)), pa.array(sums, pa.int64())],
                names=["doc_id", "chunk", "chunk_start", "n_tokens", "ids_crc32"],
            )

    tokens = spark.read.schema(FILE_COLUMNS).parquet(path)
    summed = tokens.select("doc_id", "chunk", "chunk_start", "ids").mapInArrow(
        digest, "doc_id long, chunk int, chunk_start long, n_tokens long, ids_crc32 long"
    )
    return summed.join(_chunk_starts(tokens), "chunk").select(
        "doc_id", (F.col("base") + F.col("chunk_start")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and report what the files hold."""
    path = new_run_dir(spark, "token-files")
    write_tokens(read_table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return checksums(spark, path)
