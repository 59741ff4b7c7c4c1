"""Find near-duplicate documents: word-shingle sets with a Jaccard similarity of 0.8 or more.

1. Every text becomes a set of four-word shingles and a SetSketch of it; equal sets
   count as one from here on.
2. Sets whose sketches agree in all registers of a band share a bucket.  Each is
   compared with its buckets' first sets: the sketches rule out most pairs by their
   likelihood, and the full sets decide the rest.
3. Buckets whose sets aren't all connected by then are compared in full, block by
   block, so no link is missed; each block returns only as many links as it has sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.links import components
from clickpath.llm.setsketch import REGISTERS, may_reach, sketch
from clickpath.llm.shingles import SHINGLE_WORDS, shingle_sets
from clickpath.llm.stored import beside_other_columns, stored
from clickpath.llm.workers import in_slices
from clickpath.sources.tables import read_table

#: Smallest similarity of a link, in percent.
SIMILARITY = 80
#: Registers that must agree; at a similarity of 0.8 one of 42 bands of 6 does so in all but 3 of a million pairs.
BAND = 6
#: Sets that one task compares with as many others at once.
BLOCK = 512


def _sketches(documents: DataFrame, words: int) -> DataFrame:
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sizes, keys, registers = [], [], []
            for hashes in shingle_sets(batch["text"].to_pylist(), words):
                sizes.append(len(hashes))
                keys.append(blake2b(hashes.tobytes(), digest_size=16).digest() if len(hashes) else None)
                registers.append(sketch(hashes).tobytes() if len(hashes) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(registers, pa.binary())],
                names=["doc_id", "n_shingles", "set_key", "registers"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        summarise, "doc_id long, n_shingles long, set_key binary, registers binary"
    )


def _full_sets(documents: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """The sorted shingle hashes of the wanted documents, as bytes."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sets = pa.array([s.tobytes() for s in shingle_sets(batch["text"].to_pylist(), words)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], sets], names=["id", "shingles"])

    texts = documents.select(F.col("doc_id").cast("long"), "text").join(wanted.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    return texts.mapInArrow(hashed, "id long, shingles binary")


def _matrix(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(-1, REGISTERS)


def _likely(pairs: DataFrame, similarity: int) -> DataFrame:
    """Pairs (a, b) that their sketches don't rule out."""

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                sizes = batch["size_a"].to_numpy(), batch["size_b"].to_numpy()
                yield batch.loc[may_reach(_matrix(batch["registers_a"]), _matrix(batch["registers_b"]), *sizes, similarity / 100), ["a", "b"]]

    return pairs.mapInPandas(judge, "a long, b long")


def _confirmed(pairs: DataFrame, similarity: int) -> DataFrame:
    """Pairs (a, b) whose full sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            linked = []
            for a, b in zip(batch["shingles_a"], batch["shingles_b"], strict=True):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([a, b]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                linked.append(100 * common >= similarity * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return pairs.mapInArrow(compare, "a long, b long")


def _beside(pairs: DataFrame, facts: DataFrame) -> DataFrame:
    """``pairs`` with the other columns of ``facts`` for both ends, as name_a and name_b."""
    for end in "ab":
        pairs = pairs.join(facts.select(F.col("id").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in facts.columns if c != "id")), end)
    return pairs


def similar_sets(sets: list[np.ndarray], split: int, similarity: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) of all linked pairs of ``sets``; with ``split``, only pairs across that place.

    Only shingles that several sets hold can be common; they are counted in slices by matrix products.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    shingles, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(len(sets)), sizes)
    shared = counts > 1
    number = np.cumsum(shared) - 1
    keep = shared[places]
    owners, places = owners[keep], number[places[keep]]
    order = np.argsort(places, kind="stable")
    owners, places = owners[order], places[order]
    common = np.zeros((split or len(sets), len(sets) - split), np.float32)
    for first in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(places, [first, first + 4096])
        held = np.zeros((len(sets), 4096), np.float32)
        held[owners[a:b], places[a:b] - first] = 1
        common += held[: split or None] @ held[split:].T
    union = sizes[: split or None, None] + sizes[None, split:] - common
    i, j = np.nonzero(100 * common >= similarity * union)
    j = j + split
    return i[i < j], j[i < j]


def spanning(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> pd.DataFrame:
    """Links (a, b) that connect what the pairs (i, j) of places in ``ids`` connect; fewer than ids."""
    roots = np.arange(len(ids))
    while True:  # each turn hooks larger roots to smaller ones and shortens the paths
        a, b = roots[i], roots[j]
        if (a == b).all():
            break
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    linked = roots != np.arange(len(ids))
    return pd.DataFrame({"a": ids[linked], "b": ids[roots[linked]]})


def _compare_blocks(similarity: int):
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["block", "id"])
        blocks = group["block"].to_numpy()
        split = int(np.searchsorted(blocks, blocks[-1])) if group["first"].iloc[0] != group["second"].iloc[0] else 0
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        return spanning(group["id"].to_numpy(), *similar_sets(sets, split, similarity))

    return compare


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document.

    ``component_id`` is the smallest doc_id that links lead to; ``kept`` marks that
    document.  Null, empty and blank texts have no shingles and stand alone; so does
    a null doc_id.  Rows that repeat a doc_id should carry the same text.
    """
    sketches = stored(_sketches(documents, words), "sketches")
    first = F.min(F.struct("doc_id", "n_shingles", "registers"))
    classes = stored(
        sketches.filter("set_key is not null and doc_id is not null").groupBy("set_key").agg(first.alias("first")).select("set_key", "first.*"),
        "text-classes",
    )
    facts = classes.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), "registers")
    keys = [F.xxhash64(F.lit(k), F.substring("registers", k * BAND + 1, BAND)) for k in range(REGISTERS // BAND)]
    banded = facts.select("id", F.explode(F.array(*keys)).alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.min("id").alias("leader"), F.count("*").alias("members")).filter("members > 1")
    members = stored(banded.join(stored(shared, "buckets"), "bucket"), "bucket-members")
    sets = stored(_full_sets(documents, stored(members.select("id").distinct(), "compared"), words).dropDuplicates(["id"]), "shingle-sets")

    led = stored(members.filter("id <> leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct(), "led-pairs")
    likely = stored(_likely(_beside(led, facts), similarity), "likely-pairs")
    links = stored(_confirmed(_beside(likely, sets), similarity), "text-links")

    joined = members.join(components(links).withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    joined = stored(joined, "joined-members")
    torn = joined.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high").select("bucket")
    blocks = F.ceil(F.col("members") / BLOCK)
    dealt = (
        joined.join(stored(torn, "torn-buckets"), "bucket")
        .withColumn("block", F.pmod(F.xxhash64("id"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("id", "bucket", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    )
    compared = dealt.join(sets, "id").groupBy("bucket", "first", "second").applyInPandas(_compare_blocks(similarity), "a long, b long")
    found = components(links.union(compared)).withColumnRenamed("node", "first_id")

    class_ids = classes.select("set_key", F.col("doc_id").alias("first_id")).join(found, "first_id", "left")
    class_ids = stored(class_ids.select("set_key", F.coalesce("component", "first_id").alias("component_id")), "class-components")
    labelled = sketches.join(class_ids, "set_key", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return labelled.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(documents: DataFrame, words: int = 5) -> DataFrame:
    """``documents`` with one row of each group of near duplicates, that with the smallest doc_id.

    Rows are told apart by a number of their own, so a doc_id may be null, repeat, or stand for several texts.
    """
    return beside_other_columns(documents, ["doc_id", "text"], lambda docs: _first_of_groups(docs, words))


def _first_of_groups(documents: DataFrame, words: int) -> DataFrame:
    numbered = stored(documents.withColumn("row_", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates(numbered.select(F.col("row_").alias("doc_id"), "text"), words).select(F.col("doc_id").alias("row_"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_")).alias("first")
    chosen = stored(groups.join(numbered.select("row_", "doc_id"), "row_").groupBy("component_id").agg(first).select("first.row_"), "chosen-rows")
    return numbered.join(chosen, "row_", "left_semi")


def text_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
