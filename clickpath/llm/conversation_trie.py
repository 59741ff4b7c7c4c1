"""The tree of beginnings that conversations share, and what sharing them saves.

Conversations of a family (``FAMILY`` neighbouring ids) start with turns of its first
one.  Once they are rebuilt so:

1. Equal conversations collapse into one weighted sequence with a list of its members.
2. Sequences that only begin another one are dropped by an anti-join; the rest are the
   leaves of the tree.
3. Every beginning of a sequence is a node; summing weights over them gives its members.

A beginning is known by the exclusive or of its turns' hashes, each mixed with its place.
That can be carried from one stretch of a conversation to the next, so a conversation of
any length is spread over tasks, and no text is compared or moved again.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.llm.stored import stored
from clickpath.sources.tables import read_table

#: Conversations whose ids fall into the same span of this length share their start.
FAMILY = 5
#: Turns taken from the family's first conversation: the checksum of the id, modulo this.
SHARED = 9

_STRETCH = ["conv_id", "stretch"]
_NODE = ["depth", "hash_a", "hash_b"]
_NO_ENDS = sha256().hexdigest()


def _zero_if_null(column: Column) -> Column:
    return F.coalesce(column, F.lit(0).cast("long"))


def _numbered_turns(messages: DataFrame) -> DataFrame:
    """Every turn's stretch, number in its conversation, content hashes and text length."""
    text = messages.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = ["conv_id", "turn", "role", "text"]
    # Ids given to sorted ranges rise over the whole table; their upper bits number the ranges.
    ranked = text.filter("conv_id is not null").repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    hashes = (F.xxhash64(F.lit(salt), "role", "text").alias(name) for salt, name in ((1, "content_a"), (2, "content_b")))
    turns = ranked.select("conv_id", F.shiftright("place", 33).alias("stretch"), "place", *hashes, F.octet_length("text").cast("long").alias("bytes"))
    turns = stored(turns, "conversation-turns")
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = turns.groupBy(*_STRETCH).agg(F.count("*").alias("turns")).withColumn("before", _zero_if_null(F.sum("turns").over(earlier)))
    within = F.row_number().over(Window.partitionBy(*_STRETCH).orderBy("place"))
    return turns.withColumn("number", within).join(counts, _STRETCH).withColumn("number", F.col("before") + F.col("number")).drop("place", "before", "turns")


def _rebuilt(messages: DataFrame) -> DataFrame:
    """The turns of every rebuilt conversation at their new ``depth``, behind a root at depth 0."""
    turns = stored(_numbered_turns(messages), "numbered-turns")
    first = F.col("conv_id") - F.col("conv_id") % FAMILY
    shared = F.crc32(F.col("conv_id").cast("string").cast("binary")) % SHARED
    stretches = turns.groupBy(*_STRETCH).agg(F.max("number").alias("turns"))
    lengths = stretches.groupBy("conv_id").agg(F.max("turns").alias("turns"))
    starts = lengths.filter(F.col("conv_id") == first).select(F.col("conv_id").alias("first"), F.col("turns").alias("offered"))
    plans = lengths.select("conv_id", first.alias("first"), shared.alias("shared")).join(starts, "first", "left")
    plans = stored(plans.withColumn("taken", F.least("shared", _zero_if_null(F.col("offered")))), "conversation-plans")

    own = turns.join(stretches.select(*_STRETCH).join(plans, "conv_id"), _STRETCH).filter("number > shared")
    own = own.withColumn("depth", F.col("number") - F.col("shared") + F.col("taken"))
    offered = turns.filter((F.col("conv_id") == first) & (F.col("number") < SHARED)).withColumnRenamed("conv_id", "first")
    taken = offered.drop("stretch").join(plans.select("first", "conv_id", "taken"), "first").filter("number <= taken")
    columns = ["conv_id", "stretch", "depth", "content_a", "content_b", "bytes"]
    before = F.lit(-1).cast("long")
    roots = plans.select("conv_id", before.alias("stretch"), *(F.lit(0).cast("long").alias(c) for c in columns[2:]))
    return own.select(columns).union(taken.withColumns({"stretch": before, "depth": F.col("number").cast("long")}).select(columns)).union(roots)


def _digests(ended: DataFrame) -> DataFrame:
    """SHA-256 of the ids of all conversations that end at each node, in order.

    Neighbouring ids are joined first, so that few rows remain of a node where very many end.
    """

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.astype({"conv_id": "str"}).assign(first=batch["conv_id"]).groupby(_NODE, sort=False, as_index=False).agg(first=("first", "first"), ids=("conv_id", ",".join))

    def digested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, sha256()
        for batch in batches:
            done = []
            for *own, ids in batch[[*_NODE, "ids"]].itertuples(index=False):
                if own == node:
                    digest.update(b",")
                elif node is not None:
                    done.append((*node, digest.hexdigest()))
                if own != node:
                    node, digest = own, sha256()
                digest.update(ids.encode())
            yield pd.DataFrame(done, columns=[*_NODE, "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*_NODE, "ends_sha256"])

    key = "depth long, hash_a long, hash_b long"
    parts = ended.repartitionByRange(*_NODE, "conv_id").sortWithinPartitions(*_NODE, "conv_id").select(*_NODE, "conv_id")
    parts = parts.mapInPandas(joined, f"{key}, first long, ids string")
    return parts.repartition(*_NODE).sortWithinPartitions(*_NODE, "first").mapInPandas(digested, f"{key}, ends_sha256 string")


def shared_beginnings(messages: DataFrame) -> DataFrame:
    """One row per node of the tree of rebuilt conversations.

    ``messages`` has conv_id, turn, role and text.  Turns are in order of turn, a null one
    first, then of role and text; null roles and texts are empty, and rows that repeat a
    turn count each.  Conversation c takes its first turns from the first one of its
    family, as many as the checksum of c says, and its own turns behind that many.

    A node is a distinct sequence of first turns, from the root without any.  Returned are
    its smallest member ``conv_id``, ``depth``, ``parent_conv_id`` (null for the root), the
    numbers of members ``n_convs``, of children and of leaves below it, ``saved_tokens``
    (over the nodes below and itself, the bytes of the last text times the members but
    one) and ``ends_sha256`` of the ids of members that end there.

    Rows without a conv_id belong to no conversation; a table without any other rows has no
    nodes.
    """
    mixed = {name: F.when(F.col("depth") == 0, 0).otherwise(F.xxhash64("depth", f"content_{side}", "bytes")) for name, side in (("mix_a", "a"), ("mix_b", "b"))}
    upto = Window.partitionBy(*_STRETCH).orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    turns = _rebuilt(messages).withColumns(mixed).drop("content_a", "content_b")
    turns = stored(turns.withColumns({"hash_a": F.bit_xor("mix_a").over(upto), "hash_b": F.bit_xor("mix_b").over(upto)}), "rebuilt-turns")

    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = turns.groupBy(*_STRETCH).agg(F.bit_xor("mix_a").alias("all_a"), F.bit_xor("mix_b").alias("all_b"), F.max("depth").alias("last"))
    carried = {f"carried_{side}": _zero_if_null(F.bit_xor(f"all_{side}").over(earlier)) for side in "ab"}
    stretches = stored(stretches.withColumns(carried), "turn-stretches")
    ended = stretches.groupBy("conv_id").agg(F.max("last").alias("depth"), F.bit_xor("all_a").alias("hash_a"), F.bit_xor("all_b").alias("hash_b"))
    ended = stored(ended, "conversation-ends")
    sequences = stored(ended.groupBy(*_NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight")), "distinct-conversations")

    own = stretches.join(sequences.select("conv_id", "weight", F.col("depth").alias("length")), "conv_id").select(*_STRETCH, "carried_a", "carried_b", "weight", "length")
    whole = {f"hash_{side}": F.col(f"hash_{side}").bitwiseXOR(F.col(f"carried_{side}")) for side in "ab"}
    prefixes = turns.join(own, _STRETCH).withColumns(whole)
    above = {f"above_{side}": F.col(f"hash_{side}").bitwiseXOR(F.col(f"mix_{side}")) for side in "ab"}
    prefixes = stored(prefixes.withColumns(above).drop("carried_a", "carried_b", "mix_a", "mix_b"), "conversation-prefixes")

    begun = prefixes.filter("depth < length").select(*_NODE).distinct()
    leaves = stored(sequences.join(begun, _NODE, "left_anti").select("conv_id"), "trie-leaves")
    paths = stored(prefixes.join(own.select(*_STRETCH).join(leaves, "conv_id"), _STRETCH, "left_semi").select(*_STRETCH, *_NODE), "trie-paths")
    facts = [F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), *(F.max(c).alias(c) for c in ("above_a", "above_b", "bytes"))]
    below = paths.groupBy(*_NODE).agg(F.count("*").alias("n_leaves"), F.min("conv_id").alias("leaf"))
    nodes = stored(prefixes.groupBy(*_NODE).agg(*facts).join(below, _NODE), "trie-nodes")

    # Each node's saving lies on the path to one of its leaves; summed from there up, every path brings its part to the nodes on it.
    saving = nodes.select(F.col("leaf").alias("conv_id"), "depth", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saving"))
    onward = Window.partitionBy(*_STRETCH).orderBy(F.col("depth").desc()).rowsBetween(Window.unboundedPreceding, 0)
    savings = stored(paths.join(saving, ["conv_id", "depth"], "left").withColumn("saving", _zero_if_null(F.col("saving"))), "trie-savings")
    later = Window.partitionBy("conv_id").orderBy(F.col("stretch").desc()).rowsBetween(Window.unboundedPreceding, -1)
    rest = savings.groupBy(*_STRETCH).agg(F.sum("saving").alias("all")).select(*_STRETCH, _zero_if_null(F.sum("all").over(later)).alias("rest"))
    summed = savings.withColumn("saving", F.sum("saving").over(onward)).join(rest, _STRETCH)
    saved = summed.groupBy(*_NODE).agg(F.sum(F.col("saving") + F.col("rest")).alias("saved_tokens"))

    children = nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("above_a").alias("hash_a"), F.col("above_b").alias("hash_b"))
    known = stored(nodes.join(saved, _NODE).join(children.agg(F.count("*").alias("n_children")), _NODE, "left").join(_digests(ended), _NODE, "left"), "trie-facts")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("hash_a").alias("above_a"), F.col("hash_b").alias("above_b"), F.col("conv_id").alias("parent_conv_id"))
    return known.join(parents, ["depth", "above_a", "above_b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", _zero_if_null(F.col("n_children")).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256"),
    )


def conversation_beginnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree of beginnings of all conversations."""
    return shared_beginnings(read_table(spark, data_dir, "conversations"))
