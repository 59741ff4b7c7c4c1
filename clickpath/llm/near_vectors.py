"""Link vectors of equal label whose cosine is 0.98 or more, through spherical-cap filters.

Filter directions form a product code: a random rotation cuts a vector into two
halves, and each direction joins one codeword per half.  A vector is listed under
every direction whose inner product with it exceeds a threshold.  Close vectors
exceed it together at some direction, where they are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.links import components
from clickpath.llm.near_text import spanning
from clickpath.llm.stored import stored, widened
from clickpath.llm.vectors import stacked, usable
from clickpath.sources.tables import read_table

COSINE = 0.98
#: Filters that a vector exceeds on average, over all codes.
FILTERS = 36
#: Independent codes, each with its own rotation.
CODES = 9
#: Narrower vectors get zeros behind them, since halves of one or two components have too few directions.
LEAST_WIDTH = 8
#: Vectors that one task compares with as many others at once.
BLOCK = 512
#: Rows of the groups of lists that are compared in one go.
PART_ROWS = 10_000


@lru_cache(maxsize=32)
def _code(number: int, width: int, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rotation of one code and the codewords, of unit length, of its two halves."""
    random = np.random.default_rng([number, width])
    rotation = np.linalg.qr(random.normal(size=(width, width)))[0]
    halves = [random.normal(size=(size, words)) for size in (width - width // 2, width // 2)]
    return rotation, *(h / np.maximum(np.linalg.norm(h, axis=0), 1e-12) * sqrt(max(len(h), 1)) for h in halves)


def _products(vectors: np.ndarray, number: int, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Inner products of each vector's halves with the codewords of one code."""
    rotation, first, second = _code(number, vectors.shape[1], words)
    turned = vectors @ rotation
    return turned[:, : len(first)] @ first, turned[:, len(first) :] @ second


@lru_cache(maxsize=32)
def _threshold(width: int, words: int, filters: int, codes: int) -> float:
    """The inner product at which random unit vectors count under ``filters`` filters on average, over all codes.

    It is measured, because the largest inner products are smaller than those of a normal distribution.
    """
    random = np.random.default_rng(width)
    halves = []
    for number in range(codes):
        vectors = random.normal(size=(1 + 1000 // codes, width))
        a, b = _products(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), number, words)
        halves += zip(np.sort(a), np.sort(b), strict=True)
    low, high = 0.0, max(a[-1] + b[-1] for a, b in halves)
    for _ in range(25):
        middle = (low + high) / 2
        counts = [words * len(a) - np.searchsorted(b, middle - a).sum() for a, b in ((a[np.searchsorted(a, middle - b[-1]) :], b) for a, b in halves)]
        low, high = (middle, high) if np.maximum(counts, 1).mean() > filters / codes else (low, middle)
    return high


def exceeded_filters(vectors: np.ndarray, words: int, filters: int = FILTERS, codes: int = CODES) -> list[np.ndarray]:
    """Sorted numbers of the filters that each unit vector exceeds, ``filters`` on average.

    For each vector only the codewords that can exceed the threshold with the other half's
    best are combined.  The filter with the largest inner product of each code always counts.
    """
    vectors = np.pad(vectors, ((0, 0), (0, max(LEAST_WIDTH - vectors.shape[1], 0))))
    threshold = _threshold(vectors.shape[1], words, filters, codes)
    found: list[list[np.ndarray]] = [[] for _ in vectors]
    for number in range(codes):
        a, b = _products(vectors, number, words)
        best_a, best_b = a.max(axis=1), b.max(axis=1)
        for row in range(len(vectors)):
            least = min(threshold, best_a[row] + best_b[row] - 1e-12)
            i = np.flatnonzero(a[row] >= least - best_b[row])
            j = np.flatnonzero(b[row] >= least - best_a[row])
            x, y = np.nonzero(a[row, i][:, None] + b[row, j] >= least)
            found[row].append((number * words + i[x]) * words + j[y])
    return [np.sort(np.concatenate(f)) for f in found]


def _listed(words: int):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(batch["vector"].map(len)):
                vectors = stacked(part["vector"])
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                yield part.assign(filters=exceeded_filters(vectors, words))

    return decode


def _links_under(here: int, rows: pd.DataFrame, vectors: np.ndarray, least: float, across: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) of the linked pairs of ``rows`` that have no filter in common before the one ``here``.

    So a pair counts once, at the first filter that both exceed.  With ``across``, only
    pairs from two different blocks count.
    """
    linked = np.triu(vectors @ vectors.T >= least, 1)
    if not linked.any():
        return np.nonzero(linked)
    if across:
        blocks = rows["block"].to_numpy()
        linked &= blocks[:, None] != blocks[None, :]
    earlier = [f[f < here] for f in rows["filters"]]
    numbers, places = np.unique(np.concatenate(earlier), return_inverse=True)
    owners = np.repeat(np.arange(len(rows)), [len(f) for f in earlier])
    for at in range(0, len(numbers), 2048):
        chosen = (places >= at) & (places < at + 2048)
        held = np.zeros((len(rows), min(2048, len(numbers) - at)), np.float32)
        held[owners[chosen], places[chosen] - at] = 1
        linked &= held @ held.T == 0
    return np.nonzero(linked)


def _compare(least: float):
    """Links within each list of a group of lists: a count per vector, and pairs that connect them."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        unit = ["label", "width", "filter", "first", "second"]
        group = group.sort_values([*unit, "id"], ignore_index=True)
        starts = np.flatnonzero((group[unit] != group[unit].shift()).any(axis=1))
        firsts, seconds, filters = (group[c].to_numpy() for c in ("first", "second", "filter"))
        pairs = []
        for a, b in zip(starts, [*starts[1:], len(group)], strict=True):
            vectors = stacked(group["vector"].iloc[a:b])
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            i, j = _links_under(filters[a], group.iloc[a:b], vectors, least, firsts[a] != seconds[a])
            pairs.append((a + i, a + j))
        i, j = (np.concatenate(p) for p in zip(*pairs, strict=True))
        ids, places = np.unique(group["id"].to_numpy(), return_inverse=True)
        i, j, copies = places[i], places[j], group["copies"].to_numpy()[np.unique(places, return_index=True)[1]]
        links = (np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))).astype(np.int64)
        counted = pd.DataFrame({"a": ids, "b": pd.array([None] * len(ids), "Int64"), "links": links})
        return pd.concat([counted[links > 0], spanning(ids, i, j).assign(links=0).astype({"b": "Int64"})])

    return compare


def near_vectors(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row.

    ``n_links`` counts the other rows of the same label within ``cosine``,
    ``component_id`` is the smallest vec_id that links lead to, and ``kept`` marks
    that row.  Rows without a label or with an unusable vector link with nothing.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").alias("vector"))
    fit = rows.filter(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & usable(F.col("vector")))
    classes = stored(fit.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vector-classes")
    # Filters grow in number with the vectors, so that the lists under them stay short.
    words = int(min(max(sqrt(classes.count()), 128), 4096))
    listed = stored(classes.mapInPandas(_listed(words), widened(classes.schema, "filters array<long>")), "vector-filters")
    under = listed.select("label", "id", F.explode("filters").alias("filter"), F.size("vector").alias("width"))
    key = ["label", "width", "filter"]
    shared = stored(under.groupBy(*key).agg(F.count("*").alias("members")).filter("members > 1"), "shared-filters")
    blocks = F.ceil(F.col("members") / BLOCK)
    parts = shared.agg(F.coalesce(F.sum(F.col("members") * blocks), F.lit(0))).first()[0] // PART_ROWS + 1
    dealt = (
        under.join(shared, key)
        .withColumn("block", F.pmod(F.xxhash64("id"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("id", "width", "filter", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
        .withColumn("part", F.pmod(F.xxhash64("filter", "first", "second"), F.lit(parts)))
        .join(listed, "id")
    )
    found = dealt.groupBy("part").applyInPandas(_compare(cosine), "a long, b long, links long")
    found = stored(found, "vector-links")
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    joined = components(found.filter("b is not null").select("a", "b")).withColumnRenamed("node", "id")
    facts = classes.join(counts, "id", "left").join(joined, "id", "left")
    facts = stored(
        facts.select("label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")),
        "vector-facts",
    )
    labelled = rows.join(facts, ["label", "vector"], "left").withColumn("component_id", F.coalesce("component_id", "vec_id"))
    return labelled.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept")
    )


def vector_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
