"""The vectors with the highest inner products for many queries, exactly.

Queries and vectors are cut into blocks.  A task multiplies one block of queries with one
of vectors and keeps each query's best in that tile.  These short lists are then merged
in a tree, a few blocks at a time, so no query's lists all meet in one place at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.llm.stored import stored
from clickpath.llm.vectors import stacked
from clickpath.sources.tables import read_table

NEAREST = 20
#: Components count in whole parts of 1 / SCALE.
SCALE = 64
#: Rows of a tile's two sides.
BLOCK_ROWS = 32_768
#: Short lists that a merge puts together for each query.
MERGED = 32
#: Queries multiplied at once within a tile.
_TOGETHER = 64
_MOST = 2**63 - 1


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two matrices of whole numbers, exact; beyond 64 bits they end at the limits of a long."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if most < 2**53:
        kind = np.float32 if most < 2**24 else np.float64
        return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)
    whole = lambda matrix: np.array([[int(x) for x in row] for row in matrix], dtype=object).reshape(matrix.shape)
    return np.clip(whole(a) @ whole(b).T, -_MOST - 1, _MOST).astype(np.int64)


def best_places(scores: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores in each row, highest first, the first places of equal ones."""
    width = scores.shape[1]
    if width > most and int(np.abs(scores).max(initial=0)) < 2**62 // width:
        # One number orders by score and place, so that only the best need sorting.
        order = scores * width + np.arange(width)[::-1]
        some = np.argpartition(order, width - most, axis=1)[:, width - most :]
        return np.take_along_axis(some, np.argsort(-np.take_along_axis(order, some, 1), axis=1), 1)
    return np.argsort(~scores, axis=1, kind="stable")[:, :most]


def _tile(nearest: int):
    def score(key: tuple, queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        answers = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")]
        if len(queries) and len(vectors):
            vectors = vectors.sort_values("id")
            ids, points = vectors["id"].to_numpy(), np.floor(stacked(vectors["vector"]))
            asked, wanted = queries["id"].to_numpy(), np.floor(stacked(queries["vector"]))
            for at in range(0, len(asked), _TOGETHER):
                own = asked[at : at + _TOGETHER, None]
                scores = products(wanted[at : at + _TOGETHER], points)
                # A query's own rows may be among the best, so as many more are looked at.
                same = int((np.searchsorted(ids, own, "right") - np.searchsorted(ids, own, "left")).max())
                places = best_places(scores, nearest + same)
                i, j = np.nonzero(ids[places] != own)
                places = places[i, j]
                answers.append(pd.DataFrame({"query_id": own[i, 0], "vec_id": ids[places], "score": scores[i, places]}).groupby("query_id").head(nearest))
        return pd.concat(answers).assign(block=key[2])

    return score


def highest_products(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST, block_rows: int = BLOCK_ROWS, merged: int = MERGED) -> DataFrame:
    """query_id, rank, vec_id and score: the ``nearest`` rows of ``vectors`` with the highest inner product for each query.

    Both tables have id and vector, whose components are rounded down to whole parts of
    1/64; scores are whole numbers.  Ties go to the smaller vec_id.  Rows with the query's
    own id are left out.  Every other row counts, so a repeated one can be found twice; of
    queries that repeat an id, the one with the smallest vector is asked.

    Rows take no part if the id or vector is null or a component is null or not finite.
    Zero vectors do.  Vectors of different lengths are never compared.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def usable(rows: DataFrame) -> DataFrame:
        scaled = rows.select("id", F.transform("vector", lambda x: x.cast("double") * float(SCALE)).alias("vector"))
        return scaled.filter(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite).withColumn("width", F.size("vector"))

    asked = stored(usable(queries).groupBy("id").agg(F.min("vector").alias("vector"), F.min_by("width", "vector").alias("width")), "product-queries")
    held = stored(usable(vectors), "product-vectors")
    query_blocks, rows = max(-(-asked.count() // block_rows), 1), held.count()
    # Small tables are cut finer, so that every core has a tile.
    vector_blocks = max(-(-rows // block_rows), min(2 * vectors.sparkSession.sparkContext.defaultParallelism, -(-rows // 1_000)), 1)
    numbers = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    block_of = lambda blocks: F.pmod(F.xxhash64("id", "vector"), F.lit(blocks).cast("long"))
    asked = asked.withColumn("query_block", block_of(query_blocks)).withColumn("block", numbers(vector_blocks))
    held = held.withColumn("block", block_of(vector_blocks)).withColumn("query_block", numbers(query_blocks))
    key = ["width", "query_block", "block"]
    # As many partitions keep small tiles from being joined into one task.
    tiles = 2 * query_blocks * vector_blocks
    sides = (side.repartition(tiles, *key).groupBy(*key) for side in (asked, held))
    lists = next(sides).cogroup(next(sides)).applyInPandas(_tile(nearest), "query_id long, vec_id long, score long, block long")

    best = F.row_number().over(Window.partitionBy("query_id", "block").orderBy(F.col("score").desc(), "vec_id"))
    while True:
        vector_blocks = -(-vector_blocks // merged)
        lists = lists.withColumn("block", F.floor(F.col("block") / merged).cast("long")).withColumn("rank", best).filter(F.col("rank") <= nearest)
        if vector_blocks <= 1:
            return lists.select("query_id", "rank", "vec_id", "score")
        lists = lists.drop("rank")


def highest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty highest inner products of every twentieth vector."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"))
    return highest_products(vectors, vectors.filter("id % 20 = 0"))
