"""Nearest neighbours through robust-pruned graphs, one per shard of the vectors.

Each shard's graph starts random.  Greedy searches on it propose neighbours for every
vector, and pruning keeps a neighbour only if no kept one is clearly closer to it, so
edges point in all directions.  A query runs a beam search on every shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.llm.stored import stored, widened
from clickpath.llm.vectors import stacked, usable
from clickpath.sources.tables import read_table

NEAREST = 10
#: Distinct vectors per graph.  Larger shards mean fewer searches per query and longer tasks.
SHARD_ROWS = 8_192
QUERY_ROWS = 20_000
DEGREE = 32
#: Places kept while looking for a vector's neighbours, and while answering a query.
BUILD_BEAM = 64
QUERY_BEAM = 384
#: A neighbour goes if a kept one is this many times closer to it than the vector itself is.
SLACK = 1.2
_TOGETHER = 512


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between each row of ``a`` and the rows of ``b`` that belong to it."""
    apart = b - a[:, None, :]
    return np.einsum("ijk,ijk->ij", apart, apart)


def beam_search(vectors: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, beam: int = QUERY_BEAM) -> tuple[np.ndarray, np.ndarray]:
    """Places and squared distances of the ``beam`` nearest vectors found for each query, nearest first.

    All queries move together; in each turn each looks at the neighbours of its four
    nearest places not looked at yet.  Missing places are -1.
    """
    count = len(queries)
    row = np.arange(count)[:, None]
    places = np.full((count, beam), -1)
    near = np.full((count, beam), np.inf, np.float32)
    open_ = np.zeros((count, beam), bool)
    seen = np.zeros((count, len(vectors)), bool)
    places[:, 0], open_[:, 0], seen[:, start] = start, True, True
    near[:, 0] = _squares(queries, np.broadcast_to(vectors[start], (count, 1, vectors.shape[1])))[:, 0]
    while open_.any():
        chosen = np.argsort(~open_, axis=1, kind="stable")[:, :4]
        wanted = np.take_along_axis(open_, chosen, 1)
        np.put_along_axis(open_, chosen, False, 1)
        ahead = np.where(wanted[:, :, None], edges[np.take_along_axis(places, chosen, 1)], -1).reshape(count, -1)
        ahead = np.sort(ahead, axis=1)
        fresh = (ahead >= 0) & ~seen[row, ahead]
        fresh[:, 1:] &= ahead[:, 1:] != ahead[:, :-1]
        i, j = np.nonzero(fresh)
        seen[i, ahead[i, j]] = True
        distance = np.full(ahead.shape, np.inf, np.float32)
        apart = vectors[ahead[i, j]] - queries[i]
        distance[i, j] = np.einsum("ij,ij->i", apart, apart)
        all_near = np.concatenate([near, distance], axis=1)
        order = np.argsort(all_near, axis=1, kind="stable")[:, :beam]
        near = np.take_along_axis(all_near, order, 1)
        places = np.take_along_axis(np.concatenate([places, ahead], axis=1), order, 1)
        open_ = np.take_along_axis(np.concatenate([open_, fresh], axis=1), order, 1)
        places[np.isinf(near)] = -1
    return places, near


def _prune(vectors: np.ndarray, own: np.ndarray, offered: np.ndarray, degree: int, slack: float) -> np.ndarray:
    """At most ``degree`` diverse neighbours for each place in ``own``, chosen from ``offered`` (-1: none)."""
    offered = np.sort(offered, axis=1)
    offered[:, 1:][offered[:, 1:] == offered[:, :-1]] = -1
    offered[offered == own[:, None]] = -1
    near = np.where(offered >= 0, _squares(vectors[own], vectors[offered]), np.inf)
    order = np.argsort(near, axis=1, kind="stable")[:, : 3 * degree]
    offered, near = np.take_along_axis(offered, order, 1), np.take_along_axis(near, order, 1)
    points = vectors[offered]
    norms = np.einsum("ijk,ijk->ij", points, points)
    between = norms[:, :, None] + norms[:, None, :] - 2 * points @ points.transpose(0, 2, 1)
    alive = np.isfinite(near)
    kept = np.full((len(own), degree), -1)
    row = np.arange(len(own))
    for turn in range(degree):
        nearest = alive.argmax(axis=1)
        some = alive[row, nearest]
        if not some.any():
            break
        kept[some, turn] = offered[some, nearest[some]]
        alive &= ~((slack**2 * between[row, nearest] <= near) & some[:, None])
        alive[row, nearest] = False
    return kept


def _with_ways_back(vectors: np.ndarray, edges: np.ndarray, slack: float) -> np.ndarray:
    """``edges`` after each neighbour has been offered the way back; pruned where that makes too many."""
    count, degree = edges.shape
    back = pd.DataFrame({"to": edges.ravel(), "by": np.repeat(np.arange(count), degree)}).query("to >= 0").sort_values("to", kind="stable")
    to, by = back["to"].to_numpy(), back["by"].to_numpy()
    nth = np.arange(len(to)) - np.searchsorted(to, to)
    for turn in range(0, int(nth.max(initial=-1)) + 1, degree):  # a place with many offers takes them in turns
        part = (nth >= turn) & (nth < turn + degree)
        offered = np.full((count, degree), -1)
        offered[to[part], nth[part] - turn] = by[part]
        some = np.flatnonzero((offered >= 0).any(axis=1))
        for at in range(0, len(some), _TOGETHER):
            own = some[at : at + _TOGETHER]
            edges[own] = _prune(vectors, own, np.concatenate([offered[own], edges[own]], axis=1), degree, slack)
    return edges


def build_graph(vectors: np.ndarray, degree: int = DEGREE, beam: int = BUILD_BEAM, slack: float = SLACK) -> tuple[np.ndarray, int]:
    """Neighbours of each vector (-1: none) and the place where searches start."""
    count = len(vectors)
    random = np.random.default_rng(count)
    edges = random.integers(0, count, (count, degree))
    start = int(((vectors - vectors.mean(axis=0)) ** 2).sum(axis=1).argmin())
    for looseness in (1.0, slack):
        order = random.permutation(count)
        for at in range(0, count, _TOGETHER):
            own = order[at : at + _TOGETHER]
            found, _ = beam_search(vectors, edges, start, vectors[own], beam)
            edges[own] = _prune(vectors, own, np.concatenate([found, edges[own]], axis=1), degree, looseness)
        edges = _with_ways_back(vectors, edges, looseness)
    return edges, start


def build_index(vectors: DataFrame, nearest: int = NEAREST, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per distinct vector: shard, place, vector, ids, edges and whether searches start there.

    ``ids`` holds its smallest ``nearest + 1`` ids, more than any result can need.
    """
    fit = vectors.filter(usable(F.col("vector")) & F.col("id").isNotNull())
    first = Window.partitionBy("vector").orderBy("id")
    classes = (
        fit.withColumn("nth", F.row_number().over(first))
        .filter(F.col("nth") <= nearest + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
    )
    classes = stored(classes, "distinct-vectors")
    shards = max(-(-classes.count() // shard_rows), 1)

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("ids", key=lambda ids: ids.map(lambda x: x[0])).reset_index(drop=True)
        edges, start = build_graph(stacked(group["vector"]).astype(np.float32))
        return group.assign(place=np.arange(len(group)), edges=list(edges), start=np.arange(len(group)) == start)

    dealt = classes.withColumn("width", F.size("vector")).withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)))
    # A fixed number of partitions keeps small shards from being joined into one task.
    dealt = dealt.repartition(4 * shards, "width", "shard")
    schema = widened(dealt.schema, "place long, edges array<long>, start boolean")
    return stored(dealt.groupBy("width", "shard").applyInPandas(build, schema), "vector-graphs")


def search(index: DataFrame, queries: DataFrame, nearest: int = NEAREST, query_rows: int = QUERY_ROWS) -> DataFrame:
    """query_id, rank, vec_id and score: the nearest rows found for each query (id, vector), itself left out.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller vec_id.
    """
    queries = stored(queries.filter(usable(F.col("vector")) & F.col("id").isNotNull()).withColumn("width", F.size("vector")), "queries")
    blocks = max(-(-queries.count() // query_rows), 1)
    shards = stored(index.select("width", "shard").distinct(), "shards")
    asked = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).join(shards, "width")
    served = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def look(graph: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        answers = []
        if len(graph) and len(wanted):
            graph = graph.sort_values("place")
            exact, edges = stacked(graph["vector"]), np.stack(graph["edges"].to_list())
            rough, ids, start = exact.astype(np.float32), graph["ids"].to_list(), int(graph["start"].to_numpy().argmax())
            for at in range(0, len(wanted), _TOGETHER):
                part = wanted.iloc[at : at + _TOGETHER]
                points = stacked(part["vector"])
                places, _ = beam_search(rough, edges, start, points.astype(np.float32))
                for query, point, found in zip(part["id"], points, places, strict=True):
                    found = found[found >= 0]
                    scores = np.sqrt(((exact[found] - point) ** 2).sum(axis=1))
                    each = [(score, vec) for score, place in zip(scores, found, strict=True) for vec in ids[place] if vec != query]
                    answers += [(query, vec, score) for score, vec in sorted(each)[:nearest]]
        return pd.DataFrame(answers, columns=["query_id", "vec_id", "score"])

    key = ["width", "shard", "block"]
    found = served.groupBy(*key).cogroup(asked.groupBy(*key)).applyInPandas(look, "query_id long, vec_id long, score double")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return ranked.filter(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"))
    return search(build_index(vectors), vectors.filter("id % 100 = 0"))
