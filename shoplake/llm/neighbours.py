"""Nearest neighbours of embeddings by vantage-point trees, one tree per shard."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.storage import cut_lineage

FOUND = "query_id long, vec_id long, score double"


class VantagePointTree:
    """Unit vectors split again and again by their distance to a vantage point: the
    nearer half inside, the others outside. Vectors lie in ``order`` of the tree, so a
    node is a range of places."""

    def __init__(self, vectors: np.ndarray, leaf: int = 128) -> None:
        self.vectors, self.leaf = vectors, leaf
        self.order, self.nodes = np.arange(len(vectors)), {}
        open_ = [(0, len(vectors))]
        while open_:
            start, end = open_.pop()
            if end - start > leaf:
                ids = self.order[start:end]
                point = vectors[ids[(end - start) // 2]]
                distance = self.distances(vectors[ids], point[None])[:, 0]
                half = len(ids) // 2
                split = np.argpartition(distance, half)
                self.order[start:end] = ids[split]
                self.nodes[start, end] = (point, distance[split[half]], start + half)
                open_ += [(start, start + half), (start + half, end)]

    @staticmethod
    def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))

    def search(self, queries: np.ndarray, k: int, factor: float) -> list[tuple[np.ndarray, np.ndarray]]:
        """For groups of queries, the places of vectors to compare them with. All queries
        go down together, each first to the side on which it lies. The other side is left
        out where the triangle inequality shows that it holds nothing nearer than the
        ``k`` found so far, whose radius counts ``factor`` times: one is exact, less is faster."""
        best, leaves = np.full((len(queries), k), np.inf), []

        def visit(start: int, end: int, who: np.ndarray) -> None:
            if not len(who):
                return
            if (start, end) not in self.nodes:
                ids = self.order[start:end]
                found = self.distances(queries[who], self.vectors[ids])
                best[who] = np.sort(np.concatenate((best[who], found), 1), 1)[:, :k]
                leaves.append((who, ids))
                return
            point, radius, middle = self.nodes[start, end]
            distance = self.distances(queries[who], point[None])[:, 0]
            inside = distance < radius
            visit(start, middle, who[inside])
            visit(middle, end, who[~inside])
            near = np.abs(distance - radius) <= factor * best[who, -1] + 1e-7
            visit(middle, end, who[inside & near])
            visit(start, middle, who[~inside & near])

        visit(0, len(self.order), np.arange(len(queries)))
        return leaves


def nearest(shard: pd.DataFrame, queries: pd.DataFrame, k: int, factor: float) -> pd.DataFrame:
    """The ``k`` vectors of a shard with the largest cosine to each query, never itself."""
    if not len(shard) or not len(queries):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    ids, query_ids = shard.vec_id.to_numpy(), queries.vec_id.to_numpy()
    vectors, asked = np.stack(shard.vector.to_numpy()), np.stack(queries.vector.to_numpy())
    length, asked_length = np.linalg.norm(vectors, axis=1), np.linalg.norm(asked, axis=1)
    tree = VantagePointTree(vectors / length[:, None])
    top_score, top_id = np.full((len(asked), k), -np.inf), np.full((len(asked), k), np.iinfo(np.int64).max)
    for who, places in tree.search(asked / asked_length[:, None], k + 1, factor):  # one more, as a query finds itself
        score = np.einsum("ij,kj->ik", asked[who], vectors[places]) / (asked_length[who, None] * length[places])
        score[query_ids[who, None] == ids[places]] = -np.inf
        scores = np.concatenate((top_score[who], score), 1)
        found = np.concatenate((top_id[who], np.broadcast_to(ids[places], score.shape)), 1)
        order = np.lexsort((found, -scores), axis=1)[:, :k]
        top_score[who], top_id[who] = np.take_along_axis(scores, order, 1), np.take_along_axis(found, order, 1)
    row, column = np.nonzero(np.isfinite(top_score))
    return pd.DataFrame({"query_id": query_ids[row], "vec_id": top_id[row, column], "score": top_score[row, column]})


def nearest_neighbours(
    embeddings: DataFrame, is_query: str, k: int = 5, factor: float = 1.0, shard_rows: int = 20_000, query_rows: int = 20_000
) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``embeddings (vec_id, embedding)``
    that meets the SQL condition ``is_query``, the ``k`` other rows with the largest
    cosine, equal ones by ``vec_id``.

    The vectors are dealt into shards of about ``shard_rows`` by a hash of their id, and
    each shard is indexed by a tree. The stated queries meet every shard, in blocks of
    about ``query_rows``; each shard answers with ``k`` rows at most, and those are
    merged. ``factor`` relaxes the search: at 1 it is exact.

    Vectors that are null, zero, or hold a null or non-finite component take no part,
    nor do rows without an id. A query meets only vectors of its own length. Repeated
    ids count as one vector (the smallest). Other columns are ignored.
    """
    double = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    vectors = cut_lineage(
        embeddings.withColumn("queried", F.coalesce(F.expr(is_query), F.lit(False)))
        .select("vec_id", "queried", double.alias("vector"))
        .where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"), F.max("queried").alias("queried"))
        .withColumn("size", F.size("vector"))
    )
    rows, queries = vectors.agg(F.count("*"), F.count_if("queried")).first()
    shards, blocks = -(-rows // shard_rows) or 1, -(-queries // query_rows) or 1
    in_block = F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(blocks)).cast("int")
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = vectors.where("queried").withColumn("block", in_block).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    key = ["size", "shard", "block"]
    found = (
        dealt.select(*key, "vec_id", "vector")
        .groupBy(*key)
        .cogroup(asked.select(*key, "vec_id", "vector").groupBy(*key))
        .applyInPandas(lambda shard, queries: nearest(shard, queries, k, factor), FOUND)
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
