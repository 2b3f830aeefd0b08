"""Approximate nearest neighbours by inner product with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed under a
leaf. A query walks the tree best bin first: a priority queue always opens the
branch whose centre is nearest, until enough leaves are reached. How many are
enough is calibrated: visits widen until sample queries find the wanted share
of their true neighbours. A walk whose leaves hold too few vectors goes on until
they hold enough. Leaves meet their queries in blocks of bounded size,
so neither a crowded leaf nor a popular one lands in a single task.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

SAMPLE = 20_000
BRANCHES = 8
LEAF_SAMPLE = 400  # sample vectors in a leaf, at most
VECTORS_A_BLOCK = 4096
QUERIES_A_BLOCK = 1024


class Tree:
    """Centres and children of every node; a node without children is a leaf."""

    def __init__(self, sample: np.ndarray, seed: int = 0):
        self.centres, self.children = [sample.mean(axis=0)], [[]]
        rng, waiting = np.random.default_rng(seed), [(0, sample)]
        while waiting:
            node, rows = waiting.pop()
            if len(rows) <= LEAF_SAMPLE:
                continue
            own, centres = _k_means(rows, rng)
            if len(centres) < 2:
                continue  # all the same vector
            for n, centre in enumerate(centres):
                self.children[node].append(len(self.centres))
                waiting.append((len(self.centres), rows[own == n]))
                self.centres.append(centre)
                self.children.append([])
        self.centres = np.array(self.centres)
        self.leaves = sum(not c for c in self.children)

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        out, waiting = np.zeros(len(rows), np.int64), [(0, np.arange(len(rows)))]
        while waiting:
            node, members = waiting.pop()
            below = self.children[node]
            if not below or not len(members):
                out[members] = node
                continue
            nearest = _nearest(rows[members], self.centres[below])
            waiting += [(child, members[nearest == n]) for n, child in enumerate(below)]
        return out

    def visits(self, query: np.ndarray, leaves: int, filed: dict[int, int] | None = None, least: int = 0) -> list[int]:
        """The first `leaves` leaves that a best-bin-first walk reaches, and more until they hold `least` vectors.

        `filed` is the number of vectors under each leaf.
        """
        near = -(self.centres @ query)
        queue, out, held = [(near[0], 0)], [], 0
        while queue and (len(out) < leaves or held < least):
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                out.append(node)
                held += filed.get(node, 0) if filed else 0
            for child in self.children[node]:
                heapq.heappush(queue, (near[child], child))
        return out


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * rows @ centres.T, axis=1)


def _k_means(rows: np.ndarray, rng: np.random.Generator, steps: int = 8) -> tuple[np.ndarray, np.ndarray]:
    distinct = np.unique(rows, axis=0)
    centres = distinct[rng.choice(len(distinct), min(BRANCHES, len(distinct)), replace=False)]
    for _ in range(steps):
        own = _nearest(rows, centres)
        centres = np.array([rows[own == n].mean(axis=0) for n in np.unique(own)])
    own = _nearest(rows, centres)
    used, own = np.unique(own, return_inverse=True)
    return own, centres[used]


def nearest_among(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, count: int, own: np.ndarray) -> tuple[np.ndarray, ...]:
    """Query position, vector position and inner product of the `count` nearest of each query, but for its own id.

    A matrix product finds those that can be among them. Their scores are then
    added up in order of component in double precision, so that equal vectors
    score exactly alike and ties go to the smaller id.
    """
    rough = queries @ vectors.T
    rough[own[:, None] == ids] = -np.inf
    last = np.partition(rough, -count, axis=1)[:, -count] if len(ids) > count else np.full(len(queries), -np.inf)
    slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(last), last, 0)))
    query, vector = np.nonzero((rough >= (last - slack)[:, None]) & np.isfinite(rough))
    scores = np.zeros(len(query))
    for a, b in zip(queries.T, vectors.T):
        scores += a[query] * b[vector]
    order = np.lexsort((ids[vector], -scores, query))
    query, vector, scores = query[order], vector[order], scores[order]
    top = np.arange(len(query)) - np.searchsorted(query, query) < count
    return query[top], vector[top], scores[top]


def calibrated_visits(tree: Tree, sample: np.ndarray, count: int, recall: float, trials: int = 200) -> int:
    """Leaves to visit so that sample vectors find `recall` of their `count` nearest in the sample."""
    leaf, queries, ids = tree.leaf_of(sample), sample[:trials], np.arange(len(sample))
    query, found, _ = nearest_among(queries, sample, ids, count, ids[: len(queries)])
    truth = [leaf[found[query == n]] for n in range(len(queries))]
    order = [tree.visits(q, tree.leaves) for q in queries]
    leaves = 1
    while leaves < tree.leaves:
        if np.mean([np.isin(t, o[:leaves]).mean() if len(t) else 1.0 for t, o in zip(truth, order)]) >= recall:
            break
        leaves = max(leaves + 1, leaves * 5 // 4)
    return min(leaves, tree.leaves)


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) once per vec_id: finite, not all zero, of the most frequent length."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("embedding") == (length.n if length else 0))
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _each(blocks: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(blocks) - 1))


def nearest(vectors: DataFrame, is_query: Column, count: int = 20, recall: float = 0.95) -> DataFrame:
    """The `count` nearest other vectors of each query: query_id, rank (from 1), vec_id, score.

    `vectors` has vec_id and embedding; `is_query` is a condition on them.
    Nearness is the inner product of the original vectors; ties go to the
    smaller vec_id. Null, zero and non-finite vectors take no part, repeated
    rows of a vec_id count once. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    result = "query_id bigint, vec_id bigint, score double"
    rows = stored(usable(vectors), "vectors")
    picked = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toPandas()
    if len(picked) < 2:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    sample = np.stack(picked["embedding"])
    tree = Tree(sample)
    leaves = calibrated_visits(tree, sample, count, recall)

    @F.pandas_udf("bigint")
    def leaf_of(embeddings: pd.Series) -> pd.Series:
        return pd.Series(tree.leaf_of(np.stack(embeddings)) if len(embeddings) else [], dtype="int64")

    @F.pandas_udf("array<bigint>")
    def visited(embeddings: pd.Series) -> pd.Series:
        return pd.Series([tree.visits(q, leaves, sizes, count + 1) for q in embeddings])  # one may be the query itself

    filed = stored(rows.withColumn("leaf", leaf_of("embedding")), "leaves")
    sizes = {r.leaf: r["count"] for r in filed.groupBy("leaf").count().collect()}
    asked = rows.where(is_query).select(F.col("vec_id").alias("query_id"), "embedding", F.explode(visited("embedding")).alias("leaf"))
    asked = stored(asked, "visits")
    # One row per leaf, so never more than the sample has vectors.
    blocks = F.broadcast(
        filed.groupBy("leaf")
        .agg(F.ceil(F.count("*") / VECTORS_A_BLOCK).alias("parts"))
        .join(asked.groupBy("leaf").agg(F.ceil(F.count("*") / QUERIES_A_BLOCK).alias("turns")), "leaf")
    )
    filed = filed.join(blocks, "leaf").select(
        "leaf", F.pmod(F.xxhash64("vec_id"), "parts").alias("part"), _each("turns").alias("turn"), "vec_id", "embedding"
    )
    asked = asked.join(blocks, "leaf").select(
        "leaf", _each("parts").alias("part"), F.pmod(F.xxhash64("query_id"), "turns").alias("turn"), "query_id", "embedding"
    )

    def compare(queries: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(queries) and len(found):
            ids, against = found["vec_id"].to_numpy(), np.stack(found["embedding"])
            for i in range(0, len(queries), 128):
                own = queries["query_id"].to_numpy()[i : i + 128]
                query, vector, score = nearest_among(np.stack(queries["embedding"][i : i + 128]), against, ids, count, own)
                out.append(pd.DataFrame({"query_id": own[query], "vec_id": ids[vector], "score": score}))
        return pd.concat(out[1:] or out)

    keys = ("leaf", "part", "turn")
    compared = asked.groupBy(*keys).cogroup(filed.groupBy(*keys)).applyInPandas(compare, result)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = compared.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")
