"""Hard negatives for contrastive training, searched exactly in a multiway hyperplane tree.

Every node of the tree has a few split points; a vector belongs to the nearest
one. For each split point the node keeps how near and how far the vectors of
every sibling lie from it. Scores wanted of an anchor bound the distance of
what can have them, a ring around the anchor. A sibling whose distances from
any split point do not meet that ring is left out; the leaves that remain are
compared in full, so nothing is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .blocks import compared
from .tables import stored

SAMPLE = 20_000  # vectors that place the split points
BRANCHES = 8
LEAF_SAMPLE = 400
SLACK = 1e-6  # distances are roots, rounded


class Tree:
    """Split points per inner node; every node's children are inner nodes or leaves, numbered together."""

    def __init__(self, sample: np.ndarray, seed: int = 0):
        self.points, self.children, waiting = [None], [None], [(0, sample)]
        rng = np.random.default_rng(seed)
        while waiting:
            node, rows = waiting.pop()
            distinct = np.unique(rows, axis=0)
            if len(rows) <= LEAF_SAMPLE or len(distinct) < 2:
                continue
            self.points[node] = distinct[rng.choice(len(distinct), min(BRANCHES, len(distinct)), replace=False)]
            own = distances(rows, self.points[node]).argmin(axis=1)
            self.children[node] = list(range(len(self.points), len(self.points) + len(self.points[node])))
            waiting += [(child, rows[own == n]) for n, child in enumerate(self.children[node])]
            self.points += [None] * len(self.points[node])
            self.children += [None] * len(self.points[node])
        # Least and greatest distance from a node's split points, and from the origin, to the vectors of each child.
        self.ranges: dict[tuple[int, int], np.ndarray] = {}

    def file(self, rows: np.ndarray) -> tuple[np.ndarray, dict[tuple[int, int], np.ndarray]]:
        """The leaf of every row, and the distance ranges that these rows need."""
        leaf, ranges, waiting = np.zeros(len(rows), np.int64), {}, [(0, np.arange(len(rows)))]
        while waiting:
            node, members = waiting.pop()
            if self.points[node] is None:
                leaf[members] = node
                continue
            far = distances(rows[members], self.points[node])
            own = far.argmin(axis=1)
            far = np.column_stack([far, np.sqrt((rows[members] ** 2).sum(axis=1))])
            for n in np.unique(own):
                inside = own == n
                ranges[node, int(n)] = np.array([far[inside].min(axis=0), far[inside].max(axis=0)])
                waiting.append((self.children[node][n], members[inside]))
        return leaf, ranges

    def reached(self, anchor: np.ndarray, low: float | np.ndarray, high: float | np.ndarray) -> list[int]:
        """Leaves that may hold a vector whose inner product with `anchor` lies from `low` to `high`.

        Both may be arrays: one walk then finds the leaves of all these ranges.
        """
        out, waiting, size = [], [(0, np.atleast_1d(low), np.atleast_1d(high))], float(anchor @ anchor)
        while waiting:
            node, low, high = waiting.pop()
            if self.points[node] is None:
                out.append(node)
                continue
            far = np.append(distances(anchor[None, :], self.points[node])[0], np.sqrt(size))
            children = [n for n in range(len(self.children[node])) if (node, n) in self.ranges]  # no vector in the others
            # By child, wanted range and point.
            least, most = np.array([self.ranges[node, n] for n in children]).swapaxes(0, 1)[:, :, None]
            # |a - x|² = |a|² + |x|² - 2ax, with the size of x taken from its distances to the origin.
            nearest = size + least[..., -1] ** 2 - 2 * high
            farthest = size + most[..., -1] ** 2 - 2 * low
            inner = np.sqrt(np.maximum(0, nearest))[..., None] * (1 - SLACK) - SLACK
            outer = np.sqrt(np.maximum(0, farthest))[..., None] * (1 + SLACK) + SLACK
            meet = (far + outer >= least - SLACK) & (np.maximum(far - outer, inner - far) <= most + SLACK)
            for n, held in zip(children, meet.all(axis=2) & (farthest >= 0)):
                if held.any():
                    waiting.append((self.children[node][n], low[held], high[held]))
        return out


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (rows**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(squares, 0))


def whole(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, embedding) of the rows that take part, with components floor(scale * x)."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & sound
    )
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("embedding") == (length.n if length else 0))
    scaled = F.transform("embedding", lambda x: F.floor(x * scale).cast("double"))
    one = rows.select("vec_id", F.struct("label", scaled.alias("embedding")).alias("row"))
    return one.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def highest(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the `count` highest scores of each row, columns in order of rank; -inf never counts."""
    if scores.shape[1] > count:
        least = np.partition(scores, -count, axis=1)[:, -count]
        row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    else:
        row, column = np.nonzero(scores > -np.inf)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    top = np.arange(len(row)) - np.searchsorted(row, row) < count
    return row[top], column[top]


def first_within(values: np.ndarray, least: np.ndarray, most: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the first `count` of the ascending `values` in each range from `least` to `most`, and how many each has."""
    first = np.searchsorted(values, least)
    size = np.clip(np.searchsorted(values, most, "right") - first, 0, count)
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum()), size


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, window: tuple[int, int] = (80, 100), scale: int = 256
) -> DataFrame:
    """For every anchor and each of its nearest rows of the same label: the nearest rows of other labels in a window.

    `vectors` has vec_id, embedding and label; `is_anchor` is a condition on
    vec_id. Components become whole numbers, floor(scale * x), so inner
    products are exact. A row is a negative of a positive with score p if its
    own score lies from window[0] to window[1] percent of p; it may thus be
    near, but not nearer than `window` allows. Returns anchor_id, positive_id,
    rank (from 1), negative_id, positive_score, negative_score; ties go to the
    smaller vec_id. Rows without an id, label or finite vector of the usual
    length take no part, and repeated rows of a vec_id count once. An empty
    table gives no rows.
    """
    spark, (low, high) = vectors.sparkSession, window
    rows = stored(whole(vectors, scale), "labelled-vectors")
    picked = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toPandas()
    out = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    if not len(picked):
        return spark.createDataFrame([], out)
    tree = Tree(np.stack(picked["embedding"]))

    @F.pandas_udf("bigint")
    def leaf_of(embeddings: pd.Series) -> pd.Series:
        return pd.Series(tree.file(np.stack(embeddings))[0] if len(embeddings) else [], dtype="int64")

    def ranges_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ranges = tree.file(np.stack(batch["embedding"]))[1] if len(batch) else {}
            if ranges:
                yield pd.concat(
                    pd.DataFrame({"node": node, "child": child, "point": range(len(least)), "least": least, "most": most})
                    for (node, child), (least, most) in ranges.items()
                )

    filed = stored(rows.withColumn("leaf", leaf_of("embedding")), "hyperplane-leaves")
    found = rows.select("embedding").mapInPandas(ranges_of, "node int, child int, point int, least double, most double")
    # A few numbers per node of the tree, whatever the size of the table.
    merged = found.groupBy("node", "child", "point").agg(F.min("least").alias("least"), F.max("most").alias("most")).toPandas()
    for (node, child), part in merged.sort_values("point").groupby(["node", "child"]):
        tree.ranges[node, child] = part[["least", "most"]].to_numpy().T

    def same_label(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"anchor_id": [], "vec_id": [], "score": []})]
        for some, ids, scores in _scored(asked, rows, same_label=True):
            row, column = highest(scores, positives)
            out.append(pd.DataFrame({"anchor_id": some["anchor_id"].to_numpy()[row], "vec_id": ids[column], "score": scores[row, column]}))
        return pd.concat(out[1:] or out)

    def in_window(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        names, out = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"], []
        for some, ids, scores in _scored(asked, rows, same_label=False):
            order = np.argsort(-scores, axis=1, kind="stable")
            for n, (anchor, positive, of) in enumerate(zip(some["anchor_id"], some["positive_id"], some["positive_score"])):
                place, size = first_within(-100 * scores[n, order[n]], -high * of, -low * of, negatives)
                found = order[n, place]
                out.append((np.full(len(found), anchor), np.repeat(positive, size), np.repeat(of, size), ids[found], scores[n, found]))
        return pd.DataFrame({name: np.concatenate(c) for name, c in zip(names, zip(*out))}, columns=names)

    def by_leaf(asked: DataFrame, compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
        # There are never more leaves than the sample has vectors.
        return compared(asked, filed, ["leaf"], ("anchor_id", "vec_id"), compare, schema, few_keys=True)

    def nearest_of_label(asked: DataFrame) -> DataFrame:
        return by_leaf(asked, same_label, "anchor_id bigint, vec_id bigint, score double")

    @F.pandas_udf("array<bigint>")
    def leaves_above(embeddings: pd.Series, least: pd.Series) -> pd.Series:
        return pd.Series([tree.reached(a, low, np.inf) for a, low in zip(embeddings, least.fillna(-np.inf))])

    @F.pandas_udf("array<bigint>")
    def leaves_between(embeddings: pd.Series, scores: pd.Series) -> pd.Series:
        scores = (of[low * of <= high * of] for of in scores)
        return pd.Series([tree.reached(a, low * of / 100, high * of / 100) if len(of) else [] for a, of in zip(embeddings, scores)])

    # The anchor's own leaf tells how near its positives are at least; then only what may be nearer is searched.
    anchors = filed.where(is_anchor).select(F.col("vec_id").alias("anchor_id"), "label", "embedding", "leaf")
    nearest_first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    own = stored(nearest_of_label(anchors), "own-leaf").withColumn("rank", F.row_number().over(nearest_first))
    least = own.where(F.col("rank") == positives).select("anchor_id", F.col("score").alias("least"))
    wider = anchors.join(least, "anchor_id", "left").withColumn("other", F.explode(leaves_above("embedding", "least")))
    wider = stored(wider.where("other <> leaf").drop("leaf", "least").withColumnRenamed("other", "leaf"), "positive-visits")
    nearest = own.drop("rank").unionByName(nearest_of_label(wider)).withColumn("rank", F.row_number().over(nearest_first))
    chosen = nearest.where(F.col("rank") <= positives).groupBy("anchor_id").agg(
        F.collect_list("vec_id").alias("positive_id"), F.collect_list("score").alias("positive_score")
    )

    asked = anchors.drop("leaf").join(chosen, "anchor_id").withColumn("leaf", F.explode(leaves_between("embedding", "positive_score")))
    result = "anchor_id bigint, positive_id bigint, positive_score double, vec_id bigint, score double"
    found = by_leaf(stored(asked, "negative-visits"), in_window, result)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        F.col("positive_score").cast("bigint").alias("positive_score"),
        F.col("score").cast("bigint").alias("negative_score"),
    )


def _scored(asked: pd.DataFrame, rows: pd.DataFrame, same_label: bool) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Blocks of `asked`, each with the ids of `rows` in order and its scores with them.

    The score is -inf for an asked row itself and for those whose label is not
    the same (or is, without `same_label`).
    """
    if not len(asked) or not len(rows):
        return
    rows = rows.sort_values("vec_id")
    ids, labels, vectors = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), np.stack(rows["embedding"])
    for i in range(0, len(asked), 128):
        some = asked.iloc[i : i + 128]
        wanted = (some["label"].to_numpy()[:, None] == labels) == same_label
        wanted &= some["anchor_id"].to_numpy()[:, None] != ids
        yield some, ids, np.where(wanted, np.stack(some["embedding"]) @ vectors.T, -np.inf)
