"""Exact copies, spelling variants and hard negatives against brute force."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pulseframe.llm import exact_copies, hard_negatives, spelling
from pulseframe.llm.blocks import compared


def test_equal_texts_are_grouped_to_their_last_character(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "FIRST_PIECE", 64)
    monkeypatch.setattr(exact_copies, "GROWTH", 8)
    # Texts that part exactly where a piece ends, and one row more or less beyond it.
    texts = ["A", "a", "a", None, "", "x" * 64, "x" * 65, "X" * 64, "x" * 576, "x" * 576, "x" * 577, "x" * 64 + "é" * 600, "x" * 64 + "É" * 600,
             *["hot"] * 50, *["y" * 5000 + str(i % 3) for i in range(9)]]
    ids = [1, 1, None, *range(3, len(texts))]
    docs = spark.createDataFrame([(i, t, "a", 7) for i, t in zip(ids, texts)], "doc_id long, text string, piece string, n long")
    groups = {}
    for i, t in zip(ids, texts):
        groups.setdefault("".join(c.lower() if c.isascii() else c for c in t or ""), []).append(i)
    want = sorted((str(i), str(max(x for x in g if x is not None)), len(g)) for g in groups.values() for i in g)
    rows = exact_copies.equal_texts(docs).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in rows) == want
    kept = [r for r in rows if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)
    left = exact_copies.without_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_copies.equal_texts(docs.limit(0)).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("letters_a_block", [1500, 1 << 16])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, letters_a_block):
    monkeypatch.setattr(spelling, "LETTERS_A_BLOCK", letters_a_block)
    pick = random.Random(1)
    n = {"".join(pick.choices("abç", k=pick.randint(1, 6))): pick.randint(1, 90) for _ in range(250)}
    n |= {"z" * 300: 5, "z" * 150 + "y" + "z" * 149: 10, "z" * 301: 20, "long": 1}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    rows = [(w, c - 1) for w, c in n.items()] + [(w, 1) for w in n] + [(None, 3), ("", 4)]
    got = spelling.variants(spark.createDataFrame(rows, "word string, n long"))
    assert {tuple(r) for r in got.collect()} == {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_no_words_have_no_variants(spark):
    docs = spark.createDataFrame([(1, "Éa ÉA2b-"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.words_of(docs).collect()] == [(1, "Éa"), (1, "Éa"), (1, "b")]
    assert spelling.variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF_SAMPLE", 60)
    pick = np.random.default_rng(1)
    centres = 3 * pick.normal(size=(5, 8))
    x = np.concatenate([centres[pick.integers(0, 5, 400)] + 0.4 * pick.normal(size=(400, 8)), np.zeros((3, 8)), np.ones((40, 8))])
    label = pick.integers(0, 4, len(x))
    rows = [(i, v.tolist(), int(n), "x") for i, (v, n) in enumerate(zip(x, label))]
    odd = [(5000, None, 1, ""), (5100, [1.0] * 8, None, ""), (5200, [float("nan")] * 8, 1, ""), (5300, [None] * 8, 1, ""), (5400, [1.0], 1, ""), (None, [1.0] * 8, 1, ""), rows[20]]
    whole, ids, want = np.floor(256 * x), np.arange(len(x)), set()
    for a in range(0, len(x), 20):
        score = whole @ whole[a]
        order = [i for i in np.lexsort((ids, -score)) if i != a]
        for p in [i for i in order if label[i] == label[a]][:5]:
            allowed = [i for i in order if label[i] != label[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            want |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(allowed[:5], 1)}
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, leaf string")
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 20 == 0)
    assert {tuple(r) for r in got.collect()} == want and len(want) > 100
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_the_tree_skips_leaves_that_cannot_hold_a_score(monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF_SAMPLE", 20)
    pick = np.random.default_rng(2)
    x = np.repeat(5 * pick.normal(size=(10, 6)), 50, axis=0) + 0.1 * pick.normal(size=(500, 6))
    tree = hard_negatives.Tree(x)
    leaf, tree.ranges = tree.file(x)
    for a in x[::50]:
        score = x @ a
        low, high = np.sort(score)[[-20, -3]]
        reached = tree.reached(a, low, high)
        assert set(leaf[(score >= low) & (score <= high)]) <= set(reached)
        assert len(reached) < len(set(leaf)) / 2


def test_one_walk_finds_the_leaves_of_several_score_ranges(monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF_SAMPLE", 20)
    pick = np.random.default_rng(3)
    x = np.repeat(5 * pick.normal(size=(10, 6)), 50, axis=0) + 0.1 * pick.normal(size=(500, 6))
    tree = hard_negatives.Tree(x)
    tree.ranges = tree.file(x)[1]
    for a in x[::50]:
        high = np.sort(x @ a)[[-5, -100, -300]]
        low = high - 0.5
        each = [tree.reached(a, *window) for window in zip(low, high)]
        assert sorted(tree.reached(a, low, high)) == sorted(set().union(*each))
        assert tree.reached(a, low[:0], high[:0]) == []


def test_first_values_within_ranges():
    values = np.array([-9, -7, -7, -7, 0, 4, np.inf])
    place, size = hard_negatives.first_within(values, np.array([-8, 5, -9, 1]), np.array([0, 100, -9, -1]), 2)
    assert place.tolist() == [1, 2, 0] and size.tolist() == [2, 0, 1, 0]


def test_rows_move_once_when_keys_are_few(spark):
    asked = spark.createDataFrame([(n, n % 3) for n in range(20)] + [(20, None)], "a long, leaf long")
    filed = spark.createDataFrame([(n, n % 4) for n in range(30)] + [(30, None)], "b long, leaf long")

    def pairs(asked, filed):
        return pd.DataFrame([(a, b) for a in asked.get("a", []) for b in filed.get("b", [])], columns=["a", "b"])

    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        either = [compared(asked, filed, ["leaf"], ("a", "b"), pairs, "a long, b long", block=4, few_keys=few) for few in (False, True)]
        joins = [df._jdf.queryExecution().executedPlan().toString().count("BroadcastHashJoin") for df in either]
        found = [sorted(map(tuple, df.collect())) for df in either]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert joins == [0, 2]
    assert found[0] == found[1] == sorted((a, b) for a in range(20) for b in range(30) if a % 3 == b % 4)
