"""Neighbour search: recall and scores against brute force on made-up clustered vectors."""

import math

import numpy as np
from pyspark.sql import functions as F

from resalelens.llm import neighbours
from resalelens.llm.neighbours import balanced_partition, nearest_neighbours, neighbour_graph, unit

SCHEMA = "vec_id long, embedding array<float>, rank string"


def brute(ids, x, k):
    x = x.astype(np.float32).astype(np.float64)
    size = np.sqrt((x * x).sum(axis=1))
    for i in np.flatnonzero(ids % 20 == 0):
        score = (x * x[i]).sum(axis=1) / (size * size[i])
        order = [j for j in np.lexsort((ids, -score)) if j != i][:k]
        yield from ((ids[i], r, ids[j], score[j]) for r, j in enumerate(order, 1))


def test_recall_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 150)  # partitions span several blocks
    rng = np.random.default_rng(8)
    x = rng.normal(size=(40, 16))[rng.integers(0, 40, 3000)] + 0.3 * rng.normal(size=(3000, 16))
    x[100:140] = x[100]  # equal vectors: ties go to the smaller id
    ids = rng.permutation(3000)
    docs = spark.createDataFrame([(int(i), [float(a) for a in v], "x") for i, v in zip(ids, x)], SCHEMA)
    got = nearest_neighbours(docs, F.col("vec_id") % 20 == 0, k=5, part_rows=250).collect()
    want = {(q, v): s for q, _, v, s in brute(ids, x, 5)}
    assert len(got) == 5 * 150 and sum((r["query_id"], r["vec_id"]) in want for r in got) >= 0.9 * len(want)
    assert all(abs(want.get((r["query_id"], r["vec_id"]), r["score"]) - r["score"]) < 1e-12 for r in got)


def test_few_and_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], ""), (1, [1.0, 1.0], ""), (2, [2.0, 2.0], ""), (3, [0.0, 0.0], ""), (4, None, ""), (5, [nan, 1.0], ""), (6, [inf, 1.0], ""),
            (7, [None, 1.0], ""), (8, [1.0], ""), (None, [1.0, 0.0], ""), (20, [-1.0, 0.0], "")]
    got = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    assert [tuple(r)[:3] for r in got] == [(0, 1, 1), (0, 2, 2), (0, 3, 20), (20, 1, 1), (20, 2, 2), (20, 3, 0)]
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA), F.col("vec_id") >= 0).count() == 0


def test_partitions_are_balanced_and_keep_neighbours():
    rng = np.random.default_rng(1)
    x = unit(rng.normal(size=(8, 12))[rng.integers(0, 8, 800)] + 0.2 * rng.normal(size=(800, 12)))
    graph = neighbour_graph(x, 10)
    label = balanced_partition(x, graph, 8, rng)
    assert np.bincount(label).max() <= math.ceil(1.1 * 800 / 8) and (label[graph] == label[:, None]).mean() > 0.7


def test_queries_of_another_length_take_no_part(spark):
    rows = [(k, [1.0, float(k)], "") for k in range(1, 9)] + [(20, [1.0, 2.0, 3.0], ""), (40, [1.0, 2.0, 3.0], "")]
    got = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id").isin(8, 20, 40), k=2).collect()
    assert sorted((r["query_id"], r["vec_id"]) for r in got) == [(8, 6), (8, 7)]
