"""Approximate nearest neighbours by cosine, with learned partitions.

On a bounded sample, the graph of nearest neighbours is cut into partitions of about equal size
that keep neighbours together, and a softmax classifier learns which partitions the neighbours
of a vector lie in. Every vector is stored in its most probable partition; a query is sent to
several, as many as held-out vectors of the sample need, and ranked exactly against their rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 10_000
DEGREE = 10


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def neighbour_graph(x: np.ndarray, degree: int) -> np.ndarray:
    """Each row's `degree` nearest others in `x` (unit vectors), nearest first."""
    out = []
    for a in range(0, len(x), 1024):
        near = x[a:a + 1024] @ x.T
        near[np.arange(len(near)), np.arange(a, a + len(near))] = -np.inf
        top = np.argpartition(-near, min(degree, len(x) - 1) - 1, axis=1)[:, :degree]
        out.append(np.take_along_axis(top, np.argsort(-np.take_along_axis(near, top, 1), axis=1), 1))
    return np.concatenate(out)


def balanced_partition(x: np.ndarray, graph: np.ndarray, parts: int, rng: np.random.Generator, slack: float = 1.1) -> np.ndarray:
    """A partition of each row: rows move to where most neighbours are while there is room."""
    room = math.ceil(slack * len(x) / parts)
    centres = x[rng.choice(len(x), parts, replace=False)]
    label = np.full(len(x), -1)
    for turn in range(25):
        if turn < 10:  # a start from balanced clusters, then the graph decides
            score = x @ centres.T
        else:
            score = np.zeros((len(x), parts))
            np.add.at(score, (np.repeat(np.arange(len(x)), graph.shape[1]), label[graph].ravel()), 1.0)
            np.add.at(score, (graph.ravel(), np.repeat(label, graph.shape[1])), 1.0)
            score[np.arange(len(x)), label] += 0.5
        wish = np.argsort(-score, axis=1, kind="stable")
        gain = np.take_along_axis(score, wish[:, :1], 1)[:, 0] - score.mean(axis=1)
        free, label = np.full(parts, room), np.full(len(x), -1)
        for k in np.argsort(-gain, kind="stable"):
            label[k] = next(p for p in wish[k] if free[p])
            free[label[k]] -= 1
        if turn < 10:
            sums = np.zeros_like(centres)
            np.add.at(sums, label, x)
            centres = unit(sums + 1e-9)
    return label


class Router:
    """Softmax classifier from a vector to the partitions of its neighbours."""

    def __init__(self, sample: np.ndarray, parts: int, k: int, recall: float, seed: int = 7):
        rng = np.random.default_rng(seed)
        x = unit(sample.astype(np.float64))
        parts = max(1, min(parts, len(x) // 8))
        self.weights, self.bias, self.probes = np.zeros((x.shape[1], parts)), np.zeros(parts), 1
        if parts == 1:
            return
        graph = neighbour_graph(x, DEGREE)
        label = balanced_partition(x, graph, parts, rng)
        want = np.zeros((len(x), parts))
        np.add.at(want, (np.repeat(np.arange(len(x)), graph.shape[1]), label[graph].ravel()), 1 / (graph.shape[1] + 1))
        want[np.arange(len(x)), label] += 1 / (graph.shape[1] + 1)
        held = rng.random(len(x)) < 0.2
        self._fit(x[~held], want[~held])
        stored, order = self.scores(x).argmax(axis=1), np.argsort(-self.scores(x[held]), axis=1)
        place = np.argsort(order, axis=1)  # how early each partition is probed
        late = np.take_along_axis(place, stored[graph[held][:, :k]], 1)
        self.probes = next((m for m in range(1, parts) if (late < m).mean() >= recall), parts)

    def _fit(self, x: np.ndarray, want: np.ndarray, steps: int = 300, rate: float = 0.5) -> None:
        w = np.zeros((x.shape[1] + 1, want.shape[1]))
        first, second, x1 = np.zeros_like(w), np.zeros_like(w), np.hstack([x, np.ones((len(x), 1))])
        for t in range(1, steps + 1):  # Adam
            p = np.exp((s := x1 @ w) - s.max(axis=1, keepdims=True))
            slope = x1.T @ (p / p.sum(axis=1, keepdims=True) - want) / len(x) + 1e-5 * w
            first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
            w -= rate * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.99**t)) + 1e-8)
        self.weights, self.bias = w[:-1], w[-1]

    def scores(self, x: np.ndarray) -> np.ndarray:
        return unit(x) @ self.weights + self.bias


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """`id` and `v` of the rows that can be compared to others: finite and not zero."""
    return vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where(
        F.col("id").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0))


def rank_block(k: int):
    def rank(queries: pa.Table, rows: pa.Table) -> pa.Table:
        """The `k` best rows of a block for each query of a block; equal vectors have equal scores."""
        ids, out = rows["id"].to_numpy(), []
        if len(ids) and queries.num_rows:
            x, q = matrix(rows["v"]), matrix(queries["v"])
            size, own = np.sqrt((x * x).sum(axis=1)), np.sqrt((q * q).sum(axis=1))
            for a in range(0, len(q), 256):
                rough = (q[a:a + 256] / own[a:a + 256, None]) @ (x / size[:, None]).T
                for i, near, me in zip(range(a, len(q)), rough, queries["id"].to_numpy()[a:a + 256]):
                    near[ids == me] = -np.inf
                    least = np.partition(near, len(near) - min(k, len(near)))[len(near) - min(k, len(near))]
                    best = np.flatnonzero((near >= least - 1e-12) & (near > -np.inf))
                    exact = (x[best] * q[i]).sum(axis=1) / (size[best] * own[i])
                    out += [(me, ids[best[j]], exact[j]) for j in np.lexsort((ids[best], -exact))[:k]]
        columns = list(zip(*out)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    return rank


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, recall: float = 0.95, sample_rows: int = 8000,
                       part_rows: int = 2000, most_parts: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the `k` nearest found rows for each row where `is_query`.

    The score is the cosine in double precision; ties go to the smaller id, and rows with the
    query's own id are left out. The partitions are learned from the `sample_rows` rows with
    the smallest hashes of their ids; every row is indexed. `recall` is what held-out sample rows
    must reach. Vectors that are null, zero, of another length, or hold a null or a number that
    is not finite take no part, nor do null ids. Other columns are ignored.
    """
    rows = usable(vectors, id_col, vector_col)
    length = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    alike = F.size("v") == (length["n"] if length else 0)  # the commonest length
    rows, asked = rows.where(alike), usable(vectors.where(is_query), id_col, vector_col).where(alike)
    sample = [r["v"] for r in rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("v").collect()]
    if not sample:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    router = Router(np.array(sample), min(most_parts, math.ceil(rows.count() / part_rows)) + 3, k, recall)

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            part = router.scores(matrix(b["v"])).argmax(axis=1) if b.num_rows else []
            yield pa.RecordBatch.from_arrays([b["id"], b["v"], pa.array(part, pa.int32())], ["id", "v", "part"])

    stored = rows.mapInArrow(store, "id bigint, v array<double>, part int").checkpoint()
    sizes = {r["part"]: r["count"] for r in stored.groupBy("part").count().collect()}  # one number a partition
    held = np.array([sizes.get(p, 0) for p in range(len(router.bias))])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            order = np.argsort(-router.scores(matrix(b["v"])), axis=1, kind="stable") if b.num_rows else np.zeros((0, 1), int)
            before = np.cumsum(held[order], axis=1) - held[order]
            row, turn = np.nonzero((np.arange(order.shape[1]) < router.probes) | (before <= k))  # further while rows are too few
            yield pa.RecordBatch.from_arrays([b["id"].take(pa.array(row)), b["v"].take(pa.array(row)), pa.array(order[row, turn], pa.int32())], ["id", "v", "part"])

    routed = asked.mapInArrow(route, "id bigint, v array<double>, part int").checkpoint()
    asks = {r["part"]: r["count"] for r in routed.groupBy("part").count().collect()}
    grid = vectors.sparkSession.createDataFrame([(p, math.ceil(n / BLOCK_ROWS), math.ceil(asks.get(p, 1) / BLOCK_ROWS)) for p, n in sizes.items()],
                                                "part int, row_blocks int, query_blocks int")  # at most `most_parts` + 3 rows
    spread = lambda t, own, other, a, b: (t.join(F.broadcast(grid), "part").withColumn(a, F.pmod(F.xxhash64("id"), own).cast("int"))
                                          .withColumn(b, F.explode(F.sequence(F.lit(0), F.col(other) - 1))).select("part", "rb", "qb", "id", "v"))
    key = ["part", "rb", "qb"]
    found = (spread(routed, "query_blocks", "row_blocks", "qb", "rb").groupBy(*key)
             .cogroup(spread(stored, "row_blocks", "query_blocks", "rb", "qb").groupBy(*key))
             .applyInArrow(rank_block(k), "query_id bigint, vec_id bigint, score double"))
    place = F.expr("row_number() over (partition by query_id order by score desc, vec_id)")
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
