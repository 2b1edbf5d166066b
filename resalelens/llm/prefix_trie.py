"""The prefix trie of conversations: which openings they share, and what sharing them saves.

A conversation becomes a path: 20 bytes a turn, of which the last four count the characters of
its text. Equal paths are one row. Sorted paths have their longest common prefix next to them, so
the trie of a sorted block follows from the links between neighbours alone: taken from the
longest common prefix to the shortest, every link joins two components of a union-find under the
node where they part. Blocks are small parts of range partitions and differ only in nodes on the
path to a neighbouring block. Those, one row per block and depth, are merged by their prefix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN = 20
IDS_BITS = 12
MOST_BROADCAST = 1_000_000
NODE = "node binary, parent binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, " \
       "n_leaves bigint, saved_tokens bigint, ends_sha256 string"
NOBODY = hashlib.sha256().hexdigest()


class Path(NamedTuple):
    turns: bytes
    n: int  # conversations that are this path
    lowest: int  # smallest id of these
    ends: str  # digest of their ids


def common_turns(a: bytes, b: bytes) -> int:
    """Turns that two paths share from the start."""
    low, high = 0, min(len(a), len(b)) // TURN
    while low < high:
        mid = (low + high + 1) // 2
        if a[low * TURN:mid * TURN] == b[low * TURN:mid * TURN]:
            low = mid
        else:
            high = mid - 1
    return low


class Forest:
    """Components of a sorted block of distinct paths. Each is everything below one node, which is not yet written:
    it may still gain children.

    `before` and `after` count the turns shared with the paths next to the block, -1 without one.
    """

    def __init__(self, paths: list[Path], before: int, after: int):
        self.paths, self.before, self.after = paths, before, after
        shared = [common_turns(a.turns, b.turns) for a, b in zip(paths, paths[1:])]
        self.depth = [len(p.turns) // TURN for p in paths]
        self.n, self.lowest = [p.n for p in paths], [p.lowest for p in paths]
        self.ends: list[str | None] = [p.ends for p in paths]
        self.last, self.root = list(range(len(paths))), list(range(len(paths)))
        self.leaves = [int(d > s) for d, s in zip(self.depth, [*shared, after])]
        self.children, self.saved = [0] * len(paths), [0] * len(paths)
        self.below: list[list[int]] = [[] for _ in paths]  # rows of the node's children
        self.rows: list[list] = []
        self.parent: list[int] = []
        for k in np.argsort(-np.array(shared, np.int64), kind="stable").tolist():
            self._join(self._find(k), self._find(k + 1), shared[k])
        self._rise(0, -1)

    def _find(self, k: int) -> int:
        while self.root[k] != k:
            self.root[k] = self.root[self.root[k]]
            k = self.root[k]
        return k

    def _join(self, a: int, b: int, depth: int) -> None:
        """Puts neighbours `a` and `b` under their common node."""
        self._rise(a, depth)
        self._rise(b, depth)
        self.root[b], self.last[a] = a, self.last[b]
        self.lowest[a] = min(self.lowest[a], self.lowest[b])
        for values in (self.n, self.leaves, self.children, self.saved):
            values[a] += values[b]
        small, large = sorted((self.below[a], self.below[b]), key=len)
        large += small
        self.below[a], self.below[b] = large, []

    def _rise(self, c: int, to: int) -> None:
        """Writes the component's node and those above it that have no other child, down to depth `to`."""
        turns = self.paths[c].turns
        for depth in range(self.depth[c], to, -1):
            size = int.from_bytes(turns[depth * TURN - 4:depth * TURN]) if depth else 0
            seen = c == 0 and depth <= self.before
            shared = seen or self.last[c] == len(self.paths) - 1 and depth <= self.after
            self.saved[c] += (self.n[c] - (not seen)) * size
            for child in self.below[c]:
                self.parent[child] = len(self.rows)
            self.below[c] = [len(self.rows)]
            self.rows.append([hashlib.md5(turns[:depth * TURN]).digest() if shared else None, self.lowest[c], depth, self.n[c],
                              self.children[c], self.leaves[c], self.saved[c], self.ends[c]])
            self.parent.append(-1)
            self.children[c], self.ends[c] = int(not seen), None
        self.depth[c] = min(self.depth[c], to)

    def table(self) -> pa.RecordBatch:
        """The nodes. One that another block may share has a key and this block's part of its figures."""
        node, lowest, *figures, ends = map(list, zip(*self.rows))
        above = [(None, None) if p < 0 else (node[p], None if node[p] else lowest[p]) for p in self.parent]
        columns = [node, [a for a, _ in above], lowest, figures[0], [b for _, b in above], *figures[1:], ends]
        kinds = [pa.binary(), pa.binary(), *[pa.int64()] * 7, pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [f.split()[0] for f in NODE.split(", ")])


def whole_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[Path]:
    """Paths from sorted rows, of which several may hold the ids of one path."""
    turns, n, lowest, digest = None, 0, 0, None
    for batch in batches:
        for path, count, low, ids in zip(*(batch[c].to_pylist() for c in ("path", "n", "lowest", "ids"))):
            if path != turns:
                if turns is not None:
                    yield Path(turns, n, lowest, digest.hexdigest())
                turns, n, lowest, digest = path, 0, low, hashlib.sha256()
            digest.update(("," * (n > 0) + ids).encode())
            n, lowest = n + count, min(low, lowest)
    if turns is not None:
        yield Path(turns, n, lowest, digest.hexdigest())


def turn_path(turns: str) -> Column:
    """The path of an array of turns as `turns_in_order` gives them."""
    return F.unhex(F.array_join(turns, ""))


def turns_in_order(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                   role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Per conversation: its id and `turns`, an array with a short text for each turn, equal for equal role and text.

    Turns come in ascending order, a null number first, equal numbers by role. A null role or text is
    empty; repeated rows are turns of their own; rows without a conversation id belong to none.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    mark = F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)), F.lpad(F.hex(F.length(text)), 8, "0"))
    rows = conversations.where(F.col(id_col).isNotNull()).select(id_col, F.struct(F.col(turn_col).alias("at"), role.alias("role"), mark.alias("mark")).alias("t"))
    return rows.groupBy(id_col).agg(F.transform(F.sort_array(F.collect_list("t")), lambda t: t["mark"]).alias("turns"))


def prefix_trie(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns", block_bytes: int = 1 << 20) -> DataFrame:
    """One row per distinct opening of conversations given as ids and arrays of turns (`turns_in_order`).

    conv_id and parent_conv_id name a node and its parent by the smallest id that starts with them;
    depth counts its turns. n_convs conversations start with it; it has n_children children and
    n_leaves nodes without any at or below it. saved_tokens is what storing every turn once saves at and below it: the
    characters of each node's last text, times the conversations beyond the first. ends_sha256 is the
    SHA-256 of the ascending ids that end here. No conversations give no rows; ids must be distinct.
    A task holds about `block_bytes` of paths at once.
    """
    spark = conversations.sparkSession
    ids = F.array_join(F.sort_array(F.collect_list("id")), ",")
    paths = (conversations.select(F.col(id_col).alias("id"), turn_path(turns_col).alias("path"))
             .groupBy("path", F.shiftright("id", IDS_BITS).alias("part")).agg(F.count("*").alias("n"), F.min("id").alias("lowest"), ids.alias("ids"))
             .repartitionByRange("path").sortWithinPartitions("path", "part").withColumn("place", F.spark_partition_id()).checkpoint())
    ends = paths.groupBy("place").agg(F.min("path").alias("first"), F.max("path").alias("last")).orderBy("place").collect()  # one row a partition
    beside = {r["place"]: (b and bytes(b["last"]), a and bytes(a["first"])) for b, r, a in zip([None, *ends], ends, [*ends[1:], None])}
    shared = spark.sparkContext.broadcast(beside)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        before, after = shared.value[first["place"][0].as_py()]
        block, size = [], 0
        for path in whole_paths(chain([first], batches)):
            if size >= block_bytes:
                yield Forest(block, -1 if before is None else common_turns(before, block[0].turns), common_turns(block[-1].turns, path.turns)).table()
                before, block, size = block[-1].turns, [], 0
            block.append(path)
            size += len(path.turns) + TURN
        yield Forest(block, -1 if before is None else common_turns(before, block[0].turns),
                     -1 if after is None else common_turns(block[-1].turns, after)).table()

    nodes = paths.mapInArrow(grow, NODE).checkpoint()
    total = lambda c: F.sum(c).alias(c)
    open_nodes = nodes.where("node is not null").groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.lit(None).cast("bigint").alias("parent_conv_id"),
        total("n_convs"), total("n_children"), total("n_leaves"), total("saved_tokens"), F.max("ends_sha256").alias("ends_sha256")).checkpoint()
    above = open_nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    if open_nodes.count() <= MOST_BROADCAST:
        above = F.broadcast(above)
    return (nodes.where("node is null").unionByName(open_nodes).join(above, "parent", "left")
            .select(F.col("conv_id"), "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), "n_convs", "n_children",
                    "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NOBODY)).alias("ends_sha256")))
