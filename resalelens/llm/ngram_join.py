"""Exact Jaccard self-join of documents on word n-grams, by set size.

Documents with equal n-gram sets form one class. Classes that may be similar meet under a
common key: light (small) sets enumerate their subsets of every overlap size that a link
allows; heavy (large) sets are cut by hash ranges into more pieces than two linked sets can
have differences, so one piece is equal in both, and its key heads an inverted list. A list
per single n-gram would be as long as the n-gram is common; a piece is as rare as the text.
The boundary is the largest size at which enumerating costs less than the lists.

Classes joined by keys form families. Passages that many texts quote can glue unrelated texts
into one family that outgrows the table, so large families are formed anew by each set's rarest
n-grams, of which linked sets share one too. Each family is cut into blocks of bounded size; for
every pair of blocks one task scans the inverted lists of single n-grams, counts overlaps
exactly and returns a spanning forest of the links, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resalelens.llm.wordhash import WHITE, byte_set, chunks, hashes, mix, spans
from resalelens.llm.worker import release
from resalelens.operators.components import connected_components

SPACE = byte_set(WHITE)
LIST_COST = 8  # work of an entry in an inverted list, whose sets must be compared, against one enumerated subset
UNTOUCHED = 25  # expected equal pieces of two sets at the threshold; none at all has a chance of e**-25
LEVEL = 1.5
BLOCK_SHINGLES = 500_000
BATCH_SHINGLES = 250_000
MOST_BROADCAST = 1_000_000


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's n-grams; a shorter text is one n-gram, one without words none."""
    for data, offsets in chunks(texts):
        starts, ends = spans(data, offsets, SPACE)
        h = hashes(data, starts, ends)
        grams = np.zeros(max(0, len(h) - words + 1), np.uint64)
        for k in range(words):
            grams = mix(grams * np.uint64(31) + h[k:k + len(grams)])
        first = np.searchsorted(starts, offsets)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= words:
                yield np.unique(grams[a:b - words + 1])
            elif b > a:
                gram = np.zeros(1, np.uint64)
                for k in range(a, b):
                    gram = mix(gram * np.uint64(31) + h[k:k + 1])
                yield mix(gram + np.uint64(b - a))
            else:
                yield grams[:0]


class Signatures:
    """Keys of which two sets share one if their Jaccard similarity is at least num/den."""

    def __init__(self, num: int, den: int):
        self.num, self.den = num, den
        self.edges = [1]
        while self.edges[-1] < 1 << 40:
            self.edges.append(max(self.edges[-1] + 1, int(self.edges[-1] * LEVEL)))
        self.boundary = 0
        while self.subsets(self.boundary + 1) <= LIST_COST * self.pieces(self.level(self.boundary + 1)):
            self.boundary += 1

    def level(self, n: int) -> int:
        return int(np.searchsorted(self.edges, n, "right")) - 1

    @cache
    def pieces(self, level: int) -> int:
        """One more than the differences that linked sets of this level can have, or enough to leave UNTOUCHED equal."""
        most = 2 * (self.edges[level + 1] - 1) * (self.den - self.num) // (self.den + self.num)
        k = 1
        while k < most + 1 and k * math.exp(-most / k) < UNTOUCHED:
            k += 1
        return k

    def drops(self, n: int) -> int:
        """Most elements of a set of size `n` that a linked set can lack."""
        return n * (self.den - self.num) // self.den

    def subsets(self, n: int) -> int:
        return sum(math.comb(n, k) for k in range(self.drops(n) + 1))

    def of(self, grams: np.ndarray) -> np.ndarray:
        """Keys of a set of sorted hashes; a set that only equal sets can match needs none."""
        n, out = len(grams), []
        if not n:
            return grams
        values = mix(grams + np.uint64(7))
        if n <= self.boundary:
            total = values.sum(keepdims=True)
            for k in range(self.drops(n) + 1):
                dropped = np.array(list(combinations(values, k)), np.uint64).sum(axis=1, dtype=np.uint64)
                out.append(mix(total - dropped + np.uint64(n - k)))
        largest = n * self.den // self.num
        if largest > self.boundary:
            for level in range(self.level(max(n, self.boundary + 1)), self.level(largest) + 1):
                out.append(self._lists(grams, level))
        return np.concatenate(out)

    def _lists(self, grams: np.ndarray, level: int) -> np.ndarray:
        """Keys of the pieces that are not empty. An empty piece is equal in unrelated sets; where pieces
        are so few that all equal ones might be empty, the set is cut again by another hash."""
        k, out = self.pieces(level), []
        bounds = (np.arange(1, k, dtype=np.float64) * (2.0**64 / k)).astype(np.uint64)
        for turn in range(1, 100):
            order = np.sort(mix(grams + np.uint64(turn)))
            cuts = np.concatenate([[0], np.searchsorted(order, bounds), [len(order)]])
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(order))])
            full = np.flatnonzero(np.diff(cuts))
            place = (np.uint64(level) << np.uint64(40)) + (np.uint64(turn) << np.uint64(32)) + full.astype(np.uint64)
            out.append(mix(sums[cuts[full + 1]] - sums[cuts[full]] + mix(place)))
            if len(full) == k or k > UNTOUCHED:
                break
        return np.concatenate(out)


def signed_sets(docs: DataFrame, words: int, num: int, den: int) -> DataFrame:
    """`id`, `place` (finds the row again), `n` n-grams, `cls` (equal for equal sets) and, once a task and class, `keys`."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        signatures, seen = Signatures(num, den), set()
        for batch in batches:
            n, cls, keys = [], [], []
            for s in shingle_sets(batch.column("text"), words):
                n.append(len(s))
                c = int(mix(s.sum(keepdims=True) + mix(s).sum(keepdims=True) + np.uint64(len(s)))[0].view(np.int64)) if len(s) else None
                cls.append(c)
                new = c is not None and c not in seen
                keys.append(signatures.of(s).view(np.int64) if new else None)
                if new and len(seen) < 1 << 20:
                    seen.add(c)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("place"), pa.array(n, pa.int64()), pa.array(cls, pa.int64()),
                                              pa.array(keys, pa.list_(pa.int64()))], ["id", "place", "n", "cls", "keys"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"id {kind}, place bigint, n bigint, cls bigint, keys array<bigint>")


class Unreached:
    """Inverted lists of the n-grams of sets that no link has reached yet."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray, members: np.ndarray):
        self.sets, self.sizes, self.left = sets, sizes, np.zeros(len(sets), bool)
        self.left[members] = True
        self._list(members)

    def _list(self, members: np.ndarray) -> None:
        grams = np.concatenate([self.sets[k] for k in members]) if len(members) else np.zeros(0, np.uint64)
        order = np.argsort(grams, kind="stable")
        self.grams, self.owner, self.listed, self.gone = grams[order], np.repeat(members, self.sizes[members])[order], len(members), 0

    def drop(self, some: np.ndarray) -> None:
        self.gone += int(self.left[some].sum())
        self.left[some] = False
        if 2 * self.gone > self.listed:
            self._list(np.flatnonzero(self.left))

    def linked(self, k: int, num: int, den: int) -> np.ndarray:
        """Unreached sets with a Jaccard similarity of at least num/den to set `k`."""
        a, b = np.searchsorted(self.grams, self.sets[k]), np.searchsorted(self.grams, self.sets[k], "right")
        size = b - a
        owner, common = np.unique(self.owner[np.repeat(a - np.cumsum(size) + size, size) + np.arange(size.sum())], return_counts=True)
        return owner[self.left[owner] & (den * common >= num * (self.sizes[owner] + self.sizes[k] - common))]


def block_links(words: int, num: int, den: int):
    """Links between the two sides of a pair of blocks, as a spanning forest.

    The search goes on from each set reached to those not reached yet, so a group of near copies
    costs about one comparison a member, not one a pair.
    """

    def find(table: pa.Table) -> pa.Table:
        release()
        cls, side = table["cls"].to_pylist(), table["side"].to_numpy()
        sets = [s for part in table["text"].chunks for s in shingle_sets(part, words)]
        sizes = np.array([len(s) for s in sets])
        sides = [Unreached(sets, sizes, np.flatnonzero(side == 0))]
        within = table["i"][0].as_py() == table["j"][0].as_py()
        if not within:
            sides.append(Unreached(sets, sizes, np.flatnonzero(side == 1)))
        out = []
        for seed in np.flatnonzero(side == 0).tolist():
            if not sides[0].left[seed]:
                continue
            sides[0].drop(np.array([seed]))
            reached = [seed]
            while reached:
                k = reached.pop()
                other = sides[0 if within else 1 - side[k]]
                new = other.linked(k, num, den)
                if len(new):
                    other.drop(new)
                    reached += new.tolist()
                    out += [(cls[k], cls[x]) for x in new]
        return pa.table({"a": pa.array([x for x, _ in out], pa.int64()), "b": pa.array([y for _, y in out], pa.int64())})

    return find


def with_members(rows: DataFrame, member: DataFrame) -> DataFrame:
    """The texts of `rows` that stand for a class of `member` (checkpointed), with its columns."""
    return rows.join(F.broadcast(member) if member.count() <= MOST_BROADCAST else member, "place")


def rarest_grams(texts: DataFrame, words: int, num: int, den: int) -> DataFrame:
    """`cls` and `key`: of each set of `texts` (cls, text) the rarest n-grams, one more than a linked set can lack.

    All sets rank n-grams alike, so two linked sets have one of these in common. N-grams of a
    single set take their places but are left out. A repeated row only adds n-grams.
    """

    def listed(cls: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        sizes = np.array([len(s) for s in sets])
        columns = [np.repeat(np.array(cls, np.int64), sizes), np.repeat(sizes, sizes), np.concatenate(sets).view(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["cls", "n", "key"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for batch in batches:
            cls, sets, size = [], [], 0
            for c, s in zip(batch.column("cls").to_pylist(), shingle_sets(batch.column("text"), words)):
                cls.append(c)
                sets.append(s)
                size += len(s)
                if size >= BATCH_SHINGLES:
                    yield listed(cls, sets)
                    cls, sets, size = [], [], 0
            if sets:
                yield listed(cls, sets)

    grams = texts.select("cls", "text").mapInArrow(split, "cls bigint, n bigint, key bigint")
    shared = grams.withColumn("sets", F.expr("count(*) over (partition by key)")).where("sets > 1")
    rank = F.expr("n - count(*) over (partition by cls) + row_number() over (partition by cls order by sets, key)")
    return shared.withColumn("rank", rank).where(F.col("rank") <= F.expr(f"n * {den - num} div {den} + 1")).select("cls", "key")


def families(keyed: DataFrame) -> DataFrame:
    """`cls` and `component` of every class that `keyed` (cls, key) joins with another, by one key or a chain of them."""
    lowest = F.expr("min(cls) over (partition by key)")
    near = keyed.select("cls", lowest.alias("low")).where("cls != low").distinct()
    return connected_components(near, "cls", "low").withColumnRenamed("node", "cls")


def family_members(rows: DataFrame, signed: DataFrame, words: int, num: int, den: int) -> DataFrame:
    """`cls`, `place` (of one of its texts), `n` and `component` (its family) of every class that may have a link."""
    first = signed.where("keys is not null").groupBy("cls").agg(F.min("place").alias("place"), F.first("n").alias("n"))
    member = first.join(families(signed.where("keys is not null").select("cls", F.explode("keys").alias("key"))), "cls").checkpoint()
    large = F.broadcast(member.groupBy("component").agg(F.sum("n").alias("size")).where(F.col("size") > BLOCK_SHINGLES).select("component"))
    glued = member.join(large, "component").drop("component").checkpoint()
    if glued.isEmpty():
        return member
    again = glued.join(families(rarest_grams(with_members(rows, glued), words, num, den)), "cls")
    return member.join(large, "component", "left_anti").unionByName(again).checkpoint()


def linked_rows(docs: DataFrame, words: int, num: int, den: int, id_col: str, text_col: str) -> DataFrame:
    """`id`, `place` (a hash of id and text), `n` n-grams and `component` (null for a text without words) of every row."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("place", F.xxhash64("id", "text"))
    signed = signed_sets(rows, words, num, den).checkpoint()
    member = family_members(rows, signed, words, num, den)
    size = member.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    found = with_members(rows, member.join(size, "component").withColumn("block", F.pmod("cls", "blocks")))
    pairs = (found.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
             .select("component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                     (F.col("block") > F.col("other")).cast("int").alias("side"), "cls", "text"))
    links = pairs.groupBy("component", "i", "j").applyInArrow(block_links(words, num, den), "a bigint, b bigint")
    joined = connected_components(links, "a", "b").withColumnRenamed("node", "cls")
    return signed.drop("keys").join(joined, "cls", "left").withColumn("component", F.coalesce("component", "cls"))


def ngram_components(docs: DataFrame, words: int = 5, num: int = 8, den: int = 10,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: its id, n_shingles and component_id, the smallest id reachable by links.

    Two rows link when their sets of `words`-grams have a Jaccard similarity of at least
    num/den. A-Z count as a-z; words are split at white space. A text with fewer words is one
    n-gram; one without words, or null, links with nothing and is its own component. Repeated
    rows share a component; a null id takes part and is never the smallest unless alone.
    Other columns are ignored.
    """
    rows = linked_rows(docs, words, num, den, id_col, text_col)
    smallest = rows.where("component is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    return rows.join(smallest, "component", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def drop_near_copies(docs: DataFrame, words: int = 5, num: int = 8, den: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` without near copies: the smallest id of each component stays, and every text without words.

    Rows equal in id and text count once. Columns stay as they are.
    """
    rows = linked_rows(docs, words, num, den, id_col, text_col)
    alone = F.coalesce("component", "place")
    kept = rows.groupBy(alone.alias("_component")).agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "place")).alias("x"))
    keyed = docs.withColumn("_place", F.xxhash64(id_col, text_col))
    return keyed.join(kept.select(F.col("x.place").alias("_place")), "_place", "left_semi").dropDuplicates(["_place"]).drop("_place")
