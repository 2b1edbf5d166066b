"""What each text filter removes, alone and behind the others, in every order of applying them.

Documents arrive as a stream of files. Filters that look at one text judge it at once. The last one
fails a text that a smaller document id has too, which later files can still change: per distinct
text, the stream's state keeps the smallest id so far. When a smaller one arrives, the earlier
document is taken out of the counts as passing and put back as failing. Counts are kept per part,
set of failed filters and label, at most a few hundred rows a part, and give every order's figures.
The state takes about 100 bytes a text, where the session keeps streaming state: in memory, or with
the RocksDB provider on disk.
"""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resalelens.llm.wordhash import WHITE, byte_set, chunks, hashes, spans

SPACE, CAPITAL, SYMBOL = byte_set(WHITE), byte_set(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), byte_set(b"#$%&*|")
CHARACTER = np.arange(256) & 0xC0 != 0x80  # bytes that begin a character
NO_ID = 2**63 - 1
MOST_KEPT = 1 << 16


def prose_failures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text a number whose bits tell what it fails: 1 under 200 words, 2 under half of its words distinct,
    4 more than 3% capital letters A-Z, 8 one of the symbols #$%&*|."""
    starts, ends = spans(data, offsets, SPACE)
    first = np.searchsorted(starts, offsets)
    words, text = np.diff(first), np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    keys = hashes(data, starts, ends, fold_case=False)
    order = np.lexsort((keys, text))
    new = np.ones(len(keys), bool)
    new[1:] = (np.diff(keys[order]) != 0) | (np.diff(text[order]) != 0)
    distinct = np.bincount(text[order][new], minlength=len(words))
    count = lambda table: np.diff(np.concatenate([[0], np.cumsum(table[data])])[offsets])
    return ((words < 200) + 2 * (100 * distinct < 50 * words) + 4 * (100 * count(CAPITAL) > 3 * count(CHARACTER)) + 8 * (count(SYMBOL) > 0))


def judged(docs: DataFrame, judge: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """id, part, a digest of the text and the filters it fails."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fails, digests = [np.zeros(0, np.int64)], []
            for data, offsets in chunks(batch.column(2)):
                fails.append(judge(data, offsets))
                digests += [hashlib.blake2b(data[a:b], digest_size=16).digest() for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(digests, pa.binary()), pa.array(np.concatenate(fails), pa.int32())],
                                             ["id", "part", "digest", "fails"])

    return docs.mapInArrow(rows, "id bigint, part string, digest binary, fails int")


def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of one text, cell and task as one: how many there are, their smallest id and how many have it."""
    kept: dict[tuple, list[int]] = {}

    def emit() -> pa.RecordBatch:
        keys, values = list(map(list, zip(*kept))), list(map(list, zip(*kept.values())))
        kept.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip([*keys, *values], (pa.binary(), pa.string(), *[pa.int64()] * 3))],
                                          ["digest", "cell", "n", "id", "n_lowest"])

    for batch in batches:
        for i, *key in zip(*(batch[c].to_pylist() for c in ("id", "digest", "cell"))):
            row = kept.setdefault(tuple(key), [0, i, 0])
            row[0] += 1
            if i < row[1]:
                row[1:] = [i, 0]
            row[2] += i == row[1]
            if len(kept) >= MOST_KEPT:
                yield emit()
    if kept:
        yield emit()


def update_lowest(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Changes of the counts by new rows of a group of texts. All rows of a text but those with its smallest id are copies.

    The state maps the digest of each text to its smallest id and how many rows of each cell have it.
    """
    known = json.loads(state.get[0]) if state.exists else {}
    changes: Counter = Counter()
    for frame in frames:
        for digest, cell, n, i, n_lowest in zip(frame["digest"], frame["cell"], *(frame[c].tolist() for c in ("n", "id", "n_lowest"))):
            changes[cell, True] += n
            text = digest.hex()
            lowest, cells = known.get(text, (None, {}))
            if lowest is not None and i > lowest:
                continue
            if i != lowest:  # takes back what the earlier smallest id counted
                for old, m in cells.items():
                    changes[old, False] -= m
                    changes[old, True] += m
                cells = {}
            changes[cell, False] += n_lowest
            changes[cell, True] -= n_lowest
            known[text] = i, cells | {cell: cells.get(cell, 0) + n_lowest}
    state.update((json.dumps(known),))
    some = [(cell, copy, n) for (cell, copy), n in changes.items() if n]
    yield pd.DataFrame(some, columns=["cell", "copy", "n"])


def failure_counts(docs: DataFrame, labels: DataFrame, folder: str, judge: Callable[[np.ndarray, np.ndarray], np.ndarray] = prose_failures,
                   copy_bit: int = 16, groups: int = 1 << 20, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Documents per part, `fails` (bits of the failed filters), quality and toxic, from a stream of documents.

    All files that `docs` has now are read in micro-batches. Counts and state stay in `folder`; a later
    call with the same folder reads only new files and gives the counts of all. A null text is empty
    and a null part is ''; a null id is larger than any other. Rows that repeat the smallest id of their
    text all pass as originals. The texts' state lies in `groups` groups, best of some dozens of texts
    each; their number must stay the same for a folder. `labels` has doc_id, quality and toxic; an unlabelled document counts as 0 in both.
    """
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("quality"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = judged(docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)), F.coalesce(F.col(part_col), F.lit("")), text_col), judge)
    cell = F.to_json(F.struct("part", "fails", F.coalesce("quality", F.lit(0)).alias("quality"), F.coalesce("toxic", F.lit(0)).alias("toxic")))
    changes = (rows.join(marks, "id", "left").select("id", "digest", cell.alias("cell"))
               .mapInArrow(counted, "digest binary, cell string, n bigint, id bigint, n_lowest bigint")
               .withColumn("texts", F.pmod(F.xxhash64("digest"), F.lit(groups))).groupBy("texts")
               .applyInPandasWithState(update_lowest, "cell string, copy boolean, n bigint", "texts string", "append", "NoTimeout"))

    def keep(batch: DataFrame, number: int) -> None:
        batch.groupBy("cell", "copy").agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{folder}/counts/batch={number}")

    changes.writeStream.foreachBatch(keep).option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start().awaitTermination()
    counts = docs.sparkSession.read.schema("cell string, copy boolean, n bigint").parquet(f"{folder}/counts")
    named = F.from_json("cell", "part string, fails int, quality int, toxic int")
    return (counts.groupBy("cell", "copy").agg(F.sum("n").alias("n")).where("n != 0")
            .select(named.alias("c"), "copy", "n").select("c.part", (F.col("c.fails") + F.col("copy").cast("int") * copy_bit).alias("fails"), "c.quality", "c.toxic", "n"))


def filter_interactions(counts: DataFrame, names: str = "ABCDE") -> DataFrame:
    """Per part and order of applying the filters, what each step keeps and removes, from `failure_counts`.

    Bit k of `fails` belongs to the k-th letter of `names`. removed: documents that the step's filter
    takes from those still there; redundant: those it fails that were gone before; unique_fails: those
    that fail nothing else; good_lost and toxic_lost: removed ones labelled so; shapley: what the filter
    removes, summed over all orders.
    """
    steps = [("".join(names[k] for k in order), s + 1, sum(1 << k for k in order[:s]), 1 << order[s])
             for order in permutations(range(len(names))) for s in range(len(names))]
    steps = counts.sparkSession.createDataFrame(steps, "filter_order string, step int, gone int, own int")
    fails, gone, own = F.col("fails"), F.col("gone"), F.col("own")
    hit, before = fails.bitwiseAND(own) != 0, fails.bitwiseAND(gone) != 0
    total = lambda when, name: F.sum(F.when(when, F.col("n")).otherwise(0)).alias(name)
    each = (counts.withColumn("gone", F.explode(F.sequence(F.lit(0), F.lit((1 << len(names)) - 1))))
            .withColumn("own", F.explode(F.array(*[F.lit(1 << k) for k in range(len(names))]))).where(gone.bitwiseAND(own) == 0)
            .groupBy("part", "gone", "own").agg(
                total(~hit & ~before, "kept"), total(hit & ~before, "removed"), total(hit & before, "redundant"), total(fails == own, "unique_fails"),
                total(hit & ~before & (F.col("quality") == 1), "good_lost"), total(hit & ~before & (F.col("toxic") == 1), "toxic_lost")))
    return (each.join(F.broadcast(steps), ["gone", "own"])
            .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own")))
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))
