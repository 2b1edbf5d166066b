"""Packing token sequences by vector best-fit.

Every document becomes its token ids and an end mark; only one longer than a sequence is cut.
Pieces are dealt evenly into groups; a group places its pieces from the longest down, each in
the open sequence that it fits best. A sequence has three capacities (tokens, documents and
attention cost, the sum of squared lengths), and a piece must fit them all.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resalelens.llm.tokens import encoder
from resalelens.llm.worker import release

GROUP_PIECES = 12_000
WEIGHTS = (1.0, 0.001, 0.001)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: the document's id, piece (from 0), start, length and ids_crc32.

    A null or empty text is the end mark alone. The checksum is over little-endian 32-bit ids.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, row = [], 0
            for counts, ids in encoder(tokenizer_path).encode(batch.column(1), with_ids=True):
                ends = np.cumsum(counts).tolist()
                for a, b in zip([0, *ends], ends):
                    doc = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    out += [(row, k, s, min(capacity, len(doc) - s), zlib.crc32(doc[s:s + capacity]))
                            for k, s in enumerate(range(0, len(doc), capacity))]
                    row += 1
            columns = [pa.array(c, pa.int64()) for c in zip(*out)] or [pa.array([], pa.int64())] * 5
            yield pa.RecordBatch.from_arrays([batch.column(0).take(columns[0]), columns[1].cast(pa.int32()), *columns[2:]],
                                             ["id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(cut, f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")
            .withColumnRenamed("id", id_col))


def best_fit(lengths: np.ndarray, tokens: int, documents: int, attention: int, by: str = "norm",
             weights: tuple[float, float, float] = WEIGHTS) -> tuple[np.ndarray, np.ndarray]:
    """The bin and offset of each length, longest first; ties go to the bin opened first.

    Of the bins that a piece fits in every capacity it takes the one with the smallest weighted
    norm of what then is left (`by` "norm") or the largest weighted dot-product of the piece and
    what is left before ("dot"). A piece that exceeds a capacity by itself has a bin alone.
    """
    full = np.array([tokens, documents, attention], np.float64)
    weight = np.array(weights)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    least = lengths.min(initial=tokens)
    left, name, opened, n = np.zeros((3, 256)), np.zeros(256, np.int64), 0, 0
    for k in order:
        x = lengths[k]
        need = np.array([x, 1.0, x * x])
        now = left[:, :n]
        fits = np.flatnonzero((now[0] >= x) & (now[1] >= 1) & (now[2] >= need[2]))
        if len(fits):
            share = now[:, fits] / full[:, None]
            if by == "dot":
                best = fits[np.argmax((weight * need / full) @ share)]
            else:
                best = fits[np.argmin(weight @ (share - (need / full)[:, None]) ** 2)]
        else:
            if n == left.shape[1]:
                left, name = np.hstack([left, np.zeros_like(left)]), np.concatenate([name, np.zeros_like(name)])
            best, n = n, n + 1
            left[:, best], name[best], opened = full, opened, opened + 1
        bins[k], offsets[k] = name[best], tokens - left[0, best]
        left[:, best] -= need
        if left[0, best] < least or left[1, best] < 1 or left[2, best] < least * least:  # closed; the others keep their order
            left[:, best:n - 1], name[best:n - 1] = left[:, best + 1:n].copy(), name[best + 1:n].copy()
            n -= 1
    return bins, offsets


def pack_pieces(pieces: DataFrame, capacity: int = 2048, most_documents: int | None = None, most_attention: int | None = None,
                by: str = "norm", weights: tuple[float, float, float] = WEIGHTS) -> DataFrame:
    """`pieces` with sequence_id and offset; the pieces of a sequence lie side by side from 0.

    Without their own limits, documents and attention cost are bounded by `capacity` tokens.
    `pieces` needs a column length of 1 to `capacity` and is read once to count its rows.
    """
    documents, attention = most_documents or capacity, most_attention or capacity * capacity
    groups = max(1, math.ceil(pieces.count() / GROUP_PIECES))
    dealt = pieces.repartition(groups).sortWithinPartitions(F.desc("length"), *[c for c in pieces.columns if c != "length"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        held, rows, first = [], 0, 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= 2 * GROUP_PIECES:  # a group dealt unevenly is packed in parts
                done, first = place(held, first)
                yield from done
                held, rows = [], 0
        if rows:
            yield from place(held, first)[0]

    def place(held: list[pa.RecordBatch], first: int) -> tuple[list[pa.RecordBatch], int]:
        table = pa.Table.from_batches(held)
        bins, offsets = best_fit(table["length"].to_numpy(), capacity, documents, attention, by, weights)
        ids = (table["_group"].to_numpy().astype(np.int64) << 32) + first + bins
        table = table.drop_columns("_group").append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offsets))
        return table.to_batches(), first + int(bins.max()) + 1

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return dealt.withColumn("_group", F.spark_partition_id()).mapInArrow(pack, f"{schema}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, **limits) -> DataFrame:
    """Every piece of every document with its place; see `token_pieces` and `pack_pieces`."""
    return pack_pieces(token_pieces(docs, tokenizer_path, capacity).checkpoint(), capacity, **limits)
