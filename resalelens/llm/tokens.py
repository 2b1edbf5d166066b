"""Token counts and ids of whole texts by a vocabulary file of the `tokenizers` library.

A vocabulary that drops white space encodes a text as its space-separated units one after
the other, so a space is a safe boundary to cut at. Units repeat a lot: each distinct one
is encoded once per worker, in batches of about equal bytes, and kept in a bounded table.
A vocabulary that keeps white space has no such boundary; its texts are encoded whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resalelens.llm.worker import held
from resalelens.llm.wordhash import byte_set, chunks, hashes, spans

BATCH_BYTES = 1 << 18
MOST_UNITS = 2_000_000
MARK = "\x01"
TAIL = b".,;:!?#$%&*"
PLAIN = re.compile("[a-zß-öø-ÿ]+")
IN_TAIL, GAP = byte_set(TAIL), byte_set(b" \n")
LETTER_OR_DIGIT = byte_set(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")


class UnitTable:
    """Finds rows by 64-bit keys: open addressing, whole arrays of keys at once."""

    def __init__(self, slots: int = 1 << 16):
        self.keys, self.rows, self.n = np.zeros(slots, np.uint64), np.full(slots, -1, np.int32), 0

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, -1 if it has none."""
        mask = np.uint64(len(self.keys) - 1)
        slot = (keys & mask).astype(np.int64)
        found = self.rows[slot]
        left = np.flatnonzero((found >= 0) & (self.keys[slot] != keys))
        while len(left):
            slot[left] = (slot[left] + 1) & int(mask)
            found[left] = self.rows[slot[left]]
            left = left[(found[left] >= 0) & (self.keys[slot[left]] != keys[left])]
        return found

    def add(self, keys: np.ndarray) -> None:
        """Gives the next rows to new, distinct keys."""
        rows = np.arange(self.n, self.n + len(keys), dtype=np.int32)
        self.n += len(keys)
        if 2 * self.n > len(self.keys):
            old = self.rows >= 0
            keys, rows = np.concatenate([self.keys[old], keys]), np.concatenate([self.rows[old], rows])
            size = 1 << (2 * self.n).bit_length()
            self.keys, self.rows = np.zeros(size, np.uint64), np.full(size, -1, np.int32)
        slot = (keys & np.uint64(len(self.keys) - 1)).astype(np.int64)
        while len(keys):
            free = np.flatnonzero(self.rows[slot] < 0)
            self.rows[slot[free]] = rows[free]  # of several for one slot the last stays
            self.keys[slot[free]] = keys[free]
            left = self.rows[slot] != rows
            keys, rows, slot = keys[left], rows[left], (slot[left] + 1) & (len(self.keys) - 1)


class Encoder:
    """Token counts or ids of texts, as the library gives them without special tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        mark = self._ids([MARK])[0]
        self.mark = mark[0] if len(mark) == 1 else None
        joined, a, b = self._ids([f" a  {MARK} b", "a", "b"])
        self.by_unit = self.mark is not None and joined == [*a, self.mark, *b]
        tailed, tail, upper = self._ids([f"a{TAIL.decode()}", TAIL.decode(), "A"])
        self.by_tail, self.by_case = tailed == a + tail, upper == a
        before = self.tokenizer.pre_tokenizer
        self.letters = {c: before.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100)} if before and self.by_unit else {}
        probe = "the straßeñéàÿ".split()
        self.by_model = self.by_unit and self.by_case and self._ids(probe) == [self._word_ids(w) for w in probe]
        self.added = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _word_ids(self, word: str) -> list[int]:
        """Ids of a word of small Latin letters, which normalising and splitting leave as it is."""
        return [t.id for t in self.tokenizer.model.tokenize(word if word.isascii() else word.translate(self.letters))]

    def _forget(self) -> None:
        self.table, self.ids, self.starts = UnitTable(), np.zeros(1 << 16, np.uint32), np.zeros(1, np.int64)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_units(self, units: list[str]) -> Iterator[np.ndarray]:
        """Ids and counts of units in order, many joined by a mark whose token ends each unit."""
        size, start = 0, 0
        for k, u in enumerate(units, 1):
            size += 3 + len(u)
            if size < BATCH_BYTES and k < len(units):
                continue
            part, size = units[start:k], 0
            start = k
            if any(MARK in u for u in part):
                each = self._ids(part)
                yield np.fromiter(chain.from_iterable(each), np.uint32), np.array([len(x) for x in each], np.int64)
                continue
            ids = np.array(self._ids([f" {MARK} ".join([*part, ""])])[0], np.uint32)
            ends = np.flatnonzero(ids == self.mark)
            yield ids[ids != self.mark], np.diff(ends, prepend=-1) - 1

    def _learn(self, keys: np.ndarray, units: list[str], any_case: bool) -> None:
        """Adds new, distinct units; most are plain words, which the model takes without the library's text steps."""
        if self.by_model:
            units = [u.lower() if any_case and u.isascii() else u for u in units]
            plain = np.array([PLAIN.fullmatch(u) is not None for u in units], bool)
            words = [self._word_ids(u) for u, p in zip(units, plain) if p]
            self._store([(np.fromiter(chain.from_iterable(words), np.uint32), np.array([len(x) for x in words], np.int64))], keys[plain])
            keys, units = keys[~plain], [u for u, p in zip(units, plain) if not p]
        self._store(self._encode_units(units), keys)

    def _store(self, encoded: Iterable[tuple[np.ndarray, np.ndarray]], keys: np.ndarray) -> None:
        for ids, counts in encoded:
            first = int(self.starts[-1])
            if first + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros(max(len(ids), len(self.ids)), np.uint32)])
            self.ids[first:first + len(ids)] = ids
            self.starts = np.concatenate([self.starts, first + np.cumsum(counts)])
        self.table.add(keys)

    def _units(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Space-separated units, cut once more where punctuation follows a word."""
        if self.by_tail:
            offsets = np.concatenate([offsets, np.flatnonzero(LETTER_OR_DIGIT[data[:-1]] & IN_TAIL[data[1:]]) + 1])
        return spans(data, offsets, GAP)

    def encode(self, texts: pa.Array, with_ids: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray | None]]:
        """For consecutive texts: the number of tokens of each, and the ids of all if asked for."""
        for data, offsets in chunks(texts):
            if not self.by_unit:
                raw = data.tobytes()
                each = self._ids([raw[a:b].decode() for a, b in zip(offsets, offsets[1:])])
                yield np.array([len(x) for x in each], np.int64), np.fromiter(chain.from_iterable(each), np.uint32) if with_ids else None
                continue
            starts, ends = self._units(data, offsets)
            folded = data.tobytes().lower() if self.by_case else b""
            any_case = self.by_case and not any(t in folded for t in self.added)  # an added token counts as written only
            keys = hashes(data, starts, ends, any_case)
            rows = self.table.find(keys)
            if (rows < 0).any():
                if self.table.n > MOST_UNITS:
                    self._forget()
                    rows[:] = -1
                new = np.flatnonzero(rows < 0)
                distinct, where = np.unique(keys[new], return_index=True)
                raw = data.tobytes()
                self._learn(distinct, [raw[a:b].decode() for a, b in zip(starts[new[where]].tolist(), ends[new[where]].tolist())], any_case)
                rows[new] = self.table.find(keys[new])
            first, sizes = self.starts[rows], self.starts[rows + 1] - self.starts[rows]
            sums = np.concatenate([[0], np.cumsum(sizes)])
            yield (np.diff(sums[np.searchsorted(starts, offsets)]),
                   self.ids[np.repeat(first - sums[:-1], sizes) + np.arange(sums[-1])] if with_ids else None)


def encoder(path: str) -> Encoder:
    """The worker's encoder for a vocabulary file."""
    return held(("encoder", path), lambda: Encoder(path))


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: its id, n_bytes (UTF-8), n_tokens and over_limit.

    No special tokens are added; their strings inside a text count as the library counts
    them. A null text is empty; repeated rows and null ids stay; other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(1)
            n = [x for x, _ in encoder(tokenizer_path).encode(text)]
            size = pc.fill_null(pc.cast(pc.binary_length(text), pa.int64()), 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), size, pa.array(np.concatenate(n) if n else [], pa.int64())],
                                             ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(count, f"id {kind}, n_bytes bigint, n_tokens bigint")
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
