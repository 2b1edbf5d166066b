"""Licence names and texts inside documents, by matching statistics.

One generalised suffix automaton holds every run of words of all templates. A text streams
through it; after each word the automaton knows the longest run ending there that some template
has, and where. Names count where all their words stand together. For longer templates the long
runs are chained in template order over small gaps, and a chain that covers enough of its
template is a span. Most words never reach the automaton: a run of two or more words consists of
neighbours that are neighbours in a template, and those are found for whole batches at once.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resalelens.llm.wordhash import byte_set, chunks, hashes, spans
from resalelens.llm.worker import held

GAP = byte_set(bytes(c for c in range(128) if not chr(c).isalnum()))
SPANS = pa.list_(pa.struct([("template", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("covered", pa.float64())]))


def word_hashes(texts: Sequence[str]) -> list[np.ndarray]:
    """The hashes of each text's words: runs of ASCII letters, digits and all other characters beyond ASCII."""
    out = []
    for data, offsets in chunks(pa.array(texts, pa.string())):
        starts, ends = spans(data, offsets, GAP)
        out += np.split(hashes(data, starts, ends), np.searchsorted(starts, offsets[1:-1]))
    return out


class TemplateAutomaton:
    """A generalised suffix automaton over the words of templates.

    `names` must stand whole; of a text in `texts`, runs of at least `shortest` words count, and
    a chain may skip up to `most_gap` words of the document at once.
    """

    def __init__(self, names: Sequence[str], texts: Sequence[str], shortest: int = 4, most_gap: int = 20):
        self.shortest, self.most_gap, self.n_names = shortest, most_gap, len(names)
        words = word_hashes([*names, *texts])
        self.sizes = [len(w) for w in words]
        if min(self.sizes, default=2) < 2:
            raise ValueError("a template needs two words or more")
        self.vocabulary = np.unique(np.concatenate(words)) if words else np.zeros(0, np.uint64)
        self.likely = np.zeros(1 << 20, bool)
        self.likely[self.vocabulary >> np.uint64(44)] = True
        self.neighbours = np.zeros((len(self.vocabulary), len(self.vocabulary)), np.uint8)  # 2: a whole name
        self.link, self.length, self.next, self.places = [-1], [0], [{}], [set()]
        for t, hashed in enumerate(words):
            ids = np.searchsorted(self.vocabulary, hashed).tolist()
            last = 0
            for k, word in enumerate(ids):
                last = self._add(last, word)
                self.places[last].add((t, k + 1))
            self.neighbours[ids[:-1], ids[1:]] = np.maximum(self.neighbours[ids[:-1], ids[1:]], 1 + (t < self.n_names and len(ids) == 2))
        by_length = sorted(range(1, len(self.link)), key=self.length.__getitem__)
        for state in reversed(by_length):
            self.places[self.link[state]] |= self.places[state]
        self.whole: list[list[int]] = [[] for _ in self.link]  # names that a run ending in this state may hold at its end
        for t, hashed in enumerate(words[:self.n_names]):
            state = 0
            for word in np.searchsorted(self.vocabulary, hashed).tolist():
                state = self.next[state][word]
            self.whole[state].append(t)
        for state in by_length:
            self.whole[state] = self.whole[state] + self.whole[self.link[state]]

    def _add(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(self.length[last] + 1, {}, 0)
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last != -1:
            known = self.next[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return new

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.link.append(link)
        self.length.append(length)
        self.next.append(following)
        self.places.append(set())
        return len(self.link) - 1

    def _split(self, last: int, word: int, known: int) -> int:
        """A state for the shorter runs of `known`, which occur in more places than its longest."""
        copy = self._state(self.length[last] + 1, dict(self.next[known]), self.link[known])
        while last != -1 and self.next[last].get(word) == known:
            self.next[last][word] = copy
            last = self.link[last]
        self.link[known] = copy
        return copy

    def runs(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Where words follow each other as in a template: number of the first word, and vocabulary numbers.

        `first` holds the number of each text's first word; no run crosses one.
        """
        likely = self.likely[words >> np.uint64(44)]
        at = np.flatnonzero(likely & (np.append(likely[1:], False) | np.append(False, likely[:-1])))
        ids = np.searchsorted(self.vocabulary, words[at])
        ids[ids == len(self.vocabulary)] = 0
        real = self.vocabulary[ids] == words[at] if len(at) else np.zeros(0, bool)
        at, ids = at[real], ids[real]
        kind = np.where(np.diff(at) == 1, self.neighbours[ids[:-1], ids[1:]], 0) if len(at) else np.zeros(0, np.uint8)
        starts_text = np.zeros(len(words) + 1, bool)
        starts_text[first] = True
        kind = np.where(starts_text[at[1:]], 0, kind)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], kind > 0, [False]]).astype(np.int8)))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if b - a > 1 or kind[a] == 2:
                yield int(at[a]), ids[a:b + 1]

    def read(self, start: int, words: np.ndarray, names: list[tuple], found: list[tuple[int, int, int]]) -> None:
        """Adds whole names as (template, start, end, 1.0) and long runs, once no template has more of them, as
        (end, length, state)."""
        state = size = 0
        for end, word in enumerate([*words.tolist(), -1], start):
            step = self.next[state].get(word)
            if size >= self.shortest and (step is None or len(self.places[step]) < len(self.places[state])):
                found.append((end, size, state))
            while step is None and state:
                state = self.link[state]
                size = self.length[state]
                step = self.next[state].get(word)
            state, size = (0, 0) if step is None else (step, size + 1)
            names.extend((t, end + 1 - self.sizes[t], end + 1, 1.0) for t in self.whole[state] if self.sizes[t] <= size)

    def chains(self, found: list[tuple[int, int, int]], least: float) -> Iterator[tuple[int, int, int, float]]:
        """(template, start, end, share covered) of chained runs that cover at least `least` of a text."""
        runs: dict[int, set[tuple[int, int, int]]] = defaultdict(set)
        for end, size, state in found:
            while self.length[state] >= self.shortest:  # shorter runs occur in more templates
                for t, place in self.places[state]:
                    if t >= self.n_names:
                        runs[t].add((end, place, size))
                state = self.link[state]
                size = self.length[state]
        for t, some in sorted(runs.items()):
            longest = {}
            for end, place, size in some:
                longest[end, place] = max(size, longest.get((end, place), 0))
            yield from self._chain(t, sorted(longest.items()), least)

    def _chain(self, t: int, some: list[tuple[tuple[int, int], int]], least: float) -> Iterator[tuple[int, int, int, float]]:
        covered, begin, best, lowest = [], [], {}, 0
        reach = self.most_gap + self.sizes[t]
        for i, ((end, place), size) in enumerate(some):
            covered.append(size)
            begin.append(i)
            while some[lowest][0][0] < end - reach:
                lowest += 1
            for j in range(lowest, i):
                (end_j, place_j), _ = some[j]
                if end_j < end and place_j < place and end - size - end_j <= self.most_gap:
                    gain = min(size, place - place_j, end - end_j)
                    if covered[j] + gain > covered[i]:
                        covered[i], begin[i] = covered[j] + gain, begin[j]
            if covered[i] > best.get(begin[i], (0, 0))[0]:
                best[begin[i]] = covered[i], end
        last = -1
        for i, (words, end) in sorted(best.items()):
            start = some[i][0][0] - some[i][1]
            if words >= least * self.sizes[t] and start >= last:
                last = end
                yield t, start, end, words / self.sizes[t]

    def scan(self, texts: pa.Array, least: float) -> Iterator[tuple[int, list[tuple[int, int, int, float]]]]:
        """Number of words and spans of each text."""
        for data, offsets in chunks(texts):
            starts, ends = spans(data, offsets, GAP)
            first = np.searchsorted(starts, offsets)
            names, found = defaultdict(list), defaultdict(list)
            for start, words in self.runs(hashes(data, starts, ends), first):
                doc = int(np.searchsorted(first, start, "right")) - 1
                self.read(start - int(first[doc]), words, names[doc], found[doc])
            for doc, n in enumerate(np.diff(first).tolist()):
                yield n, sorted([*names.get(doc, ()), *self.chains(found.get(doc, []), least)], key=lambda s: (s[1], s[2], s[0]))


def find_licences(docs: DataFrame, names: Sequence[str], texts: Sequence[str] = (), least: float = 0.6,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: its id, n_words and spans.

    Words are runs of ASCII letters and digits and of characters beyond ASCII; A-Z count as a-z. A
    span gives the template's number (those of `texts` follow those of `names`), the first word and
    the one after the last, counted from 0, and the share of the template covered: 1 for a name, at
    least `least` for a text. Whole documents are read. A null or empty text has no words and no
    spans; repeated rows and null ids stay; other columns are ignored.
    """
    names, texts, key = list(names), list(texts), uuid.uuid4().int

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = held(("licences", key), lambda: TemplateAutomaton(names, texts))
        for batch in batches:
            n, found = [], []
            for words, places in automaton.scan(batch.column(1), least):
                n.append(words)
                found.append([dict(zip(("template", "start", "end", "covered"), p)) for p in places])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(found, SPANS)], ["id", "n_words", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(scan, f"id {kind}, n_words bigint, spans array<struct<template:int,start:bigint,end:bigint,covered:double>>")
            .select(F.col("id").alias(id_col), "n_words", "spans"))
