"""Language identification by cross-parsing.

Per language, a suffix automaton holds every substring of the words of some labelled text.
A word is parsed into phrases, each the longest match that the automaton still reads; text
in the same language needs few, long phrases. Phrases are weighed by the bits that name a
place in the language's reference, so references of unequal length compare fairly, and the
language that needs the fewest bits wins. A phrase never spans a space, so a word's parse
is the same everywhere and is kept in a bounded table.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resalelens.llm.tokens import UnitTable
from resalelens.llm.wordhash import byte_set, chunks, hashes, spans
from resalelens.llm.worker import held

LETTERS = re.compile("[a-z]+")
UNKNOWN = "und"
NO_LETTER = byte_set(bytes(c for c in range(128) if not chr(c).isalpha()))
MOST_WORDS = 1_000_000
MOST_CELLS = 1 << 18


class Automaton:
    """Suffix automaton of a text, as sorted arrays: an edge is a state and a character, and leads to a state."""

    def __init__(self, text: str):
        link, length, out = [-1], [0], [{}]
        last = 0
        for ch in text:
            new = len(out)
            out.append({})
            length.append(length[last] + 1)
            link.append(0)
            p = last
            while p != -1 and ch not in out[p]:
                out[p][ch] = new
                p = link[p]
            if p != -1:
                q = out[p][ch]
                if length[p] + 1 == length[q]:
                    link[new] = q
                else:
                    copy = len(out)
                    out.append(dict(out[q]))
                    length.append(length[p] + 1)
                    link.append(link[q])
                    while p != -1 and out[p].get(ch) == q:
                        out[p][ch] = copy
                        p = link[p]
                    link[q] = link[new] = copy
            last = new
        edges = np.array([(s << 21 | ord(ch), t) for s, d in enumerate(out) for ch, t in d.items()], np.int64).reshape(-1, 2)
        order = np.argsort(edges[:, 0])
        self.edges, self.targets = np.append(edges[order, 0], 2**62), np.append(edges[order, 1], 0).astype(np.int32)
        self.bits = math.log2(len(text) + 2)

    def _step(self, edges: np.ndarray) -> np.ndarray:
        """Where each edge leads, -1 if there is none."""
        at = np.searchsorted(self.edges, edges)
        return np.where(self.edges[at] == edges, self.targets[at], -1)

    def phrases(self, words: list[str]) -> np.ndarray:
        """Longest matches needed to spell each word; a character never seen is a phrase."""
        out = np.zeros(len(words), np.int64)
        order = sorted(range(len(words)), key=lambda k: len(words[k]))
        while order:  # words of about equal length at once, one character a step
            longest = len(words[order[-1]])
            some = [order.pop() for _ in range(min(len(order), max(1, MOST_CELLS // (longest + 1))))]
            text = np.zeros((longest, len(some)), np.int64)
            for k, w in enumerate(some):
                text[:len(words[w]), k] = np.frombuffer(words[w].encode("utf-32-le", "surrogatepass"), np.uint32)
            state, n = np.zeros(len(some), np.int64), np.zeros(len(some), np.int64)
            for chars in text:
                at = np.flatnonzero(chars)
                step = self._step(state[at] << 21 | chars[at])
                ended = np.flatnonzero(step < 0)
                again = self._step(chars[at[ended]])
                n[at[ended]] += (state[at[ended]] != 0).astype(np.int64) + (again < 0)
                step[ended] = np.maximum(again, 0)
                state[at] = step
            out[some] = n + (state != 0)
        return out


def letter_runs(word: str) -> list[str]:
    """Runs of letters in lower case; digits, signs and numbers of other kinds part them."""
    word = word.lower()
    return LETTERS.findall(word) if word.isascii() else "".join(c if c.isalpha() else " " for c in word).split()


def reference_text(texts: list[str], most_chars: int) -> str:
    """The distinct words of `texts` in order of first use, spaced, up to `most_chars` characters."""
    words = dict.fromkeys(w for t in texts for w in letter_runs(t))
    out, size = [], 0
    for w in words:
        size += len(w) + 1
        if size > most_chars:
            break
        out.append(w)
    return " " + " ".join(out) + " "


def learn_languages(labelled: DataFrame, sample_docs: int = 200, sample_chars: int = 120_000,
                    longest_doc: int = 20_000, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang") -> dict[str, Automaton]:
    """An automaton per language from a bounded sample of labelled rows.

    Per language at most `sample_docs` texts are read, those with the smallest hashes of their
    ids, each up to `longest_doc` characters, and at most `sample_chars` characters of their
    distinct words are kept. Rows with a null text or language teach nothing.
    """
    rows = (labelled.select(F.col(id_col).alias("id"), F.substring(text_col, 1, longest_doc).alias("text"), F.col(lang_col).alias("lang"))
            .where("lang is not null and text != ''"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id", "size")
    chosen = (rows.select("id", "lang", F.length("text").alias("size")).withColumn("k", F.row_number().over(order))
              .where(F.col("k") <= sample_docs).select("id", "lang").distinct())
    texts: dict[str, list[tuple]] = {}
    for r in rows.join(F.broadcast(chosen), ["id", "lang"]).collect():  # at most sample_docs a language
        texts.setdefault(r["lang"], []).append((str(r["id"]), r["text"]))
    return {lang: Automaton(reference_text([t for _, t in sorted(x)], sample_chars)) for lang, x in sorted(texts.items())}


class WordPhrases:
    """Phrases that each language needs for a word, kept for the words seen lately."""

    def __init__(self, model: dict[str, Automaton]):
        self.model = list(model.values())
        self._forget()

    def _forget(self) -> None:
        self.table, self.counts = UnitTable(), np.zeros((1024, len(self.model)), np.int32)

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        """A word needs what its runs of letters need."""
        runs = [letter_runs(w) for w in words]
        ends = np.cumsum([0, *map(len, runs)])
        flat = [f" {run} " for some in runs for run in some]
        new = np.stack([np.diff(np.append(0, np.cumsum(a.phrases(flat)))[ends]) for a in self.model], axis=1).astype(np.int32)
        while self.table.n + len(new) > len(self.counts):
            self.counts = np.concatenate([self.counts, np.zeros_like(self.counts)])
        self.counts[self.table.n:self.table.n + len(new)] = new
        self.table.add(keys)

    def totals(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """For consecutive texts, the phrases of each text in each language."""
        for data, offsets in chunks(texts):
            starts, ends = spans(data, offsets, NO_LETTER)
            keys = hashes(data, starts, ends)
            rows = self.table.find(keys)
            if (rows < 0).any():
                if self.table.n > MOST_WORDS:
                    self._forget()
                    rows[:] = -1
                new = np.flatnonzero(rows < 0)
                distinct, where = np.unique(keys[new], return_index=True)
                raw = data.tobytes()
                self._learn(distinct, [raw[a:b].decode() for a, b in zip(starts[new[where]].tolist(), ends[new[where]].tolist())])
                rows[new] = self.table.find(keys[new])
            sums = np.zeros((len(rows) + 1, len(self.model)), np.int64)
            np.cumsum(self.counts[rows], axis=0, out=sums[1:])
            yield np.diff(sums[np.searchsorted(starts, offsets)], axis=0)


def identify_language(docs: DataFrame, model: dict[str, Automaton], id_col: str = "doc_id",
                      text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of `docs`: its id, the columns `keep`, lang_pred and score.

    score is the runner-up's share of the bits of the best two languages: 0.5 for a tie,
    near 1 for a clear case, 1 if only one language was learned. Ties go to the first
    language by name. A text that is null or has no letter is `und` with score 0, as is
    every text if no language was learned. Whole texts are read; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by learn_languages
    names, key = [*model, UNKNOWN], uuid.uuid4().int
    weight = np.array([a.bits for a in model.values()])

    def judge(phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the language and score of each text."""
        bits = phrases * weight
        best = bits.argmin(axis=1)
        two = np.sort(np.hstack([bits, np.full((len(bits), 1), np.inf)]), axis=1)[:, :2]
        some = two[:, 0] > 0  # every letter needs a phrase
        share = np.where(np.isinf(two[:, 1]), 1.0, two[:, 1] / np.where(some, two.sum(axis=1), 1))
        return np.where(some, best, len(weight)), np.where(some, share, 0.0)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            if len(weight) and batch.num_rows:
                words = held(("language", key), lambda: WordPhrases(shared.value))
                best, score = map(np.concatenate, zip(*(judge(np.asarray(p)) for p in words.totals(batch.column(0)))))
            columns = batch.columns if text_col in keep else batch.columns[1:]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(names, pa.string()).take(pa.array(best)), pa.array(score, pa.float64())], out_names)

    others = [id_col, *[c for c in keep if c != text_col]]
    rows = docs.select(F.col(text_col).alias("_text"), *[F.col(c).alias(f"_{k}") for k, c in enumerate(others)])
    fields = rows.schema.fields if text_col in keep else rows.schema.fields[1:]
    out_names = [*[f.name for f in fields], "lang_pred", "score"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)
    out = rows.mapInArrow(predict, f"{schema}, lang_pred string, score double")
    return out.select(*[F.col("_text" if c == text_col else f"_{others.index(c)}").alias(c) for c in (id_col, *keep)], "lang_pred", "score")
