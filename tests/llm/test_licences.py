"""Licence spans against a plain search, and texts quoted with changes."""

import random
import re

import pyarrow as pa

from resalelens.llm.licence_texts import NAMES, TEXTS
from resalelens.llm.licences import TemplateAutomaton, find_licences
from resalelens.llm.queries import licence_labels

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def test_names_are_found_wherever_their_words_stand():
    rng, vocabulary = random.Random(4), ["a", "b", "c", "É", "x1"]
    names = ["a b", "b a", "a b a", "b b c", "c É", "x1 a b c"]
    texts = ["", None, "a", *(rng.choice([" ", "-"]).join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(300))]
    automaton = TemplateAutomaton(names, ["a b c a b c a a b b"])
    for text, (n, spans) in zip(texts, automaton.scan(pa.array(texts), 0.6)):
        has = words(text)
        want = {(t, i) for t, name in enumerate(map(words, names)) for i in range(len(has)) if has[i:i + len(name)] == name}
        assert n == len(has)
        assert {(s[0], s[1]) for s in spans if s[0] < len(names)} == want


def test_long_runs_are_the_longest_matches():
    rng = random.Random(5)
    templates = [" ".join(rng.choices("abcd", k=30)) for _ in range(4)]
    automaton = TemplateAutomaton([], templates, shortest=3)
    text = rng.choices("abcde", k=400)
    sizes = [max((k for t in templates for k in range(1, 31) if k <= i + 1 and " ".join(text[i + 1 - k:i + 1]) in t), default=0) for i in range(len(text))]
    found = []
    hashed = pa.array([" ".join(text)])
    from resalelens.llm.licences import GAP
    from resalelens.llm.wordhash import chunks, hashes, spans
    (data, offsets), = chunks(hashed)
    for start, run in automaton.runs(hashes(data, *spans(data, offsets, GAP)), offsets[:1]):
        automaton.read(start, run, [], found)
    assert {(end, size) for end, size, _ in found} >= {(i + 1, s) for i, s in enumerate(sizes) if s >= 3 and (i + 1 == len(text) or sizes[i + 1] <= s)}
    assert all(sizes[end - 1] == size for end, size, _ in found)


def test_quoted_texts_are_spans_despite_changes(spark):
    labels = [label for label, _ in TEXTS]
    rows = []
    for k, (_, text) in enumerate(TEXTS):
        some = text.split()
        some[len(some) // 2:len(some) // 2] = ["#", "inserted", "words"]
        del some[5]
        rows.append((k, "some code\n# " + "\n# ".join(some).upper() + "\nmore code"))
    rows += [(100, "to any person without limitation, the rights of the authors are granted and the work is free"), (101, None)]
    found = find_licences(spark.createDataFrame(rows, "doc_id long, text string"), [], [t for _, t in TEXTS]).collect()
    for r in found:
        hit = {labels[s["template"]] for s in r["spans"]}
        assert hit == set() if r["doc_id"] >= 100 else labels[r["doc_id"]] in hit
        assert all(0.6 <= s["covered"] <= 1 and 0 <= s["start"] < s["end"] <= r["n_words"] for s in r["spans"])
        assert r["doc_id"] >= 100 or min(s["start"] for s in r["spans"]) <= 8


def test_labels_of_documents(spark, tmp_path):
    rows = [(1, "MIT License. mit-license, GNU General  Public License"), (2, "under the Apache\nLicense 2"), (3, None), (3, None),
            (4, "Licensed under CC BY-NC 4.0."), (5, "the licence of a public mit"), (None, "é" * 9), (6, TEXTS[0][1])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, spans string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in licence_labels(spark, str(tmp_path)).collect()}
    assert got[1][1:7] == (8, 3, 0, 5, "gpl,mit", "gpl,mit") and got[1]["score"] == 1
    assert got[2][1:7] == (5, 1, 2, 2, "apache", "apache")
    assert got[3][1:] == (0, 0, None, None, "", "", 0.0)
    assert got[4][1:7] == (7, 0, None, None, "", "cc-by-nc")
    assert got[5][1:7] == (6, 0, None, None, "", "") and got[None]["n_words"] == 1
    assert got[6]["base_labels"] == "" and got[6]["labels"] == "mit" and got[6]["score"] > 0.9
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert licence_labels(spark, f"{tmp_path}/none").count() == 0


def test_names_are_distinct():
    assert len(set(NAMES)) == len(NAMES) and {"mit", "apache", "gpl"} <= {label for label, _ in NAMES}
