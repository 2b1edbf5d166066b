"""Fixed formats against plain patterns, and labels learned from made-up keys."""

import random
import re

from resalelens.llm.personal_data import KINDS, find_personal_data, format_spans, luhn

PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain(text):
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == 2 and 14 <= len(digits) <= 19 and luhn(digits) or kind == 3 and 10 <= len(digits) <= 15):
                yield m.start(), kind, m.end()


def test_formats_equal_plain_patterns():
    rng = random.Random(6)
    pieces = ["a", "é", "@", "@x.y", ".", "-", " ", "1", "25", "255", "256", "007", "+", "(", ")", "4111111111111111", "0000", "\n", "user@mail.example.com", "10.0.0.1"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 25)))
        assert sorted(format_spans(text)) == sorted(plain(text)), text
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert list(format_spans("1" * 200_000 + "a" * 200_000)) == []  # long runs take no more than a look


def test_confident_labels_find_unseen_identifiers(spark):
    """The keys are invented; "pass:" values are short, so only the label gives the last one away."""
    rng = random.Random(2)
    key = lambda n: "a1" + "".join(rng.choices("abcdef0123456789", k=n - 2))
    rows = [(k, f'é pass: "{key(30)}" and so on. See page: {k + 100000}') for k in range(30)]
    rows += [(100, "my pass: x4y5z6."), (101, "pass: word"), (102, None), (103, ""), (None, "mail me@example.org now"), (100, "my pass: x4y5z6.")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id int, text string, place int")
    got = find_personal_data(docs).collect()
    found = sorted((str(r["doc_id"]), KINDS[s["kind"]], s["start"], s["end"]) for r in got for s in r["spans"] if r["doc_id"] is None or r["doc_id"] >= 100)
    assert len(got) == len(rows)
    assert found == [("100", "labelled", 9, 15), ("100", "labelled", 9, 15), ("None", "email", 5, 19)]
    assert all([(s["start"], s["end"]) for s in r["spans"]] == [(9, 39)] for r in got if r["doc_id"] is not None and r["doc_id"] < 30)
    assert find_personal_data(docs.limit(0)).count() == 0


def test_words_around_identifiers_find_more(spark):
    """All keys and numbers are invented. Numbers found in prose make a label known, and that finds one more."""
    key = lambda k: f"a1b2c3d4e5f6a7b8c9d0e{k}"
    rows = [f"I said my passport number is {key(k)} today" for k in range(40)]
    rows += [f"Well, my passport number is X12345{k}, as I said" for k in range(10, 22)]
    rows += [f"Kundennummer: X12345{k}" for k in range(10, 22)]
    rows += ["Kundennummer: 48213377", "Kundennummer: DE89 3704 0044 05", "sold 1234567 pieces", "passport number is unknown"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string")
    got = {r["doc_id"]: [rows[r["doc_id"]][s["start"]:s["end"]] for s in r["spans"]] for r in find_personal_data(docs).collect()}
    want = [[key(k)] for k in range(40)] + [[f"X12345{k}"] for k in range(10, 22)] * 2 + [["48213377"], ["DE89 3704 0044 05"], [], []]
    assert [got[k] for k in range(len(rows))] == want
