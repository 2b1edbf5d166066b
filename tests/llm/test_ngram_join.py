"""The n-gram join against a brute-force comparison of all pairs of small made-up texts."""

import random
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from resalelens.llm import ngram_join
from resalelens.llm.ngram_join import Signatures, ngram_components


def grams(text, k):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").translate(dict.fromkeys(map(ord, "\t\n\v\f\r"), " ")).split(" ")
    words = [w for w in words if w]
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def brute(rows, k, num, den):
    sets, root = [grams(t, k) for _, t in rows], list(range(len(rows)))

    def top(i):
        return i if root[i] == i else top(root[i])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and den * len(a & b) >= num * len(a | b):
                root[top(i)] = top(j)
    least = {}
    for i, (d, _) in enumerate(rows):
        if d is not None:
            least[top(i)] = min(d, least.get(top(i), d))
    return sorted(((d, len(s), least.get(top(i))) for i, ((d, _), s) in enumerate(zip(rows, sets))), key=str)


def copies(seed):
    """Chains of edited copies of short and long texts, some with a shared passage."""
    rng, rows = random.Random(seed), []
    vocabulary = [f"w{k}" for k in range(300)]
    passage = rng.choices(vocabulary, k=40)
    for n in [1, 2, 3, 9, 12, 20, 21, 25, 60, 200, 900]:
        for _ in range(3):
            words = rng.choices(vocabulary, k=n) + passage * (n in (60, 200))
            for _ in range(6):
                rows.append((len(rows) * 7 % 1009, " ".join(words)))
                words = list(words)
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
    odd = [(2000, None), (2001, ""), (2002, " \n\t"), (2003, "A b c D"), (2004, "a B C d"), (None, rows[-1][1]), (None, "alone here now then")]
    return rows + odd + rows[:5]


@pytest.mark.parametrize("k,num,den", [(3, 90, 100), (5, 8, 10)])
def test_components_equal_brute_force(spark, monkeypatch, k, num, den):
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 300)  # families span several blocks
    rows = copies(k)
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, cls string")
    got = [tuple(r) for r in ngram_components(docs, k, num, den).collect()]
    assert sorted(got, key=str) == brute(rows, k, num, den)


def test_quoted_passages_glue_no_family(spark, monkeypatch):
    """Made-up texts of a few shared lines and a line of their own form one large family by keys; only near copies stay in one."""
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 2000)
    rng, vocabulary = random.Random(3), [f"w{k}" for k in range(5000)]
    quotes = permutations([rng.choices(vocabulary, k=20) for _ in range(18)], 2)
    texts = [[*rng.choices(vocabulary, k=20), *a, *b] for a, b in list(quotes)[:300]]
    texts += [[*texts[k], "more"] for k in range(5)]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "id long, text string")
    rows = docs.withColumn("place", F.xxhash64("id", "text"))
    signed = ngram_join.signed_sets(rows, 5, 8, 10).checkpoint()
    keyed = signed.where("keys is not null").select("cls", F.explode("keys").alias("key"))
    assert ngram_join.families(keyed).count() > 200
    member = ngram_join.family_members(rows, signed, 5, 8, 10)
    found = sorted(r["id"] for r in member.join(rows, "place").collect())
    assert found == [*range(5), *range(300, 305)] and member.select("component").distinct().count() == 5


def test_linked_sets_share_a_key():
    rng = np.random.default_rng(5)
    for num, den in ((9, 10), (8, 10)):
        signatures = Signatures(num, den)
        for n in [*range(5, 40), 80, 300, 2000]:
            a = rng.integers(0, 2**63, n, dtype=np.uint64)
            for lost in range(signatures.drops(n) + 1):
                b = a[lost:]
                assert np.isin(signatures.of(np.sort(a)), signatures.of(np.sort(b))).any() or lost == 0 and n < den // (den - num)


def test_empty_table(spark):
    assert ngram_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0
