"""Source mixing against targets worked out by plain repetition, on made-up rows."""

from collections import Counter

import pytest

from resalelens.llm import mixing
from resalelens.llm.mixing import mixed_documents, plan_mix


def rows():
    out = [(k, "w " * (k % 37 + 1), "big") for k in range(900)] + [(1000 + k, "a b\tc " * (k % 5), f"s{k % 4}") for k in range(60)]
    return out + [(2000, None, "s1"), (2001, " \n", None), (2002, "lone words here", None), (None, "no id", "s2"), (5, "w " * 6, "big")]


def plain_targets(sizes, weights=(3, 1, 2)):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % 3] for k, s in enumerate(order)}
    total, out, left = 1.5 * sum(sizes.values()), {}, set(order)
    while left:
        rest, w = total - sum(out.values()), sum(weight[s] for s in left)
        over = [s for s in left if rest * weight[s] / w > 2 * sizes[s]]
        out |= {s: 2 * sizes[s] for s in over} if over else {s: rest * weight[s] / w for s in left}
        left -= set(over) if over else left
    return out


def test_plan_meets_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 100)
    docs = spark.createDataFrame([(*r, 1) for r in rows()], "doc_id long, text string, source string, size int").drop("size")
    docs = docs.withColumn("target", docs.doc_id)
    got = plan_mix(docs).collect()
    source = {(i, len((t or "").split())): s for i, t, s in rows()}
    sizes = Counter()
    for i, t, s in rows():
        sizes[s] += len((t or "").split())
    want, taken = plain_targets(sizes), Counter()
    assert len(got) == len(rows())
    for r in got:
        s = source[r["doc_id"], r["size"]]
        taken[s] += r["taken"]
        assert r["source_size"] == sizes[s] and r["target"] == pytest.approx(want[s]) and r["taken"] <= 2 * r["size"]
        assert r["taken"] == len(r["positions"]) * r["size"] and all(0 <= p <= 1 for p in r["positions"])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= max(3, 0.002 * want[s])
    first = [r["positions"][0] for r in got if r["positions"]]
    assert first == sorted(first)
    assert [tuple(r) for r in plan_mix(docs).collect()] == [tuple(r) for r in got]


def test_long_texts_keep_no_short_ones_out(spark):
    """Half of each source is wanted; its long text comes early in some sources and late in others."""
    docs = spark.createDataFrame([(k, "w " * (k % 7 + 1 if k % 300 else 900), f"s{k // 300}") for k in range(3600)], "doc_id long, text string, source string")
    taken = Counter()
    for r in plan_mix(docs, weights=(1,), share=0.5).collect():
        taken[r["doc_id"] // 300] += r["taken"]
        target = r["target"]
    assert len(taken) == 12 and all(abs(n - target) <= 3 for n in taken.values())


def test_tilt_moves_words_in_time(spark):
    docs = spark.createDataFrame([(k, "w", "ab"[k % 2]) for k in range(2000)], "doc_id long, text string, source string")
    got = plan_mix(docs, weights=(1, 1), share=1.0, tilts=(0.8, -0.8)).join(docs, "doc_id").collect()
    early = Counter(r["source"] for r in got for p in r["positions"] if p < 0.5)
    # a's weight runs from 0.2 to 1.8: 0.3 of its words are due by half time
    assert early["a"] == pytest.approx(300, abs=3) and early["b"] == pytest.approx(700, abs=3)


def test_mixed_rows_are_repeated_in_order(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, text string, source string").where("doc_id != 5")
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(len(r["positions"]) for r in plan_mix(docs).collect())
    assert mixed_documents(docs.limit(0)).count() == 0
