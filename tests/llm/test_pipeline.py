"""The corpus pipeline over made-up documents, stage by stage."""

import random

import corpus_pipeline


def documents(spark):
    rng, rows = random.Random(9), []
    languages = {"aa": ["ka", "lo", "mi", "tu", "re"], "bb": ["sch", "ung", "eit", "pf", "zwo"]}
    for k in range(120):
        lang = ("aa", "bb")[k % 2]
        lines = [" ".join("".join(rng.choices(languages[lang], k=rng.randint(1, 4))) for _ in range(30)) for _ in range(6)]
        rows.append((k, "\n".join([*lines, "this footer stands on every site"]), None if k == 4 else lang, f"s{k % 7}", 1))
    copy = rows[10][1].replace("\n", " X\n", 1)
    return spark.createDataFrame([*rows, (500, copy, "aa", "s1", 1), (501, "12 34", "aa", "s1", 1), (502, None, None, None, None), rows[3]],
                                 "doc_id long, text string, lang string, source string, n_chars long")


def test_stages(spark):
    docs, seen = documents(spark), []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "").checkpoint()
        seen.append(docs)
    named, cleaned, single, mixed, packed = seen
    assert {tuple(d.columns) for d in seen[:4]} == {("doc_id", "text", "lang", "source", "n_chars")}
    assert named.count() == 122 and named.where("lang is null").count() == 0
    assert cleaned.count() == 122 and cleaned.where("text like '%footer%' or n_chars != length(text)").count() == 0
    assert sorted(r["doc_id"] for r in single.collect()) == list(range(120))
    assert set(mixed.distinct().collect()) <= set(single.collect()) and mixed.count() > 120
    assert packed.select("doc_id").distinct().count() == mixed.select("doc_id").distinct().count()


def test_run(spark, tmp_path):
    documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).where("offset + length > 2048").count() == 0
