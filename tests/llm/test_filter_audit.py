"""Filter figures against a plain count over all orders, with smaller ids arriving in later files."""

import random
import re
from itertools import permutations

from resalelens.llm.filter_audit import failure_counts, filter_interactions

SCHEMA = "doc_id long, text string, lang string, source string, cell string"


def plain_audit(rows, labels):
    rows = [(2**63 if i is None else i, text or "", lang or "") for i, text, lang, *_ in rows]
    lowest = {}
    for i, text, _ in rows:
        lowest[text] = min(i, lowest.get(text, i))
    judged = []
    for i, text, part in rows:
        words = re.findall("[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": i > lowest[text]}
        judged.append((part, {f for f, v in fails.items() if v}, *labels.get(i, (0, 0))))
    out = []
    for part in {j[0] for j in judged}:
        docs, shapley, some = [j[1:] for j in judged if j[0] == part], dict.fromkeys("ABCDE", 0), []
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                shapley[f] += len(gone)
                some.append((part, "".join(order), step, len(left), len(gone), sum(f in d[0] for d in docs) - len(gone),
                             sum(d[0] == {f} for d in docs), sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone)))
        out += [(*r, shapley[r[1][r[2] - 1]]) for r in some]
    return sorted(out)


def made_up_texts(rng, ids):
    """Made-up texts, many of them copies of each other."""
    texts = [None, "", "é É", *(" ".join(rng.choices(["the", "cat", "É", *(["NASA", "#1", "5%"] if k % 3 else []), *map(str, range(rng.choice([3, 400])))],
                                                       k=rng.choice([150, 199, 200, 260]))) for k in range(30))]
    return [(i, rng.choice(texts), rng.choice(["en", "de", None, ""]), "s", "x") for i in ids]


def test_later_files_retract_earlier_counts(spark, tmp_path):
    rng = random.Random(8)
    ids = rng.sample(range(1000), 260)
    rows = made_up_texts(rng, [*ids, None, None])
    rows.append(rows[0])
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in ids[::2]}
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    order = sorted(rows, key=lambda r: -(r[0] or 0))  # each file has smaller ids than those before it
    for k, some in enumerate((order[:120], order[120:200], order[200:])):
        spark.createDataFrame(some, SCHEMA).coalesce(2).write.mode("append").parquet(f"{tmp_path}/documents")
        docs = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/documents")
        got = filter_interactions(failure_counts(docs, marks, f"{tmp_path}/audit")).collect()
        seen = order[:(120, 200, len(order))[k]]
        assert sorted(map(tuple, got)) == plain_audit(seen, labels)


def test_whole_table(spark, tmp_path):
    from resalelens.llm.queries import filter_audit
    rows = made_up_texts(random.Random(2), range(50))
    spark.createDataFrame([(1, 1, 0), (1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(map(tuple, filter_audit(spark, str(tmp_path)).collect())) == plain_audit(rows, {1: (1, 0)})
