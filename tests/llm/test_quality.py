"""Text statistics against plain Python, and planted outliers among made-up prose."""

import random
import re
from collections import Counter

import numpy as np

from resalelens.llm.quality import SIZE, chi_square, chi_square_quantile, judge_quality, with_distance

ODD = [None, "", " \n\t ", "a", "a b", "a b c", "a a a a a", "x y z x y z x y", "l m\nl m\n\nq\n  \n \nl m", "# * $ % & | < > é🙂 \x85b", "w " * 4000]


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {k for i, w in enumerate(windows) if counts[w] > 1 for k in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_statistics_equal_plain_counts(spark):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices("ab \n#é", k=rng.randint(5, 400))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "en", None, "x") for i, t in enumerate(texts)], "doc_id int, text string, lang string, source string, grp string")
    for r in judge_quality(docs).collect():
        want = plain(texts[r["doc_id"]])
        assert tuple(r)[1:6] == want
        assert r["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0]) and not (r["base_failed"] and r["kept"])


def test_distance_is_mahalanobis(spark):
    rng = np.random.default_rng(2)
    a = rng.normal(size=(SIZE, SIZE))
    cov, centre, x = a @ a.T + np.eye(SIZE), rng.normal(size=SIZE), rng.normal(size=SIZE)
    row = {f"x{i}": float(x[i]) for i in range(SIZE)} | {f"m{i}": float(centre[i]) for i in range(SIZE)}
    row |= {f"c{i}{j}": float(cov[i, j]) for i in range(SIZE) for j in range(i, SIZE)}
    got = with_distance(spark.createDataFrame([row])).first()["d2"]
    assert abs(got - (x - centre) @ np.linalg.solve(cov, x - centre)) < 1e-9
    assert abs(chi_square(chi_square_quantile(0.95, 4), 4) - 0.95) < 1e-9 and abs(chi_square_quantile(0.95, 4) - 9.4877) < 1e-3


def test_outliers_go_and_prose_stays(spark):
    """A fifth of one source is junk, which must not shift the estimate."""
    rng, rows = random.Random(3), []
    for k in range(600):
        lang, source = ("aa", "bb")[k % 2], ("s1", None)[k % 3 == 0]
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7 + 3 * (lang == "bb")))) for _ in range(rng.randint(80, 300))]
        junk = k % 5 == 0
        rows.append((k, " ".join(w + "***" * junk for w in words), lang, source, junk))
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string, junk boolean")
    got = judge_quality(docs).join(docs, "doc_id").groupBy("junk", "kept").count().collect()
    assert {(r["junk"], r["kept"]): r["count"] for r in got} == {(True, False): 120, (False, True): 480}


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], "doc_id int, text string, lang string, source string")).count() == 0
