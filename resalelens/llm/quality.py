"""Quality rules and robust multivariate outliers of text statistics.

Texts that fail plain rules are rejected first. The statistics of the others are transformed
towards symmetry, and for every language and source the minimum-covariance-determinant
estimate of centre and spread is sought: from a robust start, the half of the texts nearest
to the centre gives the next centre and covariance, which never raises the determinant.
A text is rejected if its squared Mahalanobis distance exceeds a chi-square quantile.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = "[^\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Standard deviation of each statistic that counts as none; added to what a group shows.
FLOORS = (0.08, 0.12, 0.15, 0.12)
SIZE = len(FLOORS)
HALF = 0.6  # share of a group that the estimate rests on
STEPS = 4
MOST_BROADCAST = 1_000_000


def chi_square(x: float, freedom: int) -> float:
    """Distribution function for an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(freedom // 2))


def chi_square_quantile(share: float, freedom: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle, freedom) < share else (low, middle)
    return low


def text_statistics(docs: DataFrame, id_col: str, text_col: str, keep: dict[str, str]) -> DataFrame:
    """`id`, the columns `keep` and exact counts per text: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), *[F.col(c).alias(name) for name, c in keep.items()], text.alias("text"),
                       F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"))
    n = F.size("words")
    windows = F.transform(F.slice("words", 1, F.greatest(n - 2, F.lit(0))), lambda w, i: F.struct(
        F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("h"), i.alias("i")))
    rows = rows.withColumn("windows", F.sort_array(windows)).withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD)))
    same = lambda x, k: F.coalesce(x["h"] == F.get("windows", k)["h"], F.lit(False))
    found = F.sort_array(F.transform(F.filter("windows", lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))
    rows = rows.withColumn("found", found)
    covered = F.aggregate("found", F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")), lambda a, i: F.struct(
        i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")), lambda a: a["n"])
    return rows.select("id", *keep, n.cast("bigint").alias("n_words"), F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
                       (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
                       (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
                       covered.cast("bigint").alias("n_repeat_words"), F.size("lines").alias("n_lines"))


def with_distance(rows: DataFrame) -> DataFrame:
    """`rows` (x0.., and their group's centre m0.. and covariances c00..) with d2, the squared Mahalanobis
    distance, by Cholesky factors and forward substitution."""
    col, steps = F.col, []
    for i in range(SIZE):
        for j in range(i + 1):
            rest = sum((-col(f"l{i}{k}") * col(f"l{j}{k}") for k in range(j)), col(f"c{j}{i}"))
            steps.append((f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / col(f"l{j}{j}")))
    for i in range(SIZE):
        steps.append((f"z{i}", sum((-col(f"l{i}{k}") * col(f"z{k}") for k in range(i)), col(f"x{i}") - col(f"m{i}")) / col(f"l{i}{i}")))
    names = rows.columns
    for name, value in steps:
        rows = rows.withColumn(name, value)
    return rows.select(*names, sum((col(f"z{i}") * col(f"z{i}") for i in range(SIZE)), F.lit(0.0)).alias("d2"))


def moments(nearest: DataFrame) -> DataFrame:
    """Centre and widened covariance of each group's nearest rows."""
    whole = HALF / chi_square(chi_square_quantile(HALF, SIZE), SIZE + 2)  # the covariance of the nearest part is too small by this
    pairs = [(i, j) for i in range(SIZE) for j in range(i, SIZE)]
    return nearest.groupBy("grp").agg(
        *[F.avg(f"x{i}").alias(f"m{i}") for i in range(SIZE)],
        *[(F.covar_pop(f"x{i}", f"x{j}") * whole + F.lit(FLOORS[i] ** 2 if i == j else 0.0)).alias(f"c{i}{j}") for i, j in pairs]).checkpoint()


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant centre and covariance of x0.. per `grp`."""
    small = F.broadcast if rows.select("grp").distinct().count() <= MOST_BROADCAST else lambda t: t
    nearest = lambda t: t.join(small(t.groupBy("grp").agg(F.percentile_approx("d2", HALF, 1000).alias("q"))), "grp").where("d2 <= q")
    middle = rows.groupBy("grp").agg(*[F.percentile_approx(f"x{i}", 0.5, 1000).alias(f"m{i}") for i in range(SIZE)])
    off = rows.join(small(middle), "grp")
    spread = off.groupBy("grp").agg(*[F.percentile_approx(F.abs(F.col(f"x{i}") - F.col(f"m{i}")), 0.5, 1000).alias(f"s{i}") for i in range(SIZE)])
    start = sum((F.pow((F.col(f"x{i}") - F.col(f"m{i}")) / (1.4826 * F.col(f"s{i}") + FLOORS[i]), 2) for i in range(SIZE)), F.lit(0.0))
    estimate = moments(nearest(off.join(small(spread), "grp").withColumn("d2", start)))
    for _ in range(STEPS):
        estimate = moments(nearest(with_distance(rows.join(small(estimate), "grp"))))
    return estimate


def judge_quality(docs: DataFrame, min_words: int = 50, most_repeated: int = 50, tail: float = 1e-5, min_group: int = 100,
                  id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """One row per row of `docs`: its id, the counts of `text_statistics`, base_failed, distance (null if base_failed) and kept.

    base_failed: fewer than `min_words` words, or more than `most_repeated` percent of them in
    repeated 3-word windows. Others are kept up to the chi-square quantile 1 - `tail` of their
    squared distance. A language and source with fewer than `min_group` such texts is judged
    with the language's other small sources. Null texts have no words; null languages and
    sources are groups. Repeated rows count each time; other columns are ignored.
    """
    stats = text_statistics(docs, id_col, text_col, {"lang": lang_col, "source": source_col})
    n = F.greatest(F.col("n_words"), F.lit(1))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    features = [F.log(F.greatest(F.col("word_chars"), F.lit(1)) / n), F.sqrt(F.col("n_symbols") / n),
                F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))), F.sqrt(F.col("n_repeat_words") / n)]
    name = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("\0"))
    stats = (stats.withColumn("base_failed", failed).withColumn("grp", F.xxhash64(name("lang"), name("source")))
             .withColumns({f"x{i}": x for i, x in enumerate(features)}).withColumn("pool", F.xxhash64(name("lang"))).drop("lang", "source").checkpoint())
    judged = stats.where("not base_failed")
    large = judged.groupBy("grp").agg(F.count("*").alias("size")).where(F.col("size") >= min_group).select(F.col("grp").alias("own"))
    stats = stats.join(F.broadcast(large) if large.count() <= MOST_BROADCAST else large, F.col("grp") == F.col("own"), "left")
    stats = stats.withColumn("grp", F.coalesce("own", "pool"))
    estimate = robust_estimates(stats.where("not base_failed").select("grp", *[f"x{i}" for i in range(SIZE)]))
    estimate = F.broadcast(estimate) if estimate.count() <= MOST_BROADCAST else estimate
    distance = F.when(~F.col("base_failed"), F.col("d2"))
    return with_distance(stats.join(estimate, "grp", "left")).select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("d2") <= chi_square_quantile(1 - tail, SIZE))).alias("kept"), distance.alias("distance"))
