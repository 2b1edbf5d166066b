"""How the market moves: how long listings stay on it, and how prices of the same listings change."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resalelens.functions.timeparts import utc_month
from resalelens.operators.history import latest_run, run_order, sightings

_DAY_MICROS = 86_400_000_000


def time_on_market(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Survival of listings per category and discount flag at first sight (Kaplan-Meier).

    One row per day on which a listing of the group left: n_at_risk stayed until then, n_left were
    not seen again, and survival is the share estimated to stay longer. Listings in the latest run
    count for as long as they were seen. Counts per day come first, so windows see days, not listings.
    """
    s = sightings(listings, runs)
    first = F.min(F.struct(*run_order(), "category", "has_discount"))
    spans = s.groupBy("listing_id").agg(first.alias("first"), F.max(F.struct(*run_order())).alias("last"))
    day = F.expr(f"(unix_micros(last.started_at) - unix_micros(first.started_at)) div {_DAY_MICROS}").cast("int")
    days = (spans.withColumn("latest", latest_run(s))
            .groupBy("first.category", "first.has_discount", day.alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("last.run_id") != F.col("latest")).alias("n_left")))
    group = Window.partitionBy("category", "has_discount").orderBy("day")
    return (days.withColumn("n_at_risk", F.sum("n").over(group.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
            .where("n_left > 0").withColumn("survival", F.product(1 - F.col("n_left") / F.col("n_at_risk")).over(group))
            .select("category", "has_discount", "day", "n_at_risk", "n_left", "survival"))


def month_levels(pairs: pd.DataFrame) -> pd.DataFrame:
    """Index of one category's months from `earlier`, `later`, `n` pairs and `change`, their summed log price changes.

    Levels minimise the squared differences to all pairs. That is a linear system over the months,
    solved for those that a chain of pairs links to the first.
    """
    months = sorted({*pairs["earlier"], *pairs["later"]})
    at = {m: k for k, m in enumerate(months)}
    a, b = pairs["earlier"].map(at).to_numpy(), pairs["later"].map(at).to_numpy()
    n, change = pairs["n"].to_numpy(np.float64), pairs["change"].to_numpy()
    links, pull = np.zeros((len(months), len(months))), np.zeros(len(months))
    np.add.at(links, (a, b), n)
    links += links.T
    np.add.at(pull, b, change)
    np.add.at(pull, a, -change)
    linked, size = np.arange(len(months)) == 0, 0
    while linked.sum() > size:
        size = linked.sum()
        linked |= links[linked].sum(axis=0) > 0
    rest = np.flatnonzero(linked)[1:]
    level = np.where(linked, 0.0, np.nan)
    level[rest] = np.linalg.solve((np.diag(links.sum(axis=1)) - links)[np.ix_(rest, rest)], pull[rest])
    index = [None if np.isnan(x) else 100 * np.exp(x) for x in level]
    return pd.DataFrame({"category": pairs["category"].iloc[0], "month": months, "n_pairs": links.sum(axis=1).astype(np.int64),
                         "price_index": pd.Series(index, dtype="object")})


def same_listing_price_index(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Monthly price level per category (first month 100) from price changes of the same listings.

    A pair is two successive priced sightings of a listing in different UTC months and one category.
    n_pairs counts a month's pairs; price_index is NULL where no chain of pairs reaches the first month.
    Spark sums the pairs per two months; only these sums, at most the square of the months, are solved
    per category.
    """
    w = Window.partitionBy("listing_id").orderBy(*run_order())
    seen = sightings(listings, runs).where(F.col("price") > 0).select("listing_id", "category", "price", *run_order(), utc_month("started_at").alias("later"))
    pairs = (seen.withColumn("earlier", F.lag("later").over(w)).withColumn("before", F.lag("price").over(w)).withColumn("_category", F.lag("category").over(w))
             .where((F.col("earlier") != F.col("later")) & (F.col("_category") == F.col("category"))))
    change = F.log(F.col("price").cast("double")) - F.log(F.col("before").cast("double"))
    sums = pairs.groupBy("category", "earlier", "later").agg(F.count(F.lit(1)).alias("n"), F.sum(change).alias("change"))
    return sums.groupBy("category").applyInPandas(month_levels, "category string, month date, n_pairs bigint, price_index double")
