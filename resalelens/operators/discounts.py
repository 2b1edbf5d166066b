"""Are discounts what they seem? Advertised price cuts against earlier prices, and the deal score against sales.

Both look at a listing's other sightings, at most one per run, so no window holds more rows than there are runs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resalelens.functions.numeric import cents, exact_ratio
from resalelens.operators.history import latest_run, run_order, sightings
from resalelens.operators.reports import scored_deals


def verified_discounts(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Every discounted sighting with a price, against what the same listing cost in earlier runs.

    real_discount_pct is the cut from the lowest earlier price, negative after a rise. was_full_price
    tells whether the listing ever cost its list price or more; it is NULL without earlier prices.
    """
    before = Window.partitionBy("listing_id").orderBy(*run_order()).rowsBetween(Window.unboundedPreceding, -1)
    seen = sightings(listings, runs).withColumns({
        "n_earlier": F.count("price").over(before), "lowest_before": F.min("price").over(before), "highest": F.max("price").over(before)})
    cut = exact_ratio((cents("lowest_before") - cents("price")) * 100, cents("lowest_before"), 1)
    return seen.where(F.col("has_discount") & F.col("price").isNotNull()).select(
        "listing_id", "run_id", "list_price", "price", "discount_pct", "n_earlier", "lowest_before",
        F.when(F.col("lowest_before") > 0, cut).alias("real_discount_pct"), (F.col("highest") >= F.col("list_price")).alias("was_full_price"))


def deal_score_backtest(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Per category: how often a deal that left the market had a higher score than one that stayed.

    Only deals of the same run are compared, and those of the latest run, whose outcome is unknown,
    not at all. score_auc is that share over all pairs (equal scores count half): 0.5 means that the
    score tells nothing. It comes from counts per score, so no pair is formed.
    """
    s = sightings(listings, runs)
    later = F.lead("run_id").over(Window.partitionBy("listing_id").orderBy(*run_order()))
    known = s.withColumn("left", later.isNull()).withColumn("latest", latest_run(s)).where("run_id != latest and discount_pct is not null")
    per_score = scored_deals(known).groupBy("category", "run_id", "deal_score").agg(F.count_if("left").alias("gone"), F.count_if(~F.col("left")).alias("stayed"))
    run = Window.partitionBy("category", "run_id")
    lower = F.sum("stayed").over(run.orderBy("deal_score")) * 2 - F.col("stayed")
    pairs = per_score.withColumns({"halves": F.col("gone").cast("decimal(19,0)") * lower, "pairs": F.col("gone").cast("decimal(19,0)") * F.sum("stayed").over(run)})
    return pairs.groupBy("category").agg(
        F.sum("gone").alias("n_left"), F.sum("stayed").alias("n_stayed"),
        (F.sum("halves").cast("double") / F.nullif(F.sum("pairs").cast("double") * 2, F.lit(0.0))).alias("score_auc"))
