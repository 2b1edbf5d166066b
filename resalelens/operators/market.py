"""Market-wide figures behind the published findings: category price index, discount
share, brands above the market discount, the new-versus-used gap and price tiers.

Each market-wide total is derived from the grouped aggregate it accompanies (a sum over a
few group rows), so the listing table is scanned once and no unbounded side is broadcast.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resalelens.functions.numeric import cents, exact_ratio
from resalelens.functions.scores import price_tier
from resalelens.functions.text import is_branded


def _price_sums(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.sum(cents("price")).alias("_sum"),
        F.count("price").alias("_cnt"),
    )


def category_price_index(listings: DataFrame) -> DataFrame:
    """Mean price per category and its ratio to the market-wide mean; highest first."""
    per_cat = _price_sums(listings, "category")
    # Market-wide sums as scalar subqueries: computed once and merged into one aggregate.
    msum, mcnt = per_cat.agg(F.sum("_sum")).scalar(), per_cat.agg(F.sum("_cnt")).scalar()
    return (per_cat.withColumn("_msum", msum).withColumn("_mcnt", mcnt)
            .select("category", "n_listings",
                    exact_ratio(F.col("_sum"), F.col("_cnt") * 100, 2).alias("avg_price"),
                    exact_ratio(F.col("_msum"), F.col("_mcnt") * 100, 2).alias("market_avg_price"),
                    exact_ratio(F.col("_sum") * F.col("_mcnt"), F.col("_cnt") * F.col("_msum"), 2)
                    .alias("price_index"))
            .orderBy(F.desc_nulls_last("price_index"), F.asc("category")))


def _share(df: DataFrame, group_keys: list[str], within: list[str]) -> DataFrame:
    counts = df.groupBy(*within, *group_keys).agg(F.count(F.lit(1)).alias("n_listings"))
    total = F.sum("n_listings").over(Window.partitionBy(*within))
    return counts.withColumn("share_pct", exact_ratio(F.col("n_listings") * 100, total, 1))


def discount_share(listings: DataFrame) -> DataFrame:
    """Rows with and without the discount flag (NULL its own group) and their share."""
    return _share(listings, ["has_discount"], [])


def discount_share_by_category(listings: DataFrame) -> DataFrame:
    """Discount flag shares inside each requested category."""
    return _share(listings, ["has_discount"], ["category"]).select(
        "category", "has_discount", "n_listings", "share_pct")


def brands_above_market_discount(listings: DataFrame) -> DataFrame:
    """Brands whose rounded mean discount beats the rounded market-wide mean discount."""
    disc = F.when(F.col("has_discount"), F.col("discount_pct"))
    per_brand = listings.groupBy("brand").agg(
        F.sum(cents(disc)).alias("_sum"), F.count(disc).alias("_cnt"))
    market = per_brand.agg(exact_ratio(F.sum("_sum"), F.sum("_cnt") * 100, 2)).scalar()
    brands = (per_brand.where(is_branded("brand"))
              .select("brand", exact_ratio(F.col("_sum"), F.col("_cnt") * 100, 2).alias("avg_discount_pct")))
    return (brands.withColumn("market_discount_pct", market)
            .where(F.col("avg_discount_pct") > F.col("market_discount_pct"))
            .orderBy(F.desc("avg_discount_pct"), F.asc("brand")))


def _gap_columns(prefix_new="_n", prefix_used="_u"):
    sn, cn = F.col(prefix_new + "s"), F.col(prefix_new + "c")
    su, cu = F.col(prefix_used + "s"), F.col(prefix_used + "c")
    gap_num = sn * cu - su * cn
    return [
        exact_ratio(sn, cn * 100, 2).alias("avg_new_price"),
        exact_ratio(su, cu * 100, 2).alias("avg_used_price"),
        exact_ratio(gap_num, cn * cu * 100, 2).alias("price_gap"),
        exact_ratio(gap_num * 100, cn * su, 1).alias("gap_pct"),
    ]


def _condition_sums():
    used = F.col("is_used") == F.lit(True)
    new_price = F.when(~F.coalesce(used, F.lit(False)), F.col("price"))
    used_price = F.when(used, F.col("price"))
    return [
        F.sum(cents(new_price)).alias("_ns"), F.count(new_price).alias("_nc"),
        F.sum(cents(used_price)).alias("_us"), F.count(used_price).alias("_uc"),
    ]


def condition_price_gap(listings: DataFrame) -> DataFrame:
    """One row: mean new and used price, their gap, and the gap as a share of the used mean.

    New means is_used false or NULL, as report 6 labels them.
    """
    return listings.agg(*_condition_sums()).select(*_gap_columns())


def brand_condition_gap(listings: DataFrame) -> DataFrame:
    """Per brand: new and used counts and mean prices, and the gap between them."""
    used = F.coalesce(F.col("is_used") == F.lit(True), F.lit(False))
    return (listings.where(is_branded("brand")).groupBy("brand")
            .agg(F.count_if(~used).alias("n_new"), F.count_if(used).alias("n_used"), *_condition_sums())
            .select("brand", "n_new", "n_used", *_gap_columns()))


def price_tier_summary(listings: DataFrame, *keys: str) -> DataFrame:
    """Count and mean price per price tier (popular, mid, premium; NULL for no price)."""
    return (listings.withColumn("tier", price_tier("price"))
            .groupBy(*keys, "tier")
            .agg(F.count(F.lit(1)).alias("n_listings"),
                 exact_ratio(F.sum(cents("price")), F.count("price") * 100, 2).alias("avg_price")))


def price_tier_by_category(listings: DataFrame) -> DataFrame:
    return price_tier_summary(listings, "category")
