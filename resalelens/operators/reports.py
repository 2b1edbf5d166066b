"""The seven market reports over the listing table, and their short forms.

All reports read the listing table as it is, repeats included. Means are exact and rounded
half away from zero (see functions.numeric). Top-k reports end in a sort with a limit,
which Spark runs as a per-partition top-k and a small merge; top-1 per group is an
aggregate, and top-k per group is a window Spark limits before the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resalelens.functions.numeric import cents, cents_long, exact_mean, exact_ratio
from resalelens.functions.scores import deal_score, price_band, simple_deal_score
from resalelens.functions.text import is_branded, subcategory_label
from resalelens.operators.joins import known_size
from resalelens.schemas import ARRIVAL

CONDITION_USED, CONDITION_NEW = "used", "new"


def _flag_count_or_null(flag: str) -> Column:
    """Rows with the flag true, NULL (not 0) when none qualifies."""
    return F.sum(F.when(F.col(flag), F.lit(1))).cast("bigint")


def overview_aggregates() -> list[Column]:
    """Report 1's aggregates, reusable per group."""
    return [
        F.count(F.lit(1)).alias("n_listings"),
        exact_mean("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        _flag_count_or_null("has_discount").alias("n_discounted"),
        exact_mean(F.when(F.col("has_discount"), F.col("discount_pct"))).alias("avg_discount_pct"),
        _flag_count_or_null("is_used").alias("n_used"),
        _flag_count_or_null("free_shipping").alias("n_free_shipping"),
    ]


def market_overview(listings: DataFrame) -> DataFrame:
    """Report 1: one row profiling the whole table (size, prices, discount, flags)."""
    return listings.agg(*overview_aggregates())


def market_overview_by(listings: DataFrame, *keys: str) -> DataFrame:
    """Report 1 per group of `keys`."""
    return listings.groupBy(*keys).agg(*overview_aggregates())


def _performance_aggregates() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n_listings"),
        exact_mean("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.count_if(F.col("has_discount")).alias("n_discounted"),
        exact_mean(F.when(F.col("has_discount"), F.col("discount_pct"))).alias("avg_discount_pct"),
    ]


def subcategory_performance(listings: DataFrame) -> DataFrame:
    """Report 2: per raw subcategory slug, count, price level and range, discount activity.

    Groups on the exact slug, so two slugs with one label stay two rows. Dearest first.
    """
    return (listings.groupBy("subcategory").agg(*_performance_aggregates())
            .select("subcategory", subcategory_label("subcategory").alias("subcategory_label"),
                    "n_listings", "avg_price", "min_price", "max_price", "n_discounted",
                    "avg_discount_pct")
            .orderBy(F.desc_nulls_last("avg_price"), F.asc("subcategory")))


def subcategory_prices(listings: DataFrame) -> DataFrame:
    """Short form of report 2: per raw slug, count, mean and top price."""
    return listings.groupBy("subcategory").agg(
        F.count(F.lit(1)).alias("n_listings"),
        exact_mean("price").alias("avg_price"),
        F.max("price").alias("max_price"),
    )


def _brand_aggregates() -> list[Column]:
    saving_num = (F.sum(cents("list_price")) * F.count("price")
                  - F.sum(cents("price")) * F.count("list_price"))
    saving_den = F.count("list_price") * F.count("price") * 100
    return [
        F.count(F.lit(1)).alias("n_listings"),
        F.count_if(F.col("has_discount")).alias("n_discounted"),
        exact_mean("list_price").alias("avg_list_price"),
        exact_mean("price").alias("avg_price"),
        exact_mean(F.when(F.col("has_discount"), F.col("discount_pct"))).alias("avg_discount_pct"),
        exact_ratio(saving_num, saving_den, 2).alias("avg_saving"),
    ]


def brand_stats(listings: DataFrame, *keys: str) -> DataFrame:
    """Report 3's per-brand figures (branded rows only), optionally within `keys`."""
    return listings.where(is_branded("brand")).groupBy(*keys, "brand").agg(*_brand_aggregates())


def brand_discounts(listings: DataFrame, min_listings: int = 1, limit: int = 10) -> DataFrame:
    """Report 3: the brands with the highest mean discount, NULL means last."""
    return (brand_stats(listings).where(F.col("n_listings") >= min_listings)
            .orderBy(F.desc_nulls_last("avg_discount_pct"), F.asc("brand"))
            .limit(limit))


def brand_discounts_by_category(listings: DataFrame, limit: int = 10) -> DataFrame:
    """Report 3 inside each requested category."""
    w = Window.partitionBy("category").orderBy(F.desc_nulls_last("avg_discount_pct"), F.asc("brand"))
    return (brand_stats(listings, "category")
            .withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") <= limit).drop("_rank"))


def condition_comparison(listings: DataFrame) -> DataFrame:
    """Report 6: new against used, grouped on the raw flag (a NULL flag is a second 'new').

    Unlike the other reports, the mean discount here is over all rows of the group.
    """
    return (listings.groupBy("is_used").agg(
        F.count(F.lit(1)).alias("n_listings"),
        exact_mean("price").alias("avg_price"),
        exact_mean("discount_pct").alias("avg_discount_pct"),
        F.count_if(F.col("has_discount")).alias("n_discounted"),
    ).select("is_used",
             F.when(F.col("is_used"), F.lit(CONDITION_USED)).otherwise(F.lit(CONDITION_NEW)).alias("condition"),
             "n_listings", "avg_price", "avg_discount_pct", "n_discounted"))


def _dearest_first_key() -> Column:
    """Sort key: highest price first (NULL last), then listing id (NULL last), then arrival."""
    return F.struct(F.col("price").isNull(), -F.col("price"),
                    F.col("listing_id").isNull(), F.col("listing_id"),
                    *[F.col(c) for c in ARRIVAL])


def dearest_per_subcategory(listings: DataFrame, columns: list[str]) -> DataFrame:
    """Exactly one dearest row per exact slug, as an aggregate (partial on the map side)."""
    picked = listings.groupBy("subcategory").agg(
        F.min(F.struct(_dearest_first_key().alias("k"),
                       *[F.col(c) for c in columns])).alias("_row"))
    return picked.select("subcategory", *[F.col("_row")[c].alias(c) for c in columns])


def priciest_per_subcategory(listings: DataFrame) -> DataFrame:
    """Report 4: exactly one dearest listing per slug, even on ties; dearest first."""
    cols = ["listing_id", "title", "brand", "price", "size"]
    return (dearest_per_subcategory(listings, cols)
            .select("subcategory", subcategory_label("subcategory").alias("subcategory_label"), *cols)
            .orderBy(F.desc_nulls_last("price"), F.asc("subcategory")))


def price_rank(listings: DataFrame, top: int = 1) -> DataFrame:
    """Short form of report 4: the rows ranked within the top of each slug, with the rank."""
    cols = ["listing_id", "title", "brand", "price"]
    if top == 1:
        return (dearest_per_subcategory(listings, cols)
                .withColumn("price_rank", F.lit(1)))
    w = Window.partitionBy("subcategory").orderBy(
        F.desc_nulls_last("price"), F.asc_nulls_last("listing_id"), *ARRIVAL)
    return (listings.withColumn("price_rank", F.row_number().over(w))
            .where(F.col("price_rank") <= top)
            .select("subcategory", *cols, "price_rank"))


def with_subcategory_mean(listings: DataFrame) -> DataFrame:
    """Attach each row's subcategory mean (itself included) as exact sum and count.

    The totals per slug are computed first and joined back null-safely: only one row per slug
    is shuffled, and listings stay where they are. A window over the slug would shuffle and sort
    every row on a few skewed keys instead.
    """
    stats = known_size(listings.groupBy("subcategory")
                       .agg(F.sum(cents("price")).alias("_sum"), F.count("price").alias("_cnt"))
                       .withColumnRenamed("subcategory", "_slug"))
    joined = listings.join(stats, listings["subcategory"].eqNullSafe(stats["_slug"]), "inner").drop("_slug")
    # The shared terms in 64-bit arithmetic (NULL where they would overflow), computed once
    # as columns so each output expression stays small enough for the JIT compiler.
    joined = (joined.withColumn("_s_l", F.col("_sum").try_cast("bigint"))
              .withColumn("_pc_l", F.try_multiply(cents_long("price"), F.col("_cnt"))))
    joined = joined.withColumn("_gap_l", F.try_subtract(F.col("_pc_l"), F.col("_s_l")))
    s, c, s_l, gap_l = F.col("_sum"), F.col("_cnt"), F.col("_s_l"), F.col("_gap_l")
    pc = cents("price") * c
    return (joined
            .withColumn("subcategory_avg", exact_ratio(s, c * 100, 2, fast=(s_l, c * 100)))
            .withColumn("price_gap", exact_ratio(pc - s, c * 100, 2, fast=(gap_l, c * 100)))
            .withColumn("pct_vs_mean", exact_ratio((pc - s) * 100, s, 1,
                                                   fast=(F.try_multiply(gap_l, F.lit(100).cast("bigint")), s_l)))
            .withColumn("price_band", F.coalesce(
                F.when(gap_l.isNotNull(), price_band(F.col("_pc_l"), s_l)), price_band(pc, s)))
            .drop("_sum", "_cnt", "_s_l", "_pc_l", "_gap_l"))


def price_opportunities(listings: DataFrame, limit: int = 10) -> DataFrame:
    """Report 5: rows priced lowest against their slug mean. No below-mean filter."""
    return (with_subcategory_mean(listings)
            .orderBy(F.asc_nulls_first("pct_vs_mean"), F.asc("listing_id"), *ARRIVAL)
            .limit(limit)
            .select("listing_id", "title", "brand", "price", "subcategory_avg", "price_gap",
                    "pct_vs_mean", "price_band"))


def price_opportunities_per_subcategory(listings: DataFrame, limit: int = 3) -> DataFrame:
    """Report 5 inside each slug: the rows furthest below their slug mean."""
    w = Window.partitionBy("subcategory").orderBy(F.asc("pct_vs_mean"), F.asc("listing_id"), *ARRIVAL)
    return (with_subcategory_mean(listings).where(F.col("pct_vs_mean").isNotNull())
            .withColumn("opp_rank", F.row_number().over(w))
            .where(F.col("opp_rank") <= limit)
            .select("subcategory", "opp_rank", "listing_id", "title", "brand", "price",
                    "subcategory_avg", "pct_vs_mean", "price_band"))


def price_gaps(listings: DataFrame) -> DataFrame:
    """Short form of report 5: every row with its slug mean and currency gap."""
    return (with_subcategory_mean(listings)
            .orderBy(F.asc_nulls_first("price_gap"), F.asc("listing_id"))
            .select("listing_id", "title", "brand", "price", "subcategory_avg", "price_gap"))


def scored_deals(listings: DataFrame, simple: bool = False) -> DataFrame:
    """Discounted rows (by the flag, not the percentage) with their deal score."""
    score = simple_deal_score() if simple else deal_score()
    return listings.where(F.col("has_discount")).withColumn("deal_score", score)


def _best_deal_order() -> list[Column]:
    return [F.desc_nulls_last("deal_score"), F.asc("listing_id"), *[F.asc(c) for c in ARRIVAL]]


def top_deals(listings: DataFrame, limit: int = 8) -> DataFrame:
    """Report 7: the discounted rows with the best deal score."""
    return (scored_deals(listings).orderBy(*_best_deal_order()).limit(limit)
            .select("listing_id", "title", "brand", "price", "discount_pct", "size", "deal_score"))


def top_deals_per_category(listings: DataFrame, limit: int = 8) -> DataFrame:
    """Report 7 inside each requested category, with the rank."""
    w = Window.partitionBy("category").orderBy(*_best_deal_order())
    return (scored_deals(listings).withColumn("deal_rank", F.row_number().over(w))
            .where(F.col("deal_rank") <= limit)
            .select("category", "deal_rank", "listing_id", "title", "brand", "price",
                    "discount_pct", "size", "deal_score"))


def rank_deals(listings: DataFrame) -> DataFrame:
    """Short form of report 7: every discounted row with the simpler score, best first."""
    return (scored_deals(listings, simple=True)
            .orderBy(F.desc_nulls_last("deal_score"), F.asc("listing_id"))
            .select("listing_id", "title", "brand", "price", "discount_pct", "deal_score"))
