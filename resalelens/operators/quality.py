"""Data quality checks and concentration figures over the listing table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resalelens.functions.numeric import exact_mean, exact_ratio
from resalelens.functions.text import UNBRANDED, is_branded, normal_form
from resalelens.schemas import LISTING_COLUMNS


def listing_quality_counts(listings: DataFrame) -> DataFrame:
    """One row of counts to check before reports are published (all zeros when empty)."""
    price_drop = F.col("price") < F.col("list_price")
    checks = listings.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("listing_id").isNull()).alias("n_null_id"),
        F.count_if(F.col("price").isNull()).alias("n_null_price"),
        F.count_if(F.col("list_price") == 0).alias("n_zero_list_price"),
        F.count_if(F.col("price") > F.col("list_price")).alias("n_price_rise"),
        F.count_if(~F.coalesce(F.col("has_discount") == price_drop, F.lit(False))).alias("n_flag_mismatch"),
        F.count_if(F.col("is_used").isNull()).alias("n_null_is_used"),
        F.count_if((F.col("brand") != F.lit(UNBRANDED)) & (normal_form("brand") == F.lit(UNBRANDED)))
        .alias("n_unbranded_variants"),
    )
    distinct_rows = (listings.groupBy(*LISTING_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
                     .agg(F.count(F.lit(1))).scalar())
    repeated = (listings.where(F.col("listing_id").isNotNull()).groupBy("listing_id")
                .agg(F.count(F.lit(1)).alias("_n"))
                .agg(F.count_if(F.col("_n") > 1)).scalar())
    return (checks.withColumn("_distinct", distinct_rows).withColumn("n_repeated_ids", repeated)
            .select("n_rows", (F.col("n_rows") - F.col("_distinct")).alias("n_exact_repeats"), "n_null_id",
                    "n_repeated_ids", "n_null_price", "n_zero_list_price", "n_price_rise", "n_flag_mismatch",
                    "n_null_is_used", "n_unbranded_variants"))


def duplicate_listing_report(listings: DataFrame) -> DataFrame:
    """Listing ids on two or more rows, with their spread over runs, categories and prices.

    Exact repeats are first folded into (row, multiplicity), partially on the map side.
    """
    rows = (listings.where(F.col("listing_id").isNotNull())
            .groupBy(*LISTING_COLUMNS).agg(F.count(F.lit(1)).alias("_n")))
    return (rows.groupBy("listing_id").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.count_distinct("run_id").alias("n_runs"),
        F.count_distinct("category").alias("n_categories"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ).where(F.col("n_rows") >= 2))


def brand_name_variants(listings: DataFrame) -> DataFrame:
    """Normal forms (trimmed, lower-cased) spelled in two or more exact ways."""
    per_brand = listings.where(F.col("brand").isNotNull()).groupBy("brand").agg(F.count(F.lit(1)).alias("_n"))
    return (per_brand.groupBy(normal_form("brand").alias("brand_norm"))
            .agg(F.array_sort(F.collect_list("brand")).alias("variants"),
                 F.sum("_n").cast("bigint").alias("n_rows"))
            .where(F.size("variants") >= 2))


def cross_category_listings(listings: DataFrame) -> DataFrame:
    """(run, listing) pairs collected under two or more categories, and the one dedup keeps."""
    return (listings.where(F.col("listing_id").isNotNull())
            .groupBy("run_id", "listing_id").agg(
                F.array_sort(F.collect_set("category")).alias("categories"),
                F.min(F.struct("category_ord", "page", "pos", "category"))["category"].alias("kept_category"),
                F.count(F.lit(1)).alias("n_rows"))
            .where(F.size("categories") >= 2))


def seller_summary(listings: DataFrame) -> DataFrame:
    """Per store: rows, distinct listings, mean price, discounts and used share; largest first."""
    return (listings.groupBy("store_path").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.count_distinct("listing_id").alias("n_distinct_listings"),
        exact_mean("price").alias("avg_price"),
        F.count_if(F.col("has_discount")).alias("n_discounted"),
        F.count_if(F.col("is_used")).alias("_n_used"))
        .select("store_path", "n_listings", "n_distinct_listings", "avg_price", "n_discounted",
                exact_ratio(F.col("_n_used") * 100, F.col("n_listings"), 1).alias("used_share_pct"))
        .orderBy(F.desc("n_listings"), F.asc("store_path")))


def seller_concentration_by_category(listings: DataFrame, top: int = 5) -> DataFrame:
    """Per category: rows, stores, the largest store and its share, and the top-5 share.

    The ranking window is filtered to the top ranks, which Spark limits per partition
    before the shuffle, so a category with millions of stores sends only a few rows.
    """
    per_store = listings.groupBy("category", "store_path").agg(F.count(F.lit(1)).alias("_n"))
    totals = per_store.groupBy("category").agg(F.sum("_n").cast("bigint").alias("n_listings"),
                                               F.count("store_path").alias("n_stores"))
    w = Window.partitionBy("category").orderBy(F.desc("_n"), F.asc("store_path"))
    top_rows = (per_store.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= top)
                .groupBy("category").agg(
                    F.min(F.struct("_rank", "store_path", "_n")).alias("_top"),
                    F.sum("_n").alias("_top5")))
    return (totals.join(top_rows, totals["category"].eqNullSafe(top_rows["category"]), "left")
            .select(totals["category"], "n_listings", "n_stores",
                    F.col("_top.store_path").alias("top_store_path"),
                    F.col("_top._n").cast("bigint").alias("top_store_listings"),
                    exact_ratio(F.col("_top._n") * 100, F.col("n_listings"), 2).alias("top_share_pct"),
                    exact_ratio(F.col("_top5") * 100, F.col("n_listings"), 2).alias("top5_share_pct")))


def brand_share_by_subcategory(listings: DataFrame, top: int = 5) -> DataFrame:
    """The brands with most rows in each subcategory, with their share of all its rows."""
    totals = listings.groupBy("subcategory").agg(F.count(F.lit(1)).alias("_total")) \
        .withColumnRenamed("subcategory", "_slug")
    per_brand = listings.where(is_branded("brand")).groupBy("subcategory", "brand") \
        .agg(F.count(F.lit(1)).alias("n_listings"))
    w = Window.partitionBy("subcategory").orderBy(F.desc("n_listings"), F.asc("brand"))
    ranked = per_brand.withColumn("brand_rank", F.row_number().over(w)).where(F.col("brand_rank") <= top)
    return (ranked.join(totals, ranked["subcategory"].eqNullSafe(totals["_slug"]), "inner")
            .select("subcategory", "brand_rank", "brand", "n_listings",
                    exact_ratio(F.col("n_listings") * 100, F.col("_total"), 1).alias("share_pct")))
