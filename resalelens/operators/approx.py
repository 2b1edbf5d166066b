"""Approximate figures for dashboards at full scale: sketches that keep a bounded state
per group instead of every value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resalelens.functions.text import is_branded

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: the rank error is at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_listings_by_category(listings: DataFrame) -> DataFrame:
    """Estimated distinct non-null listing ids per category (HyperLogLog++)."""
    return listings.groupBy("category").agg(
        F.approx_count_distinct("listing_id", rsd=DISTINCT_RSD).cast("double").alias("approx_distinct_listings"))


def approx_price_quantiles_by_subcategory(listings: DataFrame) -> DataFrame:
    """Estimated quartiles and median of price per slug, with the exact priced count."""
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (listings.groupBy("subcategory").agg(F.count("price").alias("n_priced"), q.alias("_q"))
            .select("subcategory", "n_priced",
                    *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(("p25", "p50", "p75"))]))


def approx_median_discount_by_brand(listings: DataFrame) -> DataFrame:
    """Estimated median discount of discounted listings per brand."""
    rows = listings.where(F.col("has_discount") & F.col("discount_pct").isNotNull() & is_branded("brand"))
    return rows.groupBy("brand").agg(
        F.count(F.lit(1)).alias("n_discounted"),
        F.percentile_approx("discount_pct", 0.5, QUANTILE_ACCURACY).cast("double").alias("median_discount_pct"))


def approx_top_stores(listings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Stores holding at least `min_share` of all rows, with their row counts.

    Per-store counting is a partial aggregate: each partition sends one row per store it
    holds, so the shuffle is bounded by the number of stores, not rows. The counts are
    therefore exact, which is within any error a heavy-hitter sketch would be allowed.
    """
    per_store = listings.groupBy("store_path").agg(F.count(F.lit(1)).alias("_n"))
    total = per_store.agg(F.sum("_n")).scalar()
    return (per_store.where(F.col("_n") >= total * F.lit(min_share))
            .select("store_path", F.col("_n").cast("double").alias("approx_rows")))
