"""Exact quartiles and median of price per subcategory.

The quantile for q is the smallest price v of the group such that at least
ceil(q * n) of its prices are <= v (nearest rank). Listings are counted per price first, so
a task holds a group's distinct prices, never its listings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resalelens.functions.numeric import cents, exact_mean, exact_ratio

QUARTILES = ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))


def with_running_counts(by_price: DataFrame, *keys: str) -> DataFrame:
    """Adds `upto`, the listings priced at most as a row, and `total`, all priced ones, to rows of (keys, price, n)."""
    group, priced = Window.partitionBy(*keys), F.when(F.col("price").isNotNull(), F.col("n"))
    return by_price.withColumn("upto", F.sum(priced).over(group.orderBy("price"))).withColumn("total", F.sum(priced).over(group))


def price_at(reached: Column) -> Column:
    """Aggregate: the lowest price whose running count fulfils `reached`."""
    return F.min(F.when(reached, F.col("price")))


def exact_price_quantiles(listings: DataFrame) -> DataFrame:
    by_price = listings.groupBy("subcategory", "price").agg(F.count(F.lit(1)).alias("n"))
    qs = [price_at(F.col("upto") * 100 >= F.col("total") * int(q * 100)).alias(name) for q, name in QUARTILES]
    return with_running_counts(by_price, "subcategory").groupBy("subcategory").agg(
        F.coalesce(F.max("total"), F.lit(0)).cast("bigint").alias("n_priced"), *qs)


def price_dispersion(listings: DataFrame) -> DataFrame:
    """How settled prices are per subcategory slug: exact quartiles, interquartile range
    and its share of the median, mean, sample standard deviation and coefficient of variation.

    iqr_pct = (p75 - p25) / p50 * 100 and cv_pct = stddev / mean * 100, to one decimal;
    NULL where the divisor is 0 or there are too few prices.
    """
    slug = F.struct("subcategory").alias("slug")  # NULL is a slug like any other
    agg = listings.groupBy(slug).agg(
        exact_mean("price").alias("avg_price"),
        F.stddev_samp(F.col("price").cast("double")).alias("_sd"),
        F.avg(F.col("price").cast("double")).alias("_mean")).join(exact_price_quantiles(listings).withColumn("slug", slug), "slug")
    iqr = (F.col("p75") - F.col("p25")).cast("decimal(18,2)")
    return agg.select(
        "subcategory", "n_priced", "avg_price",
        F.round(F.col("_sd"), 2).alias("stddev_price"),
        F.when(F.col("_mean") != 0, F.round(F.col("_sd") / F.col("_mean") * 100, 1)).alias("cv_pct"),
        "p25", "p50", "p75", iqr.alias("iqr"),
        exact_ratio(cents(iqr) * 100, cents("p50"), 1).alias("iqr_pct"))
