"""Figures behind the market dashboard: the data of its charts, and one row for every choice of its filters."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resalelens.functions.numeric import cents, exact_mean, exact_ratio
from resalelens.operators.quantiles import price_at, with_running_counts
from resalelens.operators.reports import CONDITION_NEW, CONDITION_USED, brand_discounts

FILTERS = ("category", "brand", "is_used", "has_discount")


def chart_data(listings: DataFrame) -> DataFrame:
    """(chart, position, label, n_listings, value): mean price per category and condition, the share of
    discounted listings, and the brands with the highest mean discount; highest value first."""
    def chart(name: str, label: Column, value: Column) -> DataFrame:
        return listings.groupBy(label.alias("label")).agg(F.count(F.lit(1)).alias("n_listings"), value.alias("value")).withColumn("chart", F.lit(name))

    split = chart("discount_split", F.when(F.col("has_discount"), "discounted").otherwise("full_price"), F.lit(None))
    total = listings.agg(F.count(F.lit(1))).scalar()
    split = split.withColumn("total", total).withColumn("value", exact_ratio(F.col("n_listings") * 100, F.col("total"), 2)).drop("total")
    brands = brand_discounts(listings).select(F.col("brand").alias("label"), "n_listings", F.col("avg_discount_pct").alias("value"), F.lit("brand_discount").alias("chart"))
    rows = (chart("category_price", F.col("category"), exact_mean("price")).unionByName(split).unionByName(brands)
            .unionByName(chart("condition_price", F.when(F.col("is_used"), CONDITION_USED).otherwise(CONDITION_NEW), exact_mean("price"))))
    place = F.row_number().over(Window.partitionBy("chart").orderBy(F.desc_nulls_last("value"), "label"))
    return rows.select("chart", place.alias("position"), "label", "n_listings", "value")


def _per_selection(rows: DataFrame, fixed: str, *figures: Column) -> DataFrame:
    """`figures` per value of `fixed` and every combination of filter values, for all sets of filters.

    `selection` holds the names of the filters in use and the four values, those not in use NULL.
    """
    sets = [[F.col(c) for c in (fixed, *used)] for n in range(len(FILTERS) + 1) for used in combinations(FILTERS, n)]
    names = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in FILTERS])
    grouped = rows.groupingSets(sets, fixed, *FILTERS).agg(names.alias("filters"), *figures)
    return grouped.withColumn("selection", F.struct("filters", *FILTERS)).drop("filters", *FILTERS)


def filter_cube(listings: DataFrame) -> DataFrame:
    """Key figures for every combination of filter values that occurs, for each of the 16 sets of filters.

    Listings are first counted per price, and stores listed once per combination, so only these counts
    are repeated for the sets. A median is looked up in running counts over a selection's prices.
    """
    cut = F.when(F.col("has_discount"), F.col("discount_pct"))
    counted = listings.groupBy(*FILTERS, "price").agg(F.count(F.lit(1)).alias("n"), F.sum(cents(cut)).alias("cuts"), F.count(cut).alias("n_cuts"))
    by_price = _per_selection(counted, "price", *[F.sum(c).alias(c) for c in ("n", "cuts", "n_cuts")])
    n_priced = F.sum(F.when(F.col("price").isNotNull(), F.col("n")))
    figures = with_running_counts(by_price, "selection").groupBy("selection").agg(
        F.sum("n").alias("n_listings"), exact_ratio(F.sum(cents("price") * F.col("n")), n_priced * 100, 2).alias("avg_price"),
        exact_ratio(cents(price_at(F.col("upto") * 2 >= F.col("total"))) + cents(price_at(F.col("upto") * 2 > F.col("total"))), F.lit(200), 2).alias("median_price"),
        exact_ratio(F.sum("cuts"), F.sum("n_cuts") * 100, 2).alias("avg_discount_pct"))
    stores = _per_selection(listings.select(*FILTERS, "store_path").distinct(), "store_path").groupBy("selection").agg(F.count("store_path").alias("n_stores"))
    return figures.join(stores, "selection").select("selection.*", "n_listings", "n_stores", "avg_price", "median_price", "avg_discount_pct")
