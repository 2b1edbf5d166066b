"""Repairs of the loaded listing table: one spelling per brand, defaults, discounts worked out anew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resalelens.functions.text import UNBRANDED, normal_form
from resalelens.operators.dedup import first_by
from resalelens.operators.flatten import with_discount
from resalelens.operators.joins import known_size
from resalelens.schemas import ARRIVAL, LISTING_COLUMNS


def brand_spellings(listings: DataFrame) -> DataFrame:
    """(key, spelling): the commonest trimmed spelling of each brand written in several ways, ties to the smallest.

    Most brands have one spelling and need no row here, so this table stays far smaller than the brands.
    """
    counts = listings.groupBy(normal_form("brand").alias("key"), F.trim("brand").alias("spelling")).agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("key").agg(F.min(F.struct(-F.col("n"), "spelling"))["spelling"].alias("spelling"), F.count(F.lit(1)).alias("some"))
    return best.where((F.col("some") > 1) & ~F.col("key").isin("", UNBRANDED)).drop("some")


def clean_listings(listings: DataFrame) -> DataFrame:
    """The priced listing rows, repaired; cleaning them again changes nothing.

    Rows that arrived at the same place are copies, and one stays. Spaces around title, size, brand and
    subcategory go. A missing title, size or subcategory becomes '', a missing brand the unbranded
    marker, and a missing condition used. Stored discounts are ignored.
    """
    rows = first_by(listings.where(F.col("price") > 0), ARRIVAL, [])
    spellings = known_size(brand_spellings(rows.select("brand")))
    key = normal_form("brand")
    named = rows.join(spellings, key == F.col("key"), "left")
    text = lambda c: F.coalesce(F.trim(c), F.lit(""))
    return with_discount(named.withColumns({
        "brand": F.when(key.isNull() | key.isin("", UNBRANDED), F.lit(UNBRANDED)).otherwise(F.coalesce("spelling", F.trim("brand"))),
        "title": text("title"), "size": text("size"), "subcategory": F.lower(text("subcategory")),
        "is_used": F.coalesce("is_used", F.lit(True))})).select(*LISTING_COLUMNS)


def unpriced_listings(listings: DataFrame) -> DataFrame:
    """Rows that cleaning sets aside: their price is missing or not above 0."""
    return first_by(listings.where(F.col("price").isNull() | (F.col("price") <= 0)), ARRIVAL, [])
