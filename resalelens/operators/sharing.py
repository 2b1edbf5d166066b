"""Listings fit for publication: keys in place of ids and sellers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resalelens.functions.text import UNBRANDED, normal_form


def secret_key(value: str, secret: str) -> Column:
    """A key per value, NULL included, that nobody without the secret can work out or check a guess against."""
    marked = F.coalesce(F.concat(F.lit("="), F.col(value)), F.lit(""))
    return F.sha2(F.concat(F.lit(secret), F.sha2(F.concat(F.lit(secret + value), marked), 256)), 256)


def shareable_listings(listings: DataFrame, secret: str) -> DataFrame:
    """One row per listing (ids must differ) without anything that names its seller.

    A title that holds the seller's name or store path becomes '', such a brand the unbranded marker.
    """
    def names_seller(text: str) -> Column:
        found = [F.coalesce((normal_form(c) != "") & F.contains(F.lower(text), normal_form(c)), F.lit(False)) for c in ("seller", "store_path")]
        return found[0] | found[1]

    return listings.select(
        secret_key("listing_id", secret).alias("listing_key"), F.when(names_seller("title"), F.lit("")).otherwise(F.col("title")).alias("title"),
        F.when(names_seller("brand"), F.lit(UNBRANDED)).otherwise(F.col("brand")).alias("brand"), "list_price", "price", "discount_pct",
        "has_discount", "size", "free_shipping", "is_used", secret_key("store_path", secret).alias("seller_key"), "subcategory", "category")
