"""Current offers against each other: advice for sellers on pricing, and for buyers on where to buy.

Both compare listings of different stores without ever pairing listings. A store's own listings
leave a group's median by subtracting their counts from running counts per price; the two best
offers of an item are those of the two cheapest stores after each store is reduced to its best.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resalelens.functions.numeric import cents_long, exact_ratio
from resalelens.functions.text import UNBRANDED, normal_form, title_words

ITEM = ("subcategory", "brand", "is_used")
ADVICE_COLUMNS = ("listing_id", "store_path", "price", "n_comparables", "n_cheaper", "market_median", "gap_pct")


def _before(n: str, w) -> Column:
    """Running total of `n` over the rows before this one."""
    return F.sum(n).over(w) - F.col(n)


def medians_without_own(priced: DataFrame) -> DataFrame:
    """Per (item, store, price in cents): n_comparables, n_cheaper and `twice`, the sum of the two middle prices, all of
    the item's listings at other stores.

    With a store's own listings taken out, the k-th cheapest of the rest stands in the item's full
    price order at k plus the own listings that come before it. Most stores of an item ask for the
    same few places, so a place is looked up once, in a window over an item's distinct prices.
    """
    own = priced.groupBy("item", "store", "p").agg(F.count(F.lit(1)).alias("own"))
    by_price = own.groupBy("item", "p").agg(F.sum("own").alias("n"))
    by_price = by_price.withColumn("below", _before("n", Window.partitionBy("item").orderBy("p")))
    totals = by_price.groupBy("item").agg(F.sum("n").alias("total"))
    mine = Window.partitionBy("item", "store")
    own = (own.join(by_price.drop("n"), ["item", "p"]).join(totals, "item")
           .withColumn("n_comparables", F.col("total") - F.sum("own").over(mine))
           .withColumn("n_cheaper", F.col("below") - _before("own", mine.orderBy("p"))))
    for place, k in (("low", F.expr("(n_comparables + 1) div 2")), ("high", F.expr("n_comparables div 2 + 1"))):
        own = own.withColumn(place, k + F.sum(F.when(F.col("n_cheaper") < k, F.col("own")).otherwise(0)).over(mine))
    asked = (own.where("n_comparables > 0").select("item", F.explode(F.array("low", "high")).alias("place")).distinct()
             .select("item", "place", F.lit(None).cast("bigint").alias("p")))
    ends = by_price.select("item", (F.col("below") + F.col("n")).alias("place"), "p")
    onwards = Window.partitionBy("item").orderBy("place").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    found = asked.unionByName(ends).withColumn("at", F.min("p").over(onwards)).where(F.col("p").isNull()).select("item", "place", "at")
    return (own.join(found.select("item", F.col("place").alias("low"), F.col("at").alias("a")), ["item", "low"], "left")
            .join(found.select("item", F.col("place").alias("high"), F.col("at").alias("b")), ["item", "high"], "left")
            .select("item", "store", "p", "n_comparables", "n_cheaper", (F.col("a") + F.col("b")).alias("twice")))


def seller_pricing_advice(latest: DataFrame) -> DataFrame:
    """Each current listing against the listings of other stores with its subcategory, brand and condition.

    `latest` has one row per listing. NULL is a value like any other in the three columns; listings
    without a price are left out. A listing without comparables has counts of 0 and NULL figures.
    """
    priced = latest.where(F.col("price").isNotNull()).select(
        "listing_id", "store_path", "price", F.struct(*ITEM).alias("item"), F.struct("store_path").alias("store"), cents_long("price").alias("p"))
    return (priced.join(medians_without_own(priced), ["item", "store", "p"])
            .withColumn("market_median", exact_ratio(F.col("twice"), F.lit(200), 2))
            .withColumn("gap_pct", exact_ratio((F.col("p") * 2 - F.col("twice")) * 100, F.col("twice"), 1))
            .select(*ADVICE_COLUMNS))


def item_price_comparison(latest: DataFrame) -> DataFrame:
    """Branded items that two stores or more offer, with the cheapest offer and the next store's price.

    Two offers are one item if brand (spaces at the ends and case apart), set of title words and
    condition agree. Offers at no price, without a brand or without a word in the title are left out.
    """
    brand = normal_form("brand")
    offers = (latest.where(F.col("price") > 0).select("listing_id", "store_path", "price", "is_used", brand.alias("brand"),
                                                      F.array_sort(F.array_distinct(title_words("title"))).alias("words"))
              .where((F.size("words") > 0) & ~F.col("brand").isin("", UNBRANDED)))
    item = F.struct("brand", "words", "is_used").alias("item")
    stores = offers.groupBy(item, "store_path").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("price", "listing_id")).alias("best"))
    ranked = stores.withColumn("place", F.row_number().over(Window.partitionBy("item").orderBy("best", "store_path"))).where("place <= 2")
    first = ranked.groupBy("item").agg(F.min(F.struct("best", "store_path")).alias("first"), F.max("best.price").alias("next_price"),
                                       F.count(F.lit(1)).alias("some"))
    counts = stores.groupBy("item").agg(F.sum("n").alias("n_offers"), F.count(F.lit(1)).alias("n_stores"))
    return (first.where("some = 2").join(counts, "item").select(
        "item.brand", "item.words", "item.is_used", "n_offers", "n_stores", F.col("first.best.listing_id").alias("best_listing_id"),
        F.col("first.store_path").alias("best_store_path"), F.col("first.best.price").alias("best_price"), "next_price"))
