"""Product nodes of accepted pages become flat, typed listing rows.

The accepted landings (one narrow row per fetch id) are computed first and meet the page
bodies in the scan, where the body is parsed, exploded and flattened in one stage. Copies of
a landing are dropped from the flat rows; no page body is shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resalelens.functions.numeric import cents, cents_long, exact_ratio, number_to_money
from resalelens.functions.text import UNBRANDED
from resalelens.operators.dedup import dedup_listings
from resalelens.operators.joins import known_size, spread
from resalelens.operators.pages import MAX_PAGES, STRICT, accepted_pages, edges_of, parsed_body

FLAT_COLUMNS = ("run_id", "category", "category_ord", "page", "pos", "listing_id", "title", "brand",
                "list_price", "price", "discount_pct", "has_discount", "size", "free_shipping",
                "is_used", "seller", "store_path", "subcategory", "tag")

BUILT_COLUMNS = ("listing_id", "title", "brand", "list_price", "price", "discount_pct", "has_discount",
                 "size", "free_shipping", "is_used", "seller", "store_path", "subcategory", "category",
                 "tag", "run_id", "category_ord", "page", "pos")


def with_discount(df: DataFrame) -> DataFrame:
    """discount_pct = (list_price - price) / list_price * 100 to one decimal when list_price > 0,
    else 0; has_discount = price < list_price. A price rise gives a negative percentage."""
    # Cents as columns first, so the quotient below reads them instead of recomputing.
    staged = (df.withColumn("_lp", cents_long("list_price"))
              .withColumn("_drop", F.try_multiply(F.try_subtract(F.col("_lp"), cents_long("price")),
                                                  F.lit(100).cast("bigint"))))
    pct = exact_ratio((cents("list_price") - cents("price")) * 100, cents("list_price"), 1,
                      fast=(F.col("_drop"), F.col("_lp")))
    return (staged.withColumn("discount_pct",
                              F.when(F.col("list_price") > 0, pct).otherwise(F.lit(0).cast("decimal(18,1)")))
            .withColumn("has_discount", F.col("price") < F.col("list_price"))
            .drop("_lp", "_drop"))


def is_product_node(node: Column) -> Column:
    """A node (a VARIANT) counts when it is a JSON object with at least one key."""
    has_id = F.try_variant_get(node, "$.id", "variant").isNotNull()  # nearly all have, and looking for one key is cheap
    return has_id | (F.size(F.try_variant_get(node, "$", "map<string,variant>")) > 0)


def _text(path: str) -> Column:
    """The value at a path of `node` as text, '' if it is missing or null."""
    return F.coalesce(F.try_variant_get("node", path, "string"), F.lit(""))


def _number(path: str) -> Column:
    return F.coalesce(number_to_money(F.try_variant_get("node", path, "variant")), F.lit(0).cast("decimal(18,2)"))


def _flag(path: str, default: bool) -> Column:
    """A JSON true or false; anything else is the default."""
    value = F.try_variant_get("node", path, "variant")
    return F.when(F.schema_of_variant(value) == "BOOLEAN", F.try_variant_get(value, "$", "boolean")).otherwise(default)


def flatten_nodes(nodes: DataFrame) -> DataFrame:
    """Project product nodes (column `node`, a VARIANT) to flat listing columns with defaults."""
    brand = _text("$.brand.displayable_name")
    flat = nodes.select(
        *[c for c in nodes.columns if c != "node"],
        F.try_variant_get("node", "$.id", "string").alias("listing_id"),
        _text("$.title.name").alias("title"),
        F.when(brand == "", F.lit(UNBRANDED)).otherwise(brand).alias("brand"),
        _number("$.price.original").alias("list_price"),
        _number("$.price.current").alias("price"),
        _text("$.size.name").alias("size"),
        _flag("$.shipping.free", False).alias("free_shipping"),
        _flag("$.used", True).alias("is_used"),
        _text("$.store.displayable.name").alias("seller"),
        _text("$.store.path").alias("store_path"),
        _text("$.categories.sub_category.slug").alias("subcategory"),
        _text("$.tags[0].text").alias("tag"),
    )
    return with_discount(flat)


def accepted_page_bodies(pages: DataFrame, accepted: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Bodies of accepted landings with the page columns, copies of a landing included."""
    bodies = pages.where(F.col("page") < max_pages).select("fetch_id", "body")
    return spread(bodies.join(known_size(accepted.drop("n_edges")), "fetch_id", "inner"), pages.select("fetch_id"))


def page_nodes(page_bodies: DataFrame) -> DataFrame:
    """One row per product node of each page, with its 0-based position in the edges array."""
    cols = [c for c in page_bodies.columns if c != "body"]
    exploded = page_bodies.select(*cols, F.posexplode(edges_of(parsed_body(F.col("body")))).alias("pos", "_edge"))
    nodes = exploded.select(*cols, F.col("pos").cast("int").alias("pos"), F.try_variant_get("_edge", "$.node", "variant").alias("node"))
    return nodes.where(is_product_node(F.col("node")))


def flatten_page_nodes(pages: DataFrame, policy: str = STRICT, max_pages: int = MAX_PAGES,
                       with_fetched_at: bool = False, with_copies: bool = False) -> DataFrame:
    """Every product node on the pages a policy accepts, as one flat listing row.

    `with_copies` repeats the rows of pages that landed several times, for callers that drop
    repeats themselves.
    """
    acc = accepted_pages(pages, policy, max_pages, with_fetched_at=with_fetched_at)
    flat = flatten_nodes(page_nodes(accepted_page_bodies(pages, acc, max_pages)))
    if not with_copies:
        flat = flat.dropDuplicates(["fetch_id", "pos"])
    return flat.select(*FLAT_COLUMNS, *(["fetched_at"] if with_fetched_at else []))


def build_listings(pages: DataFrame, policy: str = STRICT, dedup: bool = True,
                   max_pages: int = MAX_PAGES) -> DataFrame:
    """The collection job as one lazy plan: accept pages, flatten nodes, keep first arrivals.

    policy="strict", dedup=True is the scripted collector; policy="lenient", dedup=False
    is the browser collector, which keeps every sighting.
    """
    flat = flatten_page_nodes(pages, policy, max_pages, with_copies=dedup)
    if not dedup:
        return flat
    return dedup_listings(flat.select(*BUILT_COLUMNS))


def priced_first_arrivals(raw: DataFrame, order) -> DataFrame:
    """Raw listing rows with the derived discount, keeping each id's first arrival by `order`.

    Rows meet by id before they are sorted, so a sort holds one part of the ids and not all rows of an input file.
    """
    return with_discount(dedup_listings(raw.repartition("listing_id"), order=tuple(order)))
