"""Declared schemas of the landed tables and of the JSON inside search pages.

Nothing is inferred: every reader passes one of these, so a drifting source fails loudly
instead of silently changing a column type.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

SEARCH_CATEGORIES = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("category_ord", T.IntegerType()),
    T.StructField("page_size", T.IntegerType()),
])

COLLECT_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("collector", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("pages_per_category", T.IntegerType()),
])

SEARCH_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("category_ord", T.IntegerType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# The fifteen listing attributes, in export order.
LISTING_FIELDS = T.StructType([
    T.StructField("listing_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("list_price", MONEY),
    T.StructField("price", MONEY),
    T.StructField("discount_pct", MONEY),
    T.StructField("has_discount", T.BooleanType()),
    T.StructField("size", T.StringType()),
    T.StructField("free_shipping", T.BooleanType()),
    T.StructField("is_used", T.BooleanType()),
    T.StructField("seller", T.StringType()),
    T.StructField("store_path", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("tag", T.StringType()),
])

# Where a row arrived: run, category order, page and position on the page.
ARRIVAL = ("run_id", "category_ord", "page", "pos")

LISTING_ROWS = T.StructType(LISTING_FIELDS.fields + [
    T.StructField("run_id", T.LongType()),
    T.StructField("category_ord", T.IntegerType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("pos", T.IntegerType()),
])

LISTING_COLUMNS = tuple(LISTING_ROWS.fieldNames())

EXPORT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("layout", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

TABLE_SCHEMAS = {
    "search_categories": SEARCH_CATEGORIES,
    "collect_runs": COLLECT_RUNS,
    "search_pages": SEARCH_PAGES,
    "listing_rows": LISTING_ROWS,
    "export_lines": EXPORT_LINES,
}

# A search response body. The edges stay a VARIANT, which keeps text and objects apart: an odd
# element or a mistyped node field cannot spoil the whole page.
CORRUPT_RECORD = "_corrupt_record"
RESPONSE_BODY = T.StructType([
    T.StructField("data", T.StructType([
        T.StructField("search", T.StructType([
            T.StructField("products", T.StructType([
                T.StructField("edges", T.VariantType()),
            ])),
        ])),
    ])),
    T.StructField(CORRUPT_RECORD, T.StringType()),
])

