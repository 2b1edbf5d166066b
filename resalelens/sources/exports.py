"""Raw lines of exported CSV files parsed into typed listing rows.

A line splits on ';' outside double quotes, a quoted field loses its quotes and a doubled
quote becomes one. Columns are found by name in the file's own header (line 1), so all
three layouts share one parser. Each file's header meets its lines in a join on the file
name, which adaptive execution splits when one file holds most of the lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resalelens.functions.numeric import to_money
from resalelens.functions.text import UNBRANDED
from resalelens.layouts import HEADERS, SEPARATOR
from resalelens.operators.dedup import first_by

BOM = "﻿"
_CUT = "\n"  # never part of a line

LISTING, BLANK, HEADER, REJECTED = "listing", "blank", "header", "rejected"

# Output column, then the header names it may come from.
SOURCES = (
    ("listing_id", ("id",)), ("title", ("titulo",)), ("brand", ("marca",)),
    ("list_price", ("preco_original",)), ("price", ("preco_atual",)), ("discount_pct", ("desconto_pct",)),
    ("has_discount", ("tem_desconto",)), ("size", ("tamanho",)), ("free_shipping", ("frete_gratis",)),
    ("is_used", ("usado",)), ("seller", ("vendedor",)), ("store_path", ("loja_path", "loja")),
    ("subcategory", ("subcategoria",)), ("category", ("categoria",)), ("tag", ("tag",)),
)
BOOLEAN_TRUE = ("true", "True", "1")
BOOLEAN_FALSE = ("false", "False", "0")

PARSED_COLUMNS = ("file_name", "line_no", "layout", *[c for c, _ in SOURCES])


def _strip_bom(c: Column) -> Column:
    return F.regexp_replace(c, "^" + BOM, "")


def split_fields(text: Column) -> Column:
    """Fields of a CSV line; a quoted field loses its quotes and "" becomes "."""
    # Of the parts between quotes, those with an even number stand outside.
    parts = F.transform(F.split(text, '"', -1), lambda part, k: F.when(k % 2 == 0, F.replace(part, F.lit(SEPARATOR), F.lit(_CUT))).otherwise(part))
    quoted = lambda f: f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    return F.transform(F.split(F.array_join(parts, '"'), _CUT, -1), lambda f: F.when(
        quoted(f), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def _flag(v: Column) -> Column:
    return (F.when(v.isin(*BOOLEAN_TRUE), F.lit(True))
            .when(v.isin(*BOOLEAN_FALSE), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def classify_lines(export_lines: DataFrame) -> DataFrame:
    """Every line with its file's header fields, its own fields and a kind:
    header, blank, rejected or listing."""
    headers = (export_lines.where(F.col("line_no") == 1)
               .select("file_name", F.split(_strip_bom(F.col("line")), SEPARATOR, -1).alias("_header_fields")))
    # Split each line once, in the scan stage, before it meets its file's header.
    text = F.when(F.col("line_no") == 1, _strip_bom(F.col("line"))).otherwise(F.col("line"))
    lines = (export_lines.select("file_name", "layout", "line_no", "line", text.alias("_text"))
             .select("*", split_fields(F.col("_text")).alias("_fields"),
                     (F.length("_text") - F.length(F.replace(F.col("_text"), F.lit('"'), F.lit(""))))
                     .alias("_quotes")))
    joined = lines.join(headers, "file_name", "left")
    header_text = F.array_join(F.col("_header_fields"), SEPARATOR)
    kind = (F.when(F.col("line_no") == 1, F.lit(HEADER))
            .when(F.col("_text").rlike(r"^\s*$"), F.lit(BLANK))
            .when(F.col("_text") == header_text, F.lit(HEADER))
            .when((F.col("_quotes") % 2 == 1) | F.col("_header_fields").isNull(), F.lit(REJECTED))
            .when(F.size("_fields") != F.size("_header_fields"), F.lit(REJECTED))
            .otherwise(F.lit(LISTING)))
    return joined.select("file_name", "layout", "line_no", "line", "_header_fields", "_fields",
                         kind.alias("kind"))


def _field(names) -> Column:
    picked = None
    for name in names:
        idx = F.array_position(F.col("_header_fields"), F.lit(name)).cast("int")
        value = F.when(idx > 0, F.try_element_at(F.col("_fields"), idx))
        picked = value if picked is None else F.coalesce(picked, value)
    return picked


def parse_listing_lines(classified: DataFrame) -> DataFrame:
    """Typed listing rows from classified lines of kind 'listing'."""
    rows = classified.where(F.col("kind") == F.lit(LISTING))
    cols = []
    for out, names in SOURCES:
        v = _field(names)
        if out in ("list_price", "price", "discount_pct"):
            cols.append(to_money(v).alias(out))
        elif out in ("has_discount", "free_shipping", "is_used"):
            cols.append(_flag(v).alias(out))
        elif out == "brand":
            cols.append(F.when(F.coalesce(v, F.lit("")) == F.lit(""), F.lit(UNBRANDED)).otherwise(v).alias(out))
        else:
            cols.append(F.coalesce(v, F.lit("")).alias(out))
    return rows.select("file_name", "line_no", "layout", *cols)


def load_listing_exports(export_lines: DataFrame) -> DataFrame:
    """Parse export lines of all layouts into typed listing rows; bad lines are left out."""
    return parse_listing_lines(classify_lines(export_lines))


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Lines set aside: neither a listing, a header nor blank."""
    return classified.where(F.col("kind") == F.lit(REJECTED)).select("file_name", "line_no", "line")


def file_headers(export_lines: DataFrame) -> DataFrame:
    """Per file: its layout, the header found (NULL without a line 1), the one expected and whether they agree."""
    expected = F.create_map(*[x for name, h in HEADERS.items() for x in (F.lit(name), F.lit(h))])
    first = F.max(F.when(F.col("line_no") == 1, _strip_bom(F.col("line"))))
    return (export_lines.groupBy("file_name").agg(F.min("layout").alias("layout"), first.alias("header"))
            .withColumn("expected_header", F.try_element_at(expected, F.col("layout")))
            .withColumn("is_valid", F.coalesce(F.col("header") == F.col("expected_header"), F.lit(False))))


IMPORTED_COLUMNS = ("listing_id", "file_name", "line_no", "layout", *[c for c, _ in SOURCES[1:]])


def importable_listings(classified: DataFrame, headers: DataFrame) -> DataFrame:
    """Listings of files with a valid header, each id once."""
    valid = headers.where("is_valid").select("file_name")
    return first_imported(parse_listing_lines(classified).join(valid, "file_name", "left_semi").select(*IMPORTED_COLUMNS))


def first_imported(rows: DataFrame) -> DataFrame:
    """The first row of each listing id by file name, then line; ids are compared exactly."""
    return first_by(rows, ["listing_id"], ["file_name", "line_no"])


def export_file_summary(export_lines: DataFrame) -> DataFrame:
    """Per file: lines read, listings parsed, blank lines, headers and rejected lines."""
    classified = classify_lines(export_lines)
    return classified.groupBy("file_name").agg(
        F.min("layout").alias("layout"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("kind") == F.lit(LISTING)).alias("n_listings"),
        F.count_if(F.col("kind") == F.lit(BLANK)).alias("n_blank"),
        F.count_if(F.col("kind") == F.lit(HEADER)).alias("n_headers"),
        F.count_if(F.col("kind") == F.lit(REJECTED)).alias("n_rejected"))
