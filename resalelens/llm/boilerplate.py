"""Removal of lines that many sites repeat.

Lines are compared by a hash of their trimmed, lower-case text. Counting rows drops the lines
that are too rare to spread; HyperLogLog sketches of the sites of the others merge by
aggregation; where an estimate is too near the threshold to decide, sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_BITS = 10  # a standard error of about 3 %
NEAR = 0.15
MOST_BROADCAST = 1_000_000
SAYS_SOMETHING = r"[\p{L}\p{N}]"


def line_hash(line: Column) -> Column:
    return F.xxhash64(F.lower(F.trim(line)))


def bounded(table: DataFrame) -> DataFrame:
    """`table` (checkpointed), sent to every task if it is short; else the join shuffles, and may split hot keys."""
    return F.broadcast(table) if table.count() <= MOST_BROADCAST else table


def frequent_lines(docs: DataFrame, min_sites: int, text_col: str, site_col: str) -> DataFrame:
    """Every occurrence of lines on as many rows as sites are asked for, and on two sites or more.

    Columns: `line`, `site`, `place` (the text), `at` and `size` (the line's number and
    characters in the text) and `total` (the text's characters), both with line ends.
    """
    lines = (docs.select(F.xxhash64(F.coalesce(F.col(site_col).cast("string"), F.lit("\0"))).alias("site"), F.col("_place").alias("place"),
                         (F.length(text_col) + 1).alias("total"), F.posexplode(F.split(text_col, "\n")).alias("at", "text"))
             .where(F.col("text").rlike(SAYS_SOMETHING))
             .select(line_hash(F.col("text")).alias("line"), "site", "place", "at", (F.length("text") + 1).alias("size"), "total"))
    often = (lines.groupBy("line").agg(F.count("*").alias("n"), F.min("site").alias("a"), F.max("site").alias("b"))
             .where((F.col("n") >= min_sites) & (F.col("a") != F.col("b"))).select("line").checkpoint())
    return lines.join(bounded(often), "line").checkpoint()


def spread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Hashes (`line`) of the lines of `lines` (line, site) that stand on at least `min_sites` distinct sites."""
    estimates = (lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
                 .where(F.col("sites") >= (1 - NEAR) * min_sites).checkpoint())
    sure = F.col("sites") > (1 + NEAR) * min_sites
    near = lines.join(bounded(estimates.where(~sure).select("line")), "line").groupBy("line").agg(F.countDistinct("site").alias("exact"))
    return estimates.where(sure).select("line").unionByName(near.where(F.col("exact") >= min_sites).select("line")).checkpoint()


def boilerplate_lines(lines: DataFrame, min_sites: int, own_share: float) -> DataFrame:
    """`place` and `_drop`, the hashes of its boilerplate, for every text of `lines` that holds some."""
    held = (lines.join(bounded(spread_lines(lines.select("line", "site"), min_sites)), "line").groupBy("place", "site")
            .agg(F.collect_set(F.struct("at", "size", "line")).alias("spread"), F.max("total").alias("total")).checkpoint())
    shared = F.aggregate("spread", F.lit(0).cast("bigint"), lambda size, x: size + x["size"])
    hosts = held.where(shared <= (1 - own_share) * F.col("total")).select("site", F.explode("spread.line").alias("line"))
    found = spread_lines(hosts, min_sites)
    return held.select("place", F.explode("spread.line").alias("line")).join(bounded(found), "line").groupBy("place").agg(F.collect_set("line").alias("_drop"))


def remove_spread_lines(docs: DataFrame, min_sites: int = 5, own_share: float = 0.5, id_col: str = "doc_id",
                        text_col: str = "text", site_col: str = "source", removed_col: str | None = None) -> DataFrame:
    """The rows and columns of `docs`, without the boilerplate that at least `min_sites` sites repeat.

    A line is boilerplate if that many sites have it in texts that are otherwise their own: at
    least the share `own_share` of their characters stands in lines that are not spread. It
    then goes from every text, whatever share it makes up there. Lines that are spread only
    because whole documents are copied have no such texts around them and stay; the copies are
    for document-level deduplication to settle. Lines without a letter or digit stay.
    `removed_col` adds the number of lines removed (and replaces a column of that name). Null
    and empty texts stay; a null site counts as a site; line order and all other columns stay.
    """
    keyed = docs.withColumn("_place", F.xxhash64(id_col, text_col))
    drop = boilerplate_lines(frequent_lines(keyed, min_sites, text_col, site_col), min_sites, own_share).withColumnRenamed("place", "_place")
    parts = F.split(text_col, "\n")
    kept = F.filter(parts, lambda line: ~F.array_contains("_drop", line_hash(line)))
    new = keyed.join(drop, "_place", "left").withColumn("_kept", F.when(F.col("_drop").isNotNull(), kept))
    removes = F.col("_kept").isNotNull()
    removed = F.when(removes, F.size(parts) - F.size("_kept")).otherwise(0)
    text = F.when(removes, F.array_join("_kept", "\n")).otherwise(F.col(text_col))
    columns = [text.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns if c != removed_col]
    return new.select(*columns, *([removed.alias(removed_col)] if removed_col else []))
