"""Collection health: what each run landed, accepted and collected, and when.

Everything is pre-aggregated per run before it meets the run table, so the joins carry
one row per run, never per page or listing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resalelens.functions.timeparts import hours_between, utc_date
from resalelens.operators.dedup import first_by
from resalelens.operators.flatten import flatten_page_nodes
from resalelens.operators.pages import OK_STATUS, accepted_pages, classify_landings

LATE_AFTER_HOURS = 24


def _zero(*cols: str) -> list:
    return [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]


def collection_run_summary(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Per run: pages landed and accepted, listings collected and unique, categories."""
    landed = pages.groupBy("run_id").agg(F.count_distinct("fetch_id").alias("n_pages_landed"))
    accepted = accepted_pages(pages).groupBy("run_id").agg(F.count(F.lit(1)).alias("n_pages_accepted"))
    flat = flatten_page_nodes(pages).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.count_distinct("listing_id").alias("n_unique_listings"),
        F.count_distinct("category").alias("n_categories"))
    out = (runs.select("run_id", "collector", "started_at")
           .join(landed, "run_id", "left").join(accepted, "run_id", "left").join(flat, "run_id", "left"))
    return out.select("run_id", "collector", "started_at",
                      *_zero("n_pages_landed", "n_pages_accepted", "n_listings", "n_unique_listings",
                             "n_categories"))


def category_listing_counts(pages: DataFrame) -> DataFrame:
    """Listings collected per requested category, before deduplication."""
    return flatten_page_nodes(pages).groupBy("category").agg(F.count(F.lit(1)).alias("n_listings"))


def collection_totals(listings: DataFrame) -> DataFrame:
    """One row: size of the built listing table and the categories it spans."""
    return listings.agg(F.count(F.lit(1)).alias("n_listings"),
                        F.count_distinct("category").alias("n_categories"))


def run_completeness(runs: DataFrame, pages: DataFrame, categories: DataFrame) -> DataFrame:
    """Each run against what it asked for: expected, landed and good page slots."""
    n_categories = categories.agg(F.count(F.lit(1))).scalar()
    lands = (classify_landings(pages.select("fetch_id", "run_id", "category", "page", "status", "body"))
             .select("fetch_id", "run_id", "category", "page",
                     ((F.col("status") == OK_STATUS) & F.col("is_object")).alias("_good")))
    per_run_landings = lands.groupBy("run_id").agg(F.count_distinct("fetch_id").alias("_n_landings"))
    slots = (lands.join(categories.select("category"), "category", "inner")
             .join(runs.select("run_id", "pages_per_category"), "run_id", "inner")
             .where((F.col("page") >= 0) & (F.col("page") < F.col("pages_per_category")))
             .groupBy("run_id", "category", "page").agg(F.max("_good").alias("_good"))
             .groupBy("run_id").agg(F.count(F.lit(1)).alias("pages_landed"),
                                    F.count_if(F.col("_good")).alias("pages_good")))
    out = (runs.withColumn("_n_cats", n_categories)
           .join(slots, "run_id", "left").join(per_run_landings, "run_id", "left")
           .withColumn("pages_landed", F.coalesce("pages_landed", F.lit(0)).cast("bigint"))
           .withColumn("pages_expected", (F.col("_n_cats") * F.col("pages_per_category")).cast("bigint"))
           .withColumn("finished", F.col("finished_at").isNotNull()))
    return out.select(
        "run_id", "collector", "started_at", "pages_expected", "pages_landed",
        F.coalesce("pages_good", F.lit(0)).cast("bigint").alias("pages_good"),
        (F.coalesce("_n_landings", F.lit(0)) - F.col("pages_landed")).cast("bigint").alias("n_extra_landings"),
        "finished",
        (F.col("finished") & (F.col("pages_landed") == F.col("pages_expected"))).alias("is_complete"))


def daily_collection_volume(runs: DataFrame, pages: DataFrame, listings: DataFrame) -> DataFrame:
    """Per UTC day of run start: runs, unfinished runs, pages landed and listing rows."""
    per_run_pages = pages.groupBy("run_id").agg(F.count_distinct("fetch_id").alias("_pages"))
    per_run_rows = listings.groupBy("run_id").agg(F.count(F.lit(1)).alias("_rows"))
    per_run = (runs.select("run_id", utc_date("started_at").alias("day"),
                           F.col("finished_at").isNull().alias("_unfinished"))
               .join(per_run_pages, "run_id", "left").join(per_run_rows, "run_id", "left"))
    return per_run.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(F.col("_unfinished")).alias("n_unfinished"),
        F.coalesce(F.sum("_pages"), F.lit(0)).cast("bigint").alias("n_pages_landed"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("n_listing_rows"))


def late_landings(pages: DataFrame, runs: DataFrame, after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Landings that arrived more than `after_hours` after their run started."""
    lands = first_by(pages.select("fetch_id", "run_id", "category", "page", "fetched_at"), ["fetch_id"], [])
    joined = lands.join(runs.select("run_id", "started_at"), "run_id", "inner")
    delay = hours_between("fetched_at", "started_at")
    return (joined.where(F.unix_micros("fetched_at") - F.unix_micros("started_at") > after_hours * 3_600_000_000)
            .select("fetch_id", "run_id", "category", "page", "started_at", "fetched_at",
                    delay.alias("delay_hours")))
