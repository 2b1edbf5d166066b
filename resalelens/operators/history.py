"""Listings across runs: sightings, lifetimes, price changes, new listings, versions and
the latest-state table.

A sighting is one (listing, run): the row with the smallest (category_ord, page, pos) in
that run. Reducing to sightings first (a partial aggregate) bounds every later per-listing
window by the number of runs, however often a listing repeats inside one run.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resalelens.functions.numeric import cents, exact_ratio
from resalelens.functions.timeparts import utc_month
from resalelens.functions.numeric import exact_mean
from resalelens.operators.dedup import first_by
from resalelens.schemas import ARRIVAL

TRACKED = ("title", "brand", "list_price", "price", "has_discount", "size", "free_shipping", "is_used",
           "subcategory")


def sightings(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per (listing_id, run_id) with started_at; NULL ids and unknown runs dropped."""
    firsts = first_by(listings.where(F.col("listing_id").isNotNull()), ["listing_id", "run_id"],
                      ["category_ord", "page", "pos"])
    return firsts.join(runs.select("run_id", "started_at"), "run_id", "inner")


def run_order() -> list[Column]:
    return [F.col("started_at"), F.col("run_id")]


def latest_run(sights: DataFrame) -> Column:
    """The id of the last run that saw any listing, as a scalar subquery."""
    return sights.agg(F.max(F.struct(*run_order()))["run_id"]).scalar()


def listing_lifetimes(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Per listing: first and last sighting, how many runs, first and last price, and
    whether its last sighting is in the latest run that has any rows."""
    s = sightings(listings, runs)
    per_id = s.groupBy("listing_id").agg(
        F.min(F.struct(*run_order(), F.col("price"))).alias("_first"),
        F.max(F.struct(*run_order(), F.col("price"))).alias("_last"),
        F.count(F.lit(1)).alias("n_runs"))
    return (per_id.withColumn("_latest_run", latest_run(s)).select(
        "listing_id",
        F.col("_first.run_id").alias("first_run_id"), F.col("_last.run_id").alias("last_run_id"),
        F.col("_first.started_at").alias("first_seen_at"), F.col("_last.started_at").alias("last_seen_at"),
        "n_runs",
        F.col("_first.price").alias("first_price"), F.col("_last.price").alias("last_price"),
        (F.col("_last.run_id") == F.col("_latest_run")).alias("still_listed")))


def listing_price_changes(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Every change of a listing's current price from one sighting to the next."""
    w = Window.partitionBy("listing_id").orderBy(*run_order())
    s = (sightings(listings, runs)
         .withColumn("prev_run_id", F.lag("run_id").over(w))
         .withColumn("prev_price", F.lag("price").over(w)))
    return (s.where(F.col("prev_run_id").isNotNull() & F.col("price").isNotNull()
                    & F.col("prev_price").isNotNull() & (F.col("price") != F.col("prev_price")))
            .select("listing_id", "run_id", "prev_run_id", "prev_price", "price",
                    exact_ratio((cents("price") - cents("prev_price")) * 100, cents("prev_price"), 1)
                    .alias("change_pct")))


def new_listings_per_run(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: distinct listings seen, and how many were never seen in an earlier run."""
    s = sightings(listings, runs)
    first_runs = (s.groupBy("listing_id").agg(F.min(F.struct(*run_order()))["run_id"].alias("run_id"))
                  .groupBy("run_id").agg(F.count(F.lit(1)).alias("n_new")))
    per_run = s.groupBy("run_id", "started_at").agg(F.count(F.lit(1)).alias("n_listings"))
    return (per_run.join(first_runs, "run_id", "left")
            .select("run_id", "started_at", "n_listings",
                    F.coalesce("n_new", F.lit(0)).cast("bigint").alias("n_new")))


def mark_versions(sights: DataFrame) -> DataFrame:
    """Sightings with the version they belong to, whether they open it, and when the next version starts.

    A new version starts whenever the tracked attributes differ from the previous sighting's (NULL
    equals NULL).
    """
    w = Window.partitionBy("listing_id").orderBy(*run_order())
    later = Window.partitionBy("listing_id").orderBy(*[c.desc() for c in run_order()]).rowsBetween(Window.unboundedPreceding, -1)
    same = reduce(and_, [F.col(c).eqNullSafe(F.lag(c).over(w)) for c in TRACKED])
    return (sights.withColumn("opens", (F.row_number().over(w) == 1) | ~same)
            .withColumn("version", F.count_if("opens").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
            .withColumn("valid_to", F.min(F.when(F.col("opens"), F.col("started_at"))).over(later)))


def opened_versions(marked: DataFrame) -> DataFrame:
    """One row per version, from the sighting that opens it."""
    return marked.where("opens").select("listing_id", "version", F.col("run_id").alias("from_run_id"), F.col("started_at").alias("valid_from"),
                                        "valid_to", F.col("valid_to").isNull().alias("is_current"), *TRACKED)


def listing_version_history(listings: DataFrame, runs: DataFrame) -> DataFrame:
    return opened_versions(mark_versions(sightings(listings, runs)))


LATEST_COLUMNS = ("listing_id", "title", "brand", "list_price", "price", "discount_pct", "has_discount",
                  "size", "free_shipping", "is_used", "seller", "store_path", "subcategory", "category",
                  "tag", "run_id", "first_seen_at", "last_seen_at")


def merge_latest(state: DataFrame) -> DataFrame:
    """Fold rows of the latest-state shape by listing id.

    The fold is associative and idempotent (the first row of the latest run wins, the earliest
    first_seen_at is kept), so merging runs one by one, in parts, or twice gives the same table.
    """
    row = F.struct(*[c for c in state.columns if c not in ("listing_id", "first_seen_at")]).alias("row")
    at = F.struct("last_seen_at", "run_id", *[-F.col(c) for c in ARRIVAL[1:]])
    return (state.groupBy("listing_id").agg(F.max(F.struct(at, row))["row"].alias("last"), F.min("first_seen_at").alias("first_seen_at"))
            .select("listing_id", "last.*", "first_seen_at").select(*state.columns))


def latest_listings(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per listing id: its latest sighting, and when it was first and last seen."""
    return merge_latest(latest_state(listings, runs)).select(*LATEST_COLUMNS)


def latest_state(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Sightings in the shape that `merge_latest` folds."""
    return (sightings(listings, runs).withColumn("first_seen_at", F.col("started_at")).withColumn("last_seen_at", F.col("started_at"))
            .select(*LATEST_COLUMNS, *ARRIVAL[1:]))


def subcategory_price_trend_monthly(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Mean price per subcategory and UTC month of the run's start."""
    per_run = runs.select("run_id", utc_month("started_at").alias("month"))
    return (listings.join(per_run, "run_id", "inner").groupBy("subcategory", "month").agg(
        F.count(F.lit(1)).alias("n_listings"),
        exact_mean("price").alias("avg_price"),
        F.count_distinct("listing_id").alias("n_distinct_listings")))


def first_by_key(sights: DataFrame) -> DataFrame:
    """Sightings made unique by (listing_id, run_id) again after a union."""
    return first_by(sights, ["listing_id", "run_id"], ["category_ord", "page", "pos"])


DROP_COLUMNS = ("listing_id", "run_id", "started_at", "prev_run_id", "prev_price", "price", "drop_pct",
                "title", "brand", "subcategory", "store_path")


def price_drops(listings: DataFrame, runs: DataFrame, min_drop_pct: int = 20) -> DataFrame:
    """Alerts for buyers: listings whose current price fell by at least `min_drop_pct`
    percent since their previous sighting.

    The test is exact in decimals: (prev_price - price) * 100 >= prev_price * min_drop_pct,
    with prev_price > 0. drop_pct is the fall as a percentage of the previous price, to one
    decimal. The window per listing is bounded by its number of runs.
    """
    w = Window.partitionBy("listing_id").orderBy(*run_order())
    s = (sightings(listings, runs)
         .withColumn("prev_run_id", F.lag("run_id").over(w))
         .withColumn("prev_price", F.lag("price").over(w)))
    fell = ((F.col("prev_price") - F.col("price")) * 100
            >= F.col("prev_price") * F.lit(min_drop_pct).cast("decimal(18,0)"))
    return (s.where(F.col("prev_run_id").isNotNull() & (F.col("prev_price") > 0) & F.col("price").isNotNull()
                    & fell)
            .withColumn("drop_pct", exact_ratio((cents("prev_price") - cents("price")) * 100,
                                                cents("prev_price"), 1))
            .select(*DROP_COLUMNS))


def _sequenced_runs(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs that collected rows with a listing id, numbered 1, 2, ... in start order.

    One row per run: the numbering window sees the run list only, never listing rows.
    """
    present = listings.where(F.col("listing_id").isNotNull()).groupBy("run_id").agg(F.count(F.lit(1)).alias("_n"))
    return (runs.select("run_id", "started_at").join(present, "run_id", "left_semi")
            .select("run_id", "started_at", F.row_number().over(Window.orderBy(*run_order())).alias("seq")))


STORE_ACTIVITY_COLUMNS = ("store_path", "run_id", "started_at", "n_listings", "n_added", "n_removed",
                          "n_repriced")


def store_activity_by_run(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Per store and run: listings it showed, added, removed and repriced since the run before.

    Runs are taken in start order, counting only runs that collected rows. A listing is
    added in a run when the store did not show it in the run before (in the first run
    every listing is added); removed in a run when the store showed it in the run before
    and not in this one; repriced when the store showed it in both at a different price
    (NULL equals NULL). A listing moving between stores is removed from one and added to
    the other. Each sighting looks only at its own listing's previous and next sightings,
    so the per-listing window is bounded by the number of runs; the per-store counts are
    partial aggregates, so a store holding a large share of all rows costs no single task.
    """
    seq = _sequenced_runs(listings, runs)
    s = sightings(listings, runs).select("listing_id", "run_id", "store_path", "price")
    w = Window.partitionBy("listing_id").orderBy("seq")
    marked = (s.join(seq.select("run_id", "seq"), "run_id", "inner")
              .withColumn("_prev_seq", F.lag("seq").over(w))
              .withColumn("_prev_store", F.lag("store_path").over(w))
              .withColumn("_prev_price", F.lag("price").over(w))
              .withColumn("_next_seq", F.lead("seq").over(w))
              .withColumn("_next_store", F.lead("store_path").over(w)))
    kept_from_before = (F.col("_prev_seq").eqNullSafe(F.col("seq") - 1)
                        & F.col("_prev_store").eqNullSafe(F.col("store_path")))
    kept_into_next = (F.col("_next_seq").eqNullSafe(F.col("seq") + 1)
                      & F.col("_next_store").eqNullSafe(F.col("store_path")))

    def event(seq_no, listed, added, repriced, removed):
        return F.struct(seq_no.alias("seq"), F.lit(listed).alias("listed"), added.cast("int").alias("added"),
                        repriced.cast("int").alias("repriced"), F.lit(removed).alias("removed"))

    # Each sighting is one event in its own run, and, when the store does not show the
    # listing in the next run, a removal counted in that next run (none after the last run).
    shown = event(F.col("seq"), 1, ~kept_from_before,
                  kept_from_before & ~F.col("_prev_price").eqNullSafe(F.col("price")), 0)
    lost = F.when(~kept_into_next, event(F.col("seq") + 1, 0, F.lit(False), F.lit(False), 1))
    events = marked.select("store_path", F.explode(F.filter(F.array(shown, lost), lambda e: e.isNotNull()))
                           .alias("_e"))
    out = events.groupBy("store_path", F.col("_e.seq").alias("seq")).agg(
        F.sum("_e.listed").cast("bigint").alias("n_listings"),
        F.sum("_e.added").cast("bigint").alias("n_added"),
        F.sum("_e.removed").cast("bigint").alias("n_removed"),
        F.sum("_e.repriced").cast("bigint").alias("n_repriced"))
    return out.join(seq, "seq", "inner").select(*STORE_ACTIVITY_COLUMNS)
