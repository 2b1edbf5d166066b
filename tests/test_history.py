"""Tables merged run by run: batches, repeats and order of merging do not change them."""

import json

from pyspark.sql import functions as F

from resalelens.operators import history
from resalelens.plans import stores
from resalelens.sinks import names
from resalelens.sources.tables import read_collect_runs, read_listing_rows


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def _split_runs(spark, data_dir):
    runs = read_collect_runs(spark, data_dir)
    listings = read_listing_rows(spark, data_dir)
    ordered = [r["run_id"] for r in runs.orderBy("started_at", "run_id").select("run_id").collect()]
    half = ordered[: len(ordered) // 2]
    return runs, listings, listings.where(F.col("run_id").isin(half)), listings.where(~F.col("run_id").isin(half))


def test_latest_listings_merge_in_batches_and_twice(spark, data_dir, tmp_path):
    runs, listings, early, late = _split_runs(spark, data_dir)
    at_once = stores.merge_runs_into_latest(listings, runs, str(tmp_path / "a"))
    base = str(tmp_path / "b")
    stores.merge_runs_into_latest(early, runs, base)
    stores.merge_runs_into_latest(late, runs, base)
    again = stores.merge_runs_into_latest(late, runs, base)
    cols = list(history.LATEST_COLUMNS)
    assert _rows(again, cols) == _rows(at_once, cols)
    ids = [r[0] for r in at_once.select("listing_id").collect()]
    assert len(ids) == len(set(ids)) and None not in ids


def test_version_history_merge_in_batches_and_twice(spark, data_dir, tmp_path):
    runs, listings, early, late = _split_runs(spark, data_dir)
    at_once = stores.merge_runs_into_history(listings, runs, str(tmp_path / "a"))
    base = str(tmp_path / "b")
    stores.merge_runs_into_history(early, runs, base)
    stores.merge_runs_into_history(late, runs, base)
    again = stores.merge_runs_into_history(early, runs, base)
    assert _rows(again, at_once.columns) == _rows(at_once, at_once.columns)
    # One current version per listing, and versions are numbered 1..n without gaps.
    per = at_once.groupBy("listing_id").agg(F.count_if("is_current").alias("c"), F.max("version").alias("v"),
                                           F.count(F.lit(1)).alias("n"))
    assert per.where((F.col("c") != 1) | (F.col("v") != F.col("n"))).count() == 0


def test_a_small_batch_leaves_other_buckets_unwritten(spark, data_dir, tmp_path):
    runs, listings, _, late = _split_runs(spark, data_dir)
    source, one = str(tmp_path), late.where("listing_id is not null").limit(1)
    base = names.folder_of(spark, "tables", "latest_listings", source)
    for some in (listings, late.join(one.select("listing_id"), "listing_id", "left_semi")):
        stores.merge_runs_into_latest(some, runs, source)
    old, new = (json.load(open(f"{base}/versions/{n:012d}".removeprefix("file:")))["buckets"] for n in (1, 2))
    assert old.keys() == new.keys() and len(old) > 1 and sum(old[b] != new[b] for b in old) <= 1


def test_one_run_merged_in_parts_keeps_its_first_row(spark, data_dir, tmp_path):
    runs, listings, *_ = _split_runs(spark, data_dir)
    for part in (1, 0, 2):
        got = stores.merge_runs_into_latest(listings.where(F.col("pos") % 3 == part), runs, str(tmp_path))
    assert _rows(got, got.columns) == _rows(history.latest_listings(listings, runs), got.columns)


def test_lifetimes_law(spark, data_dir):
    life = history.listing_lifetimes(read_listing_rows(spark, data_dir), read_collect_runs(spark, data_dir))
    assert life.where(F.col("first_seen_at") > F.col("last_seen_at")).count() == 0


def test_new_listings_sum_to_distinct_ids(spark, data_dir):
    listings, runs = read_listing_rows(spark, data_dir), read_collect_runs(spark, data_dir)
    per_run = history.new_listings_per_run(listings, runs)
    total = per_run.agg(F.sum("n_new")).first()[0]
    distinct = (listings.join(runs, "run_id", "left_semi").where(F.col("listing_id").isNotNull())
                .select("listing_id").distinct().count())
    assert total == distinct


def test_stores_of_two_sources_stay_apart(spark, data_root):
    from resalelens.plans import queries
    folders = [f"{data_root}/{d}" for d in ("sf0.001", "sf0.01", "sf0.001")]
    first, _, again = [sorted(map(str, queries.merge_latest_listings(spark, d).collect())) for d in folders]
    assert first == again
