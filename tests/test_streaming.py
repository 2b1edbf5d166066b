"""Streaming jobs end where the batch jobs over the whole table end, however the pages
are split into micro-batches, and a restart resumes without loss or double counting."""

import pytest
from pyspark.sql import functions as F

from resalelens.functions.timeparts import utc_hour
from resalelens.operators import reports
from resalelens.operators.flatten import BUILT_COLUMNS, build_listings, flatten_page_nodes
from resalelens.operators.pages import OK, classify_landings
from resalelens.sources.tables import read_search_pages
from resalelens.streaming import pages as S


def _rows(df, cols=None):
    df = df.select(*(cols or df.columns))
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def landing_dir(spark, data_dir, tmp_path_factory):
    """The landed pages as several files, copies and late landings spread among them."""
    path = str(tmp_path_factory.mktemp("landing") / "pages")
    read_search_pages(spark, data_dir).repartition(5, "fetch_id").write.parquet(path)
    return path


@pytest.fixture(scope="module")
def ingest(spark, landing_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("ingest")
    return S.run_page_ingest(spark, landing_dir, str(root / "store"), str(root / "ckpt"),
                             outputs=("listings", "first_seen", "market_overview", "deal_alerts"),
                             max_files_per_trigger=1)


def test_maintained_listing_table_equals_batch_build(spark, data_dir, ingest):
    batch = build_listings(read_search_pages(spark, data_dir)).select(*BUILT_COLUMNS)
    assert _rows(ingest.table("listings"), BUILT_COLUMNS) == _rows(batch)


def test_market_overview_and_first_seen(spark, data_dir, ingest):
    pages = read_search_pages(spark, data_dir)
    assert _rows(ingest.table("market_overview")) == _rows(reports.market_overview(build_listings(pages)))
    want = S.first_seen(flatten_page_nodes(pages, with_fetched_at=True))
    assert _rows(ingest.table("first_seen"), want.columns) == _rows(want)


def test_alerts_are_unique_and_cover_the_batch_result(spark, data_dir, ingest):
    alerts = ingest.deal_alerts()
    ids = [r["listing_id"] for r in alerts.collect()]
    assert len(ids) == len(set(ids))
    batch = S.deal_alert_rows(build_listings(read_search_pages(spark, data_dir)))
    assert {r["listing_id"] for r in batch.collect()} <= set(ids)


def test_hourly_counts_equal_batch_counts(spark, data_dir, landing_dir, tmp_path):
    got = S.run_hourly_page_counts(spark, landing_dir, str(tmp_path / "store"), str(tmp_path / "ckpt"),
                                   max_files_per_trigger=1)
    lands = classify_landings(read_search_pages(spark, data_dir).dropDuplicates(["fetch_id"]))
    ok = F.col("outcome") == OK
    want = lands.groupBy("category", utc_hour("fetched_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_landings"), F.count_if(ok).alias("n_ok"),
        F.coalesce(F.sum(F.when(ok, F.col("n_edges"))), F.lit(0)).cast("bigint").alias("n_edges"))
    assert _rows(got, want.columns) == _rows(want)


def test_restart_resumes_without_loss_or_double_counting(spark, data_dir, tmp_path):
    pages = read_search_pages(spark, data_dir)
    landing = str(tmp_path / "landing")
    first, second = pages.where(F.col("fetch_id") % 2 == 0), pages.where(F.col("fetch_id") % 2 == 1)
    first.repartition(2).write.parquet(landing)
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    S.run_page_ingest(spark, landing, store, ckpt)
    second.repartition(2).write.mode("append").parquet(landing)
    # Landing the same files' rows again as new files must not change anything either.
    first.limit(20).write.mode("append").parquet(landing)
    resumed = S.run_page_ingest(spark, landing, store, ckpt)
    assert _rows(resumed.table("listings"), BUILT_COLUMNS) == _rows(build_listings(pages).select(*BUILT_COLUMNS))


def test_batches_without_good_pages_give_empty_tables(spark, data_dir, tmp_path):
    landing = str(tmp_path / "landing")
    read_search_pages(spark, data_dir).where("status != 200").limit(5).coalesce(1).write.parquet(landing)
    store = S.run_page_ingest(spark, landing, str(tmp_path / "store"), str(tmp_path / "ckpt"),
                              outputs=("listings", "first_seen", "deal_alerts"))
    assert store.table("listings").count() == store.table("first_seen").count() == 0
    assert store.deal_alerts().count() == 0
