"""Named queries over a folder of landed tables.

Each function takes a session and the folder holding the landed Parquet tables
(listing_rows, search_pages, collect_runs, search_categories, export_lines) and returns
the query's DataFrame. Jobs that store results write under the shared work folder.
"""

from pyspark.sql import DataFrame, SparkSession

from resalelens.operators import (approx, clusters, collection, dashboard, discounts, dynamics, fair_price, history, market,
                                  offers, pages, quality, reports)
from resalelens.operators.dedup import dedup_listings
from resalelens.operators.flatten import build_listings, flatten_page_nodes
from resalelens.plans import jobs
from resalelens.sources import exports
from resalelens.sources.tables import (read_collect_runs, read_export_lines, read_listing_rows,
                                       read_search_categories, read_search_pages)


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_listing_rows(spark, data_dir)


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_search_pages(spark, data_dir)


# The seven reports and their short forms over the listing table.

def market_overview(spark, data_dir):
    return reports.market_overview(_listings(spark, data_dir))


def subcategory_performance(spark, data_dir):
    return reports.subcategory_performance(_listings(spark, data_dir))


def subcategory_prices(spark, data_dir):
    return reports.subcategory_prices(_listings(spark, data_dir))


def brand_discounts(spark, data_dir):
    return reports.brand_discounts(_listings(spark, data_dir))


def condition_comparison(spark, data_dir):
    return reports.condition_comparison(_listings(spark, data_dir))


def priciest_per_subcategory(spark, data_dir):
    return reports.priciest_per_subcategory(_listings(spark, data_dir))


def price_rank(spark, data_dir):
    return reports.price_rank(_listings(spark, data_dir))


def price_opportunities(spark, data_dir):
    return reports.price_opportunities(_listings(spark, data_dir))


def price_gaps(spark, data_dir):
    return reports.price_gaps(_listings(spark, data_dir))


def top_deals(spark, data_dir):
    return reports.top_deals(_listings(spark, data_dir))


def rank_deals(spark, data_dir):
    return reports.rank_deals(_listings(spark, data_dir))


# Market figures and per-group variants.

def category_price_index(spark, data_dir):
    return market.category_price_index(_listings(spark, data_dir))


def discount_share(spark, data_dir):
    return market.discount_share(_listings(spark, data_dir))


def discount_share_by_category(spark, data_dir):
    return market.discount_share_by_category(_listings(spark, data_dir))


def brands_above_market_discount(spark, data_dir):
    return market.brands_above_market_discount(_listings(spark, data_dir))


def condition_price_gap(spark, data_dir):
    return market.condition_price_gap(_listings(spark, data_dir))


def brand_condition_gap(spark, data_dir):
    return market.brand_condition_gap(_listings(spark, data_dir))


def price_tier_summary(spark, data_dir):
    return market.price_tier_summary(_listings(spark, data_dir))


def price_tier_by_category(spark, data_dir):
    return market.price_tier_by_category(_listings(spark, data_dir))


def market_overview_by_run(spark, data_dir):
    per_run = reports.market_overview_by(_listings(spark, data_dir), "run_id")
    runs = read_collect_runs(spark, data_dir).select("run_id", "started_at")
    return (per_run.join(runs, "run_id", "left")
            .select("run_id", "started_at", "n_listings", "avg_price", "min_price", "max_price", "n_discounted",
                    "avg_discount_pct", "n_used", "n_free_shipping")
            .orderBy("started_at", "run_id"))


def market_overview_by_category(spark, data_dir):
    return reports.market_overview_by(_listings(spark, data_dir), "category")


def brand_discounts_by_category(spark, data_dir):
    return reports.brand_discounts_by_category(_listings(spark, data_dir))


def top_deals_per_category(spark, data_dir):
    return reports.top_deals_per_category(_listings(spark, data_dir))


def price_opportunities_per_subcategory(spark, data_dir):
    return reports.price_opportunities_per_subcategory(_listings(spark, data_dir))


def market_overview_deduped(spark, data_dir):
    return reports.market_overview(dedup_listings(_listings(spark, data_dir)))


def subcategory_performance_deduped(spark, data_dir):
    return reports.subcategory_performance(dedup_listings(_listings(spark, data_dir)))


def dedup_listings_query(spark, data_dir):
    return dedup_listings(_listings(spark, data_dir))


def arrival_preview(spark, data_dir, n: int = 5):
    return (_listings(spark, data_dir).orderBy("run_id", "category_ord", "page", "pos").limit(n)
            .select("run_id", "category_ord", "page", "pos", "listing_id", "title", "brand", "price", "category"))


# Data quality and concentration.

def listing_quality_counts(spark, data_dir):
    return quality.listing_quality_counts(_listings(spark, data_dir))


def duplicate_listing_report(spark, data_dir):
    return quality.duplicate_listing_report(_listings(spark, data_dir))


def brand_name_variants(spark, data_dir):
    return quality.brand_name_variants(_listings(spark, data_dir))


def cross_category_listings(spark, data_dir):
    return quality.cross_category_listings(_listings(spark, data_dir))


def seller_summary(spark, data_dir):
    return quality.seller_summary(_listings(spark, data_dir))


def seller_concentration_by_category(spark, data_dir):
    return quality.seller_concentration_by_category(_listings(spark, data_dir))


def brand_share_by_subcategory(spark, data_dir):
    return quality.brand_share_by_subcategory(_listings(spark, data_dir))


def price_quantiles_by_subcategory(spark, data_dir):
    from resalelens.operators import quantiles
    return quantiles.exact_price_quantiles(_listings(spark, data_dir))


def subcategory_price_dispersion(spark, data_dir):
    from resalelens.operators import quantiles
    return quantiles.price_dispersion(_listings(spark, data_dir))


# Approximate figures.

def approx_distinct_listings_by_category(spark, data_dir):
    return approx.approx_distinct_listings_by_category(_listings(spark, data_dir))


def approx_price_quantiles_by_subcategory(spark, data_dir):
    return approx.approx_price_quantiles_by_subcategory(_listings(spark, data_dir))


def approx_top_stores(spark, data_dir):
    return approx.approx_top_stores(_listings(spark, data_dir))


def approx_median_discount_by_brand(spark, data_dir):
    return approx.approx_median_discount_by_brand(_listings(spark, data_dir))


# Landed pages and collection.

def accepted_search_pages(spark, data_dir):
    return pages.accepted_pages(_pages(spark, data_dir), pages.STRICT)


def accepted_search_pages_lenient(spark, data_dir):
    return pages.accepted_pages(_pages(spark, data_dir), pages.LENIENT)


def flatten_page_nodes_query(spark, data_dir):
    return flatten_page_nodes(_pages(spark, data_dir), pages.STRICT)


def build_listings_strict(spark, data_dir):
    return jobs.build_listings_strict_job(_pages(spark, data_dir), data_dir).listings


def build_listings_lenient(spark, data_dir):
    return jobs.build_listings_lenient_job(_pages(spark, data_dir), data_dir).listings


def quarantine_rejected_pages(spark, data_dir):
    from resalelens.sinks.tables import publish
    return publish(pages.quarantined_pages(_pages(spark, data_dir)), "quarantined_pages", source=data_dir)


def page_failure_rates(spark, data_dir):
    return pages.page_failure_rates(_pages(spark, data_dir))


def collection_run_summary(spark, data_dir):
    return collection.collection_run_summary(read_collect_runs(spark, data_dir), _pages(spark, data_dir))


def category_listing_counts(spark, data_dir):
    return collection.category_listing_counts(_pages(spark, data_dir))


def collection_totals(spark, data_dir):
    return collection.collection_totals(build_listings(_pages(spark, data_dir)))


def run_completeness(spark, data_dir):
    return collection.run_completeness(read_collect_runs(spark, data_dir), _pages(spark, data_dir),
                                       read_search_categories(spark, data_dir))


def daily_collection_volume(spark, data_dir):
    return collection.daily_collection_volume(read_collect_runs(spark, data_dir), _pages(spark, data_dir),
                                              _listings(spark, data_dir))


def late_landings(spark, data_dir):
    return collection.late_landings(_pages(spark, data_dir), read_collect_runs(spark, data_dir))


def collect_to_csv(spark, data_dir):
    return jobs.collect_to_csv_job(_pages(spark, data_dir), source=data_dir).lines


def browser_collect_to_csv(spark, data_dir):
    return jobs.build_listings_lenient_job(_pages(spark, data_dir), data_dir).lines


# Exports.

def write_script_csv(spark, data_dir):
    return jobs.export_listings_csv(_listings(spark, data_dir), "script", data_dir)[1]


def write_browser_csv(spark, data_dir):
    return jobs.export_listings_csv(_listings(spark, data_dir), "browser", data_dir)[1]


def load_listing_exports(spark, data_dir):
    return jobs.load_listing_exports_job(read_export_lines(spark, data_dir), data_dir)[0]


def import_listing_exports(spark, data_dir):
    return jobs.import_listing_exports_job(read_export_lines(spark, data_dir), data_dir)


def export_file_summary(spark, data_dir):
    return exports.export_file_summary(read_export_lines(spark, data_dir))


def publish_listing_table(spark, data_dir):
    return jobs.publish_listing_table(_listings(spark, data_dir), source=data_dir)


def report_suite(spark, data_dir):
    return jobs.report_suite_job(_listings(spark, data_dir), data_dir)


# Listings across runs.

def listing_lifetimes(spark, data_dir):
    return history.listing_lifetimes(_listings(spark, data_dir), read_collect_runs(spark, data_dir))


def listing_price_changes(spark, data_dir):
    return history.listing_price_changes(_listings(spark, data_dir), read_collect_runs(spark, data_dir))


def price_drop_alerts(spark, data_dir):
    return history.price_drops(_listings(spark, data_dir), read_collect_runs(spark, data_dir))


def store_activity_by_run(spark, data_dir):
    return history.store_activity_by_run(_listings(spark, data_dir), read_collect_runs(spark, data_dir))


def new_listings_per_run(spark, data_dir):
    return history.new_listings_per_run(_listings(spark, data_dir), read_collect_runs(spark, data_dir))


def listing_version_history(spark, data_dir):
    from resalelens.plans import stores
    return stores.merge_runs_into_history(_listings(spark, data_dir), read_collect_runs(spark, data_dir), data_dir)


def merge_latest_listings(spark, data_dir):
    from resalelens.plans import stores
    return stores.merge_runs_into_latest(_listings(spark, data_dir), read_collect_runs(spark, data_dir), data_dir)


def subcategory_price_trend_monthly(spark, data_dir):
    return history.subcategory_price_trend_monthly(_listings(spark, data_dir), read_collect_runs(spark, data_dir))


def time_on_market(spark, data_dir):
    return dynamics.time_on_market(_listings(spark, data_dir), read_collect_runs(spark, data_dir))


def same_listing_price_index(spark, data_dir):
    return dynamics.same_listing_price_index(_listings(spark, data_dir), read_collect_runs(spark, data_dir))


# Current offers compared, for sellers and buyers.

def _latest(spark, data_dir):
    return history.latest_listings(_listings(spark, data_dir), read_collect_runs(spark, data_dir))


def seller_pricing_advice(spark, data_dir):
    return offers.seller_pricing_advice(_latest(spark, data_dir))


def item_price_comparison(spark, data_dir):
    return offers.item_price_comparison(_latest(spark, data_dir))


# Discounts put to the test.

def verified_discounts(spark, data_dir):
    return discounts.verified_discounts(_listings(spark, data_dir), read_collect_runs(spark, data_dir))


def deal_score_backtest(spark, data_dir):
    return discounts.deal_score_backtest(_listings(spark, data_dir), read_collect_runs(spark, data_dir))


# Cleaned, shared and charted listings.

def clean_listing_table(spark, data_dir):
    return jobs.clean_listing_table_job(_listings(spark, data_dir), data_dir)


def publish_shareable_listings(spark, data_dir):
    return jobs.share_listings_job(_listings(spark, data_dir), source=data_dir)


def collect_to_dashboard(spark, data_dir):
    return jobs.collect_to_dashboard_job(_pages(spark, data_dir), data_dir)


def dashboard_filter_cube(spark, data_dir):
    from resalelens.sinks.tables import publish
    return publish(dashboard.filter_cube(dedup_listings(_listings(spark, data_dir))), "dashboard_filter_cube", source=data_dir)


# Graph and model.

def relisted_item_clusters(spark, data_dir):
    return clusters.relisted_item_clusters(_listings(spark, data_dir))


def fair_price_model(spark, data_dir):
    return fair_price.fair_price_flags(_listings(spark, data_dir))


# Streams over landed pages, run until the landed table is consumed.

def _stream_source(data_dir):
    from resalelens.sources.tables import table_path
    return table_path(data_dir, "search_pages")


def stream_page_counts_hourly(spark, data_dir):
    from resalelens.streaming import pages as S
    store, ckpt = S.fresh_stream_dirs(spark, "page_counts_hourly")
    return S.run_hourly_page_counts(spark, _stream_source(data_dir), store, ckpt)


def _ingest(spark, data_dir, name, outputs):
    from resalelens.streaming import pages as S
    root, ckpt = S.fresh_stream_dirs(spark, name)
    return S.run_page_ingest(spark, _stream_source(data_dir), root, ckpt, outputs)


def stream_ingest_pages(spark, data_dir):
    from resalelens.operators.flatten import BUILT_COLUMNS
    return _ingest(spark, data_dir, "ingest_pages", ("listings",)).table("listings").select(*BUILT_COLUMNS)


def stream_first_seen_listings(spark, data_dir):
    return _ingest(spark, data_dir, "first_seen", ("first_seen",)).table("first_seen")


def stream_market_overview(spark, data_dir):
    return _ingest(spark, data_dir, "market_overview", ("market_overview",)).table("market_overview")


def stream_deal_alerts(spark, data_dir):
    store = _ingest(spark, data_dir, "deal_alerts", ("deal_alerts",))
    return store.deal_alerts().drop("batch_id")
