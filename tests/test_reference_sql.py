"""Every query that has reference SQL matches it on a regular and an irregular table set."""

import pytest

from resalelens.plans import queries as q
from resalelens.plans import reference_sql as R

from .compare import assert_same, duck

CASES = [
    (q.market_overview, R.MARKET_OVERVIEW_SQL),
    (q.market_overview_deduped, R.MARKET_OVERVIEW_DEDUPED_SQL),
    (q.market_overview_by_category, R.MARKET_OVERVIEW_BY_CATEGORY_SQL),
    (q.market_overview_by_run, R.MARKET_OVERVIEW_BY_RUN_SQL),
    (q.subcategory_performance, R.SUBCATEGORY_PERFORMANCE_SQL),
    (q.subcategory_performance_deduped, R.SUBCATEGORY_PERFORMANCE_DEDUPED_SQL),
    (q.subcategory_prices, R.SUBCATEGORY_PRICES_SQL),
    (q.brand_discounts, R.BRAND_DISCOUNTS_SQL),
    (q.brand_discounts_by_category, R.BRAND_DISCOUNTS_BY_CATEGORY_SQL),
    (q.condition_comparison, R.CONDITION_COMPARISON_SQL),
    (q.priciest_per_subcategory, R.PRICIEST_PER_SUBCATEGORY_SQL),
    (q.price_rank, R.PRICE_RANK_SQL),
    (q.price_opportunities, R.PRICE_OPPORTUNITIES_SQL),
    (q.price_opportunities_per_subcategory, R.PRICE_OPPORTUNITIES_PER_SUBCATEGORY_SQL),
    (q.price_gaps, R.PRICE_GAPS_SQL),
    (q.top_deals, R.TOP_DEALS_SQL),
    (q.top_deals_per_category, R.TOP_DEALS_PER_CATEGORY_SQL),
    (q.rank_deals, R.RANK_DEALS_SQL),
    (q.category_price_index, R.CATEGORY_PRICE_INDEX_SQL),
    (q.discount_share, R.DISCOUNT_SHARE_SQL),
    (q.discount_share_by_category, R.DISCOUNT_SHARE_BY_CATEGORY_SQL),
    (q.brands_above_market_discount, R.BRANDS_ABOVE_MARKET_DISCOUNT_SQL),
    (q.condition_price_gap, R.CONDITION_PRICE_GAP_SQL),
    (q.brand_condition_gap, R.BRAND_CONDITION_GAP_SQL),
    (q.price_tier_summary, R.PRICE_TIER_SUMMARY_SQL),
    (q.price_tier_by_category, R.PRICE_TIER_BY_CATEGORY_SQL),
    (q.dedup_listings_query, R.DEDUP_LISTINGS_SQL),
    (q.arrival_preview, R.ARRIVAL_PREVIEW_SQL),
    (q.listing_quality_counts, R.LISTING_QUALITY_COUNTS_SQL),
    (q.duplicate_listing_report, R.DUPLICATE_LISTING_REPORT_SQL),
    (q.brand_name_variants, R.BRAND_NAME_VARIANTS_SQL),
    (q.cross_category_listings, R.CROSS_CATEGORY_LISTINGS_SQL),
    (q.seller_summary, R.SELLER_SUMMARY_SQL),
    (q.seller_concentration_by_category, R.SELLER_CONCENTRATION_BY_CATEGORY_SQL),
    (q.brand_share_by_subcategory, R.BRAND_SHARE_BY_SUBCATEGORY_SQL),
    (q.price_quantiles_by_subcategory, R.PRICE_QUANTILES_BY_SUBCATEGORY_SQL),
    (q.subcategory_price_trend_monthly, R.SUBCATEGORY_PRICE_TREND_MONTHLY_SQL),
    (q.listing_lifetimes, R.LISTING_LIFETIMES_SQL),
    (q.listing_price_changes, R.LISTING_PRICE_CHANGES_SQL),
    (q.new_listings_per_run, R.NEW_LISTINGS_PER_RUN_SQL),
    (q.price_drop_alerts, R.PRICE_DROP_ALERTS_SQL),
    (q.store_activity_by_run, R.STORE_ACTIVITY_BY_RUN_SQL),
    (q.subcategory_price_dispersion, R.SUBCATEGORY_PRICE_DISPERSION_SQL),
    (q.daily_collection_volume, R.DAILY_COLLECTION_VOLUME_SQL),
    (q.late_landings, R.LATE_LANDINGS_SQL),
    (q.seller_pricing_advice, R.SELLER_PRICING_ADVICE_SQL),
    (q.item_price_comparison, R.ITEM_PRICE_COMPARISON_SQL),
    (q.time_on_market, R.TIME_ON_MARKET_SQL),
    (q.verified_discounts, R.VERIFIED_DISCOUNTS_SQL),
    (q.deal_score_backtest, R.DEAL_SCORE_BACKTEST_SQL),
    (q.dashboard_filter_cube, R.DASHBOARD_FILTER_CUBE_SQL),
    (q.clean_listing_table, R.CLEAN_LISTING_TABLE_SQL),
]


@pytest.fixture(scope="module")
def con(data_dir):
    return duck(data_dir)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, data_dir, con, query, sql):
    assert_same(query(spark, data_dir), con, sql)
