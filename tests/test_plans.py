"""Physical plans: no Python evaluation, filters and column pruning reach the scan, and
per-group limits run before the shuffle."""

import pytest

from resalelens.plans import queries as q

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

LISTING_QUERIES = [q.market_overview, q.subcategory_performance, q.brand_discounts, q.condition_comparison,
                   q.priciest_per_subcategory, q.price_opportunities, q.top_deals, q.price_gaps, q.rank_deals,
                   q.top_deals_per_category, q.brand_share_by_subcategory, q.seller_concentration_by_category,
                   q.dedup_listings_query, q.duplicate_listing_report, q.listing_lifetimes,
                   q.accepted_search_pages, q.flatten_page_nodes_query, q.export_file_summary]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", LISTING_QUERIES, ids=lambda f: f.__name__)
def test_no_python_in_plan(spark, data_root, query):
    plan = _plan(query(spark, f"{data_root}/sf0.01"))
    assert not any(node in plan for node in PYTHON_NODES)


def test_page_limit_and_columns_reach_the_scan(spark, data_root):
    plan = _plan(q.accepted_search_pages(spark, f"{data_root}/sf0.01"))
    assert "LessThan(page,3)" in plan


def _scanned_columns(df):
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    out = set()
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.nodeName().startswith("Scan"):
            out |= set(leaf.requiredSchema().fieldNames())
    return out


def test_overview_reads_only_its_columns(spark, data_root):
    df = q.market_overview(spark, f"{data_root}/sf0.01")
    assert _scanned_columns(df) == {"price", "discount_pct", "has_discount", "free_shipping", "is_used"}


def test_published_table_prunes_categories(spark, data_root):
    from pyspark.sql import functions as F
    table = q.publish_listing_table(spark, f"{data_root}/sf0.01")
    plan = _plan(table.where(F.col("category") == "feminino-roupas"))
    assert "PartitionFilters: [isnotnull(category" in plan and "feminino-roupas" in plan


def test_top_k_per_group_is_limited_before_the_shuffle(spark, data_root):
    df = q.top_deals_per_category(spark, f"{data_root}/sf0.01")
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_top_k_uses_a_bounded_sort(spark, data_root):
    plan = _plan(q.top_deals(spark, f"{data_root}/sf0.01"))
    assert "TakeOrderedAndProject" in plan


PAIRING_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

GLOBAL_FIGURE_QUERIES = [q.category_price_index, q.brands_above_market_discount, q.listing_lifetimes,
                         q.listing_quality_counts, q.approx_top_stores, q.run_completeness,
                         q.store_activity_by_run, q.price_drop_alerts, q.subcategory_price_dispersion]


@pytest.mark.parametrize("query", LISTING_QUERIES + GLOBAL_FIGURE_QUERIES, ids=lambda f: f.__name__)
def test_no_row_pairing_joins(spark, data_root, query):
    """Market-wide figures arrive as scalar subqueries; no join pairs rows without a key."""
    plan = _plan(query(spark, f"{data_root}/sf0.01"))
    assert not any(node in plan for node in PAIRING_NODES)


@pytest.mark.parametrize("query", [q.price_gaps, q.price_opportunities, q.price_opportunities_per_subcategory])
def test_group_means_do_not_shuffle_listings(spark, data_root, query):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(query(spark, f"{data_root}/sf0.01"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_page_bodies_are_not_shuffled(spark, data_root):
    plan = _plan(q.flatten_page_nodes_query(spark, f"{data_root}/sf0.01"))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
