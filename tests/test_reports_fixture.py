"""The reports on nine hand-worked listings."""

from decimal import Decimal

from resalelens.operators import market, reports

from .fixtures import nine_listings


def D(x):
    return None if x is None else Decimal(str(x))


def test_market_overview(spark):
    r = reports.market_overview(nine_listings(spark)).first()
    assert tuple(r) == (9, D("171.11"), D("0.00"), D("500.00"), 5, D("19.02"), 6, None)


def test_market_overview_of_nothing(spark):
    r = reports.market_overview(nine_listings(spark).limit(0)).first()
    assert tuple(r) == (0, None, None, None, None, None, None, None)


def test_subcategory_performance(spark):
    rows = [tuple(r)[1:] for r in reports.subcategory_performance(nine_listings(spark)).collect()]
    assert rows == [
        ("casacos longos", 3, D("400.00"), D("200.00"), D("500.00"), 2, D("20.00")),
        ("vestidos", 3, D("100.00"), D("70.00"), D("130.00"), 2, D("24.40")),
        ("camisetas", 2, D("20.00"), D("15.00"), D("25.00"), 1, D("6.30")),
        ("brindes", 1, D("0.00"), D("0.00"), D("0.00"), 0, None),
    ]


def test_brand_discounts(spark):
    rows = [tuple(r) for r in reports.brand_discounts(nine_listings(spark)).collect()]
    assert rows == [
        ("alfa", 2, 1, D("100.00"), D("85.00"), D("30.00"), D("15.00")),
        ("gama", 1, 1, D("625.00"), D("500.00"), D("20.00"), D("125.00")),
        ("beta", 2, 2, D("205.00"), D("165.00"), D("19.40"), D("40.00")),
        ("delta", 2, 0, D("10.00"), D("12.50"), None, D("-2.50")),
    ]


def test_condition_comparison(spark):
    rows = sorted(tuple(r)[1:] for r in reports.condition_comparison(nine_listings(spark)).collect())
    assert rows == [("new", 3, D("208.33"), D("-1.67"), 1), ("used", 6, D("152.50"), D("12.52"), 4)]


def test_priciest_per_subcategory(spark):
    assert [r["listing_id"] for r in reports.priciest_per_subcategory(nine_listings(spark)).collect()] == \
        ["4", "3", "9", "7"]


def test_price_opportunities(spark):
    rows = [(r["listing_id"], r["pct_vs_mean"], r["price_band"])
            for r in reports.price_opportunities(nine_listings(spark)).collect()]
    assert rows == [("7", None, "above"), ("6", D("-50.0"), "far_below"), ("1", D("-30.0"), "below"),
                    ("8", D("-25.0"), "below"), ("2", D("0.0"), "average"), ("4", D("25.0"), "average"),
                    ("5", D("25.0"), "average"), ("9", D("25.0"), "average"), ("3", D("30.0"), "above")]


def test_top_deals(spark):
    rows = [(r["listing_id"], r["deal_score"]) for r in reports.top_deals(nine_listings(spark)).collect()]
    assert rows == [("1", D("48.0")), ("8", D("33.8")), ("3", D("31.3")), ("4", D("22.0")), ("6", D("22.0"))]


def test_rank_deals_simple_score(spark):
    rows = [(r["listing_id"], r["deal_score"]) for r in reports.rank_deals(nine_listings(spark)).collect()]
    assert rows == [("1", D("48.0")), ("8", D("33.8")), ("4", D("32.0")), ("6", D("22.0")), ("3", D("21.3"))]


def test_price_gaps_sum_to_zero_per_subcategory(spark):
    from pyspark.sql import functions as F
    gaps = reports.with_subcategory_mean(nine_listings(spark))
    assert gaps.count() == 9
    # Rounded gaps of a subcategory whose mean is a whole number add up exactly.
    vest = gaps.where(F.col("subcategory") == "mocas-roupas-vestidos").agg(F.sum("price_gap")).first()[0]
    assert vest == 0


def test_condition_price_gap_and_tiers(spark):
    r = market.condition_price_gap(nine_listings(spark)).first()
    assert tuple(r) == (D("208.33"), D("152.50"), D("55.83"), D("36.6"))
    tiers = {r["tier"]: (r["n_listings"], r["avg_price"]) for r in market.price_tier_summary(nine_listings(spark)).collect()}
    assert tiers == {"popular": (6, D("56.67")), "mid": (1, D("200.00")), "premium": (2, D("500.00"))}


def test_two_slugs_with_one_label_stay_apart(spark):
    from resalelens.schemas import LISTING_ROWS
    from .fixtures import listing
    rows = [listing("1", "a", "10", "10", "0", False, True, "mocas-roupas-saias"),
            listing("2", "a", "20", "20", "0", False, True, "saias", pos=1)]
    out = reports.subcategory_performance(spark.createDataFrame(rows, LISTING_ROWS)).collect()
    assert sorted((r["subcategory"], r["subcategory_label"]) for r in out) == [
        ("mocas-roupas-saias", "saias"), ("saias", "saias")]
