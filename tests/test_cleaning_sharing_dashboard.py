"""Repaired, shared and charted listings, on small made-up rows and on the landed tables."""

import glob
from collections import defaultdict
from decimal import Decimal

from resalelens.operators import cleaning, dashboard
from resalelens.plans import jobs
from resalelens.schemas import LISTING_ROWS
from resalelens.sinks.csv_export import current_export
from resalelens.sinks.tables import open_tables, stored_table
from resalelens.sources.tables import read_listing_rows, read_search_pages


def listing(listing_id, **given):
    """A made-up listing row with the given columns."""
    usual = dict(list_price=Decimal(2), price=Decimal(1), free_shipping=False, category="c", tag="", run_id=1, category_ord=0, page=0)
    return tuple((usual | given | {"listing_id": listing_id}).get(c) for c in LISTING_ROWS.fieldNames())


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_cleaning_again_changes_nothing(spark, data_dir):
    once = jobs.clean_listing_table_job(read_listing_rows(spark, data_dir), data_dir)
    assert rows_of(cleaning.clean_listings(once)) == rows_of(once)
    assert stored_table(spark, "unpriced_listings", data_dir).where("price > 0").count() == 0


def test_the_commonest_spelling_wins(spark):
    brands = ["ZARA", " Zara", "Zara ", "zara", "Ély", "ély", None, " ", "SEM MARCA"]
    df = spark.createDataFrame([listing(str(k), brand=b, pos=k, title=None) for k, b in enumerate(brands)], LISTING_ROWS)
    got = {int(r["listing_id"]): (r["brand"], r["title"]) for r in cleaning.clean_listings(df.unionByName(df)).collect()}
    assert [got[k] for k in range(9)] == [(b, "") for b in ["Zara"] * 4 + ["Ély"] * 2 + ["sem marca"] * 3]


def test_shared_listings_name_no_seller_and_survive_as_csv(spark):
    """Sellers here are made up."""
    rows = [listing("1", title='Vestido da LOJA da Ana; "novo"', brand="x", seller=" loja da ana ", store_path="ana", pos=1),
            listing("2", title='a;"b"\n c ', brand="Bia Brand", seller="Bia", store_path="b2", pos=2),
            listing(None, title="", brand=None, seller="", store_path="ana", pos=3), listing("", title=None, brand="y", seller=" ", store_path="", pos=4)]
    df = spark.createDataFrame(rows, LISTING_ROWS)
    got = jobs.share_listings_job(df, "made-up secret", "sharing").collect()
    assert {(r["title"], r["brand"]) for r in got} == {("", "x"), ('a;"b"\n c ', "sem marca"), ("", None), (None, "y")}
    assert len({r["listing_key"] for r in got}) == 4 and len({r["seller_key"] for r in got}) == 3
    assert rows_of(jobs.share_listings_job(df, "made-up secret", "sharing")) == sorted(map(str, got))
    assert not {r["listing_key"] for r in jobs.share_listings_job(df, source="sharing").collect()} & {r["listing_key"] for r in got}
    files = glob.glob(current_export(spark, "shareable_listings", "sharing").removeprefix("file:") + "/part-*")
    assert files and all(open(f, encoding="utf-8").readline().startswith("listing_key;title;brand;") for f in files)


def test_charts_describe_the_stored_listings(spark, data_dir):
    charts = jobs.collect_to_dashboard_job(read_search_pages(spark, data_dir), data_dir)
    later = spark.newSession()
    assert {"collected_listings", "dashboard_charts", "dashboard_top_deals", "collection_totals"} <= set(open_tables(later, data_dir))
    listings = later.table("collected_listings").collect()
    prices, halves = defaultdict(list), {"discounted": 0, "full_price": 0}
    for r in listings:
        prices["category_price", r["category"]].append(r["price"])
        prices["condition_price", "used" if r["is_used"] else "new"].append(r["price"])
        halves["discounted" if r["has_discount"] else "full_price"] += 1
    want = {k: (len(v), sum(v) / len(v)) for k, v in prices.items()} | {("discount_split", k): (n, Decimal(100 * n) / len(listings)) for k, n in halves.items() if n}
    got = {(r["chart"], r["label"]): r for r in charts.collect()}
    assert {k for k in got if k[0] != "brand_discount"} == set(want)
    for k, (n, value) in want.items():
        assert got[k]["n_listings"] == n and abs(got[k]["value"] - value) <= Decimal("0.005")
    brands = {r["brand"]: r["avg_discount_pct"] for r in later.table("dashboard_brand_discounts").collect()}
    assert {k[1]: r["value"] for k, r in got.items() if k[0] == "brand_discount"} == brands
    assert dashboard.chart_data(stored_table(spark, "collected_listings", data_dir).limit(0)).count() == 0


def test_every_set_of_filters_covers_all_listings(spark, data_dir):
    listings = read_listing_rows(spark, data_dir)
    per_set = dashboard.filter_cube(listings).groupBy("filters").sum("n_listings").collect()
    assert len(per_set) == 16 and {r[1] for r in per_set} == {listings.count()}
