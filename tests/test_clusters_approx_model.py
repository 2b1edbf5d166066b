"""Relisted-item clusters against union-find; sketches within their error bounds; the
fair-price model against a trivial baseline on held-out listings."""

import duckdb
import pytest
from pyspark.sql import functions as F

from resalelens.operators import approx, clusters, fair_price
from resalelens.operators.dedup import dedup_listings
from resalelens.schemas import LISTING_ROWS
from resalelens.sources.tables import read_listing_rows, table_path

from .fixtures import listing


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_clusters_match_union_find(spark, data_dir):
    con = duckdb.connect()
    rows = con.execute(f"""select listing_id, store_path, lower(trim(title, ' \t\n\r')) from
        '{table_path(data_dir, 'listing_rows')}' where listing_id is not null and store_path is not null""").fetchall()
    groups = {}
    for lid, store, title in rows:
        if title:
            groups.setdefault((store, title), set()).add(lid)
    pairs = []
    for ids in groups.values():
        ids = sorted(ids)
        pairs += [(ids[0], i) for i in ids[1:]] + [(ids[0], ids[0])]
    comp = _union_find(pairs)
    sizes = {}
    for x, root in comp.items():
        sizes[root] = sizes.get(root, 0) + 1
    want = sorted((x, root, sizes[root]) for x, root in comp.items() if sizes[root] >= 2)
    got = sorted(tuple(r) for r in clusters.relisted_item_clusters(read_listing_rows(spark, data_dir)).collect())
    assert got == want


def test_clusters_follow_links_transitively(spark):
    # Made-up listings: 1-2 share a title, 2-3 share another, 4 stands alone.
    rows = [listing("1", "a", "1", "1", "0", False, True, "s", title="Blue Dress", store_path="st"),
            listing("2", "a", "1", "1", "0", False, True, "s", title=" blue dress ", store_path="st", pos=1),
            listing("2", "a", "1", "1", "0", False, True, "s", title="red coat", store_path="st", pos=2),
            listing("3", "a", "1", "1", "0", False, True, "s", title="RED COAT", store_path="st", pos=3),
            listing("4", "a", "1", "1", "0", False, True, "s", title="red coat", store_path="other", pos=4),
            listing("5", "a", "1", "1", "0", False, True, "s", title="", store_path="st", pos=5),
            listing("6", "a", "1", "1", "0", False, True, "s", title="", store_path="st", pos=6)]
    got = sorted(tuple(r) for r in clusters.relisted_item_clusters(spark.createDataFrame(rows, LISTING_ROWS)).collect())
    assert got == [("1", "1", 3), ("2", "1", 3), ("3", "1", 3)]


def test_sketches_within_bounds(spark, data_dir):
    listings = read_listing_rows(spark, data_dir)
    exact = {r["category"]: r["n"] for r in listings.groupBy("category").agg(
        F.count_distinct("listing_id").alias("n")).collect()}
    for r in approx.approx_distinct_listings_by_category(listings).collect():
        assert abs(r["approx_distinct_listings"] - exact[r["category"]]) <= 0.05 * exact[r["category"]]
    n = listings.count()
    stores = {r["store_path"]: r["n"] for r in listings.groupBy("store_path").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r["store_path"]: r["approx_rows"] for r in approx.approx_top_stores(listings).collect()}
    assert {s for s, c in stores.items() if c >= 0.01 * n} <= set(got)
    assert all(stores[s] >= 0.005 * n and abs(v - stores[s]) <= 0.001 * n for s, v in got.items())
    prices = {}
    for r in listings.where(F.col("price").isNotNull()).select("subcategory", "price").collect():
        prices.setdefault(r["subcategory"], []).append(float(r["price"]))
    for r in approx.approx_price_quantiles_by_subcategory(listings).collect():
        vals = sorted(prices.get(r["subcategory"], []))
        assert r["n_priced"] == len(vals)
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            if not vals:
                assert v is None
                continue
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - q * len(vals)) for k in range(ranks[0] - 1, ranks[-1] + 1)) <= 0.01 * len(vals) + 1


def test_fair_price_beats_global_median_on_held_out_listings(spark, data_dir):
    listings = read_listing_rows(spark, data_dir)
    firsts = dedup_listings(listings).where(F.col("price") > 0)
    held = F.abs(F.xxhash64("listing_id")) % 5 == 0
    train, test = firsts.where(~held), firsts.where(held)
    model = fair_price.fit_fair_price(fair_price.training_rows(train))
    scored = fair_price.predict_fair_price(model, test)
    err = scored.select(F.abs(F.log("price") - F.log("fair_price")).alias("e")).agg(F.avg("e")).first()[0]
    median = train.agg(F.percentile_approx("price", 0.5)).first()[0]
    base = test.select(F.abs(F.log("price") - F.log(F.lit(float(median)))).alias("e")).agg(F.avg("e")).first()[0]
    assert err < base
    flags = fair_price.fair_price_flags(listings, model)
    assert flags.count() == dedup_listings(listings).count()
