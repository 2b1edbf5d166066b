"""Offers compared across stores, time on the market and the price index, on small made-up listings."""

import datetime as dt
import math
import random
import statistics
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from resalelens.operators import dynamics, history, offers
from resalelens.sources.tables import read_collect_runs, read_listing_rows

LATEST = "listing_id string, store_path string, price decimal(18,2), subcategory string, brand string, is_used boolean, title string"
START = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def half_up(x, digits):
    return None if x is None else x.quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP)


def latest(spark, rows):
    return spark.createDataFrame([(i, s, None if p is None else Decimal(p), *rest) for i, s, p, *rest in rows], LATEST)


@pytest.mark.parametrize("seed", range(3))
def test_advice_equals_a_median_over_the_other_stores(spark, seed):
    rng = random.Random(seed)
    rows = [(str(k), rng.choice("aaaabcdef") if seed else "abc"[k % 3], rng.choice([None, "0", "1.01", "1.02", "5", "7.5", str(rng.randint(1, 40))]),
             rng.choice(["x", None]), rng.choice(["b", None]), rng.choice([True, None]), "t") for k in range(150)]
    rows.append(("alone", "a", "3", "y", "b", True, "t"))
    got = {r["listing_id"]: tuple(r)[3:] for r in offers.seller_pricing_advice(latest(spark, rows)).collect()}
    assert len(got) == sum(r[2] is not None for r in rows)
    for i, store, price, *item, _ in rows:
        if price is None:
            continue
        others = [Decimal(r[2]) for r in rows if r[2] is not None and r[3:6] == tuple(item) and r[1] != store]
        m = statistics.median(others) if others else None
        gap = (Decimal(price) - m) / m * 100 if m else None
        assert got[i] == (len(others), sum(p < Decimal(price) for p in others), half_up(m, 2), half_up(gap, 1)), i


def test_items_match_whatever_the_order_of_words(spark):
    rows = [("1", "a", "50", "s", "Zara ", True, "Vestido AZUL, longo"), ("2", "b", "40", "s", "zara", True, "longo azul... vestido vestido"),
            ("3", "b", "30", "s", "ZARA", True, "azul longo vestido"), ("0", "c", "40", "s", "zara", True, "Azul-longo-vestido"),
            ("4", "c", "10", "s", "zara", False, "azul longo vestido"), ("5", "c", "0", "s", "zara", True, "azul longo vestido"),
            ("6", "a", "9", "s", "Sem Marca", True, "x"), ("7", "b", "9", "s", "sem marca", True, "x"), ("8", "a", "9", "s", "q", True, "!"), ("9", "b", "9", "s", "q", True, None)]
    got = [tuple(r) for r in offers.item_price_comparison(latest(spark, rows)).collect()]
    assert got == [("zara", ["azul", "longo", "vestido"], True, 4, 3, "3", "b", Decimal(30), Decimal(40))]


def collected(spark, sightings, runs):
    """Listing rows from (listing, run, price, category, flag), and runs that start on the given days."""
    rows = [(i, "t", "b", None, None if p is None else Decimal(str(p)), None, flag, "", False, True, "", "s", "x", c, "", r, 0, 0, k)
            for k, (i, r, p, c, flag) in enumerate(sightings)]
    from resalelens.schemas import COLLECT_RUNS, LISTING_ROWS
    days = [(k, "script", START + dt.timedelta(days=d), None, 3) for k, d in enumerate(runs)]
    return spark.createDataFrame(rows, LISTING_ROWS), spark.createDataFrame(days, COLLECT_RUNS)


def test_survival_counts_listings_still_on_sale(spark):
    seen = [("a", 0, 1, "c", None), ("b", 0, 1, "c", None), ("b", 1, 1, "c", True), ("d", 0, 1, "c", None), ("d", 3, 1, "c", None),
            ("e", 0, 1, "c", None), ("e", 1, 1, "z", None), ("f", 3, 1, "c", True), (None, 0, 1, "c", None), ("g", 9, 1, "c", None)]
    got = dynamics.time_on_market(*collected(spark, seen, [0, 1.5, 2, 3])).orderBy("day").collect()
    assert [tuple(r) for r in got] == [("c", None, 0, 4, 1, 0.75), ("c", None, 1, 3, 2, pytest.approx(0.25))]


def test_index_solves_all_pairs_and_leaves_unlinked_months_open(spark):
    seen = [("a", 0, 10, "c", None), ("a", 1, 12, "c", None), ("a", 2, 9, "c", None), ("b", 0, 5, "c", None), ("b", 2, 5, "c", None),
            ("x", 3, 10, "c", None), ("x", 4, 20, "c", None), ("y", 0, 0, "c", None), ("y", 1, 3, "z", None), ("y", 2, 3, "c", None), ("w", 0, None, "c", None)]
    got = {r["month"].month: (r["n_pairs"], r["price_index"]) for r in dynamics.same_listing_price_index(*collected(spark, seen, [0, 31, 62, 93, 124])).collect()}
    # month 2 minus 1: ln 1.2; 3 minus 2: ln 0.75; 3 minus 1: 0
    fit, *_ = np.linalg.lstsq(np.array([[1, 0], [-1, 1], [0, 1]]), np.log([1.2, 0.75, 1.0]), rcond=None)
    assert got == {1: (2, 100.0), 2: (2, pytest.approx(100 * math.exp(fit[0]))), 3: (2, pytest.approx(100 * math.exp(fit[1]))), 4: (1, None), 5: (1, None)}


def test_index_equals_a_direct_fit_of_every_pair(spark, data_dir):
    listings, runs = read_listing_rows(spark, data_dir), read_collect_runs(spark, data_dir)
    seen = history.sightings(listings, runs).where("price > 0").select("listing_id", "category", "price", "started_at", "run_id").collect()
    by_id, pairs = {}, {}
    for r in sorted(seen, key=lambda r: (r["started_at"], r["run_id"])):
        month = r["started_at"].astimezone(dt.timezone.utc).strftime("%Y-%m")
        before = by_id.get(r["listing_id"])
        if before and before[1] != month and before[0] == r["category"]:
            pairs.setdefault(r["category"], []).append((before[1], month, math.log(r["price"] / before[2])))
        by_id[r["listing_id"]] = r["category"], month, r["price"]
    got = {(r["category"], r["month"].strftime("%Y-%m")): r["price_index"] for r in dynamics.same_listing_price_index(listings, runs).collect()}
    assert len(got) == sum(len({m for p in some for m in p[:2]}) for some in pairs.values())
    for category, some in pairs.items():
        months = sorted({m for p in some for m in p[:2]})
        x = np.zeros((len(some), len(months)))
        for k, (a, b, _) in enumerate(some):
            x[k, months.index(a)], x[k, months.index(b)] = -1, 1
        level, *_ = np.linalg.lstsq(x[:, 1:], np.array([p[2] for p in some]), rcond=None)
        for month, b in zip(months, [0, *level]):
            if got[category, month] is not None:
                assert got[category, month] == pytest.approx(100 * math.exp(b))
