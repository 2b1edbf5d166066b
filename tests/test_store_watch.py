"""Price-drop alerts, store activity and price dispersion on small hand-worked tables.

All rows are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from resalelens.operators import history, quantiles
from resalelens.schemas import COLLECT_RUNS, LISTING_ROWS
from resalelens.sources.tables import read_collect_runs, read_listing_rows

from .fixtures import listing


def _runs(spark, n):
    start = dt.datetime(2026, 1, 1)
    rows = [(run_id, "script", start + dt.timedelta(days=run_id), None, 3) for run_id in range(1, n + 1)]
    return spark.createDataFrame(rows, COLLECT_RUNS)


def _row(listing_id, run_id, store, price, pos=0):
    return listing(listing_id, "alfa", "100", price, "0.0", False, True, "vestidos", pos=pos, run_id=run_id,
                   store_path=store)


def test_price_drops_threshold_is_inclusive(spark):
    rows = [
        _row("a", 1, "s", "100"), _row("a", 2, "s", "80"),     # exactly 20 percent: alert
        _row("b", 1, "s", "100"), _row("b", 2, "s", "80.01"),  # just under: none
        _row("c", 1, "s", "0"), _row("c", 2, "s", "0"),        # no price to fall from
        _row("d", 1, "s", None), _row("d", 3, "s", "10"),      # previous price unknown
        _row("e", 2, "s", "50"), _row("e", 3, "s", "10"),      # 80 percent, across a gap of runs
        _row("e", 3, "s", "50", pos=1),                        # a later row in the same run is ignored
    ]
    got = history.price_drops(spark.createDataFrame(rows, LISTING_ROWS), _runs(spark, 3))
    out = sorted((r["listing_id"], r["run_id"], r["prev_run_id"], r["drop_pct"]) for r in got.collect())
    assert out == [("a", 2, 1, Decimal("20.0")), ("e", 3, 2, Decimal("80.0"))]


def test_store_activity_by_run(spark):
    rows = [
        # run 1: store s shows x, y, z; store t shows w
        _row("x", 1, "s", "10"), _row("y", 1, "s", "20"), _row("z", 1, "s", "30"), _row("w", 1, "t", "5"),
        _row("x", 1, "s", "99", pos=1),  # repeated in the run: the first row counts
        # run 2: x kept, y repriced, z gone, w moved from t to s, v new with no store name
        _row("x", 2, "s", "10"), _row("y", 2, "s", "25"), _row("w", 2, "s", "5"), _row("v", 2, None, None),
        # run 3: nothing of s; v kept at an unknown price
        _row("v", 3, None, None),
    ]
    got = history.store_activity_by_run(spark.createDataFrame(rows, LISTING_ROWS), _runs(spark, 4))
    out = sorted(((r["store_path"] or ""), r["run_id"], r["n_listings"], r["n_added"], r["n_removed"],
                  r["n_repriced"]) for r in got.collect())
    assert out == [
        ("", 2, 1, 1, 0, 0),
        ("", 3, 1, 0, 0, 0),
        ("s", 1, 3, 3, 0, 0),
        ("s", 2, 3, 1, 1, 1),
        ("s", 3, 0, 0, 3, 0),
        ("t", 1, 1, 1, 0, 0),
        ("t", 2, 0, 0, 1, 0),
    ]


def test_store_activity_balances(spark, data_dir):
    act = history.store_activity_by_run(read_listing_rows(spark, data_dir), read_collect_runs(spark, data_dir))
    # Run by run, a store shows what it added minus what it lost, summed so far.
    w = (Window.partitionBy("store_path").orderBy("started_at", "run_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    checked = act.withColumn("_net", F.sum(F.col("n_added") - F.col("n_removed")).over(w))
    assert act.count() > 0
    assert checked.where(F.col("_net") != F.col("n_listings")).count() == 0
    assert act.where((F.col("n_added") + F.col("n_repriced")) > F.col("n_listings")).count() == 0


def test_price_dispersion(spark):
    prices = ["10", "20", "30", "40", None]
    rows = [listing(str(i), "alfa", "100", p, "0.0", False, True, "saias", pos=i) for i, p in enumerate(prices)]
    rows.append(listing("9", "alfa", "0", "0", "0.0", False, True, "brindes", pos=9))
    got = {r["subcategory"]: r for r in quantiles.price_dispersion(spark.createDataFrame(rows, LISTING_ROWS)).collect()}
    s = got["saias"]
    assert (s["n_priced"], s["avg_price"], s["p25"], s["p50"], s["p75"], s["iqr"]) == (
        4, Decimal("25.00"), Decimal("10.00"), Decimal("20.00"), Decimal("30.00"), Decimal("20.00"))
    assert s["iqr_pct"] == Decimal("100.0")
    assert s["stddev_price"] == 12.91 and s["cv_pct"] == 51.6
    b = got["brindes"]
    assert b["n_priced"] == 1 and b["stddev_price"] is None and b["cv_pct"] is None and b["iqr_pct"] is None
