"""Collection health figures against the plain-Python page rules."""

import duckdb
import pytest

from resalelens.operators import collection
from resalelens.operators import pages as P
from resalelens.operators.flatten import build_listings
from resalelens.sources.tables import read_collect_runs, read_search_categories, read_search_pages, table_path

from . import brute_pages as B


def _load(data_dir, name):
    cur = duckdb.connect().execute(f"select * from '{table_path(data_dir, name)}'")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


@pytest.fixture(scope="module")
def landed(data_dir):
    return _load(data_dir, "search_pages")


@pytest.fixture(scope="module")
def runs(data_dir):
    return _load(data_dir, "collect_runs")


def test_run_summary(spark, data_dir, landed, runs):
    got = {r["run_id"]: r.asDict() for r in collection.collection_run_summary(
        read_collect_runs(spark, data_dir), read_search_pages(spark, data_dir)).collect()}
    flat = B.flatten(landed)
    acc = B.accepted(landed)
    assert set(got) == {r["run_id"] for r in runs}
    for run in runs:
        rid = run["run_id"]
        mine = [f for f in flat if f["run_id"] == rid]
        want = (len({p["fetch_id"] for p in landed if p["run_id"] == rid}),
                sum(1 for r, _ in acc if r["run_id"] == rid), len(mine),
                len({f["listing_id"] for f in mine if f["listing_id"] is not None}),
                len({f["category"] for f in mine}))
        g = got[rid]
        assert (g["n_pages_landed"], g["n_pages_accepted"], g["n_listings"], g["n_unique_listings"],
                g["n_categories"]) == want


def test_category_counts_and_totals(spark, data_dir, landed):
    pages = read_search_pages(spark, data_dir)
    counts = {r["category"]: r["n_listings"] for r in collection.category_listing_counts(pages).collect()}
    flat = B.flatten(landed)
    want = {}
    for f in flat:
        want[f["category"]] = want.get(f["category"], 0) + 1
    assert counts == want
    assert sum(counts.values()) == len(flat)
    built = B.build(landed)
    totals = collection.collection_totals(build_listings(pages)).first()
    assert tuple(totals) == (len(built), len({b["category"] for b in built}))


def test_page_failure_rates(spark, data_dir, landed):
    got = {r["category"]: r.asDict() for r in P.page_failure_rates(read_search_pages(spark, data_dir)).collect()}
    for cat, g in got.items():
        outcomes = [B.classify(r)[2] for r in B.distinct_landings(landed) if r["category"] == cat]
        assert g["n_landings"] == len(outcomes)
        for o in P.OUTCOMES:
            assert g[f"n_{o}"] == outcomes.count(o)


def test_run_completeness(spark, data_dir, landed, runs):
    cats = [r["category"] for r in _load(data_dir, "search_categories")]
    got = {r["run_id"]: r.asDict() for r in collection.run_completeness(
        read_collect_runs(spark, data_dir), read_search_pages(spark, data_dir),
        read_search_categories(spark, data_dir)).collect()}
    for run in runs:
        rid, ppc = run["run_id"], run["pages_per_category"]
        mine = B.distinct_landings([p for p in landed if p["run_id"] == rid])
        slots = {(p["category"], p["page"]) for p in mine if p["category"] in cats and 0 <= p["page"] < ppc}
        good = {(p["category"], p["page"]) for p in mine if (p["category"], p["page"]) in slots
                and p["status"] == 200 and B.classify(p)[0]}
        g = got[rid]
        assert g["pages_expected"] == len(cats) * ppc
        assert (g["pages_landed"], g["pages_good"], g["n_extra_landings"]) == (len(slots), len(good), len(mine) - len(slots))
        assert g["is_complete"] == (run["finished_at"] is not None and len(slots) == len(cats) * ppc)
