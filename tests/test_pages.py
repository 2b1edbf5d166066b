import datetime as dt
import json

import duckdb
import pytest

from resalelens.operators import flatten as FL
from resalelens.operators import pages as P
from resalelens.schemas import SEARCH_PAGES
from resalelens.sources.tables import read_search_pages, table_path

from . import brute_pages as B


@pytest.fixture(scope="module")
def landed(data_dir):
    con = duckdb.connect()
    cur = con.execute(f"select * from '{table_path(data_dir, 'search_pages')}'")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("policy", ["strict", "lenient"])
def test_accepted_pages_match_brute_force(spark, data_dir, landed, policy):
    got = {(r["run_id"], r["category"], r["page"], r["fetch_id"], r["n_edges"])
           for r in _rows(P.accepted_pages(read_search_pages(spark, data_dir), policy))}
    want = {(r["run_id"], r["category"], r["page"], r["fetch_id"], len(e)) for r, e in B.accepted(landed, policy)}
    assert got == want


def _key(r):
    return tuple(sorted((k, str(v)) for k, v in r.items()))


@pytest.mark.parametrize("policy", ["strict", "lenient"])
def test_flatten_matches_brute_force(spark, data_dir, landed, policy):
    got = sorted(_key(r) for r in _rows(FL.flatten_page_nodes(read_search_pages(spark, data_dir), policy)))
    want = sorted(_key(r) for r in B.flatten(landed, policy))
    assert len(got) == len(want)
    assert got == want


def test_build_strict_matches_brute_force(spark, data_dir, landed):
    got = _rows(FL.build_listings(read_search_pages(spark, data_dir)))
    want = B.build(landed)
    assert len(got) == len({r["listing_id"] for r in got})
    cols = ["listing_id", "run_id", "category_ord", "page", "pos", "price", "discount_pct", "brand"]
    assert sorted(tuple(str(r[c]) for c in cols) for r in got) == sorted(tuple(str(r[c]) for c in cols) for r in want)


def test_quarantine_matches_brute_force_and_partitions_landings(spark, data_dir, landed):
    pages = read_search_pages(spark, data_dir)
    got = {r["fetch_id"]: r["reason"] for r in _rows(P.quarantined_pages(pages))}
    assert got == B.quarantine(landed)
    accepted = {r["fetch_id"] for r in _rows(P.accepted_pages(pages))}
    assert not accepted & set(got)
    assert accepted | set(got) == {r["fetch_id"] for r in landed}


def test_text_behind_the_object_is_malformed(spark):
    """Made-up bodies: a JSON object alone, and with something behind it."""
    good = '{"data":{"search":{"products":{"edges":[{"node":{"id":"1"}}]}}}}'
    bodies = [(good, P.OK), (good + " \n", P.OK), (good + "<html>", P.MALFORMED), (good + "]", P.MALFORMED), (good + "," + good, P.MALFORMED), ("[1]", P.MALFORMED)]
    pages = spark.createDataFrame([(k, 200, b, want) for k, (b, want) in enumerate(bodies)], "fetch_id int, status int, body string, want string")
    assert P.classify_landings(pages).where("outcome != want").collect() == []


def test_odd_elements_leave_the_rest_of_a_page(spark):
    """A made-up page: text, numbers and nulls among the edges, text as a node, mixed tags and prices in quotes."""
    node = {"id": 7, "price": {"original": "12.5", "current": 60.055}, "tags": [{"text": "new"}, "b", 3], "title": {"name": "t"}}
    edges = ["text", {"node": node}, None, 5, {"node": "{x}"}, {"node": {}}, {"node": {"tags": ["b", {"text": "late"}], "price": {"current": True}}}, {"node": [1]}]
    body = json.dumps({"data": {"search": {"products": {"edges": edges}}}})
    page = {"fetch_id": 1, "run_id": 1, "category": "c", "category_ord": 0, "page": 0, "status": 200, "body": body, "fetched_at": dt.datetime(2026, 1, 1)}
    pages = spark.createDataFrame([page, page], SEARCH_PAGES)
    assert [r["n_edges"] for r in P.accepted_pages(pages).collect()] == [8]
    got = _rows(FL.flatten_page_nodes(pages))
    assert sorted(map(_key, got)) == sorted(map(_key, B.flatten([page])))
    assert sorted((r["pos"], str(r["list_price"]), str(r["price"]), r["tag"]) for r in got) == [(1, "0.00", "60.06", "new"), (6, "0.00", "0.00", "")]
