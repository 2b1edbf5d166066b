"""Tables and exports under lasting names: replaced, merged, and found again by a later session."""

import glob

import pytest
from pyspark.sql import functions as F

from resalelens.layouts import HEADERS
from resalelens.plans import jobs
from resalelens.schemas import EXPORT_LINES
from resalelens.sinks import names, tables
from resalelens.sinks.csv_export import current_export, publish_export
from resalelens.sources import exports
from resalelens.sources.tables import read_export_lines, read_listing_rows, read_search_pages


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_a_later_session_reads_tables_by_name(spark, data_dir):
    listings = read_listing_rows(spark, data_dir)
    jobs.publish_listing_table(listings.limit(3), source=data_dir)
    jobs.publish_listing_table(listings, source=data_dir)
    later = spark.newSession()
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        later.sql("select * from listings")
    assert "listings" in tables.open_tables(later, data_dir)
    assert rows_of(later.sql("select * from listings")) == rows_of(listings)
    with pytest.raises(LookupError):
        tables.stored_table(later, "listings", "elsewhere")


def test_empty_and_null_partitions_differ(spark):
    df = spark.createDataFrame([("", 1), (None, 2), ("=a", 3), ("a/b", 4)], "category string, n int")
    stored = tables.publish(df, "few", ["category"], source="made up")
    assert rows_of(stored) == rows_of(df)
    assert [r["n"] for r in stored.where("category = ''").collect()] == [1]


def test_a_slower_writer_merges_again(spark):
    row = lambda n: spark.createDataFrame([(n,)], "n int")
    interrupted = []

    def fold(t):
        if not interrupted:
            interrupted.append(True)
            tables.merge(row(2), "numbers", lambda u: u.distinct(), "race")
        return t.distinct()

    assert rows_of(tables.merge(row(1), "numbers", fold, "race")) == ["Row(n=1)", "Row(n=2)"]
    base = names.folder_of(spark, "tables", "numbers", "race")
    with pytest.raises(names.Overtaken):
        names.switch(spark, base, {}, 0)


def test_exports_replace_each_other_and_keep_a_header(spark, data_dir):
    listings = read_listing_rows(spark, data_dir)
    publish_export(listings.limit(10), "e", "script", data_dir)
    folder, _ = publish_export(listings.limit(0), "e", "script", data_dir)
    assert current_export(spark, "e", data_dir) == folder and current_export(spark, "none") is None
    files = glob.glob(folder.removeprefix("file:") + "/part-*")
    assert [open(f, encoding="utf-8").read() for f in files] == [HEADERS["script"] + "\n"]


def test_collection_stores_its_closing_report(spark, data_dir):
    pages = read_search_pages(spark, data_dir)
    result = jobs.collect_to_csv_job(pages, source=data_dir)
    assert spark.read.text(result.export_path).where(F.col("value") != HEADERS["script"]).count() == result.lines.count() == result.listings.count()
    assert result.totals.first()["n_listings"] == result.listings.count()
    assert result.preview.count() == min(5, result.listings.count()) and result.category_counts.count() > 0
    again = jobs.collect_to_csv_job(pages, source=data_dir)
    assert rows_of(again.lines) == rows_of(result.lines) and again.export_path != result.export_path
    lenient = jobs.build_listings_lenient_job(pages, data_dir)
    assert lenient.lines.count() == lenient.listings.count() >= result.listings.count()


def test_report_suite_stores_every_report(spark, data_dir):
    got = {r["report"]: r["n_rows"] for r in jobs.report_suite_job(read_listing_rows(spark, data_dir), data_dir).collect()}
    assert len(got) == 7 and got["market_overview"] == 1
    assert all(tables.stored_table(spark, f"report_{name}", data_dir).count() == n for name, n in got.items())


def test_importing_in_any_order_or_again_gives_one_table(spark, data_dir):
    lines = read_export_lines(spark, data_dir)
    whole = jobs.import_listing_exports_job(lines, data_dir + "/whole")
    files = sorted(r["file_name"] for r in lines.select("file_name").distinct().collect())
    cuts = [files[1::2], files[::2], files[:2]]
    for some in cuts:
        parts = jobs.import_listing_exports_job(lines.where(F.col("file_name").isin(some)), data_dir + "/parts")
    assert rows_of(parts) == rows_of(whole)
    first = {}
    for r in exports.load_listing_exports(lines).orderBy("file_name", "line_no").collect():
        first.setdefault(r["listing_id"], r)
    valid = {r["file_name"] for r in exports.file_headers(lines).where("is_valid").collect()}
    if valid == set(files):
        assert {(r["listing_id"], r["file_name"], r["line_no"]) for r in whole.collect()} == {(i, r["file_name"], r["line_no"]) for i, r in first.items()}
    for name in ("import_rejected_lines", "import_header_faults"):
        assert rows_of(tables.stored_table(spark, name, data_dir + "/parts")) == rows_of(tables.stored_table(spark, name, data_dir + "/whole"))


def test_headers_and_hostile_lines(spark):
    """Made-up export files: a wrong header, a missing one, marks in odd places and a line full of quotes."""
    head = HEADERS["sample"]
    fields = lambda i, title: f"{i};{title};;1;2;3;True;M;1;0;s;sub;c"
    files = {"a": ["﻿" + head, fields("1", '"' + '""' * 5000 + '"'), fields("﻿2", '"x;""y"'), fields("3", 'un"closed'), head, " "],
             "b": [head.replace("titulo", "title"), fields("4", "t")], "c": [None, fields("5", "t")], "d": [head, fields("1", "later"), fields("", "p"), fields("", "q")]}
    lines = [(k, f, "sample", n, line) for f, some in files.items() for k, (n, line) in enumerate(enumerate(some, 1)) if line is not None]
    df = spark.createDataFrame(lines, EXPORT_LINES)
    got = {r["listing_id"]: r["title"] for r in jobs.import_listing_exports_job(df, "hostile").collect()}
    assert got == {"1": '"' * 5000, "﻿2": 'x;"y', "": "p"}
    faults = {r["file_name"]: r["header"] for r in tables.stored_table(spark, "import_header_faults", "hostile").collect()}
    assert faults == {"b": files["b"][0], "c": None}
    assert {(r["file_name"], r["line_no"]) for r in tables.stored_table(spark, "import_rejected_lines", "hostile").collect()} == {("a", 4), ("c", 2)}
