"""Export lines: the Spark parser against a plain-Python reading of the same rules, and
round trips through the CSV writers."""

import glob
import os
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import duckdb
import pytest
from pyspark.sql import functions as F

from resalelens.layouts import HEADERS
from resalelens.schemas import EXPORT_LINES
from resalelens.sinks.csv_export import export_csv
from resalelens.sources import exports as E
from resalelens.sources.tables import read_export_lines, read_listing_rows, table_path

WS = " \t\n\x0b\x0c\r"
NAMES = {"listing_id": ["id"], "title": ["titulo"], "brand": ["marca"], "list_price": ["preco_original"],
         "price": ["preco_atual"], "discount_pct": ["desconto_pct"], "has_discount": ["tem_desconto"],
         "size": ["tamanho"], "free_shipping": ["frete_gratis"], "is_used": ["usado"], "seller": ["vendedor"],
         "store_path": ["loja_path", "loja"], "subcategory": ["subcategoria"], "category": ["categoria"],
         "tag": ["tag"]}


def split_line(text):
    fields, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
        if ch == ";" and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = [f[1:-1].replace('""', '"') if len(f) >= 2 and f[0] == '"' and f[-1] == '"' else f for f in fields]
    return out, quoted


def _money(v):
    try:
        return Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except (InvalidOperation, ValueError, TypeError):
        return None


def _flag(v):
    return {"true": True, "True": True, "1": True, "false": False, "False": False, "0": False}.get(v)


def brute_parse(lines):
    headers = {r["file_name"]: r["line"].lstrip("﻿") for r in lines if r["line_no"] == 1}
    kinds, rows = {}, []
    for r in lines:
        text = r["line"]  # a byte-order mark belongs to the encoding in line 1 only
        header = headers.get(r["file_name"])
        key = (r["file_name"], r["line_no"])
        if r["line_no"] == 1:
            kinds[key] = "header"
            continue
        if all(c in WS for c in text):
            kinds[key] = "blank"
            continue
        if text == header:
            kinds[key] = "header"
            continue
        fields, unclosed = split_line(text)
        hnames = header.split(";") if header is not None else None
        if unclosed or hnames is None or len(fields) != len(hnames):
            kinds[key] = "rejected"
            continue
        kinds[key] = "listing"
        row = {"file_name": r["file_name"], "line_no": r["line_no"], "layout": r["layout"]}
        for out, names in NAMES.items():
            v = next((fields[hnames.index(n)] for n in names if n in hnames), None)
            if out in ("list_price", "price", "discount_pct"):
                v = _money(v)
            elif out in ("has_discount", "free_shipping", "is_used"):
                v = _flag(v)
            elif out == "brand":
                v = "sem marca" if not v else v
            else:
                v = v if v is not None else ""
            row[out] = v
        rows.append(row)
    return kinds, rows


@pytest.fixture(scope="module")
def raw_lines(data_dir):
    cur = duckdb.connect().execute(f"select * from '{table_path(data_dir, 'export_lines')}'")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def _key(r):
    return tuple(sorted((k, str(v)) for k, v in r.items()))


def test_parsed_rows_match_plain_reading(spark, data_dir, raw_lines):
    _, want = brute_parse(raw_lines)
    got = [r.asDict() for r in E.load_listing_exports(read_export_lines(spark, data_dir)).collect()]
    assert len(got) == len(want)
    assert sorted(map(_key, got)) == sorted(map(_key, want))


def test_file_summary_adds_up(spark, data_dir, raw_lines):
    kinds, _ = brute_parse(raw_lines)
    summary = {r["file_name"]: r for r in E.export_file_summary(read_export_lines(spark, data_dir)).collect()}
    for name, r in summary.items():
        ks = [k for (f, _), k in kinds.items() if f == name]
        assert r["n_lines"] == len(ks)
        assert (r["n_listings"], r["n_blank"], r["n_headers"], r["n_rejected"]) == tuple(
            ks.count(k) for k in ("listing", "blank", "header", "rejected"))
        assert r["n_lines"] == r["n_listings"] + r["n_blank"] + r["n_headers"] + r["n_rejected"]


def _written_lines(path):
    lines = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            content = fh.read().split("\n")
        if content and content[-1] == "":
            content.pop()
        lines.append(content)
    return lines


@pytest.mark.parametrize("layout", ["script", "browser"])
def test_every_file_starts_with_the_header_and_round_trips(spark, data_dir, tmp_path, layout):
    listings = read_listing_rows(spark, data_dir).where(~F.col("title").rlike("[\r\n]") | F.col("title").isNull())
    listings = listings.repartition(3)
    out = str(tmp_path / layout)
    rendered = export_csv(listings, out, layout)
    files = _written_lines(out)
    assert files and all(f[0] == HEADERS[layout] for f in files)
    body = [line for f in files for line in f[1:]]
    assert sorted(body) == sorted(r["line"] for r in rendered.collect())
    # Read the files back through the export-line parser.
    lines = [(i, "f" + str(n), layout, j + 1, line) for n, f in enumerate(files) for j, line in enumerate(f)
             for i in [n * 10 ** 6 + j]]
    back = E.load_listing_exports(spark.createDataFrame(lines, EXPORT_LINES))
    cols = ["listing_id", "title", "list_price", "price", "discount_pct", "has_discount", "is_used", "store_path",
            "subcategory", "category", "tag"]
    src = listings.select([F.coalesce(F.col(c), F.lit("")).alias(c) if c in
                           ("listing_id", "title", "store_path", "subcategory", "tag") else F.col(c) for c in cols])
    if layout == "browser":
        src = src.withColumn("title", F.replace(F.col("title"), F.lit('"'), F.lit("")))
    assert sorted(map(tuple, back.select(cols).collect()), key=repr) == sorted(map(tuple, src.collect()), key=repr)


def test_browser_lines_have_fifteen_fields(spark, data_dir, tmp_path):
    rendered = export_csv(read_listing_rows(spark, data_dir), str(tmp_path / "b"), "browser")
    for r in rendered.collect():
        fields, unclosed = split_line(r["line"])
        assert not unclosed and len(fields) == 15
