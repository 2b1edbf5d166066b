"""Run a Spark query and DuckDB SQL over the same Parquet tables and compare results."""

import datetime as dt
import decimal
import os

import duckdb

TABLES = ("listing_rows", "search_pages", "collect_runs", "search_categories", "export_lines")


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df):
    cols = df.columns
    return cols, sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=_sort_key)


def sql_rows(con, sql, cols):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    assert set(names) == set(cols), (names, cols)
    idx = [names.index(c) for c in cols]
    return sorted((tuple(norm(r[i]) for i in idx) for r in cur.fetchall()), key=_sort_key)


def assert_same(df, con, sql):
    cols, got = spark_rows(df)
    want = sql_rows(con, sql, cols)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (dict(zip(cols, g)), dict(zip(cols, w)))
