"""Comparing a Spark result with an expected table, order-insensitively, floats with tolerance."""

import datetime as dt
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("page_log_lines", "wiki_responses", "fluview_responses", "hourly_counts", "tweet_counts", "project_hours",
          "daily_wili", "forum_comments", "case_reports", "watchlist")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None or v is pd.NaT or (isinstance(v, float) and np.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat(sep=" ")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def rows_of(records, columns):
    return [tuple(_norm_value(r[c]) for c in columns) for r in records]


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def assert_same_rows(actual, expected, rel=1e-6, abs_tol=1e-9):
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for va, ve in zip(ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                if va is None or ve is None:
                    assert va is None and ve is None, (ra, re_)
                else:
                    assert abs(float(va) - float(ve)) <= max(abs_tol, rel * max(abs(float(va)), abs(float(ve)))), (ra, re_)
            else:
                assert va == ve, (ra, re_)


def spark_rows(df):
    cols = df.columns
    return rows_of([r.asDict() for r in df.collect()], cols), cols


def duck_rows(con, sql, cols):
    res = con.execute(sql).fetchdf()
    assert list(res.columns) == cols, f"columns differ: {list(res.columns)} vs {cols}"
    return rows_of(res.to_dict("records"), cols)
