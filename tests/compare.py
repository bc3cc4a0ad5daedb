"""Helpers comparing a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLE_NAMES = [
    "dim_stocks", "buf_dim_stocks", "fact_stock_prices", "buf_stock_prices",
    "fact_sector_indices", "buf_sector_indices", "feed_trade_summary", "feed_sectors",
    "feed_company_info", "listing_catalog",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.11g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.15g}") if v != v.to_integral_value() else int(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(canon(x) for x in r) for r in records)


def assert_same(spark_df, sql: str, tables_dir: str, ordered: bool = False) -> int:
    """Spark rows equal the reference rows (as multisets unless ``ordered``)."""
    got = [tuple(r) for r in spark_df.collect()]
    con = duck(tables_dir)
    cur = con.execute(sql)
    want = cur.fetchall()
    names = [d[0] for d in cur.description]
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    if ordered:
        assert [tuple(canon(x) for x in r) for r in got] == [tuple(canon(x) for x in r) for r in want]
    else:
        g, w = rows_of(got), rows_of(want)
        if g != w:
            missing = list((w - g).items())[:5]
            extra = list((g - w).items())[:5]
            raise AssertionError(f"{len(got)} vs {len(want)} rows; missing {missing}; extra {extra}")
    return len(got)
