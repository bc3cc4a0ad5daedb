"""The streaming ingest loads split, late and damaged runs as one whole. All quotes are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tradewind import schemas
from tradewind.sources.feeds import allow_duplicate_keys, whole_json
from tradewind.plans import loads
from tradewind.streaming.ingest_stream import apply_pages


def _page(number, hour, symbol, price=10.0):
    quote = {"symbol": f"{symbol}.N0000", "name": symbol, "price": price, "open": 10.0, "high": 11.0, "low": 9.0,
             "previousClose": 10.0, "sharevolume": 100, "turnover": 1000.0, "tradevolume": 5, "percentageChange": 0.5}
    return number, dt.datetime(2026, 5, 5, hour), json.dumps({"reqTradeSummery": [quote]})


@pytest.fixture
def landing(spark, tmp_path):
    trade, sector = str(tmp_path / "trade"), str(tmp_path / "sector")
    spark.createDataFrame([], schemas.FEED_PAGES).write.parquet(sector)
    spark.createDataFrame([(1, "OLD.N0000", 9.0, None, 9.0, 9.0, None, 1, 1.0, 1, 0.0, dt.datetime(2026, 5, 5, 9))],
                          schemas.STOCK_PRICES).write.parquet(str(tmp_path / "buf_stock_prices.parquet"))
    db = loads.open_database(spark, str(tmp_path), ["buf_stock_prices"])
    company = spark.createDataFrame([], schemas.FEED_COMPANY_INFO)

    def arrive(*pages):
        batch = spark.createDataFrame(list(pages), schemas.FEED_PAGES)
        batch.write.mode("append").parquet(trade)
        apply_pages(db, batch, trade, sector, company)
        return sorted(r["symbol"][:3] for r in db.read("buf_stock_prices").collect())
    return arrive


def test_run_split_over_two_batches_loads_whole(landing):
    assert landing(_page(1, 15, "AAA")) == ["AAA"]
    assert landing(_page(2, 15, "BBB")) == ["AAA", "BBB"]


def test_late_older_run_does_not_replace_the_newer(landing):
    assert landing(_page(1, 15, "AAA")) == ["AAA"]
    assert landing(_page(2, 10, "BBB")) == ["AAA"]


def test_run_with_invalid_second_half_is_rejected_whole(landing):
    landing(_page(1, 15, "AAA"))
    assert landing(_page(2, 15, "BBB", price=-1.0)) == ["OLD"]
    assert landing(_page(3, 16, "CCC")) == ["CCC"]


def test_text_after_the_json_value_is_not_accepted(spark):
    allow_duplicate_keys(spark)
    texts = ['{"a":1}', "[]", '{"a":1} garbage', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "", "{"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(whole_json(F.col("t")).isNotNull()).collect()
    assert [r[0] for r in rows] == [True, True, False, False, False, False, False]
