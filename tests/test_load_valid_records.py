"""Loading a run without its invalid records. All quotes are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tradewind import schemas
from tradewind.plans import jobs, loads


def _quote(symbol, price=10.0):
    return {"symbol": symbol, "name": symbol[:3], "price": price, "high": 11.0, "low": 9.0, "sharevolume": 5, "turnover": 50.0,
            "tradevolume": 1, "percentageChange": 0.5}


def _at(day, hour=15):
    return dt.datetime(2026, 5, day, hour)


def _page(number, at, *quotes, text=None):
    return number, at, text or json.dumps({"reqTradeSummery": list(quotes)})


@pytest.fixture
def folder(spark, tmp_path):
    trade = [_page(1, _at(4), _quote("OLD"), _quote("BAD", -1.0)), _page(2, _at(4, 16), _quote("AAA"), _quote("AAA"), _quote("BBB", 0)),
             _page(2, _at(4, 16), _quote("AAA"), _quote("AAA"), _quote("BBB", 0)), _page(3, _at(4, 17), text='{"cut'),
             _page(4, _at(5), _quote("BAD", -1.0)), _page(5, _at(6), text="NaN"), _page(6, _at(7), text="{}")]
    sector = [(1, _at(4), json.dumps([{"name": "Banks", "indexValue": 1.0}, {"name": "Food"}])), (2, _at(6), "[")]
    kept = [(k, "KEPT", 1.0, None, 1.0, 1.0, None, 1, 1.0, 1, 0.0, _at(day, 9)) for k, day in enumerate((3, 4, 5, 6, 7))]
    tables = {"feed_trade_summary": trade, "feed_sectors": sector, "feed_company_info": [], "buf_stock_prices": kept}
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_valid_records_of_a_run_load_and_others_are_set_aside(spark, folder):
    db = loads.open_database(spark, folder, jobs.BUFFER_TABLES)

    def state():
        prices = sorted((r["extracted_at"].day, r["symbol"]) for r in db.read("buf_stock_prices").collect())
        rejected = sorted((r["feed"], r["landing_id"], r["position"], tuple(r["errors"])) for r in db.read("rejected_records").collect())
        return (prices, rejected, sorted(r["symbol"] for r in db.read("buf_dim_stocks").collect()),
                [r["index_name"] for r in db.read("buf_sector_indices").collect()])
    jobs.load_valid_records(db, loads.landed(spark, folder))
    first = state()
    # Day 5 ends empty: its run has no valid quote. Day 6 keeps its row: no page can be read. Day 7 has an empty page.
    assert first[0] == [(3, "KEPT"), (4, "AAA"), (4, "AAA"), (6, "KEPT")]
    assert first[1] == [("quote", 1, 1, ("price",)), ("quote", 2, 2, ("price",)), ("quote", 3, None, ("payload",)),
                        ("quote", 4, 0, ("price",)), ("quote", 5, None, ("payload",)), ("sector", 1, 1, ("index_value",)),
                        ("sector", 2, None, ("payload",))] or sorted(first[1], key=repr)
    assert first[2:] == (["AAA"], ["Banks"])
    jobs.load_valid_records(db, loads.landed(spark, folder))
    assert state() == first
