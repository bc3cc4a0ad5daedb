"""Market summaries and absent buffer tables on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from tables import dim_row, price_row, sector_row, write_tables
from tradewind.plans import jobs, market_reports
from tradewind.plans import loads


@pytest.fixture(scope="module")
def folder(spark):
    flat = (100, 100, 100, 100, 1000)
    prices = [price_row(k, s, d, *flat, 0) for k, (s, d) in enumerate(
        [("A", "04-01"), ("A", "04-02"), ("A", "04-06"), ("B", "04-02"), ("B", "04-03"), ("B", "04-06"), ("C", "04-07"),
         (None, "04-04"), ("a", "04-01")])]
    prices.append(price_row(-5, "A", "04-02", 110, 100, 110, 100, 9000, 10, hour=16))
    return write_tables(spark, {"fact_stock_prices": prices, "fact_sector_indices": [sector_row(1, "04-02", 1)],
                                "dim_stocks": [dim_row("A"), dim_row("B")]})


def test_gaps_lie_between_a_listings_snapshots(spark, folder):
    day = lambda n: dt.date(2026, 4, n)
    assert sorted(map(tuple, market_reports.series_gaps(spark, folder).collect())) == [
        ("A", day(3), day(2), day(6)), ("A", day(4), day(2), day(6)), ("B", day(4), day(3), day(6))]


def test_breadth_counts_a_listing_once_in_its_last_signal(spark, folder):
    rows = market_reports.signal_breadth(spark, folder).where("trade_date = '2026-04-02'").collect()
    assert {r["algorithmic_signal"]: (r["listings"], r["share"]) for r in rows} == {
        "STRONG_BUY": (1, 0.5), "STRONG_SELL": (0, 0), "BULLISH_HOLD": (0, 0), "BEARISH_HOLD": (0, 0), "NEUTRAL": (1, 0.5)}


def test_sector_summary_counts_every_row(spark, folder):
    rows = market_reports.sector_signal_summary(spark, folder).where("trade_date = '2026-04-02'").collect()
    assert [(r["strong_buy_rows"], r["strong_sell_rows"], round(r["mean_alpha"], 6)) for r in rows] == [(1, 0, round((9 - 1 - 1) / 3, 6))]


def test_absent_buffer_tables_are_created_empty(spark, folder):
    db = loads.open_database(spark, folder, jobs.BUFFER_TABLES)
    db.declare(jobs.BUFFER_TABLES)
    assert [db.read(n).count() for n in jobs.BUFFER_TABLES] == [0, 0, 0]
