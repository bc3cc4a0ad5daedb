"""Signals kept up to date by increments and late rows equal those built anew. All prices are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tables import dim_row, write_tables
from tradewind.plans import learn, transform

START = dt.datetime(2025, 1, 1, 15)


def _price(fact_id, symbol, day, price, hour=0):
    return (fact_id, symbol, price, price, price + 1, price - 1, None, 100 + fact_id % 7, 10.0 * price, 3, (fact_id * 37 % 90) / 10 - 4,
            START + dt.timedelta(days=day, hours=hour))


def _index(sector_id, name, day, hour=0):
    return (sector_id, name, "X", 1.0, 1e5, 10, 0.5 + sector_id % 3, START + dt.timedelta(days=day, hours=hour))


@pytest.fixture(scope="module")
def tables():
    rng, days = random.Random(4), 130
    prices = [_price(1000 * s + d * 2 + k, symbol, d, rng.randrange(900, 1100) / 10, k)
              for s, symbol in enumerate(["AAA", "BBB", "CCC", None]) for d in range(days) if rng.random() < 0.9
              for k in range(2 if d % 40 == 0 else 1)]
    indices = [_index(10 * d + s, name, d) for d in range(days) for s, name in enumerate(["Banks", "Food"]) if (d + s) % 9]
    dims = [dim_row("AAA", "Banks"), dim_row("BBB", "Food"), dim_row("CCC", "Unknown")]
    return {"dim_stocks": dims, "fact_stock_prices": prices, "fact_sector_indices": indices}


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_update_reads_new_dates_and_kept_rows_only(spark, tables):
    folder = write_tables(spark, tables)
    after = (START + dt.timedelta(days=110)).date()
    full = transform.signals_since(spark, folder, after)
    assert _rows(transform.incremental_signals(spark, folder, after)) == _rows(full) != []
    # Two updates in a row, each from the rows that the one before kept, and the last one repeated.
    out, (prices, sectors, dim) = transform.SignalTables(transform.new_work_dir(spark, "steps")), transform._warehouse(spark, folder)
    stops = [(START + dt.timedelta(days=d)).date() for d in (60, 61, 110)]

    def until(facts, day):
        return facts.where(transform.F.to_date("extracted_at") <= transform.F.lit(day))
    transform.write_signal_tables(spark, until(prices, stops[0]), until(sectors, stops[0]), dim, out)
    for last, end in [(stops[0], stops[1]), (stops[1], stops[2]), (stops[2], dt.date(2026, 1, 1)), (stops[2], dt.date(2026, 1, 1))]:
        transform.update_signals_after(spark, until(prices, end), until(sectors, end), dim, out, last)
    assert _rows(transform.signals.mart_columns(transform.read_signals(spark, out))) == _rows(transform.build_signals(spark, folder))


def test_backtest_of_a_worked_series(spark):
    day = [dt.date(2026, 4, d) for d in range(1, 6)]
    rows = [("A", "UP", day[0], 1, "10.0"), ("B", "UP", day[0], 1, "-20.0"), ("A", "UP", day[2], 1, "50.0"), ("A", "UP", day[2], 2, "-100.0"),
            ("B", "DOWN", day[2], 1, "-150.0"), ("B", "DOWN", day[3], 1, "100.0"), ("A", "UP", day[3], 1, None), (None, "UP", day[3], 1, "5.0"),
            ("C", "UP", day[4], 1, "1.0"), ("C", "UP", day[4], 2, None)]
    labelled = spark.createDataFrame(
        [(s, signal, d, dt.datetime.combine(d, dt.time(k)), k, None, None, t) for s, signal, d, k, t in rows],
        "stock_symbol string, algorithmic_signal string, trade_date date, extracted_at timestamp_ntz, fact_id long, "
        "sector_extracted_at timestamp_ntz, sector_id long, target string").withColumn(
        "target", transform.F.col("target").cast("decimal(12,4)"))
    got = {(r[0], r[1]): tuple(round(x, 9) for x in r[2:]) for r in learn.backtest.backtest_signals(labelled).collect()}
    assert got == {("UP", day[0]): (2, -5.0, 0.95), ("UP", day[2]): (1, -100.0, 0.0),
                   ("DOWN", day[2]): (1, -150.0, -0.5), ("DOWN", day[3]): (1, 100.0, -1.0)}


def test_walk_forward_uses_the_past_alone(spark):
    rng = random.Random(2)
    rows = []
    for k in range(240):
        day = dt.date(2025, 1, 1) + dt.timedelta(days=k)
        rows.append((k, None, "A", day, day + dt.timedelta(days=1), f"{rng.uniform(-2, 2):.4f}" if k < 239 else None, *[rng.random() for _ in range(4)]))
    table = spark.createDataFrame(rows, "fact_id long, sector_id long, stock_symbol string, trade_date date, target_date date, "
                                        "target string, sma_5 double, sma_20 double, volume_surge_ratio double, rolling_volatility_20d double")
    table = table.withColumn("target", transform.F.col("target").cast("decimal(12,4)"))
    first, again = learn.walk_forward(table).collect(), learn.walk_forward(table).collect()
    assert first == again and [r["cutoff"] for r in first] == [dt.date(2025, 4, 1), dt.date(2025, 7, 1)]
    for r in first:
        train = [float(x[5]) for x in rows if x[5] and x[4] < r["cutoff"]]
        test = [float(x[5]) for x in rows if x[5] and x[3] >= r["cutoff"] and (x[3].month - 1) // 3 == (r["cutoff"].month - 1) // 3]
        mean = sum(train) / len(train)
        assert (r["train_rows"], r["test_rows"]) == (len(train), len(test)) and r["rmse"] > 0
        assert r["mean_rmse"] == pytest.approx((sum((t - mean) ** 2 for t in test) / len(test)) ** 0.5)
