"""Indicator and signal values on hand-built series with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tables import dim_row, price_row, sector_row, write_tables
from tradewind.plans import learn, transform

DAYS = ["04-01", "04-02", "04-03", "04-06", "04-07", "04-08"]
SIX = [  # price, open, high, low, volume, change
    (100, 100, 102, 98, 1000, 0),
    (104, 101, 105, 101, 3000, 4),
    (96, 103, 103, 95, 4000, -7.6923),
    (100, 100, 100, 100, 0, 4.1667),
    (105, 110, 112, 104, 3000, 5),
    (99, None, 101, 0, 1000, -5.7143),
]
SECTOR_CHANGES = {"04-01": 0.5, "04-02": 1, "04-03": -1, "04-08": -6}


@pytest.fixture(scope="module")
def six_day(spark):
    prices = [price_row(i + 1, "AAA.N0000", d, *SIX[i]) for i, d in enumerate(DAYS)]
    sectors = [sector_row(i + 1, d, c) for i, (d, c) in enumerate(SECTOR_CHANGES.items())]
    return write_tables(spark, {"fact_stock_prices": prices, "fact_sector_indices": sectors,
                                "dim_stocks": [dim_row("AAA.N0000")]})


def _by_date(df):
    return {r["trade_date"].strftime("%m-%d"): r for r in df.collect()}


def test_six_day_indicators(spark, six_day):
    rows = _by_date(transform.build_signals(spark, six_day))
    expected = {  # sma_5, sma_20, volatility, surge, alpha, gap, true range, proximity, signal
        "04-01": (100, 100, None, 1, -0.5, None, 4, 0.5, "NEUTRAL"),
        "04-02": (102, 102, 2.828427, 1.5, 3, 0.01, 5, 0.75, "STRONG_BUY"),
        "04-03": (100, 100, 5.942521, 1.5, -6.6923, -0.009615, 9, 0.125, "STRONG_SELL"),
        "04-06": (100, 100, 5.552075, 0, None, 0.041667, 4, 0, "NEUTRAL"),
        "04-07": (101, 101, 5.280603, 1.363636, None, 0.1, 12, 0.125, "BULLISH_HOLD"),
        "04-08": (100.8, 100.666667, 5.480447, 0.5, 0.2857, None, 105, 0.980198, "BEARISH_HOLD"),
    }
    for day, (s5, s20, vol, surge, alpha, gap, tr, prox, signal) in expected.items():
        r = rows[day]
        assert r["sma_5"] == pytest.approx(s5, abs=1e-6)
        assert r["sma_20"] == pytest.approx(s20, abs=1e-6)
        for got, want in ((r["rolling_volatility_20d"], vol), (r["volume_surge_ratio"], surge),
                          (r["alpha_vs_sector"], alpha), (r["opening_gap_pct"], gap),
                          (r["price_range_proximity"], prox)):
            assert (got is None) == (want is None), (day, got, want)
            if want is not None:
                assert got == pytest.approx(want, abs=1e-6)
        assert r["true_range"] == Decimal(tr)
        assert r["algorithmic_signal"] == signal, day
        assert r["market_cap_segment"] == "LARGE_CAP"
    for day in DAYS[:5]:
        assert rows[day]["trend_momentum_ratio"] == 0
    assert rows["04-08"]["trend_momentum_ratio"] == pytest.approx(0.001325, abs=1e-6)


def test_six_day_intraday_volatility(spark, six_day):
    got = {r["trade_date"].strftime("%m-%d"): r["intraday_volatility"]
           for r in transform.intraday_volatility(spark, six_day).collect()}
    want = {"04-01": 0.040816, "04-02": 0.039604, "04-03": 0.084211, "04-06": 0, "04-07": 0.076923, "04-08": None}
    for day, value in want.items():
        assert (got[day] is None) == (value is None)
        if value is not None:
            assert got[day] == pytest.approx(value, abs=1e-6)


def test_six_day_targets_and_split(spark, six_day):
    targets = {r["trade_date"].strftime("%m-%d"): r["target"]
               for r in learn.next_day_target(spark, six_day).collect()}
    assert targets == {"04-01": Decimal("4.0000"), "04-02": Decimal("-7.6923"), "04-03": Decimal("4.1667"),
                       "04-06": Decimal("5.0000"), "04-07": Decimal("-5.7143"), "04-08": None}
    split = {r["trade_date"].strftime("%m-%d"): r["split"] for r in learn.split_by_date(spark, six_day).collect()}
    assert split == {"04-02": "train", "04-03": "train", "04-06": "train", "04-07": "test", "04-08": "test"}


def test_scaled_features_have_zero_mean_unit_deviation(spark, six_day):
    rows = learn.scale_features(spark, six_day).collect()
    assert len(rows) == 5
    for i in range(4):
        values = [r["features"][i] for r in rows]
        mean = sum(values) / len(values)
        var = sum((v - mean) ** 2 for v in values) / (len(values) - 1)
        assert mean == pytest.approx(0, abs=1e-9)
        assert var == pytest.approx(1, abs=1e-9)


def test_sixty_rising_rows(spark):
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(60)]
    prices = [(i + 1, "RISE.N0000", float(i + 1), float(i + 1), float(i + 1), float(i + 1), None, i + 1, 1.0, 1,
               float(i + 1), dt.datetime.combine(d, dt.time(15))) for i, d in enumerate(days)]
    folder = write_tables(spark, {"fact_stock_prices": prices})
    last = max(transform.build_signals(spark, folder).collect(), key=lambda r: r["trade_date"])
    assert last["sma_5"] == pytest.approx(58)
    assert last["sma_20"] == pytest.approx(50.5)
    assert last["sma_50"] == pytest.approx(35.5)
    assert last["rolling_volatility_20d"] == pytest.approx(5.916080, abs=1e-6)
    assert last["volume_surge_ratio"] == pytest.approx(1.188119, abs=1e-6)


def test_flat_series_is_neutral(spark):
    prices = [(i + 1, "FLAT.N0000", 0.1, 0.1, 0.1, 0.1, None, 100, 10.0, 1, 0.0,
               dt.datetime(2025, 3, 1, 15) + dt.timedelta(days=i)) for i in range(25)]
    folder = write_tables(spark, {"fact_stock_prices": prices})
    assert {r["algorithmic_signal"] for r in transform.build_signals(spark, folder).collect()} == {"NEUTRAL"}


def test_surge_of_exactly_one_point_two_is_not_a_surge(spark):
    prices = [price_row(1, "SRG.N0000", "04-01", 10, 10, 10, 10, 2, 1.0),
              price_row(2, "SRG.N0000", "04-02", 11, 11, 11, 11, 3, 5.0)]
    sectors = [sector_row(1, "04-01", 0.0), sector_row(2, "04-02", 1.0)]
    folder = write_tables(spark, {"fact_stock_prices": prices, "fact_sector_indices": sectors,
                                  "dim_stocks": [dim_row("SRG.N0000")]})
    second = _by_date(transform.build_signals(spark, folder))["04-02"]
    assert second["volume_surge_ratio"] == pytest.approx(1.2)
    assert second["algorithmic_signal"] == "BULLISH_HOLD"


def test_price_staging_rounds_from_shortest_form(spark):
    prices = [price_row(1, "RND.N0000", "04-01", 0, 1, 1, 1, 1, 0),
              price_row(2, "RND.N0000", "04-02", 0.004, 1, 1, 1, 1, 0),
              price_row(3, "RND.N0000", "04-03", 1.005, 1, 1, 1, 1, 0)]
    folder = write_tables(spark, {"fact_stock_prices": prices})
    got = sorted((r["fact_id"], r["last_price"]) for r in transform.stage_prices(spark, folder).collect())
    assert got == [(2, Decimal("0.00")), (3, Decimal("1.01"))]


def test_market_cap_segments(spark):
    caps = [None, 2e9, 1e10, 5e10, 5e10 + 1]
    dims = [dim_row(f"C{i}.N0000", cap=c) for i, c in enumerate(caps)]
    folder = write_tables(spark, {"dim_stocks": dims})
    got = {r["symbol"]: r["market_cap_segment"] for r in transform.market_cap_segment(spark, folder).collect()}
    assert [got[f"C{i}.N0000"] for i in range(5)] == ["SMALL_CAP", "SMALL_CAP", "MID_CAP", "LARGE_CAP", "MEGA_CAP"]


def test_turnover_ratios(spark, six_day):
    first = _by_date(transform.build_signals(spark, six_day))["04-01"]
    assert first["avg_value_per_trade"] == pytest.approx(10400)
    assert first["sector_turnover_share"] == pytest.approx(0.25)
    ratio = {r["trade_date"].strftime("%m-%d"): r["turnover_to_mcap_ratio"]
             for r in transform.turnover_to_mcap_ratio(spark, six_day).collect()}
    assert ratio["04-01"] == pytest.approx(0.000026)


def test_day_loaded_twice_multiplies_rows_unless_deduplicated(spark):
    prices = [price_row(1, "TWO.N0000", "04-01", 10, 10, 10, 10, 5, 0, hour=11),
              price_row(2, "TWO.N0000", "04-01", 11, 11, 11, 11, 6, 10, hour=15)]
    sectors = [sector_row(1, "04-01", 0.1, hour=11), sector_row(2, "04-01", 0.2, hour=15)]
    folder = write_tables(spark, {"fact_stock_prices": prices, "fact_sector_indices": sectors,
                                  "dim_stocks": [dim_row("TWO.N0000")]})
    assert transform.build_signals(spark, folder).count() == 4
    kept = transform.dedupe_daily_snapshots(spark, folder).collect()
    assert [r["fact_id"] for r in kept] == [2]


def test_latest_snapshot_is_table_wide(spark, six_day):
    prices = [price_row(i + 1, "AAA.N0000", d, *SIX[i]) for i, d in enumerate(DAYS)]
    prices += [price_row(100 + i, "BBB.N0000", d, *SIX[i]) for i, d in enumerate(DAYS[:5])]
    folder = write_tables(spark, {"fact_stock_prices": prices, "dim_stocks": [dim_row("AAA.N0000")]})
    latest = transform.latest_snapshot(spark, folder).collect()
    assert [(r["stock_symbol"], r["trade_date"]) for r in latest] == [("AAA.N0000", dt.date(2026, 4, 8))]


def test_incremental_matches_full_rebuild(spark, six_day):
    after = dt.date(2026, 4, 3)
    full = sorted(tuple(r) for r in transform.signals_since(spark, six_day, after).collect())
    inc = sorted(tuple(r) for r in transform.incremental_signals(spark, six_day, after).collect())
    assert inc == full and len(inc) == 3
