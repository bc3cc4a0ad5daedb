"""Transform queries against their DuckDB reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from compare import assert_same
from tables import dim_row, price_row, write_tables
from tradewind.plans import transform as T
from tradewind.plans import transform_sql as S

CASES = [
    (T.stage_prices, S.STAGED_PRICES_SQL),
    (T.stage_sectors, S.STAGED_SECTORS_SQL),
    (T.join_stock_dimension, S.LISTING_CONTEXT_SQL),
    (T.join_sector_day, S.SECTOR_DAY_BASE_ROWS_SQL),
    (T.dedupe_daily_snapshots, S.LATEST_SNAPSHOT_PER_DAY_SQL),
    (T.intraday_volatility, S.INTRADAY_VOLATILITY_SQL),
    (T.price_range_proximity, S.PRICE_RANGE_PROXIMITY_SQL),
    (T.avg_value_per_trade, S.AVG_VALUE_PER_TRADE_SQL),
    (T.turnover_to_mcap_ratio, S.TURNOVER_TO_MCAP_SQL),
    (T.market_cap_segment, S.MARKET_CAP_SEGMENT_SQL),
    (T.moving_averages, S.MOVING_AVERAGES_SQL),
    (T.previous_close, S.PREVIOUS_CLOSE_SQL),
    (T.rolling_volatility, S.ROLLING_VOLATILITY_SQL),
    (T.average_volume, S.AVERAGE_VOLUME_SQL),
    (T.alpha_vs_sector, S.ALPHA_VS_SECTOR_SQL),
    (T.opening_gap, S.OPENING_GAP_SQL),
    (T.true_range, S.TRUE_RANGE_SQL),
    (T.sector_turnover_share, S.SECTOR_TURNOVER_SHARE_SQL),
    (T.volume_surge_ratio, S.VOLUME_SURGE_RATIO_SQL),
    (T.trend_momentum_ratio, S.TREND_MOMENTUM_RATIO_SQL),
    (T.algorithmic_signal, S.ALGORITHMIC_SIGNAL_SQL),
    (T.stock_metrics, S.STOCK_METRICS_SQL),
    (T.build_signals, S.INVESTMENT_SIGNALS_SQL),
    (T.latest_snapshot, S.LATEST_DAY_SIGNALS_SQL),
    (T.signals_since, S.SIGNALS_AFTER_DATE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    assert assert_same(query(spark, sf001), sql, sf001) > 0


def test_order_signals_order(spark, sf001):
    df = T.order_signals(spark, sf001)
    keys = [(r["trade_date"], r["stock_symbol"]) for r in df.select("trade_date", "stock_symbol").collect()]
    dates = [k[0] for k in keys]
    assert dates == sorted(dates, reverse=True)
    for (d1, s1), (d2, s2) in zip(keys, keys[1:]):
        if d1 == d2:
            assert s2 is None or (s1 is not None and s1 <= s2)


def test_order_signals_sorts_before_deriving(spark):
    prices = [price_row(i, symbol, day, 100 + i, 100, 110, 90, 500, 1.5)
              for i, (symbol, day) in enumerate([("B", "03-02"), (None, "03-03"), ("B", "03-03"), ("A", "03-03")])]
    T.order_signals(spark, write_tables(spark, {"dim_stocks": [dim_row("A")], "fact_stock_prices": prices})
                    ).createOrReplaceTempView("ordered_signals")
    rows = spark.table("ordered_signals").collect()
    assert [(r["trade_date"].day, r["stock_symbol"]) for r in rows] == [(3, "A"), (3, "B"), (3, None), (2, "B")]
    plan = spark.sql("explain select * from ordered_signals").first()[0]
    moved = plan[plan.index("Exchange rangepartitioning"):]
    assert "rolling_volatility_20d" in moved
    assert not any(name in moved for name in ("trend_momentum_ratio", "algorithmic_signal", "market_cap_segment"))
