"""The investment-signal mart and its presentations."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions import indicators as ind

SIGNAL_COLUMNS = [
    "stock_symbol", "trade_date", "sector", "last_price", "daily_change_pct", "opening_gap_pct",
    "alpha_vs_sector", "sma_5", "sma_20", "sma_50", "trend_momentum_ratio", "true_range",
    "rolling_volatility_20d", "price_range_proximity", "trade_volume", "volume_surge_ratio",
    "sector_turnover_share", "avg_value_per_trade", "algorithmic_signal", "market_cap_segment",
]

# Stored beside the mart columns so later jobs can rebuild each symbol's series
# order (the mart itself carries no identifiers).
SERIES_KEY_COLUMNS = ["fact_id", "sector_id", "extracted_at", "sector_extracted_at"]


def investment_signals(metrics: DataFrame, keep_series_keys: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """The 20-column signal mart of every metrics row (all dates), with the metrics columns named in ``keep``."""
    cols = [
        *[F.col(c) for c in SIGNAL_COLUMNS[:10]],
        ind.trend_momentum_ratio("sma_5", "sma_20").alias("trend_momentum_ratio"),
        *[F.col(c) for c in SIGNAL_COLUMNS[11:18]],
        ind.algorithmic_signal(F.col("close_vs_sma_20") == 1, F.col("close_vs_sma_20") == -1,
                               F.col("volume_surges"), "alpha_vs_sector").alias("algorithmic_signal"),
        ind.market_cap_segment("market_cap_total").alias("market_cap_segment"),
    ]
    if keep_series_keys:
        cols += [F.col(c) for c in SERIES_KEY_COLUMNS]
    return metrics.select(*cols, *keep)


def mart_columns(signals: DataFrame) -> DataFrame:
    return signals.select(*SIGNAL_COLUMNS)


def latest_snapshot(signals: DataFrame) -> DataFrame:
    """Rows on the table-wide latest trade date (not each symbol's latest).

    The latest date is a one-row aggregate joined back (broadcasting one row),
    so nothing is collected to the driver.
    """
    latest = signals.agg(F.max("trade_date").alias("_latest"))
    return (signals.join(F.broadcast(latest), F.col("trade_date") == F.col("_latest"), "inner")
            .drop("_latest"))


def signals_since(signals: DataFrame, after: dt.date | str) -> DataFrame:
    """Rows strictly after ``after``; values keep their full-history windows."""
    return signals.where(F.col("trade_date") > F.lit(after).cast("date"))


def order_signals(signals: DataFrame) -> DataFrame:
    """Newest date first, then symbol ascending with NULL symbols last."""
    return signals.orderBy(F.col("trade_date").desc(), F.col("stock_symbol").asc_nulls_last())


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` rows in presentation order (a top-n, so Spark keeps n per task)."""
    return order_signals(df).limit(n)
