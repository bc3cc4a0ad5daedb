"""Staging of the warehouse facts: renames, rounding, trade dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRICE = "decimal(12,2)"
CHANGE = "decimal(12,4)"


def filter_positive_price(prices: DataFrame) -> DataFrame:
    """Keep snapshots with a positive price, tested on the stored double.

    0.004 passes here and is staged as 0.00.
    """
    return prices.where(F.col("price") > 0)


def stage_prices(prices: DataFrame) -> DataFrame:
    """Stage price snapshots: cents, four-place changes and the trade date.

    Casting a double to decimal rounds half away from zero starting from the
    double's shortest decimal form, so 1.005 becomes 1.01. The trade date is
    the extraction date, whatever the weekday. ``extracted_at`` is kept for
    ordering ties within a day.
    """
    return filter_positive_price(prices).select(
        F.col("fact_id"),
        F.col("symbol").alias("stock_symbol"),
        F.col("price").cast(PRICE).alias("last_price"),
        F.col("open_price").cast(PRICE).alias("open_price"),
        F.col("high").cast(PRICE).alias("day_high"),
        F.col("low").cast(PRICE).alias("day_low"),
        F.col("prev_close").cast(PRICE).alias("prev_close"),
        F.col("volume").alias("trade_volume"),
        F.col("turnover").alias("trade_turnover"),
        F.col("trade_count"),
        F.col("change_percentage").cast(CHANGE).alias("daily_change_pct"),
        F.to_date("extracted_at").alias("trade_date"),
        F.col("extracted_at"),
    )


def stage_sectors(sectors: DataFrame) -> DataFrame:
    """Stage sector index rows; nothing is filtered or merged."""
    return sectors.select(
        F.col("sector_id"),
        F.col("index_name").alias("sector_name"),
        F.col("index_code"),
        F.col("index_value"),
        F.col("sector_turnover"),
        F.col("sector_volume"),
        F.col("change_percentage").alias("sector_daily_return_pct"),
        F.to_date("extracted_at").alias("trade_date"),
        F.col("extracted_at").alias("sector_extracted_at"),
    )


def latest_per_day(df: DataFrame, key: str, ts: str, tiebreak: str) -> DataFrame:
    """Keep the latest row per ``key`` and ``trade_date`` (greatest ``ts``, then ``tiebreak``).

    Done as a grouped ``max`` of a struct, which Spark combines map-side, so a
    key with many rows per day never lands in one task whole. NULL keys group
    together.
    """
    others = [c for c in df.columns if c not in (key, "trade_date", ts, tiebreak)]
    best = F.max(F.struct(F.col(ts).alias(ts), F.col(tiebreak).alias(tiebreak),
                          *[F.col(c).alias(c) for c in others])).alias("_best")
    picked = df.groupBy(key, "trade_date").agg(best)
    return picked.select(*[
        F.col(key) if c == key else F.col("trade_date") if c == "trade_date" else F.col(f"_best.{c}").alias(c)
        for c in df.columns])


def dedupe_daily_snapshots(staged_prices: DataFrame, staged_sectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Latest price snapshot per symbol and day, latest sector row per name and day."""
    prices = latest_per_day(staged_prices, "stock_symbol", "extracted_at", "fact_id")
    sectors = latest_per_day(staged_sectors, "sector_name", "sector_extracted_at", "sector_id")
    return prices, sectors

