"""How listings move with the indices, and signals that heed exchange and interest rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _finite(value: F.Column) -> F.Column:
    return F.abs(value) < float("inf")


def index_betas(prices: DataFrame, indices: DataFrame) -> DataFrame:
    """Beta and correlation of each listing's daily changes with each index's, over their common dates.

    Takes one staged row for each listing or index and date. Every listing meets every index, so
    the joined rows are reduced to running moments before they are shuffled.
    """
    own = prices.select("stock_symbol", "trade_date", F.col("daily_change_pct").cast("double").alias("own")).where(
        F.col("stock_symbol").isNotNull() & _finite(F.col("own")))
    index = indices.select("sector_name", "trade_date", F.col("sector_daily_return_pct").alias("index")).where(
        _finite(F.col("index")))
    pairs = own.join(index, "trade_date").groupBy("stock_symbol", "sector_name").agg(
        F.count("*").alias("common_dates"), F.covar_pop("own", "index").alias("together"),
        F.stddev_pop("own").alias("own_spread"), F.stddev_pop("index").alias("index_spread"),
        (F.min("own") < F.max("own")).alias("own_moves"), (F.min("index") < F.max("index")).alias("index_moves"))
    slope = F.try_divide("together", F.col("index_spread") * F.col("index_spread"))
    correlation = F.try_divide("together", F.col("own_spread") * F.col("index_spread"))
    return pairs.where("common_dates >= 2").select(
        "stock_symbol", "sector_name", "common_dates",
        F.when(F.col("index_moves"), F.when(F.col("own_moves"), slope).otherwise(0.0)).alias("beta"),
        F.when(F.col("index_moves") & F.col("own_moves"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation)))
        .alias("correlation"))


def daily_observations(indices: DataFrame, name: str) -> DataFrame:
    """The last finite value of one index on each date."""
    rows = indices.where((F.col("index_name") == name) & _finite(F.col("index_value")))
    return rows.groupBy(F.to_date("extracted_at").alias("date")).agg(
        F.max_by("index_value", F.struct("extracted_at", "sector_id")).alias("value"))


def first_of_month(observations: DataFrame) -> DataFrame:
    return observations.groupBy(F.trunc("date", "month")).agg(
        F.min_by(F.struct("date", "value"), "date").alias("first")).select("first.*")


def known_before(dates: DataFrame, observations: DataFrame, name: str) -> DataFrame:
    """For each ``trade_date``, the latest value observed before it and whether that had risen or fallen.

    The windows run over the calendar, one row a date, not over the signals.
    """
    by_date = Window.orderBy("date")
    before = F.lag("value").over(by_date)
    moves = observations.select("date", F.struct(
        F.col("value"), (F.col("value") > before).alias("rises"), (F.col("value") < before).alias("falls")).alias("seen"))
    calendar = dates.select(F.col("trade_date").alias("date")).distinct().withColumn("asked", F.lit(True)).join(
        moves, "date", "full_outer")
    latest = F.last("seen", ignorenulls=True).over(by_date.rowsBetween(Window.unboundedPreceding, -1))
    return calendar.withColumn("latest", latest).where("asked").select(
        F.col("date").alias("trade_date"), F.col("latest.value").alias(name),
        F.coalesce("latest.rises", F.lit(False)).alias(f"{name}_rises"),
        F.coalesce("latest.falls", F.lit(False)).alias(f"{name}_falls"))


def macro_filtered(signals: DataFrame, exchange_rate: DataFrame, interest_rate: DataFrame) -> DataFrame:
    """Signal rows with both rates as known on their date; strong signals stay only where no rate speaks against them.

    A strong buy is held back while either rate rises, a strong sell while either falls.
    """
    rows = signals
    for name, observations in (("exchange_rate", exchange_rate), ("interest_rate", interest_rate)):
        rows = rows.join(known_before(signals, observations, name), "trade_date", "left")
    signal = F.col("algorithmic_signal")
    return rows.withColumn("macro_signal", F.when(
        (signal == "STRONG_BUY") & (F.col("exchange_rate_rises") | F.col("interest_rate_rises")), "BULLISH_HOLD").when(
        (signal == "STRONG_SELL") & (F.col("exchange_rate_falls") | F.col("interest_rate_falls")), "BEARISH_HOLD")
        .otherwise(signal))
