"""Reports over the whole market: signal breadth, sector signals, gaps in the series, index betas and macro signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.operators import comovement, staging
from tradewind.plans import transform
from tradewind.sources.tables import scan_table

SIGNALS = ("STRONG_BUY", "STRONG_SELL", "BULLISH_HOLD", "BEARISH_HOLD", "NEUTRAL")
#: Order of a listing's rows within a day; rows without a sector come first.
SERIES_ORDER = ("extracted_at", "fact_id", "sector_extracted_at", "sector_id")
#: The indices that stand in for the exchange rate and, once a month, the interest rate.
EXCHANGE_RATE_INDEX, INTEREST_RATE_INDEX = "Broad Market Index", "Top Thirty Index"


def breadth(mart: DataFrame) -> DataFrame:
    """Number and share of listings in each signal on every trade date.

    A listing counts once a day, in the signal of its last row in series order.
    Every date has one row per signal, also where no listing is in it.
    """
    daily = mart.where("stock_symbol is not null").groupBy("trade_date", "stock_symbol").agg(
        F.max_by("algorithmic_signal", F.struct(*SERIES_ORDER)).alias("signal"))
    counts = daily.groupBy("trade_date").agg(
        F.count("*").alias("everyone"), *[F.count_if(F.col("signal") == s).alias(s) for s in SIGNALS])
    each = F.explode(F.array(*[F.struct(F.lit(s).alias("algorithmic_signal"), F.col(s).alias("listings")) for s in SIGNALS]))
    return counts.select("trade_date", "everyone", each.alias("of")).select(
        "trade_date", "of.*", (F.col("of.listings") / F.col("everyone")).alias("share"))


def signal_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market breadth per trade date."""
    out = transform.build_signal_tables(spark, tables_dir)
    return breadth(transform.read_signals(spark, out))


def sector_signal_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean alpha, mean volume surge and strong signals per sector and trade date."""
    return transform.build_signals(spark, tables_dir).groupBy("sector", "trade_date").agg(
        F.avg("alpha_vs_sector").alias("mean_alpha"), F.avg("volume_surge_ratio").alias("mean_volume_surge"),
        F.count_if(F.col("algorithmic_signal") == "STRONG_BUY").alias("strong_buy_rows"),
        F.count_if(F.col("algorithmic_signal") == "STRONG_SELL").alias("strong_sell_rows"))


def series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade dates that a listing misses between its first and last snapshot.

    Trade dates are numbered, so a gap is a jump in a listing's numbers. The
    windows run over distinct dates only and are bounded by the calendar.
    """
    seen = scan_table(spark, tables_dir, "fact_stock_prices").select(
        "symbol", F.to_date("extracted_at").alias("date")).where("date is not null").distinct()
    days = seen.select("date").distinct().withColumn("day", F.row_number().over(Window.orderBy("date")))
    series = Window.partitionBy("symbol").orderBy("day")
    gaps = (seen.where("symbol is not null").join(days, "date")
            .select("symbol", "day", F.col("date").alias("next_date"), F.lag("day").over(series).alias("before"),
                    F.lag("date").over(series).alias("previous_date"))
            .where("day - before > 1").withColumn("day", F.explode(F.sequence(F.col("before") + 1, F.col("day") - 1))))
    return gaps.join(days, "day").select("symbol", F.col("date").alias("missing_date"), "previous_date", "next_date")


def index_betas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Beta and correlation of every listing with every index, to fill missing betas and sectors."""
    prices, indices = staging.dedupe_daily_snapshots(
        staging.stage_prices(scan_table(spark, tables_dir, "fact_stock_prices")),
        staging.stage_sectors(scan_table(spark, tables_dir, "fact_sector_indices")))
    return comovement.index_betas(prices, indices)


def macro_filtered_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trade signals, held back where the exchange or interest rate known on their date speaks against them."""
    indices = scan_table(spark, tables_dir, "fact_sector_indices")
    exchange = comovement.daily_observations(indices, EXCHANGE_RATE_INDEX)
    interest = comovement.first_of_month(comovement.daily_observations(indices, INTEREST_RATE_INDEX))
    return comovement.macro_filtered(transform.build_signals(spark, tables_dir), exchange, interest).select(
        "stock_symbol", "trade_date", "algorithmic_signal", "exchange_rate", "interest_rate", "macro_signal")
