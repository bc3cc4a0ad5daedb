"""What the listings in each trade signal returned by the next row, per date and compounded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def counted_listings(labelled: DataFrame) -> DataFrame:
    """Each listing's last row of each date, where a next row tells its return.

    The last row is found by a grouped maximum, so a listing captured many times a day never
    gathers in one task. Rows without a symbol are no listing.
    """
    order = F.struct("extracted_at", "fact_id", "sector_extracted_at", "sector_id")
    last = F.max_by(F.struct("algorithmic_signal", "target"), order).alias("last")
    return (labelled.where("stock_symbol is not null").groupBy("stock_symbol", "trade_date").agg(last)
            .select("trade_date", "last.*").where("target is not null"))


def backtest_signals(labelled: DataFrame) -> DataFrame:
    """The mean next return of each signal on each date and the growth of 1 reinvested on all its dates.

    ``labelled`` holds signal rows with their series keys and ``target`` in percent. Growth is a
    running product, which also holds for returns of -100% and below.
    """
    days = counted_listings(labelled).groupBy("algorithmic_signal", "trade_date").agg(
        F.count("*").alias("positions"), (F.sum("target").cast("double") / F.count("*")).alias("mean_return_pct"))
    so_far = Window.partitionBy("algorithmic_signal").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("growth", F.product(1 + F.col("mean_return_pct") / 100).over(so_far))
