"""Context joins of staged prices: listing attributes, then sector-day rows.

Both joins are plain left equi-joins. No broadcast is forced: Spark (and AQE at
run time) broadcasts the dimension or the sector rows when their measured
size is below ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a
sort-merge join otherwise, so a dimension that outgrows memory still works.
AQE's skew handling splits hot join keys (such as the many listings whose
sector is 'Unknown') on the price side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_stock_dimension(staged_prices: DataFrame, dim: DataFrame) -> DataFrame:
    """Attach sector, market cap and beta of the exactly matching listing.

    Matching is case- and space-sensitive and a NULL symbol matches nothing.
    Today's dimension values apply to every date.
    """
    d = dim.select(F.col("symbol").alias("_dim_symbol"), "sector", "market_cap_total", "beta_value")
    return (staged_prices.join(d, staged_prices["stock_symbol"] == d["_dim_symbol"], "left")
            .drop("_dim_symbol"))


def join_sector_day(priced: DataFrame, staged_sectors: DataFrame) -> DataFrame:
    """Pair each price row with the sector rows of its sector on its day.

    A price row without such a row appears once with NULL sector fields;
    several sector rows on one day multiply it. The result rows are the base
    rows of every metric.
    """
    s = staged_sectors.select(
        "sector_id",
        F.col("sector_name").alias("_s_name"),
        F.col("trade_date").alias("_s_date"),
        "sector_daily_return_pct",
        F.col("sector_turnover").alias("total_sector_turnover"),
        "sector_extracted_at",
    )
    cond = (priced["sector"] == s["_s_name"]) & (priced["trade_date"] == s["_s_date"])
    return priced.join(s, cond, "left").drop("_s_name", "_s_date")
