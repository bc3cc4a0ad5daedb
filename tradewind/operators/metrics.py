"""Rolling and derived indicators of each symbol's series (the metrics table).

A symbol's series is its base rows (price rows paired with sector-day rows)
ordered by trade date, the price row's extraction time and id, then the
sector row's extraction time and id (unmatched first). Windows count rows,
not days, include the current row and skip NULLs.

Means are exact windowed sums divided once; the 20-row deviation is formed
from exact integer sums; the close-versus-mean and volume-surge tests of the
signal compare exact sums, so a flat series is neutral and a surge of exactly
1.2 is not a surge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions import indicators as ind
from tradewind.operators import joins, series, staging

# Longest window (rows) and hence the history an incremental rebuild needs.
LONGEST_WINDOW = 50
CHANGE_UNITS = 10_000  # daily_change_pct has four decimal places

METRIC_COLUMNS = [
    "fact_id", "sector_id", "stock_symbol", "last_price", "open_price", "day_high", "day_low",
    "prev_close", "trade_volume", "trade_turnover", "trade_count", "daily_change_pct", "trade_date",
    "sector", "market_cap_total", "beta_value", "sector_daily_return_pct", "total_sector_turnover",
    "prev_close_val", "sma_5", "sma_20", "sma_50", "intraday_volatility", "rolling_volatility_20d",
    "price_range_proximity", "avg_vol_20d", "avg_value_per_trade", "alpha_vs_sector",
    "opening_gap_pct", "true_range", "sector_turnover_share", "volume_surge_ratio",
    "turnover_to_mcap_ratio",
]

# The change and date of the row that follows in the series.
NEXT_COLUMNS = ["next_change_pct", "next_trade_date"]

# Kept beside the metric columns in the stored table: series tie-breakers, the
# row's place in its series, the exact outcomes of the two signal tests, the next
# row's change and whether the windows of a row after the series reach back to this one.
HIDDEN_COLUMNS = ["extracted_at", "sector_extracted_at", "series_position", "close_vs_sma_20", "volume_surges",
                  *NEXT_COLUMNS, "series_tail"]

# The columns that the base rows have before any metric is computed.
BASE_COLUMNS = METRIC_COLUMNS[:METRIC_COLUMNS.index("prev_close_val")] + ["extracted_at", "sector_extracted_at"]


def series_order() -> list[Column]:
    return [F.col("trade_date").asc(), F.col("extracted_at").asc(), F.col("fact_id").asc(),
            F.col("sector_extracted_at").asc_nulls_first(), F.col("sector_id").asc_nulls_first()]


def series_bucket() -> Column:
    """Minute of extraction as a whole number; non-decreasing along the series order.

    Built from the naive timestamp's date, hour and minute, so it does not
    depend on the session time zone.
    """
    ts = F.col("extracted_at")
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 1440 + F.hour(ts) * 60 + F.minute(ts)


def base_rows(prices: DataFrame, sectors: DataFrame, dim: DataFrame, dedupe: bool = False) -> DataFrame:
    """Staged prices joined to their listing and sector-day rows."""
    staged_p = staging.stage_prices(prices)
    staged_s = staging.stage_sectors(sectors)
    if dedupe:
        staged_p, staged_s = staging.dedupe_daily_snapshots(staged_p, staged_s)
    return joins.join_sector_day(joins.join_stock_dimension(staged_p, dim), staged_s)


def _windowed(df: DataFrame, w: Window) -> DataFrame:
    """Rolling sums as differences of running sums (exact integers, O(rows)).

    A k-row sum is the running sum minus the running sum k rows back (0
    before the partition starts). Inside a chunk the partition begins at
    the series start or 49 rows before the chunk's first own row, so every
    k-row frame is complete. Prices count in integer cents; the change
    counts in 1/10000 units as decimal(38,0) so its squares cannot overflow.
    """
    cents = (F.col("last_price") * 100).cast("long")
    units = (F.col("daily_change_pct") * CHANGE_UNITS).cast("decimal(38,0)")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0)
    sums = {
        "c": F.coalesce(F.sum(cents).over(running), zero),
        "cn": F.count(cents).over(running),
        "u": F.coalesce(F.sum(units).over(running), zero.cast("decimal(38,0)")),
        "uu": F.coalesce(F.sum(units * units).over(running), zero.cast("decimal(38,0)")),
        "un": F.count(units).over(running),
        "v": F.coalesce(F.sum("trade_volume").over(running), zero.cast("long")),
        "vn": F.count("trade_volume").over(running),
    }
    run = df.select("*", F.lag("last_price").over(w).alias("prev_close_val"),
                    F.lead("daily_change_pct").over(w).alias("next_change_pct"),
                    F.lead("trade_date").over(w).alias("next_trade_date"),
                    F.lead(series.POS, LONGEST_WINDOW - 1).over(w).isNull().alias("series_tail"),
                    *[c.alias(f"_run_{k}") for k, c in sums.items()])

    def last(name: str, rows: int) -> Column:
        col = f"_run_{name}"
        return F.col(col) - F.lag(col, rows, 0).over(w)

    out = run.select(
        "*",
        last("c", 5).alias("_s5"), last("cn", 5).alias("_n5"),
        last("c", 20).alias("_s20"), last("cn", 20).alias("_n20"),
        last("c", 50).alias("_s50"), last("cn", 50).alias("_n50"),
        last("un", 20).alias("_cn"), last("u", 20).alias("_cs"), last("uu", 20).alias("_css"),
        last("v", 20).alias("_vs"), last("vn", 20).alias("_vn"),
    )
    return out.drop(*[f"_run_{k}" for k in sums])


def compute_metrics(base: DataFrame, chunk_rows: int = series.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """All metric columns of ``METRIC_COLUMNS`` plus ``HIDDEN_COLUMNS``."""
    rolled = series.series_windows(
        base, ["stock_symbol"], series_order(), series_bucket(), _windowed,
        lookback=LONGEST_WINDOW - 1, lookahead=LONGEST_WINDOW - 1, chunk_rows=chunk_rows)
    sma_20_num = (F.col("last_price") * 100).cast("long") * F.col("_n20")
    close_vs = (F.when(sma_20_num > F.col("_s20"), F.lit(1))
                .when(sma_20_num < F.col("_s20"), F.lit(-1))
                .when(sma_20_num == F.col("_s20"), F.lit(0)))
    vol_num = F.col("trade_volume").cast("decimal(38,0)") * F.col("_vn") * 5
    surges = F.coalesce((F.col("_vs") > 0) & (vol_num > F.col("_vs").cast("decimal(38,0)") * 6), F.lit(False))
    avg_vol = ind.exact_mean(F.when(F.col("_vn") > 0, F.col("_vs")), F.col("_vn"))
    out = rolled.select(
        "*",
        ind.exact_mean(F.col("_s5"), F.col("_n5"), 100).alias("sma_5"),
        ind.exact_mean(F.col("_s20"), F.col("_n20"), 100).alias("sma_20"),
        ind.exact_mean(F.col("_s50"), F.col("_n50"), 100).alias("sma_50"),
        ind.intraday_volatility("day_high", "day_low").alias("intraday_volatility"),
        ind.sample_stddev(F.col("_cn"), F.col("_cs"), F.col("_css"), CHANGE_UNITS).alias("rolling_volatility_20d"),
        ind.price_range_proximity("last_price", "day_high", "day_low").alias("price_range_proximity"),
        avg_vol.alias("avg_vol_20d"),
        ind.avg_value_per_trade("trade_turnover", "trade_count").alias("avg_value_per_trade"),
        ind.alpha_vs_sector("daily_change_pct", "sector_daily_return_pct").alias("alpha_vs_sector"),
        ind.opening_gap("open_price", "prev_close_val").alias("opening_gap_pct"),
        ind.true_range("day_high", "day_low", "prev_close_val").alias("true_range"),
        ind.ratio("trade_turnover", "total_sector_turnover").alias("sector_turnover_share"),
        ind.ratio("trade_volume", avg_vol).alias("volume_surge_ratio"),
        ind.ratio("trade_turnover", "market_cap_total").alias("turnover_to_mcap_ratio"),
        close_vs.alias("close_vs_sma_20"),
        surges.alias("volume_surges"),
        F.col(series.POS).alias("series_position"),
    )
    return out.select(*METRIC_COLUMNS, *HIDDEN_COLUMNS)


def series_tails(stored: DataFrame) -> DataFrame:
    """The last base rows of each series, as many as the windows of a following row reach back."""
    return stored.where("series_tail").select(*BASE_COLUMNS)


def stock_metrics(prices: DataFrame, sectors: DataFrame, dim: DataFrame, *, dedupe: bool = False,
                  chunk_rows: int = series.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The metrics table (with hidden columns) from the three warehouse tables."""
    return compute_metrics(base_rows(prices, sectors, dim, dedupe=dedupe), chunk_rows=chunk_rows)
