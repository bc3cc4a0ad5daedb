"""Transform jobs: staged views, the metrics table and the signal mart.

Every function here takes a Spark session and the folder holding the
warehouse tables (``dim_stocks``, ``fact_stock_prices``,
``fact_sector_indices`` as Parquet) and returns a DataFrame. The per-column
queries expose one indicator each with the row keys, for inspection and
testing; ``stock_metrics`` and ``build_signals`` also write their tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions import indicators as ind
from tradewind.operators import joins, metrics, signals, staging
from tradewind.session import new_work_dir
from tradewind.sources.database import Database, open_database
from tradewind.sources.tables import COMPRESSION, scan_table, stored, table_exists, write_folders

DEFAULT_AFTER = dt.date(2026, 4, 7)


def _warehouse(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (scan_table(spark, tables_dir, "fact_stock_prices"),
            scan_table(spark, tables_dir, "fact_sector_indices"),
            scan_table(spark, tables_dir, "dim_stocks"))


def _staged_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_prices(scan_table(spark, tables_dir, "fact_stock_prices"))


def _metrics(spark: SparkSession, tables_dir: str, dedupe: bool = False) -> DataFrame:
    prices, sectors, dim = _warehouse(spark, tables_dir)
    return metrics.stock_metrics(prices, sectors, dim, dedupe=dedupe)


# -- staging and joins ------------------------------------------------------

def stage_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive-price snapshots in cents with four-place changes and trade dates."""
    return _staged_prices(spark, tables_dir).drop("extracted_at")


def stage_sectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sector index rows renamed, with trade dates; nothing filtered."""
    return staging.stage_sectors(scan_table(spark, tables_dir, "fact_sector_indices")).drop(
        "sector_extracted_at")


def join_stock_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged price row with its listing's sector, market cap and beta."""
    dim = scan_table(spark, tables_dir, "dim_stocks")
    return joins.join_stock_dimension(_staged_prices(spark, tables_dir), dim).select(
        "fact_id", "stock_symbol", "trade_date", "sector", "market_cap_total", "beta_value")


def join_sector_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The base rows: price rows paired with their sector's rows of the same day."""
    prices, sectors, dim = _warehouse(spark, tables_dir)
    return metrics.base_rows(prices, sectors, dim).select(
        "fact_id", "sector_id", "stock_symbol", "trade_date", "sector",
        "sector_daily_return_pct", "total_sector_turnover")


def dedupe_daily_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest price snapshot kept per symbol and day (days loaded twice)."""
    prices, sectors, _ = _warehouse(spark, tables_dir)
    kept, _ = staging.dedupe_daily_snapshots(staging.stage_prices(prices), staging.stage_sectors(sectors))
    return kept.select("fact_id", "stock_symbol", "trade_date", "extracted_at")


# -- per-row indicators of staged prices ------------------------------------

def _per_staged_row(spark: SparkSession, tables_dir: str, name: str, expr) -> DataFrame:
    staged = _staged_prices(spark, tables_dir)
    return staged.select("fact_id", "stock_symbol", "trade_date", expr.alias(name))


def intraday_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged row's high-low spread relative to its low."""
    return _per_staged_row(spark, tables_dir, "intraday_volatility",
                           ind.intraday_volatility("day_high", "day_low"))


def price_range_proximity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each staged row's close sits in its day's range (0 low, 1 high)."""
    return _per_staged_row(spark, tables_dir, "price_range_proximity",
                           ind.price_range_proximity("last_price", "day_high", "day_low"))


def avg_value_per_trade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average traded value per trade of each staged row."""
    return _per_staged_row(spark, tables_dir, "avg_value_per_trade",
                           ind.avg_value_per_trade("trade_turnover", "trade_count"))


def turnover_to_mcap_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged row's turnover relative to its listing's current market cap."""
    dim = scan_table(spark, tables_dir, "dim_stocks")
    priced = joins.join_stock_dimension(_staged_prices(spark, tables_dir), dim)
    return priced.select("fact_id", "stock_symbol", "trade_date",
                         ind.ratio("trade_turnover", "market_cap_total").alias("turnover_to_mcap_ratio"))


def market_cap_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing's market-cap bucket (mega, large, mid or small)."""
    dim = scan_table(spark, tables_dir, "dim_stocks")
    return dim.select("symbol", "market_cap_total",
                      ind.market_cap_segment("market_cap_total").alias("market_cap_segment"))


# -- per-base-row indicators (windows over each symbol's series) ------------

_BASE_KEYS = ["fact_id", "sector_id", "stock_symbol", "trade_date"]


def _per_base_row(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return _metrics(spark, tables_dir).select(*_BASE_KEYS, *cols)


def moving_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5-, 20- and 50-row mean closing price along each symbol's series."""
    return _per_base_row(spark, tables_dir, "sma_5", "sma_20", "sma_50")


def previous_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The previous row's close in each symbol's series."""
    return _per_base_row(spark, tables_dir, "prev_close_val")


def rolling_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20-row sample deviation of the daily percent change."""
    return _per_base_row(spark, tables_dir, "rolling_volatility_20d")


def average_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20-row mean traded volume, today included."""
    return _per_base_row(spark, tables_dir, "avg_vol_20d")


def alpha_vs_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily change minus the sector index's change on the same day."""
    return _per_base_row(spark, tables_dir, "alpha_vs_sector")


def opening_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening gap against the previous close, as a fraction."""
    return _per_base_row(spark, tables_dir, "opening_gap_pct")


def true_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Widest of the day's range and its distances from the previous close."""
    return _per_base_row(spark, tables_dir, "true_range")


def sector_turnover_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's share of its sector's reported turnover that day."""
    return _per_base_row(spark, tables_dir, "sector_turnover_share")


def volume_surge_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traded volume relative to its 20-row mean."""
    return _per_base_row(spark, tables_dir, "volume_surge_ratio")


def trend_momentum_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap between the 5- and 20-row means, relative to the 20-row mean."""
    m = _metrics(spark, tables_dir)
    return m.select(*_BASE_KEYS, ind.trend_momentum_ratio("sma_5", "sma_20").alias("trend_momentum_ratio"))


def algorithmic_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trade signal of each base row."""
    s = signals.investment_signals(_metrics(spark, tables_dir))
    return s.select(*_BASE_KEYS, "algorithmic_signal")


# -- written tables ---------------------------------------------------------

class SignalTables:
    """Locations of the metrics table and the signal mart of one build."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.metrics = f"{self.root}/int_stock_metrics"
        self.signals = f"{self.root}/fct_investment_signals"
        self.tails = f"{self.root}/series_tails"


def write_signal_tables(spark: SparkSession, prices: DataFrame, sectors: DataFrame, dim: DataFrame,
                        out: SignalTables, *, dedupe: bool = False) -> None:
    """Stage as views, then write the metrics table and the mart, each replaced whole.

    The mart is computed from the written metrics table, so the windows run
    once. The mart is partitioned by month: rows go from the metrics table straight
    to their month, and an update rewrites only the months of its dates.
    """
    staging.stage_prices(prices).createOrReplaceTempView("stg_stock_prices")
    staging.stage_sectors(sectors).createOrReplaceTempView("stg_sector_indices")
    staged_p = spark.table("stg_stock_prices")
    staged_s = spark.table("stg_sector_indices")
    if dedupe:
        staged_p, staged_s = staging.dedupe_daily_snapshots(staged_p, staged_s)
    base = joins.join_sector_day(joins.join_stock_dimension(staged_p, dim), staged_s)
    metrics.compute_metrics(base).write.mode("overwrite").option("compression", COMPRESSION).parquet(out.metrics)
    computed = spark.read.parquet(out.metrics)
    write_folders(by_month(signals.investment_signals(computed)), "month", out.signals)
    write_tails(computed, out)


def month_of(date: str) -> Column:
    """The month of a date column as a number, for example 202604."""
    return F.year(date) * 100 + F.month(date)


def by_month(rows: DataFrame) -> DataFrame:
    """Signal rows with the month whose folder keeps them."""
    return rows.withColumn("month", month_of("trade_date"))


def write_tails(computed: DataFrame, out: SignalTables) -> None:
    """Keep the last rows of each series under the last date that they cover, for the next update."""
    last = computed.agg(F.max("trade_date")).first()[0]
    if last is not None:
        write_folders(metrics.series_tails(computed).withColumn("as_of", F.lit(last)), "as_of", out.tails, changed_only=True)


def read_tails(spark: SparkSession, out: SignalTables, after: dt.date) -> DataFrame | None:
    """The rows kept by the latest build or update that ended on or before ``after``; None when there was none."""
    if not table_exists(spark, out.tails):
        return None
    kept = spark.read.parquet(out.tails).where(F.col("as_of") <= F.lit(after))
    last = kept.agg(F.max("as_of")).first()[0]
    return None if last is None else kept.where(F.col("as_of") == F.lit(last)).select(*metrics.BASE_COLUMNS)


def read_signals(spark: SparkSession, out: SignalTables) -> DataFrame:
    """The stored mart with its series keys (column order as built)."""
    df = spark.read.parquet(out.signals)
    return df.select(*signals.SIGNAL_COLUMNS, *signals.SERIES_KEY_COLUMNS)


def read_built_signals(spark: SparkSession, out: SignalTables) -> DataFrame:
    """The mart as the latest whole build made it, with its series keys and each row's next change."""
    return signals.investment_signals(spark.read.parquet(out.metrics), keep=metrics.NEXT_COLUMNS)


def build_signal_tables(spark: SparkSession, tables_dir: str, dedupe: bool = False) -> SignalTables:
    out = SignalTables(new_work_dir(spark, "signals"))
    prices, sectors, dim = _warehouse(spark, tables_dir)
    write_signal_tables(spark, prices, sectors, dim, out, dedupe=dedupe)
    return out


def stock_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the metrics table and return its public columns."""
    out = build_signal_tables(spark, tables_dir)
    return spark.read.parquet(out.metrics).select(*metrics.METRIC_COLUMNS)


def build_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the metrics table and the signal mart; return the mart (all dates)."""
    out = build_signal_tables(spark, tables_dir)
    return signals.mart_columns(read_signals(spark, out))


def order_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The signal mart, newest date first, then by symbol.

    The stored metrics rows are sorted and their signals worked out afterwards, since the sort then
    moves less of each row.
    """
    out = build_signal_tables(spark, tables_dir)
    ordered = signals.order_signals(spark.read.parquet(out.metrics))
    return signals.investment_signals(ordered, keep_series_keys=False)


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signal rows of the table-wide latest trade date."""
    return signals.latest_snapshot(build_signals(spark, tables_dir))


def signals_since(spark: SparkSession, tables_dir: str, after: dt.date = DEFAULT_AFTER) -> DataFrame:
    """Signal rows strictly after ``after``, windows computed over full history."""
    return signals.signals_since(build_signals(spark, tables_dir), after)


# -- incremental update -----------------------------------------------------

def rows_after(facts: DataFrame, after: dt.date) -> DataFrame:
    """Fact rows extracted after the day ``after``, by a bound that Parquet scans can use."""
    return facts.where(F.col("extracted_at") >= F.lit(dt.datetime.combine(after + dt.timedelta(days=1), dt.time())))


def updated_metrics(prices: DataFrame, sectors: DataFrame, dim: DataFrame, tails: DataFrame | None,
                    after: dt.date) -> DataFrame:
    """Metrics of the rows after ``after`` and of the kept rows before them; no other history is read."""
    base = metrics.base_rows(rows_after(prices, after), rows_after(sectors, after), dim).select(*metrics.BASE_COLUMNS)
    return metrics.compute_metrics(base if tails is None else base.unionByName(tails))


def update_signals_after(spark: SparkSession, prices: DataFrame, sectors: DataFrame, dim: DataFrame,
                         out: SignalTables, after: dt.date) -> None:
    """Replace only the signal table's dates after ``after``.

    The table must be up to date through ``after``. A rerun reads the same kept rows and
    writes the same dates.
    """
    computed = stored(updated_metrics(prices, sectors, dim, read_tails(spark, out, after), after), "updated-metrics")
    rows = signals.investment_signals(computed).where(F.col("trade_date") > F.lit(after))
    write_signal_dates(rows, out)
    write_tails(computed, out)


def write_signal_dates(rows: DataFrame, out: SignalTables) -> None:
    """Put ``rows`` in place of the dates that they fall on; other dates stay.

    The months of these dates are written anew with the other rows that they hold.
    """
    dates = [r[0] for r in rows.select("trade_date").distinct().collect()]
    if dates:
        spark, months = rows.sparkSession, sorted({d.year * 100 + d.month for d in dates})
        kept = spark.read.parquet(out.signals).where(F.col("month").isin(months) & ~F.col("trade_date").isin(dates))
        whole = stored(rows.unionByName(kept.select(*rows.columns)), "changed-months")
        write_folders(by_month(whole), "month", out.signals, changed_only=True)


def incremental_signals(spark: SparkSession, tables_dir: str, after: dt.date = DEFAULT_AFTER) -> DataFrame:
    """Build the signals through ``after``, then add the later dates by an update; return those rows."""
    out = SignalTables(new_work_dir(spark, "signals"))
    prices, sectors, dim = _warehouse(spark, tables_dir)
    until = F.col("extracted_at") < F.lit(dt.datetime.combine(after + dt.timedelta(days=1), dt.time()))
    write_signal_tables(spark, prices.where(until), sectors.where(until), dim, out)
    update_signals_after(spark, prices, sectors, dim, out, after)
    return signals.mart_columns(signals.signals_since(read_signals(spark, out), after))


# -- late rows --------------------------------------------------------------

def late_rows(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Source rows stamped before the target's latest time that the target lacks by ``key``."""
    mark = target.agg(F.max("extracted_at")).first()[0]
    before = source.where(F.lit(False) if mark is None else F.col("extracted_at") < F.lit(mark))
    return before.join(target.select(key), key, "left_anti").select(*target.columns)


def signals_changed_by(prices: DataFrame, sectors: DataFrame, dim: DataFrame, late_prices: DataFrame,
                       late_sectors: DataFrame) -> DataFrame:
    """Signal rows whose values change when the late rows join the other ones.

    Only listings with a late price row, or whose sector has a late index row on one of
    their dates, are computed anew. A row at place p of a series changes the rows
    from p to the end of the longest window that holds it.
    """
    every, indices = prices.unionByName(late_prices), sectors.unionByName(late_sectors)
    days = late_sectors.select(F.to_date("extracted_at").alias("_day")).distinct()
    same_day = every.join(days, F.to_date("extracted_at") == F.col("_day"), "left_semi")
    by_sector = metrics.base_rows(same_day, late_sectors, dim).where("sector_id is not null").select("stock_symbol")
    listings = late_prices.select(F.col("symbol").alias("stock_symbol")).union(by_sector).distinct()
    mine = every.join(listings, F.col("symbol").eqNullSafe(F.col("stock_symbol")), "left_semi")
    computed = stored(metrics.stock_metrics(mine, indices, dim), "changed-series")
    late = computed.join(late_prices.select("fact_id").withColumn("_late", F.lit(True)), "fact_id", "left").join(
        late_sectors.select("sector_id").withColumn("_late_day", F.lit(True)), "sector_id", "left").where(
        F.coalesce("_late", "_late_day"))
    reach = F.sequence(F.col("series_position"), F.col("series_position") + metrics.LONGEST_WINDOW - 1)
    places = late.select(F.col("stock_symbol").alias("_symbol"), F.explode(reach).alias("_place")).distinct()
    reached = computed.join(places, F.col("stock_symbol").eqNullSafe(F.col("_symbol"))
                            & (F.col("series_position") == F.col("_place")), "left_semi")
    # All copies of a price row go together, since one of them may have been the row without an index.
    return signals.investment_signals(computed.join(reached.select("fact_id").distinct(), "fact_id", "left_semi"))


def backfill(db: Database, out: SignalTables) -> None:
    """Add late buffer rows to the warehouse and replace the signal dates that they change.

    The signals come first: a job stopped before the rows are added finds the same late rows
    again. With no late rows nothing changes.
    """
    db.measure(["fact_sector_indices", "dim_stocks"])
    prices, sectors, dim = (db.read(t) for t in ("fact_stock_prices", "fact_sector_indices", "dim_stocks"))
    late_prices = stored(late_rows(db.read("buf_stock_prices"), prices, "fact_id"), "late-prices")
    late_sectors = stored(late_rows(db.read("buf_sector_indices"), sectors, "sector_id"), "late-sectors")
    changed = stored(signals_changed_by(prices, sectors, dim, late_prices, late_sectors), "changed-signals")
    dates = [r[0] for r in changed.select("trade_date").distinct().collect()]
    if dates:
        kept = read_signals(db.spark, out).where(F.col("trade_date").isin(dates)).join(
            changed.select("fact_id").distinct(), "fact_id", "left_anti")
        write_signal_dates(stored(changed.unionByName(kept), "changed-dates"), out)
    db.append("fact_stock_prices", late_prices)
    db.append("fact_sector_indices", late_sectors)


def backfill_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The signal mart after late buffer rows have joined the warehouse."""
    out = build_signal_tables(spark, tables_dir)
    db = open_database(spark, tables_dir, ["dim_stocks", "fact_stock_prices", "fact_sector_indices",
                                           "buf_stock_prices", "buf_sector_indices"])
    backfill(db, out)
    return signals.mart_columns(read_signals(spark, out))
