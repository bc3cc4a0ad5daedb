"""Load queries: upserts, sync steps, the daily ingest and the sync job.

Each function takes a Spark session and the folder holding the landed,
buffer and warehouse tables. Pure steps return the next state of a table
computed from the given tables; job queries load the tables into a new database
under the session's checkpoint folder, run the job there, and return the
resulting table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind import schemas
from tradewind.operators import history, maintain, validate
from tradewind.plans import jobs
from tradewind.sources import feeds
from tradewind.sources.database import Database, open_database
from tradewind.sources.tables import scan_table

CLOCK = dt.datetime(2026, 5, 8, 18, 0, 0)
UPSERT_RUN_DAY = dt.date(2026, 5, 4)
REPLACE_DAY = dt.date(2026, 4, 28)
REFRESH_DAY = dt.date(2026, 5, 8)
INGEST_DAY = dt.date(2026, 4, 29)

PRICE_COLUMNS = [c for c in schemas.STOCK_PRICES.fieldNames() if c != "fact_id"]
SECTOR_COLUMNS = [c for c in schemas.SECTOR_INDICES.fieldNames() if c != "sector_id"]


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return scan_table(spark, tables_dir, name)


def landed(spark: SparkSession, tables_dir: str) -> jobs.Landed:
    feeds.allow_duplicate_keys(spark)
    return jobs.Landed(_t(spark, tables_dir, "feed_trade_summary"), _t(spark, tables_dir, "feed_sectors"),
                       _t(spark, tables_dir, "feed_company_info"))


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    land = landed(spark, tables_dir)
    return validate.gate_runs(land.trade_pages, land.sector_pages)


def _latest_accepted_run(spark: SparkSession, tables_dir: str, day: dt.date):
    rows = (_runs(spark, tables_dir).where("accepted").where(F.to_date("fetched_at") == F.lit(day))
            .agg(F.max("fetched_at")).first())
    return rows[0]


def _valid_quotes_of(spark: SparkSession, tables_dir: str, fetched_at) -> DataFrame:
    land = landed(spark, tables_dir)
    if fetched_at is None:
        return validate.checked_quotes(land.trade_pages).where(F.lit(False))
    quotes = validate.checked_quotes(land.trade_pages.where(F.col("fetched_at") == F.lit(fetched_at)))
    return quotes.where(F.size("errors") == 0)


# -- dimension steps --------------------------------------------------------

def seed_dimension(spark: SparkSession, tables_dir: str, at: dt.datetime = CLOCK) -> DataFrame:
    """The warehouse dimension with absent catalog listings added."""
    return maintain.seed_dimension(_t(spark, tables_dir, "dim_stocks"), _t(spark, tables_dir, "listing_catalog"), at)


def upsert_symbols(spark: SparkSession, tables_dir: str, day: dt.date = UPSERT_RUN_DAY,
                   at: dt.datetime = CLOCK) -> DataFrame:
    """The buffer dimension after upserting the symbols of the day's accepted run."""
    quotes = _valid_quotes_of(spark, tables_dir, _latest_accepted_run(spark, tables_dir, day))
    return maintain.upsert_symbols(_t(spark, tables_dir, "buf_dim_stocks"), quotes, at)


def select_refresh_symbols(spark: SparkSession, tables_dir: str, force: bool = False) -> DataFrame:
    """Symbols whose company information a Friday (or forced) run refreshes."""
    land = landed(spark, tables_dir)
    quotes = validate.checked_quotes(land.trade_pages)
    return maintain.select_refresh_symbols(quotes, validate.gate_runs(land.trade_pages, land.sector_pages),
                                           force).select("fetched_at", "symbol")


def apply_company_info(spark: SparkSession, tables_dir: str, at: dt.datetime = CLOCK) -> DataFrame:
    """The buffer dimension with every usable company reply applied."""
    info = feeds.read_company_info(landed(spark, tables_dir).company_replies)
    return maintain.apply_company_info(_t(spark, tables_dir, "buf_dim_stocks"), info, at)


def refresh_company_info(spark: SparkSession, tables_dir: str, day: dt.date = REFRESH_DAY,
                         force: bool = False, at: dt.datetime = CLOCK) -> DataFrame:
    """The buffer dimension after the day's metadata refresh (unchanged off Fridays)."""
    symbols = select_refresh_symbols(spark, tables_dir, force).where(F.to_date("fetched_at") == F.lit(day))
    info = (feeds.read_company_info(landed(spark, tables_dir).company_replies)
            .where(F.to_date("fetched_at") == F.lit(day))
            .join(symbols.select("symbol").distinct(), "symbol", "left_semi"))
    return maintain.apply_company_info(_t(spark, tables_dir, "buf_dim_stocks"), info, at)


def sync_dimension(spark: SparkSession, tables_dir: str, at: dt.datetime = CLOCK) -> DataFrame:
    """The warehouse dimension after merging the buffer dimension into it."""
    return maintain.sync_dimension(_t(spark, tables_dir, "dim_stocks"), _t(spark, tables_dir, "buf_dim_stocks"), at)


def assign_sectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse dimension with sectors that match a sector index exactly, where one fits."""
    return maintain.assign_sectors(*[_t(spark, tables_dir, t) for t in ("dim_stocks", "listing_catalog", "fact_sector_indices")])


def listing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state of each listing through all landed runs and company replies, with the period in which it held."""
    checked = jobs.check_landed(landed(spark, tables_dir))
    quotes = jobs.of_runs(checked.quotes, checked.runs.where("accepted"))
    return history.listing_states(_t(spark, tables_dir, "buf_dim_stocks"), quotes, checked.company)


# -- sync steps -------------------------------------------------------------

def _batch(spark: SparkSession, tables_dir: str, fact: str, buf: str) -> tuple[DataFrame, object]:
    mark = maintain.mark_of(_t(spark, tables_dir, fact))
    return maintain.extract_increment(_t(spark, tables_dir, buf), mark), mark


def extract_increment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buffer price rows stamped at or after the warehouse's latest extraction."""
    return _batch(spark, tables_dir, "fact_stock_prices", "buf_stock_prices")[0]


def replace_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse prices after appending the sync batch over exact-timestamp overlaps."""
    batch, _ = _batch(spark, tables_dir, "fact_stock_prices", "buf_stock_prices")
    return maintain.replace_overlap(_t(spark, tables_dir, "fact_stock_prices"), batch)


def sync_sector_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse sector rows after the sector side of a sync."""
    batch, _ = _batch(spark, tables_dir, "fact_sector_indices", "buf_sector_indices")
    return maintain.replace_overlap(_t(spark, tables_dir, "fact_sector_indices"), batch)


def lost_buffer_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buffer price rows a purging sync deletes without copying."""
    batch, mark = _batch(spark, tables_dir, "fact_stock_prices", "buf_stock_prices")
    return maintain.lost_rows(_t(spark, tables_dir, "buf_stock_prices"), mark, batch.isEmpty())


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest extraction time held by each warehouse fact table."""
    parts = [maintain.high_water_mark(_t(spark, tables_dir, t)).select(F.lit(t).alias("table_name"), "mark")
             for t in ("fact_stock_prices", "fact_sector_indices")]
    return parts[0].unionByName(parts[1])


def overlap_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct extraction times of each sync batch (the warehouse rows it replaces)."""
    parts = []
    for fact, buf in jobs.FACT_PAIRS:
        batch, _ = _batch(spark, tables_dir, fact, buf)
        parts.append(maintain.distinct_timestamps(batch).select(F.lit(fact).alias("table_name"), "extracted_at"))
    return parts[0].unionByName(parts[1])


def sync_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the two sync batches and of the lost buffer rows."""
    price_batch, _ = _batch(spark, tables_dir, "fact_stock_prices", "buf_stock_prices")
    sector_batch, _ = _batch(spark, tables_dir, "fact_sector_indices", "buf_sector_indices")
    lost = lost_buffer_rows(spark, tables_dir)
    named = [("price_increment", price_batch), ("sector_increment", sector_batch), ("price_lost", lost)]
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("set_name"), "row_count")
             for n, df in named]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- jobs on a database -----------------------------------------------------

def replace_day(spark: SparkSession, tables_dir: str, day: dt.date = REPLACE_DAY) -> DataFrame:
    """The buffer prices after replacing ``day`` with its latest accepted run (sectors too)."""
    db = open_database(spark, tables_dir, ["buf_stock_prices", "buf_sector_indices"])
    checked = jobs.check_landed(landed(spark, tables_dir), [day])
    run = jobs.latest_runs(checked.runs.where("accepted"))
    db.replace_dates("buf_stock_prices", maintain.quotes_as_prices(jobs.of_runs(checked.quotes, run)), [day])
    db.replace_dates("buf_sector_indices", maintain.sectors_as_facts(jobs.of_runs(checked.sectors, run)), [day])
    return db.read("buf_stock_prices").select(*PRICE_COLUMNS)


def _ingested(spark: SparkSession, tables_dir: str, day: dt.date, force: bool) -> Database:
    db = open_database(spark, tables_dir, jobs.BUFFER_TABLES)
    jobs.ingest_days(db, jobs.check_landed(landed(spark, tables_dir), [day]), [day], force)
    return db


def ingest_day(spark: SparkSession, tables_dir: str, day: dt.date = INGEST_DAY, force: bool = False) -> DataFrame:
    """Buffer price rows of ``day`` after ingesting that day's landed runs."""
    return _ingested(spark, tables_dir, day, force).read("buf_stock_prices", [day]).select(*PRICE_COLUMNS)


def ingest_day_sectors(spark: SparkSession, tables_dir: str, day: dt.date = INGEST_DAY,
                       force: bool = False) -> DataFrame:
    """Buffer sector rows of ``day`` after ingesting that day's landed runs."""
    return _ingested(spark, tables_dir, day, force).read("buf_sector_indices", [day]).select(*SECTOR_COLUMNS)


class StopJob(Exception):
    """Raised from a step hook to stop a job on purpose."""


def _stop_at(step: str):
    def hook(name: str) -> None:
        if name == step:
            raise StopJob(name)
    return hook


def rerun_ingest_day(spark: SparkSession, tables_dir: str, day: dt.date = INGEST_DAY,
                     force: bool = False) -> DataFrame:
    """Ingest ``day``, stop a second ingest after its price write, then run it again."""
    db = _ingested(spark, tables_dir, day, force)
    checked = jobs.check_landed(landed(spark, tables_dir), [day])
    try:
        jobs.ingest_days(db, checked, [day], force, on_step=_stop_at("prices"))
    except StopJob:
        pass
    jobs.ingest_days(db, checked, [day], force)
    return db.read("buf_stock_prices", [day]).select(*PRICE_COLUMNS)


def load_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The buffer prices after loading the valid records of every landed day, the others being set aside."""
    db = open_database(spark, tables_dir, jobs.BUFFER_TABLES)
    jobs.load_valid_records(db, landed(spark, tables_dir))
    return db.read("buf_stock_prices").select(*PRICE_COLUMNS)


_ALL = jobs.BUFFER_TABLES + jobs.WAREHOUSE_TABLES


def sync_tables(spark: SparkSession, tables_dir: str, at: dt.datetime = CLOCK, purge: bool = False) -> DataFrame:
    """The warehouse prices after one sync."""
    db = open_database(spark, tables_dir, _ALL)
    jobs.sync_tables(db, at, purge=purge)
    return db.read("fact_stock_prices")


def purge_buffer(spark: SparkSession, tables_dir: str, at: dt.datetime = CLOCK) -> DataFrame:
    """The buffer prices after a sync with purge (the purge follows the warehouse write)."""
    db = open_database(spark, tables_dir, _ALL)
    jobs.sync_tables(db, at, purge=True)
    return db.read("buf_stock_prices")


def resume_sync_tables(spark: SparkSession, tables_dir: str, at: dt.datetime = CLOCK,
                       purge: bool = False) -> DataFrame:
    """A sync stopped after the dimension, restarted and stopped after the price append, then finished."""
    db = open_database(spark, tables_dir, _ALL)
    for stop in ("dimension", "fact_stock_prices:append"):
        try:
            jobs.sync_tables(db, at, purge=purge, on_step=_stop_at(stop))
        except StopJob:
            pass
    jobs.sync_tables(db, at, purge=purge)
    return db.read("fact_stock_prices")


def replay_daily_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every landed day in order, each followed by a purging sync; the final prices."""
    db = open_database(spark, tables_dir, _ALL)
    jobs.replay_days(db, landed(spark, tables_dir))
    return db.read("fact_stock_prices").select(*PRICE_COLUMNS)


def replay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each daily sync of the replay copied, replaced and lost, for both fact tables."""
    reports = jobs.replay_days(open_database(spark, tables_dir, _ALL), landed(spark, tables_dir))
    return reports.select("load_date", "table_name", "mark", "copied_rows", "overlap_timestamps", "replaced_rows", "lost_rows")


def repair_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the price history; returns what became of every row."""
    db = open_database(spark, tables_dir, ["fact_stock_prices", "dim_stocks"])
    jobs.repair_prices(db)
    kept = db.read("fact_stock_prices").withColumn("fate", F.lit(history.KEPT))
    return kept.unionByName(db.read("quarantined_prices")).select(
        "fact_id", "symbol", F.to_date("extracted_at").alias("trade_date"), "fate")
