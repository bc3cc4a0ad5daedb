"""The load jobs: daily ingest into the buffer and buffer-to-warehouse sync.

Both jobs work on the tables of a :class:`~tradewind.sources.database.Database`.
Each step computes the next rows of some partitions and replaces them, so a job
stopped after any step and started again reaches the same tables as one clean
run (no row doubled, none lost). ``on_step`` is called with the name of each
finished step, which lets callers log progress or stop a job on purpose.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.operators import history, maintain, validate
from tradewind.sources import feeds
from tradewind.sources.database import Database
from tradewind.sources.tables import stored

BUFFER_TABLES = ["buf_dim_stocks", "buf_stock_prices", "buf_sector_indices"]
WAREHOUSE_TABLES = ["dim_stocks", "fact_stock_prices", "fact_sector_indices"]
FACT_PAIRS = [("fact_stock_prices", "buf_stock_prices"), ("fact_sector_indices", "buf_sector_indices")]

StepHook = Callable[[str], None] | None


@dataclass
class Landed:
    """Landed replies: trade-summary pages, sector replies, company replies."""
    trade_pages: DataFrame
    sector_pages: DataFrame
    company_replies: DataFrame


@dataclass
class Checked:
    """Checked quotes and sector entries, the runs with their gate decision, and the usable company replies."""
    quotes: DataFrame
    sectors: DataFrame
    runs: DataFrame
    company: DataFrame


def _step(hook: StepHook, name: str) -> None:
    if hook is not None:
        hook(name)


def check_landed(landed: Landed, days: Iterable[dt.date] | None = None) -> Checked:
    """Parse and check the replies fetched on ``days`` (all by default) once, and store the checked records."""
    feeds.allow_duplicate_keys(landed.trade_pages.sparkSession)

    def chosen(pages: DataFrame) -> DataFrame:
        return pages if days is None else pages.where(F.to_date("fetched_at").isin(list(days)))
    trade, sector = chosen(landed.trade_pages), chosen(landed.sector_pages)
    quotes = stored(validate.checked_quotes(trade), "checked-quotes")
    sectors = stored(validate.checked_sectors(sector), "checked-sectors")
    runs = stored(validate.gate_checked(quotes, sectors, trade, sector), "runs")
    return Checked(quotes, sectors, runs, feeds.read_company_info(chosen(landed.company_replies)))


def latest_runs(runs: DataFrame) -> DataFrame:
    """The last of the runs on each day: ``day`` and ``fetched_at``."""
    return runs.groupBy(F.to_date("fetched_at").alias("day")).agg(F.max("fetched_at").alias("fetched_at"))


def of_runs(records: DataFrame, runs: DataFrame) -> DataFrame:
    return records.join(runs.select("fetched_at"), "fetched_at", "left_semi")


def load_runs(db: Database, table: str, records: DataFrame, runs: DataFrame) -> list[dt.date]:
    """Replace the days of the chosen runs, one a day, by the records of those runs; returns the days."""
    days = [r["day"] for r in runs.select("day").orderBy("day").collect()]
    as_rows = maintain.quotes_as_prices if table == "buf_stock_prices" else maintain.sectors_as_facts
    if days:
        db.replace_dates(table, as_rows(of_runs(records, runs)), days)
    return days


def company_refresh(checked: Checked, quotes: DataFrame, force: bool) -> DataFrame:
    """The company replies that the runs of ``quotes`` apply: those of Fridays, or of all days when forced.

    Only symbols quoted on the day of the reply count; ``refreshed_at`` is the last run that quotes them.
    """
    due = quotes if force else quotes.where(maintain.is_friday("fetched_at"))
    symbols = due.groupBy("symbol", F.to_date("fetched_at").alias("day")).agg(F.max("fetched_at").alias("refreshed_at"))
    return checked.company.withColumn("day", F.to_date("fetched_at")).join(symbols, ["symbol", "day"])


def ingest_days(db: Database, checked: Checked, days: Iterable[dt.date], force: bool = False,
                on_step: StepHook = None) -> list[dt.date]:
    """Load the accepted runs of some days into the buffer, with the result of loading them in fetch order.

    A rejected run writes nothing. All accepted runs upsert their symbols
    (clocked at their fetch time) and, on a Friday or when forced, refresh company
    information from the day's replies; the last one of a day then replaces the
    day's prices and sectors. Returns the days that have an accepted run.
    """
    db.declare(BUFFER_TABLES)
    accepted = checked.runs.where("accepted").where(F.to_date("fetched_at").isin(list(days)))
    runs = stored(latest_runs(accepted), "latest-runs")
    if runs.isEmpty():
        return []
    quotes = of_runs(checked.quotes, accepted)
    dim = maintain.upsert_runs(db.read("buf_dim_stocks"), quotes)
    db.overwrite("buf_dim_stocks", maintain.apply_company_info(dim, company_refresh(checked, quotes, force)))
    _step(on_step, "symbols")
    loaded = load_runs(db, "buf_stock_prices", quotes, runs)
    _step(on_step, "prices")
    load_runs(db, "buf_sector_indices", checked.sectors, runs)
    _step(on_step, "sectors")
    return loaded


def load_valid_records(db: Database, landed: Landed, on_step: StepHook = None) -> None:
    """Load the valid records of every day's last readable run and set the others aside with their reasons.

    One invalid record costs only itself: the run's other records load. A day
    whose last run has no valid quote ends empty, and a day without a readable page keeps
    its rows. Sector entries follow the same rule with their own replies.
    """
    db.declare([*BUFFER_TABLES, "rejected_records"])
    checked = check_landed(landed)
    rejected = validate.rejected_of(checked.quotes, checked.sectors, landed.trade_pages, landed.sector_pages)
    db.overwrite("rejected_records", rejected)
    _step(on_step, "rejected")
    for table, records, pages in (("buf_stock_prices", checked.quotes, landed.trade_pages),
                                  ("buf_sector_indices", checked.sectors, landed.sector_pages)):
        runs = stored(latest_runs(feeds.parsed_pages(pages).where("doc is not null")), "readable-runs")
        valid = records.where(F.size("errors") == 0)
        if table == "buf_stock_prices":
            db.overwrite("buf_dim_stocks", maintain.upsert_runs(db.read("buf_dim_stocks"), of_runs(valid, runs)))
            _step(on_step, "symbols")
        load_runs(db, table, valid, runs)
        _step(on_step, table)


def sync_report(db: Database, fact: str, batch: DataFrame, mark: dt.datetime | None, source: DataFrame,
                at: dt.datetime, purge: bool) -> DataFrame:
    """One row: what the sync of ``fact`` copies, what it replaces, and what its purge loses."""
    stamps = maintain.distinct_timestamps(batch)
    days = batch.select(F.to_date("extracted_at")).distinct()
    replaced = db.read(fact, [r[0] for r in days.collect()]).join(stamps, "extracted_at", "left_semi")
    lost = maintain.lost_rows(source, mark, not purge or batch.isEmpty())
    sets = {"copied_rows": batch, "overlap_timestamps": stamps, "replaced_rows": replaced, "lost_rows": lost}
    counted = reduce(DataFrame.union, [rows.select(F.lit(name).alias("counted")) for name, rows in sets.items()])
    return counted.agg(*[F.count_if(F.col("counted") == name).alias(name) for name in sets]).select(
        F.lit(at).cast("timestamp_ntz").alias("synced_at"), F.lit(fact).alias("table_name"),
        F.lit(mark).cast("timestamp_ntz").alias("mark"), *sets)


def copy_increment(db: Database, fact: str, buf: str, at: dt.datetime, purge: bool) -> dt.datetime | None:
    """Copy the buffer rows from the warehouse's latest timestamp on; returns the newest one copied.

    Dates are replaced oldest first, so that a stop between them leaves a mark from
    which the next sync goes on. The report of a sync is written once, before its rows.
    """
    mark = maintain.mark_of(db.latest(fact))
    source = db.read(buf)
    batch = maintain.extract_increment(source, mark)
    done = (F.col("synced_at") == F.lit(at)) & (F.col("table_name") == fact)
    if db.read("sync_reports").where(done).isEmpty():
        db.append("sync_reports", sync_report(db, fact, batch, mark, source, at, purge))
    for day in [d for d in db.dates(buf) if mark is None or d >= mark.date()]:
        rows = batch.where(F.to_date("extracted_at") == F.lit(day))
        db.overwrite(fact, maintain.replace_overlap(db.read(fact, [day]), rows))
    return maintain.mark_of(batch)


def purge_through(db: Database, table: str, top: dt.datetime) -> None:
    """Delete the rows stamped at or before ``top``: whole earlier dates, and the older rows of its own date."""
    day = top.date()
    db.replace_dates(table, maintain.purge_buffer(db.read(table, [day]), top), [d for d in db.dates(table) if d <= day])


def sync_tables(db: Database, at: dt.datetime, purge: bool = False, on_step: StepHook = None) -> None:
    """Merge the dimension, then copy prices and sectors by high-water mark.

    For each fact table the batch is the buffer rows at or after the
    warehouse's greatest extraction time (all rows when it is empty);
    warehouse rows sharing an exact timestamp with the batch are replaced by
    it. Only the extraction dates of the batch are rewritten. With ``purge``
    the buffer is purged afterwards, up to each batch's newest row. The table
    ``sync_reports`` tells what was copied, replaced and lost to the purge.
    """
    db.declare([*BUFFER_TABLES, *WAREHOUSE_TABLES, "sync_reports"])
    db.overwrite("dim_stocks", maintain.sync_dimension(db.read("dim_stocks"), db.read("buf_dim_stocks"), at))
    _step(on_step, "dimension")
    tops = {}
    for fact, buf in FACT_PAIRS:
        tops[buf] = copy_increment(db, fact, buf, at, purge)
        _step(on_step, f"{fact}:append")
    for buf, top in tops.items() if purge else []:
        if top is not None:
            purge_through(db, buf, top)
            _step(on_step, f"{buf}:purge")


def replay_days(db: Database, landed: Landed) -> DataFrame:
    """Ingest every landed day in order, each followed by a purging sync; returns the sync reports by ``load_date``."""
    db.declare(["sync_reports"])
    checked = check_landed(landed)
    days = stored(landed.trade_pages.groupBy(F.to_date("fetched_at").alias("load_date"))
                  .agg((F.max("fetched_at") + F.expr("interval 1 hour")).alias("synced_at")), "days")
    for day, clock in days.orderBy("load_date").collect():
        ingest_days(db, checked, [day])
        sync_tables(db, clock, purge=True)
    return db.read("sync_reports").join(days, "synced_at")


def repair_prices(db: Database, on_step: StepHook = None) -> None:
    """Leave one price row for each listing and session, and set all others aside with their reason.

    Rows go to ``quarantined_prices`` before they leave the history, each once, so a stopped
    repair can run again. A repaired history stays as it is.
    """
    db.declare(["fact_stock_prices", "dim_stocks", "quarantined_prices"])
    fates = stored(history.price_fates(db.read("fact_stock_prices"), db.read("dim_stocks")), "price-fates")
    kept = fates.where(F.col("fate") == history.KEPT)
    aside = fates.where(F.col("fate") != history.KEPT)
    db.append("quarantined_prices", aside.join(db.read("quarantined_prices").select("fact_id"), "fact_id", "left_anti"))
    _step(on_step, "quarantine")
    db.replace_dates("fact_stock_prices", kept, db.dates("fact_stock_prices"))
