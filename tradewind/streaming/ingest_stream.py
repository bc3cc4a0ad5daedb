"""Streaming daily ingest: landed pages are consumed as they arrive.

The trade-summary and sector feeds are read as file streams and merged. A
micro-batch only tells which days have new pages: each such day is loaded again
from everything that has landed for it, in fetch order. So a run whose pages
arrive in several micro-batches is gated and loaded whole, a late older run
never replaces a newer one, and a batch replayed after a failure changes
nothing. The store records the loaded runs, so that a day is emptied when a
later page makes its only run invalid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind import schemas
from tradewind.plans import jobs, loads
from tradewind.session import new_work_dir
from tradewind.sources.database import Database
from tradewind.sources.tables import scan_table

#: Buffer tables, and where their rows from before the stream are kept.
EARLIER = {"buf_stock_prices": "earlier_stock_prices", "buf_sector_indices": "earlier_sector_indices"}


def landed_stream(spark: SparkSession, trade_path: str, sector_path: str) -> DataFrame:
    """Both landed feeds as one stream of pages, tagged with their feed."""
    trade = spark.readStream.schema(schemas.FEED_PAGES).parquet(trade_path).withColumn("feed", F.lit("quote"))
    sector = spark.readStream.schema(schemas.FEED_PAGES).parquet(sector_path).withColumn("feed", F.lit("sector"))
    return trade.unionByName(sector)


def apply_pages(db: Database, pages: DataFrame, trade_path: str, sector_path: str, company: DataFrame) -> None:
    """Load every day that ``pages`` touches from the whole landing folders.

    The rows that a day had before the stream first loads it are kept. They come back if a
    later page makes the day's only run invalid.
    """
    spark = db.spark
    db.declare([*jobs.BUFFER_TABLES, *EARLIER.values(), "streamed_days"])
    landed = jobs.Landed(spark.read.schema(schemas.FEED_PAGES).parquet(trade_path),
                         spark.read.schema(schemas.FEED_PAGES).parquet(sector_path), company)
    days = {r[0] for r in pages.select(F.to_date("fetched_at")).distinct().collect()}
    checked = jobs.check_landed(landed, days)
    accepted = {r["day"] for r in jobs.latest_runs(checked.runs.where("accepted")).collect()}
    loaded_before = {r["day"] for r in db.read("streamed_days").collect()}
    new = sorted(accepted - loaded_before)
    if new:
        for table, earlier in EARLIER.items():
            db.replace_dates(earlier, db.read(table, new), new)
        db.append("streamed_days", spark.createDataFrame([(day,) for day in new], schemas.STREAMED_DAYS))
    jobs.ingest_days(db, checked, days)
    revoked = (days & loaded_before) - accepted
    for table, earlier in EARLIER.items() if revoked else []:
        db.replace_dates(table, db.read(earlier, revoked), revoked)


def run_stream(db: Database, trade_path: str, sector_path: str, company: DataFrame, checkpoint: str) -> None:
    """Consume everything landed so far (``availableNow``) and stop."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        apply_pages(db, batch, trade_path, sector_path, company)

    query = (landed_stream(db.spark, trade_path, sector_path).writeStream
             .foreachBatch(each_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def land_pages(spark: SparkSession, tables_dir: str, root: str) -> tuple[str, str]:
    """Drop the landed feed tables into two landing folders, as a fetcher would."""
    folders = []
    for name in ("feed_trade_summary", "feed_sectors"):
        folder = f"{root}/landing/{name}"
        scan_table(spark, tables_dir, name).write.mode("errorifexists").parquet(folder)
        folders.append(folder)
    return folders[0], folders[1]


def stream_ingest_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed feeds into a buffer started from the given tables; all buffer prices."""
    root = new_work_dir(spark, "stream")
    db = loads.open_database(spark, tables_dir, jobs.BUFFER_TABLES)
    company = scan_table(spark, tables_dir, "feed_company_info")
    trade_folder, sector_folder = land_pages(spark, tables_dir, root)
    run_stream(db, trade_folder, sector_folder, company, f"{root}/checkpoint")
    return db.read("buf_stock_prices").select(*loads.PRICE_COLUMNS)
