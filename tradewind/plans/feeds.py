"""Feed queries: parsing, validation, run gating, quarantine and audits.

Each function takes a Spark session and the folder holding the landed and
warehouse tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradewind.operators import validate
from tradewind.session import new_work_dir
from tradewind.sources import feeds
from tradewind.sources.tables import scan_table


def _pages(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    feeds.allow_duplicate_keys(spark)
    return scan_table(spark, tables_dir, name)


def parse_trade_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per quote element of the landed trade-summary pages."""
    return feeds.read_trade_summary(_pages(spark, tables_dir, "feed_trade_summary"))


def parse_sector_indices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per sector element of the landed sector replies."""
    return feeds.read_sector_indices(_pages(spark, tables_dir, "feed_sectors"))


def parse_company_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISIN, market cap, issued quantity and beta per usable company reply."""
    return feeds.read_company_info(_pages(spark, tables_dir, "feed_company_info"))


def validate_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed quote typed, cleaned and checked, with the names of failed fields."""
    return validate.checked_quotes(_pages(spark, tables_dir, "feed_trade_summary"))


def validate_sectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed sector entry typed, defaulted and checked."""
    return validate.checked_sectors(_pages(spark, tables_dir, "feed_sectors"))


def validate_stock_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing catalog rows checked against the listing rules."""
    return validate.validate_stock_records(scan_table(spark, tables_dir, "listing_catalog"))


def gate_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch run: record counts and whether the whole run may load."""
    return validate.gate_runs(_pages(spark, tables_dir, "feed_trade_summary"),
                              _pages(spark, tables_dir, "feed_sectors"))


def quarantine_invalid_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rejected items to a quarantine table and return it.

    The valid quotes and sector entries of every run are passed on: they are
    written beside it as the tables ``valid_quotes`` and ``valid_sectors``.
    """
    rejected = validate.quarantine_records(_pages(spark, tables_dir, "feed_trade_summary"),
                                           _pages(spark, tables_dir, "feed_sectors"))
    return write_quarantine(rejected, *valid_records(spark, tables_dir), new_work_dir(spark, "quarantine"))


def write_quarantine(rejected: DataFrame, quotes: DataFrame, sectors: DataFrame, folder: str) -> DataFrame:
    """Write rejected items and valid records as three tables under ``folder``; returns the rejected ones."""
    for name, rows in (("valid_quotes", quotes), ("valid_sectors", sectors), ("rejected", rejected)):
        rows.write.parquet(f"{folder}/{name}")
    return rejected.sparkSession.read.parquet(f"{folder}/rejected")


def valid_records(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Valid quotes and valid sector entries, whatever the rest of their run."""
    q = validate.checked_quotes(_pages(spark, tables_dir, "feed_trade_summary"))
    s = validate.checked_sectors(_pages(spark, tables_dir, "feed_sectors"))
    return validate.gate_batch(q, "quarantine")[0], validate.gate_batch(s, "quarantine")[0]


def audit_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, reference, not-null and length violations of the warehouse tables."""
    return validate.audit_constraints(scan_table(spark, tables_dir, "dim_stocks"),
                                      scan_table(spark, tables_dir, "fact_stock_prices"),
                                      scan_table(spark, tables_dir, "fact_sector_indices"))
