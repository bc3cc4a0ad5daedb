"""Declared schemas of the raw, buffer and warehouse tables.

Tables are read with these schemas and never inferred. Lengths that the
warehouse enforces are recorded in ``MAX_LENGTHS`` and audited separately,
since Spark strings carry no length.
"""

from __future__ import annotations

from pyspark.sql import types as T

DIM_STOCKS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("isin", T.StringType()),
    T.StructField("beta_value", T.DoubleType()),
    T.StructField("market_cap_total", T.DoubleType()),
    T.StructField("issued_quantity", T.LongType()),
    T.StructField("last_updated", T.TimestampNTZType()),
])

STOCK_PRICES = T.StructType([
    T.StructField("fact_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("open_price", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("prev_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("turnover", T.DoubleType()),
    T.StructField("trade_count", T.IntegerType()),
    T.StructField("change_percentage", T.DoubleType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
])

SECTOR_INDICES = T.StructType([
    T.StructField("sector_id", T.LongType()),
    T.StructField("index_name", T.StringType()),
    T.StructField("index_code", T.StringType()),
    T.StructField("index_value", T.DoubleType()),
    T.StructField("sector_turnover", T.DoubleType()),
    T.StructField("sector_volume", T.LongType()),
    T.StructField("change_percentage", T.DoubleType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
])

FEED_PAGES = T.StructType([
    T.StructField("landing_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])

FEED_COMPANY_INFO = T.StructType([
    T.StructField("landing_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("payload", T.StringType()),
])

LISTING_CATALOG = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("sector", T.StringType()),
])

# Days that the streaming ingest has loaded.
STREAMED_DAYS = T.StructType([T.StructField("day", T.DateType())])

# Landed records that were set aside, with the fields that failed.
REJECTED_RECORDS = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("landing_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("errors", T.ArrayType(T.StringType())),
])

# Price rows that a repair took out of the history, and why.
QUARANTINED_PRICES = T.StructType([*STOCK_PRICES.fields, T.StructField("fate", T.StringType())])

# What each sync did to each fact table.
SYNC_REPORTS = T.StructType([
    T.StructField("synced_at", T.TimestampNTZType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("mark", T.TimestampNTZType()),
    T.StructField("copied_rows", T.LongType()),
    T.StructField("overlap_timestamps", T.LongType()),
    T.StructField("replaced_rows", T.LongType()),
    T.StructField("lost_rows", T.LongType()),
])

# Every table the jobs read, by name.
TABLES = {
    "dim_stocks": DIM_STOCKS,
    "buf_dim_stocks": DIM_STOCKS,
    "fact_stock_prices": STOCK_PRICES,
    "buf_stock_prices": STOCK_PRICES,
    "fact_sector_indices": SECTOR_INDICES,
    "buf_sector_indices": SECTOR_INDICES,
    "feed_trade_summary": FEED_PAGES,
    "feed_sectors": FEED_PAGES,
    "feed_company_info": FEED_COMPANY_INFO,
    "listing_catalog": LISTING_CATALOG,
    "earlier_stock_prices": STOCK_PRICES,
    "earlier_sector_indices": SECTOR_INDICES,
    "streamed_days": STREAMED_DAYS,
    "rejected_records": REJECTED_RECORDS,
    "quarantined_prices": QUARANTINED_PRICES,
    "sync_reports": SYNC_REPORTS,
}

# Column length limits of the warehouse DDL (characters).
MAX_LENGTHS = {
    "dim_stocks": {"symbol": 20, "name": 255, "sector": 100, "isin": 20},
    "fact_stock_prices": {"symbol": 20},
    "fact_sector_indices": {"index_name": 100, "index_code": 20},
}

# NOT NULL columns of the warehouse DDL.
REQUIRED = {
    "dim_stocks": ["name"],
    "fact_stock_prices": ["price", "extracted_at"],
    "fact_sector_indices": ["index_name", "extracted_at"],
}

# Primary keys of the warehouse DDL.
KEYS = {
    "dim_stocks": "symbol",
    "fact_stock_prices": "fact_id",
    "fact_sector_indices": "sector_id",
}

DEFAULT_SECTOR = "Unknown"
