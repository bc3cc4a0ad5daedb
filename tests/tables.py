"""Build small warehouse tables for tests and write them as a folder of Parquet tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from tradewind import schemas

SECTOR = "Materials"


def write_tables(spark, tables: dict[str, list[tuple]], folder: str | None = None) -> str:
    folder = folder or tempfile.mkdtemp(prefix="tradewind-tables-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    for name in ("dim_stocks", "fact_stock_prices", "fact_sector_indices"):
        path = os.path.join(folder, f"{name}.parquet")
        if not os.path.exists(path):
            spark.createDataFrame([], schemas.TABLES[name]).write.parquet(path)
    return folder


def at(day: str, hour: int = 15, minute: int = 0) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2026-{day}") .replace(hour=hour, minute=minute)


def price_row(fact_id, symbol, day, price, open_, high, low, volume, change, turnover=312000.0,
              trades=30, prev_close=None, hour=15, minute=0):
    return (fact_id, symbol, float(price), None if open_ is None else float(open_), float(high), float(low),
            prev_close, volume, turnover, trades, float(change), at(day, hour, minute))


def sector_row(sector_id, day, change, turnover=1248000.0, name=SECTOR, hour=15, minute=0):
    return (sector_id, name, "MAT", 1500.0, turnover, 90000, float(change), at(day, hour, minute))


def dim_row(symbol, sector=SECTOR, cap=1.2e10, name="Alder Mills"):
    return (symbol, name, sector, None, 0.9, cap, None, dt.datetime(2026, 1, 1))
