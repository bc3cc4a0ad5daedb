"""Load and feed queries on small tables made up for the tests, and against reference SQL."""

from __future__ import annotations

import datetime as dt
import json

from compare import assert_same
from pyspark.sql import functions as F

from tradewind import schemas
from tradewind.operators import maintain, validate
from tradewind.plans import learn, loads, loads_sql
from tradewind.sources import feeds

AT = dt.datetime(2026, 4, 1, 15)


def _table(spark, name, rows):
    return spark.createDataFrame(rows, schemas.TABLES[name])


def _dim(symbol, name="n", sector=None, isin=None):
    return (symbol, name, sector, isin, None, None, None, AT)


def test_assigned_sectors_match_reference_sql(spark, sf001):
    assert assert_same(loads.assign_sectors(spark, sf001), loads_sql.ASSIGNED_SECTORS_SQL, sf001) > 0


def test_sector_spellings_and_catalog(spark):
    indices = _table(spark, "fact_sector_indices", [(k, n, None, 1.0, 1.0, 1, 0.0, AT) for k, n in enumerate(
        ["Banks", "BANKS", "banks ", "Food", "Food", "Unknown things"])])
    dims = _table(spark, "dim_stocks", [_dim(*r) for r in [
        ("A", "n", "banks "), ("B", "n", " bAnks\t"), ("C", "n", "Banks"), ("D", "n", None), ("E", "n", " unknown"), ("F", "n", "Mining"),
        ("G", "n", ""), ("H", "n", None)]])
    catalog = _table(spark, "listing_catalog", [("D", "x", "FOOD"), ("D", "x", "FOOD"), ("E", "x", "Banks"), ("F", "x", "Food"),
                                                ("G", "x", "Mining"), ("h", "x", "Food"), ("Z", "x", "Food")])
    once = maintain.assign_sectors(dims, catalog, indices)
    want = {"A": "banks ", "B": "BANKS", "C": "Banks", "D": "Food", "E": "Banks", "F": "Mining", "G": "", "H": None}
    assert {r["symbol"]: r["sector"] for r in once.collect()} == want and once.count() == len(want)
    assert sorted(map(tuple, maintain.assign_sectors(once, catalog, indices).collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)


def test_fractional_quantities_are_rounded(spark):
    feeds.allow_duplicate_keys(spark)
    given = [10.5, -10.5, "1.2E3", 2.4, None, "7.5", 9223372036854775807, 9223372036854775808, 1e30, "many", True]
    rows = [(k, f"S{k}", AT, 200, json.dumps({"reqSymbolInfo": {"quantityIssued": q}})) for k, q in enumerate(given)]
    found = {r["landing_id"]: r["issued_quantity"] for r in feeds.read_company_info(_table(spark, "feed_company_info", rows)).collect()}
    assert found == {0: 11, 1: -11, 2: 1200, 3: 2, 4: None, 5: 8, 6: 9223372036854775807}


def test_every_constraint_is_audited(spark):
    def price(fact_id, symbol, value=1.0, at=AT):
        return (fact_id, symbol, value, None, None, None, None, 1, 1.0, 1, 0.0, at)
    dims = [_dim("A"), _dim("A"), _dim("B", None, "s" * 101, "i" * 21), _dim("C" * 21, "n" * 256)]
    prices = [price(1, "A"), price(1, "X"), price(2, "X", None), price(3, None, 1.0, None), price(4, "L" * 21)]
    indices = [(1, None, "c" * 21, 1.0, 1.0, 1, 0.0, AT), (2, "x" * 101, None, 1.0, 1.0, 1, 0.0, None), (2, "y", None, 1.0, 1.0, 1, 0.0, AT)]
    found = validate.audit_constraints(_table(spark, "dim_stocks", dims), _table(spark, "fact_stock_prices", prices),
                                       _table(spark, "fact_sector_indices", indices)).collect()
    assert sorted(map(tuple, found)) == sorted([
        ("dim_stocks", "duplicate_key", "symbol", "A", 2), ("fact_stock_prices", "duplicate_key", "fact_id", "1", 2),
        ("fact_sector_indices", "duplicate_key", "sector_id", "2", 2),
        ("fact_stock_prices", "unknown_symbol", "symbol", "X", 2), ("fact_stock_prices", "unknown_symbol", "symbol", "L" * 21, 1),
        ("dim_stocks", "null_required", "name", "B", 1), ("fact_stock_prices", "null_required", "price", "2", 1),
        ("fact_stock_prices", "null_required", "extracted_at", "3", 1), ("fact_sector_indices", "null_required", "index_name", "1", 1),
        ("fact_sector_indices", "null_required", "extracted_at", "2", 1),
        ("dim_stocks", "too_long", "symbol", "C" * 21, 1), ("dim_stocks", "too_long", "name", "C" * 21, 1),
        ("dim_stocks", "too_long", "sector", "B", 1), ("dim_stocks", "too_long", "isin", "B", 1),
        ("fact_stock_prices", "too_long", "symbol", "4", 1), ("fact_sector_indices", "too_long", "index_name", "2", 1),
        ("fact_sector_indices", "too_long", "index_code", "1", 1)])


def test_row_counts_name_every_set(spark, sf0001):
    counts = {r["set_name"]: r["row_count"] for r in learn.row_counts(spark, sf0001).collect()}
    split = {r["split"]: r["count"] for r in learn.split_by_date(spark, sf0001).groupBy("split").count().collect()}
    assert counts == {"price_increment": loads.extract_increment(spark, sf0001).count(),
                      "sector_increment": counts["sector_increment"], "price_lost": loads.lost_buffer_rows(spark, sf0001).count(),
                      "train": split["train"], "test": split["test"]}
    stamps = loads.overlap_timestamps(spark, sf0001).where(F.col("table_name") == "fact_sector_indices").count()
    assert counts["sector_increment"] >= stamps > 0
