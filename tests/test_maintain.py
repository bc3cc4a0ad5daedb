"""Upserts, incremental loads, purges and restart safety of the load jobs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tradewind import schemas
from tradewind.operators import maintain
from tradewind.plans import jobs, loads

AT = dt.datetime(2026, 5, 8, 18, 0)
T1, T2, T3 = (dt.datetime(2026, 4, 24, 15, 0), dt.datetime(2026, 4, 27, 15, 0), dt.datetime(2026, 4, 28, 15, 0))
OLD = dt.datetime(2026, 1, 1)


def dim(spark, rows):
    return spark.createDataFrame(rows, schemas.DIM_STOCKS)


def d(symbol, name, sector="Unknown", isin=None, beta=None, updated=OLD):
    return (symbol, name, sector, isin, beta, None, None, updated)


def prices(spark, rows):
    return spark.createDataFrame([(i, "AAA.N0000", p, None, p, p, None, 1, 1.0, 1, 0.0, ts)
                                  for i, (ts, p) in rows], schemas.STOCK_PRICES)


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_seed_never_updates(spark):
    seeds = spark.createDataFrame([("A", "new", "S"), ("B", "b", "T"), ("B", "b", "T")], schemas.LISTING_CATALOG)
    out = maintain.seed_dimension(dim(spark, [d("A", "old")]), seeds, AT)
    assert _rows(out, "symbol", "name", "sector") == [("A", "old", "Unknown"), ("B", "b", "T")]


def test_upsert_changes_only_names_and_last_quote_wins(spark):
    quotes = spark.createDataFrame(
        [(0, 0, "A", "x"), (0, 1, "A", "y"), (1, 0, "B", "z"), (1, 1, "C", None)],
        "landing_id long, position int, symbol string, name string")
    out = maintain.upsert_symbols(dim(spark, [d("A", "old", "S")]), quotes, AT)
    got = {r["symbol"]: (r["name"], r["sector"], r["last_updated"]) for r in out.collect()}
    assert got == {"A": ("y", "S", OLD), "B": ("z", "Unknown", AT), "C": ("Unknown", "Unknown", AT)}


def test_company_info_overwrites_with_nulls(spark):
    info = spark.createDataFrame(
        [(0, "A", T1, None, None, None, None), (1, "Z", T1, "I", 1.0, 1, 1.0)],
        "landing_id long, symbol string, fetched_at timestamp_ntz, isin string, market_cap double, "
        "issued_quantity long, beta_value double")
    out = maintain.apply_company_info(dim(spark, [d("A", "a", beta=0.9)]), info, AT)
    r = out.collect()
    assert len(r) == 1 and r[0]["beta_value"] is None and r[0]["last_updated"] == AT


def test_sync_dimension_keeps_target_sector(spark):
    target = dim(spark, [d("A", "a", "S"), d("C", "c", "S")])
    source = dim(spark, [d("A", "a2", "T"), d("B", "b", "T")])
    got = {r["symbol"]: (r["name"], r["sector"], r["last_updated"])
           for r in maintain.sync_dimension(target, source, AT).collect()}
    assert got == {"A": ("a2", "S", AT), "B": ("b", "T", AT), "C": ("c", "S", OLD)}


def test_increment_overlap_purge_and_lost_rows(spark):
    target = prices(spark, [(1, (T1, 1.0)), (2, (T2, 2.0))])
    source = prices(spark, [(11, (T1, 9.0)), (12, (T2, 2.5)), (13, (T3, 3.0))])
    mark = maintain.mark_of(target)
    batch = maintain.extract_increment(source, mark)
    assert _rows(batch, "fact_id") == [(12,), (13,)]
    merged = maintain.replace_overlap(target, batch)
    assert _rows(merged, "extracted_at", "price") == [(T1, 1.0), (T2, 2.5), (T3, 3.0)]
    assert _rows(maintain.replace_overlap(merged, batch), "extracted_at", "price") == _rows(
        merged, "extracted_at", "price")
    assert maintain.purge_buffer(source, maintain.mark_of(batch)).count() == 0
    assert _rows(maintain.lost_rows(source, mark, batch.isEmpty()), "fact_id") == [(11,)]
    empty_target = target.where(F.lit(False))
    assert maintain.extract_increment(source, maintain.mark_of(empty_target)).count() == 3


def test_replace_day_with_empty_batch_empties_the_day(spark):
    fact = prices(spark, [(1, (T1, 1.0)), (2, (T2, 2.0))])
    out = maintain.replace_day(fact, fact.where(F.lit(False)), T2.date())
    assert _rows(out, "fact_id") == [(1,)]


def test_refresh_only_on_fridays(spark):
    quotes = spark.createDataFrame(
        [(dt.datetime(2026, 4, 10, 15), "A", []), (dt.datetime(2026, 4, 12, 15), "B", [])],
        "fetched_at timestamp_ntz, symbol string, errors array<string>")
    runs = spark.createDataFrame([(dt.datetime(2026, 4, 10, 15), True), (dt.datetime(2026, 4, 12, 15), True)],
                                 "fetched_at timestamp_ntz, accepted boolean")
    assert _rows(maintain.select_refresh_symbols(quotes, runs), "symbol") == [("A",)]
    assert _rows(maintain.select_refresh_symbols(quotes, runs, force=True), "symbol") == [("A",), ("B",)]


def test_runs_upsert_in_fetch_order(spark):
    quotes = spark.createDataFrame(
        [(0, 0, T1, "A", "x"), (1, 0, T2, "A", None), (2, 0, T2, "B", None), (3, 0, T3, "B", "z"), (4, 0, T2, "C", None)],
        "landing_id long, position int, fetched_at timestamp_ntz, symbol string, name string")
    start = dim(spark, [d("A", "old", "S")])
    one_by_one = start
    for at in (T1, T2, T3):
        one_by_one = maintain.upsert_symbols(one_by_one, quotes.where(F.col("fetched_at") == F.lit(at)), at)
    assert _rows(maintain.upsert_runs(start, quotes), "symbol", "name", "sector", "last_updated") == _rows(
        one_by_one, "symbol", "name", "sector", "last_updated")


def _snapshot(db):
    return {name: sorted((tuple(r) for r in db.read(name).collect()), key=repr)
            for name in jobs.BUFFER_TABLES + jobs.WAREHOUSE_TABLES + ["sync_reports"]}


@pytest.fixture(scope="module")
def clean_sync(spark, sf0001):
    db = loads.open_database(spark, sf0001, loads._ALL)
    jobs.sync_tables(db, AT, purge=True)
    return _snapshot(db)


def test_sync_matches_its_steps(spark, sf0001, clean_sync):
    want = {"fact_stock_prices": loads.replace_overlap, "fact_sector_indices": loads.sync_sector_facts}
    for table, step in want.items():
        assert clean_sync[table] == sorted(map(tuple, step(spark, sf0001).collect()), key=repr)
    counts = {r["set_name"]: r["row_count"] for r in loads.sync_counts(spark, sf0001).collect()}
    report = {r[1]: r[2:] for r in clean_sync["sync_reports"]}
    assert report["fact_stock_prices"][1] == counts["price_increment"]
    assert report["fact_stock_prices"][4] == counts["price_lost"]
    assert report["fact_sector_indices"][1] == counts["sector_increment"]


@pytest.mark.parametrize("day", [dt.date(2026, 4, 29), dt.date(2026, 5, 8)])
def test_ingest_stopped_after_any_step_equals_one_run(spark, sf0001, day):
    checked = jobs.check_landed(loads.landed(spark, sf0001), [day])

    def state(db):
        return {t: sorted((tuple(r) for r in db.read(t).collect()), key=repr) for t in jobs.BUFFER_TABLES}
    clean = loads.open_database(spark, sf0001, jobs.BUFFER_TABLES)
    jobs.ingest_days(clean, checked, [day], force=True)
    db = loads.open_database(spark, sf0001, jobs.BUFFER_TABLES)
    for stop in ("symbols", "prices", "sectors"):
        with pytest.raises(loads.StopJob):
            jobs.ingest_days(db, checked, [day], force=True, on_step=loads._stop_at(stop))
    jobs.ingest_days(db, checked, [day], force=True)
    assert state(db) == state(clean)
    stamps = {r["extracted_at"] for r in db.read("buf_stock_prices", [day]).collect()}
    assert len(stamps) == 1


def test_replay_reports_add_up(spark, sf0001):
    db = loads.open_database(spark, sf0001, loads._ALL)
    before = {t: db.read(t).count() for t, _ in jobs.FACT_PAIRS}
    reports = jobs.replay_days(db, loads.landed(spark, sf0001)).collect()
    assert len({(r["load_date"], r["table_name"]) for r in reports}) == len(reports) == 2 * len({r["load_date"] for r in reports})
    for table, _ in jobs.FACT_PAIRS:
        mine = [r for r in reports if r["table_name"] == table]
        assert before[table] + sum(r["copied_rows"] - r["replaced_rows"] for r in mine) == db.read(table).count()
    lost = loads.lost_buffer_rows(spark, sf0001).count()
    assert min(reports, key=lambda r: (r["load_date"], r["table_name"] != "fact_stock_prices"))["lost_rows"] == lost
