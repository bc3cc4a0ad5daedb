"""Betas, macro signals, drift, price repair and listing states, against reference SQL and worked examples."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import duck, rows_of
from tables import at
from tradewind.operators import comovement, drift, history
from tradewind.plans import learn, loads, market_reports
from tradewind.plans import reports_sql as S


def near(value):
    return round(value, 8) + 0.0 if isinstance(value, float) else value


@pytest.mark.parametrize("query,sql", [
    (market_reports.index_betas, S.INDEX_BETAS_SQL), (market_reports.macro_filtered_signals, S.MACRO_FILTERED_SIGNALS_SQL),
    (learn.feature_drift, S.FEATURE_DRIFT_SQL), (loads.repair_price_history, S.PRICE_FATES_SQL)],
    ids=["betas", "macro", "drift", "repair"])
def test_matches_reference_sql(spark, sf001, query, sql):
    got = query(spark, sf001)
    want = duck(sf001).execute(sql)
    assert got.columns == [c[0] for c in want.description]
    plain = lambda rows: rows_of([near(v) for v in row] for row in rows)
    assert plain(got.collect()) == plain(want.fetchall())


def test_states_follow_quotes_and_replies(spark):
    first = spark.createDataFrame([("A", "Alder", "I1", 1.0, 5.0, 7)], "symbol string, name string, isin string, "
                                  "beta_value double, market_cap_total double, issued_quantity bigint")
    quotes = spark.createDataFrame(
        [("A", "Old", 1, 0, at("04-01")), ("A", "Alder", 1, 1, at("04-01")), ("A", None, 2, 0, at("04-02")),
         ("A", "Ash", 3, 0, at("04-03")), ("B", None, 2, 0, at("04-02")), ("B", "Birch", 4, 0, at("04-04"))],
        "symbol string, name string, landing_id bigint, position int, fetched_at timestamp_ntz")
    info = spark.createDataFrame(
        [("A", 9, at("04-03"), None, 6.0, 7, 1.0), ("A", 8, at("04-03"), "I0", 0.0, 0, 0.0), ("B", 5, at("04-01"), "I9", 1.0, 1, 1.0),
         ("B", 6, at("04-02"), None, None, None, None), ("B", 7, at("04-05"), "I2", 2.0, 2, 2.0), ("C", 1, at("04-05"), "I3", 1.0, 1, 1.0)],
        "symbol string, landing_id bigint, fetched_at timestamp_ntz, isin string, market_cap double, issued_quantity bigint, "
        "beta_value double")
    rows = history.listing_states(first, quotes, info).orderBy("symbol", "valid_from").collect()
    assert [tuple(r) for r in rows] == [
        ("A", None, at("04-03"), "Alder", "I1", 1.0, 5.0, 7), ("A", at("04-03"), None, "Ash", None, 1.0, 6.0, 7),
        ("B", at("04-02"), at("04-04"), "Unknown", None, None, None, None),
        ("B", at("04-04"), at("04-05"), "Birch", None, None, None, None),
        ("B", at("04-05"), None, "Birch", "I2", 2.0, 2.0, 2)]


def test_periods_of_a_listing_join_up(spark, sf0001):
    rows = loads.listing_history(spark, sf0001).orderBy("symbol", "valid_from").collect()
    assert {r["symbol"] for r in rows if r["valid_to"] is None} == {r["symbol"] for r in rows}
    for one, two in zip(rows, rows[1:]):
        assert one["valid_to"] == (two["valid_from"] if one["symbol"] == two["symbol"] else None)


def test_flat_changes_have_no_correlation(spark):
    day = lambda n: dt.date(2026, 4, n)
    own = spark.createDataFrame([("flat", day(1), 1.0), ("flat", day(2), 1.0), ("up", day(1), 1.0), ("up", day(2), 3.0),
                                 ("once", day(1), 1.0), (None, day(1), 1.0), (None, day(2), 2.0)],
                                "stock_symbol string, trade_date date, daily_change_pct double")
    index = spark.createDataFrame([("I", day(1), 0.0), ("I", day(2), 1.0), ("still", day(1), 0.1), ("still", day(2), 0.1),
                                   ("gap", day(1), float("nan")), ("gap", day(2), 1.0)],
                                  "sector_name string, trade_date date, sector_daily_return_pct double")
    assert sorted(map(tuple, comovement.index_betas(own, index).collect())) == [
        ("flat", "I", 2, 0.0, None), ("flat", "still", 2, None, None), ("up", "I", 2, 2.0, 1.0), ("up", "still", 2, None, None)]


def test_drift_is_one_when_a_day_lies_above_all_train_values(spark):
    rows = [(dt.date(2026, 4, d), t, x, x, x, x) for d, t, x in
            [(1, 0.5, 1.0), (2, 0.5, 2.0), (3, None, 9.0), (7, None, 3.0), (8, 0.5, 1.0), (8, None, 2.0), (9, None, 0.5), (9, None, 1.5)]]
    labelled = spark.createDataFrame(rows, "trade_date date, target double, sma_5 double, sma_20 double, "
                                           "volume_surge_ratio double, rolling_volatility_20d double")
    found = drift.feature_drift(labelled, dt.date(2026, 4, 7)).where("feature = 'sma_5'").orderBy("trade_date").collect()
    assert [(r["trade_date"].day, r["train_rows"], r["day_rows"], r["distance"]) for r in found] == [
        (7, 2, 1, 1.0), (8, 2, 2, 0.0), (9, 2, 2, 0.5)]
    assert drift.feature_drift(labelled, dt.date(2026, 4, 1)).isEmpty()


def test_rows_that_share_a_value_are_counted_together(spark):
    rows = spark.createDataFrame([("a", 1.0, 2), ("a", 1.0, 3), ("a", 1.001, 4), ("a", 2.0, 1)], "of string, value double, n bigint")
    found = drift.running_counts(rows, "n", ["of"], ("below", "up_to")).orderBy("value", "n").select("below", "up_to")
    assert [tuple(r) for r in found.collect()] == [(0, 5), (0, 5), (5, 9), (9, 10)]
