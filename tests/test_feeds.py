"""Parsing and validation of landed replies, rule by rule."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from tables import write_tables
from tradewind.plans import feeds as P

RUN = dt.datetime(2026, 5, 4, 14, 42)
GOOD = {"symbol": " AAA.N0000 ", "name": "Alder Mills", "price": 104.0, "open": 101.0, "high": 105.0,
        "low": 101.0, "previousClose": 100.0, "sharevolume": 3000, "turnover": 312000.0, "tradevolume": 30,
        "percentageChange": 4.0}


def _quote(**change):
    q = dict(GOOD)
    for k, v in change.items():
        if v is _DROP:
            q.pop(k, None)
        else:
            q[k] = v
    return q


_DROP = object()

# Made-up quote variants; each row of the page tests one rule.
VARIANTS = [
    ({}, None, {}),
    ({"low": 110}, None, {"low": 105.0}),
    ({"price": "104.5"}, None, {"price": 104.5}),
    ({"sharevolume": 3000.0}, None, {"volume": 3000}),
    ({"sharevolume": _DROP, "volume": 7}, None, {"volume": 7}),
    ({"volume": 7}, None, {"volume": 3000}),
    ({"symbol": "\taaa.n0000"}, None, {"symbol": "aaa.n0000"}),
    ({"price": 0}, ["price"], {}),
    ({"low": -1}, ["low"], {}),
    ({"sharevolume": 2.5}, ["volume"], {}),
    ({"symbol": 12}, ["symbol"], {}),
    ({"open": _DROP, "previousClose": None}, None, {"open_price": None, "prev_close": None}),
    ({"percentageChange": "abc"}, ["change_percentage"], {}),
    ({"tradevolume": _DROP, "turnover": None}, ["trade_count", "turnover"], {}),
]


@pytest.fixture(scope="module")
def landed(spark):
    page = {"reqTradeSummery": [_quote(**v[0]) for v in VARIANTS]}
    sectors = [{"name": " Materials ", "indexCode": "MAT", "indexValue": 1510.2, "sectorTurnoverToday": None,
                "sectorVolumeToday": 90000, "percentage": 1.0},
               {"name": "Banking", "indexValue": None},
               {"name": "Energy", "indexValue": "12.5", "sectorVolumeToday": None, "percentage": None},
               {"indexValue": 1.0}]
    info = [
        (0, "AAA.N0000", RUN, 200, json.dumps({"reqSymbolInfo": {"isin": "XX0000000001", "marketCap": "1.2E10",
                                                                "quantityIssued": 120000000},
                                              "reqSymbolBetaInfo": {"triASIBetaValue": 0.9}})),
        (1, "BBB.N0000", RUN, 200, json.dumps({"reqSymbolInfo": {"isin": "XX2"}})),
        (2, "CCC.N0000", RUN, 200, json.dumps({"reqSymbolInfo": None})),
        (3, "DDD.N0000", RUN, 404, json.dumps({"error": "not found"})),
        (4, "EEE.N0000", RUN, 200, "<html>oops</html>"),
        (4, "EEE.N0000", RUN, 200, "<html>oops</html>"),
    ]
    trade_pages = [(0, RUN, json.dumps(page)), (0, RUN, json.dumps(page)), (1, RUN, "{}"),
                   # Made-up unreadable pages: truncated text and a bare NaN.
                   (2, RUN + dt.timedelta(hours=1), '{"reqTradeSummery": [{"symbol": "X'),
                   (3, RUN + dt.timedelta(hours=2), '{"reqTradeSummery": [{"price": NaN}]}')]
    sector_pages = [(0, RUN, json.dumps(sectors)), (1, RUN + dt.timedelta(hours=3), json.dumps(sectors[:1]))]
    catalog = [(" abc.n0000 ", " Alder ", " Materials "), ("AB", "x", None), ("A" * 21, "y", "S"),
               ("GOOD.N0000", "  ", "S")]
    return write_tables(spark, {"feed_trade_summary": trade_pages, "feed_sectors": sector_pages,
                                "feed_company_info": info, "listing_catalog": catalog})


def test_quote_rules(spark, landed):
    rows = {r["position"]: r for r in P.validate_quotes(spark, landed).collect()}
    assert len(rows) == len(VARIANTS)
    for pos, (_, errors, values) in enumerate(VARIANTS):
        r = rows[pos]
        assert r["errors"] == (errors or []), (pos, r["errors"])
        for col, value in values.items():
            assert r[col] == value, (pos, col, r[col])
        if not errors:
            assert r["extracted_at"] == RUN
    assert rows[0]["symbol"] == "AAA.N0000" and rows[0]["volume"] == 3000 and rows[0]["trade_count"] == 30


def test_parse_counts_each_landing_once(spark, landed):
    assert P.parse_trade_summary(spark, landed).count() == len(VARIANTS)
    assert P.parse_sector_indices(spark, landed).count() == 5


def test_sector_rules(spark, landed):
    rows = {(r["landing_id"], r["position"]): r for r in P.validate_sectors(spark, landed).collect()}
    first = rows[(0, 0)]
    assert (first["index_name"], first["sector_turnover"], first["sector_volume"], first["errors"]) == (
        "Materials", 0.0, 90000, [])
    banking = rows[(0, 1)]
    assert (banking["index_value"], banking["sector_volume"], banking["change_percentage"],
            banking["index_code"], banking["errors"]) == (0.0, 0, 0.0, None, [])
    energy = rows[(0, 2)]
    assert (energy["index_value"], energy["sector_volume"], energy["errors"]) == (12.5, None, ["change_percentage"])
    assert rows[(0, 3)]["errors"] == ["index_name"]


def test_company_info_rules(spark, landed):
    got = {r["symbol"]: r for r in P.parse_company_info(spark, landed).collect()}
    assert set(got) == {"AAA.N0000", "BBB.N0000"}
    a = got["AAA.N0000"]
    assert (a["isin"], a["market_cap"], a["issued_quantity"], a["beta_value"]) == (
        "XX0000000001", 1.2e10, 120000000, 0.9)
    b = got["BBB.N0000"]
    assert (b["isin"], b["market_cap"], b["beta_value"]) == ("XX2", None, None)


def test_gate_and_quarantine(spark, landed):
    runs = {r["fetched_at"]: r for r in P.gate_runs(spark, landed).collect()}
    first = runs[RUN]
    assert (first["quote_records"], first["invalid_quotes"], first["invalid_sectors"], first["unreadable_pages"],
            first["accepted"]) == (len(VARIANTS), 6, 2, 0, False)
    assert runs[RUN + dt.timedelta(hours=1)]["unreadable_pages"] == 1
    assert runs[RUN + dt.timedelta(hours=3)]["accepted"] is True
    rejected = P.quarantine_invalid_records(spark, landed).collect()
    pages = sorted(r["landing_id"] for r in rejected if r["position"] is None)
    assert pages == [2, 3]
    assert all(r["errors"] == ["payload"] for r in rejected if r["position"] is None)
    assert sum(1 for r in rejected if r["feed"] == "quote" and r["position"] is not None) == 6


def test_listing_records(spark, landed):
    rows = sorted((tuple(r) for r in P.validate_stock_records(spark, landed).collect()), key=str)
    assert ("ABC.N0000", "Alder", "Materials", []) in rows
    assert (None, "x", None, ["symbol"]) in rows
    assert (None, "y", "S", ["symbol"]) in rows
    assert ("GOOD.N0000", None, "S", ["name"]) in rows


def test_odd_tables_validate(spark, data_root):
    odd = os.path.join(data_root, "odd")
    quotes = P.validate_quotes(spark, odd)
    assert quotes.count() == P.parse_trade_summary(spark, odd).count()
    assert P.gate_runs(spark, odd).where("not accepted").count() >= 1
