"""Chunked series windows equal plain per-key windows, whatever the chunk size."""

from __future__ import annotations

import datetime as dt
import re
from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import Window
from pyspark.sql import functions as F

from tradewind.operators import series


def _rows(spark):
    base = dt.datetime(2026, 1, 5, 9, 0)
    rows = []
    # One hot key with many rows per minute, a normal key, and NULL keys.
    for i in range(400):
        rows.append(("HOT", base + dt.timedelta(seconds=7 * i), i, float(i % 13) if i % 17 else None))
    for i in range(30):
        rows.append(("COLD", base + dt.timedelta(days=i), 1000 + i, float(i)))
    for i in range(9):
        rows.append((None, base + dt.timedelta(hours=i), 2000 + i, float(-i)))
    return spark.createDataFrame(rows, "k string, ts timestamp_ntz, id long, x double")


def _compute(df, w):
    return df.select("*", F.sum("x").over(w.rowsBetween(-4, 0)).alias("s5"),
                     F.avg("x").over(w.rowsBetween(-49, 0)).alias("a50"),
                     F.lag("x").over(w).alias("prev"), F.lead("x").over(w).alias("next"))


def test_chunked_equals_plain(spark):
    df = _rows(spark)
    order = [F.col("ts").asc(), F.col("id").asc()]
    plain = _compute(df, Window.partitionBy("k").orderBy(*order))
    want = sorted(tuple(r) for r in plain.select("id", "s5", "a50", "prev", "next").collect())
    for chunk in (51, 64, 1000):
        got = series.series_windows(df, ["k"], order, F.date_trunc("minute", "ts"), _compute,
                                    lookback=49, lookahead=1, chunk_rows=chunk)
        rows = sorted(tuple(r) for r in got.select("id", "s5", "a50", "prev", "next").collect())
        assert len(rows) == len(want)
        for a, b in zip(rows, want):
            assert a[0] == b[0]
            for x, y in zip(a[1:], b[1:]):
                assert (x is None and y is None) or abs(x - y) < 1e-9


def test_positions_are_dense_per_key(spark):
    df = _rows(spark)
    numbered, _ = series.number_series(df, ["k"], [F.col("ts"), F.col("id")], F.date_trunc("minute", "ts"))
    by_key = {}
    for r in numbered.select("k", series.POS).collect():
        by_key.setdefault(r["k"], []).append(r[series.POS])
    assert {k: sorted(v) for k, v in by_key.items()} == {k: list(range(len(v))) for k, v in by_key.items()}


def test_metrics_with_small_chunks_match(spark, sf001):
    from tradewind.operators import metrics
    from tradewind.sources.tables import scan_table
    prices = scan_table(spark, sf001, "fact_stock_prices")
    sectors = scan_table(spark, sf001, "fact_sector_indices")
    dim = scan_table(spark, sf001, "dim_stocks")
    cols = ["fact_id", "sector_id", "sma_50", "rolling_volatility_20d", "prev_close_val", "close_vs_sma_20"]
    big = metrics.stock_metrics(prices, sectors, dim).select(*cols)
    small = metrics.stock_metrics(prices, sectors, dim, chunk_rows=97).select(*cols)
    assert big.exceptAll(small).isEmpty() and small.exceptAll(big).isEmpty()


def test_rows_are_dealt_out_once(spark):
    df = _rows(spark)
    got = series.series_windows(df, ["k"], [F.col("ts"), F.col("id")], F.date_trunc("minute", "ts"), _compute,
                                lookback=49, lookahead=1)
    text = StringIO()
    with redirect_stdout(text):
        got.explain("formatted")
    dealt = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", text.getvalue())
    assert len([columns for columns in dealt if re.search(r"\bx#", columns)]) == 1


def test_long_buckets_and_short_chunks_keep_their_neighbours(spark):
    # Made-up series of buckets with 1 to 90 rows, cut every 40 rows, so that halos cross whole chunks.
    sizes = [39, 90, 1, 1, 60, 2, 41, 1, 5]
    rows = [("A", b, 100 * b + i, float((7 * b + i) % 11)) for b, size in enumerate(sizes) for i in range(size)]
    df = spark.createDataFrame(rows, "k string, ts int, id long, x double")
    want = _compute(df, Window.partitionBy("k").orderBy("id")).select("id", "s5", "a50", "prev", "next").collect()
    got = series.series_windows(df, ["k"], [F.col("id")], F.col("ts"), _compute, lookback=49, lookahead=1, chunk_rows=40)
    assert sorted(r[series.POS] for r in got.collect()) == list(range(len(rows)))
    assert sorted(map(repr, got.select("id", "s5", "a50", "prev", "next").collect())) == sorted(map(repr, want))


def test_long_series_are_cut_by_default(spark):
    # A task holds a chunk several times over, with 40 and more columns: a quarter of a million rows are too many.
    rows = spark.range(250_000).select(F.lit("A").alias("k"), F.expr("id div 60").alias("_series_bucket"))
    chunks = series.chunk_bounds(rows, ["k"], 49, 49, series.DEFAULT_CHUNK_ROWS).collect()
    assert sorted(c[series.CHUNK] for c in chunks) == [0, 1, 2]
