"""Choosing model settings on made-up rows, and the forecast of the newest date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tradewind.operators import ml
from tradewind.plans import learn, transform
from tradewind.session import new_work_dir


def test_settings_are_chosen_before_the_test_period(spark):
    start = dt.date(2026, 1, 1)
    rows = [("A", k, 0, start + dt.timedelta(k), float(k % 7), start + dt.timedelta(k + 1), *[float(k % 7)] * 4) for k in range(60)]
    labelled = spark.createDataFrame(rows, "stock_symbol string, fact_id long, sector_id long, trade_date date, target double, "
                                     "target_date date, " + ", ".join(f"{f} double" for f in ml.FEATURES))
    sets = learn.FeatureSets(new_work_dir(spark, "tuned"))
    found = learn.choose_settings(labelled, sets, start + dt.timedelta(50), start + dt.timedelta(30), [(1, 0.1), (3, 0.1)]).collect()
    # The row before each limit has its target beyond it, so it is in neither set.
    assert [(r["depth"], r["fit_rows"], r["validation_rows"], r["chosen"]) for r in found] == [(1, 29, 19, False), (3, 29, 19, True)]
    assert found[0]["test_rmse"] is None and found[1]["test_rmse"] < 0.5
    assert ml.load_models(sets.preprocessor, sets.model)[1].getOrDefault("maxDepth") == 3


def test_newest_rows_with_features_get_a_forecast(spark, sf0001):
    out = transform.build_signal_tables(spark, sf0001)
    newest = transform.latest_snapshot(spark, sf0001).dropna(subset=ml.FEATURES)
    columns = ["stock_symbol", "trade_date", "sector", "last_price", "algorithmic_signal"]
    found = learn.forecast_newest(spark, out)
    assert found.where(F.abs("prediction") < float("inf")).count() == newest.count() > 0
    assert found.select(*columns).exceptAll(newest.select(*columns)).isEmpty()
