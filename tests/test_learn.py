"""Forecast stage: labels, feature sets and splits against reference SQL; model behaviour."""

from __future__ import annotations

import math

import pytest

from compare import assert_same
from tradewind.plans import learn
from tradewind.plans import learn_sql as S
from tradewind.plans import transform_sql as TS

CASES = [
    (learn.next_day_target, TS.NEXT_DAY_TARGET_SQL),
    (learn.assemble_features, S.ASSEMBLED_FEATURES_SQL),
    (learn.split_by_date, S.DATE_SPLIT_SQL),
    (learn.split_with_embargo, S.EMBARGOED_SPLIT_SQL),
    (learn.baseline_rmse, S.MEAN_PREDICTOR_RMSE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    assert assert_same(query(spark, sf001), sql, sf001) > 0


def test_rmse_of_fixed_predictions(spark):
    from tradewind.operators import ml
    scored = spark.createDataFrame([(1.0, 2.0), (3.0, 2.0), (None, 9.0)], "target double, prediction double")
    assert ml.evaluate_rmse(scored) == pytest.approx(1.0)


def test_train_and_predict(spark, sf0001):
    sets, counts = learn.write_feature_sets(spark, sf0001)
    assert counts["train"] > 0 and counts["test"] > 0
    model = learn.fit_model(spark, sets)
    test = spark.read.parquet(sets.test)
    first = [r["prediction"] for r in model.transform(test).orderBy("fact_id", "sector_id").collect()]
    again = [r["prediction"] for r in learn.fit_model(spark, sets).transform(test)
             .orderBy("fact_id", "sector_id").collect()]
    assert first == again and all(math.isfinite(p) for p in first)
    from tradewind.operators import signals
    mart = spark.read.parquet(sets.full).select(*signals.SIGNAL_COLUMNS)
    scored = learn.score_after(spark, mart, sets, learn.PREDICT_AFTER).collect()
    assert scored and all(r["trade_date"] > learn.PREDICT_AFTER for r in scored)
    preview = learn.preview_predictions(spark, sf0001).collect()
    assert len(preview) == 10
    keys = [(r["trade_date"], r["stock_symbol"]) for r in preview]
    assert [k[0] for k in keys] == sorted((k[0] for k in keys), reverse=True)


def test_scaling_on_train_centres_train_rows(spark, sf0001):
    rows = learn.scale_features_on_train(spark, sf0001).collect()
    train = [r for r in rows if r["target"] is not None and r["trade_date"] < learn.CUTOFF]
    for i in range(4):
        values = [r["features"][i] for r in train]
        assert sum(values) / len(values) == pytest.approx(0, abs=1e-9)


def test_each_feature_row_is_stored_once(spark, sf0001):
    sets, counts = learn.write_feature_sets(spark, sf0001)
    whole = spark.read.parquet(sets.full)
    for name, path in (("train", sets.train), ("test", sets.test)):
        part = spark.read.parquet(path)
        assert part.count() == counts[name] and set(part.inputFiles()) < set(whole.inputFiles())


def test_training_writes_only_the_model(spark):
    from pathlib import Path
    from pyspark.ml.linalg import Vectors
    from tradewind.operators import ml
    rows = spark.createDataFrame([(Vectors.dense([float(i % 7)]), float(i % 5)) for i in range(50)], ["features", "target"])
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = folder.stat().st_mtime_ns
    ml.train_gbt(rows, max_iter=12, depth=2)
    assert folder.stat().st_mtime_ns == before


def test_measuring_the_mean_stores_no_signals_again(spark, sf0001, monkeypatch):
    store, made = learn.store_feature_sets, []
    monkeypatch.setattr(learn, "store_feature_sets", lambda *a, **k: made.append(store(*a, **k)) or made[-1])
    learn.baseline_rmse(spark, sf0001)
    columns = spark.read.parquet(made[0][0].full).columns
    assert {"target", "features", "split"} < set(columns) and "sma_50" not in columns
