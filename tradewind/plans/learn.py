"""Forecast jobs: feature preparation, training, evaluation and inference.

``prepare_features`` labels every signal row with the next day's change,
assembles and standardises four features, splits by date and writes the
full, train and test sets plus the fitted scaling. ``train_model`` fits the
boosted trees on the train set and saves them. ``predict_returns`` loads both
and scores the signal rows after a date. Each query function takes a Spark
session and the folder of warehouse tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradewind.operators import backtest, drift, ml, signals
from tradewind.plans import jobs, loads, transform
from tradewind.session import new_work_dir
from tradewind.sources.database import open_database
from tradewind.sources.tables import stored, write_folders

CUTOFF = ml.DEFAULT_CUTOFF
PREDICT_AFTER = dt.date(2026, 4, 7)
#: Where validation starts when model settings are chosen, and the depths and steps to choose from.
VALIDATE_FROM = dt.date(2026, 1, 1)
SETTINGS = [(depth, step) for depth in (3, 5, 7) for step in (0.05, 0.1)]
_KEYS = ["fact_id", "sector_id", "stock_symbol", "trade_date"]
#: The stored feature sets; the raw features are four of the signal columns.
_STORED = [*signals.SIGNAL_COLUMNS, "fact_id", "sector_id", "target", "features", "split"]
#: What is stored of each feature row when it is only trained on, scored and counted.
_SCORED = [*_KEYS, "target", "features", "split"]
#: What a forecast tells of each signal row beside the prediction.
_FORECAST = ["stock_symbol", "trade_date", "sector", "last_price", "algorithmic_signal"]
#: What training and evaluation read of a labelled row.
_LEARNED = ["trade_date", "target", "target_date", *ml.FEATURES]


@dataclass
class FeatureSets:
    """Locations written by feature preparation and training.

    The train and test sets are the parts of the full one, which is stored by ``split``.
    """
    root: str
    schema: StructType | None = None

    @property
    def full(self) -> str:
        return f"{self.root}/features"

    @property
    def train(self) -> str:
        return f"{self.full}/split={ml.TRAIN}"

    @property
    def test(self) -> str:
        return f"{self.full}/split={ml.TEST}"

    @property
    def row_counts(self) -> str:
        return f"{self.root}/row_counts"

    @property
    def preprocessor(self) -> str:
        return f"{self.root}/preprocessor"

    @property
    def model(self) -> str:
        return f"{self.root}/model"

    @property
    def predictions(self) -> str:
        return f"{self.root}/predictions"


def labelled_signals(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, transform.SignalTables]:
    """The signals just built (with series keys) and each row's next-day target."""
    out = transform.build_signal_tables(spark, tables_dir)
    return ml.next_day_target(transform.read_built_signals(spark, out)), out


# -- pieces -----------------------------------------------------------------

def next_day_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each base row's daily change and the next row's change (the forecast target)."""
    labelled, _ = labelled_signals(spark, tables_dir)
    return labelled.select(*_KEYS, "daily_change_pct", "target")


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with all four features present, packed as ``raw_features``."""
    labelled, _ = labelled_signals(spark, tables_dir)
    return ml.as_arrays(ml.assemble_features(labelled)).select(*_KEYS, "target", "raw_features")


def _scaled(spark: SparkSession, tables_dir: str, fit_cutoff: dt.date | None) -> tuple[DataFrame, FeatureSets]:
    labelled, _ = labelled_signals(spark, tables_dir)
    sets = FeatureSets(new_work_dir(spark, "features"))
    model = ml.fit_preprocessor(labelled, fit_cutoff)
    model.write().overwrite().save(sets.preprocessor)
    return model.transform(labelled), sets


def scale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features standardised over all rows; the fitted scaling is saved."""
    scaled, _ = _scaled(spark, tables_dir, None)
    return ml.as_arrays(scaled).select(*_KEYS, "target", "raw_features", "features")


def scale_features_on_train(spark: SparkSession, tables_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Features standardised with statistics of the train rows only."""
    scaled, _ = _scaled(spark, tables_dir, cutoff)
    return ml.as_arrays(scaled).select(*_KEYS, "target", "raw_features", "features")


def split_by_date(spark: SparkSession, tables_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Scaled rows tagged 'train' (labelled, before the cutoff) or 'test'."""
    scaled, _ = _scaled(spark, tables_dir, None)
    return ml.split_by_date(scaled, cutoff).select(*_KEYS, "target", "split")


def split_with_embargo(spark: SparkSession, tables_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """As the date split, but a train row's target must also precede the cutoff."""
    scaled, _ = _scaled(spark, tables_dir, None)
    return ml.split_by_date(scaled, cutoff, embargo=True).select(*_KEYS, "target", "split")


def backtest_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per signal and date: listings held, their mean return to the next row, and the growth so far."""
    labelled, _ = labelled_signals(spark, tables_dir)
    return backtest.backtest_signals(labelled)


def walk_forward(rows: DataFrame, seed: int = ml.DEFAULT_SEED) -> DataFrame:
    """Train on everything before each calendar quarter and measure the error on that quarter.

    ``rows`` are labelled rows with all features. A train row's target also comes from before the
    quarter, and features are scaled by the train rows alone. Quarters without train or
    test rows are left out. The rows are stored once, and each quarter reads them anew; only
    the list of quarters and one row of figures for each reach the driver.
    """
    spark = rows.sparkSession
    rows = stored(rows.select(*_LEARNED), "walk-forward")
    quarters = rows.select(F.date_trunc("quarter", "trade_date").cast("date").alias("cutoff")).distinct().orderBy("cutoff")
    results = []
    for (cutoff,) in quarters.collect():
        in_quarter = F.date_trunc("quarter", "trade_date").cast("date") == F.lit(cutoff)
        split = ml.split_by_date(rows, cutoff, embargo=True).where(
            (F.col("split") == ml.TRAIN) | (in_quarter & F.col("target").isNotNull()))
        figures = ml.baseline_rmse(split).first()
        if not figures["train_rows"] or not figures["scored_rows"]:
            continue
        train = split.where(F.col("split") == ml.TRAIN)
        scaling = ml.preprocessor().fit(train)
        model = ml.train_gbt(scaling.transform(train), seed)
        rmse = ml.evaluate_rmse(model.transform(scaling.transform(split.where(F.col("split") == ml.TEST))))
        results.append((cutoff, figures["train_rows"], figures["scored_rows"], rmse, figures["rmse"]))
    return spark.createDataFrame(results, "cutoff date, train_rows bigint, test_rows bigint, rmse double, mean_rmse double")


def walk_forward_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar quarter: the forecast's error when trained on the past alone, and that of the mean return."""
    labelled, _ = labelled_signals(spark, tables_dir)
    return walk_forward(ml.assemble_features(labelled).drop("raw_features"))


def feature_drift(spark: SparkSession, tables_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Per day from the cutoff on and feature: the distance of the day's values from those of the train rows."""
    labelled, _ = labelled_signals(spark, tables_dir)
    return drift.feature_drift(labelled, cutoff)


def choose_settings(rows: DataFrame, sets: FeatureSets, cutoff: dt.date = CUTOFF, validate_from: dt.date = VALIDATE_FROM,
                    settings: list[tuple[int, float]] = SETTINGS, seed: int = ml.DEFAULT_SEED) -> DataFrame:
    """Try each depth and step on the last part of the train rows, and save the best model, trained on all of them.

    ``rows`` are labelled rows with all features. No target that a model learns lies in the period that
    it is measured on. The test rows are scored once, by the chosen model. Each model is saved with
    the scaling of its own train rows; one row of figures for each setting reaches the driver.
    """
    spark = rows.sparkSession
    rows = stored(rows.select(*_LEARNED), "tuning")
    split = ml.split_by_date(rows, cutoff, embargo=True)
    train, test = (split.where(F.col("split") == name).drop("split") for name in (ml.TRAIN, ml.TEST))
    fit = ml.split_by_date(rows, validate_from, embargo=True).where(F.col("split") == ml.TRAIN)
    scaling = ml.preprocessor().fit(fit)
    fit = scaling.transform(fit)
    validation = scaling.transform(train.where(F.col("trade_date") >= F.lit(validate_from)))
    errors = {(depth, step): ml.evaluate_rmse(ml.train_gbt(fit, seed, depth=depth, step=step).transform(validation))
              for depth, step in settings}
    best = min(settings, key=lambda s: (float("inf") if errors[s] is None else errors[s], *s))
    scaling = ml.preprocessor().fit(train)
    model = ml.train_gbt(scaling.transform(train), seed, depth=best[0], step=best[1])
    scaling.write().overwrite().save(sets.preprocessor)
    model.write().overwrite().save(sets.model)
    test_rmse = ml.evaluate_rmse(model.transform(scaling.transform(test)))
    counts = fit.count(), validation.count()
    return spark.createDataFrame(
        [(*s, *counts, errors[s], s == best, test_rmse if s == best else None) for s in settings],
        "depth int, step double, fit_rows bigint, validation_rows bigint, validation_rmse double, chosen boolean, test_rmse double")


def tune_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The error of each model setting on the validation period, and of the chosen one on the test period."""
    labelled, _ = labelled_signals(spark, tables_dir)
    return choose_settings(ml.assemble_features(labelled).drop("raw_features"), FeatureSets(new_work_dir(spark, "tuned")))


# -- the three jobs ---------------------------------------------------------

def write_feature_sets(spark: SparkSession, tables_dir: str, cutoff: dt.date = CUTOFF, fit_on_train: bool = False,
                       embargo: bool = False, columns: Sequence[str] = _STORED) -> tuple[FeatureSets, dict[str, int]]:
    """Build and label the signals of a folder of tables, then store their feature sets."""
    labelled, _ = labelled_signals(spark, tables_dir)
    return store_feature_sets(labelled, cutoff, fit_on_train, embargo, columns)


def store_feature_sets(labelled: DataFrame, cutoff: dt.date, fit_on_train: bool = False, embargo: bool = False,
                       columns: Sequence[str] = _STORED) -> tuple[FeatureSets, dict[str, int]]:
    """Assemble, scale (fit saved) and split labelled rows; write the full, train and test sets.

    Each row is written once, to the part of the full set that it belongs to, with the given ``columns``: the
    signals are stored already, so a job that reads few of them need not write them all again. The train and
    test row counts are written beside them and returned with the locations.
    """
    spark = labelled.sparkSession
    sets = FeatureSets(new_work_dir(spark, "features"))
    model = ml.fit_preprocessor(labelled, cutoff if fit_on_train else None)
    model.write().overwrite().save(sets.preprocessor)
    tagged = ml.tag_by_date(model.transform(labelled), cutoff, embargo).select(*columns)
    write_folders(tagged, "split", sets.full)
    sets.schema = tagged.schema
    found = dict(read_split(spark, sets).groupBy("split").count().collect())
    counts = {name: found.get(name, 0) for name in (ml.TRAIN, ml.TEST)}
    (spark.createDataFrame(list(counts.items()), "set_name string, row_count bigint").coalesce(1)
     .write.mode("overwrite").parquet(sets.row_counts))
    return sets, counts


def read_split(spark: SparkSession, sets: FeatureSets) -> DataFrame:
    """The stored train and test rows."""
    return spark.read.schema(sets.schema).parquet(sets.full).where(F.col("split").isNotNull())


def prepare_features(spark: SparkSession, tables_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """The train and test rows with targets, raw and scaled features and their set."""
    sets, _ = write_feature_sets(spark, tables_dir, cutoff)
    return ml.as_arrays(ml.assemble_features(read_split(spark, sets))).select("stock_symbol", "trade_date", "target", "raw_features", "features", "split")


def fit_model(spark: SparkSession, sets: FeatureSets, seed: int = ml.DEFAULT_SEED):
    """Fit the boosted trees on the written train set and save them (overwriting)."""
    model = ml.train_gbt(read_split(spark, sets).where(F.col("split") == ml.TRAIN), seed)
    model.write().overwrite().save(sets.model)
    return model


def train_model(spark: SparkSession, tables_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """One row: train rows, scored test rows, the model's RMSE and the mean predictor's."""
    sets, counts = write_feature_sets(spark, tables_dir, cutoff, columns=_SCORED)
    model = fit_model(spark, sets)
    rows = read_split(spark, sets)
    rmse = ml.evaluate_rmse(model.transform(rows.where(F.col("split") == ml.TEST)))
    base = ml.baseline_rmse(rows).first()
    row = [(counts["train"], base["scored_rows"], rmse, base["rmse"])]
    return spark.createDataFrame(row, "train_rows bigint, scored_rows bigint, rmse double, mean_rmse double")


def score_holdout(spark: SparkSession, tables_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Every test row scored by the trained boosted trees."""
    sets, _ = write_feature_sets(spark, tables_dir, cutoff, columns=_SCORED)
    model = fit_model(spark, sets)
    test = read_split(spark, sets).where(F.col("split") == ml.TEST)
    return model.transform(test).select(*_KEYS, "target", "prediction")


def baseline_rmse(spark: SparkSession, tables_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Error of always predicting the mean train target, over labelled test rows."""
    sets, _ = write_feature_sets(spark, tables_dir, cutoff, columns=_SCORED)
    return ml.baseline_rmse(read_split(spark, sets))


def score_after(spark: SparkSession, mart: DataFrame, sets: FeatureSets, after: dt.date) -> DataFrame:
    """Score mart rows strictly after ``after`` with the saved scaling and model; write them."""
    preprocessor, model = ml.load_models(sets.preprocessor, sets.model)
    rows = signals.signals_since(mart, after)
    scored = model.transform(preprocessor.transform(rows)).select("stock_symbol", "trade_date", "prediction")
    scored.write.mode("overwrite").parquet(sets.predictions)
    return spark.read.parquet(sets.predictions)


def predict_returns(spark: SparkSession, tables_dir: str, after: dt.date = PREDICT_AFTER) -> DataFrame:
    """Prepare, train, then score the signal rows after ``after`` from the saved models."""
    labelled, out = labelled_signals(spark, tables_dir)
    sets, _ = store_feature_sets(labelled, CUTOFF, columns=_SCORED)
    fit_model(spark, sets)
    return score_after(spark, transform.read_signals(spark, out), sets, after)


def preview_predictions(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ten predictions, newest date first, then by symbol."""
    return signals.preview(predict_returns(spark, tables_dir), n)


def row_counts(spark: SparkSession, tables_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Sizes of the sync batches, the lost buffer rows and the train and test sets."""
    sets, _ = write_feature_sets(spark, tables_dir, cutoff, columns=_SCORED)
    return loads.sync_counts(spark, tables_dir).unionByName(spark.read.parquet(sets.row_counts))


def forecast_newest(spark: SparkSession, out: transform.SignalTables, built: DataFrame | None = None) -> DataFrame:
    """Train on all signal rows before the newest date and predict the next change of the rows on it.

    ``built`` is the mart of a build that no update followed, by ``read_built_signals``; the stored mart is read without it.
    """
    labelled = ml.next_day_target(transform.read_signals(spark, out) if built is None else built)
    newest = spark.read.parquet(out.signals).agg(F.max("trade_date")).first()[0]
    sets, _ = store_feature_sets(labelled, newest, columns=[*_FORECAST, "target", "features", "split"])
    fit_model(spark, sets)
    _, model = ml.load_models(sets.preprocessor, sets.model)
    model.transform(read_split(spark, sets).where(F.col("split") == ml.TEST)).select(
        *_FORECAST, "prediction"
    ).write.mode("overwrite").parquet(sets.predictions)
    return spark.read.parquet(sets.predictions)


def forecast_next_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed day, sync, build the signals, train, and predict each listing's next change."""
    db = open_database(spark, tables_dir, jobs.BUFFER_TABLES + jobs.WAREHOUSE_TABLES)
    jobs.replay_days(db, loads.landed(spark, tables_dir))
    db.measure(["fact_sector_indices", "dim_stocks"])
    out = transform.SignalTables(new_work_dir(spark, "signals"))
    transform.write_signal_tables(spark, *(db.read(t) for t in ("fact_stock_prices", "fact_sector_indices", "dim_stocks")), out)
    return forecast_newest(spark, out, transform.read_built_signals(spark, out))
