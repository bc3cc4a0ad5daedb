"""Next-day return forecast: labels, features, scaling, date split, boosted trees.

All steps are MLlib or DataFrame operations; the scaler statistics and the
trees are fitted by distributed aggregations, and only the fitted models
reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.operators import metrics, series

FEATURES = ["sma_5", "sma_20", "volume_surge_ratio", "rolling_volatility_20d"]
DEFAULT_CUTOFF = dt.date(2026, 4, 7)
DEFAULT_SEED = 20260407

TRAIN, TEST = "train", "test"


def _lead(df: DataFrame, w: Window) -> DataFrame:
    return df.select("*", F.lead("daily_change_pct").over(w).alias("target"),
                     F.lead("trade_date").over(w).alias("target_date"))


def next_day_target(signals: DataFrame, chunk_rows: int = series.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add ``target``, the next row's daily change in the symbol's series, and its date.

    Rows of a metrics table carry their next row's values already. Other
    ``signals`` must carry the series keys (fact and sector ids and
    extraction times). Computed on all rows, before any is dropped.
    """
    if set(metrics.NEXT_COLUMNS) <= set(signals.columns):
        return signals.withColumnsRenamed(dict(zip(metrics.NEXT_COLUMNS, ("target", "target_date"))))
    return series.series_windows(signals, ["stock_symbol"], metrics.series_order(), metrics.series_bucket(),
                                 _lead, lookback=0, lookahead=1, chunk_rows=chunk_rows).drop(series.POS)


def preprocessor() -> Pipeline:
    """Assemble the four features (dropping rows with a NULL or NaN) and standardise them."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw_features", handleInvalid="skip")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    return Pipeline(stages=[assembler, scaler])


def assemble_features(df: DataFrame) -> DataFrame:
    """Rows whose four features are all present and not NaN, with ``raw_features``."""
    return preprocessor().getStages()[0].transform(df)


def train_mask(cutoff: dt.date | str):
    return F.col("target").isNotNull() & (F.col("trade_date") < F.lit(cutoff).cast("date"))


def fit_preprocessor(df: DataFrame, cutoff: dt.date | None = None) -> PipelineModel:
    """Fit on all rows (test period included), or only on train rows when ``cutoff`` is given."""
    rows = df if cutoff is None else df.where(train_mask(cutoff))
    return preprocessor().fit(rows)


def tag_by_date(scaled: DataFrame, cutoff: dt.date | str = DEFAULT_CUTOFF, embargo: bool = False) -> DataFrame:
    """Add ``split``: 'train' (labelled, before the cutoff), 'test' (on or after it) or NULL.

    With ``embargo`` a train row's label must also come from before the cutoff.
    """
    cut = F.lit(cutoff).cast("date")
    train = train_mask(cutoff)
    if embargo:
        train = train & (F.col("target_date") < cut)
    split = F.when(F.col("trade_date") >= cut, F.lit(TEST)).when(train, F.lit(TRAIN))
    return scaled.withColumn("split", split)


def split_by_date(scaled: DataFrame, cutoff: dt.date | str = DEFAULT_CUTOFF, embargo: bool = False) -> DataFrame:
    """The rows tagged 'train' or 'test'; those before the cutoff that fit neither set are dropped."""
    return tag_by_date(scaled, cutoff, embargo).where(F.col("split").isNotNull())


def as_arrays(df: DataFrame) -> DataFrame:
    out = df
    for c in ("raw_features", "features"):
        if c in df.columns:
            out = out.withColumn(c, vector_to_array(c, "float64"))
    return out


def gbt(seed: int = DEFAULT_SEED, max_iter: int = 20, depth: int = 5, step: float = 0.1) -> GBTRegressor:
    """Boosted regression trees: 20 trees, depth 5, 32 bins, step 0.1, squared loss.

    Every tenth tree MLlib would write the errors of all rows to the checkpoint folder. So few trees are
    soon fitted again from the stored rows if an executor is lost, so nothing is written.
    """
    return GBTRegressor(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=depth, maxBins=32,
                        stepSize=step, lossType="squared", seed=seed, checkpointInterval=-1)


def train_gbt(train: DataFrame, seed: int = DEFAULT_SEED, max_iter: int = 20, depth: int = 5,
              step: float = 0.1) -> GBTRegressionModel:
    """Fit the trees on scaled, labelled rows.

    MLlib goes over the rows several times, so they should be read from a stored table. Its
    files also keep partitioning and order, by which a fixed seed repeats.
    """
    return gbt(seed, max_iter, depth, step).fit(train.select("features", F.col("target").cast("double").alias("label")))


def evaluate_rmse(scored: DataFrame) -> float | None:
    labelled = scored.where(F.col("target").isNotNull()).withColumn("label", F.col("target").cast("double"))
    if labelled.isEmpty():
        return None
    return RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="rmse").evaluate(labelled)


def baseline_rmse(split: DataFrame) -> DataFrame:
    """Error of always predicting the mean train target, over labelled test rows (one row).

    The train count and mean are two scalars computed first; the error is
    then one aggregate over the test rows.
    """
    stats = split.where(F.col("split") == TRAIN).agg(
        F.count(F.lit(1)).alias("n"), F.sum("target").alias("s")).first()
    mean = None if not stats["n"] else float(stats["s"]) / stats["n"]
    test = split.where((F.col("split") == TEST) & F.col("target").isNotNull())
    err = F.col("target").cast("double") - F.lit(mean).cast("double")
    return test.agg(F.count(F.lit(1)).alias("scored_rows"), F.sqrt(F.avg(err * err)).alias("rmse")).select(
        F.lit(stats["n"]).cast("long").alias("train_rows"), F.lit(mean).cast("double").alias("mean_target"),
        F.col("scored_rows").cast("long"), "rmse")


def load_models(preprocessor_path: str, model_path: str) -> tuple[PipelineModel, GBTRegressionModel]:
    return PipelineModel.load(preprocessor_path), GBTRegressionModel.load(model_path)
