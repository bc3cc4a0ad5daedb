"""How far each day's features have moved from those that a model was trained on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.operators import ml
from tradewind.sources.tables import stored


def running_counts(counts: DataFrame, number: str, keys: list[str], names: tuple[str, str]) -> DataFrame:
    """Add the sum of ``number`` over the rows below each ``value`` and over those up to it, within ``keys``.

    Rows may share a value. Sums are taken first over hundredths and then inside each, so that no
    task orders all values of a feature.
    """
    rows = counts.withColumn("_hundredth", F.floor(F.col("value") * 100))
    earlier = Window.partitionBy(*keys).orderBy("_hundredth").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*keys, "_hundredth").agg(F.sum(number).alias("_n")).select(
        *keys, "_hundredth", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*keys, "_hundredth").orderBy("value")
    below, up_to = names
    return (rows.join(starts, [*keys, "_hundredth"])
            .withColumn(up_to, F.col("_start") + F.sum(number).over(inside.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn(below, F.col(up_to) - F.sum(number).over(inside.rangeBetween(Window.currentRow, Window.currentRow)))
            .drop("_hundredth", "_start"))


def feature_drift(labelled: DataFrame, cutoff: dt.date) -> DataFrame:
    """Greatest gap between the distributions of each feature in the train rows and on each day from ``cutoff`` on.

    This is the two-sample Kolmogorov-Smirnov distance, over values rounded to six decimals. Both
    distributions are steps, so the gap is greatest at a value of the day or just below one. Without train
    rows there is nothing to compare with, and no row.
    """
    later = F.col("trade_date") >= F.lit(cutoff)
    rows = ml.assemble_features(labelled).where(later | F.col("target").isNotNull())
    each = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.round(f, 6).alias("value")) for f in ml.FEATURES]))
    counts = stored(rows.select(F.when(later, F.col("trade_date")).alias("day"), each.alias("of"))
                    .groupBy("day", "of.feature", "of.value").agg(F.count("*").alias("n")), "feature-counts")
    # Rows of later days take part with no train rows, so that each value finds its place among those of the train rows.
    trained = counts.withColumn("train_n", F.when(F.col("day").isNull(), F.col("n")).otherwise(0))
    of_day = running_counts(trained, "train_n", ["feature"], ("train_below", "train_up_to")).where("day is not null").drop("train_n")
    train_rows = counts.where("day is null").groupBy("feature").agg(F.sum("n").alias("train_rows"))
    day_rows = counts.where("day is not null").groupBy("feature", "day").agg(F.sum("n").alias("day_rows"))
    placed = (running_counts(stored(of_day, "placed-values"), "n", ["feature", "day"], ("day_below", "day_up_to"))
              .join(train_rows, "feature").join(day_rows, ["feature", "day"]))
    gaps = [F.abs(F.col(f"train_{side}") / F.col("train_rows") - F.col(f"day_{side}") / F.col("day_rows"))
            for side in ("below", "up_to")]
    return placed.groupBy(F.col("day").alias("trade_date"), "feature", "train_rows", "day_rows").agg(
        F.max(F.greatest(*gaps)).alias("distance"))
