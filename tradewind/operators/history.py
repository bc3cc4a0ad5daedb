"""Listings as they were at each time, and the repair of the stored price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind import schemas
from tradewind.operators import maintain

KEPT = "kept"
_INFO = maintain.INFO_COLUMNS


def listing_states(first: DataFrame, quotes: DataFrame, info: DataFrame) -> DataFrame:
    """Every state that each listing has had, with the time from which and until which it held.

    ``first`` holds the earliest known states. A quote gives a listing its name, or makes it
    known; a company reply replaces all company fields of a known listing. What happens at one
    time makes one state, and a state equal to the one before it is left out. A window holds one
    row for each fetch time of a listing, however often a reply repeats it.
    """
    at = F.col("fetched_at").alias("valid_from")
    start = first.select("symbol", F.lit(None).cast("timestamp_ntz").alias("valid_from"), "name",
                         F.struct(*_INFO).alias("info"), F.lit(True).alias("known"))
    named = quotes.groupBy("symbol", at).agg(F.max_by("name", F.struct("landing_id", "position")).alias("name")).withColumn(
        "known", F.lit(True))
    replies = info.withColumnRenamed("market_cap", "market_cap_total").groupBy("symbol", at).agg(
        F.max_by(F.struct(*_INFO), "landing_id").alias("info")).withColumn("known", F.lit(False))
    events = start.unionByName(named, allowMissingColumns=True).unionByName(replies, allowMissingColumns=True).groupBy(
        "symbol", "valid_from").agg(F.max("name").alias("name"), F.first("info", ignorenulls=True).alias("info"),
                                    F.max("known").alias("known"))
    in_time = Window.partitionBy("symbol").orderBy(F.col("valid_from").asc_nulls_first())
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    states = (events.withColumn("known", F.max("known").over(so_far)).where("known")
              .withColumn("name", F.coalesce(F.last("name", ignorenulls=True).over(so_far), F.lit("Unknown")))
              .withColumn("info", F.last("info", ignorenulls=True).over(so_far))
              .select("symbol", "valid_from", "name", *[F.col(f"info.{c}").alias(c) for c in _INFO]))
    state = F.struct("name", *_INFO)
    changed = states.withColumn("before", F.lag(state).over(in_time)).where(~state.eqNullSafe(F.col("before")))
    return changed.select("symbol", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"),
                          "name", "isin", "beta_value", "market_cap_total", "issued_quantity")


def price_fates(prices: DataFrame, dim: DataFrame) -> DataFrame:
    """Each price row under its listing's symbol, with ``fate``: kept, or why it has to go.

    Symbols that differ from a listing's in case or surrounding white space are its own. One
    row of each listing and weekday is kept, the latest with a usable price. That row is found by
    a grouped maximum, so a listing captured many times a day never gathers in one task.
    """
    day = F.to_date("extracted_at")
    usable = F.coalesce((F.col("price") > 0) & (F.col("price") < float("inf")), F.lit(False))
    found = maintain.fitting_name(prices, "symbol", dim, "symbol", "_listing")
    judged = found.withColumn("symbol", F.coalesce("_listing", "symbol")).withColumn(
        "fate", F.when(F.col("_listing").isNull(), "unknown_symbol").when(~usable, "invalid_price")
        .when(F.weekday(day) >= 5, "no_session")).drop("_listing")
    last = judged.where("fate is null").groupBy("symbol", day).agg(
        F.max_by("fact_id", F.struct("extracted_at", "fact_id")).alias("_last")).select("_last")
    fate = F.coalesce("fate", F.when(F.col("_last").isNotNull(), KEPT), F.lit("superseded"))
    return judged.join(last, F.col("fact_id") == F.col("_last"), "left").select(
        *schemas.STOCK_PRICES.fieldNames(), fate.alias("fate"))
