"""Upserts, incremental loads and purges as set operations.

Every function returns the next state of a table (or the rows to move) from
the current state and a batch; nothing updates rows in place. Clocks are
parameters so that reruns give the same result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind import schemas
from tradewind.functions import variant as V
from tradewind.operators import validate

DIM_COLUMNS = schemas.DIM_STOCKS.fieldNames()
INFO_COLUMNS = ["isin", "beta_value", "market_cap_total", "issued_quantity"]


def _ts(at: dt.datetime | str):
    return F.lit(at).cast("timestamp_ntz")


def seed_dimension(dim: DataFrame, seeds: DataFrame, at: dt.datetime) -> DataFrame:
    """Add seed listings whose symbol is absent (exact match); never update."""
    new = (seeds.dropDuplicates(["symbol"])
           .join(dim.select("symbol"), "symbol", "left_anti")
           .select("symbol", "name", "sector",
                   *[F.lit(None).cast(schemas.DIM_STOCKS[c].dataType).alias(c) for c in INFO_COLUMNS],
                   _ts(at).alias("last_updated")))
    return dim.select(*DIM_COLUMNS).unionByName(new.select(*DIM_COLUMNS))


def last_quote_per_symbol(quotes: DataFrame) -> DataFrame:
    """The batch name of each symbol: its last quote by (landing_id, position).

    ``max_by`` is a grouped aggregate combined map-side, so a symbol quoted
    many times never gathers in one task.
    """
    order = F.struct("landing_id", "position")
    return quotes.groupBy("symbol").agg(F.max_by("name", order).alias("batch_name"))


def upsert_symbols(dim: DataFrame, quotes: DataFrame, at: dt.datetime) -> DataFrame:
    """Insert new quoted symbols; known ones change only their name.

    A known symbol keeps its own name when the batch name is NULL; a new one
    gets the batch name ('Unknown' if NULL), sector 'Unknown' and
    ``last_updated = at``.
    """
    batch = last_quote_per_symbol(quotes).withColumnRenamed("symbol", "_b_symbol")
    return _with_batch(dim, batch, _ts(at))


def _with_batch(dim: DataFrame, batch: DataFrame, at: F.Column) -> DataFrame:
    joined = dim.join(batch, dim["symbol"] == batch["_b_symbol"], "full_outer")
    known = F.col("symbol").isNotNull()
    return joined.select(
        F.coalesce(F.col("symbol"), F.col("_b_symbol")).alias("symbol"),
        F.when(known, F.coalesce("batch_name", "name"))
         .otherwise(F.coalesce("batch_name", F.lit(schemas.DEFAULT_SECTOR))).alias("name"),
        F.when(known, F.col("sector")).otherwise(F.lit(schemas.DEFAULT_SECTOR)).alias("sector"),
        *[F.col(c) for c in INFO_COLUMNS],
        F.when(known, F.col("last_updated")).otherwise(at).alias("last_updated"),
    )


def upsert_runs(dim: DataFrame, quotes: DataFrame) -> DataFrame:
    """The dimension after the symbols of several runs are upserted in fetch order, each clocked at its fetch time.

    Each run names a symbol by its last quote. The last such name that is not NULL
    counts, and a new symbol is dated by the first run that quotes it.
    """
    named = quotes.groupBy("symbol", "fetched_at").agg(F.max_by("name", F.struct("landing_id", "position")).alias("name"))
    batch = named.groupBy(F.col("symbol").alias("_b_symbol")).agg(
        F.max_by("name", F.when(F.col("name").isNotNull(), F.col("fetched_at"))).alias("batch_name"),
        F.min("fetched_at").alias("_first"))
    return _with_batch(dim, batch, F.col("_first"))


def quote_ids() -> F.Column:
    """An id for each landed record: its page's number above, its position below.

    Ids grow in load order, never repeat and are the same in every rerun, without a
    counter. They lie above the serial ids of older rows as long as those stay below 2**32.
    """
    return F.shiftleft(F.col("landing_id") + 1, 32).bitwiseOR(F.col("position").cast("bigint"))


def quotes_as_prices(quotes: DataFrame) -> DataFrame:
    """Valid quotes as price rows: casts applied, the name dropped."""
    return quotes.select(
        quote_ids().alias("fact_id"),
        "symbol", "price", "open_price", "high", "low", "prev_close",
        F.col("volume").cast("long").alias("volume"),
        F.col("turnover").cast("double").alias("turnover"),
        F.col("trade_count").cast("int").alias("trade_count"),
        "change_percentage", "extracted_at")


def sectors_as_facts(entries: DataFrame) -> DataFrame:
    """Valid sector entries as sector fact rows."""
    return entries.select(quote_ids().alias("sector_id"), *validate.SECTOR_COLUMNS)


def replace_day(fact: DataFrame, batch: DataFrame, day: dt.date, ts: str = "extracted_at") -> DataFrame:
    """All rows not extracted on ``day`` plus the batch; an empty batch empties the day."""
    keep = fact.where(~F.coalesce(F.to_date(ts) == F.lit(day), F.lit(False)))
    return keep.unionByName(batch.select(*fact.columns))


def is_friday(ts_col) -> F.Column:
    return F.weekday(F.to_date(ts_col)) == 4


def select_refresh_symbols(quotes: DataFrame, runs: DataFrame, force: bool = False) -> DataFrame:
    """Distinct valid-quote symbols of accepted runs on a Friday (or any run when forced)."""
    ok = runs.where("accepted")
    if not force:
        ok = ok.where(is_friday("fetched_at"))
    valid = quotes.where(F.size("errors") == 0).select("fetched_at", "symbol")
    return valid.join(ok.select("fetched_at"), "fetched_at", "left_semi").distinct()


def latest_info_per_symbol(info: DataFrame) -> DataFrame:
    """The latest usable reply per symbol, by fetch time then landing id."""
    order = F.struct("fetched_at", "landing_id")
    payload = F.struct(F.col("isin"), F.col("beta_value"), F.col("market_cap").alias("market_cap_total"),
                       F.col("issued_quantity"), F.col("refreshed_at").alias("last_updated"))
    return (info.groupBy("symbol").agg(F.max_by(payload, order).alias("_i"))
            .select(F.col("symbol").alias("_i_symbol"), *[F.col(f"_i.{c}").alias(f"_i_{c}") for c in [*INFO_COLUMNS, "last_updated"]]))


def apply_company_info(dim: DataFrame, info: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Overwrite ISIN, beta, cap and quantity of matched listings, NULLs included.

    Matched rows also get ``last_updated = at``, by default the reply's own
    ``refreshed_at``; replies for unknown symbols add nothing.
    """
    latest = latest_info_per_symbol(info if at is None else info.withColumn("refreshed_at", _ts(at)))
    joined = dim.join(latest, dim["symbol"] == latest["_i_symbol"], "left")
    matched = F.col("_i_symbol").isNotNull()
    return joined.select(
        "symbol", "name", "sector",
        *[F.when(matched, F.col(f"_i_{c}")).otherwise(F.col(c)).alias(c) for c in INFO_COLUMNS],
        F.when(matched, F.col("_i_last_updated")).otherwise(F.col("last_updated")).alias("last_updated"),
    )


def sync_dimension(target: DataFrame, source: DataFrame, at: dt.datetime) -> DataFrame:
    """Merge the buffer dimension into the warehouse one; known listings keep their sector."""
    s = source.select(*[F.col(c).alias(f"_s_{c}") for c in DIM_COLUMNS])
    joined = target.join(s, target["symbol"] == s["_s_symbol"], "full_outer")
    in_source = F.col("_s_symbol").isNotNull()
    in_target = F.col("symbol").isNotNull()
    cols = []
    for c in DIM_COLUMNS:
        if c == "symbol":
            cols.append(F.coalesce("symbol", "_s_symbol").alias(c))
        elif c == "sector":
            cols.append(F.when(in_target, F.col("sector")).otherwise(F.col("_s_sector")).alias(c))
        elif c == "last_updated":
            cols.append(F.when(in_source, _ts(at)).otherwise(F.col("last_updated")).alias(c))
        else:
            cols.append(F.when(in_source, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c))
    return joined.select(*cols)


def _plain(name) -> F.Column:
    """A name without surrounding white space, in lower case."""
    return F.lower(V.strip_text(F.col(name)))


def fitting_name(rows: DataFrame, column: str, known: DataFrame, name: str, result: str) -> DataFrame:
    """Add ``result``, the ``name`` in ``known`` that ``column`` fits once white space around it and case are ignored.

    Of several names the exactly equal one is taken, else the first in code-point order;
    a value that fits none gives NULL.
    """
    names = known.select(F.col(name).alias("_name")).distinct().groupBy(_plain("_name").alias("_plain")).agg(
        F.min("_name").alias("_first"), F.collect_set("_name").alias("_names"))
    fits = F.when(F.array_contains("_names", F.col(column)), F.col(column)).otherwise(F.col("_first"))
    return (rows.withColumn("_key", _plain(column)).join(names, F.col("_key") == F.col("_plain"), "left")
            .withColumn(result, fits).drop("_key", "_plain", "_first", "_names"))


def assign_sectors(dim: DataFrame, catalog: DataFrame, indices: DataFrame) -> DataFrame:
    """The dimension with sectors spelled like the sector index that they fit.

    A listing without a known sector takes the one of the catalog row with its exact
    symbol, if that fits an index. Every other sector stays as it is.
    """
    offered = (fitting_name(catalog.select("symbol", "sector"), "sector", indices, "index_name", "_offered")
               .groupBy(F.col("symbol").alias("_c_symbol")).agg(F.min("_offered").alias("_offered")))
    rows = fitting_name(dim, "sector", indices, "index_name", "_own").join(offered, F.col("symbol") == F.col("_c_symbol"), "left")
    unknown = F.coalesce(_plain("sector"), F.lit("")).isin("", schemas.DEFAULT_SECTOR.lower())
    sector = F.coalesce("_own", F.when(unknown, F.col("_offered")), "sector")
    return rows.select(*[sector.alias(c) if c == "sector" else F.col(c) for c in DIM_COLUMNS])


def high_water_mark(df: DataFrame, ts: str = "extracted_at") -> DataFrame:
    """One row: the greatest timestamp, NULL on an empty table."""
    return df.agg(F.max(ts).alias("mark"))


def mark_of(df: DataFrame, ts: str = "extracted_at"):
    """The high-water mark as a driver value (one scalar), so filters on it reach the scan."""
    return high_water_mark(df, ts).first()["mark"]


def extract_increment(source: DataFrame, mark, ts: str = "extracted_at") -> DataFrame:
    """Source rows at or after the mark (inclusive); all rows when there is no mark."""
    if mark is None:
        return source
    return source.where(F.col(ts) >= F.lit(mark))


def distinct_timestamps(batch: DataFrame, ts: str = "extracted_at") -> DataFrame:
    return batch.select(ts).distinct()


def replace_overlap(target: DataFrame, batch: DataFrame, ts: str = "extracted_at") -> DataFrame:
    """Target rows whose exact timestamp is not in the batch, plus the batch."""
    keys = distinct_timestamps(batch, ts)
    return target.join(keys, ts, "left_anti").select(*target.columns).unionByName(batch.select(*target.columns))


def purge_buffer(source: DataFrame, batch_max, ts: str = "extracted_at") -> DataFrame:
    """Buffer rows newer than the batch's newest row; no batch means no purge."""
    if batch_max is None:
        return source
    return source.where(F.col(ts) > F.lit(batch_max))


def lost_rows(source: DataFrame, mark, batch_empty: bool, ts: str = "extracted_at") -> DataFrame:
    """Buffer rows a purge deletes without copying: those stamped before the mark."""
    if batch_empty or mark is None:
        return source.where(F.lit(False))
    return source.where(F.col(ts) < F.lit(mark))
