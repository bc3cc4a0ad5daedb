"""Validation and cleaning of landed records, run gating and constraint audits.

Record checks are column expressions: every field is typed and tested, a
failed field becomes NULL and its name goes into ``errors`` (sorted,
distinct; empty when the record is valid). Nothing is validated row by row
in Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind import schemas
from tradewind.functions import variant as V
from tradewind.sources import feeds

QUOTE_COLUMNS = ["symbol", "name", "price", "open_price", "high", "low", "prev_close", "volume",
                 "turnover", "trade_count", "change_percentage", "extracted_at"]
SECTOR_COLUMNS = ["index_name", "index_code", "index_value", "sector_turnover", "sector_volume",
                  "change_percentage", "extracted_at"]


def validate_quotes(elements: DataFrame) -> DataFrame:
    """Type, clean and check quote elements (``landing_id, fetched_at, position, element``).

    Feed keys map to columns (``open`` -> open_price, ``previousClose`` ->
    prev_close, ``sharevolume`` -> volume with ``volume`` as the fallback key,
    ``tradevolume`` -> trade_count, ``percentageChange`` ->
    change_percentage); other keys are ignored. ``low`` above ``high`` is
    lowered to ``high`` when both are valid; ``extracted_at`` is the fetch
    time.
    """
    e = F.col("element")
    share = V.get(e, "sharevolume")
    volume_src = F.when(share.isNotNull(), share).otherwise(V.get(e, "volume"))
    f = {
        "symbol": V.text(V.get(e, "symbol"), required=True),
        "name": V.text(V.get(e, "name"), required=False),
        "price": V.number(V.get(e, "price"), required=True),
        "open_price": V.number(V.get(e, "open"), required=False),
        "high": V.number(V.get(e, "high"), required=True),
        "low": V.number(V.get(e, "low"), required=True),
        "prev_close": V.number(V.get(e, "previousClose"), required=False),
        "volume": V.whole(volume_src, required=True, spark_type="bigint"),
        "turnover": V.number(V.get(e, "turnover"), required=True),
        "trade_count": V.whole(V.get(e, "tradevolume"), required=True, spark_type="int"),
        "change_percentage": V.number(V.get(e, "percentageChange"), required=True),
    }
    bad = {k: v.bad for k, v in f.items()}
    bad["price"] = bad["price"] | F.coalesce(f["price"].value <= 0, F.lit(False))
    for k in ("high", "low", "volume", "turnover", "trade_count"):
        bad[k] = bad[k] | F.coalesce(f[k].value < 0, F.lit(False))
    typed = elements.select(
        "landing_id", "fetched_at", "position",
        *[F.when(~bad[k], f[k].value).alias(k) for k in f],
        V.error_list(bad).alias("errors"),
    )
    repaired_low = F.when(F.col("low") > F.col("high"), F.col("high")).otherwise(F.col("low"))
    return typed.select(
        "landing_id", "fetched_at", "position",
        *[repaired_low.alias("low") if k == "low" else F.col(k) for k in f],
        F.col("fetched_at").alias("extracted_at"),
        "errors",
    )


def validate_sectors(elements: DataFrame) -> DataFrame:
    """Type, default and check sector index elements; absent and null differ.

    index_value: absent fails, null is 0.0. sector_turnover: absent or null
    is 0.0. sector_volume: absent is 0, null stays NULL. change_percentage:
    absent is 0.0, null fails.
    """
    e = F.col("element")
    f = {
        "index_name": V.text(V.get(e, "name"), required=True),
        "index_code": V.text(V.get(e, "indexCode"), required=False),
        "index_value": V.number(V.get(e, "indexValue"), required=True, when_null=0.0),
        "sector_turnover": V.number(V.get(e, "sectorTurnoverToday"), required=False,
                                    when_null=0.0, when_absent=0.0),
        "sector_volume": V.whole(V.get(e, "sectorVolumeToday"), required=False, when_absent=0,
                                 keep_null=True),
        "change_percentage": V.number(V.get(e, "percentage"), required=True, when_absent=0.0),
    }
    bad = {k: v.bad for k, v in f.items()}
    return elements.select(
        "landing_id", "fetched_at", "position",
        *[F.when(~bad[k], f[k].value).alias(k) for k in f],
        F.col("fetched_at").alias("extracted_at"),
        V.error_list(bad).alias("errors"),
    )


def validate_stock_records(records: DataFrame) -> DataFrame:
    """Check listing records: symbol 3-20 characters once stripped, upper-cased; non-empty name.

    A sector is stripped and kept (NULL stays NULL).
    """
    sym = V.strip_text(F.col("symbol"))
    name = V.strip_text(F.col("name"))
    sym_bad = F.coalesce((F.length(sym) < 3) | (F.length(sym) > 20), F.lit(True))
    name_bad = F.coalesce(F.length(name) == 0, F.lit(True))
    return records.select(
        F.when(~sym_bad, F.upper(sym)).alias("symbol"),
        F.when(~name_bad, name).alias("name"),
        V.strip_text(F.col("sector")).alias("sector"),
        V.error_list({"symbol": sym_bad, "name": name_bad}).alias("errors"),
    )


def checked_quotes(trade_pages: DataFrame) -> DataFrame:
    return validate_quotes(feeds.read_trade_summary(trade_pages))


def checked_sectors(sector_pages: DataFrame) -> DataFrame:
    return validate_sectors(feeds.read_sector_indices(sector_pages))


def gate_runs(trade_pages: DataFrame, sector_pages: DataFrame) -> DataFrame:
    """Per fetch run: record counts and whether the run may load.

    A run is one ``fetched_at`` value across both feeds. Any invalid quote,
    invalid sector entry or unreadable page rejects the whole run. The counts
    are grouped aggregates (combined map-side), so a large run is never held
    by one task.
    """
    return gate_checked(checked_quotes(trade_pages), checked_sectors(sector_pages), trade_pages, sector_pages)


def gate_checked(quotes: DataFrame, sectors: DataFrame, trade_pages: DataFrame, sector_pages: DataFrame) -> DataFrame:
    """As ``gate_runs``, from records that are checked already and the pages that they come from."""
    quotes = quotes.select(
        "fetched_at", F.lit(1).alias("q"), (F.size("errors") > 0).cast("int").alias("qi"),
        F.lit(0).alias("si"), F.lit(0).alias("u"))
    sectors = sectors.select(
        "fetched_at", F.lit(0).alias("q"), F.lit(0).alias("qi"),
        (F.size("errors") > 0).cast("int").alias("si"), F.lit(0).alias("u"))
    pages = (feeds.parsed_pages(trade_pages).unionByName(feeds.parsed_pages(sector_pages))
             .select("fetched_at", F.lit(0).alias("q"), F.lit(0).alias("qi"), F.lit(0).alias("si"),
                     F.col("doc").isNull().cast("int").alias("u")))
    counted = (quotes.unionByName(sectors).unionByName(pages).groupBy("fetched_at")
               .agg(F.sum("q").cast("long").alias("quote_records"),
                    F.sum("qi").cast("long").alias("invalid_quotes"),
                    F.sum("si").cast("long").alias("invalid_sectors"),
                    F.sum("u").cast("long").alias("unreadable_pages")))
    return counted.withColumn(
        "accepted",
        (F.col("invalid_quotes") == 0) & (F.col("invalid_sectors") == 0) & (F.col("unreadable_pages") == 0))


def quarantine_records(trade_pages: DataFrame, sector_pages: DataFrame) -> DataFrame:
    """Every rejected quote, sector entry and unreadable page, with its reasons."""
    return rejected_of(checked_quotes(trade_pages), checked_sectors(sector_pages), trade_pages, sector_pages)


def rejected_of(quotes: DataFrame, sectors: DataFrame, trade_pages: DataFrame, sector_pages: DataFrame) -> DataFrame:
    """As ``quarantine_records``, from records that are checked already and the pages that they come from."""
    q = (quotes.where(F.size("errors") > 0)
         .select(F.lit("quote").alias("feed"), "landing_id", "fetched_at", "position", "errors"))
    s = (sectors.where(F.size("errors") > 0)
         .select(F.lit("sector").alias("feed"), "landing_id", "fetched_at", "position", "errors"))

    def bad_pages(pages, feed):
        return (feeds.unreadable_pages(pages)
                .select(F.lit(feed).alias("feed"), "landing_id", "fetched_at",
                        F.lit(None).cast("int").alias("position"),
                        F.array(F.lit("payload")).alias("errors")))

    return q.unionByName(s).unionByName(bad_pages(trade_pages, "quote")).unionByName(
        bad_pages(sector_pages, "sector"))


def gate_batch(checked: DataFrame, on_invalid: str = "fail") -> tuple[DataFrame, DataFrame]:
    """Split checked records into (valid, rejected).

    With ``on_invalid='fail'`` any rejected record raises before anything is
    written; with ``'quarantine'`` the caller stores the rejected rows.
    """
    valid = checked.where(F.size("errors") == 0)
    rejected = checked.where(F.size("errors") > 0)
    if on_invalid == "fail" and not rejected.isEmpty():
        raise ValueError("batch holds invalid records; nothing was written")
    if on_invalid not in ("fail", "quarantine"):
        raise ValueError(f"unknown on_invalid mode {on_invalid!r}")
    return valid, rejected


def audit_constraints(dim: DataFrame, prices: DataFrame, sectors: DataFrame) -> DataFrame:
    """Key, reference, not-null and length violations of the warehouse tables.

    Columns: table_name, rule, column_name, key_value (text), rows.
    """
    tables = {"dim_stocks": dim, "fact_stock_prices": prices, "fact_sector_indices": sectors}
    parts = []
    for table, key in schemas.KEYS.items():
        df = tables[table]
        parts.append(df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1)
                     .select(F.lit(table).alias("table_name"), F.lit("duplicate_key").alias("rule"),
                             F.lit(key).alias("column_name"), F.col(key).cast("string").alias("key_value"),
                             F.col("count").cast("long").alias("rows")))
    known = dim.select(F.col("symbol").alias("_known"))
    parts.append(prices.where(F.col("symbol").isNotNull())
                 .join(known, F.col("symbol") == F.col("_known"), "left_anti")
                 .groupBy("symbol").count()
                 .select(F.lit("fact_stock_prices").alias("table_name"), F.lit("unknown_symbol").alias("rule"),
                         F.lit("symbol").alias("column_name"), F.col("symbol").alias("key_value"),
                         F.col("count").cast("long").alias("rows")))
    for table, cols in schemas.REQUIRED.items():
        df, key = tables[table], schemas.KEYS[table]
        for c in cols:
            parts.append(df.where(F.col(c).isNull()).select(
                F.lit(table).alias("table_name"), F.lit("null_required").alias("rule"),
                F.lit(c).alias("column_name"), F.col(key).cast("string").alias("key_value"),
                F.lit(1).cast("long").alias("rows")))
    for table, limits in schemas.MAX_LENGTHS.items():
        df, key = tables[table], schemas.KEYS[table]
        for c, limit in limits.items():
            parts.append(df.where(F.length(c) > limit).select(
                F.lit(table).alias("table_name"), F.lit("too_long").alias("rule"),
                F.lit(c).alias("column_name"), F.col(key).cast("string").alias("key_value"),
                F.lit(1).cast("long").alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
