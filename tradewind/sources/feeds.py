"""Readers of landed exchange replies (JSON text as fetched).

Landed tables hold one row per landed page or reply: ``landing_id``,
``fetched_at`` and the ``payload`` text (company replies add the requested
``symbol`` and the HTTP ``status``). A page landed twice counts once.
Payloads are parsed into variants with ``try_parse_json``; text that is not
valid JSON (a truncated page, a bare NaN) parses to NULL and is reported as
unreadable instead of failing the job. Duplicate keys keep the last value, as
common JSON readers do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions import variant as V

QUOTES_KEY = "reqTradeSummery"  # the exchange's own spelling
INFO_KEY = "reqSymbolInfo"
BETA_KEY = "reqSymbolBetaInfo"
END_OF_PAGE = "end-of-page"


def allow_duplicate_keys(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def whole_json(payload: Column) -> Column:
    """The payload as a variant, or NULL unless all of it is one JSON value.

    The parser stops after the first value, so the text is read as the first of
    two array elements: anything after the value then breaks the array.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(f',"{END_OF_PAGE}"]')))
    parts = F.try_variant_get(pair, "$", "array<variant>")
    return F.when((F.size(parts) == 2) & F.try_variant_get(pair, "$[1]", "string").eqNullSafe(END_OF_PAGE),
                  F.try_variant_get(pair, "$[0]", "variant"))


def landed_once(pages: DataFrame) -> DataFrame:
    """One row per landing id (repeated landings are identical copies)."""
    return pages.dropDuplicates(["landing_id"])


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Landed pages with ``doc``, the parsed payload (NULL when unreadable)."""
    return landed_once(pages).withColumn("doc", whole_json(F.col("payload")))


def _elements(pages: DataFrame, array_of: F.Column) -> DataFrame:
    exploded = pages.select("landing_id", "fetched_at",
                            F.posexplode(array_of).alias("position", "element"))
    return exploded.withColumn("position", F.col("position").cast("int"))


def read_trade_summary(pages: DataFrame) -> DataFrame:
    """One row per element of each page's quote array, with its 0-based position.

    Unreadable pages, pages that are not objects or lack the array, and empty
    arrays give no rows.
    """
    parsed = parsed_pages(pages)
    quotes = F.try_variant_get("doc", f"$.{QUOTES_KEY}", "array<variant>")
    return _elements(parsed, quotes)


def read_sector_indices(pages: DataFrame) -> DataFrame:
    """One row per element of each reply's top-level JSON array."""
    parsed = parsed_pages(pages)
    return _elements(parsed, F.try_variant_get("doc", "$", "array<variant>"))


def read_company_info(replies: DataFrame) -> DataFrame:
    """Per usable company reply: ISIN, market cap, issued quantity and beta.

    Only status-200 replies whose payload is a JSON object count. Each of the
    two blocks must be an object or absent: a JSON-null block, a block of
    another type, or a used value that is neither a number nor numeric text
    drops the reply (the refresh then leaves that listing alone). An absent
    block or key gives NULL. A fractional quantity is rounded, halves away from
    zero; one too large for a bigint drops the reply.
    """
    parsed = (landed_once(replies).where(F.col("status") == 200)
              .withColumn("doc", whole_json(F.col("payload")))
              .where(V.type_of(F.col("doc")).startswith("OBJECT")))
    info, beta = V.get(F.col("doc"), INFO_KEY), V.get(F.col("doc"), BETA_KEY)

    def block_ok(b):
        return b.isNull() | V.type_of(b).startswith("OBJECT")

    isin_v = F.try_variant_get(info, "$.isin", "variant")
    cap = V.number(F.try_variant_get(info, "$.marketCap", "variant"), required=False)
    qty = V.rounded(F.try_variant_get(info, "$.quantityIssued", "variant"))
    beta_v = V.number(F.try_variant_get(beta, "$.triASIBetaValue", "variant"), required=False)
    isin = F.when(~V.is_json_null(isin_v), F.try_variant_get(isin_v, "$", "string"))
    usable = block_ok(info) & block_ok(beta) & ~cap.bad & ~qty.bad & ~beta_v.bad
    return parsed.where(usable).select(
        "landing_id", "symbol", "fetched_at",
        isin.alias("isin"),
        cap.value.alias("market_cap"),
        qty.value.alias("issued_quantity"),
        beta_v.value.alias("beta_value"),
    )


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """Landed pages whose payload is not valid JSON."""
    return parsed_pages(pages).where(F.col("doc").isNull()).select("landing_id", "fetched_at")

