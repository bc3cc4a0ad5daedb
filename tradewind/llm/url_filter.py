"""Block or allow pages by address rules, and pass decisions on to their aliases.

Pages are aliases when a redirect or a canonical link leads from one to the
other, or when their addresses differ only in scheme, fragment, closing slash,
``.html`` or tracking parameters. Aliases are connected components of those links. Link
targets count as aliases whether or not they are pages of the table. A page
without a rule of its own is allowed if any alias is allowed by a rule, else
blocked if any is blocked, else allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.components import connected_components
from tradewind.llm.tables import read_table, stored

#: (host, start of path, verdict)
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?\s*([^"'\s>]+)"""
_REDIRECT = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?\s*([^"'\s>]+)"""
_TRACKING = r"(?i)(?<![^&])(?:utm_[^&=]*|gclid|fbclid|ref)(?:=[^&]*)?(?![^&])&?"
_BASE = r"""(?is)<base\b[^>]*?\bhref\s*=\s*["']?\s*([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def query_of(url: Column) -> Column:
    """The parameters before the fragment, without those that only track where a visitor came from."""
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1)
    return F.regexp_replace(F.regexp_replace(query, _TRACKING, ""), "&+$", "")


def without_dots(path: Column) -> Column:
    """The path with its ``.`` and ``..`` segments carried out."""
    def step(done: Column, part: Column) -> Column:
        return (F.when(part == ".", done).when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
                .otherwise(F.concat(done, F.array(part))))
    parts = F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), step)
    closing = F.when(path.rlike(r"/\.\.?$"), "/").otherwise("")
    return F.when(path.contains("/."), F.concat(F.array_join(parts, "/"), closing)).otherwise(path)


def address_key(url: Column) -> Column:
    """One key for all spellings of an address; null without a host."""
    path = F.regexp_replace(without_dots(path_of(url)), r"(?:\.html?|/)$", "")
    return F.when(host_of(url) != "", F.xxhash64(host_of(url), path, query_of(url)))


def resolved(target: Column, base: Column) -> Column:
    """The full address of a link target on a page at ``base``; null for an empty target."""
    target = F.regexp_replace(target, "&amp;", "&")
    site = F.regexp_extract(base, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(base, r"(?s)^.*?://[^/?#]*([^?#]*/)", 1)
    return (F.when(target == "", None)
            .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
            .when(target.startswith("//"), F.concat(F.lit("http:"), target))
            .when(target.startswith("/"), F.concat(site, target))
            .when(target.rlike("^[?#]"), F.concat(site, path_of(base), target))
            .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), target)))


def matching_rule(host: Column, path: Column) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits, or nulls."""
    name = verdict = F.lit(None).cast("string")
    for site, start, says in sorted(RULES, key=lambda r: len(r[0] + r[1])):
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(start)
        name, verdict = F.when(fits, site + start).otherwise(name), F.when(fits, says).otherwise(verdict)
    return name, verdict


def judge_pages(pages: DataFrame) -> DataFrame:
    """Judge every row by ``url`` and the links in ``html``.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null without one) and
    ``verdict``. Null addresses and those without ``://`` have an empty host
    and path and are allowed.
    """
    url, target = F.col("url"), F.col("target")
    rule, verdict = matching_rule(F.col("host"), F.col("path"))
    stated = resolved(F.regexp_extract("html", _BASE, 1), url)
    base = F.when(host_of(stated) != "", stated).otherwise(url)
    rows = stored(pages.select(
        "page_id", host_of(url).alias("host"), path_of(url).alias("path"), address_key(url).alias("key"),
        resolved(F.regexp_extract("html", _CANONICAL, 1), base).alias("canonical"),
        resolved(F.regexp_extract("html", _REDIRECT, 1), base).alias("redirect"))
        .withColumns({"rule": rule, "own": verdict}), "page-rules")
    links = stored(rows.where("key is not null").select("key", F.explode(F.array("canonical", "redirect")).alias("target"))
                   .select("key", address_key(target).alias("to"), host_of(target).alias("host"),
                           without_dots(path_of(target)).alias("path"))
                   .where("`to` is not null").select("key", "to", verdict.alias("own")).distinct(), "page-links")
    groups = connected_components(links, "key", "to").withColumnRenamed("node", "key")
    group = F.coalesce("component", "key").alias("group")
    ruled = (rows.select("key", "own").unionByName(links.select(F.col("to").alias("key"), "own"))
             .where("key is not null and own is not null").groupBy("key").agg(F.min("own").alias("own")))
    says = ruled.join(groups, "key", "left").select(group, "own").groupBy("group").agg(F.min("own").alias("passed_on"))
    joined = rows.join(groups, "key", "left").withColumn("group", group)
    return joined.join(says, "group", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("own", "passed_on", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page."""
    return judge_pages(read_table(spark, folder, "pages"))
