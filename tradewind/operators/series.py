"""Row-count windows over per-key series that stay balanced under key skew.

A plain ``Window.partitionBy(key)`` sends a whole series to one task, and one
listing can hold a large share of all rows (it is captured many times a day).
``series_windows`` cuts a series of more than ``chunk_rows`` rows into chunks
of about that size. A chunk also receives the ``lookback`` rows that precede it
and the ``lookahead`` rows that follow it (its halo), so any frame of at most
``lookback`` rows back and ``lookahead`` rows ahead gives the same value as over
the whole series. Halo copies are dropped after the windows run.

The cuts fall between time buckets, which must not decrease along the series
order. They come from counts per key and, for long series alone, per bucket. There
is at most one cut for every ``chunk_rows`` rows, so the table of cuts is small and
each row learns its chunk before the rows are dealt out, once, for the windows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POS = "_series_pos"
CHUNK = "_series_chunk"
CORE = "_series_core"
_BUCKET = "_series_bucket"
_FROM = "_series_from"
_START = "_series_start"

#: Spark holds a chunk in memory once for each group of window columns, so chunks are kept far below a task's share.
DEFAULT_CHUNK_ROWS = 100_000


def _same(keys: Sequence[str], names: Sequence[str]) -> Column:
    """Equality of key columns in which NULL equals NULL: rows without a key form one series."""
    return reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(n)) for k, n in zip(keys, names)])


def chunk_bounds(rows: DataFrame, keys: Sequence[str], lookback: int, lookahead: int, chunk_rows: int) -> DataFrame:
    """One row for each chunk of the series with more than ``chunk_rows`` rows.

    ``_first`` is the chunk's first bucket and ``_next`` that of the following chunk; ``_FROM`` and
    ``_to`` are the first and last buckets of its halo and ``_START`` is the position of the first row in ``_FROM``.
    """
    names = [f"_series_k{i}" for i in range(len(keys))]
    keyed = rows.select(*[F.col(k).alias(n) for k, n in zip(keys, names)], _BUCKET)
    others = [f"{n}_long" for n in names]
    long = keyed.groupBy(*names).count().where(F.col("count") > chunk_rows).select(
        *[F.col(n).alias(o) for n, o in zip(names, others)])
    counts = keyed.join(F.broadcast(long), _same(names, others), "left_semi").groupBy(*names, _BUCKET).count()
    series = Window.partitionBy(*names)
    along = series.orderBy(_BUCKET)
    starts = counts.withColumn("_at", F.coalesce(F.sum("count").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    chunked = starts.withColumn(CHUNK, F.expr(f"_at div {int(chunk_rows)}"))
    by_place = series.orderBy("_at")
    before = by_place.rangeBetween(Window.unboundedPreceding, -lookback)
    firsts = chunked.select(
        "*", F.lag(CHUNK).over(along).alias("_chunk_before"),
        F.coalesce(F.max(_BUCKET).over(before), F.min(_BUCKET).over(series)).alias(_FROM),
        F.coalesce(F.max("_at").over(before), F.lit(0)).alias(_START),
        F.max(_BUCKET).over(by_place.rangeBetween(0, max(lookahead - 1, 0))).alias("_reach"),
    ).where(F.col("_chunk_before").isNull() | (F.col("_chunk_before") != F.col(CHUNK)))
    following = F.lead(_BUCKET).over(along)
    return firsts.select(*names, CHUNK, F.col(_BUCKET).alias("_first"), following.alias("_next"), _FROM, _START,
                         (F.lead("_reach").over(along) if lookahead else F.lit(None)).alias("_to"))


def series_windows(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   bucket: Column, compute: Callable[[DataFrame, Window], DataFrame], *,
                   lookback: int, lookahead: int = 0,
                   chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Run ``compute(rows, w)`` with ``w`` ordered along each key's series.

    ``compute`` adds window columns using ``w`` (for example
    ``F.avg(x).over(w.rowsBetween(-4, 0))`` or ``F.lag(x).over(w)``); frames
    may reach at most ``lookback`` rows back and ``lookahead`` rows ahead.
    The result has the rows of ``df`` (each once) with the added columns and
    ``POS``, the 0-based position of each row in its key's series.
    """
    rows = df.withColumn(_BUCKET, bucket)
    bounds = chunk_bounds(rows, keys, lookback, lookahead, chunk_rows)
    names = bounds.columns[:len(keys)]
    at, last = F.col(_BUCKET), F.col("_next").isNull()
    inside = (at >= F.col(_FROM)) & (last | (at < F.col("_next")) | F.coalesce(at <= F.col("_to"), F.lit(False)))
    core = F.col("_first").isNull() | ((at >= F.col("_first")) & (last | (at < F.col("_next"))))
    copies = rows.join(F.broadcast(bounds), _same(keys, names) & inside, "left").select(
        *df.columns, F.coalesce(CHUNK, F.lit(0)).alias(CHUNK), F.coalesce(_START, F.lit(0)).alias(_START), core.alias(CORE))
    w = Window.partitionBy(*keys, CHUNK).orderBy(*order)
    numbered = copies.withColumn(POS, F.col(_START) + F.row_number().over(w) - 1).drop(_START)
    return compute(numbered, w).where(F.col(CORE)).drop(CORE, CHUNK)


def number_series(df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column,
                  chunk_rows: int = DEFAULT_CHUNK_ROWS) -> tuple[DataFrame, list[str]]:
    """Add ``POS``, the 0-based position of each row in its key's series; the keys are returned with the rows."""
    return series_windows(df, keys, order, bucket, lambda rows, w: rows, lookback=0, chunk_rows=chunk_rows), list(keys)
