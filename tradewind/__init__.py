"""tradewind: daily equity market analytics on Spark.

The package turns landed exchange replies (trade summaries, sector indices and
company information) into validated buffer tables, keeps a warehouse in step
with set-based upserts and incremental loads, computes rolling price,
volatility and liquidity indicators with trade signals, and trains and applies
a gradient-boosted forecast of next-day returns.

Layout:

* ``sources``    reading and writing tables and landed feed replies
* ``functions``  column expressions (indicators, exact ratios, JSON coercion)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      the named jobs and queries over a folder of tables
* ``streaming``  the streaming form of the daily ingest
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
