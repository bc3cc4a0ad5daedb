"""JDBC readers for a signal table kept in a relational database.

Both readers split the read across tasks on a numeric or date column so a
large table is not pulled through one connection, and the date filter of
``read_jdbc_since`` is pushed into the database query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict, *,
                    partition_column: str, lower_bound, upper_bound, num_partitions: int) -> DataFrame:
    """The whole table, read in ``num_partitions`` ranges of ``partition_column``."""
    return (spark.read.format("jdbc")
            .option("url", url).option("dbtable", table)
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
            .options(**properties).load())


def read_jdbc_since(spark: SparkSession, url: str, table: str, properties: dict, after: dt.date, *,
                    date_column: str = "trade_date", num_partitions: int = 8,
                    until: dt.date | None = None) -> DataFrame:
    """Rows with ``date_column > after``; the comparison runs in the database."""
    until = until or dt.date.today()
    df = read_jdbc_table(spark, url, table, properties, partition_column=date_column,
                         lower_bound=after.isoformat(), upper_bound=until.isoformat(),
                         num_partitions=num_partitions)
    return df.where(F.col(date_column) > F.lit(after))
