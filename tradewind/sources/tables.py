"""Scans and sinks of the raw tables (Parquet folders).

Tables are read with their declared schema so that a missing column fails at
once and types never depend on inference.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tradewind import schemas
from tradewind.session import new_work_dir


#: Tables written by the jobs hold many doubles, which this codec keeps smaller than Parquet's default does.
COMPRESSION = "zstd"
#: Folders that a task writes at once; the rows of further ones are sorted by folder first.
OPEN_FOLDERS = 100


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Full scan of one raw table stored as ``<folder>/<name>.parquet``."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work area and read it back, so that it is computed once."""
    path = new_work_dir(df.sparkSession, label)
    df.write.option("compression", COMPRESSION).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def open_folders(spark: SparkSession) -> Iterator[None]:
    """Let tasks write to many folders of a partitioned table at once.

    By default Spark sorts all rows of a task by folder, which spills when the task reads a large file.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(OPEN_FOLDERS))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_folders(rows: DataFrame, column: str, path: str, changed_only: bool = False) -> None:
    """Replace the table at ``path``, kept in a folder for each value of ``column``.

    With ``changed_only`` the folders that get no rows stay as they are.
    """
    with open_folders(rows.sparkSession):
        (rows.write.mode("overwrite").option("compression", COMPRESSION)
         .option("partitionOverwriteMode", "dynamic" if changed_only else "static").partitionBy(column).parquet(path))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark finds a Parquet table at ``path``; other errors are raised."""
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True
