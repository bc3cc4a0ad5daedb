"""Small helpers shared by the corpus operators: stored steps, split rule, column passing."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind.session import new_work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage, survives lost executors, and tells Spark the real size,
    so later joins broadcast a side only when it is measurably small.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def append_columns(df: DataFrame, text: str, fields: list[T.StructField],
                   scorer: Callable[[], Callable[[list], list[list]]]) -> DataFrame:
    """Add columns computed from the ``text`` column, batch by batch, without a shuffle.

    ``scorer()`` is called once per task and returns a function from a list of
    texts (``None`` for null) to one list of values per new field. An incoming
    column with the name of a new field is replaced.
    """
    new = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in new]
    types = [pa.float64() if isinstance(f.dataType, T.DoubleType) else
             pa.int64() if isinstance(f.dataType, T.LongType) else
             pa.int32() if isinstance(f.dataType, T.IntegerType) else
             pa.bool_() if isinstance(f.dataType, T.BooleanType) else pa.string() for f in fields]
    names = [f.name for f in kept] + [f.name for f in fields]
    at = len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer()
        for batch in batches:
            values = score(batch.column(at).to_pylist())
            made = [pa.array(v, t) for v, t in zip(values, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], *made], names=names)

    source = df.select(*[F.col(f"`{f.name}`") for f in kept], F.col(f"`{text}`").alias("__scored_text"))
    return source.mapInArrow(run, T.StructType(kept + fields))
