"""Turn raw documents into packed training sequences.

Each stage takes (spark, documents, folder), works on all documents that the
stage before kept, and returns a DataFrame; ``run`` stores each result and
reads it back for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm import language, mixing, near_duplicates, packing, toxicity
from tradewind.llm.tables import read_table, stored


#: Columns that stages read. All others are passed on, whatever their names.
READ = ("doc_id", "text", "lang", "source")


def apart(docs: DataFrame) -> DataFrame:
    """The documents with the columns that no stage reads under names that no stage adds."""
    return docs.toDF(*[c if c in READ else f"passed_on_{k}" for k, c in enumerate(docs.columns)])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold."""
    own = apart(docs)
    scored = toxicity.score_toxicity(own, own, read_table(spark, folder, "labels"))
    return scored.where(F.col("toxicity") < toxicity.TOXIC_FROM).select(*own.columns).toDF(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is recognised with enough confidence."""
    own = apart(docs)
    return language.identify_languages(own, own).where("accepted").select(*own.columns).toDF(*docs.columns)


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a stored number in ``row``, as ids can be null or repeated."""
    return stored(docs.withColumn("row", F.monotonically_increasing_id()), "numbered")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; documents without an id all stay."""
    own = apart(docs)
    rows = numbered(own)
    named = rows.where("doc_id is not null")
    groups = near_duplicates.near_duplicate_groups(named.select(F.col("row").alias("doc_id"), "text"))
    kept = (groups.select(F.col("doc_id").alias("row"), "component_id").join(named.select("row", "doc_id"), "row")
            .groupBy("component_id").agg(F.min(F.struct("doc_id", "row")).alias("first")).select("first.row"))
    return named.join(kept, "row", "left_semi").unionByName(rows.where("doc_id is null")).select(
        *own.columns).toDF(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated as often as the source mix takes them."""
    own = apart(docs)
    rows = numbered(own)
    copies = mixing.mix_rows(rows).where("copies > 0").select("row", "copies")
    return (rows.join(copies, "row").withColumn("copies", F.explode(F.sequence(F.lit(1), "copies")))
            .select(*own.columns).toDF(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document's words in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
