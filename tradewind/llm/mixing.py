"""Mix document sources to target weights by weighted fair queueing.

Each source's documents are shuffled by a hash and may be used twice. A copy's
virtual time is the source's words up to the middle of that copy divided by the
source's weight. All copies are sorted by virtual time and the order is cut
where the word budget is filled, which rounds every source to its nearest copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.llm.tables import read_table, stored

WEIGHTS = (5, 2, 1)
BUDGET_PERCENT = 150
COPIES = 2
#: Rows that one task numbers at a time; results do not depend on it.
SLOT_ROWS = 20_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint"), F.lit(0).cast("bigint"))


def source_targets(sizes: list[tuple[str | None, int]]) -> dict[str | None, tuple[int, float]]:
    """Weight and target words of each source; what a full source leaves is shared again by weight."""
    order = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    weight = {name: WEIGHTS[k % len(WEIGHTS)] for k, (name, _) in enumerate(order)}
    most = {name: float(COPIES * n) for name, n in order}
    left, open_, target = BUDGET_PERCENT / 100 * sum(n for _, n in order), set(weight), {}
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if most[s] <= weight[s] * share}
        target |= {s: most[s] if full else weight[s] * share for s in full or open_}
        left -= sum(most[s] for s in full)
        open_ -= full or open_
    return {s: (weight[s], target[s]) for s in weight}


def mix_sources(documents: DataFrame) -> DataFrame:
    """How often the mix takes each document.

    Takes ``doc_id``, ``text`` and ``source``. Returns one row per input row:
    ``doc_id``, ``size`` (words), ``source_size``, ``target``, ``taken`` (words,
    repeats counted) and ``copies``. Texts without words have size 0 and one
    copy. Equal rows are told apart by their order only. Only one line per
    source is gathered on the driver.
    """
    return mix_rows(documents.withColumn("row", F.monotonically_increasing_id())).drop("row")


def mix_rows(documents: DataFrame) -> DataFrame:
    """``mix_sources`` for documents with a distinct number in ``row``, which is returned too."""
    rows = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                   F.xxhash64("doc_id", F.lit("mix")).alias("place"), "row"), "mix-sizes")
    sums = [(r["source"], r["size"], r["n"]) for r in
            rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()]
    plan = source_targets([(s, n) for s, n, _ in sums])
    table = [(k, s, n, float(plan[s][0]), float(plan[s][1])) for k, (s, n, _) in enumerate(sums)]
    sources = documents.sparkSession.createDataFrame(
        table, "source_no int, source string, source_size bigint, weight double, target double")
    slots = max(1, -(-sum(n for *_, n in sums) // SLOT_ROWS))
    rows = rows.join(sources, rows["source"].eqNullSafe(sources["source"])).drop("source").withColumn(
        "slot", F.floor((F.col("place") / F.lit(2.0 ** 64) + 0.5) * slots))
    before = (rows.groupBy("source_no", "slot").agg(F.sum("size").alias("in_slot"))
              .withColumn("before", F.sum("in_slot").over(Window.partitionBy("source_no").orderBy("slot")) - F.col("in_slot"))
              .drop("in_slot"))
    within = Window.partitionBy("source_no", "slot").orderBy("place", "doc_id", "row")
    middle = F.col("before") + F.sum("size").over(within) - F.col("size") / 2
    copies = (rows.join(before, ["source_no", "slot"]).withColumn("middle", middle)
              .where("size > 0").withColumn("copy", F.explode(F.array(*[F.lit(k) for k in range(COPIES)])))
              .withColumn("time", (F.col("middle") + F.col("copy") * F.col("source_size")) / F.col("weight"))
              .select("row", "time", "size"))
    parts = max(1, -(-COPIES * slots // 2))
    queue = stored(copies.repartitionByRange(parts, "time", "row").sortWithinPartitions("time", "row")
                   .withColumn("part", F.spark_partition_id()), "mix-queue")
    ahead = (queue.groupBy("part").agg(F.sum("size").alias("in_part"))
             .withColumn("ahead", F.sum("in_part").over(Window.orderBy("part")) - F.col("in_part")).drop("in_part"))
    budget = BUDGET_PERCENT / 100 * sum(n for _, n, _ in sums)
    reached = F.col("ahead") + F.sum("size").over(Window.partitionBy("part").orderBy("time", "row")) - F.col("size") / 2
    used = (queue.join(ahead, "part").withColumn("reached", reached).where(F.col("reached") <= budget)
            .groupBy("row").agg(F.count("*").alias("used")))
    return rows.join(used, "row", "left").select(
        "row", "doc_id", "size", "source_size", "target", (F.col("size") * F.coalesce("used", F.lit(0))).alias("taken"),
        F.when(F.col("size") == 0, 1).otherwise(F.coalesce("used", F.lit(0))).cast("int").alias("copies"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that the mix takes from every document."""
    return mix_sources(read_table(spark, folder, "documents"))
