"""Format reply trees as training conversations, with DataFrame functions only.

Messages form trees by their parent. Iterative self-joins that double their
reach list the messages from each leaf up to its root; branches are ranked by
the sum of their messages' scores, and each chosen path becomes one text with
marked turns and the spans that count for the training loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.llm.tables import stored

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Break up control strings: ``<|`` becomes ``<\\|``, and ``<\\`` becomes ``<\\\\``."""
    return F.replace(F.replace(text, F.lit("<\\"), F.lit("<\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("<\\\\"), F.lit("<\\"))


def turns_as_tree(turns: DataFrame) -> DataFrame:
    """Linear conversations (``conv_id, turn, role, text``) as trees: each row answers the one before it."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select("conv_id", F.row_number().over(order).alias("node"), "role", "text").select(
        "conv_id", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text",
        F.lit(0.0).alias("score"))


def format_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best ``branches`` root-to-leaf paths of every tree as formatted texts.

    Takes ``conv_id, node, parent, role, text, score``; a null parent marks a
    root, as does one that is not in the table. Null texts, roles and scores
    count as empty or 0. Returns ``conv_id, leaf, formatted, loss_spans`` (start
    from 1 and length in code points). Equal scores are ranked by the smaller leaf number. Messages with
    a null conv_id form one tree. A message whose parents run in a circle has
    no root, so no path leads to it.
    """
    nodes = stored(messages.select(
        F.struct("conv_id").alias("conv_id"),  # null ids inside a struct are equal in joins
        "node", "parent", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("score", F.lit(0.0)).alias("score")), "messages")
    sizes = nodes.groupBy("conv_id").agg(F.count("*").alias("size"))
    places = nodes.select("conv_id", "node", "parent").join(sizes, "conv_id")
    up = places.where("parent is not null").select("conv_id", "node", F.col("parent").alias("above"), "size")
    inner = up.select("conv_id", F.col("above").alias("node")).distinct()
    paths = places.join(inner, ["conv_id", "node"], "left_anti").select(
        "conv_id", F.col("node").alias("leaf"), "node", F.lit(0).alias("height"), "size")
    reach = 1
    while not up.isEmpty():  # a way up that is longer than its tree has messages runs in a circle
        higher = paths.join(up.drop("size"), ["conv_id", "node"]).select(
            "conv_id", "leaf", F.col("above").alias("node"), (F.col("height") + reach).alias("height"), "size")
        paths = stored(paths.unionByName(higher), "paths")
        further = up.select("conv_id", F.col("node").alias("above"), F.col("above").alias("top"))
        reach *= 2
        up = stored(up.join(further, ["conv_id", "above"]).where(F.col("size") >= reach)
                    .select("conv_id", "node", F.col("top").alias("above"), "size"), "jumps")
    whole = paths.join(nodes, ["conv_id", "node"])
    ranked = Window.partitionBy("conv_id").orderBy(F.desc("total"), "leaf")
    chosen = (whole.groupBy("conv_id", "leaf").agg(F.sum("score").alias("total"), F.max("height").alias("height"), F.first("size").alias("size"))
              .where("height < size")
              .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= branches).select("conv_id", "leaf"))
    head = F.concat(F.lit(START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit("<\\n")), F.lit("\n"))
    turn = F.struct((-F.col("height")).alias("place"), head.alias("head"), escape(F.col("text")).alias("body"),
                    (F.col("role") == TRAINED_ROLE).alias("trained"))
    lists = (whole.join(chosen, ["conv_id", "leaf"]).groupBy("conv_id", "leaf")
             .agg(F.sort_array(F.collect_list(turn)).alias("turns")))
    closing = END + "\n"
    size = lambda t: F.length(t["head"]) + F.length(t["body"]) + len(closing)
    first = F.struct(F.lit(1).alias("next"), F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("spans"))
    step = lambda s, t: F.struct((s["next"] + size(t)).alias("next"), F.when(t["trained"], F.concat(s["spans"], F.array(
        F.struct((s["next"] + F.length(t["head"])).alias("start"), F.length(t["body"]).alias("length"))))
    ).otherwise(s["spans"]).alias("spans"))
    return lists.select("conv_id.conv_id", "leaf", F.concat_ws("", F.transform(
        "turns", lambda t: F.concat(t["head"], t["body"], F.lit(closing)))).alias("formatted"),
        F.aggregate("turns", first, step, lambda s: s["spans"]).alias("loss_spans"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Digest of each conversation, taken from the formatted text and its loss spans alone."""
    text = F.col("formatted")
    parts = F.slice(F.split(text, r"<\|im_start\|>"), 2, 1_000_000_000)
    turn = lambda p: F.concat(
        unescape(F.replace(F.substring_index(p, "\n", 1), F.lit("<\\n"), F.lit("\n"))), F.lit("\n"),
        unescape(F.substring(p, F.instr(p, "\n") + 1, F.length(p) - F.instr(p, "\n") - len(END) - 1)), F.lit("\n"))
    loss = F.concat_ws("", F.transform("loss_spans", lambda s: unescape(F.substring(text, s["start"], s["length"]))))
    return formatted.select(
        "conv_id", F.size(parts).cast("bigint").alias("n_turns"),
        F.sha2(F.concat_ws("", F.transform(parts, turn)).cast("binary"), 256).alias("turns_sha256"),
        F.length(loss).cast("bigint").alias("loss_chars"), F.sha2(loss.cast("binary"), 256).alias("loss_sha256"),
        F.length(text).cast("bigint").alias("formatted_chars"))


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Format whole conversations and return what can be read back from the output."""
    return read_back(format_trees(turns_as_tree(turns)))
