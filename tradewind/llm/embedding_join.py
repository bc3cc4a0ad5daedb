"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with cosine c lie sqrt(2 - 2c) apart. Vectors are rotated to their
principal directions, put in the order of grid cells of that width, and cut
into blocks. Pairs of sequence intervals are split again and again, skipping
those whose bounding boxes lie further apart; the remaining pairs of blocks are
compared in numpy, again in intervals. Equal vectors are compared once. The
grid's first direction is the vector's length in numbers, so that vectors of
different lengths lie far apart.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.llm.components import connected_components
from tradewind.llm.tables import read_table, stored

#: Most vectors in a block. Each block is sent to the blocks near it, so fewer blocks move less data.
BLOCK_ROWS = 16384
#: Smaller inputs are cut into this many blocks, so that several tasks share the work.
LEAST_BLOCKS = 4
LEAF_ROWS = 256
#: Principal directions that order the grid, and those that bound the blocks.
GRID, BOUNDS = 4, 8
#: The rotation is fitted on about this many vectors of the most frequent length; any rotation gives the same links.
SAMPLE = 5000
#: Distance in the grid between vectors whose lengths differ by one; unit vectors lie at most 2 apart.
LENGTH_STEP = 3.0


def _unit(rows) -> np.ndarray:
    x = np.stack([np.frombuffer(r, np.float64) for r in rows])
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _leaf_links(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each linked row and column the number of the first row of its component."""
    none = len(near)
    rows = np.where(near.any(1), np.arange(none), none)
    while True:
        columns = np.where(near, rows[:, None], none).min(0)
        now = np.minimum(rows, np.where(near, columns[None, :], none).min(1))
        if (now == rows).all():
            return rows, columns
        rows = now


def embedding_groups(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is ``threshold`` or more.

    Takes ``vec_id`` and ``embedding``. Returns one row per input row:
    ``vec_id, n_links, component_id, kept``. Null and zero vectors, those with
    null or non-finite components link with nothing; the others link with vectors
    of their own length. A row with a null vec_id has a null component and is kept.
    """
    value = F.col("embedding").cast("array<double>")
    good = F.col("vec_id").isNotNull() & F.coalesce(F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < math.inf))
                                                    & F.exists(value, lambda v: v != 0), F.lit(False))
    rows = stored(vectors.select("vec_id", F.when(good, value).alias("v")), "vectors")
    common = rows.where("v is not null").groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = common["n"] if common else 0

    def pack(batches):
        for frame in batches:
            frame["v"] = [np.asarray(v, np.float64).tobytes() for v in frame["v"]]
            yield frame

    packed = rows.where("v is not null").mapInPandas(pack, "vec_id bigint, v binary")
    classes = stored(packed.groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vector-classes")
    share = 1e6 * min(1.0, SAMPLE / common["count"]) if common else 0
    sample = [r["v"] for r in classes.where((F.length("v") == 8 * length) & (F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share))
              .select("v").collect()]
    turn = np.linalg.eigh(np.cov(_unit(sample).T))[1][:, ::-1] if len(sample) > 1 and length > 1 else np.eye(length)
    width = math.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-9
    bounds, grid = 1 + BOUNDS, 1 + GRID
    places = [f"p{k}" for k in range(bounds)]

    def low(x: np.ndarray) -> np.ndarray:
        """Places of unit vectors of one length; no two lie further apart than the vectors do."""
        along = (x @ turn if x.shape[1] == length else x)[:, :BOUNDS]
        return np.pad(np.column_stack([np.full(len(x), LENGTH_STEP * x.shape[1]), along]), ((0, 0), (0, BOUNDS - along.shape[1])))

    def project(batches):
        for frame in batches:
            for _, part in frame.groupby(frame["v"].map(len)):
                yield pd.concat([part, pd.DataFrame(low(_unit(part["v"])), columns=places, index=part.index)], axis=1)

    cells = [F.floor(F.col(f"p{k}") / width) for k in range(grid)]
    count = classes.count()
    if not count:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    schema = "v binary, id bigint, copies bigint" + "".join(f", {p} double" for p in places)
    block_rows = min(BLOCK_ROWS, -(-count // LEAST_BLOCKS))
    ordered = stored(classes.mapInPandas(project, schema).repartitionByRange(-(-count // block_rows), *cells, "id")
                     .sortWithinPartitions(*cells, "id").withColumn("part", F.spark_partition_id())
                     .withColumn("place", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))), "grid-order")
    ahead = ordered.groupBy("part").agg(F.count("*").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("ahead"))
    numbered = ordered.join(ahead, "part").withColumn("block", F.floor((F.col("ahead") + F.col("place")) / block_rows).cast("int"))
    box = [f(p).alias(f"{n}_{p}") for p in places for f, n in ((F.min, "low"), (F.max, "high"))]
    blocks = stored(numbered.groupBy("block").agg(*box), "blocks")
    pairs = _close_blocks(blocks, places, width)
    sides = pairs.select("i", "j", F.explode(F.array_distinct(F.array("i", "j"))).alias("block"))

    def compare(key, frame: pd.DataFrame) -> pd.DataFrame:
        i, j = key
        frame = frame.sort_values("id")
        found = [pd.DataFrame({"id": [], "links": [], "to": []})]
        for _, part in frame.groupby(frame["v"].map(len)):
            a, b = part[part["block"] == i], part[part["block"] == j]
            if len(a) and len(b):
                found.append(links_between(a, b, i == j))
        return pd.concat(found[1:] or found)

    def links_between(a: pd.DataFrame, b: pd.DataFrame, same: bool) -> pd.DataFrame:
        x, y = _unit(a["v"]), _unit(b["v"])
        order_x, order_y = (np.lexsort(np.floor(low(z)[:, :grid] / width).T[::-1]) for z in (x, y))
        x, y, a, b = x[order_x], y[order_y], a.iloc[order_x], b.iloc[order_y]
        low_x, low_y = low(x), low(y)
        ids_a, ids_b, n_a, n_b = (f.to_numpy() for f in (a["id"], b["id"], a["copies"], b["copies"]))
        of_a, of_b, found = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64), []
        todo = [(0, len(a), 0, len(b))]
        while todo:
            r, s, t, u = todo.pop()
            p, q = low_x[r:s], low_y[t:u]
            gap = np.maximum(0, np.maximum(p.min(0) - q.max(0), q.min(0) - p.max(0)))
            if (gap ** 2).sum() > width ** 2 + 1e-9:
                continue
            if s - r > LEAF_ROWS or u - t > LEAF_ROWS:
                m, n = ((r + s) // 2, (t + u) // 2)
                todo += [(k, l, v, w) for k, l in (((r, m), (m, s)) if s - r > LEAF_ROWS else ((r, s),))
                         for v, w in (((t, n), (n, u)) if u - t > LEAF_ROWS else ((t, u),))]
                continue
            near = x[r:s] @ y[t:u].T >= threshold
            if near.any():
                of_a[r:s] += near @ n_b[t:u]
                of_b[t:u] += n_a[r:s] @ near
                first, second = _leaf_links(near)
                for ids, label in ((ids_a[r:s], first), (ids_b[t:u], second)):
                    linked = label < s - r
                    found.append(np.stack([ids[linked], ids_a[r:s][label[linked]]]))
        links = pd.DataFrame({"id": ids_a, "links": of_a, "to": ids_a})
        if not same:
            links = pd.concat([links, pd.DataFrame({"id": ids_b, "links": of_b, "to": ids_b})])
        edges = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.empty((2, 0), np.int64)
        edges = edges[:, edges[0] != edges[1]]
        return pd.concat([links[links["links"] > 0], pd.DataFrame({"id": edges[0], "links": 0, "to": edges[1]})])

    found = stored(sides.join(numbered.select("block", "id", "copies", "v"), "block").groupBy("i", "j").applyInPandas(
        compare, "id bigint, links bigint, to bigint"), "vector-links")
    groups = connected_components(found.where("id <> `to`"), "id", "to").withColumnRenamed("node", "id")
    totals = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = classes.join(totals, "id", "left").join(groups, "id", "left").select("v", "id", "copies", "links", "component")
    named = packed.join(known, "v").groupBy("vec_id").agg(F.max("links").alias("links"), F.min(F.coalesce("component", "id")).alias("component"))
    return rows.join(named, "vec_id", "left").select(
        "vec_id", F.greatest(F.coalesce(F.col("links") - 1, F.lit(0)), F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"))


def _close_blocks(blocks: DataFrame, places: list[str], width: float) -> DataFrame:
    """Pairs of blocks that may hold a link, found by splitting pairs of intervals eightfold."""
    levels = max(1, math.ceil(math.log(max(2, blocks.count()), 8)))
    pairs = blocks.sparkSession.createDataFrame([(0, 0)], "i int, j int")
    for level in range(levels - 1, -1, -1):
        node = F.shiftright("block", 3 * level)
        boxes = blocks.groupBy(node.alias("node")).agg(
            *[f(f"{n}_{p}").alias(f"{n}_{p}") for p in places for f, n in ((F.min, "low"), (F.max, "high"))])
        one, two = ([F.struct("*").alias(s), F.shiftright("node", 3).alias(k)] for s, k in (("a", "i"), ("b", "j")))
        gaps = [F.greatest(F.lit(0.0), F.col(f"a.low_{p}") - F.col(f"b.high_{p}"), F.col(f"b.low_{p}") - F.col(f"a.high_{p}"))
                for p in places]
        pairs = stored(pairs.join(boxes.select(*one), "i").join(boxes.select(*two), "j")
                       .where((F.col("a.node") <= F.col("b.node")) & (reduce(lambda s, g: s + g * g, gaps, F.lit(0.0)) <= width ** 2 + 1e-9))
                       .select(F.col("a.node").alias("i"), F.col("b.node").alias("j")), "block-pairs")
    return pairs


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.95."""
    return embedding_groups(read_table(spark, folder, "embeddings"))
