"""The trie of shared conversation openings, with the text that each shared opening repeats.

Conversations are written as the digests of their turns and sorted, so that those
with a common opening lie side by side. The number of first turns that two
neighbours share is the depth at which their branches meet. Each range of the sorted
conversations is joined by union-find over these depths, deepest first: whenever two
components merge, a branching node is complete. Nodes that reach over the edge of a range
are kept as partial sums and added up with those of the neighbouring ranges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.llm.tables import stored

#: Different conversations in a range of the sorted order; results do not depend on it.
RANGE_ROWS = 20_000
#: Width of the conversation ids that are joined to one text before they are hashed.
ID_BLOCK = 4096
_DIGEST = 16

_SORTED = "path binary, lengths array<int>, n bigint, conv_id bigint, ends string"
_NODES = ("key string, parent_key string, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, "
          "n_children bigint, n_leaves bigint, written bigint, stored bigint, ends string")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation as the joined digests of its turns (``path``) and the ``lengths`` of their texts."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text).cast("binary"))
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), digest.alias("digest"), F.length(text).alias("length")).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    return (rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
            .select("conv_id", F.unhex(F.array_join("said.digest", "")).alias("path"), F.col("said.length").alias("lengths")))


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the sorted id blocks of each path: their count, their smallest id and the hash of all ids."""
    names = ["path", "lengths", "n", "conv_id", "ends"]
    path = lengths = n = least = state = None

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.binary(), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds, strict=True)], names=names)

    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["path"] != path:
                if state is not None:
                    done.append((path, lengths, n, least, state.hexdigest()))
                path, lengths, n, least, state = row["path"], row["lengths"], 0, row["conv_id"], hashlib.sha256()
            state.update((b"," if n else b"") + row["ids"].encode())
            n += row["n"]
        if done:
            yield packed(done)
    if state is not None:
        yield packed([(path, lengths, n, least, state.hexdigest())])


def shared_turns(a: bytes, b: bytes) -> int:
    """Number of first turns that two paths have in common."""
    low, high = 0, min(len(a), len(b)) // _DIGEST
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle * _DIGEST] == b[:middle * _DIGEST] else (low, middle - 1)
    return low


class Forest:
    """Joins the sorted paths of one range. A component is an interval of paths under one open top node."""

    def __init__(self, rows: list[dict], before: bytes | None, after: bytes | None):
        self.rows, self.nodes = rows, []
        paths = [r["path"] for r in rows]
        self.meets = [shared_turns(a, b) for a, b in zip(paths, paths[1:])]
        #: Depths down to which the first and the last path lie in nodes of the neighbouring ranges.
        self.left = -1 if before is None else shared_turns(before, paths[0])
        self.right = -1 if after is None else shared_turns(paths[-1], after)
        self.of = list(range(len(rows)))
        self.tops = [{"depth": len(r["lengths"]), "first": k, "last": k, "conv_id": r["conv_id"], "n_convs": r["n"],
                      "n_children": 0, "n_leaves": int(following < len(r["lengths"])), "written": 0, "stored": 0,
                      "ends": r["ends"], "below": []}
                     for k, (r, following) in enumerate(zip(rows, self.meets + [self.right], strict=True))]

    def _find(self, k: int) -> int:
        while self.of[k] != k:
            self.of[k] = k = self.of[self.of[k]]
        return k

    def _close(self, top: dict) -> None:
        """Finish the top node and open the one above it."""
        depth, first = top["depth"], top["first"]
        new = first > 0 or depth > self.left
        length = self.rows[first]["lengths"][depth - 1] if depth else 0
        top["written"] += top["n_convs"] * length
        top["stored"] += length if new else 0
        shared = depth <= self.left and first == 0 or depth <= self.right and top["last"] == len(self.rows) - 1
        key = hashlib.md5(self.rows[first]["path"][:depth * _DIGEST]).hexdigest() if shared else None
        node = {name: top[name] for name in ("depth", "conv_id", "n_convs", "n_children", "n_leaves", "written", "stored", "ends")}
        for child in top["below"]:
            child["parent_key"], child["parent_conv_id"] = key, None if shared else top["conv_id"]
        node |= {"key": key, "parent_key": None, "parent_conv_id": None}
        self.nodes.append(node)
        top |= {"depth": depth - 1, "n_children": int(new), "ends": None, "below": [node]}

    def _climb(self, k: int, depth: int) -> dict:
        while self.tops[k]["depth"] > depth:
            self._close(self.tops[k])
        return self.tops[k]

    def join(self) -> list[dict]:
        """All nodes of the range, those that it shares with its neighbours with a key."""
        for k in sorted(range(len(self.meets)), key=self.meets.__getitem__, reverse=True):
            left, right = self._find(k), self._find(k + 1)
            a, b = self._climb(left, self.meets[k]), self._climb(right, self.meets[k])
            if len(a["below"]) < len(b["below"]):
                a["below"], b["below"] = b["below"], a["below"]
            a["below"] += b["below"]
            for name in ("n_convs", "n_children", "n_leaves", "written", "stored"):
                a[name] += b[name]
            a |= {"conv_id": min(a["conv_id"], b["conv_id"]), "last": b["last"], "ends": a["ends"] or b["ends"]}
            self.of[right], self.tops[right] = left, None
        self._climb(self._find(0), -1)
        return self.nodes


def _joined_range(table: pa.Table) -> pa.Table:
    rows = sorted(table.to_pylist(), key=lambda r: r["path"])
    before = rows.pop(0)["path"] if not rows[0]["n"] else None
    after = rows.pop()["path"] if not rows[-1]["n"] else None
    names = [part.split()[0] for part in _NODES.split(", ")]
    nodes = Forest(rows, before, after).join()
    return pa.table({name: pa.array([node[name] for node in nodes], pa.string() if "key" in name or name == "ends" else pa.int64())
                     for name in names})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, range_rows: int = RANGE_ROWS) -> DataFrame:
    """One row for each different opening of the conversations, from the empty one on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns follow ``turn``, null first, and equal numbers
    follow role and text digest; a null role or text is empty. ``conversations`` may name
    conversations that have no turns. Rows without ``conv_id`` belong to no conversation and are
    left out. The digests of one conversation are held together. No conversations give no rows.

    A node's members are the conversations that begin with its turns. Returns ``conv_id`` (the smallest
    member), ``depth`` (turns), ``parent_conv_id`` (null for the root), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (childless nodes in the subtree, itself included), ``saved_tokens`` (characters that need not be
    stored again below and at the node if each opening is stored once) and ``ends_sha256`` (hash of the
    ascending, comma-joined ids of the members that end here).
    """
    block = F.expr(f"conv_id div {ID_BLOCK}").alias("block")
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    blocks = stored(conversation_paths(turns, conversations).groupBy("path", block).agg(
        ids.alias("ids"), F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), F.first("lengths").alias("lengths")), "id-blocks")
    ranges = max(1, -(-blocks.count() // range_rows))
    paths = stored(blocks.repartitionByRange(ranges, "path").sortWithinPartitions("path", "block")
                   .mapInArrow(_hashed_ids, _SORTED).withColumn("part", F.spark_partition_id()), "sorted-paths")
    # One row for each range: the last path before it and the first one after it.
    along = Window.orderBy("part")
    edges = (paths.groupBy("part").agg(F.min("path").alias("low"), F.max("path").alias("high"))
             .select("part", F.array_compact(F.array(F.lag("high").over(along), F.lead("low").over(along))).alias("near"))
             .select("part", F.explode("near").alias("path")))
    rows = paths.unionByName(edges.withColumn("n", F.lit(0).cast("bigint")), allowMissingColumns=True)
    nodes = stored(rows.groupBy("part").applyInArrow(_joined_range, _NODES), "trie-nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "written", "stored")]
    shared = stored(nodes.where("key is not null").groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *sums,
        F.max("ends").alias("ends")), "shared-nodes")
    every = nodes.where("key is null").unionByName(shared, allowMissingColumns=True)
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    under_shared = every.where("parent_key is not null").join(parents, "parent_key").withColumn("parent_conv_id", F.col("parent")).drop("parent")
    return every.where("parent_key is null").unionByName(under_shared).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("written") - F.col("stored")).alias("saved_tokens"),
        F.coalesce("ends", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
