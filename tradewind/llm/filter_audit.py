"""How text filters interact: what each removes, and what others would have removed anyway, in every order.

Every document gets a mask of the filters that it fails. Masks are counted for
each part of the corpus, and each part's counts become a decision diagram: one
level for each filter, a low edge for documents that pass and a high edge for those
that fail, equal subdiagrams stored once, and in every node the weight of the
documents below it. The path of low edges is then what an order of filters
keeps after each step. Swapping adjacent levels turns one order into the next, so
no order needs another pass over the corpus.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.tables import read_table, stored

#: More filters have too many orders to report each one.
MOST_FILTERS = 7
_WORD = r"[^\x20\x09-\x0D]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

Weight = tuple[int, ...]


class MaskDiagram:
    """Weights of failure masks as an ordered decision diagram whose levels can be swapped."""

    def __init__(self, filters: list[str], weights: dict[int, Weight]):
        """``weights`` maps masks to weights; bit k of a mask is set for documents that fail ``filters[k]``."""
        self.order = list(range(len(filters)))
        self.levels: list[dict[int, tuple[int, int]]] = [{} for _ in filters]
        self.known: list[dict[tuple[int, int], int]] = [{} for _ in filters]
        self.total: dict[int, Weight] = {}
        nothing = (0,) * len(next(iter(weights.values())))
        leaves: dict[Weight, int] = {}

        def build(level: int, mask: int) -> int:
            if level == len(filters):
                weight = weights.get(mask, nothing)
                leaf = leaves.setdefault(weight, len(self.total))
                self.total.setdefault(leaf, weight)
                return leaf
            return self._node(level, build(level + 1, mask), build(level + 1, mask | 1 << level))
        self.root = build(0, 0)

    def _node(self, level: int, low: int, high: int) -> int:
        node = self.known[level].get((low, high))
        if node is None:
            node = self.known[level][low, high] = len(self.total)
            self.levels[level][node] = (low, high)
            self.total[node] = tuple(map(sum, zip(self.total[low], self.total[high])))
        return node

    def swap(self, level: int) -> None:
        """Exchange the filters of two adjacent levels; nodes above keep their edges."""
        upper, lower = self.levels[level], self.levels[level + 1]
        self.levels[level + 1], self.known[level + 1] = {}, {}
        for node, (low, high) in upper.items():
            (passed_both, failed_lower), (failed_upper, failed_both) = lower[low], lower[high]
            upper[node] = (self._node(level + 1, passed_both, failed_upper), self._node(level + 1, failed_lower, failed_both))
        self.known[level] = {edges: node for node, edges in upper.items()}
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def kept(self) -> list[Weight]:
        """The weight of all documents, then of those that pass the first filter, the first two, and so on."""
        node, path = self.root, [self.total[self.root]]
        for level in self.levels:
            node = level[node][0]
            path.append(self.total[node])
        return path


def adjacent_swaps(n: int) -> Iterator[int]:
    """Places to swap with their right neighbours, one at a time, to go through all orders of ``n`` things."""
    if n < 2:
        return
    down = True
    for inner in itertools.chain(adjacent_swaps(n - 1), [None]):
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        if inner is not None:
            yield inner + 1 if down else inner
        down = not down


def _all_orders(filters: list[str], weights: dict[int, Weight]) -> pd.DataFrame:
    """Each order and step with the weights kept and removed and what the filter removes over all orders."""
    diagram, steps = MaskDiagram(filters, weights), []
    for place in itertools.chain([None], adjacent_swaps(len(filters))):
        if place is not None:
            diagram.swap(place)
        path, name = diagram.kept(), "".join(filters[k] for k in diagram.order)
        for step, k in enumerate(diagram.order):
            removed = [a - b for a, b in zip(path[step], path[step + 1])]
            steps.append((name, step + 1, filters[k], path[step + 1][0], *removed))
    extra = [f"lost_{k}" for k in range(len(removed) - 1)]
    table = pd.DataFrame(steps, columns=["filter_order", "step", "filter", "kept", "removed", *extra])
    fails = table[table.step == 1].groupby("filter").removed.first()
    alone = table[table.step == len(filters)].groupby("filter").removed.first()
    table["redundant"] = table["filter"].map(fails) - table.removed
    table["unique_fails"] = table["filter"].map(alone)
    table["shapley"] = table["filter"].map(table.groupby("filter").removed.sum())
    return table


def audit_filters(counts: DataFrame, filters: list[str], lost: dict[str, str] | None = None) -> DataFrame:
    """What each filter removes at each step of each order, for each part.

    ``counts`` has ``part``, ``mask`` (bit k set: fails ``filters[k]``), ``n``
    (documents) and the weight columns that ``lost`` maps to names of results;
    rows of one part and mask are added up. ``filters`` are one-letter names.
    Returns one row for each part, order and step: ``part``, ``filter_order``, ``step``,
    ``filter``, ``kept`` after the step, ``removed`` by it, ``redundant`` (failing the filter,
    removed before), ``unique_fails`` (failing no other filter), ``shapley`` (removed by the
    filter, summed over all orders) and the weights lost at the step. No rows give no result.
    """
    if not 1 <= len(filters) <= MOST_FILTERS or len(set(filters)) < len(filters) or any(len(f) != 1 for f in filters):
        raise ValueError(f"between 1 and {MOST_FILTERS} filters with different one-letter names are needed")
    lost = lost or {}
    sums = counts.groupBy("part", "mask").agg(*[F.sum(c).cast("bigint").alias(c) for c in ["n", *lost]])
    renamed = {f"lost_{k}": name for k, name in enumerate(lost.values())}
    columns = ["part", "filter_order", "step", "filter", "kept", "removed", "redundant", "unique_fails", "shapley", *lost.values()]
    texts = {"part", "filter_order", "filter"}
    schema = ", ".join(f"`{c}` {'string' if c in texts else 'int' if c == 'step' else 'bigint'}" for c in columns)

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        weights = {int(r[1]): tuple(int(v or 0) for v in r[2:]) for r in rows[["part", "mask", "n", *lost]].itertuples(index=False)}
        table = _all_orders(filters, weights).rename(columns=renamed)
        table["part"] = rows.part.iloc[0]
        return table[columns]
    return sums.groupBy("part").applyInPandas(audit, schema)


def quality_failures(text: Column) -> dict[str, Column]:
    """Whether a text fails each quality filter.

    A: under 100 words. B: under 80% of the words differ. C: over 10% of the characters are A-Z.
    D: holds one of ``#$%&*|``. Words lie between ASCII white space.
    """
    words, chars = F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)), F.length(text)
    upper = chars - F.length(F.translate(text, _UPPER, ""))
    return {"A": F.size(words) < 100, "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 80,
            "C": upper * 100 > chars * 10, "D": text.rlike(r"[#$%&*|]")}


def failure_counts(documents: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Count failure masks of the quality filters and of exact repetition for each part.

    Takes ``doc_id``, ``text`` and ``part`` of ``documents`` and ``quality`` and ``toxic`` of ``labels``.
    The fifth filter fails every document whose text an earlier one has, by ``doc_id`` (null
    last; rows that repeat an id count one after the other). A null text is empty, a null part
    the empty string. Returns ``part``, ``mask``, ``n``, ``good`` (quality 1) and ``toxic`` (toxic 1); rows add up.
    """
    text = F.coalesce("text", F.lit(""))
    fails = quality_failures(text)
    mask = sum((F.when(fail, 1 << k).otherwise(0) for k, fail in enumerate(fails.values())), F.lit(0))
    repeated = F.lit(1 << len(fails))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    facts = documents.select("doc_id", F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"), mask.alias("mask"),
                             F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"))
    facts = stored(facts.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]), "failures")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "part", "mask", "good", "toxic")).alias("first")
    firsts = facts.groupBy("digest").agg(first).select("first.*")
    # All documents count as repeated; then the first of each text is moved to the mask without that bit.
    sums = [F.sum(c).alias(c) for c in ("good", "toxic")]
    every = facts.groupBy("part", "mask").agg(F.count("*").alias("n"), *sums)
    once = firsts.groupBy("part", "mask").agg(F.count("*").alias("n"), *sums)
    less = once.select("part", F.col("mask") + repeated, *[-F.col(c) for c in ("n", "good", "toxic")])
    return every.withColumn("mask", F.col("mask") + repeated).union(less).union(once)


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The interaction of the five filters over all documents, for each language and order."""
    counts = failure_counts(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return audit_filters(counts, list("ABCDE"), {"good": "good_lost", "toxic": "toxic_lost"})
