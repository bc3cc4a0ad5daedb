"""Pack documents into training sequences of several permitted lengths by best fit.

Pieces are packed longest first. A piece goes to the open bin that it fills
best; if none has room, the bin length with the least cost per word that can
still fill it is opened. At the end each bin shrinks to the smallest permitted
length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.mixing import word_count
from tradewind.llm.tables import read_table, stored

#: Permitted sequence lengths in words.
LENGTHS = (512, 1024, 2048, 4096)
#: Fixed cost of a sequence, in words.
SEQUENCE_COST = 16
#: Pieces packed together in one group; more would hardly fill bins better.
GROUP_PIECES = 4096


def best_fit(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS) -> list[tuple[int, int, int]]:
    """Bin number, offset and final bin length of each piece, in the given order."""
    lengths = sorted(lengths)
    left, room, bins, placed = sum(sizes), [], [], [(0, 0)] * len(sizes)
    for at in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        size = sizes[at]
        k = bisect_left(room, (size, -1))
        if k < len(room):
            free, number = room.pop(k)
        else:
            free = min((c for c in lengths if c >= size), key=lambda c: ((c + SEQUENCE_COST) / min(c, left), c))
            number = len(bins)
            bins.append(0)
        placed[at] = (number, bins[number])
        bins[number] += size
        left -= size
        if free > size:
            insort(room, (free - size, number))
    final = [next(c for c in lengths if c >= used) for used in bins]
    return [(number, offset, final[number]) for number, offset in placed]


def pack_documents(documents: DataFrame, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """Assign every word of every document to a place in a sequence.

    Returns one row per piece: ``doc_id``, ``start`` and ``size`` (its words in
    the document), ``sequence_id``, ``sequence_length`` and ``offset``. Texts
    longer than the longest sequence are cut into pieces; texts without words
    take no place and have no row. Repeated rows are packed as often as they occur.
    """
    longest = max(lengths)
    pieces = stored(
        documents.select("doc_id", word_count(F.col("text")).alias("words")).where("words > 0")
        .select("doc_id", "words", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("words") - 1,
                                                        F.lit(longest).cast("bigint"))).alias("start"))
        .select("doc_id", "start", F.least(F.col("words") - F.col("start"), F.lit(longest)).alias("size")), "pieces")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "start"]).reset_index(drop=True)
        placed = best_fit(rows["size"].tolist(), lengths)
        group = int(rows["group"].iloc[0])
        rows["sequence_id"] = [group << 32 | number for number, _, _ in placed]
        rows["sequence_length"] = [length for *_, length in placed]
        rows["offset"] = [offset for _, offset, _ in placed]
        return rows.drop(columns="group")

    return (pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups))).groupBy("group")
            .applyInPandas(pack, "doc_id bigint, start bigint, size bigint, sequence_id bigint, "
                                 "sequence_length bigint, offset bigint"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into training sequences."""
    return pack_documents(read_table(spark, folder, "documents"))
