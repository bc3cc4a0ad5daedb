"""Near-duplicate documents by b-bit MinHash, confirmed on whole shingle sets.

Each document's set of word shingles is reduced to minima under many hash
functions. Five minima at a time form a band key; documents that share a band
key are candidates. Of every minimum only two bits are kept in a packed
signature, and the share of equal bit pairs, corrected for chance collisions,
estimates the similarity of candidates before their whole sets are compared.

Documents with equal sets are one class from the start, so large groups of
copies cost one comparison. Members of a bucket are first compared with a few
hubs; then every pair of members that is still in different components is
compared, so no link between components is lost.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.components import connected_components
from tradewind.llm.shingles import mix, shingle_hashes
from tradewind.llm.tables import read_table, stored

BANDS = 32
ROWS = 5
HASHES = BANDS * ROWS
#: Two bits of each minimum, 32 minima to a 64-bit word.
SIGNATURE_WORDS = HASHES // 32
#: How far below the threshold an estimate may lie: over four standard errors of 160 two-bit cells.
MARGIN = 0.18
#: Places of the parities that rule out pairs before their whole sets are compared.
PARITY_BITS = 1024

_HASH = mix(np.arange(1, HASHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
_BAND = mix(np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
_EVEN_BITS = 0x5555555555555555


def minima(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each hash function; long sets are taken in blocks."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(hashes), 2048):
        block = hashes[start:start + 2048]
        np.minimum(least, (_HASH[:, None] * block[None, :]).min(axis=1), out=least)
    return least


def signature(least: np.ndarray) -> np.ndarray:
    """Two low bits of each minimum, packed into 64-bit words."""
    bits = (least ^ (least >> np.uint64(32))) & np.uint64(3)
    places = np.arange(32, dtype=np.uint64) * np.uint64(2)
    return np.bitwise_or.reduce(bits.reshape(SIGNATURE_WORDS, 32) << places, axis=1)


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of minima."""
    keys = _BAND.copy()
    for column in least.reshape(BANDS, ROWS).T:
        keys = mix(keys ^ column)
    return keys


def parities(hashes: np.ndarray) -> np.ndarray:
    """Whether an odd number of the set's hashes falls in each of ``PARITY_BITS`` places, packed into 64-bit words.

    A hash that only one of two sets has changes one place, so two sets differ
    in at least as many hashes as their parities differ in places.
    """
    odd = np.bincount((hashes & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _summaries(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, bits, keys = [], [], [], []
            for text in batch.column(1).to_pylist():
                hashes = shingle_hashes(text, size)
                counts.append(len(hashes))
                if not len(hashes):
                    digests.append(None), bits.append(None), keys.append(None)
                    continue
                least = minima(hashes)
                both = mix(hashes + np.uint64(1)).sum(), (hashes * mix(hashes)).sum()
                digests.append(np.array(both, np.uint64).tobytes())
                bits.append(signature(least).view(np.int64))
                keys.append(band_keys(least).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bits, pa.list_(pa.int64())), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc", "n", "digest", "bits", "bands"])
    return run


def _whole_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_hashes(text, size) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                 pa.array([parities(s) for s in sets], pa.list_(pa.int64()))], names=["doc", "shingles", "parity"])
    return run


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity from the share of equal two-bit cells, less the quarter that agrees by chance."""
    def unequal(k: int) -> Column:
        apart = a[k].bitwiseXOR(b[k])
        return F.bit_count((apart.bitwiseOR(F.shiftrightunsigned(apart, 1))).bitwiseAND(F.lit(_EVEN_BITS)))
    equal = 1 - sum((unequal(k) for k in range(1, SIGNATURE_WORDS)), unequal(0)) / F.lit(float(HASHES))
    return (equal - 0.25) / 0.75


def unequal_places(a: Column, b: Column) -> Column:
    """Number of places in which two packed parities differ."""
    apart = [F.bit_count(a[k].bitwiseXOR(b[k])) for k in range(PARITY_BITS // 64)]
    return sum(apart[1:], apart[0])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets reach the threshold."""
    left = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(left, "a").join(right, "b")
            .select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("both"))
            .where(F.col("common") * 100 >= (F.col("both") - F.col("common")) * percent).select("a", "b"))


def near_duplicate_groups(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union or more.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    doc_id reachable over links, itself included) and ``kept`` (it is that
    document). Null, empty and blank texts have no shingles and link with
    nothing. Rows that repeat a doc_id share its component. A null doc_id can't
    be named, so such a row has a null component and is kept.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc"), F.col("text").cast("binary").alias("text"))
    rows = stored(texts.mapInArrow(
        _summaries(size), "doc bigint, n bigint, digest binary, bits array<bigint>, bands array<bigint>"), "minhash")
    named = rows.where("doc is not null and n > 0")
    classes = stored(named.groupBy("digest").agg(F.min(F.struct("doc", "n", "bits", "bands")).alias("of"))
                     .select("digest", "of.*"), "shingle-classes")
    members = classes.select("doc", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("members")).where("members > 1").select("band")
    members = stored(members.join(shared, "band"), "band-members")
    candidates = stored(members.select("doc").distinct(), "candidates")
    sets = stored(texts.join(candidates, "doc", "left_semi").dropDuplicates(["doc"])
                  .mapInArrow(_whole_sets(size), "doc bigint, shingles array<bigint>, parity array<bigint>"), "shingle-sets")
    facts = stored(classes.join(sets.select("doc", "parity"), "doc").select("doc", "n", "bits", "parity"), "signatures")
    links = _bucket_links(members, facts, sets, percent)
    found = connected_components(links).withColumnRenamed("node", "doc")
    labelled = (classes.select("digest", "doc").join(found, "doc", "left")
                .select("digest", F.coalesce("component", "doc").alias("component")))
    return (rows.select("doc", "n", "digest").join(labelled, "digest", "left")
            .withColumn("component", F.when(F.col("doc").isNotNull(), F.coalesce("component", "doc")))
            .select(F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.col("component").alias("component_id"),
                    F.coalesce(F.col("doc") == F.col("component"), F.lit(True)).alias("kept")))


def _bucket_links(members: DataFrame, facts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that join all bucket members whose sets reach the threshold.

    In each pass the members outside a bucket's largest component are compared with one
    hub inside it, another one each time, for as long as the last pass halved the work that is
    left. Then all pairs that still lie in different components are compared, so the result
    does not depend on the hubs, and few of the pairs of a large group are ever listed.
    """
    labelled, links, before = members.withColumn("component", F.col("doc")), None, math.inf
    for turn in itertools.count():
        mixed = _mixed_buckets(labelled, turn)
        todo = mixed.where("component <> largest").agg(F.sum("members")).first()[0] or 0
        if not todo and links is not None:
            return links
        hubs = todo < before / 2
        pairs = stored(_plausible(mixed, facts, percent, hubs), "pairs")
        new = _confirmed(pairs, sets, percent)
        links = stored(new if links is None else links.unionByName(new), "links")
        if not hubs:
            return links
        found, before = connected_components(links).withColumnRenamed("node", "doc"), todo
        labelled = stored(mixed.select("band", "doc").join(found, "doc", "left")
                          .select("band", "doc", F.coalesce("component", "doc").alias("component")), "labelled-members")


def _mixed_buckets(labelled: DataFrame, turn: int) -> DataFrame:
    """Members of the buckets that hold several components, with the bucket's largest one and a hub in it."""
    parts = labelled.groupBy("band", "component").agg(
        F.count("*").alias("n"), F.min(F.struct(F.xxhash64("doc", F.lit(turn)).alias("place"), "doc")).alias("hub"))
    top = (parts.groupBy("band").agg(F.max(F.struct("n", "hub", "component")).alias("top"), F.sum("n").alias("members"),
                                     F.count("*").alias("components")).where("components > 1")
           .select("band", "members", F.col("top.component").alias("largest"), F.col("top.hub.doc").alias("hub")))
    return stored(labelled.join(top, "band"), "mixed-buckets")


def _plausible(mixed: DataFrame, facts: DataFrame, percent: int, hubs: bool) -> DataFrame:
    """Pairs across components whose sizes and parities allow the similarity and whose signatures suggest it.

    Sets of ``n_a`` and ``n_b`` hashes that reach it differ in at most
    ``(n_a + n_b) * (100 - percent) / (100 + percent)`` hashes.
    With ``hubs``, each member meets the likeliest hub of its buckets only.
    """
    alike = ((F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
             & (estimated_similarity(F.col("bits_a"), F.col("bits_b")) >= percent / 100 - MARGIN)
             & (unequal_places(F.col("parity_a"), F.col("parity_b")) * (100 + percent)
                <= (F.col("n_a") + F.col("n_b")) * (100 - percent)))
    left = facts.select(F.col("doc").alias("a"), F.col("n").alias("n_a"), F.col("bits").alias("bits_a"),
                        F.col("parity").alias("parity_a"))
    right = facts.select(F.col("doc").alias("b"), F.col("n").alias("n_b"), F.col("bits").alias("bits_b"),
                         F.col("parity").alias("parity_b"))
    few = mixed.where("component <> largest").withColumnRenamed("doc", "a")
    if hubs:
        near = few.select("a", F.col("hub").alias("b")).distinct().join(left, "a").join(right, "b").where(alike)
        likely = F.struct(estimated_similarity(F.col("bits_a"), F.col("bits_b")), "b")
        return near.groupBy("a").agg(F.max(likely).alias("best")).select("a", F.col("best.b").alias("b"))
    others = mixed.select("band", F.col("doc").alias("b"), F.col("component").alias("of_b"), F.col("largest").alias("top"))
    once = (F.col("of_b") == F.col("top")) | (F.col("a") < F.col("b"))
    return (few.select("band", "a", F.col("component").alias("of_a")).join(left, "a")
            .join(others.join(right, "b"), "band").where((F.col("of_a") != F.col("of_b")) & once & alike)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def minhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents over four-word shingles."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), size=4)
