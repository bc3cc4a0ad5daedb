"""Document fingerprints: the smallest hashes of a text's five-word shingles.

A sketch of a union is the smallest hashes of the sketches' union, so parts of a
text or a collection can be sketched apart and merged. Two sketches estimate
resemblance, containment and the number of distinct shingles.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind.llm.shingles import distinct, shingle_hashes

KEPT = 128
SHINGLE_WORDS = 5
_RANGE = float(1 << 32)


def sketch(text: str | None) -> np.ndarray:
    """The ``KEPT`` smallest distinct 32-bit shingle hashes; none for a text without words."""
    hashes = shingle_hashes((text or "").encode("utf-8", "replace"), SHINGLE_WORDS) >> np.uint64(32)
    return distinct(hashes)[:KEPT].astype(np.uint32)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.union1d(a, b)[:KEPT]


def distinct_shingles(a: np.ndarray) -> float:
    """Estimated number of distinct shingles; exact for sketches that aren't full."""
    return float(len(a)) if len(a) < KEPT else (KEPT - 1) * _RANGE / (float(a[-1]) + 1)


def resemblance(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common shingles in the union; 1 for two empty sketches."""
    union = merge(a, b)
    return len(np.intersect1d(np.intersect1d(a, b), union)) / len(union) if len(union) else 1.0


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of a's shingles that b has too; 1 if a has none."""
    size = distinct_shingles(a)
    return min(1.0, resemblance(a, b) * distinct_shingles(merge(a, b)) / size) if size else 1.0


def to_text(a: np.ndarray) -> str:
    return base64.b64encode(a.astype("<u4").tobytes()).decode()


def from_text(a: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(a), "<u4")


def add_likeness(df: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """Fingerprint text columns and compare them, in one pass without a shuffle.

    Adds ``fingerprint`` of column ``text``, and for each entry ``column: name``
    of ``others`` the column's fingerprint as ``<name>_fingerprint`` and its
    resemblance to ``text`` as ``near_<name>``. Null texts count as empty. Where
    a row's other text is the next row's own, it is sketched only once.
    """
    fields = [T.StructField("fingerprint", T.StringType())]
    for name in others.values():
        fields += [T.StructField(f"{name}_fingerprint", T.StringType()), T.StructField(f"near_{name}", T.DoubleType())]
    new = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in new]
    columns = [text, *others]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: dict[str, np.ndarray] = {}
        for batch in batches:
            rows = []
            for texts in zip(*(c.to_pylist() for c in batch.columns[len(kept):]), strict=True):
                last = {t: last[t] if t in last else sketch(t) for t in texts}
                own = last[texts[0]]
                rows.append([to_text(own), *(v for t in texts[1:] for v in (to_text(last[t]), resemblance(own, last[t])))])
            made = [pa.array([r[k] for r in rows], pa.float64() if isinstance(f.dataType, T.DoubleType) else pa.string())
                    for k, f in enumerate(fields)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *made], names=[f.name for f in (*kept, *fields)])

    source = df.select(*[F.col(f"`{f.name}`") for f in kept],
                       *[F.col(f"`{c}`").alias(f"__text_{k}") for k, c in enumerate(columns)])
    return source.mapInArrow(run, T.StructType(kept + fields))
