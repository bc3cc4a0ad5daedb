"""Language identification: averaged hashed subword embeddings and a linear softmax.

A text's vector is the mean of the embeddings of its hashed byte n-grams; a
linear softmax over it gives the languages. Both are trained by stochastic
gradient descent in numpy on a bounded sample of labelled documents. A slice of
the sample is kept apart to fit the softmax temperature, so that the score can
be read as a probability, and texts below ``REJECT_BELOW`` are rejected.
"""

from __future__ import annotations


import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind.llm.tables import append_columns, held_out, read_table

BUCKETS = 1 << 15
DIMENSIONS = 16
NGRAMS = (2, 3, 4)
#: Expected number of training documents per language; keeps the driver's sample bounded.
SAMPLE_PER_LANGUAGE = 600
#: A text whose calibrated probability is lower is rejected by the filter.
REJECT_BELOW = 0.5
_BLOCK = 1 << 20
_TO_SPACE = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the text's hashed n-grams; long texts are taken in blocks."""
    data = b" " + b" ".join(text.lower().encode("utf-8", "replace").translate(_TO_SPACE).split()) + b" "
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(data), _BLOCK):
        block = np.frombuffer(data[start:start + _BLOCK + max(NGRAMS) - 1], np.uint8).astype(np.uint32)
        for n in NGRAMS:
            places = min(_BLOCK, len(block) - n + 1)
            if places > 0:
                key = np.full(places, n, np.uint32)
                for k in range(n):
                    key = (key ^ block[k:k + places]) * np.uint32(0x01000193)
                counts += np.bincount((key ^ (key >> np.uint32(15))) & np.uint32(BUCKETS - 1), minlength=BUCKETS)
    return counts


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(samples: list[tuple[str, str]], epochs: int = 6, rate: float = 1.0) -> tuple[list[str], np.ndarray]:
    """Train on (text, language) pairs; returns the languages and a bucket-by-language score table."""
    languages = sorted({lang for _, lang in samples})
    target = {lang: k for k, lang in enumerate(languages)}
    rows = []
    for text, lang in samples:
        counts = ngram_counts(text)
        at = np.flatnonzero(counts)
        if len(at):
            rows.append((at, (counts[at] / counts[at].sum()).astype(np.float32), target[lang]))
    random = np.random.default_rng(7)
    embed = random.normal(0, 0.3, (BUCKETS, DIMENSIONS)).astype(np.float32)
    head = np.zeros((DIMENSIONS, len(languages)), np.float32)
    train, apart = [r for k, r in enumerate(rows) if k % 8], [r for k, r in enumerate(rows) if not k % 8]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for k in random.permutation(len(train)):
            at, share, y = train[k]
            mean = share @ embed[at]
            error = _softmax(mean @ head)
            error[y] -= 1
            back = head @ error
            head -= step * np.outer(mean, error)
            embed[at] -= step * 20 * np.outer(share, back)
    table = embed @ head
    logits = [(share @ table[at], y) for at, share, y in apart or rows]
    if logits:
        scale = min(np.geomspace(0.25, 8, 26),
                    key=lambda s: -sum(np.log(_softmax(x * s)[y] + 1e-9) for x, y in logits))
        table = table * np.float32(scale)
    return languages, table


def training_sample(documents: DataFrame) -> list[tuple[str, str]]:
    """About ``SAMPLE_PER_LANGUAGE`` labelled documents of each language, chosen by a hash of the id."""
    known = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return []
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = [(F.col("lang") == lang) & (place < int(1e6 * min(1, SAMPLE_PER_LANGUAGE / n))) for lang, n in sizes.items()]
    keep = chosen[0]
    for one in chosen[1:]:
        keep = keep | one
    return sorted((r["text"], r["lang"]) for r in known.where(keep).select("text", "lang").collect())


def identify_languages(documents: DataFrame, learn_from: DataFrame) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to every row of ``documents``.

    ``lang_pred`` is a language of ``learn_from`` or ``und`` for texts that are
    null or have no letter (score 0, not accepted). Whole texts are scored. If
    no labelled text exists, every text is ``und``.
    """
    languages, table = fit(training_sample(learn_from))
    shared = documents.sparkSession.sparkContext.broadcast(table)

    def scorer():
        weights = shared.value

        def score(texts):
            names, scores = [], []
            for text in texts:
                counts = ngram_counts(text) if languages and text and any(map(str.isalpha, text)) else None
                total = counts.sum() if counts is not None else 0
                if not total:
                    names.append("und"), scores.append(0.0)
                    continue
                at = np.flatnonzero(counts)
                chance = _softmax((counts[at] / total) @ weights[at])
                best = int(chance.argmax())
                names.append(languages[best]), scores.append(float(min(1.0, chance[best])))
            return [names, scores, [s >= REJECT_BELOW for s in scores]]
        return score

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
              T.StructField("accepted", T.BooleanType())]
    return append_columns(documents, "text", fields, scorer)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    documents = read_table(spark, folder, "documents")
    found = identify_languages(documents.select("doc_id", "text"), documents)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")
