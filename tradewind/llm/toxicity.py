"""Toxicity by weak supervision.

Many noisy voters look at each training text: word lists, and word-beginning
patterns mined from labelled documents. A generative model with a hidden class
estimates how often each voter fires on toxic and clean texts; voters that fire
together more than the class explains are joined in pairs and modelled jointly,
so that they don't count twice. The annotators' label is one more voter. A
linear classifier is then trained on the posterior labels and scores all texts.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind.llm.tables import append_columns, held_out, read_table

#: General insult words, in groups; each group is one voter.
INSULT_LISTS = (("idiot", "moron", "stupid", "dumb", "fool"), ("loser", "clown", "worthless", "pathetic"),
                ("scum", "trash", "garbage", "vermin"), ("disgusting", "filthy", "vile"))
#: At most this many labelled documents of each class are learned from.
SAMPLE_PER_CLASS = 3000
PATTERNS = 1000
PATTERN_VOTERS = 60
#: Log-odds that all voters together may reach; less than an annotator's label weighs.
MOST_EVIDENCE = 2.0
TOXIC_FROM = 0.7
_TO_SPACE = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def word_patterns(text: str | None, known: dict | None = None) -> set[str]:
    """Distinct words (ending in ``$``) and word beginnings of 3 to 8 letters; only ``known`` ones if given."""
    words = set((text or "").lower().encode("utf-8", "replace").translate(_TO_SPACE).decode().split())
    found = (p for w in words for p in (w + "$", *(w[:k] for k in range(3, min(8, len(w)) + 1))))
    return set(found) if known is None else {p for p in found if p in known}


def label_posteriors(votes: np.ndarray, labels: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Chance that each row is toxic, from voters' 0/1 votes and the annotators' labels.

    A voter that doesn't fire abstains: a text in another language than the
    voter's says nothing by it.
    """
    post = np.where(labels == 1, 0.95, 0.05)
    for k in range(rounds):
        sides = np.stack([1 - post, post])
        rate = (sides @ votes + 0.5) / (sides.sum(1, keepdims=True) + 1)
        if k == 0:
            rest = votes - post[:, None] * rate[1] - (1 - post)[:, None] * rate[0]
            spread = np.sqrt((rest ** 2).mean(0)) + 1e-9
            tie = np.triu(np.abs(rest.T @ rest / len(votes) / np.outer(spread, spread)), 1)
            pairs, free = [], set(range(votes.shape[1]))
            for at in np.argsort(-tie, axis=None)[:4 * votes.shape[1]]:
                i, j = divmod(int(at), votes.shape[1])
                if tie[i, j] > 0.2 and i in free and j in free:
                    pairs.append((i, j))
                    free -= {i, j}
            single = sorted(free)
        odds = np.zeros(len(votes))
        odds += votes[:, single] @ np.log(rate[1, single] / rate[0, single])
        for i, j in pairs:
            state = (votes[:, i] * 2 + votes[:, j]).astype(int)
            joint = np.stack([np.bincount(state, s, 4) + 0.5 for s in sides])
            joint /= joint.sum(1, keepdims=True)
            odds += np.where(state > 0, np.log(joint[1] / joint[0])[state], 0)
        odds = np.clip(odds, -MOST_EVIDENCE, MOST_EVIDENCE)
        trust = len(votes)  # the annotators' accuracy is held near 0.98 by as many imagined rows
        right = np.array([(sides[c] * (labels == c)).sum() + 0.98 * trust for c in (0, 1)]) / (sides.sum(1) + trust)
        odds += np.where(labels == 1, np.log(right[1] / (1 - right[0])), np.log((1 - right[1]) / right[0]))
        post = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return post


def fit(samples: list[tuple[str | None, int]]) -> tuple[dict[str, float], float]:
    """Train on (text, label) pairs; returns a weight for each pattern and the bias."""
    labels = np.array([y for _, y in samples])
    if len(set(labels.tolist())) < 2:
        return {}, -3.0
    total = (int((labels == 0).sum()), int((labels == 1).sum()))
    seen = (Counter(), Counter())
    for text, y in samples:
        seen[y].update(word_patterns(text))

    def edge(p):
        a, b = seen[1][p] + 0.5, seen[0][p] + 0.5
        return np.log(a / (total[1] + 1)) - np.log(b / (total[0] + 1)) - 1.3 * np.sqrt(1 / a + 1 / b)
    strong = {p: e for p, n in seen[1].items() if n >= 3 and (e := edge(p)) > 1.2}
    insults = [w + "$" for group in INSULT_LISTS for w in group]
    names = sorted(strong, key=lambda p: (-strong[p], p))[:PATTERNS]
    names += [w for w in insults if w not in set(names)]
    place = {p: k for k, p in enumerate(names)}
    x = np.zeros((len(samples), len(names)), np.float32)
    for row, (text, _) in enumerate(samples):
        x[row, [place[p] for p in word_patterns(text, place)]] = 1
    voters = [x[:, [place[w + "$"] for w in group]].max(1) for group in INSULT_LISTS]
    open_ = labels == 1
    while len(voters) < PATTERN_VOTERS and open_.any():  # the next voter is the pattern that adds most toxic texts
        best = int(x[open_].sum(0).argmax())
        if not x[open_, best].any():
            break
        voters.append(x[:, best])
        open_ = open_ & (x[:, best] == 0)
    post = label_posteriors(np.stack(voters, 1).astype(float), labels)
    weight = np.where(labels == 1, 0.5 / total[1], 0.5 / total[0])
    w, bias, m, v = np.zeros(len(names)), 0.0, np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for step in range(1, 401):
        error = (1 / (1 + np.exp(-np.clip(x @ w + bias, -30, 30))) - post) * weight
        slope = np.append(x.T @ error + 2e-5 * w, error.sum())
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
        move = 0.05 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    return {p: float(a) for p, a in zip(names, w, strict=True)}, float(bias)


def training_sample(documents: DataFrame, labels: DataFrame) -> list[tuple[str | None, int]]:
    """Labelled documents to learn from: the first of each class in the order of a hash of the id."""
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    ids = None
    for toxic in (0, 1):
        part = known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS)
        ids = part if ids is None else ids.unionByName(part)
    rows = documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id").collect()
    return [(r["text"], int(r["toxic"])) for r in sorted(rows, key=lambda r: r["doc_id"])]


def score_toxicity(documents: DataFrame, learn_from: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to every row of ``documents``, from its whole text alone.

    Null and empty texts get the score of a text without any known pattern.
    Without labels of both classes all texts get one low score.
    """
    weights, bias = fit(training_sample(learn_from, labels))

    def scorer():
        def score(texts):
            odds = [bias + sum(weights[p] for p in word_patterns(t, weights)) for t in texts]
            return [[float(1 / (1 + np.exp(-np.clip(o, -30, 30)))) for o in odds]]
        return score

    return append_columns(documents, "text", [T.StructField("toxicity", T.DoubleType())], scorer)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score and decision of every document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(documents, documents, read_table(spark, folder, "labels"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))
