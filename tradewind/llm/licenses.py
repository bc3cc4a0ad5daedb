"""Licence scan with a positional index of rare licence words.

The index holds rare words of licence phrases and of longer licence templates
with their positions. Counts over all documents tell how rare each word is. A
phrase is looked up by its rarest word and must then match word for word. A
template may have words added, changed or left out: hits of its rarest words
that agree on where it starts make a candidate, which is accepted if enough of
the template's words follow in order and the key phrases that tell it from
similar licences are there.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind.llm.tables import append_columns, read_table

#: Phrases that name a licence outright; all their places are counted.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Key phrases of licence texts and notices, with the label each one proves.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2 0": "apache-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "gnu general public license version 2": "gpl-2.0",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by 4 0": "cc-by-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
_GNU = ("this {} is free software you can redistribute it and or modify it under the terms of the gnu {} license as published "
        "by the free software foundation either version {} of the license or at your option any later version")
_CC = "this work is licensed under a creative commons {} international license"
#: Passages of licences and notices that may be edited: label, passage, key phrases that must be whole.
TEMPLATES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction including without limitation the "
            "rights to use copy modify merge publish distribute sublicense and or sell copies of the software", ()),
    ("apache-2.0", "licensed under the apache license version 2 0", ("apache license", "2 0")),
    ("apache-2.0", "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
                   "with the license you may obtain a copy of the license at", ("apache", "2 0")),
    ("gpl-3.0", _GNU.format("program", "general public", 3), ("gnu general public", "version 3")),
    ("gpl-2.0", _GNU.format("program", "general public", 2), ("gnu general public", "version 2")),
    ("lgpl", _GNU.format("library", "lesser general public", "2 1"), ("lesser",)),
    ("agpl", _GNU.format("program", "affero general public", 3), ("affero",)),
    ("bsd", "redistribution and use in source and binary forms", ()),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the "
            "following conditions are met", ()),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not "
            "distributed with this file you can obtain one at", ()),
    ("epl", "this program and the accompanying materials are made available under the terms of the eclipse public license "
            "which is available at", ("eclipse",)),
    ("cc-by-4.0", _CC.format("attribution 4 0"), ("attribution 4 0",)),
    ("cc-by-sa-4.0", _CC.format("attribution sharealike 4 0"), ("attribution sharealike 4 0",)),
    ("cc-by-nc-4.0", _CC.format("attribution noncommercial 4 0"), ("attribution noncommercial 4 0",)),
    ("unlicense", "this is free and unencumbered software released into the public domain", ()),
    ("unlicense", "this is free and unencumbered software released into the public domain anyone is free to copy modify publish "
                  "use compile sell or distribute this software either in source code form or as a compiled binary", ()),
)
#: Percent of a template's words that must follow in order.
AGREE_PERCENT = 80
#: Rare words that must agree on the start of a template, and by how many words their starts may differ.
AGREEING_HITS, SHIFT = 3, 8
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32
                    for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all non-ASCII characters, A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


def words_in_order(places: dict[bytes, int], size: int, words: list[bytes]) -> int:
    """Length of the longest common subsequence of a template and ``words``.

    ``places`` has the template's positions of each word as bits.
    """
    every = unmatched = (1 << size) - 1
    for word in words:
        if found := unmatched & places.get(word, 0):
            unmatched = ((unmatched + found) | (unmatched - found)) & every
    return size - unmatched.bit_count()


def rare_positions(words: list[bytes], rarity: dict[bytes, float]) -> list[int]:
    """So many of the rarest positions that an acceptable copy agrees in ``AGREEING_HITS`` of them at least."""
    may_differ = len(words) * (100 - AGREE_PERCENT) // 100
    return sorted(range(len(words)), key=lambda k: (-rarity[words[k]], k))[:may_differ + AGREEING_HITS]


def template_share(words: list[bytes], hits: list[tuple[int, int]], size: int, places: dict[bytes, int],
                   proofs: list[bytes]) -> float:
    """The largest share of a template found in one place, or 0 if no place is acceptable.

    ``hits`` are pairs of the start that a rare word suggests and its position
    in the template.
    """
    hits, best, checked = sorted(hits), 0.0, -math.inf
    for k, (start, _) in enumerate(hits):
        if start <= checked:
            continue
        if len({at for _, at in hits[k:bisect_right(hits, (start + SHIFT, size))]}) >= AGREEING_HITS:
            checked = start + SHIFT
            first, last = max(0, start - SHIFT), max(0, start + SHIFT)
            if words_in_order(places, size, words[first:last + size + SHIFT]) * 100 < AGREE_PERCENT * size:
                continue
            for begin in range(first, last + 1):
                near = words[begin:begin + size + SHIFT]
                share, text = words_in_order(places, size, near) / size, b" " + b" ".join(near) + b" "
                if share * 100 >= AGREE_PERCENT and all(proof in text for proof in proofs):
                    best = max(best, share)
    return best


def word_rarity(documents: DataFrame) -> dict[bytes, float]:
    """Inverse document frequency of every word of the index, over all documents."""
    known = {w for phrase in (*NAMES, *NOTICES, *(t for _, t, _ in TEMPLATES)) for w in words_of(phrase)}

    def count(batches):
        import pyarrow as pa
        seen, n = Counter(), 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(known.intersection(words_of(text)))
                n += 1
        seen[b""] = n
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())],
                                         names=["word", "n"])

    found = documents.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    seen = {bytes(r["word"]): r["n"] for r in found.collect()}
    return {w: math.log((seen.get(b"", 0) + 1) / (seen.get(w, 0) + 1)) for w in known}


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Add licence findings to every row, from its whole text.

    ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels``
    for the outright names; ``labels`` with those of the notices and templates
    too; and ``score``, the rarity-weighted share of the best name, notice or
    template found (0 without any). Null texts count as empty.
    """
    rarity = word_rarity(documents)
    index: dict[bytes, list] = {}
    most = max([sum(rarity[w] for w in words_of(p)) for p in (*NAMES, *NOTICES)] + [1e-9])

    def weight_of(words):
        return min(1.0, 0.5 + 0.5 * max(0.0, sum(rarity[w] for w in words)) / most)

    for phrases, named in ((NAMES, True), (NOTICES, False)):
        for phrase, label in phrases.items():
            words = words_of(phrase)
            at = max(range(len(words)), key=lambda k: (rarity[words[k]], -k))
            index.setdefault(words[at], []).append((at, words, label, named, weight_of(words)))
    templates, postings = [], {}
    for number, (label, passage, proofs) in enumerate(TEMPLATES):
        words, places = words_of(passage), {}
        for at, word in enumerate(words):
            places[word] = places.get(word, 0) | 1 << at
        for at in rare_positions(words, rarity):
            postings.setdefault(words[at], []).append((number, at))
        templates.append((label, weight_of(words), len(words), places, [b" %b " % p.encode() for p in proofs]))

    def one(text):
        words = words_of(text)
        starts, base, labels, score = [], set(), set(), 0.0
        for place in [k for k, w in enumerate(words) if w in index]:
            for at, phrase, label, named, weight in index[words[place]]:
                start = place - at
                if start >= 0 and words[start:start + len(phrase)] == phrase:
                    labels.add(label)
                    score = max(score, weight)
                    if named:
                        base.add(label)
                        starts.append(start)
        hits: dict[int, list] = {}
        for place in [k for k, w in enumerate(words) if w in postings]:
            for number, at in postings[words[place]]:
                hits.setdefault(number, []).append((place - at, at))
        for number, found in hits.items():
            label, weight, size, places, proofs = templates[number]
            if len(found) >= AGREEING_HITS and (share := template_share(words, found, size, places, proofs)):
                labels.add(label)
                score = max(score, weight * share)
        return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
                ",".join(sorted(base)), ",".join(sorted(labels)), score)

    def score(texts):
        return [list(c) for c in zip(*map(one, texts))] if texts else [[] for _ in fields]

    kinds = {"n_words": T.LongType(), "n_base": T.LongType(), "first_word": T.LongType(), "last_word": T.LongType(),
             "base_labels": T.StringType(), "labels": T.StringType(), "score": T.DoubleType()}
    fields = [T.StructField(name, kind) for name, kind in kinds.items()]
    return append_columns(documents, "text", fields, lambda: score)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence findings of every document."""
    return scan_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
