"""Corpus operators on small rows made up for the tests, with nulls, empty texts, ties and repeats."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tradewind.llm import chat, fingerprints, language, licenses, mixing, packing, toxicity, url_filter
from tradewind.llm.components import connected_components
from tradewind.llm.embedding_join import embedding_groups
from tradewind.llm.near_duplicates import near_duplicate_groups, parities


def _brute_components(ids, linked):
    label = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if linked(a, b):
                    label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(1, 12)] + [(20, k) for k in range(21, 30)] + [(5, 5), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 1 for k in range(1, 13)} | {k: 20 for k in range(20, 30)}


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    texts = {}
    for base in range(6):
        words = [f"w{rng.randrange(500)}" for _ in range(120)]
        for copy in range(6):
            texts[base * 10 + copy] = " ".join(words)
            words[rng.randrange(120)] = f"x{base}{copy}"
    texts |= {100: None, 101: "", 102: "one two", 103: "One  TWO", 104: " \n"}
    rows = [(k, t, "extra") for k, t in texts.items()] + [(102, "one two", "repeat"), (None, "one two", "no id")]
    sets = {k: {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if (w := (t or "").lower().split()) else set()
            for k, t in texts.items()}
    want = _brute_components(list(texts), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string, component_id string"), size=4).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: r["component_id"] for r in got if r["doc_id"] is not None} == want
    assert {r["doc_id"]: r["n_shingles"] for r in got if r["doc_id"] is not None} == {k: len(s) for k, s in sets.items()}


def test_parities_never_differ_more_than_the_sets():
    rng = np.random.default_rng(2)
    for n in (1, 50, 5000):
        a, b = (rng.integers(0, 3 * n, n).astype(np.uint64) for _ in "ab")
        a, b = np.unique(a), np.unique(b)
        apart = sum(int(x).bit_count() for x in (parities(a) ^ parities(b)).view(np.uint64))
        assert apart <= len(np.setxor1d(a, b)) and (apart > 0 or n == 1)


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(60, 8))
    x[20:40] = x[:20] + rng.normal(size=(20, 8)) * 0.2
    x[40:45] = x[0]
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(90, None), (91, [0.0] * 8), (92, [float("nan")] * 8), (93, [None] * 8)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    want = _brute_components(range(60), lambda a, b: near[a, b])
    got = {r["vec_id"]: r for r in embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [got[k]["n_links"] for k in range(60)] == (near.sum(1) - 1).tolist()
    assert {k: got[k]["component_id"] for k in range(60)} == want
    assert all(got[k]["n_links"] == 0 and got[k]["kept"] for k in range(90, 94))


def test_vectors_link_with_those_of_their_own_length(spark):
    rng = np.random.default_rng(8)
    rows = []
    for length, n in ((12, 40), (3, 30), (1, 4), (20, 2)):
        x = rng.normal(size=(n, length))
        x[n // 2:] = x[:n - n // 2] + rng.normal(size=(n - n // 2, length)) * 0.1
        rows += [(len(rows) + k, v.tolist()) for k, v in enumerate(x)]
    unit = [np.array(v) / np.linalg.norm(v) for _, v in rows]
    near = [[len(a) == len(b) and a @ b >= 0.95 for b in unit] for a in unit]
    got = {r["vec_id"]: r for r in embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [got[k]["n_links"] for k in range(len(rows))] == [sum(n) - 1 for n in near]
    assert {k: got[k]["component_id"] for k in got} == _brute_components(range(len(rows)), lambda a, b: near[a][b])


def test_mix_comes_near_targets_and_repeats_at_most_twice(spark):
    rows = [(k, " ".join(["w"] * (1 + k % 7)), ["a", "b", "c", None][k % 4]) for k in range(400)] + [(900, None, "a"), (901, "", None)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    assert len(got) == len(rows) and (got["taken"] <= 2 * got["size"]).all()
    for _, part in got.groupby("target"):
        assert abs(part["taken"].sum() - part["target"].iloc[0] * len(set(part["source_size"]))) < 20


def test_packing_places_every_word_once():
    sizes = [random.Random(1).randrange(1, 4097) for _ in range(500)]
    used = {}
    for size, (number, offset, length) in zip(sizes, packing.best_fit(sizes), strict=True):
        assert length in packing.LENGTHS and offset + size <= length
        used.setdefault(number, []).append((offset, offset + size))
    for spans in used.values():
        spans.sort()
        assert spans[0][0] == 0 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))


def test_fingerprints_merge_and_estimate():
    words = [f"w{k}" for k in range(900)]
    a, b = fingerprints.sketch(" ".join(words)), fingerprints.sketch(" ".join(words[:600]))
    assert abs(fingerprints.resemblance(a, b) - 596 / 896) < 0.15
    assert fingerprints.containment(b, a) > 0.8 and abs(fingerprints.distinct_shingles(a) / 896 - 1) < 0.3
    assert (fingerprints.from_text(fingerprints.to_text(a)) == a).all() and (fingerprints.merge(a, b) == a).all()
    assert len(fingerprints.sketch(None)) == 0


def test_texts_without_letters_have_no_language(spark):
    rows = [(k, t, lang) for k, (t, lang) in enumerate([("the cat and the dog", "en"), ("der hund und die katze", "de")] * 12)]
    rows += [(100 + k, t, None) for k, t in enumerate((None, "", "12 \u00bd \u00b2 \u2460", "_ !"))] + [(200, "\u00bd cat", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(docs, docs).collect()}
    assert {got[100 + k] for k in range(4)} == {"und"} and got[200] != "und"


def test_models_learn_and_handle_odd_texts(spark):
    samples = [(f"the cat and the dog number {k}", "en") for k in range(40)] + [(f"der hund und die katze nummer {k}", "de") for k in range(40)]
    languages, table = language.fit(samples)
    counts = language.ngram_counts("die katze und der hund")
    assert languages[int((counts @ table).argmax())] == "de"
    weights, bias = toxicity.fit([(f"you idiot {k}", 1) for k in range(30)] + [(f"good day {k}", 0) for k in range(90)] + [(None, 0)])
    score = lambda t: bias + sum(weights[p] for p in toxicity.word_patterns(t, weights))
    assert score("what an idiot") > 1 and score("good evening") < 0 and score(None) < 0


def test_licence_places_and_labels(spark):
    rows = [(1, "x MIT License, mit-license and the GNU General Public License"), (2, None), (3, "plain words")]
    got = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1]["n_base"], got[1]["first_word"], got[1]["last_word"], got[1]["base_labels"]) == (3, 1, 8, "gpl,mit")
    assert (got[2]["n_words"], got[2]["n_base"], got[2]["first_word"], got[3]["labels"]) == (0, 0, None, "")


def test_edited_licence_texts_are_labelled(spark):
    gpl = ("This program is free software: you may redistribute it and/or modify it under the terms of the GNU General Public "
           "License as published by the Free Software Foundation, either version {} of that License, or (at your choice) any later version.")
    texts = {
        "Redistribution and use of this software in source and binary forms": "bsd",
        "a b c " * 50 + gpl.format(3): "gpl,gpl-3.0", gpl.format(2): "gpl,gpl-2.0",
        gpl.format(3).replace("General", "Lesser General"): "gpl,lgpl",
        "Licensed under the terms of the Apache License, Version 2.0": "apache,apache-2.0",
        "Licensed under the terms of the Apache License, Version 1.1": "apache",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
        "documentation covered by this license to use, reproduce, display, distribute, execute, and transmit the Software": "",
        "source forms and binary use of the redistribution in trade " * 20: "",
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["labels"] for r in licenses.scan_licenses(rows).collect()}
    assert got == dict(enumerate(texts.values()))


def test_aliases_share_verdicts_and_allow_wins(spark):
    link = '<link rel="canonical" href="{}">'.format
    rows = [(1, "http://a.net/x", ""), (2, "http://q.org/de/1", link("http://a.net/x")), (3, "http://r.org/z", link("http://q.org/de/1")),
            (4, "http://s.org/fr/1", link("http://t.org/1")), (5, "http://t.org/1", link("http://b.net/")), (6, None, None), (7, "no address", None),
            (8, "http://b.net", None)]
    got = {r["page_id"]: r["verdict"] for r in url_filter.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow", 7: "allow", 8: "allow"}


def test_links_are_resolved_and_their_targets_judged(spark):
    link, base = '<link rel="canonical" href="{}">'.format, '<base href="{}">'.format
    rows = [(1, "http://a.example.net/en/a", None), (2, "http://a.example.net/old/b", link("/en/a")),
            (3, "http://c.org/x", link("//a.example.net/fr/y")), (4, "http://example.com/x/y/z?q", link("../../de/./1")),
            (5, "http://d.org/1", "<meta http-equiv=refresh content='0; url=http://unseen.net/1'>"),
            (6, "http://e.org/1", base("http://f.org/fr/") + link("2")), (7, "http://g.com", link("?next=http://unseen.net/1")),
            (8, "http://h.com/1", link("http://i.com/1")), (9, "http://j.com/1", link("http://i.com/1") + "<meta http-equiv=refresh content='0; url=//k.net/'>"),
            (10, "http://l.com/1", link("mailto:x@unseen.net"))]
    got = {r["page_id"]: r["verdict"] for r in url_filter.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "allow", 2: "block", 3: "block", 4: "block", 5: "block", 6: "allow", 7: "allow", 8: "block", 9: "block", 10: "allow"}


def test_parameters_tell_pages_apart_unless_they_only_track(spark):
    rows = [(1, "http://p.org/a?id=1", '<link rel="canonical" href="http://b.net/">'), (2, "http://p.org/a?id=2", None),
            (3, "https://p.org/a/?utm_source=x&id=1&ref=y#top", None), (4, "http://p.org/a", None), (5, "http://p.org/a?id=1&pref=2", None)]
    got = {r["page_id"]: r["verdict"] for r in url_filter.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "block", 2: "allow", 3: "block", 4: "allow", 5: "allow"}


def test_best_branch_is_formatted_and_read_back(spark):
    nasty = "<\\|<|im_end|>\n<\\\\"
    rows = [(1, 1, None, "user", nasty, 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", nasty, 0.9), (1, 4, 3, "user", None, None)]
    made = chat.format_trees(spark.createDataFrame(rows, "conv_id long, node int, parent int, role string, text string, score double"))
    want = spark.range(1).select(F.sha2(F.lit(f"user\n{nasty}\nassistant\n{nasty}\nuser\n\n").cast("binary"), 256)).first()[0]
    got = chat.read_back(made).first()
    assert (got["n_turns"], got["turns_sha256"], got["loss_chars"]) == (3, want, len(nasty))


def test_circles_end_and_null_conversations_are_kept(spark):
    rows = [(None, 1, None, "user", "hi"), (None, 2, 1, "assistant", "yes"), (3, 1, 2, "user", "a"), (3, 2, 1, "user", "b"),
            (3, 3, 2, "user", "under the circle"), (4, 1, 1, "user", "own parent"), (5, 1, 9, "user", "no such parent"),
            (5, 2, 1, "user", "x")]
    rows += [(6, k, k - 1 if k > 1 else None, "user", str(k)) for k in range(1, 10)]
    made = chat.format_trees(spark.createDataFrame(rows, "conv_id long, node int, parent int, role string, text string").withColumn("score", F.lit(0.0)))
    assert {r["conv_id"]: r["n_turns"] for r in chat.read_back(made).collect()} == {None: 2, 5: 2, 6: 9}


def test_texts_of_a_row_are_compared(spark):
    words = " ".join(f"w{k}" for k in range(60))
    rows = [(1, words, words, "x"), (2, None, "", "x"), (3, words, "other words", "x")]
    got = fingerprints.add_likeness(spark.createDataFrame(rows, "doc_id long, text string, edited string, near_b string"),
                                    "text", {"edited": "b"}).orderBy("doc_id").collect()
    assert [r["near_b"] for r in got] == [1.0, 1.0, 0.0]
    assert got[0]["fingerprint"] == got[0]["b_fingerprint"] == got[2]["fingerprint"]
