"""Filter interactions against a brute-force count of every order. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from tradewind.llm import filter_audit

FILTERS = "ABCDE"


def _failures(rows):
    """The set of failed filters of each row, checked one by one."""
    found = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        earlier = any((t or "") == text and (other is not None and (doc_id is None or other < doc_id)) for other, t, *_ in rows)
        found.append({f for f, fails in zip(FILTERS, (
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            re.search(r"[#$%&*|]", text), earlier)) if fails})
    return found


def _brute(rows, marks):
    want, failures = {}, _failures(rows)
    for part in {r[2] or "" for r in rows}:
        mine = [(f, marks.get(r[0], (0, 0))) for r, f in zip(rows, failures) if (r[2] or "") == part]
        shapley = dict.fromkeys(FILTERS, 0)
        for order in itertools.permutations(FILTERS):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [m for m in left if name in m[0]]
                left = [m for m in left if name not in m[0]]
                shapley[name] += len(gone)
                want[part, "".join(order), step] = (
                    len(left), len(gone), sum(name in f for f, _ in mine) - len(gone), sum(f == {name} for f, _ in mine),
                    sum(q == 1 for _, (q, _) in gone), sum(t == 1 for _, (_, t) in gone))
        for key in [k for k in want if k[0] == part]:
            want[key] += (shapley[key[1][key[2] - 1]],)
    return want


def _rows():
    rng = random.Random(8)
    texts = [None, "", "", " \n", "SHOUT", "a b", "a b", "cost $5 " * 60] + [
        " ".join(rng.choice(["w%d" % rng.randrange(400), "Xé", "UP", "#"][:rng.choice([1, 2, 4])]) for _ in range(rng.choice([90, 150])))
        for _ in range(40)]
    texts += texts[10:20]
    return [(k * 3, t, rng.choice(["en", "fr", None]), 1) for k, t in enumerate(texts)] + [(None, "a b", "en", 2), (None, "no id", "de", 2)]


def test_every_order_matches_brute_force(spark):
    rows = _rows()
    marks = {k * 3: (k % 2, int(k % 5 == 0)) for k in range(0, len(rows), 2)}
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    labels = spark.createDataFrame([(k, *v) for k, v in marks.items()] + [(0, None, None)], "doc_id long, quality int, toxic int")
    table = filter_audit.audit_filters(filter_audit.failure_counts(documents, labels), list(FILTERS),
                                       {"good": "good_lost", "toxic": "toxic_lost"}).collect()
    got = {(r["part"], r["filter_order"], r["step"]): (r["kept"], r["removed"], r["redundant"], r["unique_fails"], r["good_lost"],
                                                       r["toxic_lost"], r["shapley"]) for r in table}
    assert len(table) == 4 * 120 * 5 and all(r["filter"] == r["filter_order"][r["step"] - 1] for r in table)
    assert got == _brute(rows, marks)


def test_swaps_reach_every_order_and_share_nodes():
    for n in range(1, 6):
        order, seen = list(range(n)), {tuple(range(n))}
        for at in filter_audit.adjacent_swaps(n):
            order[at], order[at + 1] = order[at + 1], order[at]
            assert tuple(order) not in seen
            seen.add(tuple(order))
        assert len(seen) == len(list(itertools.permutations(range(n))))
    diagram = filter_audit.MaskDiagram(list("AB"), {m: (1,) for m in range(4)})
    assert [len(level) for level in diagram.levels] == [1, 1]


def test_no_documents_and_bad_names(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(filter_audit.failure_counts(empty, labels), list(FILTERS)).count() == 0
    with pytest.raises(ValueError):
        filter_audit.audit_filters(empty, ["AB", "C"])
