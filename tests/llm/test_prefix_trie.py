"""The trie of conversation openings against one built turn by turn. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from tradewind.llm.prefix_trie import prefix_trie

_TURNS = "conv_id long, turn int, role string, text string, path int"


def _brute(talks: dict[int, list[tuple[str, str]]]):
    members = {}
    for conv_id, said in talks.items():
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(conv_id)
    rows = []
    for node, mine in members.items():
        under = [m for m in members if m[:len(node)] == node]
        childless = [m for m in under if not any(o[:-1] == m and o for o in under)]
        ends = ",".join(str(c) for c in sorted(mine) if len(talks[c]) == len(node))
        rows.append((min(mine), len(node), min(members[node[:-1]]) if node else None, len(mine),
                     sum(1 for m in under if len(m) == len(node) + 1), len(childless),
                     sum((len(members[m]) - 1) * len(m[-1][1]) for m in under if m), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def _talks(n):
    rng = random.Random(n)
    talks = {k * 7: [(rng.choice(["user", "assistant"]), rng.choice(["", "é𝔘", "hello there"])) for _ in range(rng.randrange(7))]
             for k in range(n)}
    return talks | {10_000 + k: [("user", "copied"), ("assistant", "reply")] for k in range(n)} | {-5: [("user", "copied")]}


@pytest.mark.parametrize("n, range_rows", [(3, 1), (60, 4), (60, 25), (60, 1000)])
def test_trie_matches_brute_force(spark, n, range_rows):
    talks = _talks(n)
    rows = [(c, t if t else None, role, text or None, 1) for c, said in talks.items() for t, (role, text) in enumerate(said)]
    rows += [(None, 1, "user", "no conversation", 1)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, _TURNS), ids, range_rows).collect()
    assert sorted(map(tuple, got), key=repr) == _brute(talks)


def test_no_conversations_and_conversations_without_turns(spark):
    none = spark.createDataFrame([], _TURNS)
    assert prefix_trie(none).count() == 0
    root = prefix_trie(none, spark.createDataFrame([(4,), (3,)], "conv_id long")).collect()
    assert [tuple(r) for r in root] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())]
