import hashlib
import random

import pytest

from streetlens.llm import prefixes
from streetlens.llm.prefixes import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth string"


def expected(turns, ids=()):
    """The trie from whole conversations, node by node."""
    talks = {c: [] for c in ids}
    for c, turn, role, text in turns:
        if c is not None:
            talks.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(said)) for c, said in talks.items()}
    members = {}
    for c, said in talks.items():
        for d in range(len(said) + 1):
            members.setdefault(said[:d], []).append(c)
    children = {n: [m for m in members if m and m[:-1] == n] for n in members}
    leaves, saved = {}, {}
    for n in sorted(members, key=len, reverse=True):
        leaves[n] = sum(leaves[m] for m in children[n]) or 1
        saved[n] = sum(saved[m] for m in children[n]) + (len(members[n]) - 1) * (len(n[-1][1]) if n else 0)
    ends = {n: ",".join(str(c) for c in sorted(members[n]) if talks[c] == n) for n in members}
    return sorted(
        (min(members[n]), len(n), min(members[n[:-1]]) if n else -1, len(members[n]), len(children[n]), leaves[n], saved[n], hashlib.sha256(ends[n].encode()).hexdigest())
        for n in members
    )


def check(spark, turns, ids=()):
    rows = spark.createDataFrame([(*t, "x", "y") for t in turns], SCHEMA)
    others = spark.createDataFrame([(i,) for i in ids], "conv_id long")
    found = prefix_trie(rows, others).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found) == expected(turns, ids)


def made_up(seed, n, longest):
    """Chat turns made up for the test; conversations go on from the beginnings of earlier ones."""
    draw, talks = random.Random(seed), [[]]
    for _ in range(n):
        start = draw.choice(talks)
        talks.append(start[: draw.randrange(len(start) + 1)] + [(draw.choice(["user", "assistant"]), draw.choice(["ja", "é" * 3, "no"])) for _ in range(draw.randrange(longest))])
    return [(c, i, *said) for c, talk in enumerate(talks) for i, said in enumerate(talk)]


@pytest.mark.parametrize("band", [2, 8])
def test_totals_equal_a_plain_trie(spark, monkeypatch, band):
    monkeypatch.setattr(prefixes, "BAND", band)
    check(spark, made_up(band, 150, 12), [0, 7, 5000])


def test_odd_turns(spark):
    check(spark, [(1, None, None, "a"), (1, None, "user", None), (1, 2, "u", "b"), (1, 2, "u", "b"), (2, 5, "", "a"), (3, 1, "", ""), (None, 1, "u", "x"), (4, 1, "ua", ""), (5, 1, "u", "a")])


def test_one_node_with_many_ends(spark):
    check(spark, [(c, 0, "user", "hello") for c in range(3000)])


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
