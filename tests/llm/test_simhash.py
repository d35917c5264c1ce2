import random
import re

import numpy as np
import pytest
import xxhash

from streetlens.llm.components import components
from streetlens.llm.simhash import fingerprint, fit_tree, leaves, near_duplicates, near_links, one_per_group, shard_masks
from tests.llm.samples import documents, odd_documents


def expected_print(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [words[i : i + 4] for i in range(len(words) - 3)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, linked):
    """Smallest reachable node of each, by repeated passes over all pairs."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


@pytest.mark.parametrize("text", [None, "", "  \n", "One", "É a B c d E f", "a b c d a b c d a b c d", "x\x0by\tz w\x85v u"])
def test_fingerprint(text):
    assert fingerprint(text) == expected_print(text)


def test_spark_hash_agrees(spark):
    words = spark.sql("select xxhash64('some four word text') h").first().h
    assert fingerprint("some four word text") == words % 2**64


def test_components(spark):
    draw = random.Random(3)
    pairs = [(draw.randrange(300), draw.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 460)] + [(500, i) for i in range(501, 560)]
    found = {r.node: r.root for r in components(spark.createDataFrame(pairs, "x long, y long")).collect()}
    neighbours = {frozenset(p) for p in pairs}
    nodes = {n for p in pairs if p[0] != p[1] for n in p}
    assert found == groups(sorted(nodes), lambda a, b: frozenset((a, b)) in neighbours)


def clustered(seed, n):
    draw, prints = random.Random(seed), set()
    while len(prints) < n:
        x = draw.getrandbits(64)
        for _ in range(draw.randrange(1, 12)):
            prints.add(x)
            for _ in range(draw.randrange(7)):
                x ^= 1 << draw.randrange(64)
    return np.array(sorted(prints), np.uint64)


def test_close_fingerprints_share_a_leaf():
    prints = clustered(1, 600)
    found = [set(p.tolist()) for _, p in leaves(fit_tree(prints[::3], 4), prints, 4)]
    for a in prints:
        for b in prints[np.bitwise_count(prints ^ a) <= 4]:
            assert any(int(a) in x and int(b) in x for x in found)


@pytest.mark.parametrize(("count", "choices"), [(0, 5), (10**6, 5), (10**8, 15), (10**10, 35)])
def test_shards_do_not_grow_with_the_corpus(count, choices):
    masks = shard_masks(count, 4)
    assert len(masks) == choices
    assert all(count / 2 ** int(m).bit_count() <= 2000 for m in masks)
    prints = clustered(5, 300)
    for a in prints:
        for b in prints[np.bitwise_count(prints ^ a) <= 4]:
            assert any(a & m == b & m for m in masks)


@pytest.mark.parametrize("shard_prints", [1000, 0.001, 0.00001])
def test_links_join_all_close_fingerprints(spark, shard_prints):
    prints = clustered(2, 500).view(np.int64)
    links = near_links(spark.createDataFrame([(int(p),) for p in prints], "print long"), shard_prints=shard_prints)
    found = {r.node: r.root for r in components(links).collect()}
    apart = lambda a, b: ((a ^ b) % 2**64).bit_count()
    expected = groups(prints.tolist(), lambda a, b: apart(a, b) <= 4)
    assert {p: found.get(p, p) for p in prints.tolist()} == expected


def test_groups_of_odd_rows(spark):
    base = " ".join(f"w{i}" for i in range(400))
    texts = [base, base + " end", "other words here", base.upper(), "more", "OTHER words here"]
    docs = odd_documents(spark, texts)
    rows = near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    found = {r.doc_id: r.group for r in rows}
    prints = {r.doc_id: expected_print(r.text) for r in docs.collect() if r.doc_id}
    expected = groups(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert found == expected | {None: expected[7]}
    kept = one_per_group(docs).collect()
    assert {r.doc_id for r in kept} == {None, *expected.values()} and set(docs.columns) == set(kept[0].asDict())


def test_empty_table(spark):
    assert near_duplicates(documents(spark, ["a"]).limit(0)).count() == 0
