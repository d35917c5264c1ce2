import random

import numpy as np
import pytest

from streetlens.llm import overlap
from streetlens.llm.overlap import shingles, similar_documents, spanning_links
from tests.llm.samples import documents, odd_documents
from tests.llm.test_simhash import groups


def words_of(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()


def expected_set(text):
    words = words_of(text)
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def similar(a, b):
    return bool(a and b) and 100 * len(a & b) >= 80 * len(a | b)


def made_up(seed, n, edits, length=(1, 120)):
    """Texts that repeat parts of each other, with words exchanged; made up for the test."""
    draw, texts = random.Random(seed), []
    while len(texts) < n:
        base = [f"w{draw.randrange(5000)}" for _ in range(draw.randrange(*length))]
        if texts and draw.random() < 0.4:
            base = draw.choice(texts).split()[: draw.randrange(1, 90)] + base
        for _ in range(draw.choice([1, 1, 2, 6])):
            text = list(base)
            for _ in range(draw.randrange(edits)):
                text[draw.randrange(len(text))] = f"w{draw.randrange(5000)}"
            texts.append(" ".join(text))
    return texts


@pytest.mark.parametrize("text", [None, "", " \n", "One", "É a B c d", "a b c d e f a b c d e f", "x\x0by\tz w\x85v u q r"])
def test_shingles(text):
    assert len(shingles(text and text.encode())) == len(expected_set(text))


def test_links_join_all_similar_sets():
    draw = np.random.default_rng(5)
    sets = []
    for _ in range(60):
        base = draw.integers(0, 400, draw.integers(1, 80))
        sets += [np.unique(np.where(draw.random(len(base)) < 0.06, draw.integers(0, 400, len(base)), base)) for _ in range(5)]
    pairs = {(a, int(x)) for a, found in spanning_links(sets) for x in found}
    as_sets = [set(s.tolist()) for s in sets]
    nodes = range(len(sets))
    joined = groups(nodes, lambda a, b: (a, b) in pairs or (b, a) in pairs)
    assert len(pairs) == len(nodes) - len(set(joined.values()))
    assert joined == groups(nodes, lambda a, b: similar(as_sets[a], as_sets[b]))


@pytest.mark.parametrize("block", [overlap.SHINGLES_IN_BLOCK, 300])
def test_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(overlap, "SHINGLES_IN_BLOCK", block)
    docs = odd_documents(spark, ["A b c", "a B c", *made_up(block, 260, 5)])
    rows = similar_documents(docs).collect()
    assert len(rows) == docs.count()
    sets = {r.doc_id: expected_set(r.text) for r in docs.collect() if r.doc_id}
    found = {r.doc_id: (r.n_shingles, r.group) for r in rows}
    least = groups(sorted(sets), lambda a, b: similar(sets[a], sets[b]))
    assert found == {i: (len(s), least[i]) for i, s in sets.items()} | {None: (0, None)}
    assert len(set(least.values())) < len(sets) - 40


def test_only_texts_that_visit_are_sent(spark):
    docs = documents(spark, [f"text {i}" for i in range(2000)]).selectExpr("struct(doc_id, n_chars) key", "text")
    visits = docs.where("key.doc_id % 100 = 0").select("key")
    sent = overlap._may_visit(docs, visits)
    assert sent.columns == docs.columns and sent.join(visits, "key").count() == 20 and sent.count() < 30


def test_empty_table(spark):
    assert similar_documents(documents(spark, ["a"]).limit(0)).count() == 0
