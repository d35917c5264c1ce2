import math
import random
import re
from collections import Counter

import numpy as np

from streetlens.llm import search
from streetlens.llm.search import best_scores, rank_documents
from tests.llm.samples import documents, odd_documents


def terms_of(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in found]


def expected(docs, queries, k):
    """Scores every document for every query."""
    counted = [(i, Counter(terms_of(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    rows = []
    for query, text in queries:
        scored = []
        for doc, counts in counted:
            m = 10 + 90 * sum(counts.values()) * n_docs // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                for t in set(terms_of(text)) if counts[t]
            )
            if score:
                scored.append((-score, doc is None, doc or 0))
        rows += [(query, rank, None if missing else doc, -score) for rank, (score, missing, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows, key=str)


def made_up(seed, n):
    draw = random.Random(seed)
    return [" ".join(f"w{int(draw.paretovariate(0.6)) % 900}" for _ in range(draw.randrange(1, 60))) for _ in range(n)]


def check(spark, docs, texts, k=10):
    queries = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "item_id long, text string, doc_id string")
    found = rank_documents(docs, queries, k).collect()
    wanted = expected([(r.doc_id, r.text) for r in docs.collect()], enumerate(texts), k)
    assert sorted([tuple(r) for r in found], key=str) == wanted


def test_ranks_equal_full_scoring(spark):
    docs = odd_documents(spark, ["Été, ÉTÉ! x_1 été", "don't stop", *made_up(1, 400)])
    check(spark, docs, [None, "", "... !", "Été x 1", "unheard", "word DON", *made_up(2, 30)])


def test_blocks_of_queries_and_ties(spark, monkeypatch):
    monkeypatch.setattr(search, "TERMS_AT_ONCE", 40)
    check(spark, documents(spark, ["same words here"] * 30 + made_up(3, 50)), ["here same", *made_up(4, 12)], 4)


def test_few_accumulators_give_the_same_best():
    draw = np.random.default_rng(3)
    for _ in range(200):
        gains = []
        for worth in sorted(draw.integers(1, 1000, 8), reverse=True):
            docs = np.flatnonzero(draw.random(300) < 0.1 + 5 / worth)
            gains.append((docs, draw.integers(1, worth + 1, len(docs))))
        full = np.zeros(300, np.int64)
        for docs, gain in gains:
            full[docs] += gain
        scores, least = best_scores(gains, 300, 10), np.sort(full)[-10]
        assert (scores[full >= least] == full[full >= least]).all() and (scores <= full).all()


def test_empty_tables(spark):
    docs, none = documents(spark, ["a b"]), spark.createDataFrame([], "item_id long, text string")
    assert rank_documents(docs, none).columns == ["item_id", "rank", "doc_id", "score"]
    assert rank_documents(docs, none).count() == 0
    assert rank_documents(docs.limit(0), spark.createDataFrame([(1, "a")], none.schema)).count() == 0
