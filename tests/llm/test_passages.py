"""Repeated passages against a plain search for every string."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from streetlens.llm import passages


def _expected(rows, length):
    order = lambda i: passages.LAST if i is None else i
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - length + 1):
            key = data[at:at + length]
            first[key] = min(first.get(key, passages.LAST), order(i))
    found = []
    for i, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - length + 1):
            if first[data[at:at + length]] < order(i):
                gone[at:at + length] = [True] * length
        spans = sum(g and not (n and gone[n - 1]) for n, g in enumerate(gone))
        found.append((i, bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), spans))
    return found


def _texts(seed):
    """Made-up texts that share passages, repeat themselves and differ in single letters."""
    draw = random.Random(seed)
    words = lambda n: " ".join("".join(draw.choices("abcdeé", k=draw.randint(1, 9))) for _ in range(n))
    passage, line = words(40), words(9)
    rows = [(n, " ".join(draw.sample([words(30), passage, line, words(5), passage[draw.randrange(40):]], 4))) for n in range(12, 40)]
    rows += [(n, passage[:100] + draw.choice("xyz") + passage[100:]) for n in range(5)]
    rows += [(50, "a" * 9000), (51, "a" * 70), (49, "ab" * 300), (None, passage), (None, words(20)), (52, None), (53, ""), (54, passage[:49])]
    rows += [rows[3], (rows[4][0], passage), (55, line * 3), (56, line * 2)]
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("crowded", [passages.PIECES_IN_TASK, 1])
def test_equals_plain_search(spark, monkeypatch, crowded):
    monkeypatch.setattr(passages, "PIECES_IN_TASK", crowded)
    rows = _texts(crowded)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kept", F.lit("clashes")).withColumn("piece", F.lit(1))
    found = passages.drop_repeated_passages(docs)
    assert found.columns == ["doc_id", "text", "piece", *passages.ADDED]
    got = [(r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in found.collect()]
    assert sorted(got, key=str) == sorted(_expected(rows, passages.LENGTH), key=str)


def test_empty_table(spark):
    assert passages.drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("length", [2, 5, 15, 50, 100])
def test_intervals_hold_equal_prefixes(length):
    text = np.random.default_rng(length).integers(1, 4, 500).astype(np.int16)
    text[200:300] = text[:100]
    text[-1] = 0
    suffixes, begins = passages.repeated_groups(text, length)
    prefixes = [tuple(text[s:s + length]) for s in suffixes]
    assert prefixes == sorted(prefixes)
    inside = [n for n in range(1, len(text)) if suffixes[n] + length <= len(text) and suffixes[n - 1] + length <= len(text)]
    assert all(begins[n] == (prefixes[n] != prefixes[n - 1]) for n in inside)


def test_extension_goes_on_where_sorting_ended(monkeypatch):
    draw = np.random.default_rng(1)
    passage = draw.integers(1, 200, 60)
    # Common prefixes of every length up to 60, so that no depth is the last one early.
    text = np.concatenate([np.append(passage[:n], draw.integers(1, 200, 3)) for n in range(1, 61)]).astype(np.int16)
    sums, plain = [], np.cumsum
    monkeypatch.setattr(np, "cumsum", lambda *a, **k: sums.append(1) or plain(*a, **k))
    passages.repeated_groups(text, 50)
    assert len(sums) < 15
