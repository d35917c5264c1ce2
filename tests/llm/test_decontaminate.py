import random

import numpy as np
import pytest

from streetlens.llm import decontaminate
from streetlens.llm.decontaminate import best_near, best_place, candidates, drop_leaks, index_items, item_blocks, leaked_items, word_codes
from tests.llm.samples import documents, odd_documents


def edited(draw, words, edits):
    words = list(words)
    for _ in range(edits):
        at, kind = draw.randrange(len(words)), draw.randrange(3)
        words[at : at + (kind != 1)] = [f"new{draw.randrange(999)}"] * (kind != 2)
    return words


def plain_distance(item, words):
    """Least edit distance to any run of words, by the full table."""
    row = [0] * (len(words) + 1)
    for i, w in enumerate(item, 1):
        row, above = [i], row
        for j, v in enumerate(words, 1):
            row.append(min(above[j - 1] + (w != v), above[j] + 1, row[-1] + 1))
    return min(row), row.index(min(row))


def test_best_place_is_exact():
    draw = random.Random(1)
    for _ in range(500):
        item = [draw.randrange(4) for _ in range(draw.randrange(1, 90))]
        words = [draw.randrange(4) for _ in range(draw.randrange(60))]
        assert best_place(item, words) == plain_distance(item, words)


def test_recall_under_edits():
    draw = random.Random(2)
    items = [(i, " ".join(f"w{draw.randrange(5000)}" for _ in range(draw.randrange(16, 60)))) for i in range(200)]
    index = index_items(items)
    for share, least in ((0, 1), (0.1, 0.98), (0.2, 0.9)):
        found = 0
        for i, text in items:
            words = text.split()
            around = [f"w{draw.randrange(5000)}" for _ in range(60)]
            codes = word_codes(" ".join(around[:30] + edited(draw, words, int(share * len(words))) + around[30:]))
            found += i in {n for _, n in candidates(index, codes)}
        assert found >= least * len(items)


@pytest.mark.parametrize("length", [8, 16, 59, 100, 400])
def test_items_without_their_head_or_tail_are_found(length):
    draw = random.Random(length)
    words = lambda n: [f"w{draw.randrange(5000)}" for _ in range(n)]
    items = [(i, " ".join(words(length))) for i in range(40)]
    index, missing = index_items(items), int(0.2 * length)
    for i, text in items:
        for part in (text.split()[missing:], text.split()[: length - missing]):
            codes = word_codes(" ".join(words(30) + part + words(30)))
            near = sorted(start for start, n in candidates(index, codes) if n == i)
            assert near and best_near(index.items[i][1], codes, near)[0] <= missing


def test_leaks_in_odd_rows(spark):
    item = "the quick brown fox jumps over the lazy dog near a quiet river bank"
    texts = [f"before it, {item.upper()}! after", item.replace("brown", "red"), "nothing here at all but a few plain words and more of them", "the quick brown fox"]
    docs = odd_documents(spark, texts)
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (None, "")], "item_id long, text string")
    rows = leaked_items(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.edits, r.end_word) for r in rows} == {(1, 7, 0, 16), (2, 7, 1, 14)}
    kept = drop_leaks(docs, benchmark)
    assert kept.count() == docs.count() - 3 and kept.columns == docs.columns
    assert leaked_items(docs, benchmark.limit(0)).count() == 0
    assert leaked_items(docs.limit(0), benchmark).count() == 0


def test_short_items_are_found_as_they_stand(spark):
    texts = ["so: What is the capital, of France? Paris", "what is the capital city of france", "yes", "他说：今天天气很好，我们一起去公园散步吧。然后走了", "今天天气"]
    items = [(1, "What is the capital of France?"), (2, "Yes."), (3, "今天天气很好，我们一起去公园玩吧。"), (4, "天气很好"), (5, "?!")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = leaked_items(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.item_words, r.edits, r.end_word) for r in rows} == {(1, 1, 6, 0, 7), (3, 2, 1, 0, 1), (4, 3, 15, 2, 15), (4, 4, 4, 0, 8)}


def test_blocks_of_items(spark, monkeypatch):
    items = [(f"i{n}", " ".join(f"w{n}x{k}" for k in range(20))) for n in range(5)]
    docs, benchmark = documents(spark, [t for _, t in items]), spark.createDataFrame(items, "item_id string, text string")
    monkeypatch.setattr(decontaminate, "WORDS_AT_ONCE", 40)
    assert {(r.doc_id, r.item_id) for r in leaked_items(docs, benchmark).collect()} == {(n + 1, f"i{n}") for n in range(5)}


def test_long_text_is_searched_whole():
    text = " ".join(f"w{k}" for k in range(70_000))
    index = index_items([(1, " ".join(f"w{k}" for k in range(69_950, 69_990)))])
    assert 69_950 in {start for start, _ in candidates(index, word_codes(text))}
    assert isinstance(index.values, np.ndarray)


def test_documents_are_not_dropped_for_a_word(spark):
    benchmark = spark.createDataFrame([(1, "Yes."), (2, "Paris"), (3, "what is the capital of France")], "item_id long, text string")
    docs = documents(spark, ["yes we saw Paris", "so what is the capital of France", "no"])
    assert {r.doc_id for r in drop_leaks(docs, benchmark).collect()} == {1, 3}


def test_blocks_hold_all_items_with_words():
    items = [(1, "a b"), (2, None), (3, "c"), (4, "d e f g"), (5, ""), (6, "h"), (7, "i j")]
    assert list(item_blocks(items, 3)) == [[(1, "a b"), (3, "c")], [(4, "d e f g")], [(6, "h"), (7, "i j")]]
    assert list(item_blocks([], 3)) == [] == list(item_blocks([(1, None)], 3))
