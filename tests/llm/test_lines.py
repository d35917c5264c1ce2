import pytest

from streetlens.llm.lines import drop_repeated_lines
from tests.llm.samples import documents, odd_documents

TEXTS = [
    "a\nb\nc\nd",
    "x\nb\n\nc\ny",
    "a\nb\nc\nd",
    "p\np\np\np\nq",
    "c\nd\ne",
    "  \nb\nc\n",
    "single",
    "single",
]


def expected(texts, run):
    """Delete text lines covered by a run, or a long line, that came before, in order of the documents."""
    seen, out = set(), []
    for text in texts:
        lines = (text or "").split("\n")
        places = [i for i, x in enumerate(lines) if x.strip()]
        gone = set()
        runs = [places[i : i + run] for i in range(len(places) - run + 1)]
        for covered in runs + [[p] for p in places if len(lines[p].split()) >= 20]:
            name = tuple(lines[p] for p in covered)
            gone |= set(covered) if name in seen else set()
            seen.add(name)
        out.append("\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else text)
    return out


@pytest.mark.parametrize("run", [1, 2, 3, 5])
def test_later_copies_go(spark, run):
    rows = drop_repeated_lines(documents(spark, TEXTS), run).orderBy("doc_id").collect()
    assert [r.text for r in rows] == expected(TEXTS, run)
    left = {x for r in rows for x in r.text.split("\n")}
    assert {x for t in TEXTS for x in t.split("\n") if x.strip()} <= left


def test_later_copies_of_long_lines_go_alone(spark):
    long, short, chinese = " ".join(f"w{i}" for i in range(20)), " ".join(f"w{i}" for i in range(19)), "今天天气很好我们一起去公园散步吧然后回家吃饭"
    texts = [f"{x}\n{long}\n{x}{x}\n{short}\n{x}{x}{x}\n{chinese}" for x in "ab"] + [f"{long}\n{long}"]
    rows = drop_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], f"b\nbb\n{short}\nbbb", ""]
    assert [(r.n_removed_lines, r.n_removed_runs) for r in rows] == [(0, 0), (2, 2), (2, 1)]


def test_counts(spark):
    rows = drop_repeated_lines(documents(spark, TEXTS)).orderBy("doc_id").collect()
    assert [(r.n_lines, r.n_removed_lines, r.n_removed_runs) for r in rows[:4]] == [(4, 0, 0), (4, 2, 1), (4, 4, 1), (5, 3, 1)]


def test_odd_rows(spark):
    docs = odd_documents(spark, TEXTS)
    rows = drop_repeated_lines(docs).collect()
    assert len(rows) == docs.count() and set(docs.columns) <= set(rows[0].asDict())
    assert sorted((r.text for r in rows if r.doc_id == 1), key=str) == ["a\nb\nc\nd"] * 2
    assert [r.text for r in rows if r.doc_id is None] == [None]


def test_empty_table(spark):
    assert drop_repeated_lines(documents(spark, TEXTS).limit(0)).count() == 0


def test_landed_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    texts = [r.text for r in docs.orderBy("doc_id").collect()]
    assert [r.text for r in drop_repeated_lines(docs).orderBy("doc_id").collect()] == expected(texts, 2)
