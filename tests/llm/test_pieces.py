import os
import random
import sys

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from streetlens.llm import pieces
from tests.llm.samples import documents, odd_documents

TEXTS = [
    "Hello  world", " a b ", "a\tb\nc", "é é ünïcode", "日本語 текст 😀", "<s> </s> <0x41>", "   ", "x" * 70 + " " + "ab" * 45 + "!", "don't_stop(_x){1.5²}",
    "token = \"f3ef4d6b2755a36d7d9c25bd72c4d5f67e061fda\"", "international unbelievably thorreou ndernt eauxleque",
]


@pytest.fixture(params=["merges", "unigram"])
def model_file(request, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    if request.param == "merges":
        return path
    # The same pieces read as a unigram model: the library then looks for the best sum of scores.
    model = ModelProto.FromString(open(path, "rb").read())
    model.trainer_spec.model_type = 1
    for p in model.pieces:
        p.score = -2 - (1 - p.score) ** 0.5 / 8  # sums of roots seldom tie
    with open(f"{scratch}/unigram.model", "wb") as f:
        f.write(model.SerializeToString())
    return f"{scratch}/unigram.model"


def test_ids_equal_the_library(spark, sf0001, model_file, monkeypatch):
    monkeypatch.setattr(pieces, "COMMON_UNITS", 500)  # so that the rest take the other way
    library, model = SentencePieceProcessor(model_file=model_file), pieces.read_model(model_file)
    landed = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").limit(60).collect()]
    docs = odd_documents(spark, TEXTS + landed)
    rows = pieces.decode(pieces.encode(docs, model), model).collect()
    assert len(rows) == docs.count() and set(docs.columns) <= set(rows[0].asDict())
    score = {i: s for _, i, s in model.pieces}
    total = lambda ids: sum(score.get(i, -1000) for i in ids)  # bytes only where no piece fits
    for r in rows:
        expected = library.encode(r.text or "")
        # The library adds unigram scores in single precision over the whole text, so it may miss the best path by a little.
        assert r.ids == expected or not model.merges and -1e-6 < total(r.ids) - total(expected) < 0.1, r.text[:80]
        assert r.decoded == (r.text or "")


def test_empty_table(spark, model_file):
    assert pieces.encode(documents(spark, ["a"]).limit(0), pieces.read_model(model_file)).count() == 0


def test_texts_stay_where_they_are(spark, model_file, monkeypatch):
    monkeypatch.setattr(pieces, "COMMON_UNITS", 3)
    encoded = pieces.encode(documents(spark, TEXTS), pieces.read_model(model_file))
    assert "Exchange" not in encoded._jdf.queryExecution().executedPlan().toString()


def test_rare_units_are_merged_together():
    """A big corpus has millions of them, so the calls that each one takes decide how long encoding runs."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, model = SentencePieceProcessor(model_file=path), pieces.read_model(path)
    joins, pick = pieces._joins(model.pieces), random.Random(1)
    # Words made up for the test.
    parts = ["th", "er", "an", "Ver", "ción", "ß", "é", "日", "😀", "\n", "²", "_", "0"]
    units = [pieces.BLANK * pick.randint(0, 3) + "".join(pick.choices(parts, k=pick.randint(1, 9))) for _ in range(2000)]
    calls = []
    sys.setprofile(lambda frame, event, arg: calls.append(event) if event in ("call", "c_call") else None)
    try:
        found = pieces._merge(units, joins, model.first_byte)
    finally:
        sys.setprofile(None)
    skip = len(library.encode("\n"))
    assert found.to_pylist() == [library.encode("\n" + u.replace(pieces.BLANK, " "))[skip:] for u in units]
    assert len(calls) < 5 * len(units)


def test_decodes_any_ids(spark, model_file):
    model = pieces.read_model(model_file)
    first = model.first_byte
    # The first character is the blank that encoding puts in front.
    odd = [(None,), ([],), ([first + 32, first + 0xC3, first + 0xA9],), ([first + 32, first + 0xC3],), ([first + 32, -1, None, 10**8, first + 65],)]
    rows = pieces.decode(spark.createDataFrame(odd, "ids array<int>"), model).collect()
    assert [r.decoded for r in rows] == ["", "", "é", "\ufffd", "A"]
