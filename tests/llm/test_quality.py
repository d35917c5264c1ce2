import re
from collections import Counter

from pyspark.sql import functions as F

from streetlens.llm.quality import RULES, Rule, apply_quality_rules, good_documents
from tests.llm.samples import documents, odd_documents

TEXTS = ["a b c a b c", "a a a a a", "x\ty\x0bz\n\nx\ty\x0bz\r\n#$ <b>|% é 😀", "one\ntwo\none\n \none", "the cat sat on the mat and the cat sat on the hat", "a b"]


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_measures_of_odd_rows(spark):
    docs = odd_documents(spark, TEXTS)
    rows = apply_quality_rules(docs).select("text", "measures.*").collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected(r.text), r.text


def test_measures_of_landed_documents(spark, sf0001):
    rows = apply_quality_rules(spark.read.parquet(f"{sf0001}/documents.parquet")).select("text", "measures.*").collect()
    assert all((r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected(r.text) for r in rows)


def test_rules_name_the_missed_thresholds(spark):
    prose = " ".join(f"the river{i} and hill{i}" for i in range(20))
    junk = " ".join(f"|| qx{i} ||" for i in range(20))
    rows = apply_quality_rules(documents(spark, [prose, junk, "short"])).orderBy("doc_id").collect()
    assert rows[0].failed_rules == []
    assert set(rows[1].failed_rules) == {"symbol_ratio", "stop_word_ratio"}
    assert "n_words" in rows[2].failed_rules
    strict = apply_quality_rules(documents(spark, [prose]), rules=(*RULES, Rule("n_words", most=10))).first()
    assert strict.failed_rules == ["n_words"]


def test_rules_need_no_shuffle_and_no_python(spark):
    plan = apply_quality_rules(documents(spark, TEXTS))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_clean_labelled_documents_pass(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality is not null")
    docs = apply_quality_rules(spark.read.parquet(f"{sf001}/documents.parquet").join(labels, "doc_id")).where("measures.n_words >= 50")
    passed = {r.quality: r.share for r in docs.groupBy("quality").agg(F.avg((F.size("failed_rules") == 0).cast("int")).alias("share")).collect()}
    assert passed[1] > 0.99 and passed[0] < 0.1


def test_good_documents_are_those_without_a_failed_rule(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = good_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in apply_quality_rules(docs).where("size(failed_rules) = 0").collect()}


def test_languages_without_a_word_list_are_not_held_to_it(spark):
    russian = " ".join(f"река{i} и поле{i}" for i in range(20))
    docs = documents(spark, [russian, russian, "| # |" * 60]).withColumn("lang", F.expr("if(doc_id = 2, 'en', 'ru')"))
    assert [r.doc_id for r in good_documents(docs).collect()] == [1]
    assert [r.failed_rules for r in apply_quality_rules(docs).where("doc_id < 3").orderBy("doc_id").collect()] == [[], ["stop_word_ratio"]]
    assert apply_quality_rules(docs.drop("lang")).where("size(failed_rules) = 0").count() == 0
    assert apply_quality_rules(docs.limit(0)).count() == good_documents(docs.limit(0)).count() == 0
