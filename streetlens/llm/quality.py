"""Quality rules for documents: a table of thresholds compiled into one projection.

Every measure is a built-in expression over the whole text, so a run is a scan
without a shuffle and without user functions.

Results for odd input: a null or empty text has no words and fails the word count; a
document without a language is held to all rules; an empty table gives an empty one;
repeated rows each get their own result; further columns are kept, except that the
columns added here replace columns of the same name.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetlens.llm.rows import let

SPACE = r" \t-\r"  # of a character class: blank, tab, line feed, vertical tab, form feed, carriage return

# The most frequent function words of English, French, German and Spanish.
STOP_LANGUAGES = ("en", "fr", "de", "es")
STOP_WORDS = (
    "the of and to in a is that for it on was with as be by this are or at from "
    "de la le les des et en un une du que qui est pour dans par "
    "der die das und von den mit ein eine ist nicht im zu auf für "
    "el los las del y se por con una para es al"
).split()
_STOP_FORMS = [form for w in STOP_WORDS for form in (w, w.capitalize())]


COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words")


class Rule(NamedTuple):
    """Documents pass where ``least <= measure <= most``, or where they are in none of the ``languages``."""

    measure: str
    least: float = float("-inf")
    most: float = float("inf")
    languages: tuple[str, ...] = ()


RULES = (
    Rule("n_words", least=50),
    Rule("repeat_word_ratio", most=0.5),
    Rule("mean_word_length", least=2, most=15),
    Rule("symbol_ratio", most=0.1),
    Rule("stop_word_ratio", least=0.05, languages=STOP_LANGUAGES),
    Rule("dup_line_ratio", most=0.5),
)


def _shifted(starts: str, by: int) -> Column:
    return F.transform(starts, lambda i: i + by)


def _n_repeat_words(words: Column) -> Column:
    """Words in windows of three that occur twice or more; windows are told apart by 64-bit hashes."""
    hashes = F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    pairs = lambda h: F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
    same = lambda x, y: F.coalesce(x.h == y.h, F.lit(False))
    repeated = lambda p: F.filter(p, lambda x, i: same(x, F.get(p, i - 1)) | same(x, F.get(p, i + 1)))
    covered = lambda starts: F.array_distinct(F.concat(starts, F.transform(starts, lambda i: i + 1), F.transform(starts, lambda i: i + 2)))
    count = lambda h: F.size(let(F.transform(let(pairs(h), repeated), lambda x: x.i), covered))
    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(count(h)))


def measures(text: str | Column) -> Column:
    """The counts and ratios that rules refer to, as one struct."""
    long = lambda c: c.cast("long")
    ratio = lambda a, b: F.when(b > 0, a / b).otherwise(0.0)

    def counts(t: Column) -> Column:
        lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
        return let(F.array_remove(F.split(t, f"[{SPACE}]+"), ""), lambda words: let(lines, lambda found: F.struct(
            long(F.size(words)).alias("n_words"),
            long(F.length(F.array_join(words, ""))).alias("word_chars"),
            long(F.size(F.split(t, "[#*$%&|<>]")) - 1).alias("n_symbols"),
            long(F.size(found)).alias("n_lines"),
            long(F.size(found) - F.size(F.array_distinct(found))).alias("n_dup_lines"),
            long(_n_repeat_words(words)).alias("n_repeat_words"),
            long(F.size(F.filter(words, lambda w: w.isin(_STOP_FORMS)))).alias("n_stop_words"),
        )))

    def with_ratios(c: Column) -> Column:
        return F.struct(
            *(c[n].alias(n) for n in COUNTS),
            ratio(c.word_chars, c.n_words).alias("mean_word_length"),
            ratio(c.n_symbols, c.word_chars).alias("symbol_ratio"),
            ratio(c.n_stop_words, c.n_words).alias("stop_word_ratio"),
            ratio(c.n_dup_lines, c.n_lines).alias("dup_line_ratio"),
            ratio(c.n_repeat_words, c.n_words).alias("repeat_word_ratio"),
        )

    return let(let(F.coalesce(text, F.lit("")), counts), with_ratios)


def failed_rules(measured: Column, rules: tuple[Rule, ...] = RULES, language: Column | None = None) -> Column:
    """The measures whose thresholds a document misses, as one array; ``measured`` is a struct of ``measures``."""

    def misses(m: Column, r: Rule) -> Column:
        missed = ~m[r.measure].between(r.least, r.most)
        return missed if language is None or not r.languages else missed & F.coalesce(language.isin(*r.languages), F.lit(True))

    return let(measured, lambda m: F.array_compact(F.array(*(F.when(misses(m, r), F.lit(r.measure)) for r in rules))))


def _language(docs: DataFrame, lang: str) -> Column | None:
    return F.col(lang) if lang in docs.columns else None


def apply_quality_rules(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, lang: str = "lang") -> DataFrame:
    """Add the ``measures`` of each document and ``failed_rules``: empty for documents to keep."""
    return docs.withColumn("measures", measures(F.col(text))).withColumn("failed_rules", failed_rules(F.col("measures"), rules, _language(docs, lang)))


def good_documents(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, lang: str = "lang") -> DataFrame:
    """Keep documents that miss no threshold."""
    return docs.where(F.size(failed_rules(measures(F.col(text)), rules, _language(docs, lang))) == 0)
