"""Secrets in text, found through an inverted index of trigrams.

Every rule is a regular expression.  Its parse tree gives a Boolean query over
trigrams that each match must contain: literals in sequence are joined by AND,
alternatives by OR.  The index lists, for the trigrams that rules name, the
documents that hold them; the lists are intersected into candidate documents, and
only there does the expression itself run.  A rule without a mandatory trigram is
run over every document.

All of it is built-in column functions.  Results for odd input: null and empty
texts have no spans; rows equal in id and text get one result; an empty table
gives an empty one; further columns are passed over.
"""

from __future__ import annotations

from itertools import product
from re import _constants as sre
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streetlens.llm.rows import row_key

KINDS = ("assign", "access", "hex")


class Rule(NamedTuple):
    """A pattern valid in Java and Python.  ``value`` is the group that holds the secret, ``least`` its least length."""

    name: str
    kind: str
    pattern: str
    value: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assignment", "assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access_key", "access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex_string", "hex", r"[0-9a-f]{24,}"),
)
FURTHER_RULES = (
    Rule("temporary_key", "access", r"ASIA[A-Z0-9]{16}"),
    Rule("hosting_token", "access", r"gh[opsu]_[A-Za-z0-9]{36}"),
    Rule("chat_token", "access", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("maps_key", "access", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("signed_token", "access", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", "access", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]+"),
)

Clauses = frozenset[frozenset[str]]  # an OR of ANDs of trigrams; an empty AND holds for any text
ANY: Clauses = frozenset([frozenset()])


def _both(a: Clauses, b: Clauses) -> Clauses:
    return frozenset(x | y for x, y in product(a, b))


def _sequence(items: list) -> Clauses:
    found, literal = ANY, ""
    for op, value in [*items, (None, None)]:
        if op is sre.LITERAL:
            literal += chr(value).lower()
            continue
        found = _both(found, frozenset([frozenset(literal[i : i + 3] for i in range(len(literal) - 2))]))
        literal = ""
        if op is sre.SUBPATTERN:
            found = _both(found, _sequence(list(value[-1])))
        elif op is sre.BRANCH:
            found = _both(found, frozenset().union(*(_sequence(list(branch)) for branch in value[1])))
        elif op in (sre.MAX_REPEAT, sre.MIN_REPEAT) and value[0] > 0:
            found = _both(found, _sequence(list(value[2])))
    return found


def trigram_query(pattern: str) -> Clauses:
    """Trigrams, in lower case, that every match of a pattern must hold: any one of the sets, whole."""
    clauses = _sequence(list(_parser.parse(pattern)))
    return ANY if frozenset() in clauses else clauses


def candidates(docs: DataFrame, queries: dict[str, Clauses], text: str = "text") -> DataFrame:
    """Documents whose trigrams satisfy a rule's query: ``key`` and ``rules``, the rules to verify there.

    ``docs`` has ``key`` and the text.
    """
    clauses = [(rule, n, len(c), t) for rule, q in queries.items() for n, c in enumerate(q) for t in c]
    trigrams = sorted({t for *_, t in clauses})
    present = F.array_compact(F.array(*(F.when(F.contains("_lower", F.lit(t)), F.lit(t)) for t in trigrams)))
    postings = docs.select("key", F.lower(text).alias("_lower")).select("key", F.explode(present).alias("trigram"))
    # As many rows as the rules have trigrams.
    wanted = docs.sparkSession.createDataFrame(clauses, "rule string, clause int, size int, trigram string")
    met = postings.join(F.broadcast(wanted), "trigram").groupBy("key", "rule", "clause", "size").agg(F.count_distinct("trigram").alias("n"))
    return met.where("n = size").groupBy("key").agg(F.collect_set("rule").alias("rules"))


def _matches(text: Column, rule: Rule) -> Column:
    """Matches of a rule in order: characters since the match before, length, and whether the secret is long enough."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    between = F.split(text, rule.pattern, -1)
    long_enough = lambda m: F.length(F.regexp_extract(m, rule.pattern, rule.value)) >= rule.least
    pairs = F.zip_with(found, between, lambda m, gap: F.struct(F.length(gap).alias("gap"), F.length(m).alias("size"), long_enough(m).alias("valid")))
    return F.when(text.rlike(rule.pattern), F.filter(pairs, lambda x: x.size.isNotNull()))


def secret_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = BASE_RULES + FURTHER_RULES) -> DataFrame:
    """One row per document with a secret: ``key`` and ``spans``, (start, order, end, rule) in code points, end exclusive.

    ``order`` is the place of the kind in ``KINDS``; spans are sorted.
    """
    keyed = docs.select(row_key(doc_id, text).alias("key"), F.col(text).alias("text"))
    queries = {r.name: trigram_query(r.pattern) for r in rules}
    indexed = {name: q for name, q in queries.items() if q != ANY}
    to_check = keyed.join(candidates(keyed, indexed), "key", "left") if indexed else keyed.withColumn("rules", F.array().cast("array<string>"))
    hits = [
        F.struct(
            F.lit(r.name).alias("rule"),
            F.lit(KINDS.index(r.kind)).alias("order"),
            (F.when(F.array_contains("rules", r.name), _matches(F.col("text"), r)) if r.name in indexed else _matches(F.col("text"), r)).alias("found"),
        )
        for r in rules
    ]
    per_rule = to_check.select("key", F.explode(F.filter(F.array(*hits), lambda x: x.found.isNotNull())).alias("hit"))
    # Rows equal in id and text give equal matches: keep one of each.
    matches = per_rule.select("key", "hit.rule", "hit.order", F.posexplode("hit.found").alias("n", "m")).distinct()
    before = Window.partitionBy("key", "rule").orderBy("n")
    end = F.sum(F.col("m.gap") + F.col("m.size")).over(before)
    spans = matches.withColumn("end", end).where("m.valid").select("key", F.struct((F.col("end") - F.col("m.size")).alias("start"), "order", "end", "rule").alias("span"))
    # A document's spans are no more than its characters, so this group is bounded by the document.
    return spans.groupBy("key").agg(F.sort_array(F.collect_list("span")).alias("spans"))
