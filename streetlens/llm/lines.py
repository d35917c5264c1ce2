"""Removal of line runs that occur again later in the corpus.

The lines of a document, blank ones left out, form a sequence.  Prefix doubling
names every run of ``min_lines`` lines: the name of a run is built from the names
of two shorter runs that cover it.  Equal names are one interval of the suffix
array whose common prefix has at least ``min_lines`` lines, and neighbouring hits
join into maximal repeated runs.  A line of at least ``LONG_WORDS`` words is a passage
of its own and counts as a run alone, so its copies go whatever stands around them,
while short common lines stay.  Only equality of runs matters here, so names are
128-bit digests instead of global ranks: doubling then happens inside each row and
only the finished names are shuffled.

Copies are ordered by id, then by place in the text.  The first occurrence of every
line always survives, because a line is deleted only where an equal run, and so an
equal line, comes earlier.

Results for odd input: null and empty texts stay as they are; rows equal in id and
text get one shared result; further columns are kept, except that the columns added
here replace columns of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetlens.llm.rows import let, row_key, stored

MIN_LINES = 2
LONG_WORDS = 20
TEXT = r"\S"  # what a line needs so that it is not blank
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
# Where a script puts no blanks between words, each character counts as one.
LONG = rf"^(?:\s*+(?:[{_UNSPACED}]|[^\s{_UNSPACED}]++)){{{LONG_WORDS}}}"


def _joined(names: Column, step: int) -> Column:
    """Names of runs that start ``step`` apart, combined; runs that would pass the end fall away."""
    starts = lambda n: F.slice(n, F.lit(1), F.greatest(F.size(n) - step, F.lit(0)))
    return let(names, lambda n: F.transform(starts(n), lambda a, i: F.unhex(F.md5(F.concat(a, F.get(n, i + step))))))


def line_runs(docs: DataFrame, min_lines: int = MIN_LINES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per run of ``min_lines`` lines or one long line: ``key`` of the document, ``name`` of the run, ``at`` (its first line), ``lines``."""

    def runs(line: Column) -> Column:
        names, length = line.getField("name"), 1
        while length < min_lines:
            step = min(length, min_lines - length)
            names = _joined(names, step)
            length += step
        run = lambda at, name, lines: F.struct(at.alias("at"), name.alias("name"), F.lit(lines).alias("lines"))
        found = F.transform(names, lambda n, i: run(i, n, min_lines))
        if min_lines == 1:
            return found
        alone = F.transform(line, lambda x, i: F.when(x.getField("long"), run(i, x.getField("name"), 1)))
        return F.concat(found, F.filter(alone, lambda r: r.isNotNull()))

    lines = F.filter(F.split(F.col(text), "\n"), lambda x: x.rlike(TEXT))
    named = F.transform(lines, lambda x: F.struct(F.unhex(F.md5(x)).alias("name"), x.rlike(LONG).alias("long")))
    # The outer form keeps Spark from computing all names a second time to filter out documents without any.
    found = docs.select(row_key(doc_id, text).alias("key"), F.explode_outer(let(named, runs)).alias("run"))
    return found.select("key", "run.*").where("name is not null")


def drop_repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Delete later copies of line runs from ``text``; add ``n_lines``, ``n_removed_lines`` and ``n_removed_runs``."""
    runs = line_runs(docs, min_lines, doc_id, text)
    place = F.struct("key", "at")
    first = stored(runs.groupBy("name").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last").select("name", "first"), "first_runs")
    later = runs.join(first, "name").where(place > F.col("first")).groupBy("key").agg(F.collect_set(F.struct("at", "lines")).alias("_runs"))
    # A document's hits are no more than twice its lines, so this group is bounded by the document.
    marked = docs.withColumn("_key", row_key(doc_id, text)).join(later.withColumnRenamed("key", "_key"), "_key", "left").drop("_key")

    marked = marked.withColumn("_lines", F.split(F.col(text), "\n")).withColumns(
        {
            # Places of text lines among all lines, and the text lines that repeated runs cover.
            "_places": F.filter(F.transform("_lines", lambda x, i: F.when(x.rlike(TEXT), i)), lambda i: i.isNotNull()),
            "_gone": F.array_sort(F.array_distinct(F.flatten(F.transform("_runs", lambda r: F.sequence(r.getField("at"), r.getField("at") + r.getField("lines") - 1))))),
        }
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.transform("_gone", lambda i: F.get("_places", i)))
    starts = F.filter("_gone", lambda x, i: (i == 0) | (x - F.get("_gone", i - 1) > 1))
    count = lambda c: F.when(F.col("_gone").isNull(), 0).otherwise(F.size(c)).cast("long")
    return marked.withColumns(
        {
            text: F.when(F.col("_gone").isNull(), F.col(text)).otherwise(F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n")),
            "n_lines": F.when(F.col("_lines").isNull(), 0).otherwise(F.size("_places")).cast("long"),
            "n_removed_lines": count("_gone"),
            "n_removed_runs": count(starts),
        }
    ).drop("_runs", "_gone", "_lines", "_places")
