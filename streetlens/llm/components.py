"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetlens.llm.rows import stored


def _mark(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _rehang(links: DataFrame, centre: str, end: str) -> DataFrame:
    """The ends of each centre's links, with the smallest node among the centre and those ends."""
    least = stored(links.groupBy(centre).agg(F.least(F.min(end), F.col(centre)).alias("least")), "least_neighbours")
    return links.join(least, centre)


def components(links: DataFrame) -> DataFrame:
    """The ``root`` of every ``node``: the smallest node that it is linked to, over any number of links.

    ``links`` has two columns of one orderable type; nodes without a link don't appear.
    Alternates two steps until nothing changes: hang a node's larger neighbours on the
    smallest one, then its smaller neighbours.  Neither step makes more links than there
    are, and a node with very many links is never gathered in one task.
    """
    a, b = links.columns
    # b < a throughout
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct()
    links = stored(links, "links")
    mark = _mark(links)
    while mark[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _rehang(stored(both, "both_ways"), "a", "b").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(larger.distinct(), "links")
        smaller = _rehang(links, "a", "b")
        smaller = smaller.select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("least").alias("b")), F.struct("a", F.col("least").alias("b")))).alias("x"))
        links = stored(smaller.select("x.a", "x.b").where("a != b").distinct(), "links")
        before, mark = mark, _mark(links)
        if mark == before:
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
