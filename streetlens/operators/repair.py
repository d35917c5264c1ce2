"""Messages that name a known street wrongly, rewritten to name it by its id."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _accents() -> tuple[str, str]:
    """Letters with marks and their plain letters; marks on their own come last and have none."""
    plain, marks = {}, []
    for c in map(chr, range(sys.maxunicode + 1)):
        if unicodedata.category(c).startswith("M"):
            marks.append(c)
            continue
        parts = unicodedata.normalize("NFD", c)
        if any(unicodedata.category(p).startswith("M") for p in parts):
            bare = "".join(p for p in parts if not unicodedata.category(p).startswith("M"))
            if len(bare) == 1:
                plain[c] = bare
    return "".join([*plain, *marks]), "".join(plain.values())


def plain_name(name: str | Column) -> Column:
    """A name without outer blanks, letter case and accents."""
    return F.translate(F.lower(F.trim(name)), *_accents())


def street_repair(decoded: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per message whose street matches exactly one location, though not by its id.

    ``decoded`` holds valid messages with ``msg_id``, ``street`` and the text as sent,
    ``raw_value``.  ``value`` is that text with only the street replaced.
    """
    names = locations.select("street", F.explode(F.array("street", "display_name")).alias("name")).where("name is not null")
    known = names.groupBy(plain_name("name").alias("name")).agg(F.min("street").alias("street"), F.max("street").alias("last"))
    # Few spellings exist, however many messages use them, so names are compared once each.
    spelled = decoded.select("street").distinct().join(locations.select("street"), "street", "left_anti")
    fixes = spelled.select(F.col("street").alias("sent_street"), plain_name("street").alias("name")).join(known.where("street = last"), "name")
    wrong = decoded.select("msg_id", F.col("street").alias("sent_street"), "raw_value").join(fixes.drop("name", "last"), "sent_street")
    # As variants, all other values stay what they are.
    street = F.parse_json(F.to_json(F.array("street")))
    fields = F.transform_values(
        F.from_json("raw_value", "map<string, variant>"),
        lambda key, value: F.when(key == "street", F.variant_get(street, "$[0]", "variant")).otherwise(value),
    )
    return wrong.select("msg_id", "sent_street", "street", F.to_json(fields).alias("value"))
