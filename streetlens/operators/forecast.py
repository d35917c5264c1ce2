"""Forecasts learned from the live traffic table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetlens.functions.calendar import wall_time_literal
from streetlens.functions.traffic import traffic_density

FORECAST_DAYS = 7
CITY_WEIGHT = 3.0  # how many observations of a street's hour the city-wide profile counts for


def traffic_forecast(live: DataFrame, from_date: dt.date) -> DataFrame:
    """Each street's expected density score for every hour of the week from ``from_date`` on.

    The expectation is the street's mean score at that hour, drawn towards its overall
    mean times the city's profile of the day, so that hours with few or no observations
    get a sensible value too.  Only observations before ``from_date`` count.
    """
    start = wall_time_literal(dt.datetime.combine(from_date, dt.time()))
    past = live.where((F.col("execution_time") < start) & F.col("density_score").isNotNull())
    # At most 24 rows per street; all that follows works on these.
    hours = past.groupBy("street", F.hour("execution_time").alias("hour")).agg(F.sum("density_score").alias("total"), F.count("*").alias("n"))
    streets = hours.groupBy("street").agg(
        (F.sum("total") / F.sum("n")).alias("level"), F.map_from_entries(F.collect_list(F.struct("hour", F.struct("total", "n")))).alias("seen")
    )
    # An hour's share of the level, over the streets seen in it: one map of at most 24 entries.
    levels = hours.join(streets.select("street", "level"), "street")
    profile = {r.hour: r.total / r.usual for r in levels.groupBy("hour").agg(F.sum("total").alias("total"), F.sum(F.col("level") * F.col("n")).alias("usual")).collect() if r.usual}
    factors = F.array(*(F.lit(float(profile.get(h, 1.0))) for h in range(24)))

    ahead = F.explode(F.sequence(F.lit(0), F.lit(24 * FORECAST_DAYS - 1))).alias("ahead")
    each = streets.select("*", ahead).withColumn("hour", F.col("ahead") % 24)
    seen = F.try_element_at("seen", F.col("hour"))
    expected = F.col("level") * F.get(factors, F.col("hour"))
    score = (F.coalesce(seen.total, F.lit(0.0)) + CITY_WEIGHT * expected) / (F.coalesce(seen.n, F.lit(0)) + CITY_WEIGHT)
    return each.select(
        "street",
        (start + F.make_dt_interval(hours=F.col("ahead"))).alias("hour_start"),
        F.greatest(score, F.lit(0.0)).alias("predicted_score"),
    ).withColumn("predicted_density", traffic_density("predicted_score"))
