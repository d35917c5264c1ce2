"""Daily rollups per street, date and part of day.

Plain ``groupBy().agg()``: Spark aggregates partially inside each task before
the shuffle, so only one row per group per task crosses the network, however
many observations a busy street sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetlens.sources.schemas import (
    DAILY_TRAFFIC_SCHEMA,
    DAILY_WEATHER_SCHEMA,
    VEHICLE_CLASSES,
    WEATHER_ROLLUP_MEASURES,
)
from streetlens.sources.tables import conform

ROLLUP_KEYS = ["street", "part_of_day", "day_of_week", "day", "month", "year"]


def daily_traffic(observations: DataFrame) -> DataFrame:
    """Mean and peak count of each vehicle type per street, date and part of day.

    ``observations`` are enriched traffic rows (archive rows or ``traffic_enrich``);
    rows without a street are left out.  Means are stored as float, peaks as int.
    """
    aggs = []
    for v in VEHICLE_CLASSES:
        aggs.append(F.avg(v).alias(f"{v}_per_observation"))
        aggs.append(F.max(v).alias(f"max_{v}_count"))
    rolled = observations.where(F.col("street").isNotNull()).groupBy(*ROLLUP_KEYS).agg(*aggs)
    return conform(rolled, DAILY_TRAFFIC_SCHEMA)


def daily_weather(observations: DataFrame) -> DataFrame:
    """Average, maximum and minimum of each weather measure per street, date and part of day.

    Derived values are averaged as doubles and only the results are stored as float.
    """
    aggs = []
    for m in WEATHER_ROLLUP_MEASURES:
        c = F.col(m).cast("double")
        aggs += [F.avg(c).alias(f"avg_{m}"), F.max(c).alias(f"max_{m}"), F.min(c).alias(f"min_{m}")]
    aggs.append(F.avg(F.col("feels_like_temperature").cast("double")).alias("avg_feels_like_temperature"))
    rolled = observations.where(F.col("street").isNotNull()).groupBy(*ROLLUP_KEYS).agg(*aggs)
    return conform(rolled, DAILY_WEATHER_SCHEMA)


# DuckDB statements of the same rollups over every observation, for cross-checking.
def _traffic_rollup_select(source: str) -> str:
    cols = ", ".join(
        f"CAST(avg({v}) AS FLOAT) AS {v}_per_observation, max({v}) AS max_{v}_count" for v in VEHICLE_CLASSES
    )
    return (
        f"SELECT street, {cols}, part_of_day, day_of_week, day, month, year FROM ({source}) "
        "WHERE street IS NOT NULL GROUP BY street, part_of_day, day_of_week, day, month, year"
    )


def _weather_rollup_select(source: str) -> str:
    cols = []
    for m in WEATHER_ROLLUP_MEASURES:
        for agg in ("avg", "max", "min"):
            cols.append(f"CAST({agg}(CAST({m} AS DOUBLE)) AS FLOAT) AS {agg}_{m}")
        if m == "temperature":
            cols.append("CAST(avg(CAST(feels_like_temperature AS DOUBLE)) AS FLOAT) AS avg_feels_like_temperature")
    return (
        f"SELECT street, {', '.join(cols)}, part_of_day, day_of_week, day, month, year FROM ({source}) "
        "WHERE street IS NOT NULL GROUP BY street, part_of_day, day_of_week, day, month, year"
    )


def _all_days_sql() -> tuple[str, str]:
    from streetlens.operators.enrich import TRAFFIC_ENRICH_SQL, WEATHER_ENRICH_SQL

    return _traffic_rollup_select(TRAFFIC_ENRICH_SQL), _weather_rollup_select(WEATHER_ENRICH_SQL)


DAILY_TRAFFIC_ROLLUP_SQL, DAILY_WEATHER_ROLLUP_SQL = _all_days_sql()
