"""The whole dashboard page of every street as one table, from stored live and daily tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetlens.functions.calendar import period_label, safe_date, wall_time_literal, wire_time_text
from streetlens.operators.enrich import latest_per_key
from streetlens.operators.serving import RECENT_WINDOW_MINUTES
from streetlens.sources.schemas import VEHICLE_CLASSES

WEATHER_MEASURES = ["temperature", "humidity", "wind_speed", "pressure", "humidex", "heat_index"]
ALL = "all"


def _panel(rows: DataFrame, panel: str, label: Column, values: list[str], texts: dict[str, Column] | None = None) -> DataFrame:
    """A row per series: numbers in ``value``, strings in ``text``."""
    point = lambda series, value, text: F.struct(F.lit(series).alias("series"), value.cast("double").alias("value"), text.cast("string").alias("text"))
    points = [point(v, F.col(v), F.lit(None)) for v in values] + [point(name, F.lit(None), t) for name, t in (texts or {}).items()]
    return rows.select("street", F.lit(panel).alias("panel"), label.alias("label"), F.inline(F.array(*points)))


def dashboard(
    locations: DataFrame, live_traffic: DataFrame, live_weather: DataFrame, daily_traffic: DataFrame, daily_weather: DataFrame, as_of: dt.datetime
) -> DataFrame:
    """``street``, ``panel``, ``label``, ``series``, ``value`` and ``text`` for every known street.

    Panels are named after the query that gives them for one street; here every table is
    read for all streets at once.  Measures are not rounded.
    """
    streets = locations.select("street")
    known = lambda rows: rows.join(streets, "street", "left_semi")
    live_traffic = known(live_traffic)
    newest = latest_per_key(known(live_weather), ["street"], ["execution_time"])
    recent = live_traffic.where(F.col("execution_time") >= wall_time_literal(as_of - dt.timedelta(minutes=RECENT_WINDOW_MINUTES)))
    totals = live_traffic.groupBy("street").agg(*(F.sum(v).alias(v) for v in VEHICLE_CLASSES))
    mix = streets.join(totals, "street", "left").fillna(0, VEHICLE_CLASSES)
    every = sum((F.col(v) for v in VEHICLE_CLASSES), F.lit(0))
    shares = mix.select("street", *(F.try_divide(F.col(v).cast("double"), every).alias(v) for v in VEHICLE_CLASSES))
    means = live_traffic.groupBy("street").agg(*(F.avg(v).alias(v) for v in VEHICLE_CLASSES))
    dated = lambda daily: known(daily).withColumn("date", safe_date("year", "month", "day")).where("date is not null")
    period, time = period_label("part_of_day", "date"), wire_time_text("execution_time")
    words = {"weather_description": F.initcap("weather_description"), "wind_direction": F.col("wind_direction")}
    panels = [
        _panel(newest, "current_weather", time, WEATHER_MEASURES, words),
        _panel(recent, "recent_traffic", time, VEHICLE_CLASSES),
        _panel(shares, "vehicle_mix", F.lit(ALL), VEHICLE_CLASSES),
        _panel(means, "street_comparison", F.lit(ALL), VEHICLE_CLASSES),
        _panel(dated(daily_weather), "weather_trend", period, ["avg_temperature", "avg_humidex", "avg_heat_index"]),
        _panel(dated(daily_traffic), "traffic_trend", period, [f"{v}_per_observation" for v in VEHICLE_CLASSES]),
    ]
    page = panels[0]
    for panel in panels[1:]:
        page = page.unionByName(panel)
    return page
