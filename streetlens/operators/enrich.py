"""Typed, enriched observations and the batch form of the keyed live tables.

``traffic_enrich`` and ``weather_enrich`` are the base of every other traffic
and weather query.  ``live_traffic_rows`` and ``live_weather_rows`` give the
live tables the streams maintain, computed in one batch: one row per
(street, execution_time), the message with the greatest ``msg_id`` winning as
a whole row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streetlens.functions.bundles import (
    generate_date_time_columns,
    generate_traffic_features,
    generate_weather_features,
)
from streetlens.sources.messages import decode_traffic, decode_weather, is_valid_observation
from streetlens.sources.schemas import LIVE_TRAFFIC_SCHEMA, LIVE_WEATHER_SCHEMA, VEHICLE_CLASSES

TRAFFIC_COUNTS = VEHICLE_CLASSES + ["traffic_light", "stop_sign"]

TRAFFIC_ENRICH_COLUMNS = (
    ["msg_id", "broker_time", "street"]
    + TRAFFIC_COUNTS
    + [
        "execution_time",
        "density_score",
        "traffic_density",
        "execution_hour",
        "part_of_day",
        "day_of_week",
        "day",
        "month",
        "year",
        "time_of_day",
    ]
)

WEATHER_VALUE_COLUMNS = [
    "street",
    "weather_main",
    "weather_description",
    "temperature",
    "feels_like_temperature",
    "temp_min",
    "temp_max",
    "pressure",
    "humidity",
    "wind_speed",
    "wind_deg",
    "execution_time",
    "humidity_level",
    "thermal_comfort",
    "wind_direction",
    "humidex",
    "heat_index",
]

WEATHER_ENRICH_COLUMNS = (
    ["msg_id", "broker_time"]
    + WEATHER_VALUE_COLUMNS
    + ["execution_hour", "part_of_day", "day_of_week", "day", "month", "year", "time_of_day"]
)

# Live-table columns narrowed to 32-bit floats once all labels are decided.
WEATHER_NARROWED = [
    "temperature",
    "feels_like_temperature",
    "temp_min",
    "temp_max",
    "humidex",
    "heat_index",
]

LIVE_KEY = ["street", "execution_time"]


def traffic_features(decoded: DataFrame) -> DataFrame:
    """Density and calendar features over decoded traffic (any rows, valid or not)."""
    return generate_date_time_columns(generate_traffic_features(decoded))


def weather_features(decoded: DataFrame) -> DataFrame:
    """Celsius, comfort, wind, heat and calendar features over decoded weather."""
    return generate_date_time_columns(generate_weather_features(decoded))


def traffic_enrich(messages: DataFrame) -> DataFrame:
    """Valid traffic observations with density score, density label and calendar columns."""
    decoded = decode_traffic(messages).where(is_valid_observation())
    return traffic_features(decoded).select(TRAFFIC_ENRICH_COLUMNS)


def weather_enrich(messages: DataFrame) -> DataFrame:
    """Valid weather observations in Celsius with comfort, wind, heat and calendar columns."""
    decoded = decode_weather(messages).where(is_valid_observation())
    return weather_features(decoded).select(WEATHER_ENRICH_COLUMNS)


def latest_per_key(df: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """Keep one row per key: the first in descending ``order``.

    Written as ``row_number() = 1`` so Catalyst plans a partial group limit
    before the shuffle and only the winners travel.  The key includes the
    observation time, so a hot street still spreads over many tasks.
    """
    ordering = [(F.col(o) if isinstance(o, str) else o).desc() for o in order]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def live_traffic_frame(enriched: DataFrame) -> DataFrame:
    """Live traffic rows (greatest ``msg_id`` per key) keeping ``msg_id`` and ``density_score``."""
    latest = latest_per_key(enriched, LIVE_KEY, ["msg_id"])
    return latest.select(
        *[f.name for f in LIVE_TRAFFIC_SCHEMA.fields], "density_score", "msg_id"
    )


def live_weather_frame(enriched: DataFrame) -> DataFrame:
    """Live weather rows (greatest ``msg_id`` per key), derived values narrowed to float."""
    latest = latest_per_key(enriched, LIVE_KEY, ["msg_id"])
    narrowed = latest.withColumns({c: F.col(c).cast("float") for c in WEATHER_NARROWED})
    return narrowed.select(*[f.name for f in LIVE_WEATHER_SCHEMA.fields], "msg_id")


def live_traffic_rows(messages: DataFrame) -> DataFrame:
    """The live traffic table as the traffic stream leaves it, with ``density_score`` and ``msg_id``."""
    return live_traffic_frame(traffic_enrich(messages))


def live_weather_rows(messages: DataFrame) -> DataFrame:
    """The live weather table as the weather stream leaves it, with ``msg_id``."""
    return live_weather_frame(weather_enrich(messages))


def live_traffic_table(live: DataFrame) -> DataFrame:
    """Project live traffic rows onto the serving table's columns."""
    return live.select([f.name for f in LIVE_TRAFFIC_SCHEMA.fields])


def live_weather_table(live: DataFrame) -> DataFrame:
    """Project live weather rows onto the serving table's columns."""
    return live.select([f.name for f in LIVE_WEATHER_SCHEMA.fields])


__all__ = [
    "traffic_enrich",
    "weather_enrich",
    "traffic_features",
    "weather_features",
    "latest_per_key",
    "live_traffic_rows",
    "live_weather_rows",
    "live_traffic_frame",
    "live_weather_frame",
    "live_traffic_table",
    "live_weather_table",
]


# DuckDB statements of the same rules, used to cross-check the Spark jobs.
def _duckdb_calendar(ts: str = "execution_time") -> str:
    return (
        f"CAST(hour({ts}) AS INTEGER) AS execution_hour, "
        f"CASE WHEN hour({ts}) < 6 THEN 'night' WHEN hour({ts}) < 12 THEN 'morning' "
        f"WHEN hour({ts}) < 18 THEN 'afternoon' ELSE 'evening' END AS part_of_day, "
        f"dayname({ts}) AS day_of_week, CAST(day({ts}) AS INTEGER) AS day, CAST(month({ts}) AS INTEGER) AS month, "
        f"CAST(year({ts}) AS INTEGER) AS year, strftime({ts}, '%H:%M:%S') AS time_of_day"
    )


def _duckdb_traffic_features() -> str:
    score = (
        "(5e-1 * CAST(bicycle AS DOUBLE) + 5e0 * CAST(car AS DOUBLE) + CAST(motorcycle AS DOUBLE) "
        "+ 1e1 * CAST(bus AS DOUBLE) + 8e0 * CAST(truck AS DOUBLE))"
    )
    return (
        f"{score} AS density_score, CASE WHEN {score} < 40 THEN 'low' WHEN {score} < 80 THEN 'medium' "
        "ELSE 'high' END AS traffic_density"
    )


def _duckdb_weather_features() -> str:
    t = "(CAST(temp AS DOUBLE) - 273.15)"
    h = "CAST(humidity AS DOUBLE)"
    x = f"(1.8e0 * {t} + 32e0)"
    hx = f"({t} + 0.5555e0 * (6.11e0 * exp(5417.7530e0 * (1e0 / 273.15e0 - 1e0 / (273.15e0 + (100e0 - {h} / 100e0) / 5e0))) - 10e0))"
    p = (
        f"(-42.379e0 + 2.04901523e0 * {x} + 10.14333127e0 * {h} - 0.22475541e0 * {x} * {h} "
        f"- 0.00683783e0 * {x} * {x} - 0.05481717e0 * {h} * {h} + 0.00122874e0 * {x} * {x} * {h} "
        f"+ 0.00085282e0 * {x} * {h} * {h} - 0.00000199e0 * {x} * {x} * {h} * {h})"
    )
    wd = (
        "CASE WHEN wind_deg >= 0 AND wind_deg <= 22.5 THEN 'N' WHEN wind_deg > 22.5 AND wind_deg <= 67.5 THEN 'NE' "
        "WHEN wind_deg > 67.5 AND wind_deg <= 112.5 THEN 'E' WHEN wind_deg > 112.5 AND wind_deg <= 157.5 THEN 'SE' "
        "WHEN wind_deg > 157.5 AND wind_deg <= 202.5 THEN 'S' WHEN wind_deg > 202.5 AND wind_deg <= 247.5 THEN 'SW' "
        "WHEN wind_deg > 247.5 AND wind_deg <= 292.5 THEN 'W' WHEN wind_deg > 292.5 AND wind_deg <= 337.5 THEN 'NW' ELSE 'N' END"
    )
    return (
        f"{t} AS temperature, CAST(feels_like AS DOUBLE) - 273.15 AS feels_like_temperature, "
        "CAST(temp_min AS DOUBLE) - 273.15 AS temp_min, CAST(temp_max AS DOUBLE) - 273.15 AS temp_max, "
        f"CASE WHEN {h} < 30 THEN 'low' WHEN {h} < 70 THEN 'medium' ELSE 'high' END AS humidity_level, "
        f"CASE WHEN {t} < 20 THEN 'cold' WHEN {t} < 30 THEN 'comfortable' ELSE 'hot' END AS thermal_comfort, "
        f"{wd} AS wind_direction, {hx} AS humidex, ({p} - 32e0) / 1.8e0 AS heat_index"
    )


def _traffic_enrich_sql() -> str:
    from streetlens.sources.messages import DECODED_TRAFFIC_SQL

    return (
        "SELECT msg_id, broker_time, street, bicycle, car, motorcycle, bus, truck, traffic_light, stop_sign, "
        f"execution_time, {_duckdb_traffic_features()}, {_duckdb_calendar()}\n"
        f"FROM ({DECODED_TRAFFIC_SQL}) WHERE is_object AND street IS NOT NULL AND execution_time IS NOT NULL"
    )


def _weather_enrich_sql() -> str:
    from streetlens.sources.messages import DECODED_WEATHER_SQL

    return (
        "SELECT msg_id, broker_time, street, weather_main, weather_description, "
        f"{_duckdb_weather_features()}, pressure, humidity, wind_speed, wind_deg, execution_time, {_duckdb_calendar()}\n"
        f"FROM ({DECODED_WEATHER_SQL}) WHERE is_object AND street IS NOT NULL AND execution_time IS NOT NULL"
    )


TRAFFIC_ENRICH_SQL = _traffic_enrich_sql()
WEATHER_ENRICH_SQL = _weather_enrich_sql()

LIVE_TRAFFIC_SQL = (
    "SELECT street, bicycle, car, motorcycle, bus, truck, traffic_light, stop_sign, execution_time, traffic_density, "
    "execution_hour, density_score, msg_id FROM (SELECT *, row_number() OVER (PARTITION BY street, execution_time "
    f"ORDER BY msg_id DESC) AS rn FROM ({TRAFFIC_ENRICH_SQL})) WHERE rn = 1"
)

LIVE_WEATHER_SQL = (
    "SELECT street, weather_main, weather_description, CAST(temperature AS FLOAT) AS temperature, "
    "CAST(feels_like_temperature AS FLOAT) AS feels_like_temperature, CAST(temp_min AS FLOAT) AS temp_min, "
    "CAST(temp_max AS FLOAT) AS temp_max, pressure, humidity, wind_speed, wind_deg, execution_time, humidity_level, "
    "thermal_comfort, wind_direction, CAST(humidex AS FLOAT) AS humidex, CAST(heat_index AS FLOAT) AS heat_index, "
    "execution_hour, msg_id FROM (SELECT *, row_number() OVER (PARTITION BY street, execution_time "
    f"ORDER BY msg_id DESC) AS rn FROM ({WEATHER_ENRICH_SQL})) WHERE rn = 1"
)
