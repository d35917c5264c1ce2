"""The three feature bundles applied to decoded observations.

Each bundle adds its columns with one ``withColumns`` per dependency level so
Catalyst collapses them into a single projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from streetlens.functions.calendar import calendar_columns, execution_hour, part_of_day
from streetlens.functions.traffic import density_score, traffic_density
from streetlens.functions.weather import (
    heat_index,
    humidex,
    humidity_level,
    kelvin_to_celsius,
    thermal_comfort,
    wind_direction,
)

CELSIUS_COLUMNS = ["temperature", "feels_like_temperature", "temp_min", "temp_max"]


def generate_traffic_features(df: DataFrame) -> DataFrame:
    """Add ``density_score`` (double) and ``traffic_density``."""
    return df.withColumn("density_score", density_score()).withColumn(
        "traffic_density", traffic_density("density_score")
    )


def generate_weather_features(df: DataFrame) -> DataFrame:
    """Convert the four temperatures to Celsius (double) and add the comfort, wind and heat columns."""
    df = df.withColumns({c: kelvin_to_celsius(c) for c in CELSIUS_COLUMNS})
    return df.withColumns(
        {
            "humidity_level": humidity_level("humidity"),
            "thermal_comfort": thermal_comfort("temperature"),
            "wind_direction": wind_direction("wind_deg"),
            "humidex": humidex("temperature", "humidity"),
            "heat_index": heat_index("temperature", "humidity"),
        }
    )


def generate_date_time_columns(df: DataFrame, ts: str = "execution_time") -> DataFrame:
    """Add ``execution_hour``, ``part_of_day`` and the calendar columns of ``ts``."""
    cols = {"execution_hour": execution_hour(ts), "part_of_day": part_of_day(ts)}
    cols.update(calendar_columns(ts))
    return df.withColumns(cols)
