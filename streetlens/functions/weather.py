"""Weather features: Celsius conversion, comfort labels, wind sectors and heat indices.

All arithmetic runs on doubles.  Raw measures arrive as 32-bit floats and are
widened before any subtraction, so 293.15 K becomes 19.99999... degrees and is
labelled ``cold``; that is the stored behaviour and is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KELVIN_OFFSET = 273.15

# Humidity level bounds in percent (exclusive upper bounds of low and medium).
LOW_HUMIDITY_BELOW = 30.0
MEDIUM_HUMIDITY_BELOW = 70.0

# Thermal comfort bounds in degrees Celsius (exclusive upper bounds).
COLD_BELOW = 20.0
COMFORTABLE_BELOW = 30.0

# Compass sectors: a sector holds the degrees above the previous bound up to and
# including its own bound; [0, 22.5] is north.  Anything else (negative, above
# 337.5 or null) is also north: there is no wrap-around sector.
WIND_SECTORS = [
    ("N", 22.5),
    ("NE", 67.5),
    ("E", 112.5),
    ("SE", 157.5),
    ("S", 202.5),
    ("SW", 247.5),
    ("W", 292.5),
    ("NW", 337.5),
]

# Coefficients of the nine-term Rothfusz heat-index regression (degrees F, % RH).
ROTHFUSZ = {
    "c": -42.379,
    "x": 2.04901523,
    "h": 10.14333127,
    "xh": -0.22475541,
    "xx": -0.00683783,
    "hh": -0.05481717,
    "xxh": 0.00122874,
    "xhh": 0.00085282,
    "xxhh": -0.00000199,
}

# Constants of the humidex vapour-pressure term.
HUMIDEX_E0 = 6.11
HUMIDEX_L = 5417.7530
HUMIDEX_FACTOR = 0.5555


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def kelvin_to_celsius(kelvin: str | Column) -> Column:
    """Widen to double, then subtract 273.15."""
    return _col(kelvin).cast("double") - F.lit(KELVIN_OFFSET)


def humidity_level(humidity: str | Column = "humidity") -> Column:
    """``low`` below 30 %, ``medium`` below 70 %, otherwise (null included) ``high``."""
    h = _col(humidity)
    return (
        F.when(h < LOW_HUMIDITY_BELOW, "low")
        .when(h < MEDIUM_HUMIDITY_BELOW, "medium")
        .otherwise("high")
    )


def thermal_comfort(temperature: str | Column = "temperature") -> Column:
    """``cold`` below 20 C, ``comfortable`` below 30 C, otherwise (null included) ``hot``."""
    t = _col(temperature)
    return (
        F.when(t < COLD_BELOW, "cold")
        .when(t < COMFORTABLE_BELOW, "comfortable")
        .otherwise("hot")
    )


def wind_direction(degrees: str | Column = "wind_deg") -> Column:
    """Eight-point compass sector of a wind direction in degrees."""
    d = _col(degrees)
    lower = 0.0
    expr = None
    for i, (name, upper) in enumerate(WIND_SECTORS):
        cond = (d >= lower) & (d <= upper) if i == 0 else (d > lower) & (d <= upper)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
        lower = upper
    return expr.otherwise("N")


def humidex(temperature: str | Column = "temperature", humidity: str | Column = "humidity") -> Column:
    """Perceived temperature ``T + 0.5555 * (e - 10)``.

    The vapour pressure ``e`` is computed from ``d = (100 - H/100) / 5`` in
    place of a dew point.  That term ignores temperature and stays near 20, so
    the index is always about 7.4 to 7.6 degrees above ``T`` and falls slightly
    as humidity rises.  The formula is kept as it is because the daily tables
    already hold values computed this way.
    """
    t = _col(temperature).cast("double")
    h = _col(humidity).cast("double")
    d = (F.lit(100.0) - h / F.lit(100.0)) / F.lit(5.0)
    e = F.lit(HUMIDEX_E0) * F.exp(
        F.lit(HUMIDEX_L) * (F.lit(1.0 / KELVIN_OFFSET) - F.lit(1.0) / (F.lit(KELVIN_OFFSET) + d))
    )
    return t + F.lit(HUMIDEX_FACTOR) * (e - F.lit(10.0))


def heat_index(temperature: str | Column = "temperature", humidity: str | Column = "humidity") -> Column:
    """Rothfusz heat index in degrees Celsius, applied at any temperature.

    The regression works in Fahrenheit: ``X = 1.8*T + 32``; the result is
    converted back with ``(p - 32) / 1.8``.  No validity range is applied.
    """
    t = _col(temperature).cast("double")
    h = _col(humidity).cast("double")
    x = t * F.lit(1.8) + F.lit(32.0)
    k = ROTHFUSZ
    p = (
        F.lit(k["c"])
        + F.lit(k["x"]) * x
        + F.lit(k["h"]) * h
        + F.lit(k["xh"]) * x * h
        + F.lit(k["xx"]) * x * x
        + F.lit(k["hh"]) * h * h
        + F.lit(k["xxh"]) * x * x * h
        + F.lit(k["xhh"]) * x * h * h
        + F.lit(k["xxhh"]) * x * x * h * h
    )
    return (p - F.lit(32.0)) / F.lit(1.8)
