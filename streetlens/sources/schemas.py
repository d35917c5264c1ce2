"""Declared schemas of the two topics and of the four serving tables."""

from __future__ import annotations

from pyspark.sql import types as T

WIRE_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"

VEHICLE_CLASSES = ["bicycle", "car", "motorcycle", "bus", "truck"]

# Traffic message keys; two of them contain a space on the wire.
TRAFFIC_COUNT_KEYS = ["bicycle", "car", "motorcycle", "bus", "truck", "traffic light", "stop sign"]
TRAFFIC_RENAMES = {"traffic light": "traffic_light", "stop sign": "stop_sign"}

WEATHER_MEASURE_KEYS = [
    "temp",
    "feels_like",
    "temp_min",
    "temp_max",
    "pressure",
    "humidity",
    "wind_speed",
    "wind_deg",
]
WEATHER_RENAMES = {
    "main": "weather_main",
    "description": "weather_description",
    "temp": "temperature",
    "feels_like": "feels_like_temperature",
}

# ``execution_time`` is declared as its wire text and parsed strictly afterwards,
# so that only exactly ``yyyy-MM-dd HH:mm:ss`` becomes a time.
TRAFFIC_MESSAGE_SCHEMA = T.StructType(
    [T.StructField("street", T.StringType())]
    + [T.StructField(k, T.IntegerType()) for k in TRAFFIC_COUNT_KEYS]
    + [T.StructField("execution_time", T.StringType())]
)

WEATHER_MESSAGE_SCHEMA = T.StructType(
    [T.StructField("main", T.StringType()), T.StructField("description", T.StringType())]
    + [T.StructField(k, T.FloatType()) for k in WEATHER_MEASURE_KEYS]
    + [T.StructField("street", T.StringType()), T.StructField("execution_time", T.StringType())]
)

MESSAGE_SCHEMAS = {"traffic": TRAFFIC_MESSAGE_SCHEMA, "weather": WEATHER_MESSAGE_SCHEMA}

# Landed topic messages, as a topic reader or a landing job stores them.
LANDED_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("broker_time", T.TimestampNTZType()),
        T.StructField("value", T.BinaryType()),
    ]
)

LIVE_TRAFFIC_SCHEMA = T.StructType(
    [T.StructField("street", T.StringType())]
    + [T.StructField(k, T.IntegerType()) for k in VEHICLE_CLASSES + ["traffic_light", "stop_sign"]]
    + [
        T.StructField("execution_time", T.TimestampNTZType()),
        T.StructField("traffic_density", T.StringType()),
        T.StructField("execution_hour", T.IntegerType()),
    ]
)

LIVE_WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("street", T.StringType()),
        T.StructField("weather_main", T.StringType()),
        T.StructField("weather_description", T.StringType()),
    ]
    + [
        T.StructField(k, T.FloatType())
        for k in [
            "temperature",
            "feels_like_temperature",
            "temp_min",
            "temp_max",
            "pressure",
            "humidity",
            "wind_speed",
            "wind_deg",
        ]
    ]
    + [
        T.StructField("execution_time", T.TimestampNTZType()),
        T.StructField("humidity_level", T.StringType()),
        T.StructField("thermal_comfort", T.StringType()),
        T.StructField("wind_direction", T.StringType()),
        T.StructField("humidex", T.FloatType()),
        T.StructField("heat_index", T.FloatType()),
        T.StructField("execution_hour", T.IntegerType()),
    ]
)

DAILY_KEY = ["year", "month", "day", "street", "part_of_day"]
CALENDAR_TAIL = [
    T.StructField("part_of_day", T.StringType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
]

DAILY_TRAFFIC_SCHEMA = T.StructType(
    [T.StructField("street", T.StringType())]
    + [
        f
        for v in VEHICLE_CLASSES
        for f in (
            T.StructField(f"{v}_per_observation", T.FloatType()),
            T.StructField(f"max_{v}_count", T.IntegerType()),
        )
    ]
    + CALENDAR_TAIL
)

WEATHER_ROLLUP_MEASURES = ["temperature", "humidity", "pressure", "wind_speed", "humidex", "heat_index"]


def _daily_weather_fields() -> list[T.StructField]:
    fields = []
    for m in WEATHER_ROLLUP_MEASURES:
        for agg in ("avg", "max", "min"):
            fields.append(T.StructField(f"{agg}_{m}", T.FloatType()))
        if m == "temperature":
            fields.append(T.StructField("avg_feels_like_temperature", T.FloatType()))
    return fields


DAILY_WEATHER_SCHEMA = T.StructType(
    [T.StructField("street", T.StringType())] + _daily_weather_fields() + CALENDAR_TAIL
)

SERVING_SCHEMAS = {
    "live_traffic": LIVE_TRAFFIC_SCHEMA,
    "live_weather": LIVE_WEATHER_SCHEMA,
    "daily_traffic": DAILY_TRAFFIC_SCHEMA,
    "daily_weather": DAILY_WEATHER_SCHEMA,
}

TRAFFIC_ARCHIVE_SCHEMA = T.StructType(
    [T.StructField("street", T.StringType())]
    + [T.StructField(k, T.IntegerType()) for k in VEHICLE_CLASSES + ["traffic_light", "stop_sign"]]
    + [
        T.StructField("execution_time", T.TimestampNTZType()),
        T.StructField("traffic_density", T.StringType()),
        T.StructField("part_of_day", T.StringType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("time_of_day", T.StringType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
    ]
)

WEATHER_ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("street", T.StringType()),
        T.StructField("weather_main", T.StringType()),
        T.StructField("weather_description", T.StringType()),
    ]
    + [T.StructField(k, T.DoubleType()) for k in ["temperature", "feels_like_temperature", "temp_min", "temp_max"]]
    + [T.StructField(k, T.FloatType()) for k in ["pressure", "humidity", "wind_speed", "wind_deg"]]
    + [
        T.StructField("execution_time", T.TimestampNTZType()),
        T.StructField("humidity_level", T.StringType()),
        T.StructField("thermal_comfort", T.StringType()),
        T.StructField("wind_direction", T.StringType()),
        T.StructField("humidex", T.DoubleType()),
        T.StructField("heat_index", T.DoubleType()),
        T.StructField("part_of_day", T.StringType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("time_of_day", T.StringType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
    ]
)
