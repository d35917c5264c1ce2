"""Decoding topic messages into typed observations.

A message is valid when its payload is a JSON object with a non-null ``street``
and an ``execution_time`` written exactly ``yyyy-MM-dd HH:mm:ss``.  Decoding is
permissive below that: a field of the wrong JSON type becomes null and the rest
of the message is kept.  Invalid messages are never dropped silently: the
quarantine functions return them with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streetlens.sources.schemas import (
    TRAFFIC_MESSAGE_SCHEMA,
    TRAFFIC_RENAMES,
    WEATHER_MESSAGE_SCHEMA,
    WEATHER_RENAMES,
)

WIRE_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

REASON_UNPARSABLE = "unparsable"
REASON_MISSING_STREET = "missing_street"
REASON_BAD_TIME = "bad_time"


def parse_wire_time(text: str | Column) -> Column:
    """Zone-less time from text written exactly ``yyyy-MM-dd HH:mm:ss``; anything else is null."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(WIRE_TIME_REGEX), t.try_cast(T.TimestampNTZType()))


# Without these the reader takes single-quoted text and the words NaN and Infinity.
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "end of payload"


def parse_object(text: str | Column, schema: T.StructType) -> Column:
    """The JSON object that makes up all of the text; null for anything else.

    A field of the wrong type becomes null.  Spark's reader stops after the first
    value and ignores what follows it, so the text is parsed as a member of an object
    whose last member is reached only if the text is one whole value.
    """
    t = F.col(text) if isinstance(text, str) else text
    wrapped = T.StructType([T.StructField("payload", schema), T.StructField(_END, T.IntegerType())])
    parsed = F.from_json(F.concat(F.lit('{"payload":'), t, F.lit(f',"{_END}":0}}')), wrapped, _STRICT_JSON)
    # One lambda call, so that the text is parsed once.
    return F.get(F.transform(F.array(parsed), lambda p: F.when(p[_END] == 0, p["payload"])), 0)


def is_json_object(text: str | Column) -> Column:
    """True when the whole text is one JSON object (not an array, scalar, ``null`` or broken text)."""
    return parse_object(text, T.StructType([T.StructField("any", T.StringType())])).isNotNull()


def json_text(value: Column, raw: str, path: str) -> Column:
    """A decoded string, null when it came from a number, a boolean, an object or an array.

    The reader copies such values as text.  Only texts that look like one are looked at again.
    """
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(raw), path, "variant"))
    return F.when(~value.rlike(r"^(?:[-0-9{\[]|true$|false$)") | (kind == "STRING"), value)


def _decode(messages: DataFrame, schema: T.StructType, renames: dict[str, str]) -> DataFrame:
    raw = F.col("value").cast("string")
    # The payload is parsed inside a one-element ``inline`` so that it is
    # parsed once per message: Catalyst pushes filters on decoded fields through
    # plain projections by copying the parse into the filter, but it cannot push
    # them below a generator's output.
    parsed = messages.select(
        "msg_id",
        "broker_time",
        F.inline(F.array(F.struct(raw.alias("raw_value"), parse_object(raw, schema).alias("payload")))),
    )
    p = F.col("payload")
    cols = [F.col("msg_id"), F.col("broker_time"), F.col("raw_value"), p.isNotNull().alias("is_object")]
    for f in schema.fields:
        src = p.getField(f.name)
        if f.name == "execution_time":
            src = parse_wire_time(src)
        elif isinstance(f.dataType, T.FloatType):
            src = json_number(src)
        elif isinstance(f.dataType, T.StringType):
            src = json_text(src, "raw_value", f"$.{f.name}")
        cols.append(src.alias(renames.get(f.name, f.name)))
    return parsed.select(cols)


def json_number(value: Column) -> Column:
    """A decoded float, null when it came from text such as ``"NaN"`` or ``"-INF"`` rather than a JSON number.

    No JSON number is NaN or infinite, so those are nulls like any other non-number.
    """
    return F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value)


def decode_traffic(messages: DataFrame) -> DataFrame:
    """Every traffic message with its decoded fields, plus ``raw_value`` and ``is_object``."""
    return _decode(messages, TRAFFIC_MESSAGE_SCHEMA, TRAFFIC_RENAMES)


def decode_weather(messages: DataFrame) -> DataFrame:
    """Every weather message with its decoded fields, plus ``raw_value`` and ``is_object``."""
    return _decode(messages, WEATHER_MESSAGE_SCHEMA, WEATHER_RENAMES)


def is_valid_observation() -> Column:
    return F.col("is_object") & F.col("street").isNotNull() & F.col("execution_time").isNotNull()


def quarantine_reason() -> Column:
    """Why a decoded message cannot be stored under a key, or null when it can."""
    return (
        F.when(~F.col("is_object"), REASON_UNPARSABLE)
        .when(F.col("street").isNull(), REASON_MISSING_STREET)
        .when(F.col("execution_time").isNull(), REASON_BAD_TIME)
    )


def quarantine(decoded: DataFrame) -> DataFrame:
    """Messages without a usable key, with the raw text and the reason."""
    return (
        decoded.withColumn("reason", quarantine_reason())
        .where(F.col("reason").isNotNull())
        .select("msg_id", "broker_time", "raw_value", "reason")
    )


# DuckDB statements decoding the landed topics the same way, used to cross-check
# the Spark jobs.  ``j`` is the payload when it is a JSON object, else null.
_DUCKDB_TIME_REGEX = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _duckdb_int(key: str, name: str) -> str:
    path = f'$."{key}"' if " " in key else f"$.{key}"
    return (
        f"CASE WHEN json_type(j, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"AND TRY_CAST(json_extract(j, '{path}') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 "
        f"THEN TRY_CAST(json_extract(j, '{path}') AS INTEGER) END AS {name}"
    )


def _duckdb_float(key: str, name: str) -> str:
    return (
        f"CASE WHEN json_type(j, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN CAST(TRY_CAST(json_extract(j, '$.{key}') AS DOUBLE) AS FLOAT) END AS {name}"
    )


def _duckdb_str(key: str, name: str) -> str:
    return f"CASE WHEN json_type(j, '$.{key}') = 'VARCHAR' THEN json_extract_string(j, '$.{key}') END AS {name}"


_DUCKDB_TIME = (
    "CASE WHEN json_type(j, '$.execution_time') = 'VARCHAR' "
    f"AND regexp_full_match(json_extract_string(j, '$.execution_time'), '{_DUCKDB_TIME_REGEX}') "
    "THEN try_strptime(json_extract_string(j, '$.execution_time'), '%Y-%m-%d %H:%M:%S') END AS execution_time"
)


def _duckdb_payloads(table: str) -> str:
    return (
        "SELECT msg_id, broker_time, raw_value, j, j IS NOT NULL AS is_object FROM (\n"
        "  SELECT msg_id, broker_time, decode(value) AS raw_value,\n"
        "    CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value)::JSON END AS j\n"
        f"  FROM {table}\n"
        ")"
    )


DECODED_TRAFFIC_SQL = (
    "SELECT msg_id, broker_time, raw_value, is_object, "
    + _duckdb_str("street", "street")
    + ", "
    + ", ".join(
        _duckdb_int(k, k.replace(" ", "_"))
        for k in ["bicycle", "car", "motorcycle", "bus", "truck", "traffic light", "stop sign"]
    )
    + ", "
    + _DUCKDB_TIME
    + "\nFROM ("
    + _duckdb_payloads("traffic_messages")
    + ")"
)

DECODED_WEATHER_SQL = (
    "SELECT msg_id, broker_time, raw_value, is_object, "
    + _duckdb_str("street", "street")
    + ", "
    + _duckdb_str("main", "weather_main")
    + ", "
    + _duckdb_str("description", "weather_description")
    + ", "
    + ", ".join(
        _duckdb_float(k, k)
        for k in ["temp", "feels_like", "temp_min", "temp_max", "pressure", "humidity", "wind_speed", "wind_deg"]
    )
    + ", "
    + _DUCKDB_TIME
    + "\nFROM ("
    + _duckdb_payloads("weather_messages")
    + ")"
)


def _quarantine_sql(decoded: str) -> str:
    return (
        "SELECT msg_id, broker_time, raw_value, CASE WHEN NOT is_object THEN 'unparsable' "
        "WHEN street IS NULL THEN 'missing_street' ELSE 'bad_time' END AS reason\n"
        f"FROM ({decoded}) WHERE NOT is_object OR street IS NULL OR execution_time IS NULL"
    )


TRAFFIC_QUARANTINE_SQL = _quarantine_sql(DECODED_TRAFFIC_SQL)
WEATHER_QUARANTINE_SQL = _quarantine_sql(DECODED_WEATHER_SQL)
