"""Landed weather poller responses: flattening and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streetlens.functions.calendar import wire_time_text
from streetlens.sources.messages import json_number, json_text, parse_object
from streetlens.sources.schemas import WEATHER_MEASURE_KEYS

HTTP_OK = 200

RESPONSE_BODY_SCHEMA = T.StructType(
    [
        T.StructField(
            "weather",
            T.ArrayType(
                T.StructType([T.StructField("main", T.StringType()), T.StructField("description", T.StringType())])
            ),
        ),
        T.StructField(
            "main",
            T.StructType(
                [
                    T.StructField(k, T.FloatType())
                    for k in ["temp", "feels_like", "temp_min", "temp_max", "pressure", "humidity"]
                ]
            ),
        ),
        T.StructField(
            "wind", T.StructType([T.StructField("speed", T.FloatType()), T.StructField("deg", T.FloatType())])
        ),
    ]
)

FLAT_COLUMNS = ["response_id", "street", "execution_time", "main", "description"] + WEATHER_MEASURE_KEYS

REASON_HTTP_ERROR = "http_error"
REASON_UNPARSABLE = "unparsable"


def _parsed_responses(responses: DataFrame) -> DataFrame:
    # Landed twice means identical rows under one response_id: keep one.
    unique = responses.dropDuplicates(["response_id"])
    parsed = unique.select(
        "response_id",
        "street",
        "requested_at",
        "status",
        "body",
        F.inline(F.array(F.struct(parse_object("body", RESPONSE_BODY_SCHEMA).alias("b")))),
    )
    reason = F.when(F.col("status") != HTTP_OK, REASON_HTTP_ERROR).when(F.col("b").isNull(), REASON_UNPARSABLE)
    return parsed.withColumn("reason", reason)


def _flatten(parsed: DataFrame) -> DataFrame:
    first = F.get(F.col("b.weather"), 0)
    return parsed.where(F.col("reason").isNull()).select(
        "response_id",
        "street",
        F.col("requested_at").alias("execution_time"),
        *[json_text(first.getField(k), "body", f"$.weather[0].{k}").alias(k) for k in ["main", "description"]],
        *[
            json_number(F.col("b.main").getField(k)).alias(k)
            for k in ["temp", "feels_like", "temp_min", "temp_max", "pressure", "humidity"]
        ],
        json_number(F.col("b.wind.speed")).alias("wind_speed"),
        json_number(F.col("b.wind.deg")).alias("wind_deg"),
    )


def weather_flatten(responses: DataFrame) -> DataFrame:
    """One flat weather record per distinct successful response whose body is a JSON object."""
    return _flatten(_parsed_responses(responses))


def response_quarantine(responses: DataFrame) -> DataFrame:
    """Distinct responses that give no flat record, with ``http_error`` or ``unparsable``."""
    return (
        _parsed_responses(responses)
        .where(F.col("reason").isNotNull())
        .select("response_id", "street", "requested_at", "status", "reason")
    )


def weather_message_value(flat: DataFrame) -> DataFrame:
    """Encode each flat record as one weather topic message; nulls are written as JSON null."""
    fields = [F.col("main"), F.col("description")] + [F.col(k) for k in WEATHER_MEASURE_KEYS]
    fields += [F.col("street"), wire_time_text("execution_time").alias("execution_time")]
    return flat.select("response_id", F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("value"))


# DuckDB statements of flattening and quarantine, for cross-checking.
def _responses_sql() -> tuple[str, str]:
    def num(path: str, name: str) -> str:
        return (f"CASE WHEN json_type(j, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN "
                f"CAST(TRY_CAST(json_extract(j, '{path}') AS DOUBLE) AS FLOAT) END AS {name}")

    def text(path: str, name: str) -> str:
        return f"CASE WHEN json_type(j, '{path}') = 'VARCHAR' THEN json_extract_string(j, '{path}') END AS {name}"

    base = (
        "SELECT response_id, street, requested_at, status, body, CASE WHEN status = 200 AND body IS NOT NULL AND "
        "json_valid(body) AND json_type(body) = 'OBJECT' THEN body::JSON END AS j "
        "FROM (SELECT DISTINCT ON (response_id) * FROM weather_responses)"
    )
    first = "CASE WHEN json_type(j, '$.weather') = 'ARRAY' AND json_type(j, '$.weather[0]') = 'OBJECT' THEN 1 END"
    flat = (
        "SELECT response_id, street, requested_at AS execution_time, "
        f"CASE WHEN {first} = 1 THEN main0 END AS main, CASE WHEN {first} = 1 THEN desc0 END AS description, "
        "temp, feels_like, temp_min, temp_max, pressure, humidity, wind_speed, wind_deg FROM (SELECT *, "
        + text("$.weather[0].main", "main0") + ", " + text("$.weather[0].description", "desc0") + ", "
        + ", ".join(num(f"$.main.{k}", k) for k in ["temp", "feels_like", "temp_min", "temp_max", "pressure", "humidity"])
        + ", " + num("$.wind.speed", "wind_speed") + ", " + num("$.wind.deg", "wind_deg")
        + f" FROM ({base})) WHERE j IS NOT NULL"
    )
    quarantined = (
        "SELECT response_id, street, requested_at, status, CASE WHEN status <> 200 THEN 'http_error' ELSE 'unparsable' END "
        f"AS reason FROM ({base}) WHERE j IS NULL"
    )
    return flat, quarantined


WEATHER_FLATTEN_SQL, RESPONSE_QUARANTINE_SQL = _responses_sql()
