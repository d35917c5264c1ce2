"""Data-quality and delivery monitoring over the landed topics and poller responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetlens.functions.calendar import seconds_between
from streetlens.sources.messages import (
    REASON_BAD_TIME,
    REASON_MISSING_STREET,
    REASON_UNPARSABLE,
    decode_traffic,
    decode_weather,
    is_json_object,
    parse_wire_time,
    quarantine_reason,
)

TRAFFIC_DECLARED_KEYS = [
    "street",
    "bicycle",
    "car",
    "motorcycle",
    "bus",
    "truck",
    "traffic light",
    "stop sign",
    "execution_time",
]
WEATHER_DECLARED_KEYS = [
    "main",
    "description",
    "temp",
    "feels_like",
    "temp_min",
    "temp_max",
    "pressure",
    "humidity",
    "wind_speed",
    "wind_deg",
    "street",
    "execution_time",
]
DECLARED_KEYS = {"traffic": TRAFFIC_DECLARED_KEYS, "weather": WEATHER_DECLARED_KEYS}

TRAFFIC_INTEGER_KEYS = ["bicycle", "car", "motorcycle", "bus", "truck", "traffic light", "stop sign"]
WEATHER_NUMBER_KEYS = ["temp", "feels_like", "temp_min", "temp_max", "pressure", "humidity", "wind_speed", "wind_deg"]

LATE_AFTER_SECONDS = 60
INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def _lag_seconds():
    return seconds_between("execution_time", "broker_time")


def late_messages(enriched: DataFrame) -> DataFrame:
    """Per observation date, rows that reached the broker only on a later date."""
    late = enriched.where(F.to_date("broker_time") > F.to_date("execution_time"))
    return late.groupBy(F.to_date("execution_time").alias("obs_date")).agg(
        F.count(F.lit(1)).alias("late_rows"), F.max(_lag_seconds()).alias("max_delay_seconds")
    )


def ingest_lag(enriched: DataFrame) -> DataFrame:
    """Per street and day: messages, deliveries over a minute late, clock-ahead rows and the longest delay."""
    lag = _lag_seconds()
    return enriched.groupBy("street", F.to_date("execution_time").alias("obs_date")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(lag > LATE_AFTER_SECONDS).alias("late_over_60s"),
        F.count_if(lag < 0).alias("ahead"),
        F.max(lag).alias("max_lag_seconds"),
    )


def poller_errors(responses: DataFrame) -> DataFrame:
    """Distinct poller responses per street, request date and HTTP status."""
    return responses.groupBy("street", F.to_date("requested_at").alias("request_date"), "status").agg(
        F.count_distinct("response_id").alias("responses")
    )


def observation_coverage(live: DataFrame) -> DataFrame:
    """Per street and day: live rows, hours with data, first and last observation."""
    return live.groupBy("street", F.to_date("execution_time").alias("obs_date")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("execution_hour").cast("int").alias("hours_covered"),
        F.min("execution_time").alias("first_time"),
        F.max("execution_time").alias("last_time"),
    )


def unknown_streets(traffic: DataFrame, weather: DataFrame, locations: DataFrame) -> DataFrame:
    """Street values in either topic that match no location exactly."""
    rows = traffic.select(F.lit("traffic").alias("topic"), "street", "broker_time").unionByName(
        weather.select(F.lit("weather").alias("topic"), "street", "broker_time")
    )
    # Aggregate first: the anti join then sees one row per (topic, street).
    per_street = rows.groupBy("topic", "street").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("broker_time").alias("first_seen"),
        F.max("broker_time").alias("last_seen"),
    )
    return per_street.join(locations.select("street"), "street", "left_anti").select(
        "topic", "street", "messages", "first_seen", "last_seen"
    )


def street_health(live: DataFrame, responses: DataFrame, max_gap_minutes: float = 30) -> DataFrame:
    """One status row per street and day with live traffic: coverage, outages and poller errors.

    ``outages`` counts gaps longer than ``max_gap_minutes`` ending that day and
    ``longest_gap_minutes`` is the longest of them (null when none); poller
    counts are distinct responses that day, errors those not answered with 200.
    Each part is aggregated to (street, day) before the joins, so they join
    small tables on that key.
    """
    from streetlens.operators.analytics import camera_outages

    coverage = observation_coverage(live).drop("first_time", "last_time")
    gaps = (
        camera_outages(live, max_gap_minutes)
        .groupBy("street", F.to_date("gap_end").alias("obs_date"))
        .agg(F.count(F.lit(1)).alias("outages"), F.max("gap_minutes").alias("longest_gap_minutes"))
    )
    polls = (
        responses.dropDuplicates(["response_id"])
        .groupBy("street", F.to_date("requested_at").alias("obs_date"))
        .agg(
            F.count(F.lit(1)).alias("poller_responses"),
            F.count_if(F.col("status") != 200).alias("poller_errors"),
        )
    )
    joined = coverage.join(gaps, ["street", "obs_date"], "left").join(polls, ["street", "obs_date"], "left")
    return joined.select(
        "street",
        "obs_date",
        "observations",
        "hours_covered",
        F.coalesce("outages", F.lit(0)).cast("bigint").alias("outages"),
        "longest_gap_minutes",
        F.coalesce("poller_responses", F.lit(0)).cast("bigint").alias("poller_responses"),
        F.coalesce("poller_errors", F.lit(0)).cast("bigint").alias("poller_errors"),
    )


def _topic_objects(messages: DataFrame, topic: str) -> DataFrame:
    decode = decode_traffic if topic == "traffic" else decode_weather
    return decode(messages).where(F.col("is_object")).select(
        F.lit(topic).alias("topic"), "msg_id", "raw_value"
    )


QUARANTINE_REASONS = [REASON_UNPARSABLE, REASON_MISSING_STREET, REASON_BAD_TIME]


def quarantine_summary(traffic_messages: DataFrame, weather_messages: DataFrame) -> DataFrame:
    """Per topic and delivery date: messages, those set aside for each reason, and their share.

    A rising share means a producer is sending broken payloads; one partial
    aggregate per task feeds a tiny shuffle.
    """
    def per_topic(messages: DataFrame, topic: str) -> DataFrame:
        decode = decode_traffic if topic == "traffic" else decode_weather
        rows = decode(messages).select(
            F.to_date("broker_time").alias("delivery_date"), quarantine_reason().alias("reason")
        )
        return rows.groupBy(F.lit(topic).alias("topic"), "delivery_date").agg(
            F.count(F.lit(1)).alias("messages"),
            *[F.count_if(F.col("reason") == r).alias(r) for r in QUARANTINE_REASONS],
            F.avg(F.when(F.col("reason").isNotNull(), 1.0).otherwise(0.0)).alias("quarantined_share"),
        )

    return per_topic(traffic_messages, "traffic").unionByName(per_topic(weather_messages, "weather"))


def duplicate_messages(traffic_messages: DataFrame, weather_messages: DataFrame) -> DataFrame:
    """Payloads delivered more than once, byte for byte, with copies and first and last ``msg_id``."""
    traffic, weather = (m.select(F.lit(t).alias("topic"), "msg_id", "value") for m, t in ((traffic_messages, "traffic"), (weather_messages, "weather")))
    copies = traffic.unionByName(weather).groupBy("topic", "value").agg(
        F.min("msg_id").alias("first_msg_id"), F.max("msg_id").alias("last_msg_id"), F.count(F.lit(1)).alias("copies")
    )
    text = F.col("value").cast("string")
    return copies.where((F.col("copies") >= 2) & is_json_object(text)).select(
        "topic", "first_msg_id", "last_msg_id", "copies", text.alias("raw_value")
    )


def unexpected_keys(traffic_messages: DataFrame, weather_messages: DataFrame) -> DataFrame:
    """Top-level JSON keys the declared message schemas do not know, per topic."""
    def keys(messages: DataFrame, topic: str) -> DataFrame:
        declared = F.array(*[F.lit(k) for k in DECLARED_KEYS[topic]])
        text = F.col("value").cast("string")
        ks = F.when(is_json_object(text), F.array_except(F.json_object_keys(text), declared))
        return messages.select(F.lit(topic).alias("topic"), "msg_id", F.explode(ks).alias("json_key"))

    found = keys(traffic_messages, "traffic").unionByName(keys(weather_messages, "weather"))
    return found.groupBy("topic", "json_key").agg(
        F.count(F.lit(1)).alias("messages"), F.min("msg_id").alias("first_msg_id")
    )


def _field_status(v, key: str, topic: str):
    """'missing', 'null', 'mistyped' or 'ok' for one declared key of a parsed payload."""
    path = "$." + key if " " not in key else f"$['{key}']"
    node = F.try_variant_get(v, path, "variant")
    kind = F.schema_of_variant(node)
    if topic == "traffic" and key in TRAFFIC_INTEGER_KEYS:
        as_long = F.try_variant_get(node, "$", "bigint")
        ok = (kind == "BIGINT") & as_long.between(INT32_MIN, INT32_MAX)
    elif topic == "weather" and key in WEATHER_NUMBER_KEYS:
        ok = (kind == "BIGINT") | (kind == "DOUBLE") | (kind == "FLOAT") | kind.startswith("DECIMAL")
    elif key == "execution_time":
        ok = (kind == "STRING") & parse_wire_time(F.try_variant_get(node, "$", "string")).isNotNull()
    else:
        ok = kind == "STRING"
    return (
        F.when(node.isNull(), "missing")
        .when(F.is_variant_null(node), "null")
        .when(ok, "ok")
        .otherwise("mistyped")
    )


def field_type_errors(traffic_messages: DataFrame, weather_messages: DataFrame) -> DataFrame:
    """For every declared field, messages where it is missing, JSON null or of the wrong type.

    Each payload that is a JSON object is parsed once into a variant, whose
    value kinds are exact (integer, decimal, double, string...).  Counts are
    aggregated into one row per topic before being unpivoted into one row per
    field, so the shuffle carries one small row per task.
    """
    def per_topic(messages: DataFrame, topic: str) -> DataFrame:
        raw = F.col("value").cast("string")
        objs = messages.where(is_json_object(raw)).select(F.try_parse_json(raw).alias("_v"))
        keys = DECLARED_KEYS[topic]
        status = {k: _field_status(F.col("_v"), k, topic) for k in keys}
        counted = objs.select(*[s.alias(f"s{i}") for i, s in enumerate(status.values())]).agg(
            *[
                F.count_if(F.col(f"s{i}") == kind).alias(f"{kind}_{i}")
                for i in range(len(keys))
                for kind in ("missing", "null", "mistyped")
            ]
        )
        return counted.select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(topic).alias("topic"),
                            F.lit(k).alias("field"),
                            F.col(f"missing_{i}").alias("missing"),
                            F.col(f"null_{i}").alias("null_value"),
                            F.col(f"mistyped_{i}").alias("mistyped"),
                        )
                        for i, k in enumerate(keys)
                    ]
                )
            )
        )

    return per_topic(traffic_messages, "traffic").unionByName(per_topic(weather_messages, "weather"))


def weather_range_violations(enriched_weather: DataFrame) -> DataFrame:
    """Weather observations with humidity outside 0-100, direction outside 0-360 or negative wind speed."""
    checks = [
        ("humidity", (F.col("humidity") < 0) | (F.col("humidity") > 100)),
        ("wind_deg", (F.col("wind_deg") < 0) | (F.col("wind_deg") > 360)),
        ("wind_speed", F.col("wind_speed") < 0),
    ]
    hits = F.filter(
        F.array(
            *[
                F.struct(F.lit(name).alias("field"), F.col(name).alias("value"), F.coalesce(cond, F.lit(False)).alias("hit"))
                for name, cond in checks
            ]
        ),
        lambda x: x["hit"],
    )
    return enriched_weather.select("msg_id", "street", "execution_time", F.inline(hits)).select(
        "msg_id", "street", "execution_time", "field", "value"
    )


# DuckDB statements of the same checks, for cross-checking.
def _quality_sql() -> dict[str, str]:
    from streetlens.operators.enrich import LIVE_TRAFFIC_SQL, TRAFFIC_ENRICH_SQL, WEATHER_ENRICH_SQL
    from streetlens.sources.messages import _DUCKDB_TIME_REGEX, _duckdb_payloads
    from streetlens.sources.sqltext import with_ctes

    te = [("te", TRAFFIC_ENRICH_SQL)]
    lag = "(epoch_us(broker_time) - epoch_us(execution_time)) / 1e6"
    objects = [("tp", _duckdb_payloads("traffic_messages")), ("wp", _duckdb_payloads("weather_messages"))]

    def dup(topic: str, src: str) -> str:
        return (
            f"SELECT '{topic}' AS topic, min(msg_id) AS first_msg_id, max(msg_id) AS last_msg_id, count(*) AS copies, "
            f"any_value(raw_value) AS raw_value FROM {src} WHERE is_object GROUP BY raw_value HAVING count(*) >= 2"
        )

    def unexpected(topic: str, src: str) -> str:
        declared = ", ".join(f"'{k}'" for k in DECLARED_KEYS[topic])
        return (
            f"SELECT '{topic}' AS topic, k AS json_key, count(*) AS messages, min(msg_id) AS first_msg_id FROM ("
            f"SELECT msg_id, unnest(list_distinct(json_keys(j))) AS k FROM {src} WHERE is_object) "
            f"WHERE k NOT IN ({declared}) GROUP BY k"
        )

    def field(topic: str, src: str, key: str) -> str:
        path = f'$."{key}"' if " " in key else f"$.{key}"
        kind = f"json_type(j, '{path}')"
        if topic == "traffic" and key in TRAFFIC_INTEGER_KEYS:
            ok = (f"{kind} IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(j, '{path}') AS HUGEINT) "
                  "BETWEEN -2147483648 AND 2147483647")
        elif topic == "weather" and key in WEATHER_NUMBER_KEYS:
            ok = f"{kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
        elif key == "execution_time":
            ok = (f"{kind} = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '{path}'), '{_DUCKDB_TIME_REGEX}') "
                  f"AND try_strptime(json_extract_string(j, '{path}'), '%Y-%m-%d %H:%M:%S') IS NOT NULL")
        else:
            ok = f"{kind} = 'VARCHAR'"
        return (
            f"SELECT '{topic}' AS topic, '{key}' AS field, CAST(sum(CASE WHEN {kind} IS NULL THEN 1 ELSE 0 END) AS BIGINT) "
            f"AS missing, CAST(sum(CASE WHEN {kind} = 'NULL' THEN 1 ELSE 0 END) AS BIGINT) AS null_value, "
            f"CAST(sum(CASE WHEN {kind} IS NOT NULL AND {kind} <> 'NULL' AND NOT coalesce({ok}, false) THEN 1 ELSE 0 END) "
            f"AS BIGINT) AS mistyped FROM {src} WHERE is_object"
        )

    fields = " UNION ALL ".join(
        [field("traffic", "tp", k) for k in TRAFFIC_DECLARED_KEYS] + [field("weather", "wp", k) for k in WEATHER_DECLARED_KEYS]
    )
    violations = " UNION ALL ".join(
        f"SELECT msg_id, street, execution_time, '{f}' AS field, {f} AS value FROM we WHERE {cond}"
        for f, cond in [
            ("humidity", "humidity < 0 OR humidity > 100"),
            ("wind_deg", "wind_deg < 0 OR wind_deg > 360"),
            ("wind_speed", "wind_speed < 0"),
        ]
    )
    def summary(topic: str, decoded: str) -> str:
        reason = ("CASE WHEN NOT is_object THEN 'unparsable' WHEN street IS NULL THEN 'missing_street' "
                  "WHEN execution_time IS NULL THEN 'bad_time' END")
        counts = ", ".join(
            f"CAST(sum(CASE WHEN reason = '{r}' THEN 1 ELSE 0 END) AS BIGINT) AS {r}" for r in QUARANTINE_REASONS
        )
        return (
            f"SELECT '{topic}' AS topic, delivery_date, count(*) AS messages, {counts}, "
            "avg(CASE WHEN reason IS NOT NULL THEN 1e0 ELSE 0e0 END) AS quarantined_share FROM ("
            f"SELECT CAST(broker_time AS DATE) AS delivery_date, {reason} AS reason FROM ({decoded})) GROUP BY ALL"
        )

    from streetlens.sources.messages import DECODED_TRAFFIC_SQL, DECODED_WEATHER_SQL

    health = with_ctes(
        [("lt", LIVE_TRAFFIC_SQL),
         ("c", "SELECT street, CAST(execution_time AS DATE) AS obs_date, count(*) AS observations, "
               "CAST(count(DISTINCT execution_hour) AS INTEGER) AS hours_covered FROM lt GROUP BY ALL"),
         ("p", "SELECT street, execution_time, lag(execution_time) OVER (PARTITION BY street ORDER BY execution_time) "
               "AS prev_time FROM lt"),
         ("g", "SELECT street, CAST(execution_time AS DATE) AS obs_date, count(*) AS outages, "
               "max((epoch_us(execution_time) - epoch_us(prev_time)) / 60e6) AS longest_gap_minutes FROM p "
               "WHERE prev_time IS NOT NULL AND (epoch_us(execution_time) - epoch_us(prev_time)) / 60e6 > 30 GROUP BY ALL"),
         ("r", "SELECT street, CAST(requested_at AS DATE) AS obs_date, count(*) AS poller_responses, "
               "CAST(sum(CASE WHEN status <> 200 THEN 1 ELSE 0 END) AS BIGINT) AS poller_errors "
               "FROM (SELECT DISTINCT ON (response_id) * FROM weather_responses) GROUP BY ALL")],
        "SELECT c.street, c.obs_date, c.observations, c.hours_covered, CAST(coalesce(g.outages, 0) AS BIGINT) AS outages, "
        "g.longest_gap_minutes, CAST(coalesce(r.poller_responses, 0) AS BIGINT) AS poller_responses, "
        "CAST(coalesce(r.poller_errors, 0) AS BIGINT) AS poller_errors FROM c "
        "LEFT JOIN g ON c.street = g.street AND c.obs_date = g.obs_date "
        "LEFT JOIN r ON c.street = r.street AND c.obs_date = r.obs_date",
    )
    return {
        "street_health": health,
        "quarantine_summary": summary("traffic", DECODED_TRAFFIC_SQL) + " UNION ALL " + summary("weather", DECODED_WEATHER_SQL),
        "late_messages": with_ctes(
            te,
            f"SELECT CAST(execution_time AS DATE) AS obs_date, count(*) AS late_rows, max({lag}) AS max_delay_seconds "
            "FROM te WHERE CAST(broker_time AS DATE) > CAST(execution_time AS DATE) GROUP BY ALL",
        ),
        "ingest_lag": with_ctes(
            te,
            f"SELECT street, CAST(execution_time AS DATE) AS obs_date, count(*) AS messages, "
            f"CAST(sum(CASE WHEN {lag} > 60 THEN 1 ELSE 0 END) AS BIGINT) AS late_over_60s, "
            f"CAST(sum(CASE WHEN {lag} < 0 THEN 1 ELSE 0 END) AS BIGINT) AS ahead, max({lag}) AS max_lag_seconds "
            "FROM te GROUP BY ALL",
        ),
        "poller_errors": (
            "SELECT street, CAST(requested_at AS DATE) AS request_date, status, count(DISTINCT response_id) AS responses "
            "FROM weather_responses GROUP BY ALL"
        ),
        "observation_coverage": with_ctes(
            [("lt", LIVE_TRAFFIC_SQL)],
            "SELECT street, CAST(execution_time AS DATE) AS obs_date, count(*) AS observations, "
            "CAST(count(DISTINCT execution_hour) AS INTEGER) AS hours_covered, min(execution_time) AS first_time, "
            "max(execution_time) AS last_time FROM lt GROUP BY ALL",
        ),
        "unknown_streets": with_ctes(
            te + [("we", WEATHER_ENRICH_SQL),
                  ("u", "SELECT 'traffic' AS topic, street, broker_time FROM te UNION ALL "
                        "SELECT 'weather' AS topic, street, broker_time FROM we")],
            "SELECT topic, street, count(*) AS messages, min(broker_time) AS first_seen, max(broker_time) AS last_seen "
            "FROM u WHERE street NOT IN (SELECT street FROM locations) GROUP BY ALL",
        ),
        "duplicate_messages": with_ctes(objects, dup("traffic", "tp") + " UNION ALL " + dup("weather", "wp")),
        "unexpected_keys": with_ctes(objects, unexpected("traffic", "tp") + " UNION ALL " + unexpected("weather", "wp")),
        "field_type_errors": with_ctes(objects, fields),
        "weather_range_violations": with_ctes([("we", WEATHER_ENRICH_SQL)], violations),
    }


QUALITY_SQL = _quality_sql()
