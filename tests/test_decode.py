"""Message decoding and enrichment against the plain-Python statement of the rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from streetlens.operators.enrich import traffic_enrich, weather_enrich
from streetlens.operators.quality import duplicate_messages, unexpected_keys
from streetlens.sources.messages import decode_traffic, decode_weather, quarantine
from streetlens.sources.responses import response_quarantine, weather_flatten
from streetlens.sources.tables import read_table
from tests import model
from tests.compare import assert_same_rows, frame_rows, rows_of

MSG_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("broker_time", T.TimestampNTZType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Payloads made up for the test: one of each kind of dirt the topics carry.
ODD_TRAFFIC = [
    '{"street": "a", "bicycle": 1, "car": 2, "motorcycle": 3, "bus": 0, "truck": 1, "traffic light": 1, "stop sign": 0, "execution_time": "2026-03-02 10:00:00"}',
    '{"street": "a", "car": "3", "bus": 2.5, "truck": 1e2, "bicycle": 3000000000, "execution_time": "2026-03-02 10:00:01"}',
    '{"street": "b", "car": 3',
    '[{"street": "c", "car": 3}]',
    "null",
    "",
    "not json at all",
    '{"car": 1, "execution_time": "2026-03-02 10:00:00"}',
    '{"street": null, "execution_time": "2026-03-02 10:00:00"}',
    '{"street": " padded ", "execution_time": "2026-03-02T10:00:00Z"}',
    '{"street": "d", "execution_time": "2026-02-30 10:00:00"}',
    '{"street": "d", "execution_time": "1710000000"}',
    '{"street": "e", "Car": 9, "model": "x", "execution_time": "2026-03-02 23:59:59"}',
    "{}",
    None,
]


def _messages(spark, payloads):
    t0 = dt.datetime(2026, 3, 2, 12, 0, 0)
    rows = [
        (i + 1, 0, t0 + dt.timedelta(seconds=i), None if p is None else p.encode("utf-8"))
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, MSG_SCHEMA)


def test_weather_measures_must_be_json_numbers(spark):
    # Made-up payloads: numbers, a numeric string, NaN text and a NaN token.
    payloads = [
        '{"street": "a", "temp": 300, "humidity": 55.5, "execution_time": "2026-03-02 10:00:00"}',
        '{"street": "a", "temp": "300", "humidity": "NaN", "execution_time": "2026-03-02 10:00:01"}',
        '{"street": "a", "temp": NaN, "execution_time": "2026-03-02 10:00:02"}',
    ]
    got = {r["msg_id"]: r for r in rows_of(decode_weather(_messages(spark, payloads)))}
    assert got[1]["temperature"] == 300.0 and got[1]["humidity"] == 55.5
    assert got[2]["temperature"] is None and got[2]["humidity"] is None
    assert got[3]["temperature"] is None


def test_odd_payloads_decode_like_the_rules(spark):
    msgs = _messages(spark, ODD_TRAFFIC)
    got = {r["msg_id"]: r for r in rows_of(decode_traffic(msgs))}
    assert got[1]["car"] == 2 and got[1]["traffic_light"] == 1 and got[1]["is_object"]
    # Mistyped counts become null; the rest of the message is kept.
    assert got[2]["street"] == "a" and got[2]["car"] is None and got[2]["bus"] is None
    assert got[2]["truck"] is None and got[2]["bicycle"] is None
    assert got[2]["execution_time"] == dt.datetime(2026, 3, 2, 10, 0, 1)
    for mid in (3, 4, 5, 6, 7, 15):
        assert not got[mid]["is_object"], mid
    assert got[14]["is_object"] and got[14]["street"] is None
    assert got[10]["street"] == " padded " and got[10]["execution_time"] is None
    assert got[11]["execution_time"] is None and got[12]["execution_time"] is None
    assert got[13]["car"] is None
    reasons = {r["msg_id"]: r["reason"] for r in rows_of(quarantine(decode_traffic(msgs)))}
    assert reasons == {
        3: "unparsable",
        4: "unparsable",
        5: "unparsable",
        6: "unparsable",
        7: "unparsable",
        15: "unparsable",
        8: "missing_street",
        9: "missing_street",
        14: "missing_street",
        10: "bad_time",
        11: "bad_time",
        12: "bad_time",
    }


TRAFFIC_COLS = [
    "msg_id", "broker_time", "street", "bicycle", "car", "motorcycle", "bus", "truck",
    "traffic_light", "stop_sign", "execution_time", "density_score", "traffic_density",
    "execution_hour", "part_of_day", "day_of_week", "day", "month", "year", "time_of_day",
]


def test_traffic_enrich_matches_rules(spark, any_dir):
    msgs = read_table(spark, any_dir, "traffic_messages")
    expected = model.traffic_enrich(msgs.toPandas())
    assert_same_rows(rows_of(traffic_enrich(msgs)), frame_rows(expected, TRAFFIC_COLS), ["msg_id"])


WEATHER_COLS = [
    "msg_id", "street", "weather_main", "weather_description", "temperature", "feels_like_temperature",
    "temp_min", "temp_max", "pressure", "humidity", "wind_speed", "wind_deg", "execution_time",
    "humidity_level", "thermal_comfort", "wind_direction", "humidex", "heat_index", "execution_hour", "part_of_day",
]


def test_weather_enrich_matches_rules(spark, any_dir):
    msgs = read_table(spark, any_dir, "weather_messages")
    expected = model.weather_enrich(msgs.toPandas())
    actual = weather_enrich(msgs).select(WEATHER_COLS)
    assert_same_rows(rows_of(actual), frame_rows(expected, WEATHER_COLS), ["msg_id"], rel=1e-6, abs_=1e-6)


def test_quarantine_and_enrich_cover_every_message(spark, any_dir):
    for topic, decode, enrich in [("traffic", decode_traffic, traffic_enrich), ("weather", decode_weather, weather_enrich)]:
        msgs = read_table(spark, any_dir, f"{topic}_messages")
        q = quarantine(decode(msgs))
        ids_q = {r["msg_id"] for r in q.select("msg_id").collect()}
        ids_e = {r["msg_id"] for r in enrich(msgs).select("msg_id").collect()}
        ids = {r["msg_id"] for r in msgs.select("msg_id").collect()}
        assert not ids_q & ids_e
        assert ids_q | ids_e == ids
        pdf = model.decode(msgs.toPandas(), topic)
        expected = {r.msg_id: model.reason(r._asdict()) for r in pdf.itertuples(index=False)}
        got = {r["msg_id"]: r["reason"] for r in q.collect()}
        assert got == {k: v for k, v in expected.items() if v is not None}
        raw = {r["msg_id"]: r["raw_value"] for r in q.collect()}
        pdf_raw = dict(zip(pdf["msg_id"], pdf["raw_value"]))
        assert all(raw[k] == pdf_raw[k] for k in raw)


def test_lenient_json_is_refused(spark):
    good = '{"street": "a", "execution_time": "2026-03-02 10:00:00", "temp": 290.5}'
    payloads = [good, good.replace('"', "'"), good.replace(":00\"", ":00\\n\""), good.replace("290.5", '"Infinity"'), good.replace("290.5", '"-INF"')]
    rows = spark.createDataFrame([(i, None, p.encode()) for i, p in enumerate(payloads)], "msg_id long, broker_time timestamp_ntz, value binary")
    found = {r.msg_id: r for r in decode_weather(rows).collect()}
    usable = lambda r: r.street is not None and r.execution_time is not None
    assert [usable(found[i]) for i in range(5)] == [True, False, False, True, True]
    assert [found[i].temperature for i in (0, 3, 4)] == [290.5, None, None]


def test_only_whole_objects_and_text_streets_count(spark):
    # Payloads made up for the test.
    good = '{"street": "a", "car": 4, "execution_time": "2026-03-02 10:00:00"}'
    broken = [good + " garbage", good + good, f"{good},{good}", good + "}", good + "} {", f"[{good}]", good.replace('"', "'"), good + " // no"]
    nameless = [good.replace('"a"', street) for street in ("5", "-1.5", "true", '{"x": 1}', "[1]", "null")]
    whole = [f" \n{good}\t ", good.replace('"a"', '"5"'), good.replace('"a"', '"true"'), good.replace('"a"', '"{x}"'), good.replace("4", '{"a": [1]}')]
    messages = _messages(spark, broken + nameless + whole)
    reasons = {r.msg_id: r.reason for r in quarantine(decode_traffic(messages)).collect()}
    assert list(reasons.values()).count("unparsable") == len(broken)
    assert reasons == {i + 1: "unparsable" if i < len(broken) else "missing_street" for i in range(len(broken + nameless))}
    streets = [r.street for r in traffic_enrich(messages).orderBy("msg_id").collect()]
    assert streets == ["a", "5", "true", "{x}", "a"]

    bodies = ['{"wind": {"speed": 3}}', '{"wind": {"speed": 3}} x', "{'wind': {'speed': 3}}", '{"main": 7}', "[]", None, '{"weather": [{"main": 5}]}']
    responses = spark.createDataFrame([(i, "a", dt.datetime(2026, 3, 2), 200, b) for i, b in enumerate(bodies)], "response_id long, street string, requested_at timestamp_ntz, status int, body string")
    assert {r.response_id: (r.main, r.wind_speed) for r in weather_flatten(responses).collect()} == {0: (None, 3.0), 3: (None, None), 6: (None, None)}
    assert {r.response_id for r in response_quarantine(responses).collect()} == {1, 2, 4, 5}

    found = {r.json_key for r in unexpected_keys(_messages(spark, ["{'odd': 1}", '{"odd2": 1} x', '{"new": 1}']), _messages(spark, [])).collect()}
    assert found == {"new"}
    assert duplicate_messages(_messages(spark, [good + " x"] * 2 + [good] * 2), _messages(spark, [])).count() == 1
