"""Data-quality, detection, response and frame queries against brute-force versions."""

from __future__ import annotations

import collections
import datetime as dt
import json

import pytest
from pyspark.sql import types as T

from streetlens.operators import quality
from streetlens.operators.detections import detection_class_totals, detection_counts, traffic_message_value
from streetlens.operators.enrich import traffic_enrich, weather_enrich
from streetlens.sources.frames import frame_scan, latest_frames
from streetlens.sources.messages import decode_traffic
from streetlens.sources.responses import response_quarantine, weather_flatten, weather_message_value
from streetlens.sources.tables import read_table
from tests import model
from tests.compare import assert_same_rows, rows_of


def _objects(pdf):
    for r in pdf.itertuples(index=False):
        obj = model.load_object(r.value)
        if obj is not None:
            yield r, obj


def test_duplicate_messages(spark, any_dir):
    t = read_table(spark, any_dir, "traffic_messages")
    w = read_table(spark, any_dir, "weather_messages")
    expected = []
    for topic, df in [("traffic", t), ("weather", w)]:
        groups = collections.defaultdict(list)
        for r, _ in _objects(df.toPandas()):
            groups[bytes(r.value)].append(r.msg_id)
        for v, ids in groups.items():
            if len(ids) >= 2:
                expected.append({"topic": topic, "first_msg_id": min(ids), "last_msg_id": max(ids), "copies": len(ids),
                                 "raw_value": v.decode("utf-8")})
    assert expected
    assert_same_rows(rows_of(quality.duplicate_messages(t, w)), expected, ["topic", "first_msg_id"])


DECLARED = {
    "traffic": ["street", "bicycle", "car", "motorcycle", "bus", "truck", "traffic light", "stop sign", "execution_time"],
    "weather": ["main", "description", "temp", "feels_like", "temp_min", "temp_max", "pressure", "humidity",
                "wind_speed", "wind_deg", "street", "execution_time"],
}


def _kind_ok(topic, key, v):
    if topic == "traffic" and key in model.TRAFFIC_INTS:
        return model.as_int(v) is not None
    if topic == "weather" and key in model.WEATHER_FLOATS:
        return model.as_float32(v) is not None
    if key == "execution_time":
        return model.as_time(v) is not None
    return isinstance(v, str)


def test_field_type_errors_and_unexpected_keys(spark, any_dir):
    t = read_table(spark, any_dir, "traffic_messages")
    w = read_table(spark, any_dir, "weather_messages")
    fields, keys = [], {}
    for topic, df in [("traffic", t), ("weather", w)]:
        counts = {k: [0, 0, 0] for k in DECLARED[topic]}
        for r, obj in _objects(df.toPandas()):
            for k in DECLARED[topic]:
                if k not in obj:
                    counts[k][0] += 1
                elif obj[k] is None:
                    counts[k][1] += 1
                elif not _kind_ok(topic, k, obj[k]):
                    counts[k][2] += 1
            for k in set(obj) - set(DECLARED[topic]):
                n, first = keys.get((topic, k), (0, None))
                keys[(topic, k)] = (n + 1, r.msg_id if first is None else min(first, r.msg_id))
        fields += [{"topic": topic, "field": k, "missing": a, "null_value": b, "mistyped": c} for k, (a, b, c) in counts.items()]
    got = rows_of(quality.field_type_errors(t, w))
    assert len(got) == 21
    assert_same_rows(got, fields, ["topic", "field"])
    expected_keys = [{"topic": tp, "json_key": k, "messages": n, "first_msg_id": f} for (tp, k), (n, f) in keys.items()]
    assert_same_rows(rows_of(quality.unexpected_keys(t, w)), expected_keys, ["topic", "json_key"])


def test_unknown_streets_late_and_lag(spark, any_dir):
    t = read_table(spark, any_dir, "traffic_messages")
    w = read_table(spark, any_dir, "weather_messages")
    loc = read_table(spark, any_dir, "locations")
    known = {r.street for r in loc.collect()}
    te = model.traffic_enrich(t.toPandas())
    we = model.weather_enrich(w.toPandas())
    expected = []
    for topic, e in [("traffic", te), ("weather", we)]:
        for s, g in e[~e.street.isin(known)].groupby("street"):
            expected.append({"topic": topic, "street": s, "messages": len(g), "first_seen": g.broker_time.min().to_pydatetime(),
                             "last_seen": g.broker_time.max().to_pydatetime()})
    got = quality.unknown_streets(traffic_enrich(t), weather_enrich(w), loc)
    assert_same_rows(rows_of(got), expected, ["topic", "street"])

    te = te.assign(obs_date=te.execution_time.dt.date, lag=(te.broker_time - te.execution_time).dt.total_seconds())
    late = te[te.broker_time.dt.date > te.obs_date]
    exp_late = [{"obs_date": d, "late_rows": len(g), "max_delay_seconds": g.lag.max()} for d, g in late.groupby("obs_date")]
    assert_same_rows(rows_of(quality.late_messages(traffic_enrich(t))), exp_late, ["obs_date"], rel=1e-12)
    exp_lag = [{"street": s, "obs_date": d, "messages": len(g), "late_over_60s": int((g.lag > 60).sum()),
                "ahead": int((g.lag < 0).sum()), "max_lag_seconds": g.lag.max()} for (s, d), g in te.groupby(["street", "obs_date"])]
    assert_same_rows(rows_of(quality.ingest_lag(traffic_enrich(t))), exp_lag, ["street", "obs_date"], rel=1e-12)


def test_weather_range_violations(spark, any_dir):
    w = read_table(spark, any_dir, "weather_messages")
    we = model.weather_enrich(w.toPandas())
    expected = []
    for r in we.itertuples():
        for f, bad in [("humidity", lambda v: v < 0 or v > 100), ("wind_deg", lambda v: v < 0 or v > 360), ("wind_speed", lambda v: v < 0)]:
            v = getattr(r, f)
            if v is not None and v == v and bad(v):
                expected.append({"msg_id": r.msg_id, "field": f, "value": v})
    got = quality.weather_range_violations(weather_enrich(w)).select("msg_id", "field", "value")
    assert_same_rows(rows_of(got), expected, ["msg_id", "field"])


def test_poller_errors_count_distinct_responses(spark, any_dir):
    resp = read_table(spark, any_dir, "weather_responses")
    pdf = resp.toPandas().drop_duplicates("response_id")
    pdf = pdf.assign(request_date=pdf.requested_at.dt.date)
    expected = [{"street": s, "request_date": d, "status": int(st), "responses": len(g)}
                for (s, d, st), g in pdf.groupby(["street", "request_date", "status"])]
    assert_same_rows(rows_of(quality.poller_errors(resp)), expected, ["street", "request_date", "status"])


def _flat_expected(pdf):
    flat, quarantined = [], []
    for r in pdf.drop_duplicates("response_id").itertuples(index=False):
        obj = None
        if r.status == 200 and r.body is not None:
            try:
                o = json.loads(r.body)
                obj = o if isinstance(o, dict) else None
            except ValueError:
                obj = None
        if r.status != 200 or obj is None:
            quarantined.append({"response_id": r.response_id, "reason": "http_error" if r.status != 200 else "unparsable"})
            continue
        weather = obj.get("weather") if isinstance(obj.get("weather"), list) else []
        first = weather[0] if weather and isinstance(weather[0], dict) else {}
        main = obj.get("main") if isinstance(obj.get("main"), dict) else {}
        wind = obj.get("wind") if isinstance(obj.get("wind"), dict) else {}
        row = {"response_id": r.response_id, "street": r.street, "execution_time": r.requested_at.to_pydatetime(),
               "main": model.as_str(first.get("main")), "description": model.as_str(first.get("description"))}
        for k in ["temp", "feels_like", "temp_min", "temp_max", "pressure", "humidity"]:
            row[k] = model.as_float32(main.get(k))
        row["wind_speed"] = model.as_float32(wind.get("speed"))
        row["wind_deg"] = model.as_float32(wind.get("deg"))
        flat.append(row)
    return flat, quarantined


def test_weather_flatten_and_quarantine(spark, any_dir):
    resp = read_table(spark, any_dir, "weather_responses")
    flat, quarantined = _flat_expected(resp.toPandas())
    assert_same_rows(rows_of(weather_flatten(resp)), flat, ["response_id"], rel=1e-6)
    got_q = rows_of(response_quarantine(resp).select("response_id", "reason"))
    assert_same_rows(got_q, quarantined, ["response_id"])
    ids = {r.response_id for r in resp.select("response_id").distinct().collect()}
    assert {r["response_id"] for r in flat} | {r["response_id"] for r in quarantined} == ids


def test_weather_ingest_round_trip(spark, any_dir):
    resp = read_table(spark, any_dir, "weather_responses")
    flat = {r["response_id"]: r for r in rows_of(weather_flatten(resp))}
    for r in weather_message_value(weather_flatten(resp)).collect():
        obj = json.loads(r.value)
        src = flat[r.response_id]
        assert set(obj) == set(DECLARED["weather"])
        assert obj["street"] == src["street"] and obj["main"] == src["main"]
        assert obj["execution_time"] == src["execution_time"].strftime("%Y-%m-%d %H:%M:%S")
        for k in ["temp", "humidity", "wind_deg"]:
            assert (obj[k] is None and src[k] is None) or obj[k] == pytest.approx(src[k], rel=1e-7)


def test_detection_counts_totals_and_ingest_round_trip(spark, any_dir):
    det = read_table(spark, any_dir, "camera_detections")
    classes = {"bicycle": 1, "car": 2, "motorcycle": 3, "bus": 5, "truck": 7, "traffic_light": 9, "stop_sign": 11}
    pdf = det.toPandas()
    expected, totals = [], collections.defaultdict(list)
    for r in pdf.itertuples(index=False):
        boxes = r.boxes
        if boxes is not None:
            counted = [b for b in boxes if b["class_id"] is not None and b["confidence"] is not None and b["confidence"] > 0.15]
            expected.append({"frame_id": r.frame_id, "street": r.street, "execution_time": r.execution_time.to_pydatetime(),
                             **{n: sum(1 for b in counted if b["class_id"] == c) for n, c in classes.items()}})
            for b in counted:
                totals[(r.street, int(b["class_id"]))].append(b["confidence"])
    got = rows_of(detection_counts(det))

    def key(r):
        return (r["frame_id"], tuple(r[n] for n in classes))

    assert sorted(map(key, got)) == sorted(map(key, expected))
    exp_tot = [{"street": s, "class_id": c, "boxes": len(v), "avg_confidence": sum(v) / len(v)} for (s, c), v in totals.items()]
    assert_same_rows(rows_of(detection_class_totals(det)), exp_tot, ["street", "class_id"], rel=1e-9)
    # Encoding and decoding a message gives the counts back.
    msgs = traffic_message_value(detection_counts(det)).withColumnRenamed("frame_id", "msg_id")
    msgs = msgs.selectExpr("msg_id", "cast(null as timestamp_ntz) as broker_time", "cast(value as binary) as value")
    decoded = [(r.msg_id, r.street, r.execution_time, *[r[n] for n in classes]) for r in decode_traffic(msgs).collect()]
    want = [(e["frame_id"], e["street"], e["execution_time"], *[e[n] for n in classes]) for e in expected]
    assert sorted(decoded) == sorted(want)


def test_frame_scan_and_latest(spark, any_dir):
    frames = read_table(spark, any_dir, "camera_frames")
    import re

    pat = re.compile(r"^screenshot_([^/.]+)\.png$")
    expected = []
    for r in frames.toPandas().itertuples(index=False):
        name = r.path.rsplit("/", 1)[-1]
        m = pat.match(name)
        if m:
            expected.append({"path": r.path, "street": m.group(1), "execution_time": r.modification_time.to_pydatetime(),
                             "length": r.length})
    got = rows_of(frame_scan(frames).drop("content"))
    assert_same_rows(got, expected, ["path"])
    newest = {}
    for e in expected:
        cur = newest.get(e["street"])
        if cur is None or (e["execution_time"], e["path"]) > (cur["execution_time"], cur["path"]):
            newest[e["street"]] = e
    exp_latest = [{"street": s, "path": e["path"], "modification_time": e["execution_time"], "length": e["length"]}
                  for s, e in newest.items()]
    assert_same_rows(rows_of(latest_frames(frame_scan(frames))), exp_latest, ["street"])


def test_frame_names(spark):
    # Made-up frame paths for the test, one of each naming case.
    rows = [("file:/f/2026-03-02/c=1/screenshot_abc.png",), ("file:/f/screenshot_abc.png.tmp",), ("file:/f/Screenshot_abc.PNG",),
            ("file:/f/screenshot_.png",), ("file:/f/screenshot_a.b.png",), ("file:/f/x/screenshot_x_y.png",)]
    df = spark.createDataFrame([(p, dt.datetime(2026, 3, 2), 0, b"") for (p,) in rows],
                               T.StructType([T.StructField("path", T.StringType()), T.StructField("modification_time", T.TimestampNTZType()),
                                             T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType())]))
    assert sorted(r.street for r in frame_scan(df).collect()) == ["abc", "x_y"]


def test_quarantine_summary(spark, any_dir):
    t = read_table(spark, any_dir, "traffic_messages")
    w = read_table(spark, any_dir, "weather_messages")
    expected = []
    for topic, df in [("traffic", t), ("weather", w)]:
        d = model.decode(df.toPandas(), topic)
        d["reason"] = [model.reason(r) for r in d.to_dict("records")]
        d["delivery_date"] = d.broker_time.dt.date
        for day, g in d.groupby("delivery_date"):
            expected.append({"topic": topic, "delivery_date": day, "messages": len(g),
                             **{r: int((g.reason == r).sum()) for r in ("unparsable", "missing_street", "bad_time")},
                             "quarantined_share": float(g.reason.notna().mean())})
    assert_same_rows(rows_of(quality.quarantine_summary(t, w)), expected, ["topic", "delivery_date"])
