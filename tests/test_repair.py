"""Repaired messages: one clear match is needed, and only the street changes."""

from __future__ import annotations

import json

from streetlens import jobs
from streetlens.operators.repair import street_repair
from streetlens.sources.messages import decode_traffic, is_valid_observation
from streetlens.sources.tables import read_table


def test_only_the_street_changes(spark):
    locations = spark.createDataFrame(
        [("le_loi", "Lê Lợi"), ("hai_ba", "Hai Bà"), ("hai_ba_2", " hai ba"), ("quiet", None)], "street string, display_name string"
    )
    # Made-up payloads; the keys after the time are unknown to the schema.
    sent = [" LE_LOI ", "lê lợi", "LE LOI", "le_loi", "Hai Ba", "Quiet", "le  loi", "nowhere"]
    payload = lambda s: {"street": s, "car": 3, "bus": None, "execution_time": "2026-03-02 08:00:00", "Car": 2.50, "model": {"street": "x", "v": [1, "é\""]}}
    texts = [json.dumps(payload(s), ensure_ascii=False) for s in sent]
    decoded = spark.createDataFrame([(i, s, t) for i, (s, t) in enumerate(zip(sent, texts))], "msg_id long, street string, raw_value string")
    rows = {r.msg_id: r for r in street_repair(decoded, locations).collect()}
    assert {i: r.street for i, r in rows.items()} == {0: "le_loi", 1: "le_loi", 2: "le_loi", 5: "quiet"}
    assert all(r.sent_street == sent[i] and json.loads(r.value) == payload(r.street) for i, r in rows.items())


def test_repaired_messages_decode_under_the_new_street(spark, any_dir):
    rows = jobs.street_repair(spark, any_dir).where("topic = 'traffic'")
    assert rows.count() == rows.select("msg_id").distinct().count() > 0
    before = decode_traffic(read_table(spark, any_dir, "traffic_messages")).where(is_valid_observation()).drop("broker_time", "raw_value")
    again = rows.selectExpr("msg_id", "timestamp_ntz'2026-03-02 00:00:00' as broker_time", "cast(value as binary) as value")
    after = decode_traffic(again).where(is_valid_observation()).drop("broker_time", "raw_value")
    same = before.join(rows.select("msg_id"), "msg_id", "left_semi").drop("street")
    assert after.count() == rows.count() and after.drop("street").exceptAll(same).count() == 0
