"""The detector path: Arrow batches through mapInPandas, threshold, and one model per worker."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import types as T

from streetlens import jobs
from streetlens.operators.detections import detection_counts
from streetlens.sources.frames import frame_detect, frame_scan
from streetlens.sources.tables import read_table
from tests.detector_stub import byte_detector_factory

FRAME_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def test_detector_boxes_threshold_and_counts(spark, scratch):
    t = dt.datetime(2026, 3, 2, 8, 0)
    # Made-up frame bytes: (class, confidence%) pairs for the test detector.
    frames = [
        (f"file:/f/{i}/screenshot_s{i % 3}.png", t + dt.timedelta(minutes=i), 6, bytes([2, 90, 3, 15, 3, 16]))
        for i in range(40)
    ] + [("file:/f/x/screenshot_e.png", t, 0, b"")]
    df = spark.createDataFrame(frames, FRAME_SCHEMA).repartition(4)
    detected = frame_detect(frame_scan(df), byte_detector_factory(scratch), 0.15)
    rows = detected.collect()
    assert len(rows) == 41
    by_path = {r.path: r for r in rows}
    boxes = by_path["file:/f/0/screenshot_s0.png"].boxes
    # Confidence 0.15 is not above the threshold; 0.16 is.
    assert [(b.class_id, round(b.confidence, 2)) for b in boxes] == [(2, 0.9), (3, 0.16)]
    assert by_path["file:/f/x/screenshot_e.png"].boxes == []
    counts = detection_counts(detected.withColumnRenamed("path", "frame_id")).collect()
    assert all(r.car == 1 and r.motorcycle == 1 for r in counts if r.street != "e")
    # One model per Python worker process, not one per batch or per frame.
    markers = [f for f in os.listdir(scratch) if f.startswith("built-")]
    assert markers and all(len(open(os.path.join(scratch, m)).read()) == 1 for m in markers)


def test_recorded_boxes_reach_the_messages(spark, any_dir):
    recorded = {r.path: r.boxes for r in read_table(spark, any_dir, "frame_boxes").collect()}
    scanned = {r.path for r in jobs.frame_scan(spark, any_dir).select("path").collect()}
    cars = lambda boxes: sum(b.class_id == 2 and b.confidence is not None and b.confidence > 0.15 for b in boxes)
    found = {r.frame_id: json.loads(r.value)["car"] for r in jobs.frame_ingest(spark, any_dir).collect()}
    assert found == {p: cars(boxes) for p, boxes in recorded.items() if boxes is not None and p in scanned}
    assert sum(found.values()) > 0
    assert jobs.frame_detect(spark, any_dir).count() == len(scanned)
