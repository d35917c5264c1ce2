"""From detector boxes to per-frame class counts and topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetlens.functions.calendar import wire_time_text


CONFIDENCE_THRESHOLD = 0.15

# Detector class ids of the seven counted classes (common 80-class scheme).
COUNTED_CLASSES = {
    "bicycle": 1,
    "car": 2,
    "motorcycle": 3,
    "bus": 5,
    "truck": 7,
    "traffic_light": 9,
    "stop_sign": 11,
}

# Message keys of the traffic topic for each count column.
MESSAGE_KEYS = {"traffic_light": "traffic light", "stop_sign": "stop sign"}


def _counted(b, threshold: float):
    return b["class_id"].isNotNull() & b["confidence"].isNotNull() & (b["confidence"] > threshold)


def detection_counts(detections: DataFrame, threshold: float = CONFIDENCE_THRESHOLD) -> DataFrame:
    """Counts of the seven traffic classes per frame, boxes above ``threshold`` only.

    Frames whose box list is null (the detector failed) give no row; an empty
    list gives zeros.  Counting is array arithmetic inside the row: no explode,
    no shuffle.
    """
    def of_class(cid: int):
        return lambda b: _counted(b, threshold) & (b["class_id"] == cid)

    counts = {name: F.size(F.filter("boxes", of_class(cid))).cast("int") for name, cid in COUNTED_CLASSES.items()}
    return detections.where(F.col("boxes").isNotNull()).select(
        "frame_id", "street", "execution_time", *[c.alias(n) for n, c in counts.items()]
    )


def detection_class_totals(detections: DataFrame, threshold: float = CONFIDENCE_THRESHOLD) -> DataFrame:
    """Counted boxes of every class per street, with their mean confidence."""
    boxes = detections.select("street", F.explode("boxes").alias("b")).where(_counted(F.col("b"), threshold))
    return boxes.groupBy("street", F.col("b.class_id").alias("class_id")).agg(
        F.count(F.lit(1)).alias("boxes"), F.avg("b.confidence").alias("avg_confidence")
    )


def traffic_message_value(counts: DataFrame) -> DataFrame:
    """Encode each count row as one traffic topic message: ``frame_id`` and JSON ``value``."""
    fields = [F.col("street")]
    for name in COUNTED_CLASSES:
        fields.append(F.col(name).alias(MESSAGE_KEYS.get(name, name)))
    fields.append(wire_time_text("execution_time").alias("execution_time"))
    return counts.select("frame_id", F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("value"))


# DuckDB statements of the same counts, for cross-checking.
def _counted_sql(cid: str) -> str:
    return (
        f"len(list_filter(boxes, lambda b: b.class_id IS NOT NULL AND b.confidence IS NOT NULL "
        f"AND b.confidence > {CONFIDENCE_THRESHOLD}{cid}))"
    )


DETECTION_COUNTS_SQL = (
    "SELECT frame_id, street, execution_time, "
    + ", ".join(
        f"CAST({_counted_sql(f' AND b.class_id = {cid}')} AS INTEGER) AS {name}" for name, cid in COUNTED_CLASSES.items()
    )
    + " FROM camera_detections WHERE boxes IS NOT NULL"
)

DETECTION_CLASS_TOTALS_SQL = (
    "SELECT street, b.class_id AS class_id, count(*) AS boxes, avg(b.confidence) AS avg_confidence FROM "
    "(SELECT street, unnest(boxes) AS b FROM camera_detections) WHERE b.class_id IS NOT NULL AND "
    f"b.confidence IS NOT NULL AND b.confidence > {CONFIDENCE_THRESHOLD} GROUP BY ALL"
)
