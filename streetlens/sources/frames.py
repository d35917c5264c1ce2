"""Stored camera frames: scanning, newest frame per street and object detection."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

FRAME_NAME_REGEX = r"^screenshot_([^/.]+)\.png$"
DETECTION_THRESHOLD = 0.15

BOX_TYPE = T.ArrayType(
    T.StructType([T.StructField("class_id", T.IntegerType()), T.StructField("confidence", T.DoubleType())])
)


def read_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Read stored screenshots below ``folder`` with Spark's ``binaryFile`` source.

    Gives the columns of a landed frame table: ``path``, ``modification_time``,
    ``length`` and ``content``.
    """
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return raw.select(
        "path",
        F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
        "length",
        "content",
    )


def frame_scan(frames: DataFrame) -> DataFrame:
    """Frames named exactly ``screenshot_<street>.png``, with the street from the name.

    The capture time is the file's modification time.  Leftover ``.tmp`` files
    and other spellings give no row; empty files are kept.
    """
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    return (
        frames.withColumn("_name", name)
        .where(F.col("_name").rlike(FRAME_NAME_REGEX))
        .select(
            "path",
            F.regexp_extract("_name", FRAME_NAME_REGEX, 1).alias("street"),
            F.col("modification_time").alias("execution_time"),
            "length",
            "content",
        )
    )


def latest_frames(scanned: DataFrame) -> DataFrame:
    """The newest frame of each street (ties: the greatest path)."""
    w = Window.partitionBy("street").orderBy(F.col("execution_time").desc(), F.col("path").desc())
    return (
        scanned.select("street", "path", "execution_time", "length")
        .withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select("street", "path", F.col("execution_time").alias("modification_time"), "length")
    )


Detector = Callable[[list[bytes]], list[list[tuple[int, float]]]]


def no_objects_detector() -> Detector:
    """A detector that finds nothing.  No model ships with the library; pass a real one."""
    return lambda images: [[] for _ in images]


_LOADED: dict[int, Detector] = {}


def frame_detect(
    scanned: DataFrame,
    make_detector: Callable[[], Detector] = no_objects_detector,
    threshold: float = DETECTION_THRESHOLD,
) -> DataFrame:
    """Run an object detector over every scanned frame, keeping boxes above ``threshold``.

    ``make_detector`` builds the model; it runs once per Python worker and the
    model is reused for every Arrow batch that worker receives.  A detector
    takes a list of image bytes and returns, per image, ``(class_id, confidence)``
    pairs.  Arrow batches are capped by ``spark.sql.execution.arrow.maxBytesPerBatch``
    as well as by record count, so large frames never build oversized batches.
    """
    key = uuid.uuid4().hex  # of this call: ids of Python objects are used again

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The cache is looked up through the module so every task of a worker
        # process shares it (a captured global would be copied into each task).
        import importlib

        loaded = importlib.import_module(__name__)._LOADED
        model = loaded.get(key)
        if model is None:
            model = loaded[key] = make_detector()
        for pdf in batches:
            found = model([bytes(c) if c is not None else b"" for c in pdf["content"]])
            pdf = pdf.drop(columns=["content"])
            pdf["boxes"] = [
                [{"class_id": int(c), "confidence": float(p)} for c, p in boxes if p > threshold]
                for boxes in found
            ]
            yield pdf

    schema = T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("street", T.StringType()),
            T.StructField("execution_time", T.TimestampNTZType()),
            T.StructField("boxes", BOX_TYPE),
        ]
    )
    return scanned.select("path", "street", "execution_time", "content").mapInPandas(run, schema)


def recorded_detections(scanned: DataFrame, recorded: DataFrame, threshold: float = DETECTION_THRESHOLD) -> DataFrame:
    """What a detector found in the scanned frames earlier, as ``frame_detect`` gives it.

    ``recorded`` has ``path`` and ``boxes``.  Frames that it lacks, and those that the
    detector failed on, have null boxes, so they count as not seen rather than as empty.
    """
    sure = F.filter("boxes", lambda b: b["class_id"].isNotNull() & (b["confidence"] > threshold))
    found = recorded.select("path", sure.alias("boxes"))
    return scanned.select("path", "street", "execution_time").join(found, "path", "left")


# DuckDB statements of the frame scan, for cross-checking.
FRAME_SCAN_SQL = (
    "SELECT path, regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^screenshot_([^/.]+)\\.png$', 1) AS street, "
    "modification_time AS execution_time, length, content FROM camera_frames "
    "WHERE regexp_full_match(regexp_extract(path, '([^/]*)$', 1), 'screenshot_[^/.]+\\.png')"
)
LATEST_FRAMES_SQL = (
    f"SELECT street, path, execution_time AS modification_time, length FROM ({FRAME_SCAN_SQL}) "
    "QUALIFY row_number() OVER (PARTITION BY street ORDER BY execution_time DESC, path DESC) = 1"
)
