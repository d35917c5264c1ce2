"""Ingestion: detector output, stored frames and poller responses become topic messages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from streetlens.operators.detections import CONFIDENCE_THRESHOLD, detection_counts, traffic_message_value
from streetlens.sources.frames import Detector, frame_detect, frame_scan, no_objects_detector, recorded_detections
from streetlens.sources.responses import weather_flatten, weather_message_value
from streetlens.sources.topics import publish_messages


def traffic_ingest(detections: DataFrame) -> DataFrame:
    """One unkeyed traffic message per frame with a box list: ``frame_id`` and JSON ``value``."""
    return traffic_message_value(detection_counts(detections))


def weather_ingest(responses: DataFrame) -> DataFrame:
    """One unkeyed weather message per successful, parsable poller response."""
    return weather_message_value(weather_flatten(responses))


def frame_ingest(
    frames: DataFrame,
    make_detector: Callable[[], Detector] = no_objects_detector,
    threshold: float = CONFIDENCE_THRESHOLD,
    recorded: DataFrame | None = None,
) -> DataFrame:
    """Stored frames to traffic messages: scan, detect, count the seven classes, encode.

    With ``recorded`` detector output, that is used and no detector runs.  The frame path
    stands in for the frame id of detector output.
    """
    scanned = frame_scan(frames)
    detected = frame_detect(scanned, make_detector, threshold) if recorded is None else recorded_detections(scanned, recorded, threshold)
    return traffic_message_value(detection_counts(detected.withColumnRenamed("path", "frame_id"), threshold))


def publish(messages: DataFrame, target: str, servers: str | None = None, topic: str | None = None) -> None:
    """Publish encoded messages unkeyed to a topic (Kafka) or a landing folder."""
    publish_messages(messages.select("value"), target, servers, topic)
