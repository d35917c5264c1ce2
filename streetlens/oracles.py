"""DuckDB statements, by query name, of what the jobs return.

Each statement reads the landed tables registered as views under their table
names.  They restate the rules with plain SQL (street-wide window functions,
an as-of join, a JSON decoder) and serve as an independent check of the Spark
jobs.  Queries whose answer is approximate, depends on a detector or is JSON
text with free formatting have none.
"""

from __future__ import annotations

from streetlens.operators.analytics import ANALYTICS_SQL
from streetlens.operators.city import CITY_SQL
from streetlens.operators.detections import DETECTION_CLASS_TOTALS_SQL, DETECTION_COUNTS_SQL
from streetlens.operators.enrich import TRAFFIC_ENRICH_SQL, WEATHER_ENRICH_SQL
from streetlens.operators.quality import QUALITY_SQL
from streetlens.operators.rollups import DAILY_TRAFFIC_ROLLUP_SQL, DAILY_WEATHER_ROLLUP_SQL
from streetlens.operators.serving import SERVING_SQL
from streetlens.plans.daily import DAILY_SQL
from streetlens.plans.restore import SERVING_RESTORE_SQL
from streetlens.sources.frames import FRAME_SCAN_SQL, LATEST_FRAMES_SQL
from streetlens.sources.messages import (
    DECODED_TRAFFIC_SQL,
    DECODED_WEATHER_SQL,
    TRAFFIC_QUARANTINE_SQL,
    WEATHER_QUARANTINE_SQL,
)
from streetlens.sources.responses import RESPONSE_QUARANTINE_SQL, WEATHER_FLATTEN_SQL
from streetlens.streaming.live import TRAFFIC_STREAM_SQL, WEATHER_STREAM_SQL
from streetlens.streaming.monitors import MONITORS_SQL
from streetlens.streaming.wet import WET_CONGESTION_SQL

ORACLE_SQL: dict[str, str] = {
    "traffic_enrich": TRAFFIC_ENRICH_SQL,
    "weather_enrich": "SELECT msg_id, broker_time, street, weather_main, weather_description, temperature, "
    "feels_like_temperature, temp_min, temp_max, pressure, humidity, wind_speed, wind_deg, execution_time, "
    "humidity_level, thermal_comfort, wind_direction, humidex, heat_index, execution_hour, part_of_day, day_of_week, "
    f"day, month, year, time_of_day FROM ({WEATHER_ENRICH_SQL})",
    "traffic_quarantine": TRAFFIC_QUARANTINE_SQL,
    "weather_quarantine": WEATHER_QUARANTINE_SQL,
    "daily_traffic_rollup": DAILY_TRAFFIC_ROLLUP_SQL,
    "daily_weather_rollup": DAILY_WEATHER_ROLLUP_SQL,
    "detection_counts": DETECTION_COUNTS_SQL,
    "detection_class_totals": DETECTION_CLASS_TOTALS_SQL,
    "weather_flatten": WEATHER_FLATTEN_SQL,
    "response_quarantine": RESPONSE_QUARANTINE_SQL,
    "frame_scan": FRAME_SCAN_SQL,
    "latest_frames": LATEST_FRAMES_SQL,
    "traffic_stream": TRAFFIC_STREAM_SQL,
    "stream_restart": TRAFFIC_STREAM_SQL,
    "weather_stream": WEATHER_STREAM_SQL,
    "serving_restore": SERVING_RESTORE_SQL,
    "wet_congestion_stream": WET_CONGESTION_SQL,
    **SERVING_SQL,
    **ANALYTICS_SQL,
    **CITY_SQL,
    **QUALITY_SQL,
    **MONITORS_SQL,
    **DAILY_SQL,
}


def _feature(enrich: str, cols: str) -> str:
    return f"SELECT msg_id, street, execution_time, {cols} FROM ({enrich})"


_FIRST_DATE = "(SELECT min(CAST(broker_time AS DATE)) FROM traffic_messages)"
_DECODED_COLUMNS = "msg_id, broker_time, raw_value, is_object"

ORACLE_SQL.update(
    {
        "topic_batch_scan": "SELECT msg_id, topic_partition, broker_time, value FROM traffic_messages",
        "topic_stream_scan": "SELECT msg_id, topic_partition, broker_time, value FROM traffic_messages",
        "traffic_decode": DECODED_TRAFFIC_SQL,
        "weather_decode": f"SELECT {_DECODED_COLUMNS}, weather_main, weather_description, temp AS temperature, "
        "feels_like AS feels_like_temperature, temp_min, "
        f"temp_max, pressure, humidity, wind_speed, wind_deg, street, execution_time FROM ({DECODED_WEATHER_SQL})",
        "traffic_rename": f"SELECT msg_id, street, traffic_light, stop_sign, execution_time FROM ({DECODED_TRAFFIC_SQL})",
        "weather_rename": "SELECT msg_id, street, weather_main, weather_description, temp AS temperature, "
        f"feels_like AS feels_like_temperature, execution_time FROM ({DECODED_WEATHER_SQL})",
        "run_day_filter": f"SELECT * FROM ({DECODED_TRAFFIC_SQL}) WHERE CAST(execution_time AS DATE) = {_FIRST_DATE}",
        "archive_write": f"SELECT * FROM ({DAILY_SQL['traffic_archive']})".replace(
            f"CAST(execution_time AS DATE) BETWEEN {_FIRST_DATE} AND {_FIRST_DATE}", "execution_time IS NOT NULL"
        ),
        "archive_scan": DAILY_SQL["traffic_archive"],
        "live_table_upsert": TRAFFIC_STREAM_SQL,
        "stream_resume": TRAFFIC_STREAM_SQL,
        "serving_conform": TRAFFIC_STREAM_SQL,
        "daily_table_upsert": DAILY_SQL["daily_traffic_batch"],
        "daily_traffic": DAILY_TRAFFIC_ROLLUP_SQL,
        "daily_weather": DAILY_WEATHER_ROLLUP_SQL,
        "density_score": _feature(TRAFFIC_ENRICH_SQL, "bicycle, car, motorcycle, bus, truck, density_score"),
        "traffic_density": _feature(TRAFFIC_ENRICH_SQL, "density_score, traffic_density"),
        "execution_hour": _feature(TRAFFIC_ENRICH_SQL, "execution_hour"),
        "part_of_day": _feature(TRAFFIC_ENRICH_SQL, "part_of_day"),
        "calendar_columns": _feature(TRAFFIC_ENRICH_SQL, "day_of_week, day, month, year, time_of_day"),
        "kelvin_to_celsius": _feature(WEATHER_ENRICH_SQL, "temperature, feels_like_temperature, temp_min, temp_max"),
        "humidity_level": _feature(WEATHER_ENRICH_SQL, "humidity, humidity_level"),
        "thermal_comfort": _feature(WEATHER_ENRICH_SQL, "temperature, thermal_comfort"),
        "wind_direction": _feature(WEATHER_ENRICH_SQL, "wind_deg, wind_direction"),
        "humidex": _feature(WEATHER_ENRICH_SQL, "temperature, humidity, humidex"),
        "heat_index": _feature(WEATHER_ENRICH_SQL, "temperature, humidity, heat_index"),
        "period_label": "SELECT street, TRY(make_date(year, month, day)) AS date, part_of_day, concat_ws(' ', part_of_day, "
        "strftime(TRY(make_date(year, month, day)), '%d-%m-%Y')) AS period FROM daily_traffic_prior",
    }
)
