"""Runnable jobs: each takes a session and a folder of landed tables and returns a DataFrame.

The folder holds one Parquet table per source (see ``sources.tables.TABLES``).
Jobs that write (archives, live tables, daily tables, side tables) put their
output in a fresh folder under the session's ``spark.checkpoint.dir`` and
return what they wrote, read back.  Per-street jobs take a ``street``; when it
is not given they use the first location id in sort order.  Date parameters
default to dates the landed topics cover, so a job always has data to work on.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetlens.functions.calendar import period_label as period_label_expr
from streetlens.functions.calendar import safe_date
from streetlens.operators import analytics, city, forecast, quality, repair, serving
from streetlens.operators.dashboard import dashboard
from streetlens.operators.detections import detection_class_totals as detection_class_totals_op
from streetlens.operators.detections import detection_counts as detection_counts_op
from streetlens.operators.enrich import (
    live_traffic_rows,
    live_weather_rows,
    live_weather_table,
    traffic_enrich as traffic_enrich_op,
    weather_enrich as weather_enrich_op,
)
from streetlens.operators.rollups import daily_traffic, daily_weather
from streetlens.plans import chain
from streetlens.plans import daily as daily_plans
from streetlens.plans import ingest as ingest_plans
from streetlens.plans import nightly, restore
from streetlens.plans.parallel import run_together
from streetlens.sources import frames as frame_sources
from streetlens.sources.archive import day_filter, read_archive, write_archive
from streetlens.sources.daily import create_daily_table
from streetlens.sources.files import names_in
from streetlens.sources.live import snapshot_folders
from streetlens.sources.messages import decode_traffic, decode_weather, is_valid_observation, quarantine
from streetlens.sources.responses import response_quarantine as response_quarantine_op
from streetlens.sources.responses import weather_flatten as weather_flatten_op
from streetlens.sources.schemas import (
    DAILY_TRAFFIC_SCHEMA,
    DAILY_WEATHER_SCHEMA,
    LIVE_TRAFFIC_SCHEMA,
    TRAFFIC_ARCHIVE_SCHEMA,
)
from streetlens.sources.tables import conform, read_table, table_path, work_dir
from streetlens.sources.topics import landed_batch_scan, landed_stream_scan
from streetlens.streaming import live as live_streams
from streetlens.streaming import monitors, wet

AVAILABLE_NOW = {"availableNow": True}


# -- inputs ------------------------------------------------------------------


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _live_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_traffic_rows(_t(spark, data_dir, "traffic_messages"))


def _live_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_weather_rows(_t(spark, data_dir, "weather_messages"))


def _stored(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Write rows once to the shared work folder and read them back.

    Used where a job reads the same live table several times (neighbour-row
    queries join a table with a summary of itself): on a cluster the live
    tables are stored Parquet written by the streams, and this gives the batch
    form the same shape instead of decoding the topic once for every read.
    """
    path = f"{work_dir(spark, name)}/{name}"
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _stored_live_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, _live_traffic(spark, data_dir), "live_traffic")


def _stored_live_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, _live_weather(spark, data_dir), "live_weather")


def _stored_live_both(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tuple(run_together(lambda: _stored_live_traffic(spark, data_dir), lambda: _stored_live_weather(spark, data_dir)))


def default_street(spark: SparkSession, data_dir: str) -> str:
    """The first location id in sort order: one scalar from the small locations table."""
    return _t(spark, data_dir, "locations").agg(F.min("street")).first()[0]


def first_landing_date(spark: SparkSession, data_dir: str) -> dt.date:
    """Date of the earliest traffic message delivery."""
    return _t(spark, data_dir, "traffic_messages").agg(F.min(F.to_date("broker_time"))).first()[0]


def landing_dates(spark: SparkSession, data_dir: str) -> tuple[dt.date, dt.date]:
    """Dates of the earliest and latest traffic message delivery."""
    r = _t(spark, data_dir, "traffic_messages").agg(
        F.min(F.to_date("broker_time")), F.max(F.to_date("broker_time"))
    ).first()
    return r[0], r[1]


# -- enrichment and rollups ----------------------------------------------------


def traffic_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_enrich_op(_t(spark, data_dir, "traffic_messages"))


def weather_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_enrich_op(_t(spark, data_dir, "weather_messages"))


def daily_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_traffic(traffic_enrich(spark, data_dir))


def daily_weather_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_weather(weather_enrich(spark, data_dir))


# -- live-table analytics -------------------------------------------------------


def hourly_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.hourly_traffic_profile(_live_traffic(spark, data_dir))


def weekday_traffic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.weekday_traffic_trend(_live_traffic(spark, data_dir))


def density_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.density_distribution(_live_traffic(spark, data_dir))


def peak_hour_per_street(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.peak_hour_per_street(_live_traffic(spark, data_dir))


def busiest_streets_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return analytics.busiest_streets_top_k(_live_traffic(spark, data_dir), k)


def current_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.current_traffic(_live_traffic(spark, data_dir))


def city_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.city_snapshot(
        _t(spark, data_dir, "locations"), _live_traffic(spark, data_dir), _live_weather(spark, data_dir)
    )


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.traffic_anomalies(_stored_live_traffic(spark, data_dir))


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.congestion_episodes(_stored_live_traffic(spark, data_dir))


def rain_onsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rain_onsets(_stored_live_weather(spark, data_dir))


def traffic_weather_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.traffic_weather_asof(*_stored_live_both(spark, data_dir))


def weather_effect_on_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.weather_effect_on_traffic(traffic_weather_asof(spark, data_dir))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.wind_rose(_live_weather(spark, data_dir))


def comfort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.comfort_summary(_live_weather(spark, data_dir))


def heat_alerts(spark: SparkSession, data_dir: str, threshold: float = 40.0) -> DataFrame:
    return analytics.heat_alerts(_live_weather(spark, data_dir), threshold)


def hourly_weather_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.hourly_weather_rollup(_live_weather(spark, data_dir))


def density_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.density_transitions(_stored_live_traffic(spark, data_dir))


def traffic_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.traffic_count_quantiles(_live_traffic(spark, data_dir))


def temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.temperature_quantiles(_live_weather(spark, data_dir))


def approx_active_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_active_streets(traffic_enrich(spark, data_dir))


def observation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.observation_coverage(_live_traffic(spark, data_dir))


def camera_outages(spark: SparkSession, data_dir: str, max_gap_minutes: float = 30) -> DataFrame:
    return analytics.camera_outages(_stored_live_traffic(spark, data_dir), max_gap_minutes)


def weekly_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return city.weekly_city_report(
        _live_traffic(spark, data_dir), _live_weather(spark, data_dir), _t(spark, data_dir, "locations")
    )


def congestion_spread(spark: SparkSession, data_dir: str, radius_km: float = 2.0, lag_minutes: int = 30) -> DataFrame:
    episodes = _stored(spark, congestion_episodes(spark, data_dir), "congestion_episodes")
    return city.congestion_spread(episodes, _t(spark, data_dir, "locations"), radius_km, lag_minutes)


# -- daily-table analytics -----------------------------------------------------


def daily_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_conditions(_t(spark, data_dir, "daily_traffic_prior"), _t(spark, data_dir, "daily_weather_prior"))


def rolling_7day_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rolling_7day_traffic(_t(spark, data_dir, "daily_traffic_prior"))


def street_rank_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.street_rank_by_day(_t(spark, data_dir, "daily_traffic_prior"))


def part_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.part_of_day_profile(_t(spark, data_dir, "daily_traffic_prior"))


# -- dashboard ---------------------------------------------------------------------


def live_traffic(spark: SparkSession, data_dir: str, street: str | None = None) -> DataFrame:
    return serving.live_traffic(_live_traffic(spark, data_dir), street)


def live_weather(spark: SparkSession, data_dir: str, street: str | None = None) -> DataFrame:
    street = street or default_street(spark, data_dir)
    live = live_weather_table(_live_weather(spark, data_dir))
    return serving.live_weather(live, street, live.columns)


def traffic_history(spark: SparkSession, data_dir: str, street: str | None = None) -> DataFrame:
    street = street or default_street(spark, data_dir)
    return serving.traffic_history(_t(spark, data_dir, "daily_traffic_prior"), street)


def weather_history(spark: SparkSession, data_dir: str, street: str | None = None) -> DataFrame:
    street = street or default_street(spark, data_dir)
    return serving.weather_history(_t(spark, data_dir, "daily_weather_prior"), street)


def current_weather(spark: SparkSession, data_dir: str, street: str | None = None) -> DataFrame:
    street = street or default_street(spark, data_dir)
    return serving.current_weather(_live_weather(spark, data_dir), street)


def recent_traffic(
    spark: SparkSession, data_dir: str, street: str | None = None, as_of: dt.datetime | None = None
) -> DataFrame:
    street = street or default_street(spark, data_dir)
    return serving.recent_traffic(_live_traffic(spark, data_dir), street, as_of)


def weather_trend(spark: SparkSession, data_dir: str, street: str | None = None) -> DataFrame:
    street = street or default_street(spark, data_dir)
    return serving.weather_trend(_t(spark, data_dir, "daily_weather_prior"), street)


def traffic_trend(spark: SparkSession, data_dir: str, street: str | None = None) -> DataFrame:
    street = street or default_street(spark, data_dir)
    return serving.traffic_trend(_t(spark, data_dir, "daily_traffic_prior"), street)


def vehicle_mix(spark: SparkSession, data_dir: str, street: str | None = None) -> DataFrame:
    street = street or default_street(spark, data_dir)
    return serving.vehicle_mix(_live_traffic(spark, data_dir), street)


def street_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.street_comparison(_live_traffic(spark, data_dir))


def location_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.location_lookup(_live_traffic(spark, data_dir), _t(spark, data_dir, "locations"))


def dashboard_refresh(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The dashboard page of every street, by default as of the last delivery.

    Both live tables are stored once, in the order of streets and times, so that reading one
    street or the last minutes skips the rest.
    """
    if as_of is None:
        last = [_t(spark, data_dir, f"{t}_messages").agg(F.max("broker_time")).first()[0] for t in ("traffic", "weather")]
        as_of = max((t for t in last if t), default=serving.local_now()).replace(microsecond=0)
    by_street = lambda live: live.repartitionByRange("street", "execution_time").sortWithinPartitions("street", "execution_time")
    live = run_together(
        lambda: _stored(spark, by_street(_live_traffic(spark, data_dir)), "live_traffic"),
        lambda: _stored(spark, by_street(_live_weather(spark, data_dir)), "live_weather"),
    )
    return dashboard(_t(spark, data_dir, "locations"), *live, *(_t(spark, data_dir, f"daily_{t}_prior") for t in ("traffic", "weather")), as_of)


# -- detections, frames and responses -----------------------------------------------------


def detection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return detection_counts_op(_t(spark, data_dir, "camera_detections"))


def detection_class_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return detection_class_totals_op(_t(spark, data_dir, "camera_detections"))


def weather_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_flatten_op(_t(spark, data_dir, "weather_responses"))


def frame_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return frame_sources.frame_scan(_t(spark, data_dir, "camera_frames"))


def latest_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return frame_sources.latest_frames(frame_scan(spark, data_dir))


def frame_detect(spark: SparkSession, data_dir: str, make_detector: Callable[[], frame_sources.Detector] | None = None) -> DataFrame:
    """The boxes that a detector finds in every stored frame; without one, those recorded in ``frame_boxes``."""
    scanned = frame_scan(spark, data_dir)
    if make_detector:
        return frame_sources.frame_detect(scanned, make_detector)
    return frame_sources.recorded_detections(scanned, _t(spark, data_dir, "frame_boxes"))


# -- quality ------------------------------------------------------------------------------


def _side_table(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    path = f"{work_dir(spark, name)}/{name}"
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def traffic_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = quarantine(decode_traffic(_t(spark, data_dir, "traffic_messages")))
    return _side_table(spark, rows, "traffic_quarantine")


def weather_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = quarantine(decode_weather(_t(spark, data_dir, "weather_messages")))
    return _side_table(spark, rows, "weather_quarantine")


def response_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = response_quarantine_op(_t(spark, data_dir, "weather_responses"))
    return _side_table(spark, rows, "response_quarantine")


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_messages(_t(spark, data_dir, "traffic_messages"), _t(spark, data_dir, "weather_messages"))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quarantine_summary(_t(spark, data_dir, "traffic_messages"), _t(spark, data_dir, "weather_messages"))


def street_health(spark: SparkSession, data_dir: str, max_gap_minutes: float = 30) -> DataFrame:
    return quality.street_health(_stored_live_traffic(spark, data_dir), _t(spark, data_dir, "weather_responses"), max_gap_minutes)


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_messages(traffic_enrich(spark, data_dir))


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.ingest_lag(traffic_enrich(spark, data_dir))


def poller_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.poller_errors(_t(spark, data_dir, "weather_responses"))


def unknown_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unknown_streets(
        traffic_enrich(spark, data_dir), weather_enrich(spark, data_dir), _t(spark, data_dir, "locations")
    )


def unexpected_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unexpected_keys(_t(spark, data_dir, "traffic_messages"), _t(spark, data_dir, "weather_messages"))


def field_type_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.field_type_errors(_t(spark, data_dir, "traffic_messages"), _t(spark, data_dir, "weather_messages"))


def weather_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.weather_range_violations(weather_enrich(spark, data_dir))


def street_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages under a misspelled street, published again to their own topic under its id."""
    locations = _t(spark, data_dir, "locations")
    repaired = []
    for topic, decode in (("traffic", decode_traffic), ("weather", decode_weather)):
        valid = decode(_t(spark, data_dir, f"{topic}_messages")).where(is_valid_observation())
        messages = _published(spark, repair.street_repair(valid, locations), f"{topic}_data")
        repaired.append(messages.select(F.lit(topic).alias("topic"), "*"))
    return repaired[0].union(repaired[1])


# -- forecasts and trends ----------------------------------------------------------------------


def traffic_forecast(spark: SparkSession, data_dir: str, from_date: dt.date | None = None) -> DataFrame:
    """The week from ``from_date`` on; by default it ends on the last delivery date, to compare with what came."""
    from_date = from_date or landing_dates(spark, data_dir)[1] - dt.timedelta(days=6)
    return forecast.traffic_forecast(_stored_live_traffic(spark, data_dir), from_date)


def trend_up_to_now(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.trend_up_to_now(
        _t(spark, data_dir, "daily_traffic_prior"),
        _t(spark, data_dir, "daily_weather_prior"),
        _live_traffic(spark, data_dir),
        _live_weather(spark, data_dir),
    )


# -- ingestion ------------------------------------------------------------------------------


def _published(spark: SparkSession, messages: DataFrame, topic: str) -> DataFrame:
    """Messages with their ids, computed once: what is returned is what was published."""
    messages = _stored(spark, messages, topic)
    ingest_plans.publish(messages, f"{work_dir(spark, 'topics')}/{topic}")
    return messages


def traffic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(spark, ingest_plans.traffic_ingest(_t(spark, data_dir, "camera_detections")), "traffic_data")


def weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(spark, ingest_plans.weather_ingest(_t(spark, data_dir, "weather_responses")), "weather_data")


def frame_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(spark, ingest_plans.frame_ingest(_t(spark, data_dir, "camera_frames"), recorded=_t(spark, data_dir, "frame_boxes")), "traffic_data")


# -- archives and the daily batch ----------------------------------------------------------


class _DailyPaths:
    """Fresh archive and daily-table folders, the daily tables created from the prior tables."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str, traffic: bool = True, weather: bool = True):
        base = work_dir(spark, name)
        self.traffic_archive = f"{base}/archive/traffic"
        self.weather_archive = f"{base}/archive/weather"
        self.traffic_table = f"{base}/daily_traffic"
        self.weather_table = f"{base}/daily_weather"
        self.staging = f"{base}/staging"
        steps = []
        if traffic:
            steps.append(lambda: create_daily_table(
                _t(spark, data_dir, "daily_traffic_prior"), self.traffic_table, DAILY_TRAFFIC_SCHEMA))
        if weather:
            steps.append(lambda: create_daily_table(
                _t(spark, data_dir, "daily_weather_prior"), self.weather_table, DAILY_WEATHER_SCHEMA))
        run_together(*steps)


def traffic_archive(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> DataFrame:
    run_date = run_date or first_landing_date(spark, data_dir)
    archive = f"{work_dir(spark, 'traffic_archive')}/archive"
    return daily_plans.archive_traffic(spark, _t(spark, data_dir, "traffic_messages"), archive, run_date)


def weather_archive(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> DataFrame:
    run_date = run_date or first_landing_date(spark, data_dir)
    archive = f"{work_dir(spark, 'weather_archive')}/archive"
    return daily_plans.archive_weather(spark, _t(spark, data_dir, "weather_messages"), archive, run_date)


def daily_traffic_batch(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> DataFrame:
    run_date = run_date or first_landing_date(spark, data_dir)
    p = _DailyPaths(spark, data_dir, "daily_traffic_batch", weather=False)
    return daily_plans.daily_traffic_batch(
        spark, _t(spark, data_dir, "traffic_messages"), p.traffic_archive, p.traffic_table, run_date, p.staging
    )


def daily_weather_batch(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> DataFrame:
    run_date = run_date or first_landing_date(spark, data_dir)
    p = _DailyPaths(spark, data_dir, "daily_weather_batch", traffic=False)
    return daily_plans.daily_weather_batch(
        spark, _t(spark, data_dir, "weather_messages"), p.weather_archive, p.weather_table, run_date, p.staging
    )


def daily_batch(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """The nightly run for one date, by default the day before the city's current date."""
    run_date = run_date or daily_plans.yesterday()
    p = _DailyPaths(spark, data_dir, "daily_batch")
    traffic, _ = daily_plans.daily_batch(
        spark,
        _t(spark, data_dir, "traffic_messages"),
        _t(spark, data_dir, "weather_messages"),
        p.traffic_archive,
        p.weather_archive,
        p.traffic_table,
        p.weather_table,
        p.staging,
        run_date,
    )
    return traffic


def daily_backfill(
    spark: SparkSession, data_dir: str, from_date: dt.date | None = None, to_date: dt.date | None = None
) -> DataFrame:
    """Backfill every delivery date of the landed topics (or the given range)."""
    first, last = landing_dates(spark, data_dir)
    p = _DailyPaths(spark, data_dir, "daily_backfill")
    traffic, _ = daily_plans.daily_backfill(
        spark,
        _t(spark, data_dir, "traffic_messages"),
        _t(spark, data_dir, "weather_messages"),
        p.traffic_archive,
        p.weather_archive,
        p.traffic_table,
        p.weather_table,
        p.staging,
        from_date or first,
        to_date or last,
    )
    return traffic


def sensors_to_daily(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """From camera detections and weather responses to both daily tables, in the folder ``tables``."""
    sensors = (_t(spark, data_dir, name) for name in ("camera_detections", "weather_responses"))
    return chain.sensors_to_daily(spark, *sensors, tables or work_dir(spark, "sensors"), work_dir(spark, "sensors_staging"))


def serving_restore(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Restore the serving tables as of the last delivery; returns live traffic with where each row came from."""
    tables = tables or work_dir(spark, "serving_restore")
    messages = {t: _t(spark, data_dir, f"{t}_messages") for t in restore.ARCHIVES}
    now = max(t for m in messages.values() if (t := m.agg(F.max("broker_time")).first()[0]))
    restore.archive_until(messages, tables, now.date())
    kept = {t: restore.still_kept(m, now) for t, m in messages.items()}
    restore.restore_serving(spark, kept, tables)
    live = live_streams.read_live_traffic(spark, f"{tables}/live/traffic", with_extras=True)
    from_topic = live.join(kept["traffic"].select("msg_id", F.lit("topic").alias("source")), "msg_id", "left")
    return from_topic.fillna("archive", "source").select(*LIVE_TRAFFIC_SCHEMA.names, "source")


def nightly_catch_up(spark: SparkSession, data_dir: str, tables: str | None = None, midnight: dt.date | None = None) -> DataFrame:
    """Nightly runs on lasting tables in the folder ``tables``: that of one ``midnight``, or all that are due.

    Returns the daily traffic table afterwards.
    """
    tables = tables or work_dir(spark, "nightly")
    messages = {t: _t(spark, data_dir, f"{t}_messages") for t in nightly.TOPICS}
    nightly.create_tables(spark, tables, {t: _t(spark, data_dir, f"daily_{t}_prior") for t in nightly.TOPICS})
    for night in [midnight] if midnight else nightly.due_midnights(spark, messages, tables):
        nightly.run_night(spark, messages, tables, night, work_dir(spark, "nightly_staging"))
    return nightly.read_table(spark, tables, "traffic")


# -- streams ----------------------------------------------------------------------------------


class _StreamPaths:
    def __init__(self, spark: SparkSession, name: str):
        base = work_dir(spark, name)
        self.base = base
        self.traffic_live = f"{base}/live_traffic"
        self.weather_live = f"{base}/live_weather"
        self.traffic_quarantine = f"{base}/quarantine_traffic"
        self.weather_quarantine = f"{base}/quarantine_weather"
        self.traffic_checkpoint = f"{base}/checkpoints/traffic"
        self.weather_checkpoint = f"{base}/checkpoints/weather"


def _source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return landed_stream_scan(spark, table_path(data_dir, name))


def traffic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _StreamPaths(spark, "traffic_stream")
    q = live_streams.traffic_stream(
        _source(spark, data_dir, "traffic_messages"), p.traffic_live, p.traffic_quarantine, p.traffic_checkpoint, AVAILABLE_NOW
    )
    live_streams.await_all(spark, [q])
    return live_streams.read_live_traffic(spark, p.traffic_live)


def weather_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _StreamPaths(spark, "weather_stream")
    q = live_streams.weather_stream(
        _source(spark, data_dir, "weather_messages"), p.weather_live, p.weather_quarantine, p.weather_checkpoint, AVAILABLE_NOW
    )
    live_streams.await_all(spark, [q])
    return live_streams.read_live_weather(spark, p.weather_live)


def _deliver(spark: SparkSession, data_dir: str, name: str, landing: str, part: int, parts: int) -> None:
    """Add one share of a topic's messages to a landing folder, as one more delivery."""
    share = F.pmod(F.xxhash64("msg_id"), F.lit(parts)) == part
    _t(spark, data_dir, name).where(share).write.mode("append").parquet(landing)


def stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop both streams inside a micro-batch, then start them again; each resumes from its checkpoint."""
    p = _StreamPaths(spark, "stream_restart")
    topics = {name: f"{p.base}/landing/{name}" for name in ("traffic_messages", "weather_messages")}
    for part in range(3):
        run_together(*(lambda n=n, f=f: _deliver(spark, data_dir, n, f, part, 3) for n, f in topics.items()))
    # A micro-batch takes in about one delivery, so its files are read side by side.
    files = {folder: sum(n.endswith(".parquet") for n in names_in(spark, folder)) for folder in topics.values()}
    for trigger, batches in ((None, 1), (AVAILABLE_NOW, None)):
        live_streams.run_live_streams(
            spark,
            *(landed_stream_scan(spark, folder, max_files_per_trigger=-(-n // 3)) for folder, n in files.items()),
            p.traffic_live,
            p.weather_live,
            p.traffic_quarantine,
            p.weather_quarantine,
            p.traffic_checkpoint,
            p.weather_checkpoint,
            trigger,
            batches,
        )
    return live_streams.read_live_traffic(spark, p.traffic_live)


def live_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the live traffic table after each of three deliveries; returns the rows of its snapshots."""
    p = _StreamPaths(spark, "live_table_compaction")
    landing = f"{p.base}/landing"
    for part in range(3):
        _deliver(spark, data_dir, "traffic_messages", landing, part, 3)
        source = landed_stream_scan(spark, landing)
        query = live_streams.traffic_stream(source, p.traffic_live, p.traffic_quarantine, p.traffic_checkpoint, AVAILABLE_NOW)
        live_streams.await_all(spark, [query])
        live_streams.compact(spark, p.traffic_live)
    snapshots = spark.read.parquet(*snapshot_folders(spark, p.traffic_live).values())
    return conform(snapshots, LIVE_TRAFFIC_SCHEMA).withColumn("snapshot_date", F.to_date("execution_time"))


def congestion_session_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Congestion episodes maintained from the traffic stream's live table."""
    p = _StreamPaths(spark, "congestion_session_stream")
    q = live_streams.traffic_stream(
        _source(spark, data_dir, "traffic_messages"), p.traffic_live, p.traffic_quarantine, p.traffic_checkpoint, AVAILABLE_NOW
    )
    live_streams.await_all(spark, [q])
    return analytics.congestion_episodes(live_streams.read_live_traffic(spark, p.traffic_live, with_extras=True))


def _monitor(spark: SparkSession, data_dir: str, topic: str, start, name: str, read) -> DataFrame:
    base = work_dir(spark, name)
    table, checkpoint = f"{base}/table", f"{base}/checkpoint"
    started = start(_source(spark, data_dir, topic), table, checkpoint, AVAILABLE_NOW)
    live_streams.await_all(spark, started if isinstance(started, list) else [started])
    return read(spark, table)


def traffic_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _monitor(spark, data_dir, "traffic_messages", monitors.traffic_window_stream, "traffic_window_stream",
                    monitors.read_traffic_windows)


def weather_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _monitor(spark, data_dir, "weather_messages", monitors.weather_window_stream, "weather_window_stream",
                    monitors.read_weather_windows)


def street_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _monitor(spark, data_dir, "traffic_messages", monitors.street_activity_stream, "street_activity_stream",
                    lambda s, t: monitors.read_keyed_table(s, t, ["street"]))


def weather_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _monitor(spark, data_dir, "weather_messages", monitors.weather_alert_stream, "weather_alert_stream",
                    lambda s, t: s.read.parquet(t))


def wet_congestion_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warnings of heavy traffic in the rain, from both topics."""
    base = work_dir(spark, "wet_congestion_stream")
    sources = (_source(spark, data_dir, f"{t}_messages") for t in ("traffic", "weather"))
    query = wet.wet_congestion_stream(*sources, f"{base}/table", f"{base}/checkpoint", AVAILABLE_NOW)
    live_streams.await_all(spark, [query])
    return wet.read_wet_congestion(spark, f"{base}/table")


# -- single operators ---------------------------------------------------------------------------
# Each building block of the jobs above, runnable on its own over the landed tables.


def topic_batch_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounded read of the landed traffic topic."""
    return landed_batch_scan(spark, table_path(data_dir, "traffic_messages"))


def topic_stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbounded read of the landed traffic topic, run until caught up into a Parquet sink."""
    base = work_dir(spark, "topic_stream_scan")
    q = (
        _source(spark, data_dir, "traffic_messages")
        .writeStream.format("parquet")
        .option("path", f"{base}/messages")
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    live_streams.await_all(spark, [q])
    return spark.read.parquet(f"{base}/messages")


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every frame's counts as a traffic message, publish it unkeyed, and read the topic back."""
    target = f"{work_dir(spark, 'topic_publish')}/traffic_data"
    ingest_plans.publish(ingest_plans.traffic_ingest(_t(spark, data_dir, "camera_detections")), target)
    return spark.read.parquet(target)


def traffic_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every traffic message decoded with the declared schema (renamed columns), valid or not."""
    return decode_traffic(_t(spark, data_dir, "traffic_messages"))


def weather_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weather message decoded with the declared schema (renamed columns), valid or not."""
    return decode_weather(_t(spark, data_dir, "weather_messages"))


def run_day_filter(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Decoded traffic observations timed on one run date (the first delivery date by default)."""
    run_date = run_date or first_landing_date(spark, data_dir)
    return decode_traffic(_t(spark, data_dir, "traffic_messages")).where(day_filter(run_date))


def archive_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every observation date of the traffic topic in one partitioned write and read it back."""
    archive = f"{work_dir(spark, 'archive_write')}/archive"
    write_archive(daily_plans.traffic_archive_rows(_t(spark, data_dir, "traffic_messages")), archive)
    return read_archive(spark, archive, schema=TRAFFIC_ARCHIVE_SCHEMA).select(daily_plans.TRAFFIC_ARCHIVE_COLUMNS)


def archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every observation date, then scan only the first delivery date's partition."""
    first = first_landing_date(spark, data_dir)
    archive = f"{work_dir(spark, 'archive_scan')}/archive"
    write_archive(daily_plans.traffic_archive_rows(_t(spark, data_dir, "traffic_messages")), archive)
    return read_archive(spark, archive, [first], TRAFFIC_ARCHIVE_SCHEMA).select(daily_plans.TRAFFIC_ARCHIVE_COLUMNS)


def serving_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live traffic rows conformed to the declared live traffic serving table."""
    return conform(_live_traffic(spark, data_dir), LIVE_TRAFFIC_SCHEMA)


def _traffic_feature(spark: SparkSession, data_dir: str, *cols) -> DataFrame:
    return traffic_enrich(spark, data_dir).select("msg_id", "street", "execution_time", *cols)


def _weather_feature(spark: SparkSession, data_dir: str, *cols) -> DataFrame:
    return weather_enrich(spark, data_dir).select("msg_id", "street", "execution_time", *cols)


def density_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return _traffic_feature(spark, data_dir, "bicycle", "car", "motorcycle", "bus", "truck", "density_score")


def traffic_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return _traffic_feature(spark, data_dir, "density_score", "traffic_density")


def kelvin_to_celsius(spark: SparkSession, data_dir: str) -> DataFrame:
    return _weather_feature(spark, data_dir, "temperature", "feels_like_temperature", "temp_min", "temp_max")


def humidity_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return _weather_feature(spark, data_dir, "humidity", "humidity_level")


def thermal_comfort(spark: SparkSession, data_dir: str) -> DataFrame:
    return _weather_feature(spark, data_dir, "temperature", "thermal_comfort")


def wind_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    return _weather_feature(spark, data_dir, "wind_deg", "wind_direction")


def humidex(spark: SparkSession, data_dir: str) -> DataFrame:
    return _weather_feature(spark, data_dir, "temperature", "humidity", "humidex")


def heat_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return _weather_feature(spark, data_dir, "temperature", "humidity", "heat_index")


def execution_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return _traffic_feature(spark, data_dir, "execution_hour")


def part_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return _traffic_feature(spark, data_dir, "part_of_day")


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _traffic_feature(spark, data_dir, "day_of_week", "day", "month", "year", "time_of_day")


def period_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date and chart label of every daily traffic row."""
    daily = _t(spark, data_dir, "daily_traffic_prior").withColumn("date", safe_date("year", "month", "day"))
    return daily.select("street", "date", "part_of_day", period_label_expr("part_of_day", "date").alias("period"))


def live_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the traffic topic into its keyed live table (the upsert sink on its own)."""
    return traffic_stream(spark, data_dir)


def daily_table_upsert(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Merge one run date's traffic rollup into the daily traffic table by key."""
    return daily_traffic_batch(spark, data_dir, run_date)


def daily_traffic_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and peak count per vehicle type, street, date and part of day over every observation."""
    return daily_traffic_rollup(spark, data_dir)


def daily_weather_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average, maximum and minimum of each weather measure per street, date and part of day."""
    return daily_weather_rollup(spark, data_dir)


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both streams in one session, resumed from their own checkpoints."""
    return stream_restart(spark, data_dir)


def traffic_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded traffic messages under their stored names: ``traffic light`` and ``stop sign`` become
    ``traffic_light`` and ``stop_sign``."""
    return decode_traffic(_t(spark, data_dir, "traffic_messages")).select(
        "msg_id", "street", "traffic_light", "stop_sign", "execution_time"
    )


def weather_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded weather messages under their stored names: ``main``, ``description``, ``temp`` and
    ``feels_like`` become ``weather_main``, ``weather_description``, ``temperature`` and
    ``feels_like_temperature`` (still in Kelvin here)."""
    return decode_weather(_t(spark, data_dir, "weather_messages")).select(
        "msg_id", "street", "weather_main", "weather_description", "temperature", "feels_like_temperature", "execution_time"
    )
