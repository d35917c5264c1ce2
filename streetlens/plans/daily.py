"""The nightly batch: archive a day's observations, roll them up and merge them into the daily tables.

Every step raises on failure; nothing is reported as done after a failed read
or write.  Rerunning a date rewrites the same archive partition and replaces
the same daily-table keys, so it changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetlens.functions.calendar import wall_time_literal
from streetlens.operators.enrich import traffic_features, weather_features
from streetlens.operators.rollups import daily_traffic, daily_weather
from streetlens.plans.parallel import run_together
from streetlens.sources.archive import read_archive, replace_archive_dates, write_archive_day
from streetlens.sources.daily import merge_daily_table, read_daily_table
from streetlens.sources.messages import decode_traffic, decode_weather
from streetlens.sources.schemas import (
    DAILY_TRAFFIC_SCHEMA,
    DAILY_WEATHER_SCHEMA,
    TRAFFIC_ARCHIVE_SCHEMA,
    WEATHER_ARCHIVE_SCHEMA,
)

TRAFFIC_ARCHIVE_COLUMNS = [
    "street",
    "bicycle",
    "car",
    "motorcycle",
    "bus",
    "truck",
    "traffic_light",
    "stop_sign",
    "execution_time",
    "traffic_density",
    "part_of_day",
    "day_of_week",
    "time_of_day",
    "day",
    "month",
    "year",
]

WEATHER_ARCHIVE_COLUMNS = [
    "street",
    "weather_main",
    "weather_description",
    "temperature",
    "feels_like_temperature",
    "temp_min",
    "temp_max",
    "pressure",
    "humidity",
    "wind_speed",
    "wind_deg",
    "execution_time",
    "humidity_level",
    "thermal_comfort",
    "wind_direction",
    "humidex",
    "heat_index",
    "part_of_day",
    "day_of_week",
    "time_of_day",
    "day",
    "month",
    "year",
]

DEFAULT_ZONE = "Asia/Ho_Chi_Minh"


def _date_range(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def _range_filter(first: dt.date, last: dt.date):
    start = dt.datetime.combine(first, dt.time())
    end = dt.datetime.combine(last + dt.timedelta(days=1), dt.time())
    t = F.col("execution_time")
    return (t >= wall_time_literal(start)) & (t < wall_time_literal(end))


def traffic_archive_rows(
    messages: DataFrame, first: dt.date | None = None, last: dt.date | None = None, keep: list[str] | None = None
) -> DataFrame:
    """Decoded, enriched traffic observations timed within the dates, or at any time; null streets kept.

    ``keep`` names further message columns to carry along.
    """
    timed = _range_filter(first, last or first) if first else F.col("execution_time").isNotNull()
    decoded = decode_traffic(messages).where(F.col("is_object") & timed)
    return traffic_features(decoded).select(*TRAFFIC_ARCHIVE_COLUMNS, *(keep or []))


def weather_archive_rows(
    messages: DataFrame, first: dt.date | None = None, last: dt.date | None = None, keep: list[str] | None = None
) -> DataFrame:
    """Decoded weather observations in Celsius with comfort features, timed within the dates, or at any time.

    ``keep`` names further message columns to carry along.
    """
    timed = _range_filter(first, last or first) if first else F.col("execution_time").isNotNull()
    decoded = decode_weather(messages).where(F.col("is_object") & timed)
    return weather_features(decoded).select(*WEATHER_ARCHIVE_COLUMNS, *(keep or []))


def archive_traffic(spark: SparkSession, messages: DataFrame, archive: str, run_date: dt.date) -> DataFrame:
    """Replace ``run_date``'s traffic archive partition and return that partition as read back."""
    write_archive_day(traffic_archive_rows(messages, run_date), archive, run_date)
    return read_archive(spark, archive, [run_date], TRAFFIC_ARCHIVE_SCHEMA).select(TRAFFIC_ARCHIVE_COLUMNS)


def archive_weather(spark: SparkSession, messages: DataFrame, archive: str, run_date: dt.date) -> DataFrame:
    """Replace ``run_date``'s weather archive partition and return that partition as read back."""
    write_archive_day(weather_archive_rows(messages, run_date), archive, run_date)
    return read_archive(spark, archive, [run_date], WEATHER_ARCHIVE_SCHEMA).select(WEATHER_ARCHIVE_COLUMNS)


def rollup_traffic_into(
    spark: SparkSession, archive: str, dates: list[dt.date], table: str, staging: str
) -> DataFrame:
    """Roll up the archived dates and merge the rows into the daily traffic table."""
    rolled = daily_traffic(read_archive(spark, archive, dates, TRAFFIC_ARCHIVE_SCHEMA))
    merge_daily_table(spark, table, rolled, DAILY_TRAFFIC_SCHEMA, staging)
    return read_daily_table(spark, table, DAILY_TRAFFIC_SCHEMA)


def rollup_weather_into(
    spark: SparkSession, archive: str, dates: list[dt.date], table: str, staging: str
) -> DataFrame:
    """Roll up the archived dates and merge the rows into the daily weather table."""
    rolled = daily_weather(read_archive(spark, archive, dates, WEATHER_ARCHIVE_SCHEMA))
    merge_daily_table(spark, table, rolled, DAILY_WEATHER_SCHEMA, staging)
    return read_daily_table(spark, table, DAILY_WEATHER_SCHEMA)


def daily_traffic_batch(
    spark: SparkSession, messages: DataFrame, archive: str, table: str, run_date: dt.date, staging: str
) -> DataFrame:
    """Archive ``run_date``'s traffic, roll it up from the archive and merge it into the daily table."""
    archive_traffic(spark, messages, archive, run_date)
    return rollup_traffic_into(spark, archive, [run_date], table, f"{staging}/traffic")


def daily_weather_batch(
    spark: SparkSession, messages: DataFrame, archive: str, table: str, run_date: dt.date, staging: str
) -> DataFrame:
    """Archive ``run_date``'s weather, roll it up from the archive and merge it into the daily table."""
    archive_weather(spark, messages, archive, run_date)
    return rollup_weather_into(spark, archive, [run_date], table, f"{staging}/weather")


def yesterday(zone: str = DEFAULT_ZONE) -> dt.date:
    """The day before the current local date: the day a midnight run closes."""
    from zoneinfo import ZoneInfo

    return dt.datetime.now(ZoneInfo(zone)).date() - dt.timedelta(days=1)


def daily_batch(
    spark: SparkSession,
    traffic_messages: DataFrame,
    weather_messages: DataFrame,
    traffic_archive: str,
    weather_archive: str,
    traffic_table: str,
    weather_table: str,
    staging: str,
    run_date: dt.date | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The nightly entry point: both archives first, then both rollups and merges.

    Returns the daily traffic and daily weather tables afterwards.
    """
    run_date = run_date or yesterday()
    run_together(
        lambda: archive_traffic(spark, traffic_messages, traffic_archive, run_date),
        lambda: archive_weather(spark, weather_messages, weather_archive, run_date),
    )
    t, w = run_together(
        lambda: rollup_traffic_into(spark, traffic_archive, [run_date], traffic_table, f"{staging}/traffic"),
        lambda: rollup_weather_into(spark, weather_archive, [run_date], weather_table, f"{staging}/weather"),
    )
    return t, w


def daily_backfill(
    spark: SparkSession,
    traffic_messages: DataFrame,
    weather_messages: DataFrame,
    traffic_archive: str,
    weather_archive: str,
    traffic_table: str,
    weather_table: str,
    staging: str,
    from_date: dt.date,
    to_date: dt.date,
) -> tuple[DataFrame, DataFrame]:
    """The daily batch for every date in ``[from_date, to_date]`` as one job per step.

    Each topic is decoded once for the whole range and written with a dynamic
    partition overwrite, then the range is rolled up in one aggregation and
    merged in one pass.  The result equals running the daily batch date by
    date: rollup keys never span dates, and the merge replaces exactly the keys
    produced.
    """
    dates = _date_range(from_date, to_date)

    run_together(
        lambda: replace_archive_dates(
            traffic_archive_rows(traffic_messages, from_date, to_date), traffic_archive, dates, TRAFFIC_ARCHIVE_SCHEMA
        ),
        lambda: replace_archive_dates(
            weather_archive_rows(weather_messages, from_date, to_date), weather_archive, dates, WEATHER_ARCHIVE_SCHEMA
        ),
    )
    t, w = run_together(
        lambda: rollup_traffic_into(spark, traffic_archive, dates, traffic_table, f"{staging}/traffic"),
        lambda: rollup_weather_into(spark, weather_archive, dates, weather_table, f"{staging}/weather"),
    )
    return t, w


# DuckDB statements of the archives and daily-table merges, for cross-checking.
# Run dates are those the jobs default to: the first delivery date for one-day
# runs, yesterday for the nightly run, and every delivery date for the backfill.
def _daily_sql() -> dict[str, str]:
    from streetlens.operators.enrich import _duckdb_calendar, _duckdb_traffic_features, _duckdb_weather_features
    from streetlens.operators.rollups import _traffic_rollup_select, _weather_rollup_select
    from streetlens.sources.messages import DECODED_TRAFFIC_SQL, DECODED_WEATHER_SQL
    from streetlens.sources.sqltext import with_ctes

    first = "(SELECT min(CAST(broker_time AS DATE)) FROM traffic_messages)"
    last = "(SELECT max(CAST(broker_time AS DATE)) FROM traffic_messages)"

    def in_dates(lo: str, hi: str) -> str:
        return f"CAST(execution_time AS DATE) BETWEEN {lo} AND {hi}"

    def traffic_rows(lo: str, hi: str) -> str:
        return (
            "SELECT " + ", ".join(TRAFFIC_ARCHIVE_COLUMNS) + " FROM (SELECT *, "
            f"{_duckdb_traffic_features()}, {_duckdb_calendar()} FROM ({DECODED_TRAFFIC_SQL}) "
            f"WHERE is_object AND {in_dates(lo, hi)})"
        )

    def weather_rows(lo: str, hi: str) -> str:
        return (
            "SELECT " + ", ".join(WEATHER_ARCHIVE_COLUMNS) + " FROM (SELECT * EXCLUDE (temp_min, temp_max), "
            f"{_duckdb_weather_features()}, {_duckdb_calendar()} FROM ({DECODED_WEATHER_SQL}) "
            f"WHERE is_object AND {in_dates(lo, hi)})"
        )

    def merged(prior: str, new: str) -> str:
        key = "year, month, day, street, part_of_day"
        return with_ctes(
            [("n", new)],
            f"SELECT * FROM {prior} WHERE ({key}) NOT IN (SELECT ({key}) FROM n) UNION ALL SELECT * FROM n",
        )

    def traffic_merge(lo: str, hi: str) -> str:
        return merged("daily_traffic_prior", _traffic_rollup_select(traffic_rows(lo, hi)))

    def weather_merge(lo: str, hi: str) -> str:
        return merged("daily_weather_prior", _weather_rollup_select(weather_rows(lo, hi)))

    # The city's clock is seven hours ahead of UTC all year.
    nightly = "(make_timestamp(epoch_us(now()) + 25200000000)::DATE - 1)"
    return {
        "traffic_archive": traffic_rows(first, first),
        "weather_archive": weather_rows(first, first),
        "daily_traffic_batch": traffic_merge(first, first),
        "daily_weather_batch": weather_merge(first, first),
        "daily_batch": traffic_merge(nightly, nightly),
        "daily_backfill": traffic_merge(first, last),
    }


DAILY_SQL = _daily_sql()
