"""Dashboard queries over the live and daily serving tables.

Each function returns the lazy DataFrame behind one panel or backend call; the
caller collects it.  Street parameters match exactly: no trimming or case
folding, so the filter is a plain equality that reaches the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetlens.functions.calendar import part_of_day, part_of_day_order, period_label, safe_date, wall_time_literal
from streetlens.operators.enrich import latest_per_key
from streetlens.sources.schemas import VEHICLE_CLASSES

LIVE_TRAFFIC_FEED = ["street", "execution_time", "bicycle", "bus", "car", "motorcycle", "truck"]
RECENT_WINDOW_MINUTES = 10
DEFAULT_ZONE = "Asia/Ho_Chi_Minh"


def _street(df: DataFrame, street: str | None) -> DataFrame:
    return df if street is None else df.where(F.col("street") == F.lit(street))


def live_traffic(live: DataFrame, street: str | None = None) -> DataFrame:
    """Live vehicle counts for one street, or for all streets when ``street`` is None."""
    return _street(live, street).select(LIVE_TRAFFIC_FEED)


def live_weather(live: DataFrame, street: str, columns: list[str]) -> DataFrame:
    """Every live weather row and column of one street."""
    return _street(live, street).select(columns)


def traffic_history(daily: DataFrame, street: str) -> DataFrame:
    """All daily traffic rollup rows of one street."""
    return _street(daily, street)


def weather_history(daily: DataFrame, street: str) -> DataFrame:
    """All daily weather rollup rows of one street."""
    return _street(daily, street)


def current_weather(live: DataFrame, street: str) -> DataFrame:
    """A street's newest live weather row, formatted for display.

    The description is title-cased word by word; wind speed is rounded to one
    decimal and temperature, pressure, humidex and heat index to two, half to
    even.
    """
    newest = latest_per_key(_street(live, street), ["street"], ["execution_time"])
    return newest.select(
        "street",
        "execution_time",
        F.initcap("weather_description").alias("weather_description"),
        F.bround(F.col("temperature").cast("double"), 2).alias("temperature"),
        "humidity",
        "wind_direction",
        F.bround(F.col("wind_speed").cast("double"), 1).alias("wind_speed"),
        F.bround(F.col("pressure").cast("double"), 2).alias("pressure"),
        F.bround(F.col("humidex").cast("double"), 2).alias("humidex"),
        F.bround(F.col("heat_index").cast("double"), 2).alias("heat_index"),
    )


def local_now(zone: str = DEFAULT_ZONE) -> dt.datetime:
    """The current wall-clock time in ``zone``, cut to whole seconds, without zone."""
    from zoneinfo import ZoneInfo

    return dt.datetime.now(ZoneInfo(zone)).replace(tzinfo=None, microsecond=0)


def recent_traffic(live: DataFrame, street: str, as_of: dt.datetime | Column | None = None) -> DataFrame:
    """A street's counts from ``as_of`` minus ten minutes onward, ordered by time.

    Exactly ten minutes old is kept and there is no upper bound, so rows after
    ``as_of`` stay.  ``as_of`` defaults to the current local time of the city.
    """
    if as_of is None:
        as_of = local_now()
    as_of_col = as_of.cast("timestamp_ntz") if isinstance(as_of, Column) else wall_time_literal(as_of)
    start = as_of_col - F.expr(f"INTERVAL {RECENT_WINDOW_MINUTES} MINUTES")
    rows = _street(live, street).where(F.col("execution_time") >= start)
    return rows.select("execution_time", *VEHICLE_CLASSES).orderBy("execution_time")


def _trend(daily: DataFrame, street: str, measures: list[str]) -> DataFrame:
    rows = _street(daily, street).withColumn("date", safe_date("year", "month", "day"))
    return (
        rows.select(
            "date",
            "part_of_day",
            period_label("part_of_day", "date").alias("period"),
            *measures,
            part_of_day_order("part_of_day").alias("_part_order"),
        )
        .orderBy(F.col("date").asc_nulls_last(), "_part_order", "part_of_day")
        .drop("_part_order")
    )


def weather_trend(daily: DataFrame, street: str) -> DataFrame:
    """Average temperature, humidex and heat index per day and part of day, labelled and ordered."""
    return _trend(daily, street, ["avg_temperature", "avg_humidex", "avg_heat_index"])


def traffic_trend(daily: DataFrame, street: str) -> DataFrame:
    """The five per-observation means per day and part of day, labelled and ordered."""
    return _trend(daily, street, [f"{v}_per_observation" for v in VEHICLE_CLASSES])


def _up_to_now(daily: DataFrame, live: DataFrame, means: dict[str, str]) -> DataFrame:
    """Daily rows, then the means of live rows dated after the last of them."""
    key = ["street", "obs_date", "part_of_day"]
    rolled = daily.withColumn("obs_date", safe_date("year", "month", "day")).where("obs_date is not null").select(*key, *means)
    last = rolled.agg(F.max("obs_date")).first()[0]
    if last is not None:
        live = live.where(F.col("execution_time") >= wall_time_literal(dt.datetime.combine(last + dt.timedelta(days=1), dt.time())))
    dated = live.groupBy("street", F.to_date("execution_time").alias("obs_date"), part_of_day("execution_time").alias("part_of_day"))
    return rolled.union(dated.agg(*(F.avg(of).cast("float").alias(name) for name, of in means.items())))


def trend_up_to_now(daily_traffic: DataFrame, daily_weather: DataFrame, live_traffic: DataFrame, live_weather: DataFrame) -> DataFrame:
    """Traffic and weather means per street, date and part of day, from the daily tables as far as
    they reach and from the live tables after that."""
    traffic = _up_to_now(daily_traffic, live_traffic, {f"{v}_per_observation": v for v in VEHICLE_CLASSES})
    weather = _up_to_now(daily_weather, live_weather, {f"avg_{m}": m for m in ("temperature", "humidex", "heat_index")})
    # Each side has one row per key, so grouping both puts them side by side with one shuffle.
    both = traffic.unionByName(weather, allowMissingColumns=True)
    return both.groupBy("street", "obs_date", "part_of_day").agg(*(F.max(c).alias(c) for c in both.columns[3:]))


def vehicle_mix(live: DataFrame, street: str) -> DataFrame:
    """Total and share of each of the five vehicle types in a street's live traffic.

    Always five rows.  Only the five vehicle columns enter the sums; the share
    is null when all totals are zero.
    """
    totals = _street(live, street).agg(
        *[F.coalesce(F.sum(v), F.lit(0)).cast("bigint").alias(v) for v in VEHICLE_CLASSES]
    )
    stacked = totals.select(
        F.inline(
            F.array(*[F.struct(F.lit(v).alias("vehicle"), F.col(v).alias("total")) for v in VEHICLE_CLASSES])
        ),
        sum((F.col(v) for v in VEHICLE_CLASSES), F.lit(0)).alias("_all"),
    )
    return stacked.select(
        "vehicle", "total", F.try_divide(F.col("total").cast("double"), F.col("_all")).alias("share")
    )


def street_comparison(live: DataFrame) -> DataFrame:
    """Mean count of each vehicle type per street over all live traffic."""
    return live.groupBy("street").agg(*[F.avg(v).alias(v) for v in VEHICLE_CLASSES])


def location_lookup(live: DataFrame, locations: DataFrame) -> DataFrame:
    """Each live traffic row with its location's display name, coordinates and camera.

    ``locations`` is a dimension of one row per camera.  No broadcast is forced:
    Spark broadcasts it when its measured size is under the broadcast threshold
    and falls back to a shuffle join when a city grows past it.
    """
    dim = locations.select("street", "display_name", "lat", "lon", "camera_url")
    return live.select("street", "execution_time").join(dim, on="street", how="left").select(
        "street", "execution_time", "display_name", "lat", "lon", "camera_url"
    )


def current_traffic(live: DataFrame) -> DataFrame:
    """The newest live traffic row of every street."""
    newest = latest_per_key(live, ["street"], ["execution_time"])
    return newest.select("street", "execution_time", *VEHICLE_CLASSES, "traffic_density")


def city_snapshot(locations: DataFrame, live_traffic_rows: DataFrame, live_weather_rows: DataFrame) -> DataFrame:
    """One row per location with its latest traffic density and latest weather."""
    t = latest_per_key(live_traffic_rows, ["street"], ["execution_time"]).select(
        "street", F.col("execution_time").alias("traffic_time"), "traffic_density"
    )
    w = latest_per_key(live_weather_rows, ["street"], ["execution_time"]).select(
        "street",
        F.col("execution_time").alias("weather_time"),
        "temperature",
        "thermal_comfort",
        "weather_main",
    )
    base = locations.select("street", "display_name", "lat", "lon")
    return base.join(t, "street", "left").join(w, "street", "left").select(
        "street",
        "display_name",
        "lat",
        "lon",
        "traffic_time",
        "traffic_density",
        "weather_time",
        "temperature",
        "thermal_comfort",
        "weather_main",
    )


# DuckDB statements of the dashboard queries, for cross-checking.  ``lt`` and
# ``lw`` are the live tables; the street parameter is the first location id.
def _serving_sql() -> dict[str, str]:
    from streetlens.operators.enrich import LIVE_TRAFFIC_SQL, LIVE_WEATHER_SQL
    from streetlens.sources.sqltext import with_ctes

    first = "(SELECT min(street) FROM locations)"
    live = [("lt", LIVE_TRAFFIC_SQL), ("lw", LIVE_WEATHER_SQL)]
    part_order = (
        "CASE part_of_day WHEN 'night' THEN 0 WHEN 'morning' THEN 1 WHEN 'afternoon' THEN 2 "
        "WHEN 'evening' THEN 3 ELSE 4 END"
    )
    trend = (
        "SELECT TRY(make_date(year, month, day)) AS date, part_of_day, "
        "concat_ws(' ', part_of_day, strftime(TRY(make_date(year, month, day)), '%d-%m-%Y')) AS period, {cols} "
        f"FROM {{table}} WHERE street = {first} ORDER BY date NULLS LAST, {part_order}, part_of_day"
    )
    weather_cols = (
        "street, weather_main, weather_description, temperature, feels_like_temperature, temp_min, temp_max, "
        "pressure, humidity, wind_speed, wind_deg, execution_time, humidity_level, thermal_comfort, wind_direction, "
        "humidex, heat_index, execution_hour"
    )
    initcap = (
        "array_to_string(list_transform(string_split(weather_description, ' '), "
        "lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' ')"
    )
    mix = " UNION ALL ".join(
        f"SELECT '{v}' AS vehicle, CAST(coalesce(sum({v}), 0) AS BIGINT) AS total FROM lt WHERE street = {first}"
        for v in VEHICLE_CLASSES
    )
    return {
        "live_traffic": with_ctes(live, "SELECT street, execution_time, bicycle, bus, car, motorcycle, truck FROM lt"),
        "live_weather": with_ctes(live, f"SELECT {weather_cols} FROM lw WHERE street = {first}"),
        "traffic_history": f"SELECT * FROM daily_traffic_prior WHERE street = {first}",
        "weather_history": f"SELECT * FROM daily_weather_prior WHERE street = {first}",
        "current_weather": with_ctes(
            live,
            f"SELECT street, execution_time, CASE WHEN weather_description IS NULL THEN NULL ELSE {initcap} END "
            "AS weather_description, round_even(CAST(temperature AS DOUBLE), 2) AS temperature, humidity, "
            "wind_direction, round_even(CAST(wind_speed AS DOUBLE), 1) AS wind_speed, "
            "round_even(CAST(pressure AS DOUBLE), 2) AS pressure, round_even(CAST(humidex AS DOUBLE), 2) AS humidex, "
            f"round_even(CAST(heat_index AS DOUBLE), 2) AS heat_index FROM lw WHERE street = {first} "
            "QUALIFY row_number() OVER (PARTITION BY street ORDER BY execution_time DESC) = 1",
        ),
        "recent_traffic": with_ctes(
            live,
            f"SELECT execution_time, bicycle, car, motorcycle, bus, truck FROM lt WHERE street = {first} AND "
            # The city's clock is seven hours ahead of UTC all year.
            "execution_time >= date_trunc('second', make_timestamp(epoch_us(now()) + 25200000000)) - INTERVAL 10 MINUTE "
            "ORDER BY execution_time",
        ),
        "weather_trend": trend.format(cols="avg_temperature, avg_humidex, avg_heat_index", table="daily_weather_prior"),
        "traffic_trend": trend.format(
            cols=", ".join(f"{v}_per_observation" for v in VEHICLE_CLASSES), table="daily_traffic_prior"
        ),
        "vehicle_mix": with_ctes(
            live + [("m", mix)],
            "SELECT vehicle, total, CASE WHEN sum(total) OVER () = 0 THEN NULL "
            "ELSE CAST(total AS DOUBLE) / sum(total) OVER () END AS share FROM m",
        ),
        "street_comparison": with_ctes(
            live, "SELECT street, " + ", ".join(f"avg({v}) AS {v}" for v in VEHICLE_CLASSES) + " FROM lt GROUP BY street"
        ),
        "location_lookup": with_ctes(
            live,
            "SELECT lt.street, lt.execution_time, l.display_name, l.lat, l.lon, l.camera_url "
            "FROM lt LEFT JOIN locations l ON lt.street = l.street",
        ),
        "current_traffic": with_ctes(
            live,
            "SELECT street, execution_time, bicycle, car, motorcycle, bus, truck, traffic_density FROM lt "
            "QUALIFY row_number() OVER (PARTITION BY street ORDER BY execution_time DESC) = 1",
        ),
        "city_snapshot": with_ctes(
            live
            + [
                ("t", "SELECT street, execution_time AS traffic_time, traffic_density FROM lt QUALIFY row_number() "
                      "OVER (PARTITION BY street ORDER BY execution_time DESC) = 1"),
                ("w", "SELECT street, execution_time AS weather_time, temperature, thermal_comfort, weather_main FROM lw "
                      "QUALIFY row_number() OVER (PARTITION BY street ORDER BY execution_time DESC) = 1"),
            ],
            "SELECT l.street, l.display_name, l.lat, l.lon, t.traffic_time, t.traffic_density, w.weather_time, "
            "w.temperature, w.thermal_comfort, w.weather_main FROM locations l LEFT JOIN t ON l.street = t.street "
            "LEFT JOIN w ON l.street = w.street",
        ),
    }


SERVING_SQL = _serving_sql()
