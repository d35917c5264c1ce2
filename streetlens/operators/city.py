"""City-wide reports: the weekly report by street, district and city, and how congestion spreads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streetlens.functions.calendar import seconds_between, wall_time_literal
from streetlens.operators.analytics import RAINY_WEATHER

EARTH_RADIUS_KM = 6371.0
WEEK_AREA = ["week_start", "level", "area"]


def _by_area(per_street: DataFrame, locations: DataFrame) -> DataFrame:
    """Each row once for its street, once for its district, if known, and once for the city."""
    area = lambda level, name: F.struct(F.lit(level).alias("level"), name.alias("area"))
    areas = F.array(area("street", F.col("street")), area("district", F.col("district")), area("city", F.lit("all")))
    placed = per_street.join(locations.select("street", "district"), "street", "left")
    return placed.select("*", F.inline(areas)).where("area is not null")


def weekly_city_report(live_traffic: DataFrame, live_weather: DataFrame, locations: DataFrame) -> DataFrame:
    """Traffic level, peak hour, change from the week before and weather per week and area.

    ``level`` is ``street``, ``district`` or ``city`` (``area`` is then ``all``).  The live
    tables are summed per street and hour of day first; districts and the city add up
    these sums, so no row of the live tables is counted or moved more than once.
    """
    week = F.trunc(F.to_date("execution_time"), "week").alias("week_start")
    hourly = live_traffic.groupBy(week, "street", F.col("execution_hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("density_score").alias("score"),
        F.count("density_score").alias("scored"),
        F.count_if(F.col("traffic_density") == "high").alias("high"),
    )
    sums = [F.sum(c).alias(c) for c in ("rows", "score", "scored", "high")]
    hours = _by_area(hourly, locations).groupBy(*WEEK_AREA, "hour").agg(*sums)
    # The greatest mean first, then the earliest hour; hours without a score don't take part.
    busiest = F.when(F.col("scored") > 0, F.struct(F.col("score") / F.col("scored"), -F.col("hour")))
    traffic = hours.groupBy(*WEEK_AREA).agg(*sums, F.max_by("hour", busiest).cast("int").alias("peak_hour"))
    traffic = traffic.withColumn("avg_score", F.try_divide("score", "scored"))
    weeks = Window.partitionBy("level", "area").orderBy(F.unix_date("week_start")).rangeBetween(-7, -7)
    traffic = traffic.withColumn("score_change", F.col("avg_score") - F.max("avg_score").over(weeks))

    skies = live_weather.groupBy(week, "street").agg(
        F.count(F.lit(1)).alias("reports"),
        F.sum(F.col("temperature").cast("double")).alias("warmth"),
        F.count("temperature").alias("measured"),
        F.count_if(F.col("weather_main").isin(RAINY_WEATHER)).alias("rainy"),
    )
    weather = _by_area(skies, locations).groupBy(*WEEK_AREA).agg(
        F.try_divide(F.sum("warmth"), F.sum("measured")).alias("avg_temperature"),
        F.try_divide(F.sum("rainy"), F.sum("reports")).alias("rain_share"),
    )
    return traffic.join(weather, WEEK_AREA, "left").select(
        *WEEK_AREA,
        F.col("rows").alias("observations"),
        "avg_score",
        (F.col("high") / F.col("rows")).alias("high_share"),
        "peak_hour",
        "score_change",
        "avg_temperature",
        "rain_share",
    )


def neighbours(locations: DataFrame, radius_km: float) -> DataFrame:
    """Ordered pairs of different locations at most ``radius_km`` apart along the surface.

    Places are put in cubes as wide as the radius.  The straight line between two places is
    never longer than the way along the surface, so neighbours lie in the same cube or in
    cubes that touch, at the poles and the date line too, and no other pairs are formed.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    on_earth = F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    width = max(radius_km, 0.001) / EARTH_RADIUS_KM
    cube = [F.floor(x / F.lit(width)) for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]
    placed = locations.where(on_earth).select("street", lat.alias("lat"), lon.alias("lon"), *(c.alias(n) for c, n in zip(cube, "xyz")))
    around = placed.select(F.col("street").alias("to_street"), F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"), "x", "y", "z")
    for axis in "xyz":
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    half = lambda a, b: F.pow(F.sin((F.col(b) - F.col(a)) / 2), 2)
    chord = half("lat", "to_lat") + F.cos("lat") * F.cos("to_lat") * half("lon", "to_lon")
    distance = F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.sqrt(chord), F.lit(1.0)))
    pairs = placed.join(around, ["x", "y", "z"]).where(F.col("street") != F.col("to_street"))
    return pairs.select(F.col("street").alias("from_street"), "to_street", distance.alias("distance_km")).where(
        F.col("distance_km") <= radius_km
    )


def congestion_spread(episodes: DataFrame, locations: DataFrame, radius_km: float = 2.0, lag_minutes: int = 30) -> DataFrame:
    """How often congestion of a street is followed, or preceded, by congestion of a neighbour.

    Time is cut into slots as long as the lag.  An episode is followed if the neighbour's
    last start in the same slot is later, or its first start in the next slot is near
    enough; before it, the other way round.  So one summary row per street and slot
    answers for any number of episodes, and episodes are never paired with each other.
    """
    lag = lag_minutes * 60
    since = seconds_between(wall_time_literal(dt.date(1970, 1, 1)), "episode_start")
    starts = episodes.select("street", since.alias("start")).withColumn("slot", F.floor(F.col("start") / max(lag, 1)))
    ends = starts.groupBy("street", "slot").agg(F.min("start").alias("first"), F.max("start").alias("last"))
    seen_from = F.explode(F.array(*(F.lit(n) for n in (-1, 0, 1))))
    at = lambda shift, c: F.max(F.when(F.col("shift") == shift, F.col(c)))
    near = (
        ends.select("*", seen_from.alias("shift"))
        .groupBy(F.col("street").alias("to_street"), (F.col("slot") + F.col("shift")).alias("slot"))
        .agg(at(-1, "first").alias("next_first"), at(0, "first").alias("first"), at(0, "last").alias("last"), at(1, "last").alias("previous_last"))
    )
    start = F.col("start")
    followed = (F.col("last") > start) | (F.col("next_first") <= start + lag)
    preceded = (F.col("first") < start) | (F.col("previous_last") >= start - lag)
    from_each = starts.withColumnRenamed("street", "from_street").join(neighbours(locations, radius_km), "from_street")
    return (
        from_each.join(near, ["to_street", "slot"], "left")
        .groupBy("from_street", "to_street", "distance_km")
        .agg(
            F.count(F.lit(1)).alias("episodes"),
            F.count_if(followed).alias("followed"),
            F.count_if(preceded).alias("preceded"),
        )
        .withColumn("followed_share", F.col("followed") / F.col("episodes"))
    )


# DuckDB statements of both reports, for cross-checking.
def _city_sql() -> dict[str, str]:
    from streetlens.operators.analytics import ANALYTICS_SQL
    from streetlens.operators.enrich import LIVE_TRAFFIC_SQL, LIVE_WEATHER_SQL

    rainy = ", ".join(f"'{w}'" for w in RAINY_WEATHER)

    def areas(live: str) -> str:
        week = "CAST(date_trunc('week', execution_time) AS DATE) AS week_start"
        return (
            f"SELECT {week}, 'street' AS level, street AS area, l.* FROM ({live}) l "
            f"UNION ALL SELECT {week}, 'city', 'all', l.* FROM ({live}) l "
            f"UNION ALL SELECT {week}, 'district', district, l.* FROM ({live}) l JOIN locations USING (street) WHERE district IS NOT NULL"
        )

    return {
        "weekly_city_report": (
            f"WITH t AS MATERIALIZED ({areas(LIVE_TRAFFIC_SQL)}), w AS ({areas(LIVE_WEATHER_SQL)}), "
            "g AS (SELECT week_start, level, area, count(*) AS observations, avg(density_score) AS avg_score, "
            "avg(CASE WHEN traffic_density = 'high' THEN 1e0 ELSE 0e0 END) AS high_share FROM t GROUP BY ALL), "
            "h AS (SELECT week_start, level, area, execution_hour AS peak_hour, row_number() OVER (PARTITION BY week_start, "
            "level, area ORDER BY avg(density_score) DESC, execution_hour) AS place FROM t WHERE density_score IS NOT NULL "
            "GROUP BY week_start, level, area, execution_hour), "
            "s AS (SELECT week_start, level, area, avg(CAST(temperature AS DOUBLE)) AS avg_temperature, "
            f"avg(CASE WHEN weather_main IN ({rainy}) THEN 1e0 ELSE 0e0 END) AS rain_share FROM w GROUP BY ALL) "
            "SELECT g.week_start, g.level, g.area, g.observations, g.avg_score, g.high_share, h.peak_hour, "
            "g.avg_score - b.avg_score AS score_change, s.avg_temperature, s.rain_share FROM g "
            "LEFT JOIN h ON h.place = 1 AND (h.week_start, h.level, h.area) = (g.week_start, g.level, g.area) "
            "LEFT JOIN g b ON (b.week_start + 7, b.level, b.area) = (g.week_start, g.level, g.area) "
            "LEFT JOIN s ON (s.week_start, s.level, s.area) = (g.week_start, g.level, g.area)"
        ),
        "congestion_spread": (
            f"WITH e AS MATERIALIZED ({ANALYTICS_SQL['congestion_episodes']}), "
            "l AS (SELECT street, radians(lat) AS lat, radians(lon) AS lon FROM locations WHERE lat BETWEEN -90 AND 90 AND "
            "lon BETWEEN -180 AND 180), "
            f"n AS (SELECT a.street AS from_street, b.street AS to_street, {2 * EARTH_RADIUS_KM} * asin(least(1e0, sqrt("
            "pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) AS distance_km "
            "FROM l a JOIN l b ON a.street <> b.street), "
            "p AS (SELECT from_street, to_street, distance_km, "
            "EXISTS (FROM e o WHERE o.street = to_street AND o.episode_start > e.episode_start AND "
            "o.episode_start <= e.episode_start + INTERVAL 30 MINUTE) AS f, "
            "EXISTS (FROM e o WHERE o.street = to_street AND o.episode_start < e.episode_start AND "
            "o.episode_start >= e.episode_start - INTERVAL 30 MINUTE) AS b FROM n JOIN e ON e.street = from_street WHERE distance_km <= 2) "
            "SELECT from_street, to_street, distance_km, count(*) AS episodes, count_if(f) AS followed, count_if(b) AS preceded, "
            "count_if(f) / count(*) AS followed_share FROM p GROUP BY ALL"
        ),
    }


CITY_SQL = _city_sql()
