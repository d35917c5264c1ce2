"""Monitoring analytics over the live tables and the daily serving tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streetlens.functions.calendar import part_of_day, safe_date, seconds_between, truncate_wall_time, weekday_name
from streetlens.operators.sequences import latest_before, previous_row, running_max
from streetlens.sources.schemas import VEHICLE_CLASSES

RAINY_WEATHER = ["Rain", "Drizzle", "Thunderstorm"]
EPISODE_GAP_SECONDS = 5 * 60
ASOF_WINDOW_SECONDS = 30 * 60
ANOMALY_MIN_ROWS = 10
ANOMALY_Z = 3.0
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _seconds_between(start: str, end: str):
    """``end - start`` in seconds with fractions, computed on zone-less wall time."""
    return seconds_between(start, end)


def _obs_date():
    return F.to_date("execution_time").alias("obs_date")


def hourly_traffic_profile(live: DataFrame) -> DataFrame:
    """Per street and hour of day: observations, mean car, motorcycle and score, share of ``high``."""
    return live.groupBy("street", F.col("execution_hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg("car").alias("avg_car"),
        F.avg("motorcycle").alias("avg_motorcycle"),
        F.avg("density_score").alias("avg_score"),
        F.avg(F.when(F.col("traffic_density") == "high", 1.0).otherwise(0.0)).alias("high_share"),
    )


def weekday_traffic_trend(live: DataFrame) -> DataFrame:
    """Mean count of each vehicle type per street and weekday (English weekday names)."""
    return live.groupBy("street", weekday_name("execution_time").alias("day_of_week")).agg(
        F.count(F.lit(1)).alias("observations"),
        *[F.avg(v).alias(v) for v in VEHICLE_CLASSES],
    )


def density_distribution(live: DataFrame) -> DataFrame:
    """Per street and day, how many live rows fell in each density level."""
    return live.groupBy("street", _obs_date()).agg(
        *[F.count_if(F.col("traffic_density") == lvl).alias(lvl) for lvl in ("low", "medium", "high")]
    )


def peak_hour_per_street(live: DataFrame) -> DataFrame:
    """For each street, the hour of day with the highest mean density score (ties: smallest hour)."""
    hourly = (
        live.where(F.col("density_score").isNotNull())
        .groupBy("street", F.col("execution_hour").alias("peak_hour"))
        .agg(F.avg("density_score").alias("avg_score"), F.count(F.lit(1)).alias("observations"))
    )
    w = Window.partitionBy("street").orderBy(F.col("avg_score").desc(), F.col("peak_hour").asc())
    return (
        hourly.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select("street", F.col("peak_hour").cast("int"), "avg_score", "observations")
    )


def busiest_streets_top_k(live: DataFrame, k: int = 10) -> DataFrame:
    """For every day, the ``k`` streets with the highest mean density score, ranked."""
    daily = (
        live.where(F.col("density_score").isNotNull())
        .groupBy(_obs_date(), "street")
        .agg(F.avg("density_score").alias("avg_score"), F.count(F.lit(1)).alias("observations"))
    )
    w = Window.partitionBy("obs_date").orderBy(F.col("avg_score").desc(), F.col("street").asc())
    return (
        daily.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("obs_date", "rank", "street", "avg_score", "observations")
    )


def traffic_anomalies(live: DataFrame, min_rows: int = ANOMALY_MIN_ROWS, z_limit: float = ANOMALY_Z) -> DataFrame:
    """Live rows whose score lies at least ``z_limit`` sample deviations from the street's
    mean for that hour of day.

    The baseline is a grouped aggregate (one row per street and hour) joined back
    on its key, rather than a window over each street-hour, so a busy street's
    rows never gather in one task.
    """
    scored = live.where(F.col("density_score").isNotNull())
    baseline = (
        scored.groupBy("street", "execution_hour")
        .agg(
            F.avg("density_score").alias("baseline_mean"),
            F.stddev_samp("density_score").alias("baseline_std"),
            F.count(F.lit(1)).alias("_n"),
        )
        .where((F.col("_n") >= min_rows) & (F.col("baseline_std") > 0))
        .drop("_n")
    )
    joined = scored.join(baseline, ["street", "execution_hour"], "inner")
    z = (F.col("density_score") - F.col("baseline_mean")) / F.col("baseline_std")
    return (
        joined.withColumn("z", z)
        .where(F.abs(F.col("z")) >= z_limit)
        .select(
            "street",
            "execution_time",
            F.col("density_score").alias("score"),
            "baseline_mean",
            "baseline_std",
            "z",
        )
    )


def congestion_episodes(live: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS) -> DataFrame:
    """Runs of ``high`` rows of a street with at most ``gap_seconds`` between neighbours.

    Other rows neither extend nor break an episode.  A row starts an episode
    when the previous high row of its street is missing or more than the gap
    earlier; each row then belongs to the latest start at or before it.
    """
    high = live.where(F.col("traffic_density") == "high").select("street", "execution_time", "density_score")
    prev = previous_row(high, ["street"], "execution_time", [])
    starts = prev.withColumn(
        "_start",
        F.when(
            F.col("prev_execution_time").isNull()
            | (_seconds_between("prev_execution_time", "execution_time") > gap_seconds),
            F.col("execution_time"),
        ),
    )
    tagged = running_max(starts, ["street"], "execution_time", "_start", "episode_start")
    return tagged.groupBy("street", "episode_start").agg(
        F.max("execution_time").alias("episode_end"),
        F.count(F.lit(1)).alias("observations"),
        F.max("density_score").alias("max_score"),
    ).select("street", "episode_start", "episode_end", "observations", "max_score")


def camera_outages(live: DataFrame, max_gap_minutes: float = 30) -> DataFrame:
    """Consecutive live rows of a street more than ``max_gap_minutes`` apart."""
    prev = previous_row(live.select("street", "execution_time"), ["street"], "execution_time", [])
    gap = _seconds_between("prev_execution_time", "execution_time") / F.lit(60.0)
    return (
        prev.where(F.col("prev_execution_time").isNotNull())
        .withColumn("gap_minutes", gap)
        .where(F.col("gap_minutes") > F.lit(float(max_gap_minutes)))
        .select(
            "street",
            F.col("prev_execution_time").alias("gap_start"),
            F.col("execution_time").alias("gap_end"),
            "gap_minutes",
        )
    )


def density_transitions(live: DataFrame) -> DataFrame:
    """How often a street's density moves from one level to the next between consecutive rows."""
    prev = previous_row(
        live.select("street", "execution_time", "traffic_density"), ["street"], "execution_time", ["traffic_density"]
    )
    return (
        prev.where(F.col("prev_execution_time").isNotNull())
        .groupBy(
            "street",
            F.col("prev_traffic_density").alias("from_density"),
            F.col("traffic_density").alias("to_density"),
        )
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def rain_onsets(live_weather: DataFrame) -> DataFrame:
    """Rainy live weather rows whose street's previous row is known and not rainy."""
    rows = live_weather.select("street", "execution_time", "weather_main", "weather_description")
    prev = previous_row(rows, ["street"], "execution_time", ["weather_main"])
    rainy = F.col("weather_main").isin(RAINY_WEATHER)
    prev_dry = F.col("prev_weather_main").isNotNull() & ~F.col("prev_weather_main").isin(RAINY_WEATHER)
    return prev.where(rainy & prev_dry).select(
        "street",
        "execution_time",
        F.col("prev_execution_time").alias("previous_time"),
        "weather_main",
        "weather_description",
    )


def traffic_weather_asof(
    live_traffic: DataFrame, live_weather: DataFrame, window_seconds: int = ASOF_WINDOW_SECONDS
) -> DataFrame:
    """Each live traffic row with the same street's latest live weather row from the
    preceding ``window_seconds`` (the weather time may equal the traffic time)."""
    events = live_traffic.select(
        "street", "execution_time", "traffic_density", F.col("density_score").alias("score")
    )
    lookup = live_weather.select(
        "street", F.col("execution_time").alias("weather_time"), "weather_main", "temperature", "humidity"
    )
    paired = latest_before(
        events, lookup, ["street"], "execution_time", "weather_time", ["weather_main", "temperature", "humidity"]
    )
    fresh = _seconds_between("weather_time", "execution_time") <= window_seconds
    return paired.select(
        "street",
        "execution_time",
        "traffic_density",
        "score",
        *[
            F.when(fresh, F.col(c)).alias(c)
            for c in ["weather_time", "weather_main", "temperature", "humidity"]
        ],
    )


def weather_effect_on_traffic(asof: DataFrame) -> DataFrame:
    """Traffic density under each kind of weather and part of day."""
    return (
        asof.where(F.col("weather_main").isNotNull())
        .groupBy("weather_main", part_of_day("execution_time").alias("part_of_day"))
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.avg("score").alias("avg_score"),
            F.avg(F.when(F.col("traffic_density") == "high", 1.0).otherwise(0.0)).alias("high_share"),
        )
    )


def daily_conditions(daily_traffic: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Traffic and weather rollups side by side for keys present in both tables."""
    key = ["year", "month", "day", "street", "part_of_day"]
    t = daily_traffic.select(*key, "car_per_observation", "motorcycle_per_observation")
    w = daily_weather.select(*key, "avg_temperature", "avg_humidity", "avg_heat_index")
    return t.join(w, key, "inner").select(
        *key, "car_per_observation", "motorcycle_per_observation", "avg_temperature", "avg_humidity", "avg_heat_index"
    )


def rolling_7day_traffic(daily_traffic: DataFrame, days: int = 7) -> DataFrame:
    """Per street and date: mean car count that day and its trailing ``days``-day average."""
    per_day = (
        daily_traffic.withColumn("obs_date", safe_date("year", "month", "day"))
        .groupBy("street", "obs_date")
        .agg(F.avg(F.col("car_per_observation").cast("double")).alias("car_daily"))
        .where(F.col("car_daily").isNotNull() & F.col("obs_date").isNotNull())
    )
    w = (
        Window.partitionBy("street")
        .orderBy(F.unix_date("obs_date"))
        .rangeBetween(-(days - 1), 0)
    )
    return per_day.select(
        "street",
        "obs_date",
        "car_daily",
        F.avg("car_daily").over(w).alias("car_7day"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_in_window"),
    )


def street_rank_by_day(daily_traffic: DataFrame) -> DataFrame:
    """Rank streets by mean car count within each date and part of day (ties share a rank)."""
    rows = daily_traffic.where(F.col("car_per_observation").isNotNull()).withColumn(
        "obs_date", safe_date("year", "month", "day")
    )
    w = Window.partitionBy("obs_date", "part_of_day").orderBy(F.col("car_per_observation").desc())
    return rows.select(
        "obs_date", "part_of_day", "street", "car_per_observation", F.rank().over(w).cast("int").alias("rank")
    )


def part_of_day_profile(daily_traffic: DataFrame) -> DataFrame:
    """Per street and part of day: days and the mean car and motorcycle per-observation means."""
    return daily_traffic.groupBy("street", "part_of_day").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.col("car_per_observation").cast("double")).alias("car_mean"),
        F.avg(F.col("motorcycle_per_observation").cast("double")).alias("motorcycle_mean"),
    )


def wind_rose(live_weather: DataFrame) -> DataFrame:
    """How often wind comes from each compass point per street, with mean and top speed."""
    return live_weather.groupBy("street", "wind_direction").agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg(F.col("wind_speed").cast("double")).alias("avg_wind_speed"),
        F.max("wind_speed").alias("max_wind_speed"),
    )


def comfort_summary(live_weather: DataFrame) -> DataFrame:
    """Per street and day, live weather rows in each thermal comfort and humidity level."""
    return live_weather.groupBy("street", _obs_date(), "thermal_comfort", "humidity_level").agg(
        F.count(F.lit(1)).alias("observations")
    )


def heat_alerts(live_weather: DataFrame, threshold: float = 40.0) -> DataFrame:
    """Live weather rows whose stored heat index reaches ``threshold`` degrees Celsius."""
    return live_weather.where(F.col("heat_index") >= F.lit(float(threshold))).select(
        "street", "execution_time", "temperature", "humidity", "heat_index", "humidex"
    )


def hourly_weather_rollup(live_weather: DataFrame) -> DataFrame:
    """Per street, day and hour: mean and top temperature, mean humidity and humidex."""
    return live_weather.groupBy("street", _obs_date(), F.col("execution_hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg(F.col("temperature").cast("double")).alias("avg_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg(F.col("humidity").cast("double")).alias("avg_humidity"),
        F.avg(F.col("humidex").cast("double")).alias("avg_humidex"),
    )


def traffic_count_quantiles(live: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of car and motorcycle counts per street.

    ``percentile_approx`` keeps a mergeable sketch per group, so it aggregates
    partially like any other aggregate; with ``accuracy`` 10000 the rank error
    is at most 1/10000 of the group's size.
    """
    def q(c, p):
        return F.percentile_approx(c, p, accuracy)

    return live.groupBy("street").agg(
        F.count(F.lit(1)).alias("observations"),
        q("car", 0.5).alias("car_p50"),
        q("car", 0.9).alias("car_p90"),
        q("motorcycle", 0.5).alias("motorcycle_p50"),
        q("motorcycle", 0.9).alias("motorcycle_p90"),
    )


def temperature_quantiles(live_weather: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of temperature per street and day."""
    qs = F.percentile_approx("temperature", [0.1, 0.5, 0.9], accuracy)
    return (
        live_weather.groupBy("street", _obs_date())
        .agg(qs.alias("_q"))
        .select(
            "street",
            "obs_date",
            *[F.col("_q").getItem(i).alias(n) for i, n in enumerate(["temp_p10", "temp_p50", "temp_p90"])],
        )
    )


def approx_active_streets(enriched: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate number of distinct streets reporting traffic in each hour (HyperLogLog++).

    A relative standard deviation of 2 % keeps each estimate well inside 10 % of
    the exact count while the per-group sketch stays a few kilobytes, so the
    partial aggregates shuffle little however many rows an hour holds.
    """
    hour = truncate_wall_time("execution_time", "hour").alias("hour_start")
    return enriched.groupBy(hour).agg(
        F.greatest(F.approx_count_distinct("street", rsd), F.lit(1)).cast("bigint").alias("active_streets")
    )


# DuckDB statements of the same analytics, for cross-checking.  ``lt`` and ``lw``
# are the live tables, written with plain street-wide window functions.
def _analytics_sql() -> dict[str, str]:
    from streetlens.operators.enrich import LIVE_TRAFFIC_SQL, LIVE_WEATHER_SQL
    from streetlens.sources.sqltext import with_ctes

    lt = [("lt", LIVE_TRAFFIC_SQL)]
    lw = [("lw", LIVE_WEATHER_SQL)]
    gap_s = "(epoch_us(execution_time) - epoch_us(prev_time)) / 1e6"
    high_share = "avg(CASE WHEN traffic_density = 'high' THEN 1e0 ELSE 0e0 END)"
    asof = (
        "SELECT street, execution_time, traffic_density, score, CASE WHEN ok THEN wt END AS weather_time, "
        "CASE WHEN ok THEN weather_main END AS weather_main, CASE WHEN ok THEN temperature END AS temperature, "
        "CASE WHEN ok THEN humidity END AS humidity FROM ("
        "SELECT lt.street, lt.execution_time, lt.traffic_density, lt.density_score AS score, w.wt, w.weather_main, "
        "w.temperature, w.humidity, coalesce(epoch_us(lt.execution_time) - epoch_us(w.wt) <= 1800000000, false) AS ok "
        "FROM lt ASOF LEFT JOIN (SELECT street AS ws, execution_time AS wt, weather_main, temperature, humidity FROM lw) w "
        "ON lt.street = w.ws AND lt.execution_time >= w.wt)"
    )
    part = (
        "CASE WHEN hour(execution_time) < 6 THEN 'night' WHEN hour(execution_time) < 12 THEN 'morning' "
        "WHEN hour(execution_time) < 18 THEN 'afternoon' ELSE 'evening' END"
    )
    episodes = with_ctes(
        lt
        + [
            ("h", "SELECT street, execution_time, density_score, lag(execution_time) OVER (PARTITION BY street "
                  "ORDER BY execution_time) AS prev_time FROM lt WHERE traffic_density = 'high'"),
            ("g", f"SELECT *, sum(CASE WHEN prev_time IS NULL OR {gap_s} > 300 THEN 1 ELSE 0 END) OVER (PARTITION BY "
                  "street ORDER BY execution_time ROWS UNBOUNDED PRECEDING) AS episode FROM h"),
        ],
        "SELECT street, min(execution_time) AS episode_start, max(execution_time) AS episode_end, count(*) AS observations, "
        "max(density_score) AS max_score FROM g GROUP BY street, episode",
    )
    prior_date = "make_date(year, month, day)"
    return {
        "hourly_traffic_profile": with_ctes(
            lt,
            "SELECT street, execution_hour AS hour, count(*) AS observations, avg(car) AS avg_car, "
            f"avg(motorcycle) AS avg_motorcycle, avg(density_score) AS avg_score, {high_share} AS high_share "
            "FROM lt GROUP BY street, execution_hour",
        ),
        "weekday_traffic_trend": with_ctes(
            lt,
            "SELECT street, dayname(execution_time) AS day_of_week, count(*) AS observations, "
            + ", ".join(f"avg({v}) AS {v}" for v in VEHICLE_CLASSES)
            + " FROM lt GROUP BY ALL",
        ),
        "density_distribution": with_ctes(
            lt,
            "SELECT street, CAST(execution_time AS DATE) AS obs_date, "
            + ", ".join(f"CAST(sum(CASE WHEN traffic_density = '{x}' THEN 1 ELSE 0 END) AS BIGINT) AS {x}" for x in ("low", "medium", "high"))
            + " FROM lt GROUP BY ALL",
        ),
        "peak_hour_per_street": with_ctes(
            lt
            + [("h", "SELECT street, execution_hour AS peak_hour, avg(density_score) AS avg_score, count(*) AS observations "
                     "FROM lt WHERE density_score IS NOT NULL GROUP BY ALL")],
            "SELECT street, peak_hour, avg_score, observations FROM h QUALIFY row_number() OVER (PARTITION BY street "
            "ORDER BY avg_score DESC, peak_hour ASC) = 1",
        ),
        "busiest_streets_top_k": with_ctes(
            lt
            + [("d", "SELECT CAST(execution_time AS DATE) AS obs_date, street, avg(density_score) AS avg_score, "
                     "count(*) AS observations FROM lt WHERE density_score IS NOT NULL GROUP BY ALL"),
               ("r", "SELECT obs_date, CAST(row_number() OVER (PARTITION BY obs_date ORDER BY avg_score DESC, street ASC) "
                     "AS INTEGER) AS rank, street, avg_score, observations FROM d")],
            "SELECT * FROM r WHERE rank <= 10",
        ),
        "traffic_anomalies": with_ctes(
            lt
            + [("b", "SELECT street, execution_hour, avg(density_score) AS baseline_mean, stddev_samp(density_score) AS "
                     "baseline_std, count(*) AS n FROM lt WHERE density_score IS NOT NULL GROUP BY ALL "
                     "HAVING count(*) >= 10 AND stddev_samp(density_score) > 0"),
               ("z", "SELECT lt.street, lt.execution_time, lt.density_score AS score, b.baseline_mean, b.baseline_std, "
                     "(lt.density_score - b.baseline_mean) / b.baseline_std AS z FROM lt JOIN b "
                     "ON lt.street = b.street AND lt.execution_hour = b.execution_hour WHERE lt.density_score IS NOT NULL")],
            "SELECT * FROM z WHERE abs(z) >= 3",
        ),
        "congestion_episodes": episodes,
        "congestion_session_stream": episodes,
        "camera_outages": with_ctes(
            lt
            + [("p", "SELECT street, execution_time, lag(execution_time) OVER (PARTITION BY street ORDER BY execution_time) "
                     "AS prev_time FROM lt")],
            f"SELECT street, prev_time AS gap_start, execution_time AS gap_end, {gap_s} / 60 AS gap_minutes FROM p "
            f"WHERE prev_time IS NOT NULL AND {gap_s} / 60 > 30",
        ),
        "density_transitions": with_ctes(
            lt
            + [("p", "SELECT street, lag(traffic_density) OVER (PARTITION BY street ORDER BY execution_time) AS from_density, "
                     "traffic_density AS to_density, row_number() OVER (PARTITION BY street ORDER BY execution_time) AS i FROM lt")],
            "SELECT street, from_density, to_density, count(*) AS transitions FROM p WHERE i > 1 GROUP BY ALL",
        ),
        "rain_onsets": with_ctes(
            lw
            + [("p", "SELECT street, execution_time, weather_main, weather_description, lag(execution_time) OVER w AS previous_time, "
                     "lag(weather_main) OVER w AS prev_main FROM lw WINDOW w AS (PARTITION BY street ORDER BY execution_time)")],
            "SELECT street, execution_time, previous_time, weather_main, weather_description FROM p WHERE "
            "weather_main IN ('Rain', 'Drizzle', 'Thunderstorm') AND prev_main IS NOT NULL AND "
            "prev_main NOT IN ('Rain', 'Drizzle', 'Thunderstorm')",
        ),
        "traffic_weather_asof": with_ctes(lt + lw, asof),
        "weather_effect_on_traffic": with_ctes(
            lt + lw + [("a", asof)],
            f"SELECT weather_main, {part} AS part_of_day, count(*) AS observations, avg(score) AS avg_score, "
            f"{high_share} AS high_share FROM a WHERE weather_main IS NOT NULL GROUP BY ALL",
        ),
        "daily_conditions": (
            "SELECT t.year, t.month, t.day, t.street, t.part_of_day, t.car_per_observation, t.motorcycle_per_observation, "
            "w.avg_temperature, w.avg_humidity, w.avg_heat_index FROM daily_traffic_prior t JOIN daily_weather_prior w "
            "ON t.year = w.year AND t.month = w.month AND t.day = w.day AND t.street = w.street AND t.part_of_day = w.part_of_day"
        ),
        "rolling_7day_traffic": with_ctes(
            [("d", f"SELECT street, {prior_date} AS obs_date, avg(CAST(car_per_observation AS DOUBLE)) AS car_daily "
                   "FROM daily_traffic_prior GROUP BY ALL HAVING avg(car_per_observation) IS NOT NULL")],
            "SELECT street, obs_date, car_daily, avg(car_daily) OVER w AS car_7day, CAST(count(*) OVER w AS INTEGER) AS "
            "days_in_window FROM d WINDOW w AS (PARTITION BY street ORDER BY obs_date RANGE BETWEEN INTERVAL 6 DAYS "
            "PRECEDING AND CURRENT ROW)",
        ),
        "street_rank_by_day": (
            f"SELECT {prior_date} AS obs_date, part_of_day, street, car_per_observation, CAST(rank() OVER (PARTITION BY "
            f"{prior_date}, part_of_day ORDER BY car_per_observation DESC) AS INTEGER) AS rank FROM daily_traffic_prior "
            "WHERE car_per_observation IS NOT NULL"
        ),
        "part_of_day_profile": (
            "SELECT street, part_of_day, count(*) AS days, avg(CAST(car_per_observation AS DOUBLE)) AS car_mean, "
            "avg(CAST(motorcycle_per_observation AS DOUBLE)) AS motorcycle_mean FROM daily_traffic_prior GROUP BY ALL"
        ),
        "wind_rose": with_ctes(
            lw,
            "SELECT street, wind_direction, count(*) AS observations, avg(CAST(wind_speed AS DOUBLE)) AS avg_wind_speed, "
            "max(wind_speed) AS max_wind_speed FROM lw GROUP BY ALL",
        ),
        "comfort_summary": with_ctes(
            lw,
            "SELECT street, CAST(execution_time AS DATE) AS obs_date, thermal_comfort, humidity_level, count(*) AS observations "
            "FROM lw GROUP BY ALL",
        ),
        "heat_alerts": with_ctes(
            lw, "SELECT street, execution_time, temperature, humidity, heat_index, humidex FROM lw WHERE heat_index >= 40"
        ),
        "hourly_weather_rollup": with_ctes(
            lw,
            "SELECT street, CAST(execution_time AS DATE) AS obs_date, execution_hour AS hour, count(*) AS observations, "
            "avg(CAST(temperature AS DOUBLE)) AS avg_temperature, max(temperature) AS max_temperature, "
            "avg(CAST(humidity AS DOUBLE)) AS avg_humidity, avg(CAST(humidex AS DOUBLE)) AS avg_humidex FROM lw GROUP BY ALL",
        ),
    }


ANALYTICS_SQL = _analytics_sql()
