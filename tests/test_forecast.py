"""Forecasts and trends: better than a flat guess on landed data, exact on hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from streetlens import jobs
from streetlens.operators.forecast import traffic_forecast
from streetlens.operators.serving import trend_up_to_now

START = dt.date(2026, 3, 9)


def observations(spark, rows):
    return spark.createDataFrame(rows, "street string, execution_time timestamp_ntz, density_score double")


def test_forecast_beats_the_mean(spark, sf001):
    live = jobs._stored_live_traffic(spark, sf001)
    start = jobs.landing_dates(spark, sf001)[1] - dt.timedelta(days=6)
    told = jobs.traffic_forecast(spark, sf001)
    past = live.where(F.col("execution_time") < F.lit(start)).groupBy("street").agg(F.avg("density_score").alias("mean"))
    came = live.where("density_score is not null").withColumn("hour_start", F.date_trunc("hour", "execution_time").cast("timestamp_ntz"))
    error = lambda c: F.avg(F.abs(F.col("density_score") - F.col(c)))
    r = came.join(told, ["street", "hour_start"]).join(past, "street").agg(error("predicted_score"), error("mean"), F.count("*")).first()
    assert r[2] > 100 and r[0] <= 0.75 * r[1], r


def test_forecast_covers_every_hour_and_sees_no_later_row(spark):
    at = lambda day, hour: dt.datetime(2026, 3, day, hour)
    past = [("a", at(7, 8), 100.0), ("a", at(8, 20), 20.0), ("b", at(8, 8), 0.0), ("c", at(8, 8), None)]
    told = traffic_forecast(observations(spark, past), START).orderBy("street", "hour_start").collect()
    assert [r.street for r in told] == ["a"] * 168 + ["b"] * 168
    assert told[0].hour_start == at(9, 0) and told[167].hour_start == at(15, 23)
    assert all(r.predicted_score >= 0 for r in told) and told[8].predicted_score > told[20].predicted_score
    later = observations(spark, past + [("a", at(9, 0), 900.0), ("d", at(10, 0), 5.0)])
    assert traffic_forecast(later, START).orderBy("street", "hour_start").collect() == told
    assert traffic_forecast(observations(spark, []), START).count() == 0


def test_trend_goes_on_where_the_daily_tables_end(spark):
    counts = "bicycle int, car int, motorcycle int, bus int, truck int"
    means = "bicycle_per_observation float, car_per_observation float, motorcycle_per_observation float, bus_per_observation float, truck_per_observation float"
    daily = spark.createDataFrame([("s", 2026, 3, 8, "morning", 1.0, 2.0, 3.0, 4.0, 5.0), ("s", 2026, 2, 30, "night", *[1.0] * 5)], f"street string, year int, month int, day int, part_of_day string, {means}")
    weather = spark.createDataFrame([], "street string, year int, month int, day int, part_of_day string, avg_temperature float, avg_humidex float, avg_heat_index float")
    live = spark.createDataFrame(
        [("s", dt.datetime(2026, 3, 8, 13), *[9] * 5), ("s", dt.datetime(2026, 3, 9, 6), 1, 2, None, 0, 0), ("s", dt.datetime(2026, 3, 9, 7), 2, 2, None, 0, 1)],
        f"street string, execution_time timestamp_ntz, {counts}",
    )
    sky = spark.createDataFrame([("s", dt.datetime(2026, 3, 8, 8), 20.0, 21.0, 22.0)], "street string, execution_time timestamp_ntz, temperature float, humidex float, heat_index float")
    rows = {tuple(r) for r in trend_up_to_now(daily, weather, live, sky).collect()}
    assert rows == {
        ("s", dt.date(2026, 3, 8), "morning", 1.0, 2.0, 3.0, 4.0, 5.0, 20.0, 21.0, 22.0),
        ("s", dt.date(2026, 3, 9), "morning", 1.5, 2.0, None, 0.0, 0.5, None, None, None),
    }
