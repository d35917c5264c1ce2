"""Feature functions: published sample rows and every threshold boundary."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from streetlens.functions import (
    density_score,
    heat_index,
    humidex,
    humidity_level,
    kelvin_to_celsius,
    part_of_day,
    period_label,
    safe_date,
    thermal_comfort,
    traffic_density,
    wind_direction,
)

# (car, motorcycle, bus, truck, score, label); bicycle is 0 throughout.
TRAFFIC_GOLDEN = [
    (8, 11, 0, 0, 51, "medium"),
    (11, 14, 0, 0, 69, "medium"),
    (11, 3, 0, 0, 58, "medium"),
    (11, 9, 0, 0, 64, "medium"),
    (5, 26, 0, 0, 51, "medium"),
    (13, 18, 1, 1, 101, "high"),
    (4, 25, 0, 1, 53, "medium"),
    (3, 24, 0, 0, 39, "low"),
]

# (temp kelvin, humidity, temperature C, humidex, heat index) as published for enriched rows.
WEATHER_GOLDEN = [
    (306.47, 55, 33.32000122070315, 40.808509913328535, 38.54975901887922),
    (306.51, 55, 33.36000976562502, 40.84851845825041, 38.64328366151326),
    (306.13, 52, 32.98000488281252, 40.47345195402629, 36.8346746480809),
    (306.53, 55, 33.3799987792969, 40.868507471922285, 38.69012844583227),
    (306.49, 56, 33.33999023437502, 40.82685317124772, 38.94157476233778),
    (306.53, 56, 33.3799987792969, 40.866861716169595, 39.0374753781848),
]


def test_traffic_golden_rows(spark):
    df = spark.createDataFrame(
        [(0, c, m, b, t) for c, m, b, t, _, _ in TRAFFIC_GOLDEN], "bicycle int, car int, motorcycle int, bus int, truck int"
    )
    out = df.select(density_score().alias("s")).select("s", traffic_density("s").alias("d")).collect()
    assert [(r.s, r.d) for r in out] == [(float(s), d) for *_, s, d in TRAFFIC_GOLDEN]


def test_weather_golden_rows(spark):
    df = spark.createDataFrame(
        [(float(np.float32(k)), float(h)) for k, h, *_ in WEATHER_GOLDEN], "k float, h float"
    )
    t = kelvin_to_celsius("k")
    out = df.select(t.alias("t"), humidex(t, "h").alias("hx"), heat_index(t, "h").alias("hi"),
                    humidity_level("h").alias("hl"), thermal_comfort(t).alias("tc")).collect()
    for r, (_, _, temp, hx, hi) in zip(out, WEATHER_GOLDEN):
        assert r.t == pytest.approx(temp, abs=1e-9)
        assert r.hx == pytest.approx(hx, abs=1e-9)
        assert r.hi == pytest.approx(hi, abs=1e-9)
        assert (r.hl, r.tc) == ("medium", "hot")


def _labels(spark, fn, values, dtype):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_density_boundaries(spark):
    assert _labels(spark, traffic_density, [39.5, 40.0, 79.5, 80.0, None], "double") == [
        "low", "medium", "medium", "high", "high"]


def test_null_count_gives_null_score_and_high(spark):
    df = spark.createDataFrame([(None, 1, 1, 1, 1)], "bicycle int, car int, motorcycle int, bus int, truck int")
    r = df.select(density_score().alias("s")).select("s", traffic_density("s")).first()
    assert r[0] is None and r[1] == "high"


def test_score_does_not_overflow(spark):
    big = 2**31 - 1
    df = spark.createDataFrame([(big, big, big, big, big)], "bicycle int, car int, motorcycle int, bus int, truck int")
    assert df.select(density_score()).first()[0] == pytest.approx(24.5 * big)


def test_humidity_boundaries(spark):
    assert _labels(spark, humidity_level, [29.0, 30.0, 69.9, 70.0, None], "float") == [
        "low", "medium", "medium", "high", "high"]


def test_comfort_boundaries_after_float_widening(spark):
    df = spark.createDataFrame([(293.15,), (303.15,), (None,)], "k float")
    got = [r[0] for r in df.select(thermal_comfort(kelvin_to_celsius("k"))).collect()]
    # 293.15 K held as float32 lands just under 20 C and 303.15 K just under 30 C.
    assert got == ["cold", "comfortable", "hot"]


def test_wind_sectors(spark):
    values = [0.0, 22.5, 23.0, 67.5, 67.6, 112.5, 157.5, 202.5, 247.5, 292.5, 337.5, 338.0, 360.0, 400.0, -90.0, None]
    assert _labels(spark, wind_direction, values, "float") == [
        "N", "N", "NE", "NE", "E", "E", "SE", "S", "SW", "W", "NW", "N", "N", "N", "N", "N"]


def test_part_of_day_boundaries(spark):
    ts = [dt.datetime(2026, 3, 2, 5, 59, 59), dt.datetime(2026, 3, 2, 6), dt.datetime(2026, 3, 2, 12),
          dt.datetime(2026, 3, 2, 18), None]
    assert _labels(spark, part_of_day, ts, "timestamp_ntz") == ["night", "morning", "afternoon", "evening", "evening"]


def test_null_weather_inputs(spark):
    df = spark.createDataFrame([(None, None)], "t double, h float")
    r = df.select(humidex("t", "h"), heat_index("t", "h"), humidity_level("h"), thermal_comfort("t")).first()
    assert r[0] is None and r[1] is None and r[2] == "high" and r[3] == "hot"


def test_safe_date_and_period(spark):
    df = spark.createDataFrame([(2026, 3, 3, "morning"), (2026, 2, 30, "night"), (2026, 13, 1, "night")],
                               "year int, month int, day int, part_of_day string")
    out = df.select(safe_date().alias("date"), "part_of_day").select("date", period_label()).collect()
    assert out[0][0] == dt.date(2026, 3, 3) and out[0][1] == "morning 03-03-2026"
    assert out[1][0] is None and out[2][0] is None
