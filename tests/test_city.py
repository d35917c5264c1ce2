"""Neighbouring streets and the spread of congestion, against plain loops over small rows."""

from __future__ import annotations

import datetime as dt
import math
import random

from streetlens.operators.city import congestion_spread, neighbours
from tests.compare import assert_same_rows, rows_of


def _distance(a, b):
    (la, oa), (lb, ob) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - oa) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def _places(seed=1):
    """Made-up places around a city, the date line and a pole, and some without a real position."""
    rnd = random.Random(seed)
    places = {}
    for name, lat, lon in (("c", 10.77, 106.7), ("d", -17.0, 180.0), ("p", 89.999, 0.0)):
        for i in range(25):
            east = lon + rnd.uniform(-0.03, 0.03) if name != "p" else rnd.uniform(-180, 180)
            places[f"{name}{i}"] = (min(90.0, lat + rnd.uniform(-0.03, 0.03)), (east + 180) % 360 - 180)
    return places | {"twin": places["c0"], "no_lat": (None, 106.7), "off_earth": (91.0, 106.7), "nan": (math.nan, 106.7)}


def _locations(spark, places):
    return spark.createDataFrame([(s, *p) for s, p in places.items()], "street string, lat double, lon double")


def test_neighbours_are_found_across_the_date_line_and_the_pole(spark):
    places = _places()
    real = {s: p for s, p in places.items() if s not in ("no_lat", "off_earth", "nan")}
    for radius in (0.0, 2.0, 300.0):
        expected = [
            {"from_street": a, "to_street": b, "distance_km": d}
            for a, p in real.items() for b, q in real.items() if a != b and (d := _distance(p, q)) <= radius
        ]
        assert expected
        found = rows_of(neighbours(_locations(spark, places), radius))
        assert_same_rows(found, expected, ["from_street", "to_street"], abs_=1e-6)


def test_spread_equals_comparing_all_episodes(spark):
    rnd = random.Random(2)
    places = {s: p for s, p in _places().items() if s in ("c0", "c1", "c2", "twin", "c3")}
    start = dt.datetime(2026, 3, 2)
    minutes = {s: rnd.sample(range(0, 6000, 5), 60) for s in [*places, "retired"] if s != "c3"}
    episodes = [(s, start + dt.timedelta(minutes=m)) for s, ms in minutes.items() for m in ms]
    df = spark.createDataFrame(episodes, "street string, episode_start timestamp_ntz")
    for lag in (0, 30, 45):
        expected = []
        for a in places:
            for b in places:
                if a == b or a == "c3":
                    continue
                after = sum(any(0 < n - m <= lag for n in minutes.get(b, [])) for m in minutes[a])
                before = sum(any(0 < m - n <= lag for n in minutes.get(b, [])) for m in minutes[a])
                expected.append({"from_street": a, "to_street": b, "episodes": 60, "followed": after, "preceded": before,
                                 "followed_share": after / 60})
        found = congestion_spread(df, _locations(spark, places), radius_km=50, lag_minutes=lag)
        assert_same_rows(rows_of(found), expected, ["from_street", "to_street"])
