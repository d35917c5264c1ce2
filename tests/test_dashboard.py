"""The dashboard page of all streets against the queries that give one street's panels."""

from __future__ import annotations

import datetime as dt

from streetlens import jobs
from streetlens.operators import serving
from streetlens.operators.enrich import latest_per_key, live_traffic_rows, live_weather_rows
from streetlens.sources.schemas import VEHICLE_CLASSES
from streetlens.sources.tables import read_table
from tests.compare import assert_same_rows, rows_of

KEY = ["street", "panel", "label", "series"]


def _expected(spark, data_dir, street, as_of):
    """Panel by panel, from the queries for one street."""
    read = lambda name: read_table(spark, data_dir, name)
    traffic, weather = live_traffic_rows(read("traffic_messages")), live_weather_rows(read("weather_messages"))

    def points(panel, label, row, series):
        for s in series:
            text = isinstance(row[s], str) or s in ("weather_description", "wind_direction")
            yield {"street": street, "panel": panel, "label": label, "series": s, "value": None if text or row[s] is None else float(row[s]), "text": row[s] if text else None}

    shown = {r["street"]: r for r in rows_of(serving.current_weather(weather, street))}
    for r in rows_of(latest_per_key(weather.where(weather.street == street), ["street"], ["execution_time"])):
        r["weather_description"] = shown[street]["weather_description"]
        series = ["weather_description", "wind_direction", "temperature", "humidity", "wind_speed", "pressure", "humidex", "heat_index"]
        yield from points("current_weather", str(r["execution_time"]), r, series)
    for r in rows_of(serving.recent_traffic(traffic, street, as_of)):
        yield from points("recent_traffic", str(r["execution_time"]), r, VEHICLE_CLASSES)
    yield from points("vehicle_mix", "all", {r["vehicle"]: r["share"] for r in rows_of(serving.vehicle_mix(traffic, street))}, VEHICLE_CLASSES)
    for r in rows_of(serving.street_comparison(traffic).where(traffic.street == street)):
        yield from points("street_comparison", "all", r, VEHICLE_CLASSES)
    for panel, trend, topic in (("weather_trend", serving.weather_trend, "weather"), ("traffic_trend", serving.traffic_trend, "traffic")):
        for r in rows_of(trend(read(f"daily_{topic}_prior"), street)):
            if r["date"]:
                yield from points(panel, r["period"], r, [c for c in r if c.startswith("avg_") or c.endswith("_per_observation")])


def test_page_equals_the_panels(spark, any_dir):
    as_of = dt.datetime(2026, 3, 20, 8, 0)
    page = rows_of(jobs.dashboard_refresh(spark, any_dir, as_of))
    streets = sorted(r.street for r in read_table(spark, any_dir, "locations").select("street").collect())
    assert {r["street"] for r in page} == set(streets)
    for street in (streets[0], streets[-1]):
        assert_same_rows([r for r in page if r["street"] == street], list(_expected(spark, any_dir, street, as_of)), KEY, rel=1e-6)


def test_default_time_is_the_last_delivery(spark, sf0001):
    page = jobs.dashboard_refresh(spark, sf0001).where("panel = 'recent_traffic'")
    last = max(read_table(spark, sf0001, f"{t}_messages").selectExpr("max(broker_time)").first()[0] for t in ("traffic", "weather"))
    assert all(r.label >= str((last - dt.timedelta(minutes=10)).replace(microsecond=0)) for r in page.collect())
