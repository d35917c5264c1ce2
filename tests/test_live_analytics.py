"""Live-table analytics against brute-force pandas versions of the same rules."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from streetlens.operators import analytics, quality, serving
from streetlens.operators.enrich import live_traffic_rows, live_weather_rows
from streetlens.sources.tables import read_table
from tests import model
from tests.compare import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def traffic(spark, sf001):
    msgs = read_table(spark, sf001, "traffic_messages")
    live = model.live(model.traffic_enrich(msgs.toPandas()))
    return live_traffic_rows(msgs).cache(), live


@pytest.fixture(scope="module")
def weather(spark, sf001):
    msgs = read_table(spark, sf001, "weather_messages")
    live = model.live(model.weather_enrich(msgs.toPandas()))
    for c in ["temperature", "feels_like_temperature", "temp_min", "temp_max", "humidex", "heat_index"]:
        live[c] = live[c].map(lambda v: None if v is None or pd.isna(v) else float(np.float32(v)))
    return live_weather_rows(msgs).cache(), live


def _nn(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def test_live_table_keeps_greatest_msg_id(traffic):
    spark_live, live = traffic
    got = {(r.street, r.execution_time): r.msg_id for r in spark_live.select("street", "execution_time", "msg_id").collect()}
    want = {(r.street, r.execution_time.to_pydatetime()): r.msg_id for r in live.itertuples()}
    assert got == want


def _by_street(live):
    return {s: g.sort_values("execution_time") for s, g in live.groupby("street")}


def test_congestion_episodes(traffic):
    spark_live, live = traffic
    expected = []
    for s, g in _by_street(live[live.traffic_density == "high"]).items():
        cur = None
        for r in g.itertuples():
            t = r.execution_time.to_pydatetime()
            if cur is None or (t - cur["episode_end"]).total_seconds() > 300:
                if cur:
                    expected.append(cur)
                cur = {"street": s, "episode_start": t, "episode_end": t, "observations": 0, "max_score": None}
            cur["episode_end"] = t
            cur["observations"] += 1
            sc = _nn(r.density_score)
            if sc is not None:
                cur["max_score"] = sc if cur["max_score"] is None else max(cur["max_score"], sc)
        if cur:
            expected.append(cur)
    assert_same_rows(rows_of(analytics.congestion_episodes(spark_live)), expected, ["street", "episode_start"])


def test_camera_outages_and_transitions(traffic):
    spark_live, live = traffic
    gaps, trans = [], {}
    for s, g in _by_street(live).items():
        ts = [t.to_pydatetime() for t in g.execution_time]
        dens = list(g.traffic_density)
        for i in range(1, len(ts)):
            m = (ts[i] - ts[i - 1]).total_seconds() / 60
            if m > 30:
                gaps.append({"street": s, "gap_start": ts[i - 1], "gap_end": ts[i], "gap_minutes": m})
            trans[(s, dens[i - 1], dens[i])] = trans.get((s, dens[i - 1], dens[i]), 0) + 1
    assert_same_rows(rows_of(analytics.camera_outages(spark_live, 30)), gaps, ["street", "gap_start"])
    expected_t = [{"street": s, "from_density": a, "to_density": b, "transitions": n} for (s, a, b), n in trans.items()]
    assert_same_rows(rows_of(analytics.density_transitions(spark_live)), expected_t, ["street", "from_density", "to_density"])


def test_rain_onsets(weather):
    spark_live, live = weather
    rainy = {"Rain", "Drizzle", "Thunderstorm"}
    expected = []
    for s, g in _by_street(live).items():
        rows = list(g.itertuples())
        for prev, cur in zip(rows, rows[1:]):
            if cur.weather_main in rainy and prev.weather_main is not None and prev.weather_main not in rainy:
                expected.append({
                    "street": s, "execution_time": cur.execution_time.to_pydatetime(),
                    "previous_time": prev.execution_time.to_pydatetime(),
                    "weather_main": cur.weather_main, "weather_description": cur.weather_description,
                })
    assert expected
    assert_same_rows(rows_of(analytics.rain_onsets(spark_live)), expected, ["street", "execution_time"])


def test_traffic_weather_asof(traffic, weather):
    t_spark, t_live = traffic
    w_spark, w_live = weather
    ws = _by_street(w_live)
    expected = []
    for r in t_live.itertuples():
        t = r.execution_time.to_pydatetime()
        match = None
        g = ws.get(r.street)
        if g is not None:
            cand = g[(g.execution_time <= r.execution_time) & (g.execution_time >= r.execution_time - pd.Timedelta(minutes=30))]
            if len(cand):
                match = cand.iloc[-1]
        expected.append({
            "street": r.street, "execution_time": t, "traffic_density": r.traffic_density, "score": _nn(r.density_score),
            "weather_time": None if match is None else match.execution_time.to_pydatetime(),
            "weather_main": None if match is None else match.weather_main,
            "temperature": None if match is None else _nn(match.temperature),
            "humidity": None if match is None else _nn(match.humidity),
        })
    got = analytics.traffic_weather_asof(t_spark, w_spark)
    assert_same_rows(rows_of(got), expected, ["street", "execution_time"], rel=1e-6)
    paired = sum(1 for e in expected if e["weather_time"] is not None)
    assert paired > 0


def test_anomalies_peak_hour_and_top_k(traffic):
    spark_live, live = traffic
    scored = live[live.density_score.notna()]
    base = scored.groupby(["street", "execution_hour"]).density_score.agg(["mean", "std", "count"]).reset_index()
    base = base[(base["count"] >= 10) & (base["std"] > 0)]
    j = scored.merge(base, on=["street", "execution_hour"])
    j["z"] = (j.density_score - j["mean"]) / j["std"]
    j = j[j.z.abs() >= 3]
    expected = [{"street": r.street, "execution_time": r.execution_time.to_pydatetime(), "score": r.density_score,
                 "baseline_mean": r["mean"], "baseline_std": r["std"], "z": r.z} for _, r in j.iterrows()]
    assert_same_rows(rows_of(analytics.traffic_anomalies(spark_live)), expected, ["street", "execution_time"], rel=1e-9)

    hourly = scored.groupby(["street", "execution_hour"]).density_score.agg(["mean", "count"]).reset_index()
    hourly = hourly.sort_values(["street", "mean", "execution_hour"], ascending=[True, False, True])
    peak = hourly.groupby("street").head(1)
    expected = [{"street": r.street, "peak_hour": int(r.execution_hour), "avg_score": r["mean"], "observations": int(r["count"])}
                for _, r in peak.iterrows()]
    assert_same_rows(rows_of(analytics.peak_hour_per_street(spark_live)), expected, ["street"])

    d = scored.assign(obs_date=scored.execution_time.dt.date)
    daily = d.groupby(["obs_date", "street"]).density_score.agg(["mean", "count"]).reset_index()
    daily = daily.sort_values(["obs_date", "mean", "street"], ascending=[True, False, True])
    daily["rank"] = daily.groupby("obs_date").cumcount() + 1
    top = daily[daily["rank"] <= 3]
    expected = [{"obs_date": r.obs_date, "rank": int(r["rank"]), "street": r.street, "avg_score": r["mean"],
                 "observations": int(r["count"])} for _, r in top.iterrows()]
    assert_same_rows(rows_of(analytics.busiest_streets_top_k(spark_live, 3)), expected, ["obs_date", "rank"])


def test_profiles_and_distributions(traffic):
    spark_live, live = traffic
    live = live.assign(obs_date=live.execution_time.dt.date, hour=live.execution_time.dt.hour)
    prof = []
    for (s, h), g in live.groupby(["street", "hour"]):
        prof.append({"street": s, "hour": int(h), "observations": len(g), "avg_car": _nn(g.car.astype(float).mean()),
                     "avg_motorcycle": _nn(g.motorcycle.astype(float).mean()),
                     "avg_score": _nn(g.density_score.astype(float).mean()),
                     "high_share": float((g.traffic_density == "high").sum()) / len(g)})
    assert_same_rows(rows_of(analytics.hourly_traffic_profile(spark_live)), prof, ["street", "hour"])
    dist = []
    cover = []
    for (s, d), g in live.groupby(["street", "obs_date"]):
        dist.append({"street": s, "obs_date": d, **{lvl: int((g.traffic_density == lvl).sum()) for lvl in ("low", "medium", "high")}})
        cover.append({"street": s, "obs_date": d, "observations": len(g), "hours_covered": g.hour.nunique(),
                      "first_time": g.execution_time.min().to_pydatetime(), "last_time": g.execution_time.max().to_pydatetime()})
    assert_same_rows(rows_of(analytics.density_distribution(spark_live)), dist, ["street", "obs_date"])
    assert_same_rows(rows_of(quality.observation_coverage(spark_live)), cover, ["street", "obs_date"])


def test_current_traffic_and_comparison_and_mix(traffic):
    spark_live, live = traffic
    newest = live.sort_values("execution_time").groupby("street").tail(1)
    expected = [{"street": r.street, "execution_time": r.execution_time.to_pydatetime(), **{v: _nn(getattr(r, v)) for v in model.VEHICLES},
                 "traffic_density": r.traffic_density} for r in newest.itertuples()]
    assert_same_rows(rows_of(serving.current_traffic(spark_live)), expected, ["street"])
    comp = [{"street": s, **{v: _nn(g[v].astype(float).mean()) for v in model.VEHICLES}} for s, g in live.groupby("street")]
    assert_same_rows(rows_of(serving.street_comparison(spark_live)), comp, ["street"])
    street = sorted(live.street)[0]
    g = live[live.street == street]
    totals = {v: int(g[v].dropna().sum()) for v in model.VEHICLES}
    s = sum(totals.values())
    mix = [{"vehicle": v, "total": totals[v], "share": (totals[v] / s) if s else None} for v in model.VEHICLES]
    assert_same_rows(rows_of(serving.vehicle_mix(spark_live, street)), mix, ["vehicle"])
    none = rows_of(serving.vehicle_mix(spark_live, "no such street"))
    assert sorted(r["vehicle"] for r in none) == sorted(model.VEHICLES)
    assert all(r["total"] == 0 and r["share"] is None for r in none)


def test_recent_traffic_window_edges(spark):
    # Made-up observation times for the test, around a 10:00 as-of time.
    rows = [("s", dt.datetime(2026, 3, 2, 9, 50, 0)), ("s", dt.datetime(2026, 3, 2, 9, 49, 59)),
            ("s", dt.datetime(2026, 3, 2, 10, 30, 0)), ("t", dt.datetime(2026, 3, 2, 10, 0, 0))]
    df = spark.createDataFrame([(s, t, 1, 2, 3, 4, 5) for s, t in rows],
                               "street string, execution_time timestamp_ntz, bicycle int, car int, motorcycle int, bus int, truck int")
    got = [r.execution_time for r in serving.recent_traffic(df, "s", dt.datetime(2026, 3, 2, 10, 0, 0)).collect()]
    assert got == [dt.datetime(2026, 3, 2, 9, 50, 0), dt.datetime(2026, 3, 2, 10, 30, 0)]


def test_current_weather_picks_newest_and_formats(spark):
    schema = ("street string, execution_time timestamp_ntz, weather_description string, temperature float, "
              "humidity float, wind_direction string, wind_speed float, pressure float, humidex float, heat_index float")
    # Made-up weather rows for the test: an old one and a newer one just after midnight.
    rows = [("s", dt.datetime(2026, 3, 2, 23, 59), "old", 1.0, 1.0, "N", 1.0, 1.0, 1.0, 1.0),
            ("s", dt.datetime(2026, 3, 3, 0, 1), "sand/dust whirls", 30.126, 80.0, "E", 2.25, 1009.0, 37.555, 33.333)]
    got = serving.current_weather(spark.createDataFrame(rows, schema), "s").collect()
    assert len(got) == 1
    r = got[0]
    assert r.execution_time == dt.datetime(2026, 3, 3, 0, 1)
    assert r.weather_description == "Sand/dust Whirls"
    assert r.wind_speed == pytest.approx(2.2, abs=0.1) and r.temperature == pytest.approx(30.13, abs=0.01)


def test_weather_aggregates(weather):
    spark_live, live = weather
    live = live.assign(obs_date=live.execution_time.dt.date, hour=live.execution_time.dt.hour)
    rose = [{"street": s, "wind_direction": d, "observations": len(g), "avg_wind_speed": _nn(g.wind_speed.astype(float).mean()),
             "max_wind_speed": _nn(g.wind_speed.astype(float).max())} for (s, d), g in live.groupby(["street", "wind_direction"])]
    assert_same_rows(rows_of(analytics.wind_rose(spark_live)), rose, ["street", "wind_direction"], rel=1e-6)
    comfort = [{"street": s, "obs_date": d, "thermal_comfort": c, "humidity_level": h, "observations": len(g)}
               for (s, d, c, h), g in live.groupby(["street", "obs_date", "thermal_comfort", "humidity_level"])]
    assert_same_rows(rows_of(analytics.comfort_summary(spark_live)), comfort, ["street", "obs_date", "thermal_comfort", "humidity_level"])
    hourly = [{"street": s, "obs_date": d, "hour": int(h), "observations": len(g),
               "avg_temperature": _nn(g.temperature.astype(float).mean()), "max_temperature": _nn(g.temperature.astype(float).max()),
               "avg_humidity": _nn(g.humidity.astype(float).mean()), "avg_humidex": _nn(g.humidex.astype(float).mean())}
              for (s, d, h), g in live.groupby(["street", "obs_date", "hour"])]
    assert_same_rows(rows_of(analytics.hourly_weather_rollup(spark_live)), hourly, ["street", "obs_date", "hour"], rel=1e-6)
    hot = live[live.heat_index.notna() & (live.heat_index >= 40)]
    alerts = [{"street": r.street, "execution_time": r.execution_time.to_pydatetime(), "heat_index": r.heat_index} for r in hot.itertuples()]
    got = analytics.heat_alerts(spark_live, 40).select("street", "execution_time", "heat_index")
    assert_same_rows(rows_of(got), alerts, ["street", "execution_time"], rel=1e-6)


def _rank_ok(values, v, q):
    vals = sorted(values)
    n = len(vals)
    ranks = [i + 1 for i, x in enumerate(vals) if x == v]
    return ranks and any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_quantiles_within_rank_tolerance(traffic, weather):
    spark_live, live = traffic
    for r in analytics.traffic_count_quantiles(spark_live).collect():
        g = live[live.street == r.street]
        assert r.observations == len(g)
        for col, q in [("car", 0.5), ("car", 0.9), ("motorcycle", 0.5), ("motorcycle", 0.9)]:
            vals = [int(x) for x in g[col].dropna()]
            v = r[f"{col}_p{int(q * 100)}"]
            assert (v is None and not vals) or _rank_ok(vals, v, q)
    w_spark, w_live = weather
    w_live = w_live.assign(obs_date=w_live.execution_time.dt.date)
    for r in analytics.temperature_quantiles(w_spark).collect():
        g = w_live[(w_live.street == r.street) & (w_live.obs_date == r.obs_date)]
        vals = [float(np.float32(x)) for x in g.temperature.dropna()]
        for q in (0.1, 0.5, 0.9):
            v = r[f"temp_p{int(q * 100)}"]
            assert (v is None and not vals) or _rank_ok(vals, float(np.float32(v)), q)


def test_approx_active_streets_within_ten_percent(spark, sf001):
    msgs = read_table(spark, sf001, "traffic_messages")
    from streetlens.operators.enrich import traffic_enrich

    e = model.traffic_enrich(msgs.toPandas())
    exact = e.assign(h=e.execution_time.dt.floor("h")).groupby("h").street.nunique()
    got = {r.hour_start: r.active_streets for r in analytics.approx_active_streets(traffic_enrich(msgs)).collect()}
    assert len(got) == len(exact)
    for h, n in exact.items():
        est = got[h.to_pydatetime()]
        assert est >= 1 and abs(est - n) <= 0.1 * n
