"""Archive, rollup and merge: replacement by key, idempotence and backfill equivalence."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from streetlens.operators import analytics, serving
from streetlens.operators.rollups import daily_traffic, daily_weather
from streetlens.plans import daily as plans
from streetlens.sources.archive import read_archive
from streetlens.sources.daily import create_daily_table, read_daily_table
from streetlens.sources.schemas import (
    DAILY_KEY,
    DAILY_TRAFFIC_SCHEMA,
    DAILY_WEATHER_SCHEMA,
    TRAFFIC_ARCHIVE_SCHEMA,
    VEHICLE_CLASSES,
)
from streetlens.sources.tables import read_table
from tests import model
from tests.compare import assert_same_rows, frame_rows, rows_of

RUN_DATE = dt.date(2026, 3, 3)


def _paths(root):
    return {k: f"{root}/{k}" for k in ["traffic_archive", "weather_archive", "traffic_table", "weather_table", "staging"]}


def _setup(spark, data_dir, root):
    p = _paths(root)
    create_daily_table(read_table(spark, data_dir, "daily_traffic_prior"), p["traffic_table"], DAILY_TRAFFIC_SCHEMA)
    create_daily_table(read_table(spark, data_dir, "daily_weather_prior"), p["weather_table"], DAILY_WEATHER_SCHEMA)
    return p


def _expected_traffic_rollup(messages_pdf, day):
    d = model.decode(messages_pdf, "traffic")
    d = d[d.is_object & d.execution_time.notna()]
    d = d[d.execution_time.map(lambda t: t.date() == day)]
    d = d[d.street.notna()]
    d = d.assign(part_of_day=d.execution_time.map(model.part_of_day))
    rows = []
    for (s, part), g in d.groupby(["street", "part_of_day"]):
        r = {"street": s, "part_of_day": part, "day_of_week": day.strftime("%A"), "day": day.day, "month": day.month, "year": day.year}
        for v in VEHICLE_CLASSES:
            vals = g[v].dropna().astype(float)
            r[f"{v}_per_observation"] = float(vals.mean()) if len(vals) else None
            r[f"max_{v}_count"] = int(vals.max()) if len(vals) else None
        rows.append(r)
    return rows


def test_traffic_batch_replaces_keys_and_is_idempotent(spark, sf001, scratch):
    p = _setup(spark, sf001, scratch)
    msgs = read_table(spark, sf001, "traffic_messages")
    prior = rows_of(read_table(spark, sf001, "daily_traffic_prior"))
    out1 = rows_of(plans.daily_traffic_batch(spark, msgs, p["traffic_archive"], p["traffic_table"], RUN_DATE, p["staging"] + "/1"))
    new = _expected_traffic_rollup(msgs.toPandas(), RUN_DATE)
    new_keys = {tuple(r[k] for k in DAILY_KEY) for r in new}
    expected = [r for r in prior if tuple(r[k] for k in DAILY_KEY) not in new_keys] + new
    # Float columns hold float32 means.
    assert_same_rows(out1, expected, DAILY_KEY, rel=1e-6)
    out2 = rows_of(plans.daily_traffic_batch(spark, msgs, p["traffic_archive"], p["traffic_table"], RUN_DATE, p["staging"] + "/2"))
    assert_same_rows(out2, out1, DAILY_KEY, rel=0, abs_=0)


def test_archive_partition_is_replaced_not_appended(spark, sf001, scratch):
    msgs = read_table(spark, sf001, "traffic_messages")
    archive = f"{scratch}/archive"
    a1 = plans.archive_traffic(spark, msgs, archive, RUN_DATE).count()
    plans.archive_traffic(spark, msgs, archive, RUN_DATE + dt.timedelta(days=1))
    a2 = plans.archive_traffic(spark, msgs, archive, RUN_DATE).count()
    assert a1 == a2 > 0
    everything = read_archive(spark, archive)
    assert everything.count() == a1 + read_archive(spark, archive, [RUN_DATE + dt.timedelta(days=1)]).count()
    pdf = model.decode(msgs.toPandas(), "traffic")
    pdf = pdf[pdf.is_object & pdf.execution_time.notna()]
    assert a1 == int(pdf.execution_time.map(lambda t: t.date() == RUN_DATE).sum())


def test_backfill_equals_date_by_date(spark, sf001, scratch):
    t = read_table(spark, sf001, "traffic_messages")
    w = read_table(spark, sf001, "weather_messages")
    first, last = dt.date(2026, 3, 2), dt.date(2026, 3, 6)
    a = _setup(spark, sf001, f"{scratch}/a")
    bt, bw = plans.daily_backfill(spark, t, w, a["traffic_archive"], a["weather_archive"], a["traffic_table"],
                                  a["weather_table"], a["staging"], first, last)
    b = _setup(spark, sf001, f"{scratch}/b")
    day = first
    while day <= last:
        plans.daily_batch(spark, t, w, b["traffic_archive"], b["weather_archive"], b["traffic_table"], b["weather_table"],
                          f"{b['staging']}/{day}", day)
        day += dt.timedelta(days=1)
    st = read_daily_table(spark, b["traffic_table"], DAILY_TRAFFIC_SCHEMA)
    sw = read_daily_table(spark, b["weather_table"], DAILY_WEATHER_SCHEMA)
    assert_same_rows(rows_of(bt), rows_of(st), DAILY_KEY, rel=0, abs_=0)
    assert_same_rows(rows_of(bw), rows_of(sw), DAILY_KEY, rel=0, abs_=0)
    # Rerunning the whole backfill changes nothing.
    bt2, _ = plans.daily_backfill(spark, t, w, a["traffic_archive"], a["weather_archive"], a["traffic_table"],
                                  a["weather_table"], f"{a['staging']}/again", first, last)
    assert_same_rows(rows_of(bt2), rows_of(st), DAILY_KEY, rel=0, abs_=0)


def test_all_day_rollups_match_rules(spark, any_dir):
    t = read_table(spark, any_dir, "traffic_messages")
    e = model.traffic_enrich(t.toPandas())
    rows = []
    for keys, g in e.groupby(["street", "part_of_day", "day_of_week", "day", "month", "year"]):
        r = dict(zip(["street", "part_of_day", "day_of_week", "day", "month", "year"], keys))
        for v in VEHICLE_CLASSES:
            vals = g[v].dropna().astype(float)
            r[f"{v}_per_observation"] = float(vals.mean()) if len(vals) else None
            r[f"max_{v}_count"] = int(vals.max()) if len(vals) else None
        rows.append(r)
    from streetlens.operators.enrich import traffic_enrich, weather_enrich

    assert_same_rows(rows_of(daily_traffic(traffic_enrich(t))), rows, DAILY_KEY, rel=1e-6)
    w = read_table(spark, any_dir, "weather_messages")
    we = model.weather_enrich(w.toPandas())
    wrows = []
    we = we.assign(day=we.execution_time.dt.day, month=we.execution_time.dt.month, year=we.execution_time.dt.year)
    for keys, g in we.groupby(["street", "part_of_day", "day", "month", "year"]):
        r = dict(zip(["street", "part_of_day", "day", "month", "year"], keys))
        for m in ["temperature", "humidity", "pressure", "wind_speed", "humidex", "heat_index"]:
            vals = g[m].dropna().astype(float)
            for agg in ("avg", "max", "min"):
                r[f"{agg}_{m}"] = (float(getattr(vals, "mean" if agg == "avg" else agg)()) if len(vals) else None)
        fl = g.feels_like_temperature.dropna().astype(float)
        r["avg_feels_like_temperature"] = float(fl.mean()) if len(fl) else None
        wrows.append(r)
    got = daily_weather(weather_enrich(w)).drop("day_of_week")
    assert_same_rows(rows_of(got), wrows, DAILY_KEY, rel=1e-6, abs_=1e-5)


def test_daily_table_analytics(spark, sf001):
    dt_prior = read_table(spark, sf001, "daily_traffic_prior")
    dw_prior = read_table(spark, sf001, "daily_weather_prior")
    tp, wp = dt_prior.toPandas(), dw_prior.toPandas()
    key = ["year", "month", "day", "street", "part_of_day"]
    j = tp.merge(wp, on=key)
    exp = frame_rows(j, key + ["car_per_observation", "motorcycle_per_observation", "avg_temperature", "avg_humidity", "avg_heat_index"])
    assert_same_rows(rows_of(analytics.daily_conditions(dt_prior, dw_prior)), exp, key)

    tp["obs_date"] = [dt.date(y, m, d) for y, m, d in zip(tp.year, tp.month, tp.day)]
    daily = tp.dropna(subset=["car_per_observation"]).groupby(["street", "obs_date"]).car_per_observation.apply(
        lambda s: float(s.astype(float).mean())).reset_index(name="car_daily")
    roll = []
    for s, g in daily.groupby("street"):
        for r in g.itertuples():
            win = g[(g.obs_date <= r.obs_date) & (g.obs_date >= r.obs_date - dt.timedelta(days=6))]
            roll.append({"street": s, "obs_date": r.obs_date, "car_daily": r.car_daily, "car_7day": float(win.car_daily.mean()),
                         "days_in_window": len(win)})
    assert_same_rows(rows_of(analytics.rolling_7day_traffic(dt_prior)), roll, ["street", "obs_date"], rel=1e-9)

    ranked = tp.dropna(subset=["car_per_observation"]).copy()
    ranked["rank"] = ranked.groupby(["obs_date", "part_of_day"]).car_per_observation.rank(method="min", ascending=False).astype(int)
    exp = [{"obs_date": r.obs_date, "part_of_day": r.part_of_day, "street": r.street, "rank": r.rank} for r in ranked.itertuples()]
    got = analytics.street_rank_by_day(dt_prior).drop("car_per_observation")
    assert_same_rows(rows_of(got), exp, ["obs_date", "part_of_day", "street"])

    prof = [{"street": s, "part_of_day": p, "days": len(g), "car_mean": float(g.car_per_observation.astype(float).mean()),
             "motorcycle_mean": float(g.motorcycle_per_observation.astype(float).mean())}
            for (s, p), g in tp.groupby(["street", "part_of_day"])]
    assert_same_rows(rows_of(analytics.part_of_day_profile(dt_prior)), prof, ["street", "part_of_day"], rel=1e-9)

    street = sorted(tp.street)[0]
    trend = rows_of(serving.traffic_trend(dt_prior, street))
    order = {"night": 0, "morning": 1, "afternoon": 2, "evening": 3}
    keys = [(r["date"], order[r["part_of_day"]]) for r in trend]
    assert keys == sorted(keys) and len(trend) == int((tp.street == street).sum())
    assert all(r["period"] == f"{r['part_of_day']} {r['date'].strftime('%d-%m-%Y')}" for r in trend)
    hist = rows_of(serving.weather_history(dw_prior, street))
    assert len(hist) == int((wp.street == street).sum()) and all(r["street"] == street for r in hist)


def test_backfill_empties_dates_without_new_rows(spark, sf001, scratch):
    t = read_table(spark, sf001, "traffic_messages")
    w = read_table(spark, sf001, "weather_messages")
    p = _setup(spark, sf001, scratch)
    quiet = dt.date(2030, 1, 1)
    # A stale archive partition, made up for the test, for a date the topics do not cover.
    stale = plans.traffic_archive_rows(t, RUN_DATE).withColumn("execution_time", F.lit(dt.datetime(2030, 1, 1, 8)))
    from streetlens.sources.archive import write_archive_day

    write_archive_day(stale, p["traffic_archive"], quiet)
    assert read_archive(spark, p["traffic_archive"], [quiet], TRAFFIC_ARCHIVE_SCHEMA).count() > 0
    bt, _ = plans.daily_backfill(spark, t, w, p["traffic_archive"], p["weather_archive"], p["traffic_table"],
                                 p["weather_table"], p["staging"], quiet, quiet)
    assert read_archive(spark, p["traffic_archive"], [quiet], TRAFFIC_ARCHIVE_SCHEMA).count() == 0
    assert bt.where((F.col("year") == 2030)).count() == 0


def test_run_together_raises_a_failed_step():
    import pytest

    from streetlens.plans.parallel import run_together

    def fails():
        raise OSError("made-up write failure for the test")

    assert run_together(lambda: 1, lambda: 2) == [1, 2]
    with pytest.raises(OSError):
        run_together(lambda: 1, fails)
