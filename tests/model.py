"""A plain-Python statement of the decoding and query rules, for brute-force comparison.

Everything here runs in the test process over pandas and is meant for small test
inputs only: it restates what each query returns as directly as possible,
without any of the library's code.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import numpy as np
import pandas as pd

TIME_RE = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
TRAFFIC_INTS = ["bicycle", "car", "motorcycle", "bus", "truck", "traffic light", "stop sign"]
WEATHER_FLOATS = ["temp", "feels_like", "temp_min", "temp_max", "pressure", "humidity", "wind_speed", "wind_deg"]
VEHICLES = ["bicycle", "car", "motorcycle", "bus", "truck"]


def load_object(raw):
    if raw is None:
        return None
    try:
        obj = json.loads(bytes(raw).decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return None
    return obj if isinstance(obj, dict) else None


def as_int(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if -(2**31) <= v < 2**31 else None


def as_float32(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(np.float32(v))


def as_str(v):
    return v if isinstance(v, str) else None


def as_time(v):
    if not isinstance(v, str) or not TIME_RE.match(v):
        return None
    try:
        return dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def decode(messages: pd.DataFrame, topic: str) -> pd.DataFrame:
    """One row per message: is_object, decoded fields and the raw text."""
    rows = []
    for r in messages.itertuples(index=False):
        obj = load_object(r.value)
        raw = None if r.value is None else bytes(r.value).decode("utf-8", "replace")
        row = {"msg_id": r.msg_id, "broker_time": r.broker_time, "raw_value": raw, "is_object": obj is not None}
        o = obj or {}
        row["street"] = as_str(o.get("street"))
        row["execution_time"] = as_time(o.get("execution_time"))
        if topic == "traffic":
            for k in TRAFFIC_INTS:
                row[k.replace(" ", "_")] = as_int(o.get(k))
        else:
            row["weather_main"] = as_str(o.get("main"))
            row["weather_description"] = as_str(o.get("description"))
            for k in WEATHER_FLOATS:
                row[k] = as_float32(o.get(k))
        rows.append(row)
    return pd.DataFrame(rows)


def reason(row) -> str | None:
    if not row["is_object"]:
        return "unparsable"
    if row["street"] is None:
        return "missing_street"
    if row["execution_time"] is None or pd.isna(row["execution_time"]):
        return "bad_time"
    return None


def density(score):
    if score is None or (isinstance(score, float) and math.isnan(score)):
        return "high"
    return "low" if score < 40 else "medium" if score < 80 else "high"


def score_of(row):
    vals = [row[v] for v in VEHICLES]
    if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in vals):
        return None
    b, c, m, bu, t = (float(v) for v in vals)
    return 0.5 * b + 5 * c + m + 10 * bu + 8 * t


def part_of_day(ts) -> str:
    h = ts.hour
    return "night" if h < 6 else "morning" if h < 12 else "afternoon" if h < 18 else "evening"


def valid(decoded: pd.DataFrame) -> pd.DataFrame:
    keep = decoded.apply(lambda r: reason(r) is None, axis=1)
    return decoded[keep].copy()


def traffic_enrich(messages: pd.DataFrame) -> pd.DataFrame:
    d = valid(decode(messages, "traffic"))
    d["density_score"] = d.apply(score_of, axis=1)
    d["traffic_density"] = d["density_score"].map(lambda s: density(None if pd.isna(s) else s))
    d["execution_hour"] = d["execution_time"].map(lambda t: t.hour)
    d["part_of_day"] = d["execution_time"].map(part_of_day)
    d["day_of_week"] = d["execution_time"].map(lambda t: t.strftime("%A"))
    d["day"] = d["execution_time"].map(lambda t: t.day)
    d["month"] = d["execution_time"].map(lambda t: t.month)
    d["year"] = d["execution_time"].map(lambda t: t.year)
    d["time_of_day"] = d["execution_time"].map(lambda t: t.strftime("%H:%M:%S"))
    return d


def humidity_level(h):
    if h is None or pd.isna(h):
        return "high"
    return "low" if h < 30 else "medium" if h < 70 else "high"


def thermal_comfort(t):
    if t is None or pd.isna(t):
        return "hot"
    return "cold" if t < 20 else "comfortable" if t < 30 else "hot"


def wind_direction(d):
    if d is None or pd.isna(d):
        return "N"
    if 0 <= d <= 22.5:
        return "N"
    bounds = [("NE", 67.5), ("E", 112.5), ("SE", 157.5), ("S", 202.5), ("SW", 247.5), ("W", 292.5), ("NW", 337.5)]
    lower = 22.5
    for name, upper in bounds:
        if lower < d <= upper:
            return name
        lower = upper
    return "N"


def humidex(t, h):
    if t is None or h is None or pd.isna(t) or pd.isna(h):
        return None
    d = (100 - h / 100) / 5
    e = 6.11 * math.exp(5417.7530 * (1 / 273.15 - 1 / (273.15 + d)))
    return t + 0.5555 * (e - 10)


def heat_index(t, h):
    if t is None or h is None or pd.isna(t) or pd.isna(h):
        return None
    x = 1.8 * t + 32
    p = (
        -42.379
        + 2.04901523 * x
        + 10.14333127 * h
        - 0.22475541 * x * h
        - 0.00683783 * x * x
        - 0.05481717 * h * h
        + 0.00122874 * x * x * h
        + 0.00085282 * x * h * h
        - 0.00000199 * x * x * h * h
    )
    return (p - 32) / 1.8


def weather_enrich(messages: pd.DataFrame) -> pd.DataFrame:
    d = valid(decode(messages, "weather"))
    for src, dst in [("temp", "temperature"), ("feels_like", "feels_like_temperature"), ("temp_min", "temp_min"), ("temp_max", "temp_max")]:
        d[dst] = d[src].map(lambda v: None if v is None or pd.isna(v) else float(v) - 273.15)
    d["humidity_level"] = d["humidity"].map(humidity_level)
    d["thermal_comfort"] = d["temperature"].map(thermal_comfort)
    d["wind_direction"] = d["wind_deg"].map(wind_direction)
    d["humidex"] = [humidex(t, h) for t, h in zip(d["temperature"], d["humidity"])]
    d["heat_index"] = [heat_index(t, h) for t, h in zip(d["temperature"], d["humidity"])]
    d["execution_hour"] = d["execution_time"].map(lambda t: t.hour)
    d["part_of_day"] = d["execution_time"].map(part_of_day)
    return d


def live(enriched: pd.DataFrame) -> pd.DataFrame:
    """One row per (street, execution_time): the greatest msg_id."""
    e = enriched.sort_values("msg_id")
    return e.groupby(["street", "execution_time"], as_index=False).tail(1).reset_index(drop=True)
