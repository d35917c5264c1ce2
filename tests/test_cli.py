"""The command line: job listing and parameter parsing."""

from __future__ import annotations

import datetime as dt

from streetlens.__main__ import job_names, parse_value


def test_lists_every_job():
    names = job_names()
    assert {"traffic_enrich", "daily_batch", "vehicle_mix", "stream_restart"} <= set(names)
    assert not any(n.startswith("_") for n in names)


def test_parses_parameters():
    assert parse_value("10") == 10 and parse_value("2.5") == 2.5
    assert parse_value("2026-03-10") == dt.date(2026, 3, 10)
    assert parse_value("2026-03-10 08:30:00") == dt.datetime(2026, 3, 10, 8, 30)
    assert parse_value("some_street") == "some_street"
