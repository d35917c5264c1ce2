"""Physical-plan checks: pruning reaches the scan, Python stays out of the hot path, one parse per message."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from streetlens import jobs
from streetlens.operators.enrich import live_traffic_rows, traffic_enrich
from streetlens.plans import daily as plans
from streetlens.sources.archive import read_archive
from streetlens.sources.schemas import TRAFFIC_ARCHIVE_SCHEMA
from streetlens.sources.tables import read_table
from tests.detector_stub import byte_detector_factory

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInPandas|PythonUDF|FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_archive_date_filter_prunes_partitions(spark, sf001, scratch):
    msgs = read_table(spark, sf001, "traffic_messages")
    day = dt.date(2026, 3, 3)
    plans.archive_traffic(spark, msgs, f"{scratch}/archive", day)
    plan = _plan(read_archive(spark, f"{scratch}/archive", [day], TRAFFIC_ARCHIVE_SCHEMA))
    assert "PartitionFilters: [" in plan and "year" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]


def test_one_json_parse_per_message(spark, sf001):
    plan = _plan(traffic_enrich(read_table(spark, sf001, "traffic_messages")))
    assert plan.count("from_json(") == 1
    assert "Generate inline" in plan


def test_live_dedupe_limits_before_the_shuffle(spark, sf001):
    plan = _plan(live_traffic_rows(read_table(spark, sf001, "traffic_messages")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.frame_scan(spark, sf001).select("path", "street"))
    assert "content" not in plan.split("ReadSchema:", 1)[1].split("\n", 1)[0]


LAZY_JOBS = [
    "traffic_enrich", "weather_enrich", "daily_traffic_rollup", "daily_weather_rollup", "hourly_traffic_profile",
    "density_distribution", "busiest_streets_top_k", "current_traffic", "city_snapshot", "traffic_anomalies",
    "congestion_episodes", "rain_onsets", "traffic_weather_asof", "wind_rose", "detection_counts",
    "weather_flatten", "duplicate_messages", "field_type_errors", "unexpected_keys", "location_lookup",
    "vehicle_mix", "current_weather", "traffic_count_quantiles", "approx_active_streets",
]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_outside_the_detector(spark, sf001, name):
    assert not PYTHON_NODES.search(_plan(getattr(jobs, name)(spark, sf001)))


def test_detector_runs_in_arrow_batches(spark, sf001, scratch):
    assert "MapInPandas" in _plan(jobs.frame_detect(spark, sf001, byte_detector_factory(scratch)))
