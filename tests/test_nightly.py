"""Night after night on lasting tables, against a plain statement of what each night adds."""

from __future__ import annotations

import datetime as dt

import pytest

from streetlens import jobs
from streetlens.plans import nightly
from streetlens.sources.schemas import DAILY_KEY, VEHICLE_CLASSES
from streetlens.sources.tables import read_table
from tests import model
from tests.compare import assert_same_rows, rows_of


def _messages(spark, data_dir):
    return {t: read_table(spark, data_dir, f"{t}_messages") for t in nightly.TOPICS}


def _tables(spark, root):
    return {t: sorted(rows_of(nightly.read_table(spark, root, t)), key=str) for t in nightly.TOPICS}


def _start(spark, data_dir, root):
    nightly.create_tables(spark, root, {t: read_table(spark, data_dir, f"daily_{t}_prior") for t in nightly.TOPICS})


def _expected_traffic(messages, prior, last):
    """Every key with archived rows holds their rollup and the night after the last delivery among them."""
    d = model.decode(messages.toPandas(), "traffic")
    d = d[d.is_object & d.execution_time.notna() & d.street.notna() & (d.broker_time < str(last))]
    d = d.assign(part_of_day=d.execution_time.map(model.part_of_day), date=d.execution_time.map(lambda t: t.date()))
    table = {tuple(r[k] for k in DAILY_KEY): r | {"updated_on": None} for r in rows_of(prior)}
    for (date, street, part), g in d.groupby(["date", "street", "part_of_day"]):
        r = {"street": street, "part_of_day": part, "day_of_week": date.strftime("%A"), "day": date.day, "month": date.month, "year": date.year}
        for v in VEHICLE_CLASSES:
            counts = g[v].dropna().astype(float)
            r |= {f"{v}_per_observation": float(counts.mean()) if len(counts) else None, f"max_{v}_count": int(counts.max()) if len(counts) else None}
        table[tuple(r[k] for k in DAILY_KEY)] = r | {"updated_on": g.broker_time.max().date() + dt.timedelta(days=1)}
    return list(table.values())


def test_nights_add_up_and_may_be_repeated(spark, any_dir, scratch):
    messages, root = _messages(spark, any_dir), f"{scratch}/tables"
    _start(spark, any_dir, root)
    nights = nightly.due_midnights(spark, messages, root)[:3]
    for n in nights:
        nightly.run_night(spark, messages, root, n, f"{scratch}/staging-{n}")
    after = _tables(spark, root)
    assert_same_rows(after["traffic"], _expected_traffic(messages["traffic"], read_table(spark, any_dir, "daily_traffic_prior"), nights[-1]), DAILY_KEY, rel=1e-6)
    assert any(r["updated_on"] for r in after["weather"])
    nightly.run_night(spark, messages, root, nights[0], f"{scratch}/again")
    assert _tables(spark, root) == after


def test_a_failed_night_is_made_good(spark, sf0001, scratch, monkeypatch):
    messages = _messages(spark, sf0001)
    roots = [f"{scratch}/{r}" for r in ("whole", "failed")]
    nights = nightly.due_midnights(spark, messages, roots[0])[:3]
    for root in roots:
        _start(spark, sf0001, root)
        nightly.run_night(spark, messages, root, nights[0], f"{root}/s0")

    def fail(*_):
        raise OSError("disk full")

    with monkeypatch.context() as m:
        m.setattr(nightly, "replace_rows", fail)
        with pytest.raises(OSError):
            nightly.run_night(spark, messages, roots[1], nights[1], f"{roots[1]}/s1")
    assert nightly.finished_runs(spark, roots[1]) == nights[:1]
    # The next night takes what the failed one left, once; so the same night without a run before it gives the same.
    for root in roots:
        nightly.run_night(spark, messages, root, nights[2], f"{root}/s2")
    assert _tables(spark, roots[0]) == _tables(spark, roots[1])
    nightly.run_night(spark, messages, roots[1], nights[1], f"{roots[1]}/late")
    assert _tables(spark, roots[0]) == _tables(spark, roots[1])


def test_job_keeps_its_tables(spark, sf0001, scratch):
    first = dt.date(2026, 3, 4)
    once = jobs.nightly_catch_up(spark, sf0001, f"{scratch}/lasting", first)
    assert {r.updated_on for r in once.select("updated_on").distinct().collect()} == {None, first}
    jobs.nightly_catch_up(spark, sf0001, f"{scratch}/lasting", first + dt.timedelta(days=1))
    assert nightly.finished_runs(spark, f"{scratch}/lasting") == [first, first + dt.timedelta(days=1)]
