"""Comparing a Spark result with an expected pandas frame, row by row on a key."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    if v is pd.NaT:
        return None
    return v


def rows_of(df) -> list[dict]:
    """Collect a Spark DataFrame as plain dicts."""
    return [r.asDict() for r in df.collect()]


def assert_same_rows(actual: list[dict], expected: list[dict], key: list[str], rel: float = 1e-9, abs_: float = 1e-9):
    """Both sides hold the same keys and equal values (floats within tolerance)."""
    def k(r):
        return tuple(_norm(r[c]) for c in key)

    a = {k(r): r for r in actual}
    e = {k(r): r for r in expected}
    assert len(a) == len(actual), "actual has repeated keys"
    assert len(e) == len(expected), "expected has repeated keys"
    missing = sorted(set(e) - set(a), key=str)[:5]
    extra = sorted(set(a) - set(e), key=str)[:5]
    assert not missing and not extra, f"missing {missing} extra {extra} ({len(a)} vs {len(e)})"
    for kk, er in e.items():
        ar = a[kk]
        for c, ev in er.items():
            av, ev = _norm(ar[c]), _norm(ev)
            if isinstance(ev, float) or isinstance(av, float):
                if av is None or ev is None:
                    assert av is None and ev is None, f"{kk} {c}: {av} != {ev}"
                else:
                    assert math.isclose(float(av), float(ev), rel_tol=rel, abs_tol=abs_), f"{kk} {c}: {av} != {ev}"
            else:
                assert av == ev, f"{kk} {c}: {av!r} != {ev!r}"


def frame_rows(pdf: pd.DataFrame, columns: list[str]) -> list[dict]:
    out = []
    for rec in pdf[columns].to_dict("records"):
        out.append({c: _norm(v) for c, v in rec.items()})
    return out
