"""Traffic features computed from per-frame vehicle counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weight of each vehicle class in the density score: a bus blocks about as much
# road as ten motorcycles, a bicycle half of one.
DENSITY_WEIGHTS = {"bicycle": 0.5, "car": 5.0, "motorcycle": 1.0, "bus": 10.0, "truck": 8.0}

# Upper bounds (exclusive) of the low and medium density levels.
LOW_DENSITY_BELOW = 40.0
MEDIUM_DENSITY_BELOW = 80.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def density_score(
    bicycle: str | Column = "bicycle",
    car: str | Column = "car",
    motorcycle: str | Column = "motorcycle",
    bus: str | Column = "bus",
    truck: str | Column = "truck",
) -> Column:
    """Weighted vehicle count ``0.5*bicycle + 5*car + motorcycle + 10*bus + 8*truck``.

    Counts are widened to double first so the products cannot overflow; a null
    count makes the whole score null.
    """
    terms = {
        "bicycle": bicycle,
        "car": car,
        "motorcycle": motorcycle,
        "bus": bus,
        "truck": truck,
    }
    score = None
    for name, c in terms.items():
        term = _col(c).cast("double") * F.lit(DENSITY_WEIGHTS[name])
        score = term if score is None else score + term
    return score


def traffic_density(score: str | Column = "density_score") -> Column:
    """Density label: ``low`` below 40, ``medium`` below 80, otherwise ``high``.

    A null score falls through to ``high``, as the serving tables have always
    stored it.
    """
    s = _col(score)
    return (
        F.when(s < LOW_DENSITY_BELOW, "low")
        .when(s < MEDIUM_DENSITY_BELOW, "medium")
        .otherwise("high")
    )
