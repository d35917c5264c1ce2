"""Calendar features of a zone-less observation time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parts of the day in display order, with the first hour of each after night.
PARTS_OF_DAY = ["night", "morning", "afternoon", "evening"]
MORNING_FROM_HOUR = 6
AFTERNOON_FROM_HOUR = 12
EVENING_FROM_HOUR = 18

# English weekday names in the order of Spark's ``dayofweek`` (1 = Sunday).
WEEKDAYS_FROM_SUNDAY = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
PERIOD_DATE_PATTERN = "dd-MM-yyyy"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def execution_hour(ts: str | Column = "execution_time") -> Column:
    """Hour of day, 0-23, as an integer."""
    return F.hour(_col(ts)).cast("int")


def part_of_day(ts: str | Column = "execution_time") -> Column:
    """``night`` 0-5, ``morning`` 6-11, ``afternoon`` 12-17, otherwise (null included) ``evening``."""
    h = F.hour(_col(ts))
    return (
        F.when(h < MORNING_FROM_HOUR, "night")
        .when(h < AFTERNOON_FROM_HOUR, "morning")
        .when(h < EVENING_FROM_HOUR, "afternoon")
        .otherwise("evening")
    )


def part_of_day_order(part: str | Column = "part_of_day") -> Column:
    """Sort position of a part-of-day label: night 0 ... evening 3, unknown last."""
    p = _col(part)
    expr = None
    for i, name in enumerate(PARTS_OF_DAY):
        expr = F.when(p == name, i) if expr is None else expr.when(p == name, i)
    return expr.otherwise(len(PARTS_OF_DAY))


def calendar_columns(ts: str | Column = "execution_time") -> dict[str, Column]:
    """``day_of_week``, ``day``, ``month``, ``year`` and ``time_of_day`` of a timestamp."""
    t = _col(ts)
    # Both labels come from the wall-clock value itself, never from a zoned
    # timestamp, so a time is shown as written in every session zone: the
    # weekday from its day number, the time of day from its text form
    # ``yyyy-MM-dd HH:mm:ss[.ffffff]``.
    return {
        "day_of_week": weekday_name(t),
        "day": F.dayofmonth(t).cast("int"),
        "month": F.month(t).cast("int"),
        "year": F.year(t).cast("int"),
        "time_of_day": F.substring(t.cast("string"), 12, 8),
    }


def weekday_name(ts: str | Column = "execution_time") -> Column:
    """English weekday name of a zone-less time or a date."""
    return F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS_FROM_SUNDAY]), F.dayofweek(_col(ts)))


def safe_date(year: str | Column = "year", month: str | Column = "month", day: str | Column = "day") -> Column:
    """Date from its parts, or null when the parts name no valid date."""
    y, m, d = _col(year), _col(month), _col(day)
    text = F.format_string("%04d-%02d-%02d", y, m, d)
    valid = y.between(1, 9999) & m.between(1, 12) & d.between(1, 31)
    return F.when(valid, F.try_to_date(text, "yyyy-MM-dd"))


def period_label(part: str | Column = "part_of_day", date: str | Column = "date") -> Column:
    """Chart label ``<part_of_day> dd-MM-yyyy``, e.g. ``morning 03-03-2026``."""
    return F.concat_ws(" ", _col(part), F.date_format(_col(date), PERIOD_DATE_PATTERN))


# Zone-free arithmetic on wall-clock times.  Observation times are zone-less
# (TIMESTAMP_NTZ); functions that cast them to a zoned timestamp would shift
# wall times that fall into a daylight-saving gap of the session's zone, so
# everything below works on the wall-clock fields alone.


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds with fractions, on wall-clock time whatever the session zone."""
    d = _col(end) - _col(start)
    return (
        F.extract(F.lit("DAY"), d) * F.lit(86400)
        + F.extract(F.lit("HOUR"), d) * F.lit(3600)
        + F.extract(F.lit("MINUTE"), d) * F.lit(60)
        + F.extract(F.lit("SECOND"), d)
    ).cast("double")


def truncate_wall_time(ts: str | Column, unit: str) -> Column:
    """Cut a zone-less time down to the ``minute``, ``hour`` or ``day``, as a zone-less time."""
    t = _col(ts)
    minute = F.minute(t) if unit == "minute" else F.lit(0)
    hour = F.hour(t) if unit in ("minute", "hour") else F.lit(0)
    if unit not in ("minute", "hour", "day"):
        raise ValueError(f"unsupported unit {unit!r}")
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), hour, minute, F.lit(0))


def wall_time_literal(value) -> Column:
    """A zone-less time literal from a ``datetime`` or ``date``, read as wall-clock time."""
    import datetime as _dt

    if isinstance(value, _dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        raise TypeError(f"expected a datetime or date, got {type(value).__name__}")
    return F.lit(text).cast("timestamp_ntz")


def wire_time_text(ts: str | Column) -> Column:
    """A zone-less time written ``yyyy-MM-dd HH:mm:ss`` (whole seconds), as on the topics."""
    return F.substring(_col(ts).cast("string"), 1, 19)
