"""Display formatting for report values, as built-in Column expressions.

Clock labels are computed arithmetically from a minute of the day rather than with
`date_format`, so no time-zone rule can shift them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftbook.functions.parsing import MS_PER_HOUR

NOT_AVAILABLE = "N/A"

# Full English weekday names, Monday first (index 0), as the reports print them.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clock_label(minute: str | Column, missing: str | None = None) -> Column:
    """12-hour clock label of a whole minute of the day: 0 -> '12:00 AM', 1090 -> '6:10 PM'."""
    t = _col(minute).cast("int")
    hour12 = ((F.floor(t / 60).cast("int") + 11) % 12) + 1
    label = F.format_string(
        "%d:%02d %s", hour12, (t % 60).cast("int"), F.when(t < 720, "AM").otherwise("PM")
    )
    label = F.when(t.isNotNull(), label)
    return label if missing is None else F.coalesce(label, F.lit(missing))


def mean_clock_label(mean_minutes: str | Column) -> Column:
    """Label of a mean minute: round half up to a whole minute (carrying into the hour)."""
    m = _col(mean_minutes)
    return clock_label(F.floor(m + F.lit(0.5)).cast("int"), NOT_AVAILABLE)


def round_hours(hours: str | Column) -> Column:
    """Hours to two places: scale by 100, round half to even, divide by 100 (1.015 -> 1.01)."""
    return F.rint(_col(hours) * 100) / 100


def ms_to_hours(ms: str | Column) -> Column:
    return _col(ms) / F.lit(MS_PER_HOUR)


def hours_label(hours: str | Column) -> Column:
    """'9.33 h' style text with exactly two decimals, or 'N/A' for null."""
    h = _col(hours)
    return F.when(h.isNull(), F.lit(NOT_AVAILABLE)).otherwise(
        F.format_string("%.2f h", round_hours(h))
    )


def date_label(d: str | Column) -> Column:
    """ISO yyyy-MM-dd text of a date, or 'N/A' for null."""
    return F.coalesce(_col(d).cast("string"), F.lit(NOT_AVAILABLE))


def weekday_index(d: str | Column) -> Column:
    """0 for Monday through 6 for Sunday."""
    return F.weekday(_col(d)).cast("int")


def weekday_name(d: str | Column) -> Column:
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, weekday_index(d) + 1)
