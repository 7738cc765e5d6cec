"""Calendar helpers: monthly and weekly cohorts, partial-cohort flags, elapsed time.

Timestamps are ``timestamp_ntz`` (wall-clock, no zone); every helper here is
independent of the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def cohort_month(ts: Column) -> Column:
    """Monthly cohort label ``yyyy-MM``; sorts chronologically as text."""
    return F.date_format(ts, "yyyy-MM")


def week_start(ts: Column) -> Column:
    """Monday on or before the day of ``ts``."""
    return F.date_trunc("week", ts).cast("date")


def month_label(day: dt.date) -> str:
    return f"{day.year:04d}-{day.month:02d}"


def previous_month_label(day: dt.date) -> str:
    year, month = (day.year - 1, 12) if day.month == 1 else (day.year, day.month - 1)
    return f"{year:04d}-{month:02d}"


def partial_cohorts(as_of: dt.date, grace_day: int = 15) -> list[str]:
    """Cohorts still incomplete on ``as_of``: its month, and the previous one
    while the day of month is below ``grace_day``."""
    labels = [month_label(as_of)]
    if as_of.day < grace_day:
        labels.append(previous_month_label(as_of))
    return labels


def is_partial_calendar(cohort: Column, as_of: dt.date, grace_day: int = 15) -> Column:
    return cohort.isin(partial_cohorts(as_of, grace_day))


def is_partial_listed(cohort: Column, cohorts) -> Column:
    return F.coalesce(cohort.isin(list(cohorts)), F.lit(False))


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp."""
    day = F.unix_date(F.to_date(ts)).cast("long")
    second = F.date_part(F.lit("SECOND"), ts)  # seconds with fraction, decimal(8,6)
    micros_of_day = (
        F.hour(ts).cast("long") * F.lit(3_600_000_000)
        + F.minute(ts).cast("long") * F.lit(60_000_000)
        + (second * F.lit(1_000_000)).cast("long")
    )
    return day * F.lit(MICROS_PER_DAY) + micros_of_day


def month_range(label: str) -> tuple[dt.datetime, dt.datetime]:
    """Half-open [start, end) wall-clock range of a ``yyyy-MM`` cohort."""
    year, month = int(label[:4]), int(label[5:7])
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + (month == 12), 1 if month == 12 else month + 1, 1)
    return start, end
