"""Calendar labels and timestamp construction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_ending_monday(day: Column) -> Column:
    """The first Monday on or after ``day``: Tuesday-to-Monday weeks.

    ``date_trunc('week')`` would give the opening Monday instead.
    """
    return F.next_day(F.date_sub(day, 1), "MON")


def week_starting_monday(day: Column) -> Column:
    """The Monday on or before ``day``."""
    return F.date_sub(F.next_day(day, "MON"), 7)


def hhmm_timestamp(day: Column, hhmm_text: Column) -> Column:
    """Timestamp (no zone) from a date and an HHMM time written as an integer.

    ``'5'`` is 00:05 and ``'612'`` or ``'0612'`` is 06:12.  NULL, non-integer
    text, an hour above 23 or a minute above 59 give NULL.
    """
    t = F.trim(hhmm_text).try_cast("int")
    hour = F.floor(t / 100).cast("int")
    minute = (t % 100).cast("int")
    ok = t.isNotNull() & (t >= 0) & (hour <= 23) & (minute <= 59)
    return F.when(
        ok,
        day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour, minute, F.lit(0)),
    )


def first_iso_date(text: Column) -> Column:
    """The first ``YYYY-MM-DD`` found in ``text`` as a date, NULL if none."""
    found = F.regexp_extract(text, r"(\d{4}-\d{2}-\d{2})", 1)
    return F.try_to_date(F.nullif(found, F.lit("")), "yyyy-MM-dd")


def day_range(start: Column, stop: Column, step_days: int = 1) -> Column:
    """Array of dates from ``start`` to ``stop`` inclusive; empty if reversed."""
    return F.when(
        start <= stop,
        F.sequence(start, stop, F.expr(f"interval {step_days} day")),
    ).otherwise(F.array().cast("array<date>"))
