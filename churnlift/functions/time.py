"""Cutoff literals and whole-day differences."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def cutoff_timestamp(cutoff: str) -> Column:
    """The cutoff as a zone-less (TIMESTAMP_NTZ) literal, comparable with NTZ columns
    without a session-time-zone cast."""
    return F.lit(dt.datetime.fromisoformat(cutoff).isoformat(sep=" ")).cast("timestamp_ntz")


def cutoff_date(cutoff: str) -> Column:
    """The calendar day of the cutoff as a date literal."""
    return F.lit(dt.datetime.fromisoformat(cutoff).date())


def whole_days_before(ts: Column, cutoff: str) -> Column:
    """floor((cutoff - ts) / 24 hours) as an int; negative for times after the cutoff.

    Elapsed time is floored, so 23:00 on the eve of a midnight cutoff is 0 days
    old, where a calendar-day difference would say 1.
    """
    micros = F.timestamp_diff("MICROSECOND", ts, cutoff_timestamp(cutoff))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def days_from(day: Column, cutoff: str) -> Column:
    """Cutoff date minus ``day`` in days: 0 on the cutoff day, negative after it."""
    return F.datediff(cutoff_date(cutoff), day)
