"""Recency, frequency and intensity of member activity logs.

All statistics of one log come from a single aggregation keyed by member.  The
distinct-day count makes Spark pre-aggregate by (member, day) on the map side,
so even a member holding a large share of the log contributes only one row per
active day to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlift.config import ACTIVE_LATE_DAYS, CUTOFF, NO_EVENT_DAYS
from churnlift.functions.time import cutoff_timestamp, whole_days_before


def events_before_cutoff(events: DataFrame, cutoff: str = CUTOFF,
                         time_col: str = "timestamp") -> DataFrame:
    """Rows strictly before the cutoff, columns unchanged; null times drop out."""
    return events.where(F.col(time_col) < cutoff_timestamp(cutoff))


def activity_stats(events: DataFrame, prefix: str, cutoff: str = CUTOFF,
                   time_col: str = "timestamp", active_days: int = ACTIVE_LATE_DAYS) -> DataFrame:
    """One row per member with events before the cutoff.

    ``<p>_days_since`` is the floored whole days from the last event to the
    cutoff, ``<p>_total_events`` counts rows (repeats included),
    ``<p>_unique_days`` counts distinct calendar dates, ``<p>_intensity`` is
    events per active date, and ``<p>_is_active_late`` flags a last event at most
    ``active_days`` whole days old.
    """
    ts = F.col(time_col)
    stats = (events_before_cutoff(events, cutoff, time_col)
             .where(F.col("member_id").isNotNull())
             .groupBy("member_id")
             .agg(F.max(ts).alias("_last"),
                  F.count(F.lit(1)).alias(f"{prefix}_total_events"),
                  F.count_distinct(F.to_date(ts)).alias(f"{prefix}_unique_days")))
    days = whole_days_before(F.col("_last"), cutoff)
    return stats.select(
        "member_id",
        days.alias(f"{prefix}_days_since"),
        f"{prefix}_total_events",
        f"{prefix}_unique_days",
        (F.col(f"{prefix}_total_events") / F.col(f"{prefix}_unique_days")).alias(f"{prefix}_intensity"),
        (days <= active_days).cast("int").alias(f"{prefix}_is_active_late"),
    )


def event_recency(events: DataFrame, prefix: str = "app", cutoff: str = CUTOFF) -> DataFrame:
    return activity_stats(events, prefix, cutoff).select("member_id", f"{prefix}_days_since")


def event_intensity(events: DataFrame, prefix: str = "app", cutoff: str = CUTOFF) -> DataFrame:
    return activity_stats(events, prefix, cutoff).select(
        "member_id", f"{prefix}_total_events", f"{prefix}_unique_days", f"{prefix}_intensity")


def active_late_flag(events: DataFrame, prefix: str = "app", cutoff: str = CUTOFF,
                     active_days: int = ACTIVE_LATE_DAYS) -> DataFrame:
    return activity_stats(events, prefix, cutoff, active_days=active_days).select(
        "member_id", f"{prefix}_days_since", f"{prefix}_is_active_late")


ACTIVITY_COLUMNS = ("days_since", "total_events", "unique_days", "intensity", "is_active_late")


def impute_activity(df: DataFrame, prefix: str, no_event_days: int = NO_EVENT_DAYS) -> DataFrame:
    """Fills a left-joined activity block: nulls become 0, and days since becomes
    ``no_event_days`` where intensity is 0 (a member with no event)."""
    cols = [f"{prefix}_{c}" for c in ACTIVITY_COLUMNS]
    filled = df.fillna(0, subset=cols)
    days = f"{prefix}_days_since"
    return filled.withColumn(
        days, F.when(F.col(f"{prefix}_intensity") == 0, F.lit(no_event_days)).otherwise(F.col(days)))


def activity_block(spine: DataFrame, events: DataFrame | None, prefix: str,
                   cutoff: str = CUTOFF) -> DataFrame:
    """Left-joins one log's activity statistics onto a member spine and fills gaps.

    Without a log the block still exists, with every member at no activity.
    """
    if events is None:
        out = spine
        for c, v in zip(ACTIVITY_COLUMNS, (NO_EVENT_DAYS, 0, 0, 0.0, 0)):
            kind = {"days_since": "int", "total_events": "bigint", "unique_days": "bigint",
                    "intensity": "double", "is_active_late": "int"}[c]
            out = out.withColumn(f"{prefix}_{c}", F.lit(v).cast(kind))
        return out
    return impute_activity(spine.join(activity_stats(events, prefix, cutoff), "member_id", "left"), prefix)
