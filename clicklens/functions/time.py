"""Local-time expressions on epoch-second click times.

All of them use integer arithmetic on the epoch second plus a fixed offset, so
they never depend on the session time zone and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicklens.schema import ANCHOR_EPOCH_DAY, LOCAL_OFFSET_SECONDS

SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_seconds(t: str | Column, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Epoch seconds shifted onto the local wall clock."""
    return _col(t) + F.lit(offset_seconds)


def local_epoch_day(t: str | Column, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Days since 1970-01-01 on the local clock (floor division, exact for negatives)."""
    s = local_seconds(t, offset_seconds)
    return ((s - F.pmod(s, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)).cast("long")


def day_index(t: str | Column, offset_seconds: int = LOCAL_OFFSET_SECONDS,
              anchor_epoch_day: int = ANCHOR_EPOCH_DAY) -> Column:
    """Local days since the anchor date: 0 on the anchor day, negative before it."""
    return (local_epoch_day(t, offset_seconds) - F.lit(anchor_epoch_day)).cast("int")


def local_hour(t: str | Column, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Local hour of day, 0 to 23."""
    return (F.pmod(local_seconds(t, offset_seconds), F.lit(SECONDS_PER_DAY)) / F.lit(3600)) \
        .cast("long").cast("int")


def local_date(t: str | Column, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Local calendar date."""
    return F.date_from_unix_date(local_epoch_day(t, offset_seconds).cast("int"))


def day_of_month(t: str | Column, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Local calendar day of month, 1 to 31."""
    return F.dayofmonth(local_date(t, offset_seconds))


def patched_day_of_month(t: str | Column, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Day of month with 31 rewritten as 0.

    This is the original day axis of the job: it orders days correctly only for a
    span that starts on the 31st and ends before the next month end. The
    days-since-anchor index of :func:`day_index` is the general form.
    """
    d = day_of_month(t, offset_seconds)
    return F.when(d == 31, F.lit(0)).otherwise(d).cast("int")


def epoch_to_local_time(t: str | Column, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Zone-less local date-time (``timestamp_ntz``) of an epoch second."""
    return F.timestamp_add("SECOND", local_seconds(t, offset_seconds),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def with_day_hour(df, t: str = "context_timestamp", offset_seconds: int = LOCAL_OFFSET_SECONDS,
                  anchor_epoch_day: int = ANCHOR_EPOCH_DAY):
    """Add ``day`` (days since the anchor) and ``hour`` columns to a click table."""
    return df.withColumns({
        "day": day_index(t, offset_seconds, anchor_epoch_day),
        "hour": local_hour(t, offset_seconds),
    })


def day_range_predicate(t: str | Column, first_day: int, last_day: int,
                        offset_seconds: int = LOCAL_OFFSET_SECONDS,
                        anchor_epoch_day: int = ANCHOR_EPOCH_DAY) -> Column:
    """``first_day <= day_index(t) <= last_day`` as a plain range on the raw epoch second.

    It states the same condition as a filter on :func:`day_index`, but on the
    stored column, so Parquet scans can push it down and skip row groups.
    """
    lo = (anchor_epoch_day + first_day) * SECONDS_PER_DAY - offset_seconds
    hi = (anchor_epoch_day + last_day + 1) * SECONDS_PER_DAY - offset_seconds
    col = _col(t)
    return (col >= F.lit(lo)) & (col < F.lit(hi))
