"""Months and grace periods.

A month is a ``date`` on the first day of the month. Play reports have a
grace period: a report is on time when it arrives before 00:00 UTC on the
30th day after the first day of the following month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

GRACE_DAYS = 30


def as_month(month: str | dt.date) -> dt.date:
    """Normalise a month argument to the first day of that month."""
    if isinstance(month, str):
        month = dt.date.fromisoformat(month[:10])
    return month.replace(day=1)


def month_lit(month: str | dt.date) -> Column:
    return F.lit(as_month(month))


def grace_deadline(month: Column | str, days: int = GRACE_DAYS) -> Column:
    """The instant a month's grace period ends: first of next month plus ``days``, 00:00 UTC.

    Computed from days since the epoch, so it does not depend on the
    session time zone.
    """
    month = F.col(month) if isinstance(month, str) else month
    deadline = F.date_add(F.add_months(month, 1), days)
    return F.timestamp_seconds(F.unix_date(deadline).cast("bigint") * 86400)


def is_late(month: Column | str, logged_at: Column | str, days: int = GRACE_DAYS) -> Column:
    logged_at = F.col(logged_at) if isinstance(logged_at, str) else logged_at
    return logged_at >= grace_deadline(month, days)
