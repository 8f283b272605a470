"""Date arithmetic: ages, 30-day installment periods and term lengths."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schema import INSTALLMENT_DAYS


def as_date(value: dt.date | str) -> Column:
    """A literal date column from a ``date`` or an ISO string."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def age_in_years(birth_date: Column, as_of: dt.date | str) -> Column:
    """Days from birth to ``as_of`` over 365, rounded half away from zero.

    This is how the eligibility rules count age, so 17.5 years counts as 18.
    """
    days = F.datediff(as_date(as_of), birth_date)
    return F.round(days.cast("decimal(12,0)") / F.lit(365).cast("decimal(3,0)"), 0).cast("int")


def next_period(d: Column, periods: Column | int = 1) -> Column:
    """``d`` moved on by whole 30-day periods; never calendar months."""
    if isinstance(periods, int):
        return F.date_add(d, INSTALLMENT_DAYS * periods)
    return F.date_add(d, (periods * F.lit(INSTALLMENT_DAYS)).cast("int"))


def term_days(start: Column, end: Column) -> Column:
    return F.datediff(end, start)


def installment_count(start: Column, end: Column) -> Column:
    """Number of 30-day installments in a term: ``floor((days + 15) / 30)``."""
    return F.floor((term_days(start, end) + F.lit(INSTALLMENT_DAYS // 2)) / F.lit(INSTALLMENT_DAYS)).cast("int")


MICROS_PER_DAY = 86_400_000_000
EPOCH = dt.date(1970, 1, 1)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_add(F.lit(EPOCH), F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight(d: Column) -> Column:
    """The instant a date starts in UTC, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(d).cast("long") * F.lit(86_400))
