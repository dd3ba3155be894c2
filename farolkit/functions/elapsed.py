"""Elapsed whole days, months and years at a reference instant."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..constants import DAYS_PER_MONTH, DAYS_PER_YEAR

_MICROS_PER_DAY = 86_400_000_000


def default_as_of(ref_date: Column) -> Column:
    """Midnight after a month-end reference date, as a local timestamp."""
    return F.date_add(ref_date, 1).cast("timestamp_ntz")


def as_of_column(as_of, ref_date: Column | None = None) -> Column:
    """The reference instant: a fixed value when given, else midnight after `ref_date`."""
    if as_of is None:
        if ref_date is None:
            raise ValueError("as_of is required when there is no ref_date")
        return default_as_of(ref_date)
    if isinstance(as_of, Column):
        return as_of.cast("timestamp_ntz")
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if isinstance(as_of, dt.date) and not isinstance(as_of, dt.datetime):
        as_of = dt.datetime(as_of.year, as_of.month, as_of.day)
    return F.lit(as_of).cast("timestamp_ntz")


def elapsed_days(t: Column, as_of: Column) -> Column:
    """floor((as_of - t) in days), fractions kept before the floor, in exact integer math.

    `datediff` counts midnights and `timestampdiff(DAY)` truncates toward zero, so neither
    is right once a value has a time of day or lies in the future.
    """
    micros = F.timestamp_diff("MICROSECOND", t, as_of)
    whole = micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))
    return F.call_function("div", whole, F.lit(_MICROS_PER_DAY))


def months_since(t: Column, as_of: Column) -> Column:
    """Whole elapsed days over 30.4375; negative for future dates, null for null."""
    return elapsed_days(t, as_of) / F.lit(DAYS_PER_MONTH)


def age_years(birth: Column, as_of: Column) -> Column:
    """Whole elapsed days over 365.25, not rounded."""
    return elapsed_days(birth, as_of) / F.lit(DAYS_PER_YEAR)
