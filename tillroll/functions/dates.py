"""Month arithmetic and zoneless timestamp literals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(value: Column) -> Column:
    """First day of the calendar month of a date or zoneless timestamp, as a date."""
    return F.trunc(value.cast("date"), "month")


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Calendar months from ``earlier`` to ``later``: year difference * 12 + month difference."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def ntz_literal(value: dt.date | dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal; a date means its midnight."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
