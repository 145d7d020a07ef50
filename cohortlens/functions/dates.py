"""Day-first intake date parsing and date-derived features.

Dates arrive as typed text in several shapes. Accepted, after trimming:
``d/M/yyyy`` with one- or two-digit day and month, optionally followed by
`` H:mm`` or `` H:mm:ss``, and ISO ``yyyy-MM-dd``. Everything else, and any
day that does not exist in the calendar, becomes null. A text of one of these
shapes is split at its separators and assembled with ``try_make_timestamp_ntz``,
so validity is checked by the calendar itself and no format is guessed from
the first row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\r\x0b\x0c\u00a0"
DAY_FIRST = r"^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):([0-5]\d)(?::([0-5]\d))?)?$"
ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})$"


def parse_day_first(col: str | Column) -> Column:
    """Parse typed day-first dates into ``timestamp_ntz``; unparseable text gives null."""
    text = F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITE_SPACE))
    # Spark splits a text once for all its parts only if none of them stands in a branch.
    parts = F.split(text, "[-/ :]")

    def part(i: Column) -> Column:
        return F.get(parts, i).try_cast("int")

    def place(day_first: int, iso: int) -> Column:
        return F.when(text.rlike(DAY_FIRST), F.lit(day_first)).when(text.rlike(ISO_DATE), F.lit(iso))

    time = [F.coalesce(part(F.lit(i)), F.lit(0)) for i in (3, 4, 5)]
    # Text of no accepted shape has no year.
    return F.try_make_timestamp_ntz(part(place(2, 0)), part(F.lit(1)), part(place(0, 2)), *time)


def intake_month(ts: str | Column) -> Column:
    return F.month(ts)


def intake_year(ts: str | Column) -> Column:
    return F.year(ts)


def intake_season(ts: str | Column) -> Column:
    """The intake 'season' is the calendar quarter: months 1-3 give 1, ..., 10-12 give 4."""
    return F.quarter(ts)


def epoch_seconds(ts: str | Column) -> Column:
    """Seconds since 1970-01-01 of a zone-less timestamp, independent of the session zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (
        F.unix_date(F.to_date(ts)).cast("long") * F.lit(86400)
        + F.hour(ts) * F.lit(3600) + F.minute(ts) * F.lit(60) + F.second(ts)
    )


def whole_days_after(first_second: Column, ts: str | Column) -> Column:
    """Whole elapsed 24-hour periods from a time given in ``epoch_seconds`` to ``ts`` (23:00 to 01:00 next day is 0)."""
    return F.floor((epoch_seconds(ts) - first_second) / F.lit(86400)).cast("int")


def whole_days_since(first: Column, ts: str | Column) -> Column:
    """``whole_days_after`` a timestamp."""
    return whole_days_after(epoch_seconds(first), ts)
