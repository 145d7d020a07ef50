"""Validity of raw sheet values under the cleaning rules.

A value is invalid when it is present but the cleaning rules turn it into null.
Name, Country, Course and Institution accept any text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions import codes, dates

# Sheet columns that the cleaning rules can reject, in sheet order.
CHECKED_COLUMNS = [
    "Date_Intake", "Result", "Budget", "Budget_Level", "Academic_Level",
    "Political_Phase", "Researched", "Continuation",
]


def cleaned_value(column: str) -> Column | None:
    """The cleaned form of a checked sheet column (null where the raw value is rejected)."""
    c = F.col(column)
    if column == "Date_Intake":
        return dates.parse_day_first(c)
    if column == "Result":
        return F.when((c >= 0) & (c <= 4), c)
    if column == "Budget":
        return codes.budget_midpoint(c)
    if column in ("Budget_Level", "Academic_Level"):
        return codes.level_code(c)
    if column == "Political_Phase":
        return codes.phase_number(c)
    if column in ("Researched", "Continuation"):
        return codes.yes_no_code(c)
    return None


def is_invalid(column: str) -> Column:
    """True when the raw value is present and the cleaning rules reject it."""
    cleaned = cleaned_value(column)
    if cleaned is None:
        return F.lit(False)
    raw = F.col(column)
    present = raw.isNotNull()
    if column == "Result":
        present = present & ~F.isnan(raw)
    return present & cleaned.isNull()


def is_null(column: str) -> Column:
    raw = F.col(column)
    if column == "Result":
        return raw.isNull() | F.isnan(raw)
    return raw.isNull()

