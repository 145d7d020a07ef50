"""Exact lookups and derived scores of the cleaned table.

All lookups match text exactly (case and spaces count); unknown text and null
give null. They compile to ``CASE WHEN`` chains inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.schema import (
    BUDGET_MIDPOINTS,
    LEVEL_CODES,
    PHASE_NUMBERS,
    RESULT_BAND_EDGES,
    YES_NO_CODES,
)


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def lookup(col: str | Column, mapping: dict[str, int]) -> Column:
    """Exact text-to-int lookup; anything not in ``mapping`` gives null."""
    col = _c(col)
    expr = None
    for key, value in mapping.items():
        expr = F.when(col == key, F.lit(value)) if expr is None else expr.when(col == key, F.lit(value))
    return expr.otherwise(F.lit(None)).cast("int")


def budget_midpoint(col: str | Column) -> Column:
    return lookup(col, BUDGET_MIDPOINTS)


def phase_number(col: str | Column) -> Column:
    return lookup(col, PHASE_NUMBERS)


def level_code(col: str | Column) -> Column:
    return lookup(col, LEVEL_CODES)


def yes_no_code(col: str | Column) -> Column:
    return lookup(col, YES_NO_CODES)


def nan_to_null(col: str | Column) -> Column:
    """Spark's NaN is a value that sorts above every number; the cleaned table wants null."""
    col = _c(col)
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def result_band(col: str | Column) -> Column:
    """Right-closed GPA bands 0, 1, 2; null, NaN and values outside [0, 4] give null."""
    col = _c(col)
    lo, e1, e2, hi = RESULT_BAND_EDGES
    return (
        F.when(F.isnan(col), F.lit(None))
        .when((col >= lo) & (col <= e1), F.lit(0))
        .when((col > e1) & (col <= e2), F.lit(1))
        .when((col > e2) & (col <= hi), F.lit(2))
        .otherwise(F.lit(None))
        .cast("int")
    )


def budget_academic_score(budget_level: str | Column, academic_level: str | Column) -> Column:
    """Sum of the two level codes; null when either is null."""
    return (_c(budget_level) + _c(academic_level)).cast("int")


def gpa_academic_match(band: str | Column, academic_level: str | Column) -> Column:
    """1 when the GPA band equals the academic level code, else 0 (never null)."""
    band, level = _c(band), _c(academic_level)
    return F.when(band.isNotNull() & level.isNotNull() & (band == level), F.lit(1)).otherwise(F.lit(0))


def round_half_even(col: Column, digits: int = 2) -> Column:
    """Scale, round half to even with ``rint`` and scale back, as NumPy's ``around`` does."""
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)
