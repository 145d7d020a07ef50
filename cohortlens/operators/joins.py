"""Joins against lookup tables, broadcasting only sides with a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup side shipped to every executor on the strength of a proven bound.
BROADCAST_ROW_LIMIT = 2_000_000


def join_lookup(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str],
    how: str = "inner",
    max_rows: int | None = None,
) -> DataFrame:
    """Join ``big`` with a lookup table ``small``.

    ``max_rows`` is a bound on the rows of ``small`` that holds by construction
    (the fixed cohorts table, a table with one row per range bucket). With such
    a bound under ``BROADCAST_ROW_LIMIT`` the lookup is broadcast. Without one
    (the manifest grows with the deliveries, a code dictionary with the data)
    the planner decides from size statistics, and adaptive execution decides
    again from the real shuffle sizes, falling back to a sort-merge join that
    it can split when a key is skewed.
    """
    if max_rows is not None and max_rows <= BROADCAST_ROW_LIMIT:
        small = F.broadcast(small)
    return big.join(small, on=on, how=how)
