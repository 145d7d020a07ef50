"""Shared fixtures: one local Spark session and the test tables folder."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (
        SparkSession.builder.master("local[8]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cohortlens-test-ckpt-"))
    yield session


def normalise(value):
    """A comparable form of one cell: nulls and NaN as None, numbers as rounded floats."""
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, bool):
        return float(value)
    if isinstance(value, (int, float, Decimal)):
        return float(value)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, (datetime, date)):
        return value.isoformat()
    return value


def _key(value):
    if isinstance(value, float):
        return repr(round(value, 6))
    if isinstance(value, tuple):
        return tuple(_key(v) for v in value)
    return repr(value)


def as_rows(records, columns):
    """Rows as normalised tuples, in a stable order that tolerates float noise."""
    rows = [tuple(normalise(r[c]) for c in columns) for r in records]
    return sorted(rows, key=lambda row: tuple(_key(v) for v in row))


def same_value(a, b, tol: float = 1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, tol) for x, y in zip(a, b))
    return a == b


def same_rows(got, want, tol: float = 1e-9) -> list:
    """Pairs of rows that differ (empty when both lists hold the same rows)."""
    return [(g, w) for g, w in zip(got, want) if not same_value(g, w, tol)]
