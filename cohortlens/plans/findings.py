"""Where and when continuation stands out: groups of students by their traits, and months in which the rate shifted."""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.plans.ingest import ingested_rows
from cohortlens.plans.prepare import prepared_table
from cohortlens.schema import COHORT, LABEL
from cohortlens.session import reliable_checkpoint

# Ship this module's Python helpers to executors by value, so workers need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TRAITS = ["Country", "Course", "Institution", "Budget_Level", "Academic_Level", "Political_Phase", "Researched"]


# ---------------------------------------------------------------- groups

def risk_groups(rows: DataFrame, traits: list[str] = TRAITS, least_percent: int = 1, points: int = 10) -> DataFrame:
    """Groups whose rate is ``points`` percentage points above, or below, that of every group with one trait less.

    ``rows`` has the traits and ``continued`` (0 or 1). A group holds at least
    ``least_percent`` of the rows, so each of its values does too: all other
    values are dropped before combinations are counted, which leaves at most
    100 / ``least_percent`` values for a trait whatever the input.
    """
    total = rows.count()
    enough = F.col("labelled") * 100 >= F.lit(total * least_percent)
    values: dict[str, list] = {c: [] for c in traits}
    singles = rows.select(F.explode(F.array(*[F.struct(F.lit(c).alias("trait"), F.col(c).alias("value")) for c in traits])).alias("t"))
    for trait, value, _ in singles.groupBy("t.trait", "t.value").agg(F.count(F.lit(1)).alias("labelled")).where(
        enough & F.col("value").isNotNull()
    ).collect():
        values[trait].append(value)
    common = rows.select(*[F.when(F.col(c).isin(values[c]), F.col(c)).alias(c) for c in traits], "continued")
    combined = common.groupBy(*traits).agg(F.count(F.lit(1)).alias("n"), F.sum("continued").alias("k"))
    grouped = combined.cube(*traits).agg(
        F.sum("n").alias("labelled"), F.sum("k").alias("continued"), *[F.grouping(c).alias(f"no_{c}") for c in traits]
    )
    whole = F.lit(True)
    for c in traits:
        whole &= (F.col(f"no_{c}") == 1) | F.col(c).isNotNull()
    # Null traits are left out of the key, so a parent's key is the group's with one trait made null.
    groups = reliable_checkpoint(grouped.where(whole & enough).select(
        *traits, "labelled", "continued", F.to_json(F.struct(*traits)).alias("key")
    ))
    parent_keys = F.array_compact(F.array(*[
        F.when(F.col(c).isNotNull(), F.to_json(F.struct(*[F.lit(None).cast("string").alias(c) if d == c else F.col(d) for d in traits])))
        for c in traits
    ]))
    exact = lambda c: F.col(c).cast("decimal(18,0)")
    above = (exact("continued") * exact("parent_labelled") - exact("parent_continued") * exact("labelled")) * 100
    bound = exact("labelled") * exact("parent_labelled") * points
    parents = groups.select(F.col("key").alias("parent"), F.col("labelled").alias("parent_labelled"), F.col("continued").alias("parent_continued"))
    judged = groups.withColumn("parent", F.explode(parent_keys)).join(parents, "parent").groupBy("key").agg(
        F.every(above >= bound).alias("high"), F.every(above <= -bound).alias("low")
    )
    return groups.join(judged.where("high or low"), "key").select(
        *traits, "labelled", "continued", (F.lit(100.0) * F.col("continued") / F.col("labelled")).alias("rate_pct")
    )


def find_risk_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of student traits whose continuation rate stands out from that of their parts."""
    rows = ingested_rows(spark, data_dir).where(F.col(LABEL).isin("Yes", "No"))
    return risk_groups(rows.select(*TRAITS, (F.col(LABEL) == "Yes").cast("bigint").alias("continued")))


# ---------------------------------------------------------------- months

def best_cut(rows: np.ndarray, continued: np.ndarray) -> list[int]:
    """Where the segments of the best cut start.

    A segment scores the log-likelihood of its rows at its own rate, and each one
    beyond the first costs the logarithm of all rows. Equal totals go to fewer
    segments, then to the earlier start where they first differ.
    """
    n, k = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (rows, continued))
    cost = math.log(n[-1])
    best: list[tuple[float, tuple[int, ...]]] = [(cost, ())]  # the first segment is free
    for end in range(1, len(n)):
        size, yes = n[end] - n[:end], k[end] - k[:end]
        no = size - yes
        with np.errstate(divide="ignore", invalid="ignore"):
            fit = np.where(yes > 0, yes * np.log(yes / size), 0) + np.where(no > 0, no * np.log(no / size), 0)
        totals = fit - cost + [total for total, _ in best]
        equal = np.flatnonzero(totals >= totals.max() - 1e-9 * max(1.0, abs(totals.max())))
        starts = min((best[i][1] + (int(i),) for i in equal), key=lambda s: (len(s), s))
        best.append((float(totals.max()), starts))
    return list(best[-1][1])


def change_points(rows: DataFrame) -> DataFrame:
    """Segments of each cohort's months, and of all rows' as ``All``; ``rows`` are cleaned rows.

    Months are counted first. A series has one row for each calendar month, a few
    hundred, so it fits in one task whatever the input.
    """
    known = rows.where(F.col(LABEL).isNotNull() & F.col("Intake_Month").isNotNull())
    months = known.groupBy(COHORT, "Intake_Year", "Intake_Month").agg(F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("k"))
    series = months.select(F.explode(F.array(F.col(COHORT), F.lit("All"))).alias(COHORT), "Intake_Year", "Intake_Month", "n", "k")
    series = series.where(F.col(COHORT).isNotNull()).groupBy(COHORT, "Intake_Year", "Intake_Month").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))

    def cut(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["Intake_Year", "Intake_Month"])
        starts = best_cut(part["n"].to_numpy(), part["k"].to_numpy())
        names = [f"{y:04d}-{m:02d}" for y, m in zip(part["Intake_Year"], part["Intake_Month"])]
        found = []
        for number, (a, b) in enumerate(zip(starts, [*starts[1:], len(part)]), 1):
            n, k = int(part["n"].iloc[a:b].sum()), int(part["k"].iloc[a:b].sum())
            found.append((key[0], number, names[a], names[b - 1], n, k, 100 * k / n))
        return pd.DataFrame(found, columns=[COHORT, "segment", "first_month", "last_month", "labelled", "continued", "rate_pct"])

    return series.groupBy(COHORT).applyInPandas(
        cut, f"{COHORT} string, segment int, first_month string, last_month string, labelled bigint, continued bigint, rate_pct double"
    )


def continuation_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of months with one continuation rate, for each cohort and over all cohorts."""
    return change_points(prepared_table(spark, data_dir))
