"""What logged scores mean as probabilities, and how sure the models' test figures are."""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import evaluation as ev
from cohortlens.operators.ordering import grouped_running_totals
from cohortlens.session import reliable_checkpoint
from cohortlens.sources.tables import read_table

# Ship this module's Python helpers to executors by value, so workers need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MODEL = ["run_id", "model"]
_STEP = "run_id bigint, model string, lowest_score double, highest_score double, rows bigint, positives bigint"
#: Samples drawn for each interval; its ends are then within about 1% of its width.
DRAWS = 4000
#: Scores of a model are resampled in so many runs of neighbours; equal scores stay together.
SCORE_CELLS = 1000


def _usable(log: DataFrame) -> DataFrame:
    return log.where(F.col("label").isin(0, 1) & ~F.isnan("score"))


# ---------------------------------------------------------------- calibration

def rising_steps(steps: pd.DataFrame) -> pd.DataFrame:
    """Pool neighbours until the share of positives rises from each step to the next.

    This is the rising function nearest to the labels. Steps pooled in parts and
    then together give the same result as all at once.
    """
    pooled: list[list] = []
    for low, high, rows, positives in steps.sort_values("lowest_score")[["lowest_score", "highest_score", "rows", "positives"]].itertuples(index=False):
        step = [low, high, int(rows), int(positives)]
        while pooled and pooled[-1][3] * step[2] >= step[3] * pooled[-1][2]:
            before = pooled.pop()
            step = [before[0], step[1], before[2] + step[2], before[3] + step[3]]
        pooled.append(step)
    return pd.DataFrame(pooled, columns=["lowest_score", "highest_score", "rows", "positives"])


def _pool_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for (run_id, model), steps in batch.groupby(_MODEL):
            yield rising_steps(steps).assign(run_id=run_id, model=model)[["run_id", "model", *_COLUMNS]]


_COLUMNS = ["lowest_score", "highest_score", "rows", "positives"]


def fit_calibration(scored: DataFrame) -> DataFrame:
    """Steps of each model's calibration (``_STEP``).

    Neighbouring scores are pooled in their own partitions first. Among n labels
    at most about n ** (2/3) steps can rise, so few are left to pool together.
    """
    each = scored.groupBy(*_MODEL, "score").agg(F.count(F.lit(1)).alias("rows"), F.sum("label").cast("bigint").alias("positives"))
    steps = each.select(*_MODEL, F.col("score").alias("lowest_score"), F.col("score").alias("highest_score"), "rows", "positives")
    order = [*_MODEL, "lowest_score"]
    parts = steps.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(_pool_groups, _STEP)
    return parts.groupBy(*_MODEL).applyInPandas(lambda key, part: rising_steps(part).assign(run_id=key[0], model=key[1])[[*_MODEL, *_COLUMNS]], _STEP)


def calibrate(log: DataFrame) -> DataFrame:
    """Calibration fitted on the validation rows, with the test rows that each step applies to."""
    usable = _usable(log)
    steps = reliable_checkpoint(fit_calibration(usable.where("split = 'validation'")))
    tested = usable.where("split = 'test'").groupBy(*_MODEL, "score").agg(
        F.count(F.lit(1)).alias("test_rows"), F.sum("label").cast("bigint").alias("test_positives")
    )
    # A score's step is the last one that starts at or below it, or the first.
    both = steps.select(*_MODEL, F.col("lowest_score").alias("score"), F.lit(1).alias("starts")).unionByName(
        tested.withColumn("starts", F.lit(0)), allowMissingColumns=True
    )
    placed = grouped_running_totals(both, _MODEL, [F.col("score"), F.desc("starts")], {"before": "starts"})
    number = F.when(F.col("starts") == 1, F.col("before") + 1).otherwise(F.greatest("before", F.lit(1)))
    counts = placed.groupBy(*_MODEL, number.alias("number")).agg(
        F.max(F.when(F.col("starts") == 1, F.col("score"))).alias("lowest_score"),
        F.coalesce(F.sum("test_rows"), F.lit(0)).alias("test_rows"),
        F.coalesce(F.sum("test_positives"), F.lit(0)).alias("test_positives"),
    )
    return steps.join(counts, [*_MODEL, "lowest_score"]).select(
        *_MODEL, "lowest_score", "highest_score", (F.col("positives") / F.col("rows")).alias("probability"),
        "rows", "positives", "test_rows", "test_positives",
    )


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of students who continue at each score of each model, learnt on validation and counted on test rows."""
    return calibrate(read_table(spark, data_dir, "score_log"))


# ---------------------------------------------------------------- intervals

_METRICS = ["accuracy", "precision", "recall", "f1", "roc_auc"]


def resampled_metrics(counts: np.ndarray, draws: int, seed: int) -> np.ndarray:
    """``_METRICS`` of samples drawn with replacement; one row for each sample.

    ``counts[cell, label, prediction]`` counts rows, cells by rising score. A
    sample is as large as the rows; a metric without a value in it is NaN.
    """
    rng = np.random.default_rng(seed)
    filled = np.flatnonzero(counts)
    total = int(counts.sum())
    cell, label, prediction = np.unravel_index(filled, counts.shape)
    found = []
    for start in range(0, draws, 250):
        sample = rng.multinomial(total, counts.ravel()[filled] / total, min(250, draws - start)).astype(float)
        tp, fp, fn = (sample[:, (label == y) & (prediction == z)].sum(axis=1) for y, z in ((1, 1), (0, 1), (1, 0)))
        right = sample[:, label == prediction].sum(axis=1)
        by_cell = np.zeros((2, len(sample), len(counts)))
        for y in (0, 1):
            np.add.at(by_cell[y].T, cell[label == y], sample[:, label == y].T)
        below = np.cumsum(by_cell[0], axis=1) - by_cell[0] / 2
        with np.errstate(invalid="ignore", divide="ignore"):
            area = (by_cell[1] * below).sum(axis=1) / (by_cell[1].sum(axis=1) * by_cell[0].sum(axis=1))
        ratio = lambda a, b: np.divide(a, b, out=np.zeros(len(a)), where=b > 0)
        found.append(np.stack([right / total, ratio(tp, tp + fp), ratio(tp, tp + fn), ratio(2 * tp, 2 * tp + fp + fn), area], axis=1))
    return np.concatenate(found)


def intervals(log: DataFrame) -> DataFrame:
    """``value`` and the ``lower`` and ``upper`` ends of its 95% interval for each metric of each model on its test rows.

    Rows are counted by runs of neighbouring scores, and the counts are
    resampled, so the work of drawing does not grow with the log.
    """
    test = _usable(log).where((F.col("split") == "test") & F.col("prediction").isin(0, 1))
    kinds = [f"n{y}{z}" for y in (0, 1) for z in (0, 1)]
    scores = test.groupBy(*_MODEL, "score").agg(F.count(F.lit(1)).alias("rows"), *[
        F.count_if((F.col("label") == int(kind[1])) & (F.col("prediction") == int(kind[2]))).alias(kind) for kind in kinds
    ])
    ranked = grouped_running_totals(scores, _MODEL, [F.col("score")], {"before": "rows"}, totals={"all_rows": "rows"})
    cell = F.floor(F.col("before") * SCORE_CELLS / F.col("all_rows")).cast("int")
    # At most one row for each cell of a model.
    cells = ranked.groupBy(*_MODEL, cell.alias("cell")).agg(*[F.sum(name).alias(name) for name in kinds])

    def resample(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        counts = part.sort_values("cell")[kinds].to_numpy().reshape(-1, 2, 2)
        samples = resampled_metrics(counts, DRAWS, zlib.crc32(repr((int(key[0]), key[1])).encode()))
        own = [counts[:, y].sum() for y in (0, 1)]
        below = np.cumsum(counts[:, 0].sum(axis=1)) - counts[:, 0].sum(axis=1) / 2
        area = float((counts[:, 1].sum(axis=1) * below).sum()) / (own[0] * own[1]) if own[0] and own[1] else np.nan
        ends = [np.nanpercentile(column, [2.5, 97.5]) if np.isfinite(column).any() else (np.nan, np.nan) for column in samples.T]
        return pd.DataFrame({
            "run_id": key[0], "model": key[1], "metric": _METRICS, "low": [e[0] for e in ends], "high": [e[1] for e in ends],
            "in_cells": [np.nan] * 4 + [area],
        })

    ends = cells.groupBy(*_MODEL).applyInPandas(resample, "run_id bigint, model string, metric string, low double, high double, in_cells double")
    values = ev.accuracy_table(test, _MODEL).join(ev.precision_recall_f1(test, _MODEL), _MODEL).join(
        ev.roc_auc(test, _MODEL).drop("rows"), _MODEL
    )
    long = values.select(*_MODEL, F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in _METRICS
    ])).alias("m")).select(*_MODEL, "m.*")
    # Scores in one cell count as equal while drawing; the exact value makes up for it.
    moved = F.when(F.col("metric") == "roc_auc", F.col("value") - F.col("in_cells")).otherwise(0.0)
    within = lambda end: F.when(F.col("value").isNotNull(), F.least(F.greatest(F.col(end) + moved, F.lit(0.0)), F.lit(1.0)))
    return long.join(ends, [*_MODEL, "metric"]).select(
        *_MODEL, "metric", "value", within("low").alias("lower"), within("high").alias("upper")
    )


def metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% intervals of each model's test accuracy, precision, recall, F1 and ROC-AUC."""
    return intervals(read_table(spark, data_dir, "score_log"))
