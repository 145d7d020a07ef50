"""Classifier evaluation over a scored table ``(group..., label, score, prediction)``.

Everything is computed from counts: confusion cells by conditional
aggregation, ROC points and areas from per-score counts with running sums in
descending score order. The running sums use the distributed helper, so a
group holding a third of all rows still spreads over many tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.ordering import grouped_running_totals


def valid_scores(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows whose label and prediction are each 0 or 1."""
    return df.where(F.col(label).isin(0, 1) & F.col(prediction).isin(0, 1))


def _ratio(num: Column, den: Column) -> Column:
    """num / den, and 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def confusion_counts(df: DataFrame, group: list[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    y, p = F.col(label), F.col(prediction)
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )


def accuracy(counts: DataFrame) -> Column:
    return _ratio(F.col("tp") + F.col("tn"), F.col("rows"))


def precision(counts: DataFrame | None = None) -> Column:
    return _ratio(F.col("tp"), F.col("tp") + F.col("fp"))


def recall(counts: DataFrame | None = None) -> Column:
    return _ratio(F.col("tp"), F.col("tp") + F.col("fn"))


def f1(counts: DataFrame | None = None) -> Column:
    return _ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))


def accuracy_table(df: DataFrame, group: list[str]) -> DataFrame:
    c = confusion_counts(df, group)
    return c.select(*group, "rows", accuracy(c).alias("accuracy"))


def precision_recall_f1(df: DataFrame, group: list[str]) -> DataFrame:
    c = confusion_counts(df, group)
    return c.select(
        *group, "tp", "fp", "fn", "tn",
        precision().alias("precision"), recall().alias("recall"), f1().alias("f1"),
    )


def confusion_matrix(df: DataFrame, group: list[str]) -> DataFrame:
    """Four (actual, predicted) cells per group; cells that never occur give 0."""
    c = confusion_counts(df, group)
    cells = F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("count")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("count")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("count")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("count")),
    )
    return c.select(*group, F.explode(cells).alias("_c")).select(*group, "_c.actual", "_c.predicted", "_c.count")


def classification_report(df: DataFrame, group: list[str]) -> DataFrame:
    """Per class (each as positive), accuracy, macro and weighted averages per group."""
    c = confusion_counts(df, group)
    tp, fp, fn, tn, rows = (F.col(x) for x in ("tp", "fp", "fn", "tn", "rows"))
    p1, r1, f1_1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn), _ratio(2 * tp, 2 * tp + fp + fn)
    p0, r0, f1_0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp), _ratio(2 * tn, 2 * tn + fn + fp)
    s1, s0 = tp + fn, tn + fp
    acc = _ratio(tp + tn, rows)

    def row(name: str, p: Column, r: Column, f: Column, support: Column) -> Column:
        return F.struct(
            F.lit(name).alias("class_label"), p.alias("precision"), r.alias("recall"),
            f.alias("f1"), support.cast("long").alias("support"),
        )

    def weighted(a: Column, b: Column) -> Column:
        return F.when(rows == 0, F.lit(0.0)).otherwise((a * s0 + b * s1) / rows)

    report = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", acc, acc, acc, rows),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, rows),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f1_0, f1_1), rows),
    )
    return c.select(*group, F.explode(report).alias("_r")).select(*group, "_r.*")


# ---------------------------------------------------------------- ROC

def score_groups(df: DataFrame, group: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """One row per group and distinct score, with its label-1 and label-0 counts."""
    return df.groupBy(*group, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )


def roc_auc(df: DataFrame, group: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """Area under the ROC curve: P(label-1 outscores label-0), ties one half; null if a class is missing."""
    sg = score_groups(df, group, label, score)
    ranked = grouped_running_totals(sg, group, [F.desc(score)], {"pos_above": "pos"})
    contrib = F.col("neg").cast("double") * (F.col("pos_above") + F.col("pos") / 2.0)
    sums = ranked.groupBy(*group).agg(
        F.sum(contrib).alias("_a"), F.sum("pos").alias("P"), F.sum("neg").alias("N")
    )
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_a") / (F.col("P").cast("double") * F.col("N")))
    return sums.select(*group, F.col("P").alias("positives"), (F.col("P") + F.col("N")).alias("rows"), auc.alias("roc_auc"))


def approx_roc_auc(
    df: DataFrame, group: list[str], label: str = "label", score: str = "score", cuts: int = 400
) -> DataFrame:
    """Area with scores placed between ``cuts`` quantiles of each class; pairs in one cell count one half.

    A score equal to a cut has a cell of its own, so repeated scores (such as a
    forest's vote shares) stay exact. Any other cell holds about ``1 / cuts`` of
    a class at most, however close the scores lie, which bounds the error.
    """
    shares = [i / cuts for i in range(cuts + 1)]
    quantiles = df.groupBy(*group).agg(*[
        F.percentile_approx(F.when(F.col(label) == c, F.col(score).cast("double")), shares, 20 * cuts).alias(f"_of_{c}") for c in (0, 1)
    ])
    # One row for each group, with a fixed number of cuts. Cuts of other groups only make a group's cells smaller.
    found = quantiles.select("_of_0", "_of_1").collect()
    edges = np.unique([0.0, *(x for row in found for side in row for x in side or [] if np.isfinite(x))])
    splits = np.unique([-np.inf, *edges, *np.nextafter(edges, np.inf), np.inf])
    placed = Bucketizer(splits=splits.tolist(), inputCol="_score", outputCol="_bin", handleInvalid="keep").transform(
        df.where(F.col(score).isNotNull()).select(*group, label, F.col(score).cast("double").alias("_score"))
    )
    sg = score_groups(placed, group, label, "_bin")
    above = Window.partitionBy(*group).orderBy(F.desc("_bin")).rowsBetween(Window.unboundedPreceding, -1)
    ranked = sg.withColumn("pos_above", F.coalesce(F.sum("pos").over(above), F.lit(0)))
    contrib = F.col("neg").cast("double") * (F.col("pos_above") + F.col("pos") / 2.0)
    sums = ranked.groupBy(*group).agg(F.sum(contrib).alias("_a"), F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_a") / (F.col("P").cast("double") * F.col("N")))
    return sums.select(
        *group, (F.col("P") + F.col("N")).alias("rows"), F.col("P").alias("positives"), auc.alias("roc_auc")
    )


def roc_curve(df: DataFrame, group: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """ROC points per group: (0, 0) then one point per distinct score, descending.

    An interior point is dropped when the next score group adds exactly the
    same label-1 and label-0 counts as this one (the three points are
    collinear); the first and last points are always kept. Groups lacking a
    class give no rows.
    """
    sg = score_groups(df, group, label, score).withColumn("_one", F.lit(1))
    counts = F.struct("pos", "neg")
    ranked = grouped_running_totals(
        sg, group, [F.desc(score)], {"_pos_before": "pos", "_neg_before": "neg", "_idx": "_one"},
        totals={"P": "pos", "N": "neg", "_size": "_one"}, following={"_first_of_next": F.max_by(counts, F.col(score))},
    ).where((F.col("P") > 0) & (F.col("N") > 0))
    ahead = F.lead(counts).over(Window.partitionBy("range", *group).orderBy(F.desc(score)))
    kept = ranked.withColumn("_next", F.coalesce(ahead, F.col("_first_of_next"))).where(
        (F.col("_idx") == 0) | (F.col("_idx") == F.col("_size") - 1) | (F.col("_next") != counts)
    )
    numbered = grouped_running_totals(kept.drop("range", "_next", "_first_of_next"), group, [F.desc(score)], {"_point": "_one"})

    def point(number: Column, threshold: Column, fpr: Column, tpr: Column) -> Column:
        return F.struct(
            number.cast("int").alias("point"), threshold.cast("double").alias("threshold"), fpr.alias("fpr"), tpr.alias("tpr")
        )

    here = point(
        F.col("_point") + 1, F.col(score),
        (F.col("_neg_before") + F.col("neg")) / F.col("N"), (F.col("_pos_before") + F.col("pos")) / F.col("P"),
    )
    origin = point(F.lit(0), F.lit(None), F.lit(0.0), F.lit(0.0))
    # A group's first point brings the origin with it.
    points = F.when(F.col("_point") == 0, F.array(origin, here)).otherwise(F.array(here))
    return numbered.select(*group, F.explode(points).alias("_p")).select(*group, "_p.*")
