"""Operators on small hand-made tables, checked against brute force or known values."""

from __future__ import annotations

import random
import re
import threading
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from cohortlens.operators import drift, evaluation, profile
from cohortlens.operators.ordering import grouped_running_totals, running_totals
from cohortlens.plans import models as model_plans
from cohortlens.plans import prepare
from cohortlens.plans.prepare import prepared_rows, pseudonym, with_row_numbers
from cohortlens.schema import COHORT, FEATURES, LABEL
from cohortlens.session import reliable_checkpoint


def test_pseudonym_padding(spark):
    df = spark.createDataFrame([(1,), (9999,), (10000,)], "n long")
    assert [r[0] for r in df.select(pseudonym(F.col("n"))).collect()] == ["STU_0001", "STU_9999", "STU_10000"]


def test_running_totals_match_brute_force(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 3), i, rng.randint(0, 9)) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, k int, w int")
    got = {r.k: r.before for r in running_totals(df, [F.col("g"), F.col("k")], {"before": "w"}, buckets=7).collect()}
    acc, want = 0, {}
    for g, k, w in sorted(rows):
        want[k] = acc
        acc += w
    assert got == want
    grouped = {r.k: r.before for r in grouped_running_totals(df, ["g"], [F.col("k")], {"before": "w"}, buckets=5).collect()}
    acc_by = {}
    for g, k, w in sorted(rows):
        assert grouped[k] == acc_by.get(g, 0)
        acc_by[g] = acc_by.get(g, 0) + w


def test_duplicates_count_null_rows_as_equal(spark):
    df = spark.createDataFrame([("c", 1, None), ("c", 1, None), ("c", 1, 2)], "g string, a int, b int")
    assert profile.duplicate_rows(df, "g", ["a", "b"]).first().duplicate_rows == 1


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([("c", v) for v in [1.0, 2.0, 4.0, 10.0, None]], "g string, x double")
    row = profile.quartiles(df, "g", ["x"]).first()
    assert (row.n, row.q1, row.q3) == (4, 1.75, 5.5)


@pytest.mark.parametrize("values, outliers", [([1, 2, 3, 4, 7], 0), ([1, 2, 3, 4, 8], 1)])
def test_fences_are_strict(spark, values, outliers):
    df = spark.createDataFrame([("c", float(v)) for v in values], "g string, x double")
    row = profile.outlier_counts(df, "g", ["x"], max_groups=1).first()
    assert (row.lower, row.upper, row.outliers) == (-1.0, 7.0, outliers)


def test_rates_skip_null_keys_and_labels(spark):
    df = spark.createDataFrame([("c", 1, None), ("c", None, 1), ("c", 2, 1)], "g string, k int, y int")
    got = {r.k: (r.continued, r.total, r.rate_pct) for r in profile.rate_by(df, "g", "k", "y").collect()}
    assert got == {1: (0, 0, None), 2: (1, 1, 100.0)}


def test_ks_statistic_against_rest(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [1, 2, 2, 3]] + [("b", float(v)) for v in [2, 3, 3, 4]],
                               "g string, x double")
    rows = drift.ks_statistic(df, "g", ["x"], ["a", "b"], baseline="rest").collect()
    assert {r.g if hasattr(r, "g") else r.Dataset_Type: r.statistic for r in rows} == {"a": 0.5, "b": 0.5}


def test_ks_fully_separate_samples(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [1, 2, 3]] + [("b", float(v)) for v in [4, 5, 6]],
                               "g string, x double")
    nums = drift.ks_numerators(df, "g", ["x"], ["a", "b"], baseline="rest")
    row = drift.drift_verdict(nums).where(F.col("Dataset_Type") == "a").first()
    assert row.statistic == 1.0 and abs(row.p_value - 0.1) < 1e-12 and row.verdict == "Similar"


def test_exact_p_values_reproduce_recorded_figures():
    assert round(drift.exact_p_value(1200, 6000, 204 * 1200), 4) == 0.1950
    assert round(drift.exact_p_value(1200, 6000, 329 * 1200), 4) == 0.0048


def test_exact_p_value_matches_path_enumeration():
    from itertools import combinations

    n, m = 4, 5
    for k in range(1, n * m + 1):
        hits = total = 0
        for ups in combinations(range(n + m), n):
            i = j = 0
            reach = False
            for step in range(n + m):
                if step in ups:
                    i += 1
                else:
                    j += 1
                reach |= abs(i * m - j * n) >= k
            total += 1
            hits += reach
        assert abs(drift.exact_p_value(n, m, k) - hits / total) < 1e-12


def test_roc_points_and_area(spark):
    rows = [(1, 0.9), (1, 0.8), (0, 0.8), (1, 0.5), (0, 0.3), (0, 0.1)]
    df = spark.createDataFrame([("m", y, s, 1) for y, s in rows], "g string, label int, score double, prediction int")
    pts = sorted((r.point, r.fpr, r.tpr) for r in evaluation.roc_curve(df, ["g"]).collect())
    want = [(0, 0.0, 0.0), (1, 0.0, 1 / 3), (2, 1 / 3, 2 / 3), (3, 1 / 3, 1.0), (4, 1.0, 1.0)]
    assert [(p, round(a, 12), round(b, 12)) for p, a, b in pts] == [(p, round(a, 12), round(b, 12)) for p, a, b in want]
    auc = evaluation.roc_auc(df, ["g"]).first().roc_auc
    assert abs(auc - 5 / 6) < 1e-12
    assert abs(evaluation.approx_roc_auc(df, ["g"]).first().roc_auc - 5 / 6) < 1e-12


def test_roc_needs_both_classes(spark):
    df = spark.createDataFrame([("m", 1, 0.4, 1), ("m", 1, 0.6, 1)], "g string, label int, score double, prediction int")
    assert evaluation.roc_curve(df, ["g"]).count() == 0
    assert evaluation.roc_auc(df, ["g"]).first().roc_auc is None


def test_metrics_with_no_predicted_positives(spark):
    df = spark.createDataFrame([("m", 1, 0), ("m", 0, 0)], "g string, label int, prediction int")
    row = evaluation.precision_recall_f1(df, ["g"]).first()
    assert (row.precision, row.recall, row.f1) == (0.0, 0.0, 0.0)


def test_recorded_confusion_counts_give_recorded_metrics(spark):
    rows = [(1, 1)] * 206 + [(0, 1)] * 32 + [(1, 0)] * 94 + [(0, 0)] * 868
    df = spark.createDataFrame([("m", y, p) for y, p in rows], "g string, label int, prediction int")
    r = evaluation.precision_recall_f1(df, ["g"]).first()
    assert (round(r.precision, 6), round(r.recall, 6), round(r.f1, 6)) == (0.865546, 0.686667, 0.765799)


def _sheets(spark, rows):
    tagged = spark.createDataFrame(rows, "file_id bigint, sheet_row int").repartition(5)
    return tagged.withColumns({
        "source_order": F.pmod("file_id", F.lit(2)).cast("int"), "delivered_at": F.lit("2024-01-01").cast("timestamp"),
    })


def test_row_numbers_follow_sheets_with_gaps_and_repeated_rows(spark):
    rows = [(1, r) for r in (1, 2, 2, 2, 63, 64, 65, 65, 4095, 4096, 900_000)] + [(2, r) for r in (7, 7, 500, 5000)] + [(3, 4)]
    numbered = with_row_numbers(_sheets(spark, rows)).orderBy("_row_number").collect()
    assert [r["_row_number"] for r in numbered] == list(range(1, len(rows) + 1))
    assert [(r["file_id"], r["sheet_row"]) for r in numbered] == sorted(rows, key=lambda r: (r[0] % 2, *r))


def test_row_numbers_with_any_number_of_copies_and_unknown_sheet_rows(spark):
    copies = {1: 1, 2: 2, 3: 3, 60: 4, 64: 2, 65: 1, 130: 9, 200: 1}
    rows = [(f, r) for f in (1, 2) for r, n in copies.items() for _ in range(n)] + [(3, r) for r in (1, 1, 2)]
    # Rows without a sheet row come before the others of their workbook and get no number.
    numbered = with_row_numbers(_sheets(spark, rows + [(1, None), (1, None)])).orderBy("_row_number").collect()
    assert [(r["file_id"], r["sheet_row"]) for r in numbered] == sorted(rows, key=lambda r: (r[0] % 2, *r))
    assert [r["_row_number"] for r in numbered] == [*range(1, 24), *range(26, 26 + len(rows) - 23)]


def test_sheet_rows_are_shuffled_as_words_of_64(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(prepare, "reliable_checkpoint", lambda df: kept.append(df) or reliable_checkpoint(df))
    maps, digits = prepare.sheet_maps(_sheets(spark, [(f, r) for f in range(3) for r in [*range(1, 200), 7]]))
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in [*kept, maps]]
    grouped = [keys for plan in plans for keys in re.findall(r"Aggregate \[(.*?)\]", plan)]
    assert digits == 2 and grouped and not any("sheet_row" in re.sub(r"shiftright\(.*?\)", "", keys) for keys in grouped)


def test_rows_are_numbered_where_they_were_read(spark):
    read = _sheets(spark, [(f, r) for f in range(4) for r in range(1, 50)]).withColumn("part", F.spark_partition_id())
    numbered = with_row_numbers(read)
    assert numbered.count() == 196
    assert numbered.where(F.col("part") != F.spark_partition_id()).count() == 0


def test_preparing_rows_stays_small_enough_to_be_compiled(spark, data_root, capsys):
    prepared = prepared_rows(spark, f"{data_root}/sf0.001")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        prepared.select("*").explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    # Java interprets longer methods, row by row.
    assert 0 < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))) < 8000


def test_duplicates_are_grouped_by_a_few_short_columns(spark):
    rows = [("a", "x", 1, 0.0), ("a", "x", 1, -0.0), ("a", "x", None, 1.0), ("a", "x", None, 1.0), ("a", "x", 1, None), ("a", None, 11, 0.0),
            ("a", "", 1, 10.0), ("b", "x", 1, 0.0), ("b", "x", 1, float("nan")), ("b", "x", 1, float("nan"))]
    counted = profile.duplicate_rows(spark.createDataFrame(rows, "g string, t string, n int, d double"), "g", ["g", "t", "n", "d"])
    assert {r["g"]: r["duplicate_rows"] for r in counted.collect()} == {"a": 2, "b": 1}
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert max(len(keys.split(", ")) for keys in re.findall(r"HashAggregate\(keys=\[(.*?)\]", plan)) == 3


def _model_rows(spark, n):
    rng = random.Random(3)
    rows = [(f"STU_{i}", *[rng.randint(0, 9) for _ in FEATURES], rng.randint(0, 1), "abc"[i % 3]) for i in range(n)]
    return spark.createDataFrame(rows, ["Name", *FEATURES, LABEL, COHORT]).coalesce(1)


def test_two_forests_and_one_logistic_fit_run_side_by_side(spark, monkeypatch):
    running, most, lock = Counter(), Counter(), threading.Lock()

    class Even:
        def transform(self, df):
            return df.withColumn("probability", array_to_vector(F.array(F.lit(0.5), F.lit(0.5))))

    def fit(model, train, forest):
        with lock:
            running[model] += 1
            most[model] = max(most[model], running[model])
        time.sleep(0.5)
        with lock:
            running[model] -= 1
        return Even()

    monkeypatch.setattr(model_plans, "_fit", fit)
    found = model_plans.cross_validate(_model_rows(spark, 50).withColumn("fold", F.expr("int(substring(Name, 5)) % 5"))).collect()
    assert {(r["Model"], r["fold"]) for r in found} == {(m, k) for m in most for k in range(5)} and len(found) == 10
    assert most == {model_plans.FOREST: 2, model_plans.LOGISTIC: 1}
