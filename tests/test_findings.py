"""Student matching, redeliveries, calibration, intervals, risk groups and change points against plain versions.

All names, sheets and scores are made up for these tests.
"""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from cohortlens.plans import calibration, findings, redelivery
from cohortlens.schema import INTAKE_FILES_SCHEMA, INTAKE_ROWS_SCHEMA, SCORE_LOG_SCHEMA, SHEET_COLUMNS

# Students


def typed_alike(a, b):
    if len(a) == len(b):
        apart = [i for i in range(len(a)) if a[i] != b[i]]
        return len(apart) < 2 or len(apart) == 2 and apart[1] == apart[0] + 1 and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]]
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


# Redeliveries


def test_unchanged_rows_are_as_many_as_can_be():
    rng = random.Random(4)
    for _ in range(300):
        a, b = (rng.choices("abcd", k=rng.randint(0, 9)) for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, j in itertools.product(range(len(a)), range(len(b))):
            table[i + 1, j + 1] = table[i, j] + 1 if a[i] == b[j] else max(table[i, j + 1], table[i + 1, j])
        pairs = redelivery.unchanged(a, b)
        assert len(pairs) == table[-1, -1] and all(a[i] == b[j] for i, j in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))


def test_deliveries_are_compared_with_the_one_before(spark):
    at = datetime(2024, 1, 1)
    files = [(1, "p", "A", "s", at), (5, "p", "A", "s", at), (3, "p", "A", "s", datetime(2025, 1, 1)), (9, "q", "A", "s", at), (4, "q", "A", "s", at)]
    sheet = lambda file_id, names: [(file_id, 2 * i, n, *[None] * 4, math.nan if i % 2 else None, *[None] * 6) for i, n in enumerate(names)]
    rows = sheet(1, "abcdef") + sheet(5, "abXcef") + sheet(5, "a") + sheet(4, "zz")
    found = redelivery.compare_deliveries(spark.createDataFrame(files, INTAKE_FILES_SCHEMA), spark.createDataFrame(rows, INTAKE_ROWS_SCHEMA))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("p", 1, 5, 6, 6, 5, 1, 1, [6], [4]), ("p", 5, 3, 6, 0, 0, 6, 0, [0, 2, 4, 6, 8, 10], []), ("q", 4, 9, 2, 0, 0, 2, 0, [0, 2], []),
    ]


def test_rows_of_other_workbooks_are_not_shuffled(spark):
    rows = spark.range(1000).select(F.col("id").alias("file_id"), F.lit(1).alias("sheet_row")).withColumn("part", F.spark_partition_id())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        picked = redelivery.rows_of_files(rows, spark.createDataFrame([(3,), (999,)], "file_id long"))
        found = picked.select("file_id", "part", F.spark_partition_id().alias("now")).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert {r["file_id"] for r in found} == {3, 999}
    assert all(r["part"] == r["now"] for r in found)


def test_listed_changes_turn_the_old_sheet_into_the_new_one(spark, data_root):
    folder = f"{data_root}/odd"
    compared = redelivery.redelivery_changes(spark, folder).collect()
    listed = spark.read.parquet(redelivery.new_run_dir(spark, "redelivery_changes").rsplit("/", 1)[0] + "/run-*/changed-rows").collect()
    assert compared
    for r in compared:
        assert r["old_rows"] - r["removed_rows"] == r["new_rows"] - r["added_rows"] == r["unchanged_rows"]
        assert sum(c["change"] == "removed" and c["new_file_id"] == r["new_file_id"] for c in listed) >= r["removed_rows"]
    assert all(len(c) == 5 + 1 + len(SHEET_COLUMNS) for c in listed)


# Calibration and intervals


def score_log(spark, rows):
    return spark.createDataFrame([(1, m, split, 1, i, y, s, int(s > 0.5)) for i, (m, split, y, s) in enumerate(rows)], SCORE_LOG_SCHEMA)


def test_calibration_of_a_few_scores(spark):
    rows = [("A", "validation", y, s) for s, y in ((0.2, 0), (0.4, 1), (0.6, 0), (0.9, 1))]
    rows += [("A", "test", 1, s) for s in (0.0, 0.2, 0.39, 0.4, 0.7, 0.95)] + [("B", "test", 1, 0.5), ("A", "test", 1, math.nan), ("C", "validation", 1, 0.5)]
    found = {tuple(r)[1:3]: tuple(r)[3:] for r in calibration.calibrate(score_log(spark, rows)).collect()}
    assert found == {
        ("A", 0.2): (0.2, 0.0, 1, 0, 3, 3), ("A", 0.4): (0.6, 0.5, 2, 1, 2, 2), ("A", 0.9): (0.9, 1.0, 1, 1, 1, 1), ("C", 0.5): (0.5, 1.0, 1, 1, 0, 0)}


def test_calibration_is_the_nearest_rising_function(spark):
    rng = random.Random(6)
    rows = [("A", rng.choice(["validation", "test"]), int(rng.random() < s), s) for s in (round(rng.random(), 3) for _ in range(6000))]
    found = sorted(calibration.calibrate(score_log(spark, rows)).collect(), key=lambda r: r["lowest_score"])
    by_score = defaultdict(list)
    for _, split, y, s in rows:
        if split == "validation":
            by_score[s].append(y)
    scores = sorted(by_score)
    n = np.array([len(by_score[s]) for s in scores])
    k = np.array([sum(by_score[s]) for s in scores])
    sums = [np.concatenate([[0], np.cumsum(x)]) for x in (n, k)]
    # The largest mean over starts of the smallest mean over ends, for each score.
    means = np.array([[(sums[1][j] - sums[1][i]) / (sums[0][j] - sums[0][i]) if j > i else np.inf for j in range(1, len(n) + 1)] for i in range(len(n))])
    fitted = [means[: at + 1, at:].min(axis=1).max() for at in range(len(n))]
    steps = np.array([max(r["probability"] for r in found if r["lowest_score"] <= s) for s in scores])
    assert np.allclose(steps, fitted) and len(found) == len(set(np.round(fitted, 12)))
    assert sum(r["test_rows"] for r in found) == sum(split == "test" for _, split, _, _ in rows)


# Risk groups and change points


def test_risk_groups_equal_a_plain_search(spark):
    rng = random.Random(9)
    traits = ["a", "b", "c"]
    rows = []
    for _ in range(4000):
        a, b, c = rng.choices("xyz", [5, 3, 1])[0], rng.choice(["p", "q", None]), rng.choice([*"12", *map(str, range(10, 400))] if rng.random() < 0.5 else "12")
        rows.append((a, b, c, int(rng.random() < 0.3 + 0.4 * (a == "x" and b == "p") - 0.2 * (c == "1"))))
    counts = defaultdict(lambda: [0, 0])
    for *values, y in rows:
        for used in itertools.product([0, 1], repeat=3):
            if all(v is not None or not u for v, u in zip(values, used)):
                key = tuple(v if u else None for v, u in zip(values, used))
                counts[key][0] += 1
                counts[key][1] += y
    want = set()
    for key, (n, k) in counts.items():
        gaps = [
            (k * counts[p][0] - counts[p][1] * n) * 10 / (n * counts[p][0])
            for i in range(3) if key[i] is not None for p in [key[:i] + (None,) + key[i + 1 :]]
        ]
        if n * 100 >= len(rows) and gaps and (min(gaps) >= 1 or max(gaps) <= -1):
            want.add((*key, n, k))
    found = findings.risk_groups(spark.createDataFrame(rows, "a string, b string, c string, continued bigint"), traits).collect()
    assert {tuple(r)[:5] for r in found} == want and len(found) == len(want) > 2
    assert all(r["rate_pct"] == pytest.approx(100 * r["continued"] / r["labelled"]) for r in found)


def test_best_cut_equals_trying_all_cuts():
    rng = random.Random(1)

    def score(n, k):
        return sum(x * math.log(x / n) for x in (k, n - k) if x)

    for _ in range(40):
        n = [rng.randint(1, 40) for _ in range(rng.randint(1, 8))]
        rate = rng.random()
        k = []
        for x in n:
            rate = rng.choice([rate, rate, rng.random()])
            k.append(sum(rng.random() < rate for _ in range(x)))
        tried = []
        for size in range(len(n)):
            for more in itertools.combinations(range(1, len(n)), size):
                starts = (0, *more)
                total = sum(score(sum(n[a:b]), sum(k[a:b])) for a, b in zip(starts, (*more, len(n)))) - size * math.log(sum(n))
                tried.append((-round(total, 9), len(starts), starts))
        assert tuple(findings.best_cut(np.array(n), np.array(k))) == min(tried)[2]


def test_segments_hold_all_labelled_rows(spark, data_root):
    found = findings.continuation_change_points(spark, f"{data_root}/odd").collect()
    known = findings.prepared_table(spark, f"{data_root}/odd").where("Continuation is not null and Intake_Month is not null")
    sizes = Counter(r[0] for r in known.select("Dataset_Type").collect())
    for name, size in [*sizes.items(), ("All", sum(sizes.values()))]:
        own = sorted((r for r in found if r["Dataset_Type"] == name), key=lambda r: r["segment"])
        assert sum(r["labelled"] for r in own) == size and [r["segment"] for r in own] == list(range(1, len(own) + 1))
        assert all(a["last_month"] < b["first_month"] for a, b in zip(own, own[1:]))
