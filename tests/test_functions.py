"""Column expressions on small hand-made rows, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cohortlens.functions import codes, dates
from cohortlens.operators.categories import fit_codes


def test_day_first_dates(spark):
    texts = ["03/04/2024", "3/4/2024", "31/02/2024", "x", None, " 2024-04-03 ", "26/07/2020 09:00",
             "26/7/2020 9:05:07", "", "TBC", "12/13/2020", "1/1/20245"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(dates.parse_day_first("s")).collect()]
    want = [dt.datetime(2024, 4, 3), dt.datetime(2024, 4, 3), None, None, None, dt.datetime(2024, 4, 3),
            dt.datetime(2020, 7, 26, 9, 0), dt.datetime(2020, 7, 26, 9, 5, 7), None, None, None, None]
    assert got == want


def test_dates_of_no_accepted_shape_are_null_even_if_parts_are_numbers(spark):
    texts = ["2024/04/03", "3-4-2024", "3/4/2024 x", "3/4/2024 25:00", "1 2 2024", "99999999999/1/2024", "2024-4-3", "2024-04-03 10:00", "2024-02-30", "//"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    assert [r[0] for r in df.select(dates.parse_day_first("s")).collect()] == [None] * len(texts)


def test_a_date_text_is_split_once(spark, capsys):
    spark.range(1).select(dates.parse_day_first(F.col("id").cast("string")).alias("ts")).explain("codegen")
    assert capsys.readouterr().out.count(".split(") == 1


def test_whole_days_are_elapsed_periods(spark):
    df = spark.createDataFrame([("1/1/2020 23:00", "2/1/2020 01:00"), ("1/1/2020", "3/1/2020 00:00")], "a string, b string")
    first = dates.parse_day_first("a")
    got = [r[0] for r in df.select(dates.whole_days_since(first, dates.parse_day_first("b"))).collect()]
    assert got == [0, 2]


def test_season_is_calendar_quarter(spark):
    df = spark.createDataFrame([(f"1/{m}/2021",) for m in range(1, 13)], "s string")
    got = [r[0] for r in df.select(dates.intake_season(dates.parse_day_first("s"))).collect()]
    assert got == [1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4]


def test_exact_lookups(spark):
    df = spark.createDataFrame([("10-15K",), ("10-15k",), (None,), (" 16-20K",), ("Below 10k",)], "b string")
    assert [r[0] for r in df.select(codes.budget_midpoint("b")).collect()] == [12500, None, None, None, 8000]
    lv = spark.createDataFrame([("Low",), ("low",), ("Medium ",), ("High",), (None,)], "x string")
    assert [r[0] for r in lv.select(codes.level_code("x")).collect()] == [0, None, None, 2, None]
    yn = spark.createDataFrame([("Yes",), ("yes",), ("Y",), ("No ",), ("No",)], "x string")
    assert [r[0] for r in yn.select(codes.yes_no_code("x")).collect()] == [1, None, None, None, 0]


def test_result_band_edges(spark):
    values = [0.0, 2.99, 2.995, 3.39, 3.4, 4.0, -1.0, 4.1, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "r double")
    got = [r[0] for r in df.select(codes.result_band("r")).collect()]
    assert got == [0, 0, 1, 1, 2, 2, None, None, None, None]


def test_derived_scores_with_missing_level(spark):
    df = spark.createDataFrame([(1, None, 1), (2, 1, 1), (0, 2, None)], "b int, a int, band int")
    out = df.select(
        codes.budget_academic_score("b", "a").alias("s"), codes.gpa_academic_match("band", "a").alias("m")
    ).collect()
    assert [(r.s, r.m) for r in out] == [(None, 0), (3, 1), (2, 0)]


def test_label_codes_in_code_point_order(spark):
    df = spark.createDataFrame([("b",), ("Z",), (None,), ("10",), ("2",), ("b",)], "c string")
    got = {r.value: r.code for r in fit_codes(df, ["c"]).collect()}
    assert got == {"10": 0, "2": 1, "Z": 2, "b": 3, "nan": 4}


def test_decomposed_text_is_its_own_code(spark):
    # Made-up country spellings: precomposed and decomposed forms of the same letter.
    df = spark.createDataFrame([("Ísfold",), ("Ísfold",)], "c string")
    assert fit_codes(df, ["c"]).count() == 2


def test_round_half_even_after_dividing(spark):
    df = spark.createDataFrame([(23, 160), (31, 160), (55, 424)], "k long, n long")
    got = [r[0] for r in df.select(codes.round_half_even(F.col("k") / F.col("n") * 100.0, 2)).collect()]
    assert got == [14.37, 19.38, 12.97]
