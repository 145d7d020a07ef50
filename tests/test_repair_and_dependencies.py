"""Repaired spellings and column dependencies, against plain versions on a few made-up rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from cohortlens.plans import repair


def repaired(rows):
    return repair.repair_rows(rows, repair.changed_texts(rows))


def test_spellings_of_a_few_rows(spark):
    columns = ["id", *repair.CODED, *repair.FREE]
    kind = ", ".join(["id int", *(f"{c} string" for c in columns[1:])])
    rows = spark.createDataFrame([
        (1, "10 - 15k", "low", " HIGH", "newly elected", "y", "NO ", "Íle", "Law", ""),
        (2, "10-15K", "Low", "Mid", "Unstable", "Yes", "n", "Íle ", "law", "  "),
        (3, None, None, "", "other", "yess", "N", "íle", " law", None),
        (4, "Below 10k", "M", "High", "UNSTABLE", "No", None, "Íle", "LAW", "X"),
    ], kind)
    found = {r["id"]: tuple(r)[1:] for r in repaired(rows).collect()}
    assert found == {
        1: ("10-15K", "Low", "High", "Newly Elected", "Yes", "No", "Íle", "law", ""),
        2: ("10-15K", "Low", "Mid", "Unstable", "Yes", "No", "Íle", "law", ""),
        3: (None, None, "", "other", "yess", "No", "Íle", "law", None),
        4: ("Below 10k", "M", "High", "Unstable", "No", None, "Íle", "law", "X"),
    }


def plain_dependencies(rows, columns):
    def kept(given, column):
        groups = defaultdict(Counter)
        for row in rows:
            groups[tuple(row[c] for c in given)][row[column]] += 1
        return sum(max(g.values()) for g in groups.values()) if 10 * len(groups) <= len(rows) else 0

    found = {}
    for size in range(len(columns)):
        for given in combinations(columns, size):
            for column in set(columns) - set(given):
                broken = len(rows) - kept(given, column)
                if broken * 20 <= len(rows) and not any(c == column and set(s) <= set(given) for c, s in found):
                    found[column, given] = broken
    return found
