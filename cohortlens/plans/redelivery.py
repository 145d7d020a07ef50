"""What changed between two deliveries of the same workbook.

Only the sheets of paths delivered more than once are read into sequences. A
sheet has at most 1,048,576 rows, so each comparison fits in one task.
"""

from __future__ import annotations

import sys
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from cohortlens.functions.codes import nan_to_null
from cohortlens.operators.joins import join_lookup
from cohortlens.schema import SHEET_COLUMNS
from cohortlens.session import new_run_dir
from cohortlens.sources.tables import read_table

# Ship this module's Python helpers to executors by value, so workers need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHANGES = T.StructType([
    T.StructField("unchanged_rows", T.LongType()), T.StructField("removed", T.ArrayType(T.IntegerType())),
    T.StructField("added", T.ArrayType(T.IntegerType())),
])


def unchanged(old: Sequence, new: Sequence) -> list[tuple[int, int]]:
    """The most positions of equal items that can be paired in the same order in both.

    Equal starts and ends are paired first. In between, the pairs of each length
    that end earliest are kept. The work grows with the number of equal pairs,
    about the length of a sheet unless many of its rows are alike.
    """
    start, end = 0, 0
    least = min(len(old), len(new))
    while start < least and old[start] == new[start]:
        start += 1
    while end < least - start and old[-1 - end] == new[-1 - end]:
        end += 1
    places = defaultdict(list)
    for j in range(len(new) - end - 1, start - 1, -1):
        places[new[j]].append(j)
    reached: list[int] = []
    chains: list[tuple] = []
    for i in range(start, len(old) - end):
        for j in places.get(old[i], ()):
            k = bisect_left(reached, j)
            chain = (i, j, chains[k - 1] if k else None)
            reached[k : k + 1], chains[k : k + 1] = [j], [chain]
    middle, chain = [], chains[-1] if chains else None
    while chain:
        middle.append(chain[:2])
        chain = chain[2]
    return (
        [(i, i) for i in range(start)] + middle[::-1]
        + [(len(old) - i, len(new) - i) for i in range(end, 0, -1)]
    )


@pandas_udf(_CHANGES)
def sheet_changes(old: pd.Series, new: pd.Series) -> pd.DataFrame:
    """Positions from 0 of the rows removed from the old sheet and added in the new one."""
    found = []
    for a, b in zip(old, new):
        pairs = unchanged(a.tolist(), b.tolist())
        stays = [{pair[side] for pair in pairs} for side in (0, 1)]
        found.append((len(pairs), *([i for i in range(len(rows)) if i not in kept] for rows, kept in zip((a, b), stays))))
    return pd.DataFrame(found, columns=["unchanged_rows", "removed", "added"])


def rows_of_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    """The sheet rows of ``files``, picked where they are read; all others would be shuffled only to be dropped."""
    return join_lookup(rows, files, "file_id", "left_semi", max_rows=files.count())


def compare_deliveries(files: DataFrame, rows: DataFrame) -> DataFrame:
    """One row for each delivery of a path after its first, compared with the one before.

    ``removed`` and ``added`` hold sheet rows of the old and the new delivery.
    """
    before = F.lag("file_id").over(Window.partitionBy("path").orderBy("delivered_at", "file_id"))
    again = files.where("path is not null").select("path", before.alias("old_file_id"), F.col("file_id").alias("new_file_id"))
    again = again.where("old_file_id is not null")
    compared = again.select(F.explode(F.array("old_file_id", "new_file_id")).alias("file_id")).distinct()
    values = [nan_to_null(c).alias(c) if c == "Result" else F.col(c) for c in SHEET_COLUMNS]
    sheets = (
        rows_of_files(rows, compared).dropDuplicates(["file_id", "sheet_row"])
        .select("file_id", "sheet_row", F.sha2(F.to_json(F.struct(*values)), 256).alias("mark"))
        .groupBy("file_id").agg(F.sort_array(F.collect_list(F.struct("sheet_row", "mark"))).alias("sheet"))
    )
    for side in ("old", "new"):
        again = again.join(sheets.select(F.col("file_id").alias(f"{side}_file_id"), F.col("sheet").alias(side)), f"{side}_file_id", "left")
    empty = F.expr("cast(array() as array<struct<sheet_row: int, mark: string>>)")
    again = again.withColumns({side: F.coalesce(side, empty) for side in ("old", "new")})
    found = again.withColumn("found", sheet_changes("old.mark", "new.mark"))

    def listed(side: str, which: str):
        return F.transform(f"found.{which}", lambda i: F.get(F.col(f"{side}.sheet_row"), i)).alias(which)

    old_rows, new_rows = (F.size(side).cast("bigint") for side in ("old", "new"))
    return found.select(
        "path", "old_file_id", "new_file_id", old_rows.alias("old_rows"), new_rows.alias("new_rows"), "found.unchanged_rows",
        (old_rows - F.col("found.unchanged_rows")).alias("removed_rows"), (new_rows - F.col("found.unchanged_rows")).alias("added_rows"),
        listed("old", "removed"), listed("new", "added"),
    )


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows each repeated delivery kept, lost and gained; writes the rows themselves as ``changed-rows``."""
    folder = new_run_dir(spark, "redelivery_changes")
    rows = read_table(spark, data_dir, "intake_rows")
    compare_deliveries(read_table(spark, data_dir, "intake_files"), rows).write.parquet(f"{folder}/comparisons")
    found = spark.read.parquet(f"{folder}/comparisons")
    changed = found.select("path", "old_file_id", "new_file_id", F.explode(F.concat(*[
        F.transform(which, lambda i: F.struct(F.lit(which).alias("change"), F.col(file).alias("file_id"), i.alias("sheet_row")))
        for which, file in (("removed", "old_file_id"), ("added", "new_file_id"))
    ])).alias("c")).select("path", "old_file_id", "new_file_id", "c.*")
    touched = rows_of_files(rows, changed.select("file_id").distinct())
    touched.dropDuplicates(["file_id", "sheet_row"]).join(changed, ["file_id", "sheet_row"]).write.parquet(f"{folder}/changed-rows")
    return found.drop("removed", "added")
