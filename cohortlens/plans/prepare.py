"""Preparation job: ingested sheet rows to the cleaned 21-column feature table.

Steps (one projection plus three global inputs):

* pseudonyms ``STU_0001``... numbered in cohort order, then delivery time,
  workbook and sheet row. Workbook offsets come from the distributed
  running-total helper over the per-workbook row counts; the place within a
  workbook is read from a bitmap of its sheet rows;
* intake dates parsed day-first; the first intake date of all cohorts is a
  scalar subquery over the per-workbook table above (each workbook's earliest
  date is taken in the same pass as its row count; nothing is collected);
* category codes fitted over all cohorts, counted and joined back by broadcast
  while they are few enough;
* exact lookups, GPA bands and derived scores as column expressions.

Rows are never shuffled whole, except the few that share a sheet row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions import codes, dates
from cohortlens.operators.categories import apply_codes, fit_codes
from cohortlens.operators.joins import join_lookup
from cohortlens.operators.ordering import running_totals
from cohortlens.plans.ingest import ingest, ingested_rows
from pyspark.sql import types as T

from cohortlens.schema import CATEGORY_COLUMNS, LINEAGE_COLUMNS, PREPARED_COLUMNS, PREPARED_SCHEMA
from cohortlens.session import new_run_dir, reliable_checkpoint
from cohortlens.sources.tables import inputs_version, read_table

PSEUDONYM_ORDER = ["source_order", "delivered_at", "file_id"]

PREPARED_WITH_LINEAGE = T.StructType(
    PREPARED_SCHEMA.fields + [T.StructField("file_id", T.LongType()), T.StructField("sheet_row", T.IntegerType())]
)


def pseudonym(number: Column) -> Column:
    """``STU_`` and the number padded to at least four digits (STU_0001, STU_10000)."""
    return F.format_string("STU_%04d", number)


def file_offsets(tagged: DataFrame, **extra: Column) -> DataFrame:
    """One row per workbook: rows before it in pseudonym order (``_start``), plus ``extra`` per-workbook aggregates."""
    per_file = tagged.groupBy(*PSEUDONYM_ORDER).agg(
        F.count(F.lit(1)).alias("_n"), *[agg.alias(name) for name, agg in extra.items()]
    )
    return running_totals(per_file, [F.col(c) for c in PSEUDONYM_ORDER], {"_start": "_n"})


def _below(bit: str) -> str:
    """SQL for a bigint with all bits under ``bit`` set."""
    return f"~shiftleft(-1L, {bit})"


def sheet_maps(tagged: DataFrame) -> tuple[DataFrame, int]:
    """How many rows each sheet row has, packed into bits, and how many binary digits the largest count has.

    One row per workbook and 4,096 sheet rows (``_map``). ``_used`` marks which of its
    64 words of 64 sheet rows occur. For each of those, ``_before`` counts the
    workbook's rows in earlier words and ``_digit0``, ``_digit1``, ... hold the digits
    of the counts, a bit for each sheet row. That is small enough to be sent to the rows.
    """
    rows = tagged.select("file_id", "sheet_row", F.expr("shiftright(sheet_row, 6)").alias("_word"))
    bit = "shiftleft(1L, sheet_row & 63)"
    # Rows are reduced to words where they are read. That tells one copy of a sheet row from two, but not from three.
    words = reliable_checkpoint(
        rows.groupBy("file_id", "_word")
        .agg(F.count(F.lit(1)).alias("_n"), F.expr(f"bit_xor({bit})").alias("_digit0"), F.expr(f"bit_or({bit})").alias("_any"))
        .withColumn("_digit1", F.expr("_any & ~_digit0"))
        .withColumn("_unclear", F.expr("coalesce(_n > bit_count(_digit0) + 2 * bit_count(_digit1), false)"))
        .drop("_any")
    )
    twice, unclear = words.agg(F.count_if(F.col("_digit1") != 0), F.count_if("_unclear")).first()
    digits = 2 if twice else 1
    if unclear:
        keys = words.where("_unclear").select("file_id", "_word")
        counts = join_lookup(rows, keys, ["file_id", "_word"], "left_semi", max_rows=unclear).groupBy(*rows.columns).agg(
            F.count(F.lit(1)).alias("_n")
        )
        digits = counts.agg(F.max("_n")).first()[0].bit_length()
        counted = counts.groupBy("file_id", "_word").agg(
            F.sum("_n").alias("_n"),
            *[F.expr(f"bit_or(shiftleft(shiftright(_n, {k}) & 1L, sheet_row & 63))").alias(f"_digit{k}") for k in range(digits)],
        )
        higher = {f"_digit{k}": F.lit(0).cast("long") for k in range(2, digits)}
        words = words.where("not _unclear").drop("_unclear").withColumns(higher).unionByName(counted)
    # A sheet has at most 1,048,576 rows, so a workbook has at most 16,384 words.
    earlier = Window.partitionBy("file_id").orderBy("_word").rowsBetween(Window.unboundedPreceding, -1)
    kept = ["_before", *[f"_digit{k}" for k in range(digits)]]
    maps = words.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).groupBy(
        "file_id", F.expr("shiftright(_word, 6)").alias("_map")
    ).agg(F.expr("bit_or(shiftleft(1L, _word & 63))").alias("_used"), F.sort_array(F.collect_list(F.struct("_word", *kept))).alias("_words"))
    return maps.select("file_id", "_map", "_used", *[F.col(f"_words.{c}").alias(c) for c in kept]), digits


def with_row_numbers(tagged: DataFrame, out: str = "_row_number", offsets: DataFrame | None = None) -> DataFrame:
    """Number rows 1..n by cohort order, delivery time, workbook and sheet row.

    A row's number is read from the map of its sheet, so rows stay where they
    were read. Only rows that share a sheet row are shuffled, to tell them apart.
    """
    offsets = offsets if offsets is not None else file_offsets(tagged)
    maps, digits = sheet_maps(tagged)
    maps = reliable_checkpoint(join_lookup(maps, offsets.select("file_id", "_start"), "file_id"))
    placed = join_lookup(
        tagged.withColumn("_map", F.expr("shiftright(sheet_row, 12)")), maps, ["file_id", "_map"], max_rows=maps.count()
    )
    word = f"bit_count(_used & {_below('shiftright(sheet_row, 6) & 63')})"
    counts = [f"get(_digit{k}, {word})" for k in range(digits)]
    earlier = " + ".join(f"{1 << k}L * bit_count({count} & {_below('sheet_row & 63')})" for k, count in enumerate(counts))
    number = F.expr(f"_start + get(_before, {word}) + {earlier} + 1")
    if digits == 1:
        return placed.select(*tagged.columns, number.alias(out))
    shared = F.expr(f"(shiftright({' | '.join(counts[1:])}, sheet_row & 63) & 1) = 1")
    among = F.row_number().over(Window.partitionBy("file_id", "sheet_row").orderBy("sheet_row"))
    alone = placed.where(~shared).select(*tagged.columns, number.alias(out))
    return alone.unionByName(
        placed.where(shared).select(*tagged.columns, number.alias(out)).withColumn(out, F.col(out) + among - 1)
    )


def pseudonymise(tagged: DataFrame, offsets: DataFrame | None = None) -> DataFrame:
    """Replace ``Name`` by the row's pseudonym; the raw name is never read."""
    numbered = with_row_numbers(tagged.drop("Name"), offsets=offsets)
    return numbered.withColumn("Name", pseudonym(F.col("_row_number"))).drop("_row_number")


def parse_dates(df: DataFrame) -> DataFrame:
    return df.withColumn("intake_ts", dates.parse_day_first("Date_Intake"))


def add_date_features(df: DataFrame, first: Column | None = None) -> DataFrame:
    """Month, year, quarter and whole days since the first intake of the whole table.

    ``first`` is the second of that first intake when already known (a scalar
    subquery over a smaller table); otherwise it is the minimum over ``df``.
    """
    if first is None:
        first = df.select(dates.epoch_seconds(F.min("intake_ts"))).scalar()
    return df.withColumns({
        "Intake_Month": dates.intake_month("intake_ts"),
        "Intake_Year": dates.intake_year("intake_ts"),
        "Intake_Season": dates.intake_season("intake_ts"),
        "Days_Since_First_Intake": dates.whole_days_after(first, "intake_ts"),
    })


def add_lookups(df: DataFrame) -> DataFrame:
    """Exact lookups; the phase number is read before the phase text is label-coded."""
    return df.withColumns({
        "Budget_Midpoint": codes.budget_midpoint("Budget"),
        "Phase_Number": codes.phase_number("Political_Phase"),
        "Budget_Level": codes.level_code("Budget_Level"),
        "Academic_Level": codes.level_code("Academic_Level"),
        "Researched": codes.yes_no_code("Researched"),
        "Continuation": codes.yes_no_code("Continuation"),
    })


def add_derived(df: DataFrame) -> DataFrame:
    df = df.withColumn("Result_Band", codes.result_band("Result"))
    return df.withColumns({
        "Budget_Academic_Score": codes.budget_academic_score("Budget_Level", "Academic_Level"),
        "GPA_Academic_Match": codes.gpa_academic_match("Result_Band", "Academic_Level"),
    })


def prepare(tagged: DataFrame, code_dictionary: DataFrame | None = None) -> DataFrame:
    """The cleaned table (21 columns and the lineage columns) from ingested, tagged rows.

    ``tagged`` needs the ingested columns plus ``delivered_at``.
    """
    base = tagged.withColumn("Dataset_Type", F.col("cohort"))
    dictionary = code_dictionary if code_dictionary is not None else fit_category_codes(base)
    # The first intake date is the least of the per-workbook minima, taken in
    # the same pass that counts rows per workbook for the pseudonyms.
    offsets = file_offsets(parse_dates(base), _first_ts=F.min("intake_ts"))
    dated = parse_dates(pseudonymise(base, offsets))
    df = add_date_features(dated, offsets.select(dates.epoch_seconds(F.min("_first_ts"))).scalar())
    df = add_lookups(df)
    df = apply_codes(df, dictionary, CATEGORY_COLUMNS, max_rows=dictionary.count())
    return add_derived(df).select(*PREPARED_COLUMNS, *LINEAGE_COLUMNS)


def fit_category_codes(tagged: DataFrame) -> DataFrame:
    """Code dictionaries of the four coded columns over all cohorts, materialised once."""
    return reliable_checkpoint(fit_codes(tagged, CATEGORY_COLUMNS))


def tagged_for_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingested_rows(spark, data_dir, keep=["delivered_at"])


def prepared_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned table over the intake tables in ``data_dir`` (not written)."""
    return prepare(tagged_for_prepare(spark, data_dir))


def prepared_from_tables(rows: DataFrame, files: DataFrame, cohorts: DataFrame) -> DataFrame:
    return prepare(ingest(rows, files, cohorts, keep=["delivered_at"]))


# ------------------------------------------------------- single-step queries

def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "intake_rows")


def encode_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget and academic levels as ordinals Low 0, Medium 1, High 2."""
    return _raw(spark, data_dir).select(
        "file_id", "sheet_row",
        codes.level_code("Budget_Level").alias("Budget_Level"),
        codes.level_code("Academic_Level").alias("Academic_Level"),
    )


def encode_yes_no(spark: SparkSession, data_dir: str) -> DataFrame:
    """Researched flag and continuation outcome as Yes 1, No 0."""
    return _raw(spark, data_dir).select(
        "file_id", "sheet_row",
        codes.yes_no_code("Researched").alias("Researched"),
        codes.yes_no_code("Continuation").alias("Continuation"),
    )


def budget_midpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget band text to its midpoint amount."""
    return _raw(spark, data_dir).select(
        "file_id", "sheet_row", "Budget", codes.budget_midpoint("Budget").alias("Budget_Midpoint")
    )


def phase_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Political phase text to its phase number."""
    return _raw(spark, data_dir).select(
        "file_id", "sheet_row", "Political_Phase", codes.phase_number("Political_Phase").alias("Phase_Number")
    )


def result_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """GPA in three right-closed bands."""
    result = codes.nan_to_null("Result")
    return _raw(spark, data_dir).select(
        "file_id", "sheet_row", result.alias("Result"), codes.result_band("Result").alias("Result_Band")
    )


def derived_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget-plus-academic score and the GPA-band / academic-level match flag."""
    df = _raw(spark, data_dir)
    budget, academic = codes.level_code("Budget_Level"), codes.level_code("Academic_Level")
    band = codes.result_band("Result")
    return df.select(
        "file_id", "sheet_row",
        codes.budget_academic_score(budget, academic).alias("Budget_Academic_Score"),
        codes.gpa_academic_match(band, academic).alias("GPA_Academic_Match"),
    )


def parse_intake_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed day-first intake dates parsed to zone-less timestamps."""
    return _raw(spark, data_dir).select(
        "file_id", "sheet_row", "Date_Intake", dates.parse_day_first("Date_Intake").alias("intake_ts")
    )


def intake_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intake month, year and quarter from the parsed date."""
    ts = dates.parse_day_first("Date_Intake")
    return _raw(spark, data_dir).select(
        "file_id", "sheet_row",
        dates.intake_month(ts).alias("Intake_Month"),
        dates.intake_year(ts).alias("Intake_Year"),
        dates.intake_season(ts).alias("Intake_Season"),
    )


def days_since_first_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days from the earliest intake date of all cohorts to each row's date."""
    tagged = parse_dates(tag_known(spark, data_dir))
    first = tagged.select(dates.epoch_seconds(F.min("intake_ts"))).scalar()
    return tagged.select(
        "file_id", "sheet_row", dates.whole_days_after(first, "intake_ts").alias("Days_Since_First_Intake")
    )


def tag_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheet rows of workbooks present in the manifest (rows of unknown files dropped)."""
    files = read_table(spark, data_dir, "intake_files").select("file_id")
    return join_lookup(_raw(spark, data_dir), files, "file_id", "left_semi")


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-code dictionaries of Country, Course, Political_Phase and Institution."""
    return fit_codes(tag_known(spark, data_dir), CATEGORY_COLUMNS)


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four coded columns replaced by their fitted codes."""
    known = tag_known(spark, data_dir)
    dictionary = reliable_checkpoint(fit_codes(known, CATEGORY_COLUMNS))
    return apply_codes(known, dictionary, CATEGORY_COLUMNS, max_rows=dictionary.count()).select(
        "file_id", "sheet_row", *[F.col(c).cast("int").alias(c) for c in CATEGORY_COLUMNS]
    )


def pseudonymise_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequential pseudonyms in cohort, delivery, workbook and sheet order."""
    tagged = ingested_rows(spark, data_dir, keep=["delivered_at"]).select(
        "file_id", "sheet_row", "source_order", "delivered_at", "cohort"
    )
    return pseudonymise(tagged).select("Name", "file_id", "sheet_row", F.col("cohort").alias("Dataset_Type"))


# ------------------------------------------------- materialised cleaned table

# The written table of an application and data folder, with the version of the inputs it was made from.
_MATERIALISED: dict[tuple[str, str], tuple[str, str]] = {}
_INPUTS = ["intake_rows", "intake_files", "cohorts"]


def write_prepared(df: DataFrame, path: str) -> str:
    """Write the cleaned table as Parquet under ``path`` (a fresh folder of this run)."""
    df.write.mode("overwrite").parquet(path)
    return path


def materialise_prepared(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the cleaned table of ``data_dir`` to ``path`` and record it for later reports of this application.

    The version is taken before the rows are read: inputs that change meanwhile
    make the next report prepare them again.
    """
    version = inputs_version(spark, data_dir, _INPUTS)
    write_prepared(prepared_rows(spark, data_dir), path)
    _MATERIALISED[(spark.sparkContext.applicationId, data_dir)] = (version, path)


def prepared_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned table of ``data_dir``, prepared once for each state of its inputs and read back.

    Reports read the written Parquet table, so their scans prune columns and
    push filters down instead of recomputing the preparation each time. New,
    removed or rewritten input files lead to a new table.
    """
    key = (spark.sparkContext.applicationId, data_dir)
    version, _ = _MATERIALISED.get(key, ("", ""))
    if version != inputs_version(spark, data_dir, _INPUTS):
        materialise_prepared(spark, data_dir, new_run_dir(spark, "prepared") + "/merged")
    return spark.read.schema(PREPARED_WITH_LINEAGE).parquet(_MATERIALISED[key][1])
