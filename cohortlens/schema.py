"""Declared schemas, column lists and the fixed lookup values of the intake domain."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the first sheet of every intake workbook, in sheet order.
SHEET_COLUMNS = [
    "Name", "Date_Intake", "Country", "Course", "Institution", "Result", "Budget",
    "Budget_Level", "Academic_Level", "Political_Phase", "Researched", "Continuation",
]

INTAKE_ROWS_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("sheet_row", T.IntegerType())]
    + [
        T.StructField(c, T.DoubleType() if c == "Result" else T.StringType())
        for c in SHEET_COLUMNS
    ]
)

INTAKE_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("cohort", T.StringType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
])

COHORTS_SCHEMA = T.StructType([
    T.StructField("cohort", T.StringType()),
    T.StructField("source_order", T.IntegerType()),
    T.StructField("report_name", T.StringType()),
    T.StructField("phase_label", T.StringType()),
])

SCORE_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("sheet_row", T.IntegerType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("prediction", T.IntegerType()),
])

TABLE_SCHEMAS = {
    "intake_rows": INTAKE_ROWS_SCHEMA,
    "intake_files": INTAKE_FILES_SCHEMA,
    "cohorts": COHORTS_SCHEMA,
    "score_log": SCORE_LOG_SCHEMA,
}

# The cleaned table: 21 columns in table order, then the two lineage columns.
PREPARED_SCHEMA = T.StructType([
    T.StructField("Name", T.StringType()),
    T.StructField("Country", T.IntegerType()),
    T.StructField("Course", T.IntegerType()),
    T.StructField("Institution", T.IntegerType()),
    T.StructField("Result", T.DoubleType()),
    T.StructField("Budget", T.StringType()),
    T.StructField("Budget_Level", T.IntegerType()),
    T.StructField("Academic_Level", T.IntegerType()),
    T.StructField("Political_Phase", T.IntegerType()),
    T.StructField("Researched", T.IntegerType()),
    T.StructField("Continuation", T.IntegerType()),
    T.StructField("Dataset_Type", T.StringType()),
    T.StructField("Intake_Month", T.IntegerType()),
    T.StructField("Intake_Year", T.IntegerType()),
    T.StructField("Intake_Season", T.IntegerType()),
    T.StructField("Days_Since_First_Intake", T.IntegerType()),
    T.StructField("Budget_Midpoint", T.IntegerType()),
    T.StructField("Phase_Number", T.IntegerType()),
    T.StructField("Result_Band", T.IntegerType()),
    T.StructField("Budget_Academic_Score", T.IntegerType()),
    T.StructField("GPA_Academic_Match", T.IntegerType()),
])
PREPARED_COLUMNS = [f.name for f in PREPARED_SCHEMA.fields]
LINEAGE_COLUMNS = ["file_id", "sheet_row"]

LABEL = "Continuation"
COHORT = "Dataset_Type"

# The 17 model features: the numeric prepared columns other than the label, in table order.
FEATURES = [
    f.name for f in PREPARED_SCHEMA.fields
    if isinstance(f.dataType, (T.IntegerType, T.DoubleType)) and f.name != LABEL
]

# Columns label-coded over all cohorts.
CATEGORY_COLUMNS = ["Country", "Course", "Political_Phase", "Institution"]

# Columns profiled for outliers and quartiles, and columns tested for drift.
PROFILED_COLUMNS = ["Result", "Days_Since_First_Intake", "Budget_Academic_Score"]
DRIFT_COLUMNS = ["Result", "Budget_Midpoint", "Budget_Academic_Score", "Days_Since_First_Intake"]

# Lookup values of the intake sheets. Matching is exact: case and spaces count.
BUDGET_MIDPOINTS = {"Below 10k": 8000, "10-15K": 12500, "16-20K": 18000}
PHASE_NUMBERS = {
    "Transitional": 0,
    "Transitional phase 1st 5 months": 1,
    "Transitional phase Last 5 months": 2,
    "Newly Elected": 3,
    "Unstable": 4,
}
LEVEL_CODES = {"Low": 0, "Medium": 1, "High": 2}
YES_NO_CODES = {"No": 0, "Yes": 1}

# Right-closed GPA bands: [0, 2.99] -> 0, (2.99, 3.39] -> 1, (3.39, 4.0] -> 2.
RESULT_BAND_EDGES = [0.0, 2.99, 3.39, 4.0]

# Text read as missing when cleaned CSV files are read back.
MISSING_TOKENS = ["", "NA", "N/A", "None", "NaN", "null"]

# Models compared by the comparison job; ties between models go to the first listed.
MODEL_ORDER = ["Logistic Regression", "Random Forest"]
