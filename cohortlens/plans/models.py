"""Model comparison jobs: exact stratified splits, cross-validation, two classifiers.

Model rows are cleaned rows whose label and 17 features are all present.
Logistic regression is standardised and L2-penalised with C = 1; the random
forest has 200 trees, Gini impurity, bootstrap samples and 4 features per
split, seed 42. Fold fits are independent Spark jobs and are submitted from a
few threads at once, so small fits overlap instead of queueing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.operators import evaluation as ev
from cohortlens.operators import models as M
from cohortlens.operators.sampling import stratified_folds, stratified_split
from cohortlens.plans.prepare import prepared_table
from cohortlens.plans.scores import best_by_metric, comparison_from_scored
from cohortlens.schema import COHORT, FEATURES, LABEL, LINEAGE_COLUMNS
from cohortlens.session import new_run_dir

KEY = "Name"
SEED = 42
FOLDS = 5
LOGISTIC, FOREST = "Logistic Regression", "Random Forest"


def model_rows_of(prepared: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return prepared.dropna(subset=[LABEL, *FEATURES]).select(KEY, *FEATURES, LABEL, *keep)


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_rows_of(prepared_table(spark, data_dir))


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return stratified_split(model_rows(spark, data_dir), LABEL, KEY, SEED)


# ---------------------------------------------------------------- splits

def stratified_split_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model row with its part: 'train', 'validation' or 'test' (70/10/20)."""
    return split_rows(spark, data_dir).select(KEY, LABEL, "split")


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and label-1 rows of each part; empty parts appear with 0."""
    counts = split_rows(spark, data_dir).groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(LABEL) == 1).alias("positives")
    )
    parts = F.explode(F.array(*[F.lit(p) for p in ["train", "validation", "test"]])).alias("split")
    grid = spark.range(1).select(parts)
    return grid.join(F.broadcast(counts), "split", "left").select(
        "split", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
    )


def training_folds(split: DataFrame) -> DataFrame:
    return stratified_folds(split.where(F.col("split") == "train").drop("split"), LABEL, KEY, FOLDS, SEED)


def stratified_folds_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with their fold 0-4, class shares kept within each fold."""
    return training_folds(split_rows(spark, data_dir)).select(KEY, LABEL, "fold")


# ---------------------------------------------------------------- logistic

def standardise_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 17 features centred and divided by their population standard deviation."""
    rows = model_rows(spark, data_dir)
    stats = M.fit_population_scaler(rows, FEATURES)
    return M.standardise(rows, stats, FEATURES).select(KEY, *FEATURES)


def logistic_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients (standardised scale) and intercept of the C = 1 fit on all model rows."""
    fit = M.fit_logistic(model_rows(spark, data_dir), FEATURES, LABEL)
    return spark.createDataFrame(fit.coefficients(), "term string, coefficient double")


def _scored(fit, df: DataFrame) -> DataFrame:
    out = M.probability_of_one(fit.transform(df), "probability")
    return out.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))


def logistic_regression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 probability and predicted class of every model row under the full fit."""
    rows = model_rows(spark, data_dir)
    fit = M.fit_logistic(rows, FEATURES, LABEL)
    return _scored(fit, rows).select(KEY, LABEL, "probability", "prediction")


# ---------------------------------------------------------------- both models

def _fit(model: str, train: DataFrame, forest: M.ForestParams):
    if model == LOGISTIC:
        return M.fit_logistic(train, FEATURES, LABEL)
    return M.fit_forest(train, FEATURES, LABEL, forest)


def cross_validate(folds: DataFrame, forest: M.ForestParams = M.ForestParams()) -> DataFrame:
    """Accuracy of each model on each fold when fitted on the other folds.

    The logistic folds run in one thread, each after the previous one, and two
    forests beside them: one leaves cores idle between its tree levels, more
    would only multiply the memory their nodes take on the driver.
    """
    folds = folds.cache()

    def accuracy_of(model: str, k: int) -> tuple[str, int, float | None]:
        fit = _fit(model, folds.where(F.col("fold") != k), forest)
        held = _scored(fit, folds.where(F.col("fold") == k))
        acc = held.agg(F.avg((F.col("prediction") == F.col(LABEL)).cast("double"))).first()[0]
        return (model, k, float(acc) if acc is not None else None)

    with ThreadPoolExecutor(max_workers=1) as one, ThreadPoolExecutor(max_workers=2) as two:
        running = [pool.submit(accuracy_of, model, k) for pool, model in ((one, LOGISTIC), (two, FOREST)) for k in range(FOLDS)]
        results = [job.result() for job in running]
    folds.unpersist()
    return folds.sparkSession.createDataFrame(results, "Model string, fold int, accuracy double")


def cross_validate_accuracy(spark: SparkSession, data_dir: str, forest: M.ForestParams = M.ForestParams()) -> DataFrame:
    """Five-fold accuracy of both models on the training rows, same folds for both."""
    return cross_validate(training_folds(split_rows(spark, data_dir)), forest)


def held_out_predictions(split: DataFrame, forest: M.ForestParams = M.ForestParams()) -> tuple[DataFrame, dict]:
    """Fit both models on the training part; score validation and test rows."""
    train = split.where(F.col("split") == "train")
    held = split.where(F.col("split") != "train")
    with ThreadPoolExecutor(max_workers=2) as pool:
        fits = dict(zip((LOGISTIC, FOREST), pool.map(lambda m: _fit(m, train, forest), (LOGISTIC, FOREST))))
    scored = [
        _scored(fit, held).select(F.lit(name).alias("Model"), KEY, "split", LABEL, "probability", "prediction")
        for name, fit in fits.items()
    ]
    return scored[0].unionByName(scored[1]), fits


def predict_held_out(spark: SparkSession, data_dir: str, forest: M.ForestParams = M.ForestParams()) -> DataFrame:
    """Class-1 probability and predicted class of both models for validation and test rows."""
    preds, _ = held_out_predictions(split_rows(spark, data_dir).cache(), forest)
    return preds


def importance_table(spark: SparkSession, fit: M.ForestFit) -> DataFrame:
    df = spark.createDataFrame(fit.importances(), "Feature string, Importance double")
    rank = Window.orderBy(F.desc("Importance"), F.asc("Feature"))
    # One row per feature (17): a single ordered window over it is bounded.
    return df.withColumn("Rank", F.row_number().over(rank).cast("int"))


def feature_importance_report(spark: SparkSession, data_dir: str, forest: M.ForestParams = M.ForestParams()) -> DataFrame:
    """Impurity importance of the 17 features in the forest fitted on the training rows."""
    train = split_rows(spark, data_dir).where(F.col("split") == "train")
    table = importance_table(spark, M.fit_forest(train, FEATURES, LABEL, forest)).cache()
    table.orderBy("Rank").coalesce(1).write.mode("overwrite").csv(
        new_run_dir(spark, "feature_importance"), header=True
    )
    return table


def compare_models(spark: SparkSession, data_dir: str, forest: M.ForestParams = M.ForestParams()) -> DataFrame:
    """Whole comparison job; writes the comparison, importances, ROC points and confusion matrices."""
    out_dir = new_run_dir(spark, "compare_models")
    split = split_rows(spark, data_dir).cache()
    cv = cross_validate(training_folds(split), forest)
    preds, fits = held_out_predictions(split, forest)
    # Written once: every figure below comes from these predictions, and no task carries the forest again.
    preds.write.parquet(f"{out_dir}/predictions")
    preds = spark.read.parquet(f"{out_dir}/predictions")
    scored = preds.select(
        F.col("Model").alias("model"), "split", F.col(LABEL).alias("label"),
        F.col("probability").alias("score"), "prediction",
    )
    metrics = comparison_from_scored(scored, ["model"])
    cv_mean = cv.groupBy(F.col("Model").alias("_cv_model")).agg(F.avg("accuracy").alias("CV_Accuracy"))
    result = metrics.join(cv_mean, F.col("model") == F.col("_cv_model")).select(
        F.col("model").alias("Model"),
        F.col("validation_accuracy").alias("Validation_Accuracy"),
        F.col("test_accuracy").alias("Test_Accuracy"),
        "CV_Accuracy",
        F.col("precision").alias("Precision"),
        F.col("recall").alias("Recall"),
        F.col("f1").alias("F1_Score"),
        F.col("roc_auc").alias("ROC_AUC"),
    ).cache()
    test = scored.where(F.col("split") == "test")
    result.coalesce(1).write.mode("overwrite").csv(f"{out_dir}/comparison", header=True)
    importance_table(spark, fits[FOREST]).orderBy("Rank").coalesce(1).write.mode("overwrite").csv(
        f"{out_dir}/feature_importance", header=True
    )
    best_by_metric(result, [], "Model", ["Precision", "F1_Score", "ROC_AUC"]).coalesce(1).write.mode("overwrite").csv(
        f"{out_dir}/best_models", header=True
    )
    ev.classification_report(scored, ["model", "split"]).write.mode("overwrite").parquet(f"{out_dir}/classification_report")
    ev.roc_curve(test, ["model"]).write.mode("overwrite").parquet(f"{out_dir}/roc_points")
    ev.confusion_matrix(test, ["model"]).write.mode("overwrite").parquet(f"{out_dir}/confusion_matrix")
    return result



def _as_scored(predictions: DataFrame, *group: str) -> DataFrame:
    return predictions.select(*group, F.col(LABEL).alias("label"), F.col("probability").alias("score"), "prediction")


def choose_trained_model(spark: SparkSession, data_dir: str, forest: M.ForestParams = M.ForestParams()) -> DataFrame:
    """Selection job: the better of the two trained models by test precision, F1 and ROC-AUC.

    Also writes the test predictions, from which every figure comes, and each
    model's classification report. On a tie the logistic regression is named.
    """
    out_dir = new_run_dir(spark, "choose_trained_model")
    predictions, _ = held_out_predictions(split_rows(spark, data_dir).cache(), forest)
    predictions.where("split = 'test'").write.parquet(f"{out_dir}/predictions")
    test = _as_scored(spark.read.parquet(f"{out_dir}/predictions"), "Model")
    ev.classification_report(test, ["Model"]).write.parquet(f"{out_dir}/classification_report")
    figures = ev.precision_recall_f1(test, ["Model"]).join(ev.roc_auc(test, ["Model"]), "Model")
    long = figures.select("Model", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in ("precision", "f1", "roc_auc")
    ])).alias("_m")).select("Model", "_m.*")
    of = lambda name: F.max(F.when(F.col("Model") == name, F.col("value")))
    both = long.groupBy("metric").agg(of(LOGISTIC).alias("logistic_regression"), of(FOREST).alias("random_forest"))
    a, b = F.col("logistic_regression"), F.col("random_forest")
    best = F.when(b.isNotNull() & (a.isNull() | (b > a)), FOREST).when(a.isNotNull(), LOGISTIC)
    return both.select("metric", best.alias("best_model"), a, b)


def score_open_intakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction job: continuation of the students whose outcome is still open.

    The logistic regression is fitted on all rows with a known outcome. Writes
    the predictions, and apart from them the open rows that miss a feature.
    """
    out_dir = new_run_dir(spark, "score_open_intakes")
    prepared = prepared_table(spark, data_dir)
    fit = M.fit_logistic(model_rows_of(prepared), FEATURES, LABEL)
    still_open = prepared.where(F.col(LABEL).isNull())
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in FEATURES]))
    still_open.select(KEY, *LINEAGE_COLUMNS, missing.alias("missing_features")).where(
        F.size("missing_features") > 0
    ).write.parquet(f"{out_dir}/not_scored")
    _scored(fit, still_open.dropna(subset=FEATURES)).select(KEY, *LINEAGE_COLUMNS, "probability", "prediction").write.parquet(
        f"{out_dir}/predictions"
    )
    return spark.read.parquet(f"{out_dir}/predictions")


def unseen_cohort_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation job: each cohort predicted by a logistic regression fitted on all the others.

    Figures are null where the fitted rows lack a class.
    """
    rows = model_rows_of(prepared_table(spark, data_dir), (COHORT,)).where(F.col(COHORT).isNotNull())
    # One row for each cohort, of which there are a few.
    sizes = rows.groupBy(COHORT).agg(F.count(F.lit(1)).alias("rows"), F.sum(LABEL).alias("positives")).collect()
    total, positives = sum(r["rows"] for r in sizes), sum(r["positives"] for r in sizes)
    counts = spark.createDataFrame(
        [(r[COHORT], total - r["rows"], r["rows"]) for r in sizes], f"{COHORT} string, fitted_rows bigint, tested_rows bigint"
    )
    both_classes = [r[COHORT] for r in sizes if 0 < positives - r["positives"] < total - r["rows"]]

    def predict(cohort: str) -> DataFrame:
        fit = M.fit_logistic(rows.where(F.col(COHORT) != cohort), FEATURES, LABEL)
        return _as_scored(_scored(fit, rows.where(F.col(COHORT) == cohort)), COHORT)

    figures = ["accuracy", "precision", "recall", "f1", "roc_auc"]
    if not both_classes:
        return counts.select("*", *[F.lit(None).cast("double").alias(c) for c in figures])
    # Dealt out once: no fit has to shuffle its part of the rows again.
    rows = M.sized_by_rows(rows, total, M.LOGISTIC_ROWS_PER_PARTITION).cache()
    # A fit keeps a copy of its rows in memory, so only small ones overlap.
    with ThreadPoolExecutor(max_workers=4 if total <= M.LOGISTIC_ROWS_PER_PARTITION else 1) as pool:
        predicted = list(pool.map(predict, both_classes))
    path = new_run_dir(spark, "test_on_unseen_cohort")
    for part in predicted:
        part.write.mode("append").parquet(path)
    rows.unpersist()
    tested = spark.read.parquet(path)
    measured = ev.accuracy_table(tested, [COHORT]).join(ev.precision_recall_f1(tested, [COHORT]), COHORT).join(
        ev.roc_auc(tested, [COHORT]).drop("rows"), COHORT
    )
    return counts.join(measured, COHORT, "left").select(COHORT, "fitted_rows", "tested_rows", *figures)
