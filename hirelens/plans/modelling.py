"""The modelling job: salary regressors, high-salary classifiers and a 2-D projection.

Regressors train on the training rows of the holdout split with the nine
numeric features raw plus one-hot indicators; classifiers train on the
stratified split with numeric features z-scored on the training rows plus
the same indicators. Most learners are MLlib estimators; boosted trees and the perceptron train on written blocks of rows.
Either way training is a sequence of distributed aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens import presets as P
from hirelens.operators import boosting as BO
from hirelens.operators import features as FE
from hirelens.operators import metrics as MT
from hirelens.operators import models as M
from hirelens.operators import perceptron as PE
from hirelens.operators.clean import impute
from hirelens.plans.cleaning import merged_table, validate_feed_rows
from hirelens.plans.features import (KEYS, _memo, build_feature_table, holdout_split, input_order, labelled_rows,
                                     stratified_holdout_split)
from hirelens.plans.leaderboards import HELD, layout_and_blocks, row_keys
from hirelens.session import materialize, scratch_path


def regression_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a salary: keys, salary, test flag and the raw-numeric + indicator feature vector."""
    def build():
        f = build_feature_table(spark, data_dir)
        rows = f.where(F.col(P.TARGET).isNotNull()).join(holdout_split(spark, data_dir), KEYS)
        return M.encode(f, rows, P.FEATURE_NUMERIC, P.FEATURE_CATEGORICAL, [*KEYS, P.TARGET, "is_test"])
    return _memo(spark, data_dir, "regression-design", build)


def classification_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows: keys, label, test flag and the z-scored numeric + indicator feature vector."""
    def build():
        f = build_feature_table(spark, data_dir)
        split = stratified_holdout_split(spark, data_dir).select(*KEYS, "is_test")
        rows = labelled_rows(spark, data_dir).select(*KEYS, *P.FEATURE_NUMERIC, *P.FEATURE_CATEGORICAL, "label") \
            .join(split, KEYS)
        stats = FE.standardize_stats(rows.where(~F.col("is_test")), P.FEATURE_NUMERIC)
        scaled = FE.standardize(rows, P.FEATURE_NUMERIC, stats)
        design = M.encode(f, scaled, P.FEATURE_NUMERIC, P.FEATURE_CATEGORICAL, [*KEYS, "label", "is_test"])
        return design.withColumn("label", F.col("label").cast("double"))
    return _memo(spark, data_dir, "classification-design", build)


def _regress(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    d = regression_design(spark, data_dir)
    return M.fit_predict(M.REGRESSORS[name](), d.where(~F.col("is_test")), d.where(F.col("is_test")),
                         KEYS, P.TARGET)


def linear_salary_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares salary model with intercept; predictions for the test rows."""
    return _regress(spark, data_dir, "linear")


def tree_salary_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """One squared-error regression tree of depth at most 12; predictions for the test rows."""
    return _regress(spark, data_dir, "tree")


def boosted_salary_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees: 200 rounds of depth 6 at rate 0.1; test-row predictions."""
    layout, blocks = layout_and_blocks(spark, data_dir, "regression", HELD[:1])
    return row_keys(BO.boosted_predictions(blocks, BO.boost(blocks, layout, [BO.GRADIENT])), "prediction")


def expected_salaries(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Expected salary of every posting, by a linear model that never saw the posting itself.

    Only lines that state a salary train the models; for the others ``salary`` is null, because the
    cleaned value is a median. Each fold is predicted by a model of the other folds. The last fold,
    never larger than another, also takes the postings without a salary. The expectation is null
    only where no other posting states a salary.
    """
    stated = validate_feed_rows(spark, data_dir).where(F.col("salary_usd").isNotNull()).select(*KEYS, F.lit(True).alias("stated"))
    f = build_feature_table(spark, data_dir)
    # Written once, because ranking the rows for the folds reads them several times.
    rows = materialize(f.join(stated, KEYS, "left").withColumn("salary", F.when(F.col("stated"), F.col(P.TARGET))), "stated-salaries")
    known = FE.contiguous_folds(rows.where("stated").select(*KEYS, input_order().alias("_pos")), "_pos", folds).drop("_pos")
    placed = rows.join(known, KEYS, "left").withColumn("fold", F.coalesce("fold", F.lit(folds - 1)))
    design = materialize(M.encode(f, placed, P.FEATURE_NUMERIC, P.FEATURE_CATEGORICAL, [*KEYS, "salary", "fold"]),
                         "salary-folds")
    out = scratch_path(spark, "expected-salaries")
    for fold in range(folds):
        train = design.where(F.col("salary").isNotNull() & (F.col("fold") != fold))
        held = design.where(F.col("fold") == fold)
        if train.isEmpty():
            scored = held.withColumn("prediction", F.lit(None).cast("double"))
        else:
            scored = M.REGRESSORS["linear"]().setFeaturesCol("features").setLabelCol("salary").fit(train).transform(held)
        scored.select(*KEYS, "salary", F.col("prediction").alias("expected_salary")).write.parquet(f"{out}/fold={fold}")
    return spark.read.parquet(out).drop("fold")


def _classify(spark: SparkSession, data_dir: str, name: str, strict: bool = False) -> DataFrame:
    d = classification_design(spark, data_dir)
    train = d.where(~F.col("is_test"))
    estimator = M.classifiers(train.count())[name]()
    return M.fit_classify(estimator, train, d.where(F.col("is_test")), KEYS, "label", strict=strict)


def logistic_high_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-regularized (C = 1) logistic regression of the high-salary label; test-row probabilities."""
    return _classify(spark, data_dir, "logistic")


def tree_high_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Gini classification tree of depth at most 10; test-row probabilities."""
    return _classify(spark, data_dir, "tree", strict=True)


def boosted_high_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-loss gradient boosting: 200 rounds of depth 6 at rate 0.1; test-row probabilities."""
    layout, blocks = layout_and_blocks(spark, data_dir, "classification", HELD[:1])
    scored = BO.boosted_predictions(blocks, BO.boost(blocks, layout, [BO.GRADIENT], logistic=True))
    return row_keys(scored, F.col("prediction").alias("probability"), (F.col("prediction") >= 0.5).cast("int").alias("prediction"))


def naive_bayes_high_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes on every feature, indicators included; ties predict 0."""
    return _classify(spark, data_dir, "naive_bayes", strict=True)


def model_scores(spark: SparkSession, data_dir: str, predictions: DataFrame) -> DataFrame:
    """Test AUC of a classifier's probabilities against the high-salary label."""
    lab = stratified_holdout_split(spark, data_dir).select(*KEYS, "label")
    return MT.roc_auc(predictions.join(lab, KEYS), "label", "probability")


def cluster_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six clustering columns of every merged row, median-filled and z-scored (population std)."""
    def build():
        m = merged_table(spark, data_dir).select(*KEYS, *[F.col(c).cast("double").alias(c)
                                                          for c in P.CLUSTER_COLUMNS])
        return FE.standardize(impute(m, medians=P.CLUSTER_COLUMNS), P.CLUSTER_COLUMNS)
    return _memo(spark, data_dir, "cluster-points", build)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores on the first two principal components and each component's share of variance."""
    z = cluster_points(spark, data_dir)
    vectors, shares = M.principal_components(z, P.CLUSTER_COLUMNS, 2)
    return M.project(z, P.CLUSTER_COLUMNS, vectors, shares, KEYS)


def mlp_high_salary(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Perceptron with hidden layers 64 and 32, stopped early on a 10% validation share of training rows."""
    layout, blocks = layout_and_blocks(spark, data_dir, "classification", HELD[:1])
    networks, _ = PE.train_perceptrons(blocks, layout, logistic=True, seed=seed)
    scored = PE.perceptron_predictions(blocks, layout, networks)
    return row_keys(scored, F.col("prediction").alias("probability"), (F.col("prediction") >= 0.5).cast("int").alias("prediction"))
