"""Comparison of all salary and high-salary models on one holdout split and five folds.

The split and the folds are six fits of the same written rows. Boosted trees, forests and perceptrons train
all six in the same passes; MLlib's learners take turns in a few threads, each with its encoding and scaling
fitted on its own training rows. Predictions are kept per model.
"""

from __future__ import annotations

from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens import presets as P
from hirelens.operators import blocks as BL
from hirelens.operators import boosting as BO
from hirelens.operators import features as FE
from hirelens.operators import forests as FO
from hirelens.operators import metrics as MT
from hirelens.operators import models as M
from hirelens.operators import perceptron as PE
from hirelens.plans.features import (KEYS, SOURCE_BASE, _memo, build_feature_table, fold_assignment, high_salary_label, holdout_split,
                                     input_order, labelled_rows, stratified_holdout_split)
from hirelens.session import materialize, scratch_path

FOLDS = 5
#: One column per fit: the rows that it holds out. The first fit is the holdout split.
HELD = ["held_test", *(f"held_{i}" for i in range(FOLDS))]
#: MLlib fits that run at the same time.
THREADS = 4
TREES = {"regression": 200, "classification": 250}
LEAF_ROWS = 2
#: Classifiers that need a probability above one half to predict a high salary; the others take one half as well.
STRICT = ("tree", "forest", "naive_bayes")


def evaluation_rows(spark: SparkSession, data_dir: str, task: str, folds: bool = True) -> DataFrame:
    """Labelled rows with their features, a number ``row`` in input order, the label ``y``, and the columns ``HELD``.

    Without ``folds``, only the first of these columns, for models that are fitted once.
    """
    def build() -> DataFrame:
        if task == "regression":
            rows, split, fold = build_feature_table(spark, data_dir).where(F.col(P.TARGET).isNotNull()), holdout_split(spark, data_dir), "fold"
            y = F.col(P.TARGET)
        else:
            rows, split, fold = labelled_rows(spark, data_dir), stratified_holdout_split(spark, data_dir).drop("label"), "strat_fold"
            y = F.col("label").cast("double")
        rows, held = rows.join(split, KEYS), [F.col("is_test").alias(HELD[0])]
        if folds:
            rows = rows.join(fold_assignment(spark, data_dir, FOLDS).select(*KEYS, fold), KEYS)
            held += [(F.col(fold) == i).alias(c) for i, c in enumerate(HELD[1:])]
        return rows.select(input_order().alias("row"), y.alias("y"), *P.FEATURE_NUMERIC, *P.FEATURE_CATEGORICAL, *held)
    return _memo(spark, data_dir, f"{task}-{'rows' if folds else 'holdout'}", build)


def row_keys(rows: DataFrame, *columns: str | Column) -> DataFrame:
    """Rows with their keys instead of their number."""
    source = F.when(F.col("row") < SOURCE_BASE, "a").otherwise("b")
    return rows.select(source.alias("source_file"), (F.col("row") % SOURCE_BASE).alias("row_ord"), *columns)


def layout_and_blocks(spark: SparkSession, data_dir: str, task: str, held: list[str]) -> tuple[BL.Layout, DataFrame]:
    rows = evaluation_rows(spark, data_dir, task, held != HELD[:1])
    layout = BL.make_layout(rows, P.FEATURE_NUMERIC, P.FEATURE_CATEGORICAL)
    return layout, BL.pack_blocks(rows, layout, "row", "y", held)


def library_predictions(rows: DataFrame, name: str, task: str, held: str) -> DataFrame:
    """(row, prediction) of one MLlib learner for the rows that ``held`` keeps from it."""
    train = rows.where(~F.col(held))
    if task == "classification":
        rows = FE.standardize(rows, P.FEATURE_NUMERIC, FE.standardize_stats(train, P.FEATURE_NUMERIC))
    encoded = M.encode(train, rows, P.FEATURE_NUMERIC, P.FEATURE_CATEGORICAL, ["row", "y", held])
    own = encoded.where(~F.col(held))
    learner = M.REGRESSORS[name]() if task == "regression" else M.classifiers(own.count())[name]()
    scored = learner.setFeaturesCol("features").setLabelCol("y").fit(own).transform(encoded.where(F.col(held)))
    return scored.select("row", (F.col("prediction") if task == "regression" else vector_to_array("probability")[1]).alias("prediction"))


def model_predictions(spark: SparkSession, data_dir: str, task: str) -> DataFrame:
    """(model, fit, row, y, prediction) of every model and fit for its held-out rows, written once.

    Fit 0 is the holdout split, the others are the folds. Classifiers predict the probability of a high salary.
    """
    def build() -> DataFrame:
        rows, logistic = evaluation_rows(spark, data_dir, task), task == "classification"
        layout, blocks = layout_and_blocks(spark, data_dir, task, HELD)
        out = scratch_path(spark, f"{task}-predictions")

        def write(found: DataFrame, model: str, part: int = 0) -> str:
            found.select(F.lit(model).alias("model"), "fit", "row", "prediction").write.parquet(f"{out}/{model}-{part}")
            return f"{out}/{model}-{part}"

        def boosted() -> list[str]:
            model = BO.boost(blocks, layout, [BO.GRADIENT, BO.SECOND_ORDER], logistic=logistic)
            return [write(BO.boosted_predictions(blocks, model, i), name) for i, name in enumerate(("boosted", "second_order_boosted"))]

        def forest() -> list[str]:
            return [write(forest_holdouts(blocks, layout, task), "forest")]

        def perceptron() -> list[str]:
            return [write(PE.perceptron_predictions(blocks, layout, PE.train_perceptrons(blocks, layout, logistic=logistic)[0]), "perceptron")]

        def library(name: str, fit: int) -> Callable[[], list[str]]:
            return lambda: [write(library_predictions(rows, name, task, HELD[fit]).withColumn("fit", F.lit(fit)), name, fit)]

        names = ("logistic", "tree", "naive_bayes") if logistic else ("linear", "tree")
        jobs = [boosted, forest, perceptron, *(library(n, i) for n in names for i in range(len(HELD)))]
        with ThreadPool(THREADS) as pool:
            paths = sum(pool.map(lambda job: job(), jobs, chunksize=1), [])
        return spark.read.parquet(*paths).join(rows.select("row", "y"), "row")
    return _memo(spark, data_dir, f"{task}-predictions", build)


def forest_trees(blocks: DataFrame, layout: BL.Layout, task: str) -> DataFrame:
    """The trees of a task's forest per fit; classifiers choose among a square root of the encoded columns at each node."""
    columns = int(len(layout.names) ** 0.5) if task == "classification" else None
    return materialize(FO.grow_trees(blocks, layout, TREES[task], [LEAF_ROWS], columns, seed=P.SEED), "trees")


def forest_holdouts(blocks: DataFrame, layout: BL.Layout, task: str) -> DataFrame:
    return FO.forest_predictions(blocks, layout, forest_trees(blocks, layout, task), TREES[task])


def _with_folds(scores: DataFrame, score: str, *kept: str) -> DataFrame:
    """One row per model: the holdout's scores, and mean and population deviation of ``score`` over the folds."""
    folds = F.when(F.col("fit") > 0, F.col(score))
    return scores.groupBy("model").agg(*[F.max(F.when(F.col("fit") == 0, F.col(c))).alias(c) for c in kept],
                                       F.avg(folds).alias(f"cv_{score}_mean"), F.stddev_pop(folds).alias(f"cv_{score}_std"))


def salary_regression_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six salary regressors by their test error, with five-fold cross-validated R² (written once)."""
    def build() -> DataFrame:
        scores = MT.regression_metrics(model_predictions(spark, data_dir, "regression"), "y", "prediction", ["model", "fit"])
        return _with_folds(scores, "r2", "rmse", "mae", "r2").orderBy("rmse")
    return _memo(spark, data_dir, "regression-leaderboard", build).orderBy("rmse")


def high_salary_classification_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven classifiers of high salaries by F1 on the test rows, with exact AUC and cross-validated F1 (written once)."""
    def build() -> DataFrame:
        scored = model_predictions(spark, data_dir, "classification")
        high = F.when(F.col("model").isin(*STRICT), F.col("prediction") > 0.5).otherwise(F.col("prediction") >= 0.5)
        counts = MT.confusion_counts(scored.withColumn("high", high.cast("int")), "y", "high", ["model", "fit"]).fillna(0.0, ["f1"])
        auc = MT.roc_auc(scored.where("fit = 0"), "y", "prediction", ["model"]).select("model", F.col("auc").alias("roc_auc"))
        threshold = high_salary_label(spark, data_dir).agg(F.max("threshold")).first()[0]
        table = _with_folds(counts, "f1", "accuracy", "f1").join(auc, "model")
        return table.select("model", "accuracy", "f1", "roc_auc", F.lit(threshold).alias("salary_threshold"), "cv_f1_mean", "cv_f1_std")
    return _memo(spark, data_dir, "classification-leaderboard", build).orderBy(F.desc("f1"))


def second_order_boosted_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salaries of the test rows by boosting on gradients and curvatures: 200 rounds of depth 6 at rate 0.1."""
    layout, blocks = layout_and_blocks(spark, data_dir, "regression", HELD[:1])
    return row_keys(BO.boosted_predictions(blocks, BO.boost(blocks, layout, [BO.SECOND_ORDER])), "prediction")


def second_order_boosted_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities of a high salary for the test rows, by the same boosting on the log loss."""
    layout, blocks = layout_and_blocks(spark, data_dir, "classification", HELD[:1])
    scored = BO.boosted_predictions(blocks, BO.boost(blocks, layout, [BO.SECOND_ORDER], logistic=True))
    return row_keys(scored, F.col("prediction").alias("probability"), (F.col("prediction") >= 0.5).cast("int").alias("prediction"))


def mlp_salary_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salaries of the test rows by a perceptron with hidden layers of 64 and 32, stopped early."""
    layout, blocks = layout_and_blocks(spark, data_dir, "regression", HELD[:1])
    return row_keys(PE.perceptron_predictions(blocks, layout, PE.train_perceptrons(blocks, layout)[0]), "prediction")


def forest_salary_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salaries of the test rows by 200 bootstrapped trees with leaves of at least 2 rows."""
    layout, blocks = layout_and_blocks(spark, data_dir, "regression", HELD[:1])
    return row_keys(forest_holdouts(blocks, layout, "regression"), "prediction")


def forest_high_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities of a high salary for the test rows, by 250 trees with leaves of at least 2 rows."""
    layout, blocks = layout_and_blocks(spark, data_dir, "classification", HELD[:1])
    scored = forest_holdouts(blocks, layout, "classification")
    return row_keys(scored, F.col("prediction").alias("probability"), (F.col("prediction") > 0.5).cast("int").alias("prediction"))


def salary_feature_importance(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Each encoded feature's share of what the splits gain, in forests fitted on all rows; the ``top`` of each task.

    Each task's table is written under the shared folder and the two are read back together.
    """
    paths = []
    for task, n_trees in TREES.items():
        rows = evaluation_rows(spark, data_dir, task, folds=False).withColumn("none", F.lit(False))
        layout = BL.make_layout(rows, P.FEATURE_NUMERIC, P.FEATURE_CATEGORICAL)
        blocks = BL.pack_blocks(rows, layout, "row", "y", ["none"])
        gains = FO.gather_forest(forest_trees(blocks, layout, task)).gains / n_trees
        # One row per encoded feature: the table is as wide as the design, not as long as the data.
        table = spark.createDataFrame(list(zip(layout.names, gains.tolist(), strict=True)), "feature string, importance double")
        rank = F.row_number().over(Window.orderBy(F.desc("importance"), "feature"))
        paths.append(scratch_path(spark, f"feature-importance-{task}"))
        table.withColumn("rank", rank).where(F.col("rank") <= top).select(
            F.lit(task).alias("task"), F.col("rank").cast("int"), "feature", "importance").write.parquet(paths[-1])
    return spark.read.parquet(*paths)
