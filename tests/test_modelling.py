import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from hirelens import presets as P
from hirelens.plans import modelling as MD

KEYS = ["source_file", "row_ord"]


def _r2(y, p):
    return 1 - float(np.sum((y - p) ** 2)) / float(np.sum((y - y.mean()) ** 2))


def _design_arrays(spark, sf_dir):
    d = MD.regression_design(spark, sf_dir).select(*KEYS, P.TARGET, "is_test",
                                                   vector_to_array("features").alias("x")).toPandas()
    x = np.vstack(d["x"].to_numpy())
    return d, np.hstack([np.ones((len(x), 1)), x])


def test_linear_regression_matches_exact_least_squares(spark, sf_dir):
    d, x = _design_arrays(spark, sf_dir)
    train, test = ~d["is_test"].to_numpy(), d["is_test"].to_numpy()
    w, *_ = np.linalg.lstsq(x[train], d[P.TARGET].to_numpy()[train], rcond=None)
    exact = _r2(d[P.TARGET].to_numpy()[test], x[test] @ w)
    got = MD.linear_salary_regression(spark, sf_dir).toPandas().merge(d[[*KEYS, P.TARGET]], on=KEYS)
    assert len(got) == int(test.sum())
    r2 = _r2(got[P.TARGET].to_numpy(), got["prediction"].to_numpy())
    assert r2 >= 0.75
    assert abs(r2 - exact) <= 0.01


@pytest.mark.parametrize("name,law", [("logistic_high_salary", "auc"), ("tree_high_salary", "accuracy")])
def test_classifiers_reach_their_scores(spark, sf_dir, name, law):
    got = getattr(MD, name)(spark, sf_dir)
    split = MD.stratified_holdout_split(spark, sf_dir)
    assert got.count() == split.where(F.col("is_test")).count()
    if law == "auc":
        assert MD.model_scores(spark, sf_dir, got).first()["auc"] >= 0.9
    else:
        joined = got.join(split.select(*KEYS, "label"), KEYS)
        assert joined.where(F.col("prediction") == F.col("label")).count() / joined.count() >= 0.85
    probs = got.agg(F.min("probability"), F.max("probability")).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0


def test_naive_bayes_predicts_the_larger_posterior(spark, sf_dir):
    got = MD.naive_bayes_high_salary(spark, sf_dir)
    bad = got.where((F.col("prediction") == 1) != (F.col("probability") > 0.5)).count()
    assert bad == 0


def test_pca_matches_eigen_decomposition(spark, sf_dir):
    z = MD.cluster_points(spark, sf_dir).toPandas()
    a = z[P.CLUSTER_COLUMNS].to_numpy()
    vals, vecs = np.linalg.eigh(np.cov(a, rowvar=False))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(2):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] = -vecs[:, j]
    got = MD.pca_projection(spark, sf_dir).toPandas().merge(z[KEYS + P.CLUSTER_COLUMNS], on=KEYS)
    assert len(got) == len(z)
    b = got[P.CLUSTER_COLUMNS].to_numpy()
    np.testing.assert_allclose(got["pc1"].to_numpy(), b @ vecs[:, 0], atol=1e-6)
    np.testing.assert_allclose(got["pc2"].to_numpy(), b @ vecs[:, 1], atol=1e-6)
    np.testing.assert_allclose(got["explained_1"].iloc[0], vals[0] / vals.sum(), rtol=1e-6)
    np.testing.assert_allclose(got["explained_2"].iloc[0], vals[1] / vals.sum(), rtol=1e-6)


def test_perceptron_stops_early_and_scores(spark, small_dir):
    got = MD.mlp_high_salary(spark, small_dir)
    assert got.count() == MD.stratified_holdout_split(spark, small_dir).where(F.col("is_test")).count()
    assert MD.model_scores(spark, small_dir, got).first()["auc"] >= 0.88
    assert got.where((F.col("prediction") == 1) != (F.col("probability") >= 0.5)).count() == 0


def test_expected_salaries_explain_stated_ones(spark, sf_dir):
    got = MD.expected_salaries(spark, sf_dir).toPandas()
    assert len(got) == MD.build_feature_table(spark, sf_dir).count()
    assert got["expected_salary"].notna().all()
    stated = got[got["salary"].notna()]
    assert 0 < len(stated) < len(got)
    assert _r2(stated["salary"].to_numpy(), stated["expected_salary"].to_numpy()) >= 0.75


def test_expected_salaries_rank_written_rows(spark, sf_dir, monkeypatch):
    ranked = []

    def folds(rows, *_):
        ranked.extend(rows.inputFiles())
        raise InterruptedError

    monkeypatch.setattr(MD.FE, "contiguous_folds", folds)
    with pytest.raises(InterruptedError):
        MD.expected_salaries(spark, sf_dir)
    assert ranked and not [f for f in ranked if "posting_feed" in f]
