"""Laws of the model comparisons on the given tables."""

from hirelens.plans import leaderboards as L


def test_salary_regressors_keep_their_laws(spark, sf_dir):
    rows = L.salary_regression_leaderboard(spark, sf_dir).collect()
    r2 = {r.model: r.r2 for r in rows}
    assert len(r2) == 6 and [r.rmse for r in rows] == sorted(r.rmse for r in rows)
    assert all(r.rmse >= r.mae >= 0 and r.cv_r2_std >= 0 for r in rows)
    assert min(r2["second_order_boosted"], r2["boosted"], r2["forest"]) >= 0.75 and r2["perceptron"] >= 0.7
    assert r2["forest"] >= max(r2.values()) - 0.05
    assert min(r.cv_r2_mean for r in rows) > 0.5


def test_classifiers_keep_their_laws(spark, small_dir):
    rows = L.high_salary_classification_leaderboard(spark, small_dir).collect()
    auc = {r.model: r.roc_auc for r in rows}
    assert len(auc) == 7 and [r.f1 for r in rows] == sorted((r.f1 for r in rows), reverse=True)
    assert all(0 <= v <= 1 for r in rows for v in (r.accuracy, r.f1, r.roc_auc, r.cv_f1_mean))
    assert min(auc[m] for m in ("forest", "boosted", "logistic", "second_order_boosted")) >= 0.9
    assert len({r.salary_threshold for r in rows}) == 1


def test_feature_importance_tops_and_names(spark, small_dir):
    got = L.salary_feature_importance(spark, small_dir).toPandas()
    assert sorted(got["task"].unique()) == ["classification", "regression"]
    for _, part in got.groupby("task"):
        part = part.sort_values("rank")
        assert list(part["rank"]) == list(range(1, 21)) and (part["importance"].diff().dropna() <= 0).all()
        assert {"years_experience", "experience_level_ord"} & set(part["feature"].head(3))
        assert 0.5 < part["importance"].sum() <= 1 + 1e-9


def test_a_single_fit_needs_no_folds(spark, small_dir, monkeypatch):
    monkeypatch.setattr(L, "fold_assignment", None)
    _, blocks = L.layout_and_blocks(spark, small_dir, "regression", L.HELD[:1])
    assert blocks.count() > 0
