import pytest

from hirelens.plans import features
from tests.compare import assert_frames_match, duck

CASES = [
    ("build_feature_table", ["source_file", "row_ord"]),
    ("high_salary_label", ["source_file", "row_ord"]),
    ("holdout_split", ["source_file", "row_ord"]),
    ("stratified_holdout_split", ["source_file", "row_ord"]),
    ("fold_assignment", ["source_file", "row_ord"]),
    ("one_hot_encoding", ["source_file", "row_ord", "feature_name"]),
    ("standardize_features", ["source_file", "row_ord"]),
    ("regression_metrics", ["n"]),
    ("regression_residuals", ["source_file", "row_ord"]),
    ("classification_metrics", ["n"]),
    ("confusion_counts", ["actual", "predicted"]),
    ("roc_auc_score", ["positives"]),
    ("roc_curve_points", ["step"]),
    ("cross_validated_scores", ["fold"]),
]


@pytest.mark.parametrize("name,keys", CASES)
def test_features_match_duckdb_sql(spark, sf_dir, name, keys):
    expected = duck(sf_dir).sql(getattr(features, name.upper() + "_SQL")).df()
    assert_frames_match(getattr(features, name)(spark, sf_dir), expected, keys, rel=1e-7, abs_=1e-6)
