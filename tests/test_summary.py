"""The cleaning job's quality report, and features of tables that lack a column."""

import json
import math

from hirelens import presets as P
from hirelens.operators.features import build_features
from hirelens.plans import cleaning


def test_summary_describes_the_cleaned_tables(spark, small_dir):
    got = {r.dataset: r.asDict() for r in cleaning.preprocessing_summary(spark, small_dir).collect()}
    merged = cleaning.merged_table(spark, small_dir).toPandas().drop(columns="row_ord")
    tables = {"merged": merged, **{s: cleaning.cleaned_table(spark, small_dir, s).toPandas().drop(columns="row_ord") for s in P.SOURCES}}
    assert set(got) == set(tables)
    for name, rows in tables.items():
        r = got[name]
        assert (r["rows"], r["columns"], r["missing_values"]) == (len(rows), 26, rows.isna().sum().sum())
        assert r["duplicate_job_id"] == rows.duplicated(["job_id"]).sum()
        assert r["duplicate_job_id_with_source"] == rows.duplicated(["job_id", "source_file"]).sum()
        for c in P.SUMMARY_COLUMNS:
            for figure in ("min", "max", "mean", "median"):
                expected = float(getattr(rows[c].astype(float), figure)())
                found = r[f"{c}_{figure}"]
                assert math.isclose(found, expected, rel_tol=1e-9) if found is not None else math.isnan(expected)


def test_summary_document_lists_inputs_and_outputs(spark, small_dir):
    paths = cleaning.run_cleaning(spark, small_dir)
    document = json.loads(spark.read.text(paths["summary"]).first()["value"])
    assert set(document["inputs"]) == set(P.SOURCES)
    assert document["outputs"]["merged"] == paths["merged"]
    assert {d["dataset"] for d in document["datasets"]} == {*P.SOURCES, "merged"}


def test_features_of_absent_columns(spark):
    rows = spark.createDataFrame([(1, 2.0, None, 10.0), (2, None, "x", None), (3, 4.0, "y", 5.0)], "id long, years double, size string, pay double")
    got = build_features(rows, ["years", "score"], ["size", "country"], ["id"], "pay").orderBy("id").collect()
    assert [tuple(r) for r in got] == [(1, 2.0, 0.0, "Unknown", "Unknown", 10.0), (2, 3.0, 0.0, "x", "Unknown", None),
                                       (3, 4.0, 0.0, "y", "Unknown", 5.0)]
