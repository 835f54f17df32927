import datetime as dt
import math

import numpy as np
import pandas as pd

from hirelens.operators.column_profile import columns_of_kind, profile_columns
from hirelens.plans.tables import TABLES, profile_any_table


def test_odd_columns(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [(1, float("nan"), "b", "Unknown", True, day), (1, 0.0, "a", None, None, day), (2, -0.0, "b", None, True, None),
            (None, 3.0, "é", "x", False, day), (None, None, "", "x", False, day)]
    df = spark.createDataFrame(rows, "`a.b` long, x double, t string, `T u` string, flag boolean, at timestamp")
    assert columns_of_kind(df, "numeric") == ["a.b", "x"] and columns_of_kind(df, "text") == ["t", "T u"]
    got = {r.column_name: r for r in profile_columns(df).collect()}
    assert {c: (r.kind, r.missing, r.distinct) for c, r in got.items()} == {
        "a.b": ("numeric", 2, 2), "x": ("numeric", 2, 2), "t": ("text", 0, 4), "T u": ("text", 2, 2),
        "flag": ("other", 1, 2), "at": ("other", 1, 1)}
    assert (got["x"].mean, got["x"].p50, got["x"].p75, got["x"].max) == (1.0, 0.0, 1.5, 3.0)
    assert (got["t"].top_values, got["t"].top_counts) == (["b", "", "a", "é"], [2, 1, 1, 1])
    assert (got["T u"].top_values, got["T u"].top_counts) == (["Unknown", "x"], [3, 2])
    assert got["flag"].mean is None and got["flag"].top_values is None and got["x"].top_values is None


def test_table_without_rows_or_numbers(spark):
    got = profile_columns(spark.createDataFrame([], "t string")).collect()
    assert [(r.column_name, r.missing, r.distinct, r.mean, r.top_values) for r in got] == [("t", 0, 0, None, None)]


def test_tables_match_pandas(spark, small_dir):
    got = {(r.table_name, r.column_name): r for r in profile_any_table(spark, small_dir).collect()}
    for table in TABLES:
        rows = pd.read_parquet(f"{small_dir}/{table}.parquet")
        for c in rows.columns:
            r = got.pop((table, c))
            assert (r.missing, r.distinct) == (rows[c].isna().sum(), rows[c].nunique())
            if r.kind == "numeric":
                v = rows[c].dropna().astype(float)
                expected = [v.mean(), v.std(), v.min(), *np.quantile(v, [0.25, 0.5, 0.75]), v.max()]
                assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
                           for a, b in zip([r.mean, r.std, r.min, r.p25, r.p50, r.p75, r.max], expected, strict=True))
            elif r.kind == "text":
                counts = rows[c].fillna("Unknown").value_counts()
                top = sorted(counts.items(), key=lambda p: (-p[1], p[0]))[:10]
                assert list(zip(r.top_values, r.top_counts, strict=True)) == top
    assert not got
