import numpy as np
from pyspark.sql import functions as F

from hirelens.operators.quantiles import exact_quantiles

PROBS = {"least": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "most": 1.0}


def test_quantiles_of_large_and_small_groups_match_numpy(spark):
    # Made-up values: a group far larger than the sketch keeps, with ties, and a small one.
    rows = spark.range(6_000).select(F.when(F.col("id") < 5_990, "large").otherwise("small").alias("g"),
                                     (F.col("id") * 7919 % 1501 / 4).alias("v"))
    values = rows.toPandas()
    for r in exact_quantiles(rows, "v", PROBS, by=["g"], accuracy=50).collect():
        own = values.loc[values["g"] == r["g"], "v"]
        assert r["_n"] == len(own)
        assert [r[p] for p in PROBS] == [float(np.quantile(own, q)) for q in PROBS.values()]


def test_all_brackets_come_from_one_sketch(spark, capsys):
    exact_quantiles(spark.range(10).selectExpr("double(id) v"), "v", PROBS).explain()
    assert max(line.count("partial_percentile_approx(") for line in capsys.readouterr().out.splitlines()) == 1
