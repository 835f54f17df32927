"""Ranges of the global ranks stay even, whatever the key looks like."""

import pytest
from pyspark.sql import functions as F

from hirelens.operators import features as FE
from hirelens.operators.ranks import even_ranges, global_rank
from hirelens.plans import features as PF


@pytest.mark.parametrize("key", [
    "CASE WHEN id < 6000 THEN id ELSE 1000000000000000 + id END",  # two blocks of ids far apart
    "pow(id / 10000, 20)",  # most scores close to 0
])
def test_no_range_holds_many_rows_and_ranks_are_exact(spark, key):
    rows = spark.range(10_000).withColumn("key", F.expr(key).cast("double"))
    sizes = [r["count"] for r in even_ranges(rows, "key", 50).groupBy("range").count().collect()]
    assert max(sizes) < 1_000
    ranked = global_rank(rows, "key", buckets=50, tiebreak=["id"])
    assert ranked.where(F.col("rank") != F.col("id") + 1).count() == 0


def test_ranks_of_empty_and_constant_keys(spark):
    rows = spark.range(5).withColumn("key", F.lit(7.0))
    assert global_rank(rows.limit(0), "key", tiebreak=["id"]).count() == 0
    assert sorted(r["rank"] for r in global_rank(rows, "key", tiebreak=["id"]).collect()) == [1, 2, 3, 4, 5]


def test_number_of_ranges_grows_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr("hirelens.operators.ranks.RANGE_ROWS", 10)
    rows = spark.range(6_000).withColumn("key", F.col("id").cast("double"))
    assert 500 < even_ranges(rows, "key").select("range").distinct().count() <= 600


def _counted(spark):
    """Rows that count how often they are made."""
    seen = spark.sparkContext.accumulator(0)

    def key(i):
        seen.add(1)
        return i

    # Otherwise Spark may call it once for a filter and once for the column.
    made = F.udf(key, "long").asNondeterministic()
    return seen, spark.range(100).select(made("id").alias("key"), (F.col("id") % 3 == 0).cast("int").alias("label"))


@pytest.mark.parametrize("split", [lambda rows: FE.holdout_split(rows, ["key"]), lambda rows: FE.stratified_split(rows, ["key"], "label")])
def test_splits_make_their_rows_once(spark, split):
    seen, rows = _counted(spark)
    assert split(rows).where("is_test").count() == 20
    assert seen.value == 100


def test_folds_come_from_one_running_count(spark, small_dir, monkeypatch):
    calls, count = [], PF.global_running_sum
    monkeypatch.setattr(PF, "global_running_sum", lambda *a, **k: calls.append(a) or count(*a, **k))
    got = PF.fold_assignment(spark, small_dir)
    sizes = [r["count"] for r in got.groupBy("label", "strat_fold").count().orderBy("label", "strat_fold").collect()]
    assert len(calls) == 1 and len(sizes) == 10
    assert max(sizes[:5]) - min(sizes[:5]) <= 1 and max(sizes[5:]) - min(sizes[5:]) <= 1
