"""Profiling operators: group statistics, missing and duplicate profiles, distributions.

Each operator returns the numbers behind one report table or chart. All of
them are aggregates with map-side partial aggregation; quantiles use the
scalable exact operator, and windows only ever run over aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.columns import round_half_even, row_hash
from hirelens.operators.clean import _attach
from hirelens.operators.quantiles import exact_quantiles, quantiles_of_columns


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    keys = list(keys)
    if not keys:
        return _attach(left, right, [])
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def group_stats(df: DataFrame, keys: Sequence[str], value: str, median: bool = True,
                count_rows: bool = True, bounded_groups: bool = False) -> DataFrame:
    """Per group (null keys kept): ``count``, ``mean``, ``median``, ``min``, ``max`` of a value.

    ``count`` is the number of rows when ``count_rows`` else of non-null values;
    the statistics are over non-null values. ``bounded_groups`` tells that the number of groups
    doesn't grow with the data; then no row is shuffled on its group.
    """
    keys = list(keys)
    agg = df.groupBy(*keys).agg(
        (F.count(F.lit(1)) if count_rows else F.count(value)).alias("count"),
        F.avg(value).alias("mean"),
        F.min(value).cast("double").alias("min"),
        F.max(value).cast("double").alias("max"),
    )
    if median:
        med = exact_quantiles(df, value, {"median": 0.5}, by=keys, bounded_groups=bounded_groups).drop("_n")
        agg = _null_safe_join(agg, med, keys)
    else:
        agg = agg.withColumn("median", F.lit(None).cast("double"))
    return agg.select(*keys, "count", "mean", "median", "min", "max")


def missing_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: Spark type name, null count and percent of rows, most-missing first."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)])
    long = counts.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(types[c]).alias("dtype"), F.col(f"_m{i}").alias("missing"))
        for i, c in enumerate(cols)])).alias("kv"))
    return long.select(
        "kv.column", "kv.dtype", F.col("kv.missing").cast("bigint").alias("missing"),
        round_half_even(F.try_divide(F.col("kv.missing") * 100.0, F.col("_rows"))).alias("missing_pct"),
    ).orderBy(F.desc("missing"), F.asc("column"))


def duplicate_profile(df: DataFrame, key_sets: dict[str, Sequence[str]]) -> DataFrame:
    """Per key set: distinct values (null equals null) and surplus rows (rows minus distinct)."""
    parts = []
    for name, keys in key_sets.items():
        grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
        parts.append(grouped.agg(F.count(F.lit(1)).alias("distinct"), F.sum("_c").alias("_rows"))
                     .select(F.lit(name).alias("key_set"), F.col("distinct").cast("bigint"),
                             (F.coalesce(F.col("_rows"), F.lit(0)) - F.col("distinct")).cast("bigint").alias("surplus")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unpivot_values(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Long form (``keep``..., ``feature``, ``value`` as double) of numeric columns."""
    return df.select(*keep, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols
    ])).alias("_kv")).select(*keep, "_kv.feature", "_kv.value")


def describe_numeric(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Per column (and group): count, mean, sample std, min, p25, p50, p75, max over non-null values."""
    by = list(by)
    long = unpivot_values(df, cols, by)
    moments = long.groupBy(*by, "feature").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    q = exact_quantiles(long, "value", {"p25": 0.25, "p50": 0.5, "p75": 0.75}, by=[*by, "feature"], bounded_groups=not by).drop("_n")
    out = _null_safe_join(moments, q, [*by, "feature"])
    return out.select(*by, "feature", F.col("count").cast("bigint"), "mean",
                      F.when(F.col("count") >= 2, F.col("std")).alias("std"),
                      "min", "p25", "p50", "p75", "max")


def category_share(df: DataFrame, col: str) -> DataFrame:
    """Count and share of each non-null value; shares sum to 1."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(col, F.col("count").cast("bigint"), (F.col("count") / total).alias("share"))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over pairwise-complete rows.

    Null when fewer than two complete rows or a zero variance; the diagonal
    is exactly 1 otherwise. Each row emits its unique column pairs and one
    aggregate keyed by pair sums them, with map-side partial aggregation.
    """
    cols = list(cols)
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.col(cols[i]).cast("double").alias("a"),
                 F.col(cols[j]).cast("double").alias("b")) for i, j in pairs])).alias("p")) \
        .select("p.i", "p.j", "p.a", "p.b")
    sums = long.groupBy("i", "j").agg(
        F.regr_count("b", "a").alias("n"), F.regr_sxy("b", "a").alias("sxy"),
        F.regr_sxx("b", "a").alias("sxx"), F.regr_syy("b", "a").alias("syy"))
    valid = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    corr = F.when(valid, F.when(F.col("i") == F.col("j"), F.lit(1.0))
                  .otherwise(F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))))
    names = F.array(*[F.lit(c) for c in cols])
    both = sums.select(F.explode(F.array_distinct(F.array(
        F.struct(F.col("i").alias("x"), F.col("j").alias("y"), corr.alias("corr")),
        F.struct(F.col("j").alias("x"), F.col("i").alias("y"), corr.alias("corr"))))).alias("r"))
    return both.select(names[F.col("r.x")].alias("x"), names[F.col("r.y")].alias("y"), F.col("r.corr").alias("corr"))


def histogram(df: DataFrame, col: str, bins: int = 40) -> DataFrame:
    """Equal-width bins over [min, max]; the last bin holds the maximum; empty bins have 0 rows."""
    vals = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    rng = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    edges = rng.select("lo", "hi", w.alias("w"), F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    edges = edges.select(
        F.col("bin").cast("int").alias("bin"),
        F.when(F.col("w") > 0, F.col("lo") + F.col("bin") * F.col("w")).otherwise(F.col("lo")).alias("lower"),
        F.when(F.col("w") > 0, F.col("lo") + (F.col("bin") + 1) * F.col("w")).otherwise(F.col("lo")).alias("upper"))
    placed = _attach(vals, rng.select("lo", w.alias("w")), [])
    b = F.when(F.col("w") > 0, F.least(F.floor((F.col("v") - F.col("lo")) / F.col("w")), F.lit(bins - 1))) \
         .otherwise(F.lit(0))
    counts = placed.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    return edges.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


def kde_curve(df: DataFrame, col: str, points: int = 200, bins: int = 40) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced x over [min, max].

    Bandwidth ``std * n^(-1/5)`` (Scott's rule); ``scaled`` multiplies the
    density by ``n`` and the histogram bin width. Values are first counted per
    distinct value, then each distinct value adds its kernel at every point.
    Without spread there is no bandwidth, and the densities are null.
    """
    vals = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    st = vals.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"),
                  F.min("v").alias("lo"), F.max("v").alias("hi"))
    st = st.select("n", "lo", "hi", (F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h"))
    distinct = vals.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    grid = st.select("lo", "hi", "h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    grid = grid.select("point", "h", (F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))).alias("x"))
    joined = _attach(distinct, grid.groupBy().agg(F.collect_list(F.struct("point", "x")).alias("g"),
                                                  F.first("h").alias("h")), [])
    contrib = joined.select("c", "v", "h", F.explode("g").alias("p")).select(
        F.col("p.point").alias("point"), F.col("p.x").alias("x"),
        (F.col("c") * F.exp(F.try_divide(-F.pow(F.col("p.x") - F.col("v"), 2), 2 * F.col("h") * F.col("h")))).alias("k"))
    sums = contrib.groupBy("point", "x").agg(F.sum("k").alias("k"))
    out = _attach(sums, st, [])
    density = F.try_divide("k", F.col("n") * F.col("h") * F.lit((2 * 3.141592653589793) ** 0.5))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return out.select(F.col("point").cast("int"), "x", density.alias("density"),
                      (density * F.col("n") * w).alias("scaled"))


def box_stats(df: DataFrame, key: str, value: str, order: Sequence[str], whisker: float = 1.5) -> DataFrame:
    """Box-plot numbers per listed group: quartiles, IQR and whiskers (furthest values within 1.5 IQR)."""
    order = list(order)
    pos = F.array_position(F.array(*[F.lit(o) for o in order]), F.col(key)).cast("int")
    rows = df.select(key, F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull() & F.col(key).isin(order))
    q = exact_quantiles(rows, "v", {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=[key], bounded_groups=True)
    q = q.select(key, F.col("_n").alias("count"), "q1", "median", "q3", (F.col("q3") - F.col("q1")).alias("iqr"))
    joined = rows.join(F.broadcast(q), key)  # one row per listed group
    lo = F.col("q1") - whisker * F.col("iqr")
    hi = F.col("q3") + whisker * F.col("iqr")
    wh = joined.groupBy(key).agg(F.min(F.when(F.col("v") >= lo, F.col("v"))).alias("lower_whisker"),
                                 F.max(F.when(F.col("v") <= hi, F.col("v"))).alias("upper_whisker"))
    out = q.join(wh, key)
    return out.select(key, pos.alias("level_order"), F.col("count").cast("bigint"), "q1", "median", "q3", "iqr",
                      "lower_whisker", "upper_whisker")


def box_outliers(df: DataFrame, key: str, value: str, order: Sequence[str], keep: Sequence[str],
                 whisker: float = 1.5) -> DataFrame:
    """Rows beyond their group's fences, with ``side`` 'low' or 'high'."""
    stats = box_stats(df, key, value, order, whisker).select(key, "q1", "q3", "iqr")
    v = F.col(value)
    joined = df.where(v.isNotNull()).join(F.broadcast(stats), key)
    side = F.when(v < F.col("q1") - whisker * F.col("iqr"), "low").when(v > F.col("q3") + whisker * F.col("iqr"), "high")
    return joined.select(*keep, key, v.alias(value), side.alias("side")).where(F.col("side").isNotNull())


def trend_line(df: DataFrame, x: str, y: str, points: int = 100) -> DataFrame:
    """Least-squares line of y on x over all complete rows, evaluated at evenly spaced x."""
    xe, ye = F.col(x).cast("double"), F.col(y).cast("double")
    st = df.where(xe.isNotNull() & ye.isNotNull()).agg(
        F.regr_sxy(ye, xe).alias("sxy"), F.regr_sxx(ye, xe).alias("sxx"),
        F.regr_avgx(ye, xe).alias("ax"), F.regr_avgy(ye, xe).alias("ay"),
        F.min(xe).alias("lo"), F.max(xe).alias("hi"))
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))
    st = st.select("lo", "hi", slope.alias("slope"), (F.col("ay") - slope * F.col("ax")).alias("intercept"))
    grid = st.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")).where(F.col("lo").isNotNull())
    xs = F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))
    return grid.select(F.col("point").cast("int"), xs.alias(x),
                       (F.col("intercept") + F.col("slope") * xs).alias(y), "slope", "intercept")


def top_values(df: DataFrame, col: str, k: int) -> DataFrame:
    """The ``k`` most frequent non-null values, ties by value; ``rank`` 1..k."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    w = Window.orderBy(F.desc("count"), F.asc(col))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k) \
                 .select(F.col("rank").cast("int"), col, F.col("count").cast("bigint"))


def category_profile(df: DataFrame, cols: Sequence[str], k: int = 10, missing: str = "Unknown") -> DataFrame:
    """Top ``k`` values of each column with their percent of all rows; null shown as ``missing``."""
    total = df.agg(F.count(F.lit(1)).alias("_rows"))
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.coalesce(F.col(c).cast("string"), F.lit(missing)).alias("value"))
        for c in cols])).alias("kv")).select("kv.column", "kv.value")
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("column").orderBy(F.desc("count"), F.asc("value"))
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    top = _attach(top, total, [])
    return top.select("column", F.col("rank").cast("int"), "value", F.col("count").cast("bigint"),
                      round_half_even(F.col("count") * 100.0 / F.col("_rows")).alias("pct"))


def top_groups_by_mean(df: DataFrame, key: str, value: str, min_count: int = 50, k: int = 10) -> DataFrame:
    """Groups (null group dropped) with at least ``min_count`` values, by mean desc; top ``k``."""
    g = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(value).alias("count"), F.avg(value).alias("mean_value")).where(F.col("count") >= min_count)
    w = Window.orderBy(F.desc("mean_value"), F.asc(key))
    return g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k) \
            .select(F.col("rank").cast("int"), key, F.col("count").cast("bigint"), "mean_value")


def ordered_counts(df: DataFrame, col: str, order: Sequence[str]) -> DataFrame:
    """Counts per value in a given order, other values after them by text, null last."""
    order = list(order)
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    listed = F.array_position(F.array(*[F.lit(o) for o in order]), F.col(col))
    rank_key = F.when(F.col(col).isNull(), F.lit(2)).when(listed > 0, F.lit(0)).otherwise(F.lit(1))
    w = Window.orderBy(rank_key, listed, F.col(col).asc_nulls_last())
    return counts.select(F.row_number().over(w).cast("int").alias("position"), col, F.col("count").cast("bigint"))


def target_correlations(corr: DataFrame, target: str, k: int = 5) -> DataFrame:
    """The ``k`` most positive and ``k`` most negative correlations with a target."""
    c = corr.where((F.col("x") == target) & (F.col("y") != target) & F.col("corr").isNotNull()) \
            .select(F.col("y").alias("feature"), "corr")
    top = c.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("corr"), F.asc("feature"))))
    bottom = c.withColumn("rank", F.row_number().over(Window.orderBy(F.asc("corr"), F.asc("feature"))))
    return top.where(F.col("rank") <= k).select(F.lit("top").alias("end"), F.col("rank").cast("int"), "feature", "corr") \
        .unionByName(bottom.where(F.col("rank") <= k).select(F.lit("bottom").alias("end"),
                                                             F.col("rank").cast("int"), "feature", "corr"))


def sample_n(df: DataFrame, n: int, seed: int, keys: Sequence[str]) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, each equally likely, repeatable by seed.

    Rows are ranked by a seeded hash of their keys; the smallest ``n`` win.
    Spark plans this as a distributed top-n, so only ``n`` rows per task move.
    """
    h = row_hash(seed, *keys)
    return df.withColumn("_h", h).orderBy("_h", *keys).limit(n).drop("_h")
