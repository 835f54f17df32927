"""Cleaning operators: imputation, keep-first deduplication, IQR capping, unions.

Statistics are computed in one distributed pass per kind and joined back as a
small per-group table (one row per group), which adaptive execution
broadcasts once it has measured it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.operators.quantiles import quantiles_of_columns


def _attach(df: DataFrame, stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join a one-row-per-group statistics table onto the rows of ``df``."""
    by = list(by)
    if not by:
        # One row, so broadcasting it is safe at any size.
        return df.join(F.broadcast(stats), F.lit(True), "left")
    renamed = stats.select(*[F.col(c).alias(f"_by_{c}") for c in by],
                           *[c for c in stats.columns if c not in by])
    cond = [df[c].eqNullSafe(renamed[f"_by_{c}"]) for c in by]
    return df.join(renamed, cond, "left").drop(*[f"_by_{c}" for c in by])


def median_fills(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """One row per group with ``_fill_<col>`` = the exact interpolated median of each column."""
    q = quantiles_of_columns(df, cols, {"median": 0.5}, by=by)
    return q.groupBy(*by).agg(*[F.max(F.when(F.col("feature") == c, F.col("median"))).alias(f"_fill_{c}")
                                for c in cols])


def mode_fills(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (),
               default: str = "Unknown") -> DataFrame:
    """One row per group with ``_fill_<col>`` = the most frequent value (ties: smallest).

    Values are counted per (group, column, value) with map-side partial
    aggregation, so a hot value never collects its rows in one task.
    """
    by = list(by)
    long = df.select(*by, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("_kv")).select(*by, "_kv.feature", "_kv.value").where(F.col("value").isNotNull())
    counts = long.groupBy(*by, "feature", "value").agg(F.count(F.lit(1)).alias("_c"))
    best = counts.groupBy(*by, "feature").agg(F.min(F.struct((-F.col("_c")).alias("nc"), "value")).alias("_b"))
    groups = df.select(*by).distinct() if by else None
    wide = best.groupBy(*by).agg(*[F.max(F.when(F.col("feature") == c, F.col("_b.value"))).alias(f"_fill_{c}")
                                   for c in cols])
    if groups is not None:
        wide = _attach(groups, wide, by)
    return wide.select(*by, *[F.coalesce(F.col(f"_fill_{c}"), F.lit(default)).alias(f"_fill_{c}") for c in cols])


def impute(df: DataFrame, medians: Sequence[str] = (), modes: Sequence[str] = (),
           by: Sequence[str] = (), default_text: str = "Unknown") -> DataFrame:
    """Fill nulls: numbers with their exact median, texts with their mode, per group."""
    order = df.columns
    out = df
    if medians:
        out = _attach(out, median_fills(df, medians, by), by)
    if modes:
        fills = mode_fills(df, modes, by, default_text)
        out = _attach(out, fills, by)
    exprs = []
    for c in order:
        if c in medians or c in modes:
            fallback = F.lit(default_text) if c in modes else F.lit(None).cast("double")
            exprs.append(F.coalesce(F.col(c), F.col(f"_fill_{c}"), fallback).alias(c))
        else:
            exprs.append(F.col(c))
    return out.select(*exprs)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the first row per key by ``order``; rows with any null key are all kept.

    Rows without a full key are told apart by ``order``, which must be unique, so one pass and one
    shuffle serve both kinds. ``row_number() == 1`` lets Spark thin repeated keys before the shuffle.
    """
    incomplete = F.lit(False)
    for k in keys:
        incomplete = incomplete | F.col(k).isNull()
    own = [F.when(incomplete, F.col(o)) for o in order]
    first = Window.partitionBy(*keys, *own).orderBy(*[F.col(o).asc() for o in order])
    return df.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") == 1).drop("_rn")


def iqr_fences(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), whisker: float = 1.5) -> DataFrame:
    """One row per group with ``_lo_<col>`` and ``_hi_<col>`` = Q1 - 1.5 IQR and Q3 + 1.5 IQR."""
    q = quantiles_of_columns(df, cols, {"q1": 0.25, "q3": 0.75}, by=by)
    iqr = F.col("q3") - F.col("q1")
    q = q.select(*by, "feature", (F.col("q1") - whisker * iqr).alias("lo"), (F.col("q3") + whisker * iqr).alias("hi"))
    return q.groupBy(*by).agg(
        *[F.max(F.when(F.col("feature") == c, F.col("lo"))).alias(f"_lo_{c}") for c in cols],
        *[F.max(F.when(F.col("feature") == c, F.col("hi"))).alias(f"_hi_{c}") for c in cols],
    )


def cap_outliers_iqr(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), whisker: float = 1.5) -> DataFrame:
    """Clip each column to its IQR fences; nulls stay null and results are doubles."""
    cols = [c for c in cols if c in df.columns]
    order = df.columns
    out = _attach(df, iqr_fences(df, cols, by, whisker), by)
    exprs = []
    for c in order:
        if c in cols:
            v = F.col(c).cast("double")
            lo, hi = F.col(f"_lo_{c}"), F.col(f"_hi_{c}")
            exprs.append(F.when(v < lo, lo).when(v > hi, hi).otherwise(v).alias(c))
        else:
            exprs.append(F.col(c))
    return out.select(*exprs)


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union-all by column name over the sorted union of columns, padding with nulls."""
    names = sorted({c for d in dfs for c in d.columns})
    out = None
    for d in dfs:
        out = d if out is None else out.unionByName(d, allowMissingColumns=True)
    return out.select(*names)
