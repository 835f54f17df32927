"""Feature preparation: filling, labels, exact-size splits, folds, one-hot and z-scores.

Splits are decided by a seeded hash of each row's keys and an exact global
rank, so their sizes are exact and they repeat regardless of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.columns import row_hash
from hirelens.operators.clean import _attach, median_fills
from hirelens.operators.quantiles import exact_quantiles
from hirelens.operators.ranks import global_rank
from hirelens.session import materialize


def build_features(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], keys: Sequence[str],
                   label: str, unknown: str = "Unknown") -> DataFrame:
    """Numeric features as doubles with nulls set to the column's exact median
    (absent columns are 0.0), categorical features with nulls as ``unknown``,
    and the label carried unchanged."""
    present = [c for c in numeric if c in df.columns]
    fills = median_fills(df, present) if present else None
    base = _attach(df, fills, []) if fills is not None else df
    num = [(F.coalesce(F.col(c).cast("double"), F.col(f"_fill_{c}")) if c in present else F.lit(0.0)).alias(c)
           for c in numeric]
    cat = [(F.coalesce(F.col(c).cast("string"), F.lit(unknown)) if c in df.columns else F.lit(unknown)).alias(c)
           for c in categorical]
    return base.select(*keys, *num, *cat, F.col(label).cast("double").alias(label))


def quantile_label(df: DataFrame, col: str, q: float = 0.75, name: str = "label") -> DataFrame:
    """Rows with a value, labelled 1 when the value is at or above the table's ``q`` quantile."""
    t = exact_quantiles(df, col, {"threshold": q}).select("threshold")
    rows = _attach(df.where(F.col(col).isNotNull()), t, [])
    return rows.withColumn(name, (F.col(col) >= F.col("threshold")).cast("int"))


def _hash_order(seed: int, keys: Sequence[str]) -> F.Column:
    return row_hash(seed, *keys)


def holdout_split(df: DataFrame, keys: Sequence[str], test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``is_test``: exactly ``ceil(test_share * n)`` rows, chosen by a seeded hash rank."""
    h = materialize(df.withColumn("_h", _hash_order(seed, keys)), "hashed")
    ranked = global_rank(h, "_h", name="_r", tiebreak=keys)
    n = h.agg(F.count(F.lit(1)).alias("_n"))
    ranked = _attach(ranked, n, [])
    return ranked.withColumn("is_test", F.col("_r") <= F.ceil(F.lit(test_share) * F.col("_n"))) \
                 .drop("_h", "_r", "_n")


def stratified_split(df: DataFrame, keys: Sequence[str], label: str, test_share: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Add ``is_test`` keeping each label's share: ``ceil(test_share * n)`` test rows in total.

    Each label gets ``floor(test_share * n_label)`` rows, and the remaining
    rows go to the labels with the largest fractional parts (ties by label),
    so every label's count is within 1 of its exact share.
    """
    h = materialize(df.withColumn("_h", _hash_order(seed, keys)), "hashed")
    counts = h.groupBy(label).agg(F.count(F.lit(1)).alias("_nl"))
    total = counts.agg(F.sum("_nl").alias("_n"))
    c = _attach(counts, total, [])
    exact = F.lit(test_share) * F.col("_nl")
    c = c.withColumn("_base", F.floor(exact)).withColumn("_frac", exact - F.floor(exact))
    w = Window.orderBy(F.desc("_frac"), F.asc(label))
    c = c.withColumn("_extra_rank", F.row_number().over(w))
    rem = F.ceil(F.lit(test_share) * F.col("_n")) - F.sum("_base").over(Window.partitionBy())
    c = c.withColumn("_take", F.col("_base") + F.when(F.col("_extra_rank") <= rem, 1).otherwise(0))
    ranked = global_rank(h, "_h", by=[label], name="_r", tiebreak=keys, bounded_groups=True)
    ranked = ranked.join(F.broadcast(c.select(label, "_take")), label)
    return ranked.withColumn("is_test", F.col("_r") <= F.col("_take")).drop("_h", "_r", "_take")


def fold_number(position: F.Column, n: F.Column, k: int) -> F.Column:
    """The unshuffled fold of a row from its position, from 1, among ``n`` rows."""
    r, q, rem = position - 1, F.floor(n / k), n % k
    big = rem * (q + 1)
    return F.when(r < big, F.floor(r / (q + 1))).otherwise(rem + F.floor((r - big) / F.greatest(q, F.lit(1)))).cast("int")


def contiguous_folds(df: DataFrame, order: str, k: int = 5, by: Sequence[str] = (), name: str = "fold") -> DataFrame:
    """Unshuffled folds in ``order``: the first ``n mod k`` folds hold one extra row.

    With ``by``, folds are assigned within each group using positions in it.
    """
    by = list(by)
    ranked = global_rank(df, order, by=by, name="_r")
    n = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    ranked = _attach(ranked, n, by) if by else _attach(ranked, n, [])
    return ranked.withColumn(name, fold_number(F.col("_r"), F.col("_n"), k)).drop("_r", "_n")


def vocabulary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row with the sorted distinct values of each categorical column: the one-hot vocabulary."""
    return df.agg(*[F.array_sort(F.collect_set(F.col(c).cast("string"))).alias(f"_all_{c}") for c in cols])


def categories(df: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """The vocabulary as lists. It is as wide as the encoded design, which every model holds as well."""
    return dict(zip(cols, vocabulary(df, cols).first(), strict=True))


def one_hot_long(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """One row per (row, feature, category): ``feature_name`` and a 0/1 ``indicator``."""
    def indicator(c):
        return lambda v: F.struct(F.concat(F.lit(c + "_"), v).alias("feature_name"),
                                  F.when(F.col(c) == v, 1).otherwise(0).alias("indicator"))

    flat = F.flatten(F.array(*[F.transform(f"_all_{c}", indicator(c)) for c in cols]))
    return _attach(df, vocabulary(df, cols), []).select(*keys, F.explode(flat).alias("oh")).select(
        *keys, "oh.feature_name", F.col("oh.indicator").cast("int").alias("indicator"))


def feature_names(numeric: Sequence[str], vocab: dict[str, list[str]]) -> list[str]:
    """Names of the encoded design columns: numerics, then ``feature_category`` indicators."""
    return list(numeric) + [f"{c}_{v}" for c, values in vocab.items() for v in values]


def standardize_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: mean and population std of each column."""
    return df.agg(*[F.avg(c).alias(f"_mean_{c}") for c in cols], *[F.stddev_pop(c).alias(f"_std_{c}") for c in cols])


def standardize(df: DataFrame, cols: Sequence[str], stats: DataFrame | None = None) -> DataFrame:
    """Z-scores with population std (fitted on ``stats``' rows, default all rows); a constant column gives 0."""
    stats = stats if stats is not None else standardize_stats(df, cols)
    joined = _attach(df, stats, [])
    out = []
    for c in df.columns:
        if c in cols:
            sd = F.col(f"_std_{c}")
            out.append(F.when(sd > 0, (F.col(c) - F.col(f"_mean_{c}")) / sd).otherwise(F.lit(0.0)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)
