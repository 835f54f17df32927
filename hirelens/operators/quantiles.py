"""Exact, interpolated quantiles that scale to very large groups.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which fails for a group holding a third of a 100 TB table.
This operator gets the same answer in two distributed passes:

1. one aggregate per group: row count, min, max and a Greenwald-Khanna sketch
   (``percentile_approx``) read at ``q -/+ 3/accuracy`` for each wanted
   probability. The sketch's rank error is at most ``n/accuracy``, so for a
   group of ``n >= 4 * accuracy`` rows that bracket always holds the two order
   statistics around position ``q * (n - 1)``; smaller groups use their whole
   ``[min, max]`` range, which is small by definition.
2. one aggregate per (group, quantile, value) over the rows inside a bracket;
   every row below the bracket is folded into a single sentinel count per
   (group, quantile) during map-side partial aggregation. A running count over
   those few distinct values finds the two order statistics, which are
   interpolated linearly.

A bracket that misses its rank cannot happen under the sketch's bound; if it
ever did, the query raises an error rather than return a wrong value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_V = "_qv"


def _join_cond(left: DataFrame, right: DataFrame, by: Sequence[str]):
    return [left[c].eqNullSafe(right[c]) for c in by]


def exact_quantiles(df: DataFrame, value: str, probs: Mapping[str, float],
                    by: Sequence[str] = (), accuracy: int = 10_000, bounded_groups: bool = False) -> DataFrame:
    """Interpolated quantiles of ``value`` per group.

    ``bounded_groups`` tells that the number of groups doesn't grow with the data, so that their
    brackets can be broadcast.

    Returns one row per group of ``by`` (null keys form their own group) that
    has at least one non-null value, with ``_n`` (the non-null count) and one
    double column per entry of ``probs`` (name -> probability in [0, 1]). The
    quantile sits at 0-based position ``q * (n - 1)`` of the sorted values.
    """
    by = list(by)
    constant_key = not by
    if constant_key:
        # One global group gets a constant key.
        df = df.withColumn("_g", F.lit(0))
        by = ["_g"]
    names = list(probs)
    qs = [float(probs[n]) for n in names]
    idx = list(range(len(qs)))
    margin = 3.0 / accuracy
    small = 4 * accuracy

    base = (df.select(*[F.col(c) for c in by], F.col(value).cast("double").alias(_V))
              .where(F.col(_V).isNotNull() & ~F.isnan(F.col(_V))))

    # Pass 1: counts, range and sketch brackets.
    stats = base.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(_V).alias("_mn"),
        F.max(_V).alias("_mx"),
        # One sketch gives both ends of all brackets.
        F.percentile_approx(_V, [max(0.0, q - margin) for q in qs] + [min(1.0, q + margin) for q in qs], accuracy).alias("_ends"),
    )
    whole = F.col("_n") < small
    pos = [F.lit(q) * (F.col("_n") - 1) for q in qs]
    brackets = stats.select(
        *by, "_n",
        F.array(*[F.floor(p).cast("bigint") for p in pos]).alias("_r0"),
        F.array(*[F.ceil(p).cast("bigint") for p in pos]).alias("_r1"),
        F.array(*[p - F.floor(p) for p in pos]).alias("_fr"),
        F.array(*[F.when(whole | F.lit(qs[i] <= 0), F.col("_mn")).otherwise(F.col("_ends")[i])
                  for i in idx]).alias("_lo"),
        F.array(*[F.when(whole | F.lit(qs[i] >= 1), F.col("_mx")).otherwise(F.col("_ends")[len(qs) + i])
                  for i in idx]).alias("_hi"),
    )

    # Pass 2: rows below a bracket collapse to one sentinel (kind 0); rows inside keep their value.
    # One global group has one bracket row; broadcasting it keeps the rows where they are.
    br = (F.broadcast(brackets) if constant_key or bounded_groups else brackets).alias("br")
    joined = base.alias("b").join(br, _join_cond(base.alias("b"), br, by))
    tagged = joined.select(
        *[F.col(f"br.{c}").alias(c) for c in by],
        F.explode(F.array(*[F.struct(
            F.lit(i).alias("qi"),
            F.when(F.col(_V) < F.col("_lo")[i], F.lit(0)).when(F.col(_V) <= F.col("_hi")[i], F.lit(1)).alias("kind"),
            F.when(F.col(_V) >= F.col("_lo")[i], F.col(_V)).alias("v")) for i in idx])).alias("_t"),
    ).select(*by, "_t.qi", "_t.kind", "_t.v").where(F.col("kind").isNotNull())
    counted = tagged.groupBy(*by, "qi", "kind", "v").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*by, "qi").orderBy("kind", "v").rowsBetween(Window.unboundedPreceding,
                                                                       Window.currentRow)
    running = counted.withColumn("_cum", F.sum("_c").over(w))
    r = running.alias("r")
    b2 = brackets.alias("b2")
    located = r.join(b2, _join_cond(r, b2, by)).select(
        *[F.col(f"b2.{c}").alias(c) for c in by], "qi", "kind", "v", "_cum", "_c", "_n",
        F.col("_r0")[F.col("qi")].alias("_r0"), F.col("_r1")[F.col("qi")].alias("_r1"),
        F.col("_fr")[F.col("qi")].alias("_fr"))
    # A bucket covers 0-based ranks [cum - c, cum - 1].
    start = F.col("_cum") - F.col("_c")
    end = F.col("_cum") - 1
    hit0 = (start <= F.col("_r0")) & (end >= F.col("_r0"))
    hit1 = (start <= F.col("_r1")) & (end >= F.col("_r1"))
    picked = located.groupBy(*by, "qi").agg(
        F.first("_n").alias("_n"),
        F.first("_fr").alias("_fr"),
        F.min(F.when(hit0, F.col("v"))).alias("_v0"),
        F.min(F.when(hit1, F.col("v"))).alias("_v1"),
        F.max(F.when(hit0 & (F.col("kind") == 0), F.lit(1)).otherwise(F.lit(0))).alias("_miss"),
    )
    checked = F.when((F.col("_miss") == 1) | F.col("_v0").isNull() | F.col("_v1").isNull(),
                     F.raise_error(F.lit("quantile bracket missed its rank; raise the accuracy")))
    interp = F.when(F.col("_v0") == F.col("_v1"), F.col("_v0")).otherwise(
        F.col("_v0") + (F.col("_v1") - F.col("_v0")) * F.col("_fr"))
    long = picked.select(*by, "_n", "qi", F.coalesce(checked.cast("double"), interp).alias("_q"))
    wide = long.groupBy(*by).agg(
        F.first("_n").alias("_n"),
        *[F.max(F.when(F.col("qi") == i, F.col("_q"))).alias(names[i]) for i in idx],
    )
    return wide.drop("_g") if constant_key else wide


def quantiles_of_columns(df: DataFrame, columns: Sequence[str], probs: Mapping[str, float],
                         by: Sequence[str] = (), accuracy: int = 10_000) -> DataFrame:
    """Quantiles of several columns at once: one row per (group, column).

    The columns are unpivoted to (``feature``, value) so one set of passes
    serves all of them; the output has ``by``, ``feature``, ``_n`` and one
    column per probability.
    """
    long = df.select(*by, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns
    ])).alias("_kv")).select(*by, "_kv.feature", "_kv.value")
    return exact_quantiles(long, "value", probs, by=[*by, "feature"], accuracy=accuracy, bounded_groups=not by)
