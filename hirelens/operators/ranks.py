"""Global running sums and ranks without a single-task window.

A window with no partition sorts the whole table in one task. Here the order
key is cut into ranges of like size at its approximate quantiles (a few hundred
numbers reach the driver), each range is summed, the small table of range
totals gives each range its offset, and the running sum is finished with a
window inside each range only. Every step runs in parallel, also where most
keys lie close together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Rows of a range, about, where there are more than fit into the least number of ranges.
RANGE_ROWS = 5_000_000
MIN_RANGES = 256


def even_ranges(df: DataFrame, order: str, buckets: int | None = None, name: str = "range") -> DataFrame:
    """Number each row's range of the numeric key ``order``; ranges rise with the key and hold like shares of the rows.

    Equal keys always share a range, so a key that repeats often makes its range larger. Unless told by ``buckets``,
    the number of ranges grows with the rows.
    """
    buckets = buckets or max(MIN_RANGES, -(-df.count() // RANGE_ROWS))
    shares = [i / buckets for i in range(1, buckets)]
    cuts = df.agg(F.percentile_approx(order, shares, 20 * buckets)).first()[0] if shares else None
    inner = sorted({float(c) for c in cuts or []})
    if not inner:
        return df.withColumn(name, F.lit(0))
    ranges = Bucketizer(splits=[-float("inf"), *inner, float("inf")], inputCol=order, outputCol=name, handleInvalid="keep")
    return ranges.transform(df).withColumn(name, F.col(name).cast("int"))


def global_running_sum(df: DataFrame, order: str, sums: dict[str, object], by: Sequence[str] = (),
                       buckets: int | None = None, tiebreak: Sequence[str] = (), bounded_groups: bool = False) -> DataFrame:
    """Add running sums over ascending ``order`` within each ``by`` group.

    ``df`` is read several times, so it should be a written table or cheap to make. ``bounded_groups`` tells that the
    number of groups doesn't grow with the data, so that the ranges' offsets can be broadcast.
    ``order`` must be a numeric column, unique within a group together with
    ``tiebreak`` (ties of ``order`` always share a range). ``sums`` maps
    output names to columns (or names) to add up; each output includes the
    current row.
    """
    by = list(by)
    names = list(sums)
    exprs = {n: (F.col(v) if isinstance(v, str) else v) for n, v in sums.items()}
    tagged = even_ranges(df, order, buckets, "_bucket").withColumns({f"_v_{n}": exprs[n] for n in names})
    totals = tagged.groupBy(*by, "_bucket").agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in names])
    wt = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_bucket", *[F.coalesce(F.sum(f"_t_{n}").over(wt), F.lit(0)).alias(f"_o_{n}")
                                              for n in names])
    off = offsets.select(*[F.col(c).alias(f"_ob_{c}") for c in by], F.col("_bucket").alias("_ob_bucket"),
                         *[f"_o_{n}" for n in names])
    cond = [tagged[c].eqNullSafe(off[f"_ob_{c}"]) for c in by] + [tagged["_bucket"] == off["_ob_bucket"]]
    joined = tagged.join(F.broadcast(off) if bounded_groups or not by else off, cond, "left")
    wi = Window.partitionBy(*by, "_bucket").orderBy(order, *tiebreak).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined.withColumns({n: F.coalesce(F.col(f"_o_{n}"), F.lit(0)) + F.sum(f"_v_{n}").over(wi) for n in names})
    return out.drop("_bucket", *[f"_v_{n}" for n in names], *[f"_o_{n}" for n in names],
                    *[f"_ob_{c}" for c in by], "_ob_bucket")


def global_rank(df: DataFrame, order: str, by: Sequence[str] = (), name: str = "rank", buckets: int | None = None,
                tiebreak: Sequence[str] = (), bounded_groups: bool = False) -> DataFrame:
    """1-based position of each row by ascending ``order`` then ``tiebreak`` within ``by``."""
    return global_running_sum(df, order, {name: F.lit(1).cast("bigint")}, by, buckets, tiebreak, bounded_groups)
