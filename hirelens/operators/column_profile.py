"""Profile of a table whose columns nobody has listed: each column is described by its type."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.operators.profile import describe_numeric


def column_kind(kind: T.DataType) -> str:
    """``numeric``, ``text`` or ``other``; Booleans, dates and nested values are ``other``."""
    if isinstance(kind, T.NumericType):
        return "numeric"
    return "text" if isinstance(kind, (T.StringType, T.CharType, T.VarcharType)) else "other"


def columns_of_kind(df: DataFrame, kind: str) -> list[str]:
    """Names of the columns of one kind, in the table's order."""
    return [f.name for f in df.schema.fields if column_kind(f.dataType) == kind]


def profile_columns(df: DataFrame, top: int = 10, missing: str = "Unknown") -> DataFrame:
    """One row per column: missing cells, distinct values, and what suits its kind.

    Numeric columns get mean, sample deviation, range and exact quartiles; NaN counts as missing. Text columns get
    their ``top`` most frequent values and the rows of each, where null is shown as ``missing``. A table without rows
    has a row per column as well.
    """
    kinds = [column_kind(f.dataType) for f in df.schema.fields]
    # Positions stand in for names, which may hold dots or differ in case only.
    names = [f"_{i}" for i in range(len(kinds))]
    rows = df.toDF(*names)
    rows = rows.select(*[F.when(~F.isnan(n), F.col(n)).alias(n) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(n)
                         for n, f in zip(names, df.schema.fields, strict=True)])

    def text(name: str, kind: T.DataType):
        # Equal values need equal texts: zero has two signs, and local times repeat when clocks go back.
        if isinstance(kind, (T.DoubleType, T.FloatType)):
            return (F.col(name) + F.lit(0.0)).cast("string")
        return (F.unix_micros(name) if isinstance(kind, T.TimestampType) else F.col(name)).cast("string")

    cells = rows.select(F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), text(n, f.dataType).alias("value"))
                                            for n, f in zip(names, df.schema.fields, strict=True)])).alias("cell"))
    counts = cells.groupBy("cell.feature", "cell.value").agg(F.count(F.lit(1)).alias("rows"))
    found = counts.groupBy("feature").agg(F.sum(F.when(F.col("value").isNull(), F.col("rows"))).alias("missing"),
                                          F.count("value").alias("distinct"))

    texts = [n for n, k in zip(names, kinds, strict=True) if k == "text"]
    shown = counts.where(F.col("feature").isin(texts)).groupBy("feature", F.coalesce("value", F.lit(missing)).alias("value")) \
        .agg(F.sum("rows").alias("rows"))
    # Only the first rows of each task are kept before the column's values meet.
    rank = F.row_number().over(Window.partitionBy("feature").orderBy(F.desc("rows"), "value"))
    best = shown.withColumn("rank", rank).where(F.col("rank") <= top).groupBy("feature").agg(
        F.array_sort(F.collect_list(F.struct("rank", "value", "rows"))).alias("best"))

    listed = df.sparkSession.createDataFrame(
        list(zip(names, df.columns, kinds, strict=True)), "feature string, column_name string, kind string")
    out = listed.join(found, "feature", "left").join(best, "feature", "left")
    numbers = [n for n, k in zip(names, kinds, strict=True) if k == "numeric"]
    figures = ["mean", "std", "min", "p25", "p50", "p75", "max"]
    if numbers:
        out = out.join(describe_numeric(rows, numbers).drop("count"), "feature", "left")
    else:
        out = out.withColumns({c: F.lit(None).cast("double") for c in figures})
    return out.select("column_name", "kind", F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"),
                      F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct"), *figures,
                      F.col("best.value").alias("top_values"), F.col("best.rows").alias("top_counts"))
