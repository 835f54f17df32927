"""Every version of each posting, as its source re-posted it. The SQL constant states the same in DuckDB SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.plans.features import _memo
from hirelens.presets import SOURCES
from hirelens.sources.feeds import FEED_SCHEMAS, read_feed

#: Columns that tell where a line came from, not what it says.
ORIGIN = ["row_ord", "file_name", "ingested_at"]


def line_versions(lines: DataFrame, key: str, order: str, origin: list[str]) -> DataFrame:
    """Runs of equal lines per ``key`` in ``order``: one row per run, with what changed since the run before.

    Lines without a key are left out. Columns in ``origin`` may differ within a run; those of its first line are kept.
    One shuffle brings a key's lines together, and everything else follows from their order.
    """
    content = sorted(c for c in lines.columns if c not in (key, *origin))
    job = Window.partitionBy(key).orderBy(order)
    before = F.lag(F.struct(*content)).over(job)
    rows = lines.where(F.col(key).isNotNull()).withColumns({"_before": before, "_place": F.row_number().over(job)})
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in content]))
    changed = F.when(F.col("_place") == 1, F.array().cast("array<string>")).otherwise(changed)
    rows = rows.withColumns({"changed_columns": changed, "_lines": F.count("*").over(Window.partitionBy(key))})
    starts = rows.where((F.col("_place") == 1) | (F.size("changed_columns") > 0))
    following = F.lead("_place").over(job)
    return starts.select(key, F.row_number().over(job).cast("long").alias("version"), *origin,
                         (F.coalesce(following, F.col("_lines") + 1) - F.col("_place")).cast("long").alias("lines"), "changed_columns",
                         following.isNull().alias("is_latest"))


def posting_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions of every posting of both feeds, where the merged table keeps only the first line (written once)."""
    def build() -> DataFrame:
        parts = [line_versions(read_feed(spark, data_dir, s).select(*FEED_SCHEMAS[s].names), "job_id", "row_ord", ORIGIN)
                 .select(F.lit(s).alias("source_file"), "*") for s in SOURCES]
        return parts[0].unionByName(parts[1])
    return _memo(spark, data_dir, "versions", build)


_CONTENT = sorted(c for c in FEED_SCHEMAS["b"].names if c not in ("job_id", *ORIGIN))


def _versions_sql(source: str) -> str:
    content = [c for c in _CONTENT if c in FEED_SCHEMAS[source].names]
    changes = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in content)
    return f"""SELECT '{source}' AS source_file, job_id, row_ord, file_name, ingested_at, row_number() OVER w AS place,
    list_filter([{changes}], lambda x: x IS NOT NULL) AS changed
  FROM posting_feed_{source} WHERE job_id IS NOT NULL WINDOW w AS (PARTITION BY job_id ORDER BY row_ord)"""


POSTING_VERSION_HISTORY_SQL = f"""WITH marked AS ({_versions_sql('a')} UNION ALL {_versions_sql('b')}),
numbered AS (SELECT *, sum(CASE WHEN place = 1 OR len(changed) > 0 THEN 1 ELSE 0 END)
    OVER (PARTITION BY source_file, job_id ORDER BY row_ord) AS version FROM marked),
runs AS (SELECT source_file, job_id, version::BIGINT AS version, min(row_ord) AS row_ord, arg_min(file_name, row_ord) AS file_name,
    arg_min(ingested_at, row_ord) AS ingested_at, count(*) AS lines,
    CASE WHEN version = 1 THEN []::VARCHAR[] ELSE arg_min(changed, row_ord) END AS changed_columns FROM numbered GROUP BY source_file, job_id, version)
SELECT *, version = max(version) OVER (PARTITION BY source_file, job_id) AS is_latest FROM runs"""
