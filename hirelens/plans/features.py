"""Modelling input and the metric queries of simple, formula-based predictors.

The feature table is written once per session and data folder; splits, folds
and encodings are derived from it. The ``*_SQL`` constants state the same
results in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens import presets as P
from hirelens.operators import features as FE
from hirelens.operators import metrics as MT
from hirelens.operators.clean import _attach
from hirelens.operators.quantiles import exact_quantiles
from hirelens.operators.ranks import global_running_sum
from hirelens.plans.cleaning import MERGED_POSTINGS_CTE, merged_table, run_cleaning
from hirelens.session import materialize

KEYS = ["source_file", "row_ord"]
# Sources precede each other in this order; within a source rows follow row_ord.
SOURCE_BASE = 10 ** 15

_LOCK = threading.Lock()
#: One lock per table, so that different tables can be built at the same time.
_BUILDING: dict[tuple[str, str, str], threading.RLock] = {}
_TABLES: dict[tuple[str, str, str], DataFrame] = {}


def _memo(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    """A table written once for each run of the cleaning job."""
    key = (spark.sparkContext.applicationId, run_cleaning(spark, data_dir)["merged"], name)
    with _LOCK:
        building = _BUILDING.setdefault(key, threading.RLock())
    with building:
        if key not in _TABLES:
            _TABLES[key] = materialize(build(), name)
        return _TABLES[key]


def input_order() -> F.Column:
    """A numeric key for input order: source a before b, then row_ord."""
    return F.when(F.col("source_file") == "a", 0).otherwise(1).cast("bigint") * SOURCE_BASE + F.col("row_ord")


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine numeric and six categorical features per merged row, gaps filled; salary as the label."""
    return _memo(spark, data_dir, "features", lambda: FE.build_features(
        merged_table(spark, data_dir), P.FEATURE_NUMERIC, P.FEATURE_CATEGORICAL, KEYS, P.TARGET))


def high_salary_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 when salary is at or above the 75th percentile of all merged salaries, else 0."""
    m = merged_table(spark, data_dir).select(*KEYS, "salary_usd")
    return FE.quantile_label(m, "salary_usd", 0.75).select(*KEYS, "salary_usd", "threshold", "label")


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with a salary and their high-salary label."""
    return _memo(spark, data_dir, "labelled", lambda: _labelled(spark, data_dir))


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same, not written. The feature table carries the merged salaries, so no join is needed."""
    f = build_feature_table(spark, data_dir)
    return FE.quantile_label(f, P.TARGET, 0.75).select(*f.columns, "label", "threshold")


def holdout_split(spark: SparkSession, data_dir: str, seed: int = P.SEED) -> DataFrame:
    rows = build_feature_table(spark, data_dir).where(F.col(P.TARGET).isNotNull()).select(*KEYS)
    return FE.holdout_split(rows, KEYS, 0.2, seed).select(*KEYS, "is_test")


def stratified_holdout_split(spark: SparkSession, data_dir: str, seed: int = P.SEED) -> DataFrame:
    rows = high_salary_label(spark, data_dir).select(*KEYS, "label")
    return FE.stratified_split(rows, KEYS, "label", 0.2, seed).select(*KEYS, "label", "is_test")


def fold_assignment(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return folded_rows(spark, data_dir, k, *KEYS, "label").select(*KEYS, "label", "fold", "strat_fold")


def folded_rows(spark: SparkSession, data_dir: str, k: int, *columns: str) -> DataFrame:
    """``columns`` of the labelled rows with their folds: ``fold`` among all rows, ``strat_fold`` among those of their label."""
    rows = labelled_rows(spark, data_dir).select(input_order().alias("_pos"), F.col("label").cast("bigint").alias("_high"), *columns)
    # The running count of high salaries gives the position within either label, so one pass serves both kinds of folds.
    placed = global_running_sum(rows, "_pos", {"_at": F.lit(1).cast("bigint"), "_high_at": "_high"})
    placed = _attach(placed, rows.agg(F.count(F.lit(1)).alias("_n"), F.sum("_high").alias("_high_n")), [])
    own = lambda high, all_rows: F.when(F.col("_high") == 1, F.col(high)).otherwise(F.col(all_rows) - F.col(high))
    return placed.select(*columns, FE.fold_number(F.col("_at"), F.col("_n"), k).alias("fold"),
                         FE.fold_number(own("_high_at", "_at"), own("_high_n", "_n"), k).alias("strat_fold"))


def one_hot_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    f = build_feature_table(spark, data_dir)
    return FE.one_hot_long(f, KEYS, P.FEATURE_CATEGORICAL)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    f = build_feature_table(spark, data_dir).select(*KEYS, *P.FEATURE_NUMERIC)
    return FE.standardize(f, P.FEATURE_NUMERIC)


def _level_median_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    m = merged_table(spark, data_dir).where(F.col("salary_usd").isNotNull())
    med = exact_quantiles(m, "salary_usd", {"predicted": 0.5}, by=["experience_level"]).drop("_n")
    r = med.select(F.col("experience_level").alias("_lvl"), "predicted")
    return m.join(r, m["experience_level"].eqNullSafe(r["_lvl"]), "left") \
            .select(*KEYS, F.col("salary_usd").alias("actual"), "predicted")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE and R² of the per-level median salary as a predictor."""
    return MT.regression_metrics(_level_median_predictions(spark, data_dir), "actual", "predicted")


def regression_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _level_median_predictions(spark, data_dir)
    rng = p.agg(F.least(F.min("actual"), F.min("predicted")).alias("range_low"),
                F.greatest(F.max("actual"), F.max("predicted")).alias("range_high"))
    out = _attach(p, rng, [])
    return out.select(*KEYS, "actual", "predicted", (F.col("actual") - F.col("predicted")).alias("residual"),
                      "range_low", "range_high")


def _formula_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = high_salary_label(spark, data_dir).select(*KEYS, "label")
    m = merged_table(spark, data_dir).select(*KEYS, "experience_level_ord")
    j = lab.join(m, KEYS)
    return j.withColumn("prediction", F.when(F.col("experience_level_ord") >= 3, 1).otherwise(0))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of 'senior or executive predicts high salary'."""
    return MT.confusion_counts(_formula_predictions(spark, data_dir))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return MT.confusion_matrix(_formula_predictions(spark, data_dir))


def _formula_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _labelled(spark, data_dir).select(*KEYS, "label", F.col("years_experience").alias("score"))


def roc_auc_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of years of experience as a score for the high-salary label."""
    return MT.roc_auc(_formula_scores(spark, data_dir))


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return MT.roc_curve(_formula_scores(spark, data_dir))


def cross_validated_scores(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five-fold R² of salary = a + b * years, each fold scored by a fit on the other folds.

    The fit needs only sums, so each fold's training sums are the totals
    minus that fold's sums: one pass for the sums, one for the scores.
    """
    rows = materialize(folded_rows(spark, data_dir, k, "years_experience", P.TARGET).select(
        "fold", F.col("years_experience").alias("x"), F.col(P.TARGET).alias("y")), "folds")
    s = rows.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
                                 F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"))
    tot = s.agg(*[F.sum(c).alias(f"t_{c}") for c in ("n", "sx", "sy", "sxx", "sxy")])
    s = _attach(s, tot, [])
    tn, tsx, tsy, tsxx, tsxy = (F.col(f"t_{c}") - F.col(c) for c in ("n", "sx", "sy", "sxx", "sxy"))
    slope = F.when(tn * tsxx - tsx * tsx != 0, (tn * tsxy - tsx * tsy) / (tn * tsxx - tsx * tsx))
    coef = s.select("fold", tn.alias("train_rows"), F.col("n").alias("test_rows"), slope.alias("b"),
                    ((tsy - slope * tsx) / tn).alias("a"))
    scored = rows.join(coef, "fold")
    err = F.col("y") - (F.col("a") + F.col("b") * F.col("x"))
    g = scored.groupBy("fold", "train_rows", "test_rows").agg(F.sum(err * err).alias("sse"),
                                                             (F.var_pop("y") * F.count(F.lit(1))).alias("sst"))
    g = g.withColumn("r2", F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst")))
    cv = g.agg(F.avg("r2").alias("cv_mean"), F.stddev_pop("r2").alias("cv_std"))
    out = _attach(g, cv, [])
    return out.select(F.col("fold").cast("int"), F.col("train_rows").cast("bigint"), F.col("test_rows").cast("bigint"),
                      "r2", "cv_mean", "cv_std")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables.

def _features_cte() -> str:
    num = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in P.FEATURE_NUMERIC)
    med = ", ".join(f"quantile_cont(CAST({c} AS DOUBLE), 0.5) AS m_{c}" for c in P.FEATURE_NUMERIC)
    filled = ", ".join(f"coalesce(r.{c}, md.m_{c}) AS {c}" for c in P.FEATURE_NUMERIC)
    cats = ", ".join(f"coalesce(r.{c}, 'Unknown') AS {c}" for c in P.FEATURE_CATEGORICAL)
    return f"""{MERGED_POSTINGS_CTE},
fraw AS (SELECT source_file, row_ord, {num}, {", ".join(P.FEATURE_CATEGORICAL)}, salary_usd FROM merged),
fmed AS (SELECT {med} FROM merged),
features AS (SELECT r.source_file, r.row_ord, {filled}, {cats}, r.salary_usd FROM fraw r, fmed md),
labels AS (
  SELECT source_file, row_ord, salary_usd, t.threshold, CAST(salary_usd >= t.threshold AS INTEGER) AS label
  FROM merged, (SELECT quantile_cont(salary_usd, 0.75) AS threshold FROM merged) t WHERE salary_usd IS NOT NULL),
labelled AS (SELECT f.*, l.label, l.threshold FROM features f JOIN labels l USING (source_file, row_ord)),
pos AS (SELECT *, (CASE WHEN source_file = 'a' THEN 0 ELSE 1 END) * {SOURCE_BASE} + row_ord AS p FROM labelled),
folds AS (
  SELECT *, row_number() OVER (ORDER BY p) - 1 AS r, count(*) OVER () AS n,
    row_number() OVER (PARTITION BY label ORDER BY p) - 1 AS rl, count(*) OVER (PARTITION BY label) AS nl FROM pos),
folded AS (
  SELECT *,
    CAST(CASE WHEN r < (n % 5) * (n // 5 + 1) THEN r // (n // 5 + 1)
         ELSE (n % 5) + (r - (n % 5) * (n // 5 + 1)) // greatest(n // 5, 1) END AS INTEGER) AS fold,
    CAST(CASE WHEN rl < (nl % 5) * (nl // 5 + 1) THEN rl // (nl // 5 + 1)
         ELSE (nl % 5) + (rl - (nl % 5) * (nl // 5 + 1)) // greatest(nl // 5, 1) END AS INTEGER) AS strat_fold
  FROM folds)"""


FEATURES_CTE = _features_cte()


def _hash(seed: int) -> str:
    return f"('0x' || substr(md5(concat_ws(':', '{seed}', source_file, CAST(row_ord AS VARCHAR))), 1, 15))::BIGINT"


BUILD_FEATURE_TABLE_SQL = f"WITH {FEATURES_CTE}\nSELECT * FROM features"
HIGH_SALARY_LABEL_SQL = f"WITH {FEATURES_CTE}\nSELECT * FROM labels"
FOLD_ASSIGNMENT_SQL = f"WITH {FEATURES_CTE}\nSELECT source_file, row_ord, label, fold, strat_fold FROM folded"

HOLDOUT_SPLIT_SQL = f"""WITH {FEATURES_CTE},
h AS (SELECT source_file, row_ord, {_hash(P.SEED)} AS h FROM features WHERE salary_usd IS NOT NULL)
SELECT source_file, row_ord,
  row_number() OVER (ORDER BY h, source_file, row_ord) <= ceil(0.2 * count(*) OVER ()) AS is_test FROM h"""

STRATIFIED_HOLDOUT_SPLIT_SQL = f"""WITH {FEATURES_CTE},
c AS (SELECT label, count(*) AS nl, floor(0.2 * count(*)) AS base, 0.2 * count(*) - floor(0.2 * count(*)) AS frac
  FROM labels GROUP BY label),
t AS (SELECT *, row_number() OVER (ORDER BY frac DESC, label) AS er,
  ceil(0.2 * sum(nl) OVER ()) - sum(base) OVER () AS rem FROM c),
take AS (SELECT label, base + CASE WHEN er <= rem THEN 1 ELSE 0 END AS take FROM t),
h AS (SELECT source_file, row_ord, label, {_hash(P.SEED)} AS h FROM labels)
SELECT h.source_file, h.row_ord, h.label,
  row_number() OVER (PARTITION BY h.label ORDER BY h.h, h.source_file, h.row_ord) <= take.take AS is_test
FROM h JOIN take USING (label)"""

ONE_HOT_ENCODING_SQL = f"""WITH {FEATURES_CTE},
long AS ({" UNION ALL ".join(f"SELECT source_file, row_ord, '{c}' AS f, {c} AS v FROM features" for c in P.FEATURE_CATEGORICAL)}),
vocab AS (SELECT DISTINCT f, v FROM long)
SELECT l.source_file, l.row_ord, vocab.f || '_' || vocab.v AS feature_name,
  CAST(CASE WHEN l.v = vocab.v THEN 1 ELSE 0 END AS INTEGER) AS indicator FROM long l JOIN vocab ON vocab.f = l.f"""

STANDARDIZE_FEATURES_SQL = f"""WITH {FEATURES_CTE},
s AS (SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in P.FEATURE_NUMERIC)} FROM features)
SELECT source_file, row_ord,
  {", ".join(f"CASE WHEN s_{c} > 0 THEN ({c} - m_{c}) / s_{c} ELSE 0.0 END AS {c}" for c in P.FEATURE_NUMERIC)}
FROM features, s"""

_LEVEL_PRED = """pred AS (
  SELECT m.source_file, m.row_ord, m.salary_usd AS actual, q.predicted FROM merged m
  LEFT JOIN (SELECT experience_level, quantile_cont(salary_usd, 0.5) AS predicted FROM merged
             WHERE salary_usd IS NOT NULL GROUP BY experience_level) q
  ON q.experience_level IS NOT DISTINCT FROM m.experience_level WHERE m.salary_usd IS NOT NULL)"""

REGRESSION_METRICS_SQL = f"""WITH {FEATURES_CTE},
{_LEVEL_PRED}
SELECT count(*)::BIGINT AS n, sqrt(sum((actual - predicted) ^ 2) / count(*)) AS rmse, avg(abs(actual - predicted)) AS mae,
  CASE WHEN var_pop(actual) * count(*) > 0 THEN 1 - sum((actual - predicted) ^ 2) / (var_pop(actual) * count(*)) END AS r2
FROM pred"""

REGRESSION_RESIDUALS_SQL = f"""WITH {FEATURES_CTE},
{_LEVEL_PRED}
SELECT source_file, row_ord, actual, predicted, actual - predicted AS residual,
  least(min(actual) OVER (), min(predicted) OVER ()) AS range_low,
  greatest(max(actual) OVER (), max(predicted) OVER ()) AS range_high FROM pred"""

_FORMULA_PRED = """fp AS (SELECT l.source_file, l.row_ord, l.label,
  CASE WHEN m.experience_level_ord >= 3 THEN 1 ELSE 0 END AS prediction
  FROM labels l JOIN merged m USING (source_file, row_ord)),
cm AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
  count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp, count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
  count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn FROM fp)"""

CLASSIFICATION_METRICS_SQL = f"""WITH {FEATURES_CTE},
{_FORMULA_PRED}
SELECT n::BIGINT AS n, tp::BIGINT AS tp, fp::BIGINT AS fp, fn::BIGINT AS fn, tn::BIGINT AS tn,
  CASE WHEN n > 0 THEN (tp + tn) / n END AS accuracy, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1 FROM cm"""

CONFUSION_COUNTS_SQL = f"""WITH {FEATURES_CTE},
{_FORMULA_PRED},
grid AS (SELECT CAST(a AS INTEGER) AS actual, CAST(p AS INTEGER) AS predicted FROM range(2) t(a), range(2) u(p))
SELECT g.actual, g.predicted, count(fp.label)::BIGINT AS count FROM grid g
LEFT JOIN fp ON fp.label = g.actual AND fp.prediction = g.predicted GROUP BY ALL"""

_SCORES = """sc AS (SELECT l.label, f.years_experience AS s FROM labels l JOIN features f USING (source_file, row_ord)),
cnt AS (SELECT s, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg FROM sc GROUP BY s)"""

ROC_AUC_SCORE_SQL = f"""WITH {FEATURES_CTE},
{_SCORES},
run AS (SELECT *, sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS neg_le FROM cnt)
SELECT sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
  CASE WHEN sum(pos) * sum(neg) > 0 THEN sum(pos * (neg_le - neg + 0.5 * neg)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
FROM run"""

ROC_CURVE_POINTS_SQL = f"""WITH {FEATURES_CTE},
{_SCORES},
run AS (SELECT s, CAST(row_number() OVER (ORDER BY s DESC) AS INTEGER) AS step,
  sum(pos) OVER (ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
  sum(neg) OVER (ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
  sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM cnt)
SELECT 0 AS step, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL
SELECT step, s AS threshold, CASE WHEN N > 0 THEN fp / N END AS fpr, CASE WHEN P > 0 THEN tp / P END AS tpr FROM run"""

CROSS_VALIDATED_SCORES_SQL = f"""WITH {FEATURES_CTE},
rows AS (SELECT fold, years_experience AS x, salary_usd AS y FROM folded),
s AS (SELECT fold, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx, sum(x * y) AS sxy FROM rows GROUP BY fold),
t AS (SELECT sum(n) AS tn, sum(sx) AS tsx, sum(sy) AS tsy, sum(sxx) AS tsxx, sum(sxy) AS tsxy FROM s),
c AS (SELECT fold, tn - n AS train_rows, n AS test_rows, tn - n AS m, tsx - sx AS a1, tsy - sy AS b1,
  tsxx - sxx AS c1, tsxy - sxy AS d1 FROM s, t),
coef AS (SELECT fold, train_rows, test_rows,
  CASE WHEN m * c1 - a1 * a1 <> 0 THEN (m * d1 - a1 * b1) / (m * c1 - a1 * a1) END AS b, m, a1, b1 FROM c),
coef2 AS (SELECT *, (b1 - b * a1) / m AS a FROM coef),
g AS (SELECT r.fold, train_rows, test_rows, sum((y - (a + b * x)) ^ 2) AS sse, var_pop(y) * count(*) AS sst
  FROM rows r JOIN coef2 USING (fold) GROUP BY ALL),
g2 AS (SELECT *, CASE WHEN sst > 0 THEN 1 - sse / sst END AS r2 FROM g)
SELECT CAST(fold AS INTEGER) AS fold, train_rows::BIGINT AS train_rows, test_rows::BIGINT AS test_rows, r2,
  avg(r2) OVER () AS cv_mean, stddev_pop(r2) OVER () AS cv_std FROM g2"""
