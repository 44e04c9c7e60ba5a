"""Ranking and metric reports on the deterministic formula score.

These jobs exercise the ranking, publishing and evaluation operators on the
June 2024 scoring accounts without a model: the probability is the fixed
formula in ``propel.functions.columns.formula_probability``.  They are the
regression checks of the score table's format and of the metric code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import ACCOUNT_KEYS
from ..functions.columns import formula_probability, threshold_class
from ..operators import cohorts, metrics, ranking
from ..sources.tables import read_table
from .scoring_data import MODEL_ID, RUN_DATE, SCORING_ACCOUNTS_SQL, scoring_accounts
from .training_data import MONTHLY_TARGET_SQL

KEYS = list(ACCOUNT_KEYS)
SCORE_TABLE_COLUMNS = ["sor_id", "cust_id", "acct_num", "rpt_mth", "score_model_id", "score_value",
                       "score_decile", "score_centile", "area_cd", "score_type", "orig_score_value",
                       "high_score_ind"]


def formula_scored(spark: SparkSession, source_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Scoring accounts with the formula probability ``prob``."""
    accounts = read_table(spark, source_dir, "accounts")
    return scoring_accounts(accounts, run_date).withColumn("prob", formula_probability())


def labelled_formula(spark: SparkSession, source_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Formula-scored accounts with ``label`` (June buyer) and ``pred`` (class at 0.5)."""
    purchases = read_table(spark, source_dir, "purchases")
    buyers = cohorts.monthly_target(purchases, run_date).select(*KEYS, F.lit(1).alias("_b"))
    return (formula_scored(spark, source_dir, run_date).join(buyers, KEYS, "left")
            .withColumn("label", F.coalesce("_b", F.lit(0))).drop("_b")
            .withColumn("pred", threshold_class("prob")))


def score_decile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deciles 1..10 of the formula probability, cuts fitted on the batch."""
    df = formula_scored(spark, source_dir).select(*KEYS, "prob")
    return ranking.quantile_bucket(df, "prob", 10, "score_decile")


def score_centile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Centiles 1..100 of the formula probability, cuts fitted on the batch."""
    df = formula_scored(spark, source_dir).select(*KEYS, "prob")
    return ranking.quantile_bucket(df, "prob", 100, "score_centile")


def high_score_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """High-score flag from the formula centile (strictly above 75)."""
    return (score_centile(spark, source_dir)
            .select(*KEYS, "score_centile", ranking.high_score_flag("score_centile").alias("high_score_ind")))


def threshold_predict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class at threshold 0.5 of the formula probability, a tie counting as 1."""
    return formula_scored(spark, source_dir).select(*KEYS, "prob", threshold_class("prob").alias("pred"))


def score_table(scored: DataFrame, prob_col: str, class_col: str, cutoff: int = 75) -> DataFrame:
    """The published twelve-column score table from a scored batch.

    ``score_value`` is the 0/1 class as a double and ``orig_score_value`` the
    probability; deciles and centiles are fitted on the batch.
    """
    df = scored.withColumn("orig_score_value", F.col(prob_col).cast("double"))
    df = ranking.quantile_buckets(df, "orig_score_value", {"score_decile": 10, "score_centile": 100})
    return df.select(
        "sor_id", *KEYS, "rpt_mth", "score_model_id",
        F.col(class_col).cast("double").alias("score_value"),
        "score_decile", "score_centile", "area_cd", "score_type", "orig_score_value",
        ranking.high_score_flag("score_centile", cutoff).alias("high_score_ind"))


def score_table_formula(spark: SparkSession, source_dir: str) -> DataFrame:
    """June 2024 score table for PM0412 with the formula probability in place of a model."""
    from ..functions.dates import month_end

    df = (formula_scored(spark, source_dir)
          .withColumn("rpt_mth", F.lit(month_end(RUN_DATE)))
          .withColumn("score_model_id", F.lit(MODEL_ID))
          .withColumn("score_type", F.lit("P"))
          .withColumn("_cls", F.when(F.col("prob") > 0.5, 1.0).otherwise(0.0)))
    return score_table(df, "prob", "_cls")


def lift_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decile lift of the formula score against June 2024 buyers (exact cuts)."""
    df = labelled_formula(spark, source_dir)
    return ranking.lift_table(ranking.quantile_bucket(df, "prob", 10, "decile", base=0), "decile", "label")


def lift_table_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decile lift with cuts from a quantile sketch of relative error 0.0001."""
    df = labelled_formula(spark, source_dir)
    return ranking.lift_table(ranking.quantile_bucket(df, "prob", 10, "decile", relative_error=1e-4, base=0),
                              "decile", "label")


def roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """AUC of the formula probability and of its 0/1 class against June buyers."""
    df = labelled_formula(spark, source_dir)
    df = df.select("label", "prob", "pred", F.lit(1).alias("_k"))
    soft = metrics.auc(df, "label", "prob", group_cols=["_k"])
    hard = metrics.auc(df, "label", "pred", group_cols=["_k"]).select("_k", F.col("auc").alias("auc_hard"))
    # Both sides hold one row (the single group), so this join pairs two rows.
    # The last aggregate has no key, so an empty input still gives a row.
    return soft.join(hard, "_k", "left").agg(
        F.max("auc").alias("auc"), F.max("auc_hard").alias("auc_hard"),
        F.coalesce(F.max("positives"), F.lit(0).cast("bigint")).alias("positives"),
        F.coalesce(F.max("negatives"), F.lit(0).cast("bigint")).alias("negatives"))


def confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.confusion_matrix(labelled_formula(spark, source_dir), "label", "pred")


def accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.accuracy(labelled_formula(spark, source_dir), "label", "pred")


def classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.classification_report(labelled_formula(spark, source_dir), "label", "pred")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_FORMULA_SQL = ("SELECT cust_id, acct_num, sor_id, area_cd, "
                "((cust_id * 7919 + acct_num * 104729) % 10007)::DOUBLE / 10007 AS prob "
                "FROM (" + SCORING_ACCOUNTS_SQL + ") b")

_LABELLED_SQL = ("SELECT f.*, CASE WHEN t.cust_id IS NULL THEN 0 ELSE 1 END AS label, "
                 "CASE WHEN f.prob >= 0.5 THEN 1 ELSE 0 END AS pred FROM (" + _FORMULA_SQL + ") f "
                 "LEFT JOIN (" + MONTHLY_TARGET_SQL + ") t USING (cust_id, acct_num)")


def _bucket_sql(k: int, name: str, base: int = 1) -> str:
    return ("WITH s AS (" + _LABELLED_SQL + "), n AS (SELECT count(*) AS n FROM s), "
            "o AS (SELECT prob, row_number() OVER (ORDER BY prob) AS pos FROM s), "
            f"cuts AS (SELECT DISTINCT o.prob AS cut FROM o, n, range(1, {k}) r(i) "
            f"WHERE o.pos = ceil((r.i::DOUBLE / {k}) * n.n)) "
            f"SELECT s.*, ({base} + (SELECT count(*) FROM cuts WHERE cut <= s.prob))::DOUBLE AS {name} FROM s")


SCORE_DECILE_SQL = "SELECT cust_id, acct_num, prob, score_decile FROM (" + _bucket_sql(10, "score_decile") + ") x"
SCORE_CENTILE_SQL = "SELECT cust_id, acct_num, prob, score_centile FROM (" + _bucket_sql(100, "score_centile") + ") x"
HIGH_SCORE_FLAG_SQL = ("SELECT cust_id, acct_num, score_centile, CASE WHEN score_centile > 75 THEN 'Y' ELSE 'N' END "
                       "AS high_score_ind FROM (" + _bucket_sql(100, "score_centile") + ") x")
THRESHOLD_PREDICT_SQL = "SELECT cust_id, acct_num, prob, pred FROM (" + _LABELLED_SQL + ") x"

SCORE_TABLE_FORMULA_SQL = (
    "WITH d AS (" + _bucket_sql(10, "score_decile") + "), c AS (" + _bucket_sql(100, "score_centile") + ") "
    "SELECT d.sor_id, d.cust_id, d.acct_num, DATE '2024-06-30' AS rpt_mth, 'PM0412' AS score_model_id, "
    "CASE WHEN d.prob > 0.5 THEN 1.0 ELSE 0.0 END::DOUBLE AS score_value, d.score_decile, c.score_centile, "
    "d.area_cd, 'P' AS score_type, d.prob AS orig_score_value, "
    "CASE WHEN c.score_centile > 75 THEN 'Y' ELSE 'N' END AS high_score_ind "
    "FROM d JOIN c USING (cust_id, acct_num)")

LIFT_TABLE_SQL = (
    "WITH b AS (" + _bucket_sql(10, "decile", base=0) + "), "
    "g AS (SELECT decile::INTEGER AS decile, sum(label)::BIGINT AS buyer, count(*)::BIGINT AS decile_count "
    "FROM b GROUP BY 1) "
    "SELECT decile, buyer, decile_count, "
    "CASE WHEN avg(buyer) OVER () <> 0 THEN buyer / avg(buyer) OVER () END AS lift, "
    "(sum(decile_count) OVER ())::BIGINT AS base, "
    "CASE WHEN sum(buyer) OVER () <> 0 THEN (buyer / decile_count) / (sum(buyer) OVER () / sum(decile_count) OVER ()) END AS rate_lift "
    "FROM g")

ROC_AUC_SQL = (
    "WITH s AS (" + _LABELLED_SQL + "), p AS (SELECT * FROM s WHERE label = 1), q AS (SELECT * FROM s WHERE label = 0) "
    "SELECT CASE WHEN (SELECT count(*) FROM p) > 0 AND (SELECT count(*) FROM q) > 0 THEN "
    "(SELECT sum(CASE WHEN p.prob > q.prob THEN 1.0 WHEN p.prob = q.prob THEN 0.5 ELSE 0.0 END) FROM p, q) "
    "/ ((SELECT count(*) FROM p) * (SELECT count(*) FROM q))::DOUBLE END AS auc, "
    "CASE WHEN (SELECT count(*) FROM p) > 0 AND (SELECT count(*) FROM q) > 0 THEN "
    "(SELECT sum(CASE WHEN p.pred > q.pred THEN 1.0 WHEN p.pred = q.pred THEN 0.5 ELSE 0.0 END) FROM p, q) "
    "/ ((SELECT count(*) FROM p) * (SELECT count(*) FROM q))::DOUBLE END AS auc_hard, "
    "(SELECT count(*) FROM p)::BIGINT AS positives, (SELECT count(*) FROM q)::BIGINT AS negatives")

CONFUSION_MATRIX_SQL = (
    "WITH s AS (" + _LABELLED_SQL + ") SELECT l.label, p.pred, "
    "(SELECT count(*) FROM s WHERE s.label = l.label AND s.pred = p.pred)::BIGINT AS row_count "
    "FROM (VALUES (0), (1)) l(label), (VALUES (0), (1)) p(pred)")

ACCURACY_SQL = ("WITH s AS (" + _LABELLED_SQL + ") SELECT count(*)::BIGINT AS rows, "
                "avg(CASE WHEN label = pred THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy FROM s")

CLASSIFICATION_REPORT_SQL = (
    "WITH s AS (" + _LABELLED_SQL + "), "
    "c AS (SELECT c, count(*) FILTER (WHERE pred = c AND label = c)::DOUBLE AS tp, "
    "count(*) FILTER (WHERE pred = c)::DOUBLE AS pp, count(*) FILTER (WHERE label = c)::DOUBLE AS ap "
    "FROM s, (VALUES (0), (1)) v(c) GROUP BY c), "
    "m AS (SELECT c, CASE WHEN pp > 0 THEN tp / pp ELSE 0 END AS p, CASE WHEN ap > 0 THEN tp / ap ELSE 0 END AS r, ap FROM c), "
    "f AS (SELECT c, p, r, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f1, ap FROM m) "
    "SELECT c::VARCHAR AS class_name, p AS precision, r AS recall, f1, ap::BIGINT AS support FROM f "
    "UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f1), sum(ap)::BIGINT FROM f "
    "UNION ALL SELECT 'weighted avg', CASE WHEN sum(ap) > 0 THEN sum(p * ap) / sum(ap) ELSE 0 END, "
    "CASE WHEN sum(ap) > 0 THEN sum(r * ap) / sum(ap) ELSE 0 END, "
    "CASE WHEN sum(ap) > 0 THEN sum(f1 * ap) / sum(ap) ELSE 0 END, sum(ap)::BIGINT FROM f")
