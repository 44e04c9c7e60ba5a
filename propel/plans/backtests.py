"""Back-tests and monitoring of published score batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import backtests
from ..sources.sinks import replace_table
from ..sources.tables import read_table

RUN_DATE = dt.date(2024, 6, 1)
PRIOR_RUN_DATE = dt.date(2024, 7, 1)
CHAMPION = "PM0412"


def _scores_and_purchases(spark, source_dir):
    return read_table(spark, source_dir, "score_history"), read_table(spark, source_dir, "purchases")


def backtest_current_month(spark: SparkSession, source_dir: str, run_date=RUN_DATE,
                           table: str = "backtest_current_month") -> DataFrame:
    """Flag every published score row with a target purchase in the run month; replace the table."""
    scores, purchases = _scores_and_purchases(spark, source_dir)
    return replace_table(backtests.attach_current_month_flag(scores, purchases, run_date), table)


def backtest_prior_month(spark: SparkSession, source_dir: str, run_date=PRIOR_RUN_DATE,
                         model_id: str = CHAMPION, insert_dt=None,
                         table: str = "backtest_prior_month") -> DataFrame:
    """One model's scores for the month before the run date against that month's buyers."""
    from ..functions.dates import add_months, month_end, month_start

    scores, purchases = _scores_and_purchases(spark, source_dir)
    validation_dt = month_end(add_months(month_start(run_date), -1))
    df = backtests.prior_month_validation(scores, purchases, validation_dt, model_id, insert_dt)
    return replace_table(df, table)


def _scored(spark, source_dir):
    scores, purchases = _scores_and_purchases(spark, source_dir)
    return backtests.with_bought(scores, purchases)


def decile_realised_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return backtests.decile_realised_rate(_scored(spark, source_dir))


def model_auc_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return backtests.model_auc_by_month(_scored(spark, source_dir))


def cumulative_gains_by_centile(spark: SparkSession, source_dir: str) -> DataFrame:
    return backtests.cumulative_gains(_scored(spark, source_dir))


def high_score_hit_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return backtests.high_score_hit_rate(_scored(spark, source_dir))


def decile_mix_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    return backtests.decile_mix_drift(read_table(spark, source_dir, "score_history"))


def area_propensity_summary(spark: SparkSession, source_dir: str, model_id: str = CHAMPION,
                            month_end_date=dt.date(2024, 6, 30)) -> DataFrame:
    from ..functions.dates import month_start

    scores, purchases = _scores_and_purchases(spark, source_dir)
    # Only the month's own purchases can count, so no other month is read.
    bought = backtests.with_bought(scores, purchases.where(F.col("rpt_mth") == F.lit(month_start(month_end_date))))
    return backtests.area_propensity_summary(bought, model_id, month_end_date)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_TARGETS_SQL = """
SELECT rpt_mth AS target_mth, cust_id, acct_num FROM purchases
WHERE eqp_class_desc = 'Accessories' AND sls_dist_chnl_type_cd = 'N'
  AND date_trunc('month', pymnt_dt)::DATE = rpt_mth
GROUP BY rpt_mth, cust_id, acct_num
"""

_SCORED_SQL = f"""
SELECT s.*, (t.cust_id IS NOT NULL) AS bought
FROM (SELECT DISTINCT * FROM score_history) s
LEFT JOIN ({_TARGETS_SQL}) t
  ON t.target_mth = date_trunc('month', s.rpt_mth)::DATE AND t.cust_id = s.cust_id AND t.acct_num = s.acct_num
"""

BACKTEST_CURRENT_MONTH_SQL = """
SELECT s.*, CASE WHEN t.cust_id IS NULL THEN 0 ELSE 1 END AS acc_flag
FROM score_history s LEFT JOIN (
  SELECT DISTINCT cust_id, acct_num FROM purchases
  WHERE eqp_class_desc = 'Accessories' AND sls_dist_chnl_type_cd = 'N'
    AND pymnt_dt BETWEEN DATE '2024-06-01' AND DATE '2024-06-30' AND rpt_mth = DATE '2024-06-01') t
USING (cust_id, acct_num)
"""

# The same rows as the job, with the run timestamp left out (it differs per run).
BACKTEST_PRIOR_MONTH_ROWS_SQL = """
SELECT DISTINCT DATE '2024-06-30' AS validation_dt, s.score_model_id, s.sor_id, s.cust_id, s.acct_num,
       s.score_value, s.score_decile, s.score_centile,
       CASE WHEN t.cust_id IS NULL THEN 0 ELSE 1 END AS target_value
FROM score_history s LEFT JOIN (
  SELECT DISTINCT cust_id, acct_num FROM purchases
  WHERE eqp_class_desc = 'Accessories' AND sls_dist_chnl_type_cd = 'N'
    AND pymnt_dt BETWEEN DATE '2024-06-01' AND DATE '2024-06-30' AND rpt_mth = DATE '2024-06-01') t
USING (cust_id, acct_num)
WHERE s.rpt_mth = DATE '2024-06-30' AND s.score_model_id = 'PM0412'
"""

DECILE_REALISED_RATE_SQL = f"""
SELECT score_model_id, rpt_mth, score_decile, count(*)::BIGINT AS scored,
       count(*) FILTER (WHERE bought)::BIGINT AS buyers,
       (count(*) FILTER (WHERE bought))::DOUBLE / count(*) AS buy_rate
FROM ({_SCORED_SQL}) x GROUP BY ALL
"""

MODEL_AUC_BY_MONTH_SQL = f"""
WITH s AS ({_SCORED_SQL}),
v AS (SELECT score_model_id, rpt_mth, orig_score_value AS v,
             count(*) FILTER (WHERE bought) AS pos, count(*) FILTER (WHERE NOT bought) AS neg
      FROM s GROUP BY ALL),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY score_model_id, rpt_mth ORDER BY v
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
      FROM v)
SELECT score_model_id, rpt_mth,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (neg_below + neg / 2.0)) / (sum(pos) * sum(neg))::DOUBLE END AS auc,
       sum(pos)::BIGINT AS buyers, sum(neg)::BIGINT AS non_buyers
FROM r GROUP BY score_model_id, rpt_mth
"""

CUMULATIVE_GAINS_BY_CENTILE_SQL = f"""
WITH s AS ({_SCORED_SQL}),
c AS (SELECT score_model_id, rpt_mth, score_centile, count(*) AS n, count(*) FILTER (WHERE bought) AS b
      FROM s GROUP BY ALL),
r AS (SELECT *, sum(n) OVER w AS rows_up, sum(b) OVER w AS buyers_up,
             sum(n) OVER g AS all_rows, sum(b) OVER g AS all_buyers
      FROM c WINDOW w AS (PARTITION BY score_model_id, rpt_mth ORDER BY score_centile DESC
                          RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    g AS (PARTITION BY score_model_id, rpt_mth))
SELECT score_model_id, rpt_mth, score_centile, rows_up::BIGINT AS rows_at_or_above,
       buyers_up::BIGINT AS buyers_at_or_above,
       CASE WHEN all_buyers > 0 THEN buyers_up / all_buyers::DOUBLE END AS gain,
       rows_up / all_rows::DOUBLE AS depth
FROM r
"""

HIGH_SCORE_HIT_RATE_SQL = f"""
WITH s AS ({_SCORED_SQL}),
a AS (SELECT score_model_id, rpt_mth,
             count(*) FILTER (WHERE high_score_ind = 'Y')::BIGINT AS flagged,
             count(*) FILTER (WHERE high_score_ind = 'Y' AND bought)::BIGINT AS flagged_buyers,
             count(*) FILTER (WHERE high_score_ind IS DISTINCT FROM 'Y')::BIGINT AS others,
             count(*) FILTER (WHERE high_score_ind IS DISTINCT FROM 'Y' AND bought)::BIGINT AS other_buyers
      FROM s GROUP BY ALL)
SELECT score_model_id, rpt_mth, flagged, flagged_buyers,
       CASE WHEN flagged > 0 THEN flagged_buyers / flagged::DOUBLE END AS hit_rate,
       others, other_buyers, CASE WHEN others > 0 THEN other_buyers / others::DOUBLE END AS other_rate
FROM a
"""

DECILE_MIX_DRIFT_SQL = """
WITH s AS (SELECT DISTINCT * FROM score_history),
t AS (SELECT score_model_id, rpt_mth, count(*) AS total FROM s GROUP BY ALL),
g AS (SELECT t.*, d::DOUBLE AS score_decile FROM t, range(1, 11) r(d)),
sh AS (SELECT g.score_model_id, g.rpt_mth, g.score_decile,
              greatest(coalesce(n.n, 0) / g.total::DOUBLE, 0.0001) AS share
       FROM g LEFT JOIN (SELECT score_model_id, rpt_mth, score_decile, count(*) AS n FROM s GROUP BY ALL) n
       USING (score_model_id, rpt_mth, score_decile))
SELECT c.score_model_id, c.rpt_mth, p.rpt_mth AS prev_mth,
       sum((c.share - p.share) * ln(c.share / p.share)) AS psi
FROM sh c JOIN sh p ON p.score_model_id = c.score_model_id AND p.score_decile = c.score_decile
 AND date_trunc('month', p.rpt_mth) = date_trunc('month', c.rpt_mth) - INTERVAL 1 MONTH
GROUP BY c.score_model_id, c.rpt_mth, p.rpt_mth
"""

AREA_PROPENSITY_SUMMARY_SQL = f"""
SELECT area_cd, count(*)::BIGINT AS scored, avg(orig_score_value) AS mean_score,
       (count(*) FILTER (WHERE high_score_ind = 'Y'))::DOUBLE / count(*) AS high_share,
       (count(*) FILTER (WHERE bought))::DOUBLE / count(*) AS buy_rate
FROM ({_SCORED_SQL}) s
WHERE score_model_id = 'PM0412' AND rpt_mth = DATE '2024-06-30'
GROUP BY area_cd
"""
