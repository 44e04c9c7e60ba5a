"""Jobs that put published scores and purchase history to use."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import add_months, as_date, month_end, month_start
from ..operators import campaigns
from ..operators.backtests import with_bought
from ..operators.cohorts import scoring_population
from ..session import join_path, output_root
from ..sources.sinks import replace_table
from ..sources.tables import read_table
from .backtests import CHAMPION

CHALLENGER = "PM0415"
CONTACT_DATE = dt.date(2024, 7, 1)
SCORED_MONTH = dt.date(2024, 6, 30)
# Published months that the buy-rate curve is learnt from.
LEARNT_MONTHS = 5


def campaign_contact_list(spark: SparkSession, source_dir: str, run_date=CONTACT_DATE, model_id: str = CHAMPION,
                          table: str = "campaign_contact_list") -> DataFrame:
    """Customers to contact on ``run_date``, best first: last month's high scorers that are still eligible.

    Every customer is listed once, with the best of their accounts.  An
    earlier run's table is replaced.
    """
    scored = month_end(add_months(month_start(run_date), -1))
    flagged = read_table(spark, source_dir, "score_history").where(
        (F.col("score_model_id") == model_id) & (F.col("rpt_mth") == F.lit(scored)) & (F.col("high_score_ind") == "Y"))
    eligible = scoring_population(read_table(spark, source_dir, "accounts"), run_date)
    customers = campaigns.best_account_per_customer(flagged.join(eligible, campaigns.KEYS, "left_semi")).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        return replace_table(campaigns.with_contact_rank(customers).select(
            "contact_rank", "cust_id", "acct_num", "area_cd", "orig_score_value"), table)
    finally:
        customers.unpersist()


def champion_challenger_overlap(spark: SparkSession, source_dir: str, champion: str = CHAMPION,
                                challenger: str = CHALLENGER) -> DataFrame:
    """Per month, how many accounts each model flags, alone or together, and how many of them bought."""
    return campaigns.flag_overlap(read_table(spark, source_dir, "score_history"),
                                  read_table(spark, source_dir, "purchases"), champion, challenger)


def upgrade_to_accessory_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from a device upgrade to the first accessory purchase, to judge what a same-day label misses."""
    return campaigns.bought_share_by_delay(campaigns.upgrade_episodes(read_table(spark, source_dir, "purchases")))


def visit_history_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase history of every web visit's customer, as it was known before the visit's day."""
    return campaigns.visit_history(read_table(spark, source_dir, "visit_obs"), read_table(spark, source_dir, "purchases"))


def score_recalibration(spark: SparkSession, source_dir: str, month=SCORED_MONTH, model_id: str = CHAMPION,
                        curve: str = "buy_rate_curve") -> DataFrame:
    """Expected buy rate of every account scored in ``month``, learnt from the months before.

    Models trained on rebalanced rows overstate probabilities.  The curve is
    saved under its name, so later months can be read off without a new fit.
    """
    scores = read_table(spark, source_dir, "score_history").where(F.col("score_model_id") == model_id)
    first, current = add_months(month_start(month), -LEARNT_MONTHS), month_start(month)
    within = (F.col("rpt_mth") >= F.lit(first)) & (F.col("rpt_mth") < F.lit(current))
    learnt = with_bought(scores.where(within), read_table(spark, source_dir, "purchases").where(within))
    path = join_path(output_root(spark), "models", curve)
    campaigns.fit_buy_rate_curve(learnt).write().overwrite().save(path)
    rows = scores.where(F.col("rpt_mth") == F.lit(as_date(month))).select(
        "cust_id", "acct_num", "orig_score_value").distinct()
    rated = IsotonicRegressionModel.load(path).transform(rows.withColumn("features", F.col("orig_score_value")))
    return rated.drop("features")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

CAMPAIGN_CONTACT_LIST_SQL = """
WITH best AS (
  SELECT s.cust_id, s.acct_num, s.area_cd, s.orig_score_value FROM score_history s
  WHERE s.score_model_id = 'PM0412' AND s.rpt_mth = DATE '2024-06-30' AND s.high_score_ind = 'Y'
    AND EXISTS (SELECT 1 FROM accounts a WHERE a.cust_id = s.cust_id AND a.acct_num = s.acct_num
                AND a.acct_status_ind = 'A' AND upper(a.sor_id) = 'V' AND a.acct_estb_dt < DATE '2024-07-01'
                AND (a.acct_term_dt IS NULL OR a.acct_term_dt > DATE '2024-06-30'))
  QUALIFY row_number() OVER (PARTITION BY s.cust_id
                             ORDER BY s.orig_score_value DESC, s.acct_num, s.area_cd NULLS LAST) = 1)
SELECT row_number() OVER (ORDER BY orig_score_value DESC, cust_id) AS contact_rank, * FROM best
"""

CHAMPION_CHALLENGER_OVERLAP_SQL = """
WITH keyed AS (
  SELECT rpt_mth, cust_id, acct_num,
         coalesce(max(CASE WHEN score_model_id = 'PM0412' THEN CASE WHEN high_score_ind = 'Y' THEN 'Y' ELSE 'N' END END),
                  'none') AS champion_ind,
         coalesce(max(CASE WHEN score_model_id = 'PM0415' THEN CASE WHEN high_score_ind = 'Y' THEN 'Y' ELSE 'N' END END),
                  'none') AS challenger_ind
  FROM score_history WHERE score_model_id IN ('PM0412', 'PM0415')
    AND rpt_mth IN (SELECT rpt_mth FROM score_history WHERE score_model_id = 'PM0412')
    AND rpt_mth IN (SELECT rpt_mth FROM score_history WHERE score_model_id = 'PM0415')
  GROUP BY ALL),
bought AS (
  SELECT DISTINCT rpt_mth, cust_id, acct_num FROM purchases
  WHERE eqp_class_desc = 'Accessories' AND sls_dist_chnl_type_cd = 'N' AND date_trunc('month', pymnt_dt) = rpt_mth)
SELECT k.rpt_mth, champion_ind, challenger_ind, count(*) AS accounts, count(b.cust_id) AS buyers,
       count(b.cust_id) / count(*) AS buy_rate
FROM keyed k LEFT JOIN bought b ON b.rpt_mth = date_trunc('month', k.rpt_mth)
  AND b.cust_id = k.cust_id AND b.acct_num = k.acct_num
GROUP BY ALL
"""

UPGRADE_TO_ACCESSORY_DELAY_SQL = """
WITH starts AS (
  SELECT cust_id, acct_num, pymnt_dt AS d, lead(pymnt_dt) OVER (PARTITION BY cust_id, acct_num ORDER BY pymnt_dt) AS nxt
  FROM (SELECT DISTINCT cust_id, acct_num, pymnt_dt FROM purchases WHERE fin_upg_flag = 'Y')),
firsts AS (
  SELECT s.cust_id, s.acct_num, s.d, s.nxt, min(p.pymnt_dt) AS b
  FROM starts s LEFT JOIN purchases p ON p.cust_id = s.cust_id AND p.acct_num = s.acct_num AND p.pymnt_dt >= s.d
    AND (s.nxt IS NULL OR p.pymnt_dt < s.nxt) AND p.eqp_class_desc = 'Accessories' AND p.sls_dist_chnl_type_cd = 'N'
  GROUP BY ALL),
episodes AS (
  SELECT coalesce(b, nxt - 1, (SELECT max(pymnt_dt) FROM purchases)) - d AS len, b IS NOT NULL AS bought FROM firsts),
delays AS (
  SELECT x.len, (SELECT count(*) FROM episodes e WHERE e.len >= x.len) AS at_risk, count(*) AS buyers
  FROM episodes x WHERE x.bought GROUP BY x.len)
SELECT len AS delay_days, at_risk, buyers, 1 - product(1 - buyers / at_risk) OVER (ORDER BY len) AS bought_share
FROM delays
"""

VISIT_HISTORY_FEATURES_SQL = """
WITH v AS (SELECT DISTINCT obs_id, cust_id, visit_ts::DATE AS d FROM visit_obs)
SELECT v.obs_id,
       coalesce(sum(p.item_price_amt) FILTER (lower(p.eqp_class_desc) = 'accessories'), 0) AS acc_revenue_2yr,
       coalesce(sum(p.net_sales) FILTER (lower(p.eqp_class_desc) = 'accessories'), 0) AS acc_units_2yr,
       v.d - max(p.pymnt_dt) FILTER (lower(p.eqp_class_desc) = 'accessories') AS days_since_acc,
       v.d - max(p.pymnt_dt) FILTER (p.fin_upg_flag = 'Y') AS days_since_upg
FROM v LEFT JOIN purchases p ON p.cust_id = v.cust_id AND p.pymnt_dt < v.d AND p.rpt_mth < v.d
  AND p.pymnt_dt >= v.d - INTERVAL 24 MONTH
GROUP BY v.obs_id, v.d
"""
