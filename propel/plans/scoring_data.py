"""Scoring population and the published scoring feature table."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import ACCOUNT_KEYS
from ..functions.dates import ReportWindow, as_date, month_end
from ..operators import cohorts, features
from ..operators.keys import asc_nulls_last, first_row_per_key
from ..sources.sinks import replace_orc_table
from ..sources.tables import read_table

KEYS = list(ACCOUNT_KEYS)
RUN_DATE = dt.date(2024, 6, 1)
MODEL_ID = "PM0412"
SCORING_COLUMNS = ["cust_id", "acct_num", "sor_id", "area_cd", *features.SNAPSHOT_COLUMNS,
                   *features.TRAILING_COLUMNS, "score_model_id", "score_type", "rpt_mth"]


def scoring_population(spark: SparkSession, source_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Active system-V accounts eligible for scoring on the run date."""
    return cohorts.scoring_population(read_table(spark, source_dir, "accounts"), run_date)


def scoring_accounts(accounts: DataFrame, run_date) -> DataFrame:
    """One population row per account: smallest system, then smallest area, NULL last."""
    pop = cohorts.scoring_population(accounts, run_date)
    return first_row_per_key(pop, KEYS, order=[*asc_nulls_last("sor_id"), *asc_nulls_last("area_cd")],
                             columns=["sor_id", "area_cd"])


def scoring_features(accounts: DataFrame, purchases: DataFrame, snapshot: DataFrame,
                     run_date, model_id: str = MODEL_ID, base: DataFrame | None = None) -> DataFrame:
    """Scoring accounts with snapshot and trailing features, stamped for publication.

    Features follow the training rules with M = the run date's month, applied
    to the scoring accounts instead of the upgrade cohort.  ``rpt_mth`` is the
    run month's last day.
    """
    month = ReportWindow.of(run_date).month
    # Account-level and reused by three branches: computed once, spilling to disk if large.
    if base is None:
        base = scoring_accounts(accounts, run_date).persist(StorageLevel.MEMORY_AND_DISK)
    snap = features.snapshot_features(base, snapshot, month)
    trail = features.trailing_accessory_features(base, purchases, month)
    out = base.join(snap, KEYS, "left").join(trail, KEYS, "left")
    money = features.MONEY
    return out.select(
        *KEYS, "sor_id", "area_cd",
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in features.SNAPSHOT_COLUMNS],
        F.coalesce(F.col("rev_last_2yr_purchase"), F.lit(0).cast(money)).cast(money).alias("rev_last_2yr_purchase"),
        F.coalesce(F.col("tot_accssry_purchase"), F.lit(0)).cast("bigint").alias("tot_accssry_purchase"),
        F.lit(model_id).alias("score_model_id"),
        F.lit("P").alias("score_type"),
        F.lit(month_end(as_date(run_date))).alias("rpt_mth"))


def publish_scoring_features(spark: SparkSession, source_dir: str, run_date=RUN_DATE,
                             model_id: str = MODEL_ID, table: str | None = None) -> DataFrame:
    """Drop and recreate the scoring feature table as ZLIB ORC; returns it read back."""
    accounts, purchases, snapshot = (read_table(spark, source_dir, n)
                                     for n in ("accounts", "purchases", "account_snapshot"))
    base = scoring_accounts(accounts, run_date).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        df = scoring_features(accounts, purchases, snapshot, run_date, model_id, base=base)
        return replace_orc_table(df, table or f"scoring_features_{model_id.lower()}")
    finally:
        base.unpersist()


def scoring_features_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """June 2024 scoring features for model PM0412, published as an ORC table."""
    return publish_scoring_features(spark, source_dir, RUN_DATE, MODEL_ID)


SCORING_POPULATION_SQL = """
SELECT DISTINCT cust_id, acct_num, sor_id, home_area_cd AS area_cd
FROM accounts
WHERE acct_status_ind = 'A' AND acct_estb_dt < DATE '2024-06-01'
  AND (acct_term_dt IS NULL OR acct_term_dt > DATE '2024-05-31')
  AND upper(sor_id) = 'V'
"""

SCORING_ACCOUNTS_SQL = f"""
SELECT cust_id, acct_num, sor_id, area_cd FROM (
  SELECT *, row_number() OVER (PARTITION BY cust_id, acct_num
                               ORDER BY sor_id ASC NULLS LAST, area_cd ASC NULLS LAST) AS rn
  FROM ({SCORING_POPULATION_SQL}) p) x
WHERE rn = 1
"""

SCORING_FEATURES_MONTH_SQL = f"""
WITH base AS ({SCORING_ACCOUNTS_SQL}),
snap AS (
  SELECT cust_id, acct_num, total_lines_on_acct, acct_active_loan_cnt, acct_tenure_mnths
  FROM (SELECT s.*, row_number() OVER (PARTITION BY cust_id, acct_num
            ORDER BY total_lines_on_acct DESC NULLS LAST, acct_active_loan_cnt DESC NULLS LAST,
                     acct_tenure_mnths DESC NULLS LAST) AS rn
        FROM account_snapshot s WHERE rpt_mth = DATE '2024-05-01' AND base_mth IS NOT NULL) x
  WHERE rn = 1),
best AS (
  SELECT cust_id, acct_num, rev, units
  FROM (SELECT *, row_number() OVER (PARTITION BY cust_id, acct_num
                                     ORDER BY rev DESC NULLS LAST, ch ASC NULLS LAST) AS rn
        FROM (SELECT cust_id, acct_num, sls_dist_chnl_type_cd AS ch,
                     sum(item_price_amt) AS rev, sum(net_sales) AS units
              FROM purchases
              WHERE lower(eqp_class_desc) = 'accessories'
                AND pymnt_dt >= DATE '2022-06-01' AND pymnt_dt < DATE '2024-06-01'
                AND rpt_mth < DATE '2024-06-01'
              GROUP BY cust_id, acct_num, sls_dist_chnl_type_cd
              HAVING sum(net_sales) > 0) g) r
  WHERE rn = 1)
SELECT b.cust_id, b.acct_num, b.sor_id, b.area_cd,
       CAST(coalesce(s.total_lines_on_acct, 0) AS INTEGER) AS total_lines_on_acct,
       CAST(coalesce(s.acct_active_loan_cnt, 0) AS INTEGER) AS acct_active_loan_cnt,
       CAST(coalesce(s.acct_tenure_mnths, 0) AS INTEGER) AS acct_tenure_mths,
       CAST(coalesce(round(t.rev, 2), 0) AS DECIMAL(28,2)) AS rev_last_2yr_purchase,
       CAST(coalesce(t.units, 0) AS BIGINT) AS tot_accssry_purchase,
       'PM0412' AS score_model_id, 'P' AS score_type, DATE '2024-06-30' AS rpt_mth
FROM base b LEFT JOIN snap s USING (cust_id, acct_num) LEFT JOIN best t USING (cust_id, acct_num)
"""
