"""Load checks and purchase audits over the input tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import ACCOUNT_KEYS
from ..functions.dates import month_starts
from ..operators import audits, cohorts
from ..sources.tables import INPUT_TABLES, SCHEMAS, read_table
from .training_data import REPORT_MONTH, TRAINING_SET_MONTH_SQL, UPGRADE_COHORT_SQL, training_set

KEYS = list(ACCOUNT_KEYS)
KEYED_TABLES = ("accounts", "purchases", "account_snapshot", "score_history")


def table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, columns and NULLs per column of the six input tables."""
    return audits.table_profile({n: spark.read.parquet(f"{source_dir}/{n}.parquet") for n in INPUT_TABLES})


def distinct_account_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct account keys per keyed table, against the glued-text count."""
    return audits.distinct_account_count({n: read_table(spark, source_dir, n) for n in KEYED_TABLES})


def account_master_dedupe(spark: SparkSession, source_dir: str) -> DataFrame:
    """One deterministic account-master row per key."""
    return audits.account_master_dedupe(read_table(spark, source_dir, "accounts"))


def snapshot_coverage_check(spark: SparkSession, source_dir: str, month=REPORT_MONTH) -> DataFrame:
    """Own, sibling-only or missing prior-month snapshots of the upgrade cohort."""
    purchases, accounts, snapshot = (read_table(spark, source_dir, n)
                                     for n in ("purchases", "accounts", "account_snapshot"))
    base = cohorts.upgrade_cohort(purchases, accounts, month)
    return audits.snapshot_coverage(base, snapshot, month)


def model_register_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every published score batch checked against the model register."""
    return audits.model_register_check(read_table(spark, source_dir, "score_history"),
                                       read_table(spark, source_dir, "score_models"))


def channel_class_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.channel_class_monthly_sales(read_table(spark, source_dir, "purchases"))


def late_report_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.late_report_audit(read_table(spark, source_dir, "purchases"))


def duplicate_line_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.duplicate_line_audit(read_table(spark, source_dir, "purchases"))


def account_purchase_skew(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.account_purchase_skew(read_table(spark, source_dir, "purchases"))


def top_accounts_by_revenue(spark: SparkSession, source_dir: str, month=REPORT_MONTH) -> DataFrame:
    return audits.top_accounts_by_revenue(read_table(spark, source_dir, "purchases"), month)


def attach_rate_trend(spark: SparkSession, source_dir: str, first=dt.date(2023, 7, 1),
                      last=REPORT_MONTH) -> DataFrame:
    """Per month: upgrade-cohort size, same-day and any-day accessory buyers.

    All twelve cohorts and targets come from one pass over purchases each.
    """
    purchases, accounts = (read_table(spark, source_dir, n) for n in ("purchases", "accounts"))
    months = month_starts(first, last)
    cohort = cohorts.upgrade_cohorts(purchases, accounts, months)
    targets = (cohorts.monthly_targets(purchases)
               .where(F.col("target_mth").isin(months))
               .withColumnRenamed("target_mth", "rpt_mth"))
    j = cohort.join(targets, ["rpt_mth", *KEYS], "left")
    counts = j.groupBy("rpt_mth").agg(
        F.count(F.lit(1)).alias("cohort_accounts"),
        F.count_if(F.col("pymnt_dt") == F.col("upg_dt")).alias("same_day_buyers"),
        F.count_if(F.col("pymnt_dt").isNotNull()).alias("any_day_buyers"))
    all_months = spark.createDataFrame([(m,) for m in months], "rpt_mth date")
    return (all_months.join(counts, "rpt_mth", "left")
            .select("rpt_mth", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                 for c in ("cohort_accounts", "same_day_buyers", "any_day_buyers")]))


def label_class_mix(spark: SparkSession, source_dir: str, month=REPORT_MONTH) -> DataFrame:
    """Rows and share of each training label value (NULL read as 0)."""
    purchases, accounts, snapshot = (read_table(spark, source_dir, n)
                                     for n in ("purchases", "accounts", "account_snapshot"))
    train = training_set(purchases, accounts, snapshot, month)
    counts = (train.groupBy(F.coalesce("acc_flag", F.lit(0)).cast("int").alias("label"))
              .agg(F.count(F.lit(1)).alias("row_count")))
    # ``counts`` has at most two rows, so the global window is over a bounded set.
    total = F.sum("row_count").over(Window.partitionBy())
    return counts.select("label", "row_count", (F.lit(100.0) * F.col("row_count") / total).alias("pct"))


TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*)::BIGINT AS row_count,
       {len(SCHEMAS[t].fields)}::INTEGER AS column_count,
       count(*) FILTER (WHERE "{f.name}" IS NULL)::BIGINT AS null_count FROM {t}"""
    for t in INPUT_TABLES for f in SCHEMAS[t].fields)

DISTINCT_ACCOUNT_COUNT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name,
       count(DISTINCT CASE WHEN cust_id IS NOT NULL AND acct_num IS NOT NULL THEN cust_id::VARCHAR || ':' || acct_num::VARCHAR END)::BIGINT AS distinct_accounts,
       count(DISTINCT cust_id::VARCHAR || acct_num::VARCHAR)::BIGINT AS glued_keys
FROM {t}""" for t in KEYED_TABLES)

ACCOUNT_MASTER_DEDUPE_SQL = """
SELECT cust_id, acct_num, sor_id, home_area_cd, acct_status_ind, acct_estb_dt, acct_term_dt
FROM (SELECT *, row_number() OVER (PARTITION BY cust_id, acct_num
        ORDER BY acct_term_dt ASC NULLS LAST, acct_estb_dt ASC NULLS LAST,
                 acct_status_ind ASC NULLS LAST, sor_id ASC NULLS LAST, home_area_cd ASC NULLS LAST) AS rn
      FROM accounts) x
WHERE rn = 1
"""

MODEL_REGISTER_CHECK_SQL = """
SELECT b.score_model_id, b.rpt_mth, b.score_rows, b.distinct_accounts,
       (m.score_model_id IS NOT NULL) AS known,
       coalesce(m.score_model_id IS NOT NULL AND m.effective_from <= b.rpt_mth
                AND (m.effective_to IS NULL OR m.effective_to >= b.rpt_mth), false) AS in_force
FROM (SELECT score_model_id, rpt_mth, count(*)::BIGINT AS score_rows,
             count(DISTINCT (cust_id, acct_num))::BIGINT AS distinct_accounts
      FROM score_history GROUP BY score_model_id, rpt_mth) b
LEFT JOIN score_models m ON m.score_model_id = b.score_model_id
"""

CHANNEL_CLASS_MONTHLY_SALES_SQL = """
SELECT rpt_mth, sls_dist_chnl_type_cd AS channel, lower(eqp_class_desc) AS eqp_class,
       count(*)::BIGINT AS lines, sum(item_price_amt)::DECIMAL(28,2) AS revenue,
       sum(net_sales)::BIGINT AS net_units
FROM purchases GROUP BY ALL
"""

LATE_REPORT_AUDIT_SQL = """
SELECT rpt_mth, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE rpt_mth > date_trunc('month', pymnt_dt)::DATE)::BIGINT AS late_lines,
       coalesce(max((year(rpt_mth) * 12 + month(rpt_mth)) - (year(pymnt_dt) * 12 + month(pymnt_dt)))
                FILTER (WHERE rpt_mth > date_trunc('month', pymnt_dt)::DATE), 0)::INTEGER AS max_lag_months
FROM purchases GROUP BY rpt_mth
"""

DUPLICATE_LINE_AUDIT_SQL = """
SELECT rpt_mth, sum(n)::BIGINT AS lines, count(*)::BIGINT AS distinct_lines,
       (sum(n) - count(*))::BIGINT AS extra_copies
FROM (SELECT rpt_mth, count(*) AS n FROM purchases
      GROUP BY cust_id, acct_num, pymnt_dt, rpt_mth, fin_upg_flag, eqp_class_desc,
               sls_dist_chnl_type_cd, item_price_amt, net_sales) g
GROUP BY rpt_mth
"""

ACCOUNT_PURCHASE_SKEW_SQL = """
SELECT rank::INTEGER AS rank, cust_id, acct_num, lines, share FROM (
  SELECT row_number() OVER (ORDER BY lines DESC, cust_id, acct_num) AS rank, cust_id, acct_num, lines,
         lines / (SELECT count(*) FROM purchases)::DOUBLE AS share
  FROM (SELECT cust_id, acct_num, count(*)::BIGINT AS lines FROM purchases GROUP BY cust_id, acct_num) g) r
WHERE rank <= 20
"""

TOP_ACCOUNTS_BY_REVENUE_SQL = """
SELECT rank::INTEGER AS rank, cust_id, acct_num, revenue FROM (
  SELECT row_number() OVER (ORDER BY revenue DESC NULLS LAST, cust_id, acct_num) AS rank, *
  FROM (SELECT cust_id, acct_num, sum(item_price_amt)::DECIMAL(28,2) AS revenue FROM purchases
        WHERE lower(eqp_class_desc) = 'accessories' AND pymnt_dt >= DATE '2022-06-01'
          AND pymnt_dt < DATE '2024-06-01' AND rpt_mth < DATE '2024-06-01'
        GROUP BY cust_id, acct_num) g) r
WHERE rank <= 20
"""

ATTACH_RATE_TREND_SQL = """
WITH months AS (SELECT unnest(generate_series(DATE '2023-07-01', DATE '2024-06-01', INTERVAL 1 MONTH))::DATE AS m),
cohort AS (
  SELECT mo.m, p.cust_id, p.acct_num, max(p.pymnt_dt) AS upg_dt
  FROM months mo JOIN purchases p ON p.rpt_mth = mo.m
   AND p.pymnt_dt BETWEEN mo.m AND last_day(mo.m) AND p.fin_upg_flag = 'Y'
  WHERE EXISTS (SELECT 1 FROM accounts a WHERE a.cust_id = p.cust_id AND a.acct_num = p.acct_num
                AND (a.acct_term_dt IS NULL OR a.acct_term_dt > mo.m - INTERVAL 1 DAY))
  GROUP BY mo.m, p.cust_id, p.acct_num),
target AS (
  SELECT rpt_mth AS m, cust_id, acct_num, max(pymnt_dt) AS pymnt_dt FROM purchases
  WHERE eqp_class_desc = 'Accessories' AND sls_dist_chnl_type_cd = 'N'
    AND date_trunc('month', pymnt_dt)::DATE = rpt_mth
  GROUP BY rpt_mth, cust_id, acct_num)
SELECT mo.m AS rpt_mth,
       count(c.cust_id)::BIGINT AS cohort_accounts,
       count(*) FILTER (WHERE t.pymnt_dt = c.upg_dt)::BIGINT AS same_day_buyers,
       count(t.pymnt_dt)::BIGINT AS any_day_buyers
FROM months mo LEFT JOIN cohort c ON c.m = mo.m
LEFT JOIN target t ON t.m = c.m AND t.cust_id = c.cust_id AND t.acct_num = c.acct_num
GROUP BY mo.m
"""

SNAPSHOT_COVERAGE_CHECK_SQL = f"""
WITH cohort AS ({UPGRADE_COHORT_SQL}),
snap AS (SELECT DISTINCT cust_id, acct_num FROM account_snapshot
         WHERE rpt_mth = DATE '2024-05-01' AND base_mth IS NOT NULL),
flags AS (
  SELECT EXISTS (SELECT 1 FROM snap s WHERE s.cust_id = c.cust_id AND s.acct_num = c.acct_num) AS own,
         EXISTS (SELECT 1 FROM snap s WHERE s.cust_id = c.cust_id AND s.acct_num <> c.acct_num) AS sib
  FROM cohort c)
SELECT count(*)::BIGINT AS cohort_accounts,
       count(*) FILTER (WHERE own)::BIGINT AS own_snapshot,
       count(*) FILTER (WHERE NOT own AND sib)::BIGINT AS sibling_only,
       count(*) FILTER (WHERE NOT own AND NOT sib)::BIGINT AS no_snapshot
FROM flags
"""

LABEL_CLASS_MIX_SQL = f"""
WITH ts AS ({TRAINING_SET_MONTH_SQL})
SELECT coalesce(acc_flag, 0)::INTEGER AS label, count(*)::BIGINT AS row_count,
       100.0 * count(*) / (SELECT count(*) FROM ts) AS pct
FROM ts GROUP BY 1
"""
