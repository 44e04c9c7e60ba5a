"""Named-parameter Spark SQL over the input tables.

Monthly queries written as SQL text take the month, model or table as
named parameters (``:month``, ``IDENTIFIER(:table)``) instead of having
values spliced into the text, so one statement serves every run and
Catalyst still folds the parameters into the plan and pushes them into the
scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import INPUT_TABLES, register_views

# Latest channel-N accessory purchase per account, paid and reported in the
# month of :month (a month's first day).
MONTHLY_TARGET_TEXT = """
SELECT cust_id, acct_num, max(pymnt_dt) AS pymnt_dt
FROM IDENTIFIER(:table)
WHERE eqp_class_desc = :target_class
  AND sls_dist_chnl_type_cd = :channel
  AND pymnt_dt BETWEEN :month AND last_day(:month)
  AND rpt_mth = :month
GROUP BY cust_id, acct_num
"""

# Upgrade cohort of :month with the termination cut-off at the prior month's end.
UPGRADE_COHORT_TEXT = """
SELECT p.cust_id, p.acct_num, max(p.pymnt_dt) AS upg_dt
FROM purchases p LEFT SEMI JOIN accounts a
  ON a.cust_id = p.cust_id AND a.acct_num = p.acct_num
 AND (a.acct_term_dt IS NULL OR a.acct_term_dt > last_day(add_months(:month, -1)))
WHERE p.fin_upg_flag = 'Y'
  AND p.pymnt_dt BETWEEN :month AND last_day(:month)
  AND p.rpt_mth = :month
GROUP BY p.cust_id, p.acct_num
"""


def run_sql(spark: SparkSession, source_dir: str, sql: str, **params) -> DataFrame:
    """Expose the input tables as temporary views and run ``sql`` with named parameters."""
    register_views(spark, source_dir, INPUT_TABLES)
    return spark.sql(sql, args=params)


def monthly_target_sql(spark: SparkSession, source_dir: str, month, table: str = "purchases",
                       target_class: str = "Accessories", channel: str = "N") -> DataFrame:
    from ..functions.dates import month_start

    return run_sql(spark, source_dir, MONTHLY_TARGET_TEXT, month=month_start(month), table=table,
                   target_class=target_class, channel=channel)


def upgrade_cohort_sql(spark: SparkSession, source_dir: str, month) -> DataFrame:
    from ..functions.dates import month_start

    return run_sql(spark, source_dir, UPGRADE_COHORT_TEXT, month=month_start(month))
