"""Load jobs: validated ingest, typed loads, partitioned score load, compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources import ingest


def purchases_ingest_validated(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.ingest_purchases(spark, source_dir)


def accounts_ingest_validated(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.ingest_accounts(spark, source_dir)


def snapshot_ingest_validated(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.ingest_snapshots(spark, source_dir)


def visit_obs_typed_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.load_visits(spark, source_dir)


def score_history_partition_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.load_score_history(spark, source_dir)


def purchases_compaction(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.compact_purchases(spark, source_dir)


PURCHASES_INGEST_VALIDATED_SQL = """
SELECT p.* FROM purchases p
WHERE EXISTS (SELECT 1 FROM accounts a WHERE a.cust_id = p.cust_id AND a.acct_num = p.acct_num)
  AND NOT (p.rpt_mth < date_trunc('month', p.pymnt_dt)::DATE)
"""

ACCOUNTS_INGEST_VALIDATED_SQL = """
SELECT DISTINCT * FROM accounts WHERE NOT coalesce(acct_term_dt < acct_estb_dt, false)
"""

SNAPSHOT_INGEST_VALIDATED_SQL = """
SELECT DISTINCT * FROM account_snapshot
WHERE NOT coalesce(rpt_mth <> date_trunc('month', rpt_mth)::DATE, false)
  AND NOT coalesce(base_mth IS NOT NULL AND base_mth <> rpt_mth, false)
  AND NOT coalesce(total_lines_on_acct < 0, false)
  AND NOT coalesce(acct_active_loan_cnt < 0, false)
  AND NOT coalesce(acct_tenure_mnths < 0, false)
"""

VISIT_OBS_TYPED_LOAD_SQL = """
SELECT obs_id, visit_ts, cust_id, visit_device_type, browser_family, visit_channel, plan_type, region_cd,
       landing_page, pages_viewed, session_secs,
       CASE WHEN regexp_full_match(replace(trim(item_price_amt), ',', ''), '[0-9]+(\\.[0-9]{0,2})?')
            THEN replace(trim(item_price_amt), ',', '')::DOUBLE END AS item_price_amt,
       flag
FROM (SELECT DISTINCT * FROM visit_obs) v
"""

SCORE_HISTORY_PARTITION_LOAD_SQL = "SELECT * FROM score_history"

PURCHASES_COMPACTION_SQL = "SELECT * FROM purchases"
