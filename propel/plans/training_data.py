"""Monthly training data: cohort, label, point-in-time features, training set."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import ACCOUNT_KEYS
from ..functions.dates import ReportWindow, month_starts
from ..operators import cohorts, features
from ..session import join_path, output_root, scratch_path
from ..sources import files
from ..sources.sinks import replace_months, write_parquet
from ..sources.tables import read_table

KEYS = list(ACCOUNT_KEYS)
REPORT_MONTH = dt.date(2024, 6, 1)
INPUTS = ("purchases", "accounts", "account_snapshot")
TRAINING_COLUMNS = ["cust_id", "acct_num", "acc_flag", *features.SNAPSHOT_COLUMNS,
                    *features.TRAILING_COLUMNS]


def _tables(spark, source_dir, *names):
    return [read_table(spark, source_dir, n) for n in names]


def upgrade_cohort(spark: SparkSession, source_dir: str, month=REPORT_MONTH) -> DataFrame:
    """Accounts that upgraded a device in the month and were still open."""
    purchases, accounts = _tables(spark, source_dir, "purchases", "accounts")
    return cohorts.upgrade_cohort(purchases, accounts, month)


def monthly_target(spark: SparkSession, source_dir: str, month=REPORT_MONTH) -> DataFrame:
    """Accounts with a channel-N accessory purchase paid and reported in the month."""
    (purchases,) = _tables(spark, source_dir, "purchases")
    return cohorts.monthly_target(purchases, month)


def snapshot_features(spark: SparkSession, source_dir: str, month=REPORT_MONTH) -> DataFrame:
    """Prior-month snapshot attributes of the month's upgrade cohort."""
    purchases, accounts, snapshot = _tables(spark, source_dir, "purchases", "accounts", "account_snapshot")
    base = cohorts.upgrade_cohort(purchases, accounts, month)
    return features.snapshot_features(base, snapshot, month)


def trailing_accessory_features(spark: SparkSession, source_dir: str, month=REPORT_MONTH) -> DataFrame:
    """24-month accessory revenue and units of the cohort's best channel."""
    purchases, accounts = _tables(spark, source_dir, "purchases", "accounts")
    base = cohorts.upgrade_cohort(purchases, accounts, month)
    return features.trailing_accessory_features(base, purchases, month)


def recency_frequency_features(spark: SparkSession, source_dir: str, month=REPORT_MONTH) -> DataFrame:
    """Recency and upgrade-day frequency features of the cohort."""
    purchases, accounts = _tables(spark, source_dir, "purchases", "accounts")
    base = cohorts.upgrade_cohort(purchases, accounts, month)
    return features.recency_frequency_features(base, purchases, month)


def training_set(purchases: DataFrame, accounts: DataFrame, snapshot: DataFrame, month,
                 same_day: bool = True, base: DataFrame | None = None) -> DataFrame:
    """The labelled training table of one report month.

    The month's cohort is small and feeds four branches of the plan, so it
    is computed once and kept (memory, spilling to disk) instead of being
    re-derived from the purchase table by each branch.
    """
    if base is None:
        base = cohorts.upgrade_cohort(purchases, accounts, month).persist(StorageLevel.MEMORY_AND_DISK)
    target = cohorts.monthly_target(purchases, month)
    labelled = features.label_same_day(base, target, same_day=same_day)
    snap = features.snapshot_features(base, snapshot, month)
    trail = features.trailing_accessory_features(base, purchases, month)
    return features.assemble_training_set(labelled, snap, trail)


def training_set_path(root: str, month) -> str:
    return join_path(root, "training_set", f"rpt_mth={ReportWindow.of(month).month.isoformat()}")


def build_training_set(spark: SparkSession, source_dir: str, month=REPORT_MONTH,
                       out_root: str | None = None, replace: bool = False) -> DataFrame:
    """Build the month's training table and publish it as Parquet.

    The table lands in a folder named for the month under ``out_root``
    (default: the session's output root).  An existing folder is an error
    unless ``replace`` is set.  Returns the table read back.
    """
    purchases, accounts, snapshot = _tables(spark, source_dir, "purchases", "accounts", "account_snapshot")
    base = cohorts.upgrade_cohort(purchases, accounts, month).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        table = training_set(purchases, accounts, snapshot, month, base=base)
        root = out_root or output_root(spark)
        return write_parquet(table, training_set_path(root, month), replace=replace)
    finally:
        base.unpersist()


def training_set_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """June 2024 training table, rebuilt in place (a rerun replaces it)."""
    return build_training_set(spark, source_dir, REPORT_MONTH, replace=True)


def model_features(purchases: DataFrame, accounts: DataFrame, snapshot: DataFrame, month) -> DataFrame:
    """Training set plus area code and recency/frequency features."""
    train = training_set(purchases, accounts, snapshot, month)
    area = features.area_code(train, accounts)
    # The cohort has the training table's keys and is cheap to derive.
    recency = features.recency_frequency_features(cohorts.upgrade_cohort(purchases, accounts, month),
                                                  purchases, month)
    return (train.join(area, KEYS, "left").join(recency, KEYS, "left")
            .select(*TRAINING_COLUMNS, "area_cd", *features.RECENCY_COLUMNS,
                    *features.FREQUENCY_COLUMNS))


def build_model_feature_table(spark: SparkSession, source_dir: str, month=REPORT_MONTH,
                              out_root: str | None = None, replace: bool = True) -> DataFrame:
    """Publish the boosted-tree model's training table for month M as Parquet."""
    purchases, accounts, snapshot = _tables(spark, source_dir, "purchases", "accounts", "account_snapshot")
    table = model_features(purchases, accounts, snapshot, month)
    root = out_root or output_root(spark)
    path = join_path(root, "model_features", f"rpt_mth={ReportWindow.of(month).month.isoformat()}")
    return write_parquet(table, path, replace=replace)


def model_feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """June 2024 model training table, rebuilt in place."""
    return build_model_feature_table(spark, source_dir, REPORT_MONTH, replace=True)


def training_sets(purchases: DataFrame, accounts: DataFrame, snapshot: DataFrame, months) -> DataFrame:
    """Training tables of several report months as one plan, tagged with ``rpt_mth``.

    Cohorts, targets, snapshots and trailing windows of all months come from
    one pass over each input instead of one pass per month.  The cohorts feed
    several branches of the plan, so they are written to the scratch folder first.
    """
    months = [ReportWindow.of(m).month for m in months]
    spark = purchases.sparkSession
    kept = scratch_path(spark, "upgrade-cohorts")
    cohorts.upgrade_cohorts(purchases, accounts, months).write.parquet(kept)
    base = spark.read.parquet(kept)
    targets = (cohorts.monthly_targets(purchases).where(F.col("target_mth").isin(months))
               .select(F.col("target_mth").alias("rpt_mth"), *KEYS, F.col("pymnt_dt").alias("_tgt")))
    # All of these have a row per account and month, so they are merged and never broadcast.
    labelled = (base.join(targets.hint("merge"), ["rpt_mth", *KEYS], "left")
                .select("rpt_mth", *KEYS, F.when(F.col("_tgt") == F.col("upg_dt"), F.lit(1)).alias("acc_flag")))
    snap = features.snapshot_features_by_month(base, snapshot, months)
    trail = features.trailing_features_by_month(base, purchases, months)
    out = labelled.join(snap.hint("merge"), ["rpt_mth", *KEYS], "left").join(trail.hint("merge"), ["rpt_mth", *KEYS], "left")
    money = features.MONEY
    return out.select(
        "rpt_mth", *KEYS, F.col("acc_flag").cast("int").alias("acc_flag"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in features.SNAPSHOT_COLUMNS],
        F.coalesce(F.col("rev_last_2yr_purchase"), F.lit(0).cast(money)).cast(money).alias("rev_last_2yr_purchase"),
        F.coalesce(F.col("tot_accssry_purchase"), F.lit(0)).cast("bigint").alias("tot_accssry_purchase"))


def backfill_training_sets(spark: SparkSession, source_dir: str, first=dt.date(2023, 7, 1),
                           last=REPORT_MONTH, out_root: str | None = None,
                           resume: bool = True) -> DataFrame:
    """Training tables for every month in [first, last], one partition per month.

    All pending months are computed in one plan and written with dynamic
    partition overwrite, so a rerun replaces only the months it writes and
    never duplicates rows.  With ``resume`` months already completed from the
    same input are skipped, which makes a stopped backfill restartable; each
    month's ``_DONE`` file records the input it was made from.
    """
    purchases, accounts, snapshot = _tables(spark, source_dir, *INPUTS)
    stamp = files.input_fingerprint(spark, source_dir, INPUTS)
    root = join_path(out_root or output_root(spark), "training_set_backfill")
    months = month_starts(first, last)
    done = {m: join_path(root, f"rpt_mth={m.isoformat()}", "_DONE") for m in months}
    pending = [m for m in months if not (resume and files.read_text(spark, done[m]) == stamp)]
    if pending:
        # Computed in full before any published month changes.
        fresh = scratch_path(spark, "training-sets")
        training_sets(purchases, accounts, snapshot, pending).write.parquet(fresh)
        replace_months(spark.read.parquet(fresh), root, pending)
        for m in pending:
            files.write_text(spark, done[m], stamp)
    return (spark.read.parquet(root)
            .where(F.col("rpt_mth").isin(months))
            .select("rpt_mth", *TRAINING_COLUMNS))


def training_set_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training tables for July 2023 to June 2024, rebuilt from scratch."""
    return backfill_training_sets(spark, source_dir, resume=False)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over views named after the input tables.

UPGRADE_COHORT_SQL = """
SELECT p.cust_id, p.acct_num, max(p.pymnt_dt) AS upg_dt
FROM purchases p
WHERE p.fin_upg_flag = 'Y'
  AND p.pymnt_dt BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
  AND p.rpt_mth = DATE '2024-06-01'
  AND EXISTS (SELECT 1 FROM accounts a
              WHERE a.cust_id = p.cust_id AND a.acct_num = p.acct_num
                AND (a.acct_term_dt IS NULL OR a.acct_term_dt > DATE '2024-05-31'))
GROUP BY p.cust_id, p.acct_num
"""

MONTHLY_TARGET_SQL = """
SELECT cust_id, acct_num, max(pymnt_dt) AS pymnt_dt
FROM purchases
WHERE eqp_class_desc = 'Accessories' AND sls_dist_chnl_type_cd = 'N'
  AND pymnt_dt BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
  AND rpt_mth = DATE '2024-06-01'
GROUP BY cust_id, acct_num
"""

_SNAPSHOT_PICK_SQL = """
SELECT cust_id, acct_num,
       CAST(coalesce(total_lines_on_acct, 0) AS INTEGER) AS total_lines_on_acct,
       CAST(coalesce(acct_active_loan_cnt, 0) AS INTEGER) AS acct_active_loan_cnt,
       CAST(coalesce(acct_tenure_mnths, 0) AS INTEGER) AS acct_tenure_mths
FROM (SELECT s.*, row_number() OVER (PARTITION BY cust_id, acct_num
          ORDER BY total_lines_on_acct DESC NULLS LAST, acct_active_loan_cnt DESC NULLS LAST,
                   acct_tenure_mnths DESC NULLS LAST) AS rn
      FROM account_snapshot s
      WHERE rpt_mth = DATE '2024-05-01' AND base_mth IS NOT NULL) x
WHERE rn = 1
"""

_TRAILING_PICK_SQL = """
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
WHERE rn = 1
"""

SNAPSHOT_FEATURES_SQL = f"""
WITH cohort AS ({UPGRADE_COHORT_SQL}), snap AS ({_SNAPSHOT_PICK_SQL})
SELECT s.* FROM snap s JOIN cohort c USING (cust_id, acct_num)
"""

TRAILING_ACCESSORY_FEATURES_SQL = f"""
WITH cohort AS ({UPGRADE_COHORT_SQL}), best AS ({_TRAILING_PICK_SQL})
SELECT c.cust_id, c.acct_num,
       CAST(coalesce(round(b.rev, 2), 0) AS DECIMAL(28,2)) AS rev_last_2yr_purchase,
       CAST(coalesce(b.units, 0) AS BIGINT) AS tot_accssry_purchase
FROM cohort c LEFT JOIN best b USING (cust_id, acct_num)
"""

_RECENCY_SQL = """
SELECT b.cust_id, b.acct_num,
  CAST(DATE '2024-06-01' - max(p.pymnt_dt) FILTER (WHERE lower(p.eqp_class_desc) = 'accessories' AND p.sls_dist_chnl_type_cd = 'N') AS INTEGER) AS recency_acc_dig,
  CAST(DATE '2024-06-01' - max(p.pymnt_dt) FILTER (WHERE p.sls_dist_chnl_type_cd = 'N' AND p.pymnt_dt >= DATE '2022-06-01') AS INTEGER) AS recency_dig_2yr,
  CAST(DATE '2024-06-01' - max(p.pymnt_dt) FILTER (WHERE lower(p.eqp_class_desc) = 'accessories') AS INTEGER) AS acc_recency_mf,
  CAST(count(DISTINCT p.pymnt_dt) FILTER (WHERE lower(p.eqp_class_desc) = 'accessories' AND p.fin_upg_flag = 'Y' AND p.pymnt_dt >= DATE '2022-06-01') AS BIGINT) AS freq_acc_upg_acc_2yrs
FROM {base} b LEFT JOIN purchases p
  ON p.cust_id = b.cust_id AND p.acct_num = b.acct_num AND p.pymnt_dt < DATE '2024-06-01'
GROUP BY b.cust_id, b.acct_num
"""

RECENCY_FREQUENCY_FEATURES_SQL = f"""
WITH cohort AS ({UPGRADE_COHORT_SQL})
{_RECENCY_SQL.format(base="cohort")}
"""

TRAINING_SET_MONTH_SQL = f"""
WITH cohort AS ({UPGRADE_COHORT_SQL}), target AS ({MONTHLY_TARGET_SQL}),
     snap AS ({_SNAPSHOT_PICK_SQL}), best AS ({_TRAILING_PICK_SQL})
SELECT c.cust_id, c.acct_num,
       CAST(CASE WHEN t.pymnt_dt = c.upg_dt THEN 1 END AS INTEGER) AS acc_flag,
       CAST(coalesce(s.total_lines_on_acct, 0) AS INTEGER) AS total_lines_on_acct,
       CAST(coalesce(s.acct_active_loan_cnt, 0) AS INTEGER) AS acct_active_loan_cnt,
       CAST(coalesce(s.acct_tenure_mths, 0) AS INTEGER) AS acct_tenure_mths,
       CAST(coalesce(round(b.rev, 2), 0) AS DECIMAL(28,2)) AS rev_last_2yr_purchase,
       CAST(coalesce(b.units, 0) AS BIGINT) AS tot_accssry_purchase
FROM cohort c
LEFT JOIN target t USING (cust_id, acct_num)
LEFT JOIN snap s USING (cust_id, acct_num)
LEFT JOIN best b USING (cust_id, acct_num)
"""

MODEL_FEATURE_TABLE_SQL = f"""
WITH ts AS ({TRAINING_SET_MONTH_SQL}),
     rf AS ({_RECENCY_SQL.format(base="ts")}),
     area AS (SELECT cust_id, acct_num, min(home_area_cd) AS area_cd FROM accounts GROUP BY cust_id, acct_num)
SELECT ts.*, area.area_cd, rf.recency_acc_dig, rf.recency_dig_2yr, rf.acc_recency_mf, rf.freq_acc_upg_acc_2yrs
FROM ts LEFT JOIN area USING (cust_id, acct_num) LEFT JOIN rf USING (cust_id, acct_num)
"""

TRAINING_SET_BACKFILL_SQL = """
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
  GROUP BY rpt_mth, cust_id, acct_num),
snap AS (
  SELECT m, cust_id, acct_num, total_lines_on_acct, acct_active_loan_cnt, acct_tenure_mnths
  FROM (SELECT mo.m, s.*, row_number() OVER (PARTITION BY mo.m, s.cust_id, s.acct_num
            ORDER BY s.total_lines_on_acct DESC NULLS LAST, s.acct_active_loan_cnt DESC NULLS LAST,
                     s.acct_tenure_mnths DESC NULLS LAST) AS rn
        FROM months mo JOIN account_snapshot s
          ON s.rpt_mth = (mo.m - INTERVAL 1 MONTH)::DATE AND s.base_mth IS NOT NULL) x
  WHERE rn = 1),
tr AS (
  SELECT mo.m, p.cust_id, p.acct_num, p.sls_dist_chnl_type_cd AS ch,
         sum(p.item_price_amt) AS rev, sum(p.net_sales) AS units
  FROM months mo JOIN purchases p
    ON lower(p.eqp_class_desc) = 'accessories' AND p.pymnt_dt >= (mo.m - INTERVAL 24 MONTH)::DATE
   AND p.pymnt_dt < mo.m AND p.rpt_mth < mo.m
  GROUP BY mo.m, p.cust_id, p.acct_num, p.sls_dist_chnl_type_cd
  HAVING sum(p.net_sales) > 0),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY m, cust_id, acct_num
                                               ORDER BY rev DESC NULLS LAST, ch ASC NULLS LAST) AS rn FROM tr) x
  WHERE rn = 1)
SELECT c.m AS rpt_mth, c.cust_id, c.acct_num,
       CAST(CASE WHEN t.pymnt_dt = c.upg_dt THEN 1 END AS INTEGER) AS acc_flag,
       CAST(coalesce(s.total_lines_on_acct, 0) AS INTEGER) AS total_lines_on_acct,
       CAST(coalesce(s.acct_active_loan_cnt, 0) AS INTEGER) AS acct_active_loan_cnt,
       CAST(coalesce(s.acct_tenure_mnths, 0) AS INTEGER) AS acct_tenure_mths,
       CAST(coalesce(round(b.rev, 2), 0) AS DECIMAL(28,2)) AS rev_last_2yr_purchase,
       CAST(coalesce(b.units, 0) AS BIGINT) AS tot_accssry_purchase
FROM cohort c
LEFT JOIN target t ON t.m = c.m AND t.cust_id = c.cust_id AND t.acct_num = c.acct_num
LEFT JOIN snap s ON s.m = c.m AND s.cust_id = c.cust_id AND s.acct_num = c.acct_num
LEFT JOIN best b ON b.m = c.m AND b.cust_id = c.cust_id AND b.acct_num = c.acct_num
"""
