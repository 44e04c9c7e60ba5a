"""Monitoring of published scores and of the training data over time."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import ACCOUNT_KEYS
from ..functions.dates import as_date, month_starts
from ..operators import ranking
from ..operators.backtests import PSI_FLOOR
from ..operators.cohorts import ACTIVE_STATUS, SCORED_SYSTEM, upgrade_cohort
from ..operators.features import SNAPSHOT_COLUMNS, TRAILING_COLUMNS, prior_snapshot
from ..sources.tables import read_table
from .training_data import REPORT_MONTH, training_sets

KEYS = list(ACCOUNT_KEYS)
GROUP = ["score_model_id", "rpt_mth"]


def populations_by_month(accounts: DataFrame, run_dates) -> DataFrame:
    """``scoring_population`` keys for several run dates from one pass over accounts.

    Each eligible account row is expanded to the run dates it qualifies for
    (at most one per published month), then de-duplicated per (run date, key).
    """
    dates = F.array(*[F.lit(d) for d in run_dates])
    rows = accounts.where((F.col("acct_status_ind") == ACTIVE_STATUS)
                          & (F.upper(F.col("sor_id")) == SCORED_SYSTEM))
    eligible = F.filter(dates, lambda r: (F.col("acct_estb_dt") < r)
                        & (F.col("acct_term_dt").isNull() | (F.col("acct_term_dt") > F.date_sub(r, 1))))
    return rows.select(F.explode(eligible).alias("run_date"), *KEYS).distinct()


def score_coverage_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per published (model, month): how much of that month's scoring population got a
    score, and how many scored accounts were not eligible.

    The run date of a batch is the first day of its ``rpt_mth`` month.
    """
    scores = read_table(spark, source_dir, "score_history")
    accounts = read_table(spark, source_dir, "accounts")
    # One entry per published month: a bounded list.
    run_dates = sorted({r[0] for r in scores.select(F.trunc("rpt_mth", "month")).distinct().collect()})
    pop = populations_by_month(accounts, run_dates)
    pop_size = pop.groupBy("run_date").agg(F.count(F.lit(1)).alias("population"))
    scored = scores.select(*GROUP, F.trunc("rpt_mth", "month").alias("run_date"), *KEYS).distinct()
    # The population has a row per account and month, far more than its input file suggests, so it is never broadcast.
    marked = scored.join(pop.withColumn("_in", F.lit(True)).hint("merge"), ["run_date", *KEYS], "left")
    agg = marked.groupBy(*GROUP, "run_date").agg(
        F.count(F.lit(1)).alias("scored_accounts"),
        F.count_if(F.col("_in").isNotNull()).alias("covered"))
    out = agg.join(pop_size, "run_date", "left").withColumn("population", F.coalesce("population", F.lit(0)))
    return out.select(*GROUP, F.col("population").cast("bigint"), "scored_accounts", "covered",
                      F.when(F.col("population") > 0, F.col("covered") / F.col("population")).alias("coverage"),
                      (F.col("scored_accounts") - F.col("covered")).alias("scored_not_eligible"))


DRIFT_FEATURES = [*SNAPSHOT_COLUMNS, *TRAILING_COLUMNS]


def training_feature_drift(spark: SparkSession, source_dir: str, first=dt.date(2023, 7, 1),
                           last=REPORT_MONTH, num_bins: int = 10) -> DataFrame:
    """Population stability of each training feature between consecutive report months.

    Bins are exact deciles of the feature over all months together (equal
    cuts merged), so every month is measured on the same grid.  Shares below
    ``PSI_FLOOR`` are raised to it.  Returns ``feature, rpt_mth, prev_mth, psi``.
    """
    purchases, accounts, snapshot = (read_table(spark, source_dir, n)
                                     for n in ("purchases", "accounts", "account_snapshot"))
    months = month_starts(first, last)
    # Reused once per feature; the monthly training tables are small next to purchases.
    table = training_sets(purchases, accounts, snapshot, months).persist(StorageLevel.MEMORY_AND_DISK)
    long = table.select("rpt_mth", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in DRIFT_FEATURES]))
        .alias("_f")).select("rpt_mth", "_f.feature", "_f.value")
    cuts = ranking.exact_cuts_by_group(long, "feature", "value", num_bins)
    binned = long.withColumn("bin", ranking.bucket_by_group_cuts("feature", "value", cuts))
    counts = binned.groupBy("feature", "rpt_mth", "bin").agg(F.count(F.lit(1)).alias("_n"))
    totals = binned.groupBy("feature", "rpt_mth").agg(F.count(F.lit(1)).alias("_total"))
    bins = binned.select("feature", "bin").distinct()
    grid = totals.join(bins, "feature")
    shares = (grid.join(counts, ["feature", "rpt_mth", "bin"], "left")
              .select("feature", "rpt_mth", "bin",
                      F.greatest(F.coalesce("_n", F.lit(0)) / F.col("_total"), F.lit(PSI_FLOOR)).alias("share")))
    prev = shares.select("feature", "bin", F.col("rpt_mth").alias("prev_mth"), F.col("share").alias("prev_share"),
                         F.add_months("rpt_mth", 1).alias("rpt_mth"))
    return (shares.join(prev, ["feature", "rpt_mth", "bin"])
            .groupBy("feature", "rpt_mth", "prev_mth")
            .agg(F.sum((F.col("share") - F.col("prev_share")) * F.log(F.col("share") / F.col("prev_share"))).alias("psi")))


def account_tenure_profile(spark: SparkSession, source_dir: str, month=REPORT_MONTH) -> DataFrame:
    """Tenure and lines per account among upgraders next to all active accounts.

    A gap between the two shows a cohort biased by the termination cut-off.
    Both measures have few distinct values, so percentiles come from counts
    per value.
    """
    accounts = read_table(spark, source_dir, "accounts")
    upgraders = upgrade_cohort(read_table(spark, source_dir, "purchases"), accounts, month).select(*KEYS)
    active = accounts.where((F.col("acct_status_ind") == ACTIVE_STATUS)
                            & (F.col("acct_estb_dt") < F.lit(as_date(month)))).select(*KEYS).distinct()
    both = upgraders.withColumn("population", F.lit("upgraders")).unionByName(
        active.withColumn("population", F.lit("active")))
    known = both.join(prior_snapshot(read_table(spark, source_dir, "account_snapshot"), month), KEYS, "left")
    measures = F.array(F.struct(F.lit("tenure_mths").alias("measure"), F.col("_s.acct_tenure_mnths").alias("value")),
                       F.struct(F.lit("lines").alias("measure"), F.col("_s.total_lines_on_acct").alias("value")))
    counts = known.select("population", F.inline(measures)).groupBy("population", "measure", "value").agg(
        F.count("*").alias("n"))
    group = Window.partitionBy("population", "measure")
    is_known = F.when(F.col("value").isNotNull(), F.col("n"))
    ranked = counts.withColumn("all_known", F.sum(is_known).over(group)).withColumn(
        "upto", F.sum(is_known).over(group.orderBy("value")))
    profile = ranked.groupBy("population", "measure").agg(
        F.sum("n").alias("accounts"), F.coalesce(F.sum(is_known), F.lit(0)).alias("known"),
        (F.sum(F.col("value") * F.col("n")) / F.sum(is_known)).alias("mean_value"),
        *[F.min(F.when(F.col("upto") * 100 >= F.col("all_known") * p, F.col("value"))).alias(f"p{p}")
          for p in (10, 25, 50, 75, 90)])
    # All four rows are there even when a population is empty.
    rows = spark.createDataFrame([(p, m) for p in ("upgraders", "active") for m in ("tenure_mths", "lines")],
                                 "population string, measure string")
    return rows.join(profile, ["population", "measure"], "left").fillna(0, ["accounts", "known"])


SCORE_COVERAGE_CHECK_SQL = """
WITH s AS (SELECT DISTINCT score_model_id, rpt_mth, date_trunc('month', rpt_mth)::DATE AS run_date, cust_id, acct_num
           FROM score_history),
d AS (SELECT DISTINCT run_date FROM s),
pop AS (SELECT DISTINCT d.run_date, a.cust_id, a.acct_num FROM d JOIN accounts a
        ON a.acct_status_ind = 'A' AND upper(a.sor_id) = 'V' AND a.acct_estb_dt < d.run_date
       AND (a.acct_term_dt IS NULL OR a.acct_term_dt > d.run_date - INTERVAL 1 DAY)),
ps AS (SELECT run_date, count(*) AS population FROM pop GROUP BY run_date),
m AS (SELECT s.score_model_id, s.rpt_mth, s.run_date, count(*) AS scored_accounts,
             count(p.cust_id) AS covered
      FROM s LEFT JOIN pop p ON p.run_date = s.run_date AND p.cust_id = s.cust_id AND p.acct_num = s.acct_num
      GROUP BY ALL)
SELECT m.score_model_id, m.rpt_mth, coalesce(ps.population, 0)::BIGINT AS population,
       m.scored_accounts::BIGINT AS scored_accounts, m.covered::BIGINT AS covered,
       CASE WHEN coalesce(ps.population, 0) > 0 THEN m.covered / ps.population::DOUBLE END AS coverage,
       (m.scored_accounts - m.covered)::BIGINT AS scored_not_eligible
FROM m LEFT JOIN ps USING (run_date)
"""

ACCOUNT_TENURE_PROFILE_SQL = """
WITH snap AS (
  SELECT *, row_number() OVER (PARTITION BY cust_id, acct_num ORDER BY total_lines_on_acct DESC NULLS LAST,
                               acct_active_loan_cnt DESC NULLS LAST, acct_tenure_mnths DESC NULLS LAST) AS place
  FROM account_snapshot WHERE rpt_mth = DATE '2024-05-01' AND base_mth IS NOT NULL
), people AS (
  SELECT DISTINCT 'upgraders' AS population, p.cust_id, p.acct_num FROM purchases p
  WHERE p.fin_upg_flag = 'Y' AND p.pymnt_dt BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
    AND p.rpt_mth = DATE '2024-06-01'
    AND EXISTS (SELECT 1 FROM accounts a WHERE a.cust_id = p.cust_id AND a.acct_num = p.acct_num
                AND (a.acct_term_dt IS NULL OR a.acct_term_dt > DATE '2024-05-31'))
  UNION ALL
  SELECT DISTINCT 'active' AS population, cust_id, acct_num FROM accounts
  WHERE acct_status_ind = 'A' AND acct_estb_dt < DATE '2024-06-01'
), vals AS (
  SELECT p.population, 'tenure_mths' AS measure, s.acct_tenure_mnths AS value
  FROM people p LEFT JOIN snap s ON s.cust_id = p.cust_id AND s.acct_num = p.acct_num AND s.place = 1
  UNION ALL
  SELECT p.population, 'lines' AS measure, s.total_lines_on_acct AS value
  FROM people p LEFT JOIN snap s ON s.cust_id = p.cust_id AND s.acct_num = p.acct_num AND s.place = 1
)
SELECT population, measure, count(*) AS accounts, count(value) AS known, avg(value) AS mean_value,
       quantile_disc(value, 0.10) AS p10, quantile_disc(value, 0.25) AS p25, quantile_disc(value, 0.50) AS p50,
       quantile_disc(value, 0.75) AS p75, quantile_disc(value, 0.90) AS p90
FROM vals GROUP BY population, measure
"""
