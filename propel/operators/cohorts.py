"""Populations and labels of a monthly run.

* ``upgrade_cohort``     accounts that upgraded a device in the report month
* ``monthly_target``     accounts that bought an accessory in channel N that month
* ``monthly_targets``    the same rule for every month at once (back-tests)
* ``scoring_population`` active accounts eligible for scoring on a run date
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import ACCOUNT_KEYS
from ..functions.dates import ReportWindow, as_date, month_end, add_months, month_start

KEYS = list(ACCOUNT_KEYS)

# Business constants of the accessory propensity model.
TARGET_CLASS = "Accessories"     # exact spelling counted as a target purchase
TARGET_CHANNEL = "N"             # sales channel of the target purchase
UPGRADE_FLAG = "Y"               # fin_upg_flag of a device upgrade line
ACTIVE_STATUS = "A"              # acct_status_ind of an active account
SCORED_SYSTEM = "V"              # system of record scored, compared upper-cased


def live_accounts(accounts: DataFrame, prior_end) -> DataFrame:
    """Keys with at least one account row not terminated by ``prior_end``."""
    return (accounts
            .where(F.col("acct_term_dt").isNull() | (F.col("acct_term_dt") > F.lit(as_date(prior_end))))
            .select(*KEYS))


def upgrade_cohort(purchases: DataFrame, accounts: DataFrame, month) -> DataFrame:
    """Accounts with an upgrade line paid and reported in month M, still open.

    ``upg_dt`` is the latest upgrade payment date in M.  Keys missing from the
    account master are dropped by the semi join.
    """
    w = ReportWindow.of(month)
    upgrades = (purchases
                .where((F.col("fin_upg_flag") == UPGRADE_FLAG)
                       & F.col("pymnt_dt").between(F.lit(w.month), F.lit(w.month_last))
                       & (F.col("rpt_mth") == F.lit(w.month)))
                .groupBy(*KEYS)
                .agg(F.max("pymnt_dt").alias("upg_dt")))
    return upgrades.join(live_accounts(accounts, w.prior_end), KEYS, "left_semi")


def monthly_target(purchases: DataFrame, month, target_class: str = TARGET_CLASS,
                   channel: str = TARGET_CHANNEL) -> DataFrame:
    """Latest channel-N accessory purchase per account, paid and reported in M."""
    w = ReportWindow.of(month)
    return (purchases
            .where((F.col("eqp_class_desc") == target_class)
                   & (F.col("sls_dist_chnl_type_cd") == channel)
                   & F.col("pymnt_dt").between(F.lit(w.month), F.lit(w.month_last))
                   & (F.col("rpt_mth") == F.lit(w.month)))
            .groupBy(*KEYS)
            .agg(F.max("pymnt_dt").alias("pymnt_dt")))


def monthly_targets(purchases: DataFrame, target_class: str = TARGET_CLASS,
                    channel: str = TARGET_CHANNEL) -> DataFrame:
    """``monthly_target`` for every month in one pass.

    A line counts for month T when it is paid in T and reported in T, so late
    lines never count.  Returns ``target_mth, cust_id, acct_num, pymnt_dt``.
    """
    return (purchases
            .where((F.col("eqp_class_desc") == target_class)
                   & (F.col("sls_dist_chnl_type_cd") == channel)
                   & (F.trunc("pymnt_dt", "month") == F.col("rpt_mth")))
            .groupBy(F.col("rpt_mth").alias("target_mth"), *KEYS)
            .agg(F.max("pymnt_dt").alias("pymnt_dt")))


def scoring_population(accounts: DataFrame, run_date) -> DataFrame:
    """Distinct (key, system, area) of active system-V accounts open on the run date."""
    r = as_date(run_date)
    prior_end = month_end(add_months(month_start(r), -1))
    return (accounts
            .where((F.col("acct_status_ind") == ACTIVE_STATUS)
                   & (F.col("acct_estb_dt") < F.lit(r))
                   & (F.col("acct_term_dt").isNull() | (F.col("acct_term_dt") > F.lit(prior_end)))
                   & (F.upper(F.col("sor_id")) == SCORED_SYSTEM))
            .select(*KEYS, "sor_id", F.col("home_area_cd").alias("area_cd"))
            .distinct())


def account_open_until(accounts: DataFrame) -> DataFrame:
    """Per key: whether any row is open (no termination) and the latest termination."""
    return accounts.groupBy(*KEYS).agg(
        F.max(F.col("acct_term_dt").isNull()).alias("_any_open"),
        F.max("acct_term_dt").alias("_last_term"))


def upgrade_cohorts(purchases: DataFrame, accounts: DataFrame, months) -> DataFrame:
    """``upgrade_cohort`` for several report months in one pass over purchases.

    Returns ``rpt_mth, cust_id, acct_num, upg_dt``.  An account qualifies for
    month M when some account row is open or terminated after M-1's end.
    """
    months = [month_start(m) for m in months]
    upgrades = (purchases
                .where((F.col("fin_upg_flag") == UPGRADE_FLAG)
                       & F.col("rpt_mth").isin(months)
                       & (F.trunc("pymnt_dt", "month") == F.col("rpt_mth")))
                .groupBy("rpt_mth", *KEYS)
                .agg(F.max("pymnt_dt").alias("upg_dt")))
    prior_end = F.date_sub(F.col("rpt_mth"), 1)
    return (upgrades.join(account_open_until(accounts).hint("merge"), KEYS, "inner")
            .where(F.col("_any_open") | (F.col("_last_term") > prior_end))
            .select("rpt_mth", *KEYS, "upg_dt"))
