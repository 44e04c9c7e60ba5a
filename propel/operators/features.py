"""Point-in-time account features for a report month M.

Every feature reads only rows dated before M (or the snapshot of M-1), so a
training row never sees its own label month.  Each feature set aggregates
the large purchase table first, with map-side partial aggregation that
collapses hot accounts, and only then joins the (much smaller) per-account
result to the base accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import ACCOUNT_KEYS
from ..functions.dates import ReportWindow
from .keys import first_row_per_key

KEYS = list(ACCOUNT_KEYS)
MONEY = "decimal(28,2)"
ACCESSORY_CLASS = "accessories"   # lower-cased class name of accessory lines
RECENCY_CHANNEL = "N"

SNAPSHOT_COLUMNS = ["total_lines_on_acct", "acct_active_loan_cnt", "acct_tenure_mths"]
TRAILING_COLUMNS = ["rev_last_2yr_purchase", "tot_accssry_purchase"]
RECENCY_COLUMNS = ["recency_acc_dig", "recency_dig_2yr", "acc_recency_mf"]
FREQUENCY_COLUMNS = ["freq_acc_upg_acc_2yrs"]


def prior_snapshot(snapshot: DataFrame, month) -> DataFrame:
    """Per account the M-1 snapshot row that counts, as struct ``_s`` with its NULLs."""
    return (snapshot
            .where((F.col("rpt_mth") == F.lit(ReportWindow.of(month).prior_month)) & F.col("base_mth").isNotNull())
            .groupBy(*KEYS)
            .agg(F.max(F.struct("total_lines_on_acct", "acct_active_loan_cnt",
                                "acct_tenure_mnths")).alias("_s")))


def snapshot_features(base: DataFrame, snapshot: DataFrame, month, on=ACCOUNT_KEYS) -> DataFrame:
    """Lines, loans and tenure from the M-1 snapshot for each base account.

    Only snapshot rows inside the base (``base_mth`` set) count.  When a month
    is restated, the row with the most lines, then loans, then tenure wins
    (NULL lowest).  NULLs then become 0.  Accounts without a row are absent.

    ``on=("cust_id",)`` matches on the customer only, as older extracts did:
    each base account then takes the snapshot of the customer's lowest
    account number.
    """
    snap = prior_snapshot(snapshot, month)
    if list(on) == ["cust_id"]:
        per_cust = (snap.groupBy("cust_id")
                    .agg(F.min(F.struct(F.col("acct_num").alias("_a"), F.col("_s"))).alias("_p"))
                    .select("cust_id", F.col("_p._s").alias("_s")))
        snap = base.select(*KEYS).join(per_cust, ["cust_id"], "inner")
    else:
        snap = snap.join(base.select(*KEYS), KEYS, "left_semi")
    return snap.select(*KEYS,
                       F.coalesce(F.col("_s.total_lines_on_acct"), F.lit(0)).alias("total_lines_on_acct"),
                       F.coalesce(F.col("_s.acct_active_loan_cnt"), F.lit(0)).alias("acct_active_loan_cnt"),
                       F.coalesce(F.col("_s.acct_tenure_mnths"), F.lit(0)).alias("acct_tenure_mths"))


def trailing_channel_totals(purchases: DataFrame, month, history_months: int = 24) -> DataFrame:
    """Accessory revenue and units per account and channel over [M-24m, M).

    Lines must also be reported before M.  Only channels with positive net
    units are kept.
    """
    w = ReportWindow.of(month, history_months)
    return (purchases
            .where((F.lower(F.col("eqp_class_desc")) == ACCESSORY_CLASS)
                   & (F.col("pymnt_dt") >= F.lit(w.history_from))
                   & (F.col("pymnt_dt") < F.lit(w.month))
                   & (F.col("rpt_mth") < F.lit(w.month)))
            .groupBy(*KEYS, "sls_dist_chnl_type_cd")
            .agg(F.sum("item_price_amt").alias("revenue"), F.sum("net_sales").alias("units"))
            .where(F.col("units") > 0))


def trailing_accessory_features(base: DataFrame, purchases: DataFrame, month,
                                history_months: int = 24, combine: str = "best") -> DataFrame:
    """Per base account, revenue and units of its best qualifying channel.

    ``combine="best"`` keeps the channel with the highest revenue, ties by
    channel code with NULL last; ``combine="sum"`` adds all qualifying
    channels.  Accounts with no qualifying channel get 0 and 0.
    """
    base_keys = base.select(*KEYS)
    totals = trailing_channel_totals(purchases, month, history_months)
    if combine == "sum":
        per_account = totals.groupBy(*KEYS).agg(F.sum("revenue").alias("revenue"),
                                                F.sum("units").alias("units"))
    else:
        per_account = first_row_per_key(
            totals, KEYS,
            order=[F.col("revenue").isNull(), -F.col("revenue"),
                   F.col("sls_dist_chnl_type_cd").isNull(), F.col("sls_dist_chnl_type_cd")],
            columns=["revenue", "units"])
    joined = base_keys.join(per_account, KEYS, "left")
    return joined.select(
        *KEYS,
        F.coalesce(F.round(F.col("revenue"), 2).cast(MONEY), F.lit(0).cast(MONEY)).alias("rev_last_2yr_purchase"),
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("tot_accssry_purchase"))


def recency_frequency_features(base: DataFrame, purchases: DataFrame, month,
                               history_months: int = 24) -> DataFrame:
    """Days since recent purchases and the count of upgrade-day accessory dates.

    Uses purchases paid before M (report month not checked):

    * ``recency_acc_dig``   days since the last accessory purchase in channel N
    * ``recency_dig_2yr``   days since the last channel-N purchase within 24 months
    * ``acc_recency_mf``    days since the last accessory purchase in any channel
    * ``freq_acc_upg_acc_2yrs`` distinct dates within 24 months with an
      accessory line flagged as an upgrade (0 if none)

    Lines are reduced per account, and per date for the distinct count,
    before they are shuffled or joined, so an account with very many lines
    stays small.
    """
    w = ReportWindow.of(month, history_months)
    m = F.lit(w.month)
    lines = purchases.where(F.col("pymnt_dt") < m)
    acc = F.lower(F.col("eqp_class_desc")) == ACCESSORY_CLASS
    chn = F.col("sls_dist_chnl_type_cd") == RECENCY_CHANNEL
    recent = F.col("pymnt_dt") >= F.lit(w.history_from)
    upg = F.col("fin_upg_flag") == "Y"
    agg = (lines.groupBy(*KEYS).agg(
        F.max(F.when(acc & chn, F.col("pymnt_dt"))).alias("_acc_n"),
        F.max(F.when(chn & recent, F.col("pymnt_dt"))).alias("_n_2yr"),
        F.max(F.when(acc, F.col("pymnt_dt"))).alias("_acc"),
        F.count_distinct(F.when(acc & upg & recent, F.col("pymnt_dt"))).alias("_freq")))
    joined = base.select(*KEYS).join(agg, KEYS, "left")
    return joined.select(
        *KEYS,
        F.datediff(m, F.col("_acc_n")).alias("recency_acc_dig"),
        F.datediff(m, F.col("_n_2yr")).alias("recency_dig_2yr"),
        F.datediff(m, F.col("_acc")).alias("acc_recency_mf"),
        F.coalesce(F.col("_freq"), F.lit(0)).cast("bigint").alias("freq_acc_upg_acc_2yrs"))


def area_code(base: DataFrame, accounts: DataFrame) -> DataFrame:
    """Smallest non-NULL home area per base account (NULL if none), case kept."""
    areas = accounts.groupBy(*KEYS).agg(F.min("home_area_cd").alias("area_cd"))
    return base.select(*KEYS).join(areas, KEYS, "left")


def label_same_day(cohort: DataFrame, target: DataFrame, same_day: bool = True) -> DataFrame:
    """Attach ``acc_flag`` to the cohort.

    With ``same_day`` the flag is 1 when the month's latest target purchase
    falls on the upgrade date (so a later purchase in the month hides a
    same-day one), else NULL.  Without it any purchase in the month counts.
    """
    t = target.select(*KEYS, F.col("pymnt_dt").alias("_tgt_dt"))
    joined = cohort.join(t, KEYS, "left")
    hit = (F.col("_tgt_dt") == F.col("upg_dt")) if same_day else F.col("_tgt_dt").isNotNull()
    return joined.select(*KEYS, "upg_dt", F.when(hit, F.lit(1)).alias("acc_flag"))


def assemble_training_set(labelled: DataFrame, snapshot_feats: DataFrame,
                          trailing_feats: DataFrame) -> DataFrame:
    """One wide row per labelled account; missing feature values become 0."""
    out = (labelled.select(*KEYS, "acc_flag")
           .join(snapshot_feats, KEYS, "left")
           .join(trailing_feats, KEYS, "left"))
    return out.select(
        *KEYS, F.col("acc_flag").cast("int").alias("acc_flag"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in SNAPSHOT_COLUMNS],
        F.coalesce(F.col("rev_last_2yr_purchase"), F.lit(0).cast(MONEY)).cast(MONEY).alias("rev_last_2yr_purchase"),
        F.coalesce(F.col("tot_accssry_purchase"), F.lit(0)).cast("bigint").alias("tot_accssry_purchase"))


# ---------------------------------------------------------------------------
# Several report months in one pass

def snapshot_features_by_month(base: DataFrame, snapshot: DataFrame, months) -> DataFrame:
    """``snapshot_features`` for each (rpt_mth, account) of a multi-month base."""
    from ..functions.dates import add_months

    priors = [add_months(m, -1) for m in months]
    snap = (snapshot
            .where(F.col("rpt_mth").isin(priors) & F.col("base_mth").isNotNull())
            .withColumn("rpt_mth", F.add_months("rpt_mth", 1))
            .join(base.select("rpt_mth", *KEYS).hint("merge"), ["rpt_mth", *KEYS], "left_semi")
            .groupBy("rpt_mth", *KEYS)
            .agg(F.max(F.struct("total_lines_on_acct", "acct_active_loan_cnt",
                                "acct_tenure_mnths")).alias("_s")))
    return (snap
            .select("rpt_mth", *KEYS,
                    F.coalesce(F.col("_s.total_lines_on_acct"), F.lit(0)).alias("total_lines_on_acct"),
                    F.coalesce(F.col("_s.acct_active_loan_cnt"), F.lit(0)).alias("acct_active_loan_cnt"),
                    F.coalesce(F.col("_s.acct_tenure_mnths"), F.lit(0)).alias("acct_tenure_mths")))


def trailing_features_by_month(base: DataFrame, purchases: DataFrame, months, history_months: int = 24) -> DataFrame:
    """``trailing_accessory_features`` for many report months from one scan.

    Lines are first summed per (account, channel, payment month, report
    month).  A payment month ``p`` reported in ``r`` belongs to the window of
    report month M when ``p < M``, ``r < M`` and ``p >= M - 24 months``.  Only
    the months in which the account is in ``base`` are summed.
    """
    from ..functions.dates import ReportWindow

    windows = [ReportWindow.of(m, history_months) for m in months]
    first, last = min(w.history_from for w in windows), max(w.month for w in windows)
    partial = (purchases
               .where((F.lower(F.col("eqp_class_desc")) == ACCESSORY_CLASS)
                      & (F.col("pymnt_dt") >= F.lit(first)) & (F.col("pymnt_dt") < F.lit(last))
                      & (F.col("rpt_mth") < F.lit(last)))
               .groupBy(*KEYS, "sls_dist_chnl_type_cd", F.trunc("pymnt_dt", "month").alias("_pm"),
                        F.col("rpt_mth").alias("_rm"))
               .agg(F.sum("item_price_amt").alias("_rev"), F.sum("net_sales").alias("_units")))
    wanted = base.select("rpt_mth", *KEYS).distinct()
    totals = (partial.join(wanted.hint("merge"), KEYS)
              .where((F.col("_pm") < F.col("rpt_mth")) & (F.col("_rm") < F.col("rpt_mth"))
                     & (F.col("_pm") >= F.add_months("rpt_mth", -history_months)))
              .groupBy("rpt_mth", *KEYS, "sls_dist_chnl_type_cd")
              .agg(F.sum("_rev").alias("revenue"), F.sum("_units").alias("units"))
              .where(F.col("units") > 0))
    best = first_row_per_key(
        totals, ["rpt_mth", *KEYS],
        order=[F.col("revenue").isNull(), -F.col("revenue"),
               F.col("sls_dist_chnl_type_cd").isNull(), F.col("sls_dist_chnl_type_cd")],
        columns=["revenue", "units"])
    joined = base.select("rpt_mth", *KEYS).join(best.hint("merge"), ["rpt_mth", *KEYS], "left")
    return joined.select(
        "rpt_mth", *KEYS,
        F.coalesce(F.round(F.col("revenue"), 2).cast(MONEY), F.lit(0).cast(MONEY)).alias("rev_last_2yr_purchase"),
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("tot_accssry_purchase"))
