"""Data-quality checks run after each load.

All checks are single-pass aggregations: each table is scanned once and the
per-column or per-group results are small.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import ACCOUNT_KEYS
from ..functions.dates import ReportWindow
from .keys import asc_nulls_last, first_row_per_key

KEYS = list(ACCOUNT_KEYS)


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, columns and per-column NULL count of each table (one scan per table)."""
    parts = []
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
        stack = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
        parts.append(agg.selectExpr(
            f"'{name}' AS table_name",
            f"stack({len(cols)}, {stack}) AS (column_name, null_count)",
            "_rows AS row_count",
            f"CAST({len(cols)} AS INT) AS column_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", F.col("row_count").cast("bigint"),
                      "column_count", F.col("null_count").cast("bigint"))


def distinct_account_count(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct account keys per table, next to the count of keys glued as text.

    Gluing ``cust_id`` and ``acct_num`` without a separator merges keys such
    as (x, 23) and (10x+2, 3), so ``glued_keys <= distinct_accounts``.
    """
    parts = []
    for name, df in tables.items():
        # Rows are reduced to distinct keys first; both counts then come from those.
        keys = df.select("cust_id", "acct_num").dropna().distinct()
        glued = keys.groupBy(F.concat(F.col("cust_id").cast("string"), F.col("acct_num").cast("string"))).agg(
            F.count("*").alias("_n"))
        parts.append(glued.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("distinct_accounts"),
            F.count("*").alias("glued_keys"))
            .select(F.lit(name).alias("table_name"), "distinct_accounts", "glued_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def account_master_dedupe(accounts: DataFrame) -> DataFrame:
    """One row per account key: earliest termination (open last), then earliest
    establishment, status, system and area, NULL last in each."""
    cols = ["sor_id", "home_area_cd", "acct_status_ind", "acct_estb_dt", "acct_term_dt"]
    order = [*asc_nulls_last("acct_term_dt"), *asc_nulls_last("acct_estb_dt"),
             *asc_nulls_last("acct_status_ind"), *asc_nulls_last("sor_id"),
             *asc_nulls_last("home_area_cd")]
    return first_row_per_key(accounts, KEYS, order, cols).select(*KEYS, *cols)


def snapshot_coverage(base: DataFrame, snapshot: DataFrame, month) -> DataFrame:
    """How many base accounts have their own prior-month snapshot, only a sibling's, or none."""
    w = ReportWindow.of(month)
    snap_keys = (snapshot.where((F.col("rpt_mth") == F.lit(w.prior_month)) & F.col("base_mth").isNotNull())
                 .select(*KEYS).distinct())
    own = snap_keys.withColumn("_own", F.lit(True))
    per_cust = snap_keys.groupBy("cust_id").agg(F.count(F.lit(1)).alias("_accts"))
    b = (base.select(*KEYS).join(own, KEYS, "left").join(per_cust, ["cust_id"], "left")
         .select(F.coalesce("_own", F.lit(False)).alias("own"),
                 (F.coalesce("_accts", F.lit(0)) - F.when(F.col("_own"), 1).otherwise(0)).alias("others")))
    return b.agg(
        F.count(F.lit(1)).alias("cohort_accounts"),
        F.count_if(F.col("own")).alias("own_snapshot"),
        F.count_if(~F.col("own") & (F.col("others") > 0)).alias("sibling_only"),
        F.count_if(~F.col("own") & (F.col("others") == 0)).alias("no_snapshot"))


def model_register_check(scores: DataFrame, models: DataFrame) -> DataFrame:
    """Per published (model, month): row and account counts, and whether the
    register knows the model and has it in force that month."""
    batches = scores.groupBy("score_model_id", "rpt_mth").agg(
        F.count(F.lit(1)).alias("score_rows"),
        F.count_distinct("cust_id", "acct_num").alias("distinct_accounts"))
    reg = models.select("score_model_id", "effective_from", "effective_to", F.lit(True).alias("_known"))
    j = batches.join(reg, "score_model_id", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    in_force = (known & (F.col("effective_from") <= F.col("rpt_mth"))
                & (F.col("effective_to").isNull() | (F.col("effective_to") >= F.col("rpt_mth"))))
    return j.select("score_model_id", "rpt_mth", "score_rows", "distinct_accounts",
                    known.alias("known"), F.coalesce(in_force, F.lit(False)).alias("in_force"))


def channel_class_monthly_sales(purchases: DataFrame) -> DataFrame:
    """Monthly revenue, units and lines per channel and case-folded class."""
    return (purchases
            .groupBy("rpt_mth", F.col("sls_dist_chnl_type_cd").alias("channel"),
                     F.lower("eqp_class_desc").alias("eqp_class"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("item_price_amt").cast("decimal(28,2)").alias("revenue"),
                 F.sum("net_sales").cast("bigint").alias("net_units")))


def late_report_audit(purchases: DataFrame) -> DataFrame:
    """Per report month, lines reported after their payment month and the largest lag."""
    pay_month = F.trunc("pymnt_dt", "month")
    lag = (F.year("rpt_mth") * 12 + F.month("rpt_mth")) - (F.year(pay_month) * 12 + F.month(pay_month))
    late = F.col("rpt_mth") > pay_month
    return (purchases.groupBy("rpt_mth")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(late).alias("late_lines"),
                 F.coalesce(F.max(F.when(late, lag)), F.lit(0)).cast("int").alias("max_lag_months")))


def duplicate_line_audit(purchases: DataFrame) -> DataFrame:
    """Per report month, lines, distinct lines and extra copies.

    Lines are dealt out by their content before they are counted per distinct
    row: most are unique, so counting them where they are read would hold a
    whole input split in memory.  Counts are then rolled up per month.
    """
    per_row = purchases.repartition(*purchases.columns).groupBy(*purchases.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy("rpt_mth")
            .agg(F.sum("_n").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("distinct_lines"))
            .withColumn("extra_copies", F.col("lines") - F.col("distinct_lines")))


def top_keys(per_key: DataFrame, measure: str, n: int) -> DataFrame:
    """The ``n`` keys with the largest ``measure``, ties by key, ranked from 1.

    ``orderBy().limit()`` runs as a distributed top-k: each task keeps its own
    best ``n`` and only those reach the final merge.
    """
    from pyspark.sql import Window

    top = per_key.orderBy(F.col(measure).desc_nulls_last(), *[F.col(k).asc() for k in KEYS]).limit(n)
    w = Window.orderBy(F.col(measure).desc_nulls_last(), *[F.col(k).asc() for k in KEYS])
    return top.withColumn("rank", F.row_number().over(w))


def account_purchase_skew(purchases: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` accounts with the most lines and their share of all lines.

    Lines are counted per account once (map-side combined, so the fleet
    account costs no more than any other); the total is the sum of those
    per-account counts, so the purchase table is scanned once.
    """
    from pyspark import StorageLevel

    per_key = (purchases.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("lines"))
               .persist(StorageLevel.MEMORY_AND_DISK))
    total = per_key.agg(F.sum("lines")).first()[0] or 0
    top = top_keys(per_key, "lines", n)
    return top.select(F.col("rank").cast("int"), *KEYS, "lines",
                      (F.col("lines") / F.lit(float(total) if total else None)).alias("share"))


def top_accounts_by_revenue(purchases: DataFrame, month, n: int = 20, history_months: int = 24) -> DataFrame:
    """The ``n`` accounts with the highest accessory revenue over [M-24m, M)."""
    w = ReportWindow.of(month, history_months)
    per_key = (purchases
               .where((F.lower("eqp_class_desc") == "accessories")
                      & (F.col("pymnt_dt") >= F.lit(w.history_from)) & (F.col("pymnt_dt") < F.lit(w.month))
                      & (F.col("rpt_mth") < F.lit(w.month)))
               .groupBy(*KEYS).agg(F.sum("item_price_amt").cast("decimal(28,2)").alias("revenue")))
    return top_keys(per_key, "revenue", n).select(F.col("rank").cast("int"), *KEYS, "revenue")
