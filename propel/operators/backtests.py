"""Back-tests of published scores against realised purchases."""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import ACCOUNT_KEYS
from .cohorts import monthly_target, monthly_targets
from .metrics import auc
from .ranking import running_totals

KEYS = list(ACCOUNT_KEYS)
GROUP = ["score_model_id", "rpt_mth"]


def attach_current_month_flag(scores: DataFrame, purchases: DataFrame, run_date) -> DataFrame:
    """Every score row, unfiltered, plus ``acc_flag`` for a target purchase in the run month."""
    buyers = monthly_target(purchases, run_date).select(*KEYS, F.lit(1).alias("_b"))
    return (scores.join(buyers, KEYS, "left")
            .select(*scores.columns, F.coalesce("_b", F.lit(0)).alias("acc_flag")))


def prior_month_validation(scores: DataFrame, purchases: DataFrame, validation_dt, model_id: str,
                           insert_dt=None, month_col: str = "rpt_mth") -> DataFrame:
    """One model's scores for ``validation_dt`` against that month's purchases.

    ``insert_dt`` is one timestamp for the whole run (the query's current time
    by default).  Output rows are distinct.
    """
    from ..functions.dates import as_date, month_start

    v = as_date(validation_dt)
    buyers = monthly_target(purchases, month_start(v)).select(*KEYS, F.lit(1).alias("_b"))
    stamp = F.current_timestamp() if insert_dt is None else F.lit(insert_dt).cast("timestamp")
    rows = scores.where((F.col(month_col) == F.lit(v)) & (F.col("score_model_id") == model_id))
    return (rows.join(buyers, KEYS, "left")
            .select(F.lit(v).alias("validation_dt"), "score_model_id", "sor_id", *KEYS,
                    "score_value", "score_decile", "score_centile",
                    F.coalesce("_b", F.lit(0)).alias("target_value"), stamp.alias("insert_dt"))
            .distinct())


def with_bought(scores: DataFrame, purchases: DataFrame) -> DataFrame:
    """Distinct score rows with ``bought``: a target purchase in the month of ``rpt_mth``."""
    targets = monthly_targets(purchases).select("target_mth", *KEYS, F.lit(True).alias("_b"))
    rows = scores.distinct().withColumn("target_mth", F.trunc("rpt_mth", "month"))
    return (rows.join(targets, ["target_mth", *KEYS], "left")
            .withColumn("bought", F.coalesce("_b", F.lit(False))).drop("_b", "target_mth"))


def decile_realised_rate(scored: DataFrame) -> DataFrame:
    return (scored.groupBy(*GROUP, "score_decile")
            .agg(F.count(F.lit(1)).alias("scored"), F.count_if("bought").alias("buyers"))
            .withColumn("buy_rate", F.col("buyers") / F.col("scored")))


def model_auc_by_month(scored: DataFrame) -> DataFrame:
    labelled = scored.withColumn("_label", F.col("bought").cast("int"))
    return (auc(labelled, "_label", "orig_score_value", GROUP)
            .select(*GROUP, "auc", F.col("positives").alias("buyers"), F.col("negatives").alias("non_buyers")))


def cumulative_gains(scored: DataFrame) -> DataFrame:
    """Per (model, month, centile): rows and buyers at or above the centile, gain and depth."""
    per = (scored.groupBy(*GROUP, "score_centile")
           .agg(F.count(F.lit(1)).alias("_rows"), F.count_if("bought").alias("_buyers")))
    below = running_totals(per, GROUP, "score_centile", ["_rows", "_buyers"])
    totals = per.groupBy(*GROUP).agg(F.sum("_rows").alias("_all_rows"), F.sum("_buyers").alias("_all_buyers"))
    j = below.join(totals, GROUP)
    rows_up = (F.col("_all_rows") - F.col("_rows_below")).cast("bigint")
    buyers_up = (F.col("_all_buyers") - F.col("_buyers_below")).cast("bigint")
    return j.select(*GROUP, "score_centile", rows_up.alias("rows_at_or_above"),
                    buyers_up.alias("buyers_at_or_above"),
                    F.when(F.col("_all_buyers") > 0, buyers_up / F.col("_all_buyers")).alias("gain"),
                    (rows_up / F.col("_all_rows")).alias("depth"))


def high_score_hit_rate(scored: DataFrame) -> DataFrame:
    flagged = F.col("high_score_ind") == "Y"
    flagged = F.coalesce(flagged, F.lit(False))
    agg = scored.groupBy(*GROUP).agg(
        F.count_if(flagged).alias("flagged"),
        F.count_if(flagged & F.col("bought")).alias("flagged_buyers"),
        F.count_if(~flagged).alias("others"),
        F.count_if(~flagged & F.col("bought")).alias("other_buyers"))
    return agg.select(*GROUP, "flagged", "flagged_buyers",
                      F.when(F.col("flagged") > 0, F.col("flagged_buyers") / F.col("flagged")).alias("hit_rate"),
                      "others", "other_buyers",
                      F.when(F.col("others") > 0, F.col("other_buyers") / F.col("others")).alias("other_rate"))


# Smallest decile share used in the stability index, so an empty decile
# contributes a finite term.
PSI_FLOOR = 0.0001


def decile_mix_drift(scores: DataFrame, num_deciles: int = 10) -> DataFrame:
    """Population stability index of each model's decile mix against its previous month."""
    rows = scores.distinct()
    per = rows.groupBy(*GROUP, "score_decile").agg(F.count(F.lit(1)).alias("_n"))
    totals = rows.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("_total"))
    grid = totals.select(*GROUP, "_total",
                         F.explode(F.array(*[F.lit(float(d)) for d in range(1, num_deciles + 1)])).alias("score_decile"))
    shares = (grid.join(per, [*GROUP, "score_decile"], "left")
              .select(*GROUP, "score_decile",
                      F.greatest(F.coalesce(F.col("_n"), F.lit(0)) / F.col("_total"), F.lit(PSI_FLOOR)).alias("share"))
              .withColumn("_month", F.trunc("rpt_mth", "month")))
    prev = shares.select("score_model_id", F.col("rpt_mth").alias("prev_mth"), "score_decile",
                         F.col("share").alias("prev_share"),
                         F.add_months(F.col("_month"), 1).alias("_month"))
    j = shares.join(prev, ["score_model_id", "_month", "score_decile"], "inner")
    return (j.groupBy(*GROUP, "prev_mth")
            .agg(F.sum((F.col("share") - F.col("prev_share")) * F.log(F.col("share") / F.col("prev_share"))).alias("psi"))
            .select(*GROUP, "prev_mth", "psi"))


def area_propensity_summary(scored: DataFrame, model_id: str, month_end_date) -> DataFrame:
    rows = scored.where((F.col("score_model_id") == model_id) & (F.col("rpt_mth") == F.lit(month_end_date)))
    return rows.groupBy("area_cd").agg(
        F.count(F.lit(1)).alias("scored"),
        F.avg("orig_score_value").alias("mean_score"),
        (F.count_if(F.col("high_score_ind") == "Y") / F.count(F.lit(1))).alias("high_share"),
        (F.count_if("bought") / F.count(F.lit(1))).alias("buy_rate"))
