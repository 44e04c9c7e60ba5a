"""Uses of published scores and purchase history: contact lists, model comparison, delays, visit history, buy rates."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import ACCOUNT_KEYS
from .cohorts import TARGET_CHANNEL, TARGET_CLASS, UPGRADE_FLAG, monthly_targets
from .keys import asc_nulls_last, first_row_per_key
from .ranking import running_totals

KEYS = list(ACCOUNT_KEYS)


def best_account_per_customer(candidates: DataFrame) -> DataFrame:
    """Each customer's highest scored account; ties go to the smallest account number, then area code."""
    return first_row_per_key(candidates, ["cust_id"], [-F.col("orig_score_value"), F.col("acct_num"),
                                                       *asc_nulls_last("area_cd")],
                             ["acct_num", "area_cd", "orig_score_value"])


def with_contact_rank(customers: DataFrame) -> DataFrame:
    """Number the customers from 1 by falling score, ties by customer id.

    A place is one more than the customers with a higher score and those with
    the same score and a smaller id; both are running totals over bounded
    slices, so no task sorts the whole list.  ``customers`` is read several times.
    """
    per_score = customers.groupBy("orig_score_value").agg(F.count("*").alias("n"))
    higher = running_totals(per_score.withColumn("falling", -F.col("orig_score_value")), [], "falling", ["n"])
    equal = running_totals(customers.withColumn("one", F.lit(1)), ["orig_score_value"], "cust_id", ["one"])
    place = F.col("n_below") + F.col("one_below") + 1
    return equal.join(higher.select("orig_score_value", "n_below"), "orig_score_value").select(
        place.cast("long").alias("contact_rank"), *customers.columns)


def flag_overlap(scores: DataFrame, purchases: DataFrame, champion: str, challenger: str) -> DataFrame:
    """Accounts and buyers per month by whether each of two models flags them.

    Only months that both models scored are compared.  An account is flagged
    when any of its rows is; ``none`` means the model did not score it.
    """
    def flag(model: str) -> Column:
        own = F.col("score_model_id") == model
        flagged = F.max(F.when(own, F.coalesce(F.col("high_score_ind") == "Y", F.lit(False))))
        return F.when(flagged, "Y").when(~flagged, "N").otherwise("none")

    rows = scores.where(F.col("score_model_id").isin(champion, challenger))
    shared = rows.groupBy("rpt_mth").agg(F.min("score_model_id").alias("low"), F.max("score_model_id").alias("high"))
    accounts = rows.join(shared.where("low != high"), "rpt_mth", "left_semi").groupBy("rpt_mth", *KEYS).agg(
        flag(champion).alias("champion_ind"), flag(challenger).alias("challenger_ind"))
    buyers = monthly_targets(purchases).select("target_mth", *KEYS, F.lit(True).alias("bought"))
    marked = accounts.withColumn("target_mth", F.trunc("rpt_mth", "month").cast("date")).join(
        buyers, ["target_mth", *KEYS], "left")
    return marked.groupBy("rpt_mth", "champion_ind", "challenger_ind").agg(
        F.count("*").alias("accounts"), F.count("bought").alias("buyers")).withColumn(
        "buy_rate", F.col("buyers") / F.col("accounts"))


def upgrade_episodes(purchases: DataFrame) -> DataFrame:
    """``length`` in days and ``bought`` for every device upgrade of an account.

    An episode lasts until the account's first target purchase, else until the
    day before its next upgrade or the last day of the table.  Lines are
    reduced to one row per account and day before any window, so an account's
    window never exceeds the days of the history.
    """
    upgraded = F.coalesce(F.col("fin_upg_flag") == UPGRADE_FLAG, F.lit(False))
    target = F.coalesce((F.col("eqp_class_desc") == TARGET_CLASS)
                        & (F.col("sls_dist_chnl_type_cd") == TARGET_CHANNEL), F.lit(False))
    last_day = purchases.agg(F.max("pymnt_dt")).first()[0]
    days = purchases.where(upgraded | target).groupBy(*KEYS, "pymnt_dt").agg(
        F.max(upgraded).alias("upgraded"), F.max(target).alias("target"))
    later = Window.partitionBy(*KEYS).orderBy("pymnt_dt")
    from_here = later.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    after = later.rowsBetween(1, Window.unboundedFollowing)
    seen = days.withColumn("purchase", F.min(F.when(F.col("target"), F.col("pymnt_dt"))).over(from_here)).withColumn(
        "next_upgrade", F.min(F.when(F.col("upgraded"), F.col("pymnt_dt"))).over(after)).where("upgraded")
    bought = F.col("purchase").isNotNull() & (
        F.col("next_upgrade").isNull() | (F.col("purchase") < F.col("next_upgrade")))
    end = F.when(bought, F.col("purchase")).otherwise(
        F.coalesce(F.date_sub("next_upgrade", 1), F.lit(last_day).cast("date")))
    return seen.select(F.datediff(end, "pymnt_dt").alias("length"), bought.alias("bought"))


def bought_share_by_delay(episodes: DataFrame) -> DataFrame:
    """Share of upgrades followed by a purchase within each delay, counting unfinished ones while they last.

    The windows run over one row per length in days, which the length of the
    history bounds.
    """
    per_length = episodes.groupBy("length").agg(F.count("*").alias("n"), F.count_if("bought").alias("buyers"))
    at_risk = F.sum("n").over(Window.orderBy(F.desc("length")))
    bought = per_length.withColumn("at_risk", at_risk).where("buyers > 0")
    left = F.product(1 - F.col("buyers") / F.col("at_risk")).over(Window.orderBy("length"))
    return bought.select(F.col("length").alias("delay_days"), "at_risk", "buyers", (1 - left).alias("bought_share"))


def visit_history(visits: DataFrame, purchases: DataFrame, months: int = 24) -> DataFrame:
    """What each visit's customer had bought, over all accounts, in the months before the visit's day.

    A line counts once it is both paid and reported before that day.  Lines
    are summed per customer and pair of days, and visits reduced to customer
    and day, before the two meet: a busy customer costs at most the days of
    the history squared, however many lines and visits there are.
    """
    accessory = F.lower("eqp_class_desc") == TARGET_CLASS.lower()
    known_on = F.greatest("pymnt_dt", "rpt_mth")
    daily = purchases.where(accessory | (F.col("fin_upg_flag") == UPGRADE_FLAG)).groupBy(
        "cust_id", "pymnt_dt", known_on.alias("known_on")).agg(
        F.sum(F.when(accessory, F.col("item_price_amt"))).alias("revenue"),
        F.sum(F.when(accessory, F.col("net_sales"))).alias("units"),
        F.max(F.when(accessory, F.col("pymnt_dt"))).alias("accessory_on"),
        F.max(F.when(F.col("fin_upg_flag") == UPGRADE_FLAG, F.col("pymnt_dt"))).alias("upgrade_on"))
    visits = visits.select("obs_id", "cust_id", F.to_date("visit_ts").alias("day")).dropDuplicates(["obs_id"])
    days = visits.where("cust_id is not null").select("cust_id", "day").distinct()
    known = days.join(daily, "cust_id").where(
        (F.col("known_on") < F.col("day")) & (F.col("pymnt_dt") >= F.add_months("day", -months)))
    history = known.groupBy("cust_id", "day").agg(
        F.sum("revenue").alias("revenue"), F.sum("units").alias("units"),
        F.datediff("day", F.max("accessory_on")).alias("days_since_acc"),
        F.datediff("day", F.max("upgrade_on")).alias("days_since_upg"))
    return visits.join(history, ["cust_id", "day"], "left").select(
        "obs_id", F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("acc_revenue_2yr"),
        F.coalesce("units", F.lit(0)).cast("long").alias("acc_units_2yr"), "days_since_acc", "days_since_upg")


def fit_buy_rate_curve(scored: DataFrame) -> IsotonicRegressionModel:
    """The rising curve of ``bought`` over the score that fits best; each scored row weighs the same.

    Rows are reduced to one per score first, so ties cost nothing.
    """
    rates = scored.groupBy(F.col("orig_score_value").alias("features")).agg(
        F.avg(F.col("bought").cast("double")).alias("label"), F.count("*").cast("double").alias("weight"))
    if rates.isEmpty():
        raise ValueError("no scored months to learn buy rates from")
    return IsotonicRegression(weightCol="weight", predictionCol="expected_rate").fit(rates)
