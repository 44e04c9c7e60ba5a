"""Hand-sized cases for the rules that are easy to get subtly wrong."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from propel.operators import cohorts, features, metrics, ranking
from propel.operators.preprocess import (EmptyColumnError, MaxFillImputer, MedianImputer, MissingCategoryFiller,
                                         TargetRateEncoder)
from propel.operators.sampling import NoMinorityRows, oversample_minority
from propel.sources.tables import ACCOUNTS, PURCHASES, ACCOUNT_SNAPSHOT

D = dt.date
M = D(2024, 6, 1)


def purchases(spark, rows):
    full = [tuple(list(r) + [None] * (9 - len(r))) for r in rows]
    return spark.createDataFrame(full, PURCHASES)


def accounts(spark, rows):
    return spark.createDataFrame(rows, ACCOUNTS)


def test_quantile_buckets_of_1_to_100(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 101)], "p double")
    sizes = {r["d"]: r["count"] for r in ranking.quantile_bucket(df, "p", 10, "d").groupBy("d").count().collect()}
    assert [sizes[float(k)] for k in range(1, 11)] == [9, 10, 10, 10, 10, 10, 10, 10, 10, 11]


def test_constant_score_lands_in_second_bucket(spark):
    df = spark.createDataFrame([(0.5,)] * 37, "p double")
    out = ranking.quantile_bucket(ranking.quantile_bucket(df, "p", 10, "d"), "p", 100, "c")
    out = out.withColumn("flag", ranking.high_score_flag("c"))
    assert {(r["d"], r["c"], r["flag"]) for r in out.collect()} == {(2.0, 2.0, "N")}


def test_high_score_cutoff_is_strict(spark):
    df = spark.createDataFrame([(75.0,), (76.0,)], "c double")
    assert [r[0] for r in df.select(ranking.high_score_flag("c")).orderBy("c").collect()] == ["N", "Y"]


def test_cut_rank_uses_double_arithmetic(spark):
    # ceil((7 / 100) * 100) is 8 in doubles, not 7: the cut is the 8th value.
    df = spark.createDataFrame([(float(i),) for i in range(1, 101)], "p double")
    cuts, n = ranking.exact_cuts(df, "p", 100)
    assert n == 100 and cuts[6] == float(math.ceil((7 / 100) * 100))


def test_values_at_ranks_with_heavy_ties(spark):
    # A value held by a third of the rows is one distinct value with a count.
    vals = [1.0] * 50 + [float(i) for i in range(2, 102)]
    df = spark.createDataFrame([(v,) for v in vals], "p double")
    at = ranking.values_at_ranks(df, "p", [1, 50, 51, 150])
    s = sorted(vals)
    assert at == {1: s[0], 50: s[49], 51: s[50], 150: s[149]}


def test_running_totals_across_many_slices(spark, monkeypatch):
    monkeypatch.setattr(ranking, "SLICE_TARGET", 7)
    rows = [(g, float(v), 1) for g in ("a", "b") for v in range(60)]
    df = spark.createDataFrame(rows, "g string, v double, n int")
    out = {(r["g"], r["v"]): r["n_below"] for r in ranking.running_totals(df, ["g"], "v", ["n"]).collect()}
    assert all(out[(g, float(v))] == v for g in ("a", "b") for v in range(60))


def test_auc_matches_pair_count_with_ties(spark):
    rows = [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1), (0, 0.9), (1, 0.3)]
    df = spark.createDataFrame(rows, "label int, s double")
    got = metrics.auc(df, "label", "s").first()["auc"]
    pos = [s for l, s in rows if l == 1]
    neg = [s for l, s in rows if l == 0]
    want = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg) / (len(pos) * len(neg))
    assert math.isclose(got, want)


def test_auc_null_when_one_class(spark):
    df = spark.createDataFrame([(1, 0.2), (1, 0.4)], "label int, s double")
    assert metrics.auc(df, "label", "s").first()["auc"] is None


def test_termination_and_establishment_boundaries(spark):
    acc = accounts(spark, [
        (1, 1, "V", "A1", "A", D(2020, 1, 1), D(2024, 5, 30)),   # terminated 30 May: out
        (2, 1, "V", "A1", "A", D(2020, 1, 1), D(2024, 5, 31)),   # 31 May is not after 31 May: out
        (3, 1, "V", "A1", "A", D(2020, 1, 1), D(2024, 6, 1)),    # 1 June: in
        (4, 1, "V", "A1", "A", D(2020, 1, 1), None),             # open: in
        (5, 1, "V", "A1", "A", D(2024, 6, 1), None),             # established on the run date: out
        (6, 1, "v", "A1", "A", D(2020, 1, 1), None),             # lower-case system: in
        (7, 1, " V", "A1", "A", D(2020, 1, 1), None),            # leading blank: out
        (8, 1, "V", "A1", "a", D(2020, 1, 1), None),             # lower-case status: out
    ])
    got = sorted(r["cust_id"] for r in cohorts.scoring_population(acc, M).collect())
    assert got == [3, 4, 6]


def test_history_window_late_rows_and_case(spark):
    acc = accounts(spark, [(1, 1, "V", "A", "A", D(2020, 1, 1), None)])
    rows = [
        (1, 1, D(2024, 6, 3), M, "Y", "Phone", "N", 100, 1),                       # upgrade
        (1, 1, D(2022, 6, 1), D(2022, 6, 1), "N", "Accessories", "N", 10, 1),      # first day of window: in
        (1, 1, D(2022, 5, 31), D(2022, 5, 1), "N", "Accessories", "N", 20, 1),     # day before: out
        (1, 1, D(2024, 5, 20), M, "N", "ACCESSORIES", "N", 40, 1),                 # reported in M: out
        (1, 1, D(2024, 5, 21), D(2024, 5, 1), "N", "ACCESSORIES", "N", 80, 1),     # case-blind: in
        (1, 1, D(2024, 6, 3), M, "N", "Accessories", "N", 160, 1),                 # in M: out
    ]
    p = purchases(spark, [(a, b, c, d, e, f, g, F_dec(h), i) for a, b, c, d, e, f, g, h, i in rows])
    base = cohorts.upgrade_cohort(p, acc, M)
    out = features.trailing_accessory_features(base, p, M).first()
    assert float(out["rev_last_2yr_purchase"]) == 90.0 and out["tot_accssry_purchase"] == 2


def F_dec(x):
    import decimal
    return None if x is None else decimal.Decimal(x).quantize(decimal.Decimal("0.01"))


def test_returns_drop_channel_and_best_channel_wins(spark):
    acc = accounts(spark, [(1, 1, "V", "A", "A", D(2020, 1, 1), None)])
    rows = [
        (1, 1, D(2024, 6, 3), M, "Y", "Phone", "N", F_dec(1), 1),
        (1, 1, D(2024, 1, 5), D(2024, 1, 1), "N", "Accessories", "R", F_dec(500), 1),
        (1, 1, D(2024, 1, 6), D(2024, 1, 1), "N", "Accessories", "R", F_dec(-500), -1),  # R nets to 0: dropped
        (1, 1, D(2024, 1, 7), D(2024, 1, 1), "N", "Accessories", "A", F_dec(30), 1),
        (1, 1, D(2024, 1, 8), D(2024, 1, 1), "N", "Accessories", None, F_dec(30), 2),     # tie, NULL channel last
    ]
    p = purchases(spark, rows)
    base = cohorts.upgrade_cohort(p, acc, M)
    out = features.trailing_accessory_features(base, p, M).first()
    assert float(out["rev_last_2yr_purchase"]) == 30.0 and out["tot_accssry_purchase"] == 1


def test_hidden_same_day_label(spark):
    acc = accounts(spark, [(1, 1, "V", "A", "A", D(2020, 1, 1), None)])
    rows = [
        (1, 1, D(2024, 6, 5), M, "Y", "Phone", "N", F_dec(1), 1),
        (1, 1, D(2024, 6, 5), M, "N", "Accessories", "N", F_dec(1), 1),
        (1, 1, D(2024, 6, 20), M, "N", "Accessories", "N", F_dec(1), 1),
    ]
    p = purchases(spark, rows)
    base = cohorts.upgrade_cohort(p, acc, M)
    target = cohorts.monthly_target(p, M)
    assert features.label_same_day(base, target).first()["acc_flag"] is None
    assert features.label_same_day(base, target, same_day=False).first()["acc_flag"] == 1


def test_snapshot_restatement_and_missing_snapshot(spark):
    snap = spark.createDataFrame([
        (1, 1, D(2024, 5, 1), D(2024, 5, 1), 2, None, 10),
        (1, 1, D(2024, 5, 1), D(2024, 5, 1), 3, None, 5),   # more lines wins
        (2, 1, D(2024, 5, 1), None, 9, 9, 9),               # outside the base month: ignored
    ], ACCOUNT_SNAPSHOT)
    base = spark.createDataFrame([(1, 1), (2, 1)], "cust_id bigint, acct_num bigint")
    out = {r["cust_id"]: r for r in features.snapshot_features(base, snap, M).collect()}
    assert set(out) == {1}
    assert (out[1]["total_lines_on_acct"], out[1]["acct_active_loan_cnt"], out[1]["acct_tenure_mths"]) == (3, 0, 5)


def test_max_fill_is_frozen_from_training(spark):
    train = spark.createDataFrame([(9.0,), (3.0,), (None,), (float("nan"),)], "r double")
    model = MaxFillImputer(inputCols=["r"]).fit(train)
    score = spark.createDataFrame([(50.0,), (None,)], "r double")
    assert [r[0] for r in model.transform(score).collect()] == [50.0, 9.0]


def test_all_null_column_is_an_error(spark):
    with pytest.raises(EmptyColumnError):
        MaxFillImputer(inputCols=["r"]).fit(spark.createDataFrame([(None,)], "r double"))


def test_exact_median_even_count(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    model = MedianImputer(inputCols=["x"]).fit(df)
    assert model.fill_values() == {"x": 2.5}


def test_string_index_unseen_and_null(spark):
    from pyspark.ml.feature import StringIndexer

    train = spark.createDataFrame([("b",), ("b",), ("c",), ("a",)], "c string")
    model = StringIndexer(inputCol="c", outputCol="i", handleInvalid="keep").fit(train)
    score = spark.createDataFrame([("a",), ("z",), (None,)], "c string")
    assert [r["i"] for r in model.transform(score).collect()] == [1.0, 3.0, 3.0]


def test_fixed_bins(spark):
    from pyspark.ml.feature import Bucketizer
    from propel.operators.preprocess import FREQUENCY_SPLITS

    df = spark.createDataFrame([(v,) for v in [-1.0, 0.0, 0.5, 1.0, 2.0, 9.0, float("nan"), None]], "x double")
    b = Bucketizer(splits=FREQUENCY_SPLITS, inputCol="x", outputCol="b", handleInvalid="keep")
    assert [r["b"] for r in b.transform(df).collect()] == [0.0, 1.0, 1.0, 2.0, 3.0, 3.0, 4.0, None]


def test_target_rate_encoding_unseen_gets_overall_rate(spark):
    # Made-up visit categories for the test.
    train = spark.createDataFrame([("a", 1), ("a", 0), ("b", 1), (None, 0)], "c string, y int")
    filled = MissingCategoryFiller(inputCols=["c"]).transform(train)
    model = TargetRateEncoder(inputCols=["c"], labelCol="y").fit(filled)
    test = spark.createDataFrame([("a",), ("b",), ("missing",), ("zz",)], "c string")
    assert [r["c"] for r in model.transform(test).collect()] == [0.5, 1.0, 0.0, 0.5]


def test_rates_of_a_million_categories_are_saved_and_joined(spark, tmp_path):
    from propel.operators.preprocess import TargetRateModel

    rows = spark.range(1_000_000).select(F.col("id"), F.concat(F.lit("c"), "id").alias("a"), (F.col("id") % 4).cast("string").alias("b"),
                                         (F.col("id") % 4 == 0).cast("int").alias("y"))
    TargetRateEncoder(inputCols=["a", "b"], outputCols=["b", "rate"], labelCol="y").fit(rows).save(str(tmp_path / "m"))
    scored = TargetRateModel.load(str(tmp_path / "m")).transform(rows)
    assert scored.columns == ["id", "a", "b", "y", "rate"]
    assert scored.agg(F.count("*"), F.count_if((F.col("b") != F.col("y")) | (F.col("rate") != F.col("y")))).first() == (1_000_000, 0)


def test_threshold_tie_counts_as_buyer(spark):
    from propel.functions.columns import threshold_class

    df = spark.createDataFrame([(0.5,), (0.4999,)], "p double")
    assert [r[0] for r in df.select(threshold_class("p")).collect()] == [1, 0]


def test_oversampling_needs_positives(spark):
    df = spark.createDataFrame([(0.0,), (0.0,)], "label double")
    with pytest.raises(NoMinorityRows):
        oversample_minority(df, "label")


def test_oversampling_keeps_every_negative(spark):
    rows = [(i, 0.0) for i in range(400)] + [(1000 + i, 1.0) for i in range(20)]
    df = spark.createDataFrame(rows, "id long, label double")
    out = oversample_minority(df, "label")
    neg = sorted(r["id"] for r in out.where("label = 0").collect())
    pos = out.where("label = 1")
    assert neg == list(range(400))
    assert abs(pos.count() - 400) <= 4 * math.sqrt(400)
    assert pos.join(df, ["id", "label"], "left_anti").count() == 0


def test_key_collision_counts_two_accounts(spark):
    from propel.operators.audits import distinct_account_count

    df = spark.createDataFrame([(1, 23), (12, 3)], "cust_id bigint, acct_num bigint")
    r = distinct_account_count({"t": df}).first()
    assert (r["distinct_accounts"], r["glued_keys"]) == (2, 1)


def test_customer_only_snapshot_join_takes_lowest_account(spark):
    snap = spark.createDataFrame([
        (1, 2, D(2024, 5, 1), D(2024, 5, 1), 4, 1, 10),
        (1, 3, D(2024, 5, 1), D(2024, 5, 1), 7, 2, 20),
    ], ACCOUNT_SNAPSHOT)
    base = spark.createDataFrame([(1, 3), (1, 9)], "cust_id bigint, acct_num bigint")
    own = {r["acct_num"]: r["total_lines_on_acct"] for r in features.snapshot_features(base, snap, M).collect()}
    cust = {r["acct_num"]: r["total_lines_on_acct"]
            for r in features.snapshot_features(base, snap, M, on=("cust_id",)).collect()}
    assert own == {3: 7} and cust == {3: 4, 9: 4}


def test_parameterized_sql_matches_dataframe_jobs(spark):
    from propel.plans import sql_api, training_data
    from tests.conftest import data_dir

    d = data_dir("odd")
    for sql_df, df in ((sql_api.monthly_target_sql(spark, d, "2024-06-01"), training_data.monthly_target(spark, d)),
                       (sql_api.upgrade_cohort_sql(spark, d, "2024-06-01"), training_data.upgrade_cohort(spark, d))):
        assert sorted(map(tuple, sql_df.collect())) == sorted(map(tuple, df.collect()))


def test_price_text_ends_with_the_price(spark):
    from propel.functions.columns import parse_price

    texts = ["12", "12\n", " 1,299.00 ", "12\n\n", "", "N/A"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, price string")
    assert [r.p for r in rows.orderBy("i").select(parse_price("price").alias("p")).collect()] == [12.0, None, 1299.0, None, None, None]


def test_running_totals_keep_groups_without_a_name(spark):
    rows = spark.createDataFrame([(None, 1.0, 2), (None, 2.0, 3), ("a", 1.0, 5)], "g string, v double, n long")
    got = ranking.running_totals(rows, ["g"], "v", ["n"]).collect()
    assert sorted((str(r.g), r.v, r.n_below) for r in got) == [("None", 1.0, 0), ("None", 2.0, 2), ("a", 1.0, 0)]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


LINE = (1, 2, dt.date(2024, 6, 3), dt.date(2024, 6, 1), "Y", "Accessories", "N", None, 1)


def test_account_level_tables_are_merged_not_broadcast(spark):
    from propel.plans.training_data import training_sets

    month = dt.date(2024, 6, 1)
    purchases = spark.createDataFrame([LINE], PURCHASES)
    accounts = spark.createDataFrame([(1, 2, "V", "A1", "A", dt.date(2020, 1, 1), None)], ACCOUNTS)
    snapshot = spark.createDataFrame([(1, 2, dt.date(2024, 5, 1), dt.date(2024, 5, 1), 3, 1, 9)], ACCOUNT_SNAPSHOT)
    table = training_sets(purchases, accounts, snapshot, [month])
    assert "SortMergeJoin" in plan_of(table) and "BroadcastHashJoin" not in plan_of(table)
    assert [tuple(r) for r in table.collect()] == [(month, 1, 2, 1, 3, 1, 9, 0, 0)]


def test_lines_are_dealt_out_before_they_are_counted(spark):
    from propel.operators import audits

    audit = audits.duplicate_line_audit(spark.createDataFrame([LINE, LINE, (2, *LINE[1:])], PURCHASES))
    # Nothing is counted below the lowest exchange.
    plan = plan_of(audit)
    assert "HashAggregate" not in plan[plan.rindex("Exchange hashpartitioning"):]
    assert [tuple(r) for r in audit.collect()] == [(dt.date(2024, 6, 1), 3, 2, 1)]
