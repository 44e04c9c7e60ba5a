"""Publishing rules: refuse to overwrite, partition-scoped reloads, compaction, streams."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from propel.plans import training_data
from propel.sources import ingest
from propel.sources.sinks import OutputExists
from propel.sources.tables import SchemaMismatch, read_table
from propel.streaming import purchases as stream
from tests.conftest import data_dir
from tests.oracle import assert_same
from propel.plans.ingest import PURCHASES_INGEST_VALIDATED_SQL


def test_training_set_refuses_to_overwrite(spark):
    out = tempfile.mkdtemp(prefix="ts-")
    d = data_dir("sf0.001")
    first = training_data.build_training_set(spark, d, out_root=out).count()
    with pytest.raises(OutputExists):
        training_data.build_training_set(spark, d, out_root=out)
    assert training_data.build_training_set(spark, d, out_root=out, replace=True).count() == first


def test_score_partition_reload_touches_only_its_partition(spark):
    out = tempfile.mkdtemp(prefix="sh-")
    d = data_dir("sf0.001")
    scores = read_table(spark, d, "score_history")
    ingest.load_score_history(spark, d, out_root=out)
    table = lambda: spark.read.parquet(os.path.join(out, "score_history"))
    before = table().groupBy("rpt_mth", "score_model_id").count().collect()
    one = scores.where((F.col("rpt_mth") == "2024-06-30") & (F.col("score_model_id") == "PM0412"))
    ingest.load_score_history(spark, d, out_root=out, rows=one)
    assert sorted(before) == sorted(table().groupBy("rpt_mth", "score_model_id").count().collect())
    changed = one.limit(5)
    ingest.load_score_history(spark, d, out_root=out, rows=changed)
    after = {(r[0], r[1]): r[2] for r in table().groupBy("rpt_mth", "score_model_id").count().collect()}
    for r in before:
        key = (r[0], r[1])
        assert after[key] == (5 if key == (changed.first()["rpt_mth"], "PM0412") else r[2])


def test_strict_read_rejects_other_schema(spark):
    folder = tempfile.mkdtemp(prefix="bad-")
    spark.createDataFrame([(1, "x")], "cust_id int, acct_num string").write.parquet(os.path.join(folder, "purchases.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "purchases", strict=True)


def test_ingest_law_pass_plus_quarantine_is_input(spark):
    d = data_dir("odd")
    tagged = ingest.purchase_checks(read_table(spark, d, "purchases"), read_table(spark, d, "accounts"))
    total = read_table(spark, d, "purchases").count()
    assert tagged.count() == total
    assert tagged.where("reason IS NULL").count() + tagged.where("reason IS NOT NULL").count() == total


def test_compaction_leaves_few_files_per_month(spark):
    out = tempfile.mkdtemp(prefix="cmp-")
    d = data_dir("sf0.01")
    df = ingest.compact_purchases(spark, d, out_root=out)
    assert df.count() == read_table(spark, d, "purchases").count()
    root = os.path.join(out, "purchases_compacted")
    for month in os.listdir(root):
        if month.startswith("rpt_mth="):
            files = [f for f in os.listdir(os.path.join(root, month)) if f.endswith(".parquet")]
            assert 1 <= len(files) <= 2


def _landing(spark, d, root):
    """Lay the purchase table out as files delivered in two waves."""
    staging = os.path.join(root, "staging")
    (read_table(spark, d, "purchases").withColumn("_w", F.pmod(F.hash("cust_id", "pymnt_dt"), F.lit(2)))
     .repartition(6).write.partitionBy("_w").parquet(staging))
    landing = os.path.join(root, "landing")
    os.makedirs(landing)

    def land(w):
        src = os.path.join(staging, f"_w={w}")
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), os.path.join(landing, f"w{w}-{f}"))
    return landing, land


def test_stream_ingest_resumes_without_loss_or_repeats(spark):
    d = data_dir("odd")
    root = tempfile.mkdtemp(prefix="stream-")
    landing, land = _landing(spark, d, root)
    accounts = read_table(spark, d, "accounts")
    for w in (0, 1):
        land(w)
        stream.await_all(stream.start_purchase_ingest(
            spark, landing, accounts, os.path.join(root, "clean"), os.path.join(root, "q"),
            os.path.join(root, "ckpt"), max_files_per_trigger=2))
    # A rerun with nothing new adds nothing.
    stream.await_all(stream.start_purchase_ingest(
        spark, landing, accounts, os.path.join(root, "clean"), os.path.join(root, "q"), os.path.join(root, "ckpt")))
    assert_same(stream.read_clean_purchases(spark, os.path.join(root, "clean")), d, PURCHASES_INGEST_VALIDATED_SQL)


def test_streamed_lines_are_not_shuffled_to_find_unknown_accounts(spark):
    paid, reported = "DATE'2024-05-03' AS pymnt_dt", "DATE'2024-05-01' AS rpt_mth"
    accounts = spark.range(50_000).selectExpr("id AS cust_id", "id % 7 AS acct_num")
    lines = spark.range(50_000).selectExpr("id AS cust_id", "id % 7 AS acct_num", paid, reported).unionByName(spark.sql(
        f"SELECT 1L AS cust_id, 9L AS acct_num, {paid}, {reported} UNION ALL SELECT 1L, 9L, DATE'2024-05-03', DATE'2024-05-01' "
        "UNION ALL SELECT NULL, 1L, DATE'2024-05-03', DATE'2024-05-01' UNION ALL SELECT 2L, 2L, DATE'2024-05-03', DATE'2024-04-01'"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        unknown = ingest.unknown_accounts(lines, ingest.known_accounts(accounts)).persist()
        assert unknown.count() == 1
        tagged = ingest.purchase_checks(lines, accounts, unknown)
        plan = tagged._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan.split("InMemoryRelation")[0]
        count = lambda df: sorted(map(tuple, df.groupBy("reason").count().collect()), key=str)
        assert count(tagged) == count(ingest.purchase_checks(lines, accounts))
        assert dict(count(tagged)) == {None: 50_000, "unknown_account": 3, "reported_before_payment_month": 1}
        unknown.unpersist()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_target_stream_updates_months(spark):
    d = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="tstream-")
    landing, land = _landing(spark, d, root)
    for w in (0, 1):
        land(w)
        stream.await_all(stream.start_monthly_target(spark, landing, os.path.join(root, "out"),
                                                     os.path.join(root, "ckpt"), max_files_per_trigger=2))
    got = stream.read_monthly_targets(spark, os.path.join(root, "out")).where("target_mth = DATE'2024-06-01'")
    assert_same(got.drop("target_mth"), d, training_data.MONTHLY_TARGET_SQL)


def test_backfill_resumes_without_duplicates(spark):
    import datetime as dt

    out = tempfile.mkdtemp(prefix="bf-")
    d = data_dir("sf0.001")
    training_data.backfill_training_sets(spark, d, first=dt.date(2023, 7, 1), last=dt.date(2023, 12, 1), out_root=out)
    resumed = training_data.backfill_training_sets(spark, d, out_root=out)
    fresh = training_data.backfill_training_sets(spark, d, out_root=tempfile.mkdtemp(prefix="bf2-"), resume=False)
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, fresh.collect()))
    assert resumed.count() == resumed.select("rpt_mth", "cust_id", "acct_num").distinct().count()


def test_backfill_derives_the_cohorts_once(spark):
    import datetime as dt

    inputs = [read_table(spark, data_dir("sf0.001"), name) for name in training_data.INPUTS]
    table = training_data.training_sets(*inputs, [dt.date(2024, 5, 1), dt.date(2024, 6, 1)])
    assert "acct_term_dt" not in table._jdf.queryExecution().optimizedPlan().toString()


def test_scoring_features_are_zlib_orc(spark):
    from propel.plans import scoring_data
    from propel.sources.sinks import table_location

    scoring_data.publish_scoring_features(spark, data_dir("sf0.001"), table="sf_orc_check")
    files = [f for f in os.listdir(table_location(spark, "sf_orc_check").replace("file:", "")) if f.endswith(".orc")]
    assert files and all(f.endswith(".zlib.orc") for f in files) and len(files) <= 2
