"""Model jobs: persistence round trip, fit report laws, tuning mechanics."""

import tempfile
from propel.plans import modelling, scoring_data
from propel.sources import sinks
from tests.conftest import data_dir


def test_batch_scores_are_monotone(spark):
    d = data_dir("sf0.001")
    out = modelling.batch_score_publish(spark, d)
    rows = sorted((r["orig_score_value"], r["score_decile"], r["score_centile"]) for r in out.collect())
    assert all(a[1] <= b[1] and a[2] <= b[2] for a, b in zip(rows, rows[1:]))
    assert all(0.0 <= r[0] <= 1.0 for r in rows)
    assert out.select("cust_id", "acct_num").distinct().count() == out.count()


def test_scoring_reads_the_published_feature_table(spark):
    d = data_dir("sf0.001")
    full = scoring_data.publish_scoring_features(spark, d, table="features_for_test")
    few = sinks.replace_table(full.where("acct_num % 3 = 0"), "few_features_for_test")
    out = modelling.score_feature_table(spark, d, "few_features_for_test", "few_scores_for_test")
    keys = lambda df: sorted(map(tuple, df.select("cust_id", "acct_num").collect()))
    assert 0 < few.count() < full.count()
    assert keys(out) == keys(few) == keys(spark.table("few_scores_for_test"))


def test_evaluation_covers_a_month_the_model_has_not_seen(spark):
    d = data_dir("sf0.001")
    report = {(r["split"], r["section"], r["name"], r["class_label"]): r["value"]
              for r in modelling.model_evaluation_report(spark, d).collect()}
    model = modelling.load_model(spark, modelling.model_path(spark, "accessory_gbt_202405"))
    for split, month in (("train", "2024-05-01"), ("unseen", "2024-06-01")):
        rows = modelling.score_labelled(model, modelling.training_rows(spark, d, month)).collect()
        buyers, others = ([r["prob"] for r in rows if r["label"] == k] for k in (1, 0))
        found = sum(r["pred"] == 1 and r["label"] == 1 for r in rows)
        assert report[split, "classification", "support", "1"] == len(buyers)
        assert abs(report[split, "classification", "recall", "1"] - found / len(buyers)) < 1e-9
        wins = sum((b > o) + (b == o) / 2 for b in buyers for o in others)
        assert abs(report[split, "ranking", "auc", None] - wins / len(buyers) / len(others)) < 1e-9
