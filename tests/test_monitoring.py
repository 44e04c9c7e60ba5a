"""Monitoring jobs against brute-force pandas versions."""

import datetime as dt
import math

import numpy as np

from propel.plans import monitoring
from propel.plans.training_data import training_sets
from propel.functions.dates import month_starts
from propel.sources.tables import SCHEMAS, SCORE_HISTORY, read_table
from tests.conftest import data_dir
from tests.oracle import assert_same


def test_score_coverage_matches_sql(spark):
    d = data_dir("odd")
    assert_same(monitoring.score_coverage_check(spark, d), d, monitoring.SCORE_COVERAGE_CHECK_SQL)


def test_feature_drift_matches_brute_force(spark):
    d = data_dir("sf0.01")
    months = month_starts("2023-07-01", "2024-06-01")
    p, a, s = (read_table(spark, d, n) for n in ("purchases", "accounts", "account_snapshot"))
    pdf = training_sets(p, a, s, months).toPandas()
    got = {(r["feature"], r["rpt_mth"]): r["psi"] for r in monitoring.training_feature_drift(spark, d).collect()}
    expected = {}
    for f in monitoring.DRIFT_FEATURES:
        v = np.sort(pdf[f].astype(float).to_numpy())
        n = len(v)
        cuts = sorted({v[math.ceil((i / 10) * n) - 1] for i in range(1, 10)})
        bins = np.searchsorted(np.array(cuts), pdf[f].astype(float).to_numpy(), side="right")
        frame = pdf.assign(_b=bins)
        present = sorted(set(bins))
        share = {}
        for m, g in frame.groupby("rpt_mth"):
            share[m] = {b: max((g["_b"] == b).sum() / len(g), 1e-4) for b in present}
        for m in share:
            prev = [x for x in share if (x.year * 12 + x.month) == (m.year * 12 + m.month) - 1]
            if prev:
                q = share[prev[0]]
                expected[(f, m)] = sum((share[m][b] - q[b]) * math.log(share[m][b] / q[b]) for b in present)
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-12), k


def test_populations_are_not_broadcast(spark, tmp_path):
    account = (1, 2, "V", "A1", "A", dt.date(2020, 1, 1), None)
    score = {"cust_id": 1, "acct_num": 2, "rpt_mth": dt.date(2024, 6, 30), "score_model_id": "M"}
    for name, rows in (("accounts", [account]), ("score_history", [tuple(score.get(c) for c in SCORE_HISTORY.names)])):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    coverage = monitoring.score_coverage_check(spark, str(tmp_path))
    assert "SortMergeJoin" in coverage._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in coverage.collect()] == [("M", dt.date(2024, 6, 30), 1, 1, 1, 1.0, 0)]
