"""Splits, folds, nearest neighbours and SMOTE against brute force."""

import numpy as np
import pytest

from propel.operators import sampling
from propel.operators.sampling import NoMinorityRows


def test_folds_balanced_within_class(spark):
    rows = [(i, int(i % 3 == 0)) for i in range(503)]
    df = spark.createDataFrame(rows, "id long, flag int")
    out = sampling.stratified_folds(df, "flag", "id", k=5, seed=1)
    sizes = out.groupBy("flag", "fold").count().collect()
    for flag in (0, 1):
        s = [r["count"] for r in sizes if r["flag"] == flag]
        assert len(s) == 5 and max(s) - min(s) <= 1
    assert out.count() == 503


def test_split_is_independent_of_partitioning(spark):
    df = spark.createDataFrame([(i,) for i in range(1000)], "id long")
    a = {r["id"]: r["t"] for r in df.repartition(1).select("id", sampling.holdout_flag("id").alias("t")).collect()}
    b = {r["id"]: r["t"] for r in df.repartition(7).select("id", sampling.holdout_flag("id").alias("t")).collect()}
    assert a == b and 200 < sum(a.values()) < 400


def test_smote_counts_and_segments(spark):
    rng = np.random.default_rng(11)
    rows = [(i, 0, float(v[0]), float(v[1])) for i, v in enumerate(rng.normal(size=(60, 2)))]
    rows += [(100 + i, 1, float(v[0]), float(v[1])) for i, v in enumerate(rng.normal(2, 1, size=(13, 2)))]
    df = spark.createDataFrame(rows, "id long, flag int, a double, b double")
    out = sampling.smote(df, "flag", "id", ["a", "b"], k=5)
    synth = out.where("synthetic").collect()
    assert len(synth) == 60 - 13
    assert out.where("NOT synthetic").count() == len(rows)
    pos = np.array([[r[2], r[3]] for r in rows if r[1] == 1])
    for s in synth:
        p = np.array([s["a"], s["b"]])
        # each synthetic row lies on a segment between two buyers
        ok = False
        for i in range(len(pos)):
            for j in range(len(pos)):
                if i == j:
                    continue
                d = pos[j] - pos[i]
                u = float(np.dot(p - pos[i], d) / np.dot(d, d))
                if -1e-9 <= u <= 1 + 1e-9 and np.allclose(pos[i] + u * d, p, atol=1e-9):
                    ok = True
        assert ok and s["id"] is None and s["flag"] == 1


def test_smote_without_buyers_is_an_error(spark):
    df = spark.createDataFrame([(1, 0, 1.0)], "id long, flag int, a double")
    with pytest.raises(NoMinorityRows):
        sampling.smote(df, "flag", "id", ["a"])
