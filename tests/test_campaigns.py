"""Jobs on published scores and purchase history against SQL and plain restatements."""

import datetime as dt

import numpy as np
import pytest

from propel.operators import campaigns
from propel.plans import campaigns as jobs
from tests.conftest import data_dir
from tests.oracle import assert_same, duckdb_rows

LEARNT_SQL = """
SELECT s.orig_score_value, count(b.cust_id)::DOUBLE AS buyers, count(*)::DOUBLE AS n
FROM (SELECT DISTINCT * FROM score_history) s LEFT JOIN (
  SELECT DISTINCT rpt_mth, cust_id, acct_num FROM purchases
  WHERE eqp_class_desc = 'Accessories' AND sls_dist_chnl_type_cd = 'N' AND date_trunc('month', pymnt_dt) = rpt_mth) b
  ON b.rpt_mth = date_trunc('month', s.rpt_mth) AND b.cust_id = s.cust_id AND b.acct_num = s.acct_num
WHERE s.score_model_id = 'PM0412' AND s.rpt_mth BETWEEN DATE '2024-01-31' AND DATE '2024-05-31'
GROUP BY 1 ORDER BY 1
"""


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", ["campaign_contact_list", "champion_challenger_overlap", "upgrade_to_accessory_delay",
                                  "visit_history_features"])
def test_job_matches_reference_sql(spark, name, sample):
    d = data_dir(sample)
    assert_same(getattr(jobs, name)(spark, d), d, getattr(jobs, name.upper() + "_SQL"))


def test_contact_ranks_over_several_slices(spark, monkeypatch):
    monkeypatch.setattr("propel.operators.ranking.SLICE_TARGET", 7)
    rows = [(i * 37 % 101, i, None, (i % 5) / 4) for i in range(100)]
    customers = spark.createDataFrame(rows, "cust_id long, acct_num long, area_cd string, orig_score_value double")
    got = [r.cust_id for r in campaigns.with_contact_rank(customers).orderBy("contact_rank").collect()]
    assert got == [r[0] for r in sorted(rows, key=lambda r: (-r[3], r[0]))]


def pooled(values, weights):
    """Neighbouring blocks are merged until none is above the next."""
    blocks = []
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            (a, m, i), (b, n, j) = blocks[-2:]
            blocks[-2:] = [[(a * m + b * n) / (m + n), m + n, i + j]]
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01", "odd"])
def test_expected_rates_equal_pooled_neighbours(spark, sample):
    d = data_dir(sample)
    score, buyers, n = np.array(duckdb_rows(d, LEARNT_SQL)[1]).T
    curve = pooled(buyers / n, n)
    assert np.isclose((curve * n).sum(), buyers.sum())
    got = jobs.score_recalibration(spark, d).toPandas()
    assert len(got) and not got.duplicated().any()
    assert np.allclose(got.expected_rate, np.interp(got.orig_score_value, score, curve), atol=1e-9)


def test_no_months_to_learn_from(spark):
    with pytest.raises(ValueError):
        jobs.score_recalibration(spark, data_dir("sf0.001"), month=dt.date(1990, 1, 31))
