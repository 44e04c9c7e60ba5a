"""Plan checks: filters reach the scans, no row-at-a-time Python, partition independence."""

from propel.plans import backtests, formula_reports, training_data
from propel.sources.tables import read_table
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_pushes_filters_and_prunes_columns(spark):
    d = data_dir("sf0.001")
    p, a, s = (read_table(spark, d, n) for n in ("purchases", "accounts", "account_snapshot"))
    scans = [l for l in _plan(training_data.training_set(p, a, s, "2024-06-01")).splitlines() if "FileScan" in l]
    purchase_scans = [l for l in scans if "purchases.parquet" in l]
    assert any("EqualTo(fin_upg_flag,Y)" in l for l in purchase_scans)
    # no purchase scan reads every column
    assert not any(all(c in l.split("ReadSchema:")[1] for c in ("net_sales", "fin_upg_flag", "item_price_amt"))
                   for l in purchase_scans)
    snap = [l for l in scans if "account_snapshot.parquet" in l]
    assert snap and all("EqualTo(rpt_mth,2024-05-01)" in l for l in snap)


def test_no_python_udf_in_relational_jobs(spark):
    d = data_dir("sf0.001")
    for df in (training_data.training_set_month(spark, d), formula_reports.score_table_formula(spark, d),
               backtests.model_auc_by_month(spark, d)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_results_do_not_depend_on_partitioning(spark):
    d = data_dir("odd")
    rows = []
    for n in (1, 7):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        rows.append(sorted(map(tuple, formula_reports.score_table_formula(spark, d).collect())))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert rows[0] == rows[1]
