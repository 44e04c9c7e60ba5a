"""Jobs run again in the same folder on changed input give what a fresh folder gives."""

import datetime as dt
import shutil
from pathlib import Path

import pytest
from propel.plans import formula_reports, training_data
from propel.sources import ingest, sinks
from pyspark.sql import functions as F
from tests.conftest import data_dir


def changed_copy(spark, tmp_path, **changes):
    """The smallest sample with some tables replaced."""
    folder = tmp_path / "changed"
    folder.mkdir()
    for path in Path(data_dir("sf0.001")).glob("*.parquet"):
        if path.stem not in changes:
            shutil.copyfile(path, folder / path.name)
    for name, change in changes.items():
        change(spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def rows(df):
    return sorted(map(str, df.collect()))


def test_a_month_without_lines_leaves_the_backfill(spark, tmp_path):
    months = dict(first=dt.date(2024, 3, 1), last=dt.date(2024, 4, 1), resume=False)
    source = changed_copy(spark, tmp_path, purchases=lambda p: p.where("rpt_mth != date'2024-03-01'"))
    again, fresh = str(tmp_path / "again"), str(tmp_path / "fresh")
    before = training_data.backfill_training_sets(spark, data_dir("sf0.001"), out_root=again, **months)
    assert before.where("rpt_mth = date'2024-03-01'").count() > 0
    got = rows(training_data.backfill_training_sets(spark, source, out_root=again, **months))
    assert got == rows(training_data.backfill_training_sets(spark, source, out_root=fresh, **months))


def test_a_resumed_backfill_redoes_months_of_changed_input(spark, tmp_path):
    months = dict(first=dt.date(2024, 4, 1), last=dt.date(2024, 4, 1), out_root=str(tmp_path / "out"))
    before = rows(training_data.backfill_training_sets(spark, data_dir("sf0.001"), **months))
    source = changed_copy(spark, tmp_path, purchases=lambda p: p.where("acct_num % 2 = 0"))
    after = rows(training_data.backfill_training_sets(spark, source, **months))
    assert 0 < len(after) < len(before)
    written = sorted((tmp_path / "out").rglob("*.parquet"))
    assert rows(training_data.backfill_training_sets(spark, source, **months)) == after
    assert sorted((tmp_path / "out").rglob("*.parquet")) == written


def test_mended_lines_leave_the_quarantine(spark, tmp_path):
    out = str(tmp_path / "out")
    ingest.ingest_purchases(spark, data_dir("sf0.001"), out)
    assert spark.read.parquet(f"{out}/purchases_quarantine").count() > 0
    source = changed_copy(spark, tmp_path, purchases=lambda p: p.where("acct_num != 9 and rpt_mth >= trunc(pymnt_dt, 'month')"))
    clean = ingest.ingest_purchases(spark, source, out).count()
    left = spark.read.parquet(f"{out}/purchases_quarantine").count()
    assert clean + left == spark.read.parquet(f"{source}/purchases.parquet").count()


def test_partition_values_keep_their_type(spark, tmp_path):
    df = spark.createDataFrame([(1, "0412"), (2, "0415")], "x int, model string")
    assert rows(ingest.load_partitioned(df, str(tmp_path / "t"), ["model"])) == rows(df)


def test_auc_of_no_rows_is_one_row(spark, tmp_path):
    source = changed_copy(spark, tmp_path, purchases=lambda p: p.limit(0), accounts=lambda a: a.limit(0))
    assert [tuple(r) for r in formula_reports.roc_auc(spark, source).collect()] == [(None, None, 0, 0)]


def test_a_failed_write_takes_no_published_month_away(spark, tmp_path):
    path = str(tmp_path / "table")
    months = [dt.date(2024, 1, 1), dt.date(2024, 2, 1)]
    old = spark.createDataFrame([(i, m) for i, m in enumerate(months)], "x long, rpt_mth date")
    sinks.replace_months(old, path, months)
    stop = F.when(F.col("x") == 1, F.raise_error(F.lit("stopped"))).otherwise(F.lit(7)).cast("long")
    with pytest.raises(Exception, match="stopped"):
        sinks.replace_months(old.withColumn("x", stop), path, months)
    assert rows(spark.read.schema(old.schema).parquet(path)) == rows(old)
    sinks.replace_months(old.where("x = 1"), path, months)
    assert rows(spark.read.schema(old.schema).parquet(path)) == rows(old.where("x = 1"))
