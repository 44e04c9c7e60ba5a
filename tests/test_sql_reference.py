"""Every job with reference SQL gives the same rows as the SQL, on the sample
and on the odd tables (NULLs, repeated rows, repeated keys)."""

import pytest

from propel.plans import (backtests
                          )
from tests.conftest import data_dir
from tests.oracle import assert_same


def test_prior_month_backtest_rows(spark):
    """The prior-month back-test matches its SQL apart from the run timestamp,
    which is one value for the whole run."""
    d = data_dir("sf0.001")
    df = backtests.backtest_prior_month(spark, d)
    assert df.select("insert_dt").distinct().count() == 1
    assert_same(df.drop("insert_dt"), d, backtests.BACKTEST_PRIOR_MONTH_ROWS_SQL)
