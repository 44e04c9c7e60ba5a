"""Validated loads: declared schemas, quarantine of bad rows, partitioned output.

Each loader tags every input row with a failure ``reason`` (NULL when it
passes) once.  Passing and failing rows replace every month of the input in
their tables, so a rerun leaves nothing of an earlier run behind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import ACCOUNT_KEYS
from ..functions.columns import parse_price
from ..session import join_path, output_root, scratch_path
from .sinks import replace_months, replace_table, write_partitions
from .tables import read_table

KEYS = list(ACCOUNT_KEYS)


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first failing check, or NULL when all pass."""
    expr = F.lit(None).cast("string")
    for name, failed in reversed(list(checks)):
        expr = F.when(F.coalesce(failed, F.lit(False)), F.lit(name)).otherwise(expr)
    return expr


def known_accounts(accounts: DataFrame) -> DataFrame:
    """Distinct account keys of the master, tagged for the purchase check join."""
    return accounts.select(*KEYS).distinct().withColumn("_known", F.lit(True))


def unknown_accounts(purchases: DataFrame, known: DataFrame) -> DataFrame:
    """Distinct account keys of the lines that ``known_accounts`` lacks; keys with a NULL part are left out."""
    return (purchases.select(*KEYS).dropna().distinct().join(known, KEYS, "left_anti")
            .withColumn("_unknown", F.lit(True)))


def purchase_checks(purchases: DataFrame, accounts: DataFrame, unknown: DataFrame | None = None) -> DataFrame:
    """Purchase lines with ``reason``: unknown account, or reported before the payment month.

    Late lines (reported after the payment month) pass, and identical lines
    are all kept, since lines have no key.  ``unknown`` may pass precomputed
    ``unknown_accounts`` of these lines: they are few as a rule, so the lines
    need not be shuffled to meet the account master.
    """
    if unknown is None:
        tagged = purchases.join(known_accounts(accounts), KEYS, "left")
        missing = F.col("_known").isNull()
    else:
        tagged = purchases.join(unknown, KEYS, "left")
        missing = F.col("_unknown").isNotNull() | F.col("cust_id").isNull() | F.col("acct_num").isNull()
    reason = first_failure([
        ("unknown_account", missing),
        ("reported_before_payment_month", F.col("rpt_mth") < F.trunc("pymnt_dt", "month")),
    ])
    return tagged.select(*purchases.columns, reason.alias("reason"))


def account_checks(accounts: DataFrame) -> DataFrame:
    reason = first_failure([("terminated_before_established", F.col("acct_term_dt") < F.col("acct_estb_dt"))])
    return accounts.withColumn("reason", reason)


def snapshot_checks(snapshot: DataFrame) -> DataFrame:
    counts = ["total_lines_on_acct", "acct_active_loan_cnt", "acct_tenure_mnths"]
    reason = first_failure([
        ("month_not_first_day", F.col("rpt_mth") != F.trunc("rpt_mth", "month")),
        ("base_month_mismatch", F.col("base_mth").isNotNull() & (F.col("base_mth") != F.col("rpt_mth"))),
        *[(f"negative_{c}", F.col(c) < 0) for c in counts],
    ])
    return snapshot.withColumn("reason", reason)


def _written_partitions(df: DataFrame, cols: Sequence[str]) -> list:
    """Distinct partition values written (one row per partition, a bounded set)."""
    return [tuple(r) for r in df.select(*cols).distinct().collect()]


def _read_partitions(spark: SparkSession, path: str, cols: Sequence[str], values: list,
                     schema: T.StructType) -> DataFrame:
    """Rows of these partitions with the declared types, which folder names alone do not give."""
    columns = schema.names
    df = spark.read.schema(schema).parquet(path)
    if not values:
        return df.select(*columns).limit(0)
    cond = None
    for v in values:
        c = None
        for name, val in zip(cols, v):
            term = F.col(name).isNull() if val is None else (F.col(name) == F.lit(val))
            c = term if c is None else (c & term)
        cond = c if cond is None else (cond | c)
    return df.where(cond).select(*columns)


def load_partitioned(df: DataFrame, path: str, by: Sequence[str]) -> DataFrame:
    """Write ``df`` with dynamic partition overwrite and return the partitions it wrote.

    The partition values come from a column-pruned pass over ``df`` (a
    bounded list: one entry per month or month and model).
    """
    spark = df.sparkSession
    values = _written_partitions(df, by)
    write_partitions(df, path, by)
    return _read_partitions(spark, path, by, values, df.schema)


def ingest_purchases(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Load purchase lines with the declared schema and publish the clean lines by month.

    A schema mismatch fails the load.  Lines failing a check go, with their
    reason, to ``purchases_quarantine``; passing lines go to
    ``purchases_clean`` partitioned by ``rpt_mth``.  Both use dynamic
    partition overwrite, so a rerun replaces only the months it writes.
    Returns the clean lines written by this run, read back.
    """
    root = out_root or output_root(spark)
    purchases = read_table(spark, source_dir, "purchases", strict=True)
    accounts = read_table(spark, source_dir, "accounts")
    tagged = purchase_checks(purchases, accounts)
    return _publish_checked(purchases, tagged, root, "purchases")


def _publish_checked(source: DataFrame, tagged: DataFrame, root: str, name: str, distinct: bool = False) -> DataFrame:
    """Replace every month of ``source`` in the quarantine and in the clean table.

    The checks run once: their result is kept in the scratch folder and both
    tables are written from there.
    """
    spark = source.sparkSession
    path = scratch_path(spark, name)
    tagged.write.parquet(path)
    checked = spark.read.schema(tagged.schema).parquet(path)
    months = [r[0] for r in source.select("rpt_mth").distinct().collect()]
    failed, passed = checked.where(F.col("reason").isNotNull()), checked.where(F.col("reason").isNull()).drop("reason")
    for rows, table in ((failed, f"{name}_quarantine"), (passed.distinct() if distinct else passed, f"{name}_clean")):
        target = join_path(root, table)
        replace_months(rows, target, months)
    return _read_partitions(spark, join_path(root, f"{name}_clean"), ["rpt_mth"], [(m,) for m in months], source.schema)


def ingest_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the account master: quarantine impossible rows, collapse exact repeats,
    and replace the clean account table.  Different versions of a key all stay."""
    accounts = read_table(spark, source_dir, "accounts", strict=True)
    tagged = account_checks(accounts)
    replace_table(tagged.where(F.col("reason").isNotNull()), "accounts_quarantine")
    return replace_table(tagged.where(F.col("reason").isNull()).drop("reason").distinct(), "accounts_clean")


def ingest_snapshots(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Load monthly snapshots: quarantine inconsistent rows, drop exact repeats,
    write passing rows partitioned by month.  Restated rows all stay."""
    root = out_root or output_root(spark)
    snapshot = read_table(spark, source_dir, "account_snapshot", strict=True)
    tagged = snapshot_checks(snapshot)
    return _publish_checked(snapshot, tagged, root, "snapshot", distinct=True)


def typed_visits(visits: DataFrame) -> DataFrame:
    """Distinct visits with the price text parsed into a double."""
    return visits.distinct().withColumn("item_price_amt", parse_price("item_price_amt"))


def price_parse_report(visits: DataFrame) -> DataFrame:
    """Count of non-empty price texts that do not parse, over distinct visits."""
    raw = F.col("item_price_amt")
    bad = raw.isNotNull() & (F.trim(raw) != "") & parse_price(raw).isNull()
    return visits.distinct().agg(F.count_if(bad).alias("unparseable_prices"),
                                 F.count(F.lit(1)).alias("visits"))


def load_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, de-duplicated labelled visits; the price-parse side report is
    published as the ``visit_price_parse_report`` table."""
    visits = read_table(spark, source_dir, "visit_obs", strict=True)
    replace_table(price_parse_report(visits), "visit_price_parse_report")
    return typed_visits(visits)


def load_score_history(spark: SparkSession, source_dir: str, out_root: str | None = None,
                       rows: DataFrame | None = None) -> DataFrame:
    """Load published scores partitioned by month and model.

    Only the (month, model) partitions present in the data are replaced, so
    reloading one batch leaves the others untouched.  ``rows`` overrides the
    input (for reloading a single batch).  Returns the partitions written.
    """
    root = out_root or output_root(spark)
    df = rows if rows is not None else read_table(spark, source_dir, "score_history")
    return load_partitioned(df, join_path(root, "score_history"), ["rpt_mth", "score_model_id"])


def compact_purchases(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Rewrite purchase lines partitioned by report month into few large files.

    The rebalance hint lets adaptive execution split the months that hold the
    hot fleet account into several evenly sized files and merge small months
    into one, so no month is left with many small files.
    """
    from .sinks import write_parquet

    root = out_root or output_root(spark)
    purchases = read_table(spark, source_dir, "purchases")
    out = write_parquet(purchases, join_path(root, "purchases_compacted"), replace=True,
                        partition_by=["rpt_mth"])
    return out.select(*purchases.columns)
