"""Declared schemas of the input tables and the reader that enforces them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import join_path

ACCOUNTS = T.StructType([
    T.StructField("cust_id", T.LongType()),
    T.StructField("acct_num", T.LongType()),
    T.StructField("sor_id", T.StringType()),
    T.StructField("home_area_cd", T.StringType()),
    T.StructField("acct_status_ind", T.StringType()),
    T.StructField("acct_estb_dt", T.DateType()),
    T.StructField("acct_term_dt", T.DateType()),
])

PURCHASES = T.StructType([
    T.StructField("cust_id", T.LongType()),
    T.StructField("acct_num", T.LongType()),
    T.StructField("pymnt_dt", T.DateType()),
    T.StructField("rpt_mth", T.DateType()),
    T.StructField("fin_upg_flag", T.StringType()),
    T.StructField("eqp_class_desc", T.StringType()),
    T.StructField("sls_dist_chnl_type_cd", T.StringType()),
    T.StructField("item_price_amt", T.DecimalType(18, 2)),
    T.StructField("net_sales", T.LongType()),
])

ACCOUNT_SNAPSHOT = T.StructType([
    T.StructField("cust_id", T.LongType()),
    T.StructField("acct_num", T.LongType()),
    T.StructField("rpt_mth", T.DateType()),
    T.StructField("base_mth", T.DateType()),
    T.StructField("total_lines_on_acct", T.IntegerType()),
    T.StructField("acct_active_loan_cnt", T.IntegerType()),
    T.StructField("acct_tenure_mnths", T.IntegerType()),
])

SCORE_HISTORY = T.StructType([
    T.StructField("sor_id", T.StringType()),
    T.StructField("cust_id", T.LongType()),
    T.StructField("acct_num", T.LongType()),
    T.StructField("rpt_mth", T.DateType()),
    T.StructField("score_model_id", T.StringType()),
    T.StructField("score_value", T.DoubleType()),
    T.StructField("score_decile", T.DoubleType()),
    T.StructField("score_centile", T.DoubleType()),
    T.StructField("area_cd", T.StringType()),
    T.StructField("score_type", T.StringType()),
    T.StructField("orig_score_value", T.DoubleType()),
    T.StructField("high_score_ind", T.StringType()),
])

VISIT_OBS = T.StructType([
    T.StructField("obs_id", T.LongType()),
    T.StructField("visit_ts", T.TimestampType()),
    T.StructField("cust_id", T.LongType()),
    T.StructField("visit_device_type", T.StringType()),
    T.StructField("browser_family", T.StringType()),
    T.StructField("visit_channel", T.StringType()),
    T.StructField("plan_type", T.StringType()),
    T.StructField("region_cd", T.StringType()),
    T.StructField("landing_page", T.StringType()),
    T.StructField("pages_viewed", T.IntegerType()),
    T.StructField("session_secs", T.LongType()),
    T.StructField("item_price_amt", T.StringType()),
    T.StructField("flag", T.IntegerType()),
])

SCORE_MODELS = T.StructType([
    T.StructField("score_model_id", T.StringType()),
    T.StructField("model_desc", T.StringType()),
    T.StructField("target_class", T.StringType()),
    T.StructField("target_chnl_cd", T.StringType()),
    T.StructField("high_score_cutoff", T.IntegerType()),
    T.StructField("effective_from", T.DateType()),
    T.StructField("effective_to", T.DateType()),
])

SCHEMAS = {
    "accounts": ACCOUNTS,
    "purchases": PURCHASES,
    "account_snapshot": ACCOUNT_SNAPSHOT,
    "score_history": SCORE_HISTORY,
    "visit_obs": VISIT_OBS,
    "score_models": SCORE_MODELS,
}

INPUT_TABLES = tuple(SCHEMAS)


class SchemaMismatch(ValueError):
    """Raised when a stored table does not carry its declared schema."""


def table_path(source_dir: str, name: str) -> str:
    return join_path(source_dir, f"{name}.parquet")


def check_schema(df: DataFrame, expected: T.StructType, name: str) -> DataFrame:
    """Fail, rather than coerce, when names or types differ from the declaration."""
    got = [(f.name.lower(), f.dataType) for f in df.schema.fields]
    want = [(f.name.lower(), f.dataType) for f in expected.fields]
    if got != want:
        raise SchemaMismatch(f"{name}: stored schema {got} differs from declared {want}")
    return df


def read_table(spark: SparkSession, source_dir: str, name: str, strict: bool = False) -> DataFrame:
    """Read one input table stored as ``<source_dir>/<name>.parquet``.

    With ``strict`` the stored schema must equal the declared one exactly.
    Without it the declared columns are selected and cast, which lets the same
    code read extracts whose integer widths differ.  Only the columns a plan
    uses are read: Catalyst prunes the rest at the scan.
    """
    df = spark.read.parquet(table_path(source_dir, name))
    expected = SCHEMAS.get(name)
    if expected is None:
        return df
    if strict:
        return check_schema(df, expected, name)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in expected.fields])


def read_tables(spark: SparkSession, source_dir: str, names=INPUT_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, source_dir, n) for n in names}


def register_views(spark: SparkSession, source_dir: str, names=INPUT_TABLES) -> None:
    """Expose the input tables to SQL under their own names."""
    for n, df in read_tables(spark, source_dir, names).items():
        df.createOrReplaceTempView(n)
