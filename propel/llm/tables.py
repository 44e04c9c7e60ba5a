"""Where the corpus tables and tokenizer files are."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..session import join_path, scratch_path


def read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(source_dir, f"{name}.parquet"))


def rank_path(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, or else in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later reads then neither repeat the work nor depend on executors that may
    be lost meanwhile.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
