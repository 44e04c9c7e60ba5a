"""Continuous purchase ingest and the running monthly target table.

Both jobs read purchase files as they land in a folder.  Progress lives in a
checkpoint folder, so a stopped job restarts where it left off: the file
source records which files each micro-batch read, and the sinks commit each
batch once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from .. import ACCOUNT_KEYS
from ..operators.cohorts import TARGET_CHANNEL, TARGET_CLASS
from ..session import join_path
from ..sources.ingest import known_accounts, purchase_checks, unknown_accounts
from ..sources.tables import PURCHASES

KEYS = list(ACCOUNT_KEYS)


def purchase_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PURCHASES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def start_purchase_ingest(spark: SparkSession, landing_dir: str, accounts: DataFrame, clean_dir: str,
                          quarantine_dir: str, checkpoint_dir: str, available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Validate streamed purchase lines against the static account master.

    Passing lines go to ``clean_dir`` and failing lines, with their reason,
    to ``quarantine_dir``, both partitioned by ``rpt_mth``.  Each micro-batch
    has its own ``batch=<id>`` folder in them, written with overwrite, so
    replaying a batch after a failure neither skips nor repeats lines.
    """
    # The static side is computed once and kept for every micro-batch.
    known = known_accounts(accounts).persist(StorageLevel.MEMORY_AND_DISK)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Kept and counted first, so that Spark knows how few there are when it plans the join with the lines.
        unknown = unknown_accounts(batch, known).persist(StorageLevel.MEMORY_AND_DISK)
        unknown.count()
        tagged = purchase_checks(batch, accounts, unknown)
        for rows, path in ((tagged.where(F.col("reason").isNull()).drop("reason"), clean_dir),
                           (tagged.where(F.col("reason").isNotNull()), quarantine_dir)):
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("rpt_mth")
             .parquet(join_path(path, f"batch={batch_id}")))
        unknown.unpersist()

    writer = (purchase_stream(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return [writer.start()]


def read_clean_purchases(spark: SparkSession, clean_dir: str) -> DataFrame:
    """The passing lines of all micro-batches."""
    schema = T.StructType([*PURCHASES.fields, T.StructField("batch", T.LongType())])
    return spark.read.schema(schema).parquet(clean_dir).select(*PURCHASES.names)


def target_updates(purchases: DataFrame) -> DataFrame:
    """Running latest channel-N accessory purchase per (report month, account).

    Every month stays open, so a line arriving years late still updates it.
    """
    rows = purchases.where((F.col("eqp_class_desc") == TARGET_CLASS)
                           & (F.col("sls_dist_chnl_type_cd") == TARGET_CHANNEL)
                           & (F.trunc("pymnt_dt", "month") == F.col("rpt_mth")))
    return rows.groupBy(F.col("rpt_mth").alias("target_mth"), *KEYS).agg(F.max("pymnt_dt").alias("pymnt_dt"))


def start_monthly_target(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep every account's latest target purchase per month as lines stream in.

    The streaming aggregation (state in the checkpoint) emits, per
    micro-batch, the rows whose maximum changed.  Each batch's rows are
    written to their own ``batch=<id>`` folder with overwrite, so replaying a
    batch after a failure rewrites the same folder instead of adding rows.
    ``read_monthly_targets`` folds the batches into the current table.
    """
    updates = target_updates(purchase_stream(spark, landing_dir, max_files_per_trigger))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(join_path(out_dir, f"batch={batch_id}"))

    writer = (updates.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_monthly_targets(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current target table: the latest emitted date per (month, account)."""
    return (spark.read.parquet(out_dir)
            .groupBy("target_mth", *KEYS).agg(F.max("pymnt_dt").alias("pymnt_dt"))
            .select("target_mth", *KEYS, "pymnt_dt"))


def await_all(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
