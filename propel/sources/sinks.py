"""Writers for published tables.

Each writer returns the data read back from storage, so a caller (or a test)
sees exactly what a downstream reader will see.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import join_path

# Writer options of the published ORC tables: ZLIB compression, 128 MiB
# blocks and stripes, and a row index every 100,000 rows.
ORC_TABLE_OPTIONS = {
    "compression": "zlib",
    "orc.compress": "ZLIB",
    "orc.block.size": "134217728",
    "orc.stripe.size": "134217728",
    "orc.create.index": "true",
    "orc.row.index.stride": "100000",
}

# Upper bound on rows per output file; keeps files near a few hundred MB.
MAX_RECORDS_PER_FILE = 5_000_000


class OutputExists(FileExistsError):
    """Raised when a write would replace existing output without permission."""


def _exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def compacted(df: DataFrame, *cols: str) -> DataFrame:
    """Ask adaptive execution for evenly sized output partitions.

    The rebalance hint splits oversized partitions (a hot key) and merges
    small ones to the advisory size, so each written folder gets few, large
    files.
    """
    return df.hint("rebalance", *cols) if cols else df.hint("rebalance")


def write_parquet(df: DataFrame, path: str, replace: bool = False,
                  partition_by: Sequence[str] = ()) -> DataFrame:
    """Write Parquet to ``path``; refuse to replace existing output unless ``replace``."""
    spark = df.sparkSession
    if not replace and _exists(spark, path):
        raise OutputExists(f"{path} already exists; pass replace=True to overwrite it")
    writer = (compacted(df, *partition_by).write
              .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
              .mode("overwrite" if replace else "errorifexists"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def empty_partitions(spark: SparkSession, path: str, column: str, values: Sequence, schema) -> None:
    """Overwrite the existing partitions ``column=value`` of a table with no rows.

    A rerun whose input has nothing left for a partition would otherwise keep
    the rows of an earlier run.
    """
    fields = T.StructType([f for f in schema.fields if f.name != column])
    nothing = spark.createDataFrame([], fields)
    for value in values:
        name = "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)
        folder = join_path(path, f"{column}={name}")
        if _exists(spark, folder):
            nothing.write.mode("overwrite").parquet(folder)


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str],
                     fmt: str = "parquet") -> str:
    """Replace only the partitions present in ``df``; other partitions stay.

    Dynamic partition overwrite makes a rerun of one month (or one model and
    month) idempotent without touching the rest of the table.
    """
    (compacted(df, *partition_by).write
     .mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy(*partition_by)
     .format(fmt)
     .save(path))
    return path


def replace_months(rows: DataFrame, path: str, months: Sequence) -> None:
    """Replace ``months`` (column ``rpt_mth``) of a partitioned table by stored ``rows``.

    New rows are written first.  Only then are months emptied that have none
    left, so a write that fails takes no published month away.
    """
    write_partitions(rows, path, ["rpt_mth"])
    written = {r[0] for r in rows.select("rpt_mth").distinct().collect()}
    empty_partitions(rows.sparkSession, path, "rpt_mth", [m for m in months if m not in written], rows.schema)


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                fmt: str = "parquet") -> None:
    writer = df.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def replace_table(df: DataFrame, table: str, fmt: str = "parquet",
                  options: dict | None = None, partition_by: Sequence[str] = ()) -> DataFrame:
    """Drop and recreate a catalog table from ``df``; safe to rerun.

    The data is written through a rebalance so the table does not end up as
    many small files.  ``df`` must not read the table it replaces.
    """
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    writer = (compacted(df, *partition_by).write.format(fmt).mode("overwrite")
              .option("path", table_location(spark, table)))
    if options:
        writer = writer.options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)
    return spark.table(table)


def table_location(spark, table: str) -> str:
    """Storage folder of a published table: ``<output root>/tables/<name>``.

    Tables are registered with an explicit location so a rerun in a new
    session (whose catalog may not know the table) replaces the same files.
    """
    from ..session import join_path, output_root

    return join_path(output_root(spark), "tables", table.replace(".", "/"))


def replace_orc_table(df: DataFrame, table: str) -> DataFrame:
    """``replace_table`` as ZLIB-compressed ORC with the published stripe settings."""
    return replace_table(df, table, fmt="orc", options=ORC_TABLE_OPTIONS)
