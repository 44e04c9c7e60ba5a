"""From raw documents to token ids: the training-data stages in order.

Each stage takes ``(spark, docs, source_dir)`` and works on all documents the
one before it kept.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propel.llm import byte_bpe, language_id, mixing, near_duplicates, personal_data, tables


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without a determinable language; a missing label is filled in."""
    guess = language_id.predict(F.col("text"), language_id.train_on_corpus(docs))
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), guess.alias("guess"))
    return found.where(F.col("guess.lang") != language_id.UNDETERMINED).select(*[
        F.coalesce("document.lang", "guess.lang").alias("lang") if c == "lang" else F.col(f"document.`{c}`")
        for c in docs.columns])


def one_per_class(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.representatives(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data by its kind; other text stays as it is."""
    text = personal_data.masked(F.col("text"))
    return docs.withColumn("text", text)


def mixed_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources reach their weights, in training order."""
    return mixing.mixed(docs)


def token_ids(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Encode every document; ids come with each token's byte offset, from which the text can be decoded.

    ``docs`` are read from the files that the mixing stage wrote in training
    order.  Spark may read files in any order, so each document's place in
    them becomes its ``position``, by which the result is sorted.
    """
    name = F.col("_metadata.file_name")
    number = [F.regexp_extract(name, pattern, 1).try_cast("int").alias(part) for part, pattern in (("part", r"part-(\d+)"), ("file", r"-c(\d+)"))]
    placed = docs.select("doc_id", "source", "text", F.struct(*number, F.col("_metadata.row_index").alias("row")).alias("position"))
    return byte_bpe.encode(placed.orderBy("position"), byte_bpe.read_ranks(tables.rank_path()), keep=("doc_id", "source", "position"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_per_class),
    ("personal_data", without_personal_data),
    ("mixing", mixed_sources),
    ("encoding", token_ids),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet before the next reads it."""
    docs = tables.read(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = tables.saved(stage(spark, docs, source_dir), name)
    return docs
