"""Quality rules for documents and for the hosts they come from, in DataFrame functions only.

A document fails on its own when it has too few words or repeats itself too
much.  Failures are then counted per host.  A host's failure rate is drawn
towards the corpus-wide rate by a beta prior fitted to all hosts, so a few
documents decide little.  All documents of a host whose rate stays high are
rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import tables

BLANKS = r"[ \x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_HOST_FAILURE_RATE = 0.5


def measures(docs: DataFrame, host: Column) -> DataFrame:
    """Word, symbol and repetition counts per row of ``docs``; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    read = docs.select("doc_id", host.alias("host"), text.alias("text"))
    split = read.select(
        "doc_id", "host",
        F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \x09-\x0D]")).alias("lines"),
        F.array_remove(F.split("text", BLANKS), "").alias("words"))
    starts = F.when(F.size("words") >= WINDOW_WORDS, F.sequence(F.lit(1), F.size("words") - (WINDOW_WORDS - 1)))
    hashed = split.select(
        "doc_id", "host", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, WINDOW_WORDS))).alias("windows"))
    # Only a text with a repeated window needs its windows in order.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = hashed.withColumn("ordered", F.when(repeats, F.sort_array(F.transform(
        "windows", lambda x, i: F.struct(x.alias("hash"), i.alias("at")))))).drop("windows")
    twice = F.filter("ordered", lambda x, i: F.coalesce(
        F.when(i > 0, F.get("ordered", i - 1)["hash"]) == x["hash"], F.lit(False))
        | F.coalesce(F.get("ordered", i + 1)["hash"] == x["hash"], F.lit(False)))
    covered = F.array_distinct(F.flatten(F.transform(
        twice, lambda x: F.sequence(x["at"], x["at"] + (WINDOW_WORDS - 1)))))
    return ordered.select("doc_id", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                          F.coalesce(F.when(F.col("ordered").isNotNull(), F.size(covered)), F.lit(0)).cast("long")
                          .alias("n_repeat_words"))


def rate_prior(hosts: DataFrame) -> tuple[float, float]:
    """Parameters of the beta distribution with the mean and variance of the hosts' failure rates."""
    moments = hosts.agg(F.avg(F.col("failed") / F.col("n")), F.var_pop(F.col("failed") / F.col("n"))).first()
    mean = min(max(moments[0] or 0.0, 0.001), 0.999)
    strength = max(mean * (1 - mean) / max(moments[1] or 0.0, 1e-6) - 1, 1.0)
    return mean * strength, (1 - mean) * strength


def judge(docs: DataFrame, host: Column) -> DataFrame:
    """Measures of each row of ``docs`` with ``base_failed``, the host's drawn-in failure rate and ``kept``.

    Documents without a host form a group of their own.
    """
    found = measures(docs, host)
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    found = tables.saved(found.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive), "measures")
    hosts = found.groupBy("host").agg(F.count("*").alias("n"), F.count_if("base_failed").alias("failed"))
    alpha, beta = rate_prior(hosts)
    rates = hosts.select(F.col("host").alias("rated"), ((F.col("failed") + alpha) / (F.col("n") + alpha + beta))
                         .alias("host_failure_rate"))
    joined = found.join(rates, F.col("host").eqNullSafe(F.col("rated")))
    return joined.drop("rated").withColumn(
        "kept", ~F.col("base_failed") & (F.col("host_failure_rate") <= MAX_HOST_FAILURE_RATE))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document judged by its own rules and by its source's record."""
    return judge(tables.read(spark, source_dir, "documents"), F.col("source")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "host_failure_rate")
