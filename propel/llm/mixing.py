"""Mixing sources to target weights along a training run.

Each source has a weight schedule over the run.  Its mean weight decides how
many words the source contributes, up to three passes over it.  Its documents
are read in a fixed random order, pass after pass, until the target is
reached.  A document's place in that stream is the source's demand that must
have built up before it, and inverting the schedule's cumulative demand gives
its position in the run, between 0 and 1.  Sorting by position interleaves
the sources as scheduled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import tables

MAX_PASSES = 3
WEIGHTS = (5.0, 2.0, 1.0)
# Share of a source's weight in each quarter of the run: heavy sources lead, light ones gain towards the end.
PHASES = ((1.3, 1.1, 0.9, 0.7), (1.0, 1.0, 1.0, 1.0), (0.4, 0.8, 1.2, 1.6))
# A source's running total is kept for this many slices of its random order.
SLICES = 1024
WORD = r"[^ \x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def default_schedules(sources: DataFrame) -> DataFrame:
    """``source, schedule`` with mean weights 5, 2, 1 repeating over the sources by name, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    turn = (rank % len(WEIGHTS)).cast("int")
    schedules = F.array(*[F.array(*[F.lit(w * p) for p in phases]) for w, phases in zip(WEIGHTS, PHASES)])
    return sources.select("source", F.get(schedules, turn).alias("schedule"))


def targets(sizes: DataFrame, schedules: DataFrame) -> DataFrame:
    """Words that each source contributes: ``source, source_size, target, demand``.

    The targets add up to all words.  A source stops at three times its own
    size, and what it cannot give is shared by weight among the others.
    ``demand`` is the schedule's cumulative share after each phase.
    """
    mean = F.aggregate("schedule", F.lit(0.0), lambda a, x: a + x) / F.size("schedule")
    stats = tables.saved(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")).alias("a")
        .join(schedules.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
        .select("source", "source_size", "schedule", mean.alias("weight"),
                (F.col("source_size") * float(MAX_PASSES)).alias("most")), "source-sizes")
    level, full = 0.0, -1
    while True:
        capped = F.col("most") <= F.col("weight") * level
        total = stats.agg(F.sum("source_size"), F.sum(F.when(capped, F.col("most"))),
                          F.sum(F.when(~capped, F.col("weight"))), F.count_if(capped)).first()
        if total[3] == full or not total[2]:
            break
        full = total[3]
        level = (total[0] - (total[1] or 0.0)) / total[2]
    summed = F.transform("schedule", lambda _, i: F.aggregate(
        F.slice("schedule", F.lit(1), i + 1), F.lit(0.0), lambda a, x: a + x))
    return stats.select("source", "source_size", F.least("most", F.col("weight") * level).alias("target"),
                        F.transform(summed, lambda x: x / (F.col("weight") * F.size("schedule"))).alias("demand"))


def curriculum(docs: DataFrame, schedules: DataFrame | None = None) -> DataFrame:
    """``docs`` (with ``doc_id``, ``source`` and ``size``) with target, copies and the position of each copy.

    Passes are whole where the target allows; in the last, partial pass
    documents are taken in random order until the target is nearest.
    Documents longer than a hundredth of their source are placed so that the
    pass ends among shorter ones.  A document without words adds nothing to
    any target.  Null sources are a source of their own.
    """
    sizes = docs.select("doc_id", "source", "size")
    if schedules is None:
        schedules = default_schedules(sizes.select("source").distinct())
    plan = targets(sizes, schedules).withColumn(
        "passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    ).withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("passes") * F.col("source_size")))

    order = F.xxhash64("doc_id")
    slot = F.pmod(F.shiftright(order, 32), F.lit(SLICES)).cast("int")
    long = F.col("size") * 100 > F.col("source_size")

    def placed(rows: DataFrame) -> DataFrame:
        named = plan.withColumnRenamed("source", "name")
        found = rows.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name").withColumns(
            {"slot": slot, "long": long})
        # One key for the join and the running total below, so that documents are shuffled once for both.
        return found.withColumn("cell", F.xxhash64("source", "slot", "long"))

    slices = placed(sizes).groupBy("cell", "source", "slot", "long").agg(
        F.sum("size").alias("words"), F.first("rest").alias("rest"))
    by_source = Window.partitionBy("source")
    slices = slices.withColumn("short_words", F.coalesce(
        F.sum(F.when(~F.col("long"), F.col("words"))).over(by_source), F.lit(0)))
    long_first = F.col("rest") > F.col("short_words")
    running = by_source.orderBy(F.when(F.col("long") == long_first, 0).otherwise(1), "slot").rowsBetween(
        Window.unboundedPreceding, -1)
    slices = slices.select("cell", F.coalesce(F.sum("words").over(running), F.lit(0)).alias("ahead"))
    joined = placed(docs).join(slices, "cell")
    within = Window.partitionBy("cell").orderBy(order, "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    ahead = F.col("ahead") + F.coalesce(F.sum("size").over(within), F.lit(0))
    found = joined.withColumn("ahead", ahead).withColumn(
        "copies", (F.col("passes") + (F.col("ahead") + F.col("size") / 2 < F.col("rest")).cast("int")).cast("int"))
    point = lambda copy: F.least(F.lit(1.0), (copy * F.col("source_size") + F.col("ahead")) / F.col("target"))
    positions = F.transform(F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)),
                            lambda copy: _time_of(point(copy)))
    return found.withColumn("positions", positions).drop(
        "cell", "slot", "long", "ahead", "passes", "rest", "demand")


def _time_of(share: Column) -> Column:
    """When the source's cumulative demand reaches ``share``: linear within a phase of the schedule."""
    phase = F.size(F.filter("demand", lambda d: d < share))
    low = F.when(phase > 0, F.get("demand", phase - 1)).otherwise(0.0)
    high = F.get("demand", phase)
    inside = F.when(high > low, (share - low) / (high - low)).otherwise(0.0)
    return F.least(F.lit(1.0), (phase + F.coalesce(inside, F.lit(0.0))) / F.size("demand"))


def mixed(docs: DataFrame, schedules: DataFrame | None = None) -> DataFrame:
    """The documents in training order: repeated, left out and interleaved as scheduled, columns unchanged."""
    # The working columns sit beside the document, so columns of the same name do not clash.
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    placed = curriculum(sized, schedules).select("document", F.explode("positions").alias("position"))
    return placed.orderBy("position", "document.doc_id").select("document.*")


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document the default mix takes, in training order; left-out documents come last."""
    docs = tables.read(spark, source_dir, "documents")
    sizes = tables.saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    placed = curriculum(sizes)
    return placed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                         "positions").orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")
