"""Exact and approximate rank buckets, running totals and lift.

Exact order statistics are computed without gathering a column into one
place.  Values are first reduced to distinct values with counts (ties, even
a value held by a third of the rows, become one row).  Distinct values are
then cut into value-range slices from an approximate quantile sketch; each
slice's totals give the offset of the slices after it, and a window inside
each slice finishes the running total.  Every window therefore covers one
slice, never the whole column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer, QuantileDiscretizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Distinct values per value-range slice the running-total window may hold.
SLICE_TARGET = 200_000


def _slice_bounds(df: DataFrame, value_col: str) -> list[float]:
    """Value boundaries that cut the distinct values of ``value_col`` into slices."""
    n = df.count()
    slices = max(1, math.ceil(n / SLICE_TARGET))
    if slices == 1:
        return []
    probs = [i / slices for i in range(1, slices)]
    # A quarter of a slice of error on either side keeps every slice within one and a half times its target.
    bounds = df.approxQuantile(value_col, probs, 0.25 / slices)
    return sorted({float(b) for b in bounds if b is not None and not math.isnan(b)})


def with_slice(df: DataFrame, value_col: str, bounds: Sequence[float], out_col: str = "_slice") -> DataFrame:
    if not bounds:
        return df.withColumn(out_col, F.lit(0.0))
    splits = [-math.inf, *bounds, math.inf]
    tmp = f"{out_col}_v"
    b = Bucketizer(splits=splits, inputCol=tmp, outputCol=out_col, handleInvalid="keep")
    return b.transform(df.withColumn(tmp, F.col(value_col).cast("double"))).drop(tmp)


def running_totals(distinct_values: DataFrame, group_cols: Sequence[str], value_col: str,
                   sum_cols: Sequence[str]) -> DataFrame:
    """Add ``<c>_below``: the sum of ``c`` over rows of the same group with a smaller value.

    ``distinct_values`` must hold one row per (group, value).
    """
    group_cols = list(group_cols)
    bounds = _slice_bounds(distinct_values, value_col)
    sliced = with_slice(distinct_values, value_col, bounds)
    per_slice = sliced.groupBy(*group_cols, "_slice").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(*group_cols, "_slice",
                               *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                                 for c in sum_cols])
    inside = Window.partitionBy(*group_cols, "_slice").orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    # Null-safe, so that a group without a name keeps its rows.
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in group_cols] + [F.col("a._slice") == F.col("b._slice")]
    out = sliced.alias("a").join(offsets.alias("b"), same).select("a.*", *[f"b._o_{c}" for c in sum_cols])
    return out.select(*distinct_values.columns,
                      *[(F.col(f"_o_{c}") + F.coalesce(F.sum(c).over(inside), F.lit(0))).alias(f"{c}_below")
                        for c in sum_cols])


def _value_counts(df: DataFrame, value_col: str) -> DataFrame:
    return (df.where(F.col(value_col).isNotNull())
            .groupBy(value_col).agg(F.count(F.lit(1)).alias("_n")))


def _values_at_ranks(counts: DataFrame, value_col: str, ranks: Sequence[int]) -> dict[int, float]:
    ranks = sorted({int(r) for r in ranks})
    if not ranks:
        return {}
    totals = running_totals(counts, [], value_col, ["_n"])
    wanted = F.array(*[F.lit(r) for r in ranks])
    hits = totals.select(value_col, F.explode(F.filter(
        wanted, lambda r: (r > F.col("_n_below")) & (r <= F.col("_n_below") + F.col("_n")))).alias("_rank"))
    return {row["_rank"]: row[value_col] for row in hits.collect()}


def values_at_ranks(df: DataFrame, value_col: str, ranks: Sequence[int]) -> dict[int, float]:
    """The value at each 1-based ascending rank among the non-NULL values of ``value_col``.

    Only the requested values (at most ``len(ranks)`` rows) reach the driver.
    """
    return _values_at_ranks(_value_counts(df, value_col), value_col, ranks)


def cut_ranks(n: int, num_buckets: int) -> list[int]:
    """1-based ranks of the cuts: ``ceil((i / k) * n)`` evaluated in doubles."""
    return [max(1, min(n, math.ceil((i / num_buckets) * n))) for i in range(1, num_buckets)]


def exact_cuts_many(df: DataFrame, value_col: str, bucket_counts: Sequence[int]) -> tuple[dict[int, list[float]], int]:
    """Exact cut points for several bucket counts from one pass over the values."""
    from pyspark import StorageLevel

    counts = _value_counts(df, value_col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = counts.agg(F.sum("_n")).first()[0] or 0
        if n == 0:
            return {k: [] for k in bucket_counts}, 0
        ranks = {k: cut_ranks(n, k) for k in bucket_counts}
        at = _values_at_ranks(counts, value_col, [r for rs in ranks.values() for r in rs])
        return {k: [float(at[r]) for r in rs] for k, rs in ranks.items()}, n
    finally:
        counts.unpersist()


def exact_cuts(df: DataFrame, value_col: str, num_buckets: int) -> tuple[list[float], int]:
    """Cut points of ``num_buckets`` exact quantile buckets, and the row count.

    Cut ``i`` is the value at 1-based rank ``ceil((i / k) * n)``, evaluated in
    double precision as a quantile sketch with zero error does.
    """
    cuts, n = exact_cuts_many(df, value_col, [num_buckets])
    return cuts[num_buckets], n


def exact_cuts_by_group(df: DataFrame, group_col: str, value_col: str, num_buckets: int) -> dict:
    """Exact quantile cut points per group, for every group in one pass.

    Same rule as ``exact_cuts`` inside each group; only the cut values (at
    most ``num_buckets - 1`` per group) and the group sizes reach the driver.
    """
    from pyspark import StorageLevel

    counts = (df.where(F.col(value_col).isNotNull())
              .groupBy(group_col, value_col).agg(F.count(F.lit(1)).alias("_n"))
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        sizes = {r[0]: r[1] for r in counts.groupBy(group_col).agg(F.sum("_n")).collect()}
        totals = running_totals(counts, [group_col], value_col, ["_n"])
        n = F.col("_total").cast("double")
        ranks = F.array(*[F.greatest(F.lit(1), F.least(F.col("_total"), F.ceil(F.lit(i / num_buckets) * n)))
                          for i in range(1, num_buckets)])
        sized = totals.join(counts.groupBy(group_col).agg(F.sum("_n").alias("_total")), group_col)
        hits = sized.select(group_col, value_col, F.explode(F.filter(
            ranks, lambda r: (r > F.col("_n_below")) & (r <= F.col("_n_below") + F.col("_n")))).alias("_rank"))
        at = {(r[group_col], r["_rank"]): r[value_col] for r in hits.collect()}
        return {g: [float(at[(g, r)]) for r in cut_ranks(n_g, num_buckets)] for g, n_g in sizes.items()}
    finally:
        counts.unpersist()


def bucket_by_group_cuts(group_col: str, value_col: str, cuts: dict, base: int = 0):
    """``base`` + number of distinct cuts of the row's group at or below its value."""
    expr = F.lit(None).cast("double")
    v = F.col(value_col)
    for g, cs in sorted(cuts.items()):
        count = F.lit(float(base))
        for c in sorted(set(cs)):
            count = count + F.when(v >= F.lit(c), 1.0).otherwise(0.0)
        expr = F.when(F.col(group_col) == F.lit(g), F.when(v.isNotNull(), count)).otherwise(expr)
    return expr


def bucketize_by_cuts(df: DataFrame, value_col: str, cuts: Sequence[float], out_col: str,
                      base: int = 1) -> DataFrame:
    """``base`` + number of distinct cuts at or below the value."""
    distinct = sorted(set(cuts))
    tmp = f"{out_col}_raw"
    if not distinct:
        return df.withColumn(out_col, F.lit(float(base)))
    b = Bucketizer(splits=[-math.inf, *distinct, math.inf], inputCol=value_col, outputCol=tmp,
                   handleInvalid="keep")
    return b.transform(df).withColumn(out_col, F.col(tmp) + F.lit(float(base))).drop(tmp)


def quantile_bucket(df: DataFrame, value_col: str, num_buckets: int, out_col: str,
                    relative_error: float = 0.0, base: int = 1) -> DataFrame:
    """Rank rows into ``num_buckets`` quantile buckets, the highest values in the top bucket.

    With ``relative_error == 0`` the cuts are exact (see ``exact_cuts``); with a
    positive error Spark's quantile sketch picks them, the fast path for very
    large batches.  Cuts are fitted on ``df`` itself.
    """
    if relative_error > 0:
        model = QuantileDiscretizer(numBuckets=num_buckets, inputCol=value_col, outputCol=out_col,
                                    relativeError=relative_error, handleInvalid="keep").fit(df)
        return model.transform(df).withColumn(out_col, F.col(out_col) + F.lit(float(base)))
    cuts, _ = exact_cuts(df, value_col, num_buckets)
    return bucketize_by_cuts(df, value_col, cuts, out_col, base=base)


def quantile_buckets(df: DataFrame, value_col: str, outputs: dict[str, int], base: int = 1) -> DataFrame:
    """Several exact quantile bucketings of one column (e.g. deciles and centiles)
    with all cut points found in one pass."""
    cuts, _ = exact_cuts_many(df, value_col, sorted(set(outputs.values())))
    for out_col, k in outputs.items():
        df = bucketize_by_cuts(df, value_col, cuts[k], out_col, base=base)
    return df


def high_score_flag(centile_col, cutoff: int = 75):
    """'Y' when the centile is strictly above ``cutoff``, else 'N'."""
    c = F.col(centile_col) if isinstance(centile_col, str) else centile_col
    return F.when(c > F.lit(cutoff), F.lit("Y")).otherwise(F.lit("N"))


def lift_table(df: DataFrame, bucket_col: str, label_col: str) -> DataFrame:
    """Per bucket: buyers, rows, lift against the mean bucket, base and rate lift.

    ``lift = buyers / mean(buyers over buckets present)`` and
    ``rate_lift = bucket buy rate / overall buy rate``.  The bucket table has
    at most a few hundred rows, so the global windows run over a bounded set.
    """
    per = df.groupBy(F.col(bucket_col).cast("int").alias("decile")).agg(
        F.sum(F.col(label_col)).cast("bigint").alias("buyer"),
        F.count(F.lit(1)).alias("decile_count"))
    everything = Window.partitionBy()
    mean_buyer = F.avg("buyer").over(everything)
    base = F.sum("decile_count").over(everything)
    buyers = F.sum("buyer").over(everything)
    return per.select(
        "decile", "buyer", "decile_count",
        F.when(mean_buyer != 0, F.col("buyer") / mean_buyer).alias("lift"),
        base.cast("bigint").alias("base"),
        F.when(buyers != 0, (F.col("buyer") / F.col("decile_count")) / (buyers / base)).alias("rate_lift"))
