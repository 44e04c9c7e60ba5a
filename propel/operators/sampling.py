"""Rebalancing, hash-based splits and folds, and SMOTE on DataFrames.

Splits, folds and synthetic draws come from a portable hash of the row key,
so the same row always lands on the same side whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import portable_hash, unit_hash
from ..session import ensure_checkpoint_dir
from . import neighbours
from .ranking import running_totals


class NoMinorityRows(ValueError):
    """Rebalancing needs at least one row of the minority class."""


def oversample_minority(df: DataFrame, label_col: str, seed: int = 42) -> DataFrame:
    """Every negative once plus positives drawn with replacement at ratio N / P.

    The result is balanced in expectation.  P = 0 is an error.
    """
    counts = df.agg(F.count_if(F.col(label_col) == 0).alias("n"),
                    F.count_if(F.col(label_col) == 1).alias("p")).first()
    if not counts["p"]:
        raise NoMinorityRows(f"no rows with {label_col} = 1 to oversample")
    ratio = counts["n"] / counts["p"]
    positives = df.where(F.col(label_col) == 1).sample(withReplacement=True, fraction=ratio, seed=seed)
    return df.where(F.col(label_col) == 0).unionByName(positives)


def holdout_flag(id_col: str, test_share: float = 0.3, seed: int = 0):
    """True for test rows: ``md5('seed:id')`` prefix as a fraction below ``test_share``."""
    return unit_hash(seed, id_col) < F.lit(test_share)


def stratified_folds(df: DataFrame, label_col: str, id_col: str, k: int = 5, seed: int = 1) -> DataFrame:
    """Add ``fold``: within each class, rows ordered by hash then id get fold = position mod k.

    Positions come from running totals over hash values, computed per
    value-range slice, so no window spans a whole class.  Fold sizes within a
    class differ by at most one.
    """
    h = df.withColumn("_h", portable_hash(seed, id_col))
    counts = h.groupBy(label_col, "_h").agg(F.count(F.lit(1)).alias("_n"))
    below = running_totals(counts, [label_col], "_h", ["_n"]).select(label_col, "_h", "_n_below")
    tie = Window.partitionBy(label_col, "_h").orderBy(id_col)
    # Tables with a row per input row are merged, never broadcast, whatever size is expected of them.
    return (h.join(below.hint("merge"), [label_col, "_h"])
            .withColumn("fold", F.pmod(F.col("_n_below") + F.row_number().over(tie) - 1, F.lit(k)).cast("int"))
            .drop("_h", "_n_below"))


# ---------------------------------------------------------------------------
# SMOTE

def smote(train: DataFrame, label_col: str, id_col: str, feature_cols: Sequence[str], k: int = 5,
          seed: int = 42, minority_label: int = 1) -> DataFrame:
    """Add synthetic minority rows until both classes have the same size.

    Exactly ``majority - minority`` rows are made.  Minority rows take turns
    in a fixed hash order; the j-th row made from ``x`` uses one of ``x``'s k
    nearest minority neighbours ``y`` and a weight ``u`` in [0, 1), both drawn
    from a hash of (seed, id, j), giving ``x + u * (y - x)``.  A minority row
    without any neighbour is copied, and so is one with more than ``k``
    identical rows of smaller id, whose nearest neighbours equal it.  Returns the input rows (``synthetic``
    false) and the new rows (``synthetic`` true, id NULL).
    """
    feats = list(feature_cols)
    counts = train.agg(F.count_if(F.col(label_col) == minority_label).alias("p"),
                       F.count_if(F.col(label_col) != minority_label).alias("n")).first()
    p, n = counts["p"], counts["n"]
    if not p:
        raise NoMinorityRows(f"no rows with {label_col} = {minority_label} to synthesise from")
    base = train.select(F.col(id_col), F.lit(False).alias("synthetic"), F.col(label_col),
                        *[F.col(c).cast("double").alias(c) for c in feats])
    needed = n - p
    if needed <= 0:
        return base
    # The minority feeds the search, the turn order and the partners; it is prepared once.
    ensure_checkpoint_dir(train.sparkSession)
    minority = base.where(F.col(label_col) == minority_label).checkpoint()
    searched = neighbours.distinct_enough(minority, id_col, feats, k).where(F.col("_place") <= k + 1)
    knn = neighbours.search(searched, id_col, feats, k)
    nn_lists = knn.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("rank", "neighbour_id"))).alias("_nn"))
    # Turn order: position of each minority row in hash order (distributed running count).
    h = minority.withColumn("_h", portable_hash(f"smote{seed}", id_col))
    hc = h.groupBy("_h").agg(F.count(F.lit(1)).alias("_n"))
    below = running_totals(hc, [], "_h", ["_n"]).select("_h", "_n_below")
    tie = Window.partitionBy("_h").orderBy(id_col)
    pos = h.join(below.hint("merge"), "_h").withColumn("_pos", F.col("_n_below") + F.row_number().over(tie) - 1)
    per_row, extra = divmod(needed, p)
    made = pos.withColumn("_count", F.lit(per_row) + F.when(F.col("_pos") < extra, 1).otherwise(0))
    made = (made.where(F.col("_count") > 0)
            .withColumn("_j", F.explode(F.sequence(F.lit(0), F.col("_count") - 1)))
            .join(nn_lists.withColumnRenamed("id", id_col).hint("merge"), id_col, "left"))
    n_nn = F.coalesce(F.size("_nn"), F.lit(0))
    pick = F.pmod(portable_hash(f"smote-nn{seed}", id_col, "_j"), F.greatest(n_nn, F.lit(1)))
    made = made.withColumn("_nid", F.when(n_nn > 0, F.element_at("_nn", (pick + 1).cast("int"))["neighbour_id"]))
    made = made.withColumn("_u", unit_hash(f"smote-u{seed}", id_col, "_j"))
    partner = minority.select(F.col(id_col).alias("_nid"), *[F.col(c).alias(f"_y_{c}") for c in feats])
    made = made.join(partner.hint("merge"), "_nid", "left")
    synth = made.select(
        F.lit(None).cast(train.schema[id_col].dataType).alias(id_col), F.lit(True).alias("synthetic"),
        F.col(label_col),
        *[(F.col(c) + F.col("_u") * (F.coalesce(F.col(f"_y_{c}"), F.col(c)) - F.col(c))).alias(c) for c in feats])
    return base.unionByName(synth)
