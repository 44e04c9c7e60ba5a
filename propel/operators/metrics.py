"""Classification metrics computed as distributed aggregates.

No metric collects row-level data: AUC is a rank statistic computed from
per-value counts and running totals, and the count-based metrics come from
one aggregate of the confusion counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranking import running_totals


def auc(df: DataFrame, label_col: str, score_col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Area under the ROC curve per group, ties counted one half.

    ``auc = sum over values v of pos(v) * (neg below v + neg(v) / 2) / (P * N)``,
    NULL when a group has no positives or no negatives.  Returns
    ``group..., auc, positives, negatives``.
    """
    group_cols = list(group_cols)
    lab = F.col(label_col)
    counts = (df.groupBy(*group_cols, F.col(score_col).cast("double").alias("_v"))
              .agg(F.count_if(lab == 1).alias("_pos"), F.count_if(lab == 0).alias("_neg")))
    ranked = running_totals(counts, group_cols, "_v", ["_neg"])
    agg = ranked.groupBy(*group_cols).agg(
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") / F.lit(2.0))).alias("_u"),
        F.sum("_pos").cast("bigint").alias("positives"),
        F.sum("_neg").cast("bigint").alias("negatives"))
    pairs = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select(*group_cols, F.when(pairs > 0, F.col("_u") / pairs).alias("auc"),
                      "positives", "negatives")


def confusion_counts(df: DataFrame, label_col: str, pred_col: str) -> DataFrame:
    """One row with c00, c01, c10, c11: rows by (actual, predicted) class."""
    lab, pred = F.col(label_col), F.col(pred_col)
    return df.agg(*[F.count_if((lab == a) & (pred == p)).alias(f"c{a}{p}") for a in (0, 1) for p in (0, 1)])


def confusion_matrix(df: DataFrame, label_col: str, pred_col: str) -> DataFrame:
    """Four rows (label, pred, row_count), zero counts included."""
    c = confusion_counts(df, label_col, pred_col)
    cells = F.array(*[F.struct(F.lit(a).alias("label"), F.lit(p).alias("pred"),
                               F.col(f"c{a}{p}").alias("row_count")) for a in (0, 1) for p in (0, 1)])
    return c.select(F.explode(cells).alias("_c")).select("_c.label", "_c.pred", "_c.row_count")


def accuracy(df: DataFrame, label_col: str, pred_col: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.avg((F.col(label_col) == F.col(pred_col)).cast("double")).alias("accuracy"))


def _ratio(num, den):
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def classification_report(df: DataFrame, label_col: str, pred_col: str) -> DataFrame:
    """Precision, recall, F1 and support per class plus macro and weighted averages.

    Any 0/0 is 0, as in the common report format.
    """
    c = confusion_counts(df, label_col, pred_col)
    c00, c01, c10, c11 = (F.col(n).cast("double") for n in ("c00", "c01", "c10", "c11"))
    p0, r0 = _ratio(c00, c00 + c10), _ratio(c00, c00 + c01)
    p1, r1 = _ratio(c11, c11 + c01), _ratio(c11, c11 + c10)
    f0, f1 = _ratio(2 * p0 * r0, p0 + r0), _ratio(2 * p1 * r1, p1 + r1)
    s0, s1 = c00 + c01, c10 + c11
    total = s0 + s1

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("class_name"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("bigint").alias("support"))

    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        row("weighted avg", _ratio(p0 * s0 + p1 * s1, total), _ratio(r0 * s0 + r1 * s1, total),
            _ratio(f0 * s0 + f1 * s1, total), total))
    return c.select(F.explode(rows).alias("_r")).select("_r.*")
