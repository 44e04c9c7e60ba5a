"""Key-level helpers: top-1 per key and key sets.

Top-1 per key is written as a ``min``/``max`` over a struct rather than a
``row_number`` window.  The aggregate combines map-side, so a key holding a
third of all rows is reduced to one row per task before the shuffle, where a
window would send every row of that key to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import ACCOUNT_KEYS


def keys_of(df: DataFrame, keys: Sequence[str] = ACCOUNT_KEYS) -> DataFrame:
    return df.select(*keys).distinct()


def asc_nulls_last(col) -> list[Column]:
    """Sort fields giving ascending order with NULL after every value."""
    c = F.col(col) if isinstance(col, str) else col
    return [c.isNull(), c]


def first_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                      columns: Sequence[str]) -> DataFrame:
    """One row per key: the one that sorts first by ``order`` (ascending).

    ``order`` must be a total order over the row's columns to be deterministic;
    callers add the remaining columns as tie-breakers.  Implemented as ``min``
    over a struct so Spark aggregates partially before shuffling.
    """
    order = list(order)
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(c).alias(c) for c in columns])
    picked = df.groupBy(*keys).agg(F.min(packed).alias("_pick"))
    return picked.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in columns])
