"""Reusable column expressions: hashes, price parsing, the formula score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def portable_hash(seed, *cols) -> Column:
    """Unsigned 32-bit hash of ``'seed:col1:col2...'``.

    The first eight hex digits of the MD5 of the text, read as an unsigned
    number.  It depends only on the values, never on partitioning, and any
    engine with MD5 reproduces it.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def unit_hash(seed, *cols) -> Column:
    """``portable_hash`` scaled to [0, 1)."""
    return portable_hash(seed, *cols) / F.lit(float(2 ** 32))


# Accepted price text after trimming blanks and removing thousands commas:
# digits with an optional decimal point and at most two decimals.
PRICE_PATTERN = r"^[0-9]+(\.[0-9]{0,2})?\z"


def parse_price(col) -> Column:
    """Price text such as ``' 1,299.00 '`` as a double; anything else is NULL."""
    c = F.col(col) if isinstance(col, str) else col
    cleaned = F.regexp_replace(F.trim(c), ",", "")
    return F.when(cleaned.rlike(PRICE_PATTERN), cleaned.cast("double"))


def formula_probability(cust_col="cust_id", acct_col="acct_num") -> Column:
    """Deterministic stand-in probability for ranking and metric checks.

    ``((cust_id * 7919 + acct_num * 104729) mod 10007) / 10007``.
    """
    c = F.col(cust_col) if isinstance(cust_col, str) else cust_col
    a = F.col(acct_col) if isinstance(acct_col, str) else acct_col
    return (F.pmod(c * F.lit(7919) + a * F.lit(104729), F.lit(10007)).cast("double")
            / F.lit(10007.0))


def positive_class_probability(col="probability") -> Column:
    """Probability of class 1 from an ML probability vector, without a Python UDF."""
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(col) if isinstance(col, str) else col)[1]


def threshold_class(prob, threshold: float = 0.5) -> Column:
    """1 when ``prob >= threshold`` (a tie counts as class 1), else 0."""
    p = F.col(prob) if isinstance(prob, str) else prob
    return F.when(p >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0))
