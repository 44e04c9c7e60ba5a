"""Near-duplicate embeddings through randomised-rotation binary codes.

Vectors are rotated at random and only the signs of the result are kept, with
one correction factor: the length of the unit vector's projection onto its own
code.  From a code and another vector follow an unbiased estimate of their
cosine and a confidence bound.  Pairs that stay under the threshold even with
that bound are dropped; all others are computed exactly in double precision.

Candidates agree in all bits of one slice of the code.  Slices get longer and
more with the number of vectors, so that chance candidates stay in proportion
to the vectors and the share of missed pairs stays the same.  Vectors that are
equal bit for bit are one node throughout, so copies cost nothing.
"""

from __future__ import annotations

import hashlib
import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import graph, tables

COSINE = 0.95
# Share of pairs at exactly the threshold that no slice finds; far fewer are missed above it.
MISSED = 0.002
# Standard deviations of the estimate's error that the bound allows for.
CONFIDENCE = 5.0
SEED = 20_240_601
CODED = "struct<node: binary, code: binary, factor: double, slices: array<long>>"


def code_shape(vectors: int) -> tuple[int, int]:
    """Number of slices and bits per slice for so many vectors."""
    bits = max(8, math.ceil(math.log2(max(2, vectors))))
    agree = (1 - math.acos(COSINE) / math.pi) ** bits
    return math.ceil(math.log(MISSED) / math.log(1 - agree)), bits


@lru_cache(maxsize=4)
def rotation(size: int, code_bits: int) -> np.ndarray:
    """Random rotations of ``size`` dimensions stacked to ``code_bits`` rows, scaled to keep lengths on average."""
    random = np.random.default_rng(SEED)
    stacked = [np.linalg.qr(random.standard_normal((size, size)))[0] for _ in range(-(-code_bits // size))]
    return np.concatenate(stacked)[:code_bits] * np.sqrt(size / code_bits)


def unit_rows(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Rows of valid vectors and these scaled to length 1, for each length of vector in the column.

    Null, empty and zero vectors and those with null or non-finite components
    are left out.
    """
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    out = []
    for size in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == size)
        values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        values = values.reshape(len(rows), size)
        largest = np.abs(values).max(axis=1)
        good = np.isfinite(largest) & (largest > 0)
        # Scaling by the largest component first keeps the squares of huge and tiny vectors finite.
        scaled = values[good] / largest[good, None]
        out.append((rows[good], scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))))
    return out


def coded(embedding: Column, slices: int, bits: int) -> Column:
    """Fingerprint, binary code, correction factor and code slices; null for a vector that links with nothing."""
    @F.arrow_udf(CODED)
    def encode(column: pa.Array) -> pa.Array:
        found: list[dict | None] = [None] * len(column)
        for rows, vectors in unit_rows(column):
            turned = vectors @ rotation(vectors.shape[1], slices * bits).T
            signs = turned > 0
            factors = np.abs(turned).sum(axis=1) / np.sqrt(slices * bits) / np.sqrt((turned * turned).sum(axis=1))
            keys = signs.reshape(len(rows), slices, bits) @ (1 << np.arange(bits))
            packed = np.packbits(signs, axis=1)
            for i, row in enumerate(rows.tolist()):
                found[row] = {"node": hashlib.blake2b(vectors[i].tobytes(), digest_size=16).digest(),
                              "code": packed[i].tobytes(), "factor": float(factors[i]), "slices": keys[i].tolist()}
        return pa.array(found, pa.struct([("node", pa.binary()), ("code", pa.binary()), ("factor", pa.float64()),
                                          ("slices", pa.list_(pa.int64()))]))

    return encode(embedding)


def estimates(codes: np.ndarray, factors: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosine of each coded vector (signs as -1 and 1) with another unit vector, and the error's scale."""
    code_bits = codes.shape[1]
    turned = others @ rotation(others.shape[1], code_bits).T
    turned /= np.sqrt((turned * turned).sum(axis=1, keepdims=True))
    estimate = (codes * turned).sum(axis=1) / np.sqrt(code_bits) / factors
    return estimate, np.sqrt(1 - factors ** 2) / factors / np.sqrt(code_bits - 1)


def possible(code: Column, factor: Column, other: Column, code_bits: int) -> Column:
    """Whether the cosine of a coded vector and ``other`` may reach the threshold."""
    @F.arrow_udf("boolean")
    def bounded(codes: pa.Array, factors: pa.Array, others: pa.Array) -> pa.Array:
        out = np.zeros(len(codes), bool)
        for rows, vectors in unit_rows(others):
            packed = np.frombuffer(b"".join(codes.take(pa.array(rows)).to_pylist()), np.uint8).reshape(len(rows), -1)
            signs = np.unpackbits(packed, axis=1, count=code_bits) * 2.0 - 1.0
            estimate, scale = estimates(signs, factors.to_numpy(zero_copy_only=False)[rows], vectors)
            # The error shrinks with the angle; at the threshold it has this share of its full scale.
            out[rows] = estimate + CONFIDENCE * scale * np.sqrt(1 - COSINE ** 2) >= COSINE
        return pa.array(out)

    return bounded(code, factor, other)


def cosine(left: Column, right: Column) -> Column:
    """Cosine in double precision; 0 for vectors of different length."""
    @F.arrow_udf("double")
    def exact(a: pa.Array, b: pa.Array) -> pa.Array:
        out = np.zeros(len(a))
        for rows, x in unit_rows(a):
            for others, y in unit_rows(b.take(pa.array(rows))):
                if x.shape[1] == y.shape[1]:
                    out[rows[others]] = (x[others] * y).sum(axis=1)
        return pa.array(out)

    return exact(left, right)


def near_duplicates(vectors: DataFrame) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id``, ``embedding``).

    ``n_links`` counts the other rows at a cosine of at least 0.95.  Vectors
    that are null, zero or hold null or non-finite components link with
    nothing, not even with their copies, and are kept.
    """
    vectors = vectors.select("vec_id", "embedding")
    slices, bits = code_shape(vectors.count())
    rows = tables.saved(vectors.select("vec_id", "embedding", coded(F.col("embedding"), slices, bits).alias("c"))
                        .select("vec_id", "embedding", "c.*"), "codes")
    valid = rows.where("node is not null")
    groups = valid.groupBy("node").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    nodes = tables.saved(valid.dropDuplicates(["node"]).join(groups, "node").drop("vec_id"), "nodes")
    keys = nodes.select("node", F.posexplode("slices").alias("slice", "value"))
    pairs = keys.withColumnRenamed("node", "u").join(keys.withColumnRenamed("node", "v"), ["slice", "value"]).where(
        "u < v").select("u", "v").distinct()
    left = nodes.select(F.col("node").alias("u"), "code", "factor")
    right = nodes.select(F.col("node").alias("v"), F.col("embedding").alias("other"))
    likely = pairs.join(left, "u").join(right, "v").where(
        possible(F.col("code"), F.col("factor"), F.col("other"), slices * bits)).select("u", "v", "other")
    exact = likely.join(nodes.select(F.col("node").alias("u"), "embedding"), "u").select(
        "u", "v", cosine(F.col("embedding"), F.col("other")).alias("cosine"))
    links = tables.saved(exact.where(F.col("cosine") >= COSINE).select("u", "v"), "links")

    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    linked = both.join(groups.select(F.col("node").alias("v"), "copies"), "v").groupBy("u").agg(
        F.sum("copies").alias("others")).withColumnRenamed("u", "node")
    roots = graph.components(links)
    rooted = groups.join(linked, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component"))
    known = rooted.join(first, "root").select(
        "node", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"), "component")
    joined = rows.select("vec_id", "node").join(known, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component"))
    return joined.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate links and components among all ``embeddings``."""
    return near_duplicates(tables.read(spark, source_dir, "embeddings"))
