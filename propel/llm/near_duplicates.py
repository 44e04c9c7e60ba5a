"""Near-duplicate documents by consistent weighted sampling of TF-IDF shingles.

A text is the weighted set of its five-word shingles.  Improved consistent
weighted sampling draws one shingle per hash function so that two texts agree
with probability equal to their weighted Jaccard similarity.  Texts that
agree in a whole band of draws are candidates, candidates are verified by
their exact similarity, and classes are the connected components of the
verified links.

Within a bucket of candidates every text is first compared with one leader,
not with every other text, so large groups of copies stay linear.  Where
buckets still hold several classes, a second round adds other leaders, also
those of narrower buckets, of texts that agree in two or three bands at once:
there the leader is among a text's closest relatives.  In buckets that are
still mixed after that, all texts of different classes are compared, block by
block, so that two texts similar only to each other are found as well.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import graph, tables, textops

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# 14 bands of 4 draws miss one pair in 1,600 at a similarity of 0.8.
BANDS, BAND_DRAWS = 14, 4
# For each round of leaders, its kinds of buckets: the bands that must agree besides the first, as distances from it.
ROUNDS = (((),), ((), (1,), (2,), (3,), (1, 3)))
# Document frequencies are counted for this many groups of shingles, whatever the corpus size.
FREQUENCY_SLOTS = 1 << 18
# Damps the inverse document frequency: a shingle in a third of all texts still weighs 0.95 of a rare one, since
# copies of a large group must not make their own text worthless.
IDF_PRIOR = 1000.0
# Mixed buckets are compared in blocks of about this many bytes; a short text counts as SHORT_BYTES, which bounds their number.
BLOCK_BYTES, SHORT_BYTES = 1 << 20, 1 << 10
# So many shingles at a time are laid out as a matrix.
MATRIX_COLUMNS = 4096


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash (48 bits) and count of every distinct shingle, ordered by row and hash.

    A text of fewer than five words is one shingle; one without words has none.
    """
    text = textops.unpack(column)
    starts, ends = textops.words(text.points, text.point_at)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 3
    row = np.searchsorted(text.point_at, starts, "right") - 1
    hashed = np.concatenate([textops.RunHasher(text.points)(starts, ends), np.zeros(SHINGLE_WORDS, np.uint64)])
    n = len(starts)
    last = np.searchsorted(row, row, "right") - np.arange(n)
    first = np.ones(n, bool)
    first[1:] = row[1:] != row[:-1]
    window = np.zeros(n, np.uint64)
    for i in range(SHINGLE_WORDS):
        window = window * np.uint64(0x2545F4914F6CDD1D) + np.where(last > i, hashed[i:n + i], np.uint64(0))
    keep = first | (last >= SHINGLE_WORDS)
    packed = np.sort((row[keep].astype(np.uint64) << np.uint64(48)) | (textops.mix(window[keep]) >> np.uint64(16)))
    new = np.flatnonzero(np.concatenate([[True], packed[1:] != packed[:-1]]))
    counts = np.diff(np.append(new, len(packed)))
    packed = packed[new]
    return (packed >> np.uint64(48)).astype(np.int64), packed & np.uint64((1 << 48) - 1), counts


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """Weight factor per shingle slot from all of ``texts`` (one string column)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, seen = np.zeros(FREQUENCY_SLOTS, np.int64), 0
        for batch in batches:
            seen += batch.num_rows
            for part in textops.chunks(batch.column(0)):
                _, hashed, _ = shingles(part)
                found += np.bincount((hashed % np.uint64(FREQUENCY_SLOTS)).astype(np.int64), minlength=FREQUENCY_SLOTS)
        slots = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(slots, -1)), pa.array(np.append(found[slots], seen))],
                                         ["slot", "n"])

    counted = texts.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    slot, n = counted["slot"].to_numpy(), counted["n"].to_numpy()
    frequency = np.zeros(FREQUENCY_SLOTS)
    frequency[slot[slot >= 0]] = n[slot >= 0]
    total = n[slot < 0].sum() + 1
    return np.log(IDF_PRIOR + total / np.maximum(1, np.minimum(frequency, total))).astype(np.float32)


def weights(column: pa.Array, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row, hashed, counts = shingles(column)
    return row, hashed, counts * idf[(hashed % np.uint64(len(idf))).astype(np.int64)]


@lru_cache(maxsize=1)
def _quantiles() -> tuple[np.ndarray, np.ndarray]:
    """Gamma(2, 1) at 65,536 evenly spaced probabilities, by inverting its distribution function, and its logarithm."""
    x = np.linspace(0, 30, 2_000_001)
    r = np.interp((np.arange(65536) + 0.5) / 65536, 1 - (1 + x) * np.exp(-x), x)
    return r.astype(np.float32), np.log(r).astype(np.float32)


def draws(column: pa.Array, idf: np.ndarray) -> np.ndarray:
    """The consistent weighted samples of each text, one column per hash function; all zero without words."""
    gamma, log_gamma = _quantiles()
    out = np.zeros((len(column), BANDS * BAND_DRAWS), np.uint64)
    row, hashed, weight = weights(column, idf)
    if not len(row):
        return out
    log_weight = np.log(weight).astype(np.float32)
    begin = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
    sizes = np.diff(np.append(begin, len(row)))
    low = np.uint64(0xFFFF)
    for k in range(out.shape[1]):
        seed = textops.mix(np.array([k + 1], np.uint64))[0]
        bits = (hashed ^ seed) * np.uint64(0x9E3779B97F4A7C15)
        bits = (bits ^ (bits >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        r = gamma[(bits >> np.uint64(48)).astype(np.int64)]
        c = log_gamma[((bits >> np.uint64(32)) & low).astype(np.int64)]
        beta = ((bits >> np.uint64(16)) & low).astype(np.float32) / np.float32(65536)
        step = np.floor(log_weight / r + beta)
        key = c - r * (step - beta + 1)
        at = np.flatnonzero(key == np.repeat(np.minimum.reduceat(key, begin), sizes))
        at = at[np.searchsorted(at, begin)]
        out[row[at], k] = textops.mix(hashed[at] * np.uint64(31) + step[at].astype(np.int64).astype(np.uint64)) | np.uint64(1)
    return out


def band_keys(text: Column, idf: np.ndarray) -> Column:
    """One key per band of draws; null for a text without words."""
    @F.arrow_udf("array<long>")
    def keyed(column: pa.Array) -> pa.Array:
        parts = []
        for part in textops.chunks(column):
            drawn = draws(part, idf)
            keys = np.zeros((len(part), BANDS), np.uint64)
            for i in range(BAND_DRAWS):
                keys = textops.mix(keys + drawn[:, i::BAND_DRAWS])
            empty = drawn[:, 0] == 0
            offsets = pa.array(np.arange(len(part) + 1) * BANDS, pa.int32(), mask=np.append(empty, False))
            parts.append(pa.ListArray.from_arrays(offsets, pa.array(keys.view(np.int64).ravel())))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))

    return keyed(text)


def similarity(a: Column, b: Column, idf: np.ndarray) -> Column:
    """Weighted Jaccard similarity of two texts' shingles; 0 when neither has words."""
    @F.arrow_udf("double")
    def compared(left: pa.Array, right: pa.Array) -> pa.Array:
        out, at = [], 0
        for part in textops.chunks(longer_texts(left, right)):
            sides = [weights(x.slice(at, len(part)), idf) for x in (left, right)]
            at += len(part)
            row, hashed, weight = (np.concatenate(x) for x in zip(*sides))
            total = np.bincount(row, weight, len(part))
            key = (row.astype(np.uint64) << np.uint64(48)) | hashed.astype(np.uint64)
            order = np.argsort(key, kind="stable")
            key, weight, row = key[order], weight[order], row[order]
            both = np.flatnonzero(key[1:] == key[:-1])
            shared = np.bincount(row[both], np.minimum(weight[both], weight[both + 1]), len(part))
            out.append(shared / np.maximum(total - shared, 1e-9))
        return pa.array(np.concatenate(out) if out else np.zeros(0))

    return compared(a, b)


def longer_texts(left: pa.Array, right: pa.Array) -> pa.Array:
    """The longer text of each pair, by which the pairs are cut into chunks."""
    longer = pc.greater(pc.binary_length(left), pc.binary_length(right))
    return pc.if_else(longer, left, right)


def _verified(pairs: DataFrame, texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """Those of the ``u, v`` text digests whose similarity reaches the threshold."""
    left = texts.select(F.col("digest").alias("u"), F.col("text").alias("left"))
    right = texts.select(F.col("digest").alias("v"), F.col("text").alias("right"))
    compared = pairs.join(left, "u").join(right, "v").select(
        "u", "v", similarity(F.col("left"), F.col("right"), idf).alias("similarity"))
    return compared.where(F.col("similarity") >= SIMILARITY).select("u", "v")


def _buckets(members: DataFrame, kinds: Sequence[tuple[int, ...]]) -> DataFrame:
    """One row per text, kind and band; texts share a bucket when that band and those at the kind's distances agree."""
    def keys(kind: int, distances: tuple[int, ...]) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda band: F.xxhash64(
            F.lit(kind), band, *[F.get("bands", (band + d) % BANDS) for d in (0, *distances)]))

    return members.select("digest", "root", F.explode(
        F.concat(*[keys(i, distances) for i, distances in enumerate(kinds)])).alias("bucket"))


def _unsettled(members: DataFrame) -> DataFrame:
    """The texts that share a bucket with a text of another class."""
    keyed = _buckets(members, ((),))
    mixed = keyed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    digests = keyed.join(mixed.select("bucket"), "bucket", "left_semi").select("digest").distinct()
    return tables.saved(members.join(digests, "digest", "left_semi"), "unsettled")


def _levels(column: pa.Array, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, key and weight of every shingle, with a key of its own for each repetition within a text.

    The weight that two texts share is then the sum over their common keys.
    """
    parts, at = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.float32))], 0
    for part in textops.chunks(column):
        row, hashed, counts = shingles(part)
        level = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        hashed = np.repeat(hashed, counts).astype(np.uint64)
        key = textops.mix(hashed + level.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        parts.append((np.repeat(row, counts) + at, key, idf[(hashed % np.uint64(len(idf))).astype(np.int64)]))
        at += len(part)
    row, key, weight = (np.concatenate(x) for x in zip(*parts))
    return row, key, weight


def similar_pairs(left: pa.Array, right: pa.Array, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of all pairs, one text from each side, whose similarity reaches the threshold."""
    (row, key, weight), (other_row, other_key, other_weight) = _levels(left, idf), _levels(right, idf)
    total = np.bincount(row, weight, len(left))[:, None] + np.bincount(other_row, other_weight, len(right))
    common = np.intersect1d(key, other_key)
    shared = np.zeros(total.shape, np.float32)

    def matrix(keys: np.ndarray, rows: np.ndarray, values: np.ndarray, part: np.ndarray, n: int) -> np.ndarray:
        at = np.minimum(np.searchsorted(part, keys), len(part) - 1)
        found = part[at] == keys
        out = np.zeros((n, len(part)), np.float32)
        out[rows[found], at[found]] = values[found]
        return out

    for start in range(0, len(common), MATRIX_COLUMNS):
        part = common[start:start + MATRIX_COLUMNS]
        shared += matrix(key, row, weight, part, len(left)) @ matrix(
            other_key, other_row, np.ones(len(other_key), np.float32), part, len(right)).T
    return np.nonzero((shared > 0) & (shared >= SIMILARITY * (total - shared)))


def _remaining_links(members: DataFrame, texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """``u, v``: the classes joined by a similar pair of texts in any bucket that holds several classes.

    In each bucket the texts outside its largest class are compared with all
    others.  Both sides are dealt into blocks, and each pair of blocks is a
    group of its own.
    """
    size = F.greatest(F.octet_length("text"), F.lit(SHORT_BYTES)).cast("long").alias("size")
    buckets = _buckets(members, ((),)).join(texts.select("digest", size), "digest")
    by_class = buckets.groupBy("bucket", "root").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    # Of two texts one was the other's leader.
    mixed = by_class.groupBy("bucket").agg(
        F.max(F.struct("size", "root")).alias("largest"), F.sum("size").alias("size"), F.sum("n").alias("n")).where(
        "n > 2 and size > largest.size").select(
        "bucket", F.col("largest.root").alias("largest"),
        F.ceil((F.col("size") - F.col("largest.size")) / BLOCK_BYTES).alias("rows"),
        F.ceil(F.col("size") / BLOCK_BYTES).alias("columns"))
    dealt = buckets.drop("size").join(mixed, "bucket")

    def side(rows: DataFrame, own: str, across: str, n_own: str, n_across: str) -> DataFrame:
        return rows.select("bucket", "digest", "root", F.lit(own == "row").alias("outside"),
                           F.pmod(F.xxhash64("digest"), F.col(n_own)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.col(n_across) - 1)).alias(across))

    cells = side(dealt.where("root != largest"), "row", "column", "rows", "columns").unionByName(
        side(dealt, "column", "row", "columns", "rows"))

    def compared(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        sides = [cell.filter(mask) for mask in (cell["outside"], pc.invert(cell["outside"]))]
        left, right = (x["text"].combine_chunks() for x in sides)
        i, j = similar_pairs(left, right, idf) if len(left) and len(right) else (np.zeros(0, np.int64),) * 2
        links = pa.table({"u": sides[0]["root"].take(pa.array(i)), "v": sides[1]["root"].take(pa.array(j))})
        return links.filter(pc.not_equal(links["u"], links["v"])).group_by(["u", "v"]).aggregate([])

    return cells.join(texts, "digest").select("bucket", "row", "column", "outside", "root", "text").groupBy(
        "bucket", "row", "column").applyInArrow(compared, "u binary, v binary")


def _merged(rooted: DataFrame, roots: DataFrame) -> DataFrame:
    """``rooted`` with each root replaced by the one it has been merged into."""
    renamed = roots.select(F.col("node").alias("root"), F.col("root").alias("merged"))
    return rooted.join(renamed, "root", "left").withColumn("root", F.coalesce("merged", "root")).drop("merged")


def classes(docs: DataFrame) -> DataFrame:
    """``doc_id, digest, class_id, kept`` for every row of ``docs`` (``doc_id``, ``text``).

    ``class_id`` is the smallest id in the class.  ``kept`` marks one text per
    class, the one with that id.  A null text or one without words is in a
    class of its own and kept.  Rows repeated with the same id and text get
    the same result.
    """
    texts = docs.select("doc_id", "text", F.unhex(F.md5("text")).alias("digest"))
    idf = document_frequencies(docs.select("text"))
    keyed = tables.saved(texts.select("doc_id", "digest", band_keys(F.col("text"), idf).alias("bands")), "signatures")
    distinct = keyed.where("bands is not null").dropDuplicates(["digest"])
    members = _unsettled(distinct.select("digest", "bands", F.col("digest").alias("root")))
    # One text per digest: copies are reduced where they are read.
    texts = tables.saved(texts.select("digest", "text").join(members.select("digest"), "digest", "left_semi")
                         .groupBy("digest").agg(F.any_value("text").alias("text")), "candidate-texts")
    rooted = keyed.withColumn("root", F.col("digest"))
    for number, kinds in enumerate(ROUNDS):
        if number:
            members = _unsettled(_merged(members, roots))
        buckets = _buckets(members, kinds)
        # One order for all buckets first, so that a group of copies has few leaders; then one per bucket, so that
        # a text meets many different ones.
        order = F.xxhash64("digest", "bucket") if number else F.xxhash64("digest")
        leaders = buckets.groupBy("bucket").agg(
            F.min(F.struct(order, "digest", "root")).alias("leader"),
            F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("bucket", "leader")
        pairs = buckets.join(leaders, "bucket").where("root != leader.root").select(
            F.least("digest", "leader.digest").alias("u"), F.greatest("digest", "leader.digest").alias("v")).distinct()
        root = members.select("digest", "root")
        links = _verified(pairs, texts, idf).join(root.toDF("u", "a"), "u").join(root.toDF("v", "b"), "v")
        roots = graph.components(links.select(F.col("a").alias("u"), F.col("b").alias("v")))
        rooted = _merged(rooted, roots)
    members = _unsettled(_merged(members, roots))
    rooted = _merged(rooted, graph.components(_remaining_links(members, texts, idf)))
    with_words = rooted.where("bands is not null")
    first = with_words.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.min(
        F.struct(F.col("doc_id").isNull(), "doc_id", "digest")).alias("pick"))
    joined = with_words.join(first, "root").select(
        "doc_id", "digest", "class_id",
        (F.col("doc_id").eqNullSafe(F.col("pick.doc_id")) & (F.col("digest") == F.col("pick.digest"))).alias("kept"))
    alone = rooted.where("bands is null").select("doc_id", "digest", F.col("doc_id").alias("class_id"),
                                                 F.lit(True).alias("kept"))
    return joined.unionByName(alone)


def representatives(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stand for their class, all columns unchanged; repeated rows of one stay once."""
    keys = classes(docs).where("kept and digest is not null").select(
        F.col("doc_id").alias("kept_id"), F.col("digest").alias("kept_digest")).distinct()
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    keyed = row.withColumn("id", F.col("document.doc_id")).withColumn("digest", F.unhex(F.md5("document.text")))
    without_text = keyed.where("document.text is null")
    same = (F.col("digest") == F.col("kept_digest")) & F.col("id").eqNullSafe(F.col("kept_id"))
    kept = keyed.join(keys, same, "left_semi").dropDuplicates(["id", "digest"])
    return kept.unionByName(without_text).select("document.*")


def document_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate class of every document and whether it stands for its class."""
    return classes(tables.read(spark, source_dir, "documents")).select("doc_id", "class_id", "kept")
