"""How far the word use of a language's sources differs, and by which words.

A source's word counts are held as bitmaps: for every count, the set of terms
that the source uses that often.  Intersecting a bitmap of one source with
one of another and counting its bits gives the number of terms with that pair
of counts at once.  Their divergence depends on the two counts only, so it is
worked out once per pair of counts and not per term.  Terms that a source
does not use are the complement of all its bitmaps.

Bitmaps are made of words of 64 terms of similar frequency, because then few
different counts meet in a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import tables, textops

MIN_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 10 ** 9
# Terms handled together, and the text counted together before anything is shuffled.
SLICE_TERMS = 1 << 14
COUNTED_BYTES = 1 << 24


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in ascending order and the sum of each one's values."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(values[order], first) if len(first) else values


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences of each term, and documents that have it."""
    schema = "lang string, source string, term string, n long, docs long"

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in textops.chunks(batch.column(2), COUNTED_BYTES):
                lang, source = (c.slice(at, len(part)).dictionary_encode() for c in batch.columns[:2])
                at += len(part)
                sources = max(1, len(source.dictionary))
                group = lang.indices.to_numpy().astype(np.int64) * sources + source.indices.to_numpy()
                words, word_at = textops.plain_words(part)
                coded = words.dictionary_encode()
                count = max(1, len(coded.dictionary))
                keys = np.repeat(np.arange(len(part)), np.diff(word_at)) * count + coded.indices.to_numpy()
                keys.sort()
                first = np.flatnonzero(np.diff(keys, prepend=-1))
                keys, n = keys[first], np.diff(first, append=len(keys))
                keys = group[keys // count] * count + keys % count
                _, documents = _sums(keys, np.ones_like(n))
                keys, n = _sums(keys, n)
                group, term = keys // count, keys % count
                yield pa.RecordBatch.from_arrays([
                    *[d.take(pa.array(i)) for d, i in ((lang.dictionary, group // sources), (source.dictionary, group % sources),
                                                       (coded.dictionary, term))], pa.array(n), pa.array(documents)],
                    ["lang", "source", "term", "n", "docs"])

    return docs.select("lang", "source", "text").mapInArrow(counted, schema).groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def bitmaps(source: np.ndarray, term: np.ndarray, n: np.ndarray, sources: int, terms: int) -> tuple[np.ndarray, ...]:
    """``word, source, count, bits`` in that order, one entry per count that a source has in a word of 64 terms.

    Terms a source does not use appear under count 0.
    """
    order = np.lexsort((n, source, term // 64))
    word, source, n, bit = term[order] // 64, source[order], n[order], np.uint64(1) << (term[order] % 64).astype(np.uint64)
    first = np.flatnonzero((np.diff(word, prepend=-1) != 0) | (np.diff(source, prepend=-1) != 0) | (np.diff(n, prepend=-1) != 0))
    bits = np.bitwise_or.reduceat(bit, first) if len(first) else bit
    word, source, n = word[first], source[first], n[first]
    words = -(-terms // 64)
    full = np.full(words, ~np.uint64(0))
    if terms % 64:
        full[-1] = (np.uint64(1) << np.uint64(terms % 64)) - np.uint64(1)
    used = np.zeros((words, sources), np.uint64)
    np.bitwise_or.at(used, (word, source), bits)
    unused = full[:, None] & ~used
    at = np.nonzero(unused)
    word, source = np.append(word, at[0]), np.append(source, at[1])
    n, bits = np.append(n, np.zeros(len(at[0]), np.int64)), np.append(bits, unused[at])
    order = np.lexsort((n, source, word))
    return word[order], source[order], n[order], bits[order]


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def share(n: int, total: int, terms: int) -> int:
    """A term's smoothed share of all words, in parts of ``SCALE``; Python integers keep it exact at any size."""
    return 1 + SCALE * (n + 2) // (total + 2 * terms)


def source_pairs(word: np.ndarray, source: np.ndarray, bits: np.ndarray, p: np.ndarray, sources: int) -> np.ndarray:
    """The divergence of every two sources, summed over the terms of all bitmaps."""
    out = np.zeros((sources, sources), np.int64)
    cuts = np.flatnonzero(np.diff(word, prepend=-1, append=-1))
    for a, b in zip(cuts, cuts[1:]):
        first = np.flatnonzero(np.diff(source[a:b], prepend=-1))
        here = source[a:b][first]
        for i, start, stop in zip(here, first, np.append(first[1:], b - a)):
            own = slice(a + start, a + stop)
            joint = np.bitwise_count(bits[own, None] & bits[None, a:b]) * divergence(p[own, None], p[None, a:b])
            out[i, here] += np.add.reduceat(joint.sum(axis=0), first)
    return out


def _compare(terms: pa.Table, groups: pa.Table) -> pa.Table:
    """Pair sums and leading terms of one slice of a language's terms."""
    names, totals = groups["source"].combine_chunks(), groups["total"].to_pylist()
    counts = terms["counts"].combine_chunks()
    sizes = np.diff(counts.offsets.to_numpy())
    n = counts.flatten().field("n").to_numpy()
    source = pc.index_in(counts.flatten().field("source"), names).to_numpy().astype(np.int64)
    order = np.argsort(-np.bincount(np.repeat(np.arange(len(sizes)), sizes), n, len(sizes)), kind="stable")
    number = np.empty_like(order)
    number[order] = np.arange(len(order))
    term = np.repeat(number, sizes)
    all_terms, lang_total = groups["terms"][0].as_py(), sum(totals)

    def shares(of: np.ndarray, n: np.ndarray) -> np.ndarray:
        keys, back = np.unique(np.stack([of, n]), axis=1, return_inverse=True)
        values = [share(c, totals[s], all_terms) for s, c in keys.T.tolist()]
        return np.array(values, np.int64)[back] if values else np.zeros(0, np.int64)

    word, owner, count, bits = bitmaps(source, term, n, len(names), len(order))
    sums = source_pairs(word, owner, bits, shares(owner, count), len(names))
    left, right = np.nonzero(~np.eye(len(names), dtype=bool))

    in_lang = np.bincount(term, n, len(order)).astype(np.int64)
    levels, back = np.unique(in_lang, return_inverse=True)
    q = np.array([share(c, lang_total, all_terms) for c in levels.tolist()], np.int64)[back][term] if len(term) else term
    p = shares(source, n)
    over = np.flatnonzero(p > q)
    value, at = divergence(p[over], q[over]), pa.array(order[term[over]])
    leading = pa.table({"source": pa.array(source[over]), "item": terms["term"].combine_chunks().take(at), "value": pa.array(value)})
    leading = leading.sort_by([("source", "ascending"), ("value", "descending"), ("item", "ascending")])
    of = leading["source"].to_numpy()
    leading = leading.filter(pa.array(np.arange(len(of)) - np.searchsorted(of, of) < TOP_TERMS))
    lang = groups["lang"][0].as_py()
    size = len(left) + len(leading)
    return pa.table({
        "lang": pa.array([lang] * size, pa.string()),
        "source": pa.concat_arrays([names.take(pa.array(left)), names.take(leading["source"].combine_chunks())]),
        "part": pa.array(["pair"] * len(left) + ["term"] * len(leading), pa.string()),
        "item": pa.concat_arrays([names.take(pa.array(right)), leading["item"].combine_chunks()]),
        "value": pa.concat_arrays([pa.array(sums[left, right]), leading["value"].combine_chunks()])})


def compare_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``lang, source, part, item, value, rank``: how far each source is from the others, and its most typical terms.

    Part ``pair`` has every other source of the language, part ``term`` up to
    ten terms that the source uses more than its language does.  Only terms
    in at least ``min_documents`` documents of a language count.  Null
    languages, sources and texts are taken as ''; a source without such terms
    is compared by its smoothed shares, and with value 0 if its language has none.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = tables.saved(
        term_counts(docs).groupBy("lang", "term").agg(
            F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
        .where(F.col("docs") >= min_documents).drop("docs"), "term-counts")
    slices = -(-kept.count() // SLICE_TERMS) or 1
    occurring = docs.select("lang", "source", F.lit(0).cast("long").alias("n"))
    totals = kept.select("lang", F.inline("counts")).unionByName(occurring).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = tables.saved(totals.join(sizes, "lang", "left").select(
        "lang", "source", "total", F.coalesce("terms", F.lit(0)).alias("terms")), "source-totals").withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    sliced = kept.withColumn("slice", F.pmod(F.xxhash64("term"), F.lit(slices)).cast("int"))
    found = sliced.groupBy("lang", "slice").cogroup(groups.groupBy("lang", "slice")).applyInArrow(
        _compare, "lang string, source string, part string, item string, value long")
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return summed.withColumn("rank", F.row_number().over(best)).where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))


def source_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every source of ``documents`` compared with the others of its language."""
    return compare_sources(tables.read(spark, source_dir, "documents"))
