"""Verbatim passages of benchmark items in training documents.

Documents are cut into shards of a few megabytes.  The words of a shard that
benchmark items use at all, as far as they stand in runs long enough for a
match, are put into a suffix array.  Every suffix of every item is looked up
there by binary search; each place found is followed to the right as far as
the words agree, which gives the longest verbatim match and its location.

Items are taken in blocks of bounded size, so a benchmark of any size works;
each block costs one pass over the documents.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import tables, textops

WINDOW = 10
SHARD_BYTES = 1 << 22
BLOCK_BYTES = 1 << 25

MATCHES = "array<struct<item: string, item_word: int, word: int, words: int>>"
_MATCH = pa.struct([("item", pa.string()), ("item_word", pa.int32()), ("word", pa.int32()), ("words", pa.int32())])


class Items(NamedTuple):
    """A block of benchmark items: their ids, distinct words, word numbers from 1, and where each item begins."""

    ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    item_at: np.ndarray


def index_items(ids: pa.Array, texts: pa.Array) -> Items:
    words, item_at = textops.plain_words(texts, digits=True)
    coded = words.dictionary_encode()
    return Items(ids, coded.dictionary, coded.indices.to_numpy() + 1, item_at)


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Positions ordered by the words from there on, compared over at least ``depth`` words."""
    rank, reach = words.astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while reach < depth:
        ahead = np.zeros_like(rank)
        ahead[:-reach] = rank[reach:]
        pairs = rank * (int(ahead.max(initial=0)) + 1) + ahead
        order = np.argsort(pairs, kind="stable")
        rank[order] = np.cumsum(np.diff(pairs[order], prepend=-1) > 0)
        reach *= 2
    return order


def _first_not_below(column: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Binary search of each ``word`` between ``low`` and ``high``, where ``column`` ascends in ``order``."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        below = column[order[np.minimum(middle, len(order) - 1)]] < word
        low = np.where(open_ & below, middle + 1, low)
        high = np.where(open_ & ~below, middle, high)
    return low


def _lookup(shard: np.ndarray, wanted: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every place in ``shard`` where ``lengths[i]`` words agree with those from ``starts[i]``: ``i`` and the place."""
    depth = int(lengths.max(initial=1))
    order = suffix_array(shard, depth)
    low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(shard))
    padded = np.append(shard, np.zeros(depth, shard.dtype))
    for step in range(depth):
        at = np.flatnonzero((lengths > step) & (low < high))
        column, word = padded[step:], wanted[starts[at] + step]
        low[at], high[at] = (_first_not_below(column, order, low[at], high[at], word + more) for more in (0, 1))
    found = high - low
    suffix = np.repeat(np.arange(len(starts)), found)
    return suffix, order[np.repeat(low - np.cumsum(found) + found, found) + np.arange(len(suffix))]


def search(texts: pa.Array, items: Items, window: int) -> pa.Array:
    """The longest verbatim matches of at least ``window`` words, or of a whole shorter item, in each text."""
    words, word_at = textops.plain_words(texts, digits=True)
    sizes = np.diff(items.item_at)
    item_of = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(item_of)) - items.item_at[item_of]
    lengths = np.minimum(sizes, window)[item_of]
    suffixes = np.flatnonzero(place + lengths <= sizes[item_of])
    lengths = lengths[suffixes]
    known = pc.fill_null(pc.index_in(words, items.vocabulary), -1).to_numpy() + 1
    begin, end = textops.runs(known > 0, word_at)
    long = end - begin >= lengths.min(initial=window)
    begin, span = begin[long], (end - begin)[long] + 1
    # Long runs stand one after another, each closed by a 0 that agrees with no word.
    close = np.cumsum(span)
    origin = np.repeat(begin - close + span, span) + np.arange(close[-1] if len(close) else 0)
    shard = np.append(known, 0)[origin]
    shard[close - 1] = 0
    if not len(shard) or not len(suffixes):
        suffix = at = np.zeros(0, np.int64)
    else:
        suffix, at = _lookup(shard, items.words, suffixes, lengths)
    first, reach = suffixes[suffix], lengths[suffix]
    # A match that could begin one word earlier is part of a longer one.
    inner = (place[first] > 0) & (at > 0) & (shard[at - 1] == items.words[first - 1]) if len(at) else np.zeros(0, bool)
    first, reach, at = first[~inner], reach[~inner], at[~inner]
    growing = np.arange(len(at))
    while len(growing):
        ahead = first[growing] + reach[growing]
        growing, ahead = (x[ahead < items.item_at[item_of[first[growing]] + 1]] for x in (growing, ahead))
        growing = growing[shard[at[growing] + reach[growing]] == items.words[ahead]]
        reach[growing] += 1
    at = origin[at]
    by_place = np.lexsort((first, at))
    first, reach, at = first[by_place], reach[by_place], at[by_place]
    row = np.searchsorted(word_at, at, "right") - 1
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32()),
        pa.StructArray.from_arrays([items.ids.take(pa.array(item_of[first])), pa.array(place[first], pa.int32()),
                                    pa.array(at - word_at[row], pa.int32()), pa.array(reach, pa.int32())], fields=list(_MATCH)))


def _matches(text: Column, items: Items, window: int) -> Column:
    @F.arrow_udf(MATCHES)
    def found(column: pa.Array) -> pa.Array:
        parts = [search(part, items, window) for part in textops.chunks(column, SHARD_BYTES)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(_MATCH))

    return found(text)


def word_count(text: Column) -> Column:
    """Number of words as the matches count them."""
    @F.arrow_udf("long")
    def counted(column: pa.Array) -> pa.Array:
        parts = [np.diff(textops.plain_words(part, digits=True)[1]) for part in textops.chunks(column)]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *parts]), pa.int64())

    return counted(text)


def with_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES,
                 into: str = "matches") -> DataFrame:
    """``docs`` with ``into``: the item, the word where a match begins in item and document, and its words.

    ``items`` has the columns ``item_id`` and ``text``.  Words are compared
    without letter case (A to Z) and punctuation.  Matches cover at least
    ``window`` words, or all words of a shorter item.  Null and empty texts
    match nothing; an item without an id is reported as ''.
    """
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes)
    found = docs.withColumn(into, F.array().cast(MATCHES))
    for i in range(blocks):
        block = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == i).toArrow().combine_chunks()
        if not len(block):
            continue
        index = index_items(*[pa.chunked_array(block[c]).combine_chunks() for c in ("id", "text")])
        more = _matches(F.col("text"), index, window)
        found = found.withColumn(into, more if blocks == 1 else F.concat(F.col(f"`{into}`"), more))
        if blocks > 1:
            found = tables.saved(found, "benchmark-matches")
    return found


def decontaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` whose text shares no passage with any item."""
    found = with_matches(docs, items, window, into="shared passages")
    return found.where(F.size("shared passages") == 0).drop("shared passages")


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document its words, the words inside matches, and the items found, as a count and as a digest of their ids."""
    found = with_matches(docs.select("doc_id", "text"), items)
    hit = F.array_distinct(F.flatten(F.transform("matches", lambda m: F.sequence(m["word"], m["word"] + m["words"] - 1))))
    ids = F.array_sort(F.array_distinct(F.col("matches.item")))
    counted = found.select("doc_id", word_count(F.col("text")).alias("n_words"), F.size(hit).cast("long").alias("n_hit"), ids.alias("ids"))
    return counted.select("doc_id", "n_words", "n_hit", F.size("ids").cast("long").alias("n_items"),
                          F.sha2(F.array_join("ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with what it shares with the items of ``benchmark``."""
    return contamination(*[tables.read(spark, source_dir, name) for name in ("documents", "benchmark")])
