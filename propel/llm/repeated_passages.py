"""Removal of passages that repeat across documents.

Texts are cut into units at line ends and sentence ends.  Units are compared
without white space and letter case.  Of equal units anywhere in the corpus
the earliest stays, by document id and place.  Later ones are joined into
runs, and each run is followed word by word into the sentences before and
after it, as far as they agree with its earlier copy: a copied passage may
begin and end inside sentences.  What has at least ``MIN_WORDS`` words then is
cut out.  Shorter runs stay, since a single common sentence is no copied passage.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import tables, textops

MIN_WORDS = 25
LAST_ID = (1 << 63) - 1


class Units(NamedTuple):
    """Units of some texts in order: hash, words, first code point and, per text, the number of its first unit."""

    hashes: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    unit_at: np.ndarray


def cut(text: textops.Text) -> Units:
    points, edges = text.points, text.point_at
    ink = np.flatnonzero((points != 0x20) & ((points < 0x09) | (points > 0x0D)))
    ink_at = np.searchsorted(ink, edges)
    if not len(ink):
        return Units(np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2, ink_at)
    shown = points[ink]
    lines = np.cumsum(points == 0x0A, dtype=np.int32)[ink]
    apart = np.diff(ink, prepend=-2) > 1
    opens = np.zeros(len(ink) + 1, bool)
    opens[ink_at] = True
    word = apart | opens[:-1]
    opens[1:-1] |= (lines[1:] != lines[:-1]) | (apart[1:] & np.isin(shown[:-1], [ord(c) for c in ".!?"]))
    first = np.flatnonzero(opens[:-1])
    ends = np.append(first[1:], len(ink))
    counted = np.append(0, np.cumsum(word))
    hashes = textops.RunHasher(textops.lower_case()[shown])(first, ends)
    return Units(hashes, counted[ends] - counted[first], ink[first], np.searchsorted(first, ink_at))


def unit_hashes(text: Column) -> Column:
    """The hash of every unit of each text, in order."""
    @F.arrow_udf("array<long>")
    def hashed(column: pa.Array) -> pa.Array:
        parts = []
        for part in textops.chunks(column):
            units = cut(textops.unpack(part))
            parts.append(pa.ListArray.from_arrays(pa.array(units.unit_at, pa.int32()),
                                                  pa.array(units.hashes.view(np.int64))))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))

    return hashed(text)


def passages(repeated: Column) -> Column:
    """Runs of neighbouring repeated units, and the units that stand before and after their earlier copies.

    ``repeated`` lists a document's repeated units with how often each occurs
    and where it stands first.  At either end the rarest of up to three units
    tells the earlier copy, since a common sentence may stand first elsewhere.
    """
    source = pa.struct([("id", pa.int64()), ("row_key", pa.int64())])
    side = pa.struct([("source", source), ("place", pa.int32())])
    kind = pa.struct([("first", pa.int32()), ("last", pa.int32()), ("before", side), ("after", side)])
    document = "struct<source: struct<id: long, row_key: long>, place: int>"

    @F.arrow_udf(f"array<struct<first: int, last: int, before: {document}, after: {document}>>")
    def joined(column: pa.Array) -> pa.Array:
        units, sizes = column.flatten(), pc.list_value_length(column).to_numpy()
        row, place, n = np.repeat(np.arange(len(column)), sizes), units.field("place").to_numpy(), units.field("n").to_numpy()
        order = np.lexsort((place, row))
        row, place, n = row[order], place[order], n[order]
        first = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(place, prepend=-1) != 1))
        last = np.append(first[1:], len(row))[:len(first)] - 1
        run, number = np.repeat(np.arange(len(first)), last - first + 1), np.arange(len(row))

        def beside(near: np.ndarray, end: np.ndarray, step: int) -> pa.StructArray:
            rarest = np.lexsort((n, ~near, run))[first]
            earliest = units.field("earliest").take(pa.array(order[rarest]))
            at = earliest.field("place").to_numpy() + place[end] - place[rarest] + step
            return pa.StructArray.from_arrays([earliest.field("document").cast(source), pa.array(at, pa.int32())], fields=list(side))

        runs = pa.StructArray.from_arrays([
            pa.array(place[first], pa.int32()), pa.array(place[last], pa.int32()),
            beside(number - first[run] < 3, first, -1), beside(last[run] - number < 3, last, 1)], fields=list(kind))
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(row[first], np.arange(len(column) + 1)), pa.int32()), runs)

    return joined(repeated)


class Words:
    """The words of one text as hashes, and the first word of every unit."""

    def __init__(self, text: str) -> None:
        unpacked = textops.unpack(pa.array([text]))
        self.starts, ends = textops.words(unpacked.points, unpacked.point_at)
        self.hashes = textops.RunHasher(textops.lower_case()[unpacked.points])(self.starts, ends).view(np.int64)
        self.unit_at = np.append(0, np.cumsum(cut(unpacked).words))


def unit_words(text: Column, places: Column) -> Column:
    """The words of the units at ``places``; places outside the text are left out."""
    @F.arrow_udf("array<struct<place: int, words: array<long>>>")
    def found(column: pa.Array, wanted: pa.Array) -> pa.Array:
        rows = []
        for text, numbers in zip(column, wanted):
            own = Words(text.as_py())
            rows.append([{"place": i, "words": own.hashes[own.unit_at[i]:own.unit_at[i + 1]]}
                         for i in numbers.as_py() if 0 <= i < len(own.unit_at) - 1])
        return pa.array(rows, pa.list_(pa.struct([("place", pa.int32()), ("words", pa.list_(pa.int64()))])))

    return found(text, places)


def _alike(own: np.ndarray, other: np.ndarray) -> int:
    """How many leading words agree."""
    size = min(len(own), len(other))
    differ = np.flatnonzero(own[:size] != other[:size])
    return int(differ[0]) if len(differ) else size


def _without(text: str, runs: list[dict], beside: list[dict], min_words: int) -> tuple[str, list[dict]]:
    """``text`` without its long repeated passages, and where those were."""
    own = Words(text)
    near = {(x["first"], x["after"]): np.array(x["words"], np.int64) for x in beside}
    gone = np.zeros(len(own.starts) + 1, bool)
    for run in runs:
        begin, end = own.unit_at[run["first"]], own.unit_at[run["last"] + 1]
        before, after = (near.get((run["first"], x), np.zeros(0, np.int64)) for x in (False, True))
        begin -= _alike(own.hashes[:begin][::-1], before[::-1])
        end += _alike(own.hashes[end:], after)
        gone[begin:end] |= end - begin >= min_words
    edges = np.flatnonzero(np.diff(gone, prepend=False))
    starts = np.append(own.starts, len(text))
    parts, spans, at = [], [], 0
    for start, end in starts[edges].reshape(-1, 2).tolist():
        spans.append({"start": start, "end": end})
        parts.append(text[at:start])
        at = end
    return "".join([*parts, text[at:]]), spans


def removed(text: Column, runs: Column, beside: Column, min_words: int) -> Column:
    """``struct<text, removed>``: what is left, and the code-point spans cut from the original text."""
    @F.arrow_udf("struct<text: string, removed: array<struct<start: int, end: int>>>")
    def cleaned(column: pa.Array, *marks: pa.Array) -> pa.Array:
        rows = []
        for value, *found in zip(column, *marks):
            text, (runs, beside) = value.as_py(), [x.as_py() or [] for x in found]
            left, spans = _without(text, runs, beside, min_words) if runs else (text, [])
            rows.append({"text": left, "removed": spans})
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.array(rows, pa.struct([("text", pa.string()), ("removed", pa.list_(span))]))

    return cleaned(text, runs, beside)


def deduplicate(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, text, removed`` for every row of ``docs``: the text without passages seen earlier.

    Null texts stay null.  Documents without an id come after all others.
    Rows with the same id and text are treated alike, so one does not count
    as an earlier copy of the other.
    """
    document = F.struct(F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"), F.xxhash64("doc_id", "text").alias("row_key"))
    texts = docs.select("doc_id", "text", document.alias("document"))
    units = texts.select("document", F.posexplode(unit_hashes(F.col("text"))).alias("place", "unit"))
    # Saved, so that the join deals out both sides anew and can split a very common unit.
    earliest = tables.saved(units.groupBy("unit").agg(
        F.min(F.struct("document", "place")).alias("earliest"), F.count("*").alias("n")).where("n > 1"), "repeated-units")
    later = units.join(earliest, "unit").where("struct(document, place) != earliest")
    # Rows with the same id and text list their units twice.
    runs = tables.saved(later.groupBy("document").agg(F.collect_set(F.struct("place", "n", "earliest")).alias("repeated"))
                        .select("document", passages(F.col("repeated")).alias("runs")), "repeated-runs")

    # The units beside a passage's earlier place show how far it reaches into the sentences around it.
    beside = runs.select("document", F.inline("runs")).select("document", "first", F.explode(F.array(*[
        F.struct(F.lit(side == "after").alias("after"), f"{side}.*") for side in ("before", "after")])).alias("side")).select(
        "document", "first", "side.*")
    asked = beside.groupBy("source").agg(F.collect_set("place").alias("places"))
    sources = texts.withColumnRenamed("document", "source").join(asked, "source")
    words = sources.select("source", F.inline(unit_words(F.col("text"), F.col("places")))).dropDuplicates(["source", "place"])
    found = beside.join(words, ["source", "place"]).groupBy("document").agg(
        F.collect_list(F.struct("first", "after", "words")).alias("beside"))
    marked = tables.saved(runs.join(found, "document", "left"), "repeated-passages")
    return texts.join(marked, "document", "left").select(
        "doc_id", removed(F.col("text"), F.col("runs"), F.col("beside"), min_words).alias("clean")).select(
        "doc_id", "clean.text", "clean.removed")


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one already has."""
    return deduplicate(tables.read(spark, source_dir, "documents"))
