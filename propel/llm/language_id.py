"""Language identification by known words, backing off to character n-grams.

A word seen in training adds its log frequency in each language.  An unseen
word is scored by its character n-grams instead: at each position the longest
known n-gram counts, four characters down to one.  The model is a pair of
bounded tables, trained from labelled documents with Spark aggregations and
sent to the tasks that score whole batches of text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import tables, textops

UNDETERMINED = "und"
LONGEST_GRAM = 4
SMOOTHING = 0.5
HASH_RANGE = 1 << 40


class Model(NamedTuple):
    """Languages, and per table the sorted hashes with a row of log frequencies for each."""

    languages: list[str]
    words: np.ndarray
    word_scores: np.ndarray
    grams: np.ndarray
    gram_scores: np.ndarray


def _hashes(terms: list[str]) -> np.ndarray:
    text = textops.unpack(pa.array(terms, pa.string()))
    return textops.RunHasher(textops.lower_case()[text.points])(text.point_at[:-1], text.point_at[1:])


def _table(counts: DataFrame, languages: list[str], entries: int) -> tuple[np.ndarray, np.ndarray]:
    """Log frequencies of the terms that are among the ``entries`` most frequent of any language."""
    counted = counts.groupBy("lang", "term").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "term"))
    frequent = counted.withColumn("place", place).where(F.col("place") <= entries).select("term").distinct()
    top = counted.join(frequent, "term", "left_semi").groupBy("term").agg(*[
        F.sum(F.when(F.col("lang") == language, F.col("n")).otherwise(0)).alias(f"n{i}")
        for i, language in enumerate(languages)]).toArrow()
    n = np.array([top[f"n{i}"].to_numpy() for i in range(len(languages))], np.float64).reshape(len(languages), -1).T
    scores = np.log((n + SMOOTHING) / (n + SMOOTHING).sum(axis=0))
    keys, at = np.unique(_hashes(top["term"].to_pylist()), return_index=True)
    return keys, scores[at].astype(np.float32)


def train(labelled: DataFrame, max_documents: int = 4000, max_words: int = 30_000, max_grams: int = 30_000) -> Model:
    """Fit on ``doc_id, text, lang`` rows; rows without a text or a language are ignored.

    At most about ``max_documents`` of each language, picked by a hash of the
    id, are used, so a rare language keeps all of its own.  Likewise each
    language fills the tables with its own ``max_words`` most frequent words
    and ``max_grams`` most frequent n-grams, however large the others are.
    """
    labelled = labelled.where("text is not null and lang is not null")
    by_language = labelled.groupBy("lang").count().collect()
    languages = sorted(r["lang"] for r in by_language)
    if not languages:
        return Model([], np.zeros(0), np.zeros(0), np.zeros(0), np.zeros(0))
    limits = F.create_map(*[x for r in by_language for x in (
        F.lit(r["lang"]), F.lit(int(min(1.0, max_documents / r["count"]) * HASH_RANGE)).cast("long"))])
    picked = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(HASH_RANGE)) < limits[F.col("lang")])
    words = picked.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}\p{M}]+")).alias("term"))
    counts = words.where("term != ''").groupBy("lang", "term").agg(F.count("*").alias("n")).persist()
    place = F.explode(F.sequence(F.lit(1), F.length("term")))
    grams = (counts.select("lang", "term", "n", place.alias("at"))
             .select("lang", "term", "n", "at", F.explode(F.sequence(F.lit(1), F.lit(LONGEST_GRAM))).alias("size"))
             .where("at + size - 1 <= length(term)")
             .select("lang", F.expr("substring(term, at, size)").alias("term"), "n"))
    try:
        return Model(languages, *_table(counts, languages, max_words), *_table(grams, languages, max_grams))
    finally:
        counts.unpersist()


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Row of each wanted hash, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def _score(model: Model, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Log likelihood of each document in each language, and whether it has a letter."""
    text = textops.unpack(column)
    points, edges = textops.lower_case()[text.points], text.point_at
    general = textops.categories()[points]
    letter = general == ord("L")
    letters = np.concatenate([[0], np.cumsum(letter)])[edges]
    starts, ends = textops.runs(letter | (general == ord("M")), edges)
    document = np.searchsorted(edges, starts, "right") - 1
    total = np.zeros((len(column), len(model.languages)))

    def add(documents: np.ndarray, scores: np.ndarray) -> None:
        for i in range(total.shape[1]):
            total[:, i] += np.bincount(documents, scores[:, i], len(total))

    hashed = textops.RunHasher(points)
    row = _find(model.words, hashed(starts, ends))
    known = row >= 0
    add(document[known], model.word_scores[row[known]])
    sizes = (ends - starts)[~known]
    begin = np.repeat(starts[~known] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    left = np.repeat(ends[~known], sizes) - begin
    inside = np.repeat(document[~known], sizes)
    for size in range(LONGEST_GRAM, 0, -1):
        fits = np.flatnonzero(left >= size)
        row = _find(model.grams, hashed(begin[fits], begin[fits] + size))
        add(inside[fits[row >= 0]], model.gram_scores[row[row >= 0]])
        rest = np.ones(len(begin), bool)
        rest[fits[row >= 0]] = False
        begin, left, inside = begin[rest], left[rest], inside[rest]
    return total, np.diff(letters) > 0


def predict(text: Column, model: Model) -> Column:
    """``struct<lang, score>``: the likeliest language and its share of the likelihood.

    A null text, one without a letter, and any text under a model without
    languages are undetermined, with score 0.  Ties go to the first language
    in alphabetical order.
    """
    @F.arrow_udf("struct<lang: string, score: double>")
    def predicted(column: pa.Array) -> pa.Array:
        names, scores = [], []
        for part in textops.chunks(column):
            if not model.languages:
                names += [UNDETERMINED] * len(part)
                scores += [0.0] * len(part)
                continue
            total, has_letter = _score(model, part)
            best = total.argmax(axis=1)
            share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            names += [model.languages[b] if h else UNDETERMINED for b, h in zip(best, has_letter)]
            scores += np.where(has_letter, share, 0.0).tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang", "score"])

    # Spark repeats a deterministic function for a filter on its result; that would run the model twice.
    return predicted.asNondeterministic()(text)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, by id, that training never sees; a null id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def train_on_corpus(docs: DataFrame) -> Model:
    """Train on the labelled documents that are not held out; rows without an id are left out too."""
    return train(docs.select("doc_id", "text", "lang").where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))))


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """One row per row of ``docs``: predicted language and score, from the text alone."""
    guess = docs.select("doc_id", predict(F.col("text"), model).alias("guess"))
    return guess.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        F.col("guess.lang").alias("lang_pred"), F.col("guess.score").alias("score"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, by a model trained on four fifths of the labelled ones."""
    docs = tables.read(spark, source_dir, "documents")
    return identify(docs, train_on_corpus(docs))
