import math
import os
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from propel.llm import language_id


def test_held_out_accuracy(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "lang")
    rows = language_id.document_languages(spark, source).join(truth, "doc_id").where("held_out").agg(
        F.count("*"), F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert rows[0] > 150 and rows[1] > 0.97 and 0 <= rows[2] <= rows[3] <= 1


def test_unseen_words_back_off_to_grams_and_odd_texts_are_undetermined(spark):
    rows = [(i, t, l) for i, (t, l) in enumerate(
        [("the cat and the other thing", "en"), ("der hund und die katze nicht", "de")] * 30)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [(1, "thether anding", "x"), (2, "hundin nichtig", None), (None, None, "en"), (4, "", "en"),
             (5, "12 34 !?", "en"), (5, "12 34 !?", "en"), (6, "the " * 200_000, None)]
    got = {(r.doc_id, r.lang_pred) for r in language_id.identify(
        spark.createDataFrame(texts, "doc_id long, text string, score string"), model).collect()}
    assert got == {(1, "en"), (2, "de"), (None, "und"), (4, "und"), (5, "und"), (6, "en")}


def test_a_rare_language_keeps_its_labelled_documents(spark):
    rows = [(i, "the cat and the other thing", "en") for i in range(4000)]
    rows += [(i, "der hund und die katze nicht", "de") for i in range(4000, 4010)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), max_documents=20)
    assert np.isin(language_id._hashes(["katze", "thing"]), model.words).all()
    texts = spark.createDataFrame([(1, "die katze"), (2, "the thing")], "doc_id long, text string")
    assert {(r.doc_id, r.lang_pred) for r in language_id.identify(texts, model).collect()} == {(1, "de"), (2, "en")}


def test_a_rare_language_keeps_its_words_among_large_ones(spark):
    """Made-up words: two languages with many frequent ones, and one with few documents."""
    rows = [(i, " ".join(f"{lang}{chr(97 + j // 26)}{chr(97 + j % 26)}" for j in range(200)), lang)
            for i, lang in enumerate(["aa", "bb"] * 20)]
    rows += [(100, "selten wenig", "cc")]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(labelled, max_words=50, max_grams=50)
    assert np.isin(language_id._hashes(["selten", "wenig"]), model.words).all()
    assert len(model.words) == 102 and len(model.grams) <= 150


def plain_scores(labelled, texts, longest=4, smoothing=0.5):
    """The same back-off model with dictionaries, one word and one place at a time."""
    words, grams = {}, {}
    for text, lang in labelled:
        for word in re.findall(r"[a-z]+", text.lower()):
            words.setdefault(word, Counter())[lang] += 1
            for at in range(len(word)):
                for size in range(1, min(longest, len(word) - at) + 1):
                    grams.setdefault(word[at:at + size], Counter())[lang] += 1
    languages = sorted({lang for _, lang in labelled})

    def logs(table):
        total = {lang: sum(n[lang] + smoothing for n in table.values()) for lang in languages}
        return {term: [math.log((n[lang] + smoothing) / total[lang]) for lang in languages] for term, n in table.items()}

    words, grams = logs(words), logs(grams)
    for text in texts:
        found = [0.0] * len(languages)
        for word in re.findall(r"[a-z]+", text.lower()):
            parts = [words[word]] if word in words else [
                next((grams[word[at:at + size]] for size in range(longest, 0, -1)
                      if at + size <= len(word) and word[at:at + size] in grams), [0.0] * len(languages))
                for at in range(len(word))]
            found = [sum(x) for x in zip(found, *parts)]
        best = max(found)
        yield languages[found.index(best)], 1 / sum(math.exp(x - best) for x in found)


def test_scores_equal_a_plain_restatement(spark):
    """Made-up words over three overlapping alphabets, half of them unseen in training."""
    rng = random.Random(8)
    alphabets = {"aa": "abcdefg", "bb": "defghij", "cc": "ghijklm"}
    text = lambda lang, n: " ".join("".join(rng.choices(alphabets[lang], k=rng.randrange(1, 7))) for _ in range(n))
    labelled = [(text(lang, 30), lang) for lang in alphabets for _ in range(10)]
    texts = [text(rng.choice(list(alphabets)), rng.randrange(1, 6)).title() for _ in range(200)] + ["xyz", "abc xyz, zz!"]
    model = language_id.train(spark.createDataFrame(
        [(i, *row) for i, row in enumerate(labelled)], "doc_id long, text string, lang string"))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify(docs, model).collect()}
    for i, (lang, score) in enumerate(plain_scores(labelled, texts)):
        assert abs(got[i][1] - score) < 1e-4
        assert got[i][0] == lang or score < 0.51


def test_no_labelled_documents(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert language_id.identify(docs, language_id.train_on_corpus(docs)).first().lang_pred == "und"
    assert language_id.identify(docs.limit(0), language_id.train_on_corpus(docs.limit(0))).count() == 0


def test_filtering_by_the_result_runs_the_model_once(spark, capsys):
    docs = spark.createDataFrame([(1, "some text", "en")], "doc_id long, text string, lang string")
    guess = language_id.predict(F.col("text"), language_id.train(docs)).alias("guess")
    docs.select("doc_id", guess).where("guess.lang != 'und'").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
