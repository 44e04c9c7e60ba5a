import random
import re
from collections import Counter

from pyspark.sql import functions as F

from propel.llm import quality


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, w in enumerate(windows) if w in often for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(covered))


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(2)
    texts = [None, "", " ", "\n \n", "a b c d e a b c d e", "é ß # <x>\n" * 3, "same line\n" * 5000]
    texts += ["".join(rng.choices(["a", "b", " ", "\n", "#", "\t", "ñ", "\u00a0"], [5, 5, 9, 2, 1, 1, 1, 1], k=120))
              for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("words", F.lit(1))
    for r in quality.measures(docs, F.lit("h")).collect():
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == expected(texts[r.doc_id]), repr(texts[r.doc_id])


def test_hosts_with_mostly_failing_documents_are_rejected(spark):
    good = " ".join(f"w{i}" for i in range(30))
    rows = [(i, good if i % 10 else "short", "bad" if i % 10 == 0 or i % 50 == 1 else "fine") for i in range(1000)]
    rows += [(2000, good, None), (None, None, None)]
    judged = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, source string"), F.col("source"))
    kept = {(r.source_kept, r.host) for r in judged.select(F.col("kept").alias("source_kept"), "host").collect()}
    assert kept == {(True, "fine"), (False, "bad"), (True, None), (False, None)}
    assert judged.count() == len(rows)
    assert quality.judge(spark.createDataFrame([], "doc_id long, text string"), F.lit("x")).count() == 0
