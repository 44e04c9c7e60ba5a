import hashlib
import random
import re

from pyspark.sql import functions as F

from propel.llm import decontamination, tables
from tests.conftest import data_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, window=10):
    windows = {}
    for item, text in items:
        w = words(text)
        n = min(window, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[i:i + n]), set()).add("" if item is None else str(item))
    sizes = {len(w) for w in windows}
    out = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if (items_here := windows.get(tuple(w[i:i + n]))) is not None:
                    hit.update(range(i, i + n))
                    found |= items_here
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc_id, len(w), len(hit), len(found), digest, bool(hit)))
    return sorted(out, key=str)


def test_equals_a_search_for_every_window(spark):
    rng = random.Random(3)
    items = [(i, " ".join(rng.choice("abcde") for _ in range(rng.choice([0, 2, 6, 10, 11, 40])))) for i in range(12)]
    items += [(3, items[5][1]), (None, "Ünter den linden 12"), (50, None)]
    docs = [(i, ", ".join(rng.choice("ABcdex") for _ in range(rng.randrange(300)))) for i in range(60)]
    docs += [(70, items[4][1].upper()), (71, f"x{items[5][1]} {items[5][1]}!"), (72, "ünter DEN linden 12."), (72, None), (None, ""),
             (73, "a b c d e " * 30_000)]
    rows, tests = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, decontamination.contamination(rows, tests).collect()), key=str) == expected(docs, items)
    clean = decontamination.decontaminated(rows.withColumn("matches", F.lit(7)), tests)
    assert sorted([(r.doc_id, r.matches) for r in clean.collect()], key=str) == sorted(
        [(r[0], 7) for r in expected(docs, items) if not r[5]], key=str)


def test_equals_a_search_for_every_window_in_the_sample(spark):
    docs, items = [tables.read(spark, data_dir("sf0.001"), n) for n in ("documents", "benchmark")]
    got = sorted(map(tuple, decontamination.contamination(docs, items).collect()), key=str)
    assert got == expected([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert any(r[5] for r in got) and not all(r[5] for r in got)


def test_longest_matches_and_blocks_of_items(spark):
    passage = [f"w{i}" for i in range(40)]
    items = spark.createDataFrame([(1, " ".join(passage)), (2, " ".join(passage[5:25])), (3, "other words")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "Begin " + " ".join(passage[3:30]) + " w99")], "doc_id long, text string")
    for size in (decontamination.BLOCK_BYTES, 64):
        (row,) = decontamination.with_matches(docs, items, block_bytes=size).collect()
        assert sorted(map(tuple, row.matches)) == [("1", 3, 1, 27), ("2", 0, 3, 20)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert decontamination.contamination(docs.limit(0), items).count() == 0
    assert [r.n_hit for r in decontamination.contamination(docs, items.limit(0)).collect()] == [0]
    assert [r.n_hit for r in decontamination.contamination(docs, items).collect()] == [2]
